"""Parse labelled sentences from (path, line_no, line) rows. Input files may be arbitrarily large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import ceil_divide, floor_divide
from modelyard.functions.arrays import evaluate_once
from modelyard.functions.strings import file_name, strip, whole
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import with_positions
from modelyard.operators.sampling import random_bits, split_exactly
from modelyard.plans.sizing import broadcast_if_small
from modelyard.sources.exports import write_delimited

# Sentiment classes; each label id is the class's index in this tuple.
SENTIMENTS = ("positive", "negative", "neutral")
BATCH_SIZE = 64

# Delimiter between a raw sentence and its label: any single character followed by "@".
_BANK_SEPARATOR = "(?s).@"
# A TSV field: either quoted (embedded quotes are doubled) or unquoted and not starting with a quote.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^\t]*+'


def _get_field(fields: Column, index: int) -> Column:
    return F.nullif(F.get(fields, index), F.lit(""))


def _parse_bank_fields(lines: DataFrame) -> DataFrame:
    line = strip(F.col("line"))
    return lines.filter(line != "").withColumn(
        "fields", evaluate_once(F.split(line, _BANK_SEPARATOR))
    )


def find_rejected_bank_lines(lines: DataFrame) -> DataFrame:
    ambiguous = _parse_bank_fields(lines).filter(F.size("fields") > 2)
    return ambiguous.select(
        "path", "line_no", "line", F.lit("more than one separator").alias("reason")
    )


def split_phrase_bank(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Parse ``sentence.@label`` lines and split each file: 20% 'test', 10% of the rest 'validation', else 'train'."""

    def split_sizes(count: Column) -> dict[str, Column]:
        test_size = ceil_divide(count, 5)
        return {"test": test_size, "validation": ceil_divide(count - test_size, 10)}

    fields = F.col("fields")
    valid = _parse_bank_fields(lines).filter(F.size(fields) <= 2)
    sentences = valid.select(
        "path",
        "line_no",
        _get_field(fields, 0).alias("text"),
        _get_field(fields, 1).alias("label"),
    )
    return split_exactly(
        sentences, ["path"], ["line_no"], sizes=split_sizes, rest="train", seed=seed
    ).drop("group_size")


def write_bank_split(sentences: DataFrame, path: str) -> None:
    """Write (index, text, label) as TSV, partitioned by source file and subset."""
    rows = sentences.select(
        F.col("line_no").alias("index"), "text", "label", "path", "subset"
    )
    write_delimited(rows, path, separator="\t", folders=["path", "subset"])


def parse_tsv_line(line: Column) -> Column:
    """Split a TSV line into unquoted fields, or return null if a quoted field isn't closed properly.

    Spark's CSV reader would accept such a line and guess where the field ends.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit("\t"))
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(rf"({_FIELD_PATTERN})\t")), unquote
    )
    return F.when(~line.contains('"'), F.split(line, "\t")).when(
        terminated.rlike(whole(rf"(?:(?:{_FIELD_PATTERN})\t)*+")), fields
    )


def parse_examples(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines after each file's header into (path, line_no, phase, text, label, agree)."""
    line, fields = F.col("line"), F.col("fields")
    first_lines = lines.groupBy("path").agg(F.min("line_no").alias("line_no"))
    header_width = F.size(F.coalesce(parse_tsv_line(line), F.split(line, "\t")))
    headers = lines.join(first_lines, ["path", "line_no"], "left_semi").select(
        "path", F.col("line_no").alias("header_no"), header_width.alias("header_width")
    )
    with_header = join_lookup(
        lines.filter(line != ""), broadcast_if_small(headers), ["path"]
    )
    parsed = with_header.withColumn("fields", evaluate_once(parse_tsv_line(line)))
    valid = parsed.filter(
        (F.col("line_no") > F.col("header_no"))
        & (F.array_size(fields) <= F.col("header_width"))
    )
    phase = F.when(file_name(F.col("path")) == "validation.csv", "eval").otherwise(
        "train"
    )
    columns = [
        _get_field(fields, index).alias(name)
        for index, name in enumerate(("text", "label", "agree"), 1)
    ]
    return valid.select("path", "line_no", phase.alias("phase"), *columns)


def with_guids(examples: DataFrame) -> DataFrame:
    """Add ``index`` (0-based position within the file) and ``guid`` (phase and 1-based position)."""
    indexed = with_positions(examples, ["path"], ["line_no"], position="index")
    return indexed.withColumn(
        "guid", F.concat_ws("-", "phase", (F.col("index") + 1).cast("string"))
    )


def write_cleaned_examples(examples: DataFrame, path: str) -> None:
    """Write indexed examples as TSV, partitioned by source file."""
    write_delimited(
        examples.select("index", "text", "label", "agree", "path"),
        path,
        separator="\t",
        folders=["path"],
    )


def compute_class_weights(examples: DataFrame) -> DataFrame:
    """Compute inverse-frequency class weights per file (total / class count); null for a class with no examples."""
    count_exprs = [
        F.count_if(F.col("label") == label).alias(label) for label in SENTIMENTS
    ]
    file_counts = examples.groupBy("path").agg(
        F.count("*").alias("total"), *count_exprs
    )
    class_counts = file_counts.unpivot(
        ["path", "total"], list(SENTIMENTS), "label", "examples"
    )
    return class_counts.select(
        "path",
        "label",
        "examples",
        "total",
        F.try_divide("total", "examples").alias("weight"),
    )


def assign_batches(
    examples: DataFrame, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Assign each file's examples to batches: shuffled for training, in file order for evaluation."""
    random_key = F.when(
        F.col("phase") == "train", random_bits(seed, ["path", "line_no"])
    )
    indexed = with_positions(
        examples.select("path", "line_no", "phase"),
        ["path"],
        [random_key, "line_no"],
        size="examples",
    )
    batch_columns = {
        "batch_no": floor_divide(F.col("position"), batch_size),
        "batches": ceil_divide(F.col("examples"), batch_size),
    }
    return indexed.withColumns(batch_columns).drop("examples")
