"""Parse question files: nested JSON of articles, paragraphs and questions at ``qa/CORPUS/SUBSET-VERSION.json``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import let
from modelyard.functions.json_values import from_json_strict, parse_object_fields
from modelyard.functions.strings import key_matches, decode_utf8
from modelyard.operators.ordering import first_row_per_group

# The format version that allows unanswerable questions.
VERSION_WITH_IMPOSSIBLE = "v2.0"
LARGE_FILE_BYTES = 4 << 20

_WORD_PATTERN = r"[^ \t\r\n]+"
_FILE_NAME_PATTERN = r"(train|dev)-(v1\.1|v2\.0)\.json"
_TEXT_COLUMNS = ("title", "question", "context", "answers")
_ARTICLE_SCHEMA = """struct<
    title: string,
    paragraphs: array<struct<
        context: string,
        qas: array<struct<
            id: string, question: string, is_impossible: boolean,
            answers: array<struct<text: string, answer_start: int>>
        >>
    >>
>"""


def split_words(text: Column) -> Column:
    """Split text on spaces, tabs and line breaks, leaving punctuation attached."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def parse_files(objects: DataFrame, large_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """Parse question files into (object_key, part_no, articles). ``articles`` is null for invalid JSON.

    For a file larger than ``large_bytes``, a single task only splits it into one JSON string per article. Each
    article becomes its own part, and the parts are repartitioned so that parsing and flattening run in parallel.
    """
    question_files = objects.filter(key_matches("qa/", f"[^/]+/{_FILE_NAME_PATTERN}"))
    is_large = F.coalesce(F.length("content") > large_bytes, F.lit(False))

    def parse_articles(element_type: str) -> Column:
        document = parse_object_fields(
            decode_utf8(F.col("content")), f"data: array<{element_type}>"
        )
        return let(
            document,
            lambda parsed: F.when(
                parsed.isNotNull(), F.coalesce(parsed.data, F.array())
            ),
        )

    raw_articles = question_files.filter(is_large).select(
        "object_key", parse_articles("string").alias("texts")
    )
    part = F.posexplode_outer("texts").alias("part_no", "text")
    large_files = (
        raw_articles.withColumn("valid", F.isnotnull("texts"))
        .select("object_key", "valid", part)
        .repartition("object_key", "part_no")
        .select(
            "object_key",
            "part_no",
            F.when(
                F.col("valid"),
                F.array(from_json_strict(F.col("text"), _ARTICLE_SCHEMA)),
            ),
        )
    )
    small_files = question_files.filter(~is_large).select(
        "object_key", F.lit(0), parse_articles(_ARTICLE_SCHEMA)
    )
    return small_files.union(large_files).toDF("object_key", "part_no", "articles")


def find_unreadable_files(files: DataFrame) -> DataFrame:
    unreadable = files.filter(F.col("articles").isNull())
    return unreadable.select(
        "object_key", F.lit("not a valid JSON object").alias("reason")
    )


def _explode_structs(df: DataFrame, array_col: str, index_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per struct, with its fields as columns and its position in ``index_col``.

    Keeping the struct as a single column would copy it, including nested arrays, into every row derived from it.
    """
    indexed = F.transform(
        array_col, lambda item, index: item.withField(index_col, index)
    )
    return df.select(*df.drop(array_col).columns, F.inline(indexed))


def read_questions(files: DataFrame, subset: str | None = None) -> DataFrame:
    """Deduplicate questions by id, keeping the first occurrence by object key and then position in the file.

    If ``subset`` is given, return only questions whose first occurrence is in that subset. Text columns of the
    other subset are nulled out beforehand to reduce shuffle size.
    """
    occurrences = _flatten_questions(files)
    in_subset = F.lit(True) if subset is None else F.col("subset") == subset
    pruned = occurrences.withColumns(
        {name: F.when(in_subset, F.col(name)) for name in _TEXT_COLUMNS}
    )
    word_counts = {
        f"{name}_words": F.size(split_words(F.col(name)))
        for name in ("question", "context")
    }
    return (
        first_row_per_group(pruned, ["question_id"], ["place"])
        .filter(in_subset)
        .drop("place")
        .withColumns(word_counts)
    )


def _flatten_questions(files: DataFrame) -> DataFrame:
    levels = {
        "articles": "article_no",
        "paragraphs": "paragraph_no",
        "qas": "question_no",
    }
    flattened = files
    for array_col, index_col in levels.items():
        flattened = _explode_structs(flattened, array_col, index_col)

    is_impossible = F.coalesce("is_impossible", F.lit(False))
    answers = F.filter(
        "answers", lambda answer: answer.text.isNotNull() & ~is_impossible
    )
    return flattened.dropna(subset=["id", "question", "context"]).select(
        F.col("id").alias("question_id"),
        "object_key",
        F.regexp_extract("object_key", rf"{_FILE_NAME_PATTERN}\z", 1).alias("subset"),
        F.regexp_extract("object_key", rf"{_FILE_NAME_PATTERN}\z", 2).alias("version"),
        "title",
        "question",
        "context",
        is_impossible.alias("is_impossible"),
        F.coalesce(answers.text, F.array()).alias("answers"),
        F.get(answers, 0).answer_start.alias("answer_start"),
        F.struct("object_key", "part_no", *levels.values()).alias("place"),
    )
