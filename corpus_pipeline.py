"""Five-stage pipeline from raw documents to a tokenised training mix. Each stage writes a Parquet table.

Every stage passes extra columns through and returns an empty output for an empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.byte_bpe import ByteCodec, with_round_trip
from modelyard.llm.columns import sanitise_text
from modelyard.llm.jaccard_join import drop_near_duplicates
from modelyard.llm.jobs import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS
from modelyard.llm.language_id import LanguageFilters, filter_by_language
from modelyard.llm.mixing import cyclic_weights, mix_sources
from modelyard.llm.secret_scan import redact_secrets
from modelyard.llm.tables import BPE_RANKS, read_corpus_table, resolve_tokenizer_path
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.staging import resolve_output_folder
from modelyard.sources.storage import HadoopDirectory


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that don't match any language labelled in the corpus.

    An n-gram only counts if it also occurs in a different text of that language, so a document can't pass because
    of its own ``lang`` (which may be null) or its duplicates. Null texts, empty texts and texts without letters are
    dropped, and all rows are dropped if no language has two distinct texts. Long texts are not truncated. Retained
    rows are unchanged, and an empty input gives an empty output.
    """
    docs = repartition_if_small(docs)
    return filter_by_language(docs, LanguageFilters.learn(docs, corroborated=True))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep each cluster's smallest id.

    Rows with no words or a null id never match and are retained, as are all rows of a retained id. Long texts
    are not truncated. Retained rows are unchanged, and an empty input gives an empty output.
    """
    return drop_near_duplicates(repartition_if_small(docs), width=5, similarity=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and set ``n_chars`` to the length of the redacted text.

    All rows are retained, including duplicates. Null and empty texts, and all other columns, are unchanged. Long
    texts are scanned in full, and an empty input gives an empty output.
    """
    return redact_secrets(repartition_if_small(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the standard mix.

    A null source is its own group, a null text has zero words, and rows are deduplicated on id, source and text.
    A document sampled twice yields two identical rows. Long texts are weighted by their full word count and are
    never split. An empty input gives an empty output.
    """
    return mix_sources(
        docs, cyclic_weights(docs, MIX_WEIGHTS), share=MIX_SHARE, max_epochs=MIX_EPOCHS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and a ``round_trip_exact`` flag.

    All rows are retained, including duplicates, and a null text has no tokens. Long texts are encoded in full, and
    an empty input gives an empty output. Existing columns with the output names are overwritten, and any
    ``decoded`` column is dropped.
    """
    encoded = with_round_trip(
        repartition_if_small(docs),
        ByteCodec.from_file(resolve_tokenizer_path(BPE_RANKS)),
    )
    token_stats = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trip_exact": F.col("decoded") == sanitise_text().cast("binary"),
    }
    return encoded.withColumns(token_stats).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Stage outputs are written to ``run-<run_id>`` under ``output``, which defaults to the cluster's shared folder.
    Omit ``run_id`` to start a new run. Pass the ``output`` and ``run_id`` of an interrupted run to resume after
    its last fully written stage.
    """
    run_dir = HadoopDirectory(
        spark,
        f"{resolve_output_folder(spark, output, 'corpus_pipeline')}/run-{run_id or uuid.uuid4().hex}",
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if not run_dir.exists(stage_name):
            run_dir.publish(stage_name, stage_fn(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(f"{run_dir.path}/{stage_name}")
    return docs
