"""Input table schemas and tokenizer file locations for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.sizing import repartition_if_small

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # One row per turn of a logged conversation.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
BPE_RANKS = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, wide: bool = False
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. If ``wide`` is set, repartition a small table to use all cores."""
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df) if wide else df


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against the TOKENIZER_DIR environment variable; return other paths unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
