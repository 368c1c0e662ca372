"""Token counts cached by content hash, so that the same tokenizer never tokenises the same text twice."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    CHUNK_BYTES,
    chunked_udf,
    chunk_slices,
    get_lengths,
    segment_sums,
)
from modelyard.llm.columns import sanitise_text
from modelyard.llm.pieces import split_before_whitespace, keep_unsplit
from modelyard.operators.joins import join_lookup
from modelyard.plans.sizing import MAX_BROADCAST_BYTES, join_few
from modelyard.plans.staging import stage, stage_with_total
from modelyard.sources.storage import HadoopDirectory

CACHE_SCHEMA = "content binary, n_tokens bigint"
_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_BYTES_PER_CALL = 1 << 15


@dataclass(frozen=True)
class TokenCounter:
    """Holds a tokenizer file's contents, which are serialised with each task, and the name of its library."""

    library: str
    definition: bytes

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a ``tokenizers`` .json file or a ``sentencepiece`` .model file from the local filesystem."""
        if Path(path).suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"{path} must end with one of {', '.join(_LIBRARY_BY_SUFFIX)}"
            )
        return cls(_LIBRARY_BY_SUFFIX[Path(path).suffix], Path(path).read_bytes())

    def __getstate__(self) -> dict:
        """Exclude the loaded tokenizer from pickling; each task loads its own."""
        return {"library": self.library, "definition": self.definition}

    def version_digest(self) -> str:
        """Hash the tokenizer file and the library version, since either can affect token counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, without added special tokens, truncation or padding."""
        parts_per_text, parts = (
            split_before_whitespace if self._splits_at_spaces else keep_unsplit
        )(texts)
        unique_parts = parts.dictionary
        counts = np.zeros(len(unique_parts), np.int64)
        for chunk in chunk_slices(get_lengths(unique_parts), _BYTES_PER_CALL):
            counts[chunk] = list(
                map(
                    len,
                    self._encode(
                        unique_parts[chunk].to_numpy(zero_copy_only=False).tolist()
                    ),
                )
            )
        return pa.array(segment_sums(parts_per_text, counts[parts.indices.to_numpy()]))

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda texts: processor.encode(texts, num_threads=1)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Avoid the batch API, which would start one thread per machine core in every task.
        return lambda texts: [
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether the tokenizer leaves its input unmodified and pre-tokenises with the standard byte-level regex."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and not any(
                token["rstrip"] or token["content"].split() != [token["content"]]
                for token in config.get("added_tokens", [])
            )
        )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    *,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each (doc_id, text) row, appending new counts to the cache.

    ``cache_dir`` holds one Parquet directory per tokenizer version, mapping each text's SHA-256 to its count.
    Cache lookups use only the digests, and one document per cache miss is then encoded without a shuffle. If
    the list of misses exceeds ``broadcast_bytes``, a Bloom filter selects the texts for a shuffle join
    instead. The cache is append-only, and duplicate entries from concurrent runs are harmless.

    Text is normalised only in ways that can't change a count: null becomes empty, and invalid UTF-8 becomes
    U+FFFD. Texts are never truncated. Every row gets its own count, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    partition_dir = f"tokenizer={counter.version_digest()}"
    cache_path = f"{cache_dir.rstrip('/')}/{partition_dir}"
    texts = docs.select("doc_id", sanitise_text().alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text")
    )
    digest = F.unhex(F.sha2("text", 256)).alias("content")
    keys = stage(
        texts.select(
            "doc_id",
            "row",
            digest,
            F.octet_length("text").cast("bigint").alias("n_bytes"),
        )
    )

    def read_cache() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)

    misses = keys.groupBy("content").agg(F.min("row").alias("row"))
    cache_exists = HadoopDirectory(spark, cache_dir).exists(partition_dir)
    misses = (
        misses.join(read_cache(), "content", "left_anti") if cache_exists else misses
    )
    misses, num_misses = stage_with_total(misses.select("row"), F.count("*"))
    if num_misses or not cache_exists:
        count_udf = chunked_udf(counter.count, "bigint", 4 * CHUNK_BYTES)
        new_counts = join_few(texts, misses, ["row"], broadcast_bytes).select(
            digest, count_udf("text").alias("n_tokens")
        )
        new_counts.distinct().write.parquet(cache_path, mode="append")

    counts = read_cache().groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    return join_lookup(keys, counts, ["content"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )
