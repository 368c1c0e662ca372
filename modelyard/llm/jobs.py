"""Jobs that apply each corpus operator to its full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.byte_bpe import ByteCodec, with_round_trip
from modelyard.llm.chats import format_chats
from modelyard.llm.embedding_duplicates import embedding_components
from modelyard.llm.jaccard_join import jaccard_links
from modelyard.llm.language_id import LanguageFilters, identify_languages
from modelyard.llm.mixing import cyclic_weights, plan_mix
from modelyard.llm.secret_scan import BASE_RULES, find_secrets
from modelyard.llm.sharding import (
    append_shards,
    assign_shards,
    read_shards,
    write_shards,
)
from modelyard.llm.tables import (
    BPE_RANKS,
    COUNTING_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from modelyard.llm.token_counts import TokenCounter, count_tokens
from modelyard.llm.top_k import top_inner_products
from modelyard.llm.toxicity import (
    MAX_EXAMPLES,
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
)
from modelyard.llm.vector_codes import MAX_CODEBOOK_SIZE, Codebooks, compress_vectors
from modelyard.llm.vectors import filter_valid_vectors
from modelyard.llm.whitening import Centroid, WhiteningModel, identity_error, whiten
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import resolve_output_folder, stage
from modelyard.sources.exports import get_latest_export_path

# Default mix: weights are assigned to sources round-robin, for 150% of the corpus size and at most two epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2.0


def near_duplicate_documents(
    spark: SparkSession, data: str, width: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents by word shingles under their smallest id, and count links per document."""
    docs = read_corpus_table(spark, data, "documents", wide=True)
    return jaccard_links(docs, width=width, similarity=similarity)


def chat_training_texts(spark: SparkSession, data: str) -> DataFrame:
    """Render the logged conversations that are not a prefix of another, along with their training spans."""
    return format_chats(read_corpus_table(spark, data, "conversations"))


def document_toxicity(
    spark: SparkSession,
    data: str,
    threshold: float = THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score every document for toxicity after normalizing obfuscated spellings; a third is held out from training."""
    docs = read_corpus_table(spark, data, "documents", wide=True).select(
        "doc_id", "text"
    )
    labels = read_corpus_table(spark, data, "labels").filter(~_is_held_out())
    scored = score_toxicity(
        docs,
        ToxicityModel.learn(docs, labels, max_examples=max_examples),
        threshold=threshold,
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession,
    data: str,
    share: float = MIX_SHARE,
    max_epochs: float = MIX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Report how many words each document contributes to a weighted source mix, along with its source's target."""
    docs = read_corpus_table(spark, data, "documents")
    plan = plan_mix(
        docs,
        cyclic_weights(docs, MIX_WEIGHTS),
        share=share,
        max_epochs=max_epochs,
        seed=seed,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(spark: SparkSession, data: str, ranks: str = BPE_RANKS) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    docs = read_corpus_table(spark, data, "documents", wide=True)
    return with_round_trip(
        docs, ByteCodec.from_file(resolve_tokenizer_path(ranks))
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of the base rules' matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data, "documents", wide=True)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data: str, cosine: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, and flag one per cluster to keep."""
    return embedding_components(
        read_corpus_table(spark, data, "embeddings"), cosine=cosine
    )


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's language from its text; a third is held out from training."""
    docs = read_corpus_table(spark, data, "documents", wide=True)
    predictions = identify_languages(
        docs, LanguageFilters.learn(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data: str,
    cache: str | None = None,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document and flag those over ``limit``; texts already in ``cache`` are not re-encoded."""
    docs = read_corpus_table(spark, data, "documents", wide=True)
    counter = TokenCounter.from_file(resolve_tokenizer_path(tokenizer))
    counts = count_tokens(
        docs, counter, resolve_output_folder(spark, cache, "token_counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def nearest_embeddings(
    spark: SparkSession,
    data: str,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64,
) -> DataFrame:
    """Find the exact top ``k`` inner products for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data, "embeddings")
    return top_inner_products(
        embeddings.filter(F.col("vec_id") % query_every == 0),
        embeddings,
        k=k,
        scale=scale,
    )


def embedding_codes(
    spark: SparkSession,
    data: str,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: float = 1024,
    save_to: str | None = None,
    load_from: str | None = None,
) -> DataFrame:
    """Quantize every embedding to one byte per subvector, and report the quantization error per vector and label.

    ``save_to`` saves the codebooks, which are required for decoding. ``load_from`` loads the latest codebooks from
    that path instead of training new ones, so that later embeddings get compatible codes.
    """
    embeddings = read_corpus_table(spark, data, "embeddings")
    if load_from is None:
        codebooks = Codebooks.learn(
            embeddings, parts=parts, entries=entries, rounds=rounds, scale=scale
        )
    else:
        codebooks = Codebooks.load(spark, get_latest_export_path(spark, load_from))
    if save_to is not None:
        codebooks.save(spark, save_to)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = stage(
        compress_vectors(embeddings, codebooks).select(
            "vec_id", "code", "error", F.struct("label").alias("key")
        )
    )
    label_errors = encoded.groupBy("key").agg(F.sum("error").alias("label_error"))
    return encoded.join(broadcast_if_small(label_errors), "key").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession,
    data: str,
    components: int = 16,
    scale: float = 64,
    offset: int = 1_000_000,
    save_to: str | None = None,
    load_from: str | None = None,
) -> DataFrame:
    """Whiten every embedding, returning one row per coordinate along with goodness-of-fit metrics.

    Each component c is first quantized to floor(``scale`` * c) + ``offset``, and the vectors are deduplicated before
    fitting. ``deviation`` is a vector's squared distance from the mean of the ``n`` distinct vectors, times ``n``
    squared. It is an exact integer, or null if it overflows a long.

    ``save_to`` saves the fitted model. ``load_from`` loads the latest model from that path, which must use the same
    quantization, so that later embeddings get the same axes; ``identity_error`` then measures their drift from the
    training data.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale) + offset
    ).alias("embedding")
    vectors = filter_valid_vectors(read_corpus_table(spark, data, "embeddings")).select(
        "vec_id", quantized
    )
    distinct_vectors = stage(vectors.select("embedding").distinct())
    if load_from is None:
        model = WhiteningModel.fit(distinct_vectors, components)
    else:
        model = WhiteningModel.load(spark, get_latest_export_path(spark, load_from))
    if save_to is not None:
        model.save(spark, save_to)
    whitened = whiten(vectors, model).withColumn(
        "deviation", _squared_distance(model.centre)
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained), F.col("place")).alias("explained"),
        F.lit(identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def document_shards(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    shards: int = 16,
    append: bool = False,
) -> DataFrame:
    """Shard the documents by id, and list each stored row with the shard it would get if one more were added.

    ``size`` is the text's UTF-8 byte length plus one for a separator; a null text counts as empty. With ``append``,
    the documents table is not read: the latest export in ``output`` is expanded to ``shards`` shards, and only the
    reassigned rows are written.
    """
    path = f"{resolve_output_folder(spark, output, 'document_shards')}/shards"
    if append:
        folder = append_shards(spark, get_latest_export_path(spark, path), shards)
    else:
        folder = write_shards(read_corpus_table(spark, data, "documents"), path, shards)
    stored = read_shards(spark, folder)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests = (F.length(text_bytes).cast("bigint") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    manifest = stored.select(
        "doc_id", *digests, F.lit("key").alias("law"), "shard", "slot"
    )
    return assign_shards(manifest, shards + 1, name="grown_shard")


def _squared_distance(centroid: Centroid) -> Column:
    def scaled_diff(value: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.coalesce(value, F.lit(0)), F.lit(centroid.count)), total
        )

    diffs = F.zip_with(
        "embedding",
        F.lit([int(total) for total in centroid.sums]).cast("array<bigint>"),
        scaled_diff,
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def _is_held_out() -> Column:
    """Return whether a document is in the holdout third, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
