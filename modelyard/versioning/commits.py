"""Operations on data repo commits, given as full file listings (repo, commit_no, path, file_type, content).

File contents are hashed during the scan, so comparing commits never shuffles file bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import running_max, with_running_aggregates
from modelyard.operators.sampling import split_exactly
from modelyard.plans.sizing import broadcast_if_small, join_few

COMMIT_KEY = ("repo", "commit_no")
FILE = (*COMMIT_KEY, "path")
TRAIN_PERCENT = 81


def is_file() -> Column:
    return F.col("file_type") == "FILE"


def _content_or_empty() -> Column:
    return F.coalesce("content", F.lit(b""))


def label_from_path() -> Column:
    """Return 0 (dog) if 'dog' occurs anywhere in the path, including folder names, else 1 (cat)."""
    return (~F.col("path").contains("dog")).cast("int")


def compute_digests(listings_df: DataFrame) -> DataFrame:
    """Replace each file's content with its size, md5 and checksum. All three are null for folders."""
    # The second hash distinguishes files crafted to produce an MD5 collision.
    digest_exprs = {
        "size": F.length(_content_or_empty()).cast("bigint"),
        "md5": F.md5(_content_or_empty()),
        "checksum": F.xxhash64(_content_or_empty()),
    }
    return listings_df.select(
        *FILE,
        *[F.when(is_file(), expr).alias(name) for name, expr in digest_exprs.items()],
    )


def filter_latest_commits(listings_df: DataFrame) -> DataFrame:
    """Return the rows of each repo's latest commit. Contents are shuffled only if there are too many repos to broadcast."""
    latest_commits_df = listings_df.groupBy("repo").agg(
        F.max("commit_no").alias("commit_no")
    )
    return join_lookup(
        listings_df, broadcast_if_small(latest_commits_df), COMMIT_KEY, "left_semi"
    )


def find_changed_files(digests_df: DataFrame) -> DataFrame:
    """Return the files each commit added or modified since the previous one, given ``compute_digests`` output."""
    commits_df = digests_df.select(*COMMIT_KEY).distinct()
    with_previous_df = with_running_aggregates(
        commits_df,
        ["repo"],
        "commit_no",
        previous=running_max(F.col("commit_no"), inclusive=False),
    )
    next_commits_df = with_previous_df.select(
        "repo",
        F.col("previous").alias("commit_no"),
        F.col("commit_no").alias("next_no"),
    )
    files_df = join_lookup(
        digests_df, broadcast_if_small(next_commits_df), COMMIT_KEY, "left"
    )

    # Each entry is the new side of its own commit's diff and the old side of the next, so groups have at most two rows.
    diff_sides_df = files_df.withColumn(
        "compared_in", F.explode(F.array_compact(F.array("commit_no", "next_no")))
    )
    is_new = F.col("compared_in") == F.col("commit_no")
    digest = F.struct("size", "md5", "checksum")
    digest_pairs_df = diff_sides_df.groupBy("repo", F.col("compared_in"), "path").agg(
        F.max(F.when(is_new, digest)).alias("new"),
        F.max(F.when(~is_new, digest)).alias("old"),
    )
    change_type = (
        F.when(F.col("old.md5").isNull(), "added").otherwise("modified").alias("change")
    )
    changed_df = digest_pairs_df.filter(
        F.col("new.md5").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    )
    return changed_df.select(
        "repo",
        F.col("compared_in").alias("commit_no"),
        "path",
        change_type,
        "new.size",
        "new.md5",
    )


def build_training_sets(changes_df: DataFrame, seed: int = 0) -> DataFrame:
    """Label each commit's changed files and assign exactly 81% (rounded half to even) to 'train', the rest to 'val'."""

    def train_size(file_count: Column) -> Column:
        return F.bround(file_count.cast("decimal(20,0)") * TRAIN_PERCENT / 100).cast(
            "bigint"
        )

    split_df = split_exactly(
        changes_df.select(*FILE),
        COMMIT_KEY,
        ["path"],
        sizes=lambda file_count: {"train": train_size(file_count)},
        rest="val",
        seed=seed,
    )
    file_count = F.col("group_size")
    return split_df.select(
        *FILE,
        label_from_path().alias("label"),
        file_count.alias("files"),
        train_size(file_count).alias("train_size"),
        "subset",
    )


def join_file_contents(files_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Join ``commit_id`` and ``content`` to ``files_df`` on ``FILE_KEY``, without shuffling other files' contents."""
    return join_few(listings_df.select(*FILE, "commit_id", "content"), files_df, FILE)


def compute_fingerprints(listings_df: DataFrame, folder: str = "/images/") -> DataFrame:
    """Compute one fingerprint per commit from the paths and contents of the files under ``folder``.

    Four integers are taken from each file's SHA-256 and summed across files. The sums are order-independent
    and partially aggregated before the shuffle, so no task has to gather a commit's whole listing.
    """
    is_file_in_folder = is_file() & F.col("path").startswith(folder)
    file_hash = F.sha2(F.concat(F.sha2(_content_or_empty(), 256), F.col("path")), 256)
    hashed_df = listings_df.select(
        *COMMIT_KEY,
        F.when(is_file_in_folder, F.length(_content_or_empty())).alias("size"),
        F.when(is_file_in_folder, file_hash).alias("hash"),
    )
    hash_sums = [
        F.sum(F.conv(F.substring("hash", start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16, 31, 46)
    ]
    return hashed_df.groupBy(*COMMIT_KEY).agg(
        F.count("hash").alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
        F.concat(
            F.md5(
                F.concat_ws(",", *[hash_sum.cast("string") for hash_sum in hash_sums])
            ),
            F.lit(".dir"),
        ).alias("fingerprint"),
    )
