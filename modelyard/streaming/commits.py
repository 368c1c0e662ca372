"""Trigger one run per incoming commit, on the files that the commit changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import running_sum, with_running_aggregates
from modelyard.plans.staging import stage
from modelyard.sources.tables import BATCH_BYTES
from modelyard.streaming.ordered import OrderedJob, Slice
from modelyard.streaming.state import reduce_by_key
from modelyard.versioning.commits import (
    COMMIT_KEY,
    find_changed_files,
    compute_digests,
    label_from_path,
    join_file_contents,
)

NUM_LISTING_BUCKETS = 1024
# Sentinel bucket with no paths. Every commit updates it, so it tracks the repo's head commit.
_HEAD_BUCKET = -1
_LISTING_TYPE = (
    "array<struct<path: string, size: bigint, md5: string, checksum: bigint>>"
)


class CommitRunsJob(OrderedJob):
    """Writes each commit's changed files to the ``run_files`` table and records its run in ``ledger``.

    The state stores each repo's run count and the digests of its latest file listing. Listings are hashed by path
    into ``parts`` buckets; this number must not change for a given output directory. The job fails if a commit
    arrives after a later commit of the same repo has been processed.
    """

    order = "commit_no"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        slice_bytes: int = BATCH_BYTES,
        parts: int = NUM_LISTING_BUCKETS,
    ):
        super().__init__(spark, output_dir, slice_bytes)
        self.run_files, self.ledger = self.table("run_files"), self.table("ledger")
        self._listings = self.state(
            "listings", reduce_by_key(["repo", "part"], _keep_latest_listing)
        )
        self._runs = self.state("runs", reduce_by_key(["repo"], _merge_run_counts))
        self._parts = parts

    def process(self, batch_slice: Slice) -> None:
        digests = stage(compute_digests(batch_slice.rows))
        commits = stage(digests.select(*COMMIT_KEY).distinct())
        all_changes = find_changed_files(
            digests.unionByName(self._swap_heads(digests, commits, batch_slice.number))
        )
        changes = stage(join_lookup(all_changes, commits, COMMIT_KEY, "left_semi"))
        summaries = stage(_summarize_commits(commits, changes))
        new_run_counts = summaries.groupBy("repo").agg(
            F.count_if(F.col("status") == "run").alias("runs")
        )

        self.run_files.write(
            join_file_contents(changes, batch_slice.rows).sortWithinPartitions(
                *COMMIT_KEY
            ),
            batch_slice.number,
        )
        self.ledger.write(
            _assign_run_numbers(
                summaries, self._runs.ask(new_run_counts, batch_slice.number)
            ),
            batch_slice.number,
        )

    def _swap_heads(
        self, digests: DataFrame, commits: DataFrame, slice_number: int
    ) -> DataFrame:
        """Store each repo's latest incoming listing in the state and return the files of the previous listing.

        Only buckets containing paths from the new commits are read and updated. The others keep an older commit
        number, which tells later slices that their files were deleted.
        """
        commit_ranges = commits.groupBy("repo").agg(
            F.min("commit_no").alias("first_no"), F.max("commit_no").alias("last_no")
        )
        files = join_lookup(
            digests.filter(F.col("md5").isNotNull()), commit_ranges, ["repo"]
        )
        latest_entry = F.when(
            F.col("commit_no") == F.col("last_no"),
            F.struct("path", "size", "md5", "checksum"),
        )
        bucket = F.pmod(F.xxhash64("path"), F.lit(self._parts))
        listings = files.groupBy("repo", bucket, "last_no").agg(
            F.to_json(F.collect_list(latest_entry))
        )
        updates = listings.union(
            commit_ranges.select("repo", F.lit(_HEAD_BUCKET), "last_no", F.lit("[]"))
        )
        previous_state = self._listings.ask(
            updates.toDF("repo", "part", "commit_no", "listing"), slice_number
        )

        heads = previous_state.filter(F.col("part") == _HEAD_BUCKET).select(*COMMIT_KEY)
        late_commit = (
            heads.join(commit_ranges, "repo")
            .filter(F.col("first_no") <= F.col("commit_no"))
            .first()
        )
        if late_commit is not None:
            raise ValueError(
                f"commit {late_commit.first_no} of {late_commit.repo} arrived after its commit {late_commit.commit_no}"
            )
        return join_lookup(previous_state, heads, COMMIT_KEY, "left_semi").select(
            *COMMIT_KEY, F.inline(F.from_json("listing", _LISTING_TYPE))
        )


def _keep_latest_listing(state: dict, update: dict) -> dict:
    return update if update["commit_no"] > state["commit_no"] else state


def _merge_run_counts(state: dict, update: dict) -> dict:
    return {"runs": state["runs"] + update["runs"]}


def _summarize_commits(commits: DataFrame, changes: DataFrame) -> DataFrame:
    change_stats = changes.groupBy(*COMMIT_KEY).agg(
        F.count("*").alias("changed_files"),
        F.sum("size").alias("changed_bytes"),
        F.count_if(label_from_path() == 0).alias("dogs"),
        F.count_if(label_from_path() == 1).alias("cats"),
    )
    status = F.when(F.col("changed_files") > 0, "run").otherwise("no_data")
    return (
        commits.join(change_stats, list(COMMIT_KEY), "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _assign_run_numbers(
    summaries: DataFrame, previous_run_counts: DataFrame
) -> DataFrame:
    is_run = F.col("status") == "run"
    running_counts = with_running_aggregates(
        summaries, ["repo"], "commit_no", new_runs=running_sum(is_run.cast("int"))
    )
    run_no = F.when(is_run, F.coalesce("runs", F.lit(0)) + F.col("new_runs")).cast(
        "int"
    )
    return join_lookup(running_counts, previous_run_counts, ["repo"], "left").select(
        *summaries.columns, run_no.alias("run_no")
    )
