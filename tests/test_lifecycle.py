from __future__ import annotations

import pytest

from modelyard.lifecycle import jobs, sql
from modelyard.lifecycle.checkpoints import RetentionPolicy
from modelyard.lifecycle.registry import ModelRegistry
from tests import odd_rows
from tests.odd_rows import checkpoint, make_experiment
from tests.support import assert_rows_equal, utc, write_files

# Synthetic console logs.
EDGE_CASE_LOGS = {
    "submits/huge": "Created experiment 99999999999999999999\nCreated experiment 9000002",
    "submits/late": b"\xff Created experiment x created experiment 1 Created experiment 0000000000000000009000002b",
    "submits/empty": "",
}


@pytest.fixture(scope="module")
def data(new_dataset):
    return (
        new_dataset()
        .add_given("experiments", "bucket_objects")
        .add("experiments", odd_rows.experiments())
        .add_objects(EDGE_CASE_LOGS)
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.checkpoint_metrics, sql.CHECKPOINT_METRICS),
        (jobs.top_checkpoints, sql.TOP_CHECKPOINTS),
        (jobs.checkpoint_retention, sql.CHECKPOINT_RETENTION),
        (jobs.model_latest_versions, sql.LATEST_VERSIONS),
        (jobs.run_warm_start, sql.WARM_STARTS),
        (jobs.experiment_ancestry, sql.EXPERIMENT_ANCESTRY),
        (jobs.submitted_run_check, sql.SUBMISSION_CHECKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data, job, query):
    assert_rows_equal(job(spark, data.path), data.sql(query))


@pytest.fixture(scope="module")
def first_half(data, new_dataset):
    sorted_experiments = data.table("experiments").sort_by(
        [("ended_at", "ascending"), ("experiment_id", "ascending")]
    )
    return new_dataset().add(
        "experiments", sorted_experiments.slice(0, len(sorted_experiments) // 2)
    )


def test_incremental_registration_matches_full_load(spark, data, first_half, output):
    assert_rows_equal(
        jobs.model_registry_versions(spark, first_half.path, output),
        first_half.sql(sql.MODEL_VERSIONS),
    )
    expected = data.sql(sql.MODEL_VERSIONS)
    assert_rows_equal(jobs.model_registry_versions(spark, data.path, output), expected)

    registry = ModelRegistry(spark, output)
    assert_rows_equal(
        registry.model_info.read().drop("repo"),
        expected.select(["model_name", "version", "version_name"]),
    )
    assert registry.find_version("odd")["experiment_id"] == 9_000_699
    assert registry.find_version("odd", "commit2")["experiment_id"] == 9_000_002
    with pytest.raises(LookupError, match="no version named 'commit'"):
        registry.find_version("odd", "commit")


def test_promotion_gate_recovers_from_failure_between_decision_and_registration(
    spark, data, first_half, output, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "_add_promoted_versions", raise_interrupted)
        jobs.promotion_gate(spark, first_half.path, output)
    assert_rows_equal(
        jobs.promotion_gate(spark, data.path, output), data.sql(sql.PROMOTION_DECISIONS)
    )

    registry = ModelRegistry(spark, output)
    promoted = data.sql(
        f"SELECT model_name, version, experiment_id FROM ({sql.PROMOTION_DECISIONS}) WHERE decision = 'yes'"
    )
    assert_rows_equal(registry.listing().select(*promoted.column_names), promoted)


def test_retention_counts_are_configurable(spark, new_dataset):
    checkpoints = [
        checkpoint(f"{trial}{n}", 10 * trial + n, trial_id=trial, batches=n)
        for trial in (1, 2)
        for n in range(6)
    ]
    data = new_dataset().add("experiments", [make_experiment(0, checkpoints)])
    retention_df = jobs.checkpoint_retention(
        spark,
        data.path,
        RetentionPolicy(experiment_best=3, trial_best=0, trial_latest=2),
    )
    assert {row.uuid for row in retention_df.filter("keep").collect()} == {
        "10",
        "11",
        "12",
        "14",
        "15",
        "24",
        "25",
    }


def test_checks_submissions_against_leaderboard_file(spark, data, tmp_path):
    root = write_files(
        tmp_path, {"top.csv": b"experiment_id,uuid,trial_id,metric\n9000002,a,1,0.75\n"}
    )
    checks_df = jobs.submitted_run_check(
        spark, data.path, metric_to_beat=0.5, leaderboard=f"{root}/top.csv"
    )
    assert_rows_equal(
        checks_df.filter("passed"),
        [("submits/late", 9_000_002, "COMPLETED", 0.75, True)],
    )


def test_warm_start_uses_latest_version_available_at_start_time(spark, new_dataset):
    def make_run(
        experiment_id: int, start_hour: int, end_hour: int, **overrides
    ) -> dict:
        timestamps = {
            "started_at": utc(2025, 3, 1, start_hour),
            "ended_at": utc(2025, 3, 1, end_hour),
        }
        return make_experiment(
            0,
            [checkpoint(f"c{experiment_id}", 1.0)],
            experiment_id=experiment_id,
            **timestamps,
            **overrides,
        )

    # Run 2 starts before run 1 ends, and run 3 fails, so it produces no model version.
    data = new_dataset().add(
        "experiments",
        [
            make_run(1, 0, 2),
            make_run(2, 1, 4),
            make_run(3, 2, 5, state="ERROR"),
            make_run(4, 6, 7),
        ],
    )
    warm_starts_df = jobs.run_warm_start(spark, data.path).drop("model_name", "labels")
    continued_runs = [(3, "continue", 1, 1, "c1"), (4, "continue", 2, 2, "c2")]
    assert_rows_equal(
        warm_starts_df,
        [(1, "new", None, None, None), (2, "new", None, None, None), *continued_runs],
    )


def test_retention_keeps_best_and_latest_checkpoint_per_trial(spark, new_dataset):
    reports = [
        ("a", 1, 0.5),
        ("b", 1, 0.2),
        ("c", 1, 0.2),
        ("d", 1, 0.9),
        ("e", 2, None),
    ]
    checkpoints = [
        checkpoint(uuid, loss, trial_id=trial, reported_at=utc(2025, 3, 1, hour))
        for hour, (uuid, trial, loss) in enumerate(reports)
    ]
    retention_df = jobs.checkpoint_retention(
        spark, new_dataset().add("experiments", [make_experiment(0, checkpoints)]).path
    )
    retained_df = retention_df.filter("keep").select(
        "uuid", "trial_best", "trial_latest"
    )
    assert_rows_equal(
        retained_df, [("b", True, False), ("d", False, True), ("e", False, True)]
    )
