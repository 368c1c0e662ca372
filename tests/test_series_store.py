"""Tests for charts over stored time series, and for point tables refreshed by hourly partition."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pytest

from modelyard.monitoring import jobs, sql
from modelyard.monitoring.grid import TimeGrid
from modelyard.monitoring.hardware import GPU_UTILISATION
from modelyard.monitoring.series import to_series
from modelyard.monitoring.store import PointTable, SeriesTable
from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import create_literal_df, read_table
from tests import odd_rows
from tests.odd_rows import BASE_TIME, make_series_samples
from tests.support import assert_rows_equal

BASE_EPOCH_HOUR = int(BASE_TIME.timestamp()) // 3600


def make_minute_grid(start: float, end: float) -> TimeGrid:
    return TimeGrid(
        start=BASE_TIME + timedelta(minutes=start),
        end=BASE_TIME + timedelta(minutes=end),
    )


def filter_to_grid(points, grid: TimeGrid):
    start, end = (bound.replace(tzinfo=None) for bound in (grid.start, grid.end))
    return points.filter((pc.field("step") >= start) & (pc.field("step") < end))


@pytest.fixture(scope="module")
def data(new_dataset):
    hourly_samples = make_series_samples(
        GPU_UTILISATION,
        {"resource_pool": "rare"},
        {3600 * hour - 100: 10.0 * hour for hour in range(-2, 6)},
    )
    return (
        new_dataset()
        .add_given("metric_samples")
        .add("metric_samples", odd_rows.metric_samples() + hourly_samples)
    )


@pytest.fixture(scope="module")
def series(spark, data, new_dataset, tmp_path_factory) -> str:
    """Ingest all samples in two overlapping batches and return the path of the series table."""
    samples = data.table("metric_samples")
    output_dir = str(tmp_path_factory.mktemp("metrics"))
    for batch in (samples[: len(samples) * 2 // 3], samples[len(samples) // 3 :]):
        jobs.metric_ingest(
            spark, new_dataset().add("metric_samples", batch).path, output_dir
        )
    return f"{output_dir}/series"


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.counter_rates, sql.COUNTER_RATES),
        (jobs.api_dashboard_refresh, sql.API_DASHBOARD),
        (jobs.dashboard_variables, sql.SELECTOR_VALUES),
        (jobs.utilisation_percentiles, sql.UTILISATION_PERCENTILES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_charts_from_stored_series_match_sql_over_raw_samples(
    spark, data, series, job, query
):
    assert_rows_equal(job(spark, "unused", series=series), data.sql(query))


def test_one_hour_chart_prunes_to_current_and_previous_partition_without_python_udfs(
    spark, data, series, capsys
):
    chart_df = jobs.cluster_gpu_usage(
        spark, "unused", grid=make_minute_grid(180, 240), series=series
    )
    chart_df.explain("formatted")
    plan = capsys.readouterr().out
    (partition_filters,) = re.findall("PartitionFilters: (.*)", plan)
    assert re.findall(r"[<>]= (\d+)", partition_filters) == [
        str(BASE_EPOCH_HOUR + 2),
        str(BASE_EPOCH_HOUR + 3),
    ]
    assert "In(metric" in plan and "Arrow" not in plan and "Python" not in plan
    assert_rows_equal(
        chart_df, filter_to_grid(data.sql(sql.GPU_USAGE), make_minute_grid(180, 240))
    )


def test_dashboard_time_range_matches_filtered_full_result(spark, data, series, output):
    points_df = jobs.hardware_dashboard_refresh(
        spark, "unused", output, series, grid=make_minute_grid(1.5, 7)
    )
    assert_rows_equal(
        points_df,
        filter_to_grid(data.sql(sql.HARDWARE_DASHBOARD), make_minute_grid(1.5, 7)),
    )
    assert [path.name for path in Path(output, "points/all").glob("*/hour=*")] == [
        f"hour={BASE_EPOCH_HOUR}"
    ]


def test_dashboard_selection_filters_series_and_uses_separate_table(
    spark, series, output
):
    points_df = jobs.hardware_dashboard_refresh(
        spark, "unused", output, series, [""], ["odd"], [], ["t"]
    )
    expected_series = [("pool", ""), ("pool", "*"), ("label", "odd"), ("task", "t")]
    assert_rows_equal(points_df.select("level", "name").distinct(), expected_series)
    assert not Path(output, "points/all").exists()


@pytest.fixture
def readings(spark, new_dataset):
    """Return a factory that builds raw samples for one series from a minute-to-value mapping."""

    def make_samples_df(values_by_minute: dict[int, float]):
        rows = make_series_samples(
            GPU_UTILISATION,
            {"resource_pool": "a"},
            {60 * minute: value for minute, value in values_by_minute.items()},
        )
        return read_table(
            spark, new_dataset().add("metric_samples", rows).path, "metric_samples"
        )

    return make_samples_df


def assert_stored(table: SeriesTable, values_by_minute: dict[int, float]) -> None:
    expected = [
        (BASE_TIME + timedelta(minutes=minute), value)
        for minute, value in values_by_minute.items()
    ]
    assert_rows_equal(table.samples().select("ts", "value"), expected)


def test_compaction_merges_fragmented_partitions_and_accepts_late_samples(
    spark, readings, output
):
    table = SeriesTable(spark, output)
    for values_by_minute in (
        {10: 1.0, 70: 2.0},
        {10: 5.0, 20: 3.0, 80: 4.0},
        {130: 6.0},
    ):
        table.load(readings(values_by_minute))
    assert table.compact(make_minute_grid(0, 60)) == [BASE_EPOCH_HOUR]
    assert table.compact() == [BASE_EPOCH_HOUR + 1] and table.compact() == []
    assert table.read().count() == 3
    assert_stored(table, expected := {10: 5.0, 20: 3.0, 70: 2.0, 80: 4.0, 130: 6.0})

    table.load(readings({10: 0.0, 30: 7.0}))
    assert_stored(table, expected | {30: 7.0})
    assert (
        table.compact() == [BASE_EPOCH_HOUR]
        and len(table.read(make_minute_grid(10, 60)).inputFiles()) == 1
    )
    assert_stored(table, expected | {30: 7.0})
    assert spark.read.parquet(output).count() == 6


def test_read_lists_only_required_hour_partitions(spark, readings, output):
    table = SeriesTable(spark, output)
    with pytest.raises(LookupError):
        table.read()
    table.load(readings({-50: 1.0, 10: 2.0, 70: 3.0, 130: 4.0}))
    listed_partitions = {
        Path(uri).parent.name
        for uri in table.read(make_minute_grid(60, 120)).inputFiles()
    }
    assert listed_partitions == {
        f"hour={BASE_EPOCH_HOUR}",
        f"hour={BASE_EPOCH_HOUR + 1}",
    }
    assert (
        jobs.cluster_gpu_usage(
            spark, "unused", grid=make_minute_grid(600, 660), series=output
        ).count()
        == 0
    )


def test_reading_unindexed_batches_raises_until_load_indexes_them(
    spark, readings, output
):
    to_series(readings({10: 1.0})).write.partitionBy("hour").parquet(
        f"{output}/batch=0"
    )
    table = SeriesTable(spark, output)
    with pytest.raises(LookupError, match="no index"):
        table.read()
    table.load(readings({}))
    assert_stored(table, {10: 1.0})


def test_write_that_fails_after_indexing_is_not_visible(
    spark, readings, output, monkeypatch
):
    table = SeriesTable(spark, output)
    original_publish_text = HadoopDirectory.publish_text
    table.load(readings({10: 1.0}))
    table.load(readings({20: 2.0}))

    def publish_then_fail(*args):
        original_publish_text(*args)
        raise OSError

    with monkeypatch.context() as patch:
        patch.setattr(HadoopDirectory, "publish_text", publish_then_fail)
        for write in (table.compact, lambda: table.load(readings({30: 3.0}))):
            with pytest.raises(OSError):
                write()
    table.load(readings({70: 4.0}))
    assert_stored(table, {10: 1.0, 20: 2.0, 70: 4.0})


def test_compaction_preserves_samples_and_long_window_rates(
    spark, data, new_dataset, output
):
    samples = data.table("metric_samples")
    jobs.metric_ingest(
        spark, new_dataset().add("metric_samples", samples[::2]).path, output
    )
    assert_rows_equal(
        jobs.metric_ingest(spark, data.path, output, compact=True),
        data.sql(sql.MERGED_SAMPLES),
    )
    rates_df = jobs.counter_rates(
        spark, "unused", [7200], make_minute_grid(70, 72), f"{output}/series"
    )
    assert rates_df.count() > 0
    assert_rows_equal(
        rates_df, jobs.counter_rates(spark, data.path, [7200], make_minute_grid(70, 72))
    )


def test_refresh_overwrites_time_range_and_writes_only_affected_partitions(
    spark, output
):
    def make_points(name: str, *minutes: int) -> list[tuple]:
        return [(name, BASE_TIME + timedelta(minutes=minute)) for minute in minutes]

    table = PointTable(spark, output)
    schema = "name string, step timestamp"
    with pytest.raises(LookupError):
        table.read()
    table.refresh(
        create_literal_df(
            spark, make_points("old", -30, 10, 50, 70, 130, 170, 200), schema
        ),
        TimeGrid(),
    )
    table.refresh(
        create_literal_df(spark, make_points("new", 5, 40, 125), schema),
        make_minute_grid(30, 150),
    )
    assert_rows_equal(
        table.read(),
        make_points("old", -30, 10, 170, 200) + make_points("new", 40, 125),
    )
    written_partitions = sorted(
        path.name for path in Path(output, "refresh=1").glob("hour=*")
    )
    assert written_partitions == [
        f"hour={BASE_EPOCH_HOUR}",
        f"hour={BASE_EPOCH_HOUR + 2}",
    ]
    assert len(table.read(make_minute_grid(180, 240)).inputFiles()) == 1
