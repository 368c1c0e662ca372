"""Synthetic edge-case rows that several test modules append to the sample tables."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta

from tests.pictures import encode_png, make_noise_image
from tests.support import utc

BASE_TIME = utc(2025, 3, 10, 9)


def make_series_samples(
    metric: str, labels: dict, points: dict, *, job="nodes", instance="odd:1", delay=1.0
) -> list[dict]:
    """Build the sample rows of one time series from a mapping of seconds after ``BASE_TIME`` to values."""
    series_fields = {
        "job": job,
        "instance": instance,
        "metric": metric,
        "labels": list(labels.items()),
    }
    return [
        series_fields
        | {
            "ts": BASE_TIME + timedelta(seconds=offset),
            "value": value,
            "received_at": BASE_TIME + timedelta(seconds=offset + delay),
        }
        for offset, value in points.items()
    ]


def metric_samples() -> list[dict]:
    def make_grpc_counter(metric: str, labels: dict, slope: float) -> list[dict]:
        points = {offset: 100 + slope * offset for offset in range(-100, 200, 20)}
        return make_series_samples(
            f"grpc_server_{metric}",
            {"grpc_type": "unary"} | labels,
            points,
            job="api-server",
        )

    def make_histogram(method: str, slopes: dict) -> list[dict]:
        return [
            row
            for le, slope in slopes.items()
            for row in make_grpc_counter(
                "handling_seconds_bucket", {"grpc_method": method, "le": le}, slope
            )
        ]

    def make_info_series(metric: str, **labels: str) -> list[dict]:
        return make_series_samples(
            metric, labels, {-30: 1.0, 100: 1.0, 130: None}, job="master"
        )

    zero_points = {offset: 0.0 for offset in (-20, 10, 40)}
    empty_pool = {"resource_pool": "zeros"}
    return [
        # Duplicates with reordered labels and conflicting values; minute boundaries; gaps; counter resets; an hour boundary.
        *make_series_samples(
            "odd_total",
            {"a": "1", "b": "2"},
            {-300: 5.0, -60: 9.0, -1e-6: 12.0, 0: 2.0, 1e-6: None, 60: 7.0, 700: 1.0},
        ),
        *make_series_samples(
            "odd_total",
            {"b": "2", "a": "1", "c": "", "d": None},
            {-60: 11.0, 0: math.nan, 700: None, 701: math.nan},
        ),
        *make_series_samples(
            "odd_total",
            {},
            {3540 + 16.5: -4.0, 3540 + 31.5: 3.0, 3599: 8.0, 3601: 9.0, 7300: 1.0},
        ),
        *make_series_samples(
            "odd_gauge", {"a": "x\ny", "a-b": "ü😀", "Z": " "}, {5: 1.5}
        ),
        *make_series_samples("odd_gauge", {"late": "just"}, {0: 1.0}, delay=120),
        *make_series_samples("odd_gauge", {"late": "too"}, {0: 1.0}, delay=120.000001),
        *make_series_samples(
            "grpc_server_handled_total",
            {"grpc_method": "WrongClock"},
            {90_000: 1.0, 90_010: 3.0},
            job="api-server",
            delay=-89_900,
        ),
        *make_histogram("Idle", {"1": 0, "5": 0, "+Inf": 0}),
        *make_histogram("OnlyOpen", {"+Inf": 1}),
        *make_histogram(
            "Sagging", {"1": 0.3, "5": 0.9, "5.0": 0.1, "many": 7, "NaN": 7, "+Inf": 0}
        ),
        *make_histogram("AllSlow", {"1": 0, "5": 0.1, "+Inf": 1}),
        *make_grpc_counter("handled_total", {}, 0),
        *make_grpc_counter("handling_seconds_sum", {"grpc_method": "Uncounted"}, 1),
        *make_grpc_counter("handling_seconds_count", {"grpc_method": "Uncounted"}, 0),
        *make_series_samples("machine_memory_bytes", empty_pool, zero_points),
        *make_series_samples(
            "container_memory_usage_bytes", empty_pool, zero_points | {70: 5.0}
        ),
        *make_series_samples("container_fs_limit_bytes", empty_pool, zero_points),
        *make_series_samples(
            "container_fs_usage_bytes", empty_pool, zero_points | {70: 5.0}
        ),
        *make_series_samples("DCGM_FI_DEV_MEM_COPY_UTIL", empty_pool, zero_points),
        # One GPU scraped from two instances, plus a series that only becomes a duplicate after relabelling.
        *make_series_samples("DCGM_FI_DEV_GPU_UTIL", {"UUID": "g"}, {0: 10.0}),
        *make_series_samples(
            "DCGM_FI_DEV_GPU_UTIL", {"UUID": "g", "gpu_uuid": "stale"}, {0: 30.0}
        ),
        *make_series_samples(
            "DCGM_FI_DEV_GPU_UTIL", {"UUID": "g"}, {0: 20.0}, instance="odd:2"
        ),
        *make_series_samples(
            "container_cpu_usage_seconds_total",
            {"id": "/docker/r"},
            {5: 1.0, 20: 16.0, 35: 31.0},
        ),
        *make_info_series("gpu_uuid_container_id", gpu_uuid="g", container_id="c"),
        *make_info_series("gpu_uuid_container_id", gpu_uuid="g"),
        *make_info_series(
            "container_id_runtime_container_id",
            container_runtime_id="r",
            container_id="c",
        ),
        *make_info_series(
            "container_id_allocation_id", container_id="c", allocation_id="a1"
        ),
        *make_info_series(
            "container_id_allocation_id", container_id="c", allocation_id="a2"
        ),
        *make_info_series(
            "allocation_id_task_id_task_actor",
            allocation_id="a1",
            task_id="t",
            task_actor="/experiments/e/1/2/3",
        ),
        *make_info_series(
            "allocation_id_task_id_task_actor",
            allocation_id="a2",
            task_actor="/experiments/e/1/2/4",
        ),
        *make_info_series("experiment_id_label", experiment_id="e/1", label="Odd"),
        *make_info_series("experiment_id_label", experiment_id="e/1", label="odd"),
    ]


def checkpoint(
    uuid: str | None, value, *, name="loss", section="validation_metrics", **overrides
) -> dict:
    validation = json.dumps({"metrics": {section: {name: value}}})
    return {
        "uuid": uuid,
        "trial_id": 1,
        "hparams": '{"learning_rate": 1}',
        "validation": validation,
    } | overrides


def make_experiment(
    number: int,
    checkpoints: list | None,
    *,
    metric="loss",
    smaller=True,
    minute=0,
    **overrides,
) -> dict:
    ended_at = utc(2025, 3, 1) + timedelta(minutes=minute)
    return {
        "experiment_id": 9_000_000 + number,
        "model_name": "odd",
        "repo": f"repo{number}",
        "commit_id": f"commit{number % 7}",
        "state": "COMPLETED",
        "started_at": ended_at - timedelta(minutes=number % 3),
        "ended_at": ended_at,
        "config": json.dumps(
            {"searcher": {"metric": metric, "smaller_is_better": smaller}}
        ),
        "checkpoints": checkpoints,
    } | overrides


def experiments() -> list[dict]:
    rng = random.Random(1)
    mixed_key_styles_json = '{"metrics": {"validation_metrics": {"other": 1}, "validationMetrics": {"loss": 2}}}'
    # A long fork chain for a single model, with random ``smaller_is_better`` settings and frequent ties.
    fork_chain = [
        make_experiment(
            n,
            [checkpoint(f"u{n}", rng.randint(-5, 25))],
            smaller=rng.random() < 0.5,
            minute=n // 3,
            forked_from=9_000_000 + n - 1,
        )
        for n in range(100, 700)
    ]
    return fork_chain + [
        make_experiment(0, None, forked_from=9_000_000),
        make_experiment(1, [], forked_from=9_000_002),
        make_experiment(
            2,
            [
                None,
                checkpoint(None, 0),
                checkpoint("b", 5),
                checkpoint("a", 5),
                checkpoint("b", 1),
            ],
            forked_from=9_000_001,
        ),
        make_experiment(
            3,
            [
                checkpoint("a", "0.1"),
                checkpoint("b", True),
                checkpoint("c", None),
                checkpoint("d", math.nan),
            ],
        ),
        make_experiment(
            4,
            [checkpoint("a", 1, name="val.a/b", section="validationMetrics")],
            metric="val.a/b",
            repo=None,
            commit_id=None,
        ),
        make_experiment(
            5,
            [checkpoint("a", 1), checkpoint("b", 2, hparams='{"learning_rate": "1"}')],
            smaller="false",
            model_name="Odd",
        ),
        make_experiment(6, [checkpoint("a", 1, name="7")], metric=7),
        make_experiment(
            7, [checkpoint("a", 1)], config='{"searcher": {"metric": "loss"}}}'
        ),
        make_experiment(
            8,
            [
                checkpoint("a", 1, validation=mixed_key_styles_json),
                checkpoint("b", 1, validation=None, hparams=None),
            ],
        ),
        make_experiment(
            9,
            [
                checkpoint("a", 1, trial_id=None),
                checkpoint("b", 1, trial_id=None, reported_at=BASE_TIME),
                checkpoint("c", 1, batches=3),
            ],
        ),
        make_experiment(10, [checkpoint("a", 1)], model_name=None),
        make_experiment(11, [checkpoint("a", 1)], ended_at=None),
    ]


def repo_files() -> list[dict]:
    first_png, second_png = (
        encode_png(make_noise_image(seed, 30, 47, 3)) for seed in (1, 2)
    )
    commits = {
        2: {"/images/a": b"1", "/images/b": b"2", "/x": None},
        5: {"/images/a": b"2", "/images/b": b"1", "/x": b""},
        6: {},
        70_000: {"/images/a": b"1", "/images/b": b"2", "/hotdogs/cat.jpg": first_png},
        70_001: {
            "/images/train/Dog.1.jpg": first_png,
            "/images/train/dog.2.jpg": encode_png(make_noise_image(3, 1, 1, 1)),
            "/images/train/deeper/dog.3.jpg": first_png,
            "/images/train/dog.4.JPG": first_png,
            "/images/eval/hotdog.jpg": encode_png(make_noise_image(4, 500, 241, 3)),
            "/images/eval/cat.1.jpg": second_png,
            "/images/eval/cat.2.jpg": second_png,
            "/images/eval/cat.3.jpg": second_png[:-5],
            "/images/eval/.jpg": None,
        },
    }
    snapshots = [("odd", commit_no, files) for commit_no, files in commits.items()]
    snapshots += [
        ("broken", 0, {"/images/eval/dog.jpg": b""}),
        ("fifty", 0, {f"/f{n}": b"" for n in range(50)}),
    ]
    rows = []
    for repo, commit_no, files in snapshots:
        commit = {
            "repo": repo,
            "commit_no": commit_no,
            "commit_id": f"id{commit_no}",
            "committed_at": BASE_TIME,
        }
        rows.append(commit | {"path": "/", "file_type": "DIR"})
        rows += [
            commit | {"path": path, "file_type": "FILE", "content": content}
            for path, content in files.items()
        ]
    # A directory that replaces a file at the same path.
    return rows + [
        {
            "repo": "odd",
            "commit_no": 6,
            "commit_id": "id6",
            "committed_at": BASE_TIME,
            "path": "/images/a",
            "file_type": "DIR",
        }
    ]


def serving_requests() -> list[dict]:
    image = [[300, -1, 2.0] + [0] * 25] * 28
    bodies_by_task = {
        "flowers": [
            '{"instances": [[1, 2, 3, 4]]} trailing',
            '[{"instances": [[1, 2, 3, 4]]}]',
            '{"instances": [[1, 2, 3, NaN]]}',
            ' {"instances": 1, "instances": [[1, 2.5, 3e0, 4]], "more": {}}\n',
            *(
                {"instances": value}
                for value in (
                    [[1, 2, 3, "4"]],
                    [[1, 2, 3, True]],
                    [[1, 2, 3, 4], None],
                    [[]],
                    [1, 2, 3, 4],
                    "x",
                )
            ),
            {"instances": [[[1], [2], [3], [4]]]},
        ],
        "pets": [
            *(
                {"instances": [{"data": text}]}
                for text in (
                    "",
                    "QQ==",
                    "QQ",
                    "QQ==\n",
                    "Q Q=",
                    "Q===",
                    "-_-_",
                    1234,
                    None,
                )
            ),
            *(
                {"instances": value}
                for value in ([], ["QQ=="], [{"data": "QUJD"}, {}], {"data": "QQ=="})
            ),
        ],
        "digits": [
            {"data": {"ndarray": rows}}
            for rows in (
                image,
                image[1:],
                [[0.5] * 28] * 28,
                [["1"] * 28] * 28,
                [[None] * 28] * 28,
            )
        ],
        "sentiment": [
            {"data": {"ndarray": value}}
            for value in (
                ["A. B! C? D. E."],
                ["A. B! C? D. E. F 😀", 7],
                [""],
                [],
                [None],
                [["A."]],
                "A.",
                {"0": "A."},
            )
        ],
        "unknown": [{"instances": [[1, 2, 3, 4]]}, "{"],
    }
    payloads = [
        (task, body if isinstance(body, str) else json.dumps(body))
        for task, bodies in bodies_by_task.items()
        for body in bodies
    ]
    # Eleven requests with tied values, received exactly at the end of the reference period.
    payloads += [
        (
            "flowers",
            json.dumps({"instances": [[5.0, 3.0, n % 2, -100.0]] * (1 + n % 3)}),
        )
        for n in range(11)
    ]
    version_names = (None, "commit3", "commit", "Commit3")
    rows = [
        {
            "request_id": -n,
            "task": task,
            "model_name": "odd",
            "version_name": version_names[n % 4],
            "received_at": utc(2025, 3, 8),
            "body": text,
        }
        for n, (task, text) in enumerate(payloads, 1)
    ]
    early_rows = [
        rows[n]
        | {
            "request_id": -1000 - n,
            "received_at": utc(2025, 3, 1) + timedelta(minutes=n * 4 - 8),
        }
        for n in range(16)
    ]
    return rows + early_rows + rows[-3:]
