"""Helpers for building test datasets and comparing results."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class Dataset:
    """A test data directory. Each table is a directory of files, so streams pick up every append as a new file."""

    def __init__(self, source_dir: Path, data_dir: Path):
        self._given, self._folder = source_dir, data_dir
        self.path = str(data_dir)

    def add(self, name: str, rows: Sequence[dict] | pa.Table) -> Dataset:
        """Append rows to a table as a new Parquet file; omitted columns are null."""
        schema = pq.read_schema(self._given / f"{name}.parquet").remove_metadata()
        table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(list(rows), schema)
        )
        table_dir = self._folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
        return self

    def add_given(self, *names: str) -> Dataset:
        for name in names:
            self.add(name, pq.read_table(self._given / f"{name}.parquet"))
        return self

    def add_objects(self, contents: dict[str, bytes | str]) -> Dataset:
        encoded = {
            key: value.encode() if isinstance(value, str) else value
            for key, value in contents.items()
        }
        rows = [
            {"object_key": key, "content": value, "modified_at": utc(2025, 1, 1)}
            for key, value in encoded.items()
        ]
        return self.add("bucket_objects", rows)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self._folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def objects(self) -> dict[str, bytes]:
        return dict(
            sorted(
                (row["object_key"], row["content"])
                for row in self.rows("bucket_objects")
            )
        )

    def weights(self, model: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the bias and weights of a stored model."""
        rows = sorted(
            (row["feature_no"], row["weights"])
            for row in self.rows("model_weights")
            if row["model"] == model
        )
        return np.array(rows[0][1]), np.array([weights for _, weights in rows[1:]])

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_dir in self._folder.glob("*.parquet"):
                connection.execute(
                    f"CREATE VIEW {table_dir.stem} AS FROM '{table_dir}/*.parquet'"
                )
            return connection.sql(query).to_arrow_table()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def group_by_key(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def softmax(logits: Sequence[float]) -> np.ndarray:
    exp_logits = np.exp(np.asarray(logits, float) - max(logits))
    return exp_logits / exp_logits.sum()


def parse_json_object(text: bytes | str | None) -> dict | None:
    """Parse strict JSON, returning None if the text is invalid or is not an object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text.decode() if isinstance(text, bytes) else text or "",
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(value: object) -> bool:
    return type(value) in (int, float)


def get_latest_export_dir(export_path: str) -> str:
    """Return the latest version directory under an export path."""
    return str(max(Path(export_path).glob("v*")))


def read_json_lines(export_path: str) -> list[dict]:
    files = sorted(Path(get_latest_export_dir(export_path)).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [_normalize_value(tuple(row)) for row in rows]


def assert_rows_equal(
    actual, expected, *, relative: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that two non-empty results are equal, ignoring row order and comparing floats within a tolerance."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual, expected = (
        sorted(to_tuples(rows), key=_order) for rows in (actual, expected)
    )
    assert expected, "the test expects nothing"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, relative, absolute
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _contains_floats(value) -> bool:
    return (
        any(map(_contains_floats, value))
        if isinstance(value, tuple)
        else isinstance(value, float)
    )


def _order(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not _contains_floats(value)]), repr(row)


def _is_close(actual, expected, relative: float, absolute: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, relative, absolute) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=relative, abs_tol=absolute) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
