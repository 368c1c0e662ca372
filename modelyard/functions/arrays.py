"""Expressions over array columns: logits, probabilities and padded sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import is_finite


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column so that a downstream filter reads it instead of recomputing it."""
    return F.explode(F.array(value))


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def array_slice(values: Column, start: Column, stop: Column) -> Column:
    """Return ``values[start:stop]``. Use inside lambdas, where ``slice`` would first copy the whole array."""
    return F.transform(index_range(start, stop), lambda index: values[index])


def all_finite(values: Column) -> Column:
    """Return whether the array is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(F.forall(values, is_finite), F.lit(False))


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _shifted_exponentials(logits: Column) -> Column:
    return let(
        F.array_max(logits).cast("double"),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities with a numerically stable softmax that does not overflow."""
    return let(
        _shifted_exponentials(logits),
        lambda exps: let(
            total(exps), lambda exp_sum: F.transform(exps, lambda x: x / exp_sum)
        ),
    )


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return the negative natural log of the softmax probability of ``label``. Finite logits give a finite loss."""
    margin = F.array_max(logits).cast("double") - F.get(logits, label)
    return margin + F.log(total(_shifted_exponentials(logits)))


def pad(values: Column, length: int, pad_value: int | float = 0) -> Column:
    """Right-pad an array to ``length``. Longer arrays are not truncated."""
    return F.concat(values, F.array_repeat(F.lit(pad_value), length - F.size(values)))


def index_to_name(index: Column, names: tuple[str, ...]) -> Column:
    """Return the name at the zero-based ``index``, or null if out of range."""
    return F.get(F.lit(list(names)), index)


def name_to_index(name: Column, names: tuple[str, ...]) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or null if not found."""
    return (F.nullif(F.array_position(F.lit(list(names)), name), F.lit(0)) - 1).cast(
        "int"
    )
