"""Helpers for adding and aggregating columns using SQL expression strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def assign_without_pushdown(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    The optimizer pushes a filter below a projection by inlining the projected expression, so a parse or
    pattern match would run twice. It cannot push the filter below the generator used here.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the key columns and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*_to_aliased_columns(aggregates))


def aggregate_grouping_sets(
    rows: DataFrame, levels: Sequence[Sequence[str]], /, **aggregates: str
) -> DataFrame:
    """Like ``aggregate_by`` for several grouping sets, finest first, plus a grand total. Keys must not be null.

    Rolled-up keys are null in the output. Spark returns no grand total for empty input, so an all-null row is added,
    which the aggregates must ignore.
    """
    keys = levels[0]
    padded = rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
    totals = padded.groupingSets([*levels, []], *keys).agg(
        *_to_aliased_columns({**aggregates, "_level": "grouping_id()"})
    )
    null_key_count = " + ".join(f"int({key} IS NULL)" for key in keys)
    return totals.filter(f"{null_key_count} = bit_count(_level)").drop("_level")


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]
