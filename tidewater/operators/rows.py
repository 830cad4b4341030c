"""Row-wise operators: projection, chained filters, conditional explode, routing, key co-location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row out per row in: the given columns."""
    return df.select(*cols)


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows passing every predicate in turn; a null predicate value rejects the row."""
    for p in predicates:
        df = df.where(p)
    return df


def conditional_explode(
    df: DataFrame,
    cases: Sequence[tuple[Column, Sequence[Column]]],
    keep: Sequence[str],
    pos_col: str = "pos",
    text_col: str = "text",
) -> DataFrame:
    """Emit zero or more strings per row: the values of the first case whose condition holds.

    Each value is rendered as decimal text, ``null`` for a missing value.
    Rows matching no case emit nothing. Returns ``keep`` columns plus
    ``pos`` (0-based) and ``text``.
    """
    chooser = None
    for cond, values in cases:
        arr = F.array(*[F.coalesce(v.cast("string"), F.lit("null")) for v in values])
        chooser = F.when(cond, arr) if chooser is None else chooser.when(cond, arr)
    chooser = chooser.otherwise(F.array().cast("array<string>"))
    return df.select(*keep, F.posexplode(chooser).alias(pos_col, text_col))


def route_column(rules: Sequence[tuple[str, Column]], default: str = "main") -> Column:
    """The name of the first rule whose condition holds, else ``default``."""
    out = None
    for name, cond in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def route_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "main", col: str = "route") -> DataFrame:
    """Tag every row with exactly one route: first matching rule wins, others go to ``default``.

    Writing the result with ``partitionBy(col)`` sends each route to its own
    folder in one pass over the input.
    """
    return df.select(route_column(rules, default).alias(col), *df.columns)


def id_rules(pairs: Sequence[tuple[str, str]], id_col: str = "id") -> list[tuple[str, Column]]:
    """Routing rules that match a sensor id exactly (case-sensitive, untrimmed)."""
    return [(name, F.col(id_col) == F.lit(value)) for name, value in pairs]


def partition_by_key(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Co-locate rows with equal keys in one partition; the rows are unchanged."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)
