"""Data tests declared as data: a list of rules, evaluated with one aggregate per table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``test`` on ``column`` of the table ``model``.

    ``not_null`` counts rows with NULL, ``unique`` values seen more than once, ``accepted`` rows with a value outside
    ``values`` and ``non_negative`` rows below 0; NULL passes the last three. ``where`` restricts the rows beforehand.
    Up to ``warn_above`` failures pass, up to ``error_above`` they are a warning.
    """

    model: str
    column: str
    test: str
    values: tuple = ()
    where: str | None = None
    warn_above: int = 0
    error_above: int = 0


ROW_TESTS: dict[str, Callable[[Column, Rule], Column]] = {
    "not_null": lambda c, rule: c.isNull(),
    "accepted": lambda c, rule: ~c.isin(*rule.values),
    "non_negative": lambda c, rule: c < 0,
}


def _failures(table: DataFrame, rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    """(``n``, ``failures``) for the numbered rules of one table.

    Rows are grouped by the first column that must be unique, which answers the row tests in the same pass; a further such
    column takes a pass of its own.
    """
    unique = list(dict.fromkeys(r.column for _, r in rules if r.test == "unique"))
    parts = []
    for column in unique or [None]:
        first = not parts
        taken = [(n, r) for n, r in rules if r.column == column or r.test != "unique"]
        taken = [(n, r) for n, r in taken if first or r.test == "unique"]
        chosen = lambda r: F.expr(r.where) if r.where else F.lit(True)
        hit = lambda r: chosen(r) if r.test == "unique" else chosen(r) & ROW_TESTS[r.test](F.col(r.column), r)
        groups = table.groupBy(*([F.col(column).alias("_value")] if column else [])).agg(
            *[F.count_if(hit(r)).alias(f"_{n}") for n, r in taken]
        )
        total = lambda n, r: F.count_if((F.col(f"_{n}") > 1) & F.col("_value").isNotNull()) if r.test == "unique" else F.coalesce(F.sum(f"_{n}"), F.lit(0))
        row = groups.agg(*[total(n, r).alias(f"_{n}") for n, r in taken])
        parts.append(row.select(F.inline(F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"_{n}").alias("failures")) for n, _ in taken]))))
    return reduce(DataFrame.unionByName, parts)


def run_rules(rules: Sequence[Rule], table: Callable[[str], DataFrame]) -> DataFrame:
    """One row per rule: ``model``, ``column_name``, ``test``, ``failures`` and ``status`` (pass, warn or error).

    ``table`` gives a model's rows by its name; it is asked only for models that have rules.
    """
    if not rules:
        raise ValueError("no rules given")
    unknown = {r.test for r in rules} - {"unique", *ROW_TESTS}
    if unknown:
        raise ValueError(f"unknown tests: {', '.join(sorted(unknown))}")
    numbered = list(enumerate(rules))
    models = dict.fromkeys(r.model for r in rules)
    found = reduce(DataFrame.unionByName, [_failures(table(m), [(n, r) for n, r in numbered if r.model == m]) for m in models])
    listed = found.sparkSession.createDataFrame(
        [(n, r.model, r.column, r.test, r.warn_above, r.error_above) for n, r in numbered],
        "n int, model string, column_name string, test string, warn_above long, error_above long",
    )
    status = F.when(F.col("failures") > F.col("error_above"), "error").when(F.col("failures") > F.col("warn_above"), "warn").otherwise("pass")
    return F.broadcast(listed).join(found, "n").select("model", "column_name", "test", "failures", status.alias("status"))
