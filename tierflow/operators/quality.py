"""Data-quality rules: named row predicates that drop rows or stop a load.

A row passes a rule only when its predicate is TRUE; NULL is a violation.
Fail rules are counted on every row of the batch, including rows a drop rule
removes, and they are counted in one aggregate pass before anything is
written, so a failing load leaves every table as it was. (A `raise_error`
inside the plan is not enough: the optimizer can prune it or skip its rows.)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class Expectation:
    """A named rule on output columns with the action taken on violation.

    The predicate is SQL text (resolved when the rule is applied) or a Column.
    """

    name: str
    predicate: str | Column
    action: str = DROP

    def passes(self) -> Column:
        pred = F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate
        return F.coalesce(pred, F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is broken; carries the violation counts."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        detail = ", ".join(f"{k}: {v} rows" for k, v in violations.items())
        super().__init__(f"expectation failed ({detail})")


def violation_counts(df: DataFrame, rules: Sequence[Expectation]) -> dict[str, int]:
    """Count violations of every rule in one aggregate over `df`."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(~r.passes()).alias(f"r{i}") for i, r in enumerate(rules)]).first()
    return {r.name: int(row[f"r{i}"]) for i, r in enumerate(rules)}


def check_fail_rules(df: DataFrame, rules: Sequence[Expectation]) -> None:
    """Raise ExpectationFailed if any fail rule is broken by any row of `df`."""
    fails = [r for r in rules if r.action == FAIL]
    counts = violation_counts(df, fails)
    broken = {k: v for k, v in counts.items() if v}
    if broken:
        raise ExpectationFailed(broken)


def apply_drop_rules(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Keep the rows that pass every drop rule."""
    kept = df
    for r in rules:
        if r.action == DROP:
            kept = kept.where(r.passes())
    return kept


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Check fail rules on all rows (an action), then return the rows that pass the drop rules."""
    check_fail_rules(df, rules)
    return apply_drop_rules(df, rules)


def rule_tally(df: DataFrame, group: str, rules: Sequence[Expectation]) -> DataFrame:
    """Per value of `group` and rule: rows checked, violations and whether it passed.

    One grouped aggregate computes every rule at once; the result is unpivoted
    so each group gets one row per rule, even when it has no violation.
    """
    aggs = [F.count(F.lit(1)).alias("checked")]
    aggs += [F.count_if(~r.passes()).alias(f"v{i}") for i, r in enumerate(rules)]
    per_group = df.groupBy(group).agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"v{i}").alias("violations")) for i, r in enumerate(rules)])
    )
    return (
        per_group.select(group, "checked", stacked.alias("r"))
        .select(group, "r.rule", F.col("checked").cast("bigint").alias("checked"), F.col("r.violations").cast("bigint").alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def load_checks(checks: Sequence[tuple[str, Column, Column]], df: DataFrame) -> DataFrame:
    """Evaluate (name, matched count expression, pass condition) checks in one pass.

    `matched` is an aggregate expression over `df`; the pass condition may refer
    to it by the name `matched`. Failed checks are reported, not raised.
    """
    row = df.agg(*[m.alias(f"m{i}") for i, (_, m, _) in enumerate(checks)])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"m{i}").cast("bigint").alias("matched")) for i, (n, _, _) in enumerate(checks)]))
    out = row.select(stacked.alias("c")).select("c.check", "c.matched")
    cond = None
    for n, _, ok in checks:
        branch = F.when(F.col("check") == n, ok)
        cond = branch if cond is None else cond.when(F.col("check") == n, ok)
    return out.withColumn("passed", F.coalesce(cond, F.lit(False)))


def check_report(counts: Sequence[tuple[str, DataFrame]], passes: dict[str, Column]) -> DataFrame:
    """Checks measured on several tables: each (name, one-row frame with `matched`) becomes a row.

    `passes` maps a check name to its condition on `matched`; failed checks
    are reported, not raised.
    """
    rows = None
    for name, df in counts:
        r = df.select(F.lit(name).alias("check"), F.col("matched").cast("bigint").alias("matched"))
        rows = r if rows is None else rows.unionByName(r)
    cond = None
    for name, ok in passes.items():
        cond = F.when(F.col("check") == name, ok) if cond is None else cond.when(F.col("check") == name, ok)
    return rows.withColumn("passed", F.coalesce(cond, F.lit(False)))


def geo_outliers(df: DataFrame, lat: str, lon: str, lat_range: tuple[float, float], lon_range: tuple[float, float]) -> DataFrame:
    """Rows whose coordinates are missing (NULL or NaN) or outside a box, with a reason.

    Bounds are inclusive. Rows inside the box are left out.
    """
    la, lo = F.col(lat), F.col(lon)
    missing = la.isNull() | lo.isNull() | F.isnan(la) | F.isnan(lo)
    inside = la.between(*lat_range) & lo.between(*lon_range)
    reason = F.when(missing, F.lit("missing")).when(~inside, F.lit("outside"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
