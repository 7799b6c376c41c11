"""Data-quality checks that return the offending rows instead of raising.

Each check is one declarative plan, usually a single scan and at most one
shuffle, so it runs on full tables.  :func:`require_empty` turns a check into
a gate that stops a job before it publishes bad output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.time import epoch_seconds


class QualityError(RuntimeError):
    """Raised when a gate finds violations; the message lists a sample."""


def require_empty(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Raise :class:`QualityError` if ``violations`` has any row."""
    found = violations.take(sample)
    if found:
        raise QualityError(f"{what}: {found}")


def require_all_empty(checks: dict[str, DataFrame], sample: int = 5) -> None:
    """Run several checks as one query; raise :class:`QualityError` naming those that fail.

    Each check's rows are reduced to its name and a text rendering of the row,
    and the checks are unioned, so one job evaluates them all.
    """
    parts = [df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in checks.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = union.take(sample)
    if found:
        failed = sorted({r.check for r in found})
        raise QualityError(f"{', '.join(failed)}: {[r.row for r in found]}")


def profile_columns(df: DataFrame, columns: list[str], time_columns: tuple[str, ...] = ()) -> DataFrame:
    """Minimum, maximum, mean and NULL count per column, in one scan.

    Time columns are measured in epoch seconds of their wall-clock value and
    the others as doubles.  Statistics of an all-NULL column are NULL.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        v = epoch_seconds(c) if c in time_columns else F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__avg"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__min").cast("double").alias("min_value"),
                              F.col(f"{c}__max").cast("double").alias("max_value"),
                              F.col(f"{c}__avg").cast("double").alias("mean_value"),
                              F.col(f"{c}__nulls").cast("long").alias("null_count"),
                              F.col("__rows").cast("long").alias("row_count"))
                     for c in columns])
    return wide.select(F.inline(rows))


def duplicate_rows(df: DataFrame, columns: list[str] | None = None, out: str = "copies") -> DataFrame:
    """Distinct rows (over ``columns``) that occur more than once, with their count.

    Grouping treats NULLs as equal, so rows that differ only in being NULL in
    the same place are copies.
    """
    cols = columns or df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
              .where(F.col(out) > 1))


def rule_violations(df: DataFrame, keys: list[str], rules: dict[str, Column],
                    null_rule: str | None = None) -> DataFrame:
    """One row per (key, rule name) for each rule a row breaks, in one scan.

    A rule holds unless its test is FALSE: an unknown (NULL) result passes.
    ``null_rule`` names an extra rule broken by any NULL column.
    """
    checks = [F.when(~F.coalesce(test, F.lit(True)), F.lit(name)) for name, test in rules.items()]
    if null_rule:
        any_null = F.lit(False)
        for c in df.columns:
            any_null = any_null | F.col(c).isNull()
        checks.append(F.when(any_null, F.lit(null_rule)))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(*keys, F.explode(broken).alias("rule"))


def repeated_keys(df: DataFrame, keys: list[str], out: str = "rows") -> DataFrame:
    """Key values held by more than one row (a unique-key check)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL key has no row in ``parent`` (a foreign-key check)."""
    pk = parent_key or child_key
    parents = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
                 .join(parents, F.col(child_key) == F.col("__pk"), "left_anti"))


def tile_balance(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Rows per (metric, score) and whether each metric's tiles differ by at most one."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("int").alias("score"))
                      for m in metrics])
    counts = (df.select(F.inline(pairs)).groupBy("metric", "score")
                .agg(F.count(F.lit(1)).alias("users")))
    # At most tiles-per-metric rows per metric: a tiny window.
    per_metric = Window.partitionBy("metric")
    return counts.withColumn(
        "balanced", (F.max("users").over(per_metric) - F.min("users").over(per_metric)) <= 1)


def set_difference(left: DataFrame, right: DataFrame, side_col: str = "side",
                   left_label: str = "left_only", right_label: str = "right_only") -> DataFrame:
    """Distinct rows found on one side only, labelled by side (NULLs compare equal)."""
    only_left = left.subtract(right).withColumn(side_col, F.lit(left_label))
    only_right = right.subtract(left).withColumn(side_col, F.lit(right_label))
    out = only_left.unionByName(only_right)
    return out.select(side_col, *[c for c in out.columns if c != side_col])
