"""Data-quality rules: named SQL predicates that rows must satisfy.

A rule that evaluates to NULL counts as failed, so ``price >= 0`` drops a NULL
price. Rules are plain Spark SQL expressions and run inside the scan's
generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def passes(rule: str) -> Column:
    """True when the rule holds; NULL is folded to False."""
    return F.coalesce(F.expr(rule), F.lit(False))


def passes_all(rules: Rules) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & passes(rule)
    return cond


def failed_rules(rules: Rules) -> Column:
    """The names of the rules that a row fails, ascending."""
    return F.array_compact(F.array(*[F.when(~passes(rules[name]), F.lit(name)) for name in sorted(rules)]))


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that satisfy every rule."""
    return df.where(passes_all(rules))


def rule_counts(df: DataFrame, rules: Rules) -> list[Column]:
    """Aggregate columns: rows read, rows failing each rule, rows dropped."""
    cols = [F.count(F.lit(1)).alias("input_rows")]
    cols += [F.count_if(~passes(r)).alias(f"failed__{name}") for name, r in rules.items()]
    cols.append(F.count_if(~passes_all(rules)).alias("dropped_rows"))
    return cols


def rule_report(counts: DataFrame, dataset: str, rules: Rules) -> DataFrame:
    """Turn one row of ``rule_counts`` into one row per rule:
    (dataset, rule, input_rows, failed_rows, dropped_rows)."""
    stack = ", ".join(f"'{name}', `failed__{name}`" for name in rules)
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.expr(f"stack({len(rules)}, {stack}) AS (rule, failed_rows)"),
        F.col("input_rows").cast("bigint").alias("input_rows"),
        F.col("dropped_rows").cast("bigint").alias("dropped_rows"),
    ).select(
        "dataset",
        "rule",
        "input_rows",
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        "dropped_rows",
    )


def rule_metrics(df: DataFrame, dataset: str, rules: Rules) -> DataFrame:
    """Rows read and failing per rule over all of ``df``: one global
    aggregate, combined per task before the final merge."""
    return rule_report(df.agg(*rule_counts(df, rules)), dataset, rules)
