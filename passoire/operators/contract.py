"""The clean table's contract: a unique non-NULL key and declared text widths.

Parquet tables do not enforce keys or widths, so these checks run before every
write.  Widths count Unicode characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passoire.schema import CONTRACT_RULES

# Rules checked on one row alone (every rule but the repeated key).
ROW_RULES = tuple((r, c, w) for r, c, w in CONTRACT_RULES if r != "cle_repetee")


def rule_broken(rule: str, column: str, width: int | None) -> Column:
    """True when the row breaks the rule; never NULL."""
    if width is None:
        return F.col(column).isNull()
    return F.coalesce(F.length(F.col(column)) > F.lit(width), F.lit(False))


def broken_rules(df: DataFrame) -> Column:
    """Names of the row rules a row breaks, in rule order; empty when none."""
    return F.array_compact(F.array(*[F.when(rule_broken(r, c, w), F.lit(r)) for r, c, w in ROW_RULES]))


def violation_counts(staging: DataFrame, key: str = "numero_dpe", existing: DataFrame | None = None) -> DataFrame:
    """One row per rule with the number of staging rows breaking it.

    The repeated-key rule needs a count per key, so rows are first grouped by
    key with every other rule summed in the same pass; the map-side partial
    aggregate keeps a hot key from crowding one task.  With ``existing`` (a
    table already holding keys) a ninth rule, ``cle_existante``, counts the
    rows whose key is already there.
    """
    per_key = staging.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(rule_broken(r, c, w)).alias(r) for r, c, w in ROW_RULES],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r, _, _ in ROW_RULES],
        F.coalesce(
            F.sum(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0)
        ).cast("long").alias("cle_repetee"),
    )
    rules = [r for r, _, _ in CONTRACT_RULES]
    if existing is not None:
        present = existing.select(key).join(per_key.select(key), key, "left_semi").distinct()
        clash = per_key.join(present, key, "left_semi").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("cle_existante")
        )
        # Both sides are one-row aggregates; join them as scalars.
        totals = totals.withColumn("_one", F.lit(1)).join(F.broadcast(clash.withColumn("_one", F.lit(1))), "_one")
        rules.append("cle_existante")
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {stacked}) AS (regle, n_lignes)")


def split_by_contract(df: DataFrame):
    """(rows keeping the contract, rows breaking it with their ``regles``).

    Input keys must already be unique; both outputs share one plan, so persist
    the input if both are written.
    """
    flagged = df.withColumn("regles", broken_rules(df))
    good = flagged.where(F.size("regles") == 0).drop("regles")
    bad = flagged.where(F.size("regles") > 0)
    return good, bad
