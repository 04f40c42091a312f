"""From the raw extract to the typed clean certificates, lazily.

Scope and column selection, first-occurrence deduplication on raw text, then
lenient typing.  Deduplication runs before typing on purpose: the survivor is
the first delivered copy even when a later copy would convert better.  The
only shuffle is the one keyed by certificate id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.operators.contract import broken_rules, split_by_contract
from passoire.operators.conversion import to_typed
from passoire.operators.dedup import deduplicate
from passoire.operators.scope import filter_scope, in_scope
from passoire.operators.scoring import is_eligible
from passoire.schema import CLEAN_COLUMNS, POSITION_COLUMNS, STAGING_COLUMNS, TARGET_LABELS, TEXT_WIDTHS


def prepared_certificates(extract: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Scoped, deduplicated and typed rows, before the contract check.

    ``keep`` names extract columns (lot, line, address...) carried from the
    surviving row, placed before the eleven clean columns.
    """
    carried = [c for c in keep if c not in STAGING_COLUMNS]
    needed = list(dict.fromkeys([*POSITION_COLUMNS, *carried, *STAGING_COLUMNS]))
    survivors = deduplicate(filter_scope(extract, departments, labels).select(*needed))
    return to_typed(survivors, keep=tuple(carried))


def clean_certificates(extract: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean table's rows: survivors that keep the contract."""
    good, _ = split_by_contract(prepared_certificates(extract, departments, labels, keep))
    return good


def clean_and_quarantine(extract: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS):
    """(clean rows, contract-breaking survivors with their rules)."""
    return split_by_contract(prepared_certificates(extract, departments, labels))


def lot_line_ledger(extract: DataFrame, lots: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS) -> DataFrame:
    """What became of every delivered line, counted per lot.

    A line is out of scope, a duplicate, a survivor in quarantine or a loaded
    survivor; ``notees`` counts the loaded ones that can be scored.  Lots without
    lines have zeros.
    """
    received = extract.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("lignes_recues"), F.count_if(~in_scope(labels, departments)).alias("hors_perimetre")
    )
    survivors = prepared_certificates(extract, departments, labels, keep=("lot_id",))
    loaded = F.size(broken_rules(survivors)) == 0
    kept = survivors.groupBy("lot_id").agg(
        F.count_if(~loaded).alias("quarantaine"), F.count_if(loaded).alias("chargees"),
        F.count_if(loaded & F.coalesce(is_eligible(), F.lit(False))).alias("notees"),
    )
    counted = lots.select("lot_id").distinct().join(received, "lot_id", "full_outer").join(kept, "lot_id", "left").fillna(0)
    duplicates = F.col("lignes_recues") - F.col("hors_perimetre") - F.col("quarantaine") - F.col("chargees")
    return counted.select("lot_id", "lignes_recues", "hors_perimetre", duplicates.alias("doublons"), "quarantaine", "chargees", "notees")


def consolidated_certificates(extract: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS) -> DataFrame:
    """One row per key with each column's first usable value among the delivered copies.

    Copies come by lot, then line.  A value is missing if it is NULL, a text wider
    than declared, or an area not above 0.  ``valeurs_reprises`` counts the
    columns that another copy than the first supplied.  Keys that the clean table
    refuses keep their rows too, for the caller to set aside.
    """
    copies = to_typed(filter_scope(extract, departments, labels), keep=POSITION_COLUMNS)
    place = F.struct(*POSITION_COLUMNS)

    def usable(c: str):
        if c in TEXT_WIDTHS:
            return F.length(c) <= TEXT_WIDTHS[c]
        return F.col(c) > 0 if c == "surface_habitable_logement" else F.col(c).isNotNull()

    values = [c for c in CLEAN_COLUMNS if c != "numero_dpe"]
    first = copies.groupBy("numero_dpe").agg(
        F.min(place).alias("_first"), *[F.min(F.when(usable(c), F.struct(place.alias("place"), F.col(c).alias("value")))).alias(c) for c in values]
    )
    taken = [F.when(F.col(f"{c}.place") != F.col("_first"), 1).otherwise(0) for c in values]
    return first.select("numero_dpe", *[F.col(f"{c}.value").alias(c) for c in values], sum(taken[1:], taken[0]).alias("valeurs_reprises"))
