"""Scope filter and column selection of the extract step.

The department set comes from the small ``departements`` reference table.  Its
codes are read once, with a size check, and applied as literal ``IN`` lists so
the filter reaches the Parquet scan as a pushed-down predicate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passoire.schema import POSITION_COLUMNS, STAGING_COLUMNS, TARGET_LABELS

# Upper bound on rows read from a reference table into a literal list.
MAX_REFERENCE_ROWS = 10_000


def target_departments(departements: DataFrame) -> list[str]:
    """Codes of the departments inside the programme's perimeter."""
    rows = (
        departements.where(F.col("dans_perimetre"))
        .select("code_departement")
        .limit(MAX_REFERENCE_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_REFERENCE_ROWS:
        raise ValueError("departements has more rows than a reference table may hold")
    return sorted({r[0] for r in rows if r[0] is not None})


def in_scope(labels: Iterable[str], departments: Iterable[str], label_col: str = "etiquette_dpe",
             dept_col: str = "code_departement_ban") -> Column:
    """True for an exact-text label and department in the sets; never NULL."""
    labels, departments = list(labels), list(departments)
    if not labels or not departments:
        return F.lit(False)
    return F.coalesce(F.col(label_col).isin(labels) & F.col(dept_col).isin(departments), F.lit(False))


def filter_scope(df: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS) -> DataFrame:
    """Keep rows whose label and department are in the sets, by exact text.

    Written as two plain ``IN`` lists (NULL fails a filter anyway) so both
    reach the Parquet scan as pushed filters.
    """
    labels, departments = list(labels), list(departments)
    if not labels or not departments:
        return df.where(F.lit(False))
    return df.where(F.col("etiquette_dpe").isin(labels) & F.col("code_departement_ban").isin(departments))


def select_columns(df: DataFrame) -> DataFrame:
    """Lot, line and the eleven staging fields, copied unchanged as text."""
    return df.select(*POSITION_COLUMNS, *STAGING_COLUMNS)


def scope_and_columns(extract: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS) -> DataFrame:
    """The extract step: scope filter then the staging columns; repeats stay."""
    return select_columns(filter_scope(extract, departments, labels))


def out_of_scope_counts(extract: DataFrame, departments: Iterable[str], labels: Iterable[str] = TARGET_LABELS) -> DataFrame:
    """Rows the scope filter drops, counted per raw label and department."""
    return (
        extract.where(~in_scope(labels, departments))
        .groupBy("etiquette_dpe", "code_departement_ban")
        .agg(F.count(F.lit(1)).alias("nombre"))
    )
