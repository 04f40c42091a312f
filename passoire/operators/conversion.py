"""Lenient typing of staging rows into the clean table's types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.functions.parsing import is_filled, parse_date_dmy, parse_decimal, parse_smallint
from passoire.schema import CLEAN_COLUMNS

# Converted columns and their parser, in clean-table order.
CONVERSIONS = {
    "date_fin_validite_dpe": parse_date_dmy,
    "annee_construction": parse_smallint,
    "surface_habitable_logement": parse_decimal,
    "conso_5_usages_par_m2_ep": parse_decimal,
    "cout_total_5_usages": parse_decimal,
}


def typed_columns():
    """The eleven clean columns as expressions over the staging text."""
    return [
        CONVERSIONS[c](c).alias(c) if c in CONVERSIONS else F.col(c) for c in CLEAN_COLUMNS
    ]


def to_typed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert five text columns, pass the six others; failures give NULL.

    ``keep`` names extra columns (such as lot and line) placed first.
    """
    return df.select(*[F.col(c) for c in keep], *typed_columns())


def conversion_failures(extract: DataFrame) -> DataFrame:
    """Per converted column: values present, and those that do not convert."""
    aggs = []
    for name, parse in CONVERSIONS.items():
        filled = is_filled(name)
        aggs.append(F.count_if(filled).alias(f"{name}__filled"))
        aggs.append(F.count_if(filled & parse(name).isNull()).alias(f"{name}__failed"))
    wide = extract.agg(*aggs)
    stacked = ", ".join(
        f"'{name}', `{name}__filled`, `{name}__failed`" for name in CONVERSIONS
    )
    return wide.selectExpr(
        f"stack({len(CONVERSIONS)}, {stacked}) AS (colonne, renseignes, echecs)"
    )
