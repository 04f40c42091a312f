"""Eligibility and scoring of clean certificates.

Scoring is a narrow, shuffle-free projection: filter, then one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.functions import scoring as S
from passoire.schema import VIEW_COLUMNS, Assumptions

AREA = "surface_habitable_logement"
KWH = "conso_5_usages_par_m2_ep"
LABEL = "etiquette_dpe"


def is_eligible():
    """Positive living area and known energy use; label and expiry untested."""
    return (F.col(AREA) > F.lit(0.0)) & F.col(KWH).isNotNull()


def filter_eligible(clean: DataFrame) -> DataFrame:
    return clean.where(is_eligible())


def score_columns(p: Assumptions = Assumptions()):
    """cout_travaux, gain_financier, gain_ecologique_euros, score_priorite."""
    cost = S.renovation_cost(LABEL, AREA, p.cost_per_m2_g, p.cost_per_m2_f)
    rent = S.annual_rent(AREA, p.rent_per_m2_month, p.months)
    gain = S.energy_gain(KWH, AREA, p.target_kwh_per_m2, p.price_per_kwh)
    raw = S.priority_score(LABEL, AREA, rent, gain, p.bonus_g, p.bonus_other, p.cost_per_m2_g,
                           p.fallback_cost_per_m2)
    return [
        cost.alias("cout_travaux"),
        rent.alias("gain_financier"),
        gain.alias("gain_ecologique_euros"),
        S.round_half_away(raw, p.score_digits).alias("score_priorite"),
    ]


def score_dwellings(clean: DataFrame, p: Assumptions = Assumptions(), keep: tuple[str, ...] = ()) -> DataFrame:
    """The scoring view: eligible rows, seven copied columns and four scores.

    ``keep`` appends other clean columns (such as the expiry date) after them.
    """
    return filter_eligible(clean).select(
        *[F.col(c) for c in VIEW_COLUMNS[:7]], *score_columns(p), *[F.col(c) for c in keep]
    )


def scoring_select(source: str, p: Assumptions = Assumptions()) -> str:
    """``score_dwellings`` as SQL text over a relation, for views that outlive the session."""
    area, kwh, label = AREA, KWH, LABEL
    scale = f"{10.0 ** p.score_digits}D"
    return f"""
SELECT {", ".join(VIEW_COLUMNS[:7])}, cout_travaux, gain_financier, gain_ecologique_euros,
  signum(score) * floor(abs(score) * {scale} + 0.5D + 1e-9D * {scale}) / {scale} AS score_priorite
FROM (
  SELECT *, CASE WHEN {label} = 'G'
      THEN (gain_financier + gain_ecologique_euros) * {p.bonus_g}D / ({area} * {p.cost_per_m2_g}D)
      ELSE (gain_financier + gain_ecologique_euros) * {p.bonus_other}D / ({area} * {p.fallback_cost_per_m2}D) END AS score
  FROM (
    SELECT *,
      CASE {label} WHEN 'G' THEN {area} * {p.cost_per_m2_g}D WHEN 'F' THEN {area} * {p.cost_per_m2_f}D END AS cout_travaux,
      {area} * {p.rent_per_m2_month}D * {p.months} AS gain_financier,
      ({kwh} - {p.target_kwh_per_m2}D) * {area} * {p.price_per_kwh}D AS gain_ecologique_euros
    FROM {source}
    WHERE {area} > 0 AND {kwh} IS NOT NULL
  )
)"""


def expired_certificates(clean: DataFrame, reference_date: str = "2027-01-01", p: Assumptions = Assumptions()) -> DataFrame:
    """Scored dwellings whose certificate expired before ``reference_date``."""
    scored = score_dwellings(clean, p, keep=("date_fin_validite_dpe",))
    return scored.where(F.col("date_fin_validite_dpe") < F.to_date(F.lit(reference_date))).select(
        "numero_dpe", "date_fin_validite_dpe", "etiquette_dpe", "code_departement_ban", "score_priorite"
    )


def expiring_certificates(clean: DataFrame, reference_date: str = "2027-01-01", months: int = 60,
                          p: Assumptions = Assumptions()) -> DataFrame:
    """Scored dwellings whose certificate expires within ``months`` after ``reference_date``.

    A certificate running out during a multi-year renovation programme (five
    years by default) needs a new diagnosis before the works are certified;
    the window is [reference_date, reference_date + months).
    """
    start = F.to_date(F.lit(reference_date))
    scored = score_dwellings(clean, p, keep=("date_fin_validite_dpe",))
    expiry = F.col("date_fin_validite_dpe")
    return scored.where((expiry >= start) & (expiry < F.add_months(start, months))).select(
        "numero_dpe", "date_fin_validite_dpe", "etiquette_dpe", "code_departement_ban", "score_priorite"
    )


def hidden_valid_duplicates(typed_staging: DataFrame) -> DataFrame:
    """Keys whose surviving copy cannot be scored while another copy could.

    One aggregation per key: the survivor is the minimum of (lot, line) and
    the usable copies are counted in the same pass, with map-side combining.
    """
    usable = F.coalesce(is_eligible(), F.lit(False))
    per_key = (
        typed_staging.where(F.col("numero_dpe").isNotNull())
        .groupBy("numero_dpe")
        .agg(
            F.min(F.struct(F.col("lot_id"), F.col("ligne"), usable.alias("usable"))).alias("first"),
            F.count_if(usable).alias("copies_utilisables"),
        )
    )
    return per_key.where(~F.col("first.usable") & (F.col("copies_utilisables") > 0)).select(
        "numero_dpe",
        F.col("first.lot_id").alias("lot_id"),
        F.col("first.ligne").alias("ligne"),
        "copies_utilisables",
    )
