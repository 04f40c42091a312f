"""Scoring under every assumption scenario of the ``hypotheses`` table.

Scenarios form a small reference table.  Its rows are read once, with a size
check, and turned into literal structs that each dwelling row is exploded
over, so the fan-out is a generator inside the same stage rather than a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passoire.functions import scoring as S
from passoire.operators.ranking import cents, running_totals, within
from passoire.operators.reports import exact_mean, exact_sum
from passoire.operators.scoring import AREA, KWH, LABEL

MAX_SCENARIOS = 1_000
PARAMETERS = (
    "cout_m2_g", "cout_m2_f", "cout_m2_defaut", "loyer_m2_mois", "mois", "cible_kwh_m2",
    "prix_kwh", "bonus_g", "bonus_autre", "decimales", "budget_total",
)


def scenario_rows(hypotheses: DataFrame, complete_only: bool = False) -> list[dict]:
    """The scenarios as dictionaries, optionally only those with no NULL field."""
    rows = hypotheses.limit(MAX_SCENARIOS + 1).collect()
    if len(rows) > MAX_SCENARIOS:
        raise ValueError("hypotheses holds more scenarios than can be scored at once")
    out = [r.asDict() for r in rows]
    if complete_only:
        out = [r for r in out if all(v is not None for v in r.values())]
    return sorted(out, key=lambda r: r["scenario_id"])


def _scenario_literal(row: dict, types: dict) -> Column:
    return F.struct(
        F.lit(row["scenario_id"]).cast("int").alias("scenario_id"),
        *[F.lit(row[p]).cast(types[p]).alias(p) for p in PARAMETERS],
    )


def score_by_scenario(eligible: DataFrame, scenarios: list[dict], types: dict) -> DataFrame:
    """One row per scenario and eligible dwelling, scored with its parameters."""
    if not scenarios:
        return eligible.sparkSession.createDataFrame(
            [], "scenario_id int, numero_dpe string, etiquette_dpe string, cout_travaux double, "
            "gain_financier double, gain_ecologique_euros double, score_priorite double, "
            "budget_total double"
        )
    s = F.col("_s")
    exploded = eligible.select(
        "numero_dpe", LABEL, AREA, KWH,
        F.explode(F.array(*[_scenario_literal(r, types) for r in scenarios])).alias("_s"),
    )
    rent = S.annual_rent(AREA, s["loyer_m2_mois"], s["mois"])
    gain = S.energy_gain(KWH, AREA, s["cible_kwh_m2"], s["prix_kwh"])
    raw = S.priority_score(LABEL, AREA, rent, gain, s["bonus_g"], s["bonus_autre"], s["cout_m2_g"],
                           s["cout_m2_defaut"])
    return exploded.select(
        s["scenario_id"].alias("scenario_id"),
        "numero_dpe",
        LABEL,
        S.renovation_cost(LABEL, AREA, s["cout_m2_g"], s["cout_m2_f"]).alias("cout_travaux"),
        rent.alias("gain_financier"),
        gain.alias("gain_ecologique_euros"),
        S.round_half_away(raw, s["decimales"]).alias("score_priorite"),
        s["budget_total"].alias("budget_total"),
    )


def kpis_by_scenario(scored: DataFrame, scenario_ids: list[int]) -> DataFrame:
    """The five KPIs of every scenario, also of those without dwellings."""
    found = scored.groupBy("scenario_id").agg(
        F.count("numero_dpe").alias("nombre_logements"),
        exact_sum("cout_travaux").alias("budget_total"),
        exact_sum("gain_financier").alias("gain_locatif_annuel"),
        exact_sum("gain_ecologique_euros").alias("gain_ecologique"),
        exact_mean("score_priorite").alias("score_moyen"),
    )
    return eligible_ids_frame(scored.sparkSession, scenario_ids).join(found, "scenario_id", "left").fillna(0, "nombre_logements")


def budget_selection_by_scenario(scored: DataFrame, scenario_ids: list[int]) -> DataFrame:
    """Greedy budget selection per scenario, summarised.

    The ranking orders by score, then id.  Rows are first reduced to one per
    scenario and score value; running costs over those groups show which score
    groups fit whole and which one holds the budget's edge.  Only rows of that
    edge group are ranked individually, by id.
    """
    cost0 = F.coalesce(F.col("cout_travaux"), F.lit(0.0))
    by_score = scored.groupBy("scenario_id", "score_priorite").agg(
        F.first("budget_total").alias("budget_total"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(cost0).alias("_cost"),
        F.sum("gain_financier").alias("_rent"),
        F.sum("score_priorite").alias("_score"),
    )
    groups = running_totals(
        by_score,
        order=[F.col("score_priorite").desc_nulls_last()],
        sums={"_cum_cost": F.col("_cost")},
        group=["scenario_id"],
        rank_col="_grank",
    )
    fits = within(F.col("_cum_cost"), F.col("budget_total"))
    edge_rank = groups.where(~fits).groupBy("scenario_id").agg(F.min("_grank").alias("_edge"))
    ranked_groups = groups.join(F.broadcast(edge_rank), "scenario_id", "left")
    whole = ranked_groups.where(F.col("_edge").isNull() | (F.col("_grank") < F.col("_edge")))
    whole_sum = whole.groupBy("scenario_id").agg(
        F.sum("_n").alias("n"), F.sum("_cost").alias("cost"), F.sum("_rent").alias("rent"),
        F.sum("_score").alias("score"),
    )
    edge = ranked_groups.where(F.col("_grank") == F.col("_edge")).select(
        "scenario_id",
        F.col("score_priorite").alias("_edge_score"),
        (F.col("budget_total") - (F.col("_cum_cost") - F.col("_cost"))).alias("_room"),
    )
    edge_rows = scored.join(
        F.broadcast(edge),
        (scored["scenario_id"] == edge["scenario_id"]) & scored["score_priorite"].eqNullSafe(edge["_edge_score"]),
        "inner",
    ).select(scored["scenario_id"], "numero_dpe", "cout_travaux", "gain_financier", "score_priorite", "_room")
    edge_ranked = running_totals(
        edge_rows,
        order=[F.col("numero_dpe").asc()],
        sums={"_cum_cost": cost0},
        group=["scenario_id"],
        rank_col="_rank",
    )
    edge_sum = edge_ranked.where(within(F.col("_cum_cost"), F.col("_room"))).groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cost0).alias("cost"), F.sum("gain_financier").alias("rent"),
        F.sum("score_priorite").alias("score"),
    )
    ids = eligible_ids_frame(scored.sparkSession, scenario_ids)
    parts = whole_sum.unionByName(edge_sum).groupBy("scenario_id").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.sum("rent").alias("rent"),
        F.sum("score").alias("score"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return ids.join(parts, "scenario_id", "left").select(
        F.col("scenario_id").cast("int"),
        n.alias("nombre_logements"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cout_total"),
        F.coalesce(F.col("rent"), F.lit(0.0)).alias("gain_financier_total"),
        F.when(n > 0, F.col("score") / n).alias("score_moyen"),
    )


def selection_robustness(scored: DataFrame, budget: float) -> DataFrame:
    """For each dwelling, how many scenarios select it within ``budget``, and its best and worst rank.

    Every scenario ranks all dwellings by its own scores, highest first, then by
    id, and takes them until the next would exceed the budget.
    """
    ranked = running_totals(
        scored.select("scenario_id", "numero_dpe", "score_priorite", F.coalesce(cents(F.col("cout_travaux")), F.lit(0)).alias("_cents")),
        order=[F.col("score_priorite").desc_nulls_last(), F.col("numero_dpe").asc()],
        sums={"_total": F.col("_cents")},
        group=["scenario_id"],
    )
    # Costs are never negative, so once the total exceeds the budget it stays above.
    selected = F.col("_total") <= cents(F.lit(float(budget)))
    return ranked.groupBy("numero_dpe").agg(
        F.count_if(selected).alias("nombre_scenarios"), F.min("rang").alias("meilleur_rang"), F.max("rang").alias("pire_rang")
    )


def eligible_ids_frame(spark, scenario_ids: list[int]) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in scenario_ids], "scenario_id int")

