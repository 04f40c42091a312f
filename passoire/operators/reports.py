"""Exploratory counts, dashboard KPIs and breakdowns.

Every report is a grouped aggregate with map-side partial aggregation, so the
shuffle carries one row per group and map task whatever the skew.  Sorted
reports sort only their small aggregated result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passoire.session import checkpoint_root

# Summing money and score values as decimals makes totals exact, so they do not
# depend on the order in which partitions are added and sorted reports break
# ties the same way every run.  The type leaves room for ten billion values.
SUM_TYPE = "decimal(28,8)"


def exact_sum(c: str) -> Column:
    """Sum of a money or score column as a double, exact at eight decimals.

    Values of 1e20 and more, which have no such decimal form, are added as
    doubles.
    """
    exact = F.col(c).try_cast(SUM_TYPE)
    large = F.sum(F.when(exact.isNull(), F.col(c)))
    total = F.sum(exact).cast("double")
    return F.when(large.isNull(), total).otherwise(large + F.coalesce(total, F.lit(0.0)))


def exact_mean(c: str) -> Column:
    """Mean of non-NULL values from the exact sum; NULL over no values."""
    return F.try_divide(exact_sum(c), F.count(c))


KPI_COLUMNS = ("nombre_logements", "budget_total", "gain_locatif_annuel", "gain_ecologique", "score_moyen")
PRIORITY_KEYS = ("nom_commune_ban", "code_postal_ban", "etiquette_dpe")


def count_by_label(clean: DataFrame) -> DataFrame:
    """Clean certificates per energy label, unordered."""
    return clean.groupBy("etiquette_dpe").agg(F.count("numero_dpe").alias("nombre_logements"))


def count_by_commune(clean: DataFrame) -> DataFrame:
    """Clean certificates per municipality name, most concerned first."""
    return (
        clean.groupBy("nom_commune_ban")
        .agg(F.count(F.lit(1)).alias("nombre_logements"))
        .orderBy(F.desc("nombre_logements"), F.asc_nulls_last("nom_commune_ban"))
    )


def kpi_aggregates() -> list[Column]:
    """The five KPI cards as aggregate expressions over scored rows."""
    return [
        F.count("numero_dpe").alias("nombre_logements"),
        exact_sum("cout_travaux").alias("budget_total"),
        exact_sum("gain_financier").alias("gain_locatif_annuel"),
        exact_sum("gain_ecologique_euros").alias("gain_ecologique"),
        exact_mean("score_priorite").alias("score_moyen"),
    ]


def kpis(view: DataFrame) -> DataFrame:
    """One row: count, budget, yearly rent, energy gain and mean score."""
    return view.agg(*kpi_aggregates())


def apply_slicers(view: DataFrame, labels: Iterable[str] | None = None,
                  departments: Iterable[str] | None = None) -> DataFrame:
    """The dashboard's label and department slicers; ``None`` keeps all.

    Values inside one slicer are a union, the two slicers an intersection;
    a NULL value passes only an open slicer.
    """
    if labels is not None:
        view = view.where(F.coalesce(F.col("etiquette_dpe").isin(list(labels)), F.lit(False)))
    if departments is not None:
        view = view.where(F.coalesce(F.col("code_departement_ban").isin(list(departments)), F.lit(False)))
    return view


def kpis_sliced(view: DataFrame, labels: Iterable[str] | None = None,
                departments: Iterable[str] | None = None) -> DataFrame:
    return kpis(apply_slicers(view, labels, departments))


def kpis_all_slicer_states(view: DataFrame) -> DataFrame:
    """KPIs for every single-value slicer state, open slicers included.

    All states add up the same group figures, which are worked out once.  The
    state with both slicers open has a row even over no dwellings.
    """
    checkpoint_root(view.sparkSession)
    figures = group_figures(view).checkpoint()
    slicers = ("etiquette_dpe", "code_departement_ban")
    states = [
        _totals(figures, shown).select(
            F.lit(slicers[0] not in shown).alias("toutes_etiquettes"),
            F.lit(slicers[1] not in shown).alias("tous_departements"),
            *[(F.col(c) if c in shown else F.lit(None).cast("string")).alias(c) for c in slicers],
            *[F.col(c).alias(name) for c, name in zip(("nombre_logements", *AMOUNTS, "score_priorite"), KPI_COLUMNS)],
        )
        for shown in ((), slicers[:1], slicers[1:], slicers)
    ]
    return reduce(DataFrame.unionByName, states)


def count_by_department_label(view: DataFrame) -> DataFrame:
    return view.groupBy("code_departement_ban", "etiquette_dpe").agg(
        F.count("numero_dpe").alias("nombre_logements")
    )


def count_by_postcode_label(view: DataFrame) -> DataFrame:
    return view.groupBy("code_postal_ban", "etiquette_dpe").agg(F.count("numero_dpe").alias("nombre_logements"))


def priority_table(view: DataFrame, sort_by: str = "gain_financier") -> DataFrame:
    """Mean score, total cost and total rent per municipality, postcode and label.

    ``sort_by`` is ``gain_financier`` (as the dashboard shows it) or
    ``score_priorite`` (as it was designed); ties go to the group keys.
    """
    if sort_by not in ("gain_financier", "score_priorite"):
        raise ValueError("sort_by must be gain_financier or score_priorite")
    return (
        view.groupBy(*PRIORITY_KEYS)
        .agg(
            exact_mean("score_priorite").alias("score_priorite"),
            exact_sum("cout_travaux").alias("cout_travaux"),
            exact_sum("gain_financier").alias("gain_financier"),
        )
        .orderBy(F.desc_nulls_last(sort_by), *[F.asc_nulls_last(k) for k in PRIORITY_KEYS])
    )


FIGURE_GROUPS = ("nom_commune_ban", "code_postal_ban", "code_departement_ban", "etiquette_dpe")
AMOUNTS = ("cout_travaux", "gain_financier", "gain_ecologique_euros")


def group_figures(view: DataFrame, *by: Column) -> DataFrame:
    """Counts and sums per group of the columns that the dashboard shows; all its figures follow from them."""
    return view.groupBy(*by, *FIGURE_GROUPS).agg(
        F.count(F.lit(1)).alias("nombre_logements"), *[exact_sum(c).alias(c) for c in AMOUNTS],
        exact_sum("score_priorite").alias("somme_scores"), F.count("score_priorite").alias("nombre_scores"),
    )


def _totals(figures: DataFrame, shown: tuple[str, ...]) -> DataFrame:
    return figures.groupBy(*shown).agg(
        F.coalesce(F.sum("nombre_logements"), F.lit(0)).alias("nombre_logements"), *[exact_sum(c).alias(c) for c in AMOUNTS],
        F.try_divide(exact_sum("somme_scores"), F.sum("nombre_scores")).alias("score_priorite"),
    )


def kpis_of_figures(figures: DataFrame) -> DataFrame:
    """The five KPI cards from group figures, without their dwellings."""
    return _totals(figures, ()).toDF(*KPI_COLUMNS)


def dashboard_visuals(figures: DataFrame) -> DataFrame:
    """The rows behind the four dashboard visuals, marked by ``visuel``, from group figures.

    The KPI cards are one row, even over no dwellings.  The others have a row per
    group of the columns they show; columns that a visual does not show are NULL.
    """
    visuals = {
        "kpi": (),
        "histogramme": ("code_departement_ban", "etiquette_dpe"),
        "tableau": PRIORITY_KEYS,
        "carte": ("code_postal_ban", "etiquette_dpe"),
    }
    each = [
        _totals(figures, shown).select(
            F.lit(name).alias("visuel"),
            *[(F.col(c) if c in shown else F.lit(None).cast("string")).alias(c) for c in FIGURE_GROUPS],
            "nombre_logements", *AMOUNTS, "score_priorite",
        )
        for name, shown in visuals.items()
    ]
    return reduce(DataFrame.unionByName, each)


def count_by_building_type_period(clean: DataFrame) -> DataFrame:
    """Certificates per building type and construction decade."""
    decade = (F.floor(F.col("annee_construction") / F.lit(10)) * F.lit(10)).cast("int")
    return clean.groupBy(F.col("type_batiment"), decade.alias("decennie")).agg(
        F.count(F.lit(1)).alias("nombre_logements")
    )


def energy_bill_by_label(clean: DataFrame) -> DataFrame:
    """Stored yearly energy bill per label: rows, rows with a bill, total, mean."""
    return clean.groupBy("etiquette_dpe").agg(
        F.count(F.lit(1)).alias("nombre_logements"),
        F.count("cout_total_5_usages").alias("avec_facture"),
        exact_sum("cout_total_5_usages").alias("facture_totale"),
        exact_mean("cout_total_5_usages").alias("facture_moyenne"),
    )


def score_histogram(view: DataFrame, band: float = 0.05) -> DataFrame:
    """Scores per label in bands of ``band``; band t holds [t*band, (t+1)*band)."""
    ten_thousandths = F.round(F.col("score_priorite") * F.lit(10000.0))
    width = round(band * 10000)
    return (
        view.where(F.col("score_priorite").isNotNull())
        .groupBy(F.col("etiquette_dpe"), F.floor(ten_thousandths / F.lit(width)).cast("long").alias("tranche"))
        .agg(F.count(F.lit(1)).alias("nombre"))
    )


def top_dwellings_per_department(view: DataFrame, k: int = 100) -> DataFrame:
    """Each department's ``k`` highest scores, ties to the smaller id.

    ``row_number() <= k`` becomes a partial window group limit before the
    shuffle, so each map task sends at most ``k`` rows per department.
    """
    w = Window.partitionBy("code_departement_ban").orderBy(
        F.desc_nulls_last("score_priorite"), F.asc("numero_dpe")
    )
    return (
        view.withColumn("rang", F.row_number().over(w))
        .where(F.col("rang") <= k)
        .select("code_departement_ban", "rang", "numero_dpe", "nom_commune_ban", "etiquette_dpe",
                "score_priorite", "cout_travaux")
    )


def lot_completeness(lots: DataFrame, extract: DataFrame) -> DataFrame:
    """Delivered lines per lot against the announced count.

    The extract is reduced to one row per lot and line, then per lot, before
    meeting the manifest, so the join carries one row per lot.
    """
    per_line = extract.groupBy("lot_id", "ligne").agg(F.count(F.lit(1)).alias("_copies"))
    per_lot = per_line.groupBy("lot_id").agg(
        F.sum("_copies").alias("lignes_recues"), F.count(F.lit(1)).alias("lignes_distinctes")
    )
    joined = lots.select("lot_id", "fichier", "lignes_annoncees").join(per_lot, "lot_id", "left")
    recues = F.coalesce(F.col("lignes_recues"), F.lit(0)).cast("long")
    distinctes = F.coalesce(F.col("lignes_distinctes"), F.lit(0)).cast("long")
    return joined.select(
        "lot_id",
        "fichier",
        "lignes_annoncees",
        recues.alias("lignes_recues"),
        distinctes.alias("lignes_distinctes"),
        (recues - distinctes).alias("lignes_repetees"),
        (F.col("lignes_annoncees") == distinctes).alias("conforme"),
    )




# Energy-use grid of the labels, kWh/m2/year: upper bounds of A to F; G is above.
LABEL_GRID = (("A", 70.0), ("B", 110.0), ("C", 180.0), ("D", 250.0), ("E", 330.0), ("F", 420.0))


def grid_label(kwh: Column) -> Column:
    """Label the grid gives an energy use; each band is half-open, [low, high)."""
    expr = F.when(kwh.isNull(), F.lit(None).cast("string"))
    for label, upper in LABEL_GRID:
        expr = expr.when(kwh < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit("G"))


def label_grid_consistency(clean: DataFrame) -> DataFrame:
    """Certificates per stored label and grid label, flagging disagreements."""
    kwh = F.col("conso_5_usages_par_m2_ep")
    return (
        clean.where(kwh.isNotNull())
        .groupBy(F.col("etiquette_dpe"), grid_label(kwh).alias("etiquette_grille"))
        .agg(F.count(F.lit(1)).alias("nombre_logements"))
        .withColumn("coherent", F.coalesce(F.col("etiquette_dpe") == F.col("etiquette_grille"), F.lit(False)))
    )


# Years from which a dwelling with the label may no longer be let: G from 2025, F from 2028.
RENTAL_BAN_YEARS = (("G", 2025), ("F", 2028))


def rent_at_risk_by_deadline(view: DataFrame) -> DataFrame:
    """Dwellings, yearly rent and works budget per department, label and rental-ban year.

    The ban year tells whether the rent is already lost (G) or at risk at a
    later date (F); other labels have no ban year.
    """
    ban = F.lit(None).cast("int")
    for label, year in RENTAL_BAN_YEARS:
        ban = F.when(F.col("etiquette_dpe") == F.lit(label), F.lit(year)).otherwise(ban)
    return view.groupBy("code_departement_ban", "etiquette_dpe", ban.alias("annee_interdiction")).agg(
        F.count("numero_dpe").alias("nombre_logements"),
        exact_sum("gain_financier").alias("loyer_annuel"),
        exact_sum("cout_travaux").alias("budget_travaux"),
    )
