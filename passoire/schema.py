"""Schemas, column lists and model assumptions shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of the raw extract, all text except the lot and line numbers.
EXTRACT_TEXT_COLUMNS = (
    "numero_dpe",
    "date_etablissement_dpe",
    "date_fin_validite_dpe",
    "etiquette_dpe",
    "etiquette_ges",
    "type_batiment",
    "annee_construction",
    "surface_habitable_logement",
    "nom_commune_ban",
    "code_insee_ban",
    "code_postal_ban",
    "code_departement_ban",
    "adresse_ban",
    "conso_5_usages_par_m2_ep",
    "emission_ges_5_usages_par_m2",
    "cout_total_5_usages",
    "type_energie_principale_chauffage",
    "numero_dpe_remplace",
)

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("lot_id", T.LongType()), T.StructField("ligne", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_TEXT_COLUMNS]
)

# The eleven staging fields, in the clean table's column order.
STAGING_COLUMNS = (
    "numero_dpe",
    "date_fin_validite_dpe",
    "etiquette_dpe",
    "type_batiment",
    "annee_construction",
    "surface_habitable_logement",
    "nom_commune_ban",
    "code_postal_ban",
    "code_departement_ban",
    "conso_5_usages_par_m2_ep",
    "cout_total_5_usages",
)

# Lot and line number identify where a staging row came from.
POSITION_COLUMNS = ("lot_id", "ligne")

STAGING_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in POSITION_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("numero_dpe", T.StringType()),
        T.StructField("date_fin_validite_dpe", T.DateType()),
        T.StructField("etiquette_dpe", T.StringType()),
        T.StructField("type_batiment", T.StringType()),
        T.StructField("annee_construction", T.ShortType()),
        T.StructField("surface_habitable_logement", T.DoubleType()),
        T.StructField("nom_commune_ban", T.StringType()),
        T.StructField("code_postal_ban", T.StringType()),
        T.StructField("code_departement_ban", T.StringType()),
        T.StructField("conso_5_usages_par_m2_ep", T.DoubleType()),
        T.StructField("cout_total_5_usages", T.DoubleType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Declared text widths of the clean table (characters), key first.
TEXT_WIDTHS = {
    "numero_dpe": 50,
    "etiquette_dpe": 10,
    "type_batiment": 50,
    "nom_commune_ban": 100,
    "code_postal_ban": 10,
    "code_departement_ban": 10,
}

# Contract rules, in report order: rule name -> (column, width or None for NULL key).
CONTRACT_RULES = (
    ("cle_nulle", "numero_dpe", None),
    ("cle_trop_longue", "numero_dpe", 50),
    ("cle_repetee", "numero_dpe", None),
    ("etiquette_trop_longue", "etiquette_dpe", 10),
    ("type_trop_long", "type_batiment", 50),
    ("commune_trop_longue", "nom_commune_ban", 100),
    ("code_postal_trop_long", "code_postal_ban", 10),
    ("departement_trop_long", "code_departement_ban", 10),
)

# Columns of the scoring view, in order.
VIEW_COLUMNS = (
    "numero_dpe",
    "nom_commune_ban",
    "code_postal_ban",
    "code_departement_ban",
    "etiquette_dpe",
    "surface_habitable_logement",
    "conso_5_usages_par_m2_ep",
    "cout_travaux",
    "gain_financier",
    "gain_ecologique_euros",
    "score_priorite",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("date_evenement", T.TimestampType()),
        T.StructField("recu_le", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("numero_dpe", T.StringType()),
        T.StructField("date_fin_validite_dpe", T.StringType()),
        T.StructField("etiquette_dpe", T.StringType()),
        T.StructField("type_batiment", T.StringType()),
        T.StructField("annee_construction", T.StringType()),
        T.StructField("surface_habitable_logement", T.StringType()),
        T.StructField("nom_commune_ban", T.StringType()),
        T.StructField("code_postal_ban", T.StringType()),
        T.StructField("code_departement_ban", T.StringType()),
        T.StructField("conso_5_usages_par_m2_ep", T.StringType()),
        T.StructField("cout_total_5_usages", T.StringType()),
        T.StructField("date_etablissement_dpe", T.StringType()),
    ]
)

LOTS_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("fichier", T.StringType()),
        T.StructField("recu_le", T.TimestampType()),
        T.StructField("lignes_annoncees", T.LongType()),
        T.StructField("separateur", T.StringType()),
        T.StructField("encodage", T.StringType()),
        T.StructField("origine", T.StringType()),
    ]
)

HYPOTHESES_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("libelle", T.StringType()),
        T.StructField("cout_m2_g", T.DoubleType()),
        T.StructField("cout_m2_f", T.DoubleType()),
        T.StructField("cout_m2_defaut", T.DoubleType()),
        T.StructField("loyer_m2_mois", T.DoubleType()),
        T.StructField("mois", T.IntegerType()),
        T.StructField("cible_kwh_m2", T.DoubleType()),
        T.StructField("prix_kwh", T.DoubleType()),
        T.StructField("bonus_g", T.DoubleType()),
        T.StructField("bonus_autre", T.DoubleType()),
        T.StructField("decimales", T.IntegerType()),
        T.StructField("budget_total", T.DoubleType()),
    ]
)

DEPARTEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("code_departement", T.StringType()),
        T.StructField("libelle", T.StringType()),
        T.StructField("dans_perimetre", T.BooleanType()),
        T.StructField("region", T.StringType()),
    ]
)

# Labels the renovation programme targets.
TARGET_LABELS = ("F", "G")


@dataclass(frozen=True)
class Assumptions:
    """Renovation model parameters; the defaults are the baseline values (scenario 1).

    ``cost_per_m2_g`` and ``cost_per_m2_f`` price the works; any other label
    has no cost.  The score divides by ``cost_per_m2_g`` for G and by
    ``fallback_cost_per_m2`` for every other label, NULL included.
    """

    cost_per_m2_g: float | None = 800.0
    cost_per_m2_f: float | None = 500.0
    fallback_cost_per_m2: float | None = 500.0
    rent_per_m2_month: float | None = 18.0
    months: int | None = 12
    target_kwh_per_m2: float | None = 150.0
    price_per_kwh: float | None = 0.25
    bonus_g: float | None = 1.5
    bonus_other: float | None = 1.0
    score_digits: int | None = 4
