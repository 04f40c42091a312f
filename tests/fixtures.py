"""Small hand-built source folders for tests.

The certificate rows are made up for the tests; they mimic the extract's
French formats and include odd values (bad dates, years, decimals, repeated
keys and NULLs).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from passoire.schema import (
    DEPARTEMENTS_SCHEMA,
    EVENT_SCHEMA,
    EXTRACT_SCHEMA,
    EXTRACT_TEXT_COLUMNS,
    HYPOTHESES_SCHEMA,
    LOTS_SCHEMA,
)

# lot, line, key, expiry, label, type, year, area, municipality, postcode, department, kwh, bill
CERTIFICATES = [
    (1, 2, "D01", "31/12/2031", "G", "appartement", "1950", "50", "Paris", "75011", "75", "450", "1800,50"),
    (1, 3, "D01", "31/12/2031", "G", "appartement", "1950", "99", "Paris", "75011", "75", "450", "1800,50"),
    (1, 4, "D02", "1/2/2032", "F", "maison", "1968", "45,5", "Créteil", "94000", "94", "350,4", "1500"),
    (1, 5, "D03", "31/02/2031", "F", "appartement", "inconnue", "50", "Paris", "75011", "75", "400", None),
    (1, 6, "D04", "15/06/2033", "F", "maison", "40000", "40", "Meaux", "77100", "77", "120", "600"),
    (1, 7, "D05", "15/06/2033", "E", "appartement", "1980", "30", "Meaux", "77100", "77", "300", "900"),
    (1, 8, "D06", "15/06/2033", "G", "appartement", "1930", "0", "Paris", "75011", "75", "500", "700"),
    (1, 9, "D07", "15/06/2033", "F", "maison", "1960", "70", "Créteil", "94000", "94", "NC", "2100"),
    (2, 2, "D08", "15/06/2033", "G", "maison", "1920", "1 234,5", "Créteil", "94000", "94", "500", "3000"),
    (2, 3, "D08", "15/06/2033", "G", "maison", "1920", "20", "Créteil", "94000", "94", "500", "3000"),
    (2, 4, "D09", "15/06/2033", "F", "maison", "1972", "60", None, "93100", "93", "330,1", "1700"),
    (2, 5, "D10", "15/06/2033", "G", "appartement", "1900", "NaN", "Paris", "75011", "75", "480", "1200"),
    (2, 6, None, "15/06/2033", "G", "appartement", "1900", "40", "Paris", "75011", "75", "480", "1200"),
    (2, 7, "D11", "15/06/2033", "g", "appartement", "1900", "40", "Paris", "75011", "75", "480", "1200"),
    (2, 8, "D12", "15/06/2033", "G", "appartement", "1900", "40", "Paris", "75011", "60", "480", "1200"),
    (2, 9, "D13", "15/06/2033", "F", "appartement", "1900", "40", "Paris", "75011 CEDEX", "75", "480", "1200"),
]

DEPARTEMENTS = [
    ("75", "Un", True, "11"), ("77", "Deux", True, "11"), ("78", "Trois", True, "11"),
    ("91", "Quatre", True, "11"), ("92", "Cinq", True, "11"), ("93", "Six", True, "11"),
    ("94", "Sept", True, "11"), ("95", "Huit", True, "11"), ("60", "Neuf", False, "xx"),
]

HYPOTHESES = [
    (1, "reference", 800.0, 500.0, 500.0, 18.0, 12, 150.0, 0.25, 1.5, 1.0, 4, 100000.0),
    (2, "autre", 650.0, 450.0, 450.0, 14.5, 12, 110.0, 0.18, 1.0, 1.0, 3, 50000.0),
    (3, "brouillon", 800.0, None, 500.0, 18.0, 12, 150.0, 0.25, 1.5, 1.0, 4, None),
]


def extract_rows(rows=CERTIFICATES):
    out = []
    for lot, line, key, exp, label, typ, year, area, town, post, dept, kwh, bill in rows:
        rec = dict.fromkeys(EXTRACT_TEXT_COLUMNS)
        rec.update(numero_dpe=key, date_fin_validite_dpe=exp, etiquette_dpe=label, type_batiment=typ,
                   annee_construction=year, surface_habitable_logement=area, nom_commune_ban=town,
                   code_postal_ban=post, code_departement_ban=dept, conso_5_usages_par_m2_ep=kwh,
                   cout_total_5_usages=bill, adresse_ban=f"{line} rue des Tests")
        out.append((lot, line, *[rec[c] for c in EXTRACT_TEXT_COLUMNS]))
    return out


def write_source(spark: SparkSession, rows=CERTIFICATES, events=(), lots=None) -> str:
    """Write a complete source folder and return its path."""
    folder = tempfile.mkdtemp(prefix="passoire-source-")
    spark.createDataFrame(extract_rows(rows), EXTRACT_SCHEMA).write.parquet(os.path.join(folder, "dpe_extrait.parquet"))
    spark.createDataFrame(DEPARTEMENTS, DEPARTEMENTS_SCHEMA).write.parquet(os.path.join(folder, "departements.parquet"))
    spark.createDataFrame(HYPOTHESES, HYPOTHESES_SCHEMA).write.parquet(os.path.join(folder, "hypotheses.parquet"))
    if lots is None:
        ids = sorted({r[0] for r in rows})
        lots = [(i, f"lot_{i}.csv", dt.datetime(2026, 1, i), None, ";", "UTF-8", "portail") for i in ids]
    spark.createDataFrame(lots, LOTS_SCHEMA).write.parquet(os.path.join(folder, "lots_import.parquet"))
    spark.createDataFrame(list(events), EVENT_SCHEMA).write.parquet(os.path.join(folder, "dpe_arrivees.parquet"))
    return folder
