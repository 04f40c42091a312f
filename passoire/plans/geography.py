"""Sketch-based summaries and geography reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.operators import chains, geography, sketches
from passoire.operators.dedup import deduplicate
from passoire.operators.scoring import score_dwellings
from passoire.plans.common import clean_from_source, view_from_source
from passoire.session import new_work_dir
from passoire.sources.storage import write_parquet
from passoire.sources.tables import read_extract


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate priority-score quantiles per label."""
    return sketches.approx_score_quantiles(view_from_source(spark, source_dir))


def approx_distinct_postcodes_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct postcodes with scored dwellings per department."""
    return sketches.approx_distinct_postcodes_by_department(view_from_source(spark, source_dir))


def approx_commune_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities holding at least 1% of the scored dwellings, counts underestimated."""
    return sketches.heavy_hitters(view_from_source(spark, source_dir), "nom_commune_ban")


def commune_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality spellings differing only by case, spacing or Unicode form."""
    return geography.commune_name_variants(read_extract(spark, source_dir))


def commune_postcode_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and postcodes linked through shared certificates, grouped."""
    return geography.commune_postcode_components(clean_from_source(spark, source_dir))


def same_dwelling_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dwellings certified under several ids, by address, postcode and area.

    The address comes from each certificate's first occurrence in the whole
    extract.
    """
    extract = read_extract(spark, source_dir)
    first = deduplicate(
        extract.where(F.col("numero_dpe").isNotNull()).select("lot_id", "ligne", "numero_dpe", "adresse_ban")
    ).select("numero_dpe", "adresse_ban")
    clean = clean_from_source(spark, source_dir).join(first, "numero_dpe")
    return geography.same_dwelling_certificates(clean)


def dwelling_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dwelling once, with its current certificate and how many it has.

    The clean certificates are written first, as the links, the choice of the
    current certificate and the scores all read them.
    """
    folder = f"{new_work_dir(spark, 'register')}/certificates"
    write_parquet(clean_from_source(spark, source_dir, keep=("date_etablissement_dpe", "numero_dpe_remplace")), folder)
    certificates = spark.read.parquet(folder)
    return geography.dwelling_register(certificates, same_dwelling_certificates(spark, source_dir), score_dwellings(certificates))


def replacement_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest certificate reached by following replacement links."""
    return chains.replacement_chains(read_extract(spark, source_dir))
