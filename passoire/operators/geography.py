"""Reconciling municipality names, postcodes and addresses.

Names, postcodes and addresses come as free text.  These steps find spellings
of one name, dwellings certified twice, and groups of names and postcodes
linked through certificates.  Each works on distinct values first, so the
heavy part is one partial aggregation over the certificates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.functions.text import fold_address, fold_name
from passoire.operators.components import connected_components


def commune_name_variants(extract: DataFrame) -> DataFrame:
    """Raw municipality names sharing a folded form with another raw name."""
    names = (
        extract.where(F.col("nom_commune_ban").isNotNull())
        .groupBy("nom_commune_ban")
        .agg(F.count(F.lit(1)).alias("n_lignes"))
        .withColumn("nom_normalise", fold_name(F.col("nom_commune_ban")))
    )
    variants = names.groupBy("nom_normalise").agg(F.count(F.lit(1)).alias("n_variantes"))
    return (
        names.join(variants.where(F.col("n_variantes") >= 2), "nom_normalise")
        .select("nom_commune_ban", "nom_normalise", "n_lignes", "n_variantes")
    )


def same_dwelling_certificates(clean_with_address: DataFrame) -> DataFrame:
    """Certificates sharing a dwelling: folded address, postcode and area.

    Groups are counted with a partial aggregation, then joined back to their
    certificates; adaptive execution splits a hot dwelling across tasks.
    """
    keyed = clean_with_address.select(
        "numero_dpe",
        fold_address(F.col("adresse_ban")).alias("_adresse"),
        "code_postal_ban",
        "surface_habitable_logement",
    ).where(
        F.col("_adresse").isNotNull()
        & F.col("code_postal_ban").isNotNull()
        & F.col("surface_habitable_logement").isNotNull()
    )
    key = ["_adresse", "code_postal_ban", "surface_habitable_logement"]
    groups = keyed.groupBy(*key).agg(
        F.min("numero_dpe").alias("groupe"), F.count(F.lit(1)).alias("n_certificats")
    ).where(F.col("n_certificats") >= 2)
    return keyed.join(groups, key).select("numero_dpe", "groupe", "n_certificats")


def dwelling_register(certificates: DataFrame, same_dwelling: DataFrame, view: DataFrame) -> DataFrame:
    """One row per dwelling with its current certificate, how many it has, and that certificate's cost and rent.

    Certificates belong to one dwelling if one replaces the other, if
    ``same_dwelling`` puts them in one group, or if a chain of such links joins
    them.  ``certificates`` has numero_dpe, numero_dpe_remplace and
    date_etablissement_dpe.  The current one has the latest date; anything but a
    real yyyy-mm-dd date counts as earliest, and ties go to the greatest id.
    """
    known = certificates.select(F.col("numero_dpe").alias("numero_dpe_remplace"))
    replaced = certificates.select("numero_dpe", "numero_dpe_remplace").join(known, "numero_dpe_remplace", "left_semi")
    links = replaced.select(F.col("numero_dpe").alias("a"), F.col("numero_dpe_remplace").alias("b")).unionByName(
        same_dwelling.select(F.col("numero_dpe").alias("a"), F.col("groupe").alias("b"))
    )
    found = connected_components(links).select(F.col("node").alias("numero_dpe"), "component")
    text = F.col("date_etablissement_dpe")
    date = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    current = (
        certificates.select("numero_dpe", date.alias("date"))
        .join(found, "numero_dpe", "left")
        .groupBy(F.coalesce("component", "numero_dpe").alias("dwelling"))
        .agg(F.max(F.struct("date", "numero_dpe"))["numero_dpe"].alias("numero_dpe"), F.count(F.lit(1)).alias("n_certificats"))
    )
    return current.join(view.select("numero_dpe", "cout_travaux", "gain_financier"), "numero_dpe", "left").select(
        "numero_dpe", "n_certificats", "cout_travaux", "gain_financier"
    )


def commune_postcode_components(clean: DataFrame) -> DataFrame:
    """Connected groups of names and postcodes linked by certificates.

    The graph's edges are the distinct (name, postcode) pairs.  Postcodes are
    marked to sort before names, so a component's smallest node is its smallest
    postcode.
    """
    edges = (
        clean.where(F.col("nom_commune_ban").isNotNull() & F.col("code_postal_ban").isNotNull())
        .select(F.concat(F.lit("1"), "nom_commune_ban").alias("a"), F.concat(F.lit("0"), "code_postal_ban").alias("b"))
        .distinct()
    )
    found = connected_components(edges).select("node", F.substring("component", 2, 2**31 - 1).alias("label")).checkpoint()
    end = F.substring("node", 2, 2**31 - 1)
    names = found.where(F.col("node").startswith("1")).select(end.alias("name"), "label")
    posts = found.where(F.col("node").startswith("0")).select(end.alias("post"), "label")
    sizes = names.groupBy("label").agg(F.count(F.lit(1)).alias("n_communes")).join(
        posts.groupBy("label").agg(F.count(F.lit(1)).alias("n_codes_postaux")), "label"
    )
    return names.join(sizes, "label").select(
        F.col("name").alias("nom_commune_ban"),
        F.col("label").alias("composante"),
        "n_codes_postaux",
        "n_communes",
    )
