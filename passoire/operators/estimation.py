"""Estimates of the energy use that certificates lack, from what resembles them.

Certificates are told apart by label, then by yearly energy bill per m2, then by emissions.
An estimate starts from the mean over all other certificates and moves towards the mean of
ever closer ones, the more of them there are.  Means are geometric, so a few extreme values
weigh little.  A certificate is taken out of every sum that its own estimate uses; sums are
decimals, so nothing of its own energy use is left in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passoire.functions.parsing import parse_decimal
from passoire.operators.scoring import AREA, KWH, LABEL, score_columns

EMISSIONS = "emission_ges_5_usages_par_m2"
#: Widths of the classes of bills and emissions, as logarithms.
BILL_STEP, EMISSION_STEP = 0.2, 0.5
#: Classes beyond these numbers are taken together, which bounds how many there are.
LOWEST, HIGHEST = -20, 40
LEVELS = ((), (LABEL,), (LABEL, "bill_class"), (LABEL, "bill_class", "emission_class"))


def _class_of(value: Column, step: float) -> Column:
    """Number of a positive value's class; one more than the highest for all other values."""
    number = F.floor(F.ln(value) / F.lit(step))
    return F.when(value > 0, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), number))).otherwise(F.lit(HIGHEST + 1)).cast("int")


def comparable_certificates(clean: DataFrame) -> DataFrame:
    """Dwellings with a living area, and the classes by which they are compared.

    ``clean`` carries the extract's text of the emissions too.
    """
    bill = F.try_divide(F.col("cout_total_5_usages"), F.col(AREA))
    return clean.where(F.col(AREA) > 0).select(
        "numero_dpe", LABEL, AREA, KWH,
        _class_of(bill, BILL_STEP).alias("bill_class"), _class_of(parse_decimal(EMISSIONS), EMISSION_STEP).alias("emission_class"),
        F.when(F.col(KWH).isNotNull(), F.log1p(F.greatest(F.col(KWH), F.lit(0.0)))).cast("decimal(16,12)").alias("own"),
    )


def estimate_energy_use(certificates: DataFrame, weight: float = 5.0) -> DataFrame:
    """Adds ``conso_estimee``, learned from the energy use of other certificates.

    A group's mean counts as much as that of the wider group around it if ``weight``
    other members are known.  Without any other known energy use it is NULL.
    """
    classes = certificates.groupBy(*LEVELS[-1]).agg(F.count("own").alias("n"), F.coalesce(F.sum("own"), F.lit(0)).alias("total"))
    for level, keys in enumerate(LEVELS):
        around = Window.partitionBy(*keys)
        classes = classes.withColumn(f"n{level}", F.sum("n").over(around)).withColumn(f"total{level}", F.sum("total").over(around))
    kept = [c for level in range(len(LEVELS)) for c in (f"n{level}", f"total{level}")]
    # At most 62 x 62 classes per label, whatever the number of certificates.
    classes = classes.select(*[F.col(k).alias(f"_{k}") for k in LEVELS[-1]], *kept)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in LEVELS[-1]]
    known, own = F.col("own").isNotNull().cast("int"), F.coalesce("own", F.lit(0))
    estimate = None
    for level in range(len(LEVELS)):
        n, total = F.col(f"n{level}") - known, (F.col(f"total{level}") - own).cast("double")
        estimate = F.try_divide(total, n) if estimate is None else (total + estimate * weight) / (n + weight)
    joined = certificates.join(F.broadcast(classes), same)
    return joined.select(*certificates.columns, F.expm1(F.when(estimate > 709, 709.0).otherwise(estimate)).alias("conso_estimee"))


def score_with_estimates(estimated: DataFrame) -> DataFrame:
    """Known and estimated energy use, and the priority score from the known one where there is one."""
    used = estimated.withColumn("_known", F.col(KWH)).withColumn(KWH, F.coalesce(KWH, "conso_estimee"))
    return used.select("numero_dpe", F.col("_known").alias(KWH), "conso_estimee", score_columns()[-1])
