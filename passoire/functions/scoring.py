"""Renovation cost, gains and priority score as column expressions.

Each formula keeps the operation order of the scoring view so results are
bit-for-bit repeatable: cost is ``area * rate``, rent ``area * rent * months``
and the energy gain ``(kwh - target) * area * price``.  The score is
``(rent + energy gain) * bonus / (area * cost rate)`` rounded half away from
zero.  Every parameter may be a Python number or a Column, so the same
expressions score one fixed set of assumptions or one row per scenario.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def renovation_cost(label, area, cost_g, cost_f) -> Column:
    """Works cost: area times the G or F rate; NULL for any other label."""
    label, area = _c(label), _c(area)
    return F.when(label == F.lit("G"), area * _c(cost_g)).when(
        label == F.lit("F"), area * _c(cost_f)
    )


def annual_rent(area, rent_per_m2_month, months) -> Column:
    """Yearly rent kept by renovating: area x monthly rent per m2 x months."""
    return _c(area) * _c(rent_per_m2_month) * _c(months)


def energy_gain(kwh, area, target_kwh, price_per_kwh) -> Column:
    """Energy saved down to the target, in euros; negative below the target."""
    return (_c(kwh) - _c(target_kwh)) * _c(area) * _c(price_per_kwh)


def priority_score(label, area, rent, gain, bonus_g, bonus_other, cost_g, fallback_cost) -> Column:
    """Unrounded score: (rent + gain) x bonus / (area x rate).

    G uses ``bonus_g`` and ``cost_g``; every other label, NULL included, uses
    ``bonus_other`` and ``fallback_cost``.  Division by zero gives NULL.
    """
    label = _c(label)
    is_g = F.coalesce(label == F.lit("G"), F.lit(False))
    bonus = F.when(is_g, _c(bonus_g)).otherwise(_c(bonus_other))
    rate = F.when(is_g, _c(cost_g)).otherwise(_c(fallback_cost))
    return F.try_divide((_c(rent) + _c(gain)) * bonus, _c(area) * rate)


def round_half_away(x, digits) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    A decimal half such as 0.52205 is rarely exact in binary, so values within
    1e-9 of a half count as one.  Values that have no fraction left at that
    scale are returned unchanged.  NULL digits give NULL.
    """
    x = _c(x)
    scale = F.pow(F.lit(10.0), _c(digits).cast("double"))
    scaled = F.abs(x) * scale
    rounded = F.signum(x) * F.floor(scaled + F.lit(0.5) + F.lit(1e-9) * scale) / scale
    return F.when(scaled < F.lit(2.0**52), rounded).when(scale.isNotNull(), x)
