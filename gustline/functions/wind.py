"""Wind physics and circular statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AIR_DENSITY = 1.225  # kg/m3, standard sea-level air


def power_density(speed: Column, air_density: float = AIR_DENSITY) -> Column:
    """Wind power density 0.5 * rho * v^3 in W/m2."""
    return F.lit(0.5 * air_density) * speed * speed * speed


def vector_mean_direction(sin_sum: Column, cos_sum: Column, n: Column) -> Column:
    """Mean of compass directions from the sums of their sines and cosines.

    Degrees in (0, 360], rounded to 6 decimals before wrapping; NULL when no
    direction was seen or the unit vectors cancel.
    """
    deg = F.round(F.degrees(F.atan2(sin_sum, cos_sum)), 6)
    wrapped = F.when(deg <= 0, deg + 360).otherwise(deg)
    cancelled = F.sqrt(sin_sum * sin_sum + cos_sum * cos_sum) < 1e-9
    return F.when((n > 0) & ~cancelled, wrapped)
