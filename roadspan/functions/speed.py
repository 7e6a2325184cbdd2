"""Column expressions for travel time, average speed, excess speed and fines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadspan.functions.clock import HOUR_MS


def _round_to_tenths(kmh: Column) -> Column:
    """Round half up to one decimal. Spark's ``round`` converts via a string and is many times slower."""
    return F.floor(kmh * 10 + 0.5) / 10


def speed_kmh(travel_ms: Column, distance_km: Column | float) -> Column:
    """Compute the average speed, rounded half up to one decimal. Violations are based on this rounded value."""
    return _round_to_tenths(
        F.try_divide(F.lit(distance_km), travel_ms / float(HOUR_MS))
    )


def travel_time_ms(kmh: Column, distance_km: float) -> Column:
    """Compute the travel time at the given speed, rounded down to whole milliseconds."""
    return F.floor(F.try_divide(F.lit(distance_km), kmh) * float(HOUR_MS))


def excess_kmh(kmh: Column, limit_kmh: Column | float) -> Column:
    """Return the excess over the speed limit to one decimal, or 0.0 if within the limit."""
    return F.when(kmh > limit_kmh, _round_to_tenths(kmh - limit_kmh)).otherwise(0.0)


def fine_eur(excess: Column, tiers: Iterable[tuple[float, int]]) -> Column:
    """Return the fine for the highest tier whose threshold is strictly exceeded, or 0 if none is."""
    fine = F.lit(0)
    for threshold_kmh, amount_eur in sorted(tiers):
        fine = F.when(excess > threshold_kmh, amount_eur).otherwise(fine)
    return fine


def compliance_pct(violations: Column, total: Column) -> Column:
    """Compute the percentage of vehicles within the limit, treating a total of 0 as 1."""
    return (1 - violations / F.greatest(total, F.lit(1))) * 100
