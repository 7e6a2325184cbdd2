"""Enforcement rules for the road section and settings for the streaming jobs."""

import math
from dataclasses import dataclass, replace

from roadspan.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS
from roadspan.functions.plates import UNREAD_PLATE

ENTRY_RADAR = "A"
EXIT_RADAR = "B"
RADARS = (ENTRY_RADAR, EXIT_RADAR)

# No road vehicle is faster, so a trip above this speed pairs two different vehicles.
MAX_PLAUSIBLE_KMH = 250.0

# The fine schedule: (km/h over the limit that must be exceeded, fine in euros).
FINE_STEPS = ((0, 68), (20, 90), (30, 135), (40, 400), (50, 1500))

TRAFFIC_WINDOW_MS = 30 * SECOND_MS


@dataclass(frozen=True)
class Rules:
    """Parameters for pairing detections into trips and classifying trips as violations."""

    distance_km: float = 3.0
    limit_kmh: float = 110.0
    max_travel_ms: int = 30 * MINUTE_MS
    fine_steps: tuple[tuple[float, int], ...] = FINE_STEPS

    def __post_init__(self) -> None:
        for name in ("distance_km", "limit_kmh", "max_travel_ms"):
            if not 0 < getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be a positive number, not {getattr(self, name)}"
                )

    def speeding_only(self) -> "Rules":
        """Return these rules with the pairing range limited to travel times that can be a violation.

        That is 98 seconds instead of 30 minutes by default, so a violations-only job compares far
        fewer detections and keeps less state without missing any violations.
        """
        # A speed may be rounded up by as much as 0.05 km/h before it is compared with the limit.
        slowest_kmh = self.limit_kmh - 0.05
        if slowest_kmh <= 0:
            return self
        longest_ms = math.ceil(self.distance_km / slowest_kmh * HOUR_MS)
        return replace(self, max_travel_ms=min(self.max_travel_ms, longest_ms))


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class StreamSettings:
    """Allowed lateness, trigger intervals and state store settings for the streaming jobs.

    With ``drain``, a job processes all available messages and stops instead of running on its trigger
    interval. ``floods`` lists hot keys as (plate, radar) pairs; their detections are salted across
    ``flood_salts`` keys in the pairing state. Use the ``approx_frequent_plates`` job to identify
    plates that need salting. More can be added on any restart.

    These settings cannot change after a checkpoint's first run: ``flood_salts``, ``window_ms``,
    ``state_partitions`` (by default the session's shuffle partitions) and ``state_on_disk`` (RocksDB
    rather than the heap).
    """

    trip_lateness_ms: int = 15 * MINUTE_MS
    stats_lateness_ms: int = MINUTE_MS
    window_ms: int = TRAFFIC_WINDOW_MS
    trip_cadence_ms: int = 5 * SECOND_MS
    stats_cadence_ms: int = 15 * SECOND_MS
    drain: bool = False
    state_partitions: int | None = None
    state_on_disk: bool = True
    floods: tuple[tuple[str, str], ...] = ((UNREAD_PLATE, ENTRY_RADAR),)
    flood_salts: int = 32

    def __post_init__(self) -> None:
        for name in (
            "trip_lateness_ms",
            "stats_lateness_ms",
            "trip_cadence_ms",
            "stats_cadence_ms",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        for name in ("window_ms", "flood_salts", "state_partitions"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


LIVE = StreamSettings()
