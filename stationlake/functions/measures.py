"""Physical plausibility ranges and checks for weather measures."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive limits, in the units of the feed: %, hPa, °C, metres and metres per second.
PLAUSIBLE_RANGES = {
    "humidity": (0, 100),
    "mslp": (850, 1100),
    "temperature": (-90, 60),
    "visibility": (0, math.inf),
    "wind_gust": (0, 120),
    "wind_speed": (0, 120),
}

# The 16-point compass, clockwise from north.
COMPASS_POINTS = tuple("N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split())

# In °C. Frost is below FROST_THRESHOLD; heat is at or above HEAT_THRESHOLD.
FROST_THRESHOLD = 0
HEAT_THRESHOLD = 25


def is_plausible(measure: str) -> Column:
    """Check whether the measure is in its plausible range: false for NaN, null for null."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def plausible_or_null(measure: str) -> Column:
    """Return the measure if it is in its plausible range, otherwise null."""
    return F.when(is_plausible(measure), F.col(measure))


def finite_or_null(measure: str) -> Column:
    """Return the measure with NaN and infinity replaced by null."""
    return F.when(F.abs(measure) < math.inf, F.col(measure))
