"""Coordinates, great-circle distance and geohash cells."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.columns import ColumnOrName, column, let

EARTH_RADIUS_KM = 6371.0
LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)

# The geohash alphabet and the corresponding standard base-32 digits.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"


class BoundingBox(NamedTuple):
    """Inclusive ranges of latitude and longitude, in degrees."""

    lat: tuple[float, float]
    lon: tuple[float, float]

    def contains(self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
        """Build a bounds predicate for Parquet pushdown. Null, NaN and infinity never match."""
        return column(lat).between(*self.lat) & column(lon).between(*self.lon)


GLOBAL_BOUNDS = BoundingBox(LAT_RANGE, LON_RANGE)
# The documented coverage area of the weather service.
SERVICE_AREA = BoundingBox((49.0, 61.0), (-11.0, 2.0))


def coordinate_error(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return the first validation error for a coordinate, or null if it is valid."""
    lat, lon = column(lat), column(lon)
    return (
        F.when(lat.isNull(), "missing_lat")
        .when(~lat.between(*LAT_RANGE), "bad_lat")
        .when(lon.isNull(), "missing_lon")
        .when(~lon.between(*LON_RANGE), "bad_lon")
    )


def canonical_coordinate() -> dict[str, Column]:
    """Return `lat` and `lon` expressions that normalize -0.0 to 0.0 and preserve other values."""
    return {name: F.col(name) + 0.0 for name in ("lat", "lon")}


def haversine_km(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance in km to two decimals, or null if any argument is null."""
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    lat_term = F.sin((other_lat - lat) / 2) ** 2
    lon_term = F.cos(lat) * F.cos(other_lat) * F.sin((other_lon - lon) / 2) ** 2
    half_chord = F.sqrt(lat_term + lon_term)
    # Clamp the half chord: floating-point error can push it just above 1 for antipodal points.
    angle = 2 * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return F.rint(angle * EARTH_RADIUS_KM * 100) / 100


def geohash_centre(geohash: ColumnOrName) -> Column:
    """Decode a geohash to its centre `lat` and `lon`; null unless it has 1 to 12 valid digits."""
    geohash = column(geohash)
    top_bit = F.length(geohash) * 5 - 1

    def decode_axis(bits: Column, first_bit: Column, extent: float) -> Column:
        # The axes' bits are interleaved. Each bit shifts the centre by half the previous step.
        return F.aggregate(
            F.sequence(first_bit, F.lit(0), F.lit(-2)),
            F.lit(0.0),
            lambda acc, bit: (
                acc
                + (F.getbit(bits, bit) - 0.5) * extent / 2 ** ((first_bit - bit) / 2)
            ),
        )

    centre = let(
        F.conv(F.translate(geohash, GEOHASH_DIGITS, BASE32_DIGITS), 32, 10).cast(
            "bigint"
        ),
        lambda bits: F.struct(
            decode_axis(bits, top_bit - 1, LAT_RANGE[1]).alias("lat"),
            decode_axis(bits, top_bit, LON_RANGE[1]).alias("lon"),
        ),
    )
    return F.when(geohash.rlike(rf"\A[{GEOHASH_DIGITS}]{{1,12}}\z"), centre)
