"""Column expressions for parcel volumes and geographic distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

from starloom.functions import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0


def product_volume() -> Column:
    """Return a source product's volume in cubic centimetres; null if any dimension is null."""
    return col("product_length_cm") * col("product_height_cm") * col("product_width_cm")


def haversine_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance between coordinates in degrees; exactly 0 if equal, null if any is null."""
    sin_half_dlat = sin(radians(column(lat_b) - column(lat_a)) / 2)
    sin_half_dlng = sin(radians(column(lng_b) - column(lng_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng**2
    )
    # Floating-point error can push the value just outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def cartesian_km(lat: ColumnOrName, lng: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, avoiding grid discontinuities at the antimeridian and poles."""
    lat, lng = radians(lat), radians(lng)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lng),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lng),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
