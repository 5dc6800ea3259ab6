"""Column expressions for GeoJSON geometry. A ring is an array of [longitude, latitude] points, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column, is_true

EARTH_RADIUS_KM = 6371.0

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_geometry(json_text: ColumnOrName) -> Column:
    """Parse a geometry's `type` and `coordinates` (items as JSON strings); null unless it is a single JSON object.

    Spark ignores content after the first JSON value. To detect it, the input is wrapped in an array that must end with
    a second, sentinel element containing the input's own hash, which trailing content cannot reproduce.
    """
    checksum = F.md5(json_text)
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(',{"coordinates":["'), checksum, F.lit('"]}]')
    )
    parsed_items = F.from_json(
        wrapped_json,
        "array<struct<type: variant, coordinates: array<string>>>",
        _STRICT_JSON,
    )

    def has_sentinel(items: Column) -> Column:
        return (F.array_size(items) == 2) & (
            F.get(items, 1)["coordinates"] == F.array(checksum)
        )

    return F.get(F.get(F.filter(F.array(parsed_items), has_sentinel), 0), 0)


def geometry_type(geometry: ColumnOrName) -> Column:
    """Return a parsed geometry's `type`; null if it is missing or not a string."""
    type_variant = as_column(geometry)["type"]
    return F.when(
        F.schema_of_variant(type_variant) == "STRING", type_variant.cast("string")
    )


def outer_ring(geometry: ColumnOrName) -> Column:
    """Return the exterior ring of a parsed Polygon; null unless it is a non-empty array of numeric points."""

    def has_valid_points(ring: Column) -> Column:
        return (F.array_size(ring) > 0) & F.forall(
            ring, lambda point: F.isnotnull(F.get(point, 0) + F.get(point, 1))
        )

    first_ring = F.from_json(
        F.get(as_column(geometry)["coordinates"], 0),
        "array<array<double>>",
        _STRICT_JSON,
    )
    return F.when(
        geometry_type(geometry) == "Polygon",
        F.get(F.filter(F.array(first_ring), has_valid_points), 0),
    )


def is_closed(ring: ColumnOrName) -> Column:
    """Check whether a ring has at least two points and its last point equals its first."""
    return is_true(
        (F.array_size(ring) > 1) & (F.get(ring, 0) == F.try_element_at(ring, F.lit(-1)))
    )


def drop_closing_point(ring: ColumnOrName) -> Column:
    """Drop the duplicate closing point if the ring is closed."""
    return F.when(is_closed(ring), F.slice(ring, 1, F.array_size(ring) - 1)).otherwise(
        as_column(ring)
    )


def ring_mean(ring: ColumnOrName) -> tuple[Column, Column]:
    """Return the mean longitude and latitude of a ring's points."""

    def mean_coordinate(axis: int) -> Column:
        return F.aggregate(
            ring, F.lit(0.0), lambda acc, point: acc + point[axis]
        ) / F.array_size(ring)

    return mean_coordinate(0), mean_coordinate(1)


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance between two points, in kilometres."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.sin(F.radians(lon_b - lon_a) / 2) ** 2
        * F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def position_km(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates, avoiding antimeridian and pole discontinuities."""
    axis_distance_km = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance_km * F.cos(F.radians(lon)),
        "y": axis_distance_km * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
