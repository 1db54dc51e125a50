"""Declared schemas of the landing tables.

Tables are read under these schemas, never inferred.  Points are
``struct<lng, lat>`` in WGS 84 degrees; timestamps are UTC instants.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POINT = StructType([StructField("lng", DoubleType()), StructField("lat", DoubleType())])


def _s(*fields):
    return StructType([StructField(n, t) for n, t in fields])


FARMS = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("location", POINT),
    ("total_area_hectares", DecimalType(10, 2)),
    ("established_date", DateType()),
    ("contact_email", StringType()),
    ("contact_phone", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

LOTS = _s(
    ("id", LongType()),
    ("farm_id", LongType()),
    ("lot_number", IntegerType()),
    ("area_hectares", DecimalType(8, 2)),
    ("tree_density", IntegerType()),
    ("soil_type", StringType()),
    ("elevation_meters", IntegerType()),
    ("boundary", StringType()),
    ("centroid", POINT),
    ("planting_date", DateType()),
    ("last_harvest", DateType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

TREES = _s(
    ("id", LongType()),
    ("farm_id", LongType()),
    ("lot_id", LongType()),
    ("tree_code", StringType()),
    ("location", POINT),
    ("variety", StringType()),
    ("planting_date", DateType()),
    ("age_years", IntegerType()),
    ("height_meters", DecimalType(4, 2)),
    ("trunk_diameter_cm", DecimalType(5, 2)),
    ("health_status", StringType()),
    ("last_inspection", DateType()),
    ("maturity_index", DecimalType(5, 2)),
    ("fungal_threat_level", DecimalType(5, 2)),
    ("security_events_count", IntegerType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

TREE_UPDATES = _s(
    ("change_id", LongType()),
    ("tree_id", LongType()),
    ("tree_code", StringType()),
    ("health_status", StringType()),
    ("maturity_index", DecimalType(5, 2)),
    ("fungal_threat_level", DecimalType(5, 2)),
    ("height_meters", DecimalType(4, 2)),
    ("security_events_count", IntegerType()),
    ("last_inspection", DateType()),
    ("updated_at", TimestampType()),
    ("received_at", TimestampType()),
)

TREE_RECORDS = _s(
    ("id", StringType()),
    ("farm_id", StringType()),
    ("lot_id", IntegerType()),
    (
        "location",
        _s(("latitude", DoubleType()), ("longitude", DoubleType()), ("altitude", DoubleType())),
    ),
    (
        "metrics",
        _s(
            ("maturity_index", DoubleType()),
            ("security_events", IntegerType()),
            ("fungal_threat", DoubleType()),
            ("canopy_grading", DoubleType()),
            ("tree_age", IntegerType()),
            ("tree_density", DoubleType()),
        ),
    ),
    ("status", StringType()),
    ("last_updated", TimestampType()),
)

SECURITY_EVENTS = _s(
    ("id", LongType()),
    ("tree_id", LongType()),
    ("event_type", StringType()),
    ("severity", StringType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("resolved", BooleanType()),
    ("notes", StringType()),
)

WEATHER_READINGS = _s(
    ("id", LongType()),
    ("lot_id", LongType()),
    ("condition", StringType()),
    ("temperature", DoubleType()),
    ("humidity", DoubleType()),
    ("rainfall", DoubleType()),
    ("wind_speed", DoubleType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
)

QUERY_LOG = _s(
    ("id", LongType()),
    ("endpoint", StringType()),
    ("query", StringType()),
    ("parameters", StringType()),
    ("execution_time", DoubleType()),
    ("ts", TimestampType()),
)

REQUEST_LOG = _s(
    ("id", LongType()),
    ("endpoint", StringType()),
    ("status_code", IntegerType()),
    ("response_time", DoubleType()),
    ("success", BooleanType()),
    ("error", StringType()),
    ("data_size", IntegerType()),
    ("ts", TimestampType()),
)

HARVESTS = _s(
    ("id", LongType()),
    ("lot_id", LongType()),
    ("harvest_date", DateType()),
    ("kilograms", DecimalType(10, 2)),
)

SCHEMAS = {
    "farms": FARMS,
    "lots": LOTS,
    "trees": TREES,
    "tree_updates": TREE_UPDATES,
    "tree_records": TREE_RECORDS,
    "security_events": SECURITY_EVENTS,
    "weather_readings": WEATHER_READINGS,
    "query_log": QUERY_LOG,
    "request_log": REQUEST_LOG,
    "harvests": HARVESTS,
}

# Identity column of each table: rows equal in it are re-sent copies.
KEYS = {
    "farms": "id",
    "lots": "id",
    "trees": "id",
    "tree_updates": "change_id",
    "tree_records": "id",
    "security_events": "id",
    "weather_readings": "id",
    "query_log": "id",
    "request_log": "id",
    "harvests": "id",
}

# Columns the registry tables require (NOT NULL in the declared model).
REQUIRED = {
    "farms": ["name", "slug", "location"],
    "lots": ["farm_id", "lot_number", "area_hectares"],
    "trees": ["farm_id", "lot_id", "tree_code", "location"],
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS = {
    "farms": {"name": 255, "slug": 255, "contact_email": 255, "contact_phone": 50},
    "lots": {"soil_type": 100},
    "trees": {"variety": 100, "tree_code": 50, "health_status": 50},
}

# Natural keys that the declared model makes unique.
NATURAL_KEYS = {
    "farms": ["slug"],
    "lots": ["farm_id", "lot_number"],
    "trees": ["tree_code"],
}
