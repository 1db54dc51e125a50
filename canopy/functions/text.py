"""Normalisation rules for the free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored health_status values, after trimming and lower-casing, that count as
# healthy and as unhealthy; anything else (fair, unknown, NULL) is neither.
HEALTHY_STATUSES = ["healthy", "excellent", "good"]
UNHEALTHY_STATUSES = ["poor", "critical", "dead"]

# Severity levels of a security event.
SEVERITIES = ["low", "medium", "high", "critical"]

# Status values a device tree record may carry.
TREE_RECORD_STATUSES = ["healthy", "diseased", "damaged", "mature", "young"]

# Weather conditions a reading may carry.
WEATHER_CONDITIONS = ["sunny", "cloudy", "rainy", "stormy"]

# Standard description of each security event type.
EVENT_DESCRIPTIONS = {
    "pest_infestation": "Cocoa pod borer detected on tree",
    "disease_outbreak": "Witches' broom disease symptoms observed",
    "weather_damage": "Storm damage to branches and pods",
    "theft_attempt": "Unauthorized access detected in area",
    "equipment_malfunction": "Monitoring sensor malfunction",
    "irrigation_failure": "Irrigation system failure in sector",
}


def norm(c: Column) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(F.trim(c))


def is_healthy(status: Column) -> Column:
    return F.coalesce(norm(status).isin(HEALTHY_STATUSES), F.lit(False))


def is_unhealthy(status: Column) -> Column:
    return F.coalesce(norm(status).isin(UNHEALTHY_STATUSES), F.lit(False))


def norm_severity(c: Column) -> Column:
    """Severity trimmed and lower-cased; NULL unless it is a known level."""
    s = norm(c)
    return F.when(s.isin(SEVERITIES), s)


def norm_event_type(c: Column) -> Column:
    """Event type trimmed, lower-cased, inner white space turned into '_'."""
    return F.regexp_replace(norm(c), r"\s+", "_")


def event_description(event_type: Column) -> Column:
    pairs = []
    for k, v in EVENT_DESCRIPTIONS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), event_type)
