"""Report validation rules. Spark orders NaN above every number, so upper bounds also reject NaN."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Validation rules in priority order: the first one that fails is the rejection reason.
VALIDITY_RULES = {
    "position": "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180",
    "speed": "sog IS NULL OR (sog >= 0 AND sog < 102.3D)",
    "mmsi": "length(mmsi) = 9",
}

# Sentinel values that a transceiver sends when a navigation field has no reading.
NOT_AVAILABLE_SENTINELS = {
    "latitude": 91.0,
    "longitude": 181.0,
    "sog": 102.3,
    "cog": 360.0,
    "heading": 511.0,
}

# Range of valid readings for each navigation field.
USABLE_RANGES = {
    "latitude": "latitude BETWEEN -90 AND 90",
    "longitude": "longitude BETWEEN -180 AND 180",
    "sog": "sog >= 0 AND sog < 102.3D",
    "cog": "cog >= 0 AND cog < 360",
    "heading": "heading >= 0 AND heading < 360",
}

UNKNOWN_STATUS = -1
MAX_REALISTIC_KNOTS = 50
MIN_MOVING_KNOTS = 0.5
REPORTING_GAP_SECONDS = 30 * 60


def is_valid() -> Column:
    """True if a report passes every rule. The range checks are pushed down to the Parquet scan."""
    return expr(" AND ".join(f"({rule})" for rule in VALIDITY_RULES.values()))


def first_failed_rule() -> Column:
    """Return the name of the first rule that a report fails, or null if it is valid."""
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDITY_RULES.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def has_realistic_speed() -> Column:
    """True if the speed is known and realistic for a vessel."""
    return expr(f"sog BETWEEN 0 AND {MAX_REALISTIC_KNOTS}")


def is_movement() -> Column:
    """True if a report has a realistic speed and course."""
    return has_realistic_speed() & expr("cog BETWEEN 0 AND 360")


def is_moving(speed_col: str = "sog") -> Column:
    """True if the speed exceeds the drift of a moored or anchored vessel."""
    return expr(f"{speed_col} >= {MIN_MOVING_KNOTS}D")
