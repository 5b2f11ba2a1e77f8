"""Enrich rows with location attributes from the zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence

UNKNOWN_BOROUGH = "Unknown"
AIRPORT_ZONE = "Airport"


def with_zone(
    df: DataFrame,
    zones: DataFrame,
    location_col: str,
    prefix: str = "",
    copies: int = 1,
) -> DataFrame:
    """Add ``borough``, ``zone_name``, ``is_airport`` and ``is_listed``, prefixed with ``prefix``.

    All rows are kept: null or unmatched locations get the borough ``'Unknown'``. The join has no
    hint, so Spark broadcasts the lookup table only if its files are small. Setting ``copies`` above
    1 salts the join, spreading each location over that many tasks when it is not broadcast.
    """
    zone_id = col("zone.locationid")
    join_condition = col(location_col) == zone_id
    if copies > 1:
        zones = zones.withColumn("copy", explode(sequence(lit(0), lit(copies - 1))))
        join_condition &= pmod(F.hash(*df.columns), lit(copies)) == col("zone.copy")
    zone_cols = {
        "borough": coalesce("zone.borough", lit(UNKNOWN_BOROUGH)),
        "zone_name": col("zone.zone_name"),
        "is_airport": col("zone.service_zone").eqNullSafe(AIRPORT_ZONE),
        "is_listed": zone_id.isNotNull(),
    }
    return df.join(zones.alias("zone"), join_condition, "left").select(
        *df.columns, *(expr.alias(prefix + name) for name, expr in zone_cols.items())
    )
