"""Conversion from UTC to local time using a per-row time zone."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName, as_column
from vouchlens.schemas import quoted

# The program's primary time zone, used as the fallback for rows without one.
DEFAULT_ZONE = "Asia/Jakarta"

# IANA names missing from Java's available zone IDs, mapped to supported equivalents.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@cache
def known_zones() -> tuple[str, ...]:
    """Return the supported IANA zone names, read from the JVM since it performs the conversion."""
    zone_ids = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    names = {
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    return tuple(sorted(names | set(_ZONE_ALIASES)))


def is_known_zone(zone_column: str) -> Column:
    """Check whether ``zone_column`` holds an exact IANA name; ``WIB`` and ``UTC+7`` don't match."""
    names = ", ".join(f"'{name}'" for name in known_zones())
    return F.expr(f"{quoted(zone_column)} IN ({names})")


def coalesce_zones(*zones: ColumnOrName) -> Column:
    """Return the first non-null time zone, falling back to :data:`DEFAULT_ZONE`."""
    return F.coalesce(*zones, F.lit(DEFAULT_ZONE))


def to_local(utc: ColumnOrName, zone_column: str) -> Column:
    """Convert a UTC timestamp to the zone in ``zone_column``, keeping UTC for unknown zones."""
    zone = F.col(zone_column)
    aliases = ", ".join(
        f"'{name}', '{target}'" for name, target in _ZONE_ALIASES.items()
    )
    resolved_zone = F.coalesce(F.try_element_at(F.expr(f"map({aliases})"), zone), zone)
    local = F.convert_timezone(F.lit("UTC"), resolved_zone, utc)
    return F.when(is_known_zone(zone_column), local).otherwise(as_column(utc))


def to_default_zone(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in :data:`DEFAULT_ZONE`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(DEFAULT_ZONE), utc)
