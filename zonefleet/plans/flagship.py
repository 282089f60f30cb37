"""The most-active-driver job and its stages.

Stages, each a ``DataFrame -> DataFrame`` function:

1. ``drop_null_pings``   -- remove pings with a null driver, time or coordinate;
2. ``map_to_zone``       -- keep pings strictly inside a zone, first zone in file order;
3. ``zone_sessions``     -- anchored 10-minute sessions per (driver, zone), inclusive end;
4. ``top_sessions_per_zone`` -- each zone's best sessions, ties kept;
5. ``append_csv``        -- append to the results folder.

The documented variant uses sessions per driver across zones with an
exclusive end, one dominant zone per session and exactly one winner per zone.

Run as a program::

    python -m zonefleet.plans.flagship PINGS OUTPUT ZONES [--minutes 10] [--documented]

PINGS is a Parquet ping table, ZONES a Parquet zone table or JSON zone documents,
one file or a folder of any name.  Zones are validated before any ping is read; any failure exits
with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.operators.ranking import best_session_per_group, top_sessions_per_zone
from zonefleet.operators.sessions import DEFAULT_DURATION, anchored_sessions
from zonefleet.operators.spatial import ZoneIndex, build_zone_index, map_to_zone
from zonefleet.schemas import SESSION_COLUMNS, require_columns
from zonefleet.sources.pings import drop_null_pings
from zonefleet.sources.session_csv import append_csv
from zonefleet.sources.zone_docs import read_zones

ZONED_TYPES = {"driver": T.StringType(), "ts": T.TimestampType(), "id_zone": T.LongType()}


def zone_sessions(zoned: DataFrame, duration: dt.timedelta = DEFAULT_DURATION,
                  inclusive: bool = True) -> DataFrame:
    """Anchored sessions per (driver, zone): driver, session_created_at, id_zone, count."""
    require_columns(zoned, ZONED_TYPES)
    return anchored_sessions(zoned, ["driver", "id_zone"], "ts", duration, inclusive).select(
        *SESSION_COLUMNS
    )


def zone_sessions_with_end(zoned: DataFrame, duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """``zone_sessions`` plus ``last_event_at``, the time of each session's last ping."""
    require_columns(zoned, ZONED_TYPES)
    return anchored_sessions(zoned, ["driver", "id_zone"], "ts", duration, True)


def driver_sessions(zoned: DataFrame, duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """Anchored sessions per driver across zones, exclusive end:
    driver, session_created_at, count (pings of all zones)."""
    require_columns(zoned, ZONED_TYPES)
    return anchored_sessions(zoned, ["driver"], "ts", duration, inclusive=False).select(
        "driver", "session_created_at", "count"
    )


def dominant_zone_sessions(zoned: DataFrame, duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """Per driver session (exclusive end) the zone with the most pings, ties to the
    larger id; ``count`` is that zone's pings in the session."""
    require_columns(zoned, ZONED_TYPES)
    per_zone = anchored_sessions(zoned, ["driver"], "ts", duration, inclusive=False, by=["id_zone"])
    return (
        per_zone.groupBy("driver", "session_created_at")
        .agg(F.max(F.struct("count", "id_zone")).alias("_d"))
        .select("driver", "session_created_at",
                F.col("_d.id_zone").alias("id_zone"), F.col("_d.count").alias("count"))
    )


def most_active_drivers(pings: DataFrame, zones: ZoneIndex,
                        duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """Coded job: every session tying on the greatest count, then greatest driver, per zone."""
    zoned = map_to_zone(drop_null_pings(pings).select("driver", "ts", "latitude", "longitude"), zones)
    return top_sessions_per_zone(zone_sessions(zoned, duration))


def most_active_drivers_documented(pings: DataFrame, zones: ZoneIndex,
                                   duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """Documented job: exactly one winner per zone from dominant-zone driver sessions.

    Columns: id_zone, driver, session_created_at, count.
    """
    zoned = map_to_zone(drop_null_pings(pings).select("driver", "ts", "latitude", "longitude"), zones)
    return best_session_per_group(dominant_zone_sessions(zoned, duration), ["id_zone"])


def load_zones(spark: SparkSession, location: str) -> ZoneIndex:
    """Build the zone index from a Parquet zone table or JSON zone documents, one file or a folder."""
    return build_zone_index(read_zones(spark, location))


def run(spark: SparkSession, pings_location: str, output: str, zones_location: str,
        duration: dt.timedelta = DEFAULT_DURATION, documented: bool = False) -> None:
    """Validate zones, compute the winners and append them as CSV to ``output``."""
    index = load_zones(spark, zones_location)
    pings = spark.read.parquet(pings_location)
    job = most_active_drivers_documented if documented else most_active_drivers
    append_csv(job(pings, index, duration), output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Most active driver per zone")
    parser.add_argument("pings")
    parser.add_argument("output")
    parser.add_argument("zones")
    parser.add_argument("--minutes", type=float, default=10.0)
    parser.add_argument("--documented", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("most-active-drivers").getOrCreate()
    try:
        run(spark, args.pings, args.output, args.zones,
            dt.timedelta(minutes=args.minutes), args.documented)
    except Exception as exc:  # report and signal failure to the scheduler
        print(f"most-active-drivers failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
