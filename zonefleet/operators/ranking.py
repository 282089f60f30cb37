"""Most-active-driver rankings per zone.

"Most active" means the best single session: the greatest ``count``, ties
going to the greatest driver id in binary text order.  Winners are found with
a hash aggregate of one (count, driver) maximum per zone -- partially
aggregated before the shuffle, so a zone with a huge share of the sessions
does not load one task -- and joined back to the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.config import written_once
from zonefleet.schemas import require_columns

SESSION_TYPES = {
    "driver": T.StringType(),
    "session_created_at": T.TimestampType(),
    "id_zone": T.LongType(),
    "count": T.IntegerType(),
}


def top_sessions_per_zone(sessions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every session ranked first in its zone by count desc, then driver desc.

    Ties on both survive (same driver, several starts), and exact repeats give
    repeated rows.  Rows with a null zone are ignored.  ``by`` names columns that set
    zones with equal ids apart.  Columns: *by, driver, session_created_at, id_zone, count.
    """
    require_columns(sessions, SESSION_TYPES)
    s = written_once(sessions.select(*by, "driver", "session_created_at", "id_zone", "count").where(
        F.col("id_zone").isNotNull() & F.col("count").isNotNull() & F.col("driver").isNotNull()
    ), "ranked-sessions")
    best = s.groupBy(*by, "id_zone").agg(F.max(F.struct("count", "driver")).alias("_best"))
    return (
        s.join(best, [*by, "id_zone"])
        .where((F.col("count") == F.col("_best.count")) & (F.col("driver") == F.col("_best.driver")))
        .select(*by, "driver", "session_created_at", "id_zone", "count")
    )


def top_driver_per_zone(sessions: DataFrame) -> DataFrame:
    """Exactly one row per zone: greatest count, then greatest driver, then the
    earliest session.  Columns: id_zone, driver, session_created_at, count."""
    require_columns(sessions, SESSION_TYPES)
    return best_session_per_group(sessions.where(F.col("id_zone").isNotNull()), ["id_zone"])


def best_session_per_group(sessions: DataFrame, groups: list[str]) -> DataFrame:
    """One session per group: greatest count, greatest driver, earliest start."""
    best = F.max(F.struct(
        F.col("count"), F.col("driver"),
        (-F.unix_micros("session_created_at")).alias("_neg_start"),
        F.col("session_created_at"),
    )).alias("_b")
    return sessions.groupBy(*groups).agg(best).select(
        *groups,
        F.col("_b.driver").alias("driver"),
        F.col("_b.session_created_at").alias("session_created_at"),
        F.col("_b.count").alias("count"),
    )


def leaderboard(sessions: DataFrame, size: int = 3) -> DataFrame:
    """Per zone the ``size`` drivers with the best single session.

    Columns: id_zone, rank, driver, best_count.  Ordered by best_count desc,
    then driver desc.
    """
    per_driver = sessions.where(F.col("id_zone").isNotNull()).groupBy("id_zone", "driver").agg(
        F.max("count").alias("best_count")
    )
    w = Window.partitionBy("id_zone").orderBy(F.desc("best_count"), F.desc("driver"))
    return (
        per_driver.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= size)
        .select("id_zone", F.col("rank").cast("int"), "driver", F.col("best_count").cast("int"))
    )
