"""Jobs that compare uploaded zone documents by the pings that fall in their zones.

All documents go into one zone index.  Each ping meets it once and learns its zone in
every document, so a further document costs no further pass over the pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.geometry import strictly_inside
from zonefleet.operators.ranking import top_sessions_per_zone
from zonefleet.operators.sessions import anchored_sessions
from zonefleet.operators.spatial import ZoneIndex, build_zone_index
from zonefleet.plans.common import clean_pings
from zonefleet.schemas import SESSION_COLUMNS
from zonefleet.sources.pings import drop_null_pings, read_table
from zonefleet.sources.zone_docs import flatten_zone_documents, parse_zone_documents, valid_city_documents

PLACES = "array<struct<file_name:string,id_zone:bigint,place:bigint>>"


def document_index(parsed: DataFrame) -> ZoneIndex | None:
    """An index over the zones of all valid documents, or None without any.

    ``place`` numbers the zones of all documents; those of one document that share an id share it.
    """
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    docs = parsed.where("valid").withColumn("_before", F.coalesce(F.sum("zone_count").over(before), F.lit(0)))
    zones = written_once(flatten_zone_documents(docs, keep=["file_name", "_before"]).select(
        "file_name", (F.col("_before") + F.col("zone_pos")).alias("zone_pos"), "id_zone", "polygon")
        .withColumn("place", F.min("zone_pos").over(Window.partitionBy("file_name", "id_zone"))), "document-zones")
    return None if zones.isEmpty() else build_zone_index(zones, payload=("file_name", "place"))


def places_by_document(points: DataFrame, index: ZoneIndex) -> DataFrame:
    """Points in at least one document's zones, with ``places``: for each such document
    its first zone, in document order, that strictly contains the point."""
    x, y = F.col("longitude"), F.col("latitude")

    def add(places, zone):
        # Candidates come document by document, so a document that has its zone needs no further test.
        done = F.coalesce(F.get(places, F.size(places) - 1)["file_name"] == zone["file_name"], F.lit(False))
        place = F.struct(zone["file_name"].alias("file_name"), zone["id_zone"].alias("id_zone"), zone["place"].alias("place"))
        return F.when(done, places).when(zone["is_full"] | strictly_inside(zone["edges"], x, y), F.concat(places, F.array(place))).otherwise(places)

    joined = points.withColumn("_zf_cell", index.cell_of(y, x)).join(index.cell_table(), "_zf_cell")
    placed = F.aggregate("_zf_cands", F.array().cast(PLACES), add)
    # A generator keeps later filters from repeating the containment tests.
    return joined.select(*points.columns, F.explode(F.array(placed)).alias("places")).where(F.size("places") > 0)


def backtest_zone_documents(pings: DataFrame, zone_files: DataFrame) -> DataFrame:
    """The most active drivers per zone under each valid zone document alone.

    Columns: file_name, driver, session_created_at, id_zone, count.  Documents are
    validated first; without a valid one no ping is read.
    """
    index = document_index(parse_zone_documents(zone_files))
    if index is None:
        return pings.sparkSession.createDataFrame([], "file_name string, driver string, session_created_at timestamp, id_zone long, count int")
    points = drop_null_pings(pings).select("driver", "ts", "latitude", "longitude")
    named = index.zones.select("place", "file_name", "id_zone").dropna(subset=["file_name", "id_zone"]).distinct()
    # A ping stays one row with the places it counts for, not a row per document.
    zoned = places_by_document(points, index).select("driver", "ts", F.col("places.place").alias("id_zone"))
    best = top_sessions_per_zone(anchored_sessions(zoned, ["driver"], each="id_zone")).withColumnRenamed("id_zone", "place")
    return best.join(named, "place").select("file_name", *SESSION_COLUMNS)


def backtest_zone_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who would lead each zone under each uploaded zone document."""
    return backtest_zone_documents(read_table(spark, tables_dir, "pings"), read_table(spark, tables_dir, "zone_files"))


def zone_document_crosswalk(pings: DataFrame, zone_files: DataFrame) -> DataFrame:
    """Where the pings of each zone of a city's document fall in the document after it.

    One row per newer document and pair of zones that holds a ping: city, file_name,
    previous_file, old_zone, new_zone (null: in no zone), pings, and share, the part of the
    old zone's pings (null without an old zone).
    """
    docs = valid_city_documents(zone_files)
    index = document_index(docs)
    schema = "city string, file_name string, previous_file string, old_zone long, new_zone long, pings long, share double"
    if index is None:
        return pings.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("city").orderBy("uploaded_at", "file_name")
    pairs = docs.select("city", "file_name", F.lag("file_name").over(order).alias("previous_file")).where(F.col("previous_file").isNotNull())
    # Equal sets of places are counted first: there are few, whatever the number of pings.
    placed = places_by_document(pings.select("latitude", "longitude"), index).groupBy("places").agg(F.count(F.lit(1)).alias("pings"))
    compared = placed.withColumn("_set", F.monotonically_increasing_id()).select("_set", "places", "pings", F.explode("places.file_name").alias("_held"))
    touched = (compared.join(F.broadcast(pairs), (F.col("_held") == F.col("file_name")) | (F.col("_held") == F.col("previous_file")))
               .dropDuplicates(["_set", "file_name"]))

    def zone_in(file: str):
        return F.get(F.filter("places", lambda p: p["file_name"] == F.col(file)), 0)["id_zone"]

    counted = touched.groupBy("city", "file_name", "previous_file", zone_in("previous_file").alias("old_zone"),
                              zone_in("file_name").alias("new_zone")).agg(F.sum("pings").alias("pings"))
    whole = F.sum("pings").over(Window.partitionBy("file_name", "old_zone"))
    return counted.withColumn("share", F.when(F.col("old_zone").isNotNull(), F.col("pings") / whole))


def zone_document_crosswalk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How zones of replaced documents map to those of their successors, by pings."""
    return zone_document_crosswalk(clean_pings(spark, tables_dir), read_table(spark, tables_dir, "zone_files"))
