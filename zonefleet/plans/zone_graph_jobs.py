"""Jobs on the zone map itself (geometry and neighbour graph), on driver flow
between zones, and on zone assignment variants (nearest zone, zone versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonefleet.config import cut_lineage
from zonefleet.functions.geometry import is_finite, strictly_inside
from zonefleet.functions.timefmt import epoch_micros
from zonefleet.operators.graph import connected_components, hop_distances, pagerank, undirected
from zonefleet.operators.nearest import nearest_zones
from zonefleet.operators.spatial import build_zone_index
from zonefleet.operators.zone_geometry import adjacent_pairs, area_centroid, overlap_pairs
from zonefleet.plans.common import clean_pings, zone_index, zoned_all
from zonefleet.sources.pings import read_table
from zonefleet.sources.zone_docs import flatten_zone_documents, valid_city_documents


def zone_area_centroid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's planar area, area centroid and ring orientation."""
    return area_centroid(read_table(spark, tables_dir, "zones"))


def zone_adjacency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zones whose boundaries share a stretch of edge."""
    return adjacent_pairs(zone_index(spark, tables_dir))


def zone_overlap_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zones whose interiors overlap, with the overlap area."""
    return overlap_pairs(zone_index(spark, tables_dir))


def _zone_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    index = zone_index(spark, tables_dir)
    nodes = index.zones.select("zone_pos", "id_zone")
    edges = cut_lineage(undirected(adjacent_pairs(index), "zone_pos_a", "zone_pos_b"))
    return nodes, edges


def zone_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of zones through shared edges, labelled by their smallest zone_pos."""
    nodes, edges = _zone_graph(spark, tables_dir)
    labels = connected_components(nodes, "zone_pos", edges)
    return nodes.join(labels.withColumnRenamed("node", "zone_pos"), "zone_pos").select(
        "zone_pos", "id_zone", "component"
    )


def zone_hop_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest boundary crossings between every ordered pair of connected zones."""
    nodes, edges = _zone_graph(spark, tables_dir)
    return hop_distances(nodes, "zone_pos", edges).select(
        F.col("src").alias("zone_pos_from"), F.col("dst").alias("zone_pos_to"), F.col("hops").cast("int")
    )


def zone_flow_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones in the driver flow graph weighted by transitions."""
    from zonefleet.plans.zone_reports import zone_transitions_od_job

    flows = zone_transitions_od_job(spark, tables_dir)
    return pagerank(flows, "from_zone", "to_zone", "transitions").select(
        F.col("node").alias("id_zone"), "rank"
    )


def nearest_zone_for_unzoned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For clean pings in no zone, the nearest zone and the planar distance to it."""
    lat, lng = F.col("latitude"), F.col("longitude")
    points = zoned_all(spark, tables_dir).where(F.col("id_zone").isNull() & is_finite(lat) & is_finite(lng))
    return nearest_zones(points.select("driver", "ts", "latitude", "longitude"), zone_index(spark, tables_dir))


def zone_versions(zone_files: DataFrame) -> DataFrame:
    """Zones of every valid city document with the time range the document is in
    force: from its upload until the city's next valid upload (ties in upload
    time go to the greatest file_name, so the lesser one is never in force)."""
    docs = valid_city_documents(zone_files)
    order = Window.partitionBy("city").orderBy("uploaded_at", "file_name")
    dated = docs.withColumn("_valid_to", F.lead("uploaded_at").over(order))
    zones = flatten_zone_documents(dated, keep=["file_name", "city", "uploaded_at", "_valid_to"])
    global_pos = F.row_number().over(Window.orderBy("file_name", "zone_pos")) - 1
    return zones.select(
        global_pos.cast("bigint").alias("zone_pos_all"), "zone_pos", "id_zone", "polygon",
        "file_name", "city", "uploaded_at",
        epoch_micros("uploaded_at").alias("valid_from_us"),
        F.coalesce(epoch_micros("_valid_to"), F.lit(2**62)).alias("valid_to_us"),
    )


def point_in_time_zone_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean ping's zone under the zone documents in force at its time.

    File and zone are null where no document applies, also when no document is valid.
    """
    versions = zone_versions(read_table(spark, tables_dir, "zone_files")).select(
        F.col("zone_pos_all").alias("zone_pos"), "id_zone", "polygon",
        F.col("zone_pos").alias("doc_pos"), "file_name", "valid_from_us", "valid_to_us",
    )
    pings = clean_pings(spark, tables_dir).select("driver", "ts", "latitude", "longitude")
    if versions.isEmpty():
        return pings.withColumns({"file_name": F.lit(None).cast("string"), "id_zone": F.lit(None).cast("long")})
    index = build_zone_index(versions, payload=("doc_pos", "file_name", "valid_from_us", "valid_to_us"))
    x, y = F.col("longitude"), F.col("latitude")
    us = epoch_micros("ts")
    joined = pings.withColumn("_zf_cell", index.cell_of(y, x)).join(index.cell_table(), "_zf_cell", "left")
    hits = F.filter("_zf_cands", lambda z: (z["valid_from_us"] <= us) & (us < z["valid_to_us"])
                    & (z["is_full"] | strictly_inside(z["edges"], x, y)))
    ranked = F.transform(hits, lambda z: F.struct(
        z["valid_from_us"].alias("k1"), z["file_name"].alias("k2"), (-z["doc_pos"]).alias("k3"),
        z["file_name"].alias("file_name"), z["id_zone"].alias("id_zone")))
    best = F.array_max(ranked)
    return joined.select("driver", "ts", "latitude", "longitude", best.alias("_b")).select(
        "driver", "ts", "latitude", "longitude",
        F.col("_b.file_name").alias("file_name"), F.col("_b.id_zone").alias("id_zone"),
    )
