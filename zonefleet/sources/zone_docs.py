"""Zone documents: JSON files of the form
``{"zones": [{"id_zone": 1, "polygon": [{"lat": .., "lng": ..}, ...]}, ...]}``.

Documents are parsed with ``from_json`` against a declared schema, so a
document is checked the same way whether it sits in a file or in a table
column.  A document is valid when it parses as one JSON object, ``zones`` is a
non-empty array, and every zone has a non-null integer id and a closed ring of
at least four points whose coordinates are JSON numbers.  Extra keys and
repeated ids are allowed; winding is not checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonefleet.schemas import ZONE_DOCUMENT

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


class ZoneDocumentError(ValueError):
    """A zone document cannot be used."""


def _ring_ok(poly: Column) -> Column:
    n = F.size(poly)
    first, last = F.get(poly, 0), F.get(poly, n - 1)
    return (
        poly.isNotNull() & (n >= 4)
        & F.forall(poly, lambda p: p.isNotNull() & p["lat"].isNotNull() & p["lng"].isNotNull())
        & (first["lat"] == last["lat"]) & (first["lng"] == last["lng"])
    )


def _one_json_value(content: Column) -> Column:
    """Whether ``content`` is one JSON value with nothing after it.

    The parser stops at the end of the first value, so the text is also read as the
    only item of a list and as a member that another one follows.
    """
    listed = F.from_json(F.concat(F.lit("["), content, F.lit("]")), f"array<{ZONE_DOCUMENT.simpleString()}>", _PARSE_OPTIONS)
    followed = F.from_json(F.concat(F.lit('{"d":'), content, F.lit(',"end":1}')), f"struct<d:{ZONE_DOCUMENT.simpleString()},end:int>", _PARSE_OPTIONS)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, 0).isNotNull() & (followed["end"] == 1), F.lit(False))


def parse_zone_documents(docs: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_doc`` (parsed document), ``valid`` and ``zone_count`` (null unless valid)."""
    doc = F.from_json(F.col(content), ZONE_DOCUMENT, _PARSE_OPTIONS)
    zones = F.col("_doc.zones")
    zone_ok = F.forall(zones, lambda z: z.isNotNull() & z["id_zone"].isNotNull() & _ring_ok(z["polygon"]))
    valid = F.coalesce(
        _one_json_value(F.col(content)) & F.col("_doc").isNotNull() & zones.isNotNull() & (F.size(zones) > 0) & zone_ok,
        F.lit(False),
    )
    return (
        docs.withColumn("_doc", doc)
        .withColumn("valid", valid)
        .withColumn("zone_count", F.when(F.col("valid"), F.size(zones)).cast("int"))
    )


def validate_zone_files(zone_files: DataFrame) -> DataFrame:
    """One row per document: file_name, valid, zone_count."""
    return parse_zone_documents(zone_files).select("file_name", "valid", "zone_count")


def flatten_zone_documents(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid documents as one row per zone: *keep, zone_pos, id_zone, polygon."""
    keep = ["file_name"] if keep is None else list(keep)
    return (
        parsed.where("valid")
        .select(*keep, F.posexplode("_doc.zones").alias("zone_pos", "_z"))
        .select(*keep, F.col("zone_pos").cast("bigint"),
                F.col("_z.id_zone").alias("id_zone"), F.col("_z.polygon").alias("polygon"))
    )


def read_zone_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON zone document, or all below a folder, as one zone table (zone_pos, id_zone, polygon).

    Zones are numbered in the order of their documents' paths, then within the document.
    Fails -- with one small job, before any ping is read -- when the path is missing or
    empty, or when a document is malformed or holds an invalid zone.
    """
    docs = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_path"), F.col("value").alias("content"))
    parsed = parse_zone_documents(docs)
    checked = parsed.select("_path", "valid").collect()
    bad = [r["_path"] for r in checked if not r.valid]
    if bad or not checked:
        raise ZoneDocumentError(f"invalid zone documents: {bad[:10] or path}")
    before = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    numbered = parsed.withColumn("_before", F.coalesce(F.sum("zone_count").over(before), F.lit(0)))
    return flatten_zone_documents(numbered, keep=["_before"]).select(
        (F.col("_before") + F.col("zone_pos")).alias("zone_pos"), "id_zone", "polygon")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """A zone table from ``path``: Parquet files, told by their first bytes, or else JSON documents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    head = files.select(F.substring("content", 1, 4)).first()
    if head is not None and bytes(head[0]) == b"PAR1":
        return spark.read.parquet(path)
    return read_zone_documents(spark, path)


def valid_city_documents(zone_files: DataFrame) -> DataFrame:
    """Valid documents that name a city, with their parse result."""
    return parse_zone_documents(zone_files).where(F.col("valid") & F.col("city").isNotNull())


def latest_city_documents(parsed: DataFrame) -> DataFrame:
    """Each city's latest valid document (by uploaded_at, ties to the greatest file_name)."""
    docs = parsed.where(F.col("valid") & F.col("city").isNotNull())
    latest = docs.groupBy("city").agg(F.max(F.struct("uploaded_at", "file_name")).alias("_latest")).select("city", "_latest.file_name")
    return docs.join(latest, ["city", "file_name"], "left_semi")


def zone_set_changes(zone_files: DataFrame) -> DataFrame:
    """Per city, what changed from each valid document to the next one.

    Documents are ordered by uploaded_at, then file_name; an id repeated
    within a document counts by its first occurrence.  Columns: city,
    file_name, previous_file, id_zone, change ('added', 'removed', 'changed').
    """
    docs = valid_city_documents(zone_files)
    order = Window.partitionBy("city").orderBy("uploaded_at", "file_name")
    pairs = docs.select(
        "city", "file_name", F.lag("file_name").over(order).alias("previous_file"),
    ).where(F.col("previous_file").isNotNull())
    zones = flatten_zone_documents(docs, keep=["file_name"])
    first = zones.groupBy("file_name", "id_zone").agg(
        F.min_by("polygon", "zone_pos").alias("polygon")
    )
    new = first.withColumnRenamed("polygon", "_new")
    old = first.withColumnRenamed("file_name", "previous_file").withColumnRenamed("polygon", "_old")
    newer = pairs.join(new, "file_name")
    older = pairs.join(old, "previous_file")
    both = newer.join(older, ["city", "file_name", "previous_file", "id_zone"], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~(F.col("_new") == F.col("_old")), "changed")
    )
    return (
        both.select("city", "file_name", "previous_file", "id_zone", change.alias("change"))
        .where(F.col("change").isNotNull())
    )
