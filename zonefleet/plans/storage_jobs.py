"""Jobs that change stored tables in place: erasing a driver, publishing zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import new_run_dir, written_once
from zonefleet.sources.csv_export import first_field
from zonefleet.sources.pings import read_table
from zonefleet.sources.versions import VersionedTable
from zonefleet.sources.zone_docs import flatten_zone_documents, latest_city_documents, parse_zone_documents

ZONE_KEYS = ["city", "file_name", "uploaded_at"]
PUBLISHED = ["city", "file_name", "zone_pos", "id_zone", "polygon"]


def erase_rows(tables: dict[str, tuple[VersionedTable, str, Column]]) -> DataFrame:
    """Erase matching rows from stored tables and report what was removed from which source.

    ``tables`` maps a name to the table, its column that names a row's source, and the
    condition.  One row per source that held a match: table_name, source, rows_before,
    rows_erased.  A table is counted before it is changed; after a stop, a second run erases
    and reports the rest.
    """
    reports = []
    for name, (table, source, match) in tables.items():
        counts = table.read().groupBy(F.col(source).alias("source")).agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if(match).alias("rows_erased")).where("rows_erased > 0")
        reports.append(written_once(counts.select(F.lit(name).alias("table_name"), "source", "rows_before", "rows_erased"), "erasure-report"))
        table.erase(match)
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report


def driver_history(driver: str) -> dict[str, tuple[str, Column]]:
    """Where each table names the source of a row, and which rows are ``driver``'s (exact text)."""
    return {"pings": ("batch_file", F.col("driver") == driver),
            "ping_csv_lines": ("file_name", first_field(F.col("line")) == driver),
            "session_log": ("run_id", F.col("driver") == driver)}


def erase_driver_history_job(spark: SparkSession, tables_dir: str, driver: str = "f1ee7000") -> DataFrame:
    """Store all tables without one driver's rows and report what was erased per source.

    The tables in ``tables_dir`` are only read: the first version of each stored table
    lists their files.
    """
    run, tables = new_run_dir(spark, "erasure"), {}
    for name, (source, match) in driver_history(driver).items():
        table = VersionedTable(spark, f"{run}/{name}")
        table.adopt(f"{tables_dir}/{name}.parquet")
        tables[name] = table, source, match
    return erase_rows(tables)


def publish_zones(uploads: DataFrame, published: VersionedTable, rejected: str) -> None:
    """Replace each city's zones by those of its latest valid upload, all in one step.

    A city keeps its zones if ``uploads`` has no valid document for it, or only older ones, so
    uploads may come in any order and again.  Invalid uploads, and those without a city,
    change nothing and are added to the table ``rejected``.
    """
    parsed = parse_zone_documents(uploads)
    parsed.where(~F.col("valid") | F.col("city").isNull()).select("file_name", "uploaded_at", "city", "valid").write.mode("append").parquet(rejected)
    fresh = flatten_zone_documents(latest_city_documents(parsed), keep=ZONE_KEYS)
    if published.files():
        both = published.read().unionByName(fresh).distinct()
        newest = both.groupBy("city").agg(F.max(F.struct("uploaded_at", "file_name")).alias("_newest"))
        fresh = both.join(newest, "city").where(F.struct("uploaded_at", "file_name") == F.col("_newest")).drop("_newest")
    published.replace(fresh.coalesce(1))


def publish_zone_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published zones after all uploads: each city's latest valid document."""
    run = new_run_dir(spark, "published-zones")
    table = VersionedTable(spark, f"{run}/zones")
    publish_zones(read_table(spark, tables_dir, "zone_files"), table, f"{run}/rejected")
    return table.read().select(*PUBLISHED)
