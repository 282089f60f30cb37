"""The append-only CSV sink for session results.

Every append adds new part files with a header line and never removes earlier
content.  Times are written as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC whatever the
session time zone; a null zone is an empty field and reads back as null.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.config import written_once
from zonefleet.schemas import SESSIONS, TIME_TEXT_FORMAT, reject_nested_columns

FILES_PER_RUN = 4

_CSV_OPTIONS = {"header": "true", "timestampFormat": TIME_TEXT_FORMAT, "timeZone": "UTC",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "escape": '"'}


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to the CSV folder ``path`` (header in every part file)."""
    reject_nested_columns(df)
    df.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str | list[str],
                    schema: T.StructType = SESSIONS) -> DataFrame:
    """Read CSV folders written by ``append_csv``; header lines are skipped.

    Any text comes back as it was, line breaks included.  Nulls are written as nothing and
    empty text as ``""``; the reader tells them apart by a mark for nulls, which is drawn
    anew for each read so that no stored text can equal it.
    """
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS)
        .options(mode="FAILFAST", multiLine="true", nullValue=uuid.uuid4().hex, emptyValue="")
        .csv(path)
    )


def _appended(spark: SparkSession, log: str) -> dict[str, str]:
    """Sub-folder of every run in the log."""
    try:
        return {r.run_id: r.part for r in spark.read.schema("run_id string, part string").parquet(log).collect()}
    except AnalysisException:  # no log yet
        return {}


def append_runs(runs: dict[str, DataFrame], folder: str, log: str) -> None:
    """Append each run's rows to the CSV ``folder`` exactly once.

    A run goes to a new sub-folder, and one entry in the table ``log`` then makes it part
    of the results.  A job that stops before the entry leaves a sub-folder that
    ``read_runs`` never looks at, and appends that run again when restarted; runs with an
    entry are skipped.
    """
    done = _appended(next(iter(runs.values())).sparkSession, log) if runs else {}
    for run_id, rows in runs.items():
        if run_id in done:
            continue
        part = f"run-{uuid.uuid4().hex}"
        append_csv(rows, f"{folder}/{part}")
        rows.sparkSession.createDataFrame([(run_id, part)], "run_id string, part string").coalesce(1).write.mode("append").parquet(log)


def append_each_run(rows: DataFrame, run: str, folder: str, log: str) -> None:
    """``append_runs`` for a table whose column ``run`` names the run of each row.

    The table is read once, and Spark appends the runs side by side: each gets its own
    sub-folder and its own entry in ``log``.
    """
    reject_nested_columns(rows)
    spark = rows.sparkSession
    done = _appended(spark, log)
    here = f"append-{uuid.uuid4().hex}"
    named = written_once(rows.select(F.col(run).alias("run_id")).distinct().withColumn("part", F.expr("uuid()")), "pending-runs")
    if done:
        named = named.join(spark.read.parquet(log), "run_id", "left_anti")
    columns = [c for c in rows.columns if c != run]
    (rows.join(named, rows[run] == named["run_id"]).select(*columns, "part").repartition("part", F.pmod(F.xxhash64(*columns), F.lit(FILES_PER_RUN)))
     .write.partitionBy("part").options(**_CSV_OPTIONS).csv(f"{folder}/{here}"))
    named.select("run_id", F.concat(F.lit(f"{here}/part="), "part").alias("part")).coalesce(1).write.mode("append").parquet(log)


def read_runs(spark: SparkSession, folder: str, log: str, schema: T.StructType = SESSIONS) -> DataFrame:
    """The rows of every run that the log lists."""
    parts = [f"{folder}/{part}" for part in _appended(spark, log).values()]
    return read_csv_folder(spark, parts, schema) if parts else spark.createDataFrame([], schema)
