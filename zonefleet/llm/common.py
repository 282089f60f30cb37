"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.config import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Cuts the lineage: later steps read the files, so neither a second use nor a
    lost executor repeats the work that made them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``stored``, with a function that deletes the table, to be called when no later step reads it."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)

    def delete() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


_MODELS: list = []


def model_cache(make):
    """``make``, whose last result a Python worker keeps for its next tasks, until it runs another kernel."""
    cached = functools.lru_cache(maxsize=1)(make)
    _MODELS.append(cached)
    return cached


def drop_models(but=None) -> None:
    for cached in _MODELS:
        if cached is not but:
            cached.cache_clear()


def return_memory() -> None:
    """Hand freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def returning_memory(kernel, model=None):
    """``kernel``, a function for mapInArrow, that hands freed memory back to the system when a task ends.

    Python workers live on into later stages, where what they hold on to would add to
    what the executor needs.  So models of other kernels are dropped, all but ``model``.
    """
    def run(batches):
        drop_models(model)
        yield from kernel(batches)
        return_memory()

    return run


def with_fields(df: DataFrame, columns: Sequence[str], more: str) -> T.StructType:
    """The schema of some columns of ``df`` and of further ones given as DDL."""
    return T.StructType([*df.select(*columns).schema.fields, *T.StructType.fromDDL(more).fields])


def named(column: str) -> Column:
    """The column of that exact name, dots included."""
    return F.col("`" + column.replace("`", "``") + "`")


def group_text(column: str) -> Column:
    """A non-null text that stands for ``column``, null included, in equi-joins and grouping."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("null"))
