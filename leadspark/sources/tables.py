"""Table access by name inside a folder of parquet tables.

Readers return lazy DataFrames; callers select only the columns they use so
the parquet scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.session import checkpoint_root


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, d).leads``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.base_dir, name)


def new_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A folder that no earlier run has written to, below ``out_dir`` or the
    shared checkpoint folder. A later run therefore never disturbs readers of
    an earlier one, and a failed run leaves no half-replaced table."""
    return os.path.join(out_dir or checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read the stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` in one folder per value of ``column``; read with ``read_by``.

    Folders carry a hash of the value, so any text is safe (empty, with '/',
    differing only in case) and the column itself is stored unchanged. The
    rebalance hint brings a value's rows together but splits a large one.
    """
    key = f"{column}_key"
    keyed = df.withColumn(key, F.sha2(F.col(column), 256))
    keyed.hint("rebalance", F.col(key)).write.partitionBy(key).parquet(path)
    return read_by(df.sparkSession, path, df.schema, column)


#: Rows of a delivered folder that one task writes at most, about.
TASK_ROWS = 1_000_000


def deliver_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` as ``write_by`` does, for receivers who each take one folder; return the rows written.

    There may be as many folders as customers or orders, most of them tiny, so
    the time goes into files, not bytes. All cores therefore write, however
    small the table is, and the folders aren't opened again: they and the caller
    are served from one checkpoint. A large folder is written by several tasks.
    """
    spark, key = df.sparkSession, f"{column}_key"
    checkpoint_root(spark)
    rows = df.checkpoint()
    large = rows.groupBy(column).agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).alias("_parts")).filter("_parts > 1")
    dealt = rows.join(F.broadcast(large), column, "left").withColumns({
        key: F.sha2(F.col(column), 256), "_part": F.pmod(F.monotonically_increasing_id(), F.coalesce("_parts", F.lit(1)))})
    dealt.repartition(4 * spark.sparkContext.defaultParallelism, key, "_part").select(*df.columns, key) \
        .write.partitionBy(key).parquet(path)
    return rows


def read_by(spark: SparkSession, path: str, schema, column: str, value: str | None = None) -> DataFrame:
    """A table of ``write_by``; with ``value``, only that value's folder is read."""
    key = f"{column}_key"
    stored = spark.read.schema(f"{schema.toDDL()}, {key} STRING").parquet(path)
    if value is not None:
        stored = stored.filter((F.col(key) == F.sha2(F.lit(value), 256)) & (F.col(column) == value))
    return stored.drop(key)
