"""Helpers shared by the operators for training text."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from leadspark.session import checkpoint_root

#: Bytes of text that one step of a vectorised operator works on.
STEP_BYTES = 1_000_000


def text_steps(batches: Iterable[pa.RecordBatch], column: str = "text",
               limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``limit`` bytes of text.

    A text above the limit comes alone and whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; a null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def read_spec(path: str) -> str:
    """A tokenizer file as text, to be sent to the tasks (a few MB, fixed)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but compressed and by column, for
    tables that hold texts or are read more than once. The folder stays until
    the owner of ``spark.checkpoint.dir`` clears it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"leadspark-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable ``checkpoint()`` of a narrow table in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of parquet tables."""
    return spark.read.parquet(os.path.join(table_dir, "documents.parquet"))
