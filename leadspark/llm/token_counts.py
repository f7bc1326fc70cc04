"""Token counts of whole documents by a compiled tokenizer transducer."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import bpe
from leadspark.llm.common import documents, read_spec, text_steps, texts_of


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Counts equal those of the tokenizer library for the file, without added
    begin or end tokens. A null text counts as empty (0 bytes, 0 tokens);
    repeated rows and null ids give a row each; other columns are ignored.
    Rows are counted where they are read: there is no shuffle.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def count(batches):
        counter = bpe.transducer(spec.value)
        for batch in text_steps(batches, limit=bpe.STEP_BYTES):
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size.cast(pa.int64()), pa.array(counter.counts(texts_of(batch)))],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, table_dir: str, limit: int = 1024,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over a
    context ``limit``, for budgeting a training run."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts(documents(spark, table_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
