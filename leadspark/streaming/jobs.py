"""Streaming ingest of upload lines and metering of delivered rows.

Both jobs keep their progress in a checkpoint folder, so a stopped query
restarts where it left off:

* ``start_usage_meter`` de-duplicates ledger documents by ``file_id`` in
  streaming state and keeps per (account, day) totals in complete mode; a
  late document still lands in its own day. Each trigger rewrites the small
  totals table, so replays are idempotent.
* ``start_upload_ingest`` appends what each new line turns out to be to one
  table. Streaming state remembers every file's header, its texts and the
  lines that still wait for a header, so a file that grows costs only its new
  lines. A line is decided again if its header or an earlier copy comes later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadspark.functions.ledger import row_count
from leadspark.operators.common import bounded_broadcast
from leadspark.session import DEFAULTS
from leadspark.sources import upload_lines as U

DELIVERED = 7
FILE_PARTS = 16


def stream_source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Parquet stream over a folder (or a single file) of ledger rows."""
    schema = spark.read.parquet(path).schema
    if os.path.isfile(path):
        # A glob that matches exactly this file: the file source lists globs.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def usage_totals(uploads: DataFrame) -> DataFrame:
    """Delivered files and rows per account and UTC day (streaming or batch)."""
    d = uploads.filter((F.col("status") == DELIVERED) & F.col("completion_date").isNotNull()) \
        .dropDuplicates(["file_id"])
    return d.groupBy("email", F.to_date("completion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(row_count("record_count")).cast("bigint").alias("rows"))


def start_usage_meter(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the meter; each trigger rewrites ``out_path`` with all totals."""
    totals = usage_totals(stream_source(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    w = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _line_history():
    """State of one part of a file's lines: the header, the smallest line_no of
    each text (by digest) and the lines without a header so far. Built here so
    it is shipped by value."""
    from itertools import batched

    import pandas as pd
    from pyspark.sql.streaming import StatefulProcessor

    at_once = 10_000

    class LineHistory(StatefulProcessor):
        def init(self, handle) -> None:
            self.header = handle.getValueState("header", "line string")
            self.first = handle.getMapState("first", "digest string", "line_no bigint")
            self.waiting = handle.getListState("waiting", "digest string, line_no bigint, line string")

        def handleInputRows(self, key, rows, timerValues):
            known = self.header.get()
            header = known[0] if known else None
            for chunk in rows:
                heads, lines = chunk[chunk.line_no == 0], chunk[chunk.line_no > 0]
                if header is None and len(heads):
                    header = heads.line.min()
                    self.header.update((header,))
                    yield self.decided(key, heads.head(1), header)
                    waited = self.waiting.get() if self.waiting.exists() else ()
                    for some in batched(waited, at_once):
                        yield self.compare(key, pd.DataFrame(some, columns=["digest", "line_no", "line"]), header)
                    self.waiting.clear()
                if not len(lines):
                    continue
                if header is None:
                    self.waiting.appendList(list(lines[["digest", "line_no", "line"]].itertuples(index=False, name=None)))
                    yield self.decided(key, lines, None)
                else:
                    yield self.compare(key, lines, header)

        def compare(self, key, lines, header):
            """Lines with the first line_no of their text; what was the first
            until now is given once more."""
            lines = lines.drop_duplicates("line_no").sort_values("line_no")
            firsts, again = {}, []
            for row in lines.drop_duplicates("digest").itertuples():
                seen = self.first.getValue((row.digest,))
                firsts[row.digest] = row.line_no if seen is None else min(seen[0], row.line_no)
                if seen is None or row.line_no < seen[0]:
                    self.first.updateValue((row.digest,), (row.line_no,))
                if seen is not None and row.line_no < seen[0]:
                    again.append((row.digest, seen[0], row.line))
                elif seen is not None and row.line_no == seen[0]:
                    lines = lines[lines.line_no != row.line_no]  # sent before
            again = pd.DataFrame(again, columns=["digest", "line_no", "line"]).assign(replaced=True)
            both = pd.concat([lines.assign(replaced=False), again]) if len(again) else lines
            return self.decided(key, both, header, both.digest.map(firsts))

        def decided(self, key, lines, header, first_no=None):
            return pd.DataFrame({
                "file_id": key[0], "line_no": lines.line_no.astype("int64"), "line": lines.line, "header": header,
                "first_no": lines.line_no.astype("int64") if first_no is None else first_no.astype("int64"),
                "replaced": lines.replaced.astype(bool) if "replaced" in lines else False})

        def close(self) -> None:
            pass

    return LineHistory()


def decided_lines(lines: DataFrame, parts: int = FILE_PARTS) -> DataFrame:
    """What every line of a stream turns out to be: (file_id, line_no,
    column_name, value, reason, outcome), one row per cell of a kept line, else
    one per line.

    Outcomes: kept, rejected, header (the file has one from now on) and
    replaced (an earlier copy of this line came later, so it no longer counts).
    The lines of a file are spread over ``parts`` groups by their text, each of
    which is sent the header; so no task gets a large file alone.
    """
    digest = F.coalesce(F.md5("line"), F.col("line_no").cast("string"))
    part = F.when(F.col("line_no") == 0, F.sequence(F.lit(0), F.lit(parts - 1))) \
        .otherwise(F.array(F.pmod(F.hash("digest"), F.lit(parts))))
    rows = lines.filter((F.col("line_no") > 0) | ((F.col("line_no") == 0) & F.col("line").isNotNull())) \
        .select("file_id", "line_no", "line", digest.alias("digest"))
    rows = rows.select("*", F.explode(part).alias("part"))
    seen = rows.groupBy("file_id", "part").transformWithStateInPandas(
        _line_history(), "file_id string, line_no long, line string, header string, first_no long, replaced boolean",
        "Append", "None")
    d = U.with_header(seen, "header").withColumn("fields", U.csv_fields("line")) \
        .withColumn("reason", U.rejection("first_no"))
    outcome = (F.when(F.col("line_no") == 0, "header").when(F.col("replaced"), "replaced")
               .when(F.col("reason").isNotNull(), "rejected").otherwise("kept"))
    d = d.withColumn("outcome", outcome)
    no_cell = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                               F.lit(None).cast("string").alias("value")))
    cells = F.when(F.col("outcome") == "kept", U.line_cells()).otherwise(no_cell)
    return d.select("file_id", "line_no", F.inline(cells), "reason", "outcome")


def start_upload_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the ingest of appended upload lines into the table at ``out_path``,
    which ``read_cells`` and ``read_quarantine`` read."""
    w = decided_lines(stream_source(spark, source, max_files)).writeStream.format("parquet") \
        .partitionBy("outcome").option("path", out_path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    # State with several parts needs the RocksDB store, whatever the session's own choice.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, DEFAULTS[provider])
    try:
        return w.start()
    finally:
        spark.conf.set(provider, before)


def _decided(spark: SparkSession, path: str, *outcomes: str) -> DataFrame:
    schema = "file_id string, line_no long, column_name string, value string, reason string, outcome string"
    return spark.read.schema(schema).parquet(path).filter(F.col("outcome").isin(*outcomes))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Cells of the lines that the ingest keeps.

    Lines are replaced only where an upload arrives out of order. As long as
    these are few, they are sent to the cells, which are read where they lie.
    """
    replaced = _decided(spark, path, "replaced").select("file_id", "line_no")
    return _decided(spark, path, "kept").join(bounded_broadcast(replaced), ["file_id", "line_no"], "left_anti") \
        .select("file_id", "line_no", "column_name", "value")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines that the ingest rejects, with the reason."""
    headed = _decided(spark, path, "header").select("file_id", F.lit("no_header").alias("reason")).distinct()
    return _decided(spark, path, "rejected", "replaced").select("file_id", "line_no", "reason").distinct() \
        .join(headed, ["file_id", "reason"], "left_anti").select("file_id", "line_no", "reason")
