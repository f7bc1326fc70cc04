"""Removal of passages that an earlier document (or place) already holds.

Comparing all windows of 20 words would shuffle a hash for every word of the
corpus. Instead, only anchors are compared first: runs of 8 words that begin at
a place which, counted from the start of its document and modulo 13, is one of
0, 1, 3, 9. Every number modulo 13 is a difference of two of these, so any two
equal windows of 20 words share an anchor at the same distance from their
starts. Windows with an anchor that occurs more than once are then extended to
their 20 words and compared in full length.

The corpus is cut into segments of neighbouring ids. Each sends every hash at
most twice, whatever the number of its copies, and gets back those it needs, so
a passage that a third of all documents hold burdens no task.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.common import documents
from leadspark.llm.words import window_hashes, word_hashes

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
SEGMENT_BYTES = 16_000_000


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    text = table["text"].combine_chunks()
    return word_hashes(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)


def _anchors(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, hashes = window_hashes(words, counts, ANCHOR)
    within = start - np.repeat(np.cumsum(counts) - counts, counts)[start]
    chosen = np.isin(within % PERIOD, COVER)
    return start[chosen], hashes[chosen]


def _known(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(hashes), bool)
    return among[np.minimum(np.searchsorted(among, hashes), len(among) - 1)] == hashes


def _sent(hashes: np.ndarray, segment: int, buckets: int) -> pa.Table:
    """Sorted hashes cut by value into one row for each bucket."""
    edges = (np.arange(1, buckets, dtype=np.float64) * 2.0 ** 64 / buckets).astype(np.uint64)
    parts = np.split(hashes, np.searchsorted(hashes, edges))
    full = [i for i, p in enumerate(parts) if len(p)]
    return pa.table({"bucket": pa.array(full, pa.int32()), "segment": pa.array([segment] * len(full), pa.int32()),
                     "hashes": pa.array([parts[i].tobytes() for i in full], pa.binary())})


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a table and the segment of each."""
    parts = [np.frombuffer(b, np.uint64) for b in table["hashes"].to_pylist()]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    return np.concatenate(parts), np.repeat(table["segment"].to_numpy(), [len(p) for p in parts])


def _returned(hashes: np.ndarray, segments: np.ndarray) -> pa.Table:
    order = np.argsort(segments, kind="stable")
    hashes, segments = hashes[order], segments[order]
    names, first = np.unique(segments, return_index=True)
    return pa.table({"segment": pa.array(names, pa.int32()),
                     "hashes": pa.array([p.tobytes() for p in np.split(hashes, first[1:])] if len(names) else [], pa.binary())})


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  with_text: bool = False) -> DataFrame:
    """Remove every word that lies in a window of 20 words which also starts
    earlier: in a row with a smaller id, or before it in the same text.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by one blank) and, if asked, that text as ``kept_text``. Ids
    are whole numbers; null ids count as the last, rows with one id stand in
    the order of their texts. A null text has no words; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    segments = -(-size // SEGMENT_BYTES) or 1
    edges = rows.agg(F.percentile_approx("doc_id", [i / segments for i in range(1, segments)] or [1.0], 100 * segments)).first()[0]
    edges = np.array((edges or []) if segments > 1 else [], np.int64)

    def segment_of(ids: pa.Array) -> pa.Array:
        place = np.searchsorted(edges, pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(), side="left")
        return pa.array(place.astype(np.int32))

    rows = rows.withColumn("segment", F.arrow_udf(segment_of, "int")(F.col("doc_id")))

    def send_anchors(key, table):
        words, counts = _words(_in_order(table))
        hashes, times = np.unique(_anchors(words, counts)[1], return_counts=True)
        return _sent(np.repeat(hashes, np.minimum(times, 2)), key[0].as_py(), segments)

    def return_repeated(table):
        hashes, of = _received(table)
        values, times = np.unique(hashes, return_counts=True)
        repeated = _known(hashes, values[times > 1])
        return _returned(hashes[repeated], of[repeated])

    def send_windows(key, table, repeated):
        words, counts = _words(_in_order(table))
        place, hashes = _anchors(words, counts)
        shared = np.zeros(len(words) + PERIOD + 1, np.int64)
        shared[place[_known(hashes, np.unique(_received(repeated)[0]))] + 1] = 1
        shared = np.cumsum(shared)
        start, hashes = window_hashes(words, counts, WINDOW)
        return _sent(np.unique(hashes[shared[start + PERIOD] > shared[start]]), key[0].as_py(), segments)

    def return_later(table):
        hashes, of = _received(table.sort_by("segment"))
        order = np.argsort(hashes, kind="stable")
        hashes, of = hashes[order], of[order]
        later = np.zeros(len(hashes), bool)
        later[1:] = hashes[1:] == hashes[:-1]
        return _returned(hashes[later], of[later])

    def strip(key, table, earlier):
        table = _in_order(table)
        words, counts = _words(table)
        start, hashes = window_hashes(words, counts, WINDOW)
        repeated = np.ones(len(start), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        repeated |= _known(hashes, np.unique(_received(earlier)[0]))
        edge = np.zeros(len(words) + 1, np.int64)
        edge[start[repeated]] += 1
        np.subtract.at(edge, start[repeated] + WINDOW, 1)
        keep = np.cumsum(edge)[:-1] == 0
        ends = np.cumsum(counts)
        kept = []
        for text, begin, end in zip(table["text"].cast(pa.large_binary()).to_pylist(), ends - counts, ends):
            kept.append(b" ".join(itertools.compress(text.split(), keep[begin:end].tolist())))
        left = np.diff(np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])])
        out = {"doc_id": table["doc_id"], "n_words": pa.array(counts), "n_removed": pa.array(counts - left),
               "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
        if with_text:
            out["kept_text"] = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.table(out)

    sent, back = "bucket int, segment int, hashes binary", "segment int, hashes binary"
    repeated = (rows.groupBy("segment").applyInArrow(send_anchors, sent)
                .groupBy("bucket").applyInArrow(return_repeated, back))
    earlier = (rows.groupBy("segment").cogroup(repeated.groupBy("segment")).applyInArrow(send_windows, sent)
               .groupBy("bucket").applyInArrow(return_later, back))
    return rows.groupBy("segment").cogroup(earlier.groupBy("segment")).applyInArrow(
        strip, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)


def document_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of every document without passages that came before."""
    return strip_repeats(documents(spark, table_dir))
