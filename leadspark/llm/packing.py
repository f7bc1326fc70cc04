"""Packing of documents into training sequences with minimum bin slack."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadspark.llm import bpe
from leadspark.llm.common import documents, read_spec, stored, text_steps, texts_of

#: Tokens that are packed together. A group leaves one sequence part-filled.
GROUP_TOKENS = 25_000_000


def fill_window(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths (with their number) from the multiset ``counts`` that fill a
    window closest to ``capacity``; the longest one left is always among them.

    Bit ``s`` of ``reach[k]`` says that the first ``k`` items can sum to ``s``.
    Items are 1, 2, 4, ... copies of a length, so a length's whole stock takes
    few shifts; the search ends as soon as an exact fill is known.
    """
    lengths = np.flatnonzero(counts)[::-1]
    first = int(lengths[0])
    room = capacity - first
    mask = (1 << (room + 1)) - 1
    reach, items = [1], []
    for length in lengths[np.searchsorted(-lengths, -room):].tolist():
        left = min(int(counts[length]) - (length == first), room // length)
        copies = 1
        while left > 0 and not reach[-1] >> room & 1:
            take = min(copies, left)
            reach.append((reach[-1] | reach[-1] << take * length) & mask)
            items.append((length, take))
            left -= take
            copies *= 2
        if reach[-1] >> room & 1:
            break
    total = reach[-1].bit_length() - 1
    used = {first: 1}
    for k in range(len(items), 0, -1):
        if not reach[k - 1] >> total & 1:
            length, take = items[k - 1]
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece (1 to ``capacity`` long)."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    following = np.concatenate([[0], np.cumsum(counts)])[:-1]  # next unused piece of each length
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    made = 0
    while counts.any():
        used = fill_window(counts, capacity)
        times = min(int(counts[length]) // n for length, n in used.items())
        at = 0
        for length, n in used.items():
            rows = order[following[length]:following[length] + n * times].reshape(times, n)
            sequence[rows] = made + np.arange(times)[:, None]
            offset[rows] = at + length * np.arange(n)
            following[length] += n * times
            counts[length] -= n * times
            at += length * n
        made += times
    return sequence, offset


def id_bytes(tokenizer_file: str) -> int:
    """Bytes of a stored token id: 2 if all ids of the tokenizer fit, else 4."""
    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut into pieces
    of ``capacity`` and a rest. ``with_ids`` adds the ids themselves (``ids``,
    little-endian unsigned integers of ``id_bytes(tokenizer_file)`` bytes)."""
    kind_of_id = f"<u{id_bytes(tokenizer_file)}"
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def cut(batches):
        coder = bpe.transducer(spec.value)
        for batch in text_steps(batches, limit=bpe.STEP_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.ids(texts_of(batch))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids),
                                 *([piece.astype(kind_of_id).tobytes()] if with_ids else [])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=pa.schema(fields))

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    fields = [pa.field("doc_id", pa.string() if kind == "string" else pa.int64())]
    fields += [pa.field(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")]
    fields += [pa.field("ids", pa.binary())] * with_ids
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {'string' if kind == 'string' else 'long'}, start long, length long, ids_crc32 long, "
             "doc_tokens long" + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   with_ids: bool = False) -> DataFrame:
    """Place all documents (``doc_id``, ``text``) into sequences of at most
    ``capacity`` tokens with little padding; one row per piece.

    Only documents longer than a sequence are cut. The pieces are spread by
    hash over groups of about ``GROUP_TOKENS``, so no source, long document or
    set of copies gathers in one task, and each group is packed by minimum bin
    slack on its piece lengths alone. ``sequence_id`` is unique over all groups
    and ``offset`` has no gaps within a sequence. A null text is an empty one:
    it holds only ``end_id``. Repeated rows and null ids are packed like any
    other; an empty table gives no rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids)
                    .withColumn("piece", F.monotonically_increasing_id()))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // GROUP_TOKENS) or 1
    # Groups are packed without the ids, which join their places afterwards.
    narrow = pieces.drop("ids").withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def place(key, table):
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        table = table.drop_columns(["pack"])
        return (table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.drop("pack").schema)
    placed = narrow.groupBy("pack").applyInArrow(place, f"{schema}, sequence_id long, offset long")
    return (placed.join(pieces.select("piece", "ids"), "piece") if with_ids else placed).drop("piece")


def packed_documents(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Layout of all documents in 4096-token training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, table_dir), os.path.join(folder, "word_bpe_49k.json"))
