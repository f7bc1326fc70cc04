"""Groups of words that differ by one letter, and the usual spelling of each.

Words that one inserted, deleted or replaced letter sets apart have letter
counts at a squared distance of at most two. Distances are taken for whole
blocks of words with one matrix product; the few pairs that pass are compared
letter by letter.

Words lie in cells by their length and by the parity of how often letters of
each class occur. One edit changes the length by at most one and at most two
parities, so a block meets only the blocks of a few cells. More words make more
classes, and cells of about the same size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.common import checkpointed, stored

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of an average cell, and letters that a block of a large one holds at most.
CELL_WORDS = 1_000
BLOCK_LETTERS = 64_000
#: Columns of letter counts; letters that share one can only look nearer than they are.
COLUMNS = 64
TILE = 2_048
PAIRS_AT_ONCE = 100_000
FOUND = "word string, n_near long, near_n long, near_word string"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters in the texts, with A to Z in lower case: ``doc_id``, ``word``."""
    text = F.translate(F.col(text_col), UPPER, LOWER)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))


def _codes(words: str) -> np.ndarray:
    return np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32)


def _with_cells(classes: int):
    """Add each word's ``length`` and the parities of its letter classes as bits of ``cell``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            if words:
                length = np.array([len(w) for w in words], np.int64)
                bits = np.int64(1) << (_codes("".join(words)).astype(np.int64) % classes)
                cell = np.bitwise_xor.reduceat(bits, np.cumsum(length) - length)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length), pa.array(cell)],
                                                 ["word", "n", "length", "cell"])
    return add


def word_blocks(words: DataFrame, classes: int) -> DataFrame:
    """Words of each cell in blocks: their ``letters`` in a row, in word order, and their counts ``ns``."""
    cells = words.mapInArrow(_with_cells(classes), "word string, n long, length long, cell long")
    sizes = cells.groupBy("length", "cell").agg(
        F.ceil(F.count(F.lit(1)) * F.col("length") / BLOCK_LETTERS).alias("blocks"))
    placed = cells.join(sizes, ["length", "cell"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    packed = placed.groupBy("length", "cell", "block").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("rows"))
    return packed.select("length", "cell", "block", F.array_join("rows.word", "").alias("letters"), F.col("rows.n").alias("ns"))


def block_visits(blocks: DataFrame, classes: int) -> DataFrame:
    """Each block at home, and a copy of it for every block that may hold words near its own."""
    bits = [1 << i for i in range(classes)]
    two = [a | b for i, a in enumerate(bits) for b in bits[:i]]

    def cells(masks: list[int], longer: int):
        return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: F.struct(
            (F.col("length") + longer).alias("length"), F.col("cell").bitwiseXOR(m).alias("cell")))

    near = cells(bits, 1)
    if two:
        near = F.concat(near, F.filter(cells(two, 0), lambda c: c["cell"] > F.col("cell")))
    homes = blocks.select("length", "cell", F.col("block").alias("home"))
    away = (blocks.select(F.explode(near).alias("to"), F.struct("length", "cell", "block").alias("origin"), "letters", "ns")
            .select("to.*", "origin", "letters", "ns").join(homes, ["length", "cell"]))
    own = (blocks.select(F.struct("length", "cell", "block").alias("origin"), "*").join(homes, ["length", "cell"])
           .where("home <= block").drop("block"))
    return own.unionByName(away).withColumn("guest", F.col("origin") != F.struct("length", "cell", F.col("home").alias("block")))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    n, length = codes.shape
    flat = (np.arange(n)[:, None] * COLUMNS + codes % COLUMNS).ravel()
    return np.bincount(flat, minlength=n * COLUMNS).reshape(n, COLUMNS).astype(np.float32 if length < 2_000 else np.float64)


def near_pairs(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two matrices of code points that one edit sets apart; ``long`` has as many columns or one more."""
    left, right = _letter_counts(short), _letter_counts(long)
    # With the squared lengths as two more columns, one product gives the squared distances.
    left = np.column_stack([left, (left * left).sum(1), np.ones(len(left), left.dtype)])
    right = np.column_stack([-2 * right, np.ones(len(right), right.dtype), (right * right).sum(1)])
    found = []
    for a in range(0, len(left), TILE):
        for b in range(0, len(right), TILE):
            at = np.flatnonzero(left[a:a + TILE] @ right[b:b + TILE].T < 2.5)
            i, j = np.divmod(at, min(TILE, len(right) - b))
            step = max(1, PAIRS_AT_ONCE * 10 // short.shape[1])
            for k in range(0, len(i), step):
                x, y = i[k:k + step] + a, j[k:k + step] + b
                ok = _one_edit(short[x], long[y])
                found.append((x[ok], y[ok]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(1) == 1
    off = np.ones((len(short), 1), bool)
    same_start = np.argmax(np.hstack([short != long[:, :-1], off]), 1)
    same_end = np.argmax(np.hstack([(short != long[:, 1:])[:, ::-1], off]), 1)
    return same_start + same_end >= length


def _best(near: np.ndarray, other: np.ndarray, words: list[str], ns: np.ndarray, of: list[str]) -> dict:
    """Number of near words and the most frequent one (ties: the first) of each word in ``near``."""
    rank = np.empty(len(ns), np.int64)
    order = np.argsort(-ns, kind="stable")
    rank[order] = np.arange(len(ns))
    rows, at, counts = np.unique(near, return_inverse=True, return_counts=True)
    first = np.full(len(rows), len(ns))
    np.minimum.at(first, at, rank[other])
    best = order[first]
    return {"word": [of[i] for i in rows], "n_near": counts, "near_n": ns[best], "near_word": [words[i] for i in best]}


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every block that comes by with the home block before it in the sorted rows."""
    home = None
    names = [f.split()[0] for f in FOUND.split(", ")]
    for batch in batches:
        for row in range(batch.num_rows):
            guest, length = batch.column("guest")[row].as_py(), batch.column("width")[row].as_py()
            letters, ns = batch.column("letters")[row].as_py(), np.asarray(batch.column("ns")[row].values)
            codes = _codes(letters).reshape(-1, length)
            words = [letters[i:i + length] for i in range(0, len(letters), length)]
            if not guest:
                home = codes, words, ns
                i, j = near_pairs(codes, codes)
                pairs = [_best(i, j, words, ns, words)]
            else:
                i, j = near_pairs(codes, home[0])
                pairs = [_best(i, j, home[1], home[2], words), _best(j, i, words, ns, home[1])]
            for found in pairs:
                if len(found["word"]):
                    yield pa.RecordBatch.from_arrays([pa.array(found[c]) for c in names], names)


def near_words(words: DataFrame, total: int) -> DataFrame:
    """Words with another one edit away: ``word``, ``n_near``, and the most frequent of these as ``near``."""
    classes = max(1, min(24, (total // (8 * CELL_WORDS)).bit_length() + 1))
    visits = block_visits(stored(word_blocks(words, classes)), classes).withColumn("width", F.col("origin.length"))
    home = ["length", "cell", "home"]
    found = (visits.repartition(*home).sortWithinPartitions(*home, "guest")
             .select("guest", "width", "letters", "ns").mapInArrow(_compare_blocks, FOUND))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("near"))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """The last of each word's chain of forms, at most ``steps`` long: ``word``, ``root``."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while steps > 1:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps = (steps + 1) // 2
    return roots


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """Usual spelling of every word that occurs ``min_count`` times and has ``min_length`` letters.

    ``words`` holds one row per occurrence. Two words are near if one letter is
    inserted, deleted or replaced. A word's ``form`` is its most frequent near
    word (ties: first in code-point order) if that is ``dominance`` times as
    frequent, with its count ``form_n``; ``root`` is the end of the chain of
    forms. ``n`` and ``n_near`` count occurrences and near words.

    Null words are left out, repeated rows are occurrences, further columns take
    no part, and a table without frequent words gives no rows.
    """
    words = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    words = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    total, most = words.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(1))).first()
    is_form = F.col("near.less") * -1 >= F.col("n") * dominance
    found = checkpointed(words.join(near_words(words, total), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near.near_word")).alias("form"),
        F.when(is_form, -F.col("near.less")).alias("form_n")))
    # Counts grow by the factor at each step, so no chain is longer than their logarithm.
    steps = max(1, int(np.log(most / min_count) / np.log(dominance)) + 1)
    roots = follow_forms(found.where("form is not null"), steps)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
