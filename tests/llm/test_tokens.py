"""Token counts and packing against the tokenizer library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadspark.llm import bpe, packing, token_counts

# Made up for the test: contractions, white space of all kinds, scripts, long runs.
TEXTS = ["", " ", "it's  a \n\n test'll 'tis o'clock 've  ", "\n 's", "\n's", "'re!!'s", "x<|endoftext|>y  z",
         "ΑΣ ΟΔΟΣ. 123 4５٣ " + "a" * 60, "tab\t\tx  \t y   ", "日本語のテスト😀 é İstanbul", "\x1c\x85a b​　c",
         "!'s '' ''s 'll'll", "word " * 3000, "z" * 20_000]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_transducer_equals_library(name, monkeypatch):
    with open(_file(name), encoding="utf-8") as f:
        own = bpe.BpeTransducer(f.read())
    wanted = [e.ids for e in Tokenizer.from_file(_file(name)).encode_batch(TEXTS, add_special_tokens=False)]
    assert [list(i) for i in own.ids(TEXTS)] == wanted
    assert own.counts(TEXTS).tolist() == [len(i) for i in wanted]
    monkeypatch.setattr(bpe, "MAX_STATES", 10)  # starting the table afresh changes nothing
    assert own.counts(TEXTS).tolist() == [len(i) for i in wanted]


def test_counts_keep_nulls_and_repeats(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 6), (2, "a b", 7), (2, "a b", 7)],
                                 "doc_id long, text string, n_tokens int")
    rows = token_counts.token_counts(docs, _file("byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == [(0, 3, 2), (1, 0, 0), (2, 3, 2), (2, 3, 2)]
    assert token_counts.token_counts(docs.limit(0), _file("byte_bpe_50k.json")).count() == 0


def test_window_fill_is_the_best_subset():
    random = np.random.default_rng(3)
    for _ in range(60):
        lengths = random.integers(1, 40, random.integers(1, 9))
        used = packing.fill_window(np.bincount(lengths, minlength=61), 60)
        first, rest = lengths.max(), list(np.delete(lengths, lengths.argmax()))
        sums = {0}
        for length in rest:
            sums |= {s + length for s in sums if s + length <= 60 - first}
        assert sum(k * n for k, n in used.items()) == first + max(sums)


def test_packing_round_trip(spark):
    texts = [None, "", "one two"] + ["word " * int(n) for n in np.random.default_rng(1).integers(1, 9000, 60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1, "")], "doc_id long, text string")
    rows = packing.pack_documents(docs, _file("word_bpe_49k.json"), with_ids=True).toPandas()
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        wanted = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = rows[rows.doc_id == i].sort_values("start").iloc[:1 if i == 1 else None]
        assert packing.id_bytes(_file("word_bpe_49k.json")) == 2
        ids = [np.frombuffer(b, "<u2").astype("<u4") for b in own.ids]
        assert np.array_equal(np.concatenate(ids), wanted)
        assert [zlib.crc32(i) for i in ids] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 4096
    assert rows.length.sum() > 0.9 * 4096 * rows.sequence_id.nunique() - 4096
    assert packing.pack_documents(docs.limit(0), _file("word_bpe_49k.json")).count() == 0
