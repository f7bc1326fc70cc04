"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random
from collections import Counter

import pytest

from leadspark.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words: list) -> list:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def words_for_test(seed: int) -> list:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abé÷", k=pick.randint(4, 8))) for _ in range(250)]
    words += ["x" * 3000, "x" * 3001, "x" * 2999 + "y", "𝔘nter𝔘", "𝔘nter", None, ""]
    return [w for w in words for _ in range(pick.choice([1, 2, 3, 4, 7, 15, 40]))] + ["x" * 3001, "𝔘nter"] * 9


@pytest.mark.parametrize("cell_words", [1, 10, 1000])
def test_equals_all_pairs(spark, monkeypatch, cell_words):
    """Small cells and blocks give the same as one cell."""
    monkeypatch.setattr(sv, "CELL_WORDS", cell_words)
    monkeypatch.setattr(sv, "BLOCK_LETTERS", 40 * cell_words)
    words = words_for_test(cell_words)
    df = spark.createDataFrame([(w, 1, 1) for w in words], "word string, n long, length long").repartition(6)
    found = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in sv.spelling_variants(df).collect())
    assert found == plain_variants(words)


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert sv.spelling_variants(spark.createDataFrame([("alone",)], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "École, l'été NOIR_x2\nÀ"), (2, None), (3, "12 !")], "doc_id long, text string")
    assert [r.word for r in sv.letter_runs(docs).collect()] == ["École", "l", "été", "noir", "x", "À"]
