"""Copies, repeats, near duplicates, shards, mixes, languages and vectors
against brute force, on rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspark.llm import (exact_dedup, language_id, mixing, near_duplicates, nearest_vectors, secrets, sharding,
                           substring_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"


@pytest.fixture(scope="module")
def corpus():
    """Random words with exact copies, edited copies and shared passages."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(400)]
    shared = " ".join(pick.choices(words, k=55))
    texts = [None, "", " \t\n", "one", "one two three", "one two three"]
    for i in range(150):
        own = pick.choices(words, k=pick.choice([3, 30, 80, 200]))
        text = " ".join(own[:10]) + ("  " + shared + "\n" if i % 4 == 0 else " ") + " ".join(own[10:])
        texts += [text] * pick.choice([1, 1, 1, 2, 5])
        edited = text.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [" ".join(edited)] * (i % 3 == 0)
    pick.shuffle(texts)
    return [(i * 3, t, "en", f"s{i % 5}" if i % 11 else None, None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(7).cache()


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, corpus, keep, best):
    groups = defaultdict(list)
    for row in corpus:
        groups[row[1] or ""].append(row[0])
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(docs, keep=keep).collect()}
    assert len(rows) == len(corpus)
    for text, ids in groups.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (best(ids), len(ids), i == best(ids))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_over_many_tasks(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', cast(id % 40 as string)) as text")
    found = exact_dedup.mark_copies(rows).where("kept").toPandas()
    assert found.group_size.sum() == 5000 and found.group_size.max() == 1667 and len(found) == 41


def test_dropping_copies_keeps_columns(docs, corpus, spark):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({r[1] or "" for r in corpus})
    twice = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sorted(exact_dedup.drop_copies(twice).collect(), key=str) == [(1, "a"), (None, None)]
    assert exact_dedup.drop_copies(twice.limit(0)).count() == 0


@pytest.mark.parametrize("segment", [3_000, 16_000_000])
def test_repeated_passages(docs, corpus, monkeypatch, segment):
    monkeypatch.setattr(substring_dedup, "SEGMENT_BYTES", segment)
    rows = {r.doc_id: r for r in substring_dedup.strip_repeats(docs, with_text=True).collect()}
    seen, removed = set(), 0
    for i, text, *_ in sorted(corpus, key=lambda r: r[0]):
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(w for w, k in zip(words, keep) if k)
        removed += len(words) - sum(keep)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(words), len(words) - sum(keep), kept)
    assert removed > 1000


@pytest.mark.parametrize("small,block", [(100, 500), (3, 4)])
def test_near_duplicates(docs, corpus, monkeypatch, small, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SMALL", small)
    sets = {}
    for i, text, *_ in corpus:
        words = (text or "").split()
        sets[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, Counter()

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    rows = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert sum(links.values()) > 200
    assert rows == {i: (top(i), links[i]) for i in sets}


def test_near_duplicates_of_odd_rows(spark):
    odd = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)],
                                "doc_id long, text string")
    assert sorted(near_duplicates.near_duplicates(odd).select("doc_id", "n_links").collect(), key=str) == [
        (1, 1), (1, 1), (2, 0), (None, 0)]
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_classes_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 9)], "a long, b long")
    found = {r.rep: r.class_id for r in near_duplicates.connected_classes(links).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {5: 3, 9: 3}


def test_best_fit_matches_a_plain_search():
    pick = random.Random(2)
    for _ in range(30):
        sizes = [pick.randint(1, 50) for _ in range(60)]
        rooms, wanted = [], [0] * len(sizes)
        for i in sorted(range(60), key=lambda i: (-sizes[i], i)):
            fits = [(r, b) for b, r in enumerate(rooms) if r >= sizes[i]]
            bin_ = min(fits)[1] if fits else len(rooms)
            rooms += [] if fits else [100]
            rooms[bin_] -= sizes[i]
            wanted[i] = bin_
        assert sharding.best_fit_decreasing(sizes, 100) == wanted


def test_shards_are_even_and_keep_copies_together(docs, corpus):
    rows = sharding.shard_documents(docs, 4).toPandas()
    assert len(rows) == len(corpus)
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    text = {r[0]: r[1] or "" for r in corpus}
    assert (rows.groupby(rows.doc_id.map(text)).shard.nunique() == 1).all()
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_mix_meets_targets(docs, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    rows = mixing.taken_words(docs).toPandas()
    text = {r[0]: len((r[1] or "").split()) for r in corpus}
    assert len(rows) == len(corpus) and (rows["size"] == rows.doc_id.map(text)).all()
    assert (rows.taken <= 2 * rows["size"]).all()
    source = rows.doc_id.map({r[0]: r[3] or "~" for r in corpus})
    sums = rows.groupby(source).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums.taken - sums.target) <= 40).all()
    again = mixing.taken_words(docs).toPandas()
    assert sorted(map(tuple, rows.values.tolist())) == sorted(map(tuple, again.values.tolist()))
    passages = mixing.mixed_passages(docs)
    assert passages.columns == docs.columns
    words = passages.toPandas().text.fillna("").str.split().str.len().sum()
    assert words == rows.taken.sum()


def test_targets_stop_at_the_cap():
    assert mixing.target_words([100, 1000, 1000], [5, 2, 1], 1500, 2) == pytest.approx([200, 1300 * 2 / 3, 1300 / 3])


def test_permutation_hits_every_index():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 9))) == list(index)


def test_languages(spark):
    pick = random.Random(1)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "ich"]}
    text = lambda lang, n: " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(i, text(l, 40), l) for i in range(60) for l in sounds], "doc_id long, text string, lang string")
    models = language_id.fit_languages(known.unionByName(spark.createDataFrame(
        [(None, "x", "aa"), (900, None, "aa"), (901, "y", None)], known.schema)))
    asked = spark.createDataFrame([("aa", text("aa", 6)), ("bb", text("bb", 6)), ("und", None), ("und", "12 !?"),
                                   ("no", "жщцы фъэю " * 20)], "wanted string, text string")
    rows = language_id.identify_languages(asked, models).collect()
    assert all(r.language.lang == r.wanted for r in rows if r.wanted != "no")
    assert {r.wanted: r.language.rejected for r in rows} == {"aa": False, "bb": False, "und": True, "no": True}
    assert language_id.fit_languages(known.limit(0)) is None


@pytest.mark.parametrize("few", [1, 2, 4])
def test_languages_with_few_labelled_texts_are_kept(spark, few):
    pick = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "ich"]}
    text = lambda lang: " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(60))
    rows = [(i, text("aa"), "aa") for i in range(60)] + [(100 + i, text("bb"), "bb" if i < few else None) for i in range(40)]
    rows.append((200, "жщцы фъэю " * 20, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language_id.drop_unknown_languages(docs).collect()}
    assert kept == {r[0] for r in rows} - {200}


def test_language_models_are_distributions():
    import pandas as pd
    points, counts = language_id._LETTERS(["abab abba", "ba ab"])
    at = np.concatenate([np.arange(e - s, e) for s, e in zip(counts, np.cumsum(counts + language_id.ORDER))])
    grams = Counter(tuple(int(points[i - k]) for k in range(language_id.ORDER - 1, -1, -1)) for i in at)
    table = pd.DataFrame([("x", *g, n) for g, n in grams.items()], columns=["lang", "c0", "c1", "c2", "c3", "n"])
    models = language_id.build_models(table, ["x"])
    unseen = np.exp(models.log_backoff[0][0, 0])  # left for letters outside the sample
    assert np.exp(models.log_p[0]).sum() + unseen == pytest.approx(1, abs=1e-3)


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(8)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_.standard_normal((700, 12)))]
    vectors += [(700 + i, vectors[0][1]) for i in range(20)]
    odd = [(900, None), (910, [0.0] * 12), (920, [float("nan")] * 12), (930, [None] * 12), (None, [1.0] * 12), (940, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(3)
    rows = nearest_vectors.nearest_vectors(table, table.vec_id % 10 == 0).toPandas()
    ids, points = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    hits = 0
    for query in ids[ids % 10 == 0]:
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        wanted = ids[np.lexsort((ids, away))[:10]]
        found = rows[rows.query_id == query].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11))
        assert np.array_equal(found.score, away[found.vec_id])
        hits += len(set(wanted) & set(found.vec_id))
    assert hits >= 0.98 * 10 * 72
    assert set(rows[rows.query_id == 0].vec_id) == set(range(700, 710))


def test_secret_filter(spark):
    """The tokens below are made up for the test."""
    pick = random.Random(6)
    hexes = lambda n: "".join(pick.choices("0123456789abcdef", k=n))
    rows = []
    for i in range(120):
        rows.append((i, f'some words token = "{hexes(40)}" follow', "a.py", 1))
        rows.append((1000 + i, f"a checksum {hexes(40)} and {'the' * 4}{'and' * 4} here", "b.md", 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, label int")
    found = secrets.find_candidates(table).join(table.select("doc_id", "label"), "doc_id")
    model = secrets.fit_filter(found.where("doc_id % 4 > 0"), ["the", "and"])
    judged = secrets.scan_secrets(table.where("doc_id % 4 = 0"), model, ["the", "and"]).toPandas()
    assert len(judged) == 30 + 60
    assert (judged.is_secret == (judged.doc_id < 1000)).all()
    odd = spark.createDataFrame([(None, None, None), (1, "", "x")], "doc_id long, text string, source string")
    assert secrets.scan_secrets(odd, model, ["the"]).count() == 0


def test_every_joined_secret_is_a_candidate(spark):
    """The tokens below are made up for the test."""
    one, two, three = "0a1b2c3d4e" * 4, "f9e8d7c6b5" * 4, "Zm9vYmFyYmF6cXV4MTIzNA=="
    texts = [f'{{"token":"{one}","secret":"{two}"}}', f"é https://api.example.com/oauth/callback/v2/session?token={one}&state=1",
             f"a;{one};{two};pwd={three};b", f"MY_LONG_SECRET_TOKEN={one}", f"{one}\n{one}"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    rows = secrets.find_candidates(table).collect()
    assert all(texts[r.doc_id][r.start:].startswith(r.value) for r in rows)
    values = [sorted(r.value for r in rows if r.doc_id == i) for i in range(len(texts))]
    assert values == [[one, two], sorted([one, "com/oauth/callback/v2/session"]), sorted([one, two, three]),
                      sorted(["MY_LONG_SECRET_TOKEN", one]), [one, one]]
    before = {r.value: r.before for r in rows if r.doc_id == 0}
    assert before[one] == '{"token":"' and before[two].endswith('","secret":"')


def test_values_of_telling_names_are_candidates(spark):
    """The passwords below are made up for the test."""
    one = "0a1b2c3d4e" * 4
    wanted = {
        'password="S3cr!t#2024.prod"': ["S3cr!t#2024.prod"],
        "é DB_PWD = 'two words' # x": ["two words"],
        '{"login":"ab","password":"c,d;\\"e","n":1}': ["ab", 'c,d;\\"e'],
        '{"key":12,"x":1} Password=a#b;Server=z': ["12", "a#b"],
        "connect(pwd=x!y, auth: login=p$q)": ["x!y", "login=p$q", "p$q"],
        '{\\"token\\":\\"x.y\\",\\"b\\":\\"c\\"}': ["x.y"],
        'secrets: {"token": "s!"}': ["s!"],
        f'token = "{one}"': [one],
        'password = ""': [],
        "pwd: 'tis": ["tis"],
    }
    texts = list(wanted)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    rows = secrets.find_candidates(table).collect()
    assert all(texts[r.doc_id][r.start:].startswith(r.value) for r in rows)
    found = {t: sorted(r.value for r in rows if r.doc_id == i) for i, t in enumerate(texts)}
    assert found == {t: sorted(v) for t, v in wanted.items()}


def test_shards_of_fewer_bytes_than_shards(spark):
    rows = sharding.shard_documents(spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(1, 2), (2, 1)] and all(0 <= r.shard < 16 for r in rows)


def test_repeated_query_vectors_ask_once(spark):
    rows = [(i % 40, [float(i % 40), 1.0]) for i in range(80)]
    found = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=4).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1, 1.0), (2, 1, 1.0), (3, 2, 2.0), (4, 2, 2.0)]


@pytest.mark.parametrize("slots", [[0, 5, 1, 30], [3_000_000_000, 7, 1_000_000_001], [0]])
def test_draws_meet_all_targets(slots):
    shares = [mixing.Share(str(i), 1, 1.0, 1, n) for i, n in enumerate(slots)]
    drawn = mixing.draw_counts(shares, 8, 1)
    given = Counter()
    for shard, source, before, count in drawn:
        assert before == given[source]
        given[source] += count
    assert [given[i] for i in range(len(slots))] == slots
    per_shard = Counter()
    for shard, _, _, count in drawn:
        per_shard[shard] += count
    assert max(per_shard.values(), default=0) - min([per_shard[s] for s in range(8)]) <= 1
