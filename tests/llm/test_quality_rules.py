"""Quality measures against plain Python, and the rules at their limits, on texts made up for the tests."""

import random
import re

from leadspark.llm import quality_rules as q

SCHEMA = "doc_id long, text string, n_words string, kept string"


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    repeated = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "n_exclamations": text.count("!") + text.count("?"), "n_stop_words": sum(w.lower() in q.STOP_WORDS for w in words),
            "n_lines": len(lines), "n_cut_lines": sum(x.endswith(("...", "…")) for x in lines)}


def test_measures_equal_plain_python(spark):
    pick = random.Random(8)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a", "\n\nx\nx\n x\n", "x\x0by\x0cz\xa0w", "𝔘# é% <|>",
             "the end...\nThe End…\nthe end", "word " * 30_000, " ".join(map(str, range(30_000))) + " 7 8 9"]
    for _ in range(60):
        texts.append("".join(pick.choice(["a", "b", "The", "$", "!"]) + pick.choice([" ", " ", "\n", "  ", "\r\n"])
                             for _ in range(pick.randint(1, 90))))
    rows = {r.doc_id: r for r in q.rate_texts(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = plain_measures(text)
        assert {m: rows[i][m] for m in q.MEASURES} == expected, text
        assert rows[i].base_failed == (expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"])


def test_rules_and_columns(spark):
    own = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(96)]
    clean = " ".join(own + ["the", "of", "and", "with"])
    cases = {clean: [], " ".join(own): ["stop_words"], clean + "#" * 26: ["symbols"], clean + "#" * 25: [],
             clean + "!" * 41: ["exclamations"], " ".join(own[:49]) + " the": [], " ".join(own[:48]) + " the": ["too_few_words"],
             clean.replace("word", "w" * 12): ["word_length"], clean.replace(" ", " ...\n") + " ...": ["cut_lines"]}
    cases[None] = ["too_few_words", "word_length", "stop_words"]
    docs = spark.createDataFrame([(None if i % 2 else i, t, "own", "own") for i, t in enumerate(cases)], SCHEMA)
    found = q.rate_texts(docs).collect()
    assert [r.failed_rules for r in found] == list(cases.values())
    left = q.drop_low_quality(docs)
    assert left.columns == docs.columns
    assert [r.text for r in left.collect()] == [t for t, failed in cases.items() if not failed]
    assert q.rate_texts(docs.limit(0)).count() == 0


def test_stays_in_the_jvm(spark, sf0001):
    plan = q.document_quality(spark, sf0001)._jdf.queryExecution().toString()
    assert not any(x in plan for x in ("Python", "Arrow", "Pandas", "Exchange"))
