"""Quality rules for texts: a table of thresholds, compiled into one projection.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. All measures are built-in column expressions on
the text, so no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.common import documents

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A text has at most 2 GB, so fewer than 2**30 places of windows.
PLACE_BITS = 30
PLACES = 1 << PLACE_BITS

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "was", "it",
              "der", "die", "das", "und", "zu", "den", "von", "nicht", "mit", "ist", "ein", "eine",
              "le", "la", "les", "et", "des", "en", "un", "une", "que", "est", "dans", "du",
              "el", "los", "las", "de", "y", "por", "con", "para", "una", "se", "del")


class Rule(NamedTuple):
    """Keep a text only if ``100 * part / whole`` lies from ``least`` to ``most``."""
    name: str
    part: str
    whole: str
    least: float | None
    most: float | None


#: These fail a text whatever the other rules say.
BASE_RULES = (
    Rule("too_few_words", "n_words", "one", 5000, None),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 50),
)

RULES = (
    Rule("word_length", "word_chars", "n_words", 200, 1200),
    Rule("symbols", "n_symbols", "n_words", None, 25),
    Rule("exclamations", "n_exclamations", "n_words", None, 40),
    Rule("stop_words", "n_stop_words", "n_words", 2, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 50),
    Rule("cut_lines", "n_cut_lines", "n_lines", None, 50),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations",
            "n_stop_words", "n_lines", "n_cut_lines")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def beside_equal(values: Column, same: Callable[[Column], Column]) -> Column:
    """The entries of a sorted array whose neighbour has the same ``same(entry)``."""
    def twin(value: Column, other: Column) -> Column:
        return F.coalesce(same(value) == same(other), F.lit(False))

    return F.filter(values, lambda v, i: twin(v, F.get(values, i - 1)) | twin(v, F.get(values, i + 1)))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Number of an array's words in windows of ``size`` words found twice or more.

    Windows are sorted by a short hash that carries their place; those whose
    hash stands alone are no repeats. The others are sorted again as text, so
    the count is exact. The work grows with n log n, also where one phrase fills
    a long text.
    """
    def count(words: Column) -> Column:
        def window(at: Column) -> list[Column]:
            return [F.get(words, at + k) for k in range(size)]

        def written(packed: Column) -> Column:
            return bound(packed.bitwiseAND(PLACES - 1), lambda at: F.concat_ws(" ", *window(at), at + PLACES))

        n = F.size(words) - (size - 1)
        hashes = F.transform(F.slice(words, 1, n), lambda _, i: F.shiftleft(
            F.xxhash64(*window(i)), PLACE_BITS).bitwiseOR(i.cast("long")))
        return F.when(n < 2, 0).otherwise(bound(F.sort_array(hashes), lambda hashes: bound(
            F.sort_array(F.transform(beside_equal(hashes, lambda h: F.shiftright(h, PLACE_BITS)), written)), covered)))

    def covered(windows: Column) -> Column:
        repeated = beside_equal(windows, lambda w: F.substring_index(w, " ", size))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: bound(
            F.substring_index(w, " ", -1).cast("long"), lambda at: F.sequence(at, at + (size - 1)))))))

    return bound(words, count)


def measures(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """A struct of the counts named in ``MEASURES``, all long. A null text counts as empty."""
    def count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
        signs = F.regexp_replace(text, f"[^{SYMBOLS}!?]+", "")
        return bound(words, lambda words: bound(lines, lambda lines: bound(signs, lambda signs: F.struct(*[
            value.cast("long").alias(name) for name, value in {
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.length(F.translate(signs, "!?", "")),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": repeated_window_words(words),
                "n_exclamations": F.length(F.translate(signs, SYMBOLS, "")),
                "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words))),
                "n_lines": F.size(lines),
                "n_cut_lines": F.size(F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))),
            }.items()]))))

    return bound(F.coalesce(text, F.lit("")), count)


def failed(found: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a struct of measures breaks, in the table's order.

    Shares are compared by multiplication, so a text without words or lines
    divides nothing: it breaks every lower limit but 0, and no upper one.
    """
    broken = []
    for rule in rules:
        part, whole = found[rule.part] * 100, F.lit(1) if rule.whole == "one" else found[rule.whole]
        off = F.lit(False)
        if rule.least is not None:
            off = off | (part < whole * rule.least) | ((whole == 0) & F.lit(rule.least > 0))
        if rule.most is not None:
            off = off | (part > whole * rule.most)
        broken.append(F.when(off, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def verdict(text: Column, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES,
            stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """A struct of a text's measures, ``base_failed``, ``failed_rules`` and ``kept``."""
    def judge(found: Column) -> Column:
        return bound(failed(found, base_rules), lambda base: bound(failed(found, rules), lambda more: F.struct(
            *[found[m].alias(m) for m in MEASURES], (F.size(base) > 0).alias("base_failed"),
            F.concat(base, more).alias("failed_rules"), (F.size(base) + F.size(more) == 0).alias("kept"))))

    return bound(measures(text, stop_words), judge)


def rate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Measures and verdict of every row: its id as ``doc_id`` and the fields of ``verdict``.

    Further columns, whatever their names, take no part. Every row is judged
    alone: repeated rows and null ids stay, and an empty table gives no rows.
    """
    rated = docs.select(F.col(id_col).alias("doc_id"), verdict(F.col(text_col), **options).alias("found"))
    return rated.select("doc_id", "found.*")


def drop_low_quality(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows whose text keeps every rule, in their own columns."""
    return docs.where(verdict(F.col(text_col), **options)["kept"])


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rate_texts(documents(spark, table_dir))
