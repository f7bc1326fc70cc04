"""Language identification with Kneser-Ney character models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.llm.common import documents, text_steps, texts_of

ORDER = 4
DISCOUNT = 0.75
#: Labelled documents of each language that the models learn from.
SAMPLE_PER_LANGUAGE = 600
#: Every fifth of them is held back to calibrate scores and the rejection.
HELD_BACK = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UNSEEN = 1e-6  # probability of a letter that no sample holds


class _Letters:
    """Lower-case letters of texts; all else is one blank between words."""

    def __init__(self):
        self.known = np.full(0x110000, -1, np.int8)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of all texts in a row, each text after ``ORDER`` blanks,
        and the number of characters of each text without those."""
        pad = " " * ORDER
        whole = pad + pad.join(texts).lower() if texts else ""
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        for p in np.unique(points[self.known[points] < 0]):
            self.known[p] = chr(p).isalpha()
        sizes = np.fromiter((len(t.lower()) for t in texts), np.int64, len(texts))
        text = np.repeat(np.arange(len(texts)), sizes + ORDER)
        letters = self.known[points] == 1
        within = np.arange(len(points)) - np.repeat(np.cumsum(sizes + ORDER) - sizes - ORDER, sizes + ORDER)
        keep = letters | (within < ORDER)
        keep[1:] |= letters[:-1]  # one blank after each word
        points = np.where(letters, points, 0)[keep]
        counts = np.bincount(text[keep], minlength=len(texts)) - ORDER
        return points, counts


_LETTERS = _Letters()


def _grams(points: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1, 2, ... ``ORDER`` characters that end at each place."""
    out = [points.astype(np.uint64) + np.uint64(1)]
    for _ in range(ORDER - 1):
        longer = out[0].copy()
        longer[1:] += out[-1][:-1] * MULTIPLIER
        out.append(longer)
    return out


def _sequences(texts: list[str]) -> pd.DataFrame:
    """Counts ``n`` of all sequences ``c0``, ``c1`` ... of ``ORDER`` characters."""
    points, sizes = _LETTERS(texts)
    at = np.concatenate([np.arange(e - s, e) for s, e in zip(sizes, np.cumsum(sizes + ORDER))])
    _, first, n = np.unique(_grams(points)[-1][at], return_index=True, return_counts=True)
    return pd.DataFrame({f"c{i}": points[at[first] - (ORDER - 1 - i)].astype(np.int32) for i in range(ORDER)} | {"n": n})


@dataclass
class LanguageModels:
    """Interpolated probabilities of all languages in sorted hash arrays."""

    languages: list[str]
    keys: list[np.ndarray]        # by order: sorted n-gram hashes
    log_p: list[np.ndarray]       # by order: row per n-gram, column per language
    contexts: list[np.ndarray]    # by order: sorted hashes of the characters before
    log_backoff: list[np.ndarray]
    sharpness: float = 1.0
    usual: np.ndarray | None = None   # mean cross-entropy of each language's own texts
    most: float = np.inf              # excess over it, in deviations, that is still accepted

    def _score(self, order: int, grams: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        if order < 0:
            return np.full((len(at), len(self.languages)), np.log(UNSEEN), np.float32)
        found, place = _find(self.keys[order], grams[order][at])
        out = self.log_p[order].take(place, axis=0)
        if not found.all():
            missing = np.flatnonzero(~found)
            lower = self._score(order - 1, grams, at[missing])
            if order:
                seen, context = _find(self.contexts[order], grams[order - 1][at[missing] - 1])
                lower = lower + np.where(seen[:, None], self.log_backoff[order][context], 0)
            out[missing] = lower
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability of a character, per text and language,
        and the number of characters. Texts without a letter get infinity."""
        points, counts = _LETTERS(texts)
        start = np.cumsum(counts + ORDER) - counts
        real = np.ones(len(points), bool)
        for k in range(1, ORDER + 1):
            real[start - k] = False
        out = np.full((len(texts), len(self.languages)), np.inf)
        some = counts > 0
        if some.any():
            log_p = self._score(ORDER - 1, _grams(points), np.flatnonzero(real))
            first = (np.cumsum(counts) - counts)[some]
            out[some] = -np.add.reduceat(log_p, first, axis=0, dtype=np.float64) / counts[some, None]
        return out, counts

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language of the lowest cross-entropy (``und`` without a letter), its
        calibrated probability, and whether the text is unlike all languages."""
        entropy, counts = self.cross_entropy(texts)
        some = counts > 0
        best = np.where(some, entropy.argmin(axis=1), 0)
        lowest = entropy[np.arange(len(texts)), best]
        with np.errstate(invalid="ignore"):
            odds = np.exp((lowest[:, None] - entropy) * (self.sharpness * counts[:, None]))
            score = np.where(some, 1 / odds.sum(axis=1), 0.0)
            excess = (lowest - self.usual[best]) * np.sqrt(np.minimum(counts, 400)) if self.usual is not None else 0
        rejected = ~some | (excess > self.most)
        names = [self.languages[b] if s else "und" for b, s in zip(best, some)]
        return names, score, rejected


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(keys, wanted)
    np.minimum(place, len(keys) - 1, out=place)
    return keys[place] == wanted, place


def build_models(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Kneser-Ney models from the counts of ``ORDER``-character sequences
    (columns ``lang``, ``c0`` ... and ``n``)."""
    models = LanguageModels(languages, [], [], [], [])
    column = counts["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy()
    chars = counts[[f"c{i}" for i in range(ORDER)]].to_numpy(np.uint64)
    lower = None
    for order in range(ORDER):
        # Lower orders count the different characters before a sequence.
        tail = chars[:, ORDER - 1 - order:] + np.uint64(1)
        key = tail[:, 0].copy()
        context = np.zeros(len(key), np.uint64)
        for i in range(1, order + 1):
            context = key
            key = key * MULTIPLIER + tail[:, i]
        rest = np.zeros(len(key), np.uint64)
        for i in range(1, order + 1):
            rest = rest * MULTIPLIER + tail[:, i]
        if order == ORDER - 1:
            weight = counts["n"].to_numpy(float)
        else:
            before = (key * MULTIPLIER + chars[:, ORDER - 2 - order]) * MULTIPLIER + column.astype(np.uint64)
            _, one = np.unique(before, return_index=True)
            weight = np.zeros(len(key))
            weight[one] = 1
        keys, first, gram = np.unique(key, return_index=True, return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (gram, column), weight)
        contexts, of = np.unique(context[first], return_inverse=True)
        total = np.zeros((len(contexts), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            backoff = np.where(total > 0, DISCOUNT * kinds / total, 1.0)
            own = np.where(total[of] > 0, np.maximum(seen - DISCOUNT, 0) / total[of], 0)
        below = UNSEEN if order == 0 else lower[_find(models.keys[-1], rest[first])[1]]
        lower = own + backoff[of] * below
        models.keys.append(keys)
        models.log_p.append(np.log(lower).astype(np.float32))
        models.contexts.append(contexts)
        models.log_backoff.append(np.log(backoff).astype(np.float32))
    return models


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels | None:
    """Learn from up to ``per_language`` labelled rows of each language, whole
    texts, chosen by a hash of the id. Rows without text or label teach
    nothing; without any labelled row there is no model (``None``)."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null and id is not null")
    chosen = (rows.select("id", "lang").withColumn("at", F.row_number().over(order))
              .where(F.col("at") <= per_language).select("id", "lang", "at"))
    sample = rows.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text", "at")

    def count(batches):
        for batch in text_steps(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                found = _sequences([t for t, l in zip(texts_of(batch), langs) if l == lang])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), *[pa.array(found[c]) for c in found]], ["lang", *found])

    columns = ", ".join(f"c{i} int" for i in range(ORDER))
    counts = (sample.where(F.col("at") % HELD_BACK > 0).mapInArrow(count, f"lang string, {columns}, n long")
              .groupBy("lang", *[f"c{i}" for i in range(ORDER)]).agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    models = build_models(counts, sorted(counts["lang"].unique()))
    own = spark_scores(sample.where(F.col("at") % HELD_BACK == 0), models).toPandas()
    models = calibrate(models, own)
    few = sorted(set(models.languages) - set(own["lang"]))
    if few and not own.empty:
        texts = sample.where(F.col("lang").isin(few) & (F.col("at") < HELD_BACK)).toPandas()
        highest = float(models.usual.max())
        for lang, group in texts.groupby("lang"):
            models.usual[models.languages.index(lang)] = left_out_entropy(list(group["text"]), highest)
    return models


def left_out_entropy(texts: list[str], default: float) -> float:
    """Stands for the usual cross-entropy of a language with too few texts to
    hold any back: the largest that one of them has under a model of the
    others. A single text is halved; ``default`` if it is too short for that."""
    if len(texts) == 1:
        middle = len(texts[0]) // 2
        texts = [texts[0][:middle], texts[0][middle:]]
    found = []
    for i, text in enumerate(texts):
        others = _sequences(texts[:i] + texts[i + 1:])
        if len(others):
            found += build_models(others.assign(lang=""), [""]).cross_entropy([text])[0][:, 0].tolist()
    return max((e for e in found if np.isfinite(e)), default=default)


def spark_scores(rows: DataFrame, models: LanguageModels) -> DataFrame:
    """Cross-entropies of labelled texts (``lang``, ``text``) under all models."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        for batch in text_steps(batches):
            entropy, counts = shared.value.cross_entropy(texts_of(batch))
            some = counts > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").filter(pa.array(some)), pa.array(counts[some]),
                 pa.array(entropy[some].tolist(), pa.list_(pa.float64()))], ["lang", "chars", "entropy"])

    return rows.select("lang", "text").mapInArrow(score, "lang string, chars long, entropy array<double>")


def calibrate(models: LanguageModels, own: pd.DataFrame) -> LanguageModels:
    """Set how sharply cross-entropies become probabilities (least log loss on
    held-back texts) and the excess above which a text is rejected: one and a
    half times the largest that any held-back text of a known language shows."""
    models.usual = np.zeros(len(models.languages))
    own = own[own["lang"].isin(models.languages)]
    if own.empty:
        return models
    entropy, chars = np.stack(own["entropy"].to_numpy()), own["chars"].to_numpy()
    truth = own["lang"].map({l: i for i, l in enumerate(models.languages)}).to_numpy()
    mine = entropy[np.arange(len(own)), truth]
    losses = {s: np.logaddexp.reduce((mine[:, None] - entropy) * s * chars[:, None], axis=1).mean()
              for s in np.geomspace(0.01, 1, 15)}
    models.sharpness = float(min(losses, key=losses.get))
    for i in range(len(models.languages)):
        if (truth == i).any():
            models.usual[i] = np.average(mine[truth == i], weights=chars[truth == i])
    excess = (mine - models.usual[truth]) * np.sqrt(np.minimum(chars, 400))
    models.most = 1.5 * max(float(excess.max()), 4.0)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add ``language`` (struct of ``lang``, ``score``, ``rejected``) to every row.

    A null text or one without a letter is ``und`` with score 0 and rejected.
    Whole texts are scored where they are read; only they go to Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def identify(text: pa.Array) -> pa.Array:
        out = []
        for batch in text_steps([pa.RecordBatch.from_arrays([text], ["text"])]):
            names, score, rejected = shared.value.identify(texts_of(batch))
            out.append(pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], fields=list(kind)))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    udf = F.arrow_udf(identify, "lang string, score double, rejected boolean")
    return docs.withColumn("language", udf(F.col(text_col)))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """Documents in a language that their labelled part teaches, in their own
    columns. Without labels nothing can be judged and all rows stay."""
    models = fit_languages(docs)
    if models is None:
        return docs
    return (identify_languages(docs.select(F.struct("*").alias("row"), "text"), models)
            .where("not language.rejected").select("row.*"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the
    labelled ones; the rest (``held_out``) measures how good it is."""
    docs = documents(spark, table_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    models = fit_languages(docs.where("not held_out"))
    if models is None:
        return docs.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
