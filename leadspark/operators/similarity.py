"""Look-alike similarity between a test file and a customer's responders.

For every test row the minimum, maximum and mean of cosine similarity,
euclidean and manhattan distance to all training rows are needed. The
training vectors are cut into chunks of at most ``CHUNK_ROWS`` vectors
and the distinct test vectors into blocks; every block meets every chunk
in one cogroup, and partial results are combined per test vector. No pair
is ever materialised as a row, and no side has to fit on one machine
beyond one chunk. The work grows with test rows times training rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.common import bounded_broadcast
from leadspark.operators.stats import exact_quantiles

KEY = ["file_id", "line_no"]
CHUNK_ROWS = 16_384
MEASURES = ["cos", "euc", "man"]


def lead_vector(market="market_price", area="living_area_sqft", equity="equity_percent") -> Column:
    """Scaled (price / 1e5, area / 1e3, equity / 100); null if any is null."""
    m, a, e = (F.col(x) for x in (market, area, equity))
    v = F.array(m / 100000.0, a / 1000.0, e / 100.0)
    return F.when(m.isNotNull() & a.isNotNull() & e.isNotNull(), v)


def file_vectors(leads: DataFrame, file_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Leads of all files, or of one, with their ``vec``; and the responders among them."""
    rows = leads.withColumn("vec", lead_vector())
    rows = rows if file_id is None else rows.filter(F.col("file_id") == file_id)
    return rows, rows.filter(F.col("inquiry") == 1)


def _block_stats_fn(dims: int, by: list[str]):
    """cogroup function: one test block x one train chunk -> per test
    vector min / max / sum / count of each measure. Pairs are compared in
    tiles that fit a processor's cache, so memory stays small and each
    number is fetched once. Built here so it is shipped by value."""
    tile_pairs = 1 << 16

    def usual(m):
        """Row-wise min, max, sum and count without NaN."""
        import numpy as np
        ok = ~np.isnan(m)
        n = ok.sum(axis=1)
        low, high = np.where(ok, m, np.inf).min(axis=1), np.where(ok, m, -np.inf).max(axis=1)
        return np.where(n > 0, low, np.nan), np.where(n > 0, high, np.nan), np.where(ok, m, 0.0).sum(axis=1), n

    def fn(key, left, right):
        import numpy as np
        import pandas as pd
        stats = [f"{m}_{k}" for m in ("cos", "euc", "man") for k in ("min", "max", "sum", "n")]
        cols = [*by, "vec", *stats]
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({c: [] for c in cols})
        tv = np.stack(left["vec"].to_numpy()).astype("float64").reshape(len(left), dims)
        rv = np.stack(right["vec"].to_numpy()).astype("float64").reshape(len(right), dims)
        with np.errstate(over="ignore", invalid="ignore"):
            nt, nr = (np.sqrt((v * v).sum(axis=1)) for v in (tv, rv))
        # A zero vector has no direction, so it has no cosine.
        finite, directed = bool(np.isfinite(nt).all() and np.isfinite(nr).all()), bool((nt > 0).all() and (nr > 0).all())
        out = {c: np.empty(len(tv), "int64" if c.endswith("_n") else "float64") for c in stats}
        columns, n = np.ascontiguousarray(rv.T), len(rv)
        step = max(1, tile_pairs // n)
        tile = np.empty((5, min(step, len(tv)), n))
        for i in range(0, len(tv), step):
            t, at = tv[i:i + step], slice(i, i + step)
            diff, man, euc, cos, den = tile[:, :len(t)]
            man.fill(0)
            euc.fill(0)
            with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
                for d in range(dims):
                    np.subtract(t[:, d, None], columns[d], out=diff)
                    np.abs(diff, out=diff)
                    man += diff
                    diff *= diff
                    euc += diff
                np.sqrt(euc, out=euc)
                np.matmul(t, columns, out=cos)
                cos /= np.multiply(nt[at, None], nr, out=den)
            if not directed:
                cos[den == 0] = np.nan
            for name, m in (("cos", cos), ("euc", euc), ("man", man)):
                plain = finite and (directed or name != "cos")
                found = (m.min(axis=1), m.max(axis=1), m.sum(axis=1), n) if plain else usual(m)
                for k, v in zip(("min", "max", "sum", "n"), found):
                    out[f"{name}_{k}"][at] = v
        out["vec"] = left["vec"].to_numpy()
        out |= {c: left[c].to_numpy() for c in by}
        return pd.DataFrame({c: out[c] for c in cols})

    return fn


BLOCK_ROWS = 16_384


def similarity_stats(test: DataFrame, train: DataFrame, chunk_rows: int = CHUNK_ROWS,
                     carry: tuple = (), block_rows: int = BLOCK_ROWS, dims: int = 3,
                     by: tuple = ()) -> DataFrame:
    """Per test row: min, max and mean of cosine similarity, euclidean and
    manhattan distance to every training row (rows need a ``vec``).

    Blocked all-pairs: distinct test vectors are split into blocks and
    training rows into chunks of exactly ``chunk_rows`` (positions from the
    skew-safe ``number_rows``); every (block, chunk) pair is one cogroup
    computed with numpy; partial statistics are combined per test vector.
    With ``by``, only rows of the same group are compared; test rows of groups
    without training rows get nulls.
    """
    from leadspark.operators.ordering import number_rows
    by = list(by)
    tv = test.filter(F.col("vec").isNotNull()).select(*by, "vec").distinct()
    tr = train.filter(F.col("vec").isNotNull()).select(*by, "vec")
    blocks = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_rows))).alias("n_blocks")
    chunks = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows))).alias("n_chunks")
    if by:
        sizes = tv.groupBy(*by).agg(blocks).join(tr.groupBy(*by).agg(chunks), by)
        sized = lambda rows: rows.join(sizes, by)
    else:
        n_blocks, n_chunks = tv.agg(blocks).scalar(), tr.agg(chunks).scalar()
        sized = lambda rows: rows.withColumn("n_blocks", n_blocks).withColumn("n_chunks", n_chunks)
    left = sized(tv).withColumn("b", F.pmod(F.xxhash64("vec"), F.col("n_blocks"))) \
        .withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1)))
    num = number_rows(tr.withColumn("_h", F.xxhash64("vec")), by, ["_h"], name="_pos")
    right = sized(num).withColumn("c", F.floor((F.col("_pos") - 1) / chunk_rows)) \
        .withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    stat_cols = [f"{m}_{k}" for m in MEASURES for k in ("min", "max", "sum", "n")]
    schema = "".join(f"{c} {test.schema[c].dataType.simpleString()}, " for c in by) + "vec array<double>, " + ", ".join(f"{c} {'long' if c.endswith('_n') else 'double'}"
                                                for c in stat_cols)
    # New names for the columns, as both sides may come from one table.
    left, right = (side.select(*[F.col(c).alias(c) for c in [*by, "b", "c", "vec"]]).groupBy(*by, "b", "c")
                   for side in (left, right))
    part = left.cogroup(right).applyInPandas(_block_stats_fn(dims, by), schema)
    aggs = []
    for m in MEASURES:
        aggs += [F.min(f"{m}_min").alias(f"{m}_min"), F.max(f"{m}_max").alias(f"{m}_max"),
                 F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(f"{m}_avg")]
    per_vec = part.groupBy(*by, "vec").agg(*aggs)
    out_cols = [f"{m}_{k}" for m in MEASURES for k in ("min", "max", "avg")]
    j = test.filter(F.col("vec").isNotNull()).join(per_vec, [*by, "vec"], "left" if by else "inner")
    return j.select(*KEY, *carry, *out_cols)


def files_by_size(leads: DataFrame) -> DataFrame:
    """file_id with its row count and rank (largest first, ties by id)."""
    from leadspark.operators.ordering import number_rows
    c = leads.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    return number_rows(c, [], [F.col("rows").desc(), F.col("file_id").asc()], name="size_rank")


def lookalike_score(stats: DataFrame, measure: str = "euc_avg", by: tuple = (), carry: tuple = ()) -> DataFrame:
    """Min-max scale a measure to -100..400 and shift so the median is 100.

    score = 500 * (m - median m) / (max m - min m) + 100; the exact median
    is computed without gathering values (``exact_quantiles``). With ``by``,
    each group has its own scale."""
    if by:
        scale = exact_quantiles(stats, measure, [0.0, 0.5, 1.0], by=list(by), prefix="q")
        score = F.when(F.col("q2") > F.col("q0"),
                       500.0 * (F.col(measure) - F.col("q1")) / (F.col("q2") - F.col("q0")) + 100.0)
        return stats.join(scale, list(by), "left").select(*KEY, *carry, score.cast("double").alias("score"))
    med = exact_quantiles(stats, measure, [0.5], prefix="q").select("q0").scalar()
    lo = stats.agg(F.min(measure)).scalar()
    hi = stats.agg(F.max(measure)).scalar()
    score = F.when(hi > lo, 500.0 * (F.col(measure) - med) / (hi - lo) + 100.0)
    return stats.select(*KEY, *carry, score.cast("double").alias("score"))


def centroid_outliers(test: DataFrame, train: DataFrame, q: float = 0.95, dims: int = 3) -> DataFrame:
    """Flag test rows farther from the centroid of their file's training rows
    than the ``q`` quantile of those rows' own distances to it. Rows of a file
    without training rows get nulls."""
    tr = train.filter(F.col("vec").isNotNull())
    centroid = tr.groupBy("file_id").agg(F.array(*[F.avg(F.element_at("vec", i + 1)) for i in range(dims)]).alias("_c"))
    distance = F.sqrt(sum(F.pow(F.element_at("vec", i + 1) - F.element_at("_c", i + 1), 2) for i in range(dims)))
    cut = exact_quantiles(tr.join(centroid, "file_id").select("file_id", distance.alias("_d")), "_d", [q],
                          by=["file_id"], prefix="_cut")
    t = test.filter(F.col("vec").isNotNull()).join(centroid, "file_id", "left").join(cut, "file_id", "left")
    return t.select(*KEY, distance.alias("distance"), (distance > F.col("_cut0")).alias("is_outlier"))


def noise_controls(rows: DataFrame, seed: int = 7, widen: float = 3.0, train_share: float = 0.67,
                   dims: int = 3) -> DataFrame:
    """Real rows plus one generated control row each, drawn uniformly in
    [Q1 - widen * IQR, Q3 + widen * IQR] of its file per dimension; every row is
    assigned to 'train' (share ``train_share``) or 'test' by a seeded hash.
    Quartiles are exact (``exact_quantiles``)."""
    from leadspark.operators.sampling import row_uniform
    r = rows.filter(F.col("vec").isNotNull())
    real = r.select(*KEY, "vec", F.lit(False).alias("is_generated"))
    gen, drawn = r.select(*KEY), []
    for i in range(dims):
        x = r.select("file_id", F.element_at("vec", i + 1).alias("_x"))
        gen = gen.join(exact_quantiles(x, "_x", [0.25, 0.75], by=["file_id"], prefix=f"_q{i}_"), "file_id")
        q1, q3 = F.col(f"_q{i}_0"), F.col(f"_q{i}_1")
        lo, hi = q1 - widen * (q3 - q1), q3 + widen * (q3 - q1)
        drawn.append(lo + row_uniform(seed + i, *KEY) * (hi - lo))
    gen = gen.select(*KEY, F.array(*drawn).alias("vec"), F.lit(True).alias("is_generated"))
    both = real.unionByName(gen)
    u = row_uniform(seed + 100, *KEY, "is_generated")
    return both.withColumn("split", F.when(u < train_share, "train").otherwise("test"))


def best_measure(stats: DataFrame, measures=("cos_avg", "euc_avg", "man_avg")) -> DataFrame:
    """Per file and measure, the share of real rows among the most similar half
    of real and generated rows; the best measure has the largest share.
    Cosine is a similarity (higher is closer), the others distances."""
    from leadspark.operators.ordering import number_rows
    by = ["file_id", "measure"]
    long = stats.select("file_id", "is_generated", *[(-F.col(m) if m.startswith("cos") else F.col(m)).alias(m)
                                                     for m in measures]) \
        .unpivot(["file_id", "is_generated"], list(measures), "measure", "value").filter(F.col("value").isNotNull())
    num = number_rows(long, by, ["value"], name="_pos")
    n = long.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    half = num.join(n, by).filter(F.col("_pos") <= F.col("_n") / 2)
    return half.groupBy(*by).agg((F.avg((~F.col("is_generated")).cast("double")) * 100).alias("real_pct"))
