"""Upper tail of the chi-square distribution, for feature-test p-values.

Spark SQL has no gamma-family functions, so the p-value of the (already
aggregated, one row per feature) test statistics is computed by a vectorised
pandas UDF using the regularised incomplete gamma function (series for
x < a + 1, continued fraction otherwise). The UDF is built by a factory so
its body is shipped by value and executors need nothing but pandas.
"""


import math


def chi2_sf_value(stat, dof):
    """P(X >= stat) for X ~ chi-square(dof); dof 0 gives 1."""
    if stat is None or dof is None or (isinstance(stat, float) and math.isnan(stat)):
        return None
    if dof <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(2000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 2000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(stat_col, dof_col):
    """Column: chi-square upper tail of ``stat_col`` with ``dof_col`` degrees."""
    import pandas as pd
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    fn = _by_value(chi2_sf_value)

    def tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([fn(None if pd.isna(s) else float(s), None if pd.isna(d) else int(d))
                          for s, d in zip(stat, dof)], dtype="float64")

    return F.pandas_udf(tail, T.DoubleType())(stat_col, dof_col)


def _by_value(func):
    """Copy of a module-level function that cloudpickle ships by value."""
    import types
    clone = types.FunctionType(func.__code__, {"math": math}, func.__name__, func.__defaults__, func.__closure__)
    clone.__module__ = "__main__"
    return clone
