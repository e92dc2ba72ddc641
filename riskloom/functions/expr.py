"""Column expressions shared by the operators; all are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar and risk constants of the workload.
TRADING_DAYS = 252
VOL_WINDOW = 30
REGIME_CUTOFFS = (0.33, 0.66)
REGIME_LABELS = ("Normal", "Elevated", "Stress")
WEIGHT_TOLERANCE = 1.1e-5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so NULL-aware logic applies."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_date(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86_400).cast("int"))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space including tabs (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def norm_ticker(c: str | Column) -> Column:
    """Ticker as compared everywhere: white space stripped, upper case, '' as NULL."""
    t = F.upper(strip_ws(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL, not an error, for a constant side or n < 2."""
    x, y = col_of(x), col_of(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def regime_label(value: str | Column, lower: str | Column, upper: str | Column) -> Column:
    """Normal below ``lower``, Elevated below ``upper``, otherwise Stress; NULL stays NULL."""
    v, lo, hi = col_of(value), col_of(lower), col_of(upper)
    normal, elevated, stress = REGIME_LABELS
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < lo, F.lit(normal))
        .when(v < hi, F.lit(elevated))
        .otherwise(F.lit(stress))
    )


def state_label(state: str | Column, n_states: int = 3, labels=REGIME_LABELS) -> Column:
    """Label of a hidden-state index: ``labels[min(floor(state / n * L), L - 1)]``."""
    s = col_of(state)
    n_labels = len(labels)
    idx = F.least(F.floor(s.cast("double") / n_states * n_labels), F.lit(n_labels - 1)).cast("int")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.get(F.array(*[F.lit(x) for x in labels]), idx)
    )
