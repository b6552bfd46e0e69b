"""Price cleaning and derived price columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that means, orderings and signs treat it as absent.

    In Spark NaN sorts above every number and ``NaN > 0`` is true; NULL avoids both.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def zero_if_missing(c: Column | str) -> Column:
    """NULL or NaN becomes 0.0 (a window with one price has volatility 0)."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def pct_change(curr: Column | str, prev: Column | str) -> Column:
    """``(curr - prev) / prev * 100``; NULL when either is NULL or ``prev`` is 0."""
    c, p = _col(curr), _col(prev)
    return F.try_divide(c - p, p) * F.lit(100.0)


def direction(pct: Column | str) -> Column:
    """'up', 'down' or 'flat' from the sign of a change; NULL for NULL or NaN."""
    v = nan_to_null(pct)
    return F.when(v > 0, F.lit("up")).when(v < 0, F.lit("down")).when(v == 0, F.lit("flat"))


def clip_abs(c: Column | str, limit: float = 10.0) -> Column:
    """Limit a value to ``[-limit, limit]``; NULL stays NULL (``least``/``greatest`` would drop it)."""
    v = _col(c)
    return (
        F.when(v > limit, F.lit(float(limit)))
        .when(v < -limit, F.lit(-float(limit)))
        .otherwise(v)
    )


# Prices are summed as exact decimals: the sum no longer depends on the order in which
# partial aggregates meet, so equal sets of prices always give bit-identical means and a
# closed market's change is exactly 0. 16 decimal places and 22 integer digits hold prices
# of ordinary size; groups whose largest price lies outside this range use a plain mean.
EXACT_PRICE_TYPE = "decimal(38,16)"
EXACT_PRICE_RANGE = (1e-4, 1e15)


def exact_price(c: Column | str) -> Column:
    """A price as the decimal that ``exact_mean`` sums; NULL when it does not fit."""
    return _col(c).try_cast(EXACT_PRICE_TYPE)


def exact_mean(c: Column | str, exact_c: Column | str | None = None) -> Column:
    """Order-independent mean of a price column (NULLs ignored), as a double.

    ``exact_c`` holds the prices' ``exact_price``, for callers that copy each price into several
    groups: the conversion to a decimal costs more than the sum.
    """
    v = _col(c)
    exact = F.try_avg(exact_price(v) if exact_c is None else _col(exact_c)).cast("double")
    return F.when(F.max(F.abs(v)).between(*EXACT_PRICE_RANGE), F.coalesce(exact, F.avg(v))).otherwise(F.avg(v))


def sample_std(c: Column | str) -> Column:
    """Sample standard deviation aggregate, 0.0 below two values and exactly 0.0 when all
    values are equal.

    Spark's merge of partial moments can leave a one-ulp residue for equal values (for
    example when a partial buffer is empty), which would turn a closed market's zero
    volatility into noise and break ties in the alert threshold.
    """
    v = _col(c)
    return F.when(F.min(v) == F.max(v), F.lit(0.0)).otherwise(F.coalesce(F.stddev_samp(v), F.lit(0.0)))
