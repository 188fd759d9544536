"""The profile kernel: mean and 25th/50th/75th percentiles, rounded half up.

Values enter as fixed-point BIGINTs (the true value times ``scale``, already
rounded half up where the metric definition rounds).  Then

* mean      = floor(sum(v) * 10^places / (count(v) * scale) + 0.5) / 10^places
* quartile  = floor(percentile(v, p) * 10^places / scale + 0.5) / 10^places

kda is a ratio, so its fixed-point value can lie just below a tie; a margin that is
larger than that error and smaller than the step between ratios settles it.

Sums and counts of integers are exact, and a linearly interpolated percentile
of integers is an integer plus a multiple of 1/4, so ties round the same way
in every engine.  ``percentile`` keeps one count per distinct value of a
group, and the values are quantised, so the aggregation buffer is bounded by
the metric's value range rather than by the row count; it aggregates
partially on the map side before the shuffle.  ``exact=False`` swaps in
``percentile_approx`` (a bounded sketch) for corpora where even that is too
much; its rank error is at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import catalog as C

QUARTILES = [0.25, 0.5, 0.75]
STAT_NAMES = ("AVG", "Q1", "Q2", "Q3")
APPROX_ACCURACY = 1000  # rank error <= n / 1000, well inside one percent of n


def _scale_col(scale: int | str | Column) -> Column:
    if isinstance(scale, int):
        return F.lit(float(scale))
    return (F.col(scale) if isinstance(scale, str) else scale).cast("double")


def _half(scale: int | str | Column) -> Column:
    """What is added before the final floor: a half, and for kda more than its stored decimals can lack of a tie."""
    if isinstance(scale, int):
        return F.lit(0.50002 if scale == C.KDA_SCALE else 0.5)
    return F.when((F.col(scale) if isinstance(scale, str) else scale) == C.KDA_SCALE, 0.50002).otherwise(0.5)


def round_fixed(value: Column, scale: int | str | Column, places: int) -> Column:
    """Round value / scale half up to ``places`` decimals (value >= 0, a multiple of 1/4 or exact)."""
    factor = float(10**places)
    return F.floor(value.cast("double") * F.lit(factor) / _scale_col(scale) + _half(scale)) / F.lit(factor)


def profile_aggs(value: str | Column, name: str, exact: bool = True) -> list[Column]:
    """Aggregate expressions whose results ``profile_stats`` turns into a profile."""
    v = F.col(value) if isinstance(value, str) else value
    if exact:
        pct = F.percentile(v, QUARTILES)
    else:
        pct = F.percentile_approx(v, QUARTILES, APPROX_ACCURACY)
    return [
        F.count(v).alias(f"{name}__n"),
        F.sum(v.cast("decimal(20,0)")).alias(f"{name}__s"),
        pct.alias(f"{name}__p"),
    ]


def rounded_mean(total: Column, count: Column, scale: int | str | Column, places: int = 4) -> Column:
    """Mean of ``count`` fixed-point values with sum ``total``, rounded half up; null for none."""
    factor = float(10**places)
    mean = F.try_divide(total.cast("double") * F.lit(factor), count.cast("double") * _scale_col(scale))
    return F.when(count > 0, F.floor(mean + _half(scale)) / F.lit(factor))


def profile_stats(
    name: str,
    scale: int | str | Column,
    places: int = 4,
    out: Sequence[str] | None = None,
) -> list[Column]:
    """Mean and quartile columns from the aggregates of ``profile_aggs``."""
    out = list(out) if out is not None else [f"{name}_avg", f"{name}_q1", f"{name}_q2", f"{name}_q3"]
    n, s, p = F.col(f"{name}__n"), F.col(f"{name}__s"), F.col(f"{name}__p")
    stats = [rounded_mean(s, n, scale, places).alias(out[0])]
    for i, alias in enumerate(out[1:]):
        stats.append(F.when(n > 0, round_fixed(F.get(p, i), scale, places)).alias(alias))
    return stats


def profile(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "v",
    scale: int | str = 1,
    places: int = 4,
    names: Sequence[str] = STAT_NAMES,
    exact: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """One row per group of ``keys``: mean and quartiles of ``value`` (fixed-point by ``scale``).

    When ``scale`` is a column name it must be constant within a group and is
    added to the grouping keys.  Groups without a non-null value are dropped
    unless ``keep_empty`` (used for ungrouped one-row results).
    """
    group = list(keys) + ([scale] if isinstance(scale, str) else [])
    agg = df.groupBy(*group).agg(*profile_aggs(value, "_m", exact))
    if not keep_empty:
        agg = agg.where(F.col("_m__n") > 0)
    return agg.select(*keys, *profile_stats("_m", scale, places, names))
