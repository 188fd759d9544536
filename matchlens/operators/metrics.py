"""The metric catalogue as columns, and its profiles per group of participant rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.functions.profile import QUARTILES, STAT_NAMES, profile_aggs, profile_stats, round_fixed, rounded_mean

FACT_FIELDS = [*C.METRIC_INPUT_FIELDS]


def _total_pings_sql() -> str:
    return "(" + " + ".join(f"CAST({p} AS BIGINT)" for p in C.PING_FIELDS) + ")"


def _half_up_ratio_sql(num: str, den: str) -> str:
    """round_half_up(num / den) for non-negative BIGINT num and positive den, in integer arithmetic."""
    return f"(({num}) * 2 + ({den})) div (({den}) * 2)"


def metric_sql(metric: str) -> tuple[str, int]:
    """Spark SQL text of one catalogue metric's fixed-point value, and its scale.

    Rates are ``counter * 60 * 1000 / duration`` rounded half up in integer
    arithmetic (null when the duration is 0); kda is scaled by 1e9 the same
    way.  The whole unpivot is one SQL expression so it is parsed once on the
    JVM side rather than assembled call by call.
    """
    for name, field in C.PER_GAME_METRICS:
        if name != metric:
            continue
        if field is None:
            ka = "CAST(kills + assists AS BIGINT)"
            fixed = _half_up_ratio_sql(f"{ka} * {C.KDA_SCALE}", "CAST(deaths AS BIGINT)")
            return f"CASE WHEN deaths = 0 THEN {ka} * {C.KDA_SCALE} WHEN deaths > 0 THEN {fixed} END", C.KDA_SCALE
        return f"CAST({field} AS BIGINT)", 1
    for name, source in zip(C.PER_MINUTE_METRICS, C.PER_MINUTE_SOURCES):
        if name != metric:
            continue
        counter = _total_pings_sql() if source == "total_pings" else f"CAST({source} AS BIGINT)"
        fixed = _half_up_ratio_sql(f"{counter} * {60 * C.RATE_SCALE}", "CAST(game_duration AS BIGINT)")
        return f"CASE WHEN game_duration > 0 THEN {fixed} END", C.RATE_SCALE
    raise KeyError(metric)


def metric_rows(facts: DataFrame, keys: Sequence[str], metrics: Sequence[str] = C.BASELINE_METRICS) -> DataFrame:
    """Unpivot participant facts to (keys..., metric, v, scale), dropping null values.

    ``facts`` needs the metrics' input fields and ``game_duration``.
    """
    entries = []
    for m in metrics:
        value, scale = metric_sql(m)
        entries.append(f"named_struct('metric', '{m}', 'v', {value}, 'scale', {scale})")
    long = facts.select(*keys, F.expr(f"inline(array({', '.join(entries)}))"))
    return long.where(F.col("v").isNotNull())


def metric_profiles(
    facts: DataFrame, keys: Sequence[str], metrics: Sequence[str] = C.BASELINE_METRICS, exact: bool = True
) -> DataFrame:
    """Mean and quartiles of each metric per group of ``keys``: (keys..., metric, AVG, Q1, Q2, Q3).

    All metrics of a group are aggregated side by side and unpivoted only
    afterwards, so the participant rows are neither multiplied nor shuffled
    once per metric.  Metrics without a value in a group have no row there.
    """
    values = facts.select(*keys, *[F.expr(metric_sql(m)[0]).alias(m) for m in metrics])
    wide = values.groupBy(*keys).agg(*[a for m in metrics for a in profile_aggs(m, m, exact)])
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.lit(metric_sql(m)[1]).alias("scale"),
            *[F.col(f"{m}__{part}").alias(f"v__{part}") for part in ("n", "s", "p")],
        )
        for m in metrics
    ]
    long = wide.select(*keys, F.inline(F.array(*entries))).where(F.col("v__n") > 0)
    return long.select(*keys, "metric", *profile_stats("v", "scale", out=STAT_NAMES))


def small_group_profiles(facts: DataFrame, keys: Sequence[str], metrics: Sequence[str] = C.BASELINE_METRICS) -> DataFrame:
    """What ``metric_profiles`` gives, for groups of at most some thousand rows.

    A group's rows are gathered as they are and each metric is sorted there.  With few
    rows that is much cheaper than counting the distinct values of every
    metric, but a group has to fit in memory.
    """
    fixed = {m: metric_sql(m) for m in metrics}
    values = facts.select(*keys, F.array(*[F.expr(value) for value, _ in fixed.values()]).alias("values"))
    groups = values.groupBy(*keys).agg(F.collect_list("values").alias("rows"))

    def ordered(place: int):
        return F.array_sort(F.filter(F.transform("rows", lambda row: row[place]), lambda v: v.isNotNull()))

    entries = [
        F.struct(F.lit(m).alias("metric"), F.lit(scale).alias("scale"), ordered(i).alias("v")) for i, (m, (_, scale)) in enumerate(fixed.items())
    ]
    long = groups.select(*keys, F.inline(F.array(*entries))).where(F.size("v") > 0)

    def quartile(share: float):
        place = (F.size("v") - 1) * F.lit(share)
        low, high = (F.get("v", near(place).cast("int")) for near in (F.floor, F.ceil))
        return round_fixed(low + (high - low) * (place - F.floor(place)), "scale", 4)

    total = F.aggregate("v", F.lit(0).cast("long"), lambda a, b: a + b)
    stats = [rounded_mean(total, F.size("v"), "scale"), *map(quartile, QUARTILES)]
    return long.select(*keys, "metric", *[stat.alias(name) for stat, name in zip(stats, STAT_NAMES, strict=True)])


def metric_means(facts: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per group of ``keys``: ``games`` (its rows), and each metric's mean and number of values (``<metric>__n``)."""
    fixed = {m: metric_sql(m) for m in metrics}
    values = facts.select(*keys, *[F.expr(value).alias(m) for m, (value, _) in fixed.items()])
    sums = [a for m in metrics for a in (F.sum(F.col(m).cast("decimal(20,0)")).alias(f"{m}__s"), F.count(m).alias(f"{m}__n"))]
    groups = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), *sums)
    means = [c for m, (_, scale) in fixed.items() for c in (rounded_mean(F.col(f"{m}__s"), F.col(f"{m}__n"), scale).alias(m), f"{m}__n")]
    return groups.select(*keys, "games", *means)


def per_minute_rates(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The eighteen per-minute rates of each row, as doubles with 3 decimals (nulls kept)."""
    entries = []
    for name in C.PER_MINUTE_METRICS:
        value, scale = metric_sql(name)
        entries.append(f"named_struct('metric', '{name}', 'value', ({value}) / {float(scale)})")
    return facts.select(*keys, F.expr(f"inline(array({', '.join(entries)}))"))
