"""Team objective studies over top-ladder games, by five-minute game-length bucket.

All inputs are team rows (two per study game); every result is an
aggregation whose size is bounded by buckets x outcomes x measures, so the
windows here run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.functions import derived as D
from matchlens.functions.profile import profile_aggs, profile_stats


def with_buckets(teams: DataFrame) -> DataFrame:
    return teams.withColumn("bucket_start", D.bucket_start("game_duration"))


def _objective_profiles() -> list:
    aggs = []
    for m in C.OBJECTIVE_COUNTS:
        aggs += profile_aggs(F.col(m).cast("long"), m)
    return aggs


def _objective_stats() -> list:
    stats = []
    for m in C.OBJECTIVE_COUNTS:
        stats += profile_stats(m, 1, 4)
    return stats


def objectives_by_duration(teams: DataFrame) -> DataFrame:
    """Per (bucket, won): team count, first-tower and atakhan %, and profiles of the five counts."""
    g = (
        with_buckets(teams)
        .groupBy("bucket_start", "won")
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.count_if(F.col("first_tower")).alias("_ft"),
            F.count_if(F.col("atakhan")).alias("_ak"),
            *_objective_profiles(),
        )
    )
    return g.select(
        "bucket_start",
        D.bucket_label("bucket_start").alias("bucket"),
        "won",
        "teams",
        D.pct_half_up("_ft", "teams").alias("first_tower_pct"),
        D.pct_half_up("_ak", "teams").alias("atakhan_pct"),
        *_objective_stats(),
    )


def objectives_by_surrender(teams: DataFrame) -> DataFrame:
    """Per (bucket, won, surrendered): shares of the bucket's games and objective rates and profiles.

    ``first_tower_pct`` and ``atakhan_pct`` divide by the bucket's games; the
    ``_in_group`` variants divide by the group's own team rows.
    """
    g = (
        with_buckets(teams)
        .groupBy("bucket_start", "won", "surrendered")
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.count_if(F.col("first_tower")).alias("_ft"),
            F.count_if(F.col("atakhan")).alias("_ak"),
            *_objective_profiles(),
        )
    )
    bucket_rows = F.sum("teams").over(Window.partitionBy("bucket_start"))
    surr_rows = F.sum("teams").over(Window.partitionBy("bucket_start", "surrendered"))
    g = g.withColumn("_bucket_rows", bucket_rows).withColumn("_surr_rows", surr_rows)
    return g.select(
        "bucket_start",
        D.bucket_label("bucket_start").alias("bucket"),
        "won",
        "surrendered",
        "teams",
        D.pct_half_up("_surr_rows", "_bucket_rows").alias("game_share_pct"),
        # Objective counts over the bucket's games: rows / (bucket rows / 2).
        D.pct_half_up(F.col("_ft") * 2, "_bucket_rows").alias("first_tower_pct"),
        D.pct_half_up(F.col("_ak") * 2, "_bucket_rows").alias("atakhan_pct"),
        D.pct_half_up("_ft", "teams").alias("first_tower_pct_in_group"),
        D.pct_half_up("_ak", "teams").alias("atakhan_pct_in_group"),
        *_objective_stats(),
    )


def surrender_share_by_bucket(teams: DataFrame) -> DataFrame:
    """Per (bucket, surrendered): games, the bucket's games and their share in percent."""
    g = with_buckets(teams).groupBy("bucket_start", "surrendered").agg(F.count(F.lit(1)).alias("_rows"))
    g = g.withColumn("_bucket_rows", F.sum("_rows").over(Window.partitionBy("bucket_start")))
    return g.select(
        "bucket_start",
        D.bucket_label("bucket_start").alias("bucket"),
        "surrendered",
        F.floor(F.col("_rows") / 2).cast("long").alias("games"),
        F.floor(F.col("_bucket_rows") / 2).cast("long").alias("bucket_games"),
        D.pct_half_up("_rows", "_bucket_rows").alias("share_pct"),
    )


def objective_win_correlation(teams: DataFrame) -> DataFrame:
    """Per (bucket, measure): population Pearson correlation of winning with the measure.

    Booleans count as 1 and 0.  The correlation is null when either side is
    constant in the bucket (its population variance is exactly zero).
    """
    entries = [
        F.struct(F.lit(i).alias("measure_order"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
        for i, m in enumerate(C.OBJECTIVE_MEASURES)
    ]
    long = with_buckets(teams).select(
        "bucket_start", F.col("won").cast("double").alias("y"), F.inline(F.array(*entries))
    )
    pairs = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = pairs.groupBy("bucket_start", "measure_order", "measure").agg(
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        (F.min("x") == F.max("x")).alias("_cx"),
        (F.min("y") == F.max("y")).alias("_cy"),
    )
    corr = F.when(~F.col("_cx") & ~F.col("_cy"), F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return g.select(
        "bucket_start", D.bucket_label("bucket_start").alias("bucket"), "measure", "measure_order", corr.alias("correlation")
    )


def rank_objectives(correlations: DataFrame) -> DataFrame:
    """Measures ranked within each bucket by absolute correlation, nulls last, ties in measure order."""
    w = Window.partitionBy("bucket_start").orderBy(
        F.abs(F.col("correlation")).desc_nulls_last(), F.col("measure_order").asc()
    )
    return correlations.select(
        "bucket_start", "measure", "correlation", F.row_number().over(w).cast("int").alias("rank")
    )
