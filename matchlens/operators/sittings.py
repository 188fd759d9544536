"""Sittings: runs of games that a player plays without a long pause.

One player may have a large share of all rows, so rows are never ordered in a window
over the whole player.  Each day of a player is ordered by itself.  What reaches into
a day from before it (the end of the last game, the games of an unfinished sitting and
its last losses) is summed up over the player's days, a row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 24 * 60 * 60 * 1000
ORDER = ["game_creation", "game_id", "slot"]


def placed(rows: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Add ``game_number`` in the sitting and ``losses_before``, the losses directly before it in the same sitting.

    ``rows`` have ``puuid``, ``game_id``, ``slot``, ``game_creation`` (ms), ``game_duration``
    (s) and ``win``; those with a null among the last three are left out.
    """
    known = rows.dropna(subset=["game_creation", "game_duration", "win"]).select("puuid", *ORDER, "game_duration", "win")
    known = known.withColumn("day", F.expr(f"game_creation div {DAY_MS}"))
    known = known.withColumn("ended", F.col("game_creation") + F.col("game_duration") * 1000)
    in_day, days = Window.partitionBy("puuid", "day").orderBy(*ORDER), Window.partitionBy("puuid").orderBy("day")

    last = known.groupBy("puuid", "day").agg(F.max_by(F.struct("ended", "win"), F.struct(*ORDER)).alias("last"))
    last = last.select("puuid", "day", F.lag("last").over(days).alias("last_before"))
    before = F.coalesce(F.lag(F.struct("ended", "win")).over(in_day), F.col("last_before"))
    marked = known.join(last, ["puuid", "day"]).withColumn("before", before)
    starts = F.col("before").isNull() | (F.col("game_creation") > F.col("before.ended") + pause_minutes * 60 * 1000)
    marked = marked.withColumn("starts", starts).withColumn("breaks", starts | F.col("before.win")).withColumn("row", F.row_number().over(in_day))

    # The row of the day at which the current sitting started, or the current run of losses; null if before the day.
    for name, event in (("sitting", "starts"), ("streak", "breaks")):
        marked = marked.withColumn(name, F.max(F.when(F.col(event), F.col("row"))).over(in_day))
    ends = marked.groupBy("puuid", "day").agg(F.max("row").alias("rows"), F.max("sitting").alias("sitting"), F.max("streak").alias("streak"))
    carried = ends
    for name in ("sitting", "streak"):
        tail = F.col("rows") - F.coalesce(F.col(name), F.lit(1)) + 1
        # Days since the last break form one group, which that day opens.
        carried = carried.withColumn(f"{name}_group", F.count(name).over(days)).withColumn(f"{name}_tail", tail)
        so_far = Window.partitionBy("puuid", f"{name}_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        carried = carried.withColumn(f"{name}_run", F.sum(f"{name}_tail").over(so_far))
    carried = carried.select("puuid", "day", *(F.coalesce(F.lag(f"{n}_run").over(days), F.lit(0)).alias(f"{n}_before") for n in ("sitting", "streak")))
    found = marked.join(carried, ["puuid", "day"])
    number, losses = (
        F.when(F.col(name).isNull(), F.col("row") + F.col(f"{name}_before")).otherwise(F.col("row") - F.col(name) + 1).cast("long")
        for name in ("sitting", "streak")
    )
    return found.select("puuid", *ORDER, "win", number.alias("game_number"), (losses - 1).alias("losses_before"))


def results(games: DataFrame) -> DataFrame:
    """Games, wins and win percentage per ``game_number`` and ``losses_before``."""
    counts = games.groupBy("game_number", "losses_before").agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    return counts.withColumn("win_pct", F.col("wins") * 100.0 / F.col("games"))
