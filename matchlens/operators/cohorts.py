"""Row selections: supported queues, ranked-or-draft choice, play-rate shares, main positions.

Shares are computed on aggregated counts, never with a window over raw rows:
one player or one champion can hold a large part of all rows, and a window
partition would put all of them in one task.  Counts aggregate map-side first;
the per-key result is joined back, which adaptive execution broadcasts when
it is small and splits when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.operators import matches as M


def supported_queue_rows(
    matches: DataFrame,
    fields: Sequence[str] = ("puuid",),
    game_columns: Sequence[str] = ("queue_id",),
) -> DataFrame:
    """Player-side rows: distinct games of both corpora in the ranked (420) or draft (400) queue.

    No length, patch or position filter; rows without a player id are dropped.
    """
    fields = list(dict.fromkeys(["puuid", *fields]))
    game_columns = list(dict.fromkeys(["queue_id", *game_columns]))
    where = F.col("info.queue_id").isin(*C.SUPPORTED_QUEUES)
    rows = M.participants(matches, fields, game_columns, where=where)
    return rows.where(F.col("puuid").isNotNull())


def queue_choice(rows: DataFrame) -> DataFrame:
    """Per player, the queue whose games describe them: 420 if they have any, else 400."""
    return rows.groupBy("puuid").agg(
        F.when(F.bool_or(F.col("queue_id") == C.RANKED_SOLO_QUEUE), F.lit(C.RANKED_SOLO_QUEUE))
        .otherwise(F.lit(C.DRAFT_QUEUE))
        .alias("queue_id")
    )


def ranked_or_draft(rows: DataFrame) -> DataFrame:
    """Each player's ranked rows, or their draft rows when they have no ranked game."""
    return rows.join(queue_choice(rows), ["puuid", "queue_id"], "left_semi")


def share_counts(rows: DataFrame, parent: Sequence[str], child: str) -> DataFrame:
    """Rows per (parent, child), the parent's rows, and the child's share in percent (unrounded).

    Rows with a null ``child`` are left out of both counts.
    """
    parent = list(parent)
    counts = rows.where(F.col(child).isNotNull()).groupBy(*parent, child).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over aggregated counts: one row per child value of a parent.
    total = F.sum("rows").over(Window.partitionBy(*parent))
    return counts.withColumn("parent_rows", total).withColumn(
        "share", F.col("rows") * F.lit(100.0) / F.col("parent_rows")
    )


def position_share_by_champion(valid: DataFrame) -> DataFrame:
    """For each champion, its valid rows per position, its total, and the percentage."""
    s = share_counts(valid, ["champion_name"], "individual_position")
    return s.select(
        "champion_name",
        "individual_position",
        F.col("rows").alias("games"),
        F.col("parent_rows").alias("champion_games"),
        F.col("share").alias("percentage"),
    )


def main_positions(valid: DataFrame, min_percent: float = 35.0) -> DataFrame:
    """(champion, position) pairs holding strictly more than ``min_percent``% of the champion's rows."""
    s = position_share_by_champion(valid)
    return s.where(F.col("games") * 100 > F.lit(min_percent) * F.col("champion_games")).select(
        "champion_name", "individual_position"
    )


def main_position_rows(valid: DataFrame, min_percent: float = 35.0) -> DataFrame:
    """Valid rows played in one of their champion's main positions.

    The pair table has at most one row per champion and position, a size fixed
    by the game's roster, so it is broadcast.
    """
    pairs = F.broadcast(main_positions(valid, min_percent))
    return valid.join(pairs, ["champion_name", "individual_position"], "left_semi")
