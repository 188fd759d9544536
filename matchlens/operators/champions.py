"""How champions fare: against each lane opponent, and from patch to patch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import derived as D
from matchlens.operators import matches as M

LANE_FIELDS = ["champion_name", "team_id", "win", "individual_position"]


def lane_matchups(matches: DataFrame) -> DataFrame:
    """Games and win percentage per (champion, opponent, position).

    Each valid participant is paired with the players of the other team in
    the same position.  Pairs are formed inside a game's own row, so games are
    never joined with themselves; only the counts are shuffled.
    """
    games = M.games(matches, {f: F.col(f"info.participants.{f}") for f in LANE_FIELDS}, where=M.study_game_filter())
    known = F.filter(
        F.arrays_zip(*LANE_FIELDS),
        lambda p: D.valid_position(p["individual_position"])
        & p["champion_name"].isNotNull() & p["team_id"].isNotNull() & p["win"].isNotNull(),
    )
    players = games.select(known.alias("players")).select("players", F.explode("players").alias("p"))
    pairs = players.select("p", F.explode("players").alias("o")).where(
        (F.col("p.individual_position") == F.col("o.individual_position")) & (F.col("p.team_id") != F.col("o.team_id"))
    )
    counts = pairs.groupBy(
        F.col("p.champion_name").alias("champion"),
        F.col("o.champion_name").alias("opponent"),
        F.col("p.individual_position").alias("position"),
    ).agg(F.count(F.lit(1)).alias("games"), F.count_if("p.win").alias("wins"))
    return counts.withColumn("win_pct", F.col("wins") * 100.0 / F.col("games"))


def champion_patch_trends(valid: DataFrame) -> DataFrame:
    """Per patch, champion and position: games, share of the position's games, win percentage and its change.

    ``valid`` holds valid participant rows with ``game_version``.  A patch is
    the first two numbers of the version; changes are measured against the
    latest earlier patch in which the champion was played in that position.
    """
    number = r"^([0-9]+)\.([0-9]+)(?:\..*)?$"
    patch = F.struct(*[F.regexp_extract("game_version", number, i).try_cast("int").alias(n) for i, n in ((1, "major"), (2, "minor"))])
    rows = valid.where("champion_name IS NOT NULL").withColumn("p", patch).where("p.major IS NOT NULL AND p.minor IS NOT NULL")
    counts = rows.groupBy("p", "champion_name", F.col("individual_position").alias("position")).agg(
        F.count(F.lit(1)).alias("games"),
        (F.count_if("win") * 100.0).alias("won"),
        F.count("win").alias("decided"),
    )
    # The windows run over counts: a row per champion, or per patch, of a position.
    everyone = Window.partitionBy("p", "position")
    history = Window.partitionBy("champion_name", "position").orderBy("p")
    shares = counts.select(
        "p", "champion_name", "position", "games",
        (F.col("games") * 100.0 / F.sum("games").over(everyone)).alias("pick_pct"),
        F.try_divide("won", "decided").alias("win_pct"),
    )

    def name(p: str):
        return F.concat_ws(".", F.col(f"{p}.major").cast("string"), F.col(f"{p}.minor").cast("string"))

    return shares.withColumn("before", F.lag(F.struct("p.major", "p.minor", "win_pct")).over(history)).select(
        name("p").alias("patch"), "champion_name", "position", "games", "pick_pct", "win_pct",
        F.when(F.col("before").isNotNull(), name("before")).alias("previous_patch"),
        (F.col("win_pct") - F.col("before.win_pct")).alias("win_pct_change"),
    )
