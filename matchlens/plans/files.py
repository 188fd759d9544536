"""Jobs over flat files: legacy wide lines in, wide shards and player histories out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.plans._common import matches, output_folder
from matchlens.sources import flat_files as FF
from matchlens.sources import wide_lines as W
from matchlens.sources.tables import read_table, run_folder, stored


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a (shard, line_no) are equal, so one copy of each is kept.
    lines = read_table(spark, tables_dir, "wide_match_lines").distinct()
    return W.split_lines(lines)


def import_wide_match_lines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Load legacy flat lines: reject malformed ones, store accepted games as typed nested matches.

    Writes three tables: ``rejects`` and ``accepted`` hold every line once (shard,
    line_no, line), those that name no game included; ``matches`` holds the
    accepted games as nested documents.  Returns one row per game from its
    first (shard, line_no).

    The first line of each game is chosen on narrow rows.  Full lines are moved
    once, to be told whether they were chosen and to lose their repeats.
    """
    root = output_root or run_folder(spark, "wide_match_import")
    lines = read_table(spark, tables_dir, "wide_match_lines").select("shard", "line_no", "line")
    split = W.split_lines(lines)
    place = ["shard", "line_no"]
    rejects = split.where(~F.col("accepted")).select("shard", "line_no", "line").dropDuplicates(place)
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    games = split.where("accepted").select(*place, W.header_columns()[2]).where("game_id IS NOT NULL")
    chosen = games.groupBy("game_id").agg(F.min(F.struct(*place)).alias("first")).select("first.*", F.lit(True).alias("chosen"))
    accepted = split.where("accepted").select(*place, "line").join(chosen, place, "left").dropDuplicates(place)
    accepted = stored(accepted, f"{root}/accepted")
    docs = W.to_stored_matches(W.split_lines(accepted.where("chosen")))
    loaded = stored(docs, f"{root}/matches")
    return loaded.select(
        F.col("info.game_id").alias("game_id"),
        "shard",
        "line_no",
        F.col("info.game_creation").alias("game_creation"),
        F.col("info.game_duration").alias("game_duration"),
        F.col("info.game_version").alias("game_version"),
        F.lower(F.col("info.platform_id")).alias("platform_id"),
        F.col("info.queue_id").alias("queue_id"),
        F.get(F.col("info.teams"), 0)["win"].alias("team1_win"),
        F.when(
            F.exists("info.participants.kills", lambda k: k.isNotNull()),
            F.aggregate("info.participants.kills", F.lit(0).cast("long"), lambda a, k: a + F.coalesce(k.cast("long"), F.lit(0).cast("long"))),
        ).alias("kills"),
    )


def wide_line_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten participant rows per accepted legacy line, repeating the game's id and length."""
    split = _split(spark, tables_dir).where("accepted")
    header = W.header_columns()
    names = ["puuid", "champion_name", "individual_position", "win", "kills", "deaths", "assists"]
    rows = split.select("shard", "line_no", header[2], header[1], F.posexplode(W.participant_array(names)).alias("_pos", "_p"))
    return rows.select(
        "shard", "line_no", (F.col("_pos") + 1).cast("int").alias("slot"), "game_id", "game_duration",
        *[F.col(f"_p.{n}").alias(n) for n in names],
    )


def parse_boolean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted legacy line, how its 46 boolean fields parse: true, false or null."""
    split = _split(spark, tables_dir).where("accepted")
    b = W.boolean_fields(split)
    return split.select(
        "shard",
        "line_no",
        F.size(F.filter(b, lambda x: x == F.lit(True))).cast("int").alias("n_true"),
        F.size(F.filter(b, lambda x: x == F.lit(False))).cast("int").alias("n_false"),
        F.size(F.filter(b, lambda x: x.isNull())).cast("int").alias("n_null"),
    )


def export_wide_match_shards(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, max_lines_per_file: int = 10000
) -> DataFrame:
    """Write every stored game as a 644-field ';' line, in files per corpus with bounded lines."""
    root = output_root or output_folder(spark, "wide_match_shards")
    FF.wide_lines(matches(spark, tables_dir)).write.mode("overwrite").parquet(f"{root}/table")
    lines = spark.read.parquet(f"{root}/table")
    FF.write_match_shards(lines, f"{root}/shards", max_lines_per_file)
    return lines


def player_lines(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, players: DataFrame | None = None
) -> DataFrame:
    """One 85-field ',' line per player per game, of all players or those in ``players``; written as per-player history files."""
    root = output_root or run_folder(spark, "player_histories")
    FF.player_lines(matches(spark, tables_dir), players).write.mode("overwrite").parquet(f"{root}/table")
    lines = spark.read.parquet(f"{root}/table")
    FF.write_player_histories(lines, f"{root}/histories")
    return lines


def read_player_line_files(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the player history files from the stored matches, then read them back typed."""
    root = output_root or run_folder(spark, "player_histories_readback")
    FF.write_player_histories(FF.player_lines(matches(spark, tables_dir)), root)
    typed = FF.read_player_lines(spark, root)
    return typed.select(
        "game_id", "queue_id", "game_duration", "puuid", "champion_name", "individual_position", "win",
        "kills", "deaths", "assists",
    )
