"""Flat text exports: 644-field ';' match shards and 85-field ',' player history lines."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens import catalog as C
from matchlens.functions import derived as D
from matchlens.functions.text import format_field
from matchlens.sources.report_store import player_bucket

PLAYER_LINE_WIDTH = 6 + 2 * len(C.TEAM_FIELDS) + len(C.PARTICIPANT_FIELDS)  # 85


def _team_fields(team: Column, sep: str) -> list[Column]:
    fields = []
    for _, path, t in C.TEAM_FIELDS:
        value = team
        for part in path.split("."):
            value = value[part]
        fields.append(format_field(value, t, sep))
    return fields


def _header_fields(sep: str) -> list[Column]:
    return [format_field(F.col(f"info.{n}"), t, sep) for n, t in C.HEADER_FIELDS]


def _participant_fields(p: Column, sep: str) -> list[Column]:
    return [format_field(p[n], t, sep) for n, t in C.PARTICIPANT_FIELDS]


def wide_lines(matches: DataFrame) -> DataFrame:
    """One 644-field ';' line per distinct (corpus, game): ids, header, teams, participants."""
    sep = ";"
    games = (
        matches.select("corpus", F.col("info.game_id").alias("game_id"), "participant_ids", "info")
        .dropDuplicates(["corpus", "game_id"])
    )
    ids = [format_field(F.get(F.col("participant_ids"), i), T.StringType(), sep) for i in range(10)]
    teams = [f for i in range(2) for f in _team_fields(F.get(F.col("info.teams"), i), sep)]
    # One participant's 61 fields are written once and applied to each entry.
    blocks = F.transform(
        F.col("info.participants"), lambda p: F.concat_ws(sep, *_participant_fields(p, sep))
    )
    line = F.concat_ws(sep, *ids, *_header_fields(sep), *teams, F.array_join(blocks, sep))
    return games.select("corpus", "game_id", line.alias("line"))


def write_match_shards(lines: DataFrame, path: str, max_lines_per_file: int = 10000) -> None:
    """Write lines as text files partitioned by corpus, at most ``max_lines_per_file`` each, replacing earlier output."""
    (
        lines.select("corpus", "line")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_lines_per_file)
        .partitionBy("corpus")
        .text(path)
    )


def player_lines(matches: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """One 85-field ',' line per distinct game and participant: header, both teams, the player's fields.

    With ``players`` (``puuid``), only theirs.
    """
    sep = ","
    games = (
        matches.select(F.col("info.game_id").alias("game_id"), "info")
        .where(F.col("game_id").isNotNull())
        .dropDuplicates(["game_id"])
    )
    teams = [f for i in range(2) for f in _team_fields(F.get(F.col("info.teams"), i), sep)]
    head = F.concat_ws(sep, *_header_fields(sep), *teams)
    exploded = games.select("game_id", head.alias("_head"), F.posexplode("info.participants").alias("_pos", "_p"))
    if players is not None:
        chosen = players.select(F.col("puuid").alias("_chosen")).distinct()
        exploded = exploded.join(chosen, F.col("_p.puuid") == F.col("_chosen"), "left_semi")
    line = F.concat_ws(sep, F.col("_head"), *_participant_fields(F.col("_p"), sep))
    return exploded.select(
        "game_id", (F.col("_pos") + 1).cast("int").alias("slot"), F.col("_p.puuid").alias("puuid"), line.alias("line")
    )


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as a path of the machines' own or mounted file system, or none if it lies in another store."""
    scheme = re.match(r"\w+:", path)
    store = scheme[0] if scheme else spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if not store.startswith("file:"):
        return None
    return os.path.abspath(re.sub(r"^file:(//)?", "", path))


def _folder_name(puuid: str) -> str:
    """The name that Spark gives the folder of a partition value."""
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", puuid or "__HIVE_DEFAULT_PARTITION__")


def write_player_histories(lines: DataFrame, path: str) -> None:
    """Write each player's lines as comma-separated history files, one folder per player id.

    Player folders lie in a fixed number of bucket folders, so that one can be
    listed and read without listing those of all players.
    Lines are rebalanced by player, so most players' histories land in one
    task and one file; adaptive execution splits the partition of a player
    with a very large history over several tasks (several files in the
    player's folder) instead of giving it all to one task.  Lines without a
    player id share Spark's folder for missing partition values.

    On a mounted file system, tasks write the files themselves: Spark's writer
    starts several processes per file there, to set permissions, which takes
    far longer than the writing.
    """
    placed = lines.select("puuid", "line", player_bucket().alias("bucket")).hint("rebalance", "puuid")
    folder = _mounted(lines.sparkSession, path)
    if folder is None:
        placed.write.mode("overwrite").partitionBy("bucket", "puuid").text(path)
        return
    # Replaces earlier output by an empty folder, which is marked as complete at the end.
    empty = lines.sparkSession.createDataFrame([], "line string, bucket int").write.mode("overwrite")
    empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("bucket").text(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}.txt"
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("bucket", "puuid", "line")), strict=True))
        written = 0
        for (bucket, player), history in groupby(rows, key=itemgetter(0, 1)):
            home = f"{folder}/bucket={bucket}/puuid={_folder_name(player)}"
            os.makedirs(home, exist_ok=True)
            # A file gets its name when it is whole; a task that runs again replaces it.
            unfinished = f"{home}/.{name}-{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{line}\n" for _, _, line in history)
            os.replace(unfinished, f"{home}/{name}")
            written += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([written], pa.int64())})

    placed.fillna("", "puuid").sortWithinPartitions("bucket", "puuid").mapInArrow(write, "files long").agg(F.sum("files")).collect()
    Path(folder, "_SUCCESS").touch()


def player_line_schema() -> T.StructType:
    """The fixed 85-field layout of a player line, every field as text."""
    names = [n for n, _ in C.HEADER_FIELDS]
    names += [f"team{i}_{n}" for i in (1, 2) for n, _, _ in C.TEAM_FIELDS]
    names += [n for n, _ in C.PARTICIPANT_FIELDS]
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def player_line_types() -> dict[str, T.DataType]:
    types = {n: t for n, t in C.HEADER_FIELDS}
    types.update({f"team{i}_{n}": t for i in (1, 2) for n, _, t in C.TEAM_FIELDS})
    types.update(dict(C.PARTICIPANT_FIELDS))
    return types


def read_player_lines(spark: SparkSession, path: str, bucket: int | None = None) -> DataFrame:
    """Read player history files with the fixed 85-field schema and cast every field to its type.

    With ``bucket`` (see ``player_bucket``), only the files of its players are listed and read.
    Quoted fields may span lines, so files are read whole (``multiLine``);
    history files are per player and small.
    """
    raw = (
        spark.read.schema(player_line_schema())
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("inputBufferSize", 65536)  # made anew for every file
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .csv(path if bucket is None else f"{path}/bucket={bucket}")
    )
    cols = []
    for name, t in player_line_types().items():
        text = F.nullif(F.col(name), F.lit(""))
        if isinstance(t, T.BooleanType):
            cols.append(D.parse_bool(text).alias(name))
        elif isinstance(t, T.StringType):
            cols.append(text.alias(name))
        else:
            cols.append(text.try_cast(t).alias(name))
    return raw.select(*cols)
