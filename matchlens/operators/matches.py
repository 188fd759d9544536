"""Stored match documents -> games, teams and participant facts.

A game may be stored several times (reruns, and once per corpus); copies of
one game carry the same document.  Every per-game result therefore
deduplicates on ``info.game_id`` -- after projecting only the fields it needs,
so the dedup shuffle moves narrow rows, and after game-level filters, which
Parquet evaluates at the scan.  Participant fields are taken as per-field
arrays (``info.participants.kills``): Spark prunes those nested columns at the
scan, which it cannot do through an ``explode`` of the whole struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.functions import derived as D

GAME_COLUMNS = [name for name, _ in C.HEADER_FIELDS]


def _info(field: str) -> Column:
    return F.col(f"info.{field}")


def _corpus_filter(matches: DataFrame, corpus: str | None) -> DataFrame:
    return matches if corpus is None else matches.where(F.col("corpus") == corpus)


def study_game_filter() -> Column:
    """Games fit for the baselines: known patch, at least 15 minutes, one real position."""
    return (
        _info("game_version").isNotNull()
        & (_info("game_duration") >= C.MIN_STUDY_SECONDS)
        & F.coalesce(
            F.exists(_info("participants.individual_position"), lambda p: D.valid_position(p)),
            F.lit(False),
        )
    )


def games(
    matches: DataFrame,
    columns: dict[str, Column] | Sequence[str] = (),
    corpus: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per distinct game: ``game_id`` plus the requested columns.

    ``columns`` maps output names to expressions over a matches row; plain
    names are header fields of ``info``.  Copies of a game carry the same
    document, so one of them is kept per ``game_id``; copies are combined
    inside the reading tasks first.
    """
    if not isinstance(columns, dict):
        columns = {c: _info(c) for c in columns}
    df = _corpus_filter(matches, corpus)
    if where is not None:
        df = df.where(where)
    df = df.select(_info("game_id").alias("game_id"), *[expr.alias(name) for name, expr in columns.items()])
    return df.where(F.col("game_id").isNotNull()).dropDuplicates(["game_id"])


def participants(
    matches: DataFrame,
    fields: Sequence[str],
    game_columns: Sequence[str] = (),
    corpus: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per distinct game and participant.

    Columns: ``game_id``, ``slot`` (1-based position in ``info.participants``),
    the requested game columns and the requested participant fields.
    ``where`` filters on the matches row before the dedup (game-level only).
    """
    fields = list(dict.fromkeys(fields))
    df = _corpus_filter(matches, corpus)
    if where is not None:
        df = df.where(where)
    arrays = df.selectExpr("info.game_id AS game_id", *[f"info.{c} AS {c}" for c in game_columns], _arrays_sql(fields))
    keep = ["game_id", *game_columns]
    g = _copies_together(arrays).dropDuplicates(["game_id"])
    return g.selectExpr(*keep, _rows_sql(fields)).selectExpr(
        *keep, "CAST(_pos + 1 AS INT) AS slot", *[f"_e.{f} AS {f}" for f in fields]
    )


FACT_GAME_COLUMNS = ["game_duration", "game_version", "queue_id", "game_creation"]


def _arrays_sql(fields: Sequence[str]) -> str:
    """SQL of a game's participants as one array per field, which takes less memory than an array of rows."""
    return f"struct({', '.join(f'info.participants.{f} AS {f}' for f in fields)}) AS _p"


def _rows_sql(fields: Sequence[str]) -> str:
    """SQL that turns the arrays of ``_arrays_sql`` into one row per participant."""
    return f"posexplode(arrays_zip({', '.join(f'_p.{f}' for f in fields)})) AS (_pos, _e)"


def _copies_together(games: DataFrame) -> DataFrame:
    """Rows with a game id, dealt by it before copies are dropped.

    Otherwise Spark drops copies in the reading tasks too, and for that sorts all
    participants of a task's share of the files in memory.
    """
    return games.where("game_id IS NOT NULL").repartition("game_id")


def participant_facts(matches: DataFrame, fields: Sequence[str], where: Column | None = None) -> DataFrame:
    """Participant rows of every distinct game, for both the baseline and the player side.

    Columns: game_id, slot, in_ladder (some stored copy is in the ladder
    corpus), surrendered (any participant's game ended in surrender), the
    header columns game_duration, game_version, queue_id, game_creation, and
    the requested participant fields.  One dedup shuffle of narrow rows
    serves every branch of a job that derives baselines and player
    statistics from it.
    """
    fields = list(dict.fromkeys(fields))
    df = matches if where is None else matches.where(where)
    arrays = df.selectExpr(
        "info.game_id AS game_id",
        "corpus = 'ladder' AS _ladder",
        "coalesce(exists(info.participants.game_ended_in_surrender, x -> coalesce(x, false)), false) AS surrendered",
        *[f"info.{c} AS {c}" for c in FACT_GAME_COLUMNS],
        _arrays_sql(fields),
    )
    g = _copies_together(arrays).groupBy("game_id").agg(
        F.bool_or("_ladder").alias("in_ladder"),
        *[F.first(c).alias(c) for c in ["surrendered", *FACT_GAME_COLUMNS, "_p"]],
    )
    return g.selectExpr(
        "game_id", "in_ladder", "surrendered", *FACT_GAME_COLUMNS, _rows_sql(fields)
    ).selectExpr(
        "game_id", "CAST(_pos + 1 AS INT) AS slot", "in_ladder", "surrendered", *FACT_GAME_COLUMNS,
        *[f"_e.{f} AS {f}" for f in fields],
    )


def valid_participants(
    matches: DataFrame,
    fields: Sequence[str] = ("puuid", "champion_name", "individual_position"),
    game_columns: Sequence[str] = (),
    corpus: str | None = None,
) -> DataFrame:
    """Participant rows fit for baselines: known patch, a real position, game >= 15 minutes."""
    fields = list(dict.fromkeys([*fields, "individual_position"]))
    where = _info("game_version").isNotNull() & (_info("game_duration") >= C.MIN_STUDY_SECONDS)
    rows = participants(matches, fields, game_columns, corpus=corpus, where=where)
    return rows.where(D.valid_position("individual_position"))


def match_headers(matches: DataFrame) -> DataFrame:
    """One row per game: header fields and the ten player ids in slot order."""
    cols = {c: _info(c) for c in GAME_COLUMNS if c != "game_id"}
    cols["participant_ids"] = F.col("participant_ids")
    return games(matches, cols).select("game_id", *cols.keys())


def _team_columns(team: Column) -> list[Column]:
    return [
        team["team_id"].alias("team_id"),
        team["win"].alias("win"),
        team["objectives"]["tower"]["kills"].alias("towers"),
        team["objectives"]["tower"]["first"].alias("first_tower"),
        team["objectives"]["atakhan"]["first"].alias("atakhan"),
        team["objectives"]["baron"]["kills"].alias("barons"),
        team["objectives"]["dragon"]["kills"].alias("dragons"),
        team["objectives"]["horde"]["kills"].alias("grubs"),
        team["objectives"]["rift_herald"]["kills"].alias("heralds"),
    ]


def match_teams(matches: DataFrame) -> DataFrame:
    """One row per game and team entry: outcome and the seven objective measures."""
    g = games(matches, {"teams": _info("teams")})
    t = g.select("game_id", F.posexplode("teams").alias("_pos", "_t"))
    return t.select("game_id", (F.col("_pos") + 1).cast("int").alias("team_number"), *_team_columns(F.col("_t")))


def team_objective_rows(matches: DataFrame, corpus: str | None = "ladder") -> DataFrame:
    """Two rows per study game, one per team, for the objective studies.

    Study games are top-ladder games with a known patch, at least 15 minutes
    long, with at least one real position.  A null atakhan counts as false.
    """
    g = games(
        matches,
        {
            "teams": _info("teams"),
            "game_duration": _info("game_duration"),
            "surrendered": D.any_true(_info("participants.game_ended_in_surrender")),
        },
        corpus=corpus,
        where=study_game_filter(),
    )
    t = g.select("game_id", "game_duration", "surrendered", F.explode("teams").alias("_t"))
    team = F.col("_t")
    return t.select(
        "game_id",
        team["team_id"].alias("team_id"),
        team["win"].alias("won"),
        team["objectives"]["tower"]["kills"].alias("towers"),
        team["objectives"]["tower"]["first"].alias("first_tower"),
        F.coalesce(team["objectives"]["atakhan"]["first"], F.lit(False)).alias("atakhan"),
        team["objectives"]["baron"]["kills"].alias("barons"),
        team["objectives"]["dragon"]["kills"].alias("dragons"),
        team["objectives"]["horde"]["kills"].alias("grubs"),
        team["objectives"]["rift_herald"]["kills"].alias("heralds"),
        "game_duration",
        "surrendered",
    )


def collapse_to_games(matches: DataFrame) -> DataFrame:
    """One row per game: length, the first team's outcome and the surrender flags."""
    return games(
        matches,
        {
            "game_duration": _info("game_duration"),
            "team1_win": F.get(_info("teams"), 0)["win"],
            "surrendered": D.any_true(_info("participants.game_ended_in_surrender")),
            "early_surrendered": D.any_true(_info("participants.game_ended_in_early_surrender")),
        },
    )


def season_matches(matches: DataFrame, start_ms: int = C.SEASON_START_MS) -> DataFrame:
    """Games created at or after ``start_ms`` (epoch milliseconds)."""
    return games(
        matches,
        {"match_id": F.col("match_id"), "game_creation": _info("game_creation")},
        where=_info("game_creation") >= F.lit(start_ms),
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Stored rows with whole-row repeats removed (every column, nested ones included).

    Rows are compared by their returned columns and a SHA-256 digest of the others,
    so documents aren't moved.
    """
    named = ["match_id", "corpus", "seed_puuid", "collected_at"]
    others = F.to_json(F.struct(*[c for c in matches.columns if c not in named]), {"ignoreNullFields": "false"})
    rows = matches.select(*named, _info("game_id").alias("game_id"), F.unhex(F.sha2(others, 256)).alias("_digest"))
    return rows.distinct().drop("_digest")


def merged_corpora(matches: DataFrame) -> DataFrame:
    """One row per game with the corpora that hold it."""
    return (
        matches.select(_info("game_id").alias("game_id"), "corpus")
        .where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.bool_or(F.col("corpus") == "ladder").alias("in_ladder"),
            F.bool_or(F.col("corpus") == "specialist").alias("in_specialist"),
        )
    )


def route_platforms(matches: DataFrame, default: str = C.DEFAULT_REGION) -> DataFrame:
    """Routing region of every game's platform; unknown or null codes get ``default``."""
    pairs = [F.lit(x) for region, codes in C.ROUTING_REGIONS.items() for code in codes for x in (code, region)]
    lookup = F.create_map(*pairs)
    g = games(matches, {"platform_id": _info("platform_id")})
    key = F.lower(F.trim(F.col("platform_id")))
    return g.select("game_id", "platform_id", F.coalesce(F.try_element_at(lookup, key), F.lit(default)).alias("region"))
