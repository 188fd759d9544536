"""Builders of small, invented match documents for unit tests.

Every value here is made up for the tests; defaults give a plain, valid
ranked game, and tests override only the fields they exercise.
"""

from __future__ import annotations

import datetime as dt

from matchlens import catalog as C

POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]


def participant(slot: int, **overrides) -> dict:
    p = {name: (0 if t == C.INT else None) for name, t in C.PARTICIPANT_FIELDS}
    p.update(
        puuid=f"player-{slot}",
        riot_id_game_name=f"Name {slot}",
        riot_id_tagline="TAG",
        summoner_id=f"s{slot}",
        team_id=100 if slot <= 5 else 200,
        participant_id=slot,
        win=slot <= 5,
        champion_name=f"Champ{slot}",
        champion_id=slot,
        individual_position=POSITIONS[(slot - 1) % 5],
        lane=POSITIONS[(slot - 1) % 5],
        team_early_surrendered=False,
        game_ended_in_surrender=False,
        game_ended_in_early_surrender=False,
    )
    p.update(overrides)
    return p


def team(team_id: int, win: bool, **objectives) -> dict:
    o = dict(towers=0, first_tower=False, atakhan=False, barons=0, dragons=0, grubs=0, heralds=0)
    o.update(objectives)
    return {
        "team_id": team_id,
        "win": win,
        "objectives": {
            "tower": {"kills": o["towers"], "first": o["first_tower"]},
            "atakhan": None if o["atakhan"] is None else {"first": o["atakhan"]},
            "baron": {"kills": o["barons"]},
            "dragon": {"kills": o["dragons"]},
            "horde": {"kills": o["grubs"]},
            "rift_herald": {"kills": o["heralds"]},
        },
    }


def match(
    game_id: int,
    duration: int = 1800,
    corpus: str = "ladder",
    queue: int = 420,
    version: str | None = "15.1.100.1",
    participants: list[dict] | None = None,
    teams: list[dict] | None = None,
    creation: int = 1740000000000,
    platform: str = "euw1",
) -> dict:
    parts = participants if participants is not None else [participant(s) for s in range(1, 11)]
    return {
        "match_id": f"{platform.upper()}_{game_id}",
        "corpus": corpus,
        "seed_puuid": "seed",
        "collected_at": dt.datetime(2025, 6, 1),
        "participant_ids": [p["puuid"] for p in parts],
        "info": {
            "game_creation": creation,
            "game_duration": duration,
            "game_id": game_id,
            "game_version": version,
            "platform_id": platform,
            "queue_id": queue,
            "teams": teams if teams is not None else [team(100, True), team(200, False)],
            "participants": parts,
        },
    }


def matches_df(spark, rows: list[dict]):
    return spark.createDataFrame(rows, C.MATCH_SCHEMA)


def write_games_of_ace(spark, folder: str) -> None:
    """Write the tables of seven invented games to ``folder``; champion Ace is only played TOP.  Kills of its winners: 10, 4, 4, 4, 0; of its losers: 1, 3."""
    games = []
    for i, (player, kills, slot) in enumerate(
        [("high", 10, 1), ("a", 4, 1), ("b", 4, 1), ("c", 4, 1), ("low", 0, 1), ("high", 1, 6), ("d", 3, 6)]
    ):
        parts = [participant(s, puuid=f"other-{i}-{s}") for s in range(1, 11)]
        parts[slot - 1] = participant(slot, puuid=player, champion_name="Ace", kills=kills)
        games.append(match(i, participants=parts))
    matches_df(spark, games).write.parquet(f"{folder}/matches.parquet")
    entry = "array<struct<queue_type:string,tier:string,rank:string,league_points:int,wins:int,losses:int>>"
    now = dt.datetime(2025, 6, 1)
    spark.createDataFrame(
        [("high", now, [("RANKED_SOLO_5x5", "GOLD", "II", 10, 5, 4)])], f"puuid string, fetched_at timestamp, entries {entry}"
    ).write.parquet(f"{folder}/rank_entries.parquet")
    # Invented advice text.
    spark.createDataFrame([("high", now, "- Ward more")], "puuid string, created_at timestamp, text string").write.parquet(
        f"{folder}/advice_texts.parquet"
    )
