"""Per-game and per-participant jobs over the stored match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.functions import derived as D
from matchlens.operators import cohorts as K
from matchlens.operators import matches as M
from matchlens.operators import metrics as X
from matchlens.operators import players as PL
from matchlens.operators import rosters as R
from matchlens.plans._common import matches
from matchlens.sources.tables import read_table


def participant_kda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kill-death-assist ratio of every participant of every stored game."""
    rows = M.participants(matches(spark, tables_dir), ["kills", "deaths", "assists"])
    return rows.select("game_id", "slot", D.kda().alias("kda"))


def total_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the twelve ping counters of every participant (null if any is missing)."""
    rows = M.participants(matches(spark, tables_dir), C.PING_FIELDS)
    return rows.select("game_id", "slot", D.total_pings().alias("total_pings"))


def per_minute_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen per-minute rates of every participant, rounded half up to 3 places."""
    sources = [s for s in C.PER_MINUTE_SOURCES if s != "total_pings"]
    rows = M.participants(matches(spark, tables_dir), sources, game_columns=["game_duration"])
    return X.per_minute_rates(rows, ["game_id", "slot"])


def surrender_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute of play and early (before minute 20) flag of every game."""
    g = M.games(matches(spark, tables_dir), ["game_duration"])
    return g.select("game_id", "game_duration", D.surrender_minute().alias("minute"), D.is_early().alias("early"))


def duration_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute length bucket of every game: numeric start and text label."""
    g = M.games(matches(spark, tables_dir), ["game_duration"])
    return g.select("game_id", D.bucket_start().alias("bucket_start"), D.bucket_label(D.bucket_start()).alias("bucket"))


def champion_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page and file keys of every champion name."""
    return R.champion_slugs(read_table(spark, tables_dir, "champion_list"))


def supported_queue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows of ranked (420) and draft (400) games with a player id."""
    return K.supported_queue_rows(matches(spark, tables_dir)).select("game_id", "slot", "puuid", "queue_id")


def ranked_or_draft_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's ranked rows, or their draft rows when they have no ranked game."""
    rows = K.supported_queue_rows(matches(spark, tables_dir))
    return K.ranked_or_draft(rows).select("game_id", "slot", "puuid", "queue_id")


def frequent_champion_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked-or-draft rows on champions of at least 7% of the player's games, with that share."""
    rows = PL.player_rows(matches(spark, tables_dir))
    return PL.frequent_champion_rows(rows).select("game_id", "slot", "puuid", "champion_name", "share")


def frequent_position_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked-or-draft rows in positions of at least 20% of the player's games, with that share."""
    rows = PL.player_rows(matches(spark, tables_dir))
    return PL.frequent_position_rows(rows).select("game_id", "slot", "puuid", "individual_position", "share")


def valid_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows fit for baselines: known patch, real position, game of at least 15 minutes."""
    rows = M.valid_participants(matches(spark, tables_dir))
    return rows.select("game_id", "slot", "puuid", "champion_name", "individual_position")


def position_share_by_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each champion's valid rows split across positions."""
    return K.position_share_by_champion(M.valid_participants(matches(spark, tables_dir)))


def main_position_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows played in a main position (more than 35%) of their champion."""
    rows = K.main_position_rows(M.valid_participants(matches(spark, tables_dir)))
    return rows.select("game_id", "slot", "champion_name", "individual_position")


def season_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games created at or after the season start."""
    return M.season_matches(matches(spark, tables_dir))


def distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored match rows without whole-row repeats."""
    return M.distinct_matches(matches(spark, tables_dir))


def merged_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game once, with the corpora holding it."""
    return M.merged_corpora(matches(spark, tables_dir))


def collapse_to_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game: length, first team's outcome, surrender flags."""
    return M.collapse_to_games(matches(spark, tables_dir))


def match_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields and player ids of every game."""
    return M.match_headers(matches(spark, tables_dir))


def match_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and objective measures of every team of every game."""
    return M.match_teams(matches(spark, tables_dir))


def team_objective_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rows of top-ladder study games for the objective studies."""
    return M.team_objective_rows(matches(spark, tables_dir))


def match_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant of every game with all 61 fields, slot 1-10 in document order."""
    fields = [name for name, _ in C.PARTICIPANT_FIELDS]
    return M.participants(matches(spark, tables_dir), fields).select("game_id", "slot", *fields)


def route_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing region of every game's platform."""
    return M.route_platforms(matches(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
_GAMES = "SELECT DISTINCT ON (info.game_id) * FROM matches WHERE info.game_id IS NOT NULL"
_PARTICIPANTS = f"""
    SELECT info.game_id AS game_id, info.game_duration AS game_duration, info.game_version AS game_version,
           info.queue_id AS queue_id,
           CAST(UNNEST(generate_series(1, len(info.participants))) AS INTEGER) AS slot,
           UNNEST(info.participants) AS e
    FROM ({_GAMES})
"""
_SUPPORTED = f"""
    SELECT game_id, slot, e.puuid AS puuid, queue_id, e.champion_name AS champion_name,
           e.individual_position AS individual_position
    FROM ({_PARTICIPANTS}) WHERE queue_id IN (420, 400) AND e.puuid IS NOT NULL
"""
_RANKED_OR_DRAFT = f"""
    WITH s AS ({_SUPPORTED}),
    c AS (SELECT puuid, CASE WHEN bool_or(queue_id = 420) THEN 420 ELSE 400 END AS q FROM s GROUP BY puuid)
    SELECT s.* FROM s JOIN c ON s.puuid = c.puuid AND s.queue_id = c.q
"""
_VALID = f"""
    SELECT game_id, slot, e.puuid AS puuid, e.champion_name AS champion_name,
           e.individual_position AS individual_position
    FROM ({_PARTICIPANTS})
    WHERE game_version IS NOT NULL AND game_duration >= 900
      AND e.individual_position IS NOT NULL AND e.individual_position <> 'Invalid'
"""
_POSITION_SHARE = f"""
    SELECT champion_name, individual_position, games,
           SUM(games) OVER (PARTITION BY champion_name) AS champion_games,
           games * 100.0 / SUM(games) OVER (PARTITION BY champion_name) AS percentage
    FROM (SELECT champion_name, individual_position, COUNT(*) AS games FROM ({_VALID})
          GROUP BY champion_name, individual_position)
"""


def _frequent_sql(child: str, pct: int) -> str:
    return f"""
    WITH r AS (SELECT * FROM ({_RANKED_OR_DRAFT}) WHERE {child} IS NOT NULL),
    c AS (SELECT puuid, {child}, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY puuid) AS t
          FROM r GROUP BY puuid, {child})
    SELECT r.game_id, r.slot, r.puuid, r.{child}, c.n * 100.0 / c.t AS share
    FROM r JOIN c ON r.puuid = c.puuid AND r.{child} = c.{child}
    WHERE c.n * 100 >= {pct} * c.t
    """


PARTICIPANT_KDA_SQL = f"""
    SELECT game_id, slot,
           CASE WHEN e.deaths = 0 THEN CAST(e.kills + e.assists AS DOUBLE)
                ELSE (e.kills + e.assists) / e.deaths END AS kda
    FROM ({_PARTICIPANTS})
"""
TOTAL_PINGS_SQL = f"""
    SELECT game_id, slot,
           CAST(e.all_in_pings AS BIGINT) + e.assist_me_pings + e.command_pings + e.enemy_missing_pings
           + e.enemy_vision_pings + e.hold_pings + e.get_back_pings + e.need_vision_pings
           + e.on_my_way_pings + e.push_pings + e.basic_pings + e.vision_cleared_pings AS total_pings
    FROM ({_PARTICIPANTS})
"""
SURRENDER_TIMING_SQL = f"""
    SELECT info.game_id AS game_id, info.game_duration AS game_duration,
           CAST(floor(info.game_duration / 60) AS BIGINT) AS minute,
           info.game_duration >= 1 AND info.game_duration < 1200 AS early
    FROM ({_GAMES})
"""
DURATION_BUCKETS_SQL = f"""
    SELECT game_id, bucket_start, '[' || bucket_start || ' - ' || (bucket_start + 5) || ']' AS bucket
    FROM (SELECT info.game_id AS game_id, CAST(floor(info.game_duration / 300) * 5 AS INTEGER) AS bucket_start
          FROM ({_GAMES}))
"""
CHAMPION_SLUGS_SQL = """
    SELECT champion_id, champion_name, regexp_replace(champion_name, '[ .'']', '', 'g') AS slug,
           lower(regexp_replace(champion_name, '[ .'']', '', 'g')) AS file_slug
    FROM champion_list
"""
SUPPORTED_QUEUE_ROWS_SQL = f"SELECT game_id, slot, puuid, queue_id FROM ({_SUPPORTED})"
RANKED_OR_DRAFT_ROWS_SQL = f"SELECT game_id, slot, puuid, queue_id FROM ({_RANKED_OR_DRAFT})"
FREQUENT_CHAMPION_ROWS_SQL = _frequent_sql("champion_name", 7)
FREQUENT_POSITION_ROWS_SQL = _frequent_sql("individual_position", 20)
VALID_PARTICIPANTS_SQL = _VALID
POSITION_SHARE_BY_CHAMPION_SQL = _POSITION_SHARE
MAIN_POSITION_ROWS_SQL = f"""
    SELECT v.game_id, v.slot, v.champion_name, v.individual_position
    FROM ({_VALID}) v JOIN ({_POSITION_SHARE}) s
      ON v.champion_name = s.champion_name AND v.individual_position = s.individual_position
    WHERE s.games * 100 > 35 * s.champion_games
"""
SEASON_MATCHES_SQL = f"""
    SELECT info.game_id AS game_id, match_id, info.game_creation AS game_creation
    FROM ({_GAMES}) WHERE info.game_creation >= 1736409600000
"""
DISTINCT_MATCHES_SQL = """
    SELECT match_id, corpus, seed_puuid, collected_at, info.game_id AS game_id
    FROM (SELECT DISTINCT * FROM matches)
"""
MERGED_CORPORA_SQL = """
    SELECT info.game_id AS game_id, bool_or(corpus = 'ladder') AS in_ladder,
           bool_or(corpus = 'specialist') AS in_specialist
    FROM matches WHERE info.game_id IS NOT NULL GROUP BY info.game_id
"""
COLLAPSE_TO_GAMES_SQL = f"""
    SELECT info.game_id AS game_id, info.game_duration AS game_duration, info.teams[1].win AS team1_win,
           len(list_filter(info.participants, lambda p: p.game_ended_in_surrender)) > 0 AS surrendered,
           len(list_filter(info.participants, lambda p: p.game_ended_in_early_surrender)) > 0 AS early_surrendered
    FROM ({_GAMES})
"""
MATCH_HEADERS_SQL = f"""
    SELECT info.game_id AS game_id, info.game_creation AS game_creation, info.game_duration AS game_duration,
           info.game_version AS game_version, info.platform_id AS platform_id, info.queue_id AS queue_id,
           participant_ids
    FROM ({_GAMES})
"""
MATCH_TEAMS_SQL = f"""
    SELECT game_id, team_number, t.team_id AS team_id, t.win AS win, t.objectives.tower.kills AS towers,
           t.objectives.tower.first AS first_tower, t.objectives.atakhan.first AS atakhan,
           t.objectives.baron.kills AS barons, t.objectives.dragon.kills AS dragons,
           t.objectives.horde.kills AS grubs, t.objectives.rift_herald.kills AS heralds
    FROM (SELECT info.game_id AS game_id,
                 CAST(UNNEST(generate_series(1, len(info.teams))) AS INTEGER) AS team_number,
                 UNNEST(info.teams) AS t
          FROM ({_GAMES}))
"""
STUDY_GAMES_SQL = """
    SELECT DISTINCT ON (info.game_id) * FROM matches
    WHERE corpus = 'ladder' AND info.game_id IS NOT NULL AND info.game_version IS NOT NULL
      AND info.game_duration >= 900
      AND len(list_filter(info.participants, lambda p: p.individual_position IS NOT NULL
                                               AND p.individual_position <> 'Invalid')) > 0
"""
TEAM_OBJECTIVE_ROWS_SQL = f"""
    SELECT game_id, t.team_id AS team_id, t.win AS won, t.objectives.tower.kills AS towers,
           t.objectives.tower.first AS first_tower, coalesce(t.objectives.atakhan.first, false) AS atakhan,
           t.objectives.baron.kills AS barons, t.objectives.dragon.kills AS dragons,
           t.objectives.horde.kills AS grubs, t.objectives.rift_herald.kills AS heralds,
           game_duration, surrendered
    FROM (SELECT info.game_id AS game_id, info.game_duration AS game_duration,
                 len(list_filter(info.participants, lambda p: p.game_ended_in_surrender)) > 0 AS surrendered,
                 UNNEST(info.teams) AS t
          FROM ({STUDY_GAMES_SQL}))
"""
MATCH_PARTICIPANTS_SQL = f"SELECT game_id, slot, e.* FROM ({_PARTICIPANTS})"
ROUTE_PLATFORMS_SQL = f"""
    SELECT info.game_id AS game_id, info.platform_id AS platform_id,
           CASE WHEN lower(trim(info.platform_id)) IN ('na1', 'br1', 'la1', 'la2') THEN 'americas'
                WHEN lower(trim(info.platform_id)) IN ('euw1', 'eun1', 'tr1', 'ru') THEN 'europe'
                WHEN lower(trim(info.platform_id)) IN ('kr', 'jp1') THEN 'asia'
                WHEN lower(trim(info.platform_id)) IN ('oc1', 'ph2', 'sg2', 'th2', 'tw2', 'vn2') THEN 'sea'
                ELSE 'europe' END AS region
    FROM ({_GAMES})
"""
