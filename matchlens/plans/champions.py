"""Champion jobs: lane matchups, patch trends and playstyles, with reference SQL (DuckDB dialect) where it can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import champions as CH
from matchlens.operators import matches as M
from matchlens.operators import playstyles
from matchlens.operators.baselines import baseline_facts
from matchlens.plans._common import matches
from matchlens.plans.baselines import METRIC_FIELDS
from matchlens.sources.baseline_files import write_csv
from matchlens.sources.tables import run_folder, stored


def lane_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each champion fares against each direct lane opponent."""
    return CH.lane_matchups(matches(spark, tables_dir))


def champion_patch_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each champion's popularity and win percentage move from patch to patch."""
    fields = ["champion_name", "individual_position", "win"]
    return CH.champion_patch_trends(M.valid_participants(matches(spark, tables_dir), fields, ["game_version"]))


def champion_playstyle_groups(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Champions that play alike in each position, with a metric baseline per group and outcome.

    The baseline is written to a new folder ``<output_root>/baseline`` as headerless CSV:
    position, playstyle, win, metric and its four statistics.
    """
    root = output_root or run_folder(spark, "playstyles")
    valid = stored(baseline_facts(matches(spark, tables_dir), METRIC_FIELDS), run_folder(spark, "participant_facts"))
    groups = stored(playstyles.champion_playstyle_groups(valid), run_folder(spark, "playstyle_groups"))
    write_csv(playstyles.playstyle_baseline(valid, groups).repartition(1), f"{root}/baseline", mode="errorifexists")
    return groups


_VALID = """
WITH games AS (SELECT DISTINCT ON (info.game_id) info FROM matches WHERE info.game_id IS NOT NULL),
players AS (SELECT info.game_id, info.game_version, info.game_duration, unnest(info.participants) AS p FROM games),
valid AS (
    SELECT game_id, game_version, p.champion_name AS champion, p.individual_position AS position, p.team_id, p.win
    FROM players
    WHERE game_version IS NOT NULL AND game_duration >= 900 AND p.individual_position <> 'Invalid'
      AND p.champion_name IS NOT NULL
)
"""

LANE_MATCHUPS_SQL = _VALID + """
SELECT a.champion, b.champion AS opponent, a.position, count(*) AS games,
       count(*) FILTER (a.win) AS wins, count(*) FILTER (a.win) * 100.0::DOUBLE / count(*) AS win_pct
FROM valid a JOIN valid b ON a.game_id = b.game_id AND a.position = b.position AND a.team_id <> b.team_id
WHERE a.win IS NOT NULL AND b.win IS NOT NULL
GROUP BY ALL
"""

CHAMPION_PATCH_TRENDS_SQL = _VALID + """,
numbered AS (
    SELECT *, try_cast(split_part(game_version, '.', 1) AS INT) AS major, try_cast(split_part(game_version, '.', 2) AS INT) AS minor
    FROM valid
),
counted AS (
    SELECT major, minor, champion, position, count(*) AS games,
           count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY major, minor, position) AS pick_pct,
           avg(win::INT) * 100 AS win_pct
    FROM numbered WHERE major IS NOT NULL AND minor IS NOT NULL GROUP BY major, minor, champion, position
)
SELECT major || '.' || minor AS patch, champion AS champion_name, position, games, pick_pct, win_pct,
       lag(major || '.' || minor) OVER w AS previous_patch, win_pct - lag(win_pct) OVER w AS win_pct_change
FROM counted WINDOW w AS (PARTITION BY champion, position ORDER BY major, minor)
"""
