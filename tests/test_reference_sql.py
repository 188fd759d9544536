"""Jobs checked against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from matchlens.plans import games
from tests.helpers import assert_same_rows, duckdb_rows

CASES = {
    "participant_kda": (games.participant_kda, games.PARTICIPANT_KDA_SQL),
    "total_pings": (games.total_pings, games.TOTAL_PINGS_SQL),
    "surrender_timing": (games.surrender_timing, games.SURRENDER_TIMING_SQL),
    "duration_buckets": (games.duration_buckets, games.DURATION_BUCKETS_SQL),
    "champion_slugs": (games.champion_slugs, games.CHAMPION_SLUGS_SQL),
    "supported_queue_rows": (games.supported_queue_rows, games.SUPPORTED_QUEUE_ROWS_SQL),
    "ranked_or_draft_rows": (games.ranked_or_draft_rows, games.RANKED_OR_DRAFT_ROWS_SQL),
    "frequent_champion_rows": (games.frequent_champion_rows, games.FREQUENT_CHAMPION_ROWS_SQL),
    "frequent_position_rows": (games.frequent_position_rows, games.FREQUENT_POSITION_ROWS_SQL),
    "valid_participants": (games.valid_participants, games.VALID_PARTICIPANTS_SQL),
    "position_share_by_champion": (games.position_share_by_champion, games.POSITION_SHARE_BY_CHAMPION_SQL),
    "main_position_rows": (games.main_position_rows, games.MAIN_POSITION_ROWS_SQL),
    "season_matches": (games.season_matches, games.SEASON_MATCHES_SQL),
    "distinct_matches": (games.distinct_matches, games.DISTINCT_MATCHES_SQL),
    "merged_corpora": (games.merged_corpora, games.MERGED_CORPORA_SQL),
    "collapse_to_games": (games.collapse_to_games, games.COLLAPSE_TO_GAMES_SQL),
    "match_headers": (games.match_headers, games.MATCH_HEADERS_SQL),
    "match_teams": (games.match_teams, games.MATCH_TEAMS_SQL),
    "team_objective_rows": (games.team_objective_rows, games.TEAM_OBJECTIVE_ROWS_SQL),
    "route_platforms": (games.route_platforms, games.ROUTE_PLATFORMS_SQL),
    "match_participants": (games.match_participants, games.MATCH_PARTICIPANTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    job, sql = CASES[name]
    tables = data_dir(folder)
    df = job(spark, tables)
    cols, ref = duckdb_rows(tables, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), ref, columns=cols)


from matchlens.plans import baselines, objectives, players
from matchlens.plans import reference_sql as R

PROFILE_CASES = {
    "build_role_baseline": (baselines.build_role_baseline, R.ROLE_BASELINE_SQL),
    "build_champion_baseline": (baselines.build_champion_baseline, R.CHAMPION_BASELINE_SQL),
    "combined_metric_baseline": (baselines.combined_metric_baseline, R.COMBINED_METRIC_BASELINE_SQL),
    "ordered_role_baseline": (baselines.ordered_role_baseline, R.ORDERED_ROLE_BASELINE_SQL),
    "build_multi_kill_baselines": (baselines.build_multi_kill_baselines, R.MULTI_KILL_BASELINES_SQL),
    "build_duration_baseline": (baselines.build_duration_baseline, R.DURATION_BASELINE_SQL),
    "build_surrender_baseline": (baselines.build_surrender_baseline, R.SURRENDER_BASELINE_SQL),
    "build_surrender_curve_baseline": (baselines.build_surrender_curve_baseline, R.SURRENDER_CURVE_BASELINE_SQL),
    "objectives_by_duration": (objectives.objectives_by_duration, R.OBJECTIVES_BY_DURATION_SQL),
    "objectives_by_surrender": (objectives.objectives_by_surrender, R.OBJECTIVES_BY_SURRENDER_SQL),
    "surrender_share_by_bucket": (objectives.surrender_share_by_bucket, R.SURRENDER_SHARE_BY_BUCKET_SQL),
    "objective_win_correlation": (objectives.objective_win_correlation, R.OBJECTIVE_WIN_CORRELATION_SQL),
    "ranked_objectives": (objectives.ranked_objectives, R.RANKED_OBJECTIVES_SQL),
    "player_profiles": (players.player_profiles, R.PLAYER_PROFILES_SQL),
    "player_multi_kills": (players.player_multi_kills, R.PLAYER_MULTI_KILLS_SQL),
    "win_rates": (players.win_rates, R.WIN_RATES_SQL),
    "player_durations": (players.player_durations, R.PLAYER_DURATIONS_SQL),
    "player_surrender_summary": (players.player_surrender_summary, R.PLAYER_SURRENDER_SUMMARY_SQL),
    "player_surrender_curve": (players.player_surrender_curve, R.PLAYER_SURRENDER_CURVE_SQL),
    "spell_totals": (players.spell_totals, R.SPELL_TOTALS_SQL),
    "spell_totals_by_champion": (players.spell_totals_by_champion, R.SPELL_TOTALS_BY_CHAMPION_SQL),
    "compare_to_baseline": (players.compare_to_baseline, R.COMPARE_TO_BASELINE_SQL),
    "player_highlights": (players.player_highlights, R.PLAYER_HIGHLIGHTS_SQL),
    "compare_multi_kills": (players.compare_multi_kills, R.COMPARE_MULTI_KILLS_SQL),
}


@pytest.mark.parametrize("name", sorted(PROFILE_CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics_match_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    job, sql = PROFILE_CASES[name]
    tables = data_dir(folder)
    df = job(spark, tables)
    cols, ref = duckdb_rows(tables, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), ref, tol=1e-9, columns=cols)

from matchlens.plans import files

WRITER_CASES = {
    "export_wide_match_shards": (files.export_wide_match_shards, R.EXPORT_WIDE_MATCH_SHARDS_SQL),
    "player_lines": (files.player_lines, R.PLAYER_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(WRITER_CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_writers_match_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    job, sql = WRITER_CASES[name]
    tables = data_dir(folder)
    df = job(spark, tables)
    cols, ref = duckdb_rows(tables, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), ref, columns=cols)
