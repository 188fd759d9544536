"""Reference SQL (DuckDB dialect) for the baseline, player and objective jobs.

These restate, over the input tables registered as views under their own
names, what the jobs return; the test suite compares each job with its
statement.  Metric rows are fixed-point integers (value x scale, rounded half
up) and statistics are rounded half up with ``floor(x + 0.5)``, as the
jobs define them.
"""

from __future__ import annotations

from matchlens import catalog as C


def _fixed_per_minute(counter: str) -> str:
    return f"CASE WHEN game_duration > 0 THEN (2 * CAST({counter} AS BIGINT) * 60000 + game_duration) // (2 * game_duration) END"


def _total_pings() -> str:
    return " + ".join(f"CAST(e.{p} AS BIGINT)" for p in C.PING_FIELDS)


def _metric_list(metrics) -> str:
    items = []
    for name, field in C.PER_GAME_METRICS:
        if name not in metrics:
            continue
        if field is None:
            ka = "CAST(e.kills + e.assists AS BIGINT)"
            v = (f"CASE WHEN e.deaths = 0 THEN {ka} * 1000000000 WHEN e.deaths > 0 "
                 f"THEN (2 * {ka} * 1000000000 + e.deaths) // (2 * e.deaths) END")
            scale = C.KDA_SCALE
        else:
            v, scale = f"CAST(e.{field} AS BIGINT)", 1
        items.append(f"{{'metric': '{name}', 'v': {v}, 'scale': {scale}}}")
    for name, src in zip(C.PER_MINUTE_METRICS, C.PER_MINUTE_SOURCES):
        if name not in metrics:
            continue
        counter = f"({_total_pings()})" if src == "total_pings" else f"e.{src}"
        items.append(f"{{'metric': '{name}', 'v': {_fixed_per_minute(counter)}, 'scale': {C.RATE_SCALE}}}")
    return "[" + ", ".join(items) + "]"


def _profile(value: str, scale: str, places: int = 4) -> str:
    f = 10**places
    half = f"(CASE WHEN {scale} = 1000000000 THEN 0.50002 ELSE 0.5 END)"
    return (
        f"floor(CAST(sum({value}) AS DOUBLE) * {f} / (count({value}) * {scale}) + {half}) / {f} AS AVG, "
        f"floor(quantile_cont({value}, 0.25) * {f} / {scale} + {half}) / {f} AS Q1, "
        f"floor(quantile_cont({value}, 0.5) * {f} / {scale} + {half}) / {f} AS Q2, "
        f"floor(quantile_cont({value}, 0.75) * {f} / {scale} + {half}) / {f} AS Q3"
    )


_GAMES = "SELECT DISTINCT ON (info.game_id) * FROM matches WHERE info.game_id IS NOT NULL"
_LADDER_GAMES = _GAMES + " AND corpus = 'ladder'"


def _participants(games_sql: str) -> str:
    return f"""
    SELECT info.game_id AS game_id, info.game_duration AS game_duration, info.game_version AS game_version,
           info.queue_id AS queue_id, info.game_creation AS game_creation,
           CAST(UNNEST(generate_series(1, len(info.participants))) AS INTEGER) AS slot,
           UNNEST(info.participants) AS e
    FROM ({games_sql})"""


def _valid(games_sql: str) -> str:
    return f"""
    SELECT * FROM ({_participants(games_sql)})
    WHERE game_version IS NOT NULL AND game_duration >= 900
      AND e.individual_position IS NOT NULL AND e.individual_position <> 'Invalid'"""


_MAIN_PAIRS = f"""
    SELECT champion_name, individual_position FROM (
      SELECT e.champion_name AS champion_name, e.individual_position AS individual_position, COUNT(*) AS n,
             SUM(COUNT(*)) OVER (PARTITION BY e.champion_name) AS t
      FROM ({_valid(_GAMES)}) GROUP BY 1, 2)
    WHERE n * 100 > 35 * t"""

_CHAMPION_FACTS = f"""
    SELECT v.* FROM ({_valid(_GAMES)}) v
    JOIN ({_MAIN_PAIRS}) m ON v.e.champion_name = m.champion_name AND v.e.individual_position = m.individual_position"""


def _metric_profiles(facts: str, keys: list[tuple[str, str]], metrics) -> str:
    inner = ", ".join(f"{expr} AS {alias}" for expr, alias in keys)
    names = ", ".join(alias for _, alias in keys)
    return f"""
    SELECT {names}, metric, {_profile('v', 'scale')}
    FROM (SELECT {inner}, m.metric AS metric, m.v AS v, m.scale AS scale
          FROM (SELECT *, UNNEST({_metric_list(metrics)}) AS m FROM ({facts})))
    WHERE v IS NOT NULL
    GROUP BY {names}, metric, scale"""


_ROLE_KEYS = [("e.individual_position", "position"), ("e.win", "win")]
_CHAMPION_KEYS = [("e.champion_name", "champion"), ("e.individual_position", "position"), ("e.win", "win")]
_PLAYER_KEYS = [("e.puuid", "puuid"), *_CHAMPION_KEYS]


ROLE_BASELINE_SQL = f"""
    SELECT 'GLOBAL' AS champion, position, win, metric, AVG, Q1, Q2, Q3 FROM (
    {_metric_profiles(_valid(_LADDER_GAMES), _ROLE_KEYS, C.BASELINE_METRICS)})"""

CHAMPION_BASELINE_SQL = f"""
    SELECT champion, position, win, metric, AVG, Q1, Q2, Q3 FROM (
    {_metric_profiles(_CHAMPION_FACTS, _CHAMPION_KEYS, C.BASELINE_METRICS)})"""

COMBINED_METRIC_BASELINE_SQL = f"{ROLE_BASELINE_SQL} UNION ALL {CHAMPION_BASELINE_SQL}"

ORDERED_ROLE_BASELINE_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY position, win DESC, metric) AS INTEGER) AS ordinal, *
    FROM ({ROLE_BASELINE_SQL})"""

_MK = ", ".join(f"avg(e.{f}) AS {f}" for f in C.MULTI_KILL_FIELDS)
MULTI_KILL_BASELINES_SQL = f"""
    SELECT 'GLOBAL' AS champion, e.individual_position AS position, e.win AS win, {_MK}
    FROM ({_valid(_LADDER_GAMES)}) GROUP BY ALL
    UNION ALL
    SELECT e.champion_name AS champion, e.individual_position AS position, e.win AS win, {_MK}
    FROM ({_CHAMPION_FACTS}) GROUP BY ALL"""

_STUDY_GAMES = f"""
    SELECT info.game_id AS game_id, info.game_duration AS game_duration,
           len(list_filter(info.participants, lambda p: p.game_ended_in_surrender)) > 0 AS surrendered,
           info.teams AS teams
    FROM ({_LADDER_GAMES})
    WHERE info.game_version IS NOT NULL AND info.game_duration >= 900
      AND len(list_filter(info.participants, lambda p: p.individual_position IS NOT NULL
                                                    AND p.individual_position <> 'Invalid')) > 0"""

DURATION_BASELINE_SQL = f"""
    SELECT floor(CAST(sum(game_duration) AS DOUBLE) * 100 / (count(*) * 60) + 0.5) / 100 AS average,
           floor(quantile_cont(game_duration, 0.25) * 100 / 60 + 0.5) / 100 AS q1,
           floor(quantile_cont(game_duration, 0.5) * 100 / 60 + 0.5) / 100 AS median,
           floor(quantile_cont(game_duration, 0.75) * 100 / 60 + 0.5) / 100 AS q3
    FROM ({_STUDY_GAMES})"""


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN ((2 * CAST({num} AS BIGINT) * 10000 + {den}) // (2 * {den})) / 100.0 END"


SURRENDER_BASELINE_SQL = f"""
    SELECT {_pct('s', 'g')} AS percentageGamesSurrendered, {_pct('early', 's')} AS percentageSurrenders15To20,
           {_pct('s - early', 's')} AS percentageSurrendersAfter20
    FROM (SELECT count(*) AS g, count(*) FILTER (WHERE surrendered) AS s,
                 count(*) FILTER (WHERE surrendered AND game_duration < 1200) AS early
          FROM ({_STUDY_GAMES}))"""

SURRENDER_CURVE_BASELINE_SQL = f"""
    SELECT minute, {_pct('n', 't')} AS percent FROM (
      SELECT CAST(floor(game_duration / 60) AS BIGINT) AS minute, count(*) AS n, SUM(count(*)) OVER () AS t
      FROM ({_STUDY_GAMES}) WHERE surrendered GROUP BY 1)
    WHERE minute < 52"""

_TEAMS = f"""
    SELECT game_id, game_duration, surrendered, CAST(floor(game_duration / 300) * 5 AS INTEGER) AS bucket_start,
           t.win AS won, t.objectives.tower.kills AS towers, t.objectives.tower.first AS first_tower,
           coalesce(t.objectives.atakhan.first, false) AS atakhan, t.objectives.baron.kills AS barons,
           t.objectives.dragon.kills AS dragons, t.objectives.horde.kills AS grubs,
           t.objectives.rift_herald.kills AS heralds
    FROM (SELECT *, UNNEST(teams) AS t FROM ({_STUDY_GAMES}))"""


def _label(col: str = "bucket_start") -> str:
    return f"'[' || {col} || ' - ' || ({col} + 5) || ']'"


def _objective_profiles() -> str:
    parts = []
    for m in C.OBJECTIVE_COUNTS:
        parts.append(_profile(f"CAST({m} AS BIGINT)", "1").replace(" AS AVG", f" AS {m}_avg").replace(
            " AS Q1", f" AS {m}_q1").replace(" AS Q2", f" AS {m}_q2").replace(" AS Q3", f" AS {m}_q3"))
    return ", ".join(parts)


OBJECTIVES_BY_DURATION_SQL = f"""
    SELECT bucket_start, {_label()} AS bucket, won, count(*) AS teams,
           {_pct('count(*) FILTER (WHERE first_tower)', 'count(*)')} AS first_tower_pct,
           {_pct('count(*) FILTER (WHERE atakhan)', 'count(*)')} AS atakhan_pct,
           {_objective_profiles()}
    FROM ({_TEAMS}) GROUP BY bucket_start, won"""

OBJECTIVES_BY_SURRENDER_SQL = f"""
    SELECT bucket_start, {_label()} AS bucket, won, surrendered, teams,
           {_pct('ss', 'bb')} AS game_share_pct,
           {_pct('2 * ft', 'bb')} AS first_tower_pct, {_pct('2 * ak', 'bb')} AS atakhan_pct,
           {_pct('ft', 'teams')} AS first_tower_pct_in_group, {_pct('ak', 'teams')} AS atakhan_pct_in_group,
           * EXCLUDE (bucket_start, won, surrendered, teams, ft, ak, ss, bb)
    FROM (
      SELECT bucket_start, won, surrendered, count(*) AS teams,
             count(*) FILTER (WHERE first_tower) AS ft, count(*) FILTER (WHERE atakhan) AS ak,
             SUM(count(*)) OVER (PARTITION BY bucket_start, surrendered) AS ss,
             SUM(count(*)) OVER (PARTITION BY bucket_start) AS bb,
             {_objective_profiles()}
      FROM ({_TEAMS}) GROUP BY bucket_start, won, surrendered)"""

SURRENDER_SHARE_BY_BUCKET_SQL = f"""
    SELECT bucket_start, {_label()} AS bucket, surrendered, CAST(n // 2 AS BIGINT) AS games,
           CAST(b // 2 AS BIGINT) AS bucket_games, {_pct('n', 'b')} AS share_pct
    FROM (SELECT bucket_start, surrendered, count(*) AS n, SUM(count(*)) OVER (PARTITION BY bucket_start) AS b
          FROM ({_TEAMS}) GROUP BY 1, 2)"""

_MEASURE_ROWS = " UNION ALL ".join(
    f"SELECT bucket_start, {i} AS o, '{m}' AS measure, CAST(won AS DOUBLE) AS y, CAST({m} AS DOUBLE) AS x FROM ({_TEAMS})"
    for i, m in enumerate(C.OBJECTIVE_MEASURES)
)
_CORRELATIONS = f"""
    SELECT bucket_start, o, measure,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
    FROM ({_MEASURE_ROWS}) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2, 3"""

OBJECTIVE_WIN_CORRELATION_SQL = f"""
    SELECT bucket_start, {_label()} AS bucket, measure, correlation FROM ({_CORRELATIONS})"""

RANKED_OBJECTIVES_SQL = f"""
    SELECT bucket_start, measure, correlation,
           CAST(row_number() OVER (PARTITION BY bucket_start ORDER BY abs(correlation) DESC NULLS LAST, o) AS INTEGER) AS rank
    FROM ({_CORRELATIONS})"""

# --- player side -----------------------------------------------------------

_PLAYER_ROWS = f"""
    SELECT * FROM ({_participants(_GAMES)}) WHERE queue_id IN (420, 400) AND e.puuid IS NOT NULL"""
_CHOSEN_ROWS = f"""
    WITH s AS ({_PLAYER_ROWS}),
    c AS (SELECT e.puuid AS puuid, CASE WHEN bool_or(queue_id = 420) THEN 420 ELSE 400 END AS q FROM s GROUP BY 1)
    SELECT s.* FROM s JOIN c ON s.e.puuid = c.puuid AND s.queue_id = c.q"""


def _frequent(child: str, pct: int) -> str:
    return f"""
    WITH r AS (SELECT * FROM ({_CHOSEN_ROWS}) WHERE e.{child} IS NOT NULL),
    k AS (SELECT e.puuid AS puuid, e.{child} AS v, count(*) AS n, SUM(count(*)) OVER (PARTITION BY e.puuid) AS t
          FROM r GROUP BY 1, 2)
    SELECT r.* FROM r JOIN k ON r.e.puuid = k.puuid AND r.e.{child} = k.v WHERE k.n * 100 >= {pct} * k.t"""


_FREQ_CHAMPION = f"SELECT * FROM ({_frequent('champion_name', 7)}) WHERE e.individual_position IS NOT NULL"

PLAYER_PROFILES_SQL = f"""
    SELECT puuid, champion, position, win, metric, AVG, Q1, Q2, Q3 FROM (
    {_metric_profiles(_FREQ_CHAMPION, _PLAYER_KEYS, C.PLAYER_METRICS)})"""

_MK_ROUNDED = ", ".join(
    f"floor(CAST(sum(e.{f}) AS DOUBLE) * 10000 / count(e.{f}) + 0.5) / 10000 AS {f}" for f in C.MULTI_KILL_FIELDS
)
PLAYER_MULTI_KILLS_SQL = f"""
    SELECT e.puuid AS puuid, e.champion_name AS champion, e.individual_position AS position, e.win AS win, {_MK_ROUNDED}
    FROM ({_FREQ_CHAMPION}) GROUP BY ALL"""

WIN_RATES_SQL = f"""
    SELECT e.puuid AS puuid, e.champion_name AS champion_name, e.individual_position AS individual_position,
           count(*) FILTER (WHERE e.win) * 100.0 / count(e.win) AS win_rate, count(e.win) AS total_games
    FROM ({_FREQ_CHAMPION}) GROUP BY ALL"""

PLAYER_DURATIONS_SQL = f"""
    SELECT puuid, position, win, {_profile('v', '1000')} FROM (
      SELECT e.puuid AS puuid, e.individual_position AS position, e.win AS win,
             (2 * CAST(game_duration AS BIGINT) * 1000 + 60) // 120 AS v
      FROM ({_frequent('individual_position', 20)}))
    WHERE v IS NOT NULL GROUP BY ALL"""

_PLAYER_GAMES = f"""
    SELECT e.puuid AS puuid, game_id, max(game_duration) AS d,
           bool_or(coalesce(e.game_ended_in_surrender, false)) AS s
    FROM ({_CHOSEN_ROWS}) GROUP BY 1, 2"""

PLAYER_SURRENDER_SUMMARY_SQL = f"""
    SELECT puuid, total_games, surrendered, {_pct('surrendered', 'total_games')} AS pct_surrendered,
           {_pct('early', 'surrendered')} AS pct_early, {_pct('surrendered - early', 'surrendered')} AS pct_late
    FROM (SELECT puuid, count(*) AS total_games, count(*) FILTER (WHERE s AND d >= 900) AS surrendered,
                 count(*) FILTER (WHERE s AND d >= 900 AND d < 1200) AS early
          FROM ({_PLAYER_GAMES}) GROUP BY 1)"""

PLAYER_SURRENDER_CURVE_SQL = f"""
    SELECT puuid, minute, {_pct('n', 't')} AS percent FROM (
      SELECT puuid, CAST(floor(d / 60) AS BIGINT) AS minute, count(*) AS n,
             SUM(count(*)) OVER (PARTITION BY puuid) AS t
      FROM ({_PLAYER_GAMES}) WHERE s AND d >= 900 GROUP BY 1, 2)"""

SPELL_TOTALS_SQL = f"""
    SELECT e.puuid AS puuid, {", ".join(f"CAST(sum(e.{f}) AS BIGINT) AS {C.camel(f)}" for f in [*C.SPELL_FIELDS, *C.SUMMONER_CAST_FIELDS])}
    FROM ({_PLAYER_ROWS}) GROUP BY 1"""

SPELL_TOTALS_BY_CHAMPION_SQL = f"""
    SELECT e.puuid AS puuid, e.champion_name AS champion_name,
           {", ".join(f"CAST(sum(e.{f}) AS BIGINT) AS {C.camel(f)}" for f in C.SPELL_FIELDS)}
    FROM ({_PLAYER_ROWS}) WHERE e.champion_name IS NOT NULL GROUP BY 1, 2"""

COMPARE_TO_BASELINE_SQL = f"""
    SELECT p.puuid, p.champion, p.position, p.win, p.metric, p.AVG, p.Q1, p.Q2, p.Q3,
           c.AVG AS ref_AVG, c.Q1 AS ref_Q1, c.Q2 AS ref_Q2, c.Q3 AS ref_Q3,
           g.AVG AS global_AVG, g.Q1 AS global_Q1, g.Q2 AS global_Q2, g.Q3 AS global_Q3
    FROM ({PLAYER_PROFILES_SQL}) p
    LEFT JOIN ({CHAMPION_BASELINE_SQL}) c
      ON p.champion = c.champion AND p.position = c.position AND p.win = c.win AND p.metric = c.metric
    LEFT JOIN ({ROLE_BASELINE_SQL}) g ON p.position = g.position AND p.win = g.win AND p.metric = g.metric"""

PLAYER_HIGHLIGHTS_SQL = f"""
    SELECT * EXCLUDE (global_AVG, global_Q1, global_Q2, global_Q3),
           CASE WHEN AVG > ref_AVG AND Q1 > ref_Q1 AND Q2 > ref_Q2 AND Q3 > ref_Q3 THEN 'above' ELSE 'below' END AS direction
    FROM ({COMPARE_TO_BASELINE_SQL})
    WHERE COLUMNS(*) IS NOT NULL
      AND ((AVG > ref_AVG AND Q1 > ref_Q1 AND Q2 > ref_Q2 AND Q3 > ref_Q3)
        OR (AVG < ref_AVG AND Q1 < ref_Q1 AND Q2 < ref_Q2 AND Q3 < ref_Q3))"""

COMPARE_MULTI_KILLS_SQL = f"""
    SELECT p.*, {", ".join(f"b.{f} AS ref_{f}" for f in C.MULTI_KILL_FIELDS)}
    FROM ({PLAYER_MULTI_KILLS_SQL}) p
    LEFT JOIN (SELECT * FROM ({MULTI_KILL_BASELINES_SQL}) WHERE champion <> 'GLOBAL') b
      ON p.champion = b.champion AND p.position = b.position AND p.win = b.win"""

# --- crawl, ranks and rosters ------------------------------------------------

_FIRST_LISTINGS = """
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY listed_at, seed_puuid, corpus, list_position) AS rn
      FROM (SELECT seed_puuid, corpus, listed_at,
                   CAST(UNNEST(generate_series(1, len(match_ids))) AS INTEGER) AS list_position,
                   UNNEST(match_ids) AS match_id
            FROM match_listings)
      WHERE list_position <= 100 AND match_id IS NOT NULL)
    WHERE rn = 1"""

UNSEEN_MATCH_IDS_SQL = f"""
    SELECT match_id, seed_puuid, corpus, listed_at, list_position FROM ({_FIRST_LISTINGS})
    WHERE match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)"""

PLAN_MATCH_FETCHES_SQL = f"""
    SELECT seed_puuid, corpus, match_id, CAST(r AS INTEGER) AS fetch_rank FROM (
      SELECT *, row_number() OVER (PARTITION BY seed_puuid, corpus ORDER BY listed_at, list_position, match_id) AS r
      FROM ({UNSEEN_MATCH_IDS_SQL}))
    WHERE corpus <> 'ladder' OR r <= 40"""

SOLO_QUEUE_RANKS_SQL = """
    SELECT puuid, s.tier AS tier, s.rank AS division, s.league_points AS league_points, s.wins AS wins,
           s.losses AS losses
    FROM (SELECT puuid, list_filter(entries, lambda e: e.queue_type = 'RANKED_SOLO_5x5')[-1] AS s FROM rank_entries)"""

LADDER_ROSTER_SQL = """
    SELECT tier, puuid, e.league_points AS league_points, e.wins AS wins, e.losses AS losses, page FROM (
      SELECT tier, page, e, e.puuid AS puuid,
             row_number() OVER (PARTITION BY tier, e.puuid ORDER BY page, pos) AS rn
      FROM (SELECT tier, page, UNNEST(generate_series(1, len(entries))) AS pos, UNNEST(entries) AS e FROM ladder_pages)
      WHERE e.puuid IS NOT NULL)
    WHERE rn = 1"""

LADDER_COUNTS_SQL = """
    SELECT t.tier, coalesce(c.entries, 0) AS entries, coalesce(c.players, 0) AS players
    FROM (SELECT DISTINCT tier FROM ladder_pages) t
    LEFT JOIN (SELECT tier, count(e) AS entries, count(DISTINCT e.puuid) AS players
               FROM (SELECT tier, UNNEST(entries) AS e FROM ladder_pages) GROUP BY tier) c ON t.tier = c.tier"""

SPLIT_TIPS_SQL = """
    SELECT puuid, map_from_entries(list_transform(generate_series(1, len(lines)),
               lambda i: {'k': 'tips' || i, 'v': substr(replace(lines[i], '*', ''), 2)})) AS tips
    FROM (SELECT puuid, list_filter(string_split(coalesce(text, ''), chr(10)), lambda s: len(s) > 0) AS lines
          FROM advice_texts)"""

# --- report sections ----------------------------------------------------------


def _lane(col: str, support: str = "support") -> str:
    if support.isupper():
        return f"CASE WHEN {col} = 'UTILITY' THEN '{support}' ELSE {col} END"
    return f"CASE WHEN {col} = 'UTILITY' THEN '{support}' ELSE lower({col}) END"


def _ref2(col: str) -> str:
    return f"CAST(round(CAST({col} AS DECIMAL(18, 4)), 2) AS DOUBLE)"


def _section(metric_expr: str, where: str) -> str:
    stats = {"average": "AVG", "q1": "Q1", "median": "Q2", "q3": "Q3"}
    cols = []
    for prefix, cond in (("win", "win"), ("loose", "NOT win")):
        cols += [f"max(CASE WHEN {cond} THEN {s} END) AS {prefix}_{o}" for o, s in stats.items()]
        cols += [f"max(CASE WHEN {cond} THEN {_ref2('ref_' + s)} END) AS {prefix}_ref_{o}" for o, s in stats.items()]
    return f"""
    SELECT puuid, {metric_expr} AS metric, champion, position, {_lane('position')} AS lane, {", ".join(cols)}
    FROM ({PLAYER_HIGHLIGHTS_SQL}) WHERE {where}
    GROUP BY puuid, {metric_expr}, champion, position"""


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


REPORT_PINGS_SQL = _section("metric", f"metric IN {_in(C.PING_REPORT_METRICS)}")
REPORT_KDA_SQL = _section("metric", f"metric IN {_in(C.KDA_REPORT_METRICS)}")
REPORT_DAMAGE_SQL = _section(
    "CASE " + " ".join(f"WHEN metric = '{k}' THEN '{v}'" for k, v in C.DAMAGE_REPORT_NAMES.items()) + " END",
    f"metric IN {_in(C.DAMAGE_REPORT_NAMES)}",
)

_MK_COLS = []
for _prefix, _cond in (("win", "win"), ("loose", "NOT win")):
    _MK_COLS += [f"max(CASE WHEN {_cond} THEN {f} END) AS {_prefix}_{f}" for f in C.MULTI_KILL_FIELDS]
    _MK_COLS += [f"max(CASE WHEN {_cond} THEN {_ref2('ref_' + f)} END) AS {_prefix}_ref_{f}" for f in C.MULTI_KILL_FIELDS]
REPORT_MULTI_KILLS_SQL = f"""
    SELECT puuid, champion, position, {_lane('position')} AS lane, {", ".join(_MK_COLS)}
    FROM ({COMPARE_MULTI_KILLS_SQL}) c
    GROUP BY puuid, champion, position
    HAVING NOT bool_or(puuid IS NULL OR champion IS NULL OR position IS NULL OR win IS NULL OR
                       {" OR ".join(f"{p}{f} IS NULL" for p in ("", "ref_") for f in C.MULTI_KILL_FIELDS)})"""

REPORT_TOP_CHAMPIONS_SQL = f"""
    SELECT puuid, list({{'champion': champion_name, 'lane': {_lane('individual_position', 'SUPPORT')},
                         'winRate': win_rate, 'totalGames': total_games}}
                       ORDER BY champion_name, individual_position) AS top_champions
    FROM ({WIN_RATES_SQL}) GROUP BY puuid"""

REPORT_DURATION_SQL = f"""
    SELECT d.puuid, d.player_duration,
           {{'average': b.average, 'q1': b.q1, 'median': b.median, 'q3': b.q3}} AS chall_duration
    FROM (SELECT puuid, list({{'lane': {_lane('position')}, 'win': win, 'q1': Q1, 'median': Q2, 'q3': Q3,
                               'average': AVG}} ORDER BY position, win) AS player_duration
          FROM ({PLAYER_DURATIONS_SQL}) GROUP BY puuid) d, ({DURATION_BASELINE_SQL}) b"""

# --- legacy flat lines ------------------------------------------------------------

_LINES = """
    SELECT shard, line_no, f, hl FROM (
      SELECT shard, line_no, string_split(line, ';') AS f,
             CASE WHEN starts_with(shard, 'v2/') THEN 6 ELSE 5 END AS hl,
             CASE WHEN starts_with(shard, 'v1/') THEN 643 WHEN starts_with(shard, 'v2/') THEN 644 END AS w
      FROM (SELECT DISTINCT ON (shard, line_no) * FROM wide_match_lines))
    WHERE len(f) = w"""


def _txt(index: str) -> str:
    """0-based field ``index`` of the split line as text, empty as null."""
    return f"NULLIF(f[({index}) + 1], '')"


def _bool(index: str) -> str:
    return f"CASE lower(trim({_txt(index)})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _pbase(p: str) -> str:
    return f"(10 + hl + 18 + ({p}) * 61)"


IMPORT_WIDE_MATCH_LINES_SQL = f"""
    SELECT game_id, shard, line_no, game_creation, game_duration, game_version, platform_id, queue_id, team1_win, kills
    FROM (
      SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY shard, line_no) AS rn FROM (
        SELECT TRY_CAST({_txt('12')} AS BIGINT) AS game_id, shard, line_no,
               TRY_CAST({_txt('10')} AS BIGINT) AS game_creation, TRY_CAST({_txt('11')} AS INTEGER) AS game_duration,
               {_txt('13')} AS game_version, lower({_txt('14')}) AS platform_id,
               CASE WHEN hl = 6 THEN TRY_CAST({_txt('15')} AS INTEGER) END AS queue_id,
               {_bool('10 + hl + 1')} AS team1_win,
               list_sum(list_transform(range(10), lambda p: TRY_CAST({_txt(_pbase('p') + ' + 24')} AS BIGINT))) AS kills
        FROM ({_LINES}))
      WHERE game_id IS NOT NULL)
    WHERE rn = 1"""

WIDE_LINE_PARTICIPANTS_SQL = f"""
    SELECT shard, line_no, CAST(p + 1 AS INTEGER) AS slot, TRY_CAST({_txt('12')} AS BIGINT) AS game_id,
           TRY_CAST({_txt('11')} AS INTEGER) AS game_duration, {_txt(_pbase('p'))} AS puuid,
           {_txt(_pbase('p') + ' + 23')} AS champion_name, {_txt(_pbase('p') + ' + 27')} AS individual_position,
           {_bool(_pbase('p') + ' + 7')} AS win, TRY_CAST({_txt(_pbase('p') + ' + 24')} AS INTEGER) AS kills,
           TRY_CAST({_txt(_pbase('p') + ' + 25')} AS INTEGER) AS deaths,
           TRY_CAST({_txt(_pbase('p') + ' + 26')} AS INTEGER) AS assists
    FROM (SELECT *, UNNEST(range(10)) AS p FROM ({_LINES}))"""

_BOOL_FIELDS = ", ".join(
    [_bool(f"10 + hl + {t * 9} + {i}") for t in range(2) for i in (1, 3, 4)]
    + [_bool(f"10 + hl + 18 + {p * 61} + {i}") for p in range(10) for i in (7, 39, 40, 41)]
)
PARSE_BOOLEAN_FIELDS_SQL = f"""
    SELECT shard, line_no,
           CAST(len(list_filter(b, lambda x: x IS NOT NULL AND x)) AS INTEGER) AS n_true,
           CAST(len(list_filter(b, lambda x: x IS NOT NULL AND NOT x)) AS INTEGER) AS n_false,
           CAST(len(list_filter(b, lambda x: x IS NULL)) AS INTEGER) AS n_null
    FROM (SELECT shard, line_no, [{_BOOL_FIELDS}] AS b FROM ({_LINES}))"""

# --- service payloads ----------------------------------------------------------------


def _absent(path: str, doc: str = "body") -> str:
    return f"coalesce(json_type({doc}, '{path}'), 'NULL') = 'NULL'"


_OBJECTIVES = ["tower", "atakhan", "baron", "dragon", "horde", "riftHerald"]
_REASON = f"""
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR NOT starts_with(ltrim(body), '{{') THEN 'unparsable'
         WHEN {" OR ".join(_absent(p) for p in ["$.metadata.participants", "$.info.gameId", "$.info.gameCreation", "$.info.gameDuration", "$.info.teams", "$.info.participants"])}
              OR len(list_filter(json_extract(body, '$.info.teams[*]'),
                     lambda t: {" OR ".join(_absent("$.objectives." + k, "t") for k in _OBJECTIVES)})) > 0
              THEN 'missing_field'
         WHEN json_array_length(body, '$.metadata.participants') <> 10 OR json_array_length(body, '$.info.participants') <> 10
              OR json_array_length(body, '$.info.teams') <> 2 THEN 'participant_count'
    END"""

QUARANTINE_MATCH_PAYLOADS_SQL = f"""
    SELECT match_id, landed_at, http_status, reason
    FROM (SELECT *, {_REASON} AS reason FROM match_payloads) WHERE reason IS NOT NULL"""

_PING_KEYS = [C.camel(p) for p in C.PING_FIELDS]
PARSE_MATCH_PAYLOADS_SQL = f"""
    SELECT json_extract_string(body, '$.metadata.matchId') AS match_id, landed_at,
           CAST(json_extract(body, '$.info.gameId') AS BIGINT) AS game_id,
           CAST(json_extract(body, '$.info.gameCreation') AS BIGINT) AS game_creation,
           CAST(json_extract(body, '$.info.gameDuration') AS INTEGER) AS game_duration,
           json_extract_string(body, '$.info.gameVersion') AS game_version,
           lower(json_extract_string(body, '$.info.platformId')) AS platform_id,
           CAST(json_extract(body, '$.info.queueId') AS INTEGER) AS queue_id,
           CAST(json_extract(body, '$.info.teams[0].win') AS BOOLEAN) AS team1_win,
           list_sum(list_transform(json_extract(body, '$.info.participants[*]'),
                                   lambda p: TRY_CAST(json_extract(p, '$.kills') AS BIGINT))) AS kills,
           CAST(len(list_filter(json_extract(body, '$.info.participants[*]'),
                lambda p: {" OR ".join(_absent("$." + k, "p") for k in _PING_KEYS)})) AS INTEGER) AS missing_pings
    FROM (SELECT *, {_REASON} AS reason FROM match_payloads) WHERE reason IS NULL"""

# --- landing, prompts, surrender section, published counts ---------------------------

INGEST_MATCH_PAYLOADS_SQL = f"""
    SELECT game_id, match_id, platform_id, game_creation, game_duration, queue_id, seed_puuid, landed_at,
           coalesce((SELECT min(f.corpus) FROM match_fetches f WHERE f.match_id = fetched_id AND f.seed_puuid = w.seed_puuid), 'ladder') AS corpus
    FROM (
      SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY landed_at, body, seed_puuid) AS rn FROM (
        SELECT CAST(json_extract(body, '$.info.gameId') AS BIGINT) AS game_id,
               json_extract_string(body, '$.metadata.matchId') AS match_id,
               lower(json_extract_string(body, '$.info.platformId')) AS platform_id,
               CAST(json_extract(body, '$.info.gameCreation') AS BIGINT) AS game_creation,
               CAST(json_extract(body, '$.info.gameDuration') AS INTEGER) AS game_duration,
               CAST(json_extract(body, '$.info.queueId') AS INTEGER) AS queue_id,
               seed_puuid, landed_at, body, match_id AS fetched_id
        FROM (SELECT *, {_REASON} AS reason FROM match_payloads) WHERE reason IS NULL)) w
    WHERE rn = 1 AND game_id NOT IN (SELECT info.game_id FROM matches WHERE info.game_id IS NOT NULL)"""


def _plain(col: str) -> str:
    text = f"CAST(CAST({col} AS DECIMAL(38, 4)) AS VARCHAR)"
    trimmed = f"regexp_replace({text}, '0+$', '')"
    return f"CASE WHEN ends_with({trimmed}, '.') THEN {trimmed} || '0' ELSE {trimmed} END"


_HIGHLIGHT_TEXT = (
    "'[' || metric || ': championName{' || champion || '}, individualPosition{' || position || '}, win{' || "
    "CASE WHEN win THEN 'True' ELSE 'False' END || '}, player{' || "
    + " || ', ' || ".join(_plain(s) for s in ("AVG", "Q1", "Q2", "Q3"))
    + " || '}, challenger{' || "
    + " || ', ' || ".join(_plain("ref_" + s) for s in ("AVG", "Q1", "Q2", "Q3"))
    + " || '}]'"
)

ADVICE_PROMPTS_SQL = f"""
    SELECT h.puuid, replace('The playere division is ' || coalesce(r.tier, 'UNRANKED') || '.' || chr(10) || h.body, '''', '') AS prompt
    FROM (SELECT puuid, string_agg({_HIGHLIGHT_TEXT}, ', '
                 ORDER BY ends_with(metric, 'PerMins'), champion, position, win, metric) AS body
          FROM ({PLAYER_HIGHLIGHTS_SQL}) GROUP BY puuid) h
    LEFT JOIN ({SOLO_QUEUE_RANKS_SQL}) r ON h.puuid = r.puuid"""

REPORT_SURRENDERS_SQL = f"""
    SELECT s.puuid,
           {{'totalGames': s.total_games, 'totalGamesSurrendered': s.surrendered,
             'percentageGamesSurrendered': s.pct_surrendered, 'percentageSurrenders15To20': s.pct_early,
             'percentageSurrendersAfter20': s.pct_late,
             'SurrenderCurve': coalesce(c.curve, CAST([] AS DOUBLE[][]))}} AS playerStats,
           {{'percentageGamesSurrendered': b.percentageGamesSurrendered,
             'percentageSurrenders15To20': b.percentageSurrenders15To20,
             'percentageSurrendersAfter20': b.percentageSurrendersAfter20,
             'SurrenderCurve': coalesce(bc.curve, CAST([] AS DOUBLE[][]))}} AS challengerStats
    FROM ({PLAYER_SURRENDER_SUMMARY_SQL}) s
    LEFT JOIN (SELECT puuid, list([CAST(minute AS DOUBLE), percent] ORDER BY minute) AS curve
               FROM ({PLAYER_SURRENDER_CURVE_SQL}) GROUP BY puuid) c ON s.puuid = c.puuid,
         ({SURRENDER_BASELINE_SQL}) b,
         (SELECT list([CAST(minute AS DOUBLE), percent] ORDER BY minute) AS curve FROM ({SURRENDER_CURVE_BASELINE_SQL})) bc"""

PUBLISH_BASELINES_SQL = f"""
    SELECT 'metric' AS kind, count(*) AS rows FROM ({COMBINED_METRIC_BASELINE_SQL})
    UNION ALL SELECT 'multi_kill', count(*) FROM ({MULTI_KILL_BASELINES_SQL})
    UNION ALL SELECT 'duration', count(*) FROM ({DURATION_BASELINE_SQL})
    UNION ALL SELECT 'surrender_rates', count(*) FROM ({SURRENDER_BASELINE_SQL})
    UNION ALL SELECT 'surrender_curve', count(*) FROM ({SURRENDER_CURVE_BASELINE_SQL})"""

READ_PLAYER_LINE_FILES_SQL = f"""
    SELECT game_id, queue_id, game_duration, e.puuid AS puuid, e.champion_name AS champion_name,
           e.individual_position AS individual_position, e.win AS win, e.kills AS kills, e.deaths AS deaths,
           e.assists AS assists
    FROM ({_participants(_GAMES)})"""

# --- flat line writers ---------------------------------------------------------------------


def _fmt(expr: str, data_type, sep: str) -> str:
    from pyspark.sql import types as T

    if isinstance(data_type, T.BooleanType):
        return f"CASE WHEN {expr} THEN 'True' WHEN NOT {expr} THEN 'False' ELSE '' END"
    if isinstance(data_type, T.StringType):
        needs = f"(contains({expr}, '{sep}') OR contains({expr}, '\"') OR contains({expr}, chr(10)) OR contains({expr}, chr(13)))"
        return f"CASE WHEN {expr} IS NULL THEN '' WHEN {needs} THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END"
    return f"coalesce(CAST({expr} AS VARCHAR), '')"


def _line_parts(sep: str, with_ids: bool) -> str:
    parts = []
    if with_ids:
        parts += [_fmt(f"participant_ids[{i + 1}]", C.STR, sep) for i in range(10)]
    parts += [_fmt(f"info.{n}", t, sep) for n, t in C.HEADER_FIELDS]
    for i in range(2):
        for _, path, t in C.TEAM_FIELDS:
            parts.append(_fmt(f"info.teams[{i + 1}].{path}", t, sep))
    return ", ".join(parts)


def _participant_text(p: str, sep: str) -> str:
    return f"concat_ws('{sep}', " + ", ".join(_fmt(f"{p}.{n}", t, sep) for n, t in C.PARTICIPANT_FIELDS) + ")"


EXPORT_WIDE_MATCH_SHARDS_SQL = f"""
    SELECT corpus, info.game_id AS game_id,
           concat_ws(';', {_line_parts(';', True)},
                     array_to_string(list_transform(info.participants, lambda p: {_participant_text('p', ';')}), ';')) AS line
    FROM (SELECT DISTINCT ON (corpus, info.game_id) * FROM matches WHERE info.game_id IS NOT NULL)"""

PLAYER_LINES_SQL = f"""
    SELECT game_id, slot, e.puuid AS puuid, concat_ws(',', head, {_participant_text('e', ',')}) AS line
    FROM (SELECT info.game_id AS game_id, concat_ws(',', {_line_parts(',', False)}) AS head,
                 CAST(UNNEST(generate_series(1, len(info.participants))) AS INTEGER) AS slot,
                 UNNEST(info.participants) AS e
          FROM ({_GAMES}))"""

# --- tiers, crawl progress and published player tables -------------------------------

_TIER_FACTS = f"""
    SELECT v.*, t.tier AS tier FROM ({_valid(_LADDER_GAMES)}) v JOIN (
      SELECT DISTINCT m.info.game_id AS game_id, p.tier AS tier
      FROM matches m JOIN (SELECT tier, UNNEST(entries).puuid AS puuid FROM ladder_pages) p ON m.seed_puuid = p.puuid
      WHERE m.corpus = 'ladder') t USING (game_id)"""

TIER_BASELINES_SQL = _metric_profiles(_TIER_FACTS, [("tier", "tier"), *_ROLE_KEYS], C.BASELINE_METRICS)

_STATS = ("AVG", "Q1", "Q2", "Q3")
TIER_IMPROVEMENT_AREAS_SQL = f"""
    WITH b AS ({TIER_BASELINES_SQL})
    SELECT l.*, {", ".join(f"c.{s} AS ref_{s}" for s in _STATS)}, CASE WHEN l.AVG > c.AVG THEN 'above' ELSE 'below' END AS direction
    FROM b l JOIN b c ON c.tier = 'CHALLENGER' AND l.position = c.position AND l.win = c.win AND l.metric = c.metric
    WHERE l.tier <> 'CHALLENGER'
      AND (({" AND ".join(f"l.{s} > c.{s}" for s in _STATS)}) OR ({" AND ".join(f"l.{s} < c.{s}" for s in _STATS)}))"""

CRAWL_PROGRESS_SQL = f"""
    WITH listed AS (
      SELECT DISTINCT seed_puuid, corpus, UNNEST(match_ids) AS match_id FROM match_listings),
    states AS (
      SELECT *, CASE WHEN match_id IN (SELECT match_id FROM matches) THEN 'stored'
                     WHEN match_id IN (SELECT match_id FROM match_payloads WHERE match_id IS NOT NULL AND ({_REASON}) IS NULL) THEN 'landed'
                     WHEN match_id IN (SELECT match_id FROM match_payloads WHERE match_id IS NOT NULL) THEN 'failed'
                     ELSE 'pending' END AS state
      FROM listed WHERE match_id IS NOT NULL)
    SELECT seed_puuid, corpus, count(state) AS listed,
           {", ".join(f"count(*) FILTER (state = '{s}') AS {s}" for s in ("stored", "landed", "failed", "pending"))}
    FROM (SELECT DISTINCT seed_puuid, corpus FROM match_listings) LEFT JOIN states USING (seed_puuid, corpus)
    GROUP BY seed_puuid, corpus"""

PLAYER_TABLES_SQL = f"""
    SELECT 'duration' AS kind, puuid,
           CAST(row_number() OVER (PARTITION BY puuid ORDER BY position DESC NULLS LAST, win DESC NULLS LAST) AS INTEGER) AS ordinal,
           NULL::VARCHAR AS champion, position, win, NULL::BIGINT AS minute
    FROM ({PLAYER_DURATIONS_SQL})
    UNION ALL
    SELECT 'multi_kill', puuid,
           row_number() OVER (PARTITION BY puuid ORDER BY champion DESC NULLS LAST, position DESC NULLS LAST, win DESC NULLS LAST),
           champion, position, win, NULL
    FROM ({PLAYER_MULTI_KILLS_SQL})
    UNION ALL
    SELECT 'surrender_curve', puuid, row_number() OVER (PARTITION BY puuid ORDER BY minute), NULL, NULL, NULL, minute
    FROM ({PLAYER_SURRENDER_CURVE_SQL})"""


def _means(keys: str, source: str) -> str:
    """Games and rounded mean of every player metric per group of ``keys``, as (keys, games, metric, n, mean)."""
    half = "(CASE WHEN scale = 1000000000 THEN 0.50002 ELSE 0.5 END)"
    return f"""
    SELECT {keys}, count(*) AS games, metric, count(v) AS n,
           CASE WHEN count(v) > 0 THEN floor(CAST(sum(v) AS DOUBLE) * 10000 / (count(v) * scale) + {half}) / 10000 END AS mean
    FROM (SELECT *, m.metric AS metric, m.v AS v, m.scale AS scale FROM (
            SELECT *, e.puuid AS puuid, e.champion_name AS champion, e.individual_position AS position, e.win AS win,
                   UNNEST({_metric_list(C.PLAYER_METRICS)}) AS m FROM ({source})))
    GROUP BY {keys}, metric, scale"""


MODEL_PLAYERS_SQL = f"""
    WITH means AS (
      SELECT *, count(mean) OVER (PARTITION BY puuid, champion, position) AS present
      FROM ({_means("puuid, champion, position", _FREQ_CHAMPION)})),
    whole AS (SELECT * FROM means WHERE present = {len(C.PLAYER_METRICS)}),
    widths AS (
      SELECT champion, position, metric, stddev_pop(mean) AS width FROM whole
      GROUP BY ALL HAVING min(mean) < max(mean)),
    top AS (
      SELECT UNNEST(entries).puuid AS puuid FROM ladder_pages WHERE tier = 'CHALLENGER'
      UNION SELECT seed_puuid FROM matches WHERE corpus = 'specialist'),
    gaps AS (
      SELECT a.puuid, a.champion, a.position, b.puuid AS model_puuid, b.games AS model_games,
             sqrt(sum(coalesce(((a.mean - b.mean) / width) ** 2, 0))) AS distance
      FROM whole a JOIN whole b USING (champion, position, metric) LEFT JOIN widths USING (champion, position, metric)
      WHERE a.puuid <> b.puuid AND b.puuid IN (SELECT puuid FROM top WHERE puuid IS NOT NULL) GROUP BY ALL)
    SELECT puuid, champion, position, CAST(row_number() OVER w AS INTEGER) AS rank, model_puuid, distance, model_games
    FROM gaps WINDOW w AS (PARTITION BY puuid, champion, position ORDER BY round(distance, 9), model_puuid) QUALIFY rank <= 3"""


def advice_outcomes_sql(given: str) -> str:
    """Reference for ``advice_outcomes``; ``given`` selects (puuid, given_at)."""
    sides = f"SELECT c.*, coalesce(game_creation < epoch_us(g.given_at) / 1000, false) AS before FROM ({_FREQ_CHAMPION}) c JOIN ({given}) g ON c.e.puuid = g.puuid"
    return f"""
    WITH means AS ({_means("puuid, champion, position, win, before", sides)}),
    both_sides AS (
      SELECT b.puuid, b.champion, b.position, b.win, b.metric, b.n AS before_games, a.n AS after_games,
             b.mean AS before_AVG, a.mean AS after_AVG
      FROM means b JOIN means a USING (puuid, champion, position, win, metric) WHERE b.before AND NOT a.before AND b.n > 0 AND a.n > 0),
    found AS (
      SELECT s.*, coalesce(c.AVG, r.AVG) AS ref_AVG, CASE WHEN c.AVG IS NULL THEN 'role' ELSE 'champion' END AS baseline
      FROM both_sides s LEFT JOIN ({CHAMPION_BASELINE_SQL}) c USING (champion, position, win, metric)
      LEFT JOIN ({ROLE_BASELINE_SQL}) r ON s.position = r.position AND s.win = r.win AND s.metric = r.metric)
    SELECT *, CASE sign(round(abs(after_AVG - ref_AVG) - abs(before_AVG - ref_AVG), 5)) WHEN -1 THEN 'closer' WHEN 1 THEN 'away' ELSE 'same' END AS moved
    FROM found WHERE ref_AVG IS NOT NULL"""
