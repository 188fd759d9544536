"""Every player's statistics in one job: profiles, multi-kills, win rates, game
length, surrenders and spell casts, and their comparison with the baselines.

The selection rules (ranked games or else draft games; champions making up at
least 7% of a player's games; positions making up at least 20%) are applied
to aggregated tables.  Statistics are first aggregated per
(player, queue, champion, ...) -- map-side, so a player holding a large share
of all rows costs no more than any other -- and the rules then keep or drop
whole groups.  This gives the same result as filtering rows first, without a
row-level join or window keyed by player.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.functions import derived as D
from matchlens.functions.profile import STAT_NAMES, profile
from matchlens.operators import cohorts as K
from matchlens.operators.metrics import FACT_FIELDS, metric_means, metric_profiles, small_group_profiles

#: Games on one champion above which a player's rows are aggregated where they are read.
BUSY_GAMES = 2000
#: Participant rows that one task gathers into players' groups.
GATHERED_ROWS = 100_000

PROFILE_KEYS = ["puuid", "champion", "position", "win", "metric"]
REF_STATS = [f"ref_{s}" for s in STAT_NAMES]
GLOBAL_STATS = [f"global_{s}" for s in STAT_NAMES]


STAT_FIELDS = [*FACT_FIELDS, "game_ended_in_surrender", *C.MULTI_KILL_FIELDS]


def player_rows(matches: DataFrame, fields: Sequence[str] = (), game_columns: Sequence[str] = ()) -> DataFrame:
    """Supported-queue participant rows with champion, position, outcome and the requested fields.

    Pass ``STAT_FIELDS`` for every player statistic; narrower lists keep the
    scan and the dedup shuffle narrow.
    """
    base = ["champion_name", "individual_position", "win"]
    games = ["queue_id", "game_duration", *game_columns]
    return K.supported_queue_rows(matches, [*base, *fields], game_columns=games)


def supported_rows(facts: DataFrame) -> DataFrame:
    """Player-side rows of a participant fact table: ranked or draft games, known player."""
    return facts.where(F.col("queue_id").isin(*C.SUPPORTED_QUEUES) & F.col("puuid").isNotNull())


def _group_shares(rows: DataFrame, child: str, min_percent: float) -> DataFrame:
    """(puuid, queue_id, child, share) of values making up >= min_percent% of the chosen queue's rows."""
    counts = (
        rows.where(F.col(child).isNotNull())
        .groupBy("puuid", "queue_id", child)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(K.queue_choice(rows), ["puuid", "queue_id"], "left_semi")
    )
    # A window over aggregated counts: at most one row per distinct value a player has.
    total = F.sum("rows").over(Window.partitionBy("puuid"))
    shares = counts.withColumn("parent_rows", total)
    return shares.where(F.col("rows") * 100 >= F.lit(min_percent) * F.col("parent_rows")).select(
        "puuid", "queue_id", child, (F.col("rows") * F.lit(100.0) / F.col("parent_rows")).alias("share")
    )


def frequent_champions(rows: DataFrame, min_percent: float = 7.0) -> DataFrame:
    """(puuid, queue_id, champion_name, share): champions of >= 7% of the player's chosen games."""
    return _group_shares(rows, "champion_name", min_percent)


def frequent_positions(rows: DataFrame, min_percent: float = 20.0) -> DataFrame:
    """(puuid, queue_id, individual_position, share): positions of >= 20% of the chosen games."""
    return _group_shares(rows, "individual_position", min_percent)


def frequent_champion_rows(rows: DataFrame, min_percent: float = 7.0) -> DataFrame:
    """Chosen-queue rows on frequent champions, with the champion's share."""
    keys = frequent_champions(rows, min_percent)
    return rows.join(keys, ["puuid", "queue_id", "champion_name"])


def frequent_position_rows(rows: DataFrame, min_percent: float = 20.0) -> DataFrame:
    """Chosen-queue rows in frequent positions, with the position's share."""
    keys = frequent_positions(rows, min_percent)
    return rows.join(keys, ["puuid", "queue_id", "individual_position"])


def _champion_groups(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("champion_name").isNotNull() & F.col("individual_position").isNotNull())


def _keep_frequent_champions(groups: DataFrame, rows: DataFrame, min_percent: float) -> DataFrame:
    keys = frequent_champions(rows, min_percent).select("puuid", "queue_id", "champion_name")
    return groups.join(keys, ["puuid", "queue_id", "champion_name"], "left_semi")


def _spread(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """``rows``, at most ``count`` of them, dealt by ``keys`` to tasks whose number grows with them; few rows are left as they are."""
    spark, tasks = rows.sparkSession, -(-count // GATHERED_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows
    # With as many tasks as a join before it, Spark would take the join's own, and merge them into fewer and larger ones.
    return rows.repartition(tasks + (tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def player_profiles(rows: DataFrame, min_percent: float = 7.0, metrics: Sequence[str] = C.PLAYER_METRICS) -> DataFrame:
    """Mean and quartiles of 28 metrics per (player, champion, position, win) over frequent champions.

    Most players have few games on a champion. Their rows lose rare champions, then
    they are gathered as they are, in as many tasks as they need.
    Only the rows of those with more than ``BUSY_GAMES`` are aggregated before the shuffle.
    """
    champion = ["puuid", "queue_id", "champion_name"]
    keys = [*champion, "individual_position", "win"]
    groups = _champion_groups(rows)
    # At most one row per ``BUSY_GAMES`` participant rows.
    busy = F.broadcast(groups.groupBy(*champion).agg(F.count(F.lit(1)).alias("games")).where(F.col("games") > BUSY_GAMES).select(*champion))
    few = _keep_frequent_champions(groups.join(busy, champion, "left_anti"), rows, min_percent)
    prof = small_group_profiles(_spread(few, champion, rows.count()), keys, metrics)
    many = metric_profiles(groups.join(busy, champion, "left_semi"), keys, metrics)
    prof = prof.unionByName(_keep_frequent_champions(many, rows, min_percent))
    return prof.select(
        "puuid",
        F.col("champion_name").alias("champion"),
        F.col("individual_position").alias("position"),
        "win",
        "metric",
        *STAT_NAMES,
    )


def player_means(rows: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = C.PLAYER_METRICS, min_percent: float = 7.0) -> DataFrame:
    """Games and metric means (see ``metric_means``) per player, frequent champion, position and the columns ``by``."""
    keys = ["puuid", "queue_id", "champion_name", "individual_position", *by]
    groups = _keep_frequent_champions(metric_means(_champion_groups(rows), keys, metrics), rows, min_percent)
    return groups.drop("queue_id").withColumnsRenamed({"champion_name": "champion", "individual_position": "position"})


def _round_mean(total: str, count: str, places: int = 4):
    factor = float(10**places)
    return F.floor(F.try_divide(F.col(total).cast("double") * F.lit(factor), F.col(count).cast("double")) + F.lit(0.5)) / F.lit(factor)


def player_multi_kills(rows: DataFrame, min_percent: float = 7.0) -> DataFrame:
    """Mean multi-kills per (player, champion, position, win), 4 places, over frequent champions."""
    keys = ["puuid", "queue_id", "champion_name", "individual_position", "win"]
    aggs = []
    for f in C.MULTI_KILL_FIELDS:
        aggs += [F.sum(f).alias(f"{f}__s"), F.count(f).alias(f"{f}__n")]
    groups = _champion_groups(rows).groupBy(*keys).agg(*aggs)
    groups = _keep_frequent_champions(groups, rows, min_percent)
    return groups.select(
        "puuid",
        F.col("champion_name").alias("champion"),
        F.col("individual_position").alias("position"),
        "win",
        *[_round_mean(f"{f}__s", f"{f}__n").alias(f) for f in C.MULTI_KILL_FIELDS],
    )


def win_rates(rows: DataFrame, min_percent: float = 7.0) -> DataFrame:
    """Win percentage (unrounded) and game count per (player, champion, position) over frequent champions."""
    keys = ["puuid", "queue_id", "champion_name", "individual_position"]
    groups = (
        _champion_groups(rows)
        .groupBy(*keys)
        .agg(F.count("win").alias("total_games"), F.count_if(F.col("win")).alias("wins"))
    )
    groups = _keep_frequent_champions(groups, rows, min_percent)
    return groups.select(
        "puuid",
        "champion_name",
        "individual_position",
        F.try_divide(F.col("wins") * F.lit(100.0), F.col("total_games").cast("double")).alias("win_rate"),
        "total_games",
    )


def player_durations(rows: DataFrame, min_percent: float = 20.0) -> DataFrame:
    """Game length profile in minutes per (player, position, win) over frequent positions."""
    keys = ["puuid", "queue_id", "individual_position", "win"]
    vals = rows.where(F.col("individual_position").isNotNull()).select(*keys, D.minutes_fixed().alias("v"))
    prof = profile(vals, keys, scale=C.RATE_SCALE)
    pos = frequent_positions(rows, min_percent).select("puuid", "queue_id", "individual_position")
    prof = prof.join(pos, ["puuid", "queue_id", "individual_position"], "left_semi")
    return prof.select("puuid", F.col("individual_position").alias("position"), "win", *STAT_NAMES)


def _player_games(rows: DataFrame) -> DataFrame:
    """One row per (player, queue, game) of the chosen queue, with length and surrender flag."""
    games = rows.groupBy("puuid", "queue_id", "game_id").agg(
        F.max("game_duration").alias("game_duration"),
        F.bool_or(F.coalesce(F.col("game_ended_in_surrender"), F.lit(False))).alias("surrendered"),
    )
    return games.join(K.queue_choice(rows), ["puuid", "queue_id"], "left_semi")


def _counted_surrender(games: DataFrame):
    return F.col("surrendered") & (F.col("game_duration") >= C.MIN_STUDY_SECONDS)


def player_surrender_summary(rows: DataFrame) -> DataFrame:
    """Games, surrenders (games of at least 15 minutes) and their early/late split per player."""
    games = _player_games(rows)
    surr = _counted_surrender(games)
    agg = games.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(surr).alias("surrendered"),
        F.count_if(surr & (F.col("game_duration") < C.LATE_SURRENDER_SECONDS)).alias("early"),
    )
    return agg.select(
        "puuid",
        "total_games",
        "surrendered",
        D.pct_half_up("surrendered", "total_games").alias("pct_surrendered"),
        D.pct_half_up("early", "surrendered").alias("pct_early"),
        D.pct_half_up(F.col("surrendered") - F.col("early"), "surrendered").alias("pct_late"),
    )


def player_surrender_curve(rows: DataFrame) -> DataFrame:
    """Per player and whole minute, the percent of their surrendered games ending then."""
    games = _player_games(rows)
    per_minute = (
        games.where(_counted_surrender(games))
        .groupBy("puuid", D.surrender_minute().alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Window over per-minute counts: one row per minute a player surrendered in.
    total = F.sum("n").over(Window.partitionBy("puuid"))
    return per_minute.withColumn("total", total).select("puuid", "minute", D.pct_half_up("n", "total").alias("percent"))


SPELL_OUTPUT = {f: C.camel(f) for f in [*C.SPELL_FIELDS, *C.SUMMONER_CAST_FIELDS]}


def spell_totals(rows: DataFrame) -> DataFrame:
    """Per player, total ability and summoner-spell casts over all supported-queue games."""
    return rows.groupBy("puuid").agg(*[F.sum(F.col(f).cast("long")).alias(o) for f, o in SPELL_OUTPUT.items()])


def spell_totals_by_champion(rows: DataFrame) -> DataFrame:
    """Per player and champion, total casts of the four abilities."""
    return (
        rows.where(F.col("champion_name").isNotNull())
        .groupBy("puuid", "champion_name")
        .agg(*[F.sum(F.col(f).cast("long")).alias(C.camel(f)) for f in C.SPELL_FIELDS])
    )


def compare_to_baseline(profiles: DataFrame, champion_baseline: DataFrame, role_baseline: DataFrame) -> DataFrame:
    """Each profile beside the champion baseline (ref_*) and the GLOBAL role baseline (global_*).

    Baselines are bounded by champions x positions x outcomes x metrics and are broadcast.
    """
    ref = champion_baseline.select(
        "champion", "position", "win", "metric", *[F.col(s).alias(f"ref_{s}") for s in STAT_NAMES]
    )
    glob = role_baseline.select("position", "win", "metric", *[F.col(s).alias(f"global_{s}") for s in STAT_NAMES])
    out = profiles.join(F.broadcast(ref), ["champion", "position", "win", "metric"], "left")
    out = out.join(F.broadcast(glob), ["position", "win", "metric"], "left")
    return out.select(*PROFILE_KEYS, *STAT_NAMES, *REF_STATS, *GLOBAL_STATS)


def player_highlights(compared: DataFrame) -> DataFrame:
    """Rows wholly above or wholly below the champion baseline on all four statistics.

    Rows with any null statistic (including the otherwise unused global_*) are dropped.
    """
    complete = compared.dropna(subset=[*STAT_NAMES, *REF_STATS, *GLOBAL_STATS])
    above = F.lit(True)
    below = F.lit(True)
    for s in STAT_NAMES:
        above = above & (F.col(s) > F.col(f"ref_{s}"))
        below = below & (F.col(s) < F.col(f"ref_{s}"))
    direction = F.when(above, F.lit("above")).when(below, F.lit("below"))
    return (
        complete.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .select(*PROFILE_KEYS, *STAT_NAMES, *REF_STATS, "direction")
    )


def compare_multi_kills(player_mk: DataFrame, baseline: DataFrame) -> DataFrame:
    """Player multi-kill means beside the champion-scope baseline means (ref_*), broadcast."""
    champ = baseline.where(F.col("champion") != C.GLOBAL_CHAMPION).select(
        "champion", "position", "win", *[F.col(f).alias(f"ref_{f}") for f in C.MULTI_KILL_FIELDS]
    )
    return player_mk.join(F.broadcast(champ), ["champion", "position", "win"], "left").select(
        "puuid", "champion", "position", "win", *C.MULTI_KILL_FIELDS, *[f"ref_{f}" for f in C.MULTI_KILL_FIELDS]
    )
