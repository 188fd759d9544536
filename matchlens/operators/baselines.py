"""Top-player baselines: metric profiles by role and by champion, multi-kills,
game length and surrenders.

All baselines read only aggregated data after one dedup shuffle of narrow
participant rows; their size is bounded by the catalogue (positions,
outcomes, metrics, champions), never by the number of games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.functions import derived as D
from matchlens.functions.profile import STAT_NAMES, profile
from matchlens.operators import cohorts as K
from matchlens.operators import matches as M
from matchlens.operators.metrics import FACT_FIELDS, metric_profiles

BASELINE_COLUMNS = ["champion", "position", "win", "metric", *STAT_NAMES]
MULTI_KILL_COLUMNS = ["champion", "position", "win", *C.MULTI_KILL_FIELDS]


BASELINE_FIELDS = [*FACT_FIELDS, *C.MULTI_KILL_FIELDS, "champion_name", "win"]


def baseline_facts(matches: DataFrame, fields=BASELINE_FIELDS) -> DataFrame:
    """Valid participant rows of both corpora, each game once, for every baseline.

    Games have a known patch and last at least 15 minutes (filters evaluated
    at the scan); rows have a real position.  Columns are those of
    ``matches.participant_facts``.  All five baselines read this one table, so
    a job publishing them scans and deduplicates the match table once.
    """
    where = F.col("info.game_version").isNotNull() & (F.col("info.game_duration") >= C.MIN_STUDY_SECONDS)
    return valid_rows(M.participant_facts(matches, [*fields, "individual_position"], where))


def valid_rows(facts: DataFrame) -> DataFrame:
    """Rows of a participant fact table fit for baselines."""
    return facts.where(
        F.col("game_version").isNotNull()
        & (F.col("game_duration") >= C.MIN_STUDY_SECONDS)
        & D.valid_position("individual_position")
    )


def ladder_facts(facts: DataFrame) -> DataFrame:
    """Valid rows of top-ladder games."""
    return facts.where("in_ladder")


def specialist_facts(facts: DataFrame) -> DataFrame:
    """Valid rows of both corpora played in a main position of their champion."""
    return K.main_position_rows(facts)


def role_baseline(facts: DataFrame, exact: bool = True, metrics: Sequence[str] = C.BASELINE_METRICS) -> DataFrame:
    """Profiles of the metrics by (position, win) over top-ladder games; champion ``GLOBAL``."""
    prof = metric_profiles(ladder_facts(facts), ["individual_position", "win"], metrics, exact)
    return prof.select(
        F.lit(C.GLOBAL_CHAMPION).alias("champion"),
        F.col("individual_position").alias("position"),
        "win",
        "metric",
        *STAT_NAMES,
    )


def champion_baseline(
    facts: DataFrame, exact: bool = True, metrics: Sequence[str] = C.BASELINE_METRICS, any_position: Sequence[str] = ()
) -> DataFrame:
    """Profiles of the metrics by (champion, main position, win) over both corpora.

    Metrics named in ``any_position`` are exempt from the main-position rule: they
    have rows for every position that the champion was played in.
    """
    keys = ["champion_name", "individual_position", "win"]
    bound, exempt = ([m for m in metrics if (m in any_position) == free] for free in (False, True))
    parts = [metric_profiles(rows, keys, part, exact) for rows, part in ((specialist_facts(facts), bound), (facts, exempt)) if part]
    prof = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return prof.select(
        F.col("champion_name").alias("champion"),
        F.col("individual_position").alias("position"),
        "win",
        "metric",
        *STAT_NAMES,
    )


def combined_metric_baseline(facts: DataFrame) -> DataFrame:
    """The one metric baseline table the comparison reads: GLOBAL role rows plus champion rows."""
    return role_baseline(facts).unionByName(champion_baseline(facts))


def multi_kill_baselines(facts: DataFrame) -> DataFrame:
    """Mean multi-kills by (position, win) as GLOBAL, and by (champion, main position, win)."""
    means = [F.avg(f).alias(f) for f in C.MULTI_KILL_FIELDS]
    role = (
        ladder_facts(facts)
        .groupBy("individual_position", "win")
        .agg(*means)
        .select(F.lit(C.GLOBAL_CHAMPION).alias("champion"), F.col("individual_position").alias("position"), "win", *C.MULTI_KILL_FIELDS)
    )
    champ = (
        specialist_facts(facts)
        .groupBy("champion_name", "individual_position", "win")
        .agg(*means)
        .select(F.col("champion_name").alias("champion"), F.col("individual_position").alias("position"), "win", *C.MULTI_KILL_FIELDS)
    )
    return role.unionByName(champ)


def study_games(facts: DataFrame) -> DataFrame:
    """Top-ladder study games (known patch, >= 15 minutes, a real position) with length and surrender flag."""
    return ladder_facts(facts).select("game_id", "game_duration", "surrendered").distinct()


def duration_baseline(facts: DataFrame) -> DataFrame:
    """One row: mean and quartiles of study-game length in minutes, 2 places."""
    g = study_games(facts).select(F.col("game_duration").cast("long").alias("v"))
    return profile(g, [], scale=60, places=2, names=("average", "q1", "median", "q3"), keep_empty=True)


def surrender_rates(games: DataFrame) -> DataFrame:
    """One row of surrender shares over (game_duration, surrendered) rows, one per game."""
    surr = F.col("surrendered")
    late = surr & (F.col("game_duration") >= C.LATE_SURRENDER_SECONDS)
    agg = games.agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(surr).alias("surrendered_games"),
        F.count_if(surr & ~late).alias("early"),
        F.count_if(late).alias("late"),
    )
    return agg.select(
        D.pct_half_up("surrendered_games", "games").alias("percentageGamesSurrendered"),
        D.pct_half_up("early", "surrendered_games").alias("percentageSurrenders15To20"),
        D.pct_half_up("late", "surrendered_games").alias("percentageSurrendersAfter20"),
    )


def surrender_baseline(facts: DataFrame) -> DataFrame:
    """Share of study games surrendered, and the early/late split of surrenders."""
    return surrender_rates(study_games(facts))


def surrender_curve_baseline(facts: DataFrame, max_minute: int = 52) -> DataFrame:
    """Percent of surrendered study games ending in each whole minute; minutes below ``max_minute``.

    The cut is applied after the percentages, which therefore keep the full
    surrender count as denominator.
    """
    per_minute = (
        study_games(facts)
        .where("surrendered")
        .groupBy(D.surrender_minute().alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per minute of play: a bounded table, so an ungrouped window is cheap.
    total = F.sum("n").over(Window.partitionBy())
    curve = per_minute.withColumn("total", total)
    return curve.where(F.col("minute") < max_minute).select(
        "minute", D.pct_half_up("n", "total").alias("percent")
    )
