"""Player-side jobs: every player's statistics and their comparison with the baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlens import catalog as C
from matchlens.operators import baselines as B
from matchlens.operators import matches as M
from matchlens.operators import players as PL
from matchlens.operators.advice import advice_outcomes as outcomes_of_advice
from matchlens.operators.advice import given_advice
from matchlens.operators import playstyles, sittings
from matchlens.operators.cohorts import main_positions, ranked_or_draft
from matchlens.operators.ordering import with_ordinal
from matchlens.operators.standings import percentile_standings as percentile_standings_of
from matchlens.plans._common import matches, output_folder
from matchlens.sources.baseline_files import write_csv
from matchlens.sources.tables import read_table, run_folder, stored


KEY_FIELDS = ["puuid", "champion_name", "individual_position", "win"]


def _rows(spark: SparkSession, tables_dir: str, fields=PL.STAT_FIELDS) -> DataFrame:
    return PL.player_rows(matches(spark, tables_dir), fields)


def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's profiles of 28 metrics per champion, position and outcome."""
    return PL.player_profiles(stored(_rows(spark, tables_dir, PL.FACT_FIELDS), run_folder(spark, "player_rows")))


def shared_facts(spark: SparkSession, tables_dir: str, fields: Sequence[str] = ()) -> DataFrame:
    """One deduplicated participant table feeding both the baselines and the player side.

    It holds the named participant fields beside player, champion, position and
    outcome, and is stored once in the job's own run folder, so the branches
    of a job don't each scan and deduplicate the match table.
    """
    facts = M.participant_facts(matches(spark, tables_dir), [*KEY_FIELDS, *fields])
    return stored(facts, run_folder(spark, "participant_facts"))


def compared_profiles(spark: SparkSession, tables_dir: str, metrics: Sequence[str] = C.PLAYER_METRICS) -> DataFrame:
    """Player profiles of the given metrics beside both baselines, from only the fields these metrics need."""
    facts = shared_facts(spark, tables_dir, C.metric_fields(metrics))
    base = B.valid_rows(facts)
    profiles = PL.player_profiles(PL.supported_rows(facts), metrics=metrics)
    return PL.compare_to_baseline(
        profiles, B.champion_baseline(base, metrics=metrics), B.role_baseline(base, metrics=metrics)
    )


def compare_to_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player profile beside the champion and GLOBAL role baselines."""
    return compared_profiles(spark, tables_dir)


def player_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics on which a player is wholly above or wholly below the champion baseline."""
    return PL.player_highlights(compared_profiles(spark, tables_dir))


def off_role_highlights(spark: SparkSession, tables_dir: str, metrics: Sequence[str] = C.COMBAT_METRICS) -> DataFrame:
    """Highlights of players who take a champion outside its main positions, on metrics that are exempt from that rule."""
    facts = shared_facts(spark, tables_dir, C.metric_fields(metrics))
    base = B.valid_rows(facts)
    main = main_positions(base).select(F.col("champion_name").alias("champion"), F.col("individual_position").alias("position"))
    profiles = PL.player_profiles(PL.supported_rows(facts), metrics=metrics).join(F.broadcast(main), ["champion", "position"], "left_anti")
    champions = B.champion_baseline(base, metrics=metrics, any_position=metrics)
    return PL.player_highlights(PL.compare_to_baseline(profiles, champions, B.role_baseline(base, metrics=metrics)))


def percentile_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each player's averages stand among all valid games of the same champion, position and outcome."""
    facts = shared_facts(spark, tables_dir, C.METRIC_INPUT_FIELDS)
    return percentile_standings_of(PL.player_profiles(PL.supported_rows(facts)), B.valid_rows(facts))


def sitting_results(spark: SparkSession, tables_dir: str, pause_minutes: int = 60) -> DataFrame:
    """Win percentage by the number of games played, and just lost in a row, in one sitting."""
    rows = PL.player_rows(matches(spark, tables_dir), game_columns=["game_creation"])
    return sittings.results(sittings.placed(ranked_or_draft(rows), pause_minutes))


def advice_outcomes(spark: SparkSession, tables_dir: str, texts: DataFrame) -> DataFrame:
    """Each advised player's metrics before and after the advice in ``texts``, and whether they moved towards the baseline."""
    facts = shared_facts(spark, tables_dir, C.METRIC_INPUT_FIELDS)
    base = B.valid_rows(facts)
    champions, roles = (baseline(base, metrics=C.PLAYER_METRICS) for baseline in (B.champion_baseline, B.role_baseline))
    return outcomes_of_advice(PL.supported_rows(facts), given_advice(texts), champions, roles)


def model_players(spark: SparkSession, tables_dir: str, tier: str = "CHALLENGER") -> DataFrame:
    """For each player's champion and position, the three top-tier or specialist players whose play is most like theirs."""
    means = stored(PL.player_means(_rows(spark, tables_dir, PL.FACT_FIELDS)), run_folder(spark, "player_means"))
    top = playstyles.top_players(matches(spark, tables_dir), read_table(spark, tables_dir, "ladder_pages"), tier)
    return playstyles.model_players(means, top)


def player_multi_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's mean multi-kills per champion, position and outcome."""
    return PL.player_multi_kills(_rows(spark, tables_dir, C.MULTI_KILL_FIELDS))


def compare_multi_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player multi-kill means beside the champion multi-kill baseline."""
    facts = shared_facts(spark, tables_dir, C.MULTI_KILL_FIELDS)
    mk = PL.player_multi_kills(PL.supported_rows(facts))
    return PL.compare_multi_kills(mk, B.multi_kill_baselines(B.valid_rows(facts)))


def win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win percentage and games per player, champion and position."""
    return PL.win_rates(_rows(spark, tables_dir, ()))


def player_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game length profiles per player, position and outcome."""
    return PL.player_durations(_rows(spark, tables_dir, ()))


def player_surrender_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's games, surrenders and early/late surrender split."""
    return PL.player_surrender_summary(_rows(spark, tables_dir, ["game_ended_in_surrender"]))


def player_surrender_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's per-minute share of surrendered games."""
    return PL.player_surrender_curve(_rows(spark, tables_dir, ["game_ended_in_surrender"]))


def publish_player_tables(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the per-player game-length, multi-kill and surrender tables in the order the report shows them.

    Each kind is a folder of headerless CSV files in which a player's rows
    stand together; returns the place of every written row.
    """
    root = output_root or output_folder(spark, "player_tables")
    fields = [*C.MULTI_KILL_FIELDS, "game_ended_in_surrender"]
    rows = stored(PL.supported_rows(M.participant_facts(matches(spark, tables_dir), [*KEY_FIELDS, *fields])), run_folder(spark, "player_rows"))
    tables = {
        "duration": PL.player_durations(rows),
        "multi_kill": PL.player_multi_kills(rows),
        "surrender_curve": PL.player_surrender_curve(rows),
    }
    keys = "kind string, puuid string, ordinal int, champion string, position string, win boolean, minute bigint"
    written = None
    for kind, table in tables.items():
        placed = stored(with_ordinal(table, kind, ["puuid"]), run_folder(spark, f"player_{kind}"))
        write_csv(placed.repartition("puuid").sortWithinPartitions("puuid", "ordinal").select(*table.columns), f"{root}/{kind}")
        placed = placed.withColumn("kind", F.lit(kind)).to(StructType.fromDDL(keys))
        written = placed if written is None else written.unionByName(placed)
    return written


def spell_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, total ability and summoner-spell casts in ranked and draft games."""
    return PL.spell_totals(_rows(spark, tables_dir, [*C.SPELL_FIELDS, *C.SUMMONER_CAST_FIELDS]))


def spell_totals_by_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and champion, total casts of the four abilities."""
    return PL.spell_totals_by_champion(_rows(spark, tables_dir, C.SPELL_FIELDS))
