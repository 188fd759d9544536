"""Baselines per ladder tier, and how each tier differs from the highest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.profile import STAT_NAMES
from matchlens.operators import baselines as B
from matchlens.operators.metrics import metric_profiles

TOP_TIER = "CHALLENGER"


def tier_games(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """(game_id, tier): ladder games collected from a seed player who stands on one of the tier's pages."""
    entries = pages.select("tier", F.explode("entries.puuid").alias("seed_puuid")).distinct()
    seeds = matches.where("corpus = 'ladder'").select(F.col("info.game_id").alias("game_id"), "seed_puuid").distinct()
    return seeds.join(entries, "seed_puuid").select("game_id", "tier").distinct()


def tier_baselines(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """Profiles of the 29 metrics by (tier, position, win) over the tier's games, all ten participants."""
    facts = B.ladder_facts(B.baseline_facts(matches, [*B.FACT_FIELDS, "win"]))
    rows = facts.join(tier_games(matches, pages), "game_id").withColumnRenamed("individual_position", "position")
    return metric_profiles(rows, ["tier", "position", "win"])


def improvement_areas(baselines: DataFrame) -> DataFrame:
    """Metrics on which a lower tier is wholly above or wholly below the top tier on all four statistics."""
    # A group holds one row per tier.
    same = Window.partitionBy("position", "win", "metric")
    top = F.max(F.when(F.col("tier") == TOP_TIER, F.struct(*STAT_NAMES))).over(same)
    rows = baselines.where(F.col("win").isNotNull()).withColumn("top", top)
    above = F.forall(F.array(*[F.col(s) > F.col(f"top.{s}") for s in STAT_NAMES]), lambda x: x)
    below = F.forall(F.array(*[F.col(s) < F.col(f"top.{s}") for s in STAT_NAMES]), lambda x: x)
    return rows.where((F.col("tier") != TOP_TIER) & F.col("top").isNotNull()).select(
        "tier", "position", "win", "metric", *STAT_NAMES,
        *[F.col(f"top.{s}").alias(f"ref_{s}") for s in STAT_NAMES],
        F.when(above, "above").when(below, "below").alias("direction"),
    ).where(F.col("direction").isNotNull())
