"""Whether players moved towards the baseline after they were given advice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.operators.players import player_means

GROUP = ["puuid", "champion", "position", "win", "metric"]


def given_advice(texts: DataFrame) -> DataFrame:
    """(puuid, given_at): when each player first got a text that isn't empty."""
    return texts.where("text <> ''").groupBy("puuid").agg(F.min("created_at").alias("given_at"))


def advice_outcomes(
    rows: DataFrame, given: DataFrame, champions: DataFrame, roles: DataFrame, metrics: Sequence[str] = C.PLAYER_METRICS
) -> DataFrame:
    """Means before and after the advice, and whether they came closer to the baseline's.

    ``rows`` are supported-queue rows with ``game_creation``.  A player's frequent
    champions are judged over all their games.  The champion baseline counts
    where it has a row, else the role baseline.
    """
    earlier = F.coalesce(F.col("game_creation") * 1000 < F.unix_micros("given_at"), F.lit(False))
    advised = rows.join(given, "puuid").withColumn("before", earlier)
    means = player_means(advised, ["win", "before"], metrics)
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("mean"), F.col(f"{m}__n").alias("n")) for m in metrics]
    long = means.where("win IS NOT NULL").select("puuid", "champion", "position", "win", "before", F.inline(F.array(*entries)))
    sides = long.where("n > 0").groupBy(*GROUP).agg(
        *[F.max(F.when(side, F.col(c))).alias(f"{name}_{out}")
          for c, out in (("n", "games"), ("mean", "AVG")) for name, side in (("before", F.col("before")), ("after", ~F.col("before")))]
    ).where("before_games > 0 AND after_games > 0")
    # Both baselines are bounded by champions, positions, outcomes and metrics.
    own = champions.select(*GROUP[1:], F.col("AVG").alias("champion_AVG"))
    role = roles.select(*GROUP[2:], F.col("AVG").alias("role_AVG"))
    compared = sides.join(F.broadcast(own), GROUP[1:], "left").join(F.broadcast(role), GROUP[2:], "left")
    compared = compared.withColumn("ref_AVG", F.coalesce("champion_AVG", "role_AVG")).where("ref_AVG IS NOT NULL")

    def gap(side: str):
        # In whole ten-thousandths, so that equal distances compare as equal.
        return F.abs(F.round(F.col(f"{side}_AVG") * 10000) - F.round(F.col("ref_AVG") * 10000))

    moved = F.when(gap("after") < gap("before"), "closer").when(gap("after") > gap("before"), "away").otherwise("same")
    return compared.select(
        *GROUP, "before_games", "after_games", "before_AVG", "after_AVG", "ref_AVG",
        F.when(F.col("champion_AVG").isNotNull(), "champion").otherwise("role").alias("baseline"), moved.alias("moved"),
    )
