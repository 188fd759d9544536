"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed per cell (source, language, topic).  Cell weights are then
raked: scaled until each source, then each language, then each topic has its
target share, over and over until all three hold at once.  A document is kept
with a probability in proportion to its cell's weight per token, so the sample
has the target shares in expectation and repeats no document.

The sample is as large as the cells can fill, but for cells of almost no weight,
and holds at least ``LEAST`` of all tokens.  Cells too small for their weight in
such a sample are kept whole and the others are raked again to fill the rest, so
a tiny source costs the large ones nothing.

Null source, language or topic is a group of its own.  Null or empty text has
no tokens; such a document carries no weight to calibrate and is kept with
probability 1, as it changes no share.  The draw depends only on the id and the
seed; rows that share an id are kept or dropped together.  An empty table gives
an empty sample.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.tables import checkpointed, read_table, run_folder, stored

#: Target share of a group in proportion to its token count to this power: below 1
#: large sources and languages give way to small ones; topics keep their natural share.
EXPONENTS = {"source": 0.8, "lang": 0.8, "topic": 1.0}
#: Share of all tokens that the sample holds at least.
LEAST = 0.5
#: Cells with a smaller share of the weight do not limit the size of the sample.
SLIGHT = 0.001


def topic_of(text: Column) -> Column:
    """A coarse topic by key words and layout: legal, contact, table or prose."""
    return (
        F.when(text.rlike("(?i)licen[sc]ed? under|copyright|all rights reserved"), "legal")
        .when(text.rlike(r"(?<![\w.+-])[\w.+-]++@[\w-]++\.\w"), "contact")
        .when(text.rlike(r"\|[^|\n]*\|[^|\n]*\|"), "table")
        .otherwise("prose")
    )


def rake(cells: DataFrame, goals: dict[str, Column], tolerance: float = 0.001, max_sweeps: int = 50) -> DataFrame:
    """Fit ``weight`` of ``cells`` to every margin; the weights then sum to 1.

    ``goals`` has an aggregate for each margin, to which the shares of its groups
    are in proportion.  Sweeps stop when no group is further than ``tolerance``
    (relative) from its target; if ``max_sweeps`` do not get there, as when targets
    contradict each other, a warning names the remaining gap.  Each sweep is written as a table, which cuts it
    from its predecessors and gives the planner its true size: estimates carried
    through the joins of many sweeps would grow without bound.
    """
    folder = run_folder(cells.sparkSession, "mixture")
    targets = {}
    for margin, goal in goals.items():
        groups = cells.groupBy(margin).agg(goal.alias("goal"))
        whole = groups.agg(F.sum("goal").alias("all_goals"))
        all_goals = whole.first()["all_goals"] or 1.0
        targets[margin] = checkpointed(groups.withColumn("goal", F.col("goal") / all_goals))
    fitted = cells
    for sweep in range(max_sweeps):
        gaps = []
        for margin, target in targets.items():
            sums = fitted.groupBy(margin).agg(F.sum("weight").alias("held"))
            factors = sums.join(target, sums[margin].eqNullSafe(target[margin])).select(
                sums[margin].alias("group"), (F.col("goal") / F.col("held")).alias(f"by_{margin}")
            )
            fitted = fitted.join(factors, fitted[margin].eqNullSafe(factors["group"])).drop("group")
            fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"by_{margin}"))
            gaps.append(F.max(F.abs(F.col(f"by_{margin}") - 1)))
        fitted = stored(fitted, f"{folder}/{sweep}")
        gap = fitted.agg(F.greatest(*gaps).alias("gap")).first()["gap"]
        fitted = fitted.drop(*[f"by_{margin}" for margin in targets])
        if gap is None or gap <= tolerance:
            break
    else:
        warnings.warn(f"after {max_sweeps} sweeps a group is still {gap:.1%} off its target share", stacklevel=2)
    return fitted


def cell_probabilities(cells: DataFrame, exponents: dict[str, float]) -> DataFrame:
    """Add ``probability`` to ``cells`` (the keys of ``exponents`` and ``tokens``)."""
    goals = {margin: F.pow(F.sum("tokens"), F.lit(float(power))) for margin, power in exponents.items()}
    fitted = rake(cells.withColumn("weight", F.col("tokens").cast("double")), goals)
    rate = F.col("weight") / F.col("tokens")
    found = fitted.agg(F.sum("tokens").alias("tokens"), F.max(F.when(F.col("weight") >= SLIGHT, rate)).alias("top")).first()
    left = max(LEAST * (found["tokens"] or 0), 1 / found["top"] if found["top"] else 0)
    settled = []
    while True:
        fitted = fitted.withColumn("weight", F.col("weight") * left)
        full = F.col("weight") >= F.col("tokens")
        held = fitted.agg(F.sum(F.when(full, F.col("tokens"))).alias("full"), F.count_if(~full).alias("others")).first()
        if not held["full"] or not held["others"]:
            break
        settled.append(fitted.where(full))
        left -= held["full"]
        # What full cells lack of their weight goes to the others of their groups.
        due = F.sum(F.col("weight") - F.when(full, F.col("tokens")).otherwise(0))
        for margin in exponents:
            sums = fitted.groupBy(F.col(margin).alias("group")).agg(due.alias(f"due_{margin}"))
            fitted = fitted.join(sums, fitted[margin].eqNullSafe(sums["group"])).drop("group")
        fitted = checkpointed(fitted.where(~full))
        fitted = rake(fitted, {m: F.first(f"due_{m}") for m in exponents}).drop(*[f"due_{m}" for m in exponents])
    for cells_kept_whole in settled:
        fitted = fitted.unionByName(cells_kept_whole)
    return fitted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") / F.col("tokens")))


def inclusion(documents: DataFrame, topic: Column, seed: int = 17, exponents: dict[str, float] | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its cell, token count, probability and whether the draw selects it.

    Tokens are counted as runs of characters other than white space.
    """
    exponents = exponents or EXPONENTS
    sized = documents.select(
        F.col(id_col).alias("doc_id"), "source", "lang", topic.alias("topic"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
    )
    # Texts are read once; what follows needs only their cells and sizes.
    sized = stored(sized, f"{run_folder(documents.sparkSession, 'mixture')}/sizes")
    cells = checkpointed(
        sized.where("tokens > 0").groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    )
    rates = cell_probabilities(cells, exponents).select(
        F.struct("source", "lang", "topic").alias("cell"), F.col("probability").alias("cell_probability")
    )
    drawn = sized.join(rates, F.struct("source", "lang", "topic").eqNullSafe(F.col("cell")), "left").drop("cell")
    probability = F.when(F.col("tokens") == 0, 1.0).otherwise(F.col("cell_probability"))
    # 53 bits of a hash of the id are a uniform number from 0 up to 1.
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(2**53))
    return drawn.withColumn("probability", probability).drop("cell_probability").withColumn(
        "selected", uniform < F.col("probability")
    )


def sample_mixture(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The documents that the calibrated draw selects, with their own columns."""
    drawn = inclusion(documents, topic_of(F.col("text")), seed).where("selected")
    chosen = drawn.select(F.col("doc_id").alias("chosen_id")).distinct()
    return documents.join(chosen, documents["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and draw of every document, with sources and languages flattened."""
    documents = read_table(spark, tables_dir, "documents")
    return inclusion(documents, topic_of(F.col("text")))
