"""Baseline jobs: build, publish as headerless CSV files, and read back with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.operators import baselines as B
from matchlens.operators.metrics import FACT_FIELDS
from matchlens.operators.ordering import with_ordinal
from matchlens.plans._common import matches, output_folder
from matchlens.sources.baseline_files import BASELINE_SCHEMAS, read_baseline, write_baseline
from matchlens.sources.tables import run_folder, stored

METRIC_FIELDS = (*FACT_FIELDS, "champion_name", "win")
MULTI_KILL_FIELDS = (*C.MULTI_KILL_FIELDS, "champion_name", "win")


def _facts(spark: SparkSession, tables_dir: str, fields: Sequence[str] = METRIC_FIELDS) -> DataFrame:
    """Baseline rows with only the participant fields that the job needs."""
    return B.baseline_facts(matches(spark, tables_dir), fields)


def _publish(spark: SparkSession, df: DataFrame, kind: str, root: str | None, name: str) -> DataFrame:
    root = root or output_folder(spark, name)
    write_baseline(df, kind, root)
    return read_baseline(spark, kind, root)


def build_role_baseline(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """GLOBAL baseline: metric profiles by position and outcome over top-ladder games, published as CSV."""
    return _publish(spark, B.role_baseline(_facts(spark, tables_dir)), "metric", output_root, "role_baseline")


def build_champion_baseline(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Champion baseline: metric profiles by champion, main position and outcome, published as CSV."""
    return _publish(spark, B.champion_baseline(_facts(spark, tables_dir)), "metric", output_root, "champion_baseline")


def combined_metric_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GLOBAL role rows plus champion rows: the metric baseline the comparison reads."""
    return B.combined_metric_baseline(_facts(spark, tables_dir))


def build_multi_kill_baselines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Mean multi-kills by role (GLOBAL) and by champion, published as CSV."""
    return _publish(spark, B.multi_kill_baselines(_facts(spark, tables_dir, MULTI_KILL_FIELDS)), "multi_kill", output_root, "multi_kill_baselines")


def build_duration_baseline(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """One-row game-length profile of top-ladder games, published as CSV."""
    return _publish(spark, B.duration_baseline(_facts(spark, tables_dir, ())), "duration", output_root, "duration_baseline")


def build_surrender_baseline(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """One-row surrender shares of top-ladder games, published as CSV."""
    return _publish(spark, B.surrender_baseline(_facts(spark, tables_dir, ())), "surrender_rates", output_root, "surrender_baseline")


def build_surrender_curve_baseline(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Per-minute surrender percentages of top-ladder games, published as CSV."""
    return _publish(spark, B.surrender_curve_baseline(_facts(spark, tables_dir, ())), "surrender_curve", output_root, "surrender_curve_baseline")


def approx_role_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The role baseline with sketch-based quartiles, for corpora too large for exact percentiles."""
    return B.role_baseline(_facts(spark, tables_dir), exact=False)


def approx_champion_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion baseline with sketch-based quartiles."""
    return B.champion_baseline(_facts(spark, tables_dir), exact=False)


def ordered_role_baseline(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The role baseline in published order (position, win true first, metric), optionally the first n rows.

    The baseline has at most positions x outcomes x metrics rows, so one
    ordered window over it is bounded.
    """
    ranked = with_ordinal(B.role_baseline(_facts(spark, tables_dir)), "profiles")
    if n is not None:
        ranked = ranked.where(F.col("ordinal") <= n)
    return ranked


def publish_baselines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Build and publish all five baseline kinds; returns (kind, rows) read back from the files.

    Each kind goes to its own folder as one headerless CSV file, replacing
    the previous run's file.
    """
    root = output_root or output_folder(spark, "baselines")
    facts = stored(B.baseline_facts(matches(spark, tables_dir)), run_folder(spark, "baseline-facts"))
    written = write_all_baselines(spark, facts, root)
    counts = None
    for kind, df in written.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("kind"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def write_all_baselines(spark: SparkSession, facts: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build the five baseline kinds from one baseline fact table, write each, and read them back.

    ``facts`` (valid participant rows) should be a stored table, since all five
    kinds read it.
    """
    kinds = {
        "metric": B.combined_metric_baseline(facts),
        "multi_kill": B.multi_kill_baselines(facts),
        "duration": B.duration_baseline(facts),
        "surrender_rates": B.surrender_baseline(facts),
        "surrender_curve": B.surrender_curve_baseline(facts),
    }
    for kind, df in kinds.items():
        write_baseline(df, kind, root)
    return read_all_baselines(spark, root)


def read_all_baselines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five published baseline kinds, read from their files."""
    return {kind: read_baseline(spark, kind, root) for kind in BASELINE_SCHEMAS}
