"""Tier jobs: baselines per ladder tier, what each tier can improve, and the advice service's knowledge base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.functions.profile import STAT_NAMES
from matchlens.operators import reports as RP
from matchlens.operators import tiers as TI
from matchlens.plans._common import matches, output_folder
from matchlens.plans.baselines import combined_metric_baseline
from matchlens.sources.baseline_files import write_csv
from matchlens.sources.tables import read_table, run_folder, stored


def _tier_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.tier_baselines(matches(spark, tables_dir), read_table(spark, tables_dir, "ladder_pages"))


def build_tier_baselines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The metric baseline of every ladder tier, published as one headerless CSV file per tier."""
    root = output_root or output_folder(spark, "tier_baselines")
    baselines = _tier_baselines(spark, tables_dir)
    write_csv(baselines.repartition("tier"), root, ["tier"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*baselines.schema.fields[1:], baselines.schema["tier"]])
    return spark.read.schema(fields).csv(root).select(*baselines.columns)


def tier_improvement_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics on which a lower tier stands wholly above or below challengers."""
    return TI.improvement_areas(_tier_baselines(spark, tables_dir))


def knowledge_base_documents(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Text documents on champions and divisions for the advice service.

    Each is written as a text file in a folder named by kind, subject and
    position; their number is bounded by champions, tiers and positions.
    """
    root = output_root or run_folder(spark, "knowledge_base")
    champions = RP.knowledge_documents(
        combined_metric_baseline(spark, tables_dir), "champion", "champion", "championName", [], STAT_NAMES
    )
    divisions = RP.knowledge_documents(
        tier_improvement_areas(spark, tables_dir), "division", "tier", "division", STAT_NAMES, [f"ref_{s}" for s in STAT_NAMES]
    )
    documents = stored(champions.unionByName(divisions), f"{root}/table")
    keys = ["kind", "subject", "position"]
    documents.select(*keys, "text").repartition(*keys).write.partitionBy(*keys).text(f"{root}/documents")
    return documents
