"""Team objective studies of top-ladder games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import matches as M
from matchlens.operators import objectives as O
from matchlens.plans._common import matches


def _teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.team_objective_rows(matches(spark, tables_dir))


def objectives_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective rates and distributions per length bucket and outcome."""
    return O.objectives_by_duration(_teams(spark, tables_dir))


def objectives_by_surrender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective rates and distributions per length bucket, outcome and surrender flag."""
    return O.objectives_by_surrender(_teams(spark, tables_dir))


def surrender_share_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrendered and non-surrendered games per length bucket and their shares."""
    return O.surrender_share_by_bucket(_teams(spark, tables_dir))


def objective_win_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of winning with each objective measure per length bucket."""
    return O.objective_win_correlation(_teams(spark, tables_dir)).drop("measure_order")


def ranked_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective measures ranked by strength of correlation with winning per bucket."""
    return O.rank_objectives(O.objective_win_correlation(_teams(spark, tables_dir)))
