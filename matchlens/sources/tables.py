"""Access to the input tables and to the job's working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    Jobs write their outputs, stream checkpoints and materialised
    intermediates under it, so every executor sees them and lineage can be cut
    by writing there.  A local session without the setting gets a fresh
    temporary folder (tests only); a cluster session without it is an error,
    since a machine-local folder would not survive the loss of an executor.
    The folder is also made the SparkContext's checkpoint directory, which
    ``DataFrame.checkpoint`` uses.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running matchlens jobs")
        root = tempfile.mkdtemp(prefix="matchlens-")
    if context_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised as a reliable checkpoint in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared root for one run of a job; Spark makes the folder on writing."""
    return f"{shared_root(spark)}/matchlens/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to ``path`` and read back.

    Several branches of a job can then read it, each only its own columns, and
    a lost executor costs a re-read, not a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
