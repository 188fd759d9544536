"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.sources.tables import run_folder, stored


def hooked(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each ``b`` of ``links`` tied to the smallest neighbour of its ``a``."""
    return links.join(hubs, "a").select(F.col("b").alias("a"), F.least("hub", "a").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can be reached from, for every node of ``links`` (a, b).

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest of them, until only stars are left: rounds grow with the
    logarithm of the longest chain.  Each round is written as a table, which cuts
    its lineage and gives the planner its true size.
    """
    folder, number = run_folder(links.sparkSession, "components"), 0
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.min("b").alias("hub"))
        larger = hooked(both.where("b > a"), hubs).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("hub"))
        smaller = hooked(larger, down).where("a > b").unionByName(down.select("a", F.col("hub").alias("b")))
        links, number = stored(smaller.distinct(), f"{folder}/{number}"), number + 1
        last, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
