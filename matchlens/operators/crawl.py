"""The crawl's bookkeeping: which listed match ids are new, and which to fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.filters import possibly_in

MAX_LISTED = 100  # only the newest 100 ids of a listing count
LADDER_FETCH_CAP = 40  # per ladder seed and run; specialist seeds have none


def unseen_match_ids(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed ids not yet stored, each once, credited to its first listing.

    Listings are ordered by (listed_at, seed_puuid, corpus), then position in
    the list.  Each id's first occurrence is found with a ``min`` of that
    order per id, which aggregates map-side, so ids repeated across many
    listings shuffle once per partition.  Only then are the ids anti-joined
    with the stored ids, a match counting as seen only once it is stored.  A
    Bloom filter of the listed ids keeps most other stored ids out of the join.
    """
    listed = listings.select(
        "seed_puuid", "corpus", "listed_at", F.posexplode("match_ids").alias("pos", "match_id")
    ).where((F.col("pos") < MAX_LISTED) & F.col("match_id").isNotNull())
    first = listed.groupBy("match_id").agg(
        F.min(F.struct("listed_at", "seed_puuid", "corpus", (F.col("pos") + 1).alias("list_position"))).alias("f")
    )
    seen = possibly_in(stored.select("match_id"), listed, "match_id")
    return first.join(seen, "match_id", "left_anti").select(
        "match_id",
        F.col("f.seed_puuid").alias("seed_puuid"),
        F.col("f.corpus").alias("corpus"),
        F.col("f.listed_at").alias("listed_at"),
        F.col("f.list_position").cast("int").alias("list_position"),
    )


STATES = ["stored", "landed", "failed", "pending"]


def listed_match_states(listings: DataFrame, checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Each seed's listed match ids, once, with the first of ``STATES`` that holds.

    ``checked`` holds fetched payloads with the reason each is unusable.  A
    seed without any listed id keeps one row with neither id nor state.
    """
    listed = listings.select("seed_puuid", "corpus", F.explode_outer("match_ids").alias("match_id"))
    fetched = checked.select("match_id", F.when(F.col("reason").isNull(), 2).otherwise(3).alias("state"))
    known = possibly_in(stored.select("match_id", F.lit(1).alias("state")).unionByName(fetched), listed, "match_id")
    fates = known.groupBy("match_id").agg(F.min("state").alias("state"))
    listed = listed.distinct()
    name = F.element_at(F.array(*map(F.lit, STATES)), F.coalesce("state", F.lit(len(STATES))))
    return listed.join(fates, "match_id", "left").select(
        "seed_puuid", "corpus", "match_id", F.when(F.col("match_id").isNotNull(), name).alias("state")
    )


def crawl_progress(states: DataFrame) -> DataFrame:
    """Per seed and corpus, its listed ids and how many are in each state."""
    return states.groupBy("seed_puuid", "corpus").agg(
        F.count("match_id").alias("listed"), *[F.count_if(F.col("state") == s).alias(s) for s in STATES]
    )


def plan_match_fetches(unseen: DataFrame, ladder_cap: int = LADDER_FETCH_CAP) -> DataFrame:
    """Per credited seed, unseen ids in listing order; ladder seeds keep the first ``ladder_cap``.

    One seed can hold a large share of all ids, so ids are never ranked in a
    window over the whole seed.  The rank is computed in two levels: a
    running total over per-listing id counts (one row per listing of the
    seed) gives each listing's offset, and a row number within the listing
    (at most 100 ids) gives the rest.
    """
    listing = ["seed_puuid", "corpus", "listed_at"]
    per_listing = unseen.groupBy(*listing).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("seed_puuid", "corpus").orderBy("listed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_listing.select(*listing, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*listing).orderBy("list_position", "match_id")
    ranked = unseen.join(offsets, listing).withColumn(
        "fetch_rank", (F.col("_offset") + F.row_number().over(within)).cast("int")
    )
    keep = (F.col("corpus") != "ladder") | (F.col("fetch_rank") <= ladder_cap)
    return ranked.where(keep).select("seed_puuid", "corpus", "match_id", "fetch_rank")
