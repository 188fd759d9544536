"""Properties: results do not depend on partitioning, and a hot player changes nothing."""

from __future__ import annotations

from matchlens.operators import players as PL
from matchlens.plans import players, reports
from tests.builders import match, matches_df, participant
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_results_do_not_depend_on_shuffle_partitions(spark):
    tables = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outputs.append(
                (
                    players.player_highlights(spark, tables).collect(),
                    reports.report_top_champions(spark, tables).collect(),
                    reports.advice_prompts(spark, tables).collect(),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*outputs):
        assert_same_rows(a, b)


def test_hot_player_profiles_equal_a_direct_computation(spark):
    # Invented data: player "hot" sits in every game (a large share of all rows).
    games = []
    for i in range(60):
        champ = "Main" if i % 10 else "Rare"
        parts = [participant(1, puuid="hot", champion_name=champ, kills=i % 7, deaths=i % 3, assists=i % 5)]
        parts += [participant(s, puuid=f"p{i}-{s}", kills=s) for s in range(2, 11)]
        games.append(match(i, queue=420 if i % 4 else 400, participants=parts))
    df = matches_df(spark, games + games[:5])  # repeated stored copies count once
    prof = {
        (r.champion, r.win, r.metric): (r.AVG, r.Q1, r.Q2, r.Q3)
        for r in PL.player_profiles(PL.player_rows(df, PL.FACT_FIELDS)).where("puuid = 'hot'").collect()
    }
    ranked = [i for i in range(60) if i % 4]  # the player has ranked games, so only those count
    kills = sorted(i % 7 for i in ranked if i % 10)

    def quartile(values, p):
        pos = p * (len(values) - 1)
        lo, frac = int(pos), pos - int(pos)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + frac * (values[hi] - values[lo])

    expected = (
        round(sum(kills) / len(kills) + 1e-12, 4),
        quartile(kills, 0.25),
        quartile(kills, 0.5),
        quartile(kills, 0.75),
    )
    got = prof[("Main", True, "kills")]
    assert got[1:] == tuple(round(x, 4) for x in expected[1:])
    assert abs(got[0] - expected[0]) < 1e-9
    # 'Rare' is played in 3 of the 45 ranked games (6.7%), under the 7% bar.
    assert not any(k[0] == "Rare" for k in prof)


def test_fetch_plan_ranks_equal_brute_force(spark):
    import datetime as dt

    from matchlens.operators import crawl as CR

    # Invented listings: one specialist seed with many listings, a ladder seed over its cap,
    # repeated ids across listings and two listings at the same time.
    t = dt.datetime(2025, 1, 1)
    listings = []
    for k in range(6):
        ids = [f"S{k}_{i}" for i in range(100)] + [f"S{k}_extra"]
        listings.append(("hot", "specialist", t + dt.timedelta(hours=k // 2), ids))
    listings.append(("lad", "ladder", t, [f"L{i}" for i in range(70)] + ["S0_1"]))
    df = spark.createDataFrame(listings, "seed_puuid string, corpus string, listed_at timestamp, match_ids array<string>")
    stored = spark.createDataFrame([("S0_5",), ("L3",)], "match_id string")
    got = {r.match_id: (r.seed_puuid, r.fetch_rank) for r in CR.plan_match_fetches(CR.unseen_match_ids(df, stored)).collect()}

    first = {}
    for seed, corpus, at, ids in sorted(listings, key=lambda x: (x[2], x[0], x[1])):
        for pos, mid in enumerate(ids[:100], start=1):
            first.setdefault(mid, (at, seed, corpus, pos))
    unseen = {m: v for m, v in first.items() if m not in {"S0_5", "L3"}}
    expected = {}
    for seed in ("hot", "lad"):
        mine = sorted((v[0], v[3], m) for m, v in unseen.items() if v[1] == seed)
        for rank, (_, _, m) in enumerate(mine, start=1):
            if seed == "hot" or rank <= 40:
                expected[m] = (seed, rank)
    assert got == expected
