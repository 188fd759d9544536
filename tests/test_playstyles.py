"""Groups of champions that play alike, and model players; small groups of points are invented."""

from __future__ import annotations

import numpy as np
import pytest

from matchlens import catalog as C
from matchlens.plans import champions, games, players
from matchlens.plans.reference_sql import MODEL_PLAYERS_SQL
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_playstyle_groups_and_their_baseline(spark, scratch, folder):
    tables = data_dir(folder)
    rows = champions.champion_playstyle_groups(spark, tables, f"{scratch}/a").collect()
    shares = {(r.individual_position, r.champion_name): r.games for r in games.position_share_by_champion(spark, tables).collect()}
    assert rows and all(shares[r.position, r.champion] == r.games for r in rows)
    for position in {r.position for r in rows}:
        own = [r for r in rows if r.position == position]
        assert {r.playstyle for r in own} == set(range(1, min(4, len(own)) + 1))
    baseline = spark.read.csv(f"{scratch}/a/baseline").collect()
    assert {(r[0], int(r[1])) for r in baseline} == {(r.position, r.playstyle) for r in rows}
    assert {r[3] for r in baseline} == set(C.BASELINE_METRICS)
    assert sorted(champions.champion_playstyle_groups(spark, tables, f"{scratch}/b").collect()) == sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_model_players(spark, folder):
    tables = data_dir(folder)
    found = players.model_players(spark, tables)
    cols, expected = duckdb_rows(tables, MODEL_PLAYERS_SQL)
    assert found.columns == cols and len(expected) > 10
    assert_same_rows(found.collect(), expected, columns=cols)
