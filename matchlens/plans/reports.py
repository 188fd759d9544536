"""Report jobs: each section per player, and the whole report document."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import catalog as C
from matchlens.operators import baselines as B
from matchlens.operators import players as PL
from matchlens.operators import reports as RP
from matchlens.operators.rosters import find_accounts
from matchlens.plans._common import matches
from matchlens.plans.baselines import read_all_baselines, write_all_baselines
from matchlens.plans.ingest import land_new_games
from matchlens.plans.players import compared_profiles, player_highlights, shared_facts
from matchlens.sources import flat_files as FF
from matchlens.sources.report_store import replace_documents, write_documents
from matchlens.sources.tables import read_table, run_folder, stored


def _section(spark: SparkSession, tables_dir: str, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    metrics = [m for m in C.PLAYER_METRICS if m in names]
    return RP.highlight_section(PL.player_highlights(compared_profiles(spark, tables_dir, metrics)), names)


def report_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping section: ping-rate highlights per champion and position, by outcome."""
    return _section(spark, tables_dir, C.PING_REPORT_METRICS)


def report_kda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combat section: kda, kills, deaths and assists highlights by outcome."""
    return _section(spark, tables_dir, C.KDA_REPORT_METRICS)


def report_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage section: per-minute damage highlights under the report's names, by outcome."""
    return _section(spark, tables_dir, C.DAMAGE_REPORT_NAMES)


def report_multi_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-kill section: player means beside the rounded champion baseline, by outcome."""
    facts = shared_facts(spark, tables_dir, C.MULTI_KILL_FIELDS)
    mk = PL.player_multi_kills(PL.supported_rows(facts))
    return RP.report_multi_kills(PL.compare_multi_kills(mk, B.multi_kill_baselines(B.valid_rows(facts))))


def report_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game-length section: the player's profiles beside the top-ladder duration profile."""
    facts = shared_facts(spark, tables_dir)
    return RP.report_duration(PL.player_durations(PL.supported_rows(facts)), B.duration_baseline(B.valid_rows(facts)))


def report_surrenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrender section: the player's counts, rates and curve beside the top-ladder ones."""
    facts = shared_facts(spark, tables_dir, ["game_ended_in_surrender"])
    rows = PL.supported_rows(facts)
    base = B.valid_rows(facts)
    return RP.report_surrenders(
        PL.player_surrender_summary(rows),
        PL.player_surrender_curve(rows),
        B.surrender_baseline(base),
        B.surrender_curve_baseline(base),
    )


def report_top_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key highlights: every champion and lane the player plays, with win rate and games."""
    return RP.report_top_champions(PL.win_rates(PL.player_rows(matches(spark, tables_dir))))


def solo_queue_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's current ranked solo standing, or nulls when unranked."""
    return RP.solo_queue_ranks(read_table(spark, tables_dir, "rank_entries"))


def advice_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coaching prompt of every player with highlights."""
    ranks = RP.solo_queue_ranks(read_table(spark, tables_dir, "rank_entries"))
    return RP.advice_prompts(player_highlights(spark, tables_dir), ranks)


def split_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned coaching texts split into numbered tips."""
    return RP.split_tips(read_table(spark, tables_dir, "advice_texts"))


REPORT_FIELDS = [*PL.STAT_FIELDS, *C.SPELL_FIELDS, *C.SUMMONER_CAST_FIELDS, "riot_id_game_name", "riot_id_tagline"]


def _empty(df: DataFrame, column: str):
    """An empty value of the column's type (an empty list or map)."""
    return F.expr(f"cast({'map()' if df.schema[column].dataType.typeName() == 'map' else 'array()'} as {df.schema[column].dataType.simpleString()})")


def report_parts(
    spark: SparkSession, tables_dir: str, rows: DataFrame, base: dict[str, DataFrame], root: str
) -> tuple[DataFrame, DataFrame]:
    """The report document of every player in ``rows`` and the highlights it is built on.

    ``rows`` are supported-queue participant rows with ``REPORT_FIELDS`` and
    ``base`` the published baselines.  Highlights, advice prompts and the
    reports (puuid, username, tag, report) are stored under ``root``.
    """
    metric_base = base["metric"]
    role_base = metric_base.where(F.col("champion") == C.GLOBAL_CHAMPION)
    champion_base = metric_base.where(F.col("champion") != C.GLOBAL_CHAMPION)
    compared = PL.compare_to_baseline(PL.player_profiles(rows), champion_base, role_base)
    highlights = stored(PL.player_highlights(compared), f"{root}/highlights")
    ranks = RP.solo_queue_ranks(read_table(spark, tables_dir, "rank_entries"))
    RP.advice_prompts(highlights, ranks).write.mode("overwrite").parquet(f"{root}/advice_prompts")

    pings = RP.section_map(RP.highlight_section(highlights, C.PING_REPORT_METRICS)).withColumnRenamed("section", "pings")
    kda = RP.section_map(RP.highlight_section(highlights, C.KDA_REPORT_METRICS)).withColumnRenamed("section", "kda")
    damage = RP.section_map(RP.highlight_section(highlights, C.DAMAGE_REPORT_NAMES)).withColumnRenamed("section", "damage")
    mk = RP.multi_kill_list(
        RP.report_multi_kills(PL.compare_multi_kills(PL.player_multi_kills(rows), base["multi_kill"]))
    )
    top = RP.report_top_champions(PL.win_rates(rows))
    duration = RP.report_duration(PL.player_durations(rows), base["duration"])
    surrenders = RP.report_surrenders(
        PL.player_surrender_summary(rows), PL.player_surrender_curve(rows), base["surrender_rates"], base["surrender_curve"]
    )
    spells = PL.spell_totals(rows).select(
        "puuid", F.struct(*[F.col(c) for c in PL.SPELL_OUTPUT.values()]).alias("spells_pressed")
    )
    tips = RP.split_tips(read_table(spark, tables_dir, "advice_texts"))
    latest = rows.groupBy("puuid").agg(
        F.max_by(F.struct("riot_id_game_name", "riot_id_tagline"), F.struct("game_creation", "game_id")).alias("_n")
    ).select("puuid", F.col("_n.riot_id_game_name").alias("username"), F.col("_n.riot_id_tagline").alias("tag"))

    doc = latest
    for part in (top, pings, kda, damage, mk, duration, surrenders, spells, tips):
        doc = doc.join(part, "puuid", "left")
    chall_duration = base["duration"].select(F.struct("average", "q1", "median", "q3")).scalar()
    fill = {c: F.coalesce(F.col(c), _empty(doc, c)) for c in ("top_champions", "pings", "kda", "damage", "multiKills", "player_duration", "tips")}
    report = F.struct(
        F.col("username").alias("username"),
        F.col("tag").alias("tag"),
        F.struct(F.struct(fill["top_champions"].alias("topChampions")).alias("keyHighlights")).alias("keyHighlights"),
        fill["pings"].alias("pings"),
        fill["kda"].alias("kda"),
        fill["damage"].alias("damage"),
        fill["multiKills"].alias("multiKills"),
        F.struct(
            fill["player_duration"].alias("player_duration"),
            F.coalesce(F.col("chall_duration"), chall_duration).alias("chall_duration"),
        ).alias("gameDuration"),
        F.struct("playerStats", "challengerStats").alias("surrenders"),
        F.col("spells_pressed").alias("spells_pressed"),
        fill["tips"].alias("tips"),
    )
    out = doc.select("puuid", "username", "tag", RP.report_json(report).alias("report"))
    return stored(out, f"{root}/report_table"), highlights


def player_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Every player's whole comparison report as one JSON document.

    Steps: store one deduplicated participant table, which both the baselines
    and the player-side branches read; publish the five baselines from it and
    read them back from their files; build each section; write the
    advice-prompt table and one JSON document per player; return (puuid,
    username, tag, report) read back from the written table.

    ``output_root`` then holds ``baselines`` and ``report_documents``, a store that
    ``refresh_player_reports`` and ``requested_reports`` can go on with.
    """
    root = output_root or run_folder(spark, "player_reports")
    facts = shared_facts(spark, tables_dir, REPORT_FIELDS)
    base = write_all_baselines(spark, B.valid_rows(facts), f"{root}/baselines")
    reports, _ = report_parts(spark, tables_dir, PL.supported_rows(facts), base, root)
    write_documents(reports, f"{root}/report_documents")
    return reports


def requested_reports(
    spark: SparkSession, tables_dir: str, players: DataFrame, published_root: str | None = None, work_root: str | None = None
) -> DataFrame:
    """The reports (puuid, username, tag, report) of exactly the players in ``players``.

    They equal those of ``player_reports``: baselines are the ones published under
    ``published_root``, or else new ones of all stored games.  Only the players' own
    documents are written, into the store there, and their advice prompts under ``work_root``.
    """
    run = work_root or run_folder(spark, "requested_reports")
    if published_root is None:
        published_root = run
        facts = stored(B.baseline_facts(matches(spark, tables_dir)), f"{run}/baseline_facts")
        write_all_baselines(spark, facts, f"{run}/baselines")
    rows = PL.player_rows(matches(spark, tables_dir), REPORT_FIELDS, ["game_creation"])
    rows = stored(rows.join(players.select("puuid").distinct(), "puuid", "left_semi"), f"{run}/player_rows")
    base = read_all_baselines(spark, f"{published_root}/baselines")
    reports, _ = report_parts(spark, tables_dir, rows, base, run)
    replace_documents(reports, f"{published_root}/report_documents", run)
    return reports


def answer_report_requests(
    spark: SparkSession, tables_dir: str, requests: DataFrame, published_root: str | None = None, work_root: str | None = None
) -> DataFrame:
    """Answer requests by player name and tag: one row per request and account found.

    ``requests`` has ``game_name`` and ``tag_line``; equal requests are answered once.
    ``outcome`` is ``not_found`` (no such account), ``no_games`` (none in the ranked and
    draft queues) or ``reported``.  The players' reports, prompts and history files are
    written, nobody else's; ``history_lines`` counts a player's games in the files.
    """
    run = work_root or run_folder(spark, "report_requests")
    found = stored(find_accounts(requests, read_table(spark, tables_dir, "accounts")), f"{run}/requests")
    players = found.where("puuid IS NOT NULL").select("puuid").distinct()
    reports = requested_reports(spark, tables_dir, players, published_root, f"{run}/reports")
    lines = stored(FF.player_lines(matches(spark, tables_dir), players), f"{run}/history_lines")
    FF.write_player_histories(lines, f"{run}/histories")
    counts = lines.groupBy("puuid").agg(F.count("*").alias("history_lines"))
    known = F.col("puuid").isNotNull()
    outcome = F.when(~known, "not_found").when(F.col("report").isNull(), "no_games").otherwise("reported")
    return found.join(counts, "puuid", "left").join(reports, "puuid", "left").select(
        "game_name", "tag_line", "puuid", outcome.alias("outcome"),
        F.when(known, F.coalesce("history_lines", F.lit(0))).alias("history_lines"), "username", "tag", "report",
    )


def refresh_player_reports(
    spark: SparkSession, tables_dir: str, work_root: str | None = None, published_root: str | None = None
) -> DataFrame:
    """Land new matches and rebuild the reports of exactly the players who took part in them.

    ``published_root`` is the folder that a run of ``player_reports`` wrote: its
    baselines are used, and the affected players' documents are replaced in its store.
    Without it, baselines of the games stored before are published first and
    documents go to a store under ``work_root``.  A run under the same
    ``work_root`` goes on after the last landing whose reports were finished,
    so one that stopped halfway is made up for.
    """
    root = work_root or run_folder(spark, "refreshed_reports")
    run = run_folder(spark, "refresh")
    finished = _finished_batches(spark, f"{root}/finished")
    before, new = land_new_games(spark, tables_dir, root, finished)
    if published_root is None:
        facts = stored(B.baseline_facts(before), f"{run}/baseline_facts")
        base = write_all_baselines(spark, facts, f"{run}/baselines")
    else:
        base = read_all_baselines(spark, f"{published_root}/baselines")

    affected = PL.player_rows(new).select("puuid").distinct()
    new_ids = new.select(F.col("info.game_id").alias("game_id"), F.lit(True).alias("is_new"))
    games = before.unionByName(new.drop("batch_id"))
    rows = PL.player_rows(games, REPORT_FIELDS, ["game_creation"]).join(affected, "puuid", "left_semi")
    rows = stored(rows.join(new_ids, "game_id", "left"), f"{run}/player_rows")
    reports, highlights = report_parts(spark, tables_dir, rows, base, run)

    replace_documents(reports, f"{published_root or root}/report_documents", run)
    new.select("batch_id").distinct().write.mode("append").parquet(f"{root}/finished")
    counts = rows.groupBy("puuid").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("game_id"))).alias("new_games"),
        F.count_distinct("game_id").alias("games"),
    )
    found = highlights.groupBy("puuid").agg(F.count(F.lit(1)).alias("highlights"))
    return counts.join(found, "puuid", "left").fillna(0, "highlights").join(reports, "puuid").select(
        "puuid", "new_games", "games", "highlights", "username", "tag", "report"
    )


def _finished_batches(spark: SparkSession, path: str) -> int:
    """The last landing batch whose reports were rebuilt, or -1 before the first."""
    try:
        last = spark.read.schema("batch_id long").parquet(path).agg(F.max("batch_id")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return -1 if last is None else last
