"""Field and metric catalogues.

Every schema in the package (stored documents, service payloads, flat text
layouts) is generated from these lists, so the field order lives in one place.
Names are the match service's field names in snake case; ``camel`` gives the
service's own spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT, LONG, STR, BOOL = T.IntegerType(), T.LongType(), T.StringType(), T.BooleanType()

# Header fields of a match, in flat-file order.  queue_id is absent from the
# older 643-field layout.
HEADER_FIELDS: list[tuple[str, T.DataType]] = [
    ("game_creation", LONG),
    ("game_duration", INT),
    ("game_id", LONG),
    ("game_version", STR),
    ("platform_id", STR),
    ("queue_id", INT),
]

# The nine flat fields of one team, in flat-file order: (flat name, path under a team entry).
TEAM_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("team_id", "team_id", INT),
    ("win", "win", BOOL),
    ("towers", "objectives.tower.kills", INT),
    ("first_tower", "objectives.tower.first", BOOL),
    ("atakhan", "objectives.atakhan.first", BOOL),
    ("barons", "objectives.baron.kills", INT),
    ("dragons", "objectives.dragon.kills", INT),
    ("grubs", "objectives.horde.kills", INT),
    ("heralds", "objectives.rift_herald.kills", INT),
]

# The 61 participant fields, in document and flat-file order.
PARTICIPANT_FIELDS: list[tuple[str, T.DataType]] = [
    ("puuid", STR),
    ("riot_id_game_name", STR),
    ("riot_id_tagline", STR),
    ("summoner_id", STR),
    ("summoner_level", INT),
    ("team_id", INT),
    ("participant_id", INT),
    ("win", BOOL),
    ("all_in_pings", INT),
    ("assist_me_pings", INT),
    ("command_pings", INT),
    ("enemy_missing_pings", INT),
    ("enemy_vision_pings", INT),
    ("hold_pings", INT),
    ("get_back_pings", INT),
    ("need_vision_pings", INT),
    ("on_my_way_pings", INT),
    ("push_pings", INT),
    ("basic_pings", INT),
    ("vision_cleared_pings", INT),
    ("champ_experience", INT),
    ("champ_level", INT),
    ("champion_id", INT),
    ("champion_name", STR),
    ("kills", INT),
    ("deaths", INT),
    ("assists", INT),
    ("individual_position", STR),
    ("lane", STR),
    ("neutral_minions_killed", INT),
    ("damage_dealt_to_buildings", INT),
    ("damage_dealt_to_objectives", INT),
    ("damage_dealt_to_turrets", INT),
    ("turret_kills", INT),
    ("inhibitor_kills", INT),
    ("wards_placed", INT),
    ("wards_killed", INT),
    ("vision_wards_bought_in_game", INT),
    ("vision_score", INT),
    ("team_early_surrendered", BOOL),
    ("game_ended_in_surrender", BOOL),
    ("game_ended_in_early_surrender", BOOL),
    ("double_kills", INT),
    ("triple_kills", INT),
    ("quadra_kills", INT),
    ("penta_kills", INT),
    ("spell1_casts", INT),
    ("spell2_casts", INT),
    ("spell3_casts", INT),
    ("spell4_casts", INT),
    ("summoner1_id", INT),
    ("summoner2_id", INT),
    ("summoner1_casts", INT),
    ("summoner2_casts", INT),
    ("physical_damage_dealt_to_champions", INT),
    ("magic_damage_dealt_to_champions", INT),
    ("total_damage_dealt_to_champions", INT),
    ("dragon_kills", INT),
    ("total_ally_jungle_minions_killed", INT),
    ("total_enemy_jungle_minions_killed", INT),
    ("total_minions_killed", INT),
]
PARTICIPANT_TYPES = dict(PARTICIPANT_FIELDS)

# The twelve ping counters, in field order.
PING_FIELDS = [name for name, _ in PARTICIPANT_FIELDS if name.endswith("_pings")]

MULTI_KILL_FIELDS = ["double_kills", "triple_kills", "quadra_kills", "penta_kills"]
SPELL_FIELDS = ["spell1_casts", "spell2_casts", "spell3_casts", "spell4_casts"]
SUMMONER_CAST_FIELDS = ["summoner1_casts", "summoner2_casts"]

POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
INVALID_POSITION = "Invalid"
RANKED_SOLO_QUEUE = 420
DRAFT_QUEUE = 400
SUPPORTED_QUEUES = (RANKED_SOLO_QUEUE, DRAFT_QUEUE)
SEASON_START_MS = 1736409600000  # 2025-01-09 08:00 UTC
MIN_STUDY_SECONDS = 900  # games shorter than 15 minutes are left out of baselines
LATE_SURRENDER_SECONDS = 1200  # surrenders from minute 20 on are "late"
GLOBAL_CHAMPION = "GLOBAL"

# Routing regions of the regional match service and the platforms each serves.
ROUTING_REGIONS = {
    "americas": ["na1", "br1", "la1", "la2"],
    "europe": ["euw1", "eun1", "tr1", "ru"],
    "asia": ["kr", "jp1"],
    "sea": ["oc1", "ph2", "sg2", "th2", "tw2", "vn2"],
}
DEFAULT_REGION = "europe"


def camel(name: str) -> str:
    """Service spelling of a snake-case field name: ``spell1_casts`` -> ``spell1Casts``."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


# --- metric catalogue -------------------------------------------------------
# A metric is profiled on a fixed-point integer: the value times ``scale``,
# rounded half up, so means and quartiles round exactly (see functions.profile).

PER_GAME_METRICS: list[tuple[str, str | None]] = [
    # (metric name, participant field; None for derived kda)
    ("kills", "kills"),
    ("deaths", "deaths"),
    ("assists", "assists"),
    ("kda", None),
    ("physicalDamageDealtToChampions", "physical_damage_dealt_to_champions"),
    ("magicDamageDealtToChampions", "magic_damage_dealt_to_champions"),
    ("totalDamageDealtToChampions", "total_damage_dealt_to_champions"),
    ("wardsPlaced", "wards_placed"),
    ("wardsKilled", "wards_killed"),
    ("visionWardsBoughtInGame", "vision_wards_bought_in_game"),
    ("visionScore", "vision_score"),
]

PER_MINUTE_SUFFIX = "PerMins"
# Counters turned into per-minute rates; "total_pings" is the derived ping sum.
PER_MINUTE_SOURCES: list[str] = [
    "physical_damage_dealt_to_champions",
    "magic_damage_dealt_to_champions",
    "total_damage_dealt_to_champions",
    "damage_dealt_to_turrets",
    "damage_dealt_to_objectives",
    *PING_FIELDS,
    "total_pings",
]
PER_MINUTE_METRICS = [camel(src) + PER_MINUTE_SUFFIX for src in PER_MINUTE_SOURCES]
BASELINE_METRICS = [m for m, _ in PER_GAME_METRICS] + PER_MINUTE_METRICS
PLAYER_METRICS = [m for m in BASELINE_METRICS if m != "totalPingsPerMins"]

#: Metrics of a fight, which say something about a player in any position.
COMBAT_METRICS = ["kda", "kills", "deaths", "assists"]

KDA_SCALE = 1_000_000_000
RATE_SCALE = 1_000

# Fields every metric needs from a participant entry.
METRIC_INPUT_FIELDS = sorted(
    {f for _, f in PER_GAME_METRICS if f}
    | {"kills", "deaths", "assists"}
    | {s for s in PER_MINUTE_SOURCES if s != "total_pings"}
    | set(PING_FIELDS)
)



def metric_fields(metrics: list[str]) -> list[str]:
    """The participant fields that the given metrics are computed from."""
    sources = {m: [f] if f else ["kills", "deaths", "assists"] for m, f in PER_GAME_METRICS}
    sources |= {m: PING_FIELDS if s == "total_pings" else [s] for m, s in zip(PER_MINUTE_METRICS, PER_MINUTE_SOURCES)}
    return sorted({field for m in metrics for field in sources[m]})


# Report sections and the metrics each one shows.
PING_REPORT_METRICS = ["totalPings"] + [camel(p) + PER_MINUTE_SUFFIX for p in PING_FIELDS]
KDA_REPORT_METRICS = ["kda", "kills", "deaths", "assists"]
# Per-minute damage metrics and their names in the report.
DAMAGE_REPORT_NAMES = {
    "damageDealtToObjectivesPerMins": "damageDealtToObjectives",
    "damageDealtToTurretsPerMins": "damageDealtToTowers",
    "magicDamageDealtToChampionsPerMins": "magicalDamageToChampions",
    "physicalDamageDealtToChampionsPerMins": "physicalDamageToChampions",
    "totalDamageDealtToChampionsPerMins": "totalDamageToChampions",
}

OBJECTIVE_MEASURES = ["towers", "first_tower", "atakhan", "barons", "dragons", "grubs", "heralds"]
OBJECTIVE_COUNTS = ["towers", "barons", "dragons", "grubs", "heralds"]


def participant_struct_type(camel_case: bool = False) -> T.StructType:
    return T.StructType(
        [T.StructField(camel(n) if camel_case else n, t) for n, t in PARTICIPANT_FIELDS]
    )


def team_struct_type(camel_case: bool = False) -> T.StructType:
    c = camel if camel_case else (lambda s: s)
    kills = T.StructType([T.StructField("kills", INT)])
    objectives = T.StructType(
        [
            T.StructField("tower", T.StructType([T.StructField("kills", INT), T.StructField("first", BOOL)])),
            T.StructField("atakhan", T.StructType([T.StructField("first", BOOL)])),
            T.StructField("baron", kills),
            T.StructField("dragon", kills),
            T.StructField("horde", kills),
            T.StructField(c("rift_herald"), kills),
        ]
    )
    return T.StructType(
        [T.StructField(c("team_id"), INT), T.StructField("win", BOOL), T.StructField("objectives", objectives)]
    )


def info_struct_type(camel_case: bool = False) -> T.StructType:
    c = camel if camel_case else (lambda s: s)
    return T.StructType(
        [T.StructField(c(n), t) for n, t in HEADER_FIELDS]
        + [
            T.StructField("teams", T.ArrayType(team_struct_type(camel_case))),
            T.StructField("participants", T.ArrayType(participant_struct_type(camel_case))),
        ]
    )


# Schema of the stored match table.
MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", STR),
        T.StructField("corpus", STR),
        T.StructField("seed_puuid", STR),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("participant_ids", T.ArrayType(STR)),
        T.StructField("info", info_struct_type()),
    ]
)

# Schema of a match document as the match service sends it (fields the jobs use).
PAYLOAD_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType([T.StructField("matchId", STR), T.StructField("participants", T.ArrayType(STR))]),
        ),
        T.StructField("info", info_struct_type(camel_case=True)),
    ]
)
