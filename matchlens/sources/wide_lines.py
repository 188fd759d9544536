"""Legacy flat match lines: ';'-separated fields under a fixed positional layout.

``v1/`` files were written without the queue field (643 fields), ``v2/``
files with it (644).  Legacy fields are split without quoting; shards that this
library wrote are quoted and read back by ``read_match_shards``.  Empty text is null,
unparsable numbers are null and booleans are read leniently (trimmed,
case-insensitive ``true``/``false``, anything else null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens import catalog as C
from matchlens.functions import derived as D

ID_FIELDS = 10
TEAM_WIDTH = len(C.TEAM_FIELDS)
PARTICIPANT_WIDTH = len(C.PARTICIPANT_FIELDS)
LAYOUT_WIDTH = {"v1/": 643, "v2/": 644}


def header_width(has_queue: Column) -> Column:
    return F.when(has_queue, F.lit(6)).otherwise(F.lit(5))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line), ``has_queue`` and ``accepted`` (field count matches the layout)."""
    has_queue = F.col("shard").startswith("v2/")
    expected = F.when(F.col("shard").startswith("v1/"), F.lit(643)).when(has_queue, F.lit(644))
    fields = F.split(F.col("line"), ";", -1)
    return (
        lines.withColumn("fields", fields)
        .withColumn("has_queue", has_queue)
        .withColumn("accepted", F.coalesce(F.size("fields") == expected, F.lit(False)))
    )


def read_match_shards(spark: SparkSession, path: str) -> DataFrame:
    """The lines of exported match shards, split with their quoting, as ``split_lines`` gives them; with their ``corpus``.

    Quoted fields may span lines, so every file is read whole.
    """
    names = [f"f{i}" for i in range(LAYOUT_WIDTH["v2/"])]
    schema = T.StructType([*(T.StructField(n, T.StringType()) for n in names), T.StructField("corpus", T.StringType())])
    reader = spark.read.schema(schema).option("sep", ";").option("quote", '"').option("escape", '"').option("multiLine", True)
    return reader.csv(path).select(
        "corpus", F.array(*names).alias("fields"), F.lit(True).alias("has_queue"), F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("shard"), F.lit(None).cast("int").alias("line_no"),
    )


def _typed(text: Column, data_type: T.DataType) -> Column:
    value = F.nullif(text, F.lit(""))
    if isinstance(data_type, T.BooleanType):
        return D.parse_bool(value)
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def _field(i: Column | int) -> Column:
    return F.get(F.col("fields"), i if isinstance(i, Column) else F.lit(i))


def header_columns() -> list[Column]:
    """Typed header columns of a split line (queue_id null for v1)."""
    cols = []
    for i, (name, t) in enumerate(C.HEADER_FIELDS[:5]):
        value = _typed(_field(ID_FIELDS + i), t)
        cols.append((F.lower(value) if name == "platform_id" else value).alias(name))
    cols.append(F.when(F.col("has_queue"), _typed(_field(ID_FIELDS + 5), T.IntegerType())).alias("queue_id"))
    return cols


def _team_base(team: int) -> Column:
    return ID_FIELDS + header_width(F.col("has_queue")) + team * TEAM_WIDTH


def _participant_base(slot: int | Column) -> Column:
    return ID_FIELDS + header_width(F.col("has_queue")) + 2 * TEAM_WIDTH + slot * PARTICIPANT_WIDTH


def team_struct(team: int) -> Column:
    base = _team_base(team)
    vals = {name: _typed(_field(base + i), t) for i, (name, _, t) in enumerate(C.TEAM_FIELDS)}
    return F.struct(
        vals["team_id"].alias("team_id"),
        vals["win"].alias("win"),
        F.struct(
            F.struct(vals["towers"].alias("kills"), vals["first_tower"].alias("first")).alias("tower"),
            F.struct(vals["atakhan"].alias("first")).alias("atakhan"),
            F.struct(vals["barons"].alias("kills")).alias("baron"),
            F.struct(vals["dragons"].alias("kills")).alias("dragon"),
            F.struct(vals["grubs"].alias("kills")).alias("horde"),
            F.struct(vals["heralds"].alias("kills")).alias("rift_herald"),
        ).alias("objectives"),
    )


def participant_field(slot: int | Column, name: str) -> Column:
    index = [n for n, _ in C.PARTICIPANT_FIELDS].index(name)
    return _typed(_field(_participant_base(slot) + index), C.PARTICIPANT_TYPES[name])


def participant_array(names: list[str] | None = None) -> Column:
    """The ten participant blocks of a split line as an array of typed structs.

    The 61 field expressions are written once, inside a ``transform`` over the
    slot numbers, which keeps the generated code small.
    """
    names = names or [n for n, _ in C.PARTICIPANT_FIELDS]
    slots = F.sequence(F.lit(0), F.lit(9))
    return F.transform(slots, lambda s: F.struct(*[participant_field(s, n).alias(n) for n in names]))


def to_stored_matches(split: DataFrame) -> DataFrame:
    """Accepted lines as typed nested match documents (corpus as given, or from the shard's file name)."""
    info = F.struct(
        *header_columns(),
        F.array(team_struct(0), team_struct(1)).alias("teams"),
        participant_array().alias("participants"),
    )
    corpus = F.col("corpus") if "corpus" in split.columns else F.regexp_extract(F.col("shard"), r"^v\d+/([a-z]+)_", 1)
    return split.where("accepted").select(
        F.concat_ws("_", F.upper(_typed(_field(ID_FIELDS + 4), T.StringType())), _typed(_field(ID_FIELDS + 2), T.StringType())).alias("match_id"),
        F.nullif(corpus, F.lit("")).alias("corpus"),
        F.lit(None).cast("string").alias("seed_puuid"),
        F.lit(None).cast("timestamp").alias("collected_at"),
        F.transform(F.slice(F.col("fields"), 1, ID_FIELDS), lambda x: F.nullif(x, F.lit(""))).alias("participant_ids"),
        info.alias("info"),
        "shard",
        "line_no",
    )


BOOLEAN_POSITIONS_TEAM = [i for i, (_, _, t) in enumerate(C.TEAM_FIELDS) if isinstance(t, T.BooleanType)]
BOOLEAN_POSITIONS_PARTICIPANT = [i for i, (_, t) in enumerate(C.PARTICIPANT_FIELDS) if isinstance(t, T.BooleanType)]


def boolean_fields(split: DataFrame) -> Column:
    """Array of the 46 parsed boolean fields of a split line (per team 3, per participant 4)."""
    teams = [D.parse_bool(_field(_team_base(team) + i)) for team in range(2) for i in BOOLEAN_POSITIONS_TEAM]
    per_slot = F.transform(
        F.sequence(F.lit(0), F.lit(9)),
        lambda s: F.array(*[D.parse_bool(_field(_participant_base(s) + i)) for i in BOOLEAN_POSITIONS_PARTICIPANT]),
    )
    return F.concat(F.array(*teams), F.flatten(per_slot))
