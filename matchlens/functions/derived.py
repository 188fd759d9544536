"""Derived per-row columns: kda, ping totals, per-minute rates, game-length classes.

Rates and percentages are computed in exact integer arithmetic and rounded
half up, so that equal games always give equal statistics whatever the
engine's floating-point path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens import catalog as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kda(kills: str | Column = "kills", deaths: str | Column = "deaths", assists: str | Column = "assists") -> Column:
    """(kills + assists) / deaths, or kills + assists when deaths is 0; unrounded, null if any input is null."""
    k, d, a = col(kills), col(deaths), col(assists)
    ka = (k + a).cast("double")
    return F.when(d == 0, ka).otherwise(F.try_divide(ka, d.cast("double")))


def total_pings(prefix: str = "") -> Column:
    """Sum of the twelve ping counters as BIGINT; null when any of them is null."""
    return reduce(lambda x, y: x + y, [F.col(prefix + p).cast("long") for p in C.PING_FIELDS])


def per_minute_fixed(counter: str | Column, duration: str | Column = "game_duration") -> Column:
    """counter / (duration / 60) times 1000, rounded half up, as BIGINT; null when duration is 0."""
    c, d = col(counter).cast("long"), col(duration).cast("long")
    return F.when(d > 0, _half_up_ratio(c * 60 * C.RATE_SCALE, d))


def _half_up_ratio(num: Column, den: Column) -> Column:
    """round_half_up(num / den) for non-negative BIGINT num and positive den."""
    two_num_plus_den = num * 2 + den
    two_den = den * 2
    return ((two_num_plus_den - F.pmod(two_num_plus_den, two_den)) / two_den).cast("long")


def per_minute(counter: str | Column, duration: str | Column = "game_duration") -> Column:
    """The per-minute rate as a double with 3 decimal places."""
    return per_minute_fixed(counter, duration) / F.lit(float(C.RATE_SCALE))


def pct_half_up(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den x 100, rounded half up to ``places`` decimals exactly; null when den is 0 or null."""
    n, d = col(num).cast("long"), col(den).cast("long")
    factor = 10 ** (places + 2)
    return F.when(d > 0, _half_up_ratio(n * factor, d) / F.lit(float(10**places)))


def minutes_fixed(duration: str | Column = "game_duration") -> Column:
    """Game length in minutes times 1000, rounded half up (3 places)."""
    d = col(duration).cast("long")
    return F.when(d.isNotNull(), _half_up_ratio(d * C.RATE_SCALE, F.lit(60).cast("long")))


def surrender_minute(duration: str | Column = "game_duration") -> Column:
    """Whole minute of play: floor(duration / 60) as BIGINT."""
    return F.floor(col(duration) / F.lit(60)).cast("long")


def is_early(duration: str | Column = "game_duration") -> Column:
    """True when 1 <= duration < 1200 seconds."""
    d = col(duration)
    return (d >= 1) & (d < C.LATE_SURRENDER_SECONDS)


def bucket_start(duration: str | Column = "game_duration") -> Column:
    """Lower bound, in minutes, of the half-open five-minute length bucket."""
    return (F.floor(col(duration) / F.lit(300)) * 5).cast("int")


def bucket_label(start: str | Column = "bucket_start") -> Column:
    """Text label of a bucket, like ``[15 - 20]``; sort by the numeric start, never by this."""
    s = col(start)
    return F.format_string("[%d - %d]", s, s + 5)


def champion_slug(name: str | Column = "champion_name") -> Column:
    """Champion page key: spaces, dots and ASCII apostrophes removed, case kept."""
    return F.regexp_replace(col(name), "[ .']", "")


def lane_label(position: str | Column = "position", support: str = "support") -> Column:
    """Report lane: the position lower-cased, with ``support`` for UTILITY."""
    p = col(position)
    if support.isupper():
        return F.when(p == "UTILITY", F.lit(support)).otherwise(p)
    return F.when(p == "UTILITY", F.lit(support)).otherwise(F.lower(p))


def parse_bool(text: str | Column) -> Column:
    """Text boolean: trimmed, case-insensitive ``true``/``false``; anything else is null."""
    t = F.lower(F.regexp_replace(col(text), r"^\s+|\s+$", ""))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def valid_position(position: str | Column = "individual_position") -> Column:
    p = col(position)
    return p.isNotNull() & (p != C.INVALID_POSITION)


def any_true(array: str | Column) -> Column:
    """True when some element of a boolean array is true; nulls ignored; false for empty or null arrays."""
    return F.coalesce(F.exists(col(array), lambda x: F.coalesce(x, F.lit(False))), F.lit(False))
