"""Zone-independent time functions.

Publication times arrive as ISO text with an offset; they are stored as
zone-less UTC timestamps.  Nothing here reads the session time zone: wall
times are built with ``try_make_timestamp_ntz`` and shifted by whole seconds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss then Z, +HHMM, -HHMM, +HH:MM or -HH:MM.
PUB_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(Z|([+-])([0-9]{2}):?([0-9]{2}))$"
)

SECONDS_PER_DAY = 86400.0


def parse_offset_time(text: Column) -> Column:
    """ISO time with offset → zone-less UTC timestamp, NULL when not accepted.

    The wall time must name a real calendar instant (2020-02-30, hour 24 or
    second 60 give NULL); offset hours run to 23 and minutes to 59.  A missing offset,
    fractional seconds or any other form gives NULL.  Once the pattern
    matches, every field sits at a fixed position, so the parts are cut with
    ``substr`` instead of one regular expression per part.
    """
    ok = text.rlike(PUB_DATE_PATTERN)

    def part(pos: int, length: int) -> Column:
        return F.substr(text, F.lit(pos), F.lit(length)).cast("int")

    wall = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                    part(12, 2), part(15, 2), part(18, 2))
    zulu = F.substr(text, F.lit(20), F.lit(1)) == "Z"
    sign = F.when(F.substr(text, F.lit(20), F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = part(21, 2)
    off_m = F.right(text, F.lit(2)).cast("int")
    offset_ok = zulu | ((off_h <= 23) & (off_m <= 59))
    offset_s = F.when(zulu, F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60))
    utc = F.timestamp_add("SECOND", -offset_s, wall)
    # make_timestamp reads second 60 as the next minute; a real instant has 0-59.
    return F.when(ok & offset_ok & (part(1, 4) >= 1) & (part(18, 2) <= 59), utc)


def lag_days(day: Column, loaded_at: Column) -> Column:
    """Days, as a real number, from the start of ``day`` to ``loaded_at``."""
    # Read off the clock instead of subtracted, which would go through the session's time zone.
    clock = (F.hour(loaded_at) * 60 + F.minute(loaded_at)).cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), loaded_at) * 1_000_000).cast("long")
    days = F.datediff(loaded_at.cast("date"), day).cast("long")
    return (days * SECONDS_PER_DAY * 1_000_000 + clock) / F.lit(SECONDS_PER_DAY * 1e6)


def wall_time(value: datetime) -> Column:
    """A zone-less timestamp literal that means the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
