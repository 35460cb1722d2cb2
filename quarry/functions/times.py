"""Time arithmetic on wall-clock (``timestamp_ntz``) values, independent of the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ntz: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` value, read as
    wall-clock time: built from its date, hour, minute and second parts, so no time
    zone (and no daylight-saving shift) of the session enters the result."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    day = F.unix_date(c.cast("date")).cast("bigint") * F.lit(_MICROS_PER_DAY)
    clock = F.hour(c).cast("bigint") * 3_600_000_000 + F.minute(c).cast("bigint") * 60_000_000
    seconds = F.date_format(c, "ssSSSSSS").cast("bigint")
    return day + clock + seconds
