"""As-of joins: the last event before a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.times import epoch_micros


def latest_before(points: DataFrame, events: DataFrame, window_s: int, stretch_s: int = 3600) -> DataFrame:
    """For each different point (key, at), the last event (key, at, id) of its key up to ``at``.

    Events more than ``window_s`` seconds before the point don't count; both limits are
    included, and the greatest id decides between events of one time.  Points without such an
    event, and NULL keys or times, give no row.  Returns ``key``, ``at``, ``event_at``, ``id``.

    Time is cut into stretches that are searched on their own, so a busy key spreads over
    tasks.  Each stretch starts with the last event of those before it, found from one row a
    stretch.
    """
    asked = points.select("key", "at").distinct().withColumn("id", F.lit(None).cast(events.schema["id"].dataType))
    given = events.select("key", "at", "id").distinct()
    rows = asked.withColumn("asked", F.lit(True)).unionByName(given.withColumn("asked", F.lit(False)))
    rows = rows.where("key is not null and at is not null")
    rows = rows.withColumn("stretch", F.floor(epoch_micros("at") / F.lit(stretch_s * 1_000_000)))

    event = F.when(~F.col("asked"), F.struct(F.col("at").alias("event_at"), "id"))
    ends = rows.groupBy("key", "stretch").agg(F.max(event).alias("end"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.withColumn("end", F.last("end", ignorenulls=True).over(earlier)).where("end is not null")
    carried = before.select("key", F.col("end.event_at").alias("at"), "end.id", F.lit(False).alias("asked"), "stretch")

    so_far = Window.partitionBy("key", "stretch").orderBy("at", "asked", "id").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(carried).withColumn("found", F.last(event, ignorenulls=True).over(so_far)).where("asked")
    near = F.col("found.event_at") >= F.col("at") - F.make_dt_interval(secs=F.lit(window_s))
    return found.where(near).select("key", "at", "found.event_at", "found.id")
