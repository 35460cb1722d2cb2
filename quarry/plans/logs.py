"""Log event jobs over ``log_events`` (event_id, agent, received_at, headers, body).

A log line is the body decoded as UTF-8 (ill-formed bytes become U+FFFD) and
trimmed of characters up to U+0020 at both ends.  Its fields are split at runs of
spaces and counted from 0: time, level, service, request id, method, path, status,
latency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import UTF8_SEQUENCE_HEX, decode_utf8, fields_by_spaces, trim_control
from quarry.functions.times import epoch_micros
from quarry.operators.batches import tag_partitions
from quarry.operators.keyed import count_by_key, distinct_rows
from quarry.operators.ordering import top_k
from quarry.operators.sampling import key_hash_sample
from quarry.session import materialize
from quarry.sources.tables import read_table

LEVEL, SERVICE, STATUS, LATENCY = 1, 2, 6, 7

# The same decoding restated in DuckDB: each byte outside a well-formed sequence
# becomes U+FFFD (EF BF BD).
_UTF8_SEQ = UTF8_SEQUENCE_HEX
_MARKED = f"regexp_replace(hex(body), '({_UTF8_SEQ})|([0-9A-F][0-9A-F])', 'V\\1X\\2', 'g')"
_REPAIRED = f"replace(replace(regexp_replace({_MARKED}, 'VX[0-9A-F][0-9A-F]', 'EFBFBD', 'g'), 'V', ''), 'X', '')"

# DuckDB: every delivery with its decoded, trimmed line and the line's fields
# (split at runs of spaces; field i is f[i + 1]).
LOG_LINES_SQL = f"""
SELECT event_id, agent, received_at, line, string_split_regex(line, ' +') AS f
FROM (SELECT event_id, agent, received_at,
             regexp_replace(decode(unhex({_REPAIRED})), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line
      FROM log_events)
"""


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def log_line(body: Column | str = "body") -> Column:
    """The decoded, trimmed log line of an event body (NULL body gives NULL)."""
    return trim_control(decode_utf8(body))


def field(line: Column, i: int, strict: bool = False) -> Column:
    """Field ``i`` of a line split at runs of spaces; NULL when missing, or an error
    when ``strict``."""
    fields = fields_by_spaces(line)
    if not strict:
        return F.get(fields, i)
    return F.when(
        F.size(fields) > i, F.get(fields, i)
    ).otherwise(F.raise_error(F.concat(F.lit(f"log line has no field {i}: "), line)))


def log_events_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per agent (NULL is one group), as a distributed table."""
    return count_by_key(log_events(spark, data_dir).select("agent"), "agent")


LOG_EVENTS_PER_AGENT_SQL = "SELECT agent, count(*)::BIGINT AS n FROM log_events GROUP BY agent"


def log_bytes_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body bytes per agent, every delivery counted, with partial sums before the shuffle."""
    ev = log_events(spark, data_dir)
    return ev.groupBy("agent").agg(F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).cast("bigint").alias("n_bytes"))


LOG_BYTES_BY_AGENT_SQL = """
SELECT agent, sum(coalesce(octet_length(body), 0))::BIGINT AS n_bytes FROM log_events GROUP BY agent
"""


def log_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies removed; redeliveries with another received_at stay."""
    return distinct_rows(log_events(spark, data_dir).select("event_id", "agent", "received_at", "headers", "body"))


LOG_EVENT_DEDUP_SQL = "SELECT DISTINCT event_id, agent, received_at, headers, body FROM log_events"


def log_first_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` deliveries by event id, then arrival, then agent."""
    ev = log_events(spark, data_dir).select("event_id", "agent", "received_at")
    return top_k(ev, [F.col("event_id").asc(), F.col("received_at").asc(), F.col("agent").asc()], n)


LOG_FIRST_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY event_id, received_at, agent)::BIGINT AS pos, event_id, agent, received_at
FROM log_events ORDER BY pos LIMIT 20
"""


def log_status_field(spark: SparkSession, data_dir: str, i: int = STATUS, strict: bool = False) -> DataFrame:
    """Field ``i`` (default: the HTTP status) of every delivery's line."""
    ev = log_events(spark, data_dir)
    return ev.select("event_id", "received_at", field(log_line(), i, strict).alias("status"))


LOG_STATUS_FIELD_SQL = f"SELECT event_id, received_at, f[7] AS status FROM ({LOG_LINES_SQL})"


def log_latency_cast(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Latency field ``<digits>ms`` as a bigint; anything else NULL (or an error when strict)."""
    ev = log_events(spark, data_dir)
    raw = field(log_line(), LATENCY)
    digits = F.regexp_extract(raw, r"\A([0-9]+)ms\z", 1)
    value = F.when(raw.rlike(r"\A[0-9]+ms\z"), digits.try_cast("bigint"))
    if strict:
        value = F.when(value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("latency is not <digits>ms: "), F.coalesce(raw, F.lit("<missing>"))))
        )
    return ev.select("event_id", "received_at", value.alias("latency_ms"))


LOG_LATENCY_CAST_SQL = f"""
SELECT event_id, received_at,
       CASE WHEN regexp_matches(f[8], '^[0-9]+ms$') THEN try_cast(regexp_extract(f[8], '^([0-9]+)ms$', 1) AS BIGINT)
       END AS latency_ms
FROM ({LOG_LINES_SQL})
"""


def log_status_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per (service, status) parsed from the lines."""
    ev = log_events(spark, data_dir)
    line = log_line()
    parsed = ev.select("event_id", field(line, SERVICE).alias("service"), field(line, STATUS).alias("status"))
    per_event = parsed.distinct()  # one row per (service, status, event) before counting
    return per_event.groupBy("service", "status").agg(F.count("event_id").alias("n_events"))


LOG_STATUS_BY_SERVICE_SQL = f"""
SELECT f[3] AS service, f[7] AS status, count(DISTINCT event_id)::BIGINT AS n_events
FROM ({LOG_LINES_SQL}) GROUP BY 1, 2
"""


def log_error_share_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: distinct events, those logged at level ERROR, and their share."""
    ev = log_events(spark, data_dir)
    is_error = F.upper(field(log_line(), LEVEL)) == "ERROR"
    per_event = ev.groupBy("agent", "event_id").agg(F.max(F.coalesce(is_error, F.lit(False))).alias("_err"))
    g = per_event.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum(F.col("_err").cast("bigint")).alias("n_error")
    )
    return g.select("agent", "n_events", "n_error", (F.col("n_error") / F.col("n_events")).alias("error_share"))


LOG_ERROR_SHARE_BY_AGENT_SQL = f"""
WITH e AS (SELECT agent, event_id, bool_or(coalesce(upper(f[2]) = 'ERROR', false)) AS err
           FROM ({LOG_LINES_SQL}) GROUP BY agent, event_id)
SELECT agent, count(*)::BIGINT AS n_events, sum(err::INT)::BIGINT AS n_error,
       sum(err::INT)::DOUBLE / count(*) AS error_share
FROM e GROUP BY agent
"""


def log_event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """About ``fraction`` of the events by an MD5 hash of ``seed:event_id``; every
    delivery of a kept event is kept, however the data is partitioned."""
    ev = log_events(spark, data_dir).select("event_id", "agent", "received_at")
    return key_hash_sample(ev, "event_id", fraction, seed)


LOG_EVENT_SAMPLE_SQL = """
SELECT event_id, agent, received_at FROM log_events
WHERE ('0x' || substr(md5('1:' || event_id::VARCHAR), 1, 8))::BIGINT < 2147483648
"""


def log_partition_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery tagged with the index of the partition that processed it."""
    ev = log_events(spark, data_dir).select("event_id", "agent", "received_at")
    return tag_partitions(ev)


def event_time_ms(headers: Column | str = "headers") -> Column:
    """Event time from the ``timestamp`` header: epoch milliseconds as integer text,
    NULL when missing or not an integer."""
    h = F.col(headers) if isinstance(headers, str) else headers
    value = F.get(F.filter(h, lambda kv: kv["key"] == "timestamp"), 0)["value"]
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))


def log_event_lateness(spark: SparkSession, data_dir: str, threshold_s: float = 300.0) -> DataFrame:
    """Per agent: events (each at its earliest arrival), those without a usable event
    time, those arriving more than ``threshold_s`` after their event time, and the
    largest delay in seconds."""
    ev = log_events(spark, data_dir).select("event_id", "agent", "received_at", event_time_ms().alias("ms"))
    first = ev.groupBy("event_id").agg(
        F.min_by(F.struct("agent", "received_at", "ms"), "received_at").alias("_f")
    ).select("_f.agent", "_f.received_at", "_f.ms")
    recv_us = epoch_micros("received_at")
    delay = (recv_us - F.col("ms") * 1000) / F.lit(1e6)
    per = first.select("agent", F.col("ms").isNull().alias("_none"), delay.alias("_delay"))
    return per.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("_none").cast("bigint")).alias("n_no_time"),
        F.sum(F.when(F.col("_delay") > threshold_s, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max("_delay").alias("max_delay_s"),
    )


LOG_EVENT_LATENESS_SQL = """
WITH e AS (
  SELECT event_id, agent, received_at,
         (SELECT CASE WHEN regexp_matches(x.value, '^-?[0-9]+$') THEN try_cast(x.value AS BIGINT) END
          FROM (SELECT unnest(list_filter(headers, lambda h: h.key = 'timestamp')) AS x) LIMIT 1) AS ms
  FROM log_events),
f AS (SELECT event_id, arg_min_null(agent, received_at) AS agent, min(received_at) AS received_at,
             arg_min_null(ms, received_at) AS ms FROM e GROUP BY event_id),
d AS (SELECT agent, ms IS NULL AS none,
             (epoch_us(received_at) - ms * 1000) / 1e6 AS delay FROM f)
SELECT agent, count(*)::BIGINT AS n_events, sum(none::INT)::BIGINT AS n_no_time,
       sum(CASE WHEN delay > 300 THEN 1 ELSE 0 END)::BIGINT AS n_late, max(delay)::DOUBLE AS max_delay_s
FROM d GROUP BY agent
"""


def log_events_layout(spark: SparkSession, data_dir: str, n: int = 16, m: int = 4) -> DataFrame:
    """Rows per partition of the log deliveries after hash-partitioning them by agent
    into ``n`` partitions, and after merging those into at most ``m`` without a
    shuffle: the layout a writer would produce, to check balance before writing."""
    from quarry.operators.layout import repartition_by, shrink

    ev = log_events(spark, data_dir).select("agent")
    by_agent = repartition_by(ev, n, ["agent"])
    steps = [("repartition", by_agent), ("coalesce", shrink(by_agent, m))]
    counted = [
        df.groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("agent").alias("n_agents"))
        .withColumn("step", F.lit(step))
        for step, df in steps
    ]
    return counted[0].unionByName(counted[1]).select("step", "partition_id", "n_rows", "n_agents")


def log_latency_percentiles_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with a latency per service, with their approximate median and 99th percentile.

    The estimates are latencies of the group whose rank is off by at most 0.01 % of its size.
    """
    line = log_line()
    latency = F.regexp_extract(field(line, LATENCY), r"\A([0-9]+)ms\z", 1).try_cast("bigint")
    parsed = log_events(spark, data_dir).select(field(line, SERVICE).alias("service"), latency.alias("ms"))
    estimates = F.percentile_approx("ms", [0.5, 0.99], 10_000)
    grouped = parsed.groupBy("service").agg(F.count("ms").alias("n_latencies"), estimates.alias("p"))
    return grouped.select("service", "n_latencies", F.get("p", 0).alias("p50_ms"), F.get("p", 1).alias("p99_ms"))


def outage_periods(errors: DataFrame, gap_s: int = 300, stretch_s: int = 3600) -> DataFrame:
    """Periods in which errors (service, at, event_id) follow each other at most ``gap_s`` apart.

    Time is cut into stretches that are searched on their own, so a busy service spreads over
    tasks.  What a stretch passes on is its periods, few however many errors they hold, and
    those that continue across a border are joined.  Returns ``service``, ``started_at``,
    ``ended_at`` and ``n_events`` (distinct); a NULL service is one service.
    """
    gap = F.expr(f"interval {gap_s} seconds")
    stretch = F.floor(epoch_micros("at") / F.lit(stretch_s * 1_000_000)).alias("stretch")
    times = errors.select("service", "at", "event_id", stretch).distinct()

    def starts(order: Window, begin: str, end_before: Column) -> Column:
        """The latest period start up to each row."""
        new = F.when(end_before.isNull() | (F.col(begin) > end_before + gap), F.col(begin))
        return F.last(new, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))

    inside = Window.partitionBy("service", "stretch").orderBy("at")
    placed = times.withColumn("before", F.lag("at").over(inside))
    placed = materialize(placed.withColumn("part", starts(inside, "at", F.col("before"))).drop("before"), "outage_errors")
    parts = placed.groupBy("service", "part").agg(F.max("at").alias("part_end"))
    along = Window.partitionBy("service").orderBy("part")
    whole = parts.withColumn("before", F.lag("part_end").over(along)).withColumn("started_at", starts(along, "part", F.col("before")))
    periods = whole.select(F.col("service").alias("of"), F.col("part").alias("of_part"), "started_at")
    same = F.col("service").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
    joined = placed.join(periods, same)
    per_event = joined.groupBy("service", "started_at", "event_id").agg(F.max("at").alias("at"))
    return per_event.groupBy("service", "started_at").agg(F.max("at").alias("ended_at"), F.count("event_id").alias("n_events"))


def log_outage_periods(spark: SparkSession, data_dir: str, gap_s: int = 300) -> DataFrame:
    """Periods in which a service kept answering with server errors (status 5xx)."""
    line = log_line()
    time = field(line, 0)
    written = time.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z")
    at = F.when(written, F.rtrim(time, F.lit("Z")).try_cast("timestamp_ntz"))
    parsed = log_events(spark, data_dir).select(
        field(line, SERVICE).alias("service"), at.alias("at"), "event_id", field(line, STATUS).alias("status")
    )
    errors = parsed.where(F.col("status").rlike(r"\A5[0-9]{2}\z") & F.col("at").isNotNull())
    return outage_periods(errors.select("service", "at", "event_id"), gap_s)


LOG_OUTAGE_PERIODS_SQL = f"""
WITH e AS (SELECT DISTINCT f[3] AS service, event_id, try_cast(f[1][:-2] AS TIMESTAMP) AS t FROM ({LOG_LINES_SQL})
           WHERE regexp_full_match(f[7], '5[0-9][0-9]')
             AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z')),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY service ORDER BY t) > INTERVAL 300 SECOND, true) AS new FROM e WHERE t IS NOT NULL),
p AS (SELECT *, sum(new::INT) OVER (PARTITION BY service ORDER BY t ROWS UNBOUNDED PRECEDING) AS period FROM b)
SELECT service, min(t) AS started_at, max(t) AS ended_at, count(DISTINCT event_id)::BIGINT AS n_events
FROM p GROUP BY service, period
"""
