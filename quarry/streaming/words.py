"""Word counting over a stream of text lines.

Intervals are 5-second arrival buckets (``batch_start``: arrival time floored to a
multiple of 5 s since 1970-01-01).  Per-interval results are computed inside each
micro-batch and stored under the micro-batch id, so a replayed micro-batch
replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.text import split_words
from quarry.streaming.sinks import write_batch


def interval_start(ts: Column | str, seconds: int = 5) -> Column:
    """The start of the ``seconds``-long interval holding ``ts`` (aligned to the epoch)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, f"{seconds} seconds")["start"]


def interval_words(lines: DataFrame, ts: str = "arrival_ts", line: str = "line") -> DataFrame:
    """``(batch_start, word)`` for every word occurrence."""
    return lines.select(interval_start(ts).alias("batch_start"), F.explode(split_words(line)).alias("word"))


def interval_word_counts(lines: DataFrame) -> DataFrame:
    """``(batch_start, word, n)`` of the given lines."""
    return interval_words(lines).groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def per_batch_table(compute: Callable[[DataFrame], DataFrame], table: str):
    """A ``foreachBatch`` function storing ``compute(batch)`` under the batch id."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(compute(batch), table, batch_id)

    return run


def running_totals_writer(table: str):
    """A ``foreachBatch`` function for a complete-mode aggregation: each trigger's
    full result replaces the stored totals (idempotent on replay)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return run


WORD_STATE_SCHEMA = "total long, last_start timestamp_ntz"
WORD_STATE_OUTPUT = "word string, n long, last_batch_start timestamp_ntz"


def _update_word_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total, last = state.get if state.exists else (0, None)
    for pdf in batches:
        total += len(pdf)
        newest = pdf["batch_start"].max()
        if last is None or (newest is not None and newest > last):
            last = newest
    state.update((int(total), last))
    yield pd.DataFrame({"word": [key[0]], "n": [int(total)], "last_batch_start": [last]})


def word_state(lines: DataFrame) -> DataFrame:
    """Keyed running state per word: previous total (0 if none) plus the current
    micro-batch's occurrences, and the latest interval holding the word.

    The fold (add the counts, keep the latest interval) is a built-in streaming
    aggregation, so the state store keeps it on the JVM side with partial
    aggregation per micro-batch.  Run in ``update`` mode it emits, per micro-batch,
    only the words whose state changed.
    """
    return interval_words(lines).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.max("batch_start").alias("last_batch_start")
    )


def word_state_fold(lines: DataFrame) -> DataFrame:
    """The same state as :func:`word_state`, kept by a user fold in Python
    (``applyInPandasWithState``): the general form for state that no built-in
    aggregate can express.  Emits only the words whose state changed."""
    return interval_words(lines).groupBy("word").applyInPandasWithState(
        _update_word_state, WORD_STATE_OUTPUT, WORD_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def closed_interval_word_counts(lines: DataFrame, delay: str = "2 minutes", ts: str = "arrival_ts") -> DataFrame:
    """Per-interval word counts for a live stream, emitted once per interval when it
    is complete.

    The watermark trails the newest arrival time by ``delay``; in ``append`` mode an
    interval's counts are emitted once the watermark passes its end, and its state
    is then dropped, so state stays bounded by the open intervals.  Rows arriving
    later than ``delay`` behind the newest row are not counted, and the last
    intervals of a stream are emitted only when newer rows move the watermark.
    """
    # Watermarks need an instant: the wall-clock arrival time is read in the session
    # time zone and the interval start is turned back into wall-clock time.
    stamped = lines.withColumn("_at", F.col(ts).cast("timestamp")).withWatermark("_at", delay)
    words = stamped.select(F.window("_at", "5 seconds").alias("w"), F.explode(split_words("line")).alias("word"))
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").cast("timestamp_ntz").alias("batch_start"), "word", "n")
