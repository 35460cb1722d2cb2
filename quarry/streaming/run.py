"""Starting, draining and stopping streaming queries; stream sources."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Declared schemas of the two stream tables.
TEXT_LINES_SCHEMA = "arrival_ts timestamp_ntz, host string, line string"
LOG_EVENTS_SCHEMA = (
    "event_id bigint, agent string, received_at timestamp_ntz, "
    "headers array<struct<key:string,value:string>>, body binary"
)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Files arriving under ``path`` (a folder or a glob) as a stream with a declared
    schema; ``max_files_per_trigger`` bounds the input of each trigger.  When ``path``
    names single files, ``base_path`` must be the folder holding them."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_source(spark: SparkSession, fmt: str, schema: str | None = None, **options: str) -> DataFrame:
    """Any stream source by format name with its options passed through, for
    example ``stream_source(spark, "socket", host=h, port=p)`` or Kafka where its
    package is installed.  File formats take ``path`` among the options."""
    reader = spark.readStream.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.options(**options).load()


def run_to_end(writer: DataStreamWriter, timeout_s: float | None = None, processing_time: str | None = None) -> None:
    """Start ``writer``, process everything available now, then stop.

    With ``processing_time`` the query runs on that fixed trigger until all input is
    processed; otherwise it runs with an available-now trigger and terminates by
    itself, however long that takes unless ``timeout_s`` sets a limit.  The query is
    always stopped, and a failure inside it is raised.
    """
    if processing_time:
        q: StreamingQuery = writer.trigger(processingTime=processing_time).start()
        try:
            q.processAllAvailable()
        finally:
            q.stop()
            q.awaitTermination()
    else:
        q = writer.trigger(availableNow=True).start()
        try:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"stream did not finish within {timeout_s} s")
        finally:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def show_head(df: DataFrame, batch_id: int, n: int = 10) -> None:
    """Print the first ``n`` rows of a micro-batch, as the console sink does."""
    for row in df.limit(n).collect():
        print(f"batch {batch_id}: {row}")
