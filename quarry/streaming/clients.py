"""Exporting micro-batch rows through caller-supplied clients, one per partition."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RecordClient(Protocol):
    """What an export client offers: write one record, then close.  A client may
    also offer ``write_arrow(batch_id, record_batch)`` to take whole Arrow batches,
    which avoids handling records one by one in Python."""

    def write(self, batch_id: int, record: dict) -> None: ...

    def close(self) -> None: ...


def export_partitions(df: DataFrame, batch_id: int, client_factory: Callable[[], RecordClient]) -> int:
    """Hand every row of ``df`` to a client: one client per partition, always closed,
    and the batch id passed with each record so the store can ignore replays.  A
    write error propagates and fails the batch.  Returns the number of rows handed
    over.  Rows reach the clients as Arrow batches, never through the driver."""

    def per_partition(batches):
        client = client_factory()
        n = 0
        try:
            for batch in batches:
                if hasattr(client, "write_arrow"):
                    client.write_arrow(batch_id, batch)
                else:
                    for record in batch.to_pylist():
                        client.write(batch_id, record)
                n += batch.num_rows
        finally:
            client.close()
        yield pa.RecordBatch.from_arrays([pa.array([n], type=pa.int64())], names=["n"])

    total = df.mapInArrow(per_partition, "n bigint").agg(F.sum("n")).first()[0]
    return int(total or 0)


class FolderClient:
    """A client storing records as Parquet files in a folder every executor reaches:
    a local or mounted path, or any file system URI Arrow understands (such as
    ``hdfs://`` or ``s3://``).  Each (batch id, partition, attempt) writes its own
    file under ``batch_id=<n>/``, streaming Arrow batches into it so memory stays
    bounded by one batch, and readers keep one record per key, so a replayed batch
    adds nothing new."""

    def __init__(self, folder: str):
        self.folder = folder
        self._writer = None
        self._records: list[dict] = []
        self._batch_id: int | None = None

    def _open(self, batch_id: int, schema: pa.Schema) -> None:
        import pyarrow.parquet as pq

        from pyarrow import fs as pafs

        if "://" in self.folder:
            filesystem, root = pafs.FileSystem.from_uri(self.folder)
        else:
            filesystem = pafs.LocalFileSystem()
            root = self.folder[len("file:"):] if self.folder.startswith("file:") else self.folder
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        folder = f"{root.rstrip('/')}/batch_id={batch_id}"
        filesystem.create_dir(folder, recursive=True)
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.parquet"
        self._writer = pq.ParquetWriter(path, schema, filesystem=filesystem)
        self._batch_id = batch_id

    def write_arrow(self, batch_id: int, batch: pa.RecordBatch) -> None:
        if self._writer is None:
            self._open(batch_id, batch.schema)
        self._writer.write_batch(batch)

    def write(self, batch_id: int, record: dict) -> None:
        self._batch_id = batch_id
        self._records.append(record)
        if len(self._records) >= 10_000:
            self._flush_records()

    def _flush_records(self) -> None:
        if self._records:
            records, self._records = self._records, []
            self.write_arrow(self._batch_id, pa.RecordBatch.from_pylist(records))

    def close(self) -> None:
        self._flush_records()
        if self._writer is not None:
            self._writer.close()
            self._writer = None
