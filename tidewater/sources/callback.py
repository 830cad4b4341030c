"""Hand rows to user code: a custom sink.

``deliver`` calls ``fn(rows)`` once per partition with an iterator of Rows
(batch) or ``fn(batch_df, batch_id)`` per micro-batch (stream). The
recording callback below keeps what it receives as Parquet files in a shared
folder, one file per task attempt or micro-batch, so the deliveries can be
inspected afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.session import ship_executor_code

CHUNK_ROWS = 50_000  # rows per recorded file, bounding a task's buffer


def deliver(df: DataFrame, fn: Callable[[Iterable[Row]], None]) -> None:
    """Batch: call ``fn`` on every partition's rows, on the executors."""
    ship_executor_code(df.sparkSession)
    df.foreachPartition(fn)


def deliver_stream(
    df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream: call ``fn(batch_df, batch_id)`` per micro-batch.

    After a restart the last uncommitted batch may be handed over again
    with the same ``batch_id``, so ``fn`` can recognise a repeat.
    """
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _local_path(folder: str) -> str:
    return folder[len("file:"):] if folder.startswith("file:") else folder


class RecordingCallback:
    """A callback that stores every row it is handed as Parquet under ``folder``.

    Instances are pickled to the executors. Each task attempt writes its rows
    in bounded chunks under ``partition=<p>/attempt=<a>/`` and then a
    ``_COMMITTED`` marker; reading back keeps, per partition, the latest
    committed attempt, so a retried or lost task never doubles its rows.
    Files go through pyarrow's file systems (local paths and any URI pyarrow
    understands).
    """

    def __init__(self, folder: str, schema: StructType):
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.columns = list(schema.names)

    def _fs(self):
        import pyarrow.fs as pafs

        if "://" in self.folder and not self.folder.startswith("file:"):
            return pafs.FileSystem.from_uri(self.folder)
        return pafs.LocalFileSystem(), _local_path(self.folder)

    def _write(self, fs, base: str, rows: list[tuple], chunk: int) -> None:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        table = pa.Table.from_pylist([dict(zip(self.columns, r)) for r in rows], schema=to_arrow_schema(self.schema))
        pq.write_table(table, f"{base}/chunk-{chunk:05d}.parquet", filesystem=fs)

    def __call__(self, rows: Iterable[Row]) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = (ctx.partitionId(), ctx.attemptNumber()) if ctx else (0, 0)
        fs, root = self._fs()
        base = f"{root}/partition={part}/attempt={attempt}"
        fs.create_dir(base, recursive=True)
        buf: list[tuple] = []
        chunk = 0
        for r in rows:
            buf.append(tuple(r[c] for c in self.columns))
            if len(buf) >= CHUNK_ROWS:
                self._write(fs, base, buf, chunk)
                buf, chunk = [], chunk + 1
        if buf:
            self._write(fs, base, buf, chunk)
        with fs.open_output_stream(f"{base}/_COMMITTED") as marker:
            marker.write(b"")

    def for_batches(self) -> Callable[[DataFrame, int], None]:
        """The micro-batch form: batch ``batch_id`` is written to its own folder.

        A batch handed over again after a restart is kept as another attempt
        of the same batch; reading back keeps one.
        """
        from tidewater.streaming.runner import write_batch

        folder = self.folder
        columns = self.columns

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch.select(*columns), folder, batch_id)

        return on_batch

    def recorded(self, spark: SparkSession) -> DataFrame:
        """What the callback kept: per partition, the rows of the latest committed attempt."""
        fs, root = self._fs()
        paths = []
        for info in fs.get_file_info(pafs_selector(root)):
            if info.base_name == "_COMMITTED":
                paths.append(info.path.rsplit("/", 1)[0])
        latest: dict[str, tuple[int, str]] = {}
        for p in paths:
            part = p.split("/partition=")[1].split("/")[0]
            attempt = int(p.split("/attempt=")[1].split("/")[0])
            if part not in latest or attempt > latest[part][0]:
                latest[part] = (attempt, p)
        if not latest:
            return spark.createDataFrame([], self.schema)
        prefix = "" if "://" in self.folder and not self.folder.startswith("file:") else "file://"
        chosen = [f"{prefix}{p}" for _, p in latest.values()]
        return spark.read.schema(self.schema).parquet(*chosen).select(*self.columns)

    def recorded_batches(self, spark: SparkSession) -> DataFrame:
        """What the micro-batch form kept, one copy of every batch."""
        from tidewater.streaming.runner import read_batches

        return read_batches(spark, self.folder, self.schema)


def pafs_selector(root: str):
    import pyarrow.fs as pafs

    return pafs.FileSelector(root, recursive=True, allow_not_found=True)
