"""Exactly-once streaming sinks. Each job stores its checkpoint and tables in one folder."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import temporary_settings
from tallyhouse.sources.folders import qualify_path
from tallyhouse.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is forwarded to ``DataStreamWriter.trigger``.

        The first run fixes the number of state partitions for the lifetime of the checkpoint. It
        defaults to the session's number of shuffle partitions.
        """
        settings = dict(self.settings)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        # A query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.consume(state_partitions)
        return self.result()

    def consume(self, state_partitions: int | None = None) -> None:
        """Process all available input and stop the query."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def get_checkpoint_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified checkpoint location for the job in ``folder``."""
    # Spark would escape spaces in a relative path and write to the wrong folder.
    return qualify_path(spark, f"{folder}/checkpoint")


def append_to_table(stream: DataFrame, folder: str) -> StreamJob:
    """Append the stream's rows to a Parquet table through Spark's transactional file sink."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=get_checkpoint_folder(spark, folder)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream.schema).parquet(path)
    )


def upsert_into_table(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Sync a streaming aggregation to a table by upserting each micro-batch's updated rows."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, keys
    )
    writer = foreach_batch_once(aggregated_df, folder, table, table.upsert).outputMode(
        "update"
    )
    return StreamJob(table.spark, writer, table.read)


def get_batch_load_name(batch_id: int) -> str:
    """Return the load name used to commit a micro-batch to a table."""
    return f"batch-{batch_id}"


def foreach_batch_once(
    stream: DataFrame,
    folder: str,
    commit_table: Table,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call ``handler(batch_df, load_name)`` for each batch not yet committed to ``commit_table``.

    Spark may reprocess the last batch after a restart. This is idempotent as long as ``handler``
    passes the load name to every write and writes to ``commit_table`` last.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = get_batch_load_name(batch_id)
        if commit_table.has_load(load_name):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, load_name)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", get_checkpoint_folder(commit_table.spark, folder)
    )
