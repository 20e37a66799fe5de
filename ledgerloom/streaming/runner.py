"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.store import Store, TableWrite


@dataclass(frozen=True)
class StreamJob:
    """A stream and a ``step`` function that maps a batch and the current tables to table writes.

    A step's writes are committed atomically with the batch ID. When Spark replays the last batch
    after a restart, it is either already committed and skipped, or applied to tables that are still
    in their pre-batch state. Any other batch ID means that the tables or the checkpoint were lost,
    so the job fails rather than dropping or duplicating rows.
    """

    stream: DataFrame
    step: Callable[[DataFrame, Store], Mapping[str, TableWrite]]
    output_mode: str = "append"

    def start(self, output_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, storing its tables and checkpoint in ``output_dir``.

        The query stops after processing all available data, unless ``every`` sets a trigger
        interval such as '1 minute'.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = Store(batch_df.sparkSession, output_dir)
            committed_id = store.notes.get("batch", -1)
            if batch_id not in (committed_id, committed_id + 1):
                raise RuntimeError(
                    f"{output_dir} holds batch {committed_id}, but its stream is at {batch_id}"
                )
            if batch_id > committed_id:
                store.commit(self.step(batch_df, store), batch=batch_id)
            else:
                # A stateful query only saves its state if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{output_dir}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, output_dir: str) -> Store:
        """Process all available data and return the store, with empty tables if none arrived."""
        self.start(output_dir).awaitTermination()
        store = Store(self.stream.sparkSession, output_dir)
        if "batch" not in store.notes:
            empty_df = store.spark.createDataFrame([], self.stream.schema).limit(0)
            store.commit(self.step(empty_df, store), batch=-1)
        return store
