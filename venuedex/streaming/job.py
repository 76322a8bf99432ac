"""Shared streaming job logic: reading landing folders, checkpoint recovery, and backfilling from tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from venuedex.operators.joins import filter_from_batch_min
from venuedex.schemas import TABLE_SCHEMAS, create_empty_df
from venuedex.session import run_concurrently
from venuedex.sources.files import HadoopPath
from venuedex.sources.row_table import MergeOnReadTable
from venuedex.sources.stored_table import MergeFn, SnapshotTable
from venuedex.sources.warehouse import Warehouse

LANDING_ORDER = "unix_micros(landed_at)"


class StreamJob(ABC):
    """Merges each micro-batch of incoming Parquet files into tables under ``out_dir``.

    Writes are idempotent: each carries its batch ID, and tables skip batches they have already committed. Restarting
    from the checkpoint therefore gives exactly-once results, regardless of where the job stopped.
    """

    # Maps each input table to a numeric SQL expression giving the arrival order of its rows.
    inputs: ClassVar[Mapping[str, str]]

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.out_dir = out_dir
        self._checkpoint = f"{out_dir}/checkpoint"
        self._tables: list[SnapshotTable | MergeOnReadTable] = []

    def combine(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Combine the input streams into a single stream."""
        (stream,) = streams.values()
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches merged so far."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
        *,
        vacuum: bool = False,
    ) -> StreamingQuery:
        """Stream ``<landing_dir>/<table>`` at a trigger interval such as '1 minute', or process available data and stop.

        With ``vacuum``, each batch first deletes the files superseded by this application's earlier batches. Readers of
        the tables must then finish before the batch after next.
        """
        writer = self._writer(landing_dir, files_per_batch)
        if vacuum:
            writer = writer.foreachBatch(self._vacuum_and_merge)
        return (writer.trigger(processingTime=every) if every else writer).start()

    def backfill(self, num_batches: int = 3) -> DataFrame:
        """Replay the warehouse tables through a new stream in arrival order, and return the result.

        Each batch is moved to ``<out_dir>/landing`` and processed by restarting from the checkpoint. ``start`` can
        later resume the stream from that folder.
        """
        if self._has_run():
            raise FileExistsError(
                f"A stream has already run in {self.out_dir}; continue it with start()"
            )
        staging_dir = f"{self.out_dir}/staging"
        landing_dir = f"{self.out_dir}/landing"
        boundaries = self._batch_borders(num_batches)
        run_concurrently(
            self.spark,
            *(
                partial(self._stage, table, boundaries, staging_dir)
                for table in self.inputs
            ),
        )
        writer = self._writer(landing_dir)
        for batch_index in range(len(boundaries) + 1):
            for table in self.inputs:
                partition_path = HadoopPath(
                    self.spark, f"{staging_dir}/{table}/delivery={batch_index}"
                )
                if partition_path.exists():
                    partition_path.move_to(
                        f"{landing_dir}/{table}/backfill-{batch_index}"
                    )
            writer.start().awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        initial: DataFrame | str,
        merge: MergeFn | None = None,
        keys: Sequence[str] = (),
    ) -> SnapshotTable:
        """Create and register a table for this job from initial rows or a DDL schema. See ``SnapshotTable``."""
        initial = (
            create_empty_df(self.spark, initial)
            if isinstance(initial, str)
            else initial
        )
        self._tables.append(
            SnapshotTable(f"{self.out_dir}/{name}", initial, merge, keys)
        )
        return self._tables[-1]

    def _vacuum_and_merge(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._tables:
            table.vacuum()
        self.merge(batch_df, batch_id)

    def _has_run(self) -> bool:
        return HadoopPath(self.spark, self._checkpoint).exists()

    def _writer(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        if not self._has_run() and any(
            HadoopPath(self.spark, table.path).exists() for table in self._tables
        ):
            # Batch IDs would restart from 0, and the tables would skip new batches as already committed.
            raise FileNotFoundError(
                f"{self.out_dir} holds a stream's tables but not its checkpoint"
            )
        options = {"recursiveFileLookup": True} | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        streams = {}
        for table in self.inputs:
            folder = f"{landing_dir}/{table}"
            HadoopPath(self.spark, folder).make_folder()
            streams[table] = (
                self.spark.readStream.schema(TABLE_SCHEMAS[table])
                .options(**options)
                .parquet(folder)
            )
        writer = (
            self.combine(streams)
            .writeStream.foreachBatch(self.merge)
            .trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self._checkpoint)

    def _batch_borders(self, num_batches: int) -> list[int]:
        if num_batches < 2:
            return []
        arrival_dfs = [
            self.warehouse[table].selectExpr(f"{order} AS arrival")
            for table, order in self.inputs.items()
        ]
        quantiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
        boundaries_df = reduce(DataFrame.union, arrival_dfs).selectExpr(
            f"percentile_approx(arrival, array({quantiles}), 100)"
        )
        return boundaries_df.first()[0] or []

    def _stage(self, table: str, boundaries: list[int], staging_dir: str) -> None:
        batch_index_expr = (
            " + ".join(
                f"int({self.inputs[table]} > {boundary}L)" for boundary in boundaries
            )
            or "0"
        )
        df = self.warehouse[table].selectExpr("*", f"{batch_index_expr} AS delivery")
        df.write.partitionBy("delivery").parquet(f"{staging_dir}/{table}")


def record_new_rows(
    state_table: SnapshotTable,
    df: DataFrame,
    keys: list[str],
    event_time: str,
    batch_id: int,
) -> DataFrame:
    """Deduplicate a batch against the state table, then append and return the new rows.

    Duplicates have the same event time, so the table is read only from the batch's minimum event time onward.
    """
    seen_df = filter_from_batch_min(state_table.read(), df, event_time)
    return state_table.add(
        df.dropDuplicates(keys).join(seen_df, keys, "left_anti"), batch_id
    )
