"""Shared streaming utilities: the file source, micro-batch processing and idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct, when

from civitally import schemas
from civitally.operators.changes import ARRIVAL_ORDER, first_per_key
from civitally.operators.joins import anti_join_new_keys
from civitally.operators.requests import ClosedRule, parse_requests
from civitally.operators.series import distinct_days
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State holds a row per request and never expires, so it would outgrow the executors' heaps.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Called with a micro-batch and its load id.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads files from a landing folder.

    Attributes:
        files_per_batch: Maximum files per micro-batch, used to split up a backlog.
        check_every: Trigger interval, such as ``5 minutes``. If set, jobs keep polling the folder;
            otherwise they process the available files and stop.
        batches_per_fold: Number of batches between compactions of the small files they append.
    """

    folder: str
    files_per_batch: int | None = None
    check_every: str | None = None
    batches_per_fold: int = 100

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the folder as a stream with the given schema."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Read raw arrivals as a stream, parsed with the same rules as the daily loads."""
        return parse_requests(
            self.stream(spark, schemas.RAW_ARRIVALS), ClosedRule.STATUS
        )

    def process(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        handler: BatchHandler,
        append_tables: Sequence[Table] = (),
    ) -> None:
        """Call ``handler`` on each micro-batch of a stream read from this source.

        ``handler`` also receives a load id that is stable across replays, so appends made with it
        happen exactly once. Loads from committed batches, which are never replayed, are
        periodically compacted in each of ``append_tables``.
        """

        def make_load_id(batch_id: int) -> str:
            return f"{name}-{batch_id:09d}"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > 0 and batch_id % self.batches_per_fold == 0:
                committed_loads = set(
                    map(make_load_id, range(batch_id - self.batches_per_fold, batch_id))
                )
                for table in append_tables:
                    _compact_loads(warehouse, table, committed_loads)
            handler(
                _rebind_to_session(warehouse.spark, materialize(batch)),
                make_load_id(batch_id),
            )

        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.stream_state(name))
            .foreachBatch(process_batch)
        )
        if self.check_every:
            writer = writer.trigger(processingTime=self.check_every)
        else:
            writer = writer.trigger(availableNow=True)
        with _configure_state_store(warehouse.spark):
            query = writer.start()
        query.awaitTermination()

    def process_first_arrivals(
        self,
        arrivals: DataFrame,
        warehouse: Warehouse,
        name: str,
        handler: BatchHandler,
        append_tables: Sequence[Table] = (),
    ) -> None:
        """Like ``process``, but pass ``handler`` only the first row per key across all batches.

        Seen keys are stored in a table, so deduplication needs no watermark or state store.
        """
        seen_keys_table = Table(
            "ops", f"{name}_keys", "unique_key bigint", by_load=True
        )

        def process_batch(batch: DataFrame, load_id: str) -> None:
            first_arrivals = materialize(first_per_key(batch))
            new_keys = append_new_keys(
                warehouse, seen_keys_table, first_arrivals.select("unique_key"), load_id
            )
            handler(first_arrivals.join(new_keys, "unique_key", "left_semi"), load_id)

        self.process(
            arrivals, warehouse, name, process_batch, [seen_keys_table, *append_tables]
        )


def _compact_loads(warehouse: Warehouse, table: Table, load_ids: set[str]) -> None:
    """Compact the given loads into the latest one, so load order still matches batch order."""
    existing_loads = sorted(load_ids.intersection(warehouse.loads(table)))
    if len(existing_loads) > 1:
        warehouse.compact(table, existing_loads[:-1], into=existing_loads[-1])


@contextmanager
def _configure_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to one state partition per core and, on a cluster, to RocksDB state.

    Both settings are fixed once a stream first starts, and adaptive execution cannot change them.
    Values already set on the session are not overridden.
    """
    context = spark.sparkContext
    defaults = {_SHUFFLE_PARTITIONS_KEY: context.defaultParallelism}
    if not context.master.startswith("local"):
        defaults |= _ROCKSDB_STATE_STORE_CONF
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, as the stream's own session may disable adaptive execution."""
    view = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


def first_arrival(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Aggregate to a struct of ``columns`` from the first arrival meeting ``condition``, if given."""
    sort_key = struct(*ARRIVAL_ORDER)
    return min_by(
        struct(*columns), sort_key if condition is None else when(condition, sort_key)
    )


def append_new_keys(
    warehouse: Warehouse, table: Table, df: DataFrame, load_id: str
) -> DataFrame:
    """Append and return the rows whose key is not in any other load of the table."""
    existing = warehouse.read_other_loads(table, load_id)
    return warehouse.append(
        table, anti_join_new_keys(df, existing, is_stored=True), load_id
    )


@dataclass(frozen=True)
class RunningCounts:
    """A table of running counts, backed by a log of increments that makes replays idempotent."""

    table: Table
    keys: Sequence[str]

    @property
    def log(self) -> Table:
        """The log table of per-batch increments."""
        return replace(
            self.table, layer="ops", name=f"{self.table.name}_log", by_load=True
        )

    def add(self, warehouse: Warehouse, counts: DataFrame, load_id: str) -> None:
        """Log a batch's counts and recompute the totals for the affected days."""
        log = self.log
        appended = warehouse.append(log, counts, load_id)
        days = distinct_days(appended.select(log.day.alias("day")), "day")
        sums = [
            F.sum(name).alias(name) for name in log.columns if name not in self.keys
        ]
        totals = warehouse.read_days(log, days).groupBy(*self.keys).agg(*sums)
        warehouse.replace_days(self.table, totals, days)
