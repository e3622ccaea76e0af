"""Read and write layered Parquet tables in the session catalog.

Every write overwrites a table, some of its partitions or some of its files, so retries after a
failure are idempotent. Assumes a single writer per table.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id

from civitally.functions.times import month_start
from civitally.operators.joins import KeySet
from civitally.operators.requests import filter_in_days, exclude_days
from civitally.session import prepare
from civitally.storage import folders
from civitally.storage.patches import stage_patch
from civitally.storage.scratch import create_scratch_folder
from civitally.storage.tables import LOAD_COLUMN, NULL_PARTITION, Table

# The load that holds a table's initial rows and everything merged or compacted into it.
BASE_LOAD = "base"

# Mitigates skew: in a full load, a single month can hold much of the data.
_WRITERS_PER_MONTH = 8

# A partition's values as strings, in partition column order.
Partition = tuple[str, ...]


class Warehouse:
    """The tables under one root folder, exposed as catalog databases ``<name>_<layer>``.

    The files are the source of truth: a table missing from the session catalog is registered on
    first use, along with its existing data.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "civitally") -> None:
        self.spark = prepare(spark)
        self.root = folders.qualify_path(spark, root)
        self.name = _validate_name(name, r"\w+")
        self._layers: set[str] = set()
        self._registered: set[Table] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder, deleted when the application ends."""
        folder = create_scratch_folder(spark, "trial")
        return cls(spark, folder.location, folder.name)

    def identifier(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.name}_{table.layer}.{table.name}"

    def location(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{table.layer}/{table.name}"

    def stream_state(self, stream: str) -> str:
        """Return the checkpoint location of a streaming job that writes to this warehouse."""
        return f"{self.root}/streams/{stream}"

    def has(self, table: Table) -> bool:
        """Return whether the table's folder exists."""
        return folders.exists(self.spark, self.location(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table. A table with a declared schema is empty until it is first written."""
        return self.read_with_layout(table).drop(*table.layout)

    def read_with_layout(self, table: Table) -> DataFrame:
        """Read the table, including its partition columns."""
        self._register(table)
        self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(self.identifier(table))

    def read_months(self, table: Table, days: Collection[dt.date]) -> DataFrame:
        """Read all partitions that can contain ``days``, including the partition columns."""
        df = self.read_with_layout(table)
        if not table.month_column:
            return df
        return filter_in_days(
            df, col(table.month_column), {day.replace(day=1) for day in days}
        )

    def read_days(self, table: Table, days: Collection[dt.date]) -> DataFrame:
        """Read the rows for ``days``, pruning the partitions of other months."""
        return filter_in_days(self.read_months(table, days), table.day, days).drop(
            *table.layout
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        df = self.read_with_layout(table).filter(col(LOAD_COLUMN) == load_id)
        return df.drop(*table.layout)

    def read_other_loads(self, table: Table, load_id: str) -> DataFrame:
        """Read all loads except ``load_id``, which also excludes its failed attempts' output."""
        df = self.read_with_layout(table).filter(col(LOAD_COLUMN) != load_id)
        return df.drop(*table.layout)

    def read_view(self, view: str) -> DataFrame:
        """Refresh the registered tables and read a published view."""
        for table in self._registered:
            self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(f"{self.name}_marts.{view}")

    def loads(self, table: Table) -> list[str]:
        """Return the table's load IDs, sorted."""
        return sorted({partition[0] for partition in self._partitions(table)})

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether the load exists, without listing the partitions of other loads."""
        return bool(self._partitions(table, (_validate_name(load_id, r"[\w-]+"),)))

    def next_load_id(self, ledger: Table) -> str:
        """Return a job's next load ID, which is stable until the ledger records it."""
        return f"{ledger.name}-{len(self.loads(ledger)) + 1:06d}"

    def drop(self, table: Table) -> None:
        """Drop the table and its data, if it exists. Requires a declared schema."""
        self._create_layer(table.layer)
        if self.has(table):
            self.replace(table, self._no_rows(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)}")
        self._registered.discard(table)

    def reset(self, table: Table) -> None:
        """Drop the table and recreate it empty with its declared schema."""
        self.drop(table)
        self._register(table)

    def replace(self, table: Table, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored table.

        Set ``by_month`` to skip the shuffle when each partition of ``df`` already holds few months.
        """
        if table.schema is None:
            self._create_layer(table.layer)
            df.write.saveAsTable(
                self.identifier(table),
                "parquet",
                "overwrite",
                path=self.location(table),
            )
            self._registered.add(table)
        else:
            self._register(table)
            df = _select_storage_columns(table, df, BASE_LOAD)
            if not by_month:
                df = _repartition_by_month(
                    table, df, _WRITERS_PER_MONTH if table.by_load else 1
                )
            self._overwrite(table, df, "static")
        return self.read(table)

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        by_month: bool = False,
    ) -> DataFrame:
        """Append ``df`` without checking for duplicate keys and return the stored rows.

        Appending with an existing ``load_id`` replaces that load, so a job that retries with the
        same ID never duplicates rows.
        """
        self._register(table)
        if not load_id:
            load_id = f"append-{uuid.uuid4().hex[:12]}"
        elif self.has_load(table, load_id):
            self._clear(table, (load_id,))
        df = _select_storage_columns(table, df, load_id)
        self._overwrite(
            table, df if by_month else _repartition_by_month(table, df), "dynamic"
        )
        return self.read_load(table, load_id)

    def replace_days(
        self, table: Table, df: DataFrame, days: Collection[dt.date]
    ) -> None:
        """Overwrite ``days`` with their rows from ``df``, clearing any day that has none.

        Only the months containing those days are rewritten. Other days in ``df`` are ignored.
        """
        if not days:
            return
        months = {day.replace(day=1).isoformat() for day in days}
        affected = [
            p
            for p in self._partitions(table)
            if not table.month_column or p[-1] in months
        ]
        retained_df = exclude_days(self.read_months(table, days), table.day, days)
        updates_df = _select_storage_columns(
            table, filter_in_days(df, table.day, days), BASE_LOAD
        )
        self._rewrite(table, affected, retained_df, updates_df)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        on: Sequence[str],
        keys_df: DataFrame | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on the ``on`` columns.

        The keys to replace default to those in ``df``. Pass ``keys_df`` instead when some keys are
        to be deleted or are known to be new. Only files containing a matching key are rewritten.
        ``df`` is read several times, so it should be stored or materialized. If the partitions that
        can contain the matching rows are known, pass their values as ``replaced`` to prune all
        other partitions.
        """
        existing_df = self.read_with_layout(table)
        updates_df = _select_storage_columns(table, df, BASE_LOAD)
        if table.layout and not self._partitions(table):
            self._overwrite(table, _repartition_by_month(table, updates_df), "dynamic")
            return
        merge_keys = KeySet((df if keys_df is None else keys_df).select(*on))
        if replaced is not None:
            existing_df = existing_df.filter(
                _build_partition_predicate(table, _collect_partitions(table, replaced))
            )
        staging = folders.TempFolder(self.spark, f"{self.root}/staging", table.name)
        moves = stage_patch(
            table, existing_df, merge_keys, updates_df, staging.location
        )
        self._commit(table, {"moves": moves}, staging)

    def compact(
        self, table: Table, load_ids: Collection[str], into: str = BASE_LOAD
    ) -> int:
        """Compact the given loads into a target load and return the number of rows rewritten.

        Months with no data in those loads are skipped. The row count of the new files is validated
        before they replace the old ones.
        """
        partitions = self._partitions(table)
        months = {p[1:] for p in partitions if p[0] in load_ids}
        affected = [
            p for p in partitions if p[1:] in months and p[0] in {*load_ids, into}
        ]
        if not affected:
            return 0
        df = self.read_with_layout(table).filter(
            _build_partition_predicate(table, affected)
        )
        expected_rows = df.count()
        compacted_df = _repartition_by_month(
            table, df.withColumn(LOAD_COLUMN, lit(into))
        )
        self._swap(table, affected, compacted_df, expected_rows)
        return expected_rows

    def publish_view(self, view: str, query: str, **sources: Table) -> DataFrame:
        """Create or replace a view in the marts layer. It reflects later changes to its tables.

        ``{placeholders}`` in the query are replaced with the names of the tables in ``sources``.
        """
        self._create_layer("marts")
        for table in sources.values():
            self._register(table)
        sql = query.format(
            **{name: self.identifier(table) for name, table in sources.items()}
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}_marts.{view} AS {sql}")
        return self.read_view(view)

    def _create_layer(self, layer: str) -> None:
        if layer in self._layers:
            return
        database = f"{self.name}_{layer}"
        location = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(location)}"
        )
        actual_location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if folders.qualify_path(self.spark, actual_location) != location:
            raise ValueError(
                f"The database {database} belongs to another warehouse, at {actual_location}"
            )
        self._layers.add(layer)

    def _register(self, table: Table) -> None:
        """Register the table in the catalog and complete any interrupted rewrite."""
        if table in self._registered:
            return
        self._create_layer(table.layer)
        name = self.identifier(table)
        location = self.location(table)
        is_new = not self.has(table)
        partition_ddl = "".join(
            f", {column} {dtype}" for column, dtype in table.layout.items()
        )
        columns = f"({table.schema}{partition_ddl})" if table.schema else ""
        partitioning = (
            f"PARTITIONED BY ({', '.join(table.layout)})" if table.layout else ""
        )
        if is_new and table.schema:
            folders.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {columns} USING parquet {partitioning} "
            f"LOCATION {to_sql_literal(location)}"
        )
        if not is_new:
            if table.layout:
                self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
            self._finish_rewrite(table)
        self._registered.add(table)

    def _partitions(self, table: Table, prefix: Partition = ()) -> list[Partition]:
        self._register(table)
        if not table.layout:
            return []
        spec = (
            f"PARTITION ({', '.join(_build_static_partition_spec(table, prefix))})"
            if prefix
            else ""
        )
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier(table)} {spec}"
        ).collect()
        return [_parse_partition_path(row[0]) for row in rows]

    def _no_rows(self, table: Table) -> DataFrame:
        return self.spark.createDataFrame([], table.schema).limit(0)

    def _overwrite(self, table: Table, df: DataFrame, mode: str) -> None:
        """Overwrite the whole table (``static``) or the partitions in ``df`` (``dynamic``)."""
        # Sort by date so that single-day reads can skip the rest of the month via file statistics.
        if table.month_column:
            df = df.sortWithinPartitions(*table.layout, table.dated_by)
        self.spark.sql(f"{self._insert(table, mode)} SELECT * FROM {{rows}}", rows=df)

    def _clear(self, table: Table, prefix: Partition) -> None:
        """Delete all rows in the partitions whose values start with ``prefix``."""
        dynamic_columns = list(table.layout)[len(prefix) :]
        spec = f"PARTITION ({', '.join(_build_static_partition_spec(table, prefix) + dynamic_columns)})"
        nulls = ", ".join(["null"] * (len(table.columns) + len(dynamic_columns)))
        self.spark.sql(
            f"{self._insert(table, 'static')} {spec} SELECT {nulls} WHERE false"
        )
        if not dynamic_columns:
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} DROP IF EXISTS {spec}"
            )

    def _insert(self, table: Table, mode: str) -> str:
        options = f"WITH ('partitionOverwriteMode' = '{mode}')"
        return f"INSERT OVERWRITE {self.identifier(table)} {options}"

    def _rewrite(
        self,
        table: Table,
        partitions: list[Partition],
        retained_df: DataFrame,
        updates_df: DataFrame,
    ) -> None:
        """Overwrite partitions with the union of their retained rows and ``updates_df``.

        Retained rows stay in the tasks that read them, so only ``updates_df`` is shuffled.
        """
        updates_df = _repartition_by_month(table, updates_df)
        if table.layout and not set(partitions) & set(self._partitions(table)):
            self._overwrite(table, updates_df, "dynamic")
        else:
            self._swap(table, partitions, retained_df.unionByName(updates_df))

    def _swap(
        self,
        table: Table,
        partitions: list[Partition],
        df: DataFrame,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite partitions with a DataFrame derived from those same partitions.

        Spark deletes old files before the new ones are in place, so a failure in between would lose
        data permanently. To prevent this, the data is staged first and recorded in a manifest; the
        next session to open the table completes any interrupted commit.
        """
        staging = folders.TempFolder(self.spark, f"{self.root}/staging", table.name)
        df.write.parquet(f"{staging.location}/rows")
        staged_df = self.spark.read.schema(df.schema).parquet(
            f"{staging.location}/rows"
        )
        if (
            expected_rows is not None
            and (actual_rows := staged_df.count()) != expected_rows
        ):
            staging.remove()
            raise RuntimeError(
                f"Staged {actual_rows} of the {expected_rows} rows of {table.name}"
            )
        emptied = self._emptied(table, partitions, staged_df)
        self._commit(
            table, {"rows": f"{staging.location}/rows", "emptied": emptied}, staging
        )

    def _commit(
        self, table: Table, manifest: dict, staging: folders.TempFolder
    ) -> None:
        """Write the manifest, which makes the staged change recoverable, then apply the change."""
        self._registered.discard(table)
        folders.write_text_file(self.spark, self._note(table), json.dumps(manifest))
        self._finish_rewrite(table)
        self._registered.add(table)
        staging.remove()

    def _emptied(
        self, table: Table, partitions: list[Partition], staged_df: DataFrame
    ) -> list[Partition]:
        """Return the partitions with no staged rows, listing a fully emptied load as one prefix."""
        if not partitions:
            return []
        populated = set(_collect_partitions(table, staged_df))
        emptied = set(partitions) - populated
        remaining_prefixes = {
            p[:1] for p in (set(self._partitions(table)) - emptied) | populated
        }
        return sorted({p if p[:1] in remaining_prefixes else p[:1] for p in emptied})

    def _finish_rewrite(self, table: Table) -> None:
        text = folders.read_text_file(self.spark, self._note(table))
        # A truncated manifest was never applied, so it is safe to ignore.
        if not text.endswith("}"):
            return
        manifest = json.loads(text)
        if "moves" in manifest:
            self._move_in(table, manifest["moves"])
        else:
            schema = self.spark.table(self.identifier(table)).schema
            self._overwrite(
                table,
                self.spark.read.schema(schema).parquet(manifest["rows"]),
                "dynamic",
            )
            for prefix in manifest["emptied"]:
                self._clear(table, tuple(prefix))
        folders.write_text_file(self.spark, self._note(table), "")

    def _move_in(self, table: Table, moves: Mapping[str, str]) -> None:
        """Move any remaining staged files into the table's folder and register their partitions."""
        location = self.location(table)
        pending = [staged for staged in moves if folders.exists(self.spark, staged)]
        folders.move_files(
            self.spark, {staged: f"{location}/{moves[staged]}" for staged in pending}
        )
        if table.layout and moves:
            partitions = {
                _parse_partition_path(path.rpartition("/")[0])
                for path in moves.values()
            }
            specs = " ".join(
                f"PARTITION ({', '.join(_build_static_partition_spec(table, p))})"
                for p in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} ADD IF NOT EXISTS {specs}"
            )

    def _note(self, table: Table) -> str:
        return f"{self.root}/staging/{table.layer}.{table.name}.json"


def to_sql_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_name(name: str, pattern: str) -> str:
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"{name!r} is not a usable name")
    return name


def _select_storage_columns(table: Table, df: DataFrame, load_id: str) -> DataFrame:
    """Select the table's columns in schema order, followed by its partition columns."""
    # Catalyst removes literals from a sort order. The writer would then replace the sort by date
    # with a sort on the partition columns alone. A generator's output is not optimized away.
    load_col = explode(array(lit(load_id))) if table.month_column else lit(load_id)
    partition_columns = [load_col.alias(LOAD_COLUMN)] if table.by_load else []
    if table.month_column:
        partition_columns.append(month_start(table.day).alias(table.month_column))
    return df.select(*table.columns, *partition_columns)


def _repartition_by_month(
    table: Table, df: DataFrame, num_writers: int = 1
) -> DataFrame:
    """Repartition by month to avoid writing many small files.

    A month that spans many input partitions is salted across ``num_writers`` tasks. Adaptive query
    execution splits any partition that is still too large for one file.
    """
    if not table.month_column:
        return df
    df = df.withColumn(
        "writer", spark_partition_id() % num_writers if num_writers > 1 else lit(0)
    )
    return df.hint("rebalance", table.month_column, "writer").drop("writer")


def _parse_partition_path(path: str) -> Partition:
    return tuple(unquote(level.partition("=")[2]) for level in path.split("/"))


def _build_static_partition_spec(table: Table, prefix: Partition) -> list[str]:
    """Build the ``column = value`` terms of a ``PARTITION`` clause for the leading columns."""
    return [
        f"{column} = {'null' if value == NULL_PARTITION else to_sql_literal(value)}"
        for column, value in zip(table.layout, prefix)
    ]


def _build_partition_path_sql(table: Table) -> str:
    """Build a SQL expression that joins a row's partition values with slashes."""
    values = [
        f"coalesce(string({column}), '{NULL_PARTITION}')" for column in table.layout
    ]
    return f"concat_ws('/', {', '.join(values)})"


def _collect_partitions(table: Table, df: DataFrame) -> list[Partition]:
    rows = (
        df.select(*table.layout)
        .distinct()
        .selectExpr(_build_partition_path_sql(table))
        .collect()
    )
    return [tuple(row[0].split("/")) for row in rows]


def _build_partition_predicate(table: Table, partitions: list[Partition]) -> str:
    paths = ", ".join(to_sql_literal("/".join(partition)) for partition in partitions)
    return f"{_build_partition_path_sql(table)} IN ({paths})" if partitions else "false"
