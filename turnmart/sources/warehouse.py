"""A directory of Parquet tables with staged commits and crash recovery.

Parquet has no MERGE, and Spark overwrites partitions one at a time. A run therefore stages all new
rows, records a commit plan, and only then modifies the tables. If the commit is interrupted, the
next run finds the plan and completes it before reading anything.
Each table supports one writer at a time; jobs on different tables may run concurrently.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import zip_longest
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from turnmart.runtime import (
    run_concurrently,
    create_scratch_dir,
    use_write_settings,
    written,
)
from turnmart.sources.files import FileStore
from turnmart.sources.tables import (
    Day,
    Table,
    day_number,
    create_empty_dataframe,
    parse_schema,
    read_parts,
    serialize_schema,
)

# The partitions to overwrite: an explicit list, or those in the new data (dynamic overwrite).
ReplacedPartitions = Sequence[Day] | Literal["their days"]
# A subset of a table's file names, grouped by partition.
FilesByDay = Mapping[Day, Sequence[str]]


@dataclass(frozen=True)
class StagedWrite:
    """Files staged in ``folder`` to be committed to a table, replacing some of its rows.

    Each entry in ``updates`` holds a partition, an existing file in it, and the staged file that
    replaces its contents, or None to empty it. The ``folded`` partitions are compacted: they are
    fully overwritten with fewer files, and ``file_counts`` gives the new count for each.
    """

    table: Table
    schema: str
    folder: str
    days: Sequence[Day]
    updates: Sequence[tuple[Day, str, str | None]]
    folded: Sequence[Day]
    file_counts: Sequence[int]

    @property
    def changed_days(self) -> list[Day]:
        """The partitions in which rows are added or removed."""
        return list({*self.days, *self.folded, *(day for day, *_ in self.updates)})


class Warehouse:
    """The tables stored under ``root``.

    Each table stores its schema in ``_schema.json`` next to its data, so that empty tables can be
    read, and tables with an evolved schema can be read without opening every file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileStore(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether a write to the table has ever completed."""
        return self.files.exists(self._schema_file(table))

    def schema(self, table: Table) -> StructType:
        """Return the table's schema, including the partition column."""
        schema_json = self.files.read_text(self._schema_file(table))
        if schema_json is None:
            raise FileNotFoundError(f"There is no table at {self.path(table)}")
        return parse_schema(schema_json)

    def days(self, table: Table) -> list[Day]:
        """List the table's partitions, including those whose rows have all been deleted."""
        return table.days_among(self.files.names(self.path(table)))

    def scan(
        self, table: Table, days: Sequence[Day] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table or the given partitions, keeping the partition column for filtering."""
        path = self.path(table)
        input_paths = (
            [path] if days is None else [table.folder_of(path, day) for day in days]
        )
        existing_paths = list(filter(self.files.exists, input_paths))
        return read_parts(
            self.spark, path, self.schema(table), existing_paths, with_file
        )

    def scan_files(self, table: Table, files: FilesByDay) -> DataFrame:
        """Read the given files of the table, including the partition column."""
        path = self.path(table)
        input_paths = [
            f"{table.folder_of(path, day)}/{name}"
            for day in files
            for name in files[day]
        ]
        return read_parts(self.spark, path, self.schema(table), input_paths)

    def file_totals(self, table: Table) -> dict[Day, tuple[int, int]]:
        """Return the file count and total size in bytes of each partition."""
        partition_dirs = {
            day: table.folder_of(self.path(table), day) for day in self.days(table)
        }
        listings = (
            (day, self.files.entries(folder)) for day, folder in partition_dirs.items()
        )
        return {
            day: (len(files), sum(file.size for file in files))
            for day, files in listings
        }

    def read(self, table: Table, days: Sequence[Day] | None = None) -> DataFrame:
        """Read the table or the given partitions, dropping any derived partition column."""
        return table.without_day(self.scan(table, days))

    def days_since(self, table: Table, first_day: int) -> list[Day]:
        """List the partitions on or after ``first_day``, given in days since the epoch."""
        return [day for day in self.days(table) if day and day_number(day) >= first_day]

    def latest_day(self, table: Table) -> int | None:
        """Return the date of the latest non-empty partition, in days since the epoch."""
        non_empty_days = (
            day
            for day in self._newest_first(table)
            if not self.scan(table, [day]).isEmpty()
        )
        return next(map(day_number, non_empty_days), None)

    def high_water_mark(self, table: Table) -> Column:
        """Return the maximum of the timestamp that the table is partitioned by, or null.

        Only the latest non-empty partition is read. The result is a literal, so filters on it are
        pushed down to scans.
        """
        for day in self._newest_first(table):
            (micros,) = (
                self.scan(table, [day]).agg(F.max(unix_micros(table.day_of))).first()
            )
            if micros is not None:
                return timestamp_micros(lit(micros))
        return lit(None).cast("timestamp")

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing data is kept until ``df`` is fully staged."""
        with self.change([table]) as change:
            change.rebuild(table, df)

    @contextmanager
    def change(self, tables: Sequence[Table]) -> Iterator["Change"]:
        """Stage writes to ``tables`` and commit them together when the block exits.

        The tables are unchanged inside the block, and an exception discards the staged writes.
        """
        self.recover(tables)
        change = Change(self, tables)
        staging_dir = self.files.create_folder(f"{self.root}/{change.folder}")
        try:
            yield change
        except Exception:
            staging_dir.discard()
            raise
        if change.writes or change.notes:
            plan = {
                "writes": [*map(asdict, change.writes.values())],
                "notes": change.notes,
            }
            self.files.write_text(
                f"{self.root}/{change.folder}/plan.json", json.dumps(plan)
            )
            self._publish(change.folder)
        staging_dir.discard()

    def recover(self, tables: Sequence[Table]) -> None:
        """Complete any interrupted commit that involves one of ``tables``."""
        for name in self.files.names(f"{self.root}/_changes"):
            if any(table.name in name.split("+") for table in tables):
                self._publish(f"_changes/{name}")

    def publish_days(self, write: StagedWrite, days: Sequence[Day]) -> None:
        """Commit the given partitions of a staged write. Safe to retry after an interruption.

        Staged files are moved, not rewritten. Only compacted partitions are first overwritten by
        Spark with an empty file; if one of their staged files is gone, that step has already run.
        """
        table = write.table
        staging_path = f"{self.root}/{write.folder}"
        expected_counts = dict(zip(write.folded, write.file_counts, strict=True))
        first_files, moves, updates = {}, {}, {}
        for day in days:
            source, target = table.folder_of(staging_path, day), table.folder_of(
                self.path(table), day
            )
            names = self.files.names(source)
            if len(names) == expected_counts.get(day):
                first_files[target] = f"{source}/{names.pop(0)}" if names else None
            moves |= {f"{source}/{name}": f"{target}/{name}" for name in names}
        for day, old_file, new_file in write.updates:
            source = new_file and f"{table.folder_of(staging_path, day)}/{new_file}"
            if day in days and (not new_file or moves.pop(source, None)):
                updates[f"{table.folder_of(self.path(table), day)}/{old_file}"] = source
        with use_write_settings(self.spark):
            if first_files:
                self._overwrite(write, first_files)
            updates |= self._blanks(
                write, [path for path in updates if not updates[path]]
            )
        self.files.update_all(updates)
        self.files.move_all(moves)

    def _blanks(self, write: StagedWrite, paths: Sequence[str]) -> dict[str, str]:
        """Stage an empty Parquet file for each path, and map each path to its replacement."""
        if not paths:
            return {}
        folder = f"{self.root}/{write.folder}-blank-{uuid.uuid4().hex}"
        self._nothing(write).write.parquet(folder)
        content = self.files.read_bytes(f"{folder}/{self.files.names(folder)[0]}")
        empty_files = {path: f"{folder}/{index}" for index, path in enumerate(paths)}
        for empty_file in empty_files.values():
            self.files.write_bytes(empty_file, content)
        return empty_files

    def _nothing(self, write: StagedWrite) -> DataFrame:
        empty_df = create_empty_dataframe(self.spark, parse_schema(write.schema))
        return empty_df.drop(*filter(None, [write.table.partition_by]))

    def _overwrite(
        self, write: StagedWrite, first_files: dict[str, str | None]
    ) -> None:
        """Overwrite each partition with a single file: the given staged file, or an empty one."""
        empty_df = self._nothing(write)

        def overwrite_partition(folder: str) -> None:
            empty_df.write.parquet(folder, "overwrite")
            if staged_file := first_files[folder]:
                self.files.update(
                    f"{folder}/{self.files.names(folder)[0]}", staged_file
                )

        run_concurrently(self.spark, overwrite_partition, first_files)

    def _publish(self, folder: str) -> None:
        plan_file = f"{self.root}/{folder}/plan.json"
        plan_json = self.files.read_text(plan_file)
        if plan_json is None:
            return
        plan = json.loads(plan_json)

        def commit_write(fields: dict) -> None:
            write = StagedWrite(**{**fields, "table": Table(**fields["table"])})
            if self.files.exists(self.path(write.table)):
                self.publish_days(write, write.changed_days)
            else:
                self.files.move(f"{self.root}/{write.folder}", self.path(write.table))
            if self.files.read_text(self._schema_file(write.table)) != write.schema:
                self.files.write_text(self._schema_file(write.table), write.schema)

        run_concurrently(self.spark, commit_write, plan["writes"])
        for name, content in plan["notes"].items():
            self.files.write_text(f"{self.root}/{name}", content)
        self.files.move(plan_file, f"{self.root}/{folder}/applied.json")

    def _newest_first(self, table: Table) -> list[str]:
        return sorted(filter(None, self.days(table)), key=day_number, reverse=True)

    def _schema_file(self, table: Table) -> str:
        return f"{self.path(table)}/_schema.json"


class Change:
    """Staged writes that are committed together, at most one per table; see ``Warehouse.change``."""

    def __init__(self, warehouse: Warehouse, tables: Sequence[Table]) -> None:
        self.warehouse = warehouse
        self.tables = {table.name for table in tables}
        self.folder = "+".join([f"_changes/{uuid.uuid4().hex}", *sorted(self.tables)])
        self.writes: dict[str, StagedWrite] = {}
        self.notes: dict[str, str] = {}

    def add(
        self, table: Table, df: DataFrame, replacing: ReplacedPartitions = ()
    ) -> StagedWrite:
        """Append ``df``, overwriting the ``replacing`` partitions. Creates the table if needed."""
        return self._stage(table, self._prepared(table, df), replacing)

    def revise(
        self,
        table: Table,
        df: DataFrame,
        stale_files: FilesByDay,
        retained_df: DataFrame,
    ) -> StagedWrite:
        """Append ``df`` and replace the rows of ``stale_files`` with ``retained_df``.

        ``retained_df`` comes from ``scan_files``, so it is grouped by day and needs no shuffle.
        """
        combined_df = self._prepared(table, df).unionByName(
            retained_df, allowMissingColumns=True
        )
        return self._stage(table, combined_df, (), stale_files)

    def _prepared(self, table: Table, df: DataFrame) -> DataFrame:
        df = table.with_day(df)
        if self.warehouse.exists(table):
            df = table.conform(df, self.warehouse.schema(table))
        return table.spread(df)

    def rebuild(self, table: Table, df: DataFrame) -> StagedWrite:
        """Overwrite the table's data and schema with those of ``df``."""
        return self._stage(
            table, table.spread(table.with_day(df)), self.warehouse.days(table)
        )

    def note(self, name: str, text: str) -> None:
        """Write a small metadata file under the warehouse root as part of the commit."""
        self.notes[name] = text

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in shared storage for the duration of the change."""
        path = f"{self.warehouse.root}/{self.folder}/held-{uuid.uuid4().hex}"
        return written(self.warehouse.spark, df, path)

    def preview(self, table: Table, days: Sequence[Day] | None = None) -> DataFrame:
        """Read the post-commit state of a table with a staged write, or of the given partitions."""
        warehouse = self.warehouse
        write = self.writes[table.name]
        stored_days = set(warehouse.days(table)).difference(write.folded)
        requested_days = stored_days.union(write.days) if days is None else set(days)

        def read_partitions(
            path: str, available_days: Iterable[Day], updates: Sequence[tuple] = ()
        ) -> DataFrame:
            input_paths = []
            for day in requested_days.intersection(available_days):
                folder = table.folder_of(path, day)
                if stale_files := {
                    name for update_day, name, _ in updates if update_day == day
                }:
                    current_files = set(warehouse.files.names(folder)) - stale_files
                    input_paths += [f"{folder}/{name}" for name in current_files]
                else:
                    input_paths.append(folder)
            return read_parts(
                warehouse.spark, path, parse_schema(write.schema), input_paths
            )

        staged_df = read_partitions(f"{warehouse.root}/{write.folder}", write.days)
        return table.without_day(
            staged_df.union(
                read_partitions(warehouse.path(table), stored_days, write.updates)
            )
        )

    def _stage(
        self,
        table: Table,
        df: DataFrame,
        replacing: ReplacedPartitions,
        stale_files: FilesByDay | None = None,
    ) -> StagedWrite:
        if table.name not in self.tables or table.name in self.writes:
            raise ValueError(
                f"{table.name} is not part of this change, or is already written"
            )
        files = self.warehouse.files
        table_path = self.warehouse.path(table)
        entries = files.names(table_path)
        if entries and not (
            self.warehouse.exists(table) and all(map(table.owns, entries))
        ):
            raise FileExistsError(
                f"{table_path} holds something other than the table {table.name}"
            )

        folder = f"{self.folder}/{table.name}"
        staging_path = f"{self.warehouse.root}/{folder}"
        with use_write_settings(df.sparkSession):
            table.writer(df).parquet(staging_path)
        days = table.days_among(files.names(staging_path))
        replaced_days = set(days if replacing == "their days" else replacing) & {
            *table.days_among(entries)
        }
        replaced_files = {
            **(stale_files or {}),
            **{d: files.names(table.folder_of(table_path, d)) for d in replaced_days},
        }
        updates, compacted = [], {}
        for day, old_files in replaced_files.items():
            if not all(
                name.startswith("part-") and name.endswith(".parquet")
                for name in old_files
            ):
                raise FileExistsError(
                    f"{table_path} holds files of another writer on {day}"
                )
            new_files = files.names(table.folder_of(staging_path, day))
            if day in replaced_days and len(old_files) > max(len(new_files), 1):
                compacted[day] = len(new_files)
            else:
                updates += [
                    (day, *pair)
                    for pair in zip_longest(old_files, new_files[: len(old_files)])
                ]
        file_counts = list(compacted.values())
        write = StagedWrite(
            table,
            serialize_schema(df),
            folder,
            days,
            updates,
            list(compacted),
            file_counts,
        )
        self.writes[table.name] = write
        return write
