"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a versioned commit file lists the folders that make up each
table. Readers use the latest commit, so they never see data from an in-progress or failed job.
Files are never overwritten. Only one job may write to a warehouse at a time.

Deletes are merge-on-read: deleted rows are recorded as tombstones in the table's ``removals``,
which readers anti-join, so write cost is proportional to the rows changed. Small folders and
tombstones are compacted as they accumulate.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from orderloom.functions.dates import month_start
from orderloom.operators.pruning import near
from orderloom.operators.sieve import filter_by_keys, split_by_bloom_filter
from orderloom.runtime import files
from orderloom.runtime.scratch import new_folder
from orderloom.sources.literals import literal_rows
from orderloom.tables import AUXILIARY_TABLES, Table, with_dependents

MAX_FOLDERS = 12
# A Parquet page is the smallest unit that a key filter can skip.
_SMALL_PAGES = {"parquet.page.row.count.limit": 2000}


@dataclass(frozen=True)
class Staged:
    """Rows written to storage but not yet attached to a table."""

    folders: list[str]
    row_count: int


EMPTY_STAGED = Staged([], 0)


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``.

    With ``by_month``, the fact table is partitioned by order month. This adds a shuffle on
    write, but lets reports that filter by month skip the files of other months.
    """

    spark: SparkSession
    root: str
    by_month: bool = False
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    @classmethod
    def temporary(cls, spark: SparkSession, by_month: bool = False) -> Warehouse:
        """Create an empty warehouse in shared scratch space that is deleted on process exit."""
        return cls(spark, new_folder(spark, "warehouse"), by_month)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot as of commit ``version``, defaulting to the latest."""
        if version is None:
            version = files.find_last_file_number(
                self.spark, self.commit_folder, _commit_name
            )
        if version == 0:
            return Snapshot(self, 0, {}, {})
        commit = files.read_text(
            self.spark, f"{self.commit_folder}/{_commit_name(version)}"
        )
        return Snapshot(self, version, **json.loads(commit))

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. Use one ``snapshot`` to read several tables consistently."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(
            self, base.version + 1, deepcopy(base.tables), deepcopy(base.notes)
        )
        yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            commit = json.dumps({"tables": txn.tables, "notes": txn.notes}, indent=1)
            file_name = _commit_name(txn.version)
            files.create_atomically(self.spark, self.commit_folder, file_name, commit)

    def stage(self, table: Table, rows: DataFrame) -> Staged:
        """Write ``rows`` in the layout of ``table`` without making them visible to readers."""
        folder, counts = self._write(table, table.project(rows), [], {})
        return _staged(folder, counts["all"])

    def stage_apart(
        self, table: Table, rows: DataFrame, **partition_exprs: Column
    ) -> Staged:
        """Stage ``rows`` partitioned on disk by ``partition_exprs``, keeping their Spark partitions."""
        rows = rows.select(
            *table.columns,
            *(expr.alias(name) for name, expr in partition_exprs.items()),
        )
        folder, counts = self._write(table, rows, list(partition_exprs), {})
        return _staged(folder, counts["all"])

    def stage_split(
        self, table: Table, rows: DataFrame, condition: Column
    ) -> tuple[Staged, Staged]:
        """Stage ``rows`` in one pass, split by ``condition`` into (non-matching, matching) sets.

        All columns are written, so the second set can be attached to a table with another schema.
        """
        flagged = rows.withColumn("aside", condition)
        folder, counts = self._write(
            table, flagged, ["aside"], {"aside": count_if("aside")}
        )
        return (
            _staged(f"{folder}/aside=false", counts["all"] - counts["aside"]),
            _staged(f"{folder}/aside=true", counts["aside"]),
        )

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read ``folders`` using the declared schema of ``table``."""
        if not folders:
            return literal_rows(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def free_replaced(self, table: Table) -> None:
        """Delete table folders this instance wrote that the latest commit does not reference."""
        latest = self.snapshot()
        in_use = json.dumps([latest.tables, latest.notes])
        for folder in sorted(self._made):
            if (
                folder.startswith(f"{table.layer}/{table.name}/")
                and folder not in in_use
            ):
                fs, path = files.resolve_hadoop_path(
                    self.spark, f"{self.root}/{folder}"
                )
                fs.delete(path, True)
                self._made.remove(folder)

    @property
    def commit_folder(self) -> str:
        return f"{self.root}/commits"

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        partition_cols: list[str],
        counts: dict[str, Column],
    ) -> tuple[str, dict[str, int]]:
        if self.by_month and table.month_of and "month" not in partition_cols:
            # Rebalancing writes a small month as one file and splits a skewed one across tasks.
            rows = rows.withColumn("month", month_start(table.month_of)).hint(
                "rebalance", "month"
            )
            partition_cols = [*partition_cols, "month"]
        folder = f"{table.layer}/{table.name}/{uuid4().hex}"
        observation = Observation()
        metrics = [
            count.alias(name) for name, count in {"all": F.count("*"), **counts}.items()
        ]
        rows = rows.observe(observation, *metrics)
        if table.key:
            rows = rows.sortWithinPartitions(*partition_cols, table.key)
        writer = rows.write.options(compression="zstd", **_SMALL_PAGES)
        writer.parquet(f"{self.root}/{folder}", partitionBy=partition_cols or None)
        self._made.add(folder)
        return folder, observation.get


@dataclass
class Snapshot:
    """A consistent view of the warehouse: each table's folders, plus job metadata in ``notes``."""

    warehouse: Warehouse
    version: int
    tables: dict[str, list[str]]
    notes: dict[str, Any]

    def folders(self, table: Table) -> list[str]:
        return self.tables.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read a table. If it was never loaded, return an empty DataFrame with its schema."""
        return self._current(table, self.folders(table))

    def read_near(
        self, table: Table, keys: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Read with data skipping, returning a superset of the rows whose ``key`` is in ``keys``."""
        df = self.read(table)
        return df.filter(near(keys, key or table.key)) if self.folders(table) else df

    def _current(self, table: Table, folders: list[str]) -> DataFrame:
        if folders and self.folders(table.removals):
            return table.project(self._with_files(table, folders))
        return self.warehouse.scan(table, folders)

    def _with_files(self, table: Table, folders: list[str]) -> DataFrame:
        df = self.warehouse.scan(table, folders).withColumn(
            "file", col("_metadata.file_name")
        )
        if not self.folders(table.removals):
            return df
        tombstones = self.read(table.removals)
        maybe_deleted, live = split_by_bloom_filter(df, {table.key: tombstones})
        return live.unionByName(
            maybe_deleted.join(tombstones, [table.key, "file"], "left_anti")
        )


class Transaction(Snapshot):
    """An uncommitted snapshot whose reads see its own writes.

    Threads may work on different tables of one transaction concurrently.
    """

    def reset(self) -> None:
        """Drop all tables in every layer and clear the job metadata."""
        self.tables.clear()
        self.notes.clear()

    def truncate(self, table: Table) -> None:
        """Truncate ``table``, cascading to dependent tables to avoid orphaned rows."""
        for target in with_dependents(table):
            for related in (target, *AUXILIARY_TABLES.get(target, ())):
                self.tables.pop(related.name, None)
                self.tables.pop(related.removals.name, None)
            self.tables[target.name] = []

    def attach(self, table: Table, staged: Staged) -> None:
        """Add staged rows to ``table``, creating it if it does not exist."""
        self.tables[table.name] = self.folders(table) + staged.folders
        if len(set(map(_staging_root, self.folders(table)))) > MAX_FOLDERS:
            self._gather_small_writes(table)

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append ``rows`` to ``table`` and return the number of rows written."""
        staged = self.warehouse.stage(table, rows)
        self.attach(table, staged)
        return staged.row_count

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Replace the contents of ``table`` with ``rows`` and return the number of rows written."""
        staged = self.warehouse.stage(table, rows)
        self.tables[table.name] = staged.folders
        self.tables.pop(table.removals.name, None)
        return staged.row_count

    def delete(self, table: Table, keys: DataFrame) -> DataFrame:
        """Delete and return the rows whose primary key is in ``keys``."""
        if not self.folders(table):
            return self.read(table)
        candidates = self._with_files(table, self.folders(table)).filter(
            near(keys, table.key)
        )
        deleted = self.warehouse.stage(
            table.removals, filter_by_keys(candidates, keys, table.key)
        )
        if deleted.folders:
            self.attach(table.removals, deleted)
            if len(self.folders(table.removals)) == MAX_FOLDERS and self._is_worn_out(
                table
            ):
                self.compact(table)
        return self.warehouse.scan(table, deleted.folders)

    def upsert(self, table: Table, staged: Staged) -> DataFrame:
        """Upsert staged rows by primary key and return the rows they replaced."""
        if not staged.folders:
            return self.warehouse.scan(table, [])
        replaced = self.delete(table, self.warehouse.scan(table, staged.folders))
        self.attach(table, staged)
        return replaced

    def compact(self, table: Table) -> None:
        """Rewrite a table as one folder sorted by key, dropping deleted rows."""
        self.replace(table, _repartition_for_write(table, self.read(table)))

    def rewrite(
        self, table: Table, folders: list[str], stage_fn: Callable[..., Staged]
    ) -> None:
        """Replace ``folders`` with the result of applying ``stage_fn`` to their live rows."""
        staged = stage_fn(self._current(table, folders))
        replaced = set(folders)
        untouched = [folder for folder in self.folders(table) if folder not in replaced]
        self.tables[table.name] = untouched + staged.folders

    def _gather_small_writes(self, table: Table) -> None:
        """Compact the smallest writes (at least two) until one exceeds twice the running total."""
        sizes = self._sizes(table)
        remaining = sorted(sizes, key=sizes.get, reverse=True)
        to_compact = [remaining.pop(), remaining.pop()]
        while remaining and sizes[remaining[-1]] <= 2 * sum(map(sizes.get, to_compact)):
            to_compact.append(remaining.pop())
        folders = [
            folder
            for folder in self.folders(table)
            if _staging_root(folder) in to_compact
        ]
        stage = self.warehouse.stage
        self.rewrite(
            table,
            folders,
            lambda rows: stage(table, _repartition_for_write(table, rows)),
        )

    def _is_worn_out(self, table: Table) -> bool:
        return 10 * sum(self._sizes(table.removals).values()) > sum(
            self._sizes(table).values()
        )

    def _sizes(self, table: Table) -> dict[str, int]:
        spark = self.warehouse.spark
        root = self.warehouse.root
        staging_roots = dict.fromkeys(map(_staging_root, self.folders(table)))
        return {
            path: files.folder_size_bytes(spark, f"{root}/{path}")
            for path in staging_roots
        }


def _staging_root(folder: str) -> str:
    """Return the root folder of a staged write, as a table may list individual month partitions."""
    return re.sub(r"/\w*month=.*", "", folder)


def _staged(folder: str, row_count: int) -> Staged:
    return Staged([folder], row_count) if row_count else EMPTY_STAGED


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(table.key) if table.key else rows.hint("rebalance")


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
