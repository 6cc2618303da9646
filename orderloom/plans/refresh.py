"""The full refresh: run the five loads and publish their tables in one atomic commit.

Completed steps are checkpointed in the warehouse without being published, so a run that is
interrupted or whose Spark application fails can be resumed with the same ``run_id``.
"""

from __future__ import annotations

import threading
from concurrent.futures import Future
from dataclasses import asdict
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.loads import (
    STEPS,
    StepResult,
    LoadInput,
    Step,
    StoreStep,
    Written,
    resolve_steps,
)
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.runtime.scratch import short_lived
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.extracts import ByFeed, read_raw
from orderloom.sources.literals import literal_rows
from orderloom.sources.warehouse import Snapshot, Warehouse
from orderloom.tables import (
    LANDED_FILES,
    LOAD_AUDIT,
    LOAD_WATERMARK_KEY,
    REJECTED_RUN_KEY,
    SALES_TABLES,
    Table,
)

_UNFINISHED_REFRESH_KEY = "unfinished_refresh"


class Refresh:
    """A single attempt at a run, resuming from the run's checkpoint if one exists.

    The ``run_id`` identifies the input: use a new one when the raw rows or the rules change.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        extract: ByFeed,
        run_id: str | None = None,
        rules: ProductRules = DEFAULT_PRODUCT_RULES,
    ) -> None:
        self._warehouse = warehouse
        self._extract = extract
        self._rules = rules
        self.run_id = run_id or uuid4().hex
        checkpoint = warehouse.snapshot().notes.get(_UNFINISHED_REFRESH_KEY)
        is_resuming = checkpoint is not None and checkpoint["run_id"] == self.run_id
        self.attempt: int = checkpoint["attempt"] + 1 if is_resuming else 1
        self._finished: list[dict[str, Any]] = (
            checkpoint["steps"] if is_resuming else []
        )
        self._noting = threading.Lock()

    def load(self, *tables: Table) -> Refresh:
        """Load ``tables`` and their dependencies, or all five tables by default.

        Steps run concurrently, and each blocks only until its upstream tables are written.
        A step is checkpointed only after its row counts are reconciled.
        """
        spark = self._warehouse.spark
        checkpointed_tables = self._tables()
        completed_numbers = {record["step"] for record in self._finished}
        pending_steps = [
            step
            for step in resolve_steps(tables or SALES_TABLES)
            if step.number not in completed_numbers
        ]
        futures: dict[Step, Future[Written]] = {
            step: Future() for step in pending_steps
        }

        def run_step(step: Step) -> None:
            try:
                typed = step.prepare(self._extract)
                upstream_steps = (
                    other for other in pending_steps if other.number in step.needs
                )
                upstream_tables = {
                    s.table.name: futures[s].result().loaded.folders
                    for s in upstream_steps
                }
                draft = Snapshot(
                    self._warehouse, 0, checkpointed_tables | upstream_tables, {}
                )
                load_input = LoadInput(typed, self._rules, draft)
                futures[step].set_result(step.write(load_input))
            except BaseException as error:
                futures[step].set_exception(error)
                raise
            self._note_finished(
                step, step.account_for(load_input, futures[step].result())
            )

        with short_lived(spark):
            run_concurrently(
                spark, *(partial(run_step, step) for step in pending_steps)
            )
        return self

    def publish(self, strict: bool = False) -> DataFrame:
        """Finish the run by atomically replacing the loaded tables, and return its audit.

        Tables that reference a replaced table are truncated unless they were loaded too. A
        ``strict`` run that has quarantined any row publishes only its audit and its
        ``violation_report``, and readers still see the previous tables and their quarantine.
        """
        committed = not (
            strict and any(record["rows_quarantined"] for record in self._finished)
        )
        run_status = {"run_id": self.run_id, "committed": committed}
        audit_records = [record | run_status for record in self._finished]
        staged_audit = self._warehouse.stage(
            LOAD_AUDIT,
            literal_rows(self._warehouse.spark, LOAD_AUDIT.schema, audit_records),
        )
        step_records = {STEPS[record["step"] - 1]: record for record in self._finished}
        watermarks = {
            s.feed: step_records[s]["read_up_to"]
            for s in step_records
            if isinstance(s, StoreStep)
        }
        with self._warehouse.transaction() as txn:
            if committed:
                for step in step_records:
                    txn.truncate(step.table)
                txn.tables.update(self._tables())
                txn.notes.pop(REJECTED_RUN_KEY, None)
                txn.notes[LOAD_WATERMARK_KEY] = {
                    feed.name: watermark for feed, watermark in watermarks.items()
                }
            else:
                landed_files_entry = {LANDED_FILES.name: txn.folders(LANDED_FILES)}
                txn.notes[REJECTED_RUN_KEY] = self._tables() | landed_files_entry
            txn.attach(LOAD_AUDIT, staged_audit)
            txn.notes.pop(_UNFINISHED_REFRESH_KEY, None)
        return self._warehouse.scan(LOAD_AUDIT, staged_audit.folders)

    def _note_finished(self, step: Step, result: StepResult) -> None:
        step_metadata = {"step": step.number, "table_name": step.table.name}
        with self._noting, self._warehouse.transaction() as txn:
            self._finished.append(
                step_metadata | {"loaded_in_attempt": self.attempt} | asdict(result)
            )
            checkpoint = {
                "run_id": self.run_id,
                "attempt": self.attempt,
                "steps": self._finished,
            }
            txn.notes[_UNFINISHED_REFRESH_KEY] = checkpoint

    def _tables(self) -> dict[str, list[str]]:
        """Return completed steps' folders by table name, excluding interrupted steps' output."""
        folders_by_table: dict[str, list[str]] = {}
        for record in self._finished:
            for name, folders in record["folders"].items():
                folders_by_table[name] = folders_by_table.get(name, []) + folders
        return folders_by_table


def refresh(
    warehouse: Warehouse,
    extract: ByFeed,
    *,
    strict: bool = False,
    run_id: str | None = None,
    rules: ProductRules = DEFAULT_PRODUCT_RULES,
) -> DataFrame:
    """Load and publish all five tables, and return the audit of the run."""
    return Refresh(warehouse, extract, run_id, rules).load().publish(strict)


def build_temp_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table, by_month: bool = False
) -> Warehouse:
    """Build a temporary warehouse with ``tables`` and their dependencies from an extract folder."""
    warehouse = Warehouse.temporary(spark, by_month)
    feeds = {step.feed for step in resolve_steps(tables)}
    extract = {feed: read_raw(spark, data_dir, feed) for feed in feeds}
    Refresh(warehouse, extract).load(*tables).publish()
    return warehouse
