"""Job cost metrics from the Spark event log, and a dataset whose changes affect few order lines."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from tests.builders import delete, header, line, product, upsert, write_extracts
from tests.support import event_log, events, settings

N_LINES = 20_000


def collect_task_metrics(
    spark, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` with automatic broadcast joins disabled and return each task's metrics."""
    log_path = folder / uuid4().hex
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), event_log(
        spark, log_path
    ):
        action()
    return [
        task["Task Metrics"]
        for task in events(log_path, "TaskEnd")
        if "Task Metrics" in task
    ]


def count_shuffled_rows(spark, folder: Path, action: Callable[[], object]) -> int:
    tasks = collect_task_metrics(spark, folder, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def write_uniform_dataset(folder: Path) -> str:
    return write_extracts(
        folder,
        products=[product(n) for n in range(101)],
        headers=[header(n) for n in range(199)],
        lines=[line(n, n % 200, n % 101) for n in range(N_LINES)],
        product_changes=[upsert(product(3, color="Blue")), delete(productid=4)],
        header_changes=[upsert(header(7, freight="3")), upsert(header(199))],
        line_changes=[
            upsert(line(1, 1, 1, orderqty="2")),
            delete(salesorderdetailid=2),
        ],
    )
