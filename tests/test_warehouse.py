from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count

from orderloom.operators import pruning
from orderloom.runtime import scratch
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.views import create_views
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import (
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    STORE_LINES,
    STORE_PRODUCTS,
    Table,
    with_dependents,
)
from tests.support import collect_sorted_rows

VISITS = Table(
    "store", "visits", {"id": "bigint", "day": "date"}, key="id", month_of="day"
)


def visits(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id", "make_date(2024, 1 + id % 3, 5) AS day"
    )


def read_stored_ids(snapshot) -> list[int]:
    return [row[0] for row in collect_sorted_rows(snapshot.read(VISITS), "id")]


def test_unloaded_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(PUBLISH_ORDERS)
    assert df.isEmpty() and df.dtypes == list(PUBLISH_ORDERS.types.items())


def test_changes_are_visible_after_commit_and_old_snapshots_stay_readable(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        assert txn.append(VISITS, visits(spark, 0, 2)) == 2
        assert read_stored_ids(txn) == [0, 1] and read_stored_ids(warehouse) == []
    with warehouse.transaction() as txn:
        txn.replace(VISITS, visits(spark, 5, 6))
    assert read_stored_ids(warehouse) == [5] and read_stored_ids(
        warehouse.snapshot(1)
    ) == [0, 1]


def test_snapshot_resolves_latest_version_for_any_history_length(warehouse):
    for version in range(1, 19):
        with warehouse.transaction() as txn:
            txn.notes["number"] = version
        assert warehouse.snapshot().version == version


def test_failed_transaction_is_not_committed(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.append(VISITS, visits(spark, 0, 2))
        txn.notes["share"] = 1 / 0
    assert warehouse.snapshot().version == 0


def test_second_commit_of_concurrent_transactions_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_txn:
        with warehouse.transaction() as quick_txn:
            quick_txn.notes["writer"] = "quick"
        slow_txn.notes["writer"] = "slow"
    assert warehouse.snapshot().notes == {"writer": "quick"}


def test_upsert_does_not_rewrite_files_until_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "zone=a b%"), by_month=True)
    with warehouse.transaction() as txn:
        txn.append(VISITS, visits(spark, 0, 9))
    files_before = warehouse.read(VISITS).inputFiles()
    with warehouse.transaction() as txn:
        replaced_df = txn.upsert(VISITS, warehouse.stage(VISITS, visits(spark, 8, 10)))
    assert len(files_before) == 3 and set(files_before) <= set(
        warehouse.read(VISITS).inputFiles()
    )
    assert collect_sorted_rows(replaced_df, "id") == [(8,)] and read_stored_ids(
        warehouse
    ) == list(range(10))
    create_views(warehouse.snapshot(), [VISITS])
    assert collect_sorted_rows(spark.table("store.visits")) == collect_sorted_rows(
        warehouse.read(VISITS)
    )

    with warehouse.transaction() as txn:
        txn.compact(VISITS)
    assert len(txn.read(VISITS).inputFiles()) == 3 and read_stored_ids(
        warehouse
    ) == list(range(10))


def test_folder_count_stays_bounded_across_many_commits(spark, warehouse, monkeypatch):
    monkeypatch.setattr("orderloom.sources.warehouse.MAX_FOLDERS", 3)
    with warehouse.transaction() as txn:
        txn.append(VISITS, visits(spark, 0, 100_000))
    (base_folder,) = warehouse.snapshot().folders(VISITS)
    for start in range(99_999, 100_008):
        with warehouse.transaction() as txn:
            txn.upsert(VISITS, warehouse.stage(VISITS, visits(spark, start, start + 2)))
        assert max(map(len, txn.tables.values())) <= 3 and base_folder in txn.folders(
            VISITS
        )
    assert read_stored_ids(warehouse) == list(range(100_009))

    for start in range(0, 90_000, 30_000):
        with warehouse.transaction() as txn:
            txn.delete(VISITS, visits(spark, start, start + 30_000))
    assert base_folder not in txn.folders(VISITS)
    assert read_stored_ids(warehouse) == list(range(90_000, 100_009))


def test_pruning_ranges_cover_all_non_null_keys(spark, monkeypatch):
    sparse_keys = [None, -(2**63), 2**63 - 1, *(n**7 for n in range(-60, 60))]
    keys_df = spark.createDataFrame([(key,) for key in sparse_keys], "id long")
    for max_blocks in (4096, 20):
        monkeypatch.setattr(pruning, "_MAX_BLOCKS", max_blocks)
        assert (
            keys_df.filter(pruning.near(keys_df, "id")).count() == len(sparse_keys) - 1
        )
    two_keys_df = spark.range(5, 9000, 8000)
    assert collect_sorted_rows(
        spark.range(9000).filter(pruning.near(two_keys_df, "id"))
    ) == [(5,), (8005,)]


def test_pruning_scans_hashed_keys_only_twice(spark, monkeypatch):
    keys_df = spark.range(20_000).selectExpr("xxhash64(id) AS id")
    original_collect = type(keys_df).collect
    collect_calls = []
    monkeypatch.setattr(
        type(keys_df),
        "collect",
        lambda df: collect_calls.append(df) or original_collect(df),
    )
    range_predicate = pruning.near(keys_df, "id")
    assert len(collect_calls) == 2
    assert keys_df.filter(range_predicate).count() == 20_000


def test_dependents_follow_foreign_keys_only():
    assert with_dependents(STORE_PRODUCTS) == [STORE_PRODUCTS, STORE_LINES]
    assert with_dependents(PUBLISH_PRODUCT) == [PUBLISH_PRODUCT, PUBLISH_ORDERS]
    assert with_dependents(STORE_LINES) == [STORE_LINES]


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scope_deletes_only_its_own_scratch_files(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch.short_lived(spark):
        scoped_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_iteration_materializer_keeps_only_latest_state(spark):
    materialize_step = scratch.make_iteration_materializer(spark)
    first_df, _ = materialize_step(spark.range(3), rows=count("*"))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    second_df, metrics = materialize_step(first_df.filter("id > 0"), rows=count("*"))
    assert second_df.count() == metrics["rows"] == 2 and not any(
        file.exists() for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_actions_inherit_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("team", "sales")
    results = run_concurrently(
        spark, lambda: spark_context.getLocalProperty("team"), spark.range(4).count
    )
    assert results == ["sales", 4]
