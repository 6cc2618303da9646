"""Pack fixed-width records into one row per shard, leaving grouping and compression to Spark.

Each row stores its records as a single binary value. Spark copies binary values in bulk, whereas
it would convert an array to and from Arrow element by element.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import lengths_to_offsets, find_runs
from orderloom.llm.words import to_utf8_buffers

SHARD_SCHEMA = "shard long, records binary"


def build_shard_rows(
    hashes: np.ndarray, n_shards: int, records: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the records into one ``SHARD_SCHEMA`` row per non-empty shard."""
    sort_indices, shard_ids = sort_by_shard(hashes, n_shards)
    return build_presorted_shard_rows(shard_ids, records.take(sort_indices))


def sort_by_shard(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the hashes by shard, and the sorted shard ids."""
    shard_ids = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids.take(sort_indices)


def build_presorted_shard_rows(
    shard_ids: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Build ``SHARD_SCHEMA`` rows from records already ordered by ``sort_by_shard``."""
    starts, sizes = find_runs(shard_ids)
    offsets = pa.array(
        lengths_to_offsets(sizes) * records.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(records.view(np.uint8))
    values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])
    return pa.record_batch(
        {"shard": shard_ids[starts].astype(np.int64), "records": values}
    )


def decode_shard_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode rows from ``build_shard_rows`` into an array of ``dtype`` records."""
    return to_utf8_buffers(table["records"].combine_chunks())[0].view(dtype)
