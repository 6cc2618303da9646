"""Batch large numbers of small records into a few compressed rows for shuffling.

One row per shingle or n-gram would be several times the size of the corpus. Instead, each task
packs all records for a destination address (the shuffle key) into one compressed batch, called a
parcel, and Spark groups the parcels by address.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from orderloom.llm.arrays import lengths_to_offsets, find_runs, mix64

PARCEL_SCHEMA = "address long, parcel binary"
FAN_OUT = 512

#: Maps each column name to an array of numbers or ``bytes`` objects.
Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class Router:
    """Routes records to about ``size`` addresses, which are zero-based indexes or hashes.

    With more than ``FAN_OUT`` addresses, a task's parcels would shrink to single records, so the
    shuffle runs in multiple stages, each grouping by one more base-``FAN_OUT`` digit of the address.
    """

    size: int

    @classmethod
    def holding(cls, amount: float, per_address: int) -> Router:
        return cls(int(amount // per_address) + 1)

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes evenly across the addresses, preserving their order."""
        return ((hashes >> 32) * np.uint64(self.size) >> 32).view(np.int64)

    def send(self, addresses: np.ndarray, **records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``PARCEL_SCHEMA`` rows that route each record to its address."""
        return self._towards(addresses, records, FAN_OUT)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Run any intermediate shuffle stages and group the parcels by destination address."""
        modulus = FAN_OUT
        while modulus < self.size:
            modulus *= FAN_OUT
            parcels = parcels.groupBy("address").applyInArrow(
                self._relay(modulus), PARCEL_SCHEMA
            )
        return parcels.groupBy("address")

    def receive(
        self,
        parcels: DataFrame,
        handler: Callable[[int, Columns], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the parcels and apply ``handler`` to each address and its records."""

        def process_group(table):
            return pa.Table.from_batches(
                [handler(table["address"][0].as_py(), unpack_all(table))]
            )

        return self.deliver(parcels).applyInArrow(process_group, schema)

    def _relay(self, modulus: int) -> Callable[[pa.Table], pa.Table]:
        def forward(table):
            records = unpack_all(table)
            return pa.Table.from_batches(
                [self._towards(records.pop("address"), records, modulus)]
            )

        return forward

    def _towards(
        self, addresses: np.ndarray, records: Columns, modulus: int
    ) -> pa.RecordBatch:
        if modulus < self.size:
            salt = int(mix64(addresses).sum()) % -(-self.size // modulus)
            records = {**records, "address": addresses}
            addresses = addresses % modulus + modulus * salt
        if (addresses[1:] < addresses[:-1]).any():
            min_dtype = np.min_scalar_type(addresses.view(np.uint64).max())
            order = np.argsort(addresses.astype(min_dtype), kind="stable")
            addresses, records = addresses[order], {
                k: v[order] for k, v in records.items()
            }
        starts, lengths = find_runs(addresses)
        parcels = [
            pack({name: values[start:end] for name, values in records.items()})
            for start, end in zip(starts, starts + lengths)
        ]
        return parcel_rows(addresses[starts], parcels)


def cogroup_parcels(
    left_groups: GroupedData,
    right_groups: GroupedData,
    handler: Callable[[int, Columns, Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Cogroup parcels and apply ``handler`` to each address that has records on both sides."""

    def process_cogroup(left, right):
        if not (len(left) and len(right)):
            return pa.table({})
        batch = handler(left["address"][0].as_py(), unpack_all(left), unpack_all(right))
        return pa.Table.from_batches([batch])

    return left_groups.cogroup(right_groups).applyInArrow(process_cogroup, schema)


def map_parcels(
    parcels: DataFrame,
    handler: Callable[[int, Columns], pa.RecordBatch],
    schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Apply ``handler`` to each parcel independently, without a shuffle."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, parcel in zip(batch["address"], batch["parcel"]):
                yield handler(address.as_py(), unpack(parcel.as_py()))

    return parcels.select("address", "parcel").mapInArrow(process_batches, schema)


def sort_by_slot(replies: Columns) -> Columns:
    """Sort replies into request order, using the request index returned in ``slot``."""
    order = np.empty(len(replies["slot"]), np.int64)
    order[replies["slot"]] = np.arange(len(order))
    return {name: values[order] for name, values in replies.items() if name != "slot"}


def build_reply_columns(sender: int, n_requests: int) -> Columns:
    """Build the ``sender`` and ``slot`` columns used to match replies to their requests."""
    return {
        "sender": np.full(n_requests, sender),
        "slot": np.arange(n_requests, dtype=np.int32),
    }


def parcel_rows(addresses: Iterable[int], parcels: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(addresses, pa.int64()), pa.array(parcels, pa.binary())]
    return pa.record_batch(columns, ["address", "parcel"])


def pack(columns: Columns) -> bytes:
    """Serialize and compress arrays as byte planes, which suits small or sorted numbers."""
    layout, chunks = [], []
    for name, values in columns.items():
        is_bytes = values.dtype == object
        numbers = (
            np.fromiter(map(len, values), np.int64, len(values)) if is_bytes else values
        )
        unsigned = numbers.view(f"<u{numbers.itemsize}")
        min_value, max_value = (
            (int(unsigned.min()), int(unsigned.max())) if len(values) else (0, 0)
        )
        n_planes = ((max_value - min_value).bit_length() + 7) // 8
        planes = (unsigned - min_value).view(np.uint8).reshape(-1, numbers.itemsize).T
        chunks.append(np.ascontiguousarray(planes[:n_planes]).tobytes())
        chunks.extend(values if is_bytes else ())
        layout.append(
            (name, numbers.dtype.str, len(values), min_value, n_planes, is_bytes)
        )
    body = b"".join(chunks)
    return (
        json.dumps([len(body), layout]).encode()
        + b"\n"
        + pa.compress(body, "zstd", True)
    )


def unpack(parcel: bytes) -> Columns:
    header, _, compressed = parcel.partition(b"\n")
    size, layout = json.loads(header)
    body = pa.decompress(compressed, size, "zstd", True)
    offset = 0
    columns = {}
    for name, dtype, length, min_value, n_planes, is_bytes in layout:
        values = np.zeros(length, dtype)
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T[:n_planes]:
            plane[:] = np.frombuffer(body, np.uint8, length, offset)
            offset += length
        values.view(f"<u{values.itemsize}")[:] += min_value
        if is_bytes:
            boundaries = (offset + lengths_to_offsets(values)).tolist()
            values = np.fromiter(
                (body[start:end] for start, end in pairwise(boundaries)), object, length
            )
            offset = boundaries[-1]
        columns[name] = values
    return columns


def unpack_all(parcels: pa.Table) -> Columns:
    """Unpack and concatenate all parcels in a deterministic order, regardless of arrival order."""
    parts = [unpack(parcel) for parcel in sorted(parcels["parcel"].to_pylist())]
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }
