"""Hash-based sampling that keeps rows with the same key together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_SAMPLE_HASH_BITS = 53


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a pseudorandom ``fraction`` of the keys.

    Filtering on a hash of the key is deterministic and needs no shuffle. Tables sampled by the
    same key stay joinable, and new rows never change which existing keys are selected.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    key_hash = shiftrightunsigned(xxhash64(key, lit(seed)), 64 - _SAMPLE_HASH_BITS)
    return df.filter(key_hash < int(fraction * 2**_SAMPLE_HASH_BITS))
