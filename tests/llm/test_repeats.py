"""Test exact substring deduplication against a brute-force sliding window reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import parcels, repeats
from orderloom.llm.words import to_utf8_buffers
from tests.llm.corpora import (
    assert_only_columns_changed,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts: list[str], width: int, **options) -> None:
    rows = random.Random(0).sample(list(enumerate(texts)), len(texts))
    result_df = repeats.remove_repeats(documents(spark, rows), width, **options)
    seen = set()
    for row in result_df.orderBy("doc_id").collect():
        data = row.text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        assert [tuple(s) for s in row.removed] == [
            m.span() for m in re.finditer(b"x+", duplicate_mask)
        ]
        assert row.kept == bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    original = generate_text(rng, 150)
    common_line = generate_text(rng, 14)
    multibyte_text = generate_text(rng, 60, "ru")
    return [
        *(original[:size] for size in (99, 99, 100, 100, 101)),
        original[100:150],
        original[150:],
        *[original] * 30,
        *(apply_random_edits(rng, original, n % 9) for n in range(30)),
        *(
            f"{generate_text(rng, 12)} {common_line} {generate_text(rng, 12)}"
            for _ in range(200)
        ),
        *(
            "a" * 99,
            "a" * 100,
            "a" * 101,
            "ab" * 200,
            generate_text(rng, 7) * 9,
            generate_text(rng, 20) * 3,
        ),
        *(
            f"é{multibyte_text}ü",
            f"è{multibyte_text}ö",
            generate_text(rng, 15_000) + original,
        ),
    ]


def test_matches_brute_force_with_100_byte_windows(spark, texts):
    assert_matches_brute_force(spark, texts, 100)


def test_result_is_unchanged_by_small_shards_multistage_shuffle_and_hot_anchors(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    monkeypatch.setattr(repeats, "_BATCH_BYTES", 5000)
    assert len(repeats._find_hot_anchors(documents(spark, texts), 100, 1000))
    assert_matches_brute_force(spark, texts, 100, passes=3, shard_windows=1000)


@pytest.mark.parametrize("width", [8, 13, 30])
def test_matches_brute_force_with_short_windows_on_binary_alphabet(spark, width):
    rng = random.Random(width)
    weights = (1, width // 4)
    texts = [
        "".join(rng.choices("ab", weights, k=rng.randrange(120))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, width, passes=1)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows(), partitions=2))
    rows = assert_only_columns_changed(
        repeats.remove_repeats(docs), docs, "removed", "kept"
    )
    assert len(rows) == len(edge_case_rows())
    assert all(
        r.kept == (b"x" if r.doc_id == 1007 else (r.text or "").encode()) for r in rows
    )
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
    assert repeats.remove_repeats(documents(spark, [None])).first().kept == b""


def test_each_duplicate_of_a_hot_passage_is_emitted_as_one_span():
    texts = pa.array([generate_text(random.Random(9), 80)] * 50)
    batch = pa.record_batch(
        {"doc": np.arange(50), "variant": np.zeros(50, int), "text": texts}
    )
    hot_anchors, _, _ = repeats._anchor_runs(*to_utf8_buffers(texts), 100)
    lengths = repeats._extract_segments(batch, 100, hot_anchors, 0, 1)["copy_length"]
    assert lengths[lengths > 0].tolist() == [len(texts[0].as_py())] * 49
