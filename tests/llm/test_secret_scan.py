"""Test secret scanning against a Python regex reference. All credentials are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from orderloom.llm import queries
from orderloom.llm.secret_scan import CLASSES, find_secrets, peak_entropy, redact
from tests.llm.corpora import (
    assert_only_columns_changed,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HIGH_ENTROPY_TOKEN = "q7Xv2LmZ9rT4bKw8YpD3sNf6"


def reference_find_secrets(text: str) -> list[str]:
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 8
    ]
    access_keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    hex_tokens = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    matches = {"assign": assignments, "access": access_keys, "hex": hex_tokens}
    findings = [
        (m.start(), f"{kind}:{m.start()}:{m.end()}")
        for kind in matches
        for m in matches[kind]
    ]
    return [span for _, span in sorted(findings, key=lambda pair: pair[0])]


def test_rules_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "🙂",
    ]
    fragments += [
        "AKIA",
        "ABCDEF012345",
        "0123456789abcdef",
        "short",
        "long.enough",
        "token=secret:",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [None, "token=12345678 🙂 " * 900]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in queries.secret_spans(spark, str(tmp_path)).collect():
        expected = reference_find_secrets(texts[row.doc_id] or "")
        counts = Counter(span.split(":")[0] for span in expected)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("entropy")
        ] == expected


@pytest.mark.parametrize("characters", CLASSES, ids=lambda characters: characters.kind)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng, width = random.Random(2), characters.window

    def entropy(window: str) -> float:
        return -sum(n / width * math.log2(n / width) for n in Counter(window).values())

    texts = [
        "".join(
            rng.choices(characters.alphabet[-rng.randint(1, 70) :], k=width + extra)
        )
        for extra in range(60)
    ]
    result_df = documents(spark, texts).select(
        "doc_id", peak_entropy(col("text"), characters)
    )
    expected = [
        max(entropy(t[i : i + width]) for i in range(len(t) - width + 1)) for t in texts
    ]
    assert [bits for _, bits in collect_sorted_rows(result_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_reports_high_entropy_strings_unless_allowlisted_or_already_matched(spark):
    cases = {
        f"é {HIGH_ENTROPY_TOKEN}.": ["entropy_mixed"],
        f"{'z' * 300}{HIGH_ENTROPY_TOKEN}{'z' * 300}": ["entropy_mixed"],
        "9F3A71C4E08B5D26A1F7C93E": ["entropy_hex"],
        f"token = {HIGH_ENTROPY_TOKEN}": ["assign"],
        "password: example123": ["assign"],
        f"example{HIGH_ENTROPY_TOKEN}": [],
        "3f2b8c1e-9d47-4a60-b5e2-7c81d0f96a34 TheQuickBrownFoxJumpsOverLazyDogs": [],
        "docs/v2/quick-brown_fox-jumps/over 40917283561928374650192837": [],
    }
    actual = collect_sorted_rows(
        find_secrets(documents(spark, cases)), "doc_id", "secrets.kind"
    )
    assert [kinds for _, kinds in actual] == list(cases.values())
    unsuppressed_df = find_secrets(documents(spark, cases), allow_list=())
    assert unsuppressed_df.filter(size("secrets") == 0).isEmpty()


def test_redaction_masks_overlapping_findings_once(spark):
    texts = [f"a token={'ab12' * 8}, é {HIGH_ENTROPY_TOKEN}", "clean", None]
    masked = collect_sorted_rows(
        redact(find_secrets(documents(spark, texts)), "#"), "doc_id", "text"
    )
    assert masked == [(0, "a #, é #"), (1, "clean"), (2, None)]


def test_edge_case_rows_have_no_findings_and_plan_has_no_shuffle_or_python_udf(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    rows = assert_only_columns_changed(find_secrets(docs), docs, "secrets")
    assert [row.secrets for row in rows] == [[]] * len(edge_case_rows())
    assert not re.search(
        "Exchange|Python", get_final_plan(find_secrets(documents(spark, [])))
    )
