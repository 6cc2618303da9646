"""Small corpora. All text, including insults and credentials, is synthetic test data."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion wh".split(),
    "de": "sch ei ung keit ü ä ß ch tz pf au ge ver lich zu".split(),
    "fr": "eau ou ai è é ç oi que eux ment elle ier aux tre".split(),
    "ru": "ст но то на ен ов ни ра во ко ы я щ ж".split(),
}
# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc variant row size count key group node root line lines first offset stream block shard "
    "score threshold rejected lang_pred secrets tree fingerprint leaks removed kept class_id "
    "is_duplicate removed_lines digest label n_bytes trained step place details _slice _part"
).split()


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, lang: str = "en") -> str:
    separators = [" "] * 30 + [", ", ". ", ". ", ".\n"]
    return "".join(
        word + rng.choice(separators) for word in words(rng, count, lang)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark, entries: Iterable, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts (ids are 0-based positions) or prefixes of (id, text, lang, source)."""

    def to_row(index: int, entry) -> tuple:
        fields = entry if isinstance(entry, tuple) else (index, entry)
        doc_id, text, lang, source = fields + (None, None, "en", "web")[len(fields) :]
        return doc_id, text, lang, source, None if text is None else len(text)

    rows = [to_row(index, entry) for index, entry in enumerate(entries)]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), SCHEMA
    )


def edge_case_rows(long_text_words: int = 120_000) -> list[tuple]:
    """Return rows covering nulls in each column; empty, wordless and long texts; duplicate rows and ids."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    return [
        (1001, None, "en", "web"),
        (1002, "", None, "web"),
        (1003, " \n\t!?", "en", None),
        (None, generate_text(rng, 50), "en", "web"),
        (None, generate_text(rng, 50), None, None),
        (1004, duplicate_text, "en", "web"),
        (1004, duplicate_text, "en", "web"),
        (1005, generate_text(rng, 40), "en", "web"),
        (1005, generate_text(rng, 40, "de"), "de", "books"),
        (-(2**63), "word", "en", "web"),
        (1006, generate_text(rng, long_text_words), "en", "books"),
        (1007, "x" * 70_000, "en", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_only_columns_changed(
    result: DataFrame, docs: DataFrame, *names: str
) -> list:
    """Assert that conflicting columns other than ``names`` are unchanged, and return the rows."""
    rows = result.collect()
    assert result.columns == docs.columns
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(names)
    )
    return rows


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
