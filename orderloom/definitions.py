"""Reference SQL for each expected result, used to verify the Spark jobs against DuckDB.

Each package stores its definitions as ``sql/<result>.sql``. They favor readability over
performance: days are counted individually, and groups are joined pairwise.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from orderloom.feeds import FEEDS

# Selecting from ``delivered_<result>`` computes that result from the landed CSV files.
_DELIVERED_PREFIX = "delivered_"


@cache
def definitions() -> dict[str, str]:
    """Return all SQL definitions by name. A definition may reference others as tables."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in sql_files}


def statement(name: str) -> str:
    """Build a single SQL statement for ``name`` that depends only on the input tables."""
    return _build_select_sql(name, {})


def _build_select_sql(name: str, base_ctes: dict[str, str]) -> str:
    ctes = dict(base_ctes)
    _collect_ctes(name, ctes)
    clauses = ",\n".join(
        f"{cte_name} AS (\n{cte_sql}\n)" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    if name.startswith(_DELIVERED_PREFIX):
        _collect_ctes("landed_records", ctes)
        raw_tables = {
            feed.raw_table: "SELECT source_row, NULL::TIMESTAMP AS loaded_at, "
            + ", ".join(
                f"fields[{i}] AS {column}"
                for i, column in enumerate(feed.raw_columns, 1)
            )
            + f" FROM landed_records WHERE feed = '{feed.name}'"
            for feed in FEEDS
        }
        ctes[name] = _build_select_sql(name.removeprefix(_DELIVERED_PREFIX), raw_tables)
    elif name in definitions():
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name]):
            _collect_ctes(dependency, ctes)
        ctes[name] = definitions()[name]
