"""Registry of the queries that run on an extract directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "plans",
    "reports",
    "quality",
    "incremental",
    "streaming",
    "estimates",
    "mining",
    "models",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a topic's ``queries`` module."""
    module = import_module(f"orderloom.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
