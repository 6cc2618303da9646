"""Read deliveries from a folder of CSV files, using input splits regardless of file size."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from fnmatch import fnmatchcase
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from orderloom.feeds import FEEDS, Feed
from orderloom.operators.joins import union_all
from orderloom.runtime.files import (
    FileEntry,
    describe_file,
    make_file_describer,
    list_files_recursively,
)
from orderloom.runtime.session import many_small_files
from orderloom.sources.csv_splits import parse_split_files
from orderloom.sources.deliveries import Deliveries
from orderloom.sources.literals import literal_rows

# Maps glob patterns, matched against paths relative to the input folder, to feeds.
FeedPatterns = Mapping[str, Feed]

_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2)"
_LISTING_SCHEMA = "file_id bigint, feed string, file_name string, is_packed boolean, is_hidden boolean"
_LINES_SCHEMA = "file_name string, feed string, length bigint, split bigint, place bigint, line string"
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)[_.]|\._COPYING_$")
_FILE_COUNT_THRESHOLD = 1000


class NamedFile(NamedTuple):
    """A file with a caller-specified feed. Files are loaded in order of their unique IDs."""

    file_id: int
    path: str
    feed: str | None


def read_csv_files(spark: SparkSession, files: Iterable[NamedFile]) -> Deliveries:
    """Read the given files, assigning statuses by the same rules as ``read_csv_folder``."""
    describe_cached = make_file_describer(spark)
    known_feeds = {feed.name for feed in FEEDS}

    def resolve_file(path: str, feed: str | None) -> FileEntry:
        # Skip the existence check for files Spark will read; the reader fails if one is missing.
        will_read = feed in known_feeds and not _HIDDEN_PATH_PATTERN.search(
            path.rpartition("/")[2]
        )
        return describe_cached(path) if will_read else describe_file(spark, path)

    return _read(
        spark,
        ((file_id, resolve_file(path, feed), feed) for file_id, path, feed in files),
    )


def read_csv_folder(
    spark: SparkSession, folder: str, patterns: FeedPatterns | None = None
) -> Deliveries:
    """Read the files under ``folder``, assigning each a status and a 1-based ID in path order.

    Empty files land with no records, and compressed files are handled like any other. Files that
    match no feed are marked 'unknown_feed'. Files that match a feed but have a path component
    starting with ``_`` or ``.`` are marked 'hidden', as by convention they are still being written.
    """
    files = list_files_recursively(spark, folder)
    feed_names = (
        feed and feed.name for feed in (resolve_feed(file, patterns) for file in files)
    )
    return _read(spark, zip(count(1), files, feed_names))


def resolve_feed(file: FileEntry, patterns: FeedPatterns | None = None) -> Feed | None:
    """Return the feed for the first matching pattern, falling back to a file name match.

    A file name matches if it is the feed name (case-insensitive, with ``-`` treated as ``_``)
    followed by optional non-letters and ``.csv``. For example, ``Products 2024-01.csv`` matches
    but ``products_old.csv`` does not.
    """
    pattern_matches = (
        f for pattern, f in (patterns or {}).items() if fnmatchcase(file.below, pattern)
    )
    name = file.below.rpartition("/")[2].lower().replace("-", "_")
    name_matches = (
        f
        for f in FEEDS
        if re.fullmatch(rf"{f.name}[^a-z]*\.csv(?:{_COMPRESSED_SUFFIX_PATTERN})?", name)
    )
    return next(pattern_matches, None) or next(name_matches, None)


def _read(
    spark: SparkSession, files: Iterable[tuple[int, FileEntry, str | None]]
) -> Deliveries:
    listing = []
    paths_by_feed = {feed.name: [] for feed in FEEDS}
    for file_id, file, feed in files:
        is_hidden = bool(_HIDDEN_PATH_PATTERN.search(file.below))
        listing.append(
            {
                "file_id": file_id,
                "feed": feed,
                "file_name": file.uri,
                "is_packed": bool(
                    re.search(f"{_COMPRESSED_SUFFIX_PATTERN}$", file.path)
                ),
                "is_hidden": is_hidden,
            }
        )
        if feed in paths_by_feed and not is_hidden:
            paths_by_feed[feed].append(file.path)
    if len({entry["file_name"] for entry in listing}) < len(listing):
        raise ValueError("A file is listed twice")
    if len(listing) <= _FILE_COUNT_THRESHOLD:
        listing_df = literal_rows(spark, _LISTING_SCHEMA, listing)
    else:
        listing_df = spark.createDataFrame(listing, _LISTING_SCHEMA)
    with many_small_files(spark):
        lines = union_all(
            _read_text_lines(spark, paths_by_feed[feed.name], feed) for feed in FEEDS
        )
        return parse_split_files(listing_df, lines)


def _read_text_lines(spark: SparkSession, paths: list[str], feed: Feed) -> DataFrame:
    if not paths:
        return literal_rows(spark, _LINES_SCHEMA)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(escaped_paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        lit(feed.name).alias("feed"),
        col("_metadata.file_size").alias("length"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
