"""CSV deliveries: a validation status for each file and the records of the accepted files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from orderloom.feeds import FEEDS, Feed
from orderloom.functions.csv_text import is_well_formed, split_records, split_fields
from orderloom.operators.rules import first_match


@dataclass(frozen=True)
class Deliveries:
    """A set of delivered files. Each file is accepted or rejected as a whole.

    ``files`` has file_id, feed, file_name, content and a status of 'landed', 'malformed', 'hidden'
    or 'unknown_feed'. ``records`` has file_id, feed, record_no and the unparsed record text.
    """

    files: DataFrame
    records: DataFrame

    def only(self, feed: Feed) -> Deliveries:
        """Filter the files and records to a single feed."""
        matches_feed = col("feed") == feed.name
        return Deliveries(
            self.files.filter(matches_feed), self.records.filter(matches_feed)
        )

    def rows(self, feed: Feed) -> DataFrame:
        """Parse the feed's records into its raw string columns, with file_id and record_no."""
        return split_fields(
            self.only(feed).records.drop("feed"), "record", feed.raw_columns
        )


def parse_whole_files(file_contents: DataFrame) -> Deliveries:
    """Validate files stored one per row and split them into records without a shuffle."""
    content = col("content")
    status_rules = [
        (
            col("feed") == feed.name,
            when(is_well_formed(content, len(feed.fields)), "landed").otherwise(
                "malformed"
            ),
        )
        for feed in FEEDS
    ]
    files = file_contents.withColumn(
        "status", first_match(status_rules, "unknown_feed")
    )
    records = (
        files.filter("status = 'landed'")
        .select(
            "file_id",
            "feed",
            posexplode(split_records(content)).alias("record_no", "record"),
        )
        .filter("record_no > 0 AND record <> ''")
        .withColumn("record_no", col("record_no").cast("bigint"))
    )
    return Deliveries(files, records)
