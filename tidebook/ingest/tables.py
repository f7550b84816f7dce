"""Tables whose only source is landing zone files, derived directly from the archive of those files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.ingest import feeds
from tidebook.ingest.extracts import (
    extract_csv_records,
    inventory,
    extract_json_records,
)
from tidebook.ingest.feed import Feed
from tidebook.plans.catalog import Table
from tidebook.sources.landed import DROP_FILES

# These feeds have no landed history table.
ARCHIVED_FEEDS = (feeds.RATES, feeds.EFFORT, feeds.CONSENTS)


def feed_table(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the result of loading all of a feed's files into an empty table, without writing to the store."""
    lines = feed.archived_lines(lines)
    files = inventory(lines).where(
        feeds.resolve_feed_handler(F.col("feed")) == feed.handler
    )
    records = (
        extract_json_records(files)
        if feed is feeds.RATES
        else extract_csv_records(lines, files)
    )
    return feed.strategy.resolve(feed.accepted(feed.typed(records)))


def _declare_feed_table(feed: Feed, shared: bool = False) -> Table:
    return Table(feed.table, partial(feed_table, feed), (DROP_FILES,), shared=shared)


RATES = _declare_feed_table(feeds.RATES, shared=True)
EFFORT = _declare_feed_table(feeds.EFFORT)
CONSENTS = _declare_feed_table(feeds.CONSENTS)
