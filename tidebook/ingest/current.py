"""Current state of the landed tables: the history in the input folder plus the ingested files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.ingest import feeds
from tidebook.sources.archive import WithArchives, archive_table_name
from tidebook.sources.landed import (
    ACCOUNT_MOVES,
    HOLDINGS,
    LANDED_TABLES,
    MONTHLY_RETURNS,
    SURVEY_RECORDS,
)

# Feeds that supply part of a landed table, tagged with constant columns. All other feeds store a complete table.
_PARTIAL_FEEDS = (
    (feeds.ACCOUNT_EVENTS, ACCOUNT_MOVES, {}),
    (feeds.TRANSFERS, ACCOUNT_MOVES, {"kind": "transferencia"}),
    (feeds.RETURNS, MONTHLY_RETURNS, {}),
    (feeds.POSITIONS, HOLDINGS, {"custody": "house"}),
    (feeds.EXTERNAL_POSITIONS, HOLDINGS, {"custody": "external"}),
    (feeds.SURVEY_SENDS, SURVEY_RECORDS, {"side": "send"}),
    (feeds.SURVEY_ANSWERS, SURVEY_RECORDS, {"side": "answer"}),
)
# Stored tables that contain only the rows ingested on top of the landed history.
HISTORY_APPEND_TABLES = {
    feed.table for feed, _, _ in _PARTIAL_FEEDS if not feed.starts_from
}


def get_tables_after_ingest(store: WithArchives, data_dir: str) -> dict[str, DataFrame]:
    """Return, by name, the landed tables that combine their history with feeds loaded or archived in `store`."""
    tables = {
        table.name: store.read(table.name)
        for table in LANDED_TABLES
        if archive_table_name(table.name) in store
    }
    for feed, landed_table, constant_columns in _PARTIAL_FEEDS:
        if feed.table not in store:
            continue
        history_df = (
            tables[landed_table.name]
            if landed_table.name in tables
            else landed_table.read(store.spark, data_dir)
        )
        if feed.starts_from:
            history_df = history_df.where(f"NOT ({feed.starts_where})")
        ingested_df = store.read(feed.table).select(
            "*", *(F.lit(value).alias(name) for name, value in constant_columns.items())
        )
        tables[landed_table.name] = history_df.unionByName(
            ingested_df, allowMissingColumns=True
        ).select(
            *(F.col(field.name).try_cast(field.dataType) for field in history_df.schema)
        )
    return tables
