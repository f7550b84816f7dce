"""Archive tables, which hold the rows that retention expires from a stored table and are read like any other table."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.sources.store import Store


def archive_table_name(table: str) -> str:
    """Return the name of a table's archive. If the table is partitioned by a date column, the archive uses the same months."""
    return f"archive_{table}"


def first_retained_month_key(table: str) -> str:
    """Return the metadata key that stores a derived table's first retained month, as `yyyymm`."""
    return f"{table}.kept_from"


def is_retained(store: Store, table: str, month: Column) -> Column:
    """Return a predicate that is false for a derived table's archived months, which a refresh must not restore."""
    first_retained_month = store.note(first_retained_month_key(table))
    return (
        F.lit(True)
        if first_retained_month is None
        else month.isNull() | (month >= first_retained_month)
    )


class WithArchives(Store):
    """A view of a store in which every table includes its archived rows, for jobs that need the full history."""

    @classmethod
    def of(cls, store: Store) -> "WithArchives":
        """Create a view of the store at its current version."""
        return cls(store.spark, store.root, store.version)

    def partitions(self, table: str) -> list[str]:
        return sorted(
            {*super().partitions(table), *super().partitions(archive_table_name(table))}
        )

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        archive_folders = (
            super().folders(archive_table_name(table), partitions)
            if archive_table_name(table) in self
            else []
        )
        return super().folders(table, partitions) + archive_folders
