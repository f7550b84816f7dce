"""Resolve job inputs from the store where available, falling back to the landed data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.ingest.current import get_tables_after_ingest
from tidebook.plans.catalog import Catalog, Table
from tidebook.sources.archive import WithArchives
from tidebook.sources.landed import LANDED_TABLES, LandedTable, loaded_before
from tidebook.sources.store import Store


def catalog_from_store(store: Store, data_dir: str) -> Catalog:
    """Create a catalog over the landed data, the ingested files (including archived rows) and the stored tables."""
    return Catalog(
        store.spark,
        data_dir,
        get_tables_after_ingest(WithArchives.of(store), data_dir),
        store,
    )


def open_catalog(spark: SparkSession, data_dir: str, out_dir: str | None) -> Catalog:
    """Create a catalog over the landed data, plus the ingested files and stored tables in `out_dir` if given."""
    return (
        Catalog(spark, data_dir)
        if out_dir is None
        else catalog_from_store(Store(spark, out_dir), data_dir)
    )


def catalog_as_of(catalog: Catalog, as_of_date: date, *tables: Table) -> Catalog:
    """Create a point-in-time catalog that recomputes `tables` from the rows loaded before `as_of_date`."""
    upstream_names = set().union(*(table.upstream() for table in tables))
    inputs = {
        table.name: catalog[table]
        for table in LANDED_TABLES
        if table.name in upstream_names
    }
    filtered_inputs = {
        name: df.where(loaded_before(as_of_date))
        for name, df in inputs.items()
        if "loaded_at" in df.columns
    }
    return Catalog(catalog.spark, catalog.data_dir, inputs | filtered_inputs)


def load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *tables: Table | LandedTable
) -> list[DataFrame]:
    """Load several tables through one catalog, so that common dependencies are reused."""
    return open_catalog(spark, data_dir, out_dir).get_all(*tables)
