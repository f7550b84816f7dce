"""Data profiling for the landed tables: column statistics, unparseable dates, duplicate keys and orphan foreign keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.cells import as_iso_date, typed_code
from tidebook.functions.measures import safe_percent, sum_or_zero
from tidebook.goals.assignments import normalize_key_columns
from tidebook.operators.stacking import create_literal_df, union_all
from tidebook.plans.inputs import load, open_catalog
from tidebook.sources.landed import (
    ACCOUNT_MOVES,
    CLIENT_REGISTER,
    CLIENT_SNAPSHOTS,
    GOAL_SHEETS,
    INDICATOR_SHEET,
    LANDED_TABLES,
    MONTHLY_RETURNS,
    ORG_UNITS,
    PEOPLE,
    SURVEY_RECORDS,
)

BUSINESS_KEYS = {
    CLIENT_SNAPSHOTS: ("client_id", "snap_date"),
    CLIENT_REGISTER: ("client_id",),
    MONTHLY_RETURNS: ("client_id", "ret_year", "ret_month"),
    SURVEY_RECORDS: ("side", "survey_id"),
    PEOPLE: ("adviser_code",),
}
# Maps a foreign key column name, in any landed table, to the table and column it references.
FOREIGN_KEYS = {
    "client_id": (CLIENT_SNAPSHOTS, "client_id"),
    "adviser_code": (PEOPLE, "adviser_code"),
    "origin_code": (PEOPLE, "adviser_code"),
    "crm_id": (PEOPLE, "crm_id"),
    "leader_crm_id": (PEOPLE, "crm_id"),
    "parent_id": (ORG_UNITS, "unit_id"),
    "indicator_code": (INDICATOR_SHEET, "indicator_code"),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, exact distinct values, nulls and blank strings for every column of the given tables.

    A table's columns of the same type are unpivoted and counted by value in one shuffle, however many there are.
    """

    def profile_column_group(table: str, columns: list[str]) -> DataFrame:
        unpivoted_df = tables[table].unpivot(
            [], [f"`{name}`" for name in columns], "column_name", "value"
        )
        value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
        is_blank = (
            F.trim("value") == ""
            if unpivoted_df.dtypes[-1][1] == "string"
            else F.lit(False)
        )
        return value_counts_df.groupBy(
            F.lit(table).alias("table_name"), "column_name"
        ).agg(
            F.sum("count").alias("total_rows"),
            F.count("value").alias("distinct_values"),
            sum_or_zero("count", "bigint", where=F.isnull("value")).alias("null_rows"),
            sum_or_zero("count", "bigint", where=is_blank).alias("empty_rows"),
        )

    columns_by_type = defaultdict(list)
    for table, df in tables.items():
        for name, data_type in df.dtypes:
            columns_by_type[table, data_type].append(name)
    profiles_df = union_all(
        profile_column_group(table, columns)
        for (table, _), columns in columns_by_type.items()
    )
    all_columns = [(table, name) for table, df in tables.items() for name in df.columns]
    # Left join from the full column list so that the columns of empty tables also appear in the result.
    return (
        create_literal_df(
            profiles_df.sparkSession,
            all_columns,
            "table_name string, column_name string",
        )
        .join(profiles_df, ["table_name", "column_name"], "left")
        .fillna(0)
        .withColumn("null_pct", safe_percent("null_rows", "total_rows"))
    )


def find_invalid_dates(sheet_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-blank values in string date columns that do not parse as yyyy-MM-dd, with their counts."""
    unpivoted_df = sheet_df.unpivot(
        "row_id", list(columns), "column_name", "bad_value"
    ).where("trim(bad_value) <> ''")
    value_counts_df = unpivoted_df.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("occurrences"), F.min("row_id").alias("first_row_id")
    )
    return value_counts_df.where(as_iso_date("bad_value").isNull())


def find_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated non-null keys with their row count (`copies`) and distinct row count (`versions`)."""
    row_counts_df = df.dropna(subset=list(key)).groupBy(df.columns).count()
    key_counts_df = row_counts_df.groupBy(*key).agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    key_strings = F.array(*(F.col(name).cast("string") for name in key))
    return key_counts_df.where("copies > 1").select(
        key_strings.alias("key_values"), "copies", "versions"
    )


def count_orphan_keys(
    df: DataFrame, column: str, parent_keys_df: DataFrame
) -> DataFrame:
    """Return one row counting the rows and distinct values of `column` missing from the single-column `parent_keys_df`."""
    key_counts_df = df.groupBy(F.col(column).alias("id")).count().dropna()
    return key_counts_df.join(
        parent_keys_df.toDF("id").distinct(), "id", "left_anti"
    ).agg(
        sum_or_zero("count", "bigint").alias("dangling_rows"),
        F.count("*").alias("dangling_values"),
    )


def column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every column of the client snapshots, the client register and the goal sheets."""
    catalog = open_catalog(spark, data_dir, out_dir)
    return profile_columns(
        {
            table.name: catalog[table]
            for table in (CLIENT_SNAPSHOTS, CLIENT_REGISTER, GOAL_SHEETS)
        }
    )


def unparseable_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the unparseable values in the goal sheets' date columns, with their frequency."""
    return find_invalid_dates(
        *load(spark, data_dir, out_dir, GOAL_SHEETS),
        ("valid_from", "valid_to", "period_start"),
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the business keys that occur more than once in the landed tables."""
    tables = dict(zip(BUSINESS_KEYS, load(spark, data_dir, out_dir, *BUSINESS_KEYS)))
    # Client, date and adviser identify a snapshot, so the other columns are not needed to count versions and are pruned.
    tables[CLIENT_SNAPSHOTS] = tables[CLIENT_SNAPSHOTS].select(
        "client_id", "snap_date", "adviser_code"
    )
    return union_all(
        find_duplicates(tables[table], key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, key in BUSINESS_KEYS.items()
    )


def dangling_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count references to an unknown client, person, unit or indicator for each foreign key in the landed tables."""
    catalog = open_catalog(spark, data_dir, out_dir)
    tables = {table: catalog[table] for table in LANDED_TABLES}
    # An empty code on a transfer denotes another firm, so it is not an orphan key.
    tables[ACCOUNT_MOVES] = tables[ACCOUNT_MOVES].replace(
        "", None, ["adviser_code", "origin_code"]
    )
    # Normalise manually entered codes the same way the sheet loads do.
    tables[GOAL_SHEETS] = tables[GOAL_SHEETS].select(*normalize_key_columns())
    tables[INDICATOR_SHEET] = tables[INDICATOR_SHEET].select(
        typed_code("indicator_code").alias("indicator_code")
    )
    foreign_key_checks = [
        (table.name, df, column, tables[parent_table].select(parent_key))
        for table, df in (
            *tables.items(),
            (ORG_UNITS, tables[ORG_UNITS].select(F.inline("members"))),
        )
        for column, (parent_table, parent_key) in FOREIGN_KEYS.items()
        if column in df.columns and (table, column) != (parent_table, parent_key)
    ]
    return union_all(
        count_orphan_keys(df, column, parent_keys_df).select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for table_name, df, column, parent_keys_df in foreign_key_checks
    )
