"""Landed tables: raw input data, stored as one `<name>.parquet` file or folder per table in the input folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.sources.files import NO_MAX_FILE_AGE_OPTIONS


@dataclass(frozen=True)
class LandedTable:
    """A landed table with an explicit schema, so jobs do not have to infer it from Parquet footers."""

    name: str
    schema: str

    def upstream(self) -> set[str]:
        """Return an empty set, since landed tables have no upstream dependencies."""
        return set()

    def path(self, data_dir: str) -> str:
        """Return the table's path inside the input folder."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def watch(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Stream new rows from Parquet files that arrive anywhere under `input_dir`."""
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **NO_MAX_FILE_AGE_OPTIONS)
            .parquet(input_dir)
        )


def loaded_before(run_date: date) -> Column:
    """Return a predicate matching rows loaded before `run_date`. Rows with a null `loaded_at` always match."""
    return F.isnull("loaded_at") | (
        F.col("loaded_at") < F.lit(run_date).cast("timestamp_ntz")
    )


CLIENT_SNAPSHOTS = LandedTable(
    "client_snapshots",
    """client_id bigint, snap_date date, adviser_code string, profession string, sex string, segment string,
    signup_date date, birth_date date, is_active boolean, declared_wealth decimal(16,4),
    revenue_month decimal(16,4), net_flow_month decimal(16,4), net_wealth decimal(16,4),
    fixed_income decimal(16,4), equities decimal(16,4), funds decimal(16,4), real_estate decimal(16,4),
    pension decimal(16,4), loaded_at timestamp_ntz""",
)
FLOW_LEDGER = LandedTable(
    "flow_ledger",
    """client_id bigint, flow_date date, adviser_code string, channel string, direction int,
    amount decimal(18,2), loaded_at timestamp_ntz""",
)
ACCOUNT_MOVES = LandedTable(
    "account_moves",
    """client_id bigint, kind string, move_date date, adviser_code string, origin_code string,
    requested_on date, status string, wealth_band string, loaded_at timestamp_ntz""",
)
CLIENT_REGISTER = LandedTable(
    "client_register",
    """client_id bigint, client_name string, phone string, email string, tax_id string,
    declared_total decimal(18,2), suitability string, fee_based string, segment string,
    investor_type string, adviser_code string, loaded_at timestamp_ntz""",
)
MONTHLY_RETURNS = LandedTable(
    "monthly_returns",
    """client_id bigint, report_date date, ret_year int, ret_month int, return_pct decimal(18,4),
    loaded_at timestamp_ntz""",
)
HOLDINGS = LandedTable(
    "holdings",
    """client_id bigint, custody string, as_of date, adviser_code string, institution string, product string,
    sub_product string, asset string, issuer string, fund_tax_id string, maturity_date date,
    quantity decimal(18,4), gross_value decimal(18,4), net_value decimal(18,4), loaded_at timestamp_ntz""",
)
SURVEY_RECORDS = LandedTable(
    "survey_records",
    """survey_id string, side string, client_id bigint, adviser_code string, delivered_on date,
    answered_on date, status string, opened string, opened_at timestamp_ntz, adviser_score decimal(3,1),
    firm_score decimal(3,1), would_recommend string, reason string, remark string, loaded_at timestamp_ntz""",
)
PEOPLE = LandedTable(
    "people",
    """crm_id string, person_name string, adviser_code string, adviser_level string, started_on date,
    ended_on date""",
)
ORG_UNITS = LandedTable(
    "org_units",
    """unit_id bigint, unit_name string, parent_id bigint, leader_crm_id string,
    members array<struct<crm_id: string, entered_on: date, left_on: date>>""",
)
INDICATOR_SHEET = LandedTable(
    "indicator_sheet",
    """row_id bigint, loaded_at timestamp_ntz, indicator_code string, indicator_name string, category string,
    unit string, aggregation string, formula string, is_inverted string, is_active string, notes string""",
)
GOAL_SHEETS = LandedTable(
    "goal_sheets",
    """row_id bigint, sheet string, loaded_at timestamp_ntz, crm_id string, indicator_code string,
    indicator_type string, weight string, valid_from string, valid_to string, period_start string,
    target_value string, stretch_value string, minimum_value string""",
)
PROCESSING_LOG = LandedTable(
    "processing_log",
    """log_id bigint, processing_id bigint, processing_type string, period_start date, crm_id string,
    start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds int, total_calculations int,
    failed_calculations int, status string, executed_by string""",
)
DROP_FILES = LandedTable(
    "drop_files",
    "file_path string, arrived_at timestamp_ntz, line_no int, cells array<string>",
)
LANDED_TABLES = (
    CLIENT_SNAPSHOTS,
    FLOW_LEDGER,
    ACCOUNT_MOVES,
    CLIENT_REGISTER,
    MONTHLY_RETURNS,
    HOLDINGS,
    SURVEY_RECORDS,
    PEOPLE,
    ORG_UNITS,
    INDICATOR_SHEET,
    GOAL_SHEETS,
    PROCESSING_LOG,
    DROP_FILES,
)
