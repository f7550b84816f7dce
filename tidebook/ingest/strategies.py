"""Write strategies that apply a feed's valid rows to its target table.

Input rows have the table's columns, including `loaded_at`, plus the lineage columns `file_path` and `line_no`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidebook.functions.periods import yyyymm
from tidebook.operators.constraints import ConstraintViolationError
from tidebook.operators.latest import first_per_key, last_per_key
from tidebook.sources.archive import WithArchives, archive_table_name
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Draft

_LINEAGE_COLUMNS = ("file_path", "line_no")


def write_and_verify(write_fn: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
    """Write `df` with a `Draft` method, and raise if the row count read back differs from the count written."""
    observation = Observation()
    written_df = write_fn(df, counter=observation)
    actual_count = written_df.count()
    expected_count = observation.get["rows"]
    if actual_count != expected_count:
        raise ConstraintViolationError(
            f"expected to write {expected_count} rows, but read back {actual_count}"
        )
    return written_df


@dataclass(frozen=True)
class Append:
    """Append every valid row."""

    def resolve(self, valid_df: DataFrame) -> DataFrame:
        """Return the result of loading these rows into an empty table."""
        return valid_df.drop(*_LINEAGE_COLUMNS)

    def load(self, draft: Draft, table: str, valid_df: DataFrame) -> DataFrame:
        """Append the rows to the target table and return the rows written."""
        return write_and_verify(partial(draft.append, table), self.resolve(valid_df))


@dataclass(frozen=True)
class AppendNewKeys:
    """Insert only keys that are not in the target table, taking each from the earliest file that contains it.

    `dated_by` names a key column whose range in the incoming rows is used to prune the target table scan.
    """

    key: tuple[str, ...]
    last_line_wins: bool
    dated_by: str | None = None

    def resolve(self, valid_df: DataFrame) -> DataFrame:
        """Return the result of loading these rows into an empty table."""
        line_order = -F.col("line_no") if self.last_line_wins else "line_no"
        return first_per_key(
            valid_df, self.key, ["loaded_at", "file_path", line_order]
        ).drop(*_LINEAGE_COLUMNS)

    def load(self, draft: Draft, table: str, valid_df: DataFrame) -> DataFrame:
        """Insert the rows with new keys into the target table and return the rows written."""
        new_df = self.resolve(valid_df)
        target_df = WithArchives.of(draft.store).find(table)
        if target_df is not None:
            if self.dated_by:
                min_date, max_date = valid_df.agg(
                    F.min(self.dated_by), F.max(self.dated_by)
                ).first()
                target_df = target_df.where(
                    F.col(self.dated_by).between(min_date, max_date)
                )
            new_df = new_df.join(
                target_df.select(*self.key).distinct(), list(self.key), "left_anti"
            ).select(new_df.columns)
        return write_and_verify(partial(draft.append, table), new_df)


@dataclass(frozen=True)
class KeepLatest:
    """Deduplicate by key, keeping the latest row by arrival time, file path and line number."""

    key: tuple[str, ...]

    def resolve(self, valid_df: DataFrame) -> DataFrame:
        """Return the result of loading these rows into an empty table."""
        return last_per_key(valid_df, self.key, ["loaded_at", *_LINEAGE_COLUMNS]).drop(
            *_LINEAGE_COLUMNS
        )

    def load(self, draft: Draft, table: str, valid_df: DataFrame) -> DataFrame:
        """Upsert the rows by rewriting the target table, and return the rows written."""
        target_df = draft.store.find(table)
        combined_df = (
            valid_df
            if target_df is None
            else valid_df.unionByName(target_df, allowMissingColumns=True)
        )
        return write_and_verify(
            partial(draft.replace, table), self.resolve(combined_df)
        )


@dataclass(frozen=True)
class ReplaceMonths:
    """Overwrite whole months, keeping only the rows from each month's latest arrival date.

    `month_column` is a date column or `yyyymm`. If the low-cardinality `kind_column` is set, each (month, kind)
    is overwritten independently. The table is partitioned by month, and only affected partitions are rewritten.
    """

    month_column: str
    kind_column: str | None = None

    def partition(self) -> Column:
        """Return the partition value: the row's month as yyyymm, or 0 if its date is null."""
        month = (
            F.col("yyyymm")
            if self.month_column == "yyyymm"
            else yyyymm(self.month_column)
        )
        return F.coalesce(month, F.lit(0))

    def _period(self) -> Column:
        return F.concat_ws(
            "/", self.partition(), *([self.kind_column] if self.kind_column else [])
        )

    def _delivery(self) -> Column:
        return F.concat_ws("@", self._period(), F.to_date("loaded_at"))

    def _latest_days(self, valid_df: DataFrame) -> dict[str, str]:
        """Return the latest arrival date per period. Periods are monthly, so the collected result is small."""
        return dict(
            valid_df.groupBy(self._period())
            .agg(F.to_date(F.max("loaded_at")).cast("string"))
            .collect()
        )

    def _delivered_on(
        self, valid_df: DataFrame, arrival_dates: dict[str, str]
    ) -> DataFrame:
        delivery_keys = [f"{period}@{day}" for period, day in arrival_dates.items()]
        return valid_df.where(self._delivery().isin(delivery_keys)).drop(
            *_LINEAGE_COLUMNS
        )

    def resolve(self, valid_df: DataFrame) -> DataFrame:
        """Return the result of loading these rows into an empty table."""
        valid_df = checkpoint(valid_df)
        return self._delivered_on(valid_df, self._latest_days(valid_df))

    def load(self, draft: Draft, table: str, valid_df: DataFrame) -> DataFrame:
        """Rewrite the affected partitions of the target table and return the rows written.

        Store metadata tracks each period's arrival date as a watermark: a later date overwrites the period, the
        same date appends to it, and an earlier date is ignored. The result is therefore independent of load order.
        """
        metadata_key = f"{table}.delivered_on"
        watermarks = draft.store.note(metadata_key, {})
        new_watermarks = {
            period: day
            for period, day in self._latest_days(valid_df).items()
            if day >= watermarks.get(period, "")
        }
        restated_periods = [
            period
            for period, day in new_watermarks.items()
            if day != watermarks.get(period)
        ]
        months = {period.split("/")[0] for period in new_watermarks}
        output_df = self._delivered_on(valid_df, new_watermarks)
        target_df = WithArchives.of(draft.store).find(table, months)
        if target_df is not None:
            output_df = output_df.unionByName(
                target_df.where(~self._period().isin(restated_periods))
            )
        if months.intersection(draft.store.partitions(archive_table_name(table))):
            # Clear the archived partitions: these months move back to the main table until the next retention run.
            draft.append(
                archive_table_name(table),
                output_df.limit(0),
                self.partition(),
                replacing=months,
            )
        draft.note(metadata_key, watermarks | new_watermarks)
        return write_and_verify(
            partial(draft.append, table, partition=self.partition(), replacing=months),
            output_df,
        )


WriteStrategy = Append | AppendNewKeys | KeepLatest | ReplaceMonths
