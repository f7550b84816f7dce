"""Feed definitions: header-to-column mappings, parsing rules, and row- and file-level validation."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.cells import as_number, as_trimmed, is_oversized_number
from tidebook.functions.measures import zero_if_null
from tidebook.ingest.strategies import Append, WriteStrategy
from tidebook.sources.drop_zone import FILE_COLUMNS, file_name
from tidebook.sources.landed import LandedTable


@dataclass(frozen=True)
class NumericRule:
    """Parsing rule for a numeric column. Oversized values are counted in the audit table."""

    data_type: str
    null_as_zero: bool = False

    def __call__(self, cell: Column) -> Column:
        number = as_number(cell, self.data_type)
        return zero_if_null(number) if self.null_as_zero else number


@dataclass(frozen=True)
class Field:
    """A target column, parsed by `rule` from the source column `header`. A missing header yields a null cell.

    A row is rejected if a `required` field parses to null, or if the raw cell of a `filled` field is blank.
    For duplicate headers, `second` selects the second occurrence instead of the first.
    """

    column: str
    header: str | None
    rule: Callable[[Column], Column]
    required: bool = False
    filled: bool = False
    second: bool = False

    def cell(self) -> Column:
        """Return an expression that extracts this field's raw value from a record."""
        header = F.lit(self.header).cast("string")
        position = F.array_position("header", header)
        if self.second:
            offset = F.array_position(
                F.slice("header", position + 1, F.size("header")), header
            )
            position = F.when(offset > 0, position + offset)
        return F.get("cells", position.cast("int") - 1)


@dataclass(frozen=True)
class Feed:
    """Ingestion config for the files of one `handler` and their target table.

    A file with fewer than `min_headers` of the expected headers is rejected entirely. On the first load,
    the table is initialized with the rows of the landed table `starts_from` that match `starts_where`.
    """

    handler: str
    table: str
    fields: tuple[Field, ...]
    strategy: WriteStrategy = Append()
    min_headers: int = 0
    starts_from: LandedTable | None = None
    starts_where: str = "true"

    def may_own(self) -> Column:
        """Return a cheap file name predicate for pruning the scan. Every file of this feed matches it."""
        return F.lower(file_name()).startswith(f"{self.handler}_")

    def archived_lines(self, archive_df: DataFrame) -> DataFrame:
        """Filter the archive to lines matching `may_own`, using Parquet predicate pushdown to skip other feeds.

        Pushdown is case-sensitive, so the case variants of the handler prefix are first collected from the paths.
        """
        candidates_df = archive_df.where(self.may_own())
        prefixes = (
            candidates_df.select(F.left(file_name(), F.lit(len(self.handler) + 1)))
            .distinct()
            .collect()
        )
        prefix_filters = (F.col("file_path").contains(prefix) for (prefix,) in prefixes)
        return candidates_df.where(reduce(or_, prefix_filters, F.lit(False)))

    def header_findings(self) -> dict[str, Column]:
        """Return expressions for a file's missing and unknown columns, and whether it fails header validation."""
        expected_headers = list(
            dict.fromkeys(field.header for field in self.fields if field.header)
        )
        missing_headers = F.array_except(F.lit(expected_headers), "header")
        return {
            "missing_columns": missing_headers,
            "unknown_columns": F.array_except(
                F.array_compact("header"), F.lit(expected_headers)
            ),
            "lacks_columns": F.size(missing_headers)
            > len(expected_headers) - self.min_headers,
        }

    def _reject_reason(self, raw_cols: dict[str, Column]) -> Column:
        """Return the rejection reason for a parsed row, or null if it is valid."""
        invalid_fields = [
            F.when(F.isnull(field.column), field.column)
            for field in self.fields
            if field.required
        ]
        invalid_fields += [
            F.when(as_trimmed(raw_cols[field.column]).isNull(), field.column)
            for field in self.fields
            if field.filled
        ]
        row_error = F.concat(
            F.lit("no usable "), F.nullif(F.concat_ws(", ", *invalid_fields), F.lit(""))
        )
        if not self.min_headers:
            return row_error
        header_checks = self.header_findings()
        file_error = F.concat(
            F.lit("file lacks "), F.array_join(header_checks["missing_columns"], ", ")
        )
        return F.when(header_checks["lacks_columns"], file_error).otherwise(row_error)

    def typed(self, records: DataFrame) -> DataFrame:
        """Parse records into typed columns plus `values_nulled`. Invalid rows get `reject_reason` and raw `cells`."""
        raw_cols = {field.column: F.col(f"raw_{field.column}") for field in self.fields}
        numeric_cols = [
            raw_cols[field.column]
            for field in self.fields
            if isinstance(field.rule, NumericRule)
        ]
        return (
            records.withColumns(
                {f"raw_{field.column}": field.cell() for field in self.fields}
            )
            .withColumns(
                {
                    field.column: field.rule(raw_cols[field.column])
                    for field in self.fields
                }
            )
            .withColumn("reject_reason", self._reject_reason(raw_cols))
            .select(
                *FILE_COLUMNS,
                "line_no",
                *(field.column for field in self.fields),
                sum(
                    (is_oversized_number(cell).cast("int") for cell in numeric_cols),
                    F.lit(0),
                ).alias("values_nulled"),
                "reject_reason",
                F.when(F.isnotnull("reject_reason"), F.col("cells")).alias("cells"),
            )
        )

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid rows in the schema that the write strategies expect."""
        return parsed_df.where("reject_reason IS NULL").select(
            *(field.column for field in self.fields),
            F.col("arrived_at").alias("loaded_at"),
            "file_path",
            "line_no",
        )
