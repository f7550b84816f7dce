"""Compile a validated formula into Spark column expressions for ANSI mode.

Type coercion is applied explicitly from the operand types, because non-ANSI mode would also allow silent overflow:
a boolean compared with a number is cast to 0 or 1, and a string that is not a valid number or date becomes null.
Integer addition and multiplication use 64 bits, and division by zero returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from tidebook.scorecard.formula_text import (
    ALLOWED_AGGREGATES,
    Call,
    Constant,
    Cast,
    Formula,
    FormulaError,
    Name,
    Node,
)

REALIZED_TYPE = "decimal(28,4)"

_ARITHMETIC_OPERATORS = ("+", "-", "*")
_DIVISION_OPERATORS = ("/", "div", "mod", "pmod")
_COMPARISON_OPERATORS = ("=", "<=>", "<", "<=", ">", ">=", "in", "between")
_DISTINCT_AGGREGATES = {
    "count": F.count_distinct,
    "sum": F.sum_distinct,
    "min": F.min,
    "max": F.max,
}


class FormulaCompiler:
    """Compiles formulas against a source's schema without reading its data."""

    def __init__(self, source: DataFrame):
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in source.schema
        )
        self._sample = source.sparkSession.range(0).select(*null_columns)
        self._types = {field.name.lower(): field.dataType for field in source.schema}

    def build(self, formula: Formula) -> tuple[Column, Column]:
        """Return the formula's filter condition and rounded aggregate. An out-of-range result raises an error."""
        condition = self._column(formula.condition, F.lit(True))
        value = self._column(formula.value, condition)
        non_finite_error = F.when(
            value.isNotNull(), F.raise_error("the result is not a finite number")
        )
        return condition, F.coalesce(value.cast(REALIZED_TYPE), non_finite_error)

    def _column(self, node: Node, row_filter: Column) -> Column:
        """Compile an AST node, restricting its aggregates to the rows that match `row_filter`."""
        match node:
            case Name(column) if column in self._types:
                return F.col(column)
            case Name(column):
                raise FormulaError(f"unknown column {column}")
            case Constant(value, is_text):
                return F.lit(value) if is_text else F.expr(value)
            case Cast(operand, data_type, is_lenient):
                compiled = self._column(operand, row_filter)
                is_lenient = is_lenient or isinstance(
                    self._type_of(operand, compiled), StringType
                )
                return (
                    compiled.try_cast(data_type)
                    if is_lenient
                    else compiled.cast(data_type)
                )
        arguments = [self._column(argument, row_filter) for argument in node.arguments]
        if node.function in ALLOWED_AGGREGATES:
            return _build_aggregate(
                node,
                arguments,
                (
                    row_filter & self._column(node.where, row_filter)
                    if node.where
                    else row_filter
                ),
            )
        return F.call_function(f"`{node.function}`", *self._reconciled(node, arguments))

    def _reconciled(self, call: Call, arguments: list[Column]) -> list[Column]:
        if call.function in _DIVISION_OPERATORS:
            return [
                *arguments[:1],
                *(F.nullif(divisor, F.lit(0)) for divisor in arguments[1:]),
            ]
        if call.function not in _ARITHMETIC_OPERATORS + _COMPARISON_OPERATORS:
            return arguments
        types = list(map(self._type_of, call.arguments, arguments))
        if call.function in _ARITHMETIC_OPERATORS:
            all_integral = all(
                isinstance(data_type, IntegralType) for data_type in types
            )
            return (
                [argument.cast("bigint") for argument in arguments]
                if all_integral
                else arguments
            )
        has_numeric = any(isinstance(data_type, NumericType) for data_type in types)
        return list(map(_to_numeric, arguments, types)) if has_numeric else arguments

    def _type_of(self, node: Node, compiled: Column) -> DataType:
        return (
            self._types[node.column]
            if isinstance(node, Name)
            else self._sample.select(compiled).schema[0].dataType
        )


def _to_numeric(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return value.cast("int")
    return value.try_cast("double") if isinstance(data_type, StringType) else value


def _build_aggregate(call: Call, arguments: list[Column], row_filter: Column) -> Column:
    # Literals after the first argument are parameters, such as the percentile to compute, so they are not filtered.
    values = [
        (
            argument
            if index and isinstance(node, Constant)
            else F.when(row_filter, argument)
        )
        for index, (node, argument) in enumerate(zip(call.arguments, arguments))
    ]

    def apply_aggregate(function: str) -> Column:
        if not call.distinct:
            return F.call_function(f"`{function}`", *values)
        if (
            function not in _DISTINCT_AGGREGATES
            or not values
            or (len(values) > 1 and function != "count")
        ):
            raise FormulaError(f"{call.function} cannot take DISTINCT here")
        return _DISTINCT_AGGREGATES[function](*values)

    if call.function in ("avg", "mean"):
        # Use sum / count to avoid double rounding: Spark's avg rounds decimal results early.
        return apply_aggregate("sum") / F.nullif(apply_aggregate("count"), F.lit(0))
    return apply_aggregate(call.function)
