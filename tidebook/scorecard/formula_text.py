"""Parse a user-written formula, `expression FROM source [WHERE condition]`, into a validated AST.

The text is parsed with Spark's SQL parser and the resulting tree is checked against an allowlist. Everything else is
rejected: other tables, subqueries, window functions, and any function that could access data outside the row. The raw
text is never executed.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

AGGREGATIONS = ("SUM", "AVG", "COUNT", "MIN", "MAX", "CUSTOM")

# All of these ignore nulls, so they can be filtered by nulling the inputs of rows that fail a condition.
ALLOWED_AGGREGATES = frozenset(
    """any approx_count_distinct approx_percentile avg bool_and bool_or corr count count_if covar_pop covar_samp every
    max max_by mean median min min_by percentile percentile_approx some stddev stddev_pop stddev_samp sum var_pop
    var_samp variance""".split()
)
ALLOWED_FUNCTIONS = frozenset(
    """between coalesce greatest if ifnull isnan isnotnull isnull least nanvl nullif nullifzero nvl nvl2 zeroifnull
    abs bround cbrt ceil ceiling div exp floor ln log log10 log1p log2 mod pmod pow power round sign signum sqrt
    try_add try_divide try_mod try_multiply try_subtract width_bucket
    bigint boolean date decimal double float int smallint string tinyint to_date to_number try_to_date try_to_number
    add_months date_add date_diff date_format date_part date_sub date_trunc datediff day dayofmonth dayofweek dayofyear
    extract hour last_day make_date minute month months_between quarter trunc weekday weekofyear year
    btrim char_length concat concat_ws contains endswith initcap instr lcase left len length locate lower lpad ltrim
    position regexp_extract regexp_like regexp_replace replace right rpad rtrim split_part startswith substr substring
    translate trim ucase upper""".split()
)
# Maps Catalyst node types for operators and keywords to the equivalent SQL functions.
_OPERATORS = {
    "Add": "+",
    "Subtract": "-",
    "Multiply": "*",
    "Divide": "/",
    "Remainder": "mod",
    "IntegralDivide": "div",
    "UnaryMinus": "negative",
    "UnaryPositive": "positive",
    "EqualTo": "=",
    "EqualNullSafe": "<=>",
    "LessThan": "<",
    "LessThanOrEqual": "<=",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">=",
    "In": "in",
    "And": "and",
    "Or": "or",
    "Not": "not",
    "CaseWhen": "when",
    "IsNull": "isnull",
    "IsNotNull": "isnotnull",
    "Like": "like",
    "ILike": "ilike",
    "RLike": "rlike",
    "Concat": "concat",
    "Substring": "substring",
    "StringLocate": "locate",
}
_TRIM_FUNCTIONS = {
    "StringTrim": "trim",
    "StringTrimLeft": "ltrim",
    "StringTrimRight": "rtrim",
}
_EXPECTED_SYNTAX_MESSAGE = "expected: expression FROM source [WHERE condition]"


class FormulaError(ValueError):
    """Raised when a formula cannot be evaluated."""


class Name(NamedTuple):
    """A reference to a source column."""

    column: str


class Constant(NamedTuple):
    """A literal. Strings are stored verbatim and other values as SQL text."""

    value: str
    is_text: bool = False


class Cast(NamedTuple):
    """A cast. With `is_lenient`, values that cannot be converted become null, as with `try_cast`."""

    operand: "Node"
    data_type: str
    is_lenient: bool


class Call(NamedTuple):
    """An operator or function call. For aggregates, `distinct` and `where` hold the DISTINCT and FILTER clauses."""

    function: str
    arguments: tuple["Node", ...]
    distinct: bool = False
    where: "Node | None" = None


Node = Name | Constant | Cast | Call


@dataclass(frozen=True)
class Formula:
    """A catalogue formula: the aggregate expression `value` over the rows of `source` that match `condition`."""

    value: Node
    source: str
    condition: Node

    @classmethod
    def read(
        cls, text: str | None, aggregation: str, sources: Collection[str]
    ) -> "Formula":
        """Parse a formula, raising `FormulaError` if it is malformed or uses a disallowed construct."""
        if text is None:
            raise FormulaError("there is no formula")
        if aggregation not in AGGREGATIONS:
            raise FormulaError(f"unknown aggregation {aggregation}")
        clauses, plan = {}, _parse_query(f"SELECT {text}")
        for clause in ("Distinct", "Project", "Filter"):
            if _node_type(plan) == clause:
                clauses[clause], plan = plan, plan.child()
        if _node_type(plan) != "UnresolvedRelation" or "Project" not in clauses:
            raise FormulaError(_EXPECTED_SYNTAX_MESSAGE)
        if (
            source := ".".join(_seq_to_list(plan.multipartIdentifier())).lower()
        ) not in sources:
            raise FormulaError(f"unknown source {source}")
        expression, *extra_expressions = _seq_to_list(clauses["Project"].projectList())
        if extra_expressions or ("Distinct" in clauses and aggregation == "CUSTOM"):
            raise FormulaError(_EXPECTED_SYNTAX_MESSAGE)
        try:
            is_count_star = (aggregation, _node_type(expression)) == (
                "COUNT",
                "UnresolvedStar",
            ) and "Distinct" not in clauses
            value = (
                Constant("1")
                if is_count_star
                else _to_validated_node(expression, source)
            )
            condition = (
                _to_validated_node(clauses["Filter"].condition(), source)
                if "Filter" in clauses
                else Constant("true")
            )
        except RecursionError as error:
            raise FormulaError("the formula is nested too deeply") from error
        if aggregation != "CUSTOM":
            value = Call(aggregation.lower(), (value,), "Distinct" in clauses)
        return cls(value, source, condition)


def _parse_query(query: str):
    """Parse a query into an unresolved plan. Unlike the session's parser, this one does no variable substitution."""
    parser = getattr(
        SparkSession.active()._jvm,
        "org.apache.spark.sql.catalyst.parser.CatalystSqlParser",
    )()
    try:
        return parser.parsePlan(query)
    except PySparkException as error:
        raise FormulaError(str(error).strip().splitlines()[0]) from error


def _node_type(node) -> str:
    return node.getClass().getSimpleName()


def _seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _to_validated_node(node, source: str) -> Node:
    """Convert a Catalyst expression to a formula AST node, rejecting anything outside the allowlist."""

    def convert_all(nodes) -> tuple[Node, ...]:
        return tuple(_to_validated_node(child, source) for child in _seq_to_list(nodes))

    match node_type := _node_type(node):
        case "UnresolvedAlias":
            return _to_validated_node(node.child(), source)
        case "Literal":
            is_text = node.dataType().typeName() == "string"
            return (
                Constant(node.value().toString(), is_text)
                if is_text
                else Constant(node.sql())
            )
        case "UnresolvedAttribute":
            *qualifier, column = (
                part.lower() for part in _seq_to_list(node.nameParts())
            )
            if qualifier not in ([], [source]):
                raise FormulaError(f"unknown column {node.name()}")
            return Name(column)
        case "Cast":
            return Cast(
                _to_validated_node(node.child(), source),
                node.dataType().sql(),
                node.isTryCast(),
            )
        case "UnresolvedFunction":
            name = ".".join(_seq_to_list(node.nameParts())).lower()
            where = (
                _to_validated_node(node.filter().get(), source)
                if node.filter().isDefined()
                else None
            )
            allowed = (
                ALLOWED_AGGREGATES
                if where or node.isDistinct()
                else ALLOWED_AGGREGATES | ALLOWED_FUNCTIONS
            )
            if name not in allowed or node.orderingWithinGroup().nonEmpty():
                raise FormulaError(f"the function {name} is not allowed here")
            return Call(name, convert_all(node.arguments()), node.isDistinct(), where)
        case "Like" | "ILike":
            return Call(
                _OPERATORS[node_type],
                (
                    *convert_all(node.children()),
                    Constant(node.escapeChar(), is_text=True),
                ),
            )
        case _ if node_type in _TRIM_FUNCTIONS:
            return Call(_TRIM_FUNCTIONS[node_type], convert_all(node.children())[::-1])
        case _ if node_type in _OPERATORS:
            return Call(_OPERATORS[node_type], convert_all(node.children()))
    raise FormulaError(f"the formula holds something that is not allowed ({node_type})")
