"""Column expressions that parse and clean raw text from exported and manually entered cells.

Invalid input never raises: unparseable values become null or the documented default. All expressions run in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.periods import as_column

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
# Placeholders that export tools write for missing values.
NULL_MARKERS = ("", "nan", "None")
# Values parsed as true in the custodian's exports and in the goal sheets, respectively.
EXPORT_TRUE_VALUES = ("sim", "ativo")
MANUAL_TRUE_VALUES = ("TRUE", "1", "SIM", "YES")

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = rf"^(\d\d)([/.-])(\d\d)\2(\d{{4}})(?:(?<=/\d{{4}}) {_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?)?\z"
_NUMBER_PATTERN = r"-?\d+(?:[.,]\d+)?"
# At most 12 integer digits, and no magnitude above 999999999999 even by a fraction.
_BOUNDED_NUMBER_PATTERN = r"-?0*(?!9{12}[.,]0*[1-9])\d{1,12}(?:[.,]\d+)?"


def _extract_match(text: Column, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(pattern))


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _strip(cell: Column | str) -> Column:
    return F.btrim(cell, F.lit(WHITESPACE_CHARS))


def _matches_pattern(cell: Column | str, pattern: str) -> Column:
    """Return true if the whole cell matches `pattern`, ignoring surrounding whitespace."""
    return as_column(cell).rlike(
        rf"^\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"
    )


def is_blank(cell: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(~as_column(cell).rlike(r"\P{IsWhite_Space}"), F.lit(True))


def as_trimmed(cell: Column | str) -> Column:
    """Trim surrounding whitespace and convert missing-value markers to null."""
    text = _strip(cell)
    return F.when(~text.isin(*NULL_MARKERS), text)


def as_text(cell: Column | str) -> Column:
    """Normalize to lowercase ASCII by applying NFKD decomposition and dropping non-ASCII characters.

    Spark has no Unicode normalization function, so non-ASCII cells use the ICU library bundled with Spark.
    Spark treats `java_method` calls as non-deterministic: select the result before using it in a join condition.
    """
    lowered = F.coalesce(F.lower(as_trimmed(cell)), F.lit(""))
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), lowered, F.lit(True)
    )
    ascii_text = _strip(F.regexp_replace(decomposed, r"[^\x00-\x7F]+", ""))
    return _null_if_empty(
        F.when(F.octet_length(cell) > F.length(cell), ascii_text).otherwise(lowered)
    )


def as_code(cell: Column | str) -> Column:
    """Normalize an adviser code. Some exports add an 'A', so every occurrence of that letter is removed."""
    return _null_if_empty(F.replace(as_text(cell), F.lit("a")))


def as_alphanumeric_code(cell: Column | str) -> Column:
    """Normalize an adviser code, keeping only letters and digits so that placeholders such as '-' become null."""
    return _null_if_empty(F.regexp_replace(as_text(cell), "[^b-zA-Z0-9]", ""))


def as_digits(cell: Column | str) -> Column:
    """Extract the digits of a formatted ID, as a string to preserve leading zeros."""
    return _null_if_empty(F.regexp_replace(cell, r"\D", ""))


def as_id(cell: Column | str) -> Column:
    """Parse an ID of 1 to 18 digits as a bigint."""
    return F.when(_matches_pattern(cell, r"\d{1,18}"), _strip(cell)).cast("bigint")


def as_embedded_id(cell: Column | str) -> Column:
    """Parse the first sequence of digits in the cell as an ID."""
    return as_id(F.regexp_extract(cell, r"\d+", 0))


def as_date(cell: Column | str) -> Column:
    """Parse a date in dd/MM/yyyy or yyyy-MM-dd (each with an optional time), dd-MM-yyyy or dd.MM.yyyy format."""
    year_first = F.regexp_replace(_strip(cell), _DAY_FIRST_DATE_PATTERN, "$4-$3-$1")
    return _extract_match(
        year_first, rf"^{_ISO_DATE_PATTERN}(?=(?: {_HOUR_MINUTE_PATTERN}:[0-5]\d)?\z)"
    ).try_cast("date")


def as_iso_date(cell: Column | str) -> Column:
    """Parse a date in yyyy-MM-dd format, allowing only spaces around it."""
    return F.when(
        as_column(cell).rlike(rf"^ *{_ISO_DATE_PATTERN} *\z"), F.trim(cell)
    ).try_cast("date")


def as_slashed_date(cell: Column | str) -> Column:
    """Parse a date in strict dd/MM/yyyy format."""
    return as_date(F.regexp_extract(cell, r"^\d\d/\d\d/\d{4}\z", 0))


def as_compact_date(cell: Column | str) -> Column:
    """Parse a date in yyyyMMdd format."""
    digits = F.regexp_extract(_strip(cell), r"^\d{8}\z", 0)
    return as_iso_date(F.regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"))


def as_month(cell: Column | str, separators: str = "") -> Column:
    """Parse a six-digit `yyyymm` integer after removing the given separator characters."""
    return _extract_match(
        F.translate(_strip(cell), separators, ""), r"^\d{4}(?:0[1-9]|1[0-2])\z"
    ).cast("int")


def as_number(cell: Column | str, data_type: str = "decimal(18,6)") -> Column:
    """Parse a number with a decimal comma or point, rounding half away from zero to `data_type`.

    Returns null for thousands separators, which are ambiguous, and for magnitudes above 999999999999.
    """
    return F.when(
        _matches_pattern(cell, _BOUNDED_NUMBER_PATTERN),
        F.replace(_strip(cell), F.lit(","), F.lit(".")),
    ).try_cast(data_type)


def is_oversized_number(cell: Column | str) -> Column:
    """Return true for a well-formed number that `as_number` rejects only because of its magnitude."""
    is_long = F.coalesce(F.octet_length(cell) > 12, F.lit(False))
    return (
        is_long
        & _matches_pattern(cell, _NUMBER_PATTERN)
        & ~_matches_pattern(cell, _BOUNDED_NUMBER_PATTERN)
    )


def as_money(cell: Column | str) -> Column:
    """Parse an amount such as '-R$ 1.234,56', with the minus sign in any position; 0 if missing or invalid."""
    amount = as_number(
        F.regexp_replace(cell, r"R\$|[\p{IsWhite_Space}.-]", ""), "decimal(18,2)"
    )
    sign = F.when(as_column(cell).contains("-"), -1).otherwise(1)
    return F.coalesce(amount * sign, F.lit(0)).cast("decimal(18,2)")


def as_flag(cell: Column | str) -> Column:
    """Parse an exported boolean: true for `EXPORT_TRUE_VALUES`, false for anything else, including null."""
    return F.coalesce(F.lower(_strip(cell)).isin(*EXPORT_TRUE_VALUES), F.lit(False))


def as_direction(cell: Column | str) -> Column:
    """Return 1 for a credit ('C'), -1 for a debit ('D') and 0 otherwise."""
    signs = F.create_map(F.lit("c"), F.lit(1), F.lit("d"), F.lit(-1))
    return F.coalesce(F.try_element_at(signs, as_text(cell)), F.lit(0))


def trim_to_null(cell: Column | str) -> Column:
    """Trim surrounding spaces from manually entered text and convert empty strings to null."""
    return _null_if_empty(F.trim(cell))


def typed_code(cell: Column | str) -> Column:
    """Normalize a manually entered indicator code: trim, uppercase and replace inner spaces with '_'."""
    return F.replace(F.upper(trim_to_null(cell)), F.lit(" "), F.lit("_"))


def typed_flag(cell: Column | str) -> Column:
    """Parse a goal sheet boolean: true for `MANUAL_TRUE_VALUES`, false for anything else, including null."""
    return F.coalesce(F.upper(F.trim(cell)).isin(*MANUAL_TRUE_VALUES), F.lit(False))


def first_matching_keyword(
    text: Column | str, keywords: tuple[str, ...], default: str
) -> Column:
    """Return the first of `keywords`, in priority order, found in the text (case-insensitive), or `default`."""
    lowered = F.lower(text)
    return F.coalesce(
        *(F.when(lowered.contains(keyword.lower()), keyword) for keyword in keywords),
        F.lit(default),
    )
