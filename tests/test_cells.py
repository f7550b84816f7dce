"""Tests for the cell cleaning rules, using examples and a pure Python reference. All malformed values are synthetic."""

import random
import re
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.building import make_df
from tidebook.functions import cells
from tidebook.ingest.cell_values import CLEANING_RULES

EXAMPLES = {
    cells.as_trimmed: {
        "\N{NO-BREAK SPACE} a b\n": "a b",
        "nan": None,
        "None ": None,
        "NaN": "NaN",
        None: None,
    },
    cells.as_text: {
        " São João ": "sao joao",
        "São": "sao",
        "ﬁm ½ Nº": "fim 12 no",
        "👍 ": None,
        "Łódź": "odz",
    },
    cells.as_code: {"A20001": "20001", "2A0a": "20", "A": None, None: None},
    cells.as_alphanumeric_code: {"A-200.01": "20001", "-": None},
    cells.as_digits: {"03.293.989/0001-51": "03293989000151", "n/d": None},
    cells.as_id: {
        " 007 ": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "1.0": None,
        "-1": None,
        "１２": None,
    },
    cells.as_embedded_id: {"conta 123-4": 123, "x": None, "1" * 19: None},
    cells.as_date: {
        "31/12/2024": date(2024, 12, 31),
        "31.12.2024": date(2024, 12, 31),
        "31/12/2024 14:30": date(2024, 12, 31),
        "2024-12-31 14:30:00": date(2024, 12, 31),
        "31-12-2024 14:30": None,
        "31/12/2024 24:00": None,
        "29/02/2025": None,
        "1/2/2025": None,
        "01/01/0000": None,
    },
    cells.as_iso_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "2024-2-29": None,
        "2024-02-29 00:00:00": None,
    },
    cells.as_compact_date: {
        "20250804": date(2025, 8, 4),
        "20250230": None,
        "2025-08-04": None,
    },
    cells.as_month: {"202501": 202501, "202513": None, "2025-01": None},
    cells.as_number: {
        "1,5": Decimal("1.5"),
        "-0.0000005": Decimal("-0.000001"),
        "1.234,56": None,
        "1e3": None,
        "0999999999999,000": Decimal(999_999_999_999),
        "999999999999,0000001": None,
    },
    cells.is_oversized_number: {
        "1000000000000": True,
        "999999999999,0": False,
        "far too long text": False,
        None: False,
    },
    cells.as_money: {
        "R$ 1.234,56": Decimal("1234.56"),
        "-R$ 10,00": -10,
        "10,005-": Decimal("-10.01"),
        "x": 0,
        None: 0,
    },
    cells.as_flag: {" Sim": True, "ATIVO": True, "Inativo": False, None: False},
    cells.as_direction: {"C": 1, " d": -1, "x": 0, None: 0},
    cells.typed_code: {" idle share ": "IDLE_SHARE", " ": None},
    cells.typed_flag: {"yes": True, " 1": True, "Não": False, None: False},
}
DATE_FORMATS = (
    "%d/%m/%Y",
    "%d/%m/%Y %H:%M",
    "%d/%m/%Y %H:%M:%S",
    "%d-%m-%Y",
    "%d.%m.%Y",
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
)


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_cleaning_rule_returns_expected_values(spark, rule):
    df = make_df(spark, "cell string", [(cell,) for cell in EXAMPLES[rule]])
    assert dict(df.select("cell", rule("cell")).collect()) == EXAMPLES[rule]


def reference_parse_date(text: str) -> date | None:
    for date_format in DATE_FORMATS:
        try:
            parsed = datetime.strptime(text, date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format.replace("%Y", f"{parsed.year:04d}")) == text:
            return parsed.date()
    return None


def reference_parse_number(text: str, precision: str) -> Decimal | None:
    if (
        not re.fullmatch(r"-?[0-9]+([.,][0-9]+)?", text)
        or abs(number := Decimal(text.replace(",", "."))) > 10**12 - 1
    ):
        return None
    return number.quantize(Decimal(precision), ROUND_HALF_UP)


def apply_reference_rules(cell: str) -> tuple:
    trimmed = "" if cell.strip() in ("nan", "None") else cell.strip()
    normalized = (
        unicodedata.normalize("NFKD", trimmed.lower())
        .encode("ascii", "ignore")
        .decode()
        .strip()
    )
    amount = reference_parse_number(re.sub(r"R\$|[\s.-]", "", trimmed), "0.01") or 0
    return (
        trimmed or None,
        normalized or None,
        normalized.replace("a", "") or None,
        int(trimmed) if re.fullmatch("[0-9]{1,18}", trimmed) else None,
        reference_parse_date(trimmed),
        reference_parse_number(trimmed, "0.000001"),
        -amount if "-" in trimmed else amount,
        trimmed.lower() in ("sim", "ativo"),
    )


def test_cleaning_rules_match_python_reference_on_random_cells(spark):
    rng = random.Random(7)
    fragments = [
        *"0159-.,/: \n\tAaéÇ™ﬁß中👍",
        "\N{NO-BREAK SPACE}",
        "\N{COMBINING TILDE}",
        "\N{IDEOGRAPHIC SPACE}",
        "R$",
        "nan",
        "Sim",
        "999999",
        "29/02/2024",
        "31.04.2025",
        "2025-03-09",
        "09-03-2025",
        " 23:59",
        ":60",
        ":07",
    ]
    samples = {
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(20_000)
    }
    df = make_df(spark, "cell string", [(cell,) for cell in samples])
    for cell, *actual in df.select(
        "cell", *(rule("cell") for rule in CLEANING_RULES)
    ).collect():
        assert tuple(actual) == apply_reference_rules(cell), repr(cell)
