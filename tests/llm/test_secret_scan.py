"""Tests for secret scanning and trigram prefiltering, which must never miss a match. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import NO_BROADCAST, get_physical_plan, session_settings, values
from tests.llm import brute_force
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    make_docs_df,
    sort_rows,
    add_colliding_columns,
)
from tidebook.llm.secret_scan import (
    BASE_RULES,
    CONTACT_RULES,
    DEFAULT_RULES,
    redact_secrets,
    scan_secrets,
)
from tidebook.llm.trigram_index import build_trigram_index, search_index
from tidebook.llm.trigram_query import MATCH_ALL, build_trigram_query

FILLER = "XyZ" * 12
EXAMPLES = {
    "assign": f'API_KEY = "{FILLER}"',
    "access": "AKIA" + "X" * 14,
    "hex": "0f" * 8,
    "private_key": f"-----BEGIN TEST PRIVATE KEY-----\n{FILLER}\n-----END TEST PRIVATE KEY-----",
    "github": f"ghp_{FILLER}",
    "slack": f"xoxb-{FILLER}",
    "stripe": f"sk_test_{FILLER}",
    "google": f"AIza{FILLER[:35]}",
    "jwt": f"eyJ{FILLER}.eyJ{FILLER}.{FILLER}",
    "bearer": f"Authorization: Bearer {FILLER}",
    "url_password": "https://nobody:made-up@example.com",
}
BEGIN = "-----BEGIN TEST PRIVATE KEY-----"
END = "-----END TEST PRIVATE KEY-----"
KEY_BLOCKS = [
    "\\n".join([BEGIN, f"{FILLER}\\/{FILLER}", "Xy==", END]),
    "\n".join(
        [BEGIN, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", FILLER, END]
    ),
    "\n# ".join([BEGIN, *[FILLER] * 3000]),
    '\\n" +\n  "'.join([BEGIN, FILLER, FILLER, END]),
    BEGIN,
]
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "Cab", "é", "[ab]", "[a-z]", "[^a]", ".", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])).map(
            lambda pair: f"(?:{pair[0]}){pair[1]}"
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_accepts_every_regex_match(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    query = build_trigram_query(pattern)
    assert query == MATCH_ALL or query.evaluate(lambda trigram: trigram in text.lower())


@pytest.mark.parametrize(
    "pattern, passing, failing",
    [
        ("AKIA[A-Z]+", "akia", "aki ia"),
        ("ab[cd]e", "abd bde", "abc bde"),
        ("(foo|bar).*baz", "baz bar", "foo bar"),
    ],
)
def test_trigram_query_rejects_text_missing_required_trigrams(
    pattern, passing, failing
):
    assert build_trigram_query(pattern).evaluate(passing.__contains__)
    assert not build_trigram_query(pattern).evaluate(failing.__contains__)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|d", "(abc)?", r"abc\p{L}", "[a-z&&[^b]]xyz", "(?iu)secret"],
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_spans_match_brute_force_on_random_texts(spark, no_broadcast):
    rng = random.Random(6)
    fragments = [
        "Token",
        "passwd",
        "api_key",
        "SECRET",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABC1234",
        "0f0f0f0f",
        "👍",
        "İ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ] + ["token=secret: abcdefghijklmn"]
    actual = values(
        scan_secrets(make_docs_df(spark, texts), BASE_RULES), "doc_id", "secrets"
    )
    expected = [brute_force.spans(text, brute_force.SECRET_PATTERNS) for text in texts]
    assert [
        [(span.kind, span.start, span.end) for span in spans] for _, spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(
        brute_force.SECRET_PATTERNS
    ) and expected[-1] == []


def test_each_rule_detects_and_redacts_its_secret_format(spark):
    docs_df = make_docs_df(spark, [f"é {example} end" for example in EXAMPLES.values()])
    assert [
        kinds for _, kinds in values(scan_secrets(docs_df), "doc_id", "secrets.kind")
    ] == [[kind] for kind in EXAMPLES]
    texts = [text for _, text in values(redact_secrets(docs_df), "doc_id", "text")]
    assert (
        texts[0] == 'é API_KEY = "[SECRET]" end'
        and texts[-1] == "é https://nobody:[SECRET]@example.com end"
    )
    assert not any(
        re.search(rule.pattern, text) for rule in DEFAULT_RULES for text in texts
    )


def test_redacts_entire_private_key_in_any_quoting_and_preserves_trailing_text(spark):
    docs_df = make_docs_df(
        spark, [f"See {block} and then some more words" for block in KEY_BLOCKS]
    )
    assert set(values(redact_secrets(docs_df), "text")) == {
        "See [SECRET] and then some more words"
    }


def test_contact_rules_match_brute_force(spark):
    rng = random.Random(9)
    fragments = [
        "a.b",
        "@",
        "x.test",
        " ",
        "+",
        "4111 1111 1111 1111",
        "0",
        "-",
        "(202) 555",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    patterns = {
        rule.kind: brute_force.PII_PATTERNS[rule.kind] for rule in CONTACT_RULES
    }
    actual = values(
        scan_secrets(make_docs_df(spark, texts), CONTACT_RULES),
        "doc_id",
        "secrets.kind",
    )
    assert [set(kinds) for _, kinds in actual] == [
        {span[0] for span in brute_force.spans(text, patterns)} for text in texts
    ]


def test_persisted_index_selects_candidate_documents(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (0, EXAMPLES["access"]),
            (1, "aki"),
            (63, "Akia"),
            (-1, "kia aki"),
            (64, "nothing"),
        ],
    )
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    candidates_df = search_index(index_df, {"access": build_trigram_query("AKIA")})
    assert values(candidates_df) == [(-1, -(2**63)), (0, 1 - 2**63)]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "In(trigram, [aki,kia])" in get_physical_plan(candidates_df)
    for postings_df, expected_count in (
        (index_df, 1),
        (index_df.where("trigram <> 'kia'"), 0),
    ):
        assert (
            scan_secrets(docs_df, index=postings_df).where("size(secrets) > 0").count()
            == expected_count
        )


def test_redaction_is_identical_with_broadcast_disabled(spark):
    doc_ids = [None, None, 0, 0, 63, 64, -1, -65, 2**63 - 1, -(2**63)]
    rows = [
        *zip(doc_ids, EXAMPLES.values()),
        (0, "clean"),
        (1, "clean"),
        (2, EXAMPLES["hex"]),
        (3, None),
    ]
    docs_df = add_colliding_columns(documents(spark, rows * 2))
    expected = values(redact_secrets(docs_df), "doc_id", "text")
    with session_settings(spark, NO_BROADCAST):
        redacted_df = redact_secrets(docs_df)
        assert (
            values(redacted_df, "doc_id", "text") == expected
            and redacted_df.columns == docs_df.columns
        )
    assert sum("[SECRET]" in (text or "") for _, text in expected) == 2 * (
        len(rows) - 3
    )


def test_non_candidate_rows_are_not_shuffled_with_broadcast_disabled(
    spark, no_broadcast
):
    text_col = (
        F.when(F.col("id") % 100 == 0, EXAMPLES["access"])
        .otherwise("plain words")
        .alias("text")
    )
    scanned_df = scan_secrets(
        spark.range(3_000, numPartitions=3).select(
            F.col("id").alias("doc_id"), text_col
        )
    )
    partition_counts = (
        scanned_df.groupBy(F.size("secrets").alias("secrets"), F.spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in partition_counts if not row.secrets] == [990] * 3
    assert sum(row["count"] for row in partition_counts if row.secrets) == 30


def test_handles_edge_case_rows_and_text_with_many_secrets(spark):
    rows = [
        (doc_id, text and f"{text} {EXAMPLES['assign']}", source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    docs_df = add_colliding_columns(
        documents(spark, [*rows, (8, f"é {EXAMPLES['hex']} " * 20_000, None)])
    )
    assert get_preserved_columns(scan_secrets(docs_df)) == set(COLLIDING_COLUMNS) - {
        "secrets"
    }
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns and get_preserved_columns(
        redacted_df
    ) == set(COLLIDING_COLUMNS)
    expected = [
        (doc_id, text and text.replace(FILLER, "[SECRET]")) for doc_id, text, _ in rows
    ]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        [*expected, (8, "é [SECRET] " * 20_000)]
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"\xff " + b"0f" * 8).cast("string").alias("text"),
    )
    assert values(scan_secrets(docs_df), "secrets.start") == [[2]]
