"""Detect and redact credentials, using a trigram index to select the candidate documents for each rule's regex.

No text is shuffled as long as the candidate bitmaps are small enough to broadcast. Otherwise, a Bloom filter removes
nearly all non-candidates before the join. This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import let, array_sum
from tidebook.llm.corpus import (
    enrich_with_lookup,
    enrich_with_sparse_lookup,
    unique_column_name,
    sanitize_text,
)
from tidebook.llm.spans import mask_spans, match_end_offsets
from tidebook.llm.trigram_index import (
    posting_bit,
    posting_block,
    build_trigram_index,
    explode_candidate_documents,
    search_index,
)
from tidebook.llm.trigram_query import MATCH_ALL, build_trigram_query
from tidebook.operators.joins import prepare_dimension
from tidebook.sources.scratch import checkpoint_as_parquet


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects leftmost, non-overlapping matches of `pattern`, which must not match the empty string.

    Capture group `secret_group` holds the secret and must end where the match ends. A match is dropped if its secret
    is shorter than `min_length` or fails the `confirms` predicate.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1
    confirms: Callable[[Column], Column] = F.isnotnull


def _extract_digits(number: Column) -> Column:
    return F.regexp_extract_all(number, F.lit("[0-9]"), 0).cast("array<int>")


def _is_card_number(number: Column) -> Column:
    """Check that `number` has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.size(_extract_digits(number)).between(14, 19) & (
        array_sum(F.transform(F.reverse(_extract_digits(number)), luhn_value)) % 10 == 0
    )


# Match as much of a key block as possible, including any headers, in a plain file, a comment or an escaped string.
_KEY_SEPARATOR = r"""(?:[\s"',#>*]|\+\s|\\+[nrt]|\\\s)*+"""
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/|\\u00(?:2[bB]|3[dD]))"
_KEY_LINE = rf"(?:Proc-Type|DEK-Info): *[\w,-]*|(?:Version|Comment): [^\r\n\\]*|{_BASE64}{{16,}}+"
_KEY_END = (
    rf"(?:{_KEY_SEPARATOR}{_BASE64}++){{0,2}}{_KEY_SEPARATOR}-----END [A-Z ]*-----"
)

BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:{_KEY_SEPARATOR}(?:{_KEY_LINE}))*+(?:{_KEY_END})?",
    ),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bauthorization: *(?:bearer|basic) +([a-z0-9+/_.=~-]{16,})", 1
    ),
    SecretRule("url_password", r"://[\w.~%+-]+:([\w.~%!$&*+,;=-]+)(?=@)", 1),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)
# Opt-in rules for callers that also want to remove contact details and payment card numbers from a corpus.
CONTACT_RULES = (
    SecretRule(
        "email", r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    SecretRule("card", r"[0-9](?:[ -]?[0-9]){13,}+", confirms=_is_card_number),
    SecretRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda number: F.size(_extract_digits(number)).between(10, 15),
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an array column `output` of (start, end, kind, secret_start) spans, sorted by start and then rule order.

    `index` is a precomputed `build_trigram_index` result for `docs`; if omitted, one is built for the rules' trigrams.
    Rules with no required trigram run on every document, and rows with a null id are checked against every rule.
    All rows are preserved, including duplicates. Null or empty text has no secrets, and long text is never truncated.
    An existing `output` column is overwritten and other columns are preserved. Empty input returns an empty result.
    """
    queries = {
        f"rule{rank}": build_trigram_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    doc_id = F.col("doc_id")

    def build_output_columns(candidates: Column | None) -> dict[str, Column]:
        def is_candidate(name: str) -> Column:
            if name not in indexed_queries:
                return F.lit(True)
            return doc_id.isNull() | (
                candidates[name].bitwiseAND(posting_bit(doc_id)) != 0
            )

        def find_spans(text: Column) -> Column:
            rule_spans = (
                F.when(is_candidate(name), _find_rule_spans(text, rules[i], i))
                for i, name in enumerate(queries)
            )
            return F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))

        return {
            output: F.transform(
                let(sanitize_text(), find_spans), lambda span: span.dropFields("rank")
            )
        }

    if not indexed_queries:
        return docs.withColumns(build_output_columns(None))
    candidate_blocks = checkpoint_as_parquet(
        search_index(
            build_trigram_index(docs) if index is None else index, indexed_queries
        ),
        "candidates",
    )
    if prepare_dimension(candidate_blocks)[1]:
        return enrich_with_lookup(
            docs, posting_block(doc_id), candidate_blocks, build_output_columns
        )
    return enrich_with_sparse_lookup(
        docs,
        doc_id.cast("long"),
        explode_candidate_documents(candidate_blocks),
        build_output_columns,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving key names and quotes. Null text stays null."""
    spans_col = unique_column_name(docs, "secrets")
    redacted = mask_spans(
        F.make_valid_utf8("text"), F.col(spans_col), placeholder, start="secret_start"
    )
    return (
        scan_secrets(docs, rules, output=spans_col)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the spans that `rule` detects in `text`, or null if its pattern has no matches."""

    def build_spans(matches: Column) -> Column:
        secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.secret_group)
        zipped = F.arrays_zip(
            matches, secrets, match_end_offsets(text, rule.pattern, matches)
        )
        hits = zipped.cast("array<struct<match: string, secret: string, end: int>>")
        return F.transform(
            F.filter(
                hits,
                lambda hit: (F.length(hit.secret) >= rule.min_length)
                & rule.confirms(hit.secret),
            ),
            lambda hit: F.struct(
                (hit.end - F.length(hit.match)).alias("start"),
                F.lit(rank).alias("rank"),
                hit.end.alias("end"),
                F.lit(rule.kind).alias("kind"),
                (hit.end - F.length(hit.secret)).alias("secret_start"),
            ),
        )

    all_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return let(
        all_matches, lambda matches: F.when(F.size(matches) > 0, build_spans(matches))
    )
