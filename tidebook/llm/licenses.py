"""Sentence-based licence detection (after German, Manabe and Inoue, 2010), using native Spark functions.

A text is split into sentences, its legal sentences are normalised and mapped to known identifiers, and the sequence
of identifiers is matched against ordered rules. The scan needs no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm import license_rules
from tidebook.llm.arrays import let
from tidebook.llm.corpus import unique_column_name, sanitize_text
from tidebook.llm.license_rules import (
    CATEGORIES,
    GRANT_PHRASES,
    LEGAL_KEYWORDS,
    NEUTRAL_SENTENCES,
    LicenseRule,
)

# Identifiers for an unrecognised legal sentence and for a non-legal sentence, respectively.
UNKNOWN, PROSE = "unknown", "prose"

_NEUTRAL_PATTERN = "|".join(NEUTRAL_SENTENCES)
# Notices are line-wrapped and prefixed with comment markers, so a line break ends a sentence only before a blank line
# or a known sentence opener.
_SENTENCE_OPENERS = (
    "Copyright|SPDX|Licen[cs]e:|Licen[cs]ed under|Released under|This |All rights"
)
_SENTENCE_END = rf"""[.!?](?<!\b[vV]\.)["')*#/]*\s|\n(?=[ \t\r/*#;>-]{{0,40}}(?:\n|{_SENTENCE_OPENERS}))"""


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = license_rules.RULES
) -> DataFrame:
    """Detect the licences in each document and add these columns, replacing any with the same name:

    - license_sentences: sentence identifiers in text order, with `unknown` for an unrecognised legal sentence.
    - licenses: distinct SPDX identifiers, sorted.
    - license_category: the most restrictive category among those licences, or `none`.

    The scan is conservative: any unexpected sentence breaks a rule match, and a legal sentence that no rule matches,
    such as an added clause, sets the category to `unknown` unless it is already more restrictive.

    All rows are preserved, including duplicates, regardless of id. A null or empty text has no licence. Texts are never
    truncated, and empty input gives empty output.
    """
    rank_by_license = F.create_map(
        *(
            F.lit(item)
            for pair in _restrictiveness_by_license(rules).items()
            for item in pair
        )
    )

    def detect_licenses(sentence_ids: Column) -> Column:
        def build_result(rewritten_sequence: Column) -> Column:
            spdx_ids = F.sort_array(
                F.array_distinct(
                    F.regexp_extract_all(rewritten_sequence, F.lit(r"\[([^\]]+)\]"), 1)
                )
            )
            unknown_rank = F.when(
                rewritten_sequence.rlike(f"<(?!(?:{PROSE}|{_NEUTRAL_PATTERN})>)"),
                CATEGORIES.index(UNKNOWN),
            )
            max_rank = F.greatest(
                F.array_max(
                    F.transform(spdx_ids, lambda spdx_id: rank_by_license[spdx_id])
                ),
                unknown_rank,
            )
            legal_sentence_ids = F.array_remove(sentence_ids, PROSE)
            default_category = F.when(
                F.size(legal_sentence_ids) > 0, UNKNOWN
            ).otherwise("none")
            category = F.coalesce(F.get(F.lit(CATEGORIES), max_rank), default_category)
            fields = {
                "license_sentences": legal_sentence_ids,
                "licenses": spdx_ids,
                "license_category": category,
            }
            return F.struct(*(column.alias(name) for name, column in fields.items()))

        return let(
            F.when(
                F.size(sentence_ids) > 0, _apply_rules(sentence_ids, rules)
            ).otherwise(""),
            build_result,
        )

    result_col = unique_column_name(docs, "found")
    # Exploding a one-element array evaluates the result once, instead of again in every downstream filter that uses it.
    scanned_df = docs.withColumn(
        result_col,
        F.explode(F.array(let(classify_sentences(sanitize_text()), detect_licenses))),
    )
    field_names = scanned_df.schema[result_col].dataType.names
    return scanned_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


def classify_sentences(text: Column) -> Column:
    """Return a non-null text's sentence identifiers in order, or an empty array if it has no legal wording."""
    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{3}")
    )

    def identify_sentence(sentence: Column) -> Column:
        fallback_ids = F.array(
            F.when(_is_legal_sentence(sentence), UNKNOWN).otherwise(PROSE)
        )
        matched_ids = let(
            let(_normalize_sentence(sentence), _classify_sentence),
            lambda ids: F.when(F.size(ids) > 0, ids),
        )
        may_be_legal = _contains_phrase(
            sentence, f"{LEGAL_KEYWORDS}|{GRANT_PHRASES}|{license_rules.LEGAL_HINTS}"
        )
        return F.when(may_be_legal, F.coalesce(matched_ids, fallback_ids)).otherwise(
            F.array(F.lit(PROSE))
        )

    sentence_ids = F.when(
        _contains_phrase(text, f"{LEGAL_KEYWORDS}|{GRANT_PHRASES}"),
        F.flatten(F.transform(sentences, identify_sentence)),
    )
    return sentence_ids.otherwise(F.array().cast("array<string>"))


def _is_legal_sentence(sentence: Column) -> Column:
    has_named_grant = _contains_phrase(sentence, GRANT_PHRASES) & _normalize_sentence(
        sentence
    ).rlike(license_rules.NAMED_GRANT_PATTERN)
    return _contains_phrase(sentence, LEGAL_KEYWORDS) | has_named_grant


def _contains_phrase(text: Column, phrases: str) -> Column:
    return F.lower(text).rlike(f"(?<![a-z0-9])(?:{phrases.replace(' ', '[^a-z0-9]+')})")


def _restrictiveness_by_license(rules: Sequence[LicenseRule]) -> dict[str, int]:
    return {rule.license: CATEGORIES.index(rule.category) for rule in rules}


def _normalize_sentence(sentence: Column) -> Column:
    expanded = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later ")
    cleaned = F.regexp_replace(expanded, r"(?!(?<=[0-9])\.[0-9])[^a-z0-9]+", " ")
    return F.replace(F.trim(cleaned), F.lit("licence"), F.lit("license"))


def _matching_pattern_names(sentence: Column, patterns: Mapping[str, str]) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(sentence.rlike(pattern), name)
                for name, pattern in patterns.items()
            )
        )
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifiers that match a normalised sentence.

    There is usually one, but a sentence may name two licences or combine several clauses.
    """
    grant_text = F.when(
        ~sentence.rlike(license_rules.NEGATED_GRANT_PATTERN),
        F.regexp_extract(sentence, f"{license_rules.GRANT_PATTERN}(.*)", 1),
    )
    return F.concat(
        let(
            grant_text,
            lambda text: _matching_pattern_names(text, license_rules.GRANT_SENTENCES),
        ),
        _matching_pattern_names(sentence, license_rules.TEXT_SENTENCES),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialise the identifiers as `<a><b>`, then apply the rules in order, replacing each match with `[licence]`."""
    neutral_pattern = f"(?:<(?:{_NEUTRAL_PATTERN})>)*+"
    special_patterns = {
        "$": "$",
        "...": f"(?:<(?!{'|'.join(license_rules.BODY_TERMINATORS)})[^>]*+>)*+",
    }

    def token_to_regex(token: str) -> str:
        return special_patterns.get(
            token
        ) or f"(?:<{re.escape(token.rstrip('?'))}>)" + "?" * token.endswith("?")

    def apply_rule(sequence: Column, rule: LicenseRule) -> Column:
        token_patterns = map(token_to_regex, rule.sequence.split())
        replace = partial(
            F.regexp_replace,
            pattern=neutral_pattern.join(token_patterns),
            replacement=f"[{rule.license}]",
        )
        if rule.fallback:
            return let(
                sequence,
                lambda current: F.when(current.contains("["), current).otherwise(
                    replace(current)
                ),
            )
        return replace(sequence)

    return reduce(
        apply_rule,
        rules,
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
    )
