"""Compile a regular expression to a Boolean trigram query that every matching text satisfies (after Cox, 2012).

Trigrams are lowercase ASCII. Constructs that cannot be analyzed safely add no constraint, so a query may produce
false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

# Maximum number of literal strings that a segment of a pattern is expanded into.
MAX_EXPANSIONS = 32
# A character class with more members than this is treated as a wildcard.
MAX_CHAR_CLASS_SIZE = 8
# Regex syntax that Spark and Python interpret differently: character class set operations, \v and some flags.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-z]*[ux]")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A conjunction (if `needs_all`) or disjunction of `terms`, which are trigrams or subqueries."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, get_postings: Callable):
        """Combine `get_postings(trigram)` results with `&` and `|`. The query must not be `MATCH_ALL`."""
        sorted_terms = sorted(
            self.terms,
            key=lambda term: (
                [term] if isinstance(term, str) else sorted(term.trigrams())
            ),
        )
        values = (
            get_postings(term) if isinstance(term, str) else term.evaluate(get_postings)
            for term in sorted_terms
        )
        return reduce(and_ if self.needs_all else or_, values)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query a text must satisfy to match `pattern`, or `MATCH_ALL` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Return the disjunction of the given conjunctions, dropping any whose terms are a strict superset of another's."""
    alternatives = set(queries)
    minimal = {
        query
        for query in alternatives
        if not any(other.terms < query.terms for other in alternatives)
    }
    return (
        minimal.pop()
        if len(minimal) == 1
        else _all_of([TrigramQuery(False, frozenset(minimal))])
    )


def _contains_any_query(strings: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


def _concat_product(prefixes: set[str], suffixes: set[str]) -> set[str]:
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build a query requiring one expansion of each expandable segment, plus the constraints of the remaining nodes."""
    required, expansions = [], {""}
    for node in nodes:
        strings = _expand_node(*node)
        if strings is None:
            required += [_contains_any_query(expansions), _inner_query(*node)]
            expansions = {""}
        elif len(expansions) * len(strings) > MAX_EXPANSIONS:
            required.append(_contains_any_query(expansions))
            expansions = strings
        else:
            expansions = _concat_product(expansions, strings)
    return _all_of([*required, _contains_any_query(expansions)])


def _inner_query(opcode, args) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(args[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, args[1]))
    if opcode in _REPEAT_OPCODES and args[0] > 0:
        return _sequence_query(args[2])
    return MATCH_ALL


def _expand_node(opcode, args) -> set[str] | None:
    """Return all strings that a node matches, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is syntax.RANGE:
        return _bounded_union(
            (
                _expand_node(syntax.LITERAL, code)
                for code in range(args[0], args[1] + 1)
            ),
            MAX_CHAR_CLASS_SIZE,
        )
    if opcode is syntax.IN:
        return _bounded_union(
            (_expand_node(*member) for member in args), MAX_CHAR_CLASS_SIZE
        )
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode is syntax.BRANCH:
        return _bounded_union(map(_expand_sequence, args[1]), MAX_EXPANSIONS)
    if opcode in _REPEAT_OPCODES and args[1] <= MAX_EXPANSIONS:
        min_count, max_count, body = args
        return _bounded_union(
            (
                _expand_sequence(list(body) * count)
                for count in range(min_count, max_count + 1)
            ),
            MAX_EXPANSIONS,
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        strings = _expand_node(*node)
        if (
            strings is None
            or len(expansions := _concat_product(expansions, strings)) > MAX_EXPANSIONS
        ):
            return None
    return expansions


def _bounded_union(
    alternatives: Iterable[set[str] | None], limit: int
) -> set[str] | None:
    result: set[str] = set()
    for strings in alternatives:
        if strings is None or len(result := result | strings) > limit:
            return None
    return result
