"""Minimal acyclic finite-state acceptors for word lists, and their composition with a single-edit transducer."""

from collections.abc import Iterable, Iterator
from itertools import combinations
from os.path import commonprefix
from typing import NamedTuple

EPSILON = ""
# Transducer states. Immediately after an insertion, the state is the inserted symbol. All but `UNEDITED` are final.
UNEDITED, EDITED = 0, 1

# Maps symbol to (target state, offset). The offset counts accepted suffixes that sort before those starting with it.
Arcs = dict[str, tuple[int, int]]


class Acceptor(NamedTuple):
    """A deterministic automaton. Summing the arc offsets along a word's path gives its index in the word list."""

    arcs: list[Arcs]
    is_final: list[bool]
    initial: int


def build_minimal_acceptor(words: Iterable[str]) -> Acceptor:
    """Build the minimal acceptor for distinct, sorted words in a single pass (Daciuk et al., 2000)."""
    arcs = []
    is_final = []
    suffix_counts = []
    state_ids = {}
    # States on the previous word's path can still gain arcs. Each is stored as [is_final, (symbol, target), ...].
    pending_states, previous_word = [[False]], ""

    def register_state() -> int:
        """Pop the deepest pending state and return its ID, reusing an equivalent state if one exists."""
        state = tuple(pending_states.pop())
        if state not in state_ids:
            state_ids[state], state_arcs, suffix_count = len(arcs), {}, int(state[0])
            for symbol, target in state[1:]:
                state_arcs[symbol] = target, suffix_count
                suffix_count += suffix_counts[target]
            arcs.append(state_arcs)
            is_final.append(state[0])
            suffix_counts.append(suffix_count)
        return state_ids[state]

    def minimize_suffix(prefix_length: int) -> None:
        for symbol in reversed(previous_word[prefix_length:]):
            target = register_state()
            pending_states[-1].append((symbol, target))

    for word in words:
        common_prefix_length = len(commonprefix((previous_word, word)))
        minimize_suffix(common_prefix_length)
        pending_states += ([False] for _ in word[common_prefix_length:])
        pending_states[-1][0], previous_word = True, word
    minimize_suffix(0)
    return Acceptor(arcs, is_final, register_state())


def find_one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[int, int]]:
    """Yield the indices of all word pairs at edit distance 1, each pair once and with the shorter word first.

    The pairs are the accepting paths of the acceptor-transducer-acceptor composition. Its states are triples,
    expanded lazily so that only reachable ones are created.
    """
    arcs, is_final = acceptor.arcs, acceptor.is_final
    stack = [(acceptor.initial, UNEDITED, acceptor.initial, 0, 0)]
    while stack:
        left_state, edit_state, right_state, left_index, right_index = stack.pop()
        if edit_state != UNEDITED and is_final[left_state] and is_final[right_state]:
            yield left_index, right_index
        input_arcs = arcs[left_state]
        output_arcs = arcs[right_state]
        for input_symbol, output_symbol, next_edit in _one_edit_arcs(
            edit_state, input_arcs, output_arcs
        ):
            next_left, left_offset = (
                (left_state, 0) if input_symbol == EPSILON else input_arcs[input_symbol]
            )
            next_right, right_offset = output_arcs[output_symbol]
            stack.append(
                (
                    next_left,
                    next_edit,
                    next_right,
                    left_index + left_offset,
                    right_index + right_offset,
                )
            )


def _one_edit_arcs(
    state: int | str, input_arcs: Arcs, output_arcs: Arcs
) -> list[tuple[str, str, int | str]]:
    """Return the transducer arcs (input symbol, output symbol, next state) that both acceptors can follow.

    Each word pair has exactly one path: a deletion is modeled as an insertion with the words swapped, a symbol is
    only substituted with a greater one, and a symbol is never inserted directly before an identical one.
    """
    if state != UNEDITED:
        return [
            (symbol, symbol, EDITED)
            for symbol in input_arcs
            if symbol in output_arcs and symbol != state
        ]
    matches = [(symbol, symbol, UNEDITED) for symbol in input_arcs]
    substitutions = [
        (input_symbol, output_symbol, EDITED)
        for input_symbol, output_symbol in combinations(input_arcs, 2)
    ]
    return (
        matches + substitutions + [(EPSILON, symbol, symbol) for symbol in output_arcs]
    )
