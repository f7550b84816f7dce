"""An iterative ternary search tree (Bentley and Sedgewick, 1997) over integer sequences."""

from collections.abc import Iterator, Sequence

ROOT = 0
# No link points to the root, so its index doubles as the null-link sentinel.
_NO_LINK = ROOT


class TernaryTree:
    """A ternary search tree with one node per distinct prefix, where `ROOT` is the empty prefix.

    The nodes that extend a prefix by one symbol form a binary search tree rooted at that prefix's `equal` link.
    """

    def __init__(self):
        self.symbols: list[int | None] = [None]
        self.lower = [_NO_LINK]
        self.equal = [_NO_LINK]
        self.higher = [_NO_LINK]

    def __len__(self) -> int:
        return len(self.symbols)

    def insert(self, sequence: Sequence[int]) -> int:
        """Insert a sequence, creating nodes for any missing prefixes, and return its terminal node."""
        node = ROOT
        for symbol in sequence:
            links = self.equal
            while (child := links[node]) != _NO_LINK and symbol != self.symbols[child]:
                node = child
                links = self.lower if symbol < self.symbols[child] else self.higher
            if child == _NO_LINK:
                child = links[node] = self._new_node(symbol)
            node = child
        return node

    def insert_balanced(self, sorted_sequences: Sequence[Sequence[int]]) -> list[int]:
        """Insert sorted sequences in median-first order and return their terminal nodes.

        Each `lower` or `higher` link then halves the remaining sequences, so a search follows O(log n) such links.
        """
        nodes = [ROOT] * len(sorted_sequences)
        ranges = [(0, len(sorted_sequences))]
        while ranges:
            start, end = ranges.pop()
            if start < end:
                mid = (start + end) // 2
                nodes[mid] = self.insert(sorted_sequences[mid])
                ranges += (start, mid), (mid + 1, end)
        return nodes

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield (node, parent) for every non-root node, parents first. The parent is the prefix one symbol shorter."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NO_LINK:
                yield node, parent
                stack += (
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                )

    def _new_node(self, symbol: int) -> int:
        self.symbols.append(symbol)
        for links in (self.lower, self.equal, self.higher):
            links.append(_NO_LINK)
        return len(self.symbols) - 1
