"""A segment tree of character and token counts over the consecutive segments of a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest


@dataclass
class SegmentTree:
    """Subtree sums stored in two lists. Node 1 is the root, node i has children 2i and 2i + 1, and leaves come last.

    Leaves may be empty. The number of leaves is a power of two.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> SegmentTree:
        return cls(_build_subtree_sums(chars), _build_subtree_sums(tokens))

    @property
    def n_leaves(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, which is clamped to the text."""
        if not self.chars[1]:
            return 0, 0, 0
        position = min(max(position, 0), self.chars[1] - 1)
        node, start, n_leaves = 1, 0, self.n_leaves
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - n_leaves, start, start + self.chars[node]

    def replace(self, leaves: range, chars: list[int], tokens: list[int]) -> None:
        """Replace a range of leaves with new segments. Earlier leaves keep their indices.

        Only these leaves and their ancestors are updated, unless there are more segments than leaves to replace, in
        which case the tree is rebuilt.
        """
        start = self.n_leaves + leaves.start
        end = self.n_leaves + leaves.stop
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            if len(values) > len(leaves):
                sums[:] = _build_subtree_sums(
                    sums[len(sums) // 2 : start]
                    + values
                    + _non_empty_leaves(sums[end:])
                )
                continue
            for node, value in zip_longest(range(start, end), values, fillvalue=0):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2


def _non_empty_leaves(leaves: list[int]) -> list[int]:
    return [value for value in leaves if value]


def _build_subtree_sums(leaves: Sequence[int]) -> list[int]:
    n_leaves = 1 << max(0, len(leaves) - 1).bit_length()
    sums = [0] * n_leaves + list(leaves) + [0] * (n_leaves - len(leaves))
    for node in range(n_leaves - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
