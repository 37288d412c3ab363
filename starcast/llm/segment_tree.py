"""Segment tree for updating a token count after an edit without re-encoding the whole text."""

import re
from collections.abc import Callable
from dataclasses import dataclass

# Pre-tokens never span these positions, regardless of context beyond the two adjacent characters.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:!?/、。，])")

Leaf = tuple[int, int]


@dataclass(frozen=True)
class Segmenter:
    """Splits text at pre-token boundaries into segments that can be encoded independently."""

    encode: Callable[[str], list[int]]
    segment_chars: int

    def leaves(self, text: str) -> list[Leaf]:
        """Return the character count and token count of each segment."""
        leaves, start = [], 0
        while start < len(text):
            boundary = _BOUNDARY.search(text, start + self.segment_chars)
            end = boundary.start() if boundary else len(text)
            # Merge a short remainder into this segment so small edits keep the leaf count stable.
            if len(text) - end < self.segment_chars // 2:
                end = len(text)
            leaves.append((end - start, len(self.encode(text[start:end]))))
            start = end
        return leaves


@dataclass
class SegmentTree:
    """Sums of character and token counts. Node 1 is the root; node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree._set_leaves(capacity, leaves)
        return tree

    def replace(
        self, text: str, start: int, end: int, replacement: str, segmenter: Segmenter
    ) -> tuple[str, int]:
        """Replace text[start:end] and return the new text and the number of re-encoded characters.

        The re-encoded region extends one character past each side of the edit, then out to the
        enclosing segment boundaries. The characters on both sides of those boundaries are
        unchanged, so the boundaries remain valid.
        """
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, offset = self._leaf_at(end)
        region_end = offset + self.chars[last_leaf]
        region = text[region_start:start] + replacement + text[end:region_end]
        leaves = segmenter.leaves(region)
        free_slots = last_leaf - first_leaf + 1 - len(leaves)
        if free_slots >= 0:
            self._set_leaves(first_leaf, leaves + [(0, 0)] * free_slots)
        else:
            nodes = list(zip(self.chars, self.tokens))
            leaves = (
                nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
            )
            rebuilt = SegmentTree.of([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
        return text[:region_start] + region + text[region_end:], len(region)

    def _leaf_at(self, pos: int) -> tuple[int, int]:
        """Return the node and start offset of the leaf at `pos`, or the nearest non-empty leaf."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if self.chars[node + 1] and max(pos, 0) >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _set_leaves(self, first: int, leaves: list[Leaf]) -> None:
        """Overwrite consecutive leaves and recompute only their ancestors' sums."""
        for node, leaf in enumerate(leaves, first):
            self.chars[node], self.tokens[node] = leaf
        last = first + len(leaves) - 1
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
