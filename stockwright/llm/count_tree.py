"""A segment tree of character and token counts over the chunks of a single text."""

Leaf = tuple[int, int]


class CountTree:
    """Array-backed segment tree. Node 1 is the root and node i has children 2i and 2i + 1.

    Leaves occupy the second half of the arrays. Each is a chunk of whole pre-tokens, or empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: list[Leaf]) -> "CountTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for node in range(capacity - 1, 0, -1):
            tree._add_up(node)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, changes: list[tuple[range, list[Leaf]]]) -> None:
        """Replace sorted, non-overlapping ranges of leaves with new leaves.

        Only their ancestors' sums are updated. If a replacement does not fit its range, the tree
        is rebuilt from the stored counts. Neither case rereads any other text.
        """
        if all(len(leaves) <= len(nodes) for nodes, leaves in changes):
            for nodes, leaves in changes:
                for node, leaf in zip(nodes, leaves + [(0, 0)] * len(nodes)):
                    self._set(node, leaf)
            return
        all_nodes = list(zip(self.chars, self.tokens))
        for nodes, leaves in reversed(changes):
            all_nodes[nodes.start : nodes.stop] = leaves
        rebuilt = CountTree.of(
            [leaf for leaf in all_nodes[len(self.chars) // 2 :] if leaf[0]]
        )
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _set(self, node: int, leaf: Leaf) -> None:
        self.chars[node], self.tokens[node] = leaf
        while node := node // 2:
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
