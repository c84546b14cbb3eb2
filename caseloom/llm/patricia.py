"""A compressed radix trie of byte strings that tracks the smallest id seen for each key."""

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

# Approximate memory overhead per node, excluding its label bytes.
NODE_BYTES = 400

Entry = tuple[bytes, int | None, int]


class _Node:
    """A trie node with the label of its incoming edge. The node is terminal if ``rows`` is nonzero."""

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[bytes, _Node] = {}
        self.owner: int | None = None
        self.rows = 0


class PatriciaTrie:
    """Maps each distinct key to its smallest id and row count. ``size`` is the estimated memory usage in bytes."""

    def __init__(self):
        self._subtrees: dict[bytes, _Node] = {}
        self._sizes: Counter[bytes] = Counter()
        self.size = 0

    def insert(self, key: bytes, owner_id: int | None, row_count: int = 1) -> None:
        """Add ``row_count`` to the count for ``key`` and update its smallest id. An id of ``None`` is ignored."""
        node = self._terminal(key)
        node.rows += row_count
        if owner_id is not None and (node.owner is None or owner_id < node.owner):
            node.owner = owner_id

    def spill(self, down_to: int = 0) -> Iterator[Entry]:
        """Evict whole subtrees, largest first, until at most ``down_to`` bytes remain.

        Yields (key, smallest id, row count) for each evicted key.
        """
        for first_byte, subtree_size in self._sizes.most_common():
            if self.size <= down_to:
                return
            self.size -= subtree_size
            del self._sizes[first_byte]
            stack = [(b"", self._subtrees.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.rows:
                    yield key, node.owner, node.rows
                stack += [(key, child) for child in node.children.values()]

    def _terminal(self, key: bytes) -> _Node:
        """Get or create the terminal node for ``key``, adding a leaf or splitting an edge as needed."""
        children, depth = self._subtrees, 0
        while True:
            next_byte = key[depth : depth + 1]
            node = children.get(next_byte)
            if node is None:
                node = children[next_byte] = _Node(key[depth:])
                self._grow(key, len(node.label))
            elif not key.startswith(node.label, depth):
                child = node
                node = children[next_byte] = _Node(
                    commonprefix([child.label, key[depth : depth + len(child.label)]])
                )
                child.label = child.label[len(node.label) :]
                node.children[child.label[:1]] = child
                self._grow(key, 0)
            depth += len(node.label)
            if depth == len(key):
                return node
            children = node.children

    def _grow(self, key: bytes, label_bytes: int) -> None:
        self._sizes[key[:1]] += label_bytes + NODE_BYTES
        self.size += label_bytes + NODE_BYTES
