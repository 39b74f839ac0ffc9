"""A compressed radix trie of byte strings whose subtrees can be spilled (Morrison, JACM 1968)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Approximate Python object overhead per entry, excluding the key bytes.
ENTRY_BYTES = 400

# (key, smallest id inserted with the key, occurrence count)
Entry = tuple[bytes, int, int]


class _Node:
    """A trie node, terminal if `copies` > 0. `weight` is its estimated subtree size in bytes."""

    __slots__ = ("children", "copies", "label", "owner", "weight")

    def __init__(self, label: bytes, weight: int = 0):
        self.label, self.weight = label, weight
        self.children: dict[int, _Node] = {}
        self.owner, self.copies = 0, 0


class PatriciaTrie:
    """A trie that counts keys by exact match and stores shared prefixes only once."""

    def __init__(self):
        self._root = _Node(b"")
        self._spilled_prefixes: tuple[bytes, ...] = ()

    @property
    def weight(self) -> int:
        """Estimated memory usage of the trie in bytes."""
        return self._root.weight

    def insert(self, key: bytes, record_id: int, count: int) -> None:
        path, depth, added_bytes = [self._root], 0, 0
        while depth < len(key):
            children = path[-1].children
            first_byte = key[depth]
            if first_byte not in children:
                children[first_byte], added_bytes = _Node(key[depth:]), len(key) - depth
            elif not key.startswith(children[first_byte].label, depth):
                children[first_byte] = _split_node(
                    children[first_byte], memoryview(key)[depth:]
                )
            path.append(children[first_byte])
            depth += len(path[-1].label)
        terminal = path[-1]
        if not terminal.copies:
            terminal.owner = record_id
            for node in path:
                node.weight += added_bytes + ENTRY_BYTES
        terminal.owner = min(terminal.owner, record_id)
        terminal.copies += count

    def spill(self) -> Iterator[Entry] | None:
        """Evict the largest subtree at the first branch point and return its entries.

        Returns None if there is no branch point. Keys under the evicted prefix can still be
        inserted, but their counts will be partial.
        """
        path = [self._root]
        while len(path[-1].children) == 1 and not path[-1].copies:
            path.extend(path[-1].children.values())
        if not path[-1].children:
            return None
        largest_child = max(path[-1].children.values(), key=lambda child: child.weight)
        del path[-1].children[largest_child.label[0]]
        for node in path:
            node.weight -= largest_child.weight
        parent_prefix = b"".join(node.label for node in path)
        if not self.is_partial(prefix := parent_prefix + largest_child.label[:1]):
            self._spilled_prefixes += (prefix,)
        return _iter_entries(largest_child, parent_prefix)

    def is_partial(self, key: bytes) -> bool:
        """Return whether the key has a spilled prefix, so its count may be incomplete."""
        return key.startswith(self._spilled_prefixes)

    def entries(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")


def _split_node(node: _Node, suffix: memoryview) -> _Node:
    """Split the node at its longest common prefix with `suffix` and return the new parent."""
    size = min(len(node.label), len(suffix))
    mismatches = np.frombuffer(node.label, np.uint8, size) != np.frombuffer(
        suffix, np.uint8, size
    )
    prefix_len = int(mismatches.argmax()) if mismatches.any() else size
    parent = _Node(node.label[:prefix_len], node.weight)
    node.label, node.weight = node.label[prefix_len:], node.weight - prefix_len
    parent.children[node.label[0]] = node
    return parent


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    key = bytearray(prefix)
    stack = [(root, len(prefix))]
    while stack:
        node, depth = stack.pop()
        key[depth:] = node.label
        if node.copies:
            yield bytes(key), node.owner, node.copies
        stack.extend((child, len(key)) for child in node.children.values())
