"""Test that packing large trees is memory-efficient and lossless."""

import tracemalloc

from ebbwatch.models.trees import Node, PackedTree


def test_packed_tree_is_compact_and_lossless():
    nodes = [
        Node(n / 7, n - 1, -1e30 / (n + 1), n + 1, n + 2, 2**40 + n)
        for n in range(5000)
    ]
    tracemalloc.start()
    tree = PackedTree(nodes)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert allocated_bytes < 50 * len(nodes)
    assert tree == nodes and (tree[-1], tree[1:3]) == (nodes[-1], nodes[1:3])
