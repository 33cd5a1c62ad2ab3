"""A trie over globally ordered sets, used for set similarity joins within a single task.

Sets with a common prefix share a path, so their overlap with a probe along that path is counted once. All probes
traverse the trie together, and a probe is pruned once the tokens remaining in it and in the subtree can no longer
reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from tallyweir.llm.arrays import offsets, row_indices


@dataclass
class Node:
    """A trie node holding a run of tokens, plus its subtree's minimum set size and maximum remaining token count."""

    label: np.ndarray
    smallest: int
    longest: int
    children: dict[int, "Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


def _insert(roots: dict[int, Node], tokens: np.ndarray, size: int, set_id: int) -> None:
    children = roots
    while len(tokens):
        node = children.setdefault(int(tokens[0]), Node(tokens, size, len(tokens)))
        min_len = min(len(tokens), len(node.label))
        mismatches = np.flatnonzero(tokens[:min_len] != node.label[:min_len])
        prefix_len = int(mismatches[0]) if len(mismatches) else min_len
        if prefix_len < len(node.label):
            suffix = Node(
                node.label[prefix_len:],
                node.smallest,
                node.longest - prefix_len,
                node.children,
                node.ending,
            )
            node.label, node.children, node.ending = (
                node.label[:prefix_len],
                {int(suffix.label[0]): suffix},
                [],
            )
        node.smallest, node.longest = min(node.smallest, size), max(
            node.longest, len(tokens)
        )
        tokens = tokens[prefix_len:]
        children = node.children
    node.ending.append(set_id)


def similar_sets(
    lengths: np.ndarray,
    tokens: np.ndarray,
    sizes: np.ndarray,
    indexed: np.ndarray,
    probes: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield sets from ``indexed``, each with the ``probes`` whose Jaccard similarity to it is at least ``percent``.

    Both are row indices into the ragged array ``(lengths, tokens)``, whose rows must be non-empty and sorted ascending.
    ``sizes`` holds the full set sizes, which may include tokens that were dropped because no other set contains them.
    """
    vocabulary, ranks = np.unique(tokens, return_inverse=True)
    rows = np.split(ranks, offsets(lengths)[1:-1])
    roots: dict[int, Node] = {}
    for set_id in indexed.tolist():
        _insert(roots, rows[set_id], int(sizes[set_id]), set_id)

    # Flattened membership matrix: cell ``probe * vocab_size + token`` is true if the probe contains the token.
    vocab_size = len(vocabulary)
    probe_ends = offsets(lengths[probes])[1:]
    probe_sizes = sizes[probes]
    cells = row_indices(lengths[probes]) * vocab_size + np.concatenate(
        [ranks[:0], *(rows[i] for i in probes)]
    )
    has_token = np.zeros(len(probes) * vocab_size, bool)
    has_token[cells] = True

    all_probes = np.arange(len(probes))
    stack = [(node, all_probes, np.zeros_like(all_probes)) for node in roots.values()]
    while stack:
        node, active, overlap = stack.pop()
        remaining = probe_ends[active] - np.searchsorted(
            cells, active * vocab_size + node.label[0]
        )
        max_overlap = overlap + np.minimum(remaining, node.longest)
        is_viable = (100 + percent) * max_overlap >= percent * (
            probe_sizes[active] + node.smallest
        )
        if not is_viable.any():
            continue
        active = active[is_viable]
        overlap = overlap[is_viable] + has_token[
            active[:, None] * vocab_size + node.label
        ].sum(axis=1)
        for set_id in node.ending:
            yield set_id, probes[
                active[
                    (100 + percent) * overlap
                    >= percent * (probe_sizes[active] + sizes[set_id])
                ]
            ]
        stack += [(child, active, overlap) for child in node.children.values()]
