"""A compressed trie of ordered sets for Jaccard similarity threshold search."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import compress, count
from math import inf
from operator import ne
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A set with ``tokens`` in ascending order. Elements unique to it may be omitted but still count in ``size``.

    Sets with the same ``group`` are known to be connected.
    """

    node: int
    group: int
    size: int
    tokens: list[int]


@dataclass(slots=True)
class _TrieNode:
    """The subtree of sets that share a prefix of ``depth`` tokens, ending with the tokens in ``edge``.

    ``best_margin`` is an upper bound used for pruning: the maximum of ``(100 + percent) * overlap - percent * size``
    over these sets, assuming all of their tokens match.
    """

    edge: list[int]
    depth: int
    children: dict[int, _TrieNode] = field(default_factory=dict)
    ending_here: list[OrderedSet] = field(default_factory=list)
    groups: set[int] = field(default_factory=set)
    least_size: float = inf
    best_margin: float = -inf


class PrefixTree:
    """A Jaccard similarity index in which two sets match if ``100 * overlap >= percent * union``.

    This is evaluated as ``(100 + percent) * overlap >= percent * (size_a + size_b)``.
    """

    def __init__(self, percent: int) -> None:
        self._percent = percent
        self._root = _TrieNode([], 0)
        self._merged_into: dict[int, int] = {}

    def insert(self, member: OrderedSet) -> None:
        node = self._root
        tokens = member.tokens
        group = self._leader(member.group)
        margin = (100 + self._percent) * len(tokens) - self._percent * member.size
        while True:
            node.least_size, node.best_margin = min(node.least_size, member.size), max(
                node.best_margin, margin
            )
            node.groups.add(group)
            if node.depth == len(tokens):
                node.ending_here.append(member)
                return
            node = self._child_along(node, tokens)

    def matches(self, probe: OrderedSet) -> Iterator[tuple[OrderedSet, int]]:
        """Yield each matching set outside the probe's group, with its overlap.

        Calls to ``connect`` take effect immediately, even during iteration. Each edge is compared with the probe once
        for its whole subtree. A subtree is pruned as soon as the probe, or the subtree's sets, have too few tokens
        left to reach the threshold.
        """
        weight = 100 + self._percent
        tokens = probe.tokens
        token_set = frozenset(probe.tokens)
        stack = [(child, 0) for child in self._root.children.values()]
        while stack:
            node, overlap = stack.pop()
            threshold = self._percent * (probe.size + node.least_size)
            if (
                weight * (overlap + len(tokens) - bisect_left(tokens, node.edge[0]))
                < threshold
            ):
                continue
            if self._is_all_in(node, probe.group):
                continue
            overlap += len(token_set.intersection(node.edge))
            if (
                weight * (overlap + len(tokens) - bisect_right(tokens, node.edge[-1]))
                < threshold
            ):
                continue
            if (
                node.best_margin - weight * (node.depth - overlap)
                < self._percent * probe.size
            ):
                continue
            for member in node.ending_here:
                is_similar = weight * overlap >= self._percent * (
                    probe.size + member.size
                )
                if is_similar and self._leader(member.group) != self._leader(
                    probe.group
                ):
                    yield member, overlap
            stack.extend((child, overlap) for child in node.children.values())

    def connect(self, left: OrderedSet, right: OrderedSet) -> None:
        """Union the groups of two matching sets so that searches skip further matches between those groups."""
        self._merged_into[self._leader(left.group)] = self._leader(right.group)

    @staticmethod
    def _child_along(parent: _TrieNode, tokens: list[int]) -> _TrieNode:
        """Return the next node on the tokens' path, creating it or splitting an edge where they diverge if needed."""
        next_token = tokens[parent.depth]
        if next_token not in parent.children:
            parent.children[next_token] = _TrieNode(tokens[parent.depth :], len(tokens))
        child = parent.children[next_token]
        segment = tokens[parent.depth : child.depth]
        if segment != child.edge:
            prefix_length = next(
                compress(count(), map(ne, segment, child.edge)), len(segment)
            )
            suffix_node = replace(
                child, edge=child.edge[prefix_length:], groups=set(child.groups)
            )
            child.edge, child.depth = (
                segment[:prefix_length],
                parent.depth + prefix_length,
            )
            child.children, child.ending_here = {suffix_node.edge[0]: suffix_node}, []
        return child

    def _is_all_in(self, node: _TrieNode, group: int) -> bool:
        representative = self._leader(group)
        if any(self._leader(other) != representative for other in node.groups):
            return False
        node.groups = {representative}
        return True

    def _leader(self, group: int) -> int:
        while (parent := self._merged_into.get(group, group)) != group:
            self._merged_into[group] = group = self._merged_into.get(parent, parent)
        return group
