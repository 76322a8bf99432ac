"""Graph algorithms on edge list DataFrames."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_salted
from venuedex.sources.scratch import RollingScratchTable, checkpoint, materialize

# Iterations between materializations. Bounds the query plan size and the work lost on failure.
STEPS_PER_WRITE = 5
# Arrow batches of edges that a task merges at once. Bounds task memory.
BATCHES_PER_MERGE = 32
# Larger partitions allow more local merging, so the graph is coalesced into fewer partitions as it shrinks.
EDGES_PER_TASK = 300_000

# To limit skew, a high-degree node's outgoing edges are joined to its score in slices of about this size.
_EDGES_PER_SLICE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``a`` and ``b``, ignoring self-loops.

    In each iteration, every task merges the nodes connected within its partition, and the graph is contracted
    accordingly. A node is merged at least with its neighbour with the smallest random key, so the graph shrinks by a
    constant factor and even a long chain takes only O(log n) iterations (randomised contraction;
    Bögeholz, Brand and Todor, 2020). A component is identified by one of its nodes. ``edges`` is read four times.
    """
    mappings = []
    edges_table = RollingScratchTable()
    components_table = RollingScratchTable()
    edges = _to_undirected(edges)
    while (edge_count := edges.count()) or not mappings:
        mapping = materialize(
            _choose_representatives(
                edges.coalesce(edge_count // EDGES_PER_TASK + 1), seed=len(mappings)
            )
        )
        mappings.append(mapping)
        source_mapped = checkpoint(
            join_salted(edges, mapping.toDF("a", "leader_a"), ["a"], spread_by="b")
        )
        both_mapped = join_salted(
            source_mapped, mapping.toDF("b", "leader_b"), ["b"], spread_by="a"
        )
        edges = edges_table.advance(
            _to_undirected(
                both_mapped.selectExpr("leader_a AS a", "leader_b AS b")
            ).distinct()
        )
    components = mappings.pop()
    for earlier_mapping in reversed(mappings):
        components = components_table.advance(
            _compose_mappings(components, earlier_mapping)
        )
    return components.toDF("node", "component")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score``, ``in_degree`` and ``out_degree`` of each ``node``.

    ``edges`` must hold distinct directed edges from ``a`` to ``b``. Each iteration propagates scores along outgoing
    edges and distributes the remaining rank mass uniformly over all nodes. Dangling nodes propagate nothing, so edges
    into them matter only in the last iteration. This keeps the large platforms that every page links to out of all
    earlier iterations.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, a, 0, 1, b, 1, 0) AS (node, incoming, outgoing)"
    )
    nodes = materialize(
        aggregate_by(
            endpoints, ["node"], in_degree="sum(incoming)", out_degree="sum(outgoing)"
        )
    )
    source_nodes = assign(
        nodes.filter("out_degree > 0"),
        slices=f"int(ceil(out_degree / {_EDGES_PER_SLICE}))",
    )
    source_weights = source_nodes.selectExpr(
        "node AS a", f"{damping!r}D / out_degree AS share", "slices"
    )
    weighted_edges = join_salted(edges, source_weights, ["a"], spread_by="b")
    weighted_edges = materialize(
        weighted_edges.selectExpr("a", "b", "share", "pmod(hash(b), slices) AS slice")
    )
    non_dangling_edges = materialize(
        join_salted(
            weighted_edges,
            source_nodes.selectExpr("node AS b", "slices"),
            ["b"],
            spread_by="a",
        )
    )

    # A source node's score is a weighted sum of contributions from walks of length 0, 1, 2, ...: each iteration's
    # uniform base score starts new walks. Walks need no global aggregate, so Spark can plan several steps at once.
    walks = _compute_walk_weights(source_nodes, non_dangling_edges, iterations - 1)
    weight_by_length = dict(
        aggregate_by(walks, ["length"], weight="sum(weight)").collect()
    )
    final_base_score, *earlier_base_scores = _compute_base_scores(
        weight_by_length, max(nodes.count(), 1), iterations, damping
    )
    base_score_literals = ", ".join(
        f"{base_score!r}D" for base_score in earlier_base_scores
    )
    scores = aggregate_by(
        walks,
        ["node", "slices"],
        weight=f"sum(weight * array({base_score_literals})[length])",
    )

    contributions = aggregate_by(
        _join_weights_to_edges(scores, weighted_edges),
        ["b"],
        received="sum(share * weight)",
    )
    return nodes.join(
        contributions.toDF("node", "received"), "node", "left"
    ).selectExpr(
        "node",
        f"{final_base_score!r}D + coalesce(received, 0D) AS score",
        "in_degree",
        "out_degree",
    )


def spread_labels(nodes: DataFrame) -> DataFrame:
    """Propagate labels: an unlabelled node takes its neighbours' most frequent label, or the smallest on a tie.

    ``nodes`` has the columns ``node``, ``label`` and ``listeners``, a short array of the node's unlabelled neighbours.
    Returns the newly labelled nodes and the ``step`` in which each was labelled. A node adopts a label as soon as it
    receives one, so only the frontier (the nodes labelled in the previous step) needs to send messages.
    """
    state = nodes.selectExpr(
        "node", "listeners", "label", "IF(label IS NULL, NULL, 0) AS step"
    )
    newly_labelled, step, has_frontier = [], 0, True
    while has_frontier:
        last_materialized_step = step
        for step in range(
            last_materialized_step + 1, last_materialized_step + STEPS_PER_WRITE + 1
        ):
            state = _propagate_labels_step(state, step)
        state = materialize(
            state.filter(f"step IS NULL OR step > {last_materialized_step}")
        )
        newly_labelled.append(state.filter("step IS NOT NULL").drop("listeners"))
        has_frontier = not state.filter(f"step = {step}").isEmpty()
        state = state.filter(f"step IS NULL OR step = {step}")
    return reduce(DataFrame.union, newly_labelled)


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest random key in its partition-local component.

    Edges are first merged map-side, which leaves one row per node and task even for high-degree nodes. Those rows are
    repartitioned by node and merged again. Each task holds a fixed number of batches in memory at a time.
    """

    # Nested so that they are serialized with the job and executors don't need this package installed.
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), BATCHES_PER_MERGE):
            yield from union_find(batch_group)

    def union_find(batch_group: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, key_a, key_b = pa.Table.from_batches(batch_group).columns
        ranks = pc.rank(
            pa.chunked_array(key_a.chunks + key_b.chunks), tiebreaker="dense"
        ).to_numpy()
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        left, right = np.split(node_indices, 2)
        roots = np.arange(len(first_indices))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        nodes = pa.chunked_array(a.chunks + b.chunks).take(first_indices)
        yield from pa.table({"a": nodes, "b": nodes.take(roots)}).to_batches()

    def random_key_expr(node_col: str) -> str:
        return f"concat(hex(xxhash64({seed}, {node_col})), to_json(array({node_col})))"

    def find_local_representatives(pairs: DataFrame) -> DataFrame:
        keyed = pairs.selectExpr(
            "a",
            "b",
            f"{random_key_expr('a')} AS key_a",
            f"{random_key_expr('b')} AS key_b",
        )
        return keyed.mapInArrow(merge_partition, edges.schema)

    candidates = find_local_representatives(
        find_local_representatives(edges).repartition("a").sortWithinPartitions("a")
    )
    return aggregate_by(
        candidates, ["a"], leader=f"min_by(b, {random_key_expr('b')})"
    ).toDF("node", "leader")


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two ``node`` to ``leader`` mappings, keeping the ``earlier`` value where ``later`` has no match."""
    joined = join_salted(
        earlier,
        later.toDF("leader", "next_leader"),
        ["leader"],
        "left",
        spread_by="node",
    )
    return joined.selectExpr("node", "coalesce(next_leader, leader) AS leader")


def _compute_walk_weights(
    starts: DataFrame, shares: DataFrame, longest: int
) -> DataFrame:
    """Compute the total ``weight`` reaching each ``node`` per walk ``length``, with weight 1 at every start node."""
    # Apply the joins' inferred null filters up front, so a step's shuffle is reused by its output and the next step.
    shares = shares.filter("a IS NOT NULL AND b IS NOT NULL AND slices IS NOT NULL")
    frontier = starts.selectExpr("node", "slices", "1D AS weight")
    completed_steps = [frontier.selectExpr("*", "0 AS length")]
    pending_steps = []
    for length in range(1, longest + 1):
        frontier = aggregate_by(
            _join_weights_to_edges(frontier, shares),
            ["b", "slices"],
            weight="sum(share * weight)",
        )
        pending_steps.append(
            frontier.selectExpr("b AS node", "slices", "weight", f"{length} AS length")
        )
        if len(pending_steps) == STEPS_PER_WRITE or length == longest:
            completed_steps.append(materialize(reduce(DataFrame.union, pending_steps)))
            frontier = completed_steps[-1].filter(f"length = {length}").drop("length")
            pending_steps = []
    return reduce(DataFrame.union, completed_steps)


def _join_weights_to_edges(weights: DataFrame, shares: DataFrame) -> DataFrame:
    """Join each edge to its source node's weight. ``weights`` holds node, ``slices`` and ``weight``, in that order."""
    source_weights = assign(
        weights.toDF("a", "slices", "weight"), slice="explode(sequence(0, slices - 1))"
    )
    return shares.join(source_weights.drop("slices"), ["a", "slice"])


def _compute_base_scores(
    weight_by_length: dict[int, float], node_count: int, iterations: int, damping: float
) -> list[float]:
    """Return the uniform base score of each iteration, latest first and ending with the initial score."""
    base_scores = [1 / node_count]
    for _ in range(iterations):
        non_dangling_mass = sum(
            base_score * weight_by_length.get(length, 0.0)
            for length, base_score in enumerate(base_scores)
        )
        base_scores.insert(0, (1 - damping * non_dangling_mass) / node_count)
    return base_scores


def _propagate_labels_step(state: DataFrame, step: int) -> DataFrame:
    """Run one propagation step, collecting each node's own state and its neighbours' votes in a single shuffle."""
    messages = state.selectExpr(
        f"posexplode(concat(array(node), IF(step = {step - 1}, listeners, array()))) AS (slot, receiver)",
        "struct(listeners, label, step) AS sender",
    )
    aggregated_messages = aggregate_by(
        messages,
        ["receiver"],
        own="any_value(sender) FILTER (WHERE slot = 0)",
        vote="mode(IF(slot > 0, sender.label, NULL), true)",
    )
    return aggregated_messages.selectExpr(
        "receiver AS node",
        "own.listeners",
        "coalesce(own.label, vote) AS label",
        f"coalesce(own.step, IF(vote IS NULL, NULL, {step})) AS step",
    )
