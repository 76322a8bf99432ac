"""Audit overlap between document filters: removals at each step of every ordering, and each filter's Shapley value.

The texts are scanned once and aggregated to counts per failure bitmask. These give the number of documents that each
coalition (subset) of filters removes, and all other metrics derive from that table: a step is the difference between
two coalitions, and the Shapley values are the weighted least squares fit over all coalitions (Charnes, Golany, Keane
and Rousseau, 1988).
"""

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, permutations
from math import comb, factorial, sumprod
from operator import mul
from typing import NamedTuple

from pyspark.sql import DataFrame

from venuedex.functions.sql import literal
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import with_group_aggregates
from venuedex.sources.scratch import materialize

# The audit emits one row per step of each permutation, which is 35,280 rows per part at this limit.
MAX_FILTERS = 7


class DuplicateFilter(NamedTuple):
    """Filter that fails a document if any document in the table with a smaller ID has the same ``value``."""

    value: str = "text"


Filters = Mapping[str, str | DuplicateFilter]

# Too short, repetitive, too much uppercase, contains symbols, duplicate. Conditions can use ``text`` and ``words``.
QUALITY_FILTERS: Filters = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": DuplicateFilter(),
}
LABEL_CLASSES = {"good": "quality = 1", "toxic": "toxic = 1"}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters = QUALITY_FILTERS,
    *,
    part: str = "source",
    classes: Mapping[str, str] = LABEL_CLASSES,
) -> DataFrame:
    """Return one row per corpus ``part``, ``filter_order`` and ``step``, including rows with zero counts.

    ``filters`` maps a single-character name to the condition under which a document fails. The output counts documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its ``filter`` but were already removed) and
    ``unique_fails`` (they fail no other filter). ``<class>_lost`` counts removed documents with a row in ``labels``
    that meets that class's condition. ``shapley`` is the filter's removals summed over all orderings.

    Null text is treated as empty and a null part as ''. Texts may have any length. Duplicate rows are each counted.
    Rows with the same ID are not flagged as duplicates of each other, and a row with a null ID is never flagged as a
    duplicate and has no label. Other columns are ignored. Empty ``docs`` returns no rows, and empty ``labels`` gives
    zero ``<class>_lost`` counts.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by one character"
        )
    coalitions_df = count_coalition_removals(
        docs, labels, filters, part=part, classes=classes
    )
    metrics = ["removed", *(f"{name}_lost" for name in classes)]
    game_expr = f"sort_array(collect_list(struct(coalition, {', '.join(metrics)})))"
    games_df = aggregate_by(coalitions_df, ["part", "documents"], game=game_expr)

    n_permutations = factorial(len(filters))
    shapley_exprs = [
        " + ".join(
            f"{int(weight * n_permutations)}L * game[{coalition}].removed"
            for coalition, weight in enumerate(weights)
        )
        for weights in shapley_weights(len(filters))
    ]
    steps_df = assign(games_df, shares=f"array({', '.join(shapley_exprs)})").selectExpr(
        "*", f"inline({_permutation_steps_expr(list(filters))})"
    )

    def marginal_expr(coalition: str, metric: str = "removed") -> str:
        """Return SQL for the marginal contribution of the step's filter to a coalition that excludes it."""
        return f"(game[{coalition} + shiftleft(1, member)].{metric} - game[{coalition}].{metric})"

    return steps_df.selectExpr(
        "part",
        "filter_order",
        "step",
        "documents - game[earlier + shiftleft(1, member)].removed AS kept",
        f"{marginal_expr('earlier')} AS removed",
        f"{marginal_expr('0')} - {marginal_expr('earlier')} AS redundant",
        f"{marginal_expr(f'{2 ** len(filters) - 1} - shiftleft(1, member)')} AS unique_fails",
        *(f"{marginal_expr('earlier', metric)} AS {metric}" for metric in metrics[1:]),
        "shares[member] AS shapley",
        "substring(filter_order, step, 1) AS filter",
    )


def count_coalition_removals(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters = QUALITY_FILTERS,
    *,
    part: str = "source",
    classes: Mapping[str, str] = LABEL_CLASSES,
) -> DataFrame:
    """Count each part's ``documents`` and those ``removed`` by each ``coalition``, a bitmask with bit i for filter i."""
    failures_df = compute_filter_failures(docs, filters, part)
    flags = {
        f"is_{name}": f"bool_or({condition})" for name, condition in classes.items()
    }
    labelled_df = failures_df.join(
        aggregate_by(labels, ["doc_id"], label_rows="count(*)", **flags), "doc_id"
    ).selectExpr(
        "part",
        "failures",
        *(f"IF(is_{name}, documents, 0) AS {name}_lost" for name in classes),
    )
    metric_cols = {"removed": "documents"} | {
        f"{name}_lost": f"{name}_lost" for name in classes
    }
    failure_counts_df = aggregate_by(
        failures_df.unionByName(labelled_df, allowMissingColumns=True),
        ["part", "failures"],
        **{column: f"coalesce(sum({column}), 0)" for column in metric_cols.values()},
    )
    return aggregate_by(
        assign(
            failure_counts_df,
            coalition=f"explode(sequence(0, {2 ** len(filters) - 1}))",
        ),
        ["part", "coalition"],
        documents="sum(documents)",
        **{
            name: f"sum(IF(failures & coalition != 0, {column}, 0))"
            for name, column in metric_cols.items()
        },
    )


def compute_filter_failures(
    docs: DataFrame, filters: Filters = QUALITY_FILTERS, part: str = "source"
) -> DataFrame:
    """Return each ``doc_id`` with its ``part``, its ``failures`` bitmask and the count of ``documents`` sharing them.

    No text is shuffled. Duplicates are detected by SHA-256, and large duplicate groups are spread across all tasks to
    avoid skew.
    """
    rules_by_bit = {1 << i: rule for i, rule in enumerate(filters.values())}
    dedup_keys = {
        bit: rule.value
        for bit, rule in rules_by_bit.items()
        if isinstance(rule, DuplicateFilter)
    }
    row_failures_expr = " + ".join(
        [
            "0",
            *(
                f"IF({rule}, {bit}, 0)"
                for bit, rule in rules_by_bit.items()
                if bit not in dedup_keys
            ),
        ]
    )
    normalized_df = assign(
        docs, text="coalesce(text, '')", part=f"coalesce(string({part}), '')"
    )
    df = assign(
        normalized_df, words=r"array_remove(split(text, r'[ \t-\r]'), '')"
    ).selectExpr(
        "doc_id",
        "part",
        f"{row_failures_expr} AS failures",
        *(
            f"unhex(sha2({key_expr}, 256)) AS digest_{bit}"
            for bit, key_expr in dedup_keys.items()
        ),
    )
    df = materialize(aggregate_by(df, df.columns, documents="count(*)"))
    for bit in dedup_keys:
        with_first_id = with_group_aggregates(
            df, [f"digest_{bit}"], spread_by="doc_id", first_id="min(doc_id)"
        )
        flagged_df = assign(
            with_first_id, failures=f"failures + IF(doc_id > first_id, {bit}, 0)"
        )
        df = materialize(flagged_df.drop(f"digest_{bit}", "first_id"))
    return df


def shapley_weights(n_players: int) -> list[list[Fraction]]:
    """Return the weight of each coalition's value in each player's Shapley value. The empty coalition has value 0.

    Shapley values minimise the squared error of an additive model of coalition values under the Shapley kernel,
    subject to summing to the value of the grand coalition. The normal equations, augmented with that constraint, have
    the same matrix for every game, so they are solved once with one right-hand side per coalition.
    """
    grand_coalition = 2**n_players - 1
    kernel = [Fraction(0)] * (grand_coalition + 1)
    for coalition in range(1, grand_coalition):
        size = coalition.bit_count()
        kernel[coalition] = Fraction(
            n_players - 1, comb(n_players, size) * size * (n_players - size)
        )
    membership = [
        [coalition >> player & 1 for coalition in range(grand_coalition + 1)]
        for player in range(n_players)
    ]
    weighted = [list(map(mul, kernel, row)) for row in membership]
    normal_matrix = [
        [*(sumprod(row, other) for other in membership), 1] for row in weighted
    ]
    return _solve_linear_system(
        [*normal_matrix, [1] * n_players + [0]],
        [*weighted, [0] * grand_coalition + [1]],
    )[:n_players]


def _solve_linear_system(
    matrix: Sequence[Sequence], rhs: Sequence[Sequence]
) -> list[list[Fraction]]:
    """Solve ``matrix @ x = rhs`` by Gauss-Jordan elimination with exact rational arithmetic."""
    rows = [
        list(map(Fraction, [*left, *right]))
        for left, right in zip(matrix, rhs, strict=True)
    ]
    for column in range(len(rows)):
        pivot = rows.pop(next(i for i in range(column, len(rows)) if rows[i][column]))
        pivot = [value / pivot[column] for value in pivot]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot, strict=True)
            ]
            for row in rows
        ]
        rows.insert(column, pivot)
    return [row[len(rows) :] for row in rows]


def _permutation_steps_expr(filter_names: Sequence[str]) -> str:
    """Return a constant SQL array of every permutation's steps, each with its filter index and preceding coalition."""
    steps = [
        {
            "filter_order": "".join(filter_names[i] for i in order),
            "step": step,
            "member": member,
            "earlier": prior_mask,
        }
        for order in permutations(range(len(filter_names)))
        for step, (member, prior_mask) in enumerate(
            zip(order, accumulate((1 << i for i in order), initial=0)), 1
        )
    ]
    schema = "array<struct<filter_order string, step int, member int, earlier int>>"
    return f"from_json({literal(json.dumps(steps))}, '{schema}')"
