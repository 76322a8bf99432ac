"""Substring matching against named pattern lists, such as domains and area names."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from venuedex.functions import text, urls
from venuedex.functions.sql import multiset_hash, literal, literals
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_lookup

AREA_LIST_NAME = "gazetteer"
INLINE_LIMIT = 1000

_ANCHOR_LENGTH = 8
_EMPTY_PATTERN_ARRAY = "CAST(array() AS array<string>)"


class PatternLists:
    """Named lists of lowercase patterns, backed by a DataFrame of ``list_name``, ``rank`` and ``pattern``.

    Up to ``inline_limit`` entries are inlined as literals in the query plan, so matching needs no shuffle.
    Larger lists stay distributed and are matched by an equi-join on a short substring of each pattern.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT) -> None:
        self._entries = entries
        # Use a single task so the scan stops at the first entry over the limit.
        head = entries.coalesce(1).take(inline_limit + 1)
        self._is_inline = len(head) <= inline_limit
        self._lists: dict[str, list[str]] = defaultdict(list)
        for list_name, _, pattern in sorted(set(head)) if self._is_inline else ():
            self._lists[list_name].append(pattern)

    @classmethod
    def of(
        cls,
        rules: DataFrame,
        areas: DataFrame | None = None,
        inline_limit: int = INLINE_LIMIT,
    ) -> PatternLists:
        """Build lists from the domain rules, adding any ``areas`` as ``AREA_LIST_NAME``, ranked by priority."""
        entries = rules.selectExpr("list_name", "0L AS rank", "pattern")
        if areas is not None:
            entries = entries.union(
                areas.selectExpr(literal(AREA_LIST_NAME), "priority", "lower(name)")
            )
        return cls(entries, inline_limit)

    def version(self, list_name: str) -> str:
        """Return a hash of one list that changes whenever a pattern is added or removed."""
        list_entries = self._entries.filter(f"list_name = {literal(list_name)}")
        return str(list_entries.selectExpr(multiset_hash(["pattern"])).first()[0] or 0)

    def with_candidates(
        self, df: DataFrame, output_col: str, list_name: str, text_expr: str
    ) -> DataFrame:
        """Add an array of candidate patterns to test against each row's lowercase ``text_expr``.

        ``list_name`` is a SQL expression, so the list can vary by row. The array is sorted by rank and is
        a superset of the patterns that occur in the text, even when dots are treated as wildcards.
        """
        if not self._is_inline:
            return self._join_candidates(df, output_col, list_name, text_expr)
        cases = " ".join(
            f"WHEN {literal(key)} THEN array({literals(values)})"
            for key, values in self._lists.items()
        )
        patterns = (
            f"CASE {list_name} {cases} ELSE {_EMPTY_PATTERN_ARRAY} END"
            if cases
            else _EMPTY_PATTERN_ARRAY
        )
        return df.selectExpr("*", f"{patterns} AS {output_col}")

    def _join_candidates(
        self, df: DataFrame, output_col: str, list_name: str, text_expr: str
    ) -> DataFrame:
        """Join each pattern's first dot-free segment to the n-gram prefixes of each distinct text."""
        anchor = (
            f"left(regexp_extract(pattern, '[^.]+', 0), {_ANCHOR_LENGTH}) AS anchor"
        )
        patterns = self._entries.selectExpr("list_name", "rank", "pattern", anchor)
        anchor_lengths, max_length = patterns.selectExpr(
            "collect_set(length(anchor))", "max(length(pattern))"
        ).first()

        keyed = assign(
            df, _text_id=f"sha2(to_json(array({list_name}, {text_expr})), 256)"
        )
        texts = keyed.selectExpr(
            "_text_id", f"{list_name} AS list_name", f"{text_expr} AS text"
        ).distinct()
        ngrams_expr = f"array_distinct(regexp_extract_all(text, '(?s)(?=(.{{0,{max_length}}}))', 1))"
        prefixes = ", ".join(f"left(stretch, {length})" for length in anchor_lengths)
        ngrams = texts.selectExpr(
            "_text_id", "list_name", f"explode({ngrams_expr}) AS stretch"
        )
        anchored = ngrams.selectExpr("*", f"explode(array({prefixes})) AS anchor")
        matches = anchored.join(patterns, ["list_name", "anchor"]).filter(
            "forall(split(pattern, '[.]'), piece -> contains(stretch, piece))"
        )
        lookup = aggregate_by(
            matches,
            ["_text_id"],
            _found="sort_array(collect_set(struct(rank, pattern))).pattern",
        )
        joined = join_lookup(keyed, lookup, ["_text_id"], "left")
        return joined.selectExpr(
            *df.columns, f"coalesce(_found, {_EMPTY_PATTERN_ARRAY}) AS {output_col}"
        )


def flag_aggregators(
    df: DataFrame, domains: PatternLists, output_col: str, url: str, source: str
) -> DataFrame:
    """Add a non-null flag for whether the URL's host contains a pattern from its source's aggregator list."""
    host = urls.host(f"coalesce({url}, '')")
    enriched = domains.with_candidates(
        df, "_aggregators", f"concat('aggregator_', {source})", host
    )
    return enriched.selectExpr(
        "* EXCEPT (_aggregators)",
        f"{text.contains_any(host, '_aggregators')} AS {output_col}",
    )
