"""URL filtering using a host and path allowlist/blocklist, and association rules mined from labelled URLs.

Everything here is a DataFrame operation or Spark's FP-growth, so no Python runs on the executors.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_dimension
from venuedex.schemas import create_empty_df
from venuedex.session import get_shuffle_partitions
from venuedex.sources.scratch import materialize

_URL_PARTS = "'://([^/?#]*)([^?#]*)([^#]*)'"
HOST = f"translate(coalesce(regexp_extract(url, {_URL_PARTS}, 1), ''), '{ascii_uppercase}', '{ascii_lowercase}')"
PATH = f"coalesce(regexp_extract(url, {_URL_PARTS}, 2), '')"
_QUERY = f"coalesce(regexp_extract(url, {_URL_PARTS}, 3), '')"

# Cap the basket size passed to FP-growth, because it enumerates every frequent subset of a basket.
_BASKET_ITEMS = 10


def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Mine all minimal token sets, of any size, that predict ``is_bad``, using every labelled row.

    A token is a lowercased alphanumeric run prefixed with its ``url`` component, e.g. ``host:casino``. A rule's
    ``support`` is the fraction of labelled URLs that contain all its ``tokens`` and are bad, and must also cover at
    least ``min_count`` URLs. Its ``confidence`` is the fraction of matching URLs that are bad. Supersets of other rules
    are pruned. Tokens that always co-occur form an equivalence class, represented by its smallest token and matched by
    any member: ``anchors`` is the class of the rule's rarest token, used as its index key, and ``others`` has the rest.

    URL length is unbounded. Cost grows with the number of frequent itemsets that are not yet rules, which is limited
    only by the two thresholds. Null or malformed URLs have no tokens, rows with a null label are dropped, and duplicate
    rows each count. Other columns are ignored. Input without labels yields no rules.
    """
    labelled = labelled.filter("is_bad IS NOT NULL").selectExpr(
        f"{_tokens()} AS tokens", "is_bad"
    )
    examples = aggregate_by(
        labelled, ["tokens"], urls="count(*)", bad_urls="count_if(is_bad)"
    )
    examples = materialize(assign(examples, example="xxhash64(tokens)"))
    n_urls, n_good = examples.selectExpr(
        "coalesce(sum(urls), 1)", "coalesce(sum(urls - bad_urls), 0)"
    ).first()
    min_bad_urls = max(ceil(min_support * n_urls), min_count, 1)
    is_confident = f"bad_urls / urls >= {min_confidence!r}D"
    frequent = materialize(_frequent_tokens(examples, min_bad_urls))
    postings = examples.selectExpr(
        "example",
        "urls",
        "bad_urls",
        f"{n_good}L AS good_before",
        "explode(tokens) AS token",
    )
    postings = join_dimension(
        postings, frequent.select("token", "item"), ["token"], spread_by="example"
    )
    candidates = _mine_token_combinations(postings, min_bad_urls, is_confident)

    matches = _match_rules(examples, materialize(candidates))
    rule_counts = aggregate_by(
        matches, ["rule_tokens", "anchor"], urls="sum(urls)", bad_urls="sum(bad_urls)"
    )
    rules = rule_counts.filter(
        f"bad_urls >= {min_bad_urls} AND {is_confident}"
    ).selectExpr(
        "rule_tokens AS tokens",
        "anchor",
        f"bad_urls / {n_urls} AS support",
        "bad_urls / urls AS confidence",
    )
    rules = materialize(rules)
    redundant = _match_rules(rules.select("tokens"), rules).filter(
        "size(rule_tokens) < size(tokens)"
    )
    exploded_rules = assign(
        materialize(rules.join(redundant, "tokens", "left_anti")),
        token="explode(tokens)",
    )
    return aggregate_by(
        join_dimension(
            exploded_rules,
            frequent.select("token", "alike"),
            ["token"],
            spread_by="tokens",
        ),
        ["tokens", "support", "confidence"],
        anchors="max(alike) FILTER (WHERE token = anchor)",
        others="sort_array(collect_list(alike) FILTER (WHERE token != anchor))",
    )


def evaluate_rules(labelled: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return one row with the ``precision`` and ``recall`` of mined rules. The labelled URLs should be a holdout set.

    Precision is null if no URL is blocked, and recall if none is bad. Null, malformed and duplicate rows are handled
    as in ``mine_block_rules``.
    """
    urls = aggregate_by(
        labelled, ["url"], urls="count(is_bad)", bad_urls="count_if(is_bad)"
    )
    empty_rules = create_empty_df(
        labelled.sparkSession, "verdict string, host string, path string"
    )
    verdicts = filter_urls(assign(urls, page_id="0L"), empty_rules, mined_rules).select(
        "url", "verdict"
    )
    true_positives = "sum(IF(verdict = 'block', bad_urls, 0))"
    return urls.join(verdicts, "url", "left").selectExpr(
        f"try_divide({true_positives}, sum(IF(verdict = 'block', urls, 0))) AS precision",
        f"try_divide({true_positives}, sum(bad_urls)) AS recall",
    )


def filter_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return an allow or block ``verdict`` per ``page_id`` and ``url``, with its ``host``, ``path`` and matched rules.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. The longest
    match decides and is returned as ``rule``; ties resolve to block. If none matches, the URL is blocked when it
    contains all tokens of a mined rule. ``mined_rule`` and ``confidence`` report the highest-confidence mined match,
    even when a listed rule overrides it.

    Both rule types are looked up in one inverted index, keyed by host suffix or token. The index is measured and
    broadcast if small; otherwise the join is salted.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. URL length is unbounded. Rows are
    deduplicated by id and URL, including null ids. Other columns are ignored, and empty input yields no rows.
    """
    listed = listed_rules.filter("host != '' AND verdict IS NOT NULL")
    listed = assign(
        listed,
        host=f"translate(host, '{ascii_uppercase}', '{ascii_lowercase}')",
        path="nvl(path, '')",
    )
    max_depth = listed.selectExpr("coalesce(max(size(split(host, '[.]'))), 1)").first()[
        0
    ]
    listed = listed.selectExpr(
        "'site:' || host AS key", "path AS prefix", "host || path AS rule", "verdict"
    )
    mined = mined_rules.selectExpr(
        "explode(anchors) AS key", "tokens AS rule_tokens", "others", "confidence"
    )
    index = listed.unionByName(mined, allowMissingColumns=True)

    suffixes = f"transform(sequence(1, {max_depth}), labels -> 'site:' || substring_index(host, '.', -labels))"
    urls = pages.selectExpr(
        "page_id", "url", f"{HOST} AS host", f"{PATH} AS path", f"{_tokens()} AS tokens"
    )
    keyed = assign(urls, key=f"explode(array_union({suffixes}, tokens))")
    candidates = join_dimension(keyed, index, ["key"], "left", spread_by="page_id, url")
    best_matches = aggregate_by(
        candidates.filter(
            "rule IS NOT NULL OR rule_tokens IS NOT NULL OR startswith(key, 'site:')"
        ),
        ["page_id", "url", "host", "path"],
        listed="max(struct(length(rule), verdict, rule)) FILTER (WHERE startswith(path, prefix))",
        mined="max(struct(confidence, rule_tokens)) FILTER (WHERE forall(others, own -> arrays_overlap(tokens, own)))",
    )
    return best_matches.selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "listed.rule",
        "coalesce(listed.verdict, IF(mined IS NULL, 'allow', 'block')) AS verdict",
        "array_join(mined.rule_tokens, ' ') AS mined_rule",
        "mined.confidence",
    )


def _tokens() -> str:
    """Return a SQL expression for the sorted, distinct tokens of ``url``."""
    token_exprs = (
        rf"transform(regexp_extract_all(lower({part}), r'[\p{{L}}\p{{N}}]+', 0), word -> '{name}:' || word)"
        for name, part in {"host": HOST, "path": PATH, "query": _QUERY}.items()
    )
    return f"sort_array(array_distinct(concat({', '.join(token_exprs)})))"


def _frequent_tokens(examples: DataFrame, min_bad_urls: int) -> DataFrame:
    """Return one frequent token per equivalence class (``alike``), with an ``item`` key that sorts rarest first."""
    postings = assign(examples, token="explode(tokens)")
    counts = aggregate_by(
        postings,
        ["token"],
        urls="sum(urls)",
        bad_urls="sum(bad_urls)",
        examples="bit_xor(example)",
    )
    frequent = counts.filter(f"bad_urls >= {min_bad_urls}")
    classes = aggregate_by(
        frequent, ["urls", "examples"], alike="sort_array(collect_list(token))"
    )
    return classes.selectExpr(
        "alike",
        "alike[0] AS token",
        "format_string('%019d %s', urls, alike[0]) AS item",
    )


def _mine_token_combinations(
    postings: DataFrame, min_bad_urls: int, is_confident: str
) -> DataFrame:
    """Return frequent token sets as rule candidates, including every minimal rule.

    Each URL has one basket per ``prefix``, starting with the empty prefix. An item is pruned if it makes the prefix
    infrequent, completes a rule, or excludes no good URL, since no further extension can then be a minimal rule.
    Prefixes whose baskets all fit the size cap go to FP-growth. The rest are extended by each item, as FP-growth would.
    """
    postings = assign(postings, prefix="CAST(array() AS array<string>)")
    itemsets = []
    small_baskets = []
    while True:
        counts = aggregate_by(
            postings,
            ["prefix", "good_before", "item"],
            urls="sum(urls)",
            bad_urls="sum(bad_urls)",
        )
        counts = materialize(
            assign(counts, good="urls - bad_urls").filter(f"bad_urls >= {min_bad_urls}")
        )
        itemsets.append(
            counts.filter(is_confident).selectExpr(
                "array_append(prefix, item) AS items"
            )
        )
        extendable = counts.filter(f"NOT {is_confident} AND good < good_before").select(
            "prefix", "item", "good"
        )
        filtered = join_dimension(
            postings, extendable, ["prefix", "item"], spread_by="example"
        )
        sorted_items = "sort_array(collect_list(struct(item, good)))"
        baskets = materialize(
            aggregate_by(
                filtered, ["prefix", "example", "urls", "bad_urls"], items=sorted_items
            )
        )
        oversized = baskets.filter(f"bad_urls > 0 AND size(items) > {_BASKET_ITEMS}")
        if oversized.isEmpty():
            break
        oversized = oversized.selectExpr("prefix", "true AS is_overlong").distinct()
        baskets = join_dimension(
            baskets, oversized, ["prefix"], "left", spread_by="example"
        )
        small_baskets.append(baskets.filter("is_overlong IS NULL").drop("is_overlong"))
        postings = assign(
            baskets.filter("is_overlong").selectExpr(
                "*", "posexplode(items) AS (place, next)"
            ),
            prefix="array_append(prefix, next.item)",
            good_before="next.good",
            item="explode(slice(items.item, place + 2, size(items)))",
        )
    itemsets.append(
        _frequent_itemsets(
            reduce(DataFrame.unionByName, small_baskets, baskets), min_bad_urls
        )
    )
    tokens = (
        "transform(sort_array(items), item -> substring_index(item, ' ', -1)) AS tokens"
    )
    rarest_first = reduce(DataFrame.union, itemsets).selectExpr(tokens)
    return rarest_first.selectExpr(
        "sort_array(tokens) AS tokens", "tokens[0] AS anchor"
    )


def _frequent_itemsets(baskets: DataFrame, min_bad_urls: int) -> DataFrame:
    """Run FP-growth to find the itemsets that occur in at least ``min_bad_urls`` bad URLs.

    Items are namespaced by prefix so that one run covers all prefixes. Each basket is replicated at most
    ``min_bad_urls`` times, as that already meets the threshold.
    """
    baskets = baskets.filter("bad_urls > 0 AND size(items) > 1").selectExpr(
        "transform(items.item, item -> concat_ws('/', prefix, item)) AS items",
        f"explode(sequence(1, least(bad_urls, {min_bad_urls})))",
    )
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=min((min_bad_urls - 0.5) / max(baskets.count(), 1), 1.0),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter("size(items) > 1")
    return itemsets.selectExpr(
        "array_distinct(split(array_join(items, '/'), '/')) AS items"
    )


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``rule_tokens`` are a subset of the row's tokens."""
    index = rules.selectExpr("anchor", "tokens AS rule_tokens")
    joined = join_dimension(
        assign(rows, anchor="explode(tokens)"), index, ["anchor"], spread_by="tokens"
    )
    return joined.filter("forall(rule_tokens, token -> array_contains(tokens, token))")
