import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.brute_force import lower_ascii
from tests.llm.corpora import table
from tests.support import frame, records, to_sorted_tuples
from venuedex.llm.queries import LISTED_URL_RULES, url_verdicts
from venuedex.llm.url_filter import filter_urls, mine_block_rules, evaluate_rules


def listed(spark, rules=LISTED_URL_RULES):
    return frame(spark, "verdict string, host string, path string", rules)


def pages(spark, rows):
    return frame(spark, "page_id bigint, url string", rows).selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS tokens"
    )


def labelled(spark, rows):
    return frame(spark, "url string, is_bad boolean", rows).selectExpr(
        "*", "1 AS tokens", "2 AS urls"
    )


def expected_rule_match(url: str | None) -> tuple:
    """Return the URL's host and path, plus the longest matching listed rule and its verdict."""
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in LISTED_URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled bad if the host is a casino or the path contains both 'free' and 'pills'."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(
            ["casino", "news", "shop", "blog", "wiki", "mail", "maps", "docs"]
        )
        path = rng.sample(["free", "pills", "cats", "tea", "sport", "art", "code"], 3)
        rows.append(
            (
                f"http://{host}.test/{'/'.join(path)}",
                host == "casino" or {"free", "pills"} <= set(path),
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark):
    return mine_block_rules(
        labelled(spark, [*generate_labelled_urls(1, 1500), (None, True), ("x", None)]),
        min_confidence=0.95,
    )


def test_query_applies_listed_rules_without_python_udfs(spark, corpus):
    verdicts_df = url_verdicts(spark, corpus)
    urls = {row["page_id"]: row["url"] for row in table(corpus, "pages")}
    rows = to_sorted_tuples(verdicts_df)
    assert [row[0] for row in rows] == sorted(urls)
    for page_id, host, path, rule, verdict, mined_rule, _ in rows:
        *expected, listed_verdict = expected_rule_match(urls[page_id])
        assert [host, path, rule, verdict] == [
            *expected,
            listed_verdict or ("block" if mined_rule else "allow"),
        ]
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_mining_keeps_only_minimal_high_confidence_rules(mined):
    assert to_sorted_tuples(mined.select("tokens", "confidence")) == [
        (["host:casino"], 1),
        (["path:free", "path:pills"], 1),
    ]


def test_mined_rules_classify_held_out_urls(spark, mined):
    rows = generate_labelled_urls(2, 300)
    verdicts_df = filter_urls(
        pages(spark, enumerate(url for url, _ in rows)), listed(spark, []), mined
    )
    assert [
        row[1] == "block"
        for row in to_sorted_tuples(verdicts_df.select("page_id", "verdict"))
    ] == [is_bad for _, is_bad in rows]
    eval_rows = [
        ("http://casino.test/", False),
        *[("http://casino.test/a", True)] * 3,
        (None, True),
        ("x", True),
    ]
    assert to_sorted_tuples(evaluate_rules(labelled(spark, eval_rows), mined)) == [
        (0.75, 0.6)
    ]


def test_mining_matches_brute_force_on_long_urls(spark):
    rng = random.Random(3)
    examples = [
        (sorted(rng.sample(range(10, 36), 13)), rng.random() < 0.4) for _ in range(120)
    ]
    total_counts, bad_counts = Counter(), Counter()
    for words, is_bad in examples:
        tokens = [f"path:{word}" for word in words]
        subsets = [
            subset
            for size in range(1, len(tokens) + 1)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        bad_counts.update(subsets * is_bad)
    strong_rules = {
        rule
        for rule, count in bad_counts.items()
        if count >= 6 and count / total_counts[rule] >= 0.6
    }
    minimal_rules = {
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    }
    rows = [("x:///" + "/".join(map(str, words)), is_bad) for words, is_bad in examples]
    actual = {
        tuple(r["tokens"]): r["support"]
        for r in records(mine_block_rules(labelled(spark, rows), min_count=6))
    }
    assert minimal_rules and actual == {
        rule: bad_counts[rule] / 120 for rule in minimal_rules
    }


def test_hot_url_with_many_tokens_yields_one_rule(spark):
    hot_url = "http://site.test/" + "/".join(f"t{i}" for i in range(2000))
    rules_df = mine_block_rules(
        labelled(spark, [(hot_url, True)] * 30 + [("http://site.test/", False)] * 60)
    )
    assert to_sorted_tuples(rules_df.select("tokens")) == [(["path:t0"],)]
    verdicts_df = filter_urls(
        pages(spark, [(1, "http://a/t1999"), (2, "http://a/t")]),
        listed(spark, []),
        rules_df,
    )
    assert to_sorted_tuples(verdicts_df.select("page_id", "verdict")) == [
        (1, "block"),
        (2, "allow"),
    ]


def test_four_token_rule_matches_either_of_two_equivalent_tokens(spark):
    segments = ["a", "b", "c", "tied/twin"]
    rows = [
        (f"x:///{'/'.join(subset)}", len(subset) == 4)
        for size in (3, 4)
        for subset in combinations(segments, size)
    ]
    rules_df = mine_block_rules(labelled(spark, rows * 5))
    assert to_sorted_tuples(rules_df.select("tokens")) == [
        (["path:a", "path:b", "path:c", "path:tied"],)
    ]
    pages_df = pages(
        spark, enumerate(["x:///a/b/c/twin", "x:///a/b/c/tied", "x:///a/b/tied/twin"])
    )
    verdicts_df = filter_urls(pages_df, listed(spark, []), rules_df).select(
        "page_id", "verdict"
    )
    assert to_sorted_tuples(verdicts_df) == [(0, "block"), (1, "block"), (2, "allow")]


def test_mining_handles_many_urls_with_120_frequent_tokens(spark):
    """Half of each bad URL's tokens are single-token rules; the other half also appear in every good URL."""
    rng = random.Random(1)
    common_tokens = [f"c{i}" for i in range(70)]
    paths = [
        rng.sample(common_tokens, 60) + [f"b{n}" for n in rng.sample(range(70), 60)]
        for _ in range(100)
    ]
    rows = [
        (f"x:///{'/'.join(path)}", path is not common_tokens)
        for path in paths + [common_tokens] * 100
    ]
    rules_df = mine_block_rules(labelled(spark, rows))
    assert to_sorted_tuples(rules_df.select("tokens")) == sorted(
        ([f"path:b{i}"],) for i in range(70)
    )


def test_block_takes_precedence_among_equal_length_listed_rules(spark, mined):
    rules_df = listed(
        spark,
        [("allow", "z.test", "/"), ("block", "test", "/xy"), ("allow", "test", "/xy")],
    )
    assert (
        filter_urls(pages(spark, [(1, "http://z.test/xyz")]), rules_df, mined)
        .first()
        .verdict
        == "block"
    )


def test_edge_case_urls_and_rule_precedence(spark, mined):
    expected_verdicts = {
        None: "allow",
        "": "allow",
        "casino.net/no-scheme": "allow",
        "http://NET/": "block",
        "http://a.net": "allow",
        "http://a.net:80/": "allow",
        "http://internet/": "allow",
        "http://casino.example.net/en/x": "allow",
        "http://É.Example.NET/EN/": "block",
        "http://notexample.com/de/": "allow",
        "http://example.com?next=http://a.net/": "allow",
        "http://a.test/\n?free=1#pills": "allow",
        "http://" + "a." * 20_000 + "example.com/de/": "block",
        "http://a.test/" + "b/" * 20_000 + "FREE-pills": "block",
    }
    rows = records(
        filter_urls(
            pages(spark, [(None, url) for url in expected_verdicts] * 2),
            listed(spark),
            mined,
        )
    )
    assert (
        len(rows) == len(expected_verdicts)
        and {row["url"]: row["verdict"] for row in rows} == expected_verdicts
    )
    assert all(
        (row["host"], row["path"], row["rule"]) == expected_rule_match(row["url"])[:3]
        for row in rows
    )


def test_empty_tables(spark):
    empty_rules_df = mine_block_rules(labelled(spark, []))
    assert (
        to_sorted_tuples(empty_rules_df)
        == to_sorted_tuples(
            filter_urls(pages(spark, []), listed(spark), empty_rules_df)
        )
        == []
    )
