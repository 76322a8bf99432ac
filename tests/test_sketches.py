"""Tests for the error bounds of approximate queries, including on tables that exceed sketch capacity."""

from collections import Counter, defaultdict

import pytest

from tests.support import read_parquet_records, records, run_sql
from venuedex.plans.listings import approx_review_quantiles
from venuedex.plans.reach import approx_distinct_urls, approx_frequent_sites
from venuedex.plans.reach_sql import HITS_WITH_SITE


@pytest.fixture(params=["with odd rows", "largest"])
def data_dir(request, sample, data_root) -> str:
    return str(data_root / "sf0.1") if request.param == "largest" else sample


def test_distinct_url_estimates_are_within_tolerance(spark, data_dir):
    rows = records(approx_distinct_urls(spark, data_dir))
    groups = defaultdict(list)
    for hit in run_sql(
        data_dir,
        f"SELECT *, make_timestamp(epoch_us(scraped_at)) AS utc FROM ({HITS_WITH_SITE})",
    ):
        for key in (
            (hit["source"], f"{hit['utc']:%Y-%m}"),
            (hit["source"], "ALL"),
            ("ALL", "ALL"),
        ):
            groups[key].append(hit)
    assert sorted((row["source"], row["period"]) for row in rows) == sorted(groups)
    for row in rows:
        hits = groups[row["source"], row["period"]]
        assert row["hits"] == len(hits)
        assert row["urls"] == pytest.approx(
            len({hit["url_key"] for hit in hits}), rel=0.05, abs=2
        )
        assert row["sites"] == pytest.approx(
            len({hit["site"] for hit in hits} - {None}), rel=0.05, abs=2
        )


def test_frequent_sites_are_within_bounds(spark, data_dir):
    rows = records(approx_frequent_sites(spark, data_dir))
    hits_by_site = Counter(
        hit["site"] for hit in run_sql(data_dir, HITS_WITH_SITE) if hit["site"]
    )
    total_hits = hits_by_site.total()
    assert {
        site for site, count in hits_by_site.items() if count >= 0.005 * total_hits
    } <= {row["site"] for row in rows}
    for row in rows:
        assert row["total_hits"] == total_hits
        assert hits_by_site[row["site"]] >= 0.004 * total_hits
        assert (
            abs(row["estimated_hits"] - hits_by_site[row["site"]]) <= 0.001 * total_hits
        )


def test_quantiles_are_within_one_percentage_point(spark, data_dir):
    rows = records(approx_review_quantiles(spark, data_dir))
    values = defaultdict(list)
    for row in read_parquet_records(f"{data_dir}/map_listings.parquet"):
        if row["rating"] is not None and 1 <= row["rating"] <= 5:
            values[row["dataset"], "rating"].append(row["rating"])
        if row["review_count"] is not None and row["review_count"] >= 0:
            values[row["dataset"], "review_count"].append(row["review_count"])
    assert len(rows) == 6 * len(values)
    for row in rows:
        group = values[row["dataset"], row["measure"]]
        assert row["n"] == len(group) and row["estimate"] in group
        assert 100 * sum(value < row["estimate"] for value in group) <= (
            row["percent"] + 1
        ) * len(group)
        assert 100 * sum(value <= row["estimate"] for value in group) >= (
            row["percent"] - 1
        ) * len(group)
