"""Streaming jobs that monitor API errors, search run progress and URL discovery."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from venuedex.functions import text, times
from venuedex.operators import responses
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import filter_from_batch_min, with_group_aggregates
from venuedex.operators.ranking import first_per_group
from venuedex.sources.warehouse import Warehouse
from venuedex.streaming.job import LANDING_ORDER, StreamJob, record_new_rows

DISTRICTS_PER_RUN = 10

_HOURLY_COUNTERS = {
    "requests": "true",
    "failed": "error IS NOT NULL",
    "rate_limited": "error = 'HTTP 429'",
    "late": "landed_at > fetched_at + INTERVAL 1 HOUR",
}


class ApiErrorHours(StreamJob):
    """Count total, failed, rate-limited and late-arriving requests per API and UTC hour."""

    inputs = {"map_responses": LANDING_ORDER, "web_responses": LANDING_ORDER}

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        self.requests = self.table(
            "requests",
            "api string, response_id bigint, fetched_at timestamp, landed_at timestamp, error string",
        )
        sum_exprs = {name: f"sum({name})" for name in _HOURLY_COUNTERS}
        self.hours = self.table(
            "hours",
            "api string, hour_start timestamp, requests bigint, failed bigint, rate_limited bigint, late bigint",
            merge=lambda df: aggregate_by(df, ["api", "hour_start"], **sum_exprs),
        )

    def combine(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return _union_api_responses(
            streams, "response_id", "fetched_at", "landed_at", "error"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        new_requests = record_new_rows(
            self.requests, batch, ["api", "response_id"], "fetched_at", batch_id
        )
        count_exprs = {
            name: f"count_if({condition})"
            for name, condition in _HOURLY_COUNTERS.items()
        }
        hourly = aggregate_by(
            assign(new_requests, hour_start=times.utc_hour("fetched_at")),
            ["api", "hour_start"],
            **count_exprs,
        )
        self.hours.add(hourly, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class RunProgress(StreamJob):
    """Track each search run's progress during its first hour. Runs and responses may arrive in either order."""

    inputs = {
        "search_runs": "unix_micros(started_at)",
        "map_responses": LANDING_ORDER,
        "web_responses": LANDING_ORDER,
    }

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        self.events = self.table(
            "events",
            """run_id bigint, started_at timestamp,
            api string, response_id bigint, neighborhood string, fetched_at timestamp, error string""",
            keys=["run_id"],
        )
        self.progress = self.table(
            "progress",
            """run_id bigint, responses bigint, failed bigint, districts int, last_fetched_at timestamp,
            state string, batch_id bigint""",
            merge=lambda df: first_per_group(df, ["run_id"], "batch_id DESC"),
        )

    def combine(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        api_responses = _union_api_responses(
            streams, "run_id", "response_id", "neighborhood", "fetched_at", "error"
        )
        return (
            streams["search_runs"]
            .selectExpr("run_id", "started_at")
            .unionByName(api_responses, allowMissingColumns=True)
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch_events = self.events.add(batch, batch_id)
        events = with_group_aggregates(
            filter_from_batch_min(
                self.events.read(touched_by=batch_events), batch_events, "run_id"
            ),
            ["run_id"],
            spread_by="response_id",
            extend=lambda runs: runs.filter("start IS NOT NULL"),
            how="inner",
            start="min(started_at)",
        )
        first_hour_events = events.filter(
            "fetched_at IS NULL OR fetched_at BETWEEN start AND start + INTERVAL 1 HOUR"
        )
        progress = aggregate_by(
            first_hour_events.distinct(),
            ["run_id"],
            responses="count(response_id)",
            failed="count(error)",
            districts="int(count(DISTINCT neighborhood))",
            last_fetched_at="max(fetched_at)",
        )
        state_expr = f"IF(responses = 0, 'silent', IF(districts < {DISTRICTS_PER_RUN}, 'partial', 'covered'))"
        self.progress.add(
            assign(progress, state=state_expr, batch_id=f"{batch_id}L"), batch_id
        )

    def result(self) -> DataFrame:
        return self.progress.read().drop("batch_id")


class UrlDiscovery(StreamJob):
    """Count search hits, distinct URLs and newly discovered URLs per source and UTC day.

    The job stores hit counts per URL, source and day. A URL's first-seen date is derived at read time,
    so late-arriving hits can change it without updating existing rows.
    """

    inputs = {"web_responses": LANDING_ORDER}

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        self.pages = self.table(
            "pages",
            "response_id bigint, source string, fetched_at timestamp, urls array<string>",
        )
        self.url_days = self.table(
            "url_days",
            "url string, source string, day date, hits bigint",
            self._per_url_day,
        )

    def combine(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["web_responses"].filter("error IS NULL")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        pages = assign(batch, urls=f"{responses.WEB_API.body(['url'])}.web.results.url")
        new_pages = record_new_rows(
            self.pages, pages, ["response_id"], "fetched_at", batch_id
        )
        hits = new_pages.selectExpr(
            f"explode(transform(urls, _url -> {text.trim('_url')})) AS url",
            "source",
            f"{times.utc_day('fetched_at')} AS day",
            "1L AS hits",
        )
        self.url_days.add(self._per_url_day(hits.filter("url != ''")), batch_id)

    def result(self) -> DataFrame:
        # Each (url, source) window partition has at most one row per day, which bounds its size.
        daily_hits = assign(
            self.url_days.read(),
            is_new="day = min(day) OVER (PARTITION BY url, source)",
        )
        return aggregate_by(
            daily_hits,
            ["source", "day"],
            hits="sum(hits)",
            urls="count(*)",
            new_urls="count_if(is_new)",
        )

    @staticmethod
    def _per_url_day(df: DataFrame) -> DataFrame:
        return aggregate_by(df, ["url", "source", "day"], hits="sum(hits)")


def _union_api_responses(streams: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    tagged_streams = [
        streams[api.table].selectExpr(f"'{api.name}' AS api", *columns)
        for api in responses.APIS
    ]
    return reduce(DataFrame.union, tagged_streams)
