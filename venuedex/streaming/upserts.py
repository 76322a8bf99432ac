"""Streaming upserts for the master directory, site links, visit store and suppression list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from venuedex.functions import urls
from venuedex.jobs.master import candidates
from venuedex.jobs.visits import VisitStore
from venuedex.operators import contacts, links, listings, master
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.ranking import first_per_group
from venuedex.schemas import MASTER_SCHEMA
from venuedex.sources.warehouse import Warehouse
from venuedex.streaming.job import LANDING_ORDER, StreamJob, record_new_rows


class MasterUpsert(StreamJob):
    """Upsert into the master directory, keeping the latest record per venue regardless of arrival order."""

    inputs = {"map_listings": "row_id", "web_venues": "row_id"}

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        self.master = self.table("master", MASTER_SCHEMA, merge=master.latest_per_venue)

    def combine(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        all_listings = listings.union_listings(
            streams["map_listings"], streams["web_venues"]
        )
        return master.align_feeds(all_listings, ["row_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.master.add(
            master.latest_per_venue(candidates(self.warehouse, batch)), batch_id
        )

    def result(self) -> DataFrame:
        return self.master.read()


class SiteLinks(StreamJob):
    """Maintain the links from each URL's latest successful fetch. Failed and older fetches are ignored."""

    inputs = {"site_pages": LANDING_ORDER}

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        self.links = self.table(
            "links",
            "url string, fetch_id bigint, fetched_at timestamp, links_on_site string",
            merge=lambda df: first_per_group(df, ["url"], links.LATEST_FETCH_FIRST),
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        pages = links.with_links(links.get_latest_pages(batch))
        self.links.add(assign(pages, links_on_site=urls.join_links("links")), batch_id)

    def result(self) -> DataFrame:
        return self.links.read()


class VisitFiling(StreamJob):
    """Maintain the current and archived visit tables. Run with ``vacuum`` to keep both near their live data size."""

    inputs = {"site_pages": LANDING_ORDER}

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        self.store = VisitStore(self.spark, out_dir)
        self._tables += [self.store.current, self.store.archive]

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.store.file(batch)

    def result(self) -> DataFrame:
        return self.store.read()


class SuppressionList(StreamJob):
    """Maintain the do-not-contact list: phone numbers in the sent log or with a successful send attempt."""

    inputs = {"send_attempts": LANDING_ORDER}

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        logged_phones = contacts.distinct_logged_phones(warehouse.optional("sent_log"))
        initial_state = assign(
            logged_phones, sends="0L", first_sent_at="timestamp(NULL)"
        )
        self.numbers = self.table("numbers", initial_state, merge=self._per_number)
        self.sends = self.table(
            "sends", "attempt_id bigint, phone string, attempted_at timestamp"
        )

    def combine(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return contacts.normalize_attempts(
            streams["send_attempts"].filter(contacts.WAS_SENT)
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        new_attempts = record_new_rows(
            self.sends, batch, ["attempt_id"], "attempted_at", batch_id
        )
        sends = new_attempts.selectExpr(
            "phone", "false AS in_log", "1L AS sends", "attempted_at AS first_sent_at"
        )
        self.numbers.add(self._per_number(sends), batch_id)

    def result(self) -> DataFrame:
        return self.numbers.read()

    @staticmethod
    def _per_number(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            ["phone"],
            in_log="bool_or(in_log)",
            sends="sum(sends)",
            first_sent_at="min(first_sent_at)",
        )
