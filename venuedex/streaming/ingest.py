"""Streaming ingestion of new venues from search result pages."""

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from venuedex.operators import arrivals, responses, results
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import filter_from_batch_min
from venuedex.operators.ranking import first_per_group
from venuedex.operators.responses import SEARCH_KEY
from venuedex.operators.terms import normalize_terms
from venuedex.schemas import TABLE_SCHEMAS, create_empty_df
from venuedex.session import run_concurrently
from venuedex.sources.key_index import KeyLookup
from venuedex.sources.scratch import RollingScratchTable, materialize
from venuedex.sources.warehouse import Warehouse
from venuedex.streaming.job import LANDING_ORDER, StreamJob

_ARRIVAL_ORDER = "is_accepted DESC, scraped_at, response_id, position"


class VenueIngest(StreamJob):
    """Maintains ``venues``, the rows to add to the existing datasets, so that it matches the output of a batch run.

    A late response can make subsequent pages eligible, contain an earlier observation, or supersede a previously
    accepted page. Each micro-batch therefore flows through three tables, updating only the affected rows:

    1. ``pages`` stores the batch's responses, parsed once.
    2. ``claims`` stores candidate venues: the re-evaluated observations of every search in the batch.
    3. ``venues`` stores the top-ranked candidate for each affected key, which may retract the venue.

    These tables and ``stored``, a copy of the pre-existing keys, are indexed by key. A batch reads only the Parquet
    pages containing its keys and the last few commits. Hot keys, such as a chain name or the portal URL, occur in every
    batch, but their earlier candidates are read only when the first observation may change, and no join shuffles them.
    """

    api: ClassVar[responses.SearchApi]
    keys: ClassVar[tuple[str, ...]]
    venue_schema: ClassVar[str]

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        super().__init__(warehouse, out_dir)
        input_schema = TABLE_SCHEMAS[self.api.table]
        empty_pages = responses.parse_pages(
            create_empty_df(self.spark, input_schema), self.api
        )
        empty_candidates = self._claims(
            assign(empty_pages, status="'accepted'"), empty_pages, batch_id=0
        )
        self.pages = self.table("pages", empty_pages.schema.toDDL(), keys=SEARCH_KEY)
        self.claims = self.table(
            "claims",
            empty_candidates.schema.toNullable().toDDL(),
            merge=lambda df: first_per_group(
                df, [*self.keys, *SEARCH_KEY], f"batch_id DESC, {_ARRIVAL_ORDER}"
            ),
            keys=self.keys,
        )
        self.stored = self.table(
            "stored", ", ".join(f"{key} string" for key in self.keys), keys=self.keys
        )
        self.venues = self.table(
            "venues",
            f"{self.venue_schema}, is_accepted boolean, batch_id bigint",
            merge=lambda df: first_per_group(df, self.keys, "batch_id DESC"),
            keys=self.keys,
        )
        self.quarantine = self.table(
            "quarantine",
            f"{input_schema}, reason string",
            merge=lambda df: df.dropDuplicates(["response_id"]),
        )
        self._contested = RollingScratchTable()

    @abstractmethod
    def sightings(self, pages: DataFrame, searches: DataFrame) -> DataFrame:
        """Extract venue observations from these searches' evaluated pages, with key, search and page ``status``."""

    @abstractmethod
    def stored_keys(self) -> DataFrame:
        """Return the keys that existed before the stream started."""

    @abstractmethod
    def describe(self, observations: DataFrame) -> DataFrame:
        """Add the venue columns to the observations."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = responses.with_error_reason(batch_df, self.api).filter(
            "reason IS NOT NULL"
        )
        quarantine_invalid = partial(self.quarantine.add, invalid_df, batch_id)
        evaluate_searches = partial(self._judge_searches, batch_df, batch_id)
        candidates, *_ = run_concurrently(
            self.spark, evaluate_searches, quarantine_invalid, self._copy_stored_keys
        )

        # Until the claims table is indexed, every lookup is a full scan, however few keys are requested.
        lookup = self._probe(
            self._contested_keys(candidates) if self.claims.has_index() else candidates
        )
        stored_df = assign(self.stored.read(touched_by=lookup), is_stored="true")
        combined_df = self.claims.read(touched_by=lookup).unionByName(
            stored_df, allowMissingColumns=True
        )
        deduped_df = first_per_group(
            combined_df, self.keys, f"is_stored NULLS LAST, {_ARRIVAL_ORDER}"
        ).filter("is_stored IS NULL")
        self.venues.add(
            assign(self.describe(deduped_df), batch_id=f"{batch_id}L"), batch_id
        )

    def result(self) -> DataFrame:
        return self.venues.read().filter("is_accepted").drop("is_accepted", "batch_id")

    def _copy_stored_keys(self) -> None:
        if not self.stored.was_written():
            self.stored.replace(self.stored_keys().distinct())

    def _judge_searches(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_pages = self.pages.add(responses.parse_pages(batch_df, self.api), batch_id)
        evaluated = responses.with_status(
            filter_from_batch_min(
                self.pages.read(touched_by=new_pages), new_pages, "run_id"
            )
        )
        return self.claims.add(self._claims(evaluated, new_pages, batch_id), batch_id)

    def _contested_keys(self, candidates: DataFrame) -> DataFrame:
        """Return the keys whose venue these candidates may create, replace or retract, excluding pre-existing keys.

        Creating a venue requires an accepted candidate. Replacing or retracting one requires a candidate scraped no
        later than the venue. That includes the venue's own candidate, re-emitted whenever its search is re-evaluated.
        """
        lookup = self._probe(candidates)
        incoming_df = candidates.selectExpr(
            *self.keys, "struct(scraped_at) AS seen", "is_accepted"
        )
        venues = self.venues.read(touched_by=lookup).filter("is_accepted")
        first_seen_df = venues.selectExpr(
            *self.keys, "struct(scraped_at) AS first_seen"
        )
        stored_df = assign(self.stored.read(touched_by=lookup), is_stored="true")
        existing_df = first_seen_df.unionByName(stored_df, allowMissingColumns=True)
        flagged_df = aggregate_by(
            incoming_df.unionByName(existing_df, allowMissingColumns=True),
            self.keys,
            is_contested="count(is_stored) = 0 AND coalesce(min(seen) <= min(first_seen), bool_or(is_accepted))",
        )
        return self._contested.advance(
            flagged_df.filter("is_contested").drop("is_contested")
        )

    def _probe(self, keys_df: DataFrame) -> KeyLookup:
        tables = (self.claims, self.stored, self.venues)
        return KeyLookup(
            keys_df, self.keys, for_index=any(table.has_index() for table in tables)
        )

    def _claims(
        self, evaluated_pages: DataFrame, searches: DataFrame, batch_id: int
    ) -> DataFrame:
        return self.sightings(evaluated_pages, searches).selectExpr(
            "* EXCEPT (status)",
            "status = 'accepted' AS is_accepted",
            f"{batch_id}L AS batch_id",
        )


class MapIngest(VenueIngest):
    """Ingests new places for the map datasets."""

    inputs = {"map_responses": LANDING_ORDER}
    api = responses.MAP_API
    keys = arrivals.MAP_KEY
    venue_schema = """
        dataset string, name_key string, name string, category string, neighborhood string, full_address string,
        rating double, review_count bigint, phone string, website string, google_maps_url string,
        scraped_at timestamp"""

    def sightings(self, pages: DataFrame, searches: DataFrame) -> DataFrame:
        return arrivals.extract_map_observations(pages, *SEARCH_KEY, "status")

    def stored_keys(self) -> DataFrame:
        return arrivals.stored_map_keys(self.warehouse.optional("map_listings"))

    def describe(self, observations: DataFrame) -> DataFrame:
        return results.with_place_columns(observations)


class WebIngest(VenueIngest):
    """Ingests new venues for the web, supermarket and free-text datasets."""

    inputs = {"web_responses": LANDING_ORDER}
    api = responses.WEB_API
    keys = arrivals.WEB_KEY
    venue_schema = """
        source string, dataset string, url_key string, name string, url string, description string,
        category string, neighborhood string, address string, phone string, rating double,
        google_maps_url string, scraped_at timestamp"""

    def __init__(self, warehouse: Warehouse, out_dir: str) -> None:
        self._terms = materialize(normalize_terms(warehouse["term_requests"]))
        super().__init__(warehouse, out_dir)

    def sightings(self, pages: DataFrame, searches: DataFrame) -> DataFrame:
        pages_with_datasets = arrivals.with_datasets(pages, self._terms, searches)
        return arrivals.extract_web_observations(
            pages_with_datasets, self.warehouse.domains, "run_id", "status"
        )

    def stored_keys(self) -> DataFrame:
        return arrivals.stored_web_keys(self.warehouse.optional("web_venues"))

    def describe(self, observations: DataFrame) -> DataFrame:
        return results.with_venue_columns(observations, self.warehouse.city)
