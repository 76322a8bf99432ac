"""Registry of queries and streaming jobs, keyed by their CLI names."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from venuedex.plans import (
    arrivals,
    contacts,
    directories,
    links,
    listings,
    master,
    master_reports,
    predictions,
    reach,
    responses,
    runs,
    streams,
    terms,
)
from venuedex.streaming.ingest import MapIngest, WebIngest
from venuedex.streaming.job import StreamJob
from venuedex.streaming.monitors import ApiErrorHours, RunProgress, UrlDiscovery
from venuedex.streaming.upserts import (
    MasterUpsert,
    SiteLinks,
    SuppressionList,
    VisitFiling,
)

_MODULES = (
    terms,
    runs,
    responses,
    arrivals,
    reach,
    listings,
    links,
    contacts,
    directories,
    master,
    master_reports,
    streams,
    predictions,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS: dict[str, type[StreamJob]] = {
    "map_ingest": MapIngest,
    "web_ingest": WebIngest,
    "master_upsert": MasterUpsert,
    "site_links": SiteLinks,
    "visit_filing": VisitFiling,
    "suppression_list": SuppressionList,
    "api_error_hours": ApiErrorHours,
    "run_progress": RunProgress,
    "url_discovery": UrlDiscovery,
}
