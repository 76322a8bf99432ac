"""Build and maintain a city's business directory on Spark, from landed search results and web pages."""

from venuedex.city import City
from venuedex.session import build_session
from venuedex.sources.warehouse import Warehouse

__all__ = ["City", "Warehouse", "build_session"]
