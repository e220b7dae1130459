"""A basketball data warehouse on Spark that builds a star schema and reports from source feeds."""

from hoopmart.season import SEASON, Season
from hoopmart.session import build_session
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse.store import Warehouse

__all__ = ["SEASON", "Feeds", "Season", "Warehouse", "build_session"]
