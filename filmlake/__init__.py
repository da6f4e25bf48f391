"""A film catalogue on Spark: bronze records, a silver star schema, gold aggregates and a search index."""

from filmlake.session import build_session
from filmlake.sources.database import Database
from filmlake.sources.lake import Lake

__all__ = ["Database", "Lake", "build_session"]
