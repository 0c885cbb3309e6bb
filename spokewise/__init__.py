"""Spark jobs that measure a bike-leasing business's migration to a new service version."""

from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.session import build_session
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, SourceError

__all__ = [
    "DEFAULT_RULES",
    "Rules",
    "Source",
    "SourceError",
    "TableStore",
    "build_session",
]
