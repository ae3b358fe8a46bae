"""Call parameters of the archive job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ArchiveParameters:
    """Who publishes the archive and how the counts were collected."""

    protocol: str = 'Weekly checks, "standard" method'
    institution: str = "TEST"
    institution_id: str = "https://example.org/test"
    quantity_type: str = "breeding pairs"
    continent: str = "Europe"


DEFAULT_PARAMETERS = ArchiveParameters()


def sql_literal(text: str) -> str:
    """A string as a SQL literal."""
    return "'" + text.replace("'", "''") + "'"
