"""Text columns: identifiers, name parts and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second run of letters or digits; anything else (space, hyphen, dot) separates runs.
_EPITHET_PATTERN = r"^[^\p{L}\p{N}]*[\p{L}\p{N}]+[^\p{L}\p{N}]+([\p{L}\p{N}]+)"


def null_as_na(c: Column) -> Column:
    """Text of a value, with a missing value written 'NA'."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


def event_id(pop_id: Column, year: Column, species: Column) -> Column:
    """``PopID-year-Species``, missing parts written 'NA'."""
    return F.concat_ws("-", null_as_na(pop_id), null_as_na(year), null_as_na(species))


def specific_epithet(canonical_name: Column) -> Column:
    """The second run of letters or digits of a binomial; null when there is none."""
    return F.nullif(F.regexp_extract(canonical_name, _EPITHET_PATTERN, 1), F.lit(""))


def squash_name(name: Column) -> Column:
    """Lower case, trimmed, inner white-space runs collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def plain_decimal_text(x: Column, scale: int = 5) -> Column:
    """A number as plain decimal text with at most ``scale`` decimals and no trailing zeros.

    Never exponent notation: 0.0001 gives '0.0001', 4.70000 gives '4.7', 5.0 gives '5'.
    """
    fixed = x.cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(x.isNotNull(), F.regexp_replace(trimmed, r"^-0$", "0"))
