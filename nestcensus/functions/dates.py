"""Strict lay-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real calendar date; anything else is null.

    'NA', empty, padded, unpadded, ``dd/MM/yyyy`` and impossible days such as
    ``2021-02-29`` give null rather than an error, also under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_of_year(date: Column | str) -> Column:
    """Day of year, 1-366, null with its date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.dayofyear(c).cast("int")
