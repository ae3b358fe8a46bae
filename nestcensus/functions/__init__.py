"""Column expressions shared by the operators; all are native Spark expressions."""

from nestcensus.functions.dates import day_of_year, strict_date
from nestcensus.functions.geo import EARTH_RADIUS_M, haversine_m, uncertainty_m
from nestcensus.functions.text import event_id, null_as_na, plain_decimal_text, specific_epithet, squash_name

__all__ = [
    "EARTH_RADIUS_M",
    "day_of_year",
    "event_id",
    "haversine_m",
    "null_as_na",
    "plain_decimal_text",
    "specific_epithet",
    "squash_name",
    "strict_date",
    "uncertainty_m",
]
