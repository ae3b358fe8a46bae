"""A hand-made edge-case dataset (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

from nestcensus.schemas import BACKBONE_DDL, BOX_LOCATION_DDL, BROOD_DDL, EXTENT_OVERRIDES_DDL, POP_CODES_DDL, SPECIES_CODES_DDL
from nestcensus.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# PopID, season, species, box, clutch type, LayDate_min, LayDate_observed, LayDate_max
BROOD_ROWS = [
    ("AAA", 2020, "PARMAJ", "a1", "first", "2020-04-08", "2020-04-10", "2020-04-12"),
    ("AAA", 2020, "PARMAJ", "a1", "first", "NA", "2020-04-20", None),
    ("AAA", 2020, "PARMAJ", None, "first", None, None, "2020-05-01"),
    ("AAA", 2020, "PARMAJ", "a2", "second", "2020-06-01", "2020-06-01", "2020-06-01"),
    ("AAA", 2020, "CYACAE", "a3", "first", None, None, None),
    ("AAA", 2021, None, "a1", "first", None, "2021-04-15", None),
    ("AAA", 2021, "PARMAJ", "a1", None, None, "2021-04-01", None),
    ("OVR", 1955, "PARMAJ", "l1", "first", None, "1955-04-18", None),
    ("PNT", 2023, "DUPDUP", "z1", "first", None, "2023-05-17", None),
    ("ORP", 2020, "SYNSYN", "o1", "first", None, "2020-04-30", None),
]

LOCATION_ROWS = [("a1", "AAA", 51.99, 4.99), ("a2", "AAA", 52.01, 5.02), ("a3", "AAA", None, None),
                 ("a9", "AAA", 55.0, 9.0), ("l1", "OVR", 0.0, 0.0), ("z1", "PNT", 53.123456789, 5.765432111),
                 ("o1", "ORP", 50.0, 4.0)]

POP_ROWS = [("AAA", "Alpha Wood", "Netherlands", "NL", 52.0, 5.0, "Team A"),
            ("OVR", "Override Wood", "Netherlands", "NL", 50.25, 6.5, "Team B"),
            ("PNT", "Point Site", "Netherlands", "NL", 53.123456789, 5.765432111, "Team A"),
            ("UNU", "Unused Site", "Norway", "NO", 60.0, 10.0, "Team C")]

SPECIES_ROWS = [("PARMAJ", "Parus major", "Great tit", "1"), ("CYACAE", "Cyanistes caeruleus", "Blue tit", "2"),
                ("DUPDUP", "Duplus novae-terrae", "Twice-listed bird", "3"), ("SYNSYN", "Vetus nomen", "Renamed bird", "4")]

_B = ("Animalia", "Chordata", "Aves", "Passeriformes")
BACKBONE_ROWS = [
    ("Parus major", "Parus major A", "ACCEPTED", "EXACT", *_B, "Paridae", "Parus", "Parus major", 9705453, 10, "SPECIES", 99),
    ("Parus major", "Parus major B", "ACCEPTED", "FUZZY", *_B, "Paridae", "Parus", "Parus major", 1, 11, "SPECIES", 80),
    ("Cyanistes caeruleus", "Cyanistes caeruleus A", "ACCEPTED", "EXACT", *_B, "Paridae", "Cyanistes",
     "Cyanistes caeruleus", 2487879, 12, "SPECIES", 99),
    ("Duplus novae-terrae", "Duplus novae-terrae A", "ACCEPTED", "EXACT", *_B, "Duplidae", "Duplus",
     "Duplus novae-terrae", 2, 13, "SPECIES", 99),
    ("Duplus novae-terrae", "Duplus novae-terrae B", "ACCEPTED", "EXACT", *_B, "Duplidae", "Duplus",
     "Duplus novae-terrae", 3, 14, "SPECIES", 99),
    ("Vetus nomen", "Vetus nomen A", "SYNONYM", "EXACT", *_B, "Novidae", "Novus", "Novus nomen", 4, 15, "SPECIES", 90),
]

OVERRIDE_ROWS = [("OVR", 50.245, 50.26, 6.49, 6.515), ("GON", 48.5, 48.625, 7.25, 7.5)]


def brood_rows():
    out = []
    for i, (pop, season, species, box, ctype, lmin, lobs, lmax) in enumerate(BROOD_ROWS):
        out.append((f"{pop}-{i:04d}", pop, season, species, None, box, None, None, None, ctype, lobs, lmin, lmax,
                    None, None, None, None, T0 + dt.timedelta(days=i)))
    return out


def fixture_tables(spark) -> Tables:
    return Tables(
        brood=spark.createDataFrame(brood_rows(), BROOD_DDL),
        box_location=spark.createDataFrame([(a, "NB", b, c, d, 2000, None, "mixed") for a, b, c, d in LOCATION_ROWS],
                                           BOX_LOCATION_DDL),
        pop_codes=spark.createDataFrame(POP_ROWS, POP_CODES_DDL),
        species_codes=spark.createDataFrame(SPECIES_ROWS, SPECIES_CODES_DDL),
        backbone=spark.createDataFrame(BACKBONE_ROWS, BACKBONE_DDL),
        extent_overrides=spark.createDataFrame(OVERRIDE_ROWS, EXTENT_OVERRIDES_DDL),
    )
