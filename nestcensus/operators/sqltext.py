"""Shared SQL text for the reference queries that the tests run in DuckDB.

Each operator module keeps the SQL of what it computes as a top-level constant; these
fragments are the common starting points: the current version of each clutch record
and the strict lay-date parse.
"""

# The newest row per BroodID; rows equal in BroodID and SubmittedAt are copies.
CURRENT_BROODS_CTE = (
    "cur AS (SELECT * FROM brood "
    "QUALIFY row_number() OVER (PARTITION BY BroodID ORDER BY SubmittedAt DESC) = 1)"
)
FIRST_CLUTCHES_CTE = "fc AS (SELECT * FROM cur WHERE ClutchType_calculated = 'first')"


def sql_strict_date(column: str) -> str:
    """SQL for text that is exactly yyyy-MM-dd of a real date, else NULL."""
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({column} AS DATE) END")


def sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL for the haversine distance in metres, radius 6378137 m, ``a`` capped at 1."""
    a = (f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6378137.0 * atan2(sqrt({capped}), sqrt(1 - {capped})))"


def sql_uncertainty(w: str, e: str, n: str, s: str) -> str:
    """SQL for the farthest edge rounded up to 100 m; NULL if any is NULL or it is 0."""
    g = f"CAST(ceil(greatest({w}, {e}, {n}, {s}) / 100) * 100 AS BIGINT)"
    return (f"(CASE WHEN {w} IS NULL OR {e} IS NULL OR {n} IS NULL OR {s} IS NULL THEN NULL "
            f"ELSE nullif({g}, 0) END)")
