"""Business pipelines, one package per domain.

Each package contains DataFrame-to-DataFrame transforms. `job` orchestrates them against a `Lake`, `queries` runs them
on a directory of source tables, and `sql` provides equivalent DuckDB reference queries for the tests.
"""

from datetime import date

# Reporting date for the built-in queries. Transforms and jobs take it as `as_of` and never read the system clock.
REPORTING_DATE = date(2025, 7, 1)

# Run dates of the half-yearly dimension loads.
LOAD_DAYS = (date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1))
