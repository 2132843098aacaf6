"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

``retention_marts.sql`` defines the staged tables, bridges, dimensions, fact
and retention steps as CTEs over the raw tables; each ``<query>.sql`` is a
SELECT over those names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# These check the published report too, and read it as a table named grr_by_segment.
READ_REPORT = ("null_required_fields", "out_of_range_values", "quality_report")


def available() -> list[str]:
    """Query names that have expected-result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "retention_marts")
