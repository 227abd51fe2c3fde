"""DuckDB statements that state independently what some reports return.

Each `<report>.sql` file beside the plan modules computes one report from the
raw tables registered as views under their own names. Tests run them on the
same Parquet files and compare with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(report: str) -> str:
    return resources.files("tillroll.plans").joinpath(f"{report}.sql").read_text()


def available_reports() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("tillroll.plans").iterdir() if p.name.endswith(".sql"))
