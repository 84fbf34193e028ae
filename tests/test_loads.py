"""Load jobs: typed stored tables, quarantined orphans, copies stored once, and identical reruns."""

from __future__ import annotations

import os

from helpers import rows_of
from quarry.plans import registry


def test_health_registry_load_is_idempotent(spark, odd):
    first = rows_of(registry.health_registry_load(spark, odd))
    second = rows_of(registry.health_registry_load(spark, odd))
    assert first == second


def test_summary_export_file_has_header_and_one_line_per_column(spark, small):
    import glob

    from quarry.plans import cohort_stats
    from quarry.session import shared_path

    cohort_stats.screening_summary_export(spark, small)
    parts = glob.glob(os.path.join(shared_path(spark, cohort_stats.SUMMARY_EXPORT_DIR), "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert lines[0].split(";") == ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    assert sorted(line.split(";")[0] for line in lines[1:]) == sorted(["age", "bmi", "blood_glucose", "systolic_bp", "cholesterol"])
