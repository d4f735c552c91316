"""Plan checks: column-expression jobs stay in the JVM and push filters to the scan."""

from __future__ import annotations

import pytest

from opencatalog.plans import catalogue, feeds, permits, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "PythonUDTF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    permits.conform_permits, permits.quarantine_permits, permits.guess_permit_dates,
    permits.permit_changes, feeds.food_inspections_flat, feeds.body_inspections_flat,
    feeds.awarded_contracts, feeds.intake_status_history, catalogue.etl_inventory,
     traffic.hourly_traffic_profile,
])
def test_no_python_in_plan(spark, small, job):
    text = plan_text(job(spark, small))
    assert not any(n in text for n in PYTHON_NODES), text[:2000]


def test_permit_filters_reach_the_scan(spark, small):
    text = plan_text(permits.conform_permits(spark, small))
    assert "PushedFilters: [IsNotNull(resource_id), IsNotNull(extract_date), EqualTo(resource_id" in text
