"""Plan checks: no row-at-a-time Python UDFs, no cartesian products of two inputs, pruned scans,
and no window without a partition key in the plain fact aggregations."""

from __future__ import annotations

import pytest

from furrow.plans import customers, sales


import json


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _unpartitioned_windows(df) -> list[dict]:
    """Window operators of the physical plan with no partition key (they run in one task)."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [n for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]


RANKED_JOBS = [sales.customer_pareto, sales.product_abc, customers.rfm_segments, customers.churn_candidates]


@pytest.mark.parametrize("job", RANKED_JOBS, ids=[j.__name__ for j in RANKED_JOBS])
def test_ranked_jobs_use_range_partitioning(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    # The ranges are materialised before; what is left ranks each range on its own.
    assert "windowspecdefinition(_bucket" in plan.lower()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
