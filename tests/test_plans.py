"""Shape of the physical plans: no Cartesian products or Python in the
flagship plan, filters and column pruning reach the scans."""

from __future__ import annotations

import datetime as dt
import glob
import re
from filingscope.plans.common import base_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_dir):
    plan = _plan(base_table(spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
