"""Each job that has reference SQL returns exactly the rows the SQL returns.

Jobs and SQL are paired by name inside each plans module
(``top_companies_job`` with ``TOP_COMPANIES_SQL``).  The odd tables hold
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root

MODULES = ["requests", "logs", "dimensions", "profiles", "exports", "analytics", "daily", "interest"]
SQL_NAMES = {"build_base_table": "BASE_TABLE_ROWS_SQL"}


def _pairs():
    for mod_name in MODULES:
        mod = importlib.import_module(f"filingscope.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if not attr.endswith("_job"):
                continue
            name = attr[: -len("_job")]
            sql = getattr(mod, SQL_NAMES.get(name, f"{name.upper()}_SQL"), None)
            if sql is not None:
                yield pytest.param(mod, attr, sql, id=f"{mod_name}.{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,job,sql", list(_pairs()))
def test_job_matches_reference_sql(spark, mod, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(getattr(mod, job)(spark, tables), tables, sql)
