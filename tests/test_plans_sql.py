"""Every job that states its result as SQL matches that SQL in DuckDB.

Runs on the smallest snapshot and on the odd copy (NULLs, repeated rows,
repeated keys).
"""

import importlib

import pytest

from conftest import data_dir
from sqlcompare import compare

MODULES = ["attachments", "catalog", "closings", "contracts", "documents", "messages", "properties", "quality", "registry", "tenants", "units", "users"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"snapshift.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[: -len("_SQL")].lower()):
                yield pytest.param(mod_name, attr[: -len("_SQL")].lower(), id=f"{mod_name}.{attr[:-4].lower()}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", list(_cases()))
def test_job_matches_sql(spark, module, job, scale):
    mod = importlib.import_module(f"snapshift.plans.{module}")
    base = data_dir(scale)
    problems = compare(getattr(mod, job)(spark, base), getattr(mod, job.upper() + "_SQL"), base)
    assert not problems, "\n".join(problems)
