"""Physical-plan checks: no Python in the hot path, no pair-producing joins,
pruned scans.

Every job is planned on the smallest snapshot; its executed plan must hold no
Python UDF evaluation and no cartesian product or nested-loop join, and a
projection must read only the columns it needs.
"""

import importlib
import re

import pytest

from conftest import data_dir

JOBS = {
    "contracts": ["migrate_employee_contract_terms", "normalize_loading_and_daily_wage", "extract_pay_structures"],
    "documents": [
        "expand_folder_grants", "folder_visibility", "remap_folder_keys", "retarget_folder_messages", "fold_folders_into_files",
        "dedupe_folder_names", "tenant_mismatch", "route_files_by_root_folder", "find_or_create_folder",
        "inherit_folder_tenant", "fill_tenant_via_folder_owner", "purge_archived_folders", "single_write_group",
    ],
    "properties": ["convert_tenant_properties", "properties_to_tenant_map", "property_defaults", "primary_default_folder"],
    "catalog": ["repoint_to_representative_product", "merge_code_catalog", "lead_days_to_tenant_map", "remove_obsolete_records"],
    "registry": ["rename_external_ids", "merge_namespaces", "park_tenant_external_ids"],
    "attachments": ["resolve_binary_payloads", "match_certificate_keys", "check_attachment_payloads"],
    "messages": ["last_customer_message"],
    "users": ["ensure_base_group", "grant_group_membership"],
    "quality": ["orphan_references", "check_constraints"],
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", [(m, j) for m, js in JOBS.items() for j in js])
def test_plan_shape(spark, module, job):
    mod = importlib.import_module(f"snapshift.plans.{module}")
    df = getattr(mod, job)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    for bad in FORBIDDEN:
        assert bad not in plan, f"{job} plan holds {bad}"


def test_projection_reads_only_needed_columns(spark):
    from snapshift.plans import contracts

    plan = _plan(contracts.recode_contract_states(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:\n|,|$)", plan)
    assert schemas and all("wage" not in s and "create_date" not in s for s in schemas), schemas


def test_rows_of_other_entities_stay_out_of_the_join(spark):
    from snapshift.operators import lookups

    # made-up references for the test
    refs = [(1, "folder", 7), (2, "folder", 9), (3, "chat", 7), (4, None, 7), (5, "folder", None)]
    table = spark.createDataFrame(refs, "id BIGINT, entity STRING, row_id BIGINT")
    crosswalk = spark.createDataFrame([(7, 70)], "id BIGINT, new_id BIGINT")
    out = lookups.retarget_refs(table, "entity", "row_id", "folder", "file", crosswalk, "id", "new_id")
    got = {r.id: (r.entity, r.row_id) for r in out.collect()}
    assert got == {1: ("file", 70), 2: ("folder", 9), 3: ("chat", 7), 4: (None, 7), 5: ("folder", None)}
    parts = out._jdf.queryExecution().optimizedPlan().children()
    assert any("Join" not in parts.apply(i).toString() for i in range(parts.size()))
