"""Plan shape: filters reach the scan, no cross joins, one shuffle per rule that needs one."""

from __future__ import annotations

from officeflow.plans import conversion as PC
from officeflow.plans import register as PR


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salary_bound_and_not_null_checks_reach_the_scan(spark, medium):
    plan = plan_text(PR.staff_search(spark, medium))
    assert "GreaterThanOrEqual(salary,85000.0)" in plan
    assert "IsNotNull(name)" in plan and "IsNotNull(department)" in plan


def test_asof_join_has_no_cross_or_nested_loop_join(spark, medium):
    plan = plan_text(PC.convert_asof(spark, medium))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_history_shuffles_once_by_session_before_the_fold(spark, medium):
    plan = plan_text(PC.conversion_history(spark, medium))
    assert "MapInPandas" in plan
    fold_side = plan.split("MapInPandas", 1)[1]
    assert fold_side.count("hashpartitioning(session_id") == 1


def test_projection_prunes_columns(spark, medium):
    plan = plan_text(PR.staff_field_projection(spark, medium))
    assert "ReadSchema: struct<department:string>" in plan
