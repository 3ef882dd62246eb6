"""Physical plan checks: no Python evaluation, pushed-down filters, one shuffle per winner step."""

from __future__ import annotations
from lakeshift.plans import silver
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.spec import SPECS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_plan_is_jvm_only_with_pushdown(spark, sf_small):
    df = silver.current_table(read_messages(spark, table_path(sf_small, "cdc_messages")), SPECS["orders"])
    plan = _plan(df)
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shopdb.public.orders)]" in plan
    assert "CartesianProduct" not in plan
    assert plan.count("partial_max") == 1


def test_all_tables_share_one_aggregation(spark, sf_small):
    plan = _plan(silver.all_table_winners(read_messages(spark, table_path(sf_small, "cdc_messages"))))
    assert plan.count("partial_max") == 1
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
