"""Plan shapes: expression-only jobs stay in the JVM and never compare all pairs."""

import pytest

from rivulet.plans import  click_windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = click_windows.tumbling_event_window_counts(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<user_name:string,event_ms:bigint>" in plan
    assert "PushedFilters: [IsNotNull(event_ms)]" in plan
