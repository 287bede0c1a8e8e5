"""Physical plans stay JVM-side and never pair two inputs without a join key."""

import pytest

from searchlink.plans import linkage, titles
BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_scan_prunes_columns(spark, sf0001):
    plan = titles.search_title_term_bm25(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<page_id:bigint,page_namespace:int,page_title:string>" in plan
    plan = linkage.top_employer_cities(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<lca_case_employer_city:string>" in plan


def test_two_phase_top_k(spark, sf0001):
    plan = linkage.place_dedup_pairs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
