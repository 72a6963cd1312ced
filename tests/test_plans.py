"""Physical plans: pruning, built-in expressions, no pair explosion."""

from __future__ import annotations

import os

import pytest

from talefinder.plans import reports, search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_skipped_files_never_read_audio_bytes(spark, root):
    p = plan(reports.skipped_audio_files(spark, root))
    assert "ReadSchema: struct<path:string,length:bigint>" in p


def test_reports_stay_in_the_jvm(spark, root):
    for job in (reports.rate_limit_outcomes, reports.apply_change_feed, reports.remove_boilerplate, reports.popular_queries):
        p = plan(job(spark, root))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_top_list_uses_an_ordered_limit(spark, root):
    assert "TakeOrderedAndProject" in plan(reports.popular_queries(spark, root))


def test_search_scores_cells_without_pairs(spark, root):
    for job in (search.chunk_search, search.vector_top_k, search.search_episodes_text, search.search_recall_at_5):
        p = plan(job(spark, root))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "FlatMapCoGroupsInPandas" in plan(search.chunk_search(spark, root))


def test_filters_reach_the_scan(spark, root):
    p = plan(reports.poison_files(spark, root))
    assert "PushedFilters: [IsNotNull(stage), EqualTo(stage,transcribe)" in p


def test_one_question_needs_no_python(spark, root):
    p = plan(search.answer_one_query(spark, root))
    assert "TakeOrderedAndProject" in p and "Python" not in p and "Pandas" not in p
