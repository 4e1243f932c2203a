"""Physical plans: filters reach the scan, overlap joins are equi-joins, Python stays out of the relational jobs."""

import os

import pytest

from gtrack.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_region_filter_is_pushed_to_parquet(spark, data_dir):
    df = jobs.alignments_in_region(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "EqualTo(contigName,chrM)" in plan
    assert "LessThan(start,9000)" in plan and "GreaterThan(end,2000)" in plan


def test_projection_prunes_columns(spark, data_dir):
    df = jobs.contig_read_counts(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema" in plan and "sequence" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_request_join_is_not_a_nested_loop(spark, data_dir):
    df = jobs.request_features(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_sql_jobs_run_no_python(spark, data_dir):
    for name in ("coverage_bins", "request_features", "variant_allele_support", "flag_stats"):
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan, name
