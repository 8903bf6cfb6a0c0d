"""Physical plans: no row-at-a-time Python UDFs, and cross products only where the result is one."""

import pytest

from tessera.plans import clicks, linkage, pixels, ratings, regression, weblogs

CHECKED = [
    (weblogs, ["weblog_daily_report", "top_endpoints", "status_counts", "approx_unique_hosts", "frequent_hosts"]),
    (linkage, ["similarity_join", "common_tokens", "gold_similarity_summary", "idf_histogram", "catalog_linkage_evaluation"]),
    (ratings, ["top_rated_items", "mean_rating_baseline", "rating_rmse"]),
    (regression, ["dataset_profile", "least_squares_gradient", "two_way_interactions"]),
    (clicks, ["one_hot_encode", "hash_features", "feature_frequency_buckets"]),
    (pixels, ["rescale_series", "series_sum_by_phase", "variable_series"]),
]
PRODUCTS = [(linkage, "all_pairs_similarity"), (ratings, "unrated_items")]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("module,name", [(m, n) for m, names in CHECKED for n in names])
def test_no_python_rows_and_no_products(spark, small_dir, capsys, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir), capsys)
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("module,name", PRODUCTS)
def test_products_only_where_defined(spark, small_dir, capsys, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir), capsys)
    assert "BatchEvalPython" not in plan


def test_scans_are_pruned(spark, small_dir, capsys):
    plan = _plan(weblogs.top_endpoints(spark, small_dir), capsys)
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
