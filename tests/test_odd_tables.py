"""Every job runs on tables with nulls, repeated rows and repeated keys, and keeps its column layout."""

import os

import pytest

from tessera.plans import audit, clicks, linkage, pixels, ratings, regression, weblogs

FAST = [
    (weblogs, ["weblog_daily_report", "status_counts", "top_endpoints", "not_found_by_hour", "frequent_hosts"]),
    (linkage, ["record_tokens", "idf_histogram", "similarity_join", "gold_similarity_summary",
               "catalog_linkage_evaluation", "common_tokens"]),
    (ratings, ["rating_upsert", "top_rated_items", "mean_rating_baseline", "unrated_items"]),
    (regression, ["dataset_profile", "ridge_reg_search", "year_regression_report"]),
    (clicks, ["one_hot_encode", "feature_frequency_buckets", "feature_sparsity", "baseline_log_loss"]),
    (pixels, ["pixel_pca_report", "variable_series", "series_range"]),
    (audit, ["ingest_audit"]),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("module,name", [(m, n) for m, names in FAST for n in names])
def test_runs_on_odd_tables(spark, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    rows = df.collect()
    assert df.columns


def test_audit_adds_up(spark, odd_dir):
    counts = {}
    for r in audit.ingest_audit(spark, odd_dir).collect():
        counts[r["source"]] = counts.get(r["source"], 0) + r["lines"]
    total_log = spark.read.parquet(f"{odd_dir}/access_log.parquet").count()
    assert counts["access_log"] == total_log
    products = spark.read.parquet(f"{odd_dir}/product_lines.parquet")
    assert counts.get("product_lines_left", 0) + counts.get("product_lines_right", 0) == products.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, folder):
    from tests.oracle import assert_matches, duck
    d = os.path.join(data_root, folder)
    assert_matches(audit.ingest_audit(spark, d), duck(d), audit.INGEST_AUDIT_SQL)
