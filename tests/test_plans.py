"""Physical plans: pushed-down scans, partial per-group limits, no Python or Cartesian products."""

import pytest

from sparktally.operators import ads
from sparktally.plans import actions as action_jobs
from sparktally.plans import ads as ad_jobs
from sparktally.plans import cells as cell_jobs
from sparktally.plans import lookup as lookup_jobs
from sparktally.plans import ratings as rating_jobs
from sparktally.plans import text as text_jobs
from tests.conftest import physical_plan


def plan(df):
    return physical_plan(df)


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("job", [
    action_jobs.category_funnel, action_jobs.hot_category_top_sessions, ad_jobs.province_ad_clicks,
    ad_jobs.ad_top3_by_city,
    text_jobs.term_frequency, text_jobs.doc_top_words, rating_jobs.movie_age_rating_stats,
    rating_jobs.most_active_raters_by_sex, rating_jobs.top_female_rater_favourites, lookup_jobs.student_name_lookup,
    cell_jobs.cell_versions,
])
def test_no_python_and_no_cartesian(spark, base, job):
    text = plan(job(spark, base))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text, bad


def test_per_group_top_k_is_limited_before_the_shuffle(spark, base):
    for df in [ad_jobs.ad_top3_by_city(spark, base), rating_jobs.most_active_raters_by_sex(spark, base),
               cell_jobs.cell_versions(spark, base), text_jobs.doc_top_words(spark, base)]:
        assert "WindowGroupLimit" in plan(df) and "Partial" in plan(df)


def test_scans_are_pruned_and_filters_pushed(spark, base):
    df = rating_jobs.movie_age_avg_rating(spark, base)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,1)" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rate:int>" in text
    lines = ads.clicks(spark.read.parquet(f"{base}/ad_lines.parquet"))
    assert "ReadSchema: struct<line:string>" in plan(ads.ad_counts(lines))


def test_sketches_combine_before_the_shuffle(spark, base):
    from sparktally.plans import sketches as sketch_jobs
    for job, fn in [(sketch_jobs.approx_province_users, "hll_sketch_agg"),
                    (sketch_jobs.approx_movie_raters, "hll_sketch_agg"),
                    (sketch_jobs.approx_flow_quantiles, "percentile_approx")]:
        text = plan(job(spark, base))
        assert f"partial_{fn}" in text, fn
        assert text.index(f"partial_{fn}") > text.index("Exchange")       # printed below the exchange
