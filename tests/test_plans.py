"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from limnostar.catalog import find_jobs
from limnostar.plans.export.validation import quarantine_export
from limnostar.plans.reports.summaries import summarize_results
from limnostar.plans.star.joins import join_star
from limnostar.sources.tables import read_star, read_table
from tests.support import count_executions, get_executed_plan

JOBS = find_jobs()


def get_job_plan(spark, folder, job_name):
    return get_executed_plan(JOBS[job_name](spark, folder))


@pytest.mark.parametrize(
    "name",
    [
        "clean_dates",
        "clean_numbers",
        "clean_text",
        "discarded_values",
        "first_present_value",
        "month_number",
        "row_log_loss",
    ],
)
def test_row_level_jobs_scan_once_without_shuffle_or_python_udfs(
    spark, small_data, name
):
    plan = get_job_plan(spark, small_data, name)
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "approx_analyte_quantiles",
        "build_campaigns",
        "latest_readings",
        "prediction_metrics",
    ],
)
def test_grouping_jobs_partially_aggregate_before_single_shuffle(
    spark, small_data, name
):
    _, before_shuffle = get_job_plan(spark, small_data, name).split("Exchange")
    assert "partial_" in before_shuffle


@pytest.mark.parametrize("name", ["clean_dates", "month_number"])
def test_cleaning_preserves_codegen_and_filter_pushdown(spark, small_data, name):
    plan = get_executed_plan(JOBS[name](spark, small_data).where("fila < 10"))
    assert "*(1) Project" in plan and "LessThan(fila,10)" in plan


def test_star_join_detects_hot_keys_once(spark, small_data, as_if_large):
    assert (
        count_executions(spark, lambda: join_star(read_star(spark, small_data), [], []))
        == 1
    )


def test_export_validation_runs_in_one_pass(spark, odd_data, output):
    export = read_table(spark, odd_data, "lecturas")
    assert count_executions(spark, lambda: quarantine_export(export, output)) == 1


def test_summary_scan_is_pruned_to_three_columns(spark, small_data):
    plan = get_job_plan(spark, small_data, "parameter_summary")
    assert "struct<parametro:string,tipo_muestra:string,resultado:double>" in plan


@pytest.mark.parametrize("n_rows", [10, 10**15])
def test_summary_uses_approximate_median_regardless_of_table_size(spark, n_rows):
    readings = spark.range(n_rows).selectExpr("id AS parametro", "id * 1d AS resultado")
    summary = summarize_results(readings, ["parametro"])
    assert (
        "percentile_approx" in summary._jdf.queryExecution().optimizedPlan().toString()
    )


def test_top_readings_pushes_down_filters_and_avoids_global_sort(spark, small_data):
    plan = get_job_plan(spark, small_data, "top_readings")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "EqualTo(tipo_muestra,metales_totales)" in plan
    assert "GreaterThanOrEqual(anho,2020)" in plan


def test_top_readings_per_analyte_applies_group_limit_before_shuffle(spark, small_data):
    plan = get_job_plan(spark, small_data, "top_readings_per_analyte")
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "lookup_point_ids",
        "modelling_losses",
        "readings_outside_campaign",
        "stable_split",
    ],
)
def test_large_dimensions_are_salted_and_never_broadcast(
    spark, small_data, as_if_large, name
):
    plan = get_job_plan(spark, small_data, name)
    joins = re.findall(r"\w+Join .*", plan)
    assert joins and all("_salt" in join for join in joins)
    assert "Broadcast" not in plan
