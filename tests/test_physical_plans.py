"""Test physical plan properties that determine whether jobs scale to large inputs."""

import re

import pytest

from lakeferry import Estate, inventory, plans, verification
from lakeferry.streaming.job_runs import failure_alerts


@pytest.fixture
def plan_of(as_if_large, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("job", [plans.plan_object_sync, verification.diff_file_trees])
def test_source_destination_comparison_uses_one_scan_and_one_shuffle(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, 1)


def test_size_rollup_pushes_down_source_filter_and_prunes_checksum_column(
    spark, sample_dir, plan_of
):
    plan = plan_of(inventory.size_rollup(spark, sample_dir))
    assert "EqualTo(side,source)" in plan
    assert "content_md5" not in plan and "SortAggregate" not in plan


def test_removed_fields_audit_pushes_down_filters_and_parses_json_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(plans.audit_removed_fields(spark, sample_dir))
    assert "EqualTo(side,source)" in plan and "EqualTo(kind,job)" in plan
    assert (plan.count("parseJson"), count_nodes(plan, "Exchange")) == (1, 0)


def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    failures_df = (
        Estate(spark, sample_dir)
        .table("run_events")
        .selectExpr("*", "date(event_time) AS alert_date")
    )
    for ranked_df in (
        verification.copy_log_tails(spark, sample_dir),
        failure_alerts(failures_df, threshold=3),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(ranked_df))
