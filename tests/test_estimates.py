"""Tests comparing approximations with exact results and model predictions with held-out transfers."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from lakeferry.inventory import approx_distinct_content, approx_size_quantiles
from lakeferry.plans import approx_missing_objects, predict_copy_failures
from tests.support import query_duckdb, read_input, collect_sorted_rows

LATER = datetime(2025, 3, 20)


def read_latest_sizes(folder, side):
    entries = sorted(
        read_input(folder, "storage_objects"), key=lambda entry: entry["entry_id"]
    )
    return {
        (e["workspace_id"], e["container"], e["object_path"]): e["bytes"]
        for e in entries
        if e["side"] == side
    }


def assert_quantiles_within_rank_error(spark, folder):
    sizes_by_container = defaultdict(list)
    for (workspace_id, container, _), size in read_latest_sizes(
        folder, "source"
    ).items():
        if size is not None:
            sizes_by_container[workspace_id, container].append(size)
    rows = collect_sorted_rows(approx_size_quantiles(spark, folder))
    assert len(rows) == len(sizes_by_container)
    for workspace_id, container, object_count, max_size, *quantiles in rows:
        sorted_sizes = sorted(sizes_by_container[workspace_id, container])
        assert (object_count, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            rank_tolerance = 0.005 * object_count + 1
            assert size in sorted_sizes
            assert (
                bisect_left(sorted_sizes, size) + 1 - rank_tolerance
                <= probability * object_count
                <= bisect_right(sorted_sizes, size) + rank_tolerance
            )


def test_approx_quantiles_are_within_rank_error(spark, input_dir):
    assert_quantiles_within_rank_error(spark, input_dir)


def test_approx_quantiles_when_container_exceeds_sketch_capacity(spark, estate):
    objects = [
        {"object_path": str(i), "bytes": i * 7919 % 60_000} for i in range(60_000)
    ]
    assert_quantiles_within_rank_error(spark, estate(storage_objects=objects))


def test_approx_distinct_content_is_close_to_exact_count(spark, input_dir):
    checksums = defaultdict(lambda: defaultdict(set), {None: defaultdict(set)})
    for entry in read_input(input_dir, "storage_objects"):
        if entry["content_md5"] is not None and entry["side"] in (
            "source",
            "destination",
        ):
            for workspace_id in (entry["workspace_id"], None):
                checksums[workspace_id][entry["side"]].add(entry["content_md5"])
    rows = collect_sorted_rows(approx_distinct_content(spark, input_dir))
    assert len(rows) == len(checksums)
    for grain, workspace_id, *estimates in rows:
        source = checksums[workspace_id]["source"]
        destination = checksums[workspace_id]["destination"]
        assert grain == ("total" if workspace_id is None else "workspace")
        assert estimates == pytest.approx(
            [len(source), len(destination), len(source | destination)], rel=0.03
        )


def test_merges_new_listing_into_stored_sketches(spark, estate, run):
    for checksums in ("abc", "cde"):
        folder = estate(
            storage_objects=[
                {"object_path": "x", "content_md5": checksum} for checksum in checksums
            ]
        )
        estimates_df = approx_distinct_content(spark, folder, run.next())
    assert collect_sorted_rows(estimates_df) == [
        ("total", None, 5, 0, 5),
        ("workspace", 1, 5, 0, 5),
    ]


def test_approx_missing_objects_reports_only_objects_absent_from_destination(
    spark, input_dir, run
):
    destination_sizes = read_latest_sizes(input_dir, "destination")
    expected_missing = {
        (*key, size)
        for key, size in read_latest_sizes(input_dir, "source").items()
        if key not in destination_sizes
    }
    reported_missing = collect_sorted_rows(
        approx_missing_objects(spark, input_dir, run)
    )
    assert (
        len(set(reported_missing)) == len(reported_missing)
        and set(reported_missing) <= expected_missing
    )
    assert len(expected_missing) - len(reported_missing) <= max(
        5, 0.02 * len(expected_missing)
    )
    sketch_bytes = sum(
        path.stat().st_size for path in Path(run.export_dir).rglob("*.parquet")
    )
    assert 0 < sketch_bytes <= 4 * len(destination_sizes) + 2**20


def roc_area(labels, scores):
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return np.mean(
        (positive_scores > negative_scores) + 0.5 * (positive_scores == negative_scores)
    )


def log_loss(labels, scores):
    return -np.mean(np.log(np.where(labels, scores, 1 - scores)))


def test_failure_model_is_competitive_with_size_only_baseline_on_holdout(
    spark, sample_dir, run
):
    _, transfers = query_duckdb(
        sample_dir,
        """SELECT DISTINCT line_id, logged_at < '2025-03-14', message LIKE 'FAILED%',
                  ln(1 + regexp_extract(message, '[0-9]+')::BIGINT)
           FROM copy_logs WHERE regexp_matches(message, '^(COPIED|FAILED) bytes=[0-9]{1,15} ms=[0-9]{1,15} path=')
           ORDER BY line_id""",
    )
    line_ids, train_mask, labels, log_bytes = map(np.array, zip(*transfers))
    features = np.column_stack([np.ones(len(log_bytes)), log_bytes])
    weights = np.zeros(2)
    for _ in range(25):
        train_features = features[train_mask]
        probs = 1 / (1 + np.exp(-train_features @ weights))
        weights += np.linalg.solve(
            (train_features.T * probs * (1 - probs)) @ train_features,
            train_features.T @ (labels[train_mask] - probs),
        )
    test_labels = labels[~train_mask]
    baseline_scores = 1 / (1 + np.exp(-features[~train_mask] @ weights))

    predictions = collect_sorted_rows(
        predict_copy_failures(spark, sample_dir, run), "line_id", "failed", "risk"
    )
    assert [row[:2] for row in predictions] == list(
        zip(line_ids[~train_mask], test_labels)
    )
    model_scores = np.array([row[2] for row in predictions])
    assert (
        roc_area(test_labels, model_scores)
        >= roc_area(test_labels, baseline_scores) - 0.01
    )
    assert log_loss(test_labels, model_scores) <= 1.02 * log_loss(
        test_labels, baseline_scores
    )
    quality_rows = collect_sorted_rows(
        run.export("copy_failures/quality").read(), "model", "roc_area", "log_loss"
    )
    for (_, *metrics), scores in zip(
        quality_rows, (baseline_scores, model_scores), strict=True
    ):
        assert metrics == pytest.approx(
            [roc_area(test_labels, scores), log_loss(test_labels, scores)], abs=1e-6
        )


@pytest.mark.parametrize(
    "earlier", [[], ["COPIED"], ["FAILED", "FAILED"], ["COPIED", "FAILED"]]
)
def test_predicts_risk_with_little_or_no_training_data(spark, estate, run, earlier):
    log_rows = [
        {"message": f"{outcome} bytes={size} ms=1 path=x"}
        for size, outcome in enumerate(earlier)
    ]
    log_rows.append({"message": "FAILED bytes=9 ms=1 path=x", "logged_at": LATER})
    [(risk,)] = collect_sorted_rows(
        predict_copy_failures(spark, estate(copy_logs=log_rows), run), "risk"
    )
    assert 0 <= risk <= 1 and not math.isnan(risk)
    quality_rows = collect_sorted_rows(
        run.export("copy_failures/quality").read(), "is_fallback", "model_dir"
    )
    assert [
        (is_fallback, Path(model_dir).is_dir())
        for is_fallback, model_dir in quality_rows
    ] == [(not earlier, True)] * 2
