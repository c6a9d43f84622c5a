"""Tests for the ML models, evaluated on held-out data."""

import math
from datetime import timedelta
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabletrend.models import closing, demand_curves, layout_detection, rule_inference
from tabletrend.operators.decode import decode_rows
from tabletrend.operators.extract import extract_grid_slots, extract_table_rows
from tabletrend.operators.grid import extract_grid_records
from tabletrend.operators.layouts import shapes_from_rules
from tabletrend.plans import common_sql, learning, pages
from tabletrend.schemas import FIELDS, UNIT
from tabletrend.sources.store import read_published
from tabletrend.sources.tables import read_table, read_tables
from tests import brute_force
from tests.awkward import write_tables
from tests.support import assert_same_rows, utc_timestamp, to_dicts, run_sql, to_tuples

LAST_DAY = utc_timestamp("2025-09-12 00:00")
unit_key = itemgetter(*UNIT)


def query_outcomes(data_dir: str, value: str) -> dict[tuple, dict]:
    def latest_value_sql(condition):
        return f"last({value} ORDER BY captured_at, row_order) FILTER ({condition})"

    pre_close_columns = ", ".join(
        f"{latest_value_sql(f'captured_at <= closes_at - INTERVAL {hours} HOUR')} AS at_{hours}h"
        for hours in (48, 24, 6)
    )
    sql = f"""WITH {common_sql.MEASURED_CTE}
        SELECT {common_sql.UNIT_KEY}, closes_at, {pre_close_columns}, {latest_value_sql("captured_at >= closes_at")} AS final
        FROM measured JOIN sites USING (site) WHERE NOT is_total AND {value} IS NOT NULL GROUP BY ALL"""
    return {
        unit_key(row): row
        for row in run_sql(sql, data_dir).to_pylist()
        if row["at_24h"] is not None
    }


def validate_and_filter_labeled(result_df, data_dir) -> list[dict]:
    """Assert that the result covers exactly the upcoming units, then return the rows that have a final ratio."""
    upcoming = {
        unit: row
        for unit, row in query_outcomes(data_dir, "ratio_value").items()
        if row["closes_at"] >= LAST_DAY
    }
    rows = to_dicts(result_df)
    assert len(rows) == len(upcoming)
    assert {unit_key(row): row["known_ratio"] for row in rows} == {
        unit: row["at_24h"] for unit, row in upcoming.items()
    }
    return [
        row | upcoming[unit_key(row)]
        for row in rows
        if upcoming[unit_key(row)]["final"] is not None
    ]


def test_forecast_outperforms_known_ratio_baseline(spark, sample_dir, tmp_path):
    rows = validate_and_filter_labeled(
        learning.forecast_final_ratio(spark, sample_dir, tmp_path), sample_dir
    )
    model_error, baseline_error = (
        fmean(
            abs(math.log1p(row[prediction_col]) - math.log1p(row["final"]))
            for row in rows
        )
        for prediction_col in ("predicted_ratio", "known_ratio")
    )
    assert model_error <= 0.8 * baseline_error
    assert to_tuples(read_published(spark, tmp_path / "quality")) == [
        pytest.approx((len(rows), model_error, baseline_error))
    ]


def test_undersubscription_meets_auc_and_brier_thresholds(spark, sample_dir, tmp_path):
    rows = validate_and_filter_labeled(
        learning.predict_undersubscription(spark, sample_dir, tmp_path), sample_dir
    )
    probs = np.array([row["probability"] for row in rows])
    labels = np.array([row["final"] < 1 for row in rows])
    roc_auc = (np.sign(probs[labels][:, None] - probs[~labels]).mean() + 1) / 2
    train_rows = [
        row
        for row in query_outcomes(sample_dir, "ratio_value").values()
        if row["closes_at"] < LAST_DAY
    ]
    base_rate = fmean(
        row["final"] < 1 for row in train_rows if row["final"] is not None
    )
    model_brier = ((probs - labels) ** 2).mean()
    baseline_brier = ((base_rate - labels) ** 2).mean()
    assert roc_auc >= 0.85 and model_brier < baseline_brier
    reported_metrics = to_tuples(read_published(spark, tmp_path / "quality"))
    assert reported_metrics == [
        pytest.approx((len(rows), roc_auc, model_brier, baseline_brier))
    ]


def test_predictions_stay_in_range_on_edge_cases(spark, awkward_dir):
    forecasts = learning.forecast_final_ratio(spark, awkward_dir)
    assert validate_and_filter_labeled(forecasts, awkward_dir)
    assert all(
        0 <= ratio < math.inf for (ratio,) in to_tuples(forecasts, "predicted_ratio")
    )
    predictions = learning.predict_undersubscription(spark, awkward_dir)
    assert validate_and_filter_labeled(predictions, awkward_dir)
    assert all(
        0 <= probability <= 1
        for (probability,) in to_tuples(predictions, "probability")
    )


def test_rows_after_cutoff_do_not_leak_into_forecast(spark, sample_dir):
    history, sites = read_tables(spark, sample_dir, "ratio_history", "sites")
    is_available = (col("closes_at") < LAST_DAY) | (
        col("captured_at") <= col("closes_at") - timedelta(hours=24)
    )
    with_future, without_future = (
        to_dicts(
            closing.forecast_final_ratio(
                closing.build_closing_examples(df, sites, LAST_DAY)
            )
        )
        for df in (
            history,
            history.join(sites, "site").filter(is_available).select(history.columns),
        )
    )
    expected = {unit_key(row): row["predicted_ratio"] for row in without_future}
    assert {
        unit_key(row): row["predicted_ratio"] for row in with_future
    } == pytest.approx(expected)


def test_models_fall_back_to_baselines_without_training_data(spark, awkward_dir):
    early_cutoff = "2020-01-01T00:00:00+00:00"
    forecasts = to_dicts(
        learning.forecast_final_ratio(spark, awkward_dir, learn_before=early_cutoff)
    )
    assert forecasts and all(
        row["predicted_ratio"] == row["known_ratio"] for row in forecasts
    )
    predictions = learning.predict_undersubscription(
        spark, awkward_dir, learn_before=early_cutoff
    )
    assert set(to_tuples(predictions, "probability")) == {(0.5,)}


def test_models_fit_small_training_set(spark):
    rows = [
        (
            "a",
            "",
            "",
            "",
            "",
            n,
            n < 8,
            known_ratio,
            [math.log1p(known_ratio)],
            known_ratio**2,
        )
        for n, known_ratio in enumerate(
            [0.2, 0.4, 0.6, 0.8, 1.5, 2.0, 3.0, 4.0, 0.3, 3.5]
        )
    ]
    schema = "site string, track string, college string, major string, quota string, occurrence int, is_past boolean, "
    examples = spark.createDataFrame(
        rows, schema + "known_ratio double, features array<double>, final_ratio double"
    )
    (low,), (high,) = to_tuples(
        closing.forecast_final_ratio(examples), "predicted_ratio", order="occurrence"
    )
    # Predicting from the mean growth alone would give about 0.7 and 5.
    assert low < 0.3 and high > 7
    (low,), (high,) = to_tuples(
        closing.predict_undersubscription(examples), "probability", order="occurrence"
    )
    assert low > 0.7 and high < 0.3


def test_demand_curves_form_four_compact_ordered_clusters(spark, data_dir, tmp_path):
    rows = to_dicts(learning.cluster_demand_curves(spark, data_dir, tmp_path))
    expected = [
        {
            **brute_force.select_columns(row, *UNIT),
            **{
                f"share_{h}h": min(1.0, row[f"at_{h}h"] / row["final"])
                for h in (48, 24, 6)
            },
        }
        for row in query_outcomes(data_dir, "applicant_count").values()
        if (row["final"] or 0) >= 20 and row["at_48h"] is not None
    ]
    assert_same_rows(
        [
            brute_force.select_columns(row, *UNIT, *demand_curves.SHARE_COLUMNS)
            for row in rows
        ],
        expected,
    )
    points = np.array([itemgetter(*demand_curves.SHARE_COLUMNS)(row) for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    profiles = to_tuples(read_published(spark, tmp_path / "clusters"), order="cluster")
    assert profiles == [
        pytest.approx((cluster, sum(labels == cluster), *centroids[cluster]))
        for cluster in range(4)
    ]


@pytest.mark.parametrize("distinct", [0, 1, 3, 4, 5])
def test_clustering_handles_few_distinct_curves(spark, distinct):
    rows = [
        ("a", "", "", "", "", n, 0.1, n / 10, 1.0)
        for n in range(distinct)
        for _ in range(500 if n == 0 else 1)
    ]
    schema = "site string, track string, college string, major string, quota string, occurrence int, "
    curves = spark.createDataFrame(
        rows, schema + "share_48h double, share_24h double, share_6h double"
    )
    assignments = sorted(
        set(
            to_tuples(
                demand_curves.cluster_demand_curves(curves), "occurrence", "cluster"
            )
        )
    )
    clusters = [cluster for _, cluster in assignments]
    assert (
        len(clusters) == distinct
        and clusters == sorted(clusters)
        and set(clusters) == set(range(min(distinct, 4)))
    )


def test_layout_detection_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    rows = to_dicts(learning.detect_layout(spark, sample_dir, tmp_path))
    labeled_rows = [row for row in rows if row["known_layout"]]
    assert (
        fmean(row["predicted_layout"] == row["known_layout"] for row in labeled_rows)
        >= 0.85
    )
    expected = [
        {
            "known_layout": layout,
            "sites": len(sites),
            "accuracy": fmean(row["predicted_layout"] == layout for row in sites),
        }
        for layout, sites in brute_force.group_rows(
            labeled_rows, "known_layout"
        ).items()
    ]
    assert_same_rows(read_published(spark, tmp_path / "quality"), expected)


def test_layout_is_predicted_for_every_site_with_rows(spark, data_dir):
    layout_to_class = {name: name for name in layout_detection.LAYOUT_CLASSES} | {
        "keyword": "college"
    }
    expected = {
        capture["site"]: layout_to_class.get(site.get("layout"))
        for capture, site, page in brute_force.pages(data_dir)
        if page.rows
    }
    rows = to_dicts(learning.detect_layout(spark, data_dir))
    assert sorted((row["site"], row["known_layout"]) for row in rows) == sorted(
        expected.items()
    )
    assert all(
        row["predicted_layout"] in layout_detection.LAYOUT_CLASSES
        and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_site_label_does_not_leak_into_its_own_prediction(spark, awkward_dir):
    captures, sites = read_tables(spark, awkward_dir, "captures", "sites")

    def predict_track_site(sites_df):
        predictions = layout_detection.detect_layout(
            extract_table_rows(captures), sites_df
        )
        return to_tuples(
            predictions.filter("site = 'track'"), "predicted_layout", "confidence"
        )[0]

    relabeled_sites = sites.withColumn(
        "layout", when(col("site") == "track", "section").otherwise(col("layout"))
    )
    assert predict_track_site(relabeled_sites) == pytest.approx(
        predict_track_site(sites)
    )
    assert predict_track_site(sites.filter("site = 'track'"))[0] == "college"


POOLED_PAGE = """<table><tr>{header}
<tr><td rowspan=3>Arts<td>Korean<td rowspan=2>10<td>30<td rowspan=2>3.70
<tr><td>History<td>7
<tr><td>Dance<td>4<td>6<td>1.50
<tr><td colspan=2>합계<td>14<td>43<td>3.07
<tr><td colspan=5>note</table>"""
KNOWN_HEADER = "<th>대학<th>모집 단위<th>모집인원<th>지원인원<th>경쟁률"


def write_single_page_tables(tmp_path, header: str, **tables) -> str:
    return write_tables(
        tmp_path,
        captures=[
            (
                "a",
                utc_timestamp("10:00"),
                utc_timestamp("10:00"),
                POOLED_PAGE.format(header=header),
            )
        ],
        **tables,
    )


def test_decode_by_headers_falls_back_to_cell_contents(spark, tmp_path):
    def decode_records(subdir, header):
        records = pages.decode_by_headers(
            spark, write_single_page_tables(tmp_path / subdir, header)
        )
        return to_tuples(
            records, "college", "major", "quota", "applicants", "ratio", order="row_idx"
        )

    expected = [
        ("Korean", "10", "30", "3.70"),
        ("History", "10", "7", "3.70"),
        ("Dance", "4", "6", "1.50"),
    ]
    assert decode_records("known", KNOWN_HEADER) == [
        ("Arts", *record) for record in expected
    ]
    assert decode_records("unknown", "<th>a<th>b<th>c<th>d<th>e") == [
        (None, *record) for record in expected
    ]


def test_inferred_rules_are_compared_with_configured_rules(spark, tmp_path):
    rules = [("mine", 2, "applicants", -1, False), ("mine", 2, "quota", 0, False)]
    rules += [
        ("mine", 5, "college", 0, True),
        ("mine", 5, "major", 1, True),
        ("mine", 5, "quota", 2, False),
    ]
    data_dir = write_single_page_tables(
        tmp_path,
        KNOWN_HEADER,
        sites=[{"site": "a", "layout": "mine"}],
        layout_rules=rules,
    )
    inferred_rules = learning.infer_layout_rules(spark, data_dir)
    assert set(
        to_tuples(
            inferred_rules.filter("cell_count = 2"), "field_name", "cell_idx", "status"
        )
    ) == {
        ("college", None, "new"),
        ("major", 0, "new"),
        ("quota", None, "changed"),
        ("applicants", 1, "confirmed"),
        ("ratio", None, "new"),
    }
    assert dict(
        to_tuples(
            inferred_rules.filter("cell_count = 5 AND status != 'new'"),
            "field_name",
            "status",
        )
    ) == {
        "college": "confirmed",
        "major": "confirmed",
        "quota": "changed",
    }
    expected_anchors = {
        (5, "college", 0),
        (5, "quota", 2),
        (5, "ratio", 4),
        (4, "quota", 1),
        (4, "ratio", 3),
    }
    assert (
        set(
            to_tuples(
                inferred_rules.filter("anchors"), "cell_count", "field_name", "cell_idx"
            )
        )
        == expected_anchors
    )


def test_inferred_rules_decode_held_out_pages(spark, sample_dir):
    captures = read_table(spark, sample_dir, "captures")
    latest_keys = captures.groupBy("site").agg(
        F.max("captured_at").alias("captured_at")
    )
    train_df, holdout_df = (
        captures.join(latest_keys, ["site", "captured_at"], how)
        for how in ("anti", "semi")
    )
    rules = rule_inference.infer_layout_rules(
        extract_grid_records(extract_grid_slots(train_df))
    ).withColumnRenamed("site", "layout")
    body_rows = (
        extract_table_rows(holdout_df)
        .filter("section = 'tbody'")
        .withColumn("layout", col("site"))
    )
    decoded = {
        (row["site"], row["row_idx"]): row
        for row in to_dicts(decode_rows(body_rows, shapes_from_rules(rules)))
    }
    ground_truth = to_dicts(extract_grid_records(extract_grid_slots(holdout_df)))
    is_correct = [
        all(
            decoded.get((row["site"], row["row_idx"]), {}).get(field)
            == row[field]["text"]
            for field in FIELDS
            if row[field]
        )
        for row in ground_truth
    ]
    assert len(is_correct) > 1000 and fmean(is_correct) >= 0.9


def test_layout_accuracy_counts_misread_fields(spark, tmp_path):
    data_dir = write_single_page_tables(
        tmp_path, KNOWN_HEADER, sites=[{"site": "a", "layout": "college"}]
    )
    assert set(
        to_tuples(
            learning.layout_accuracy(spark, data_dir),
            "field_name",
            "records",
            "misread",
        )
    ) == {
        ("college", 3, 0),
        ("major", 3, 1),
        ("quota", 3, 0),
        ("applicants", 3, 1),
        ("ratio", 3, 1),
    }
