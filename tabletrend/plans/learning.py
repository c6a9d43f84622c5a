"""Machine learning jobs. Each model writes its evaluation metrics to a table in its output directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tabletrend.models import closing, demand_curves, layout_detection, rule_inference
from tabletrend.operators.extract import extract_grid_slots, extract_table_rows
from tabletrend.operators.grid import extract_grid_records
from tabletrend.operators.observations import decode_with_grids
from tabletrend.schemas import UNIT
from tabletrend.session import resolve_output_dir, tidy
from tabletrend.sources.store import publish
from tabletrend.sources.tables import read_all_captures, read_tables

# Start of the last closing day. Sites that closed before this cutoff form the training set.
LAST_CLOSING_DAY = "2025-09-12T00:00:00+00:00"


def _load_closing_examples(
    spark: SparkSession, data_dir: str, learn_before: str
) -> DataFrame:
    training_cutoff = datetime.fromisoformat(learn_before)
    if training_cutoff.tzinfo is None:
        raise ValueError(f"Give a time with its offset, such as {LAST_CLOSING_DAY}.")
    return closing.build_closing_examples(
        *read_tables(spark, data_dir, "ratio_history", "sites"), training_cutoff
    )


@tidy
def forecast_final_ratio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: str = LAST_CLOSING_DAY,
) -> DataFrame:
    """Forecast each unit's final ratio a day before the deadline, training on sites that closed earlier.

    Writes the ``forecasts`` table, and a ``quality`` table comparing their error with a last-known-ratio baseline.
    """
    output_path = resolve_output_dir(spark, output_dir, "forecast_final_ratio")
    examples = _load_closing_examples(spark, data_dir, learn_before)
    forecasts = publish(
        closing.forecast_final_ratio(examples), f"{output_path}/forecasts"
    )
    publish(closing.evaluate_forecasts(forecasts), f"{output_path}/quality")
    return forecasts.select(*UNIT, "known_ratio", "predicted_ratio")


@tidy
def predict_undersubscription(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: str = LAST_CLOSING_DAY,
) -> DataFrame:
    """Predict, a day before the deadline, the probability that each unit closes with fewer applicants than seats.

    Writes the ``predictions`` table, and a ``quality`` table with their ROC AUC and mean squared error.
    """
    output_path = resolve_output_dir(spark, output_dir, "predict_undersubscription")
    examples = _load_closing_examples(spark, data_dir, learn_before)
    predictions = publish(
        closing.predict_undersubscription(examples), f"{output_path}/predictions"
    )
    publish(closing.evaluate_predictions(predictions), f"{output_path}/quality")
    return predictions.select(*UNIT, "known_ratio", "probability")


@tidy
def cluster_demand_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster units by application timing, from last-minute to early demand.

    Writes the ``members`` table, and a ``clusters`` table with each cluster's size and mean curve.
    """
    output_path = resolve_output_dir(spark, output_dir, "cluster_demand_curves")
    curves = demand_curves.build_demand_curves(
        *read_tables(spark, data_dir, "ratio_history", "sites")
    )
    members = publish(
        demand_curves.cluster_demand_curves(curves, clusters), f"{output_path}/members"
    )
    publish(demand_curves.summarize_clusters(members), f"{output_path}/clusters")
    return members


@tidy
def detect_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a layout for each unconfigured site, training on the pages of configured sites.

    Writes the ``suggestions`` table, and a ``quality`` table with the held-out accuracy per layout.
    """
    captures, sites = read_tables(spark, data_dir, "captures", "sites")
    output_path = resolve_output_dir(spark, output_dir, "detect_layout")
    suggestions = publish(
        layout_detection.detect_layout(extract_table_rows(captures), sites),
        f"{output_path}/suggestions",
    )
    publish(
        layout_detection.compute_detection_accuracy(suggestions),
        f"{output_path}/quality",
    )
    return suggestions


def infer_layout_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer cell-to-field mappings and forward-fill rules for each site from its pages' headers, spans and contents.

    Trial sites are included. With ``site`` as the layout name, the result can be used as ``layout_rules``.
    """
    inferred_rules = rule_inference.infer_layout_rules(
        extract_grid_records(extract_grid_slots(read_all_captures(spark, data_dir)))
    )
    return rule_inference.compare_with_rules(
        inferred_rules, *read_tables(spark, data_dir, "sites", "layout_rules")
    )


def layout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between records decoded by cell count and the page's table grid, per site and field."""
    decoded, slots = decode_with_grids(
        *read_tables(spark, data_dir, "captures", "sites")
    )
    return rule_inference.compute_layout_accuracy(decoded, extract_grid_records(slots))
