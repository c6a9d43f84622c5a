"""Predict each unit's closing outcome one day ahead, training on sites that closed earlier.

Most applications arrive on the last day, roughly in proportion to those already received. Linear models on
log-transformed values capture this, and train in a few passes over one row per unit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
)

from tabletrend.analysis.deadline import (
    is_after_deadline,
    hours_ahead,
    downsample_readings,
)
from tabletrend.functions.clock import MICROS_PER_HOUR, micros_between
from tabletrend.operators.ranking import value_distribution
from tabletrend.operators.readings import latest_value, with_numeric_measures
from tabletrend.schemas import UNIT
from tabletrend.session import materialize

LEAD_HOURS = 24
# Each reweighting moves the least-squares fit towards least absolute error. Residuals below the floor weigh equally.
_REWEIGHT_ITERATIONS = 2
_RESIDUAL_FLOOR = 0.05
# Fallback for units with a non-numeric quota.
_DEFAULT_SEATS = 10
# Published ratios have at most nine digits.
_MAX_LOG_RATIO = 21.0


def build_closing_examples(
    history: DataFrame, sites: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Build one example per unit that had a ratio one day before its deadline.

    ``known_ratio`` and ``features`` use no data from after that time. ``final_ratio`` is null until the site
    has closed, and ``is_past`` indicates whether it closes before ``train_cutoff``.
    """
    reading = struct(
        "ratio_value",
        "seats",
        micros_between("captured_at", "closes_at").alias("time_left"),
    )
    units = (
        downsample_readings(
            with_numeric_measures(history, "ratio_value"),
            sites,
            [2 * LEAD_HOURS, LEAD_HOURS],
            "ratio_value",
            "seats",
        )
        .groupBy(*UNIT, (col("closes_at") < train_cutoff).alias("is_past"))
        .agg(
            latest_value(reading, where=hours_ahead(LEAD_HOURS)).alias("known"),
            latest_value("ratio_value", where=hours_ahead(2 * LEAD_HOURS)).alias(
                "earlier_ratio"
            ),
            latest_value("ratio_value", where=is_after_deadline()).alias("final_ratio"),
        )
        .filter(col("known").isNotNull())
    )
    examples = units.withColumns(
        {"known_ratio": col("known.ratio_value"), "features": _build_features()}
    )
    return materialize(examples.drop("known", "earlier_ratio"))


def _build_features() -> Column:
    ratio = col("known.ratio_value")
    log_ratio = log1p(ratio)
    # The ratio increase from one applicant. For a small unit, a low ratio is a weak signal.
    ratio_per_applicant = 1 / greatest(
        coalesce("known.seats", lit(_DEFAULT_SEATS)), lit(1)
    )
    staleness = log(col("known.time_left") / (LEAD_HOURS * MICROS_PER_HOUR))
    # Fast growth on the previous day indicates a unit whose applicants apply late.
    momentum = log_ratio - log1p("earlier_ratio")
    return array(
        log_ratio,
        log(ratio + ratio_per_applicant / 2),
        ratio_per_applicant,
        staleness,
        staleness * log_ratio,
        coalesce(momentum, lit(0.0)),
        momentum.isNull().cast("double"),
    )


def _get_training_set(examples: DataFrame, label: Column) -> DataFrame:
    labeled_df = examples.filter(col("is_past") & col("final_ratio").isNotNull())
    return labeled_df.select(
        array_to_vector(col("features")).alias("features"),
        label.cast("double").alias("label"),
    )


def _get_prediction_set(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("is_past")).withColumn(
        "features", array_to_vector(col("features"))
    )


def _summarize_labels(train_df: DataFrame) -> Row:
    return train_df.agg(
        count("*").alias("examples"),
        avg("label").alias("mean"),
        (F.min("label") < F.max("label")).alias("varies"),
    ).first()


def _fit_absolute_error(
    train_df: DataFrame, num_examples: int
) -> LinearRegressionModel:
    """Fit a ridge regression, iteratively downweighting large residuals for robustness to misparsed ratios."""
    regression = LinearRegression(
        regParam=1 / num_examples, solver="normal", weightCol="weight"
    )
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    weight = 1 / greatest(F.abs(col("prediction") - col("label")), lit(_RESIDUAL_FLOOR))
    for _ in range(_REWEIGHT_ITERATIONS):
        model = regression.fit(
            model.transform(train_df).select(
                "features", "label", weight.alias("weight")
            )
        )
    return model


def forecast_final_ratio(examples: DataFrame) -> DataFrame:
    """Return upcoming units with a ``predicted_ratio`` from a regression on the growth of ln(1 + ratio)."""
    train_df = _get_training_set(examples, log1p("final_ratio") - log1p("known_ratio"))
    upcoming_df = _get_prediction_set(examples)
    label_stats = _summarize_labels(train_df)
    if not label_stats.examples:
        return upcoming_df.select(
            *UNIT,
            "known_ratio",
            col("known_ratio").alias("predicted_ratio"),
            "final_ratio",
        )
    if not label_stats.varies:
        scored_df = upcoming_df.withColumn("prediction", lit(label_stats.mean))
    else:
        scored_df = _fit_absolute_error(train_df, label_stats.examples).transform(
            upcoming_df
        )
    log_ratio = least(
        greatest(log1p("known_ratio") + col("prediction"), lit(0.0)),
        lit(_MAX_LOG_RATIO),
    )
    return scored_df.select(
        *UNIT, "known_ratio", expm1(log_ratio).alias("predicted_ratio"), "final_ratio"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error in ln(1 + ratio) on closed units, for the model and a no-change baseline."""

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("final_ratio")))

    return forecasts.agg(
        count("final_ratio").alias("units"),
        mean_absolute_log_error("predicted_ratio").alias("model_error"),
        mean_absolute_log_error("known_ratio").alias("baseline_error"),
    )


def predict_undersubscription(examples: DataFrame) -> DataFrame:
    """Return upcoming units with the ``probability`` of a final ratio below 1 and the training set's ``base_rate``."""
    train_df = _get_training_set(examples, col("final_ratio") < 1)
    upcoming_df = _get_prediction_set(examples)
    label_stats = _summarize_labels(train_df)
    if not label_stats.varies:
        smoothed_rate = ((label_stats.mean or 0) * label_stats.examples + 1) / (
            label_stats.examples + 2
        )
        scored_df = upcoming_df.withColumn("probability", lit(smoothed_rate))
    else:
        model = LogisticRegression(
            regParam=1 / label_stats.examples, tol=1e-4, maxIter=30
        ).fit(train_df)
        scored_df = model.transform(upcoming_df).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    base_rate = lit(label_stats.mean).cast("double").alias("base_rate")
    return scored_df.select(
        *UNIT, "known_ratio", "probability", "final_ratio", base_rate
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the model's ROC AUC and Brier score, and the Brier score of always predicting the base rate."""
    label = (col("final_ratio") < 1).cast("double")
    labeled_df = predictions.filter(col("final_ratio").isNotNull())
    ranked_df = labeled_df.join(
        value_distribution(labeled_df, [], "probability"), "probability"
    )
    # Mann-Whitney U: count the units that each positive (undersubscribed) unit outranks, excluding other positives.
    num_positives = F.sum(label)
    u_statistic = (
        F.sum(label * (col("below") + col("rows") / 2))
        - num_positives * num_positives / 2
    )
    return ranked_df.agg(
        count("*").alias("units"),
        try_divide(u_statistic, num_positives * F.sum(1 - label)).alias("roc_area"),
        avg((col("probability") - label) ** 2).alias("model_error"),
        avg((col("base_rate") - label) ** 2).alias("baseline_error"),
    )
