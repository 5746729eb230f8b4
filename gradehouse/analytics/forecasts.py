"""Early-warning models that predict course failures and term GPA.

Each model is trained on earlier periods and evaluated on the latest period, which is held out. To
prevent leakage, a row's features come from strictly earlier periods in both training and inference.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    rint,
    struct,
    try_divide,
)

from gradehouse.functions.numbers import exact_mean, total
from gradehouse.functions.records import is_failure
from gradehouse.runtime import (
    Staging,
    fit_without_summary,
    run_in_parallel,
    materialize,
)
from gradehouse.schema import COURSES, FACTS, GRADES, SNAPSHOTS, TERM_KEY, TERMS
from gradehouse.star import Star

log = logging.getLogger(__name__)

# Pseudo-count for smoothing towards the global mean, so that noise doesn't dominate short histories.
_PRIOR_GRADES = 8
_ENTITY_KEYS = ("id_mahasiswa", "id_mk")
_GRID_STEP = 0.2
_MAX_GPA = 4.0

# Distributed floating-point sums vary slightly between runs; round to keep predictions reproducible.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class Forecast:
    """Predictions for the held-out period and their evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def predict_course_failure(star: Star) -> Forecast:
    """Predict the failure probability of each fact in the latest year with logistic regression.

    The features are the student's and the course's grade history, and the course's credits and
    phase. ``quality`` contains the area under the ROC curve.
    """
    grades = star.joined(FACTS, COURSES, TERMS, GRADES).withColumn(
        "failed", is_failure()
    )
    spark = grades.sparkSession
    with Staging(spark) as stage:
        tasks = (
            partial(stage, _aggregate_yearly_stats(grades, entity_key))
            for entity_key in _ENTITY_KEYS
        )
        stats_by_entity = dict(zip(_ENTITY_KEYS, run_in_parallel(spark, tasks)))
        latest_year = stats_by_entity["id_mk"].agg(F.max("tahun")).first()[0]
        is_train = col("tahun") < latest_year
        train_totals = (
            stats_by_entity["id_mk"]
            .filter(is_train)
            .agg(*map(F.sum, ("facts", "failures", "weights")))
        )
        fact_count, failure_count, weight_sum = (
            value or 0 for value in train_totals.first()
        )
        fail_rate = (failure_count + 1) / (fact_count + 2)
        mean_weight = float(weight_sum) / max(fact_count, 1)

        features = [col("sks_mk"), col("tahap_mk") == "Sarjana"]
        for entity_key, yearly_stats in stats_by_entity.items():
            history_features = _build_history_features(
                yearly_stats, entity_key, fail_rate, mean_weight
            )
            grades = grades.join(history_features, [entity_key, "tahun"])
            features += map(col, history_features.columns[2:])

        scored_df = grades.filter(~is_train).withColumn("chance", lit(fail_rate))
        if 0 < failure_count < fact_count:
            model = _fit_failure_model(grades.filter(is_train), features, stage)
            scored_df = model.transform(
                scored_df.withColumn("features", _to_feature_vector(features))
            )
            scored_df = scored_df.withColumn(
                "chance", vector_to_array("probability")[1]
            )
        fail_probability = F.round("chance", _DECIMAL_PLACES).alias("fail_probability")
        predictions = materialize(
            scored_df.select("id_transkrip", "failed", fail_probability), "failure-risk"
        )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fail_probability")
    auc = evaluator.evaluate(
        predictions.withColumn("label", col("failed").cast("double"))
    )
    log.info("Failure forecast for %s: area under the ROC curve %.3f", latest_year, auc)
    return Forecast(predictions, {"area_under_roc": auc})


def _aggregate_yearly_stats(grades: DataFrame, entity_key: str) -> DataFrame:
    return grades.groupBy(entity_key, "tahun").agg(
        count("*").alias("facts"),
        count_if("failed").alias("failures"),
        total(col("bobot_nilai")).alias("weights"),
    )


def _build_history_features(
    yearly_stats: DataFrame, entity_key: str, fail_rate: float, mean_weight: float
) -> DataFrame:
    """Build three features per entity (student or course) and year, using only earlier years."""
    history_window = (
        Window.partitionBy(entity_key)
        .orderBy("tahun")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def cumulative_sum(col_name: str) -> Column:
        return coalesce(F.sum(col_name).over(history_window).cast("double"), lit(0.0))

    def smoothed_mean(col_name: str, prior_mean: float) -> Column:
        return (cumulative_sum(col_name) + _PRIOR_GRADES * prior_mean) / (
            cumulative_sum("facts") + _PRIOR_GRADES
        )

    return yearly_stats.select(
        entity_key,
        "tahun",
        F.log(smoothed_mean("failures", fail_rate) / fail_rate).alias(
            f"{entity_key}_failures"
        ),
        (smoothed_mean("weights", mean_weight) - mean_weight).alias(
            f"{entity_key}_weight"
        ),
        (cumulative_sum("facts") == 0).alias(f"{entity_key}_is_new"),
    )


def _fit_failure_model(
    train_df: DataFrame, features: list[Column], stage: Staging
) -> LogisticRegressionModel:
    """Fit a logistic regression on all training rows, scanning them only once.

    Features are binned on a fixed grid and rows are counted per bin and label. The optimiser
    iterates over the weighted bins, whose number barely grows with the data.
    """
    binned_features = {
        f"x{index}": rint(feature.cast("double") / _GRID_STEP) * _GRID_STEP
        for index, feature in enumerate(features)
    }
    labelled_df = train_df.withColumns(
        {**binned_features, "label": col("failed").cast("double")}
    )
    bin_counts = stage(labelled_df.groupBy(*binned_features, "label").count())
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return fit_without_summary(
        estimator,
        bin_counts.withColumn(
            "features", _to_feature_vector(map(col, binned_features))
        ),
    )


def predict_term_gpa(star: Star) -> Forecast:
    """Predict each continuing student's latest term GPA with linear regression on earlier terms.

    ``quality`` contains the mean absolute error of the model and of a baseline that always predicts
    the mean GPA of earlier terms.
    """
    snapshots = star.with_keys(SNAPSHOTS, TERMS)
    term = struct(*TERM_KEY)
    latest_term = snapshots.select(*TERM_KEY).distinct().agg(F.max(term)).scalar()

    student_window = Window.partitionBy("id_mahasiswa").orderBy(*TERM_KEY)
    history_window = student_window.rowsBetween(Window.unboundedPreceding, -1)
    term_gpa = col("ips").cast("double")
    prior_term_count = count("*").over(history_window)
    prior_mean_gpa = avg(term_gpa).over(history_window)
    # The last two features let the model down-weight a mean based on few terms.
    features = {
        "mean_before": prior_mean_gpa,
        "last_gpa": lag("ips").over(student_window),
        "gpa_so_far": lag("ipk_saat_itu").over(student_window),
        "brevity": try_divide(lit(1), prior_term_count),
        "brief_mean": try_divide(prior_mean_gpa, prior_term_count),
    }
    flags = {"held_out": term == latest_term, "continuing": prior_term_count > 0}
    examples = snapshots.withColumns({**features, **flags})

    with Staging(snapshots.sparkSession) as stage:
        examples = stage(examples.select("id_mahasiswa", "ips", *flags, *features))
        history_df = examples.filter("NOT held_out")
        historical_mean, train_count = history_df.agg(
            exact_mean(col("ips")), count_if("continuing")
        ).first()
        baseline = lit(historical_mean).cast("double")

        model_inputs = {
            "features": _to_feature_vector(map(col, features)),
            "label": term_gpa,
        }
        continuing_df = examples.filter("continuing").withColumns(model_inputs)
        scored_df = continuing_df.filter("held_out")
        if train_count:
            estimator = LinearRegression(regParam=1e-4, solver="normal")
            scored_df = fit_without_summary(
                estimator, continuing_df.filter("NOT held_out")
            ).transform(scored_df)
        else:
            scored_df = scored_df.withColumn(
                "prediction", (col("mean_before") + baseline) / 2
            )
        clipped_prediction = greatest(least("prediction", lit(_MAX_GPA)), lit(0.0))
        columns = term_gpa.alias("actual_ips"), F.round(
            clipped_prediction, _DECIMAL_PLACES
        ).alias("predicted_ips")
        predictions = materialize(
            scored_df.select("id_mahasiswa", *columns), "gpa-forecast"
        )

    actual = col("actual_ips")
    errors = predictions.agg(
        avg(F.abs(actual - col("predicted_ips"))).alias("mean_absolute_error"),
        avg(F.abs(actual - baseline)).alias("baseline_error"),
    )
    metrics = errors.first().asDict()
    log.info("GPA forecast: %s", metrics)
    return Forecast(predictions, metrics)


def _to_feature_vector(features: Iterable[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))
