"""Risk model pipeline steps and reports for the extract in `data_dir`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.defaults import AS_OF, LABEL_SEED
from wardhouse.functions.numbers import zero_if_negligible
from wardhouse.operators.logistic import LogisticModel, Scaler
from wardhouse.risk import evaluation
from wardhouse.risk.features import (
    FEATURES,
    extract_features,
    build_point_in_time_features,
    with_features,
)
from wardhouse.risk.labels import with_mock_label, with_readmission_label
from wardhouse.risk.model import (
    ModelStore,
    explain_scores,
    train_and_score_patients,
    train_on_mock_label,
    train_on_readmissions,
    with_scores,
)
from wardhouse.schema import ENCOUNTERS, PATIENTS
from wardhouse.sources.extract import open_extract, read_updates
from wardhouse.sources.scratch import materialize, create_scratch_folder
from wardhouse.star.rows import get_distinct_patient_ids
from wardhouse.star.updates import apply_updates

BACKTEST_CUTOFFS = (date(2019, 1, 1), date(2022, 1, 1))


def patient_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the total cost, visit count and age for each patient record."""
    return extract_features(open_extract(spark, data_dir), as_of).select(
        "patient_id", *FEATURES
    )


def risk_labels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return the features with the deterministic mock label used for training by default."""
    return with_mock_label(patient_features(spark, data_dir, as_of), seed)


def scaled_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit and save a scaler, then use it to standardize the features to z-scores."""
    features = materialize(patient_features(spark, data_dir, as_of))
    store = ModelStore(spark, create_scratch_folder(spark, "scaler"))
    store.save_scaler(Scaler.fit(features, FEATURES))
    scaler = store.load_scaler()
    scaled = features.select(
        "patient_id", *(zero_if_negligible(scaler.scaled(f)) for f in FEATURES)
    )
    return scaled.toDF("patient_id", "scaled_cost", "scaled_count", "scaled_age")


def train_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Train the model on the mock label, save it and return the saved terms."""
    model = train_on_mock_label(patient_features(spark, data_dir, as_of), seed)
    return _save_model(spark, model).terms()


def risk_score_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return each patient's risk score with per-feature contributions and the top contributor."""
    features = materialize(patient_features(spark, data_dir, as_of))
    return explain_scores(features, train_on_mock_label(features, seed))


def score_later_batch(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Apply the updates and score the result with a saved model trained on the full extract."""
    store = _save_model(
        spark, train_on_mock_label(patient_features(spark, data_dir, as_of), seed)
    )
    scored = with_scores(_build_updated_features(spark, data_dir, as_of), store.load())
    return scored.select("patient_id", *FEATURES, "risk_score")


def feature_drift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Measure each feature's drift between the training data and the updated data."""
    training_df = patient_features(spark, data_dir, as_of)
    return evaluation.compute_feature_drift(
        training_df, _build_updated_features(spark, data_dir, as_of)
    )


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's inpatient stay count, observed 30-day readmission count and label."""
    extract = open_extract(spark, data_dir)
    return with_readmission_label(
        get_distinct_patient_ids(extract.patients), extract.encounters
    )


def train_readmission_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train the model on observed readmissions, save it and score the training set."""
    model, labelled_df = train_on_readmissions(open_extract(spark, data_dir), as_of)
    scored = with_scores(labelled_df, _save_model(spark, model).load())
    return scored.select("patient_id", "label", "risk_score")


def risk_model_cross_validation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return the AUC and Brier score on held-out patients from five-fold cross-validation."""
    return evaluation.cross_validate(risk_labels(spark, data_dir, as_of, seed)).select(
        "fold",
        col("cases").alias("test_rows"),
        col("positives").alias("positive_rows"),
        "auc",
        "brier",
    )


def readmission_model_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    horizon_years: int = 3,
) -> DataFrame:
    """Backtest the readmission model by training at the first cutoff and evaluating at each one."""
    return evaluation.backtest(open_extract(spark, data_dir), cutoffs, horizon_years)


def risk_strata(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return predicted risk and the observed readmission rate per decile of ascending risk."""
    extract = open_extract(spark, data_dir)
    scored = train_and_score_patients(extract, as_of, seed).select(
        "patient_id", "log_odds"
    )
    labelled_df = with_readmission_label(scored, extract.encounters)
    deciles = evaluation.stratify_by_risk(labelled_df, scored.count())
    return deciles.withColumnRenamed("risk_group", "decile")


def risk_score_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    seed: int = LABEL_SEED,
    num_years: int = 10,
) -> DataFrame:
    """Return point-in-time patient risk scores for January 1 of each of the last `num_years` years."""
    model = train_on_mock_label(patient_features(spark, data_dir, as_of), seed)
    as_of_dates = [
        date(as_of.year - offset, 1, 1) for offset in reversed(range(num_years))
    ]
    return with_scores(
        build_point_in_time_features(open_extract(spark, data_dir), as_of_dates), model
    ).drop("log_odds")


def _build_updated_features(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    extract = open_extract(spark, data_dir)
    patients, visits = (
        apply_updates(extract[feed], read_updates(spark, data_dir, feed), feed)
        for feed in (PATIENTS, ENCOUNTERS)
    )
    return with_features(
        materialize(patients.select("patient_id", "birth_date")), visits, as_of
    )


def _save_model(spark: SparkSession, model: LogisticModel) -> ModelStore:
    store = ModelStore(spark, create_scratch_folder(spark, "model"))
    store.save(model)
    return store
