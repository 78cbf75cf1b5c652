"""Training, saving, loading and applying the risk model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, when

from wardhouse.errors import MissingInputError
from wardhouse.functions.numbers import zero_if_negligible
from wardhouse.operators.frames import create_small_df
from wardhouse.operators.logistic import LogisticModel, Scaler, fit_model
from wardhouse.risk.features import FEATURES, extract_features
from wardhouse.risk.labels import with_mock_label, with_readmission_label
from wardhouse.sources.extract import Extract
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import SnapshotTable

_INTERCEPT = "intercept"
_TERMS_SCHEMA = (
    "term string, weight double, mean double, deviation double, "
    "training_rows bigint, positive_rows bigint"
)


class ModelStore:
    """Persists one scaler and model as a small table that can also be queried with SQL."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(spark, folder, _TERMS_SCHEMA)

    def save(self, model: LogisticModel) -> None:
        """Overwrite the saved scaler and model in a single write."""
        scaler = model.scaler
        counts = (model.training_rows, model.positive_rows)
        terms = [
            (
                feature,
                weight,
                scaler.means[feature],
                scaler.deviations[feature],
                *counts,
            )
            for feature, weight in model.weights.items()
        ]
        self._replace([*terms, (_INTERCEPT, model.intercept, None, None, *counts)])

    def save_scaler(self, scaler: Scaler) -> None:
        """Save a scaler without a trained model."""
        means, stddevs = scaler.means, scaler.deviations
        self._replace(
            [(name, None, means[name], stddevs[name], None, None) for name in means]
        )

    def terms(self) -> DataFrame:
        """Return the saved model terms: one row per feature and one for the intercept."""
        return self._table.read()

    def load(self) -> LogisticModel:
        terms = self._load_terms()
        if _INTERCEPT not in terms:
            raise MissingInputError(
                f"{self._table.versions.root} holds a scaler but no model"
            )
        intercept = terms[_INTERCEPT]
        weights = {feature: terms[feature].weight for feature in FEATURES}
        return LogisticModel(
            _build_scaler(terms),
            weights,
            intercept.weight,
            intercept.training_rows,
            intercept.positive_rows,
        )

    def load_scaler(self) -> Scaler:
        return _build_scaler(self._load_terms())

    def _replace(self, terms: list[tuple]) -> None:
        self._table.replace(
            create_small_df(self._table.spark, terms, _TERMS_SCHEMA).coalesce(1)
        )

    def _load_terms(self) -> dict:
        if terms := {row.term: row for row in self.terms().collect()}:
            return terms
        raise MissingInputError(
            f"No model has been saved in {self._table.versions.root}"
        )


def train_on_mock_label(features: DataFrame, seed: int) -> LogisticModel:
    return fit_model(with_mock_label(features, seed), FEATURES, "label")


def train_on_readmissions(
    extract: Extract, as_of: date
) -> tuple[LogisticModel, DataFrame]:
    """Train on observed readmissions and return the model and its labelled training data.

    Rows with a null patient ID are excluded.
    """
    features = extract_features(extract, as_of).select("patient_id", *FEATURES)
    valid_features = materialize(features.filter(col("patient_id").isNotNull()))
    labelled_df = materialize(
        with_readmission_label(valid_features, extract.encounters)
    )
    return fit_model(labelled_df, FEATURES, "label"), labelled_df


def with_scores(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Set `risk_score` and add `log_odds`, which distinguishes scores that round to 1."""
    return features.withColumns(
        {"risk_score": model.probability(), "log_odds": model.log_odds()}
    )


def explain_scores(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each row's risk score, per-feature log-odds contributions and top positive contributor.

    `main_factor` is null if no feature increases the risk relative to the average patient.
    """
    effects = {
        feature: zero_if_negligible(model.effect(feature)) for feature in FEATURES
    }
    max_effect = greatest(*effects.values())
    factors = (
        when((effect == max_effect) & (effect > 0), name)
        for name, effect in effects.items()
    )
    return features.select(
        "patient_id",
        model.probability().alias("risk_score"),
        *(effect.alias(f"{feature}_effect") for feature, effect in effects.items()),
        coalesce(*factors).alias("main_factor"),
    )


def train_and_score_patients(extract: Extract, as_of: date, seed: int) -> DataFrame:
    """Return the patient dimension with features, scored by a model trained on the same extract."""
    features = materialize(extract_features(extract, as_of))
    return with_scores(features, train_on_mock_label(features, seed))


def _build_scaler(terms: dict) -> Scaler:
    return Scaler(
        {feature: terms[feature].mean for feature in FEATURES},
        {feature: terms[feature].deviation for feature in FEATURES},
    )
