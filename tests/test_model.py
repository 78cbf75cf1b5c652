import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, lit

from tests.support import assert_rows_equal, make_extract, rows
from wardhouse.defaults import AS_OF
from wardhouse.errors import MissingInputError, TrainingError
from wardhouse.operators.frames import create_small_df
from wardhouse.operators.logistic import LogisticModel, fit_model, fit_models
from wardhouse.risk.evaluation import evaluate_predictions, stratify_by_risk
from wardhouse.risk.features import FEATURES, extract_features
from wardhouse.risk.model import ModelStore, train_on_mock_label
from wardhouse.schema import PATIENTS


def make_cases(shape):
    rng = np.random.default_rng(3)
    features = rng.normal([5000, 8, 50], [3000, 4, 20], size=(400, 3))
    labels = rng.random(400) < 1 / (1 + np.exp(2 - features @ [0.0002, 0.05, 0.01]))
    if shape == "separable":
        labels = features[:, 2] > 60
    elif shape == "one giant":
        features[0], labels = [1e9, 1e6, 40], np.arange(400) < 2
    elif shape == "constant and collinear":
        features[:, 1], features[:, 2] = features[:, 0] / 100, 0.1
    return features, labels.astype(int)


def make_training_df(spark, features, labels):
    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int"
    return create_small_df(spark, zip(*features.T.tolist(), labels.tolist()), schema)


@pytest.mark.parametrize(
    "shape", ["ordinary", "separable", "one giant", "constant and collinear"]
)
def test_fit_converges_to_zero_gradient(spark, shape):
    features, labels = make_cases(shape)
    model = fit_model(make_training_df(spark, features, labels), FEATURES, "label")

    stddevs = np.where(np.ptp(features, axis=0) == 0, 1, features.std(axis=0))
    assert list(model.scaler.deviations.values()) == pytest.approx(stddevs, rel=1e-12)
    scaled = (features - features.mean(axis=0)) / stddevs
    weights = np.array(list(model.weights.values()))
    residuals = 1 / (1 + np.exp(-scaled @ weights - model.intercept)) - labels
    assert [residuals.sum(), *(scaled.T @ residuals + weights)] == pytest.approx(
        [0] * 4, abs=1e-9
    )


def test_fit_matches_mllib(spark):
    training_df = make_training_df(spark, *make_cases("ordinary"))
    model = fit_model(training_df, FEATURES, "label")
    vector = array_to_vector(array(*map(model.scaler.scaled, FEATURES)))
    estimator = LogisticRegression(regParam=1 / 400, standardization=False, tol=1e-12)
    mllib_model = estimator.fit(training_df.withColumn("features", vector))
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


def test_fit_failure_in_one_group_does_not_affect_other_groups(spark):
    training_df = make_training_df(spark, *make_cases("ordinary"))
    positives_df = training_df.filter("label = 1").withColumn("model", lit(1))
    grouped_df = training_df.withColumn("model", lit(0)).unionByName(positives_df)
    results = fit_models(grouped_df, FEATURES, "label", "model")
    assert isinstance(results[0], LogisticModel)
    assert "same label" in str(results[1])


def test_training_needs_at_least_one_birth_date(spark):
    features = extract_features(
        make_extract(spark, {PATIENTS: [{"id": "a"}, {"id": "b"}]}), AS_OF
    )
    with pytest.raises(TrainingError, match="age is null in 2 rows"):
        train_on_mock_label(features, seed=1)


def test_model_store_round_trips_and_overwrites_previous_save(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="No model"):
        store.load()
    model = fit_model(
        make_training_df(spark, *make_cases("ordinary")), FEATURES, "label"
    )

    store.save_scaler(model.scaler)
    assert store.load_scaler() == model.scaler
    with pytest.raises(MissingInputError, match="but no model"):
        store.load()

    store.save(model)
    assert ModelStore(spark, str(tmp_path)).load() == model


def test_auc_matches_pairwise_computation(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 300)
    log_odds = np.round(rng.normal(labels, 1), 1)
    records = [(0, *sample) for sample in zip(labels.tolist(), log_odds.tolist())]
    records += [(1, 1, 0.5), (2, 0, None), (2, 1, None)]
    predictions = create_small_df(
        spark, records, "fold int, label int, log_odds double"
    )

    score_diffs = log_odds[labels == 1, None] - log_odds[None, labels == 0]
    expected = [
        (0, float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))),
        (1, None),
        (2, None),
    ]
    assert_rows_equal(
        evaluate_predictions(predictions, "fold").select("fold", "auc"), expected
    )


def test_duplicate_rows_span_multiple_risk_groups(spark):
    records = [("low", -1.0, 0)] + [("copy", 0.0, 1)] * 9 + [(None, 0.0, 0)]
    scored_df = create_small_df(
        spark, records, "patient_id string, log_odds double, label int"
    )
    groups = stratify_by_risk(scored_df, len(records), groups=4)
    assert rows(groups.select("risk_group", "patient_rows", "readmitted_share")) == [
        (1, 3, 1 / 3),
        (2, 3, 1.0),
        (3, 3, 1.0),
        (4, 2, 1.0),
    ]
