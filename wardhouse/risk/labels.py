"""Training labels: a mock outcome for demos, or observed readmissions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardhouse.functions.numbers import logistic
from wardhouse.functions.text import HASH_RANGE, draw
from wardhouse.operators.joins import skew_join
from wardhouse.risk.readmissions import count_readmissions

# Logistic coefficients and intercept for the mock outcome, applied to unscaled features.
MOCK_WEIGHTS = {"age": 0.05, "encounter_count": 0.1, "total_cost": 0.0001}
MOCK_INTERCEPT = -5.0


def with_mock_label(features: DataFrame, seed: int) -> DataFrame:
    """Add a `propensity` that increases with the features and a `label` sampled with that probability.

    Sampling depends only on the seed and patient ID, so it is deterministic across runs. A model
    trained on this label only exercises the warehouse and has no clinical meaning.
    """
    terms = (col(feature) * weight for feature, weight in MOCK_WEIGHTS.items())
    uniform = (draw(seed, "patient_id") + 0.5) / HASH_RANGE
    with_propensity = features.withColumn(
        "propensity", logistic(sum(terms) + MOCK_INTERCEPT)
    )
    return with_propensity.withColumn(
        "label", (uniform < col("propensity")).cast("int")
    )


def with_readmission_label(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add `stays` and `readmissions` counts, and a `label` of 1 for patients with any readmission."""
    with_counts = skew_join(patients, count_readmissions(encounters), "patient_id")
    filled = with_counts.fillna(0, ["stays", "readmissions"])
    return filled.withColumn("label", (col("readmissions") > 0).cast("int"))
