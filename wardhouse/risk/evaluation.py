"""Risk model evaluation: cross-validation, backtesting, risk stratification and feature drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullifzero,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse.errors import TrainingError
from wardhouse.functions.numbers import deviation, logistic, zero_if_negligible
from wardhouse.functions.text import draw
from wardhouse.functions.times import to_utc_date
from wardhouse.operators.frames import alias_columns, create_small_df, summary_rows
from wardhouse.operators.logistic import LogisticModel, fit_models
from wardhouse.operators.running import sum_before_in_order
from wardhouse.risk.features import FEATURES, build_point_in_time_features
from wardhouse.risk.readmissions import (
    STAY_KEY_COLUMNS,
    get_distinct_stays,
    with_readmission,
)
from wardhouse.sources.extract import Extract
from wardhouse.sources.scratch import materialize


def evaluate_predictions(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute counts, mean risk, Brier score and exact AUC per group from `label` and `log_odds`.

    The AUC uses the cumulative count of negatives below each score, avoiding pairwise comparisons.
    Groups with null log-odds get counts only.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = predictions.groupBy(group_col, "log_odds").agg(
        *alias_columns(positives=F.sum("label"), negatives=F.sum(1 - col("label")))
    )
    ranked = sum_before_in_order(
        counts_by_score, "negatives_below", "negatives", [group_col], ["log_odds"]
    )
    risk = logistic(col("log_odds"))
    row_count = F.sum(positives + negatives)
    concordant_pairs = when(
        risk.isNotNull(), positives * (col("negatives_below") + negatives / 2)
    )
    return ranked.groupBy(group_col).agg(
        *alias_columns(
            cases=row_count,
            positives=F.sum(positives),
            mean_risk=F.sum((positives + negatives) * risk) / row_count,
            brier=F.sum(positives * (1 - risk) ** 2 + negatives * risk**2) / row_count,
            auc=try_divide(
                F.sum(concordant_pairs),
                F.sum(positives).cast("double") * F.sum(negatives),
            ),
        )
    )


def cross_validate(labelled_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return `evaluate_predictions` metrics per held-out fold.

    Folds are assigned by patient ID, so no patient appears in both the training and test sets.
    """
    fold = (draw("fold", "patient_id") % num_folds).cast("int").alias("fold")
    labelled_df = materialize(labelled_df.select(fold, "label", *FEATURES))
    held_out = explode(sequence(lit(0), lit(num_folds - 1)))
    training_df = labelled_df.withColumn("held_out", held_out).filter(
        col("held_out") != col("fold")
    )
    models = fit_models(training_df, FEATURES, "label", "held_out")
    fold_log_odds = (
        when(col("fold") == i, _log_odds(models.get(i))) for i in range(num_folds)
    )
    return evaluate_predictions(
        labelled_df.withColumn("log_odds", coalesce(*fold_log_odds)), "fold"
    )


def backtest(
    extract: Extract, cutoffs: Sequence[date], horizon_years: int
) -> DataFrame:
    """Train at the first cutoff and return `evaluate_predictions` metrics for every cutoff.

    Features use only visits before the cutoff. The label is a readmission following a stay that
    ends within `horizon_years` after the cutoff.
    """
    cutoff = col("cutoff")
    discharge_day = to_utc_date(col("discharged"))
    outcomes = (
        with_readmission(
            get_distinct_stays(extract.encounters).select(*STAY_KEY_COLUMNS)
        )
        .filter(col("readmitted").isNotNull())
        .withColumn("cutoff", explode(array(*map(lit, cutoffs))))
        .filter(
            (discharge_day >= cutoff)
            & (discharge_day < add_months(cutoff, 12 * horizon_years))
        )
        .select("patient_id", "cutoff", lit(1).alias("label"))
        .distinct()
    )
    labelled_df = materialize(
        build_point_in_time_features(extract, cutoffs)
        .withColumnRenamed("as_of_day", "cutoff")
        .join(outcomes, ["patient_id", "cutoff"], "left")
        .select("cutoff", zeroifnull("label").alias("label"), *FEATURES)
    )
    training_df = labelled_df.filter(cutoff == cutoffs[0]).withColumn("model", lit(0))
    model = fit_models(training_df, FEATURES, "label", "model").get(0)
    metrics = evaluate_predictions(
        labelled_df.withColumn("log_odds", _log_odds(model)), "cutoff"
    )
    cutoffs_df = create_small_df(extract.spark, zip(cutoffs), "cutoff date")
    return cutoffs_df.join(metrics, "cutoff", "left").fillna(0, ["cases", "positives"])


def stratify_by_risk(scored: DataFrame, row_count: int, groups: int = 10) -> DataFrame:
    """Summarize `row_count` scored, labelled rows in equal-sized buckets of ascending risk.

    Ties are broken by patient ID. Duplicate rows occupy consecutive positions and may span several
    buckets.
    """
    duplicate_counts = scored.groupBy("log_odds", "patient_id").agg(
        *alias_columns(length=count("*"), label=F.max("label"))
    )
    with_offsets = sum_before_in_order(
        duplicate_counts, "first", "length", [], ["log_odds", "patient_id"]
    )
    start = col("first")
    end = col("first") + col("length")

    def get_bucket(position: Column) -> Column:
        return call_function("div", position * groups, lit(row_count)) + 1

    def get_bucket_end(bucket: Column) -> Column:
        return call_function("div", bucket * row_count + (groups - 1), lit(groups))

    bucket = col("risk_group")
    num_rows = col("rows")
    risk = logistic(col("log_odds"))
    mean_risk = F.sum(num_rows * risk) / F.sum(num_rows)
    return (
        with_offsets.withColumn(
            "risk_group", explode(sequence(get_bucket(start), get_bucket(end - 1)))
        )
        .withColumn(
            "rows",
            least(end, get_bucket_end(bucket))
            - greatest(start, get_bucket_end(bucket - 1)),
        )
        .groupBy(bucket.cast("int").alias("risk_group"))
        .agg(
            *alias_columns(
                patient_rows=F.sum(num_rows),
                min_risk=F.min(risk),
                mean_risk=greatest(F.min(risk), least(F.max(risk), mean_risk)),
                max_risk=F.max(risk),
                readmitted_share=F.sum(num_rows * col("label")) / F.sum(num_rows),
            )
        )
    )


def compute_feature_drift(training_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute each feature's mean shift from training to batch, in training standard deviations."""

    def compute_stats(df: DataFrame, prefix: str) -> DataFrame:
        row_exprs = (
            [
                lit(feature).alias("feature"),
                avg(feature).alias(f"{prefix}_mean"),
                deviation(feature).alias(f"{prefix}_deviation"),
            ]
            for feature in FEATURES
        )
        return summary_rows(df, row_exprs)

    scale = coalesce(nullifzero("training_deviation"), lit(1.0))
    shift = (col("batch_mean") - col("training_mean")) / scale
    feature_stats = compute_stats(training_df, "training").join(
        compute_stats(batch_df, "batch"), "feature"
    )
    return feature_stats.withColumn("mean_shift", zero_if_negligible(shift))


def _log_odds(model: LogisticModel | TrainingError | None) -> Column:
    return (
        model.log_odds()
        if isinstance(model, LogisticModel)
        else lit(None).cast("double")
    )
