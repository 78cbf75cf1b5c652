"""Inpatient stays and 30-day readmission detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, when

from wardhouse.functions.times import SECONDS_PER_DAY, to_epoch_seconds
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.operators.joins import (
    hot_key_condition,
    materialize_unless_broadcastable,
)
from wardhouse.operators.running import min_before

READMISSION_WINDOW_SECONDS = 30 * SECONDS_PER_DAY
STAY_KEY_COLUMNS = ("patient_id", "admitted", "discharged")


def get_stay_rows(encounters: DataFrame) -> DataFrame:
    """Select `STAY_KEY_COLUMNS` and the provider ID from raw inpatient encounters.

    Rows without a patient or a parseable start time are dropped. Times are in epoch seconds, and
    `discharged` is null for open stays.
    """
    is_stay = (col("encounterclass") == "inpatient") & col("patient").isNotNull()
    stays = encounters.filter(is_stay).select(
        *alias_columns(
            patient_id=col("patient"),
            admitted=to_epoch_seconds("start_time"),
            discharged=to_epoch_seconds("stop_time"),
            provider_id=col("provider"),
        )
    )
    return drop_null_rows(stays, "admitted")


def get_distinct_stays(encounters: DataFrame) -> DataFrame:
    """Deduplicate stays, such as those billed twice, keeping the minimum provider ID."""
    return (
        get_stay_rows(encounters)
        .groupBy(*STAY_KEY_COLUMNS)
        .agg(F.min("provider_id").alias("provider_id"))
    )


def with_readmission(stays: DataFrame) -> DataFrame:
    """Add `readmitted`: the patient's next admission time, if it is 0 to 30 days after discharge.

    Only the immediately following stay is considered, and an overlapping stay does not qualify.
    """
    admitted = col("admitted")
    discharged = col("discharged")
    descending_order = [admitted.desc(), discharged.desc_nulls_first()]
    descending_day_bucket = -floor(admitted / SECONDS_PER_DAY)
    stays = materialize_unless_broadcastable(stays)
    partition_cols = ["patient_id"]
    is_hot_key = hot_key_condition(stays, partition_cols)
    next_admission = lag(admitted).over(
        Window.partitionBy(*partition_cols).orderBy(*descending_order)
    )
    # Bucketing stays by day is only worth the overhead for hot keys.
    hot_stays = min_before(
        stays.filter(is_hot_key),
        "next",
        "admitted",
        partition_cols,
        descending_day_bucket,
        descending_order,
    )
    with_next_admission = (
        stays.filter(~is_hot_key)
        .withColumn("next", next_admission)
        .unionByName(hot_stays)
    )
    is_readmission = (col("next") - discharged).between(0, READMISSION_WINDOW_SECONDS)
    return with_next_admission.withColumn(
        "readmitted", when(is_readmission, col("next"))
    ).drop("next")


def count_readmissions(encounters: DataFrame) -> DataFrame:
    """Count stays and readmissions for each patient with at least one stay."""
    stays = with_readmission(get_distinct_stays(encounters).select(*STAY_KEY_COLUMNS))
    return stays.groupBy("patient_id").agg(
        *alias_columns(stays=count("*"), readmissions=count("readmitted"))
    )
