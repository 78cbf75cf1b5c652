"""Reports on visits and their cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    when,
)

from wardhouse.functions.numbers import cost_sum
from wardhouse.functions.times import to_epoch_seconds
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.operators.joins import skew_join
from wardhouse.schema import ENCOUNTERS
from wardhouse.star.events import get_visits_with_year
from wardhouse.star.rows import transform_feed

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def enrich_visits(encounters: DataFrame, scored_patients: DataFrame) -> DataFrame:
    """Build the visit fact table with each visit's duration and the patient's maximum risk score."""
    with_duration = encounters.withColumn(
        "duration_seconds",
        to_epoch_seconds("stop_time") - to_epoch_seconds("start_time"),
    )
    scores = scored_patients.groupBy("patient_id").agg(
        F.max("risk_score").alias("risk_score")
    )
    return skew_join(
        transform_feed(with_duration, ENCOUNTERS, "duration_seconds"),
        scores,
        "patient_id",
    )


def compute_calendar_rollup(visits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up visits and cost by month, quarter, year and grand total for dates in `calendar`."""
    grains = array(*map(lit, ("month", "quarter", "year", "total")))
    return (
        visits.groupBy(col("start_date_id").alias("date_id"))
        .agg(*alias_columns(visits=count("*"), total_cost=cost_sum("total_cost")))
        .join(calendar, "date_id")
        .rollup("year", "quarter", "month")
        .agg(
            *alias_columns(
                grain=grains[bit_count(grouping_id())],
                visits=F.sum("visits"),
                weekend_visits=F.sum(
                    when(col("is_weekend"), col("visits")).otherwise(0)
                ),
                total_cost=cost_sum("total_cost"),
            )
        )
        .select(
            "grain",
            "year",
            "quarter",
            "month",
            "visits",
            "weekend_visits",
            "total_cost",
        )
    )


def get_top_reasons_by_cost(
    encounters: DataFrame, codes: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` visit reasons by total cost, per year and encounter class."""
    group_cols = ["visit_year", "encounter_class"]
    cost_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_cost"), "reason_code"
    )
    return (
        get_visits_with_year(encounters)
        .filter(col("reason_code").isNotNull())
        .groupBy(*group_cols, "reason_code")
        .agg(*alias_columns(visits=count("*"), total_cost=cost_sum("total_cost")))
        .withColumn("cost_rank", row_number().over(cost_window))
        .filter(col("cost_rank") <= top_n)
        .join(codes.withColumnRenamed("code", "reason_code"), "reason_code", "left")
        .select(
            *group_cols,
            "reason_code",
            "description",
            "visits",
            "total_cost",
            "cost_rank",
        )
    )


def estimate_cost_quantiles(encounters: DataFrame) -> DataFrame:
    """Estimate visit cost quantiles per year and encounter class using bounded-size sketches."""
    group_cols = ["visit_year", "encounter_class"]
    estimates = percentile_approx(
        "total_cost", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES))
    return (
        drop_null_rows(get_visits_with_year(encounters), "total_cost")
        .groupBy(*group_cols)
        .agg(*alias_columns(visits=count("*"), estimates=estimates))
        .select(*group_cols, "visits", *quantiles)
    )
