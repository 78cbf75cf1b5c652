"""Visit reports by the patient's residence as of the visit date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    make_date,
    sort_array,
    struct,
    zeroifnull,
)

from wardhouse.functions.numbers import cost_sum
from wardhouse.functions.times import date_to_key, year_from_date_key
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable


def aggregate_monthly_visits_by_residence(
    visits: DataFrame, patient_history: DataFrame
) -> DataFrame:
    """Aggregate visits, distinct patients and cost by month and residence as of the visit date.

    `moved_visits` counts visits by patients who have since moved. Visits by patients who were not
    yet registered have `registered` set to false and a null residence. The history is collected into
    one row per patient (at most one version per daily extract), so the join does not fan out.
    """
    valid_from_key = zeroifnull(date_to_key(col("valid_from"))).alias("since")
    versions = collect_list(
        struct(valid_from_key, struct("state", "city").alias("home"))
    )
    sorted_versions = sort_array(versions, asc=False).alias("latest_first")
    residence_history = patient_history.groupBy("patient_id").agg(sorted_versions)

    def starts_on_or_before_visit(version: Column) -> Column:
        return version["since"] <= col("start_date_id")

    residence_at_visit = get(F.filter("latest_first", starts_on_or_before_visit), 0)[
        "home"
    ]
    current_residence = get("latest_first", 0)["home"]
    month = (col("start_date_id") / 100).cast("int") % 100
    visit_costs = materialize_unless_broadcastable(
        visits.select("patient_id", "start_date_id", "total_cost")
    )
    return (
        skew_join(
            visit_costs,
            materialize_unless_broadcastable(residence_history),
            "patient_id",
        )
        .withColumn("home", residence_at_visit)
        .groupBy(
            *alias_columns(
                month_start=make_date(
                    year_from_date_key("start_date_id"), month, lit(1)
                ),
                registered=col("home").isNotNull(),
                state=col("home.state"),
                city=col("home.city"),
            )
        )
        .agg(
            *alias_columns(
                visits=count("*"),
                patients=count_distinct("patient_id"),
                total_cost=cost_sum("total_cost"),
                moved_visits=count_if(col("home") != current_residence),
            )
        )
    )
