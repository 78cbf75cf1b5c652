"""Reports on providers and their organizations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, year, zeroifnull

from wardhouse.functions.numbers import COST_SUM_TYPE, cost_sum
from wardhouse.functions.times import to_utc_date
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable


def compute_workload(providers: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute visits, patients and cost per provider, ranked by visit count within each specialty."""
    totals = visits.groupBy("provider_id").agg(
        count("*").alias("visits"),
        count_distinct("patient_id").alias("patients"),
        cost_sum("total_cost").alias("total_cost"),
    )
    workloads = materialize_unless_broadcastable(
        _deduplicate_providers(providers)
        .join(totals, "provider_id", "left")
        .fillna(0, ["visits", "patients"])
        .withColumn("total_cost", zeroifnull("total_cost").cast(COST_SUM_TYPE))
    )
    # Rank distinct visit counts instead of providers to keep window partitions small for large
    # specialties: n distinct counts require at least n * (n - 1) / 2 visits.
    rank_keys = ["specialty", "visits"]
    tie_count = col("count")
    higher_count = (
        F.sum(tie_count).over(Window.partitionBy("specialty").orderBy(desc("visits")))
        - tie_count
    )
    rank = (higher_count + 1).cast("int").alias("specialty_rank")
    ranks = workloads.groupBy(*rank_keys).count().select(*rank_keys, rank)
    return skew_join(workloads, ranks, rank_keys, nulls_match=True)


def compute_readmission_rates_by_organization(
    providers: DataFrame, stays: DataFrame
) -> DataFrame:
    """Compute the readmission rate per provider organization and UTC discharge year.

    `stays` must include the `readmitted` column. Readmissions to any organization are counted.
    """
    count_cols = ("discharges", "readmissions")
    return (
        stays.filter(col("discharged").isNotNull())
        .groupBy(
            "provider_id", year(to_utc_date(col("discharged"))).alias("discharge_year")
        )
        .agg(*alias_columns(discharges=count("*"), readmissions=count("readmitted")))
        .join(_deduplicate_providers(providers), "provider_id", "left")
        .groupBy("organization_id", "discharge_year")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in count_cols))
        .withColumn("readmission_rate", col("readmissions") / col("discharges"))
    )


def _deduplicate_providers(providers: DataFrame) -> DataFrame:
    """Deduplicate providers by ID, taking the minimum specialty and organization ID."""
    return (
        providers.filter(col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            *alias_columns(
                specialty=F.min("specialty"), organization_id=F.min("organization_id")
            )
        )
    )
