"""Audits for data quality issues that do not fail a load but cause silent data loss."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardhouse.errors import QualityGateError
from wardhouse.functions.text import distinct_sketch
from wardhouse.functions.times import day
from wardhouse.operators.frames import (
    column_summaries,
    alias_columns,
    summary_rows,
    union_all,
)
from wardhouse.operators.joins import skew_join
from wardhouse.schema import CONDITIONS, ENCOUNTERS, FEEDS, OBSERVATIONS, PATIENTS, Feed
from wardhouse.sources.extract import Extract
from wardhouse.sources.scratch import materialize
from wardhouse.star.rows import transform_feed

TIME_COLUMNS = {
    PATIENTS: ("birthdate",),
    ENCOUNTERS: ("start_time", "stop_time"),
    CONDITIONS: ("start_date",),
    OBSERVATIONS: ("obs_time",),
}


def build_date_parsing_report(extract: Extract) -> DataFrame:
    """Report null, parseable and unparseable counts and the parsed date range per time column."""

    def build_column_metrics(feed: Feed, column: str) -> list[Column]:
        parsed_column = f"{column}_day"
        unparseable_count = count(column) - count(parsed_column)
        return alias_columns(
            feed=lit(feed.name),
            column_name=lit(column),
            null_rows=count("*") - count(column),
            readable_rows=count(parsed_column),
            unreadable_rows=unparseable_count,
            first_day=F.min(parsed_column),
            last_day=F.max(parsed_column),
            strict_ok=unparseable_count == 0,
        )

    return union_all(
        summary_rows(
            extract[feed].withColumns(
                {f"{column}_day": day(column) for column in columns}
            ),
            (build_column_metrics(feed, column) for column in columns),
        )
        for feed, columns in TIME_COLUMNS.items()
    )


def require_parseable_dates(extract: Extract) -> None:
    """Raise `QualityGateError` listing any time columns that contain unparseable values."""
    if (
        failures := build_date_parsing_report(extract)
        .filter(~col("strict_ok"))
        .collect()
    ):
        details = (
            f"{row.feed}.{row.column_name} ({row.unreadable_rows} rows)"
            for row in failures
        )
        raise QualityGateError(f"Unreadable times in {', '.join(details)}")


def summarize_dropped_values(observations: DataFrame) -> DataFrame:
    """Summarize non-null values that are loaded as neither numeric nor text, by code and reason."""
    value = col("obs_value")
    is_dropped = (
        value.isNotNull() & col("numeric_value").isNull() & col("text_value").isNull()
    )
    reason = when(col("obs_type") == "numeric", "unreadable_number").otherwise(
        "other_type"
    )
    # min() on a string forces a sort aggregate, so reduce its input with a hash aggregate first.
    return (
        transform_feed(observations, OBSERVATIONS, "code", "obs_value", "obs_type")
        .groupBy(
            "code",
            *alias_columns(
                reason=when(is_dropped, reason), lost=when(is_dropped, value)
            ),
        )
        .count()
        .groupBy("code", "reason")
        .agg(*alias_columns(lost_rows=F.sum("count"), least_value=F.min("lost")))
        .withColumn(
            "lost_share",
            col("lost_rows") / F.sum("lost_rows").over(Window.partitionBy("code")),
        )
        .filter(col("reason").isNotNull())
    )


def find_patient_mismatches(extract: Extract) -> DataFrame:
    """Find diagnoses and observations whose patient matches no patient on the referenced visit.

    Each foreign key is valid on its own, so referential integrity checks miss these rows.
    """
    key_columns = ["encounter_id", "patient_id"]
    feed = col("feed")

    def select_keys(source: Feed, visit_column: str) -> DataFrame:
        df = extract[source].select(lit(source.name), visit_column, "patient")
        return df.toDF("feed", *key_columns).dropna()

    visits = select_keys(ENCOUNTERS, "id")
    fact_feeds = (CONDITIONS, OBSERVATIONS)
    counts = (
        struct(
            *alias_columns(feed=lit(fact.name), row_count=count_if(feed == fact.name))
        )
        for fact in fact_feeds
    )
    unmatched = materialize(
        union_all([visits, *(select_keys(fact, "encounter") for fact in fact_feeds)])
        .groupBy(*key_columns)
        .agg(
            *alias_columns(
                is_visit=bool_or(feed == ENCOUNTERS.name), counts=array(*counts)
            )
        )
        .filter(~col("is_visit"))
        .select(*key_columns, inline("counts"))
        .filter(col("row_count") > 0)
    )
    visit_patients = (
        skew_join(
            visits,
            unmatched.select("encounter_id").distinct(),
            "encounter_id",
            "left_semi",
        )
        .groupBy("encounter_id")
        .agg(F.min("patient_id").alias("visit_patient_id"))
    )
    mismatches = skew_join(unmatched, visit_patients, "encounter_id", "inner")
    return mismatches.select("feed", *key_columns, "visit_patient_id", "row_count")


def count_facts_outside_lifespan(extract: Extract) -> DataFrame:
    """Count rows and patients per feed with facts dated before birth or after death.

    Ids with multiple patient records use the widest lifespan: the earliest birth date, and the
    latest death date only if every record has one.
    """
    death_date = day("deathdate")
    lifespans = extract.patients.groupBy(col("id").alias("patient")).agg(
        F.min(day("birthdate")).alias("born"),
        when(count(death_date) == count("*"), F.max(death_date)).alias("died"),
    )
    fact_dates = union_all(
        extract[feed].select(
            "patient", *alias_columns(feed=lit(feed.name), day=day(columns[0]))
        )
        for feed, columns in TIME_COLUMNS.items()
        if feed is not PATIENTS
    )
    is_before_birth = col("day") < col("born")
    is_after_death = col("day") > col("died")
    problem = when(is_before_birth, "before_birth").otherwise("after_death")
    return (
        fact_dates.groupBy("feed", "patient", "day")
        .count()
        .join(lifespans, "patient")
        .filter(is_before_birth | is_after_death)
        .groupBy("feed", problem.alias("problem"))
        .agg(
            *alias_columns(row_count=F.sum("count"), patients=count_distinct("patient"))
        )
    )


def profile_feeds(extract: Extract) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count of each raw column.

    HyperLogLog sketches allow a single pass per feed without shuffling the values.
    """
    return _summarize_raw_columns(
        extract,
        lambda column: alias_columns(
            max_length=F.max(length(column)),
            distinct_values=hll_sketch_estimate(distinct_sketch(column)),
        ),
    )


def compute_control_totals(extract: Extract) -> DataFrame:
    """Count rows, nulls and characters per raw column to reconcile an extract with its source."""
    return _summarize_raw_columns(
        extract,
        lambda column: alias_columns(total_length=zeroifnull(F.sum(length(column)))),
    )


def _summarize_raw_columns(
    extract: Extract, build_metrics: Callable[[str], list[Column]]
) -> DataFrame:
    return union_all(
        column_summaries(extract[feed], build_metrics).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    )
