"""CLI entry point: `python -m wardhouse <command>`, or `spark-submit wardhouse/__main__.py`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import LABEL_SEED
from wardhouse.errors import MissingInputError, WardhouseError
from wardhouse.plans import steps
from wardhouse.plans.daily_refresh import RETRY_DELAY_SECONDS, DailyRefresh
from wardhouse.plans.incremental import apply_updates
from wardhouse.plans.inventory import warehouse_totals
from wardhouse.plans.load import export_warehouse, load_if_governed, load_warehouse
from wardhouse.plans.merges import merge_daily_updates
from wardhouse.plans.patient_merge import merge_duplicate_patients
from wardhouse.quality import gate
from wardhouse.quality.quarantine import Quarantine
from wardhouse.registry.cohorts import CohortRegistries
from wardhouse.registry.members import get_diabetes_codes
from wardhouse.risk.model import ModelStore, train_on_readmissions
from wardhouse.schema import CONDITIONS, ENCOUNTERS, FEEDS, OBSERVATIONS, PATIENTS
from wardhouse.session import get_or_create_session
from wardhouse.sources import files
from wardhouse.sources.database import Database
from wardhouse.sources.extract import (
    UPDATE_TABLES,
    open_extract,
    read_cohort_rules,
    read_updates,
)
from wardhouse.sources.scratch import materialize
from wardhouse.sources.staging import FORMATS, Staging
from wardhouse.sources.versions import Versions
from wardhouse.sources.warehouse import DEFAULT_DATABASE, Warehouse
from wardhouse.streaming.alerts import ReadmissionAlerts
from wardhouse.streaming.batches import arrivals
from wardhouse.streaming.counts import DailyVisits, QualityMonitor
from wardhouse.streaming.loads import ObservationLoad, PatientUpdates
from wardhouse.streaming.patients import RegistryEnrolment, RiskScores

_QUERY_PACKAGES = ("star", "quality", "risk", "registry", "reports", "plans")
STREAMS = (
    "observations",
    "patient-updates",
    "quality-monitor",
    "daily-visits",
    "readmission-alerts",
    "enrolment",
    "risk-scores",
)
_FEEDS_BY_NAME = {feed.file_name.removesuffix(".csv"): feed for feed in FEEDS}
_MAX_DISPLAY_ROWS = 60


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"wardhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh(
    spark,
    raw,
    warehouse,
    as_of,
    seed,
    strict,
    governance,
    export,
    single_line,
    database,
    retry_delay,
) -> None:
    """Run the full daily refresh, or resume an interrupted run."""
    job = DailyRefresh(
        spark,
        raw,
        warehouse,
        as_of,
        seed,
        strict=strict,
        governed=governance,
        export_to=Database.from_settings(spark) if export else None,
        single_line=[_FEEDS_BY_NAME[name] for name in single_line],
        database=database,
        retry_delay=retry_delay,
    )
    _show(warehouse_totals(job.run()))


def update(spark, updates, warehouse, database) -> None:
    """Apply a batch of daily updates to a refreshed warehouse, without a full reload."""
    target = Warehouse(spark, warehouse, database)
    apply_updates(
        target, {feed: read_updates(spark, updates, feed) for feed in UPDATE_TABLES}
    )
    _show(warehouse_totals(target))


def extract_transform(
    spark, raw, staging, staging_format, cover_all_dates, strict_dates, single_line
) -> None:
    """Transform the five feeds into seven staging tables."""
    target = Staging(spark, staging, staging_format)
    steps.stage_delivery(
        raw,
        target,
        cover_all_dates=cover_all_dates,
        strict_dates=strict_dates,
        single_line=[_FEEDS_BY_NAME[name] for name in single_line],
    )
    _show(steps.staging_report(target))


def screen(spark, raw, folder, as_of) -> None:
    """Split the feeds into accepted rows and quarantined rows with a rejection reason."""
    quarantine = Quarantine(spark, folder)
    quarantine.screen(open_extract(spark, raw), as_of)
    _show(quarantine.outcome_counts().orderBy("feed", "outcome"))


def check(spark, source, as_of, governance) -> None:
    """Print the quality report for raw feeds or staging tables, and fail on rule violations."""
    staging = Staging(spark, source)
    if staging.versions.current().number:
        report_df = materialize(gate.staging_gate_report(staging, as_of))
    else:
        build_report = gate.governed_report if governance else gate.quality_report
        report_df = materialize(build_report(open_extract(spark, source), as_of))
    _show(report_df)
    gate.enforce(report_df)


def train(spark, staging, model, as_of, seed) -> None:
    """Train the risk model on the staging tables using the mock label, and save it."""
    model_store = ModelStore(spark, model)
    steps.train_on_staged(Staging(spark, staging), model_store, as_of, seed)
    _show(model_store.terms())


def train_readmissions(spark, raw, model, as_of) -> None:
    """Train the risk model on the observed 30-day readmissions in the feeds, and save it."""
    model_store = ModelStore(spark, model)
    model_store.save(train_on_readmissions(open_extract(spark, raw), as_of)[0])
    _show(model_store.terms())


def score(spark, staging, model, staging_format, as_of) -> None:
    """Score the staged patients with the saved model and overwrite their staging table."""
    steps.score_staged(
        Staging(spark, staging, staging_format), ModelStore(spark, model), as_of
    )


def create_warehouse(spark, warehouse, database) -> None:
    """Drop and recreate the tables and the view, and list unused folders for retention cleanup."""
    target = Warehouse(spark, warehouse, database)
    target.create()
    for path in target.versions.unused_folders(keep=1, older_than=timedelta()):
        print(path)


def load(spark, staging, warehouse, database, governance) -> None:
    """Reload the warehouse from the staging tables that satisfy its constraints."""
    loader = load_if_governed if governance else load_warehouse
    loader(Staging(spark, staging), Warehouse(spark, warehouse, database))


def merge_patients(spark, warehouse, database) -> None:
    """Deduplicate patients and reassign their facts to the surviving record."""
    target = Warehouse(spark, warehouse, database)
    target.as_of = target.published_as_of()
    merge_duplicate_patients(target)


def export(spark, warehouse, database) -> None:
    """Export the warehouse to the relational database at spark.wardhouse.jdbc.url."""
    export_warehouse(
        Warehouse(spark, warehouse, database), Database.from_settings(spark)
    )


def merge(spark, raw, folder) -> None:
    """Merge daily updates into stored patients, visits and totals."""
    merge_daily_updates(spark, raw, folder)


def cohorts(spark, raw, folder) -> None:
    """Publish a registry for each cohort in cohort_rules.parquet."""
    CohortRegistries(spark, folder).publish(
        open_extract(spark, raw), read_cohort_rules(spark, raw)
    )


def stream(spark, job, inbox, folder, interval, as_of, extract, saved_model) -> None:
    """Run a streaming job that updates a table from new files in INBOX/raw_encounters, etc."""

    def read_feed_stream(feed) -> DataFrame:
        return arrivals(spark, f"{inbox}/{feed.name}", feed.schema)

    def read_update_stream(feed) -> DataFrame:
        return arrivals(spark, f"{inbox}/{UPDATE_TABLES[feed]}", feed.update_schema)

    match job:
        case "observations":
            target = ObservationLoad(spark, folder)
            source = read_feed_stream(OBSERVATIONS)
        case "patient-updates":
            target = PatientUpdates(spark, folder)
            source = read_update_stream(PATIENTS)
            if not target.store.table.exists():
                target.store.load(
                    open_extract(spark, _require_option(extract, "--extract")).patients
                )
        case "quality-monitor":
            target = QualityMonitor(spark, folder, as_of)
            source = {feed: read_update_stream(feed) for feed in gate.RULES}
        case "daily-visits":
            target = DailyVisits(spark, folder)
            source = read_feed_stream(ENCOUNTERS)
        case "readmission-alerts":
            target = ReadmissionAlerts(spark, folder)
            source = read_feed_stream(ENCOUNTERS)
        case "enrolment":
            full_extract = open_extract(spark, _require_option(extract, "--extract"))
            target = RegistryEnrolment(
                folder,
                full_extract.patients,
                get_diabetes_codes(full_extract.conditions),
            )
            source = read_feed_stream(CONDITIONS)
        case "risk-scores":
            full_extract = open_extract(spark, _require_option(extract, "--extract"))
            model = ModelStore(
                spark, _require_option(saved_model, "--saved-model")
            ).load()
            target = RiskScores(folder, full_extract.patients, model, as_of)
            source = read_feed_stream(ENCOUNTERS)
    target.start(source, interval).awaitTermination()


def report(spark, query, raw, as_of, seed, output) -> None:
    """Run a named query on the feeds, and print its first rows or write it as Parquet."""
    query_fn = discover_queries()[query]
    options = {"as_of": as_of, "seed": seed}
    query_params = inspect.signature(query_fn).parameters
    result = query_fn(
        spark, raw, **{name: options[name] for name in options if name in query_params}
    )
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def unused_folders(spark, folder, keep, older_than) -> None:
    """List the old data folders of a warehouse or job that are eligible for retention cleanup."""
    for root in (
        folder,
        *(f"{folder}/{name}" for name in files.list_names(spark, folder)),
    ):
        versions = Versions(spark, root)
        if versions.current().number:
            for path in versions.unused_folders(keep, timedelta(hours=older_than)):
                print(path)


_COMMANDS = (
    refresh,
    update,
    extract_transform,
    screen,
    check,
    train,
    train_readmissions,
    score,
    create_warehouse,
    load,
    merge_patients,
    export,
    merge,
    cohorts,
    stream,
    report,
    unused_folders,
)


def _get_argument_specs() -> dict[str, dict]:
    """Return the `add_argument` keyword arguments for each CLI parameter."""
    flag = {"action": "store_true"}
    return {
        "raw": {"help": "folder with the five feeds"},
        "updates": {"help": "folder with the three update tables"},
        "source": {"help": "folder with the five feeds, or of the staged tables"},
        "staging": {"help": "folder of the staged tables"},
        "model": {"help": "folder of the saved model"},
        "warehouse": {"help": "location of the warehouse"},
        "folder": {"help": "folder in which the tables are stored"},
        "inbox": {
            "help": "folder with one subfolder of arriving Parquet files per table"
        },
        "job": {"choices": STREAMS},
        "query": {
            "choices": sorted(discover_queries()),
            "metavar": "query",
            "help": "%(choices)s",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
        "--seed": {
            "type": int,
            "default": LABEL_SEED,
            "help": "seed of the mock label",
        },
        "--database": {
            "default": DEFAULT_DATABASE,
            "help": "name in the Spark catalog",
        },
        "--strict": flag | {"help": "fail on bad rows in place of setting them aside"},
        "--export": flag
        | {"help": "end by loading the database of spark.wardhouse.jdbc.url"},
        "--single-line": {
            "action": "append",
            "default": [],
            "choices": list(_FEEDS_BY_NAME),
            "help": "a feed without line breaks in its cells, whose files many tasks can share",
        },
        "--retry-delay": {
            "type": float,
            "default": RETRY_DELAY_SECONDS,
            "help": "in seconds",
        },
        "--staging-format": {"choices": FORMATS, "default": FORMATS[0]},
        "--cover-all-dates": flag
        | {"help": "span the calendar over all facts, not just visits"},
        "--strict-dates": flag | {"help": "fail on unreadable times"},
        "--governance": flag
        | {"help": "also refuse repeated patients and facts without one"},
        "--interval": {"help": "such as '1 minute'; by default, end once caught up"},
        "--extract": {
            "help": "folder with the full extract, for its patients and codes"
        },
        "--saved-model": {"help": "folder of the saved model"},
        "--output": {"help": "a new folder for the whole result"},
        "--keep": {
            "type": int,
            "default": 2,
            "help": "versions that readers may still be using",
        },
        "--older-than": {"type": float, "default": 24, "help": "in hours"},
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = _get_argument_specs()
    for command in _COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            name = (
                parameter
                if parameter in argument_specs
                else f"--{_to_kebab_case(parameter)}"
            )
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    try:
        options.pop("command")(spark or get_or_create_session(), **options)
    except WardhouseError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _require_option(value: str | None, option: str) -> str:
    if not value:
        raise MissingInputError(f"This job needs {option}")
    return value


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
