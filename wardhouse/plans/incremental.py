"""Incrementally apply daily updates to a refreshed warehouse, without a full reload.

The warehouse retains an immutable copy of the validated extract it was built from, plus three small
datasets: the applied updates, the rejected rows, and usage counts for each code and day in the
accepted rows. A batch revalidates only the ids it updates and the child rows of ids whose
validation status changes. Only fact year partitions with inserted or deleted rows are rewritten.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from wardhouse.errors import MissingInputError
from wardhouse.functions.times import day, year_from_date_key
from wardhouse.operators.frames import alias_columns, create_small_df, union_all
from wardhouse.operators.joins import skew_join
from wardhouse.operators.sifting import sift, suspects
from wardhouse.quality import gate
from wardhouse.quality.quarantine import ACCEPTED, PARENTS, Quarantine, with_outcomes
from wardhouse.risk.features import with_features
from wardhouse.risk.model import ModelStore, with_scores
from wardhouse.schema import (
    CONDITIONS,
    DIM_CLINICAL_CODES,
    DIM_DATE,
    DIM_PATIENTS,
    ENCOUNTERS,
    FACT_ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    TABLES_BY_FEED,
    Feed,
    Table,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.extract import UPDATE_TABLES, Extract
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.tables import read_folders
from wardhouse.sources.warehouse import MODEL_NAME, SCREENING, SOURCE_PREFIX, Warehouse
from wardhouse.star.build import with_surrogate_key
from wardhouse.star.calendar import complete_calendar
from wardhouse.star.codes import build_clinical_codes
from wardhouse.star.rows import transform_feed
from wardhouse.star.updates import drop_stale_updates, deduplicate_updates

_USAGE_SCHEMA = "feed string, code string, description string, day string, uses bigint"
_TIME_COLUMNS = {
    ENCOUNTERS: ("start_time", "stop_time"),
    CONDITIONS: ("start_date",),
    OBSERVATIONS: ("obs_time",),
}


def apply_updates(warehouse: Warehouse, batch: Mapping[Feed, DataFrame]) -> bool:
    """Apply one batch of patient, visit and diagnosis updates, and publish it atomically.

    The resulting tables and rejected rows match a full refresh of the merged feeds, except that
    surrogate keys may differ and scores come from the saved model. Updates without an id are
    ignored. Returns False without publishing if the batch has already been applied.
    """
    with scratch_scope(warehouse.spark):
        return _BatchUpdate(warehouse).run(batch)


def rejected_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the feed's currently quarantined raw rows, with their `outcome`."""
    return _RawSources(warehouse).rejected(feed)


class _RawSources:
    """Reads the raw source data for the published version of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.version = warehouse.versions.current()
        if SCREENING not in self.version.folders:
            raise MissingInputError(
                f"{warehouse.location} needs a full refresh before any update"
            )
        self.screening = Quarantine(warehouse.spark, warehouse.folder(SCREENING))

    def applied(self, feed: Feed) -> DataFrame:
        """Return the applied updates: the latest for each id, or every appended diagnosis."""
        empty_df = create_small_df(self._warehouse.spark, [], feed.update_schema)
        return self._part(f"applied-{feed.name}", feed.update_schema, lambda: empty_df)

    def rejected(self, feed: Feed) -> DataFrame:
        schema = f"{feed.schema}, outcome string"
        return self._part(
            f"rejected-{feed.name}", schema, lambda: self.screening.rejected(feed)
        )

    def usage(self) -> DataFrame:
        def compute_initial_usage() -> DataFrame:
            accepted = self.screening.accepted()
            return union_all(
                _get_code_usage(accepted[feed], feed, 1) for feed in _TIME_COLUMNS
            )

        return self._part("usage", _USAGE_SCHEMA, compute_initial_usage)

    def merged(self, feed: Feed, keys: dict[str, DataFrame]) -> DataFrame:
        """Return the feed's rows that match any of `keys`, with the applied updates merged in."""
        base_rows = _filter_by_keys(self.screening.delivered()[feed], keys)
        applied = self.applied(feed)
        if "id" in feed.columns:
            base_rows = skew_join(base_rows, applied.select("id"), "id", "left_anti")
        return base_rows.unionByName(
            _filter_by_keys(applied.select(*feed.columns), keys)
        )

    def _part(
        self, name: str, schema: str, default_factory: Callable[[], DataFrame]
    ) -> DataFrame:
        if folder := self.version.folders.get(SOURCE_PREFIX + name):
            path = self._warehouse.versions.path(folder)
            return read_folders(self._warehouse.spark, [path], schema)
        return default_factory()


class _BatchUpdate:
    """Applies one batch of updates, staging all writes in `_draft` until they are published."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._sources = _RawSources(warehouse)
        published = self._sources.version
        self._as_of = warehouse.as_of = warehouse.published_as_of()
        self._draft = {
            name: folder
            for name, folder in published.folders.items()
            if name.startswith(SOURCE_PREFIX)
        }
        self._accepted: dict[Feed, DataFrame] = {}
        self._usage = [self._sources.usage()]

    def run(self, batch: Mapping[Feed, DataFrame]) -> bool:
        new_updates = run_concurrently(
            self._spark, lambda feed: self._take(feed, batch), UPDATE_TABLES
        )
        patients, visits, diagnoses = new_updates
        if all(df.isEmpty() for df in new_updates):
            self._warehouse.attach()
            return False

        changed_patient_ids = self._revise(
            PATIENTS, {"id": patients.select("id")}, patients
        )
        # Rows that share a visit id are validated together, even if their patients differ.
        affected_visits = self._sources.merged(
            ENCOUNTERS, {"patient": changed_patient_ids}
        )
        visit_ids = materialize(
            affected_visits.unionByName(visits).select("id").distinct()
        )
        changed_visit_ids = self._revise(ENCOUNTERS, {"id": visit_ids}, visits)
        parent_keys = {"patient": changed_patient_ids, "encounter": changed_visit_ids}
        inserts = {CONDITIONS: diagnoses, OBSERVATIONS: None}
        run_concurrently(
            self._spark,
            lambda feed: self._revise(feed, parent_keys, inserts[feed]),
            inserts,
        )

        # All other rows have already passed the quality gate.
        gate.enforce(
            gate.quality_report(Extract(self._spark, self._accepted.get), self._as_of)
        )
        run_concurrently(
            self._spark, lambda step: step(), (self._renew_lookups, self._rescore)
        )
        self._warehouse.publish(self._draft)
        return True

    def _take(self, feed: Feed, batch: Mapping[Feed, DataFrame]) -> DataFrame:
        """Upsert the batch's new updates into the applied updates, and return them as raw rows."""
        applied = self._sources.applied(feed)
        updates = batch.get(feed, applied.limit(0)).select(*applied.columns)
        if "id" in feed.columns:
            key = "id"
            new_updates = drop_stale_updates(
                deduplicate_updates(updates), applied, "id"
            )
        else:
            key = "update_id"
            new_updates = updates.distinct().join(applied, "update_id", "left_anti")
        new_updates = materialize(new_updates)
        if not new_updates.isEmpty():
            merged_updates = applied.join(new_updates, key, "left_anti").unionByName(
                new_updates
            )
            self._keep(f"applied-{feed.name}", merged_updates)
        return new_updates.select(*feed.columns)

    def _revise(
        self, feed: Feed, keys: dict[str, DataFrame], new_rows: DataFrame | None
    ) -> DataFrame | None:
        """Validate and stage new rows and rows matching `keys`. Return ids whose status changed."""
        before = after = materialize(self._sources.merged(feed, keys))
        if "id" in keys:
            after = skew_join(before, new_rows.select("id"), "id", "left_anti")
        if new_rows is not None:
            after = after.unionByName(new_rows)
        parents = Extract(self._spark, lambda parent: self._accepted_ids(parent, after))
        validated = materialize(with_outcomes(after, feed, parents, self._as_of))
        is_accepted = col("outcome") == ACCEPTED
        accepted = self._accepted[feed] = validated.filter(is_accepted).drop("outcome")

        rejected = self._sources.rejected(feed)
        updated_rejected = _exclude_by_keys(rejected, keys).unionByName(
            validated.filter(~is_accepted)
        )
        self._keep(f"rejected-{feed.name}", updated_rejected)
        if feed in _TIME_COLUMNS:
            deltas = ((accepted, 1), (before, -1), (_filter_by_keys(rejected, keys), 1))
            self._usage += [_get_code_usage(df, feed, sign) for df, sign in deltas]

        table = TABLES_BY_FEED[feed]
        column_mapping = {
            "id": table.key,
            "patient": "patient_id",
            "encounter": "encounter_id",
        }
        target_keys = {column_mapping[name]: ids for name, ids in keys.items()}
        replaced = self._replace(table, target_keys, transform_feed(accepted, feed))
        if "id" not in keys:
            return None
        id_counts = (
            accepted.select("id")
            .union(replaced.select(table.key))
            .groupBy("id")
            .count()
        )
        return materialize(id_counts.filter(col("count") == 1).select("id"))

    def _replace(
        self, table: Table, keys: dict[str, DataFrame], rows: DataFrame
    ) -> DataFrame:
        """Replace the table's rows that match any of `keys` with `rows`, and return the old rows."""
        warehouse = self._warehouse
        existing = warehouse.read(table)
        replaced = _filter_by_keys(existing, keys)
        if not table.stored_by:
            self._write(table, _exclude_by_keys(existing, keys).unionByName(rows))
            return replaced
        affected_dates = union_all(
            df.select(table.stored_by) for df in (replaced, rows)
        )
        years = [
            year
            for (year,) in affected_dates.select(year_from_date_key(table.stored_by))
            .distinct()
            .collect()
        ]
        if years:
            if table.numbered_on_load:
                max_id = existing.agg(F.max(table.key)).first()[0] or 0
                keyed_rows = with_surrogate_key(table, rows)
                rows = keyed_rows.withColumn(table.key, col(table.key) + max_id)
            unchanged = _exclude_by_keys(warehouse.read(table, years), keys)
            self._draft.update(
                warehouse.write_years(table, years, unchanged.unionByName(rows))
            )
        return replaced

    def _renew_lookups(self) -> None:
        """Rebuild the code and date dimensions from current usage instead of the full feeds."""
        grouped_usage = union_all(self._usage).groupBy(
            "feed", "code", "description", "day"
        )
        usage = materialize(
            grouped_usage.agg(F.sum("uses").alias("uses")).filter(col("uses") > 0)
        )
        self._keep("usage", usage)
        visits, diagnoses, observations = (
            usage.filter(col("feed") == feed.name).withColumns(
                dict.fromkeys(time_columns, col("day"))
            )
            for feed, time_columns in _TIME_COLUMNS.items()
        )
        self._write(DIM_CLINICAL_CODES, build_clinical_codes(diagnoses, observations))
        self._write(DIM_DATE, complete_calendar(visits, diagnoses, observations))

    def _rescore(self) -> None:
        model = ModelStore(self._spark, self._warehouse.folder(MODEL_NAME)).load()
        patients, visits = map(self._read, (DIM_PATIENTS, FACT_ENCOUNTERS))
        self._write(
            DIM_PATIENTS,
            with_scores(with_features(patients, visits, self._as_of), model),
        )

    def _accepted_ids(self, parent: Feed, child_rows: DataFrame) -> DataFrame:
        """Return the parent feed's accepted ids, pruning most that `child_rows` don't reference."""
        table = TABLES_BY_FEED[parent]
        [foreign_key] = (column for column, feed in PARENTS.items() if feed is parent)
        ids = self._read(table).select(col(table.key).alias("id"))
        return suspects(ids, {"id": child_rows.select(foreign_key)})

    def _read(self, table: Table) -> DataFrame:
        return self._warehouse.read(table, draft=dict(self._draft))

    def _write(self, table: Table, rows: DataFrame) -> None:
        self._draft[table.name] = self._warehouse.write(table, rows)

    def _keep(self, name: str, rows: DataFrame) -> None:
        self._draft[SOURCE_PREFIX + name] = self._warehouse.write_part(
            SOURCE_PREFIX + name, rows
        )


def _filter_by_keys(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Return rows that match on any column in `keys`, a map from column name to distinct values."""
    flagged = candidates = sift(rows, keys)[0]
    for column, values in keys.items():
        match_flags = values.toDF(column).withColumn(f"_has_{column}", lit(True))
        flagged = skew_join(flagged, match_flags, column, keys_from=candidates)
    return flagged.filter(coalesce(*(f"_has_{column}" for column in keys))).select(
        *rows.columns
    )


def _exclude_by_keys(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Return rows that match none of `keys`, the complement of `_filter_by_keys`."""
    candidates, non_candidates = sift(rows, keys)
    unmatched = candidates
    for column, values in keys.items():
        unmatched = skew_join(
            unmatched, values.toDF(column), column, "left_anti", keys_from=candidates
        )
    return unmatched.unionByName(non_candidates)


def _get_code_usage(rows: DataFrame, feed: Feed, sign: int) -> DataFrame:
    """Return one signed usage row for each day and (code, description) pair in each raw row."""
    null_string = lit(None).cast("string")
    usage_structs = [
        struct(
            *alias_columns(
                code=null_string,
                description=null_string,
                day=day(time_column).cast("string"),
            )
        )
        for time_column in _TIME_COLUMNS[feed]
    ]
    if "code" in feed.columns:
        usage_structs.append(struct("code", "description", null_string.alias("day")))
    literal_columns = alias_columns(feed=lit(feed.name), uses=lit(sign).cast("bigint"))
    return rows.select(inline(array(*usage_structs)), *literal_columns)
