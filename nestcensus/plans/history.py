"""Tables kept current as submissions arrive: batch logs, merges and upserts.

A ``BatchLog`` stores each batch's rows under ``data/batch_id=<n>/attempt=<id>`` and
commits it by writing a small marker under ``commits/`` afterwards. Readers use only
committed attempts, so a batch is visible whole or not at all, a retried batch
never doubles rows, and a job resumes after the last committed batch. Nothing is
deleted: an interrupted attempt's files are simply never referenced.

Keyed tables are read by taking, per key, the row of the latest committed batch
(merge on read). Deletions are rows flagged ``_deleted``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.functions import event_id
from nestcensus.operators.archive import event_core_from_groups
from nestcensus.operators.broods import FIRST, current_broods
from nestcensus.operators.events import ARCHIVE_BROOD_COLUMNS, GROUP_KEYS, box_facts, event_groups_of_boxes
from nestcensus.operators.spatial import box_codes_of, spatial_extent_of_codes
from nestcensus.params import DEFAULT_PARAMETERS, ArchiveParameters
from nestcensus.schemas import EVENT_COLUMNS

DELETED = "_deleted"
COMMIT_DDL = "batch_id long, attempt string"


class BatchLog:
    """An append-only, exactly-once log of batches under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def data_dir(self) -> str:
        return f"{self.folder}/data"

    @property
    def commits_dir(self) -> str:
        return f"{self.folder}/commits"

    def commits(self) -> DataFrame:
        """``batch_id, attempt`` of committed batches (one row per batch)."""
        try:
            return self.spark.read.schema(COMMIT_DDL).option("recursiveFileLookup", "true").parquet(self.commits_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._marker(0, "").limit(0)

    def _marker(self, batch_id: int, attempt: str) -> DataFrame:
        """One commit as a row made by Spark itself: rows from local data would start Python on every executor."""
        return self.spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))

    def committed_ids(self) -> set[int]:
        """Committed batch ids; one small row per batch reaches the driver."""
        return {int(r["batch_id"]) for r in self.commits().select("batch_id").collect()}

    def last_committed(self) -> int | None:
        ids = self.committed_ids()
        return max(ids) if ids else None

    def has(self, batch_id: int) -> bool:
        """Whether the batch was committed."""
        return not self.commits().where(F.col("batch_id") == batch_id).isEmpty()

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Write and commit one batch; False (and no write) if it was already committed."""
        if self.has(batch_id):
            return False
        attempt = "a" + uuid.uuid4().hex
        rows.write.mode("errorifexists").parquet(f"{self.data_dir}/batch_id={batch_id}/attempt={attempt}")
        self._marker(batch_id, attempt).write.mode("errorifexists").parquet(
            f"{self.commits_dir}/commit_{batch_id:012d}_{attempt}")
        return True

    def read(self, up_to: int | None = None, only: set[int] | None = None) -> DataFrame:
        """Committed rows with their ``batch_id``: all, those up to a batch, or those of some batches."""
        commits = self.commits()
        try:
            data = self.spark.read.option("basePath", self.data_dir).parquet(self.data_dir)
        except AnalysisException:
            return None
        if only is not None:  # on the data itself, so that the files of other batches aren't read
            data = data.where(F.col("batch_id").isin(sorted(only)))
        if up_to is not None:
            data = data.where(F.col("batch_id") <= up_to)
        return data.join(commits.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` values (one aggregate on the key)."""
    others = [c for c in rows.columns if c not in keys]
    rank = F.struct(*order)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), rank).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


# ---- brood store ---------------------------------------------------------------

class BroodStore:
    """The brood table keyed by BroodID: newer SubmittedAt replaces older versions.

    Batch 0 holds the initial table; later batches hold submissions. The table is the
    latest version per BroodID over committed batches, which is the same whatever
    the batch boundaries, their order or repeats.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = BatchLog(spark, folder)

    def initialise(self, table: DataFrame) -> bool:
        return self.log.append(0, current_broods(table))

    def merge(self, batch_id: int, submissions: DataFrame) -> bool:
        """Commit one batch of submissions (exact repeats collapse within the batch)."""
        if batch_id <= 0:
            raise ValueError("submission batches are numbered from 1")
        return self.log.append(batch_id, current_broods(submissions))

    def table(self, up_to: int | None = None, only: set[int] | None = None) -> DataFrame:
        rows = self.log.read(up_to, only).drop("batch_id")
        # A batch is stored with one row per clutch, so one alone is current as it is.
        return rows if only is not None and len(only) == 1 else current_broods(rows)


def merge_brood_submissions(store: BroodStore, initial: DataFrame | None,
                            batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Initialise the store (unless it already has batch 0), merge every batch, return the table."""
    if initial is not None:
        store.initialise(initial)
    for batch_id, rows in batches:
        store.merge(batch_id, rows)
    return store.table()


# ---- event table refresh -------------------------------------------------------

def _first(current: DataFrame) -> DataFrame:
    return current.where(F.col("ClutchType_calculated") == FIRST)


class EventTable:
    """The published Event table kept current by upserts and deletes keyed by eventID.

    Alongside it the job keeps the brood store, with only the columns that events need. A batch affects the groups its
    BroodIDs left or joined, and every event of a site whose uncertainty changed.
    """

    def __init__(self, spark: SparkSession, folder: str, box_location: DataFrame, pop_codes: DataFrame,
                 overrides: DataFrame | None, params: ArchiveParameters = DEFAULT_PARAMETERS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.broods = BroodStore(spark, f"{self.folder}/broods")
        self.events = BatchLog(spark, f"{self.folder}/events")
        self.box_location, self.pop_codes, self.overrides, self.params = box_location, pop_codes, overrides, params

    def last_applied(self) -> int | None:
        """The last batch whose events were committed; a restart continues after it."""
        return self.events.last_committed()

    def applied_until(self):
        """The latest submission time among the batches whose events were committed."""
        return self.broods.log.read(only=self.events.committed_ids()).agg(F.max("SubmittedAt")).first()[0]

    def _uncertainty(self, current: DataFrame) -> DataFrame:
        return spatial_extent_of_codes(box_codes_of(current), self.box_location, self.pop_codes, self.overrides)

    def publish_initial(self, table: DataFrame) -> None:
        """Publish batch 0: the full event table of the initial broods."""
        if self.events.has(0):
            return
        self.broods.initialise(table.select(*ARCHIVE_BROOD_COLUMNS))
        broods = self.broods.table(only={0})
        self.events.append(0, self._event_rows(broods, self._uncertainty(broods), None))

    def _event_rows(self, current: DataFrame, unc: DataFrame, affected: DataFrame | None) -> DataFrame:
        """Event rows of the affected groups (all groups when ``affected`` is None).

        The current first clutches are cut down to the affected groups before
        aggregating, so a batch aggregates only the clutches of the events it touches.
        """
        fc = _first(current)
        if affected is not None:
            fc = fc.join(affected, [fc[k].eqNullSafe(affected[k]) for k in GROUP_KEYS], "left_semi")
        ev = event_core_from_groups(event_groups_of_boxes(box_facts(fc)), self.pop_codes, unc, self.params)
        return ev.withColumn(DELETED, F.lit(False))

    def apply(self, batch_id: int, submissions: DataFrame, before: DataFrame | None = None) -> DataFrame | None:
        """Merge a batch and upsert the events it affects.

        Affected events: the groups the batch's BroodIDs left or joined, and every event
        of a site whose uncertainty changed. ``before`` may pass the current broods left
        by the previous batch. Returns the current broods after this batch (persisted,
        for the next call), or None if the batch had already been applied.
        """
        published = self.events.committed_ids()
        if batch_id in published:
            return None
        if before is None:
            before = self.broods.table(only=published)
        self.broods.merge(batch_id, submissions.select(*ARCHIVE_BROOD_COLUMNS))
        after = self.broods.table(only=published | {batch_id}).persist()
        touched = submissions.select("BroodID").distinct()
        keys = [_first(x).join(touched, "BroodID", "left_semi").select(*GROUP_KEYS) for x in (before, after)]
        unc_before = self._uncertainty(before).persist()
        unc_after = self._uncertainty(after).persist()
        same = unc_after["coordinateUncertaintyInMeters"].eqNullSafe(unc_before["coordinateUncertaintyInMeters"])
        moved = (unc_after.join(unc_before, [unc_after["PopID"] == unc_before["PopID"], same], "left_anti").select("PopID")
                 .unionByName(unc_before.join(unc_after, "PopID", "left_anti").select("PopID")))
        site_keys = [_first(x).join(moved, "PopID", "left_semi").select(*GROUP_KEYS) for x in (before, after)]
        affected = keys[0].unionByName(keys[1]).unionByName(site_keys[0]).unionByName(site_keys[1]).distinct().persist()
        upserts = self._event_rows(after, unc_after, affected).persist()
        ids = affected.select(event_id(F.col("PopID"), F.col("BreedingSeason"), F.col("Species")).alias("eventID"))
        deletes = ids.join(upserts.select("eventID"), "eventID", "left_anti")
        tombstones = deletes.select("eventID", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                 for f in upserts.schema.fields if f.name not in ("eventID", DELETED)],
                                    F.lit(True).alias(DELETED)).select(*upserts.columns)
        self.events.append(batch_id, upserts.unionByName(tombstones))
        for df in (unc_before, unc_after, affected, upserts):
            df.unpersist()
        return after

    def table(self) -> DataFrame:
        """The current Event table: the latest row per eventID, deletions removed."""
        rows = self.events.read()
        latest = latest_by_key(rows, ["eventID"], ["batch_id"])
        return latest.where(~F.col(DELETED)).select(*EVENT_COLUMNS)


def incremental_archive_refresh(table: EventTable, initial: DataFrame,
                                batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Publish the initial events, apply what was submitted since, return the table.

    Batches come in order of submission. A restart continues after the last applied
    submission time, so the batches may be cut differently from the run before.
    """
    table.publish_initial(initial)
    since = table.applied_until()
    number = max(table.events.last_committed(), table.broods.log.last_committed())
    state = None
    for _, rows in batches:
        fresh = rows if since is None else rows.where(F.col("SubmittedAt") > F.lit(since))
        if not fresh.isEmpty():
            number += 1
            after = table.apply(number, fresh, state)
            if state is not None:
                state.unpersist()
            state = after
    if state is not None:
        state.unpersist()
    return table.table()


# ---- publication diff ----------------------------------------------------------

def archive_diff(previous: DataFrame, current: DataFrame, key: str = "eventID") -> DataFrame:
    """Events added, removed or changed between two publications of the Event table.

    One full outer join on eventID; a column differs when the values are not equal
    with null equal to null. Unchanged events give no row.
    """
    cols = [c for c in current.columns if c != key and c in previous.columns]
    p = previous.select(key, *[F.col(c).alias(f"_p_{c}") for c in cols], F.lit(True).alias("_in_p"))
    c = current.select(key, *[F.col(x).alias(f"_c_{x}") for x in cols], F.lit(True).alias("_in_c"))
    j = p.join(c, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_p_{x}").eqNullSafe(F.col(f"_c_{x}")), F.lit(x)) for x in cols]),
                     lambda v: v.isNotNull())
    change = (F.when(F.col("_in_p").isNull(), "added").when(F.col("_in_c").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return j.select(key, change.alias("change"),
                    F.when(change == "changed", F.array_sort(diffs)).otherwise(empty).alias("changed_columns")
                    ).where(F.col("change").isNotNull())
