"""The audience registry: keys seen by earlier batches.

Each job appends the new keys of a batch as one partition of its own registry
folder.  A job that has run for long has thousands of them, so the folder is
compacted as it grows: once ``merge_at`` batches have come, they are merged into
a *run* with one row per key, and once there are that many runs of a level, they
are merged in the same go into one of the next level.  A row is rewritten once a
level, and a lookup reads a few runs and the latest batches.

Which runs count is said by the latest version of a small table, ``current``,
whose one file appears at once when a merge has been written in full.  A merge
that stops half-way leaves files that nothing refers to.  Merged batches and
runs stay where they are, for the owner of the store to retire.

A run keeps the first batch that recorded a key.  A lookup for an earlier batch
that is run again therefore gives the same answer before and after merging.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import legacy_key
from ..schema import AUDIENCE_KEY, REGISTRY_COLUMNS
from ..sinks.tables import read_batches, write_batch_partitions
from .audience import compact_registry

REGISTRY_SCHEMA = ("kind string, AdvertisersID string, ADOrderID string, ADCreativeID string, "
                   "Uuid string, batch_id bigint")
CURRENT_SCHEMA = "level int, run string, last_batch bigint, version bigint"


@dataclass
class AudienceRegistry:
    """The registry as one job sees it: its own folder, those of ``shared`` writers, and a fixed ``base``.

    ``base`` is the registry of an older system, or other jobs' rows.
    """
    spark: SparkSession
    store: str
    base: DataFrame | None = None
    shared: tuple[str, ...] = ()
    merge_at: int = 8  # at least 2

    def written(self) -> DataFrame:
        """Every row that this job's batches appended."""
        return read_batches(self.spark, self.store, REGISTRY_SCHEMA).select(*REGISTRY_COLUMNS)

    def runs(self, store: str | None = None) -> list[Row]:
        """The runs that count: level, run, last_batch and version."""
        current = read_batches(self.spark, f"{store or self.store}-current", CURRENT_SCHEMA)
        version = current.agg(F.max("version")).first()[0]
        return [] if version is None else current.where(F.col("version") == version).collect()

    def _run_rows(self, store: str, runs: list[Row]) -> list[DataFrame]:
        return [self.spark.read.parquet(f"{store}-runs/{r.run}") for r in runs]

    def _later_batches(self, store: str, runs: list[Row]) -> DataFrame:
        rows = read_batches(self.spark, store, REGISTRY_SCHEMA)
        return rows.where(F.col("batch_id") > max(r.last_batch for r in runs)) if runs else rows

    def rows(self, before_batch: int | None = None) -> DataFrame:
        """Every registry row; with ``before_batch``, only rows of earlier batches.

        Replaying a batch thus sees the registry that its first attempt saw.
        Base rows always count.
        """
        parts = []
        for store in (self.store, *self.shared):
            runs = self.runs(store)
            parts += [*self._run_rows(store, runs), self._later_batches(store, runs)]
        rows = reduce(DataFrame.unionByName, [p.select(*REGISTRY_COLUMNS) for p in parts])
        if before_batch is not None:
            rows = rows.where(F.col("batch_id") < before_batch)
        if self.base is not None:
            rows = rows.unionByName(self.base.select(*REGISTRY_COLUMNS))
        return rows

    def append(self, new_rows: DataFrame) -> None:
        """Write the batches held by ``new_rows``, replacing earlier attempts of them."""
        write_batch_partitions(new_rows.select(*REGISTRY_COLUMNS), self.store)

    def max_batch_id(self) -> int:
        """The latest batch in the registry; a run may hold only earlier batches' rows of what it has merged."""
        merged = [r.last_batch for store in (self.store, *self.shared) for r in self.runs(store)]
        return max([self.rows().agg(F.max("batch_id")).first()[0] or 0, *merged])

    def compact(self, at: int | None = None) -> bool:
        """Merge this job's batches if ``at`` or more (by default ``merge_at``) have come since the last merge.

        Returns whether they were merged.  Call it when a batch is complete, from
        the one job that writes the folder.
        """
        runs = self.runs()
        later = self._later_batches(self.store, runs)
        batches, last = later.agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
        if batches < (at or self.merge_at):
            return False
        level, merged = 1, []
        while True:
            same = [r for r in runs if r.level == level]
            if len(same) + 1 < self.merge_at:
                break
            merged += same
            level += 1
        rows = later.withColumns({"seen_at": F.lit(None).cast("timestamp"), "row_key": F.expr(legacy_key("kind"))})
        self._commit(reduce(DataFrame.unionByName, [rows, *self._run_rows(self.store, merged)]), level, last,
                     [r for r in runs if r not in merged])
        return True

    def adopt(self, rows: DataFrame) -> DataFrame:
        """Start an empty folder from another registry's ``rows``, compacted, and return them.

        Jobs that write this folder then need no base.
        """
        if self.runs() or self.written().limit(1).count():
            raise ValueError(f"{self.store} already holds a registry")
        return self._commit(rows, 1_000, rows.agg(F.max("batch_id")).first()[0] or 0, [])

    def _commit(self, rows: DataFrame, level: int, last_batch: int, others: list[Row]) -> DataFrame:
        """Write ``rows`` as one run, in order of their keys, then the version that names it beside ``others``."""
        run = uuid.uuid4().hex
        key = ["kind", *AUDIENCE_KEY]
        compact_registry(rows).sortWithinPartitions(*key).write.parquet(f"{self.store}-runs/{run}")
        version = 1 + max((r.version for r in self.runs()), default=0)
        current = [(level, run, last_batch, version), *((r.level, r.run, r.last_batch, version) for r in others)]
        write_batch_partitions(self.spark.createDataFrame(current, CURRENT_SCHEMA).coalesce(1),
                               f"{self.store}-current", partition_col="version")
        return self.spark.read.parquet(f"{self.store}-runs/{run}")


def registry_of(spark: SparkSession, out, base: DataFrame | None = None) -> AudienceRegistry:
    """The registry of a job whose outputs are ``out``."""
    return AudienceRegistry(spark, out.registry, base, out.shared.other_registries(out.writer) if out.shared else ())
