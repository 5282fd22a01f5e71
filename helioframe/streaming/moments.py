"""Maintain correlations over the hourly table incrementally, without rescanning its history.

A late reading can replace an hour's values, so a batch cannot simply be added to running sums. Co-moments are stored
per site and period instead. Those that received rows are recomputed, and the periods are merged on read.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from helioframe.columns import MEASURES_AND_TARGET, SITE_KEY
from helioframe.operators import co_moments, correlation
from helioframe.sources.folder import ManagedFolder
from helioframe.sources.merged_table import (
    DEFAULT_MAINTENANCE,
    MergedTable,
    MaintenancePolicy,
    keep_latest_by,
)
from helioframe.streaming.hours import IN_BOTH_FEEDS


class StoredMoments:
    """Co-moments of the measures and the output in the `hours` table, stored at `path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours: MergedTable,
        maintenance: MaintenancePolicy = DEFAULT_MAINTENANCE,
    ) -> None:
        schema = f"site_id bigint, period int, {co_moments.CELL_SCHEMA}"
        self._cells = MergedTable(
            spark,
            f"{path}/cells",
            schema,
            "period",
            keep_latest_by("site_id", "period"),
            maintenance,
        )
        self._hours = hours
        self._receipts = ManagedFolder(spark, f"{path}/receipts")

    def refresh(self) -> None:
        """Process all merges since the last refresh. An interrupted refresh is safe to retry."""
        last_commit = max(map(int, self._receipts.names("[0-9]*")), default=0)
        processed_versions = (
            dict(json.loads(self._receipts.read(str(last_commit))))
            if last_commit
            else {}
        )
        latest_versions = self._hours.latest_versions()
        if latest_versions == processed_versions:
            return
        changed = (
            self._hours.read_changed(processed_versions, SITE_KEY)
            .filter(IN_BOTH_FEEDS)
            .withColumnRenamed("part", "period")
        )
        self._cells.merge(
            co_moments.by_stored_run(changed, MEASURES_AND_TARGET, "period")
        )
        self._receipts.publish(
            self._receipts.claim(str(last_commit + 1)),
            json.dumps(list(latest_versions.items())).encode(),
        )
        self._receipts.discard(str(last_commit))

    def correlations(self) -> DataFrame:
        """Return each site's correlation matrix in long format, as of the last refresh."""
        return correlation.matrix_of(self._cells.read(), MEASURES_AND_TARGET)
