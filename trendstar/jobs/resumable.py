"""A clean-and-publish pipeline that resumes from its last checkpoint after an interruption."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from trendstar.jobs import publish
from trendstar.jobs.clean import clean_deliveries
from trendstar.plans.star import StarSchema, build_dimensions, build_fact, summarize
from trendstar.schemas import NUMBERED_DIMENSIONS, VIDEO_FACT
from trendstar.sinks.tables import StoredTable
from trendstar.sources.landing import Landing
from trendstar.storage import HadoopPath, frees_scratch, materialize

CLEAN = "clean"
DIMENSIONS = "dimensions"
FACT = "fact"


class Step(NamedTuple):
    """A unit of work checkpointed on completion: a stage, plus a region for the clean stage."""

    stage: str
    region: str = ""


@dataclass(frozen=True)
class ResumableRun:
    """Clean all regions and publish the star schema as CSV, journaling each completed step.

    The journal directory identifies the run: reuse it to resume, or use a new one for a new run.
    Every step overwrites its output, so an interrupted step is safe to rerun.
    `regions_per_pass` sets the batch size, limiting how much cleaning work is lost in a crash. By
    default, all pending regions are processed in one batch.
    """

    landing: Landing
    table: StoredTable
    star_folder: str
    journal_folder: str
    regions_per_pass: int | None = None

    @frees_scratch
    def run(self, stop_before: Callable[[Step], bool] = lambda step: False) -> bool:
        """Run pending steps until `stop_before` matches one; return whether the run completed."""
        self.table.create()
        regions = self.landing.regions()
        return self._clean(regions, stop_before) and self._publish(regions, stop_before)

    def _clean(
        self, regions: Sequence[str], stop_before: Callable[[Step], bool]
    ) -> bool:
        pending = [
            region for region in regions if not self._record(CLEAN, region).exists()
        ]
        scheduled = list(
            takewhile(lambda region: not stop_before(Step(CLEAN, region)), pending)
        )
        batch_size = self.regions_per_pass or max(len(scheduled), 1)
        for start in range(0, len(scheduled), batch_size):
            batch = scheduled[start : start + batch_size]
            clean_deliveries(self.landing, self.table, batch)
            for region in batch:
                self._record(CLEAN, region).write_text(region)
        return scheduled == pending

    def _publish(
        self, regions: Sequence[str], stop_before: Callable[[Step], bool]
    ) -> bool:
        spark, folder = self.table.spark, self.star_folder
        # A region added between restarts invalidates the tables published so far.
        regions_hash = hashlib.sha256(json.dumps(regions).encode()).hexdigest()

        @cache
        def get_summary() -> DataFrame:
            return materialize(summarize(self.table.read()))

        def build_dimension_tables() -> StarSchema:
            return build_dimensions(get_summary())

        def build_fact_table() -> StarSchema:
            # Read keys from the published dimensions so they stay consistent across restarts.
            published_dims = publish.read_star_folders(
                spark, folder, NUMBERED_DIMENSIONS
            )
            return {VIDEO_FACT: build_fact(get_summary(), published_dims)}

        for stage, build in (
            (DIMENSIONS, build_dimension_tables),
            (FACT, build_fact_table),
        ):
            if self._record(stage, regions_hash).exists():
                continue
            if stop_before(Step(stage)):
                return False
            publish.star_status(spark, folder).write_text(publish.IN_PROGRESS)
            publish.write_star_folders(spark, build(), folder)
            self._record(stage, regions_hash).write_text(" ".join(regions))
        publish.star_status(spark, folder).write_text(publish.COMPLETE)
        return True

    def _record(self, stage: str, checkpoint_key: str) -> HadoopPath:
        marker_name = f"{stage}-{quote(checkpoint_key, safe='')}"
        return HadoopPath(self.table.spark, f"{self.journal_folder}/{marker_name}")
