"""Versioned releases of the star schema, with rollback and change tracking."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar.errors import MissingInputError
from trendstar.plans.star import (
    NATURAL_KEY_COLUMNS,
    StarSchema,
    build_star,
    denormalize_facts,
)
from trendstar.quality.warehouse import require_rules
from trendstar.schemas import STAR_TABLES, VIDEO_DIM, VIDEO_FACT
from trendstar.session import run_concurrently
from trendstar.sinks.tables import read_catalog_table
from trendstar.storage import PARQUET_CODEC, HadoopPath, frees_scratch, literal_path

# Each release stores denormalized facts alongside its six tables, so diffs can skip the dimension
# joins. If this directory is missing, the facts are denormalized on read.
NAMED_FACTS = "named_facts"


class _HistoryEntry(NamedTuple):
    """A release activation: its sequence number (`turn`), release `number` and `build` ID."""

    turn: int
    number: int
    build: str


@dataclass(frozen=True)
class Releases:
    """A directory with each release's Parquet tables under `builds` and a log under `history`.

    Each history entry is encoded in the name of an empty directory, so it is created atomically.
    Readers resolve releases through the history and never see an interrupted or invalid build.
    Nothing is ever overwritten. Concurrent publishers are not supported.
    """

    spark: SparkSession
    folder: str

    @frees_scratch
    def publish(self, table_name: str, *, by_title: bool = False) -> int:
        """Build and publish the next release from a cleaned catalog table; return its number."""
        history = self._history()
        build_id = uuid.uuid4().hex
        cleaned_df = read_catalog_table(self.spark, table_name)
        star = build_star(cleaned_df, by_title=by_title, with_names=True)
        self._store(star[VIDEO_FACT], build_id, NAMED_FACTS)
        facts = self._named_facts(build_id)
        star = {**star, VIDEO_FACT: facts.select(*VIDEO_FACT.columns)}
        run_concurrently(
            self.spark,
            lambda table: self._store(star[table], build_id, table.name),
            star,
        )
        require_rules(self._star(build_id))
        previous_facts = self._named_facts(history[-1].build) if history else None
        self._store(diff_facts(previous_facts, facts), build_id, "changes")
        number = max((entry.number for entry in history), default=0) + 1
        self._record(number, build_id)
        return number

    def make_current(self, number: int) -> None:
        """Roll back or forward to a previously published release."""
        self._record(number, self._entry(number).build)

    def current(self) -> int:
        return self._entry(None).number

    def read(self, number: int | None = None) -> StarSchema:
        """Read the six tables of a release, defaulting to the current release."""
        return self._star(self._entry(number).build)

    def changes(self, number: int | None = None) -> DataFrame:
        """Read a release's `diff_facts` output against the release current at publish time."""
        path = self._path(self._entry(number).build, "changes")
        return self.spark.read.parquet(literal_path(path))

    def _path(self, build_id: str, name: str) -> str:
        return f"{self.folder}/builds/{build_id}/{name}"

    def _store(self, df: DataFrame, build_id: str, name: str) -> None:
        df.write.parquet(self._path(build_id, name), compression=PARQUET_CODEC)

    def _named_facts(self, build_id: str) -> DataFrame:
        path = self._path(build_id, NAMED_FACTS)
        if not HadoopPath(self.spark, path).exists():
            return denormalize_facts(self._star(build_id))
        return self.spark.read.parquet(literal_path(path))

    def _star(self, build_id: str) -> StarSchema:
        paths = {
            table: literal_path(self._path(build_id, table.name))
            for table in STAR_TABLES
        }
        return {
            t: self.spark.read.schema(t.schema).parquet(path)
            for t, path in paths.items()
        }

    def _history(self) -> list[_HistoryEntry]:
        folder = HadoopPath(self.spark, f"{self.folder}/history")
        entries = (
            (name.split("-") for name in folder.subfolders()) if folder.exists() else ()
        )
        return sorted(
            _HistoryEntry(int(sequence), int(number), build_id)
            for sequence, number, build_id in entries
        )

    def _entry(self, number: int | None) -> _HistoryEntry:
        matches = [entry for entry in self._history() if number in (None, entry.number)]
        if not matches:
            raise MissingInputError(f"{self.folder} holds no release {number or 'yet'}")
        return matches[-1]

    def _record(self, number: int, build_id: str) -> None:
        sequence = len(self._history()) + 1
        HadoopPath(
            self.spark, f"{self.folder}/history/{sequence:06}-{number}-{build_id}"
        ).make_folder()


def diff_facts(previous_facts: DataFrame | None, current_facts: DataFrame) -> DataFrame:
    """Diff two sets of facts by natural key, since surrogate keys are reassigned in each build.

    `change` is `added` or `removed` for a fact present on only one side. An updated fact produces
    a `before` row and an `after` row. If `previous_facts` is None, all facts are `added`.
    """
    if previous_facts is None:
        return current_facts.select(
            *NATURAL_KEY_COLUMNS, F.lit("added").alias("change"), *VIDEO_FACT.attributes
        )
    values = F.struct(*VIDEO_FACT.attributes)
    old_df = previous_facts.select(
        *NATURAL_KEY_COLUMNS, *VIDEO_FACT.attributes, F.lit(False).alias("is_new")
    )
    new_df = current_facts.select(
        *NATURAL_KEY_COLUMNS, *VIDEO_FACT.attributes, F.lit(True).alias("is_new")
    )
    key_window = Window.partitionBy(*NATURAL_KEY_COLUMNS).orderBy("is_new")
    other_values = F.coalesce(
        F.lag(values).over(key_window), F.lead(values).over(key_window)
    )
    change_expr = "if(other IS NULL, if(is_new, 'added', 'removed'), if(is_new, 'after', 'before'))"
    return (
        old_df.union(new_df)
        # Co-locate each title's facts so their repeated attributes compress well in the shuffle.
        .repartition(*VIDEO_DIM.attributes)
        .withColumn("other", other_values)
        .filter(~values.eqNullSafe(F.col("other")))
        .select(
            *NATURAL_KEY_COLUMNS,
            F.expr(change_expr).alias("change"),
            *VIDEO_FACT.attributes,
        )
    )
