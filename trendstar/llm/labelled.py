"""Aggregate hashed feature counts over a labelled table for classifier training."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.llm.arrays import slice_texts
from trendstar.llm.corpus import sanitised_text

# Models store a few values per feature and label, so these limits bound the model size.
FEATURE_BITS = 15
NUM_FEATURES = 2**FEATURE_BITS
MAX_LABELS = 256


def select_labelled_examples(table: DataFrame, label_col: str) -> DataFrame:
    """Select `label` and `text` from the rows where both are non-null."""
    labelled_df = table.filter(F.col(label_col).isNotNull() & F.col("text").isNotNull())
    return labelled_df.select(
        F.col(label_col).cast("string").alias("label"), sanitised_text()
    )


def collect_by_label(totals_df: DataFrame) -> dict:
    """Collect (label, value) rows into a dict sorted by label. Raise if they exceed `MAX_LABELS`."""
    rows = totals_df.take(MAX_LABELS + 1)
    if len(rows) > MAX_LABELS:
        raise SettingError(f"a classifier takes at most {MAX_LABELS} labels")
    return dict(sorted(rows))


def sum_features_by_label(
    examples_df: DataFrame,
    labels: Sequence[str],
    count_features: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Sum `count_features` over each label's texts, giving `NUM_FEATURES` totals per label."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(labels), NUM_FEATURES), np.int64)
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for row_slice in slice_texts(texts):
                    totals[labels.index(label.as_py())] += count_features(
                        texts[row_slice]
                    )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_sums_df = examples_df.mapInArrow(sum_partition, "cell long, total long")
    sparse_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(len(labels) * NUM_FEATURES, np.int64)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["total"].to_numpy()
    return totals.reshape(len(labels), NUM_FEATURES)
