"""Feature hashing and bounded sampling for training text classifiers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from docledger.llm.frames import materialize_step, map_text
from docledger.llm.texts import (
    Texts,
    to_list_array,
    offsets_from_sizes,
    to_struct_array,
    reduce_ranges,
)

Model = TypeVar("Model")


class SparseMatrix(NamedTuple):
    """A CSR matrix with one row per text. Row `i` has the entries `offsets[i]:offsets[i + 1]`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, row_ids: np.ndarray, hashes: np.ndarray, num_rows: int, bits: int
    ) -> Self:
        """Build a matrix of per-row counts, bucketing 64-bit hashes by their top `bits` bits."""
        keys = row_ids << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
        keys = np.sort(keys.astype(np.int32) if num_rows << bits < 2**31 else keys)
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        keys = keys[run_starts]
        offsets = keys.searchsorted(
            (np.arange(num_rows + 1) << bits).astype(keys.dtype)
        )
        return cls((keys & 2**bits - 1).astype(np.int32), counts, offsets)

    def unit_roots(self) -> Self:
        """L1-normalize each row and take square roots, damping repeats and giving unit L2 norm."""
        row_sums = np.repeat(
            reduce_ranges(self.values, self.offsets), np.diff(self.offsets)
        )
        return self._replace(values=np.sqrt(self.values / row_sums))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return reduce_ranges(weights.take(self.columns) * self.values, self.offsets)


def fit_on_sample(
    labelled_df: DataFrame,
    featurize: Callable[[Texts], SparseMatrix],
    fit: Callable[[SparseMatrix, np.ndarray], Model],
    max_rows: int,
    max_entries: int,
) -> Model:
    """Call `fit` on the features and `label` of a deduplicated sample within both size limits.

    Features are computed in parallel on untruncated texts. A single task fits the model and returns
    only that to the driver. The sample has a deterministic random order and uses 8 bytes per entry.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [cloudpickle.dumps(fit(*_concat_training_batches(batches)))]}
        )

    def extract_features(texts: Texts) -> pa.Array:
        columns, values, offsets = featurize(texts)
        return to_struct_array(
            columns=to_list_array(columns, offsets),
            values=to_list_array(values, offsets),
        )

    features = map_text(
        extract_features, "columns array<int>, values array<float>"
    ).alias("features")
    features_df = labelled_df.select(
        xxhash64("text", "label").alias("draw"), "label", features
    )
    features_df = materialize_step(
        features_df.withColumn("size", size("features.columns")), "training-sample"
    )
    sizes = (
        features_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_hashes = sizes["draw"].filter(
        np.cumsum(sizes["size"].to_numpy()) <= max_entries
    )
    if not len(sample_hashes):
        return fit(*_concat_training_batches(iter([])))
    in_sample = col("draw") <= sample_hashes[-1].as_py()
    sample_df = features_df.filter(in_sample).dropDuplicates(["draw"]).repartition(1)
    sample_df = sample_df.sortWithinPartitions("draw").select(
        "label", "size", "features.*"
    )
    return cloudpickle.loads(
        sample_df.mapInArrow(fit_partition, "model binary").collect()[0].model
    )


def _concat_training_batches(
    batches: Iterator[pa.RecordBatch],
) -> tuple[SparseMatrix, np.ndarray]:
    columns = [np.zeros(0, np.int32)]
    values = [np.zeros(0, np.float32)]
    sizes = []
    labels = []
    for batch in batches:
        columns.append(batch["columns"].flatten().to_numpy())
        values.append(batch["values"].flatten().to_numpy())
        sizes += batch["size"].to_pylist()
        labels += batch["label"].to_pylist()
    offsets = offsets_from_sizes(np.array(sizes, np.int64))
    return SparseMatrix(
        np.concatenate(columns), np.concatenate(values), offsets
    ), np.array(labels)
