"""Batched forest inference. Batching keeps each tree in the CPU cache while many rows traverse it."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, struct

from driftwell.functions.batches import rebatch
from driftwell.operators.descent import Descent
from driftwell.session import register_module_by_value

register_module_by_value(__name__)

# With smaller batches, per-step overhead rivals the traversal itself. With larger ones, working sets exceed the cache.
MAX_ROWS_PER_TRAVERSAL = 60_000
MAX_VALUES_PER_TRAVERSAL = 1 << 20


class VotingTrees(NamedTuple):
    """A group of trees: their :class:`Descent` as a plain tuple, and each node's class probabilities."""

    descent: tuple
    shares: np.ndarray

    def votes(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the class probabilities of the leaves that each row reaches, in tree order."""
        votes = np.zeros((len(columns[0]), self.shares.shape[1]))
        for leaves in Descent(*self.descent).ends(columns):
            votes += self.shares.take(leaves, axis=0)
        return votes


def collect_split_thresholds(
    tree_groups: Sequence[tuple], n_features: int
) -> list[np.ndarray]:
    """Return each feature's distinct split thresholds. ``tree_groups`` holds :class:`VotingTrees` as plain tuples."""
    splits = [
        split
        for trees in tree_groups
        for split in Descent(*VotingTrees(*trees).descent).tests
    ]
    return [
        np.unique([threshold for feature, threshold in splits if feature == i])
        for i in range(n_features)
    ]


def class_probabilities(
    tree_groups: Broadcast, features: Sequence[str], n_classes: int
) -> Column:
    """Predict class probabilities by soft voting. ``tree_groups`` holds :class:`VotingTrees` as plain tuples."""
    batch_size = min(
        MAX_ROWS_PER_TRAVERSAL, MAX_VALUES_PER_TRAVERSAL // (len(features) + n_classes)
    )

    @arrow_udf("array<double>")
    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(
            map(pa.RecordBatch.from_struct_array, batches), batch_size
        ):
            values = [column.to_numpy() for column in batch.columns]
            votes = sum(
                VotingTrees(*trees).votes(values) for trees in tree_groups.value
            )[:, :n_classes]
            probs = votes / sum(votes.T)[:, None]
            yield pa.ListArray.from_arrays(
                np.arange(len(probs) + 1, dtype=np.int32) * n_classes, probs.ravel()
            )

    return probabilities(
        struct(
            *(
                col(name).cast("double").alias(f"x{i}")
                for i, name in enumerate(features)
            )
        )
    )
