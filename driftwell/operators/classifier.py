"""Frame classifier: an MLlib random forest bundled with its feature names and label encoding.

Trees are independent, so they are trained in sub-forests (*groves*), each an MLlib model, and their votes are summed.
MLlib caches a weight and a node ID per row and tree and scans them at every level, so it only trains on single-slice
tables. For larger tables, ``counted_trees`` trains the same kind of forest from aggregated counts of all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    col,
    explode,
    lit,
    when,
)

from driftwell.functions.cleaning import all_finite, finite_or_null, null_as_false
from driftwell.functions.draws import HashRandom
from driftwell.operators.counted_trees import (
    bin_starts,
    count_cells,
    grow_trees,
    quantile_thresholds,
)
from driftwell.operators.evaluation import confusion_counts, overall_scores
from driftwell.operators.grove_files import as_grove, as_voters, build_node_columns
from driftwell.operators.prepare import class_sizes, filter_usable_rows
from driftwell.operators.sampling import flag_sample
from driftwell.operators.voting import (
    VotingTrees,
    class_probabilities,
    collect_split_thresholds,
)
from driftwell.schema import FEATURES, LABEL, SEED
from driftwell.session import (
    create_local_dataframe,
    run_concurrently,
    get_slice_count,
    ensure_min_partitions,
)
from driftwell.sources.tables import replace_folder

# Training stores a count per class, bin and node, which rules out high-cardinality labels.
MAX_CLASSES = 1_000

TREES_PER_GROVE = 50

# MLlib adds the partition index to the seed, so sub-forest seeds must differ by more than the partition count.
GROVE_SEED_STEP = 1_000_003

# Below this row count, a task spends more time sending its node statistics than computing them.
MIN_ROWS_PER_TASK = 2_000
TASKS_FOR_A_SMALL_TABLE = 4
EQUAL_ROWS_PER_BLOCK = 1_000

# As in MLlib, split thresholds are quantiles of a sample of max(THRESHOLD_ROWS, bins ** 2) rows.
THRESHOLD_ROWS = 10_000

DESCRIPTION_SCHEMA = (
    "features array<string>, labels array<string>, training_samples long, groves int"
)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Trees are bootstrapped and split by Gini impurity.

    The model depends on the data and these settings, not on row order or cluster size.
    ``max_training_rows`` is disabled by default. If set, larger tables are downsampled to about that size with a
    seeded stratified sample that takes the same fraction of every class, rounded up.
    """

    trees: int = 150
    max_depth: int = 10
    features_per_split: str = "sqrt"
    # Candidate split thresholds per feature, placed at its quantiles.
    bins: int = 64
    seed: int = SEED
    max_training_rows: int | None = None

    def groves(self) -> list[RandomForestClassifier]:
        """Build one estimator per sub-forest, together covering all the trees."""
        return [
            RandomForestClassifier(
                featuresCol="_vector",
                labelCol="_code",
                weightCol="_weight",
                numTrees=min(TREES_PER_GROVE, self.trees - tree_offset),
                maxDepth=self.max_depth,
                featureSubsetStrategy=self.features_per_split,
                maxBins=self.bins,
                seed=self.seed + subforest_idx * GROVE_SEED_STEP,
                cacheNodeIds=True,
                checkpointInterval=2 * self.max_depth + 1,
            )
            for subforest_idx, tree_offset in enumerate(
                range(0, self.trees, TREES_PER_GROVE)
            )
        ]

    def features_tried(self, n_features: int) -> int:
        """Resolve ``features_per_split``, in any format MLlib accepts, to a feature count."""
        size_by_strategy = {
            "all": n_features,
            "auto": math.sqrt(n_features) if self.trees > 1 else n_features,
            "sqrt": math.sqrt(n_features),
            "log2": max(1, math.log2(n_features)),
            "onethird": n_features / 3,
        }
        strategy = self.features_per_split.lower()
        size = size_by_strategy.get(strategy) or (
            int(strategy) if strategy.isdigit() else float(strategy) * n_features
        )
        return min(math.ceil(size), n_features)


DEFAULT_FOREST = Forest()


class Scores(NamedTuple):
    """Evaluation metrics over a table's valid rows. The metrics are null if there are no valid rows."""

    evaluation_samples: int
    accuracy: float | None
    f1_weighted: float | None

    @classmethod
    def of(cls, confusion_df: DataFrame) -> "Scores":
        """Compute the metrics from confusion counts."""
        metrics = overall_scores(confusion_df).first()
        return cls(metrics.n_judged, metrics.accuracy, metrics.f1_weighted)


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Make rows unique by numbering duplicates in ``_copy_no``. Large groups are exploded in bounded blocks."""
    blocks_df = rows.groupBy(rows.columns).agg(
        F.expr(f"sequence(count(*), 1, -{EQUAL_ROWS_PER_BLOCK}) AS _lasts")
    )
    copy_no = F.expr(
        f"explode(sequence(greatest(_last - {EQUAL_ROWS_PER_BLOCK - 1}, 1), _last)) AS _copy_no"
    )
    return blocks_df.select(*rows.columns, explode("_lasts").alias("_last")).select(
        *rows.columns, copy_no
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(features), outputCol="_vector", handleInvalid="keep"
    ).transform(df)


def _fit_from_rows(
    rows: DataFrame,
    features: Sequence[str],
    label_code: Column,
    weights: list[float],
    n_rows: int,
    forest: Forest,
) -> list[RandomForestClassificationModel]:
    """Fit the sub-forests on distinct rows with MLlib, concurrently to keep the executors busy."""
    # Declaring the class count saves MLlib a pass to infer it, and allows fitting a single class.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(weights))}}
    n_partitions = min(TASKS_FOR_A_SMALL_TABLE, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    # MLlib ties bootstrap weights to a row's position in its partition, so partition and sort by row values alone.
    # A lost partition is then recomputed identically, so the cache needs no checkpoint in shared storage.
    sorted_df = rows.repartition(n_partitions, *rows.columns).sortWithinPartitions(
        rows.columns
    )
    encoded_df = sorted_df.select(
        *features,
        label_code.cast("double").alias("_code", metadata=label_metadata),
        lit(weights)[label_code].alias("_weight"),
    ).persist()
    try:
        encoded_df.count()
        fit_jobs = [
            partial(estimator.fit, _assemble_features(encoded_df, features))
            for estimator in forest.groves()
        ]
        return run_concurrently(rows.sparkSession, fit_jobs)
    finally:
        encoded_df.unpersist()


def _compute_thresholds(
    rows: DataFrame,
    features: Sequence[str],
    label_code: Column,
    weights: list[float],
    n_rows: int,
    forest: Forest,
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a sample of distinct rows."""
    fraction = max(THRESHOLD_ROWS, forest.bins**2) / n_rows
    sample_df = rows.filter(
        HashRandom(rows.columns, forest.seed).unit("thresholds") < fraction
    )
    columns = (
        sample_df.select(
            lit(weights)[label_code], *(col(name).cast("double") for name in features)
        )
        .toArrow()
        .columns
    )
    row_weights, *feature_values = (column.to_numpy() for column in columns)
    return [
        quantile_thresholds(column, row_weights, forest.bins)
        for column in feature_values
    ]


def _fit_from_counts(
    encoded_df: DataFrame,
    features: Sequence[str],
    thresholds: list[np.ndarray],
    weights: np.ndarray,
    forest: Forest,
) -> tuple[list[RandomForestClassificationModel], list[VotingTrees]]:
    """Fit the sub-forests on binned counts of all rows and return them as both MLlib models and arrays."""
    cell_counts = count_cells(encoded_df, features, thresholds)
    subset_size = forest.features_tried(len(features))
    nodes = grow_trees(
        cell_counts,
        weights,
        forest.trees,
        forest.max_depth,
        subset_size,
        forest.bins,
        forest.seed,
    )
    model_builders, tree_arrays = [], []
    for subforest_idx, estimator in enumerate(forest.groves()):
        root_ids = subforest_idx * TREES_PER_GROVE + np.arange(estimator.getNumTrees())
        node_columns = build_node_columns(nodes, root_ids, thresholds, weights)
        model_builders.append(
            partial(
                as_grove,
                encoded_df.sparkSession,
                estimator,
                node_columns,
                len(features),
            )
        )
        tree_arrays.append(node_columns.voters(forest.max_depth))
    return run_concurrently(encoded_df.sparkSession, model_builders), tree_arrays


@dataclass(frozen=True)
class Classifier:
    """A trained model. ``labels`` lists the classes it can predict, ordered by label code."""

    features: list[str]
    labels: list[str]
    training_samples: int
    groves: list[RandomForestClassificationModel]
    # The sub-forests as arrays, if trained in that form. Otherwise scoring must save the models and read them back.
    grown: list[VotingTrees] | None = field(default=None, repr=False, compare=False)

    @classmethod
    def train(
        cls,
        df: DataFrame,
        forest: Forest = DEFAULT_FOREST,
        features: Sequence[str] = FEATURES,
        label: str = LABEL,
    ) -> "Classifier":
        """Fit the forest on the valid rows with balanced class weights."""
        spark = df.sparkSession
        rows = filter_usable_rows(df, features, label).select(
            *features, col(label).cast("string")
        )
        class_counts = dict(
            class_sizes(rows, label).orderBy(label).limit(MAX_CLASSES + 1).collect()
        )
        if not class_counts:
            raise ValueError(
                "No usable training rows: each needs a label and finite features"
            )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(
                f"{label} has over {MAX_CLASSES} distinct values, too many for a class label"
            )
        distinct_df = _number_duplicates(rows)
        fraction = (forest.max_training_rows or math.inf) / sum(class_counts.values())
        if fraction < 1:
            keys = distinct_df.columns
            flagged_df = flag_sample(
                distinct_df,
                keys,
                lambda size: ceil(size * fraction),
                [label],
                forest.seed,
                "train",
            )
            rows = distinct_df = flagged_df.filter("selected").select(keys)
            class_counts = {
                name: math.ceil(size * fraction) for name, size in class_counts.items()
            }
        n_rows = sum(class_counts.values())

        label_code = array_position(lit(list(class_counts)), col(label)) - 1
        weights = [
            n_rows / (len(class_counts) * size) for size in class_counts.values()
        ]
        if get_slice_count(spark, n_rows) == 1:
            models = _fit_from_rows(
                distinct_df, features, label_code, weights, n_rows, forest
            )
            tree_arrays = None
        else:
            thresholds = _compute_thresholds(
                distinct_df, features, label_code, weights, n_rows, forest
            )
            encoded_df = rows.select(*features, label_code.cast("int").alias("_code"))
            models, tree_arrays = _fit_from_counts(
                encoded_df, features, thresholds, np.array(weights), forest
            )
        return cls(list(features), list(class_counts), n_rows, models, tree_arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved model."""
        *metadata, n_subforests = (
            spark.read.schema(DESCRIPTION_SCHEMA).parquet(f"{path}/description").first()
        )
        load_jobs = [
            partial(RandomForestClassificationModel.load, f"{path}/grove-{i}")
            for i in range(n_subforests)
        ]
        return cls(*metadata, run_concurrently(spark, load_jobs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one. A partial write is never visible at ``path``."""
        metadata = (self.features, self.labels, self.training_samples, len(self.groves))
        metadata_df = create_local_dataframe(spark, [metadata], DESCRIPTION_SCHEMA)

        def write_model(folder: str) -> None:
            save_jobs = [
                partial(model.save, f"{folder}/grove-{i}")
                for i, model in enumerate(self.groves)
            ]
            run_concurrently(
                spark,
                [
                    *save_jobs,
                    partial(metadata_df.write.parquet, f"{folder}/description"),
                ],
            )

        replace_folder(spark, path, write_model, own="grove-*,description")

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as each feature's fraction of the total impurity decrease."""
        subforest_importances = [
            model.featureImportances.toArray() for model in self.groves
        ]
        mean = np.average(
            subforest_importances,
            axis=0,
            weights=[model.getNumTrees for model in self.groves],
        )
        return dict(zip(self.features, mean.tolist()))

    @cached_property
    def _voters(self) -> Broadcast:
        """Broadcast the sub-forests as plain tuples of arrays, which executors can unpickle without this package."""
        spark = SparkSession.active()
        tree_arrays = self.grown or run_concurrently(
            spark, [partial(as_voters, spark, model) for model in self.groves]
        )
        return spark.sparkContext.broadcast([tuple(arrays) for arrays in tree_arrays])

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``scored``, ``prediction``, ``confidence`` and ``probabilities`` to a batch or streaming DataFrame.

        Probabilities are averaged over the trees. Rows with an invalid feature are kept, with ``scored`` false and
        the other added columns null.
        """
        return self._with_answers(ensure_min_partitions(df))

    def _with_answers(self, df: DataFrame) -> DataFrame:
        probabilities_df = df.withColumn(
            "_shares",
            class_probabilities(self._voters, self.features, len(self.labels)),
        )
        is_valid = null_as_false(all_finite(self.features))
        output_exprs = {
            "prediction": lit(self.labels)[
                F.expr("array_position(_shares, array_max(_shares)) - 1")
            ],
            "confidence": array_max("_shares"),
            "probabilities": col("_shares"),
        }
        output_cols = [
            when(is_valid, expr).alias(name) for name, expr in output_exprs.items()
        ]
        return probabilities_df.select(
            *df.columns, is_valid.alias("scored"), *output_cols
        )

    def confusion(
        self, df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute confusion counts over the valid rows. Labels unseen in training count as misclassified.

        Rows that no split threshold separates get the same prediction, so rows are counted per cell of the
        threshold grid and only the lower corner of each cell is scored.
        """
        features = self.features
        feature_cols = [finite_or_null(name).alias(name) for name in features]
        # Reserve the first bin for invalid values. Its lower bound is -inf, so they remain invalid.
        thresholds = [
            np.append(-math.inf, splits)
            for splits in collect_split_thresholds(self._voters.value, len(features))
        ]
        cell_counts = count_cells(
            df.select(*by, *feature_cols, col(label).cast("string")),
            features,
            thresholds,
            [*by, label],
        )
        lower_bounds = [lit([-math.inf, *bin_starts(splits)]) for splits in thresholds]
        corners_df = cell_counts.withColumns(
            {name: bounds[col(name)] for name, bounds in zip(features, lower_bounds)}
        )
        return confusion_counts(
            self._with_answers(corners_df), label, by=by, times="_rows"
        )

    def evaluate(self, df: DataFrame, label: str = LABEL) -> Scores:
        """Compute accuracy and weighted F1 over the valid rows."""
        return Scores.of(self.confusion(df, label))
