"""Class balancing with SMOTE (Chawla et al., 2002), which interpolates new rows between same-class neighbours."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit

from driftwell.functions.draws import HashRandom
from driftwell.operators.joins import join_lookup, collect_or_materialize
from driftwell.operators.neighbours import EXACT, Tolerance, with_neighbours
from driftwell.operators.perturb import gaussian_jitter
from driftwell.operators.prepare import class_sizes, union_all, filter_usable_rows
from driftwell.operators.sampling import draw_rows
from driftwell.schema import FEATURES, LABEL, SEED
from driftwell.session import materialize

# Minimum target row count after balancing, maximum neighbours to sample from, and jitter in standard deviations.
TARGET_TOTAL = 900
MAX_NEIGHBOURS = 3
AUGMENT_JITTER = 0.03


@dataclass(frozen=True)
class BalancePlan:
    """A class balancing plan. ``rows`` holds the eligible rows, and ``classes`` their ``class_rows`` counts."""

    rows: DataFrame
    classes: DataFrame
    features: Sequence[str]
    label: str
    n_rows: int
    n_classes: int
    quota: int
    k_neighbours: int

    @property
    def balanced_rows(self) -> int:
        """The total row count after balancing."""
        return self.n_classes * self.quota

    def per_class(self) -> DataFrame:
        """Return the plan as a DataFrame, with the number of synthetic rows to generate per class."""
        return self.classes.select(
            self.label,
            col("class_rows").alias("n_rows"),
            lit(self.n_classes).alias("n_classes"),
            lit(self.quota).cast("bigint").alias("quota"),
            (self.quota - col("class_rows")).alias("n_new"),
            lit(self.k_neighbours).alias("k_neighbours"),
        )


def plan_balance(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    target_total: int = TARGET_TOTAL,
    max_neighbours: int = MAX_NEIGHBOURS,
) -> BalancePlan:
    """Select the eligible rows and compute the quota, the target row count per class.

    Incomplete rows are excluded, as are single-row classes, which have no neighbours. The quota is an equal share
    of ``target_total`` or the majority class size, whichever is larger, so no class is ever downsampled.
    """
    usable_df = filter_usable_rows(df, features, label)
    class_counts = collect_or_materialize(
        class_sizes(usable_df, label).filter("class_rows > 1")
    )
    stats = class_counts.agg(
        count("*"), F.sum("class_rows"), F.min("class_rows"), F.max("class_rows")
    ).first()
    n_classes, n_rows, min_class_size, max_class_size = (stat or 0 for stat in stats)
    return BalancePlan(
        rows=join_lookup(usable_df, class_counts.select(label), [label]).select(
            df.columns
        ),
        classes=class_counts,
        features=features,
        label=label,
        n_rows=n_rows,
        n_classes=n_classes,
        quota=max(target_total // n_classes, max_class_size) if n_classes else 0,
        k_neighbours=max(1, min(max_neighbours, min_class_size - 1)),
    )


def oversample(
    plan: BalancePlan, key: str, seed: int = SEED, tolerance: Tolerance = EXACT
) -> DataFrame:
    """Return the plan's rows plus the synthetic rows needed to bring each class up to the quota.

    A synthetic row has a null key and is interpolated from ``parent_id`` to ``neighbour_id`` by the fraction ``gap``.
    It is uniquely identified by its label and ``draw_no``.
    """
    features, label = plan.features, plan.label
    original_df = plan.rows.select(label, key, *features)
    sample_sizes = plan.per_class().filter("n_new > 0")
    sample_sizes = sample_sizes.select(
        label, col("n_rows").alias("pool_rows"), col("n_new").alias("n_draws")
    )
    candidates_df = join_lookup(original_df, sample_sizes.select(label), [label])
    parents_df = materialize(
        draw_rows(candidates_df, [key], sample_sizes, [label], seed)
    )
    neighbours_df = with_neighbours(
        parents_df,
        candidates_df,
        key,
        plan.k_neighbours,
        features,
        label,
        tolerance,
        plan.balanced_rows,
    )

    rng = HashRandom([label, "draw_no"], seed)
    neighbour = element_at(
        "neighbours", rng.position("neighbour", plan.k_neighbours).cast("int")
    )
    interpolated_cols = [
        (col(name) + col("gap") * (col("neighbour.point")[axis] - col(name))).alias(
            name
        )
        for axis, name in enumerate(features)
    ]
    synthetic_df = neighbours_df.withColumns(
        {"neighbour": neighbour, "gap": rng.unit("gap")}
    ).select(
        label,
        *interpolated_cols,
        lit(True).alias("is_synthetic"),
        "draw_no",
        col(key).alias("parent_id"),
        col("neighbour.id").alias("neighbour_id"),
        "gap",
    )
    return union_all([original_df.withColumn("is_synthetic", lit(False)), synthetic_df])


def augmented_keys(key: str, label: str = LABEL) -> list[str]:
    """Return the composite key columns of an oversampled DataFrame."""
    return ["is_synthetic", label, key, "draw_no"]


def augment(
    plan: BalancePlan,
    key: str,
    jitter: float = AUGMENT_JITTER,
    seed: int = SEED,
    tolerance: Tolerance = EXACT,
) -> DataFrame:
    """Oversample, then add Gaussian jitter to all rows so that synthetic rows are not exact linear interpolations."""
    keys = augmented_keys(key, plan.label)
    oversampled_df = materialize(
        oversample(plan, key, seed, tolerance).select(*keys, *plan.features)
    )
    return gaussian_jitter(oversampled_df, keys, jitter, plan.features, seed)
