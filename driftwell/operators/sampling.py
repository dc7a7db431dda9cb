"""Deterministic random ordering and exact-size sampling.

``keys`` are columns that together uniquely identify a row. Results depend only on the keys and the seed, never on
row order or partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    rint,
    row_number,
    shiftright,
    when,
)

from driftwell.functions.draws import HashRandom
from driftwell.operators.joins import find_hot_keys, join_lookup, salted_join
from driftwell.operators.ordering import SLICE, add_window_aggregates, add_row_numbers
from driftwell.operators.prepare import (
    repeat_rows,
    union_with_source,
    filter_usable_rows,
)
from driftwell.schema import FEATURES, LABEL, SEED
from driftwell.session import create_local_dataframe, get_parallel_slice_count

BASELINE_RATIO = 0.7
ADAPTATION_FRACTION = 0.3

_DRAW = "_draw"


def _add_random_sort_key(
    df: DataFrame, rng: HashRandom, purpose: str, n_rows: int | None
) -> DataFrame:
    """Add a random sort key and slice ID. The key is uniform, so its leading bits give even slices without sampling."""
    n_slices = get_parallel_slice_count(
        df.sparkSession, df.count() if n_rows is None else n_rows
    )
    leading_bits = shiftright(_DRAW, 64 - (n_slices - 1).bit_length())
    return df.withColumn(_DRAW, rng.bits(purpose)).withColumn(SLICE, leading_bits)


def shuffle_positions(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``shuffle_position``, each row's 1-based position in a random permutation of its group.

    Pass ``n_rows``, if known, to avoid counting the table.
    """
    keyed = _add_random_sort_key(df, HashRandom(keys, seed), "shuffle", n_rows)
    return add_row_numbers(keyed, by, [_DRAW, *keys], "shuffle_position").select(
        *df.columns, "shuffle_position"
    )


def flag_sample(
    df: DataFrame,
    keys: Sequence[str],
    sample_size_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
    seed: int = SEED,
    purpose: str = "sample",
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``group_rows``, ``sample_size`` and ``selected``, true for ``sample_size_fn(group_rows)`` rows per group.

    Selects the rows with the lowest random sort keys without a full sort. Per-slice row counts identify the slice
    that contains the cutoff, only that slice is ranked, and each row's sort key is then compared with the cutoff.
    The table itself is never shuffled.
    """
    keyed = _add_random_sort_key(df, HashRandom(keys, seed), purpose, n_rows)
    sample_size = sample_size_fn(col("group_rows")).cast("bigint")
    with_cutoffs = join_lookup(keyed, _find_sample_cutoffs(keyed, by, sample_size), by)
    is_selected = (col("sample_size") > 0) & (col(_DRAW) <= col("_last_draw"))
    return with_cutoffs.select(
        *df.columns, "group_rows", "sample_size", is_selected.alias("selected")
    )


def _find_sample_cutoffs(
    keyed: DataFrame, by: Sequence[str], sample_size: Column
) -> DataFrame:
    """Return each group's size, sample size and highest sampled sort key (its lowest key if the sample is empty)."""
    row_count = ("sum", "count")
    slice_counts = keyed.groupBy(*by, SLICE).count()
    cutoff_slices = (
        add_window_aggregates(
            slice_counts.withColumnRenamed(SLICE, "_no"),
            by,
            ["_no"],
            {"_earlier": row_count},
            {"group_rows": row_count},
        )
        .withColumn("sample_size", sample_size)
        .withColumn("_place", expr("greatest(sample_size, 1) - _earlier"))
        .filter("_place BETWEEN 1 AND count")
        .select(*by, col("_no").alias(SLICE), "group_rows", "sample_size", "_place")
    )
    rank_in_slice = row_number().over(Window.partitionBy(*by, SLICE).orderBy(_DRAW))
    return (
        join_lookup(keyed.select(*by, SLICE, _DRAW), cutoff_slices, [*by, SLICE])
        .withColumn("_found", rank_in_slice == col("_place"))
        .filter("_found")
        .select(*by, "group_rows", "sample_size", col(_DRAW).alias("_last_draw"))
    )


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share of a table must lie between 0 and 1, not {fraction}")
    return float(fraction)


def sample_exact(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    by: Sequence[str] = (),
    seed: int = SEED,
    purpose: str = "sample",
) -> DataFrame:
    """Flag ``fraction`` of each group as ``selected`` and add ``sample_size``, which is rounded half to even."""
    fraction = _validate_fraction(fraction)
    return flag_sample(
        df, keys, lambda count: rint(count * fraction), by, seed, purpose
    ).drop("group_rows")


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float = BASELINE_RATIO,
    label: str = LABEL,
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``split``: "baseline" for ``floor(class_rows * ratio)`` rows of each class and "clean" for the rest.

    Drops rows with a null label. Also adds ``class_rows`` and ``baseline_quota``.
    """
    ratio = _validate_fraction(ratio)
    labelled = df.filter(col(label).isNotNull())
    flagged = flag_sample(
        labelled,
        keys,
        lambda count: floor(count * ratio),
        [label],
        seed,
        "split",
        n_rows,
    )
    return flagged.select(
        *df.columns,
        col("group_rows").alias("class_rows"),
        col("sample_size").alias("baseline_quota"),
        when(col("selected"), "baseline").otherwise("clean").alias("split"),
    )


def draw_rows(
    pool: DataFrame,
    keys: Sequence[str],
    sample_sizes: DataFrame,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Sample rows uniformly with replacement, adding a 1-based ``draw_no`` within each group.

    ``sample_sizes`` has one row per group, with its row count in the pool (``pool_rows``) and the number of rows
    to sample (``n_draws``).
    """
    pool_rows, n_draws = sample_sizes.agg(F.sum("pool_rows"), F.sum("n_draws")).first()
    position = (
        HashRandom([*by, "draw_no"], seed)
        .position("draw", col("pool_rows"))
        .alias("shuffle_position")
    )
    draws = repeat_rows(sample_sizes, "n_draws", "draw_no").select(
        *by, "draw_no", position
    )
    indexed_pool = shuffle_positions(pool, keys, by, seed, pool_rows or 0)
    join_keys = [*by, "shuffle_position"]
    sampled = salted_join(
        draws, indexed_pool, join_keys, find_hot_keys(draws, join_keys, n_draws or 0)
    )
    return sampled.select("draw_no", *pool.columns)


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample rows with replacement. The sample size is ``fraction`` times the row count, rounded half to even."""
    n_rows = df.count()
    sample_sizes = create_local_dataframe(
        df.sparkSession,
        [(n_rows, round(n_rows * fraction))],
        "pool_rows long, n_draws long",
    )
    return draw_rows(df, keys, sample_sizes, seed=seed)


def build_adaptation_set(
    baseline: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    fraction: float = ADAPTATION_FRACTION,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Union the usable rows of both tables, setting ``in_training`` on the baseline and on a sample of ``current``.

    ``dataset`` identifies each row's source. Only ``current`` needs the key columns.
    """
    sampled = sample_exact(
        filter_usable_rows(current, features, label),
        keys,
        fraction,
        seed=seed,
        purpose="adapt",
    )
    return union_with_source(
        {
            "baseline": filter_usable_rows(baseline, features, label).withColumn(
                "in_training", lit(True)
            ),
            "current": sampled.select(
                *current.columns, col("selected").alias("in_training")
            ),
        }
    )
