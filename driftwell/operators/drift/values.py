"""Long-format data (one row per value), which lets a single query plan test all columns of a table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from driftwell.functions.batches import rebatch
from driftwell.functions.cleaning import quoted
from driftwell.functions.divergence import BINS
from driftwell.operators.prepare import union_all, union_with_source
from driftwell.session import MAX_SLICES, rows_per_slice, register_module_by_value

register_module_by_value(__name__)

_VALUE_COUNTS_SCHEMA = (
    "period long, column_no int, number double, category string, count long"
)


@dataclass(frozen=True)
class Wanted:
    """Selects which expensive metrics to compute. Each is either exact at any data size or omitted.

    ``distinct`` enables ``n_distinct``, which requires shuffling every value. ``distance`` enables ``wasserstein`` and
    ``normalised_distance``. ``distance_limit`` enables ``distance_reached``, which flags a normalised distance at or
    above that limit. The flag is all a drift vote needs and requires less sorting than the distance itself. ``bins`` is
    the number of bins for the stability index.
    """

    distinct: bool = True
    distance: bool = True
    distance_limit: float | None = None
    bins: int = BINS

    @classmethod
    def for_vote(cls, distance_limit: float, bins: int = BINS) -> "Wanted":
        """Select only the metrics required for the three detectors' flags."""
        return cls(
            distinct=False, distance=False, distance_limit=distance_limit, bins=bins
        )


ALL_METRICS = Wanted()


@dataclass(frozen=True)
class Pool:
    """The union of both sides of a comparison, with columns aliased to avoid collisions with internal columns.

    In ``rows``, the ``groups`` columns are renamed ``group_0``, ``group_1``, etc., and the tested columns ``cell_0``,
    etc. The weights ``b`` and ``c`` are 1 for baseline and comparison rows respectively, and 0 otherwise.
    ``few_groups`` indicates that the groups do not need to be counted.
    """

    rows: DataFrame
    groups: Sequence[str]
    features: Sequence[str]
    categoricals: Sequence[str]
    few_groups: bool

    @classmethod
    def of(
        cls,
        baseline: DataFrame,
        compared: DataFrame,
        by: Sequence[str],
        features: Sequence[str],
        categoricals: Sequence[str],
        expected_groups: DataFrame | None = None,
    ) -> "Pool":
        """Union two tables, adding a zero-weight placeholder row for each of the few ``expected_groups``."""
        key_exprs = _alias_by_index("group", by)
        value_exprs = _alias_by_index("cell", [*features, *categoricals])
        dfs = [
            baseline.selectExpr(*key_exprs, *value_exprs, "1 AS b", "0 AS c"),
            compared.selectExpr(*key_exprs, *value_exprs, "0 AS b", "1 AS c"),
        ]
        if expected_groups is not None:
            dfs.append(expected_groups.selectExpr(*key_exprs, "0 AS b", "0 AS c"))
        return cls(
            union_all(dfs),
            by,
            features,
            categoricals,
            few_groups=expected_groups is not None,
        )

    @property
    def by(self) -> list[str]:
        """The group columns of ``rows``."""
        return [f"group_{i}" for i in range(len(self.groups))]

    @property
    def named_groups(self) -> list[Column]:
        """The group columns, aliased back to their original names."""
        return [col(key).alias(name) for key, name in zip(self.by, self.groups)]

    @property
    def columns(self) -> list[str]:
        """The original names of the tested columns, ordered by ``column_no``."""
        return [*self.features, *self.categoricals]

    @property
    def typed_cells(self) -> list[Column]:
        """The tested columns of ``rows``, with features cast to double and categoricals to string."""
        dtypes = ["double"] * len(self.features) + ["string"] * len(self.categoricals)
        return [col(f"cell_{i}").cast(dtype) for i, dtype in enumerate(dtypes)]

    @cached_property
    def values(self) -> DataFrame:
        """The rows unpivoted by :func:`stack_values`, with the group columns and weights."""
        value_cols = [f"cell_{i}" for i in range(len(self.columns))]
        n_features = len(self.features)
        return stack_values(
            self.rows,
            [*self.by, "b", "c"],
            value_cols[:n_features],
            value_cols[n_features:],
        )

    @property
    def weighted_values(self) -> DataFrame:
        """Like :attr:`values`, but duplicates may be pre-aggregated into one row with summed weights."""
        return self.values

    def gather(self, counts: DataFrame) -> DataFrame:
        """Return the materialized counts of :attr:`weighted_values`, partitioned for aggregation by value range."""
        return counts


class _PeriodPool(Pool):
    """A pool in which each period's sample is also the next period's baseline."""

    @cached_property
    def _scan_tasks(self) -> int:
        return max(self.rows.rdd.getNumPartitions(), 1)

    @property
    def weighted_values(self) -> DataFrame:
        """Value counts, computed once and emitted as both a period's sample and the next period's baseline.

        A ``groupBy`` would make each scan task hold all of its distinct values. Instead, values are pre-aggregated one
        slice at a time, then spread over enough partitions that none has more values than a scan task has rows.
        """
        n_features = len(self.features)
        typed_cols = self.typed_cells
        value_cols = ["column_no", "value", "category"]
        rows = self.rows.filter("c = 1").select(
            col("group_0").cast("long").alias("period"), *typed_cols
        )
        partial_counts = rows.mapInArrow(
            partial(_count_batch_values, n_features, rows_per_slice(rows.sparkSession)),
            _VALUE_COUNTS_SCHEMA,
        )
        period = col("period").cast(self.rows.schema["group_0"].dataType)
        sort_key = F.expr(
            f"coalesce({_finite_or_null_sql('number')}, {text_value('category')})"
        )
        n_partitions = min(2 * len(typed_cols) * self._scan_tasks, MAX_SLICES)
        counts = partial_counts.withColumns(
            {"period": period, "value": sort_key}
        ).repartition(n_partitions, "column_no", "value")
        return counts.selectExpr(
            "stack(2, period + 1, count, 0L, period, 0L, count) AS (group_0, b, c)",
            *value_cols,
        )

    def gather(self, counts: DataFrame) -> DataFrame:
        """Coalesce to the scan's smaller partition count, since each task shuffles totals for nearly every range."""
        return counts.coalesce(self._scan_tasks)


def _count_batch_values(
    n_features: int, slice_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-period value counts for each column after ``period``, in chunks of about ``slice_rows`` rows."""
    for chunk in rebatch(batches, slice_rows):
        for column_no, name in enumerate(chunk.column_names[1:]):
            counts = chunk.group_by(["period", name], use_threads=False).aggregate(
                [([], "count_all")]
            )
            # Sorting makes adjacent rows similar, which improves shuffle compression.
            counts = counts.sort_by([("period", "ascending"), (name, "ascending")])
            n = counts.num_rows
            is_numeric = column_no < n_features
            output_cols = {
                "period": counts["period"],
                "column_no": pa.repeat(pa.scalar(column_no, pa.int32()), n),
                "number": counts[name] if is_numeric else pa.nulls(n, pa.float64()),
                "category": (
                    pa.nulls(n, pa.string())
                    if is_numeric
                    else counts[name].cast(pa.string())
                ),
                "count": counts["count_all"],
            }
            yield from pa.table(output_cols).to_batches()


def _alias_by_index(prefix: str, names: Sequence[str]) -> list[str]:
    return [f"{quoted(name)} AS {prefix}_{i}" for i, name in enumerate(names)]


@dataclass(frozen=True)
class Samples:
    """A baseline and a comparison sample, compared separately for each group of the ``by`` columns.

    Both tables must have those columns; rows with a null group key are dropped. If the groups are few and known, list
    them in ``expected`` to report them even when neither side has rows for them.
    """

    baseline: DataFrame
    compared: DataFrame
    by: Sequence[str] = ()
    expected: DataFrame | None = None

    @classmethod
    def for_each(
        cls,
        baseline: DataFrame,
        tables: Mapping[str, DataFrame],
        source_col: str = "dataset",
    ) -> "Samples":
        """Compare one baseline with each of a few named tables. For many tables, see ``shared_baseline``."""
        table_names = explode(lit(list(tables))).alias(source_col)
        expected_groups = baseline.sparkSession.range(0, 1, 1, 1).select(table_names)
        return cls(
            baseline.select(table_names, "*"),
            union_with_source(tables, source_col),
            [source_col],
            expected_groups,
        )

    def pool(self, features: Sequence[str], categoricals: Sequence[str] = ()) -> Pool:
        """Union the given columns of both samples into a :class:`Pool`."""
        expected_groups = (
            self.expected if self.by else self.baseline.sparkSession.range(0, 1, 1, 1)
        )
        dfs = [drop_null_keys(df, self.by) for df in (self.baseline, self.compared)]
        return Pool.of(*dfs, self.by, features, categoricals, expected_groups)


@dataclass(frozen=True)
class ConsecutivePeriods:
    """Samples that compare each integer ``period``, such as a year, with the previous one in a single table scan."""

    table: DataFrame
    period: str

    def pool(self, features: Sequence[str], categoricals: Sequence[str] = ()) -> Pool:
        """Build a pool that contains each row twice: in its period's sample and in the next period's baseline."""
        period = quoted(self.period)
        stack_expr = (
            f"stack(2, {period} + 1, 1, 0, {period} + 0, 0, 1) AS (group_0, b, c)"
        )
        value_exprs = _alias_by_index("cell", [*features, *categoricals])
        rows = drop_null_keys(self.table, [self.period]).selectExpr(
            stack_expr, *value_exprs
        )
        return _PeriodPool(rows, [self.period], features, categoricals, few_groups=True)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, this filter is pushed down to the scan."""
    return (
        df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        if keys
        else df
    )


def _finite_or_null_sql(number: str) -> str:
    # Adding 0 normalises -0.0 to 0.0.
    return f"IF(abs({number}) < double('inf'), {number} + 0D, NULL)"


def text_value(text: str) -> str:
    """Return a SQL expression that hashes a category to a numeric sort key."""
    return f"IF({text} IS NULL, NULL, double(hash({text})))"


def stack_values(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    categoricals: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``id_cols``, ``column_no``, ``value`` and ``category``.

    Features are numbered first. ``value`` is null where the input is null, NaN or infinite. For a categorical it
    is a hash, so it can be sorted and sliced like a number, while ``category`` disambiguates hash collisions.
    """
    numeric_exprs = [f"double({quoted(name)})" for name in features]
    string_exprs = [f"string({quoted(name)})" for name in categoricals]
    value_exprs = [
        *map(_finite_or_null_sql, numeric_exprs),
        *map(text_value, string_exprs),
    ]
    when_clauses = " ".join(
        f"WHEN {column_no} THEN {expr}"
        for column_no, expr in enumerate(string_exprs, start=len(numeric_exprs))
    )
    category_expr = (
        f"CASE _column_no {when_clauses} END" if string_exprs else "string(NULL)"
    )
    stacked = df.selectExpr(
        "*", f"posexplode(array({', '.join(value_exprs)})) AS (_column_no, _value)"
    )
    output_exprs = (
        "_column_no AS column_no",
        "_value AS value",
        f"{category_expr} AS category",
    )
    return stacked.selectExpr(*map(quoted, id_cols), *output_exprs)


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_no`` to its column name."""
    return lit(list(columns))[col("column_no")]


def count_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the counts ``b`` and ``c`` of each distinct value, with partial aggregation before the shuffle.

    Missing values are kept as one row with counts of 0; ``b_rows`` and ``c_rows`` include them.
    """
    return values.groupBy(*by, "column_no", "value", "category").agg(
        F.expr("sum(b) AS b_rows"),
        F.expr("sum(c) AS c_rows"),
        F.expr("IF(value IS NULL, 0, sum(b)) AS b"),
        F.expr("IF(value IS NULL, 0, sum(c)) AS c"),
    )
