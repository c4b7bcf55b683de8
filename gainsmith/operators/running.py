"""Skew-tolerant window aggregates.

A window processes each group in a single task, which does not scale when a dealer's position holds
a third of all trades. :func:`apply_per_group` detects such skewed groups by sampling. Regular groups
use plain windows. Oversized groups are range-partitioned into consecutive blocks; each block is
windowed independently and then combined with a running aggregate of the other blocks' summaries.
Both strategies give the same results, so callers write their logic once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gainsmith.operators.joins import skew_safe_join
from gainsmith.workspace import materialize, materialize_buckets, get_task_count

GROUP_ROWS_SETTING = "spark.gainsmith.maxRowsPerWindowGroup"

_DEFAULT_BLOCK_ROWS = 250_000
_SAMPLED_ROWS_PER_BLOCK = 200
_MAX_BLOCKS = 100_000
_BUCKET_ROWS = 1_000_000
# Caps the number of group hashes collected to the driver. Any group beyond the cap holds less
# than 1/10,000 of the rows, and is still computed in full by a plain window.
_MAX_SPLIT_GROUPS = 10_000
_BLOCK_COLUMN = "_block"
_OVERSIZED_COLUMN = "is_oversized"


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    SO_FAR = auto()
    EARLIER = auto()
    LATER = auto()
    ALL = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to merge two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    span: WindowFrame


def window_sum(
    value: Column, frame: WindowFrame = WindowFrame.SO_FAR
) -> WindowAggregate:
    """Sum the non-null values in the frame; the result is null if there are none."""
    return WindowAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value, frame
    )


def window_max(
    value: Column, frame: WindowFrame = WindowFrame.SO_FAR
) -> WindowAggregate:
    """Take the maximum non-null value in the frame."""
    return WindowAggregate(F.max, F.greatest, value, frame)


def window_min(
    value: Column, frame: WindowFrame = WindowFrame.SO_FAR
) -> WindowAggregate:
    """Take the minimum non-null value in the frame."""
    return WindowAggregate(F.min, F.least, value, frame)


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str | Column], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if frame is WindowFrame.ALL:
        return window
    if frame is WindowFrame.LATER:
        # Reverse the sort: Spark recomputes an unbounded-following frame for every row, but
        # evaluates an unbounded-preceding frame incrementally.
        order_by = [F.desc(column) for column in order_by]
    frame_end = Window.currentRow if frame is WindowFrame.SO_FAR else -1
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class GroupingStrategy:
    """How groups are sorted: unsplit, or range-partitioned into a number of blocks."""

    keys: Sequence[str]
    blocks: int = 0

    def ordered(self, df: DataFrame, *order_by: str | Column) -> "Ordered":
        """Sort each group ascending, nulls first. The sort key must not have large runs of ties."""
        if self.blocks:
            partitioned_df = df.repartitionByRange(self.blocks, *self.keys, *order_by)
            # Range bounds are sampled, so materialize to keep block IDs stable across reuse.
            df = materialize(
                partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id()),
                compact=True,
            )
        return Ordered(df, self, order_by)


@dataclass(frozen=True)
class Ordered:
    """Rows with a fixed sort order within each group, ready for window aggregates."""

    table: DataFrame
    groups: GroupingStrategy
    order: Sequence[str | Column]
    one_block_per_task: bool = False

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all aggregate columns added so far."""
        return self.table.drop(_BLOCK_COLUMN)

    def with_totals(self, **aggregates: WindowAggregate) -> Self:
        """Add a column for each aggregate. Later calls may reference these columns."""
        if self.groups.blocks:
            return replace(
                self, table=self._blockwise(aggregates), one_block_per_task=True
            )
        return replace(
            self, table=self.table.withColumns(self._over(self.groups.keys, aggregates))
        )

    def reordered(
        self, columns: Sequence[str | Column], *order_by: str | Column
    ) -> "Ordered":
        """Select the group keys and ``columns``, and re-sort each group by ``order_by``."""
        df = self.table.select(*self.groups.keys, *columns)
        if self.groups.blocks:
            # Materialize so that sampling the new range bounds does not recompute the aggregates.
            df = materialize(df, compact=True)
        return self.groups.ordered(df, *order_by)

    def _over(
        self, keys: Sequence[str], aggregates: dict[str, WindowAggregate]
    ) -> dict[str, Column]:
        return {
            name: agg.aggregate(agg.value).over(
                _build_window_spec(keys, self.order, agg.span)
            )
            for name, agg in aggregates.items()
        }

    def _blockwise(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        keys = self.groups.keys
        block_keys = [_BLOCK_COLUMN, *keys]
        block_summaries_df = self.table.groupBy(*block_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        local_cols = self._over(block_keys, aggregates)
        carry_cols = {}
        combined_cols = {}
        for name, agg in aggregates.items():
            frame = WindowFrame.EARLIER if agg.span is WindowFrame.SO_FAR else agg.span
            carry_name = f"_carried_{name}"
            carry_cols[carry_name] = agg.aggregate(F.col(name)).over(
                _build_window_spec(keys, [_BLOCK_COLUMN], frame)
            )
            combined_cols[name] = (
                F.col(carry_name)
                if frame is WindowFrame.ALL
                else agg.combine(local_cols[name], F.col(carry_name))
            )
        # Safe to broadcast: blocks are ranges, so there are at most _MAX_BLOCKS + _MAX_SPLIT_GROUPS rows.
        carry_df = F.broadcast(
            block_summaries_df.withColumns(carry_cols).select(*block_keys, *carry_cols)
        )
        df = self.table
        if not self.one_block_per_task:
            df = df.repartitionById(self.groups.blocks, _BLOCK_COLUMN)
        return (
            skew_safe_join(df, carry_df, block_keys, match_nulls=True)
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )


def _detect_oversized_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[list[int], int, int]:
    """Sample ``df`` and return the oversized groups' hashes, their block count and the overall bucket count.

    Unless the session configures a limit, a group is not split if it is small or no larger than
    the average number of rows per task, since it would not cause a straggler.
    """
    spark = df.sparkSession
    configured_limit = spark.conf.get(GROUP_ROWS_SETTING, None)
    rows_per_block = int(configured_limit or _DEFAULT_BLOCK_ROWS)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_BLOCK / rows_per_block)
    estimated_sizes = dict(
        df.select(F.xxhash64(*keys).alias("group"))
        .sample(sample_fraction, seed=0)
        .rollup("group")
        .agg((F.count("*") / sample_fraction).alias("rows"))
        .filter(F.col("rows") > rows_per_block)
        .orderBy(F.desc("rows"))
        .limit(_MAX_SPLIT_GROUPS)
        .collect()
    )
    num_tasks = get_task_count(spark)
    num_cores = spark.sparkContext.defaultParallelism
    total_rows = estimated_sizes.pop(None, 0)
    avg_rows_per_task = total_rows / num_tasks
    oversized_sizes = {
        group_hash: size
        for group_hash, size in estimated_sizes.items()
        if configured_limit or size > avg_rows_per_task
    }
    num_blocks = (
        ceil(sum(oversized_sizes.values()) / rows_per_block / num_cores) * num_cores
    )
    num_buckets = max(ceil(total_rows / _BUCKET_ROWS / num_cores) * num_cores, 1)
    return (
        list(oversized_sizes),
        min(num_blocks, 4 * num_tasks, _MAX_BLOCKS),
        min(num_buckets, _MAX_BLOCKS),
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupingStrategy], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each group of ``keys`` independently, to ``df``.

    ``sized_by`` is an optional DataFrame that is cheaper to scan than ``df`` and whose groups are
    at least as large, such as the raw input. It is used only to decide which groups to split.
    """
    oversized_hashes, num_blocks, _ = _detect_oversized_groups(
        df if sized_by is None else sized_by, keys
    )
    if not oversized_hashes:
        return transform(df, GroupingStrategy(keys))

    # Partition the output by the oversized flag so that each branch reads only its own rows.
    df = materialize(
        df.withColumn(_OVERSIZED_COLUMN, F.xxhash64(*keys).isin(oversized_hashes)),
        _OVERSIZED_COLUMN,
    )
    regular_df, oversized_df = (
        df.filter(F.col(_OVERSIZED_COLUMN) == flag).drop(_OVERSIZED_COLUMN)
        for flag in (False, True)
    )
    return transform(regular_df, GroupingStrategy(keys)).unionByName(
        transform(oversized_df, GroupingStrategy(keys, num_blocks))
    )


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sized_by: DataFrame | None = None,
    force_materialize: bool = False,
) -> list[tuple[DataFrame, GroupingStrategy]]:
    """Separate regular and oversized groups, as in :func:`apply_per_group`, for repeated use.

    If any group is oversized or ``force_materialize`` is set, the rows are computed and shuffled
    once, then stored sorted by ``order_by``. Later operations on regular groups need no shuffle.
    """
    oversized_hashes, num_blocks, num_buckets = _detect_oversized_groups(
        df if sized_by is None else sized_by, keys
    )
    if not oversized_hashes and not force_materialize:
        # The session's partition count may be too low for a task to sort its rows in memory.
        partition_args = (
            [num_buckets] if num_buckets > get_task_count(df.sparkSession) else []
        )
        return [(df.repartition(*partition_args, *keys), GroupingStrategy(keys))]

    # Each task writes one bucket of regular groups and an even share of the oversized groups.
    is_oversized = F.xxhash64(*keys).isin(oversized_hashes)
    partition_id = F.pmod(
        F.when(is_oversized, F.hash(*keys, *order_by)).otherwise(F.hash(*keys)),
        num_buckets,
    )
    df = df.repartitionById(num_buckets, partition_id).withColumn(
        _OVERSIZED_COLUMN, is_oversized
    )
    bucketed_df, unbucketed_df = materialize_buckets(df, num_buckets, keys, order_by)
    regular_branch = bucketed_df.filter(~F.col(_OVERSIZED_COLUMN)).drop(
        _OVERSIZED_COLUMN
    ), GroupingStrategy(keys)
    oversized_branch = unbucketed_df.filter(_OVERSIZED_COLUMN).drop(
        _OVERSIZED_COLUMN
    ), GroupingStrategy(keys, num_blocks)
    return [regular_branch, oversized_branch] if oversized_hashes else [regular_branch]


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return each group's exact lower ``median`` and ``size``, the weighted count of non-null values."""

    def select_median(
        value_counts_df: DataFrame, strategy: GroupingStrategy
    ) -> DataFrame:
        count = F.col("count")
        windowed = strategy.ordered(value_counts_df, value_col).with_totals(
            reached=window_sum(count), size=window_sum(count, WindowFrame.ALL)
        )
        cumulative_count = F.col("reached")
        size = F.col("size")
        return windowed.rows.filter(
            (2 * cumulative_count >= size) & (2 * (cumulative_count - count) < size)
        ).select(*keys, F.col(value_col).alias("median"), "size")

    value_counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight).alias("count"))
    )
    return apply_per_group(
        value_counts_df, keys, select_median, df if sized_by is None else sized_by
    )
