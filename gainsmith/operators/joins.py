"""Join and repartition helpers that preserve parallelism under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.workspace import checkpoint, materialize, get_task_count

_ROUTE_COLUMN = "_route"
_MAX_BROADCAST_KEYS = 1_000_000
_BLOOM_FILTER_WORDS = 2**19


def _validate_join_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> None:
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"Join keys differ in type: {mismatched_keys}")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    where: str = "true",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``keys``, to a lookup with at most a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both
    sides of the join come directly from a shuffle and nothing downstream relies on its
    partitioning. A lookup just aggregated by the same keys breaks the first condition, and a
    subsequent aggregation or join breaks the second. Adding a hash of the keys to the join
    condition gives the join its own shuffles, so skew handling always applies. No broadcast is
    forced: Spark chooses a broadcast join when the lookup is small enough.

    Join keys must have the same types on both sides, otherwise they would hash differently.
    ``where`` is an additional SQL join condition.
    """
    _validate_join_key_types(df, lookup_df, keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    equality_op = "<=>" if match_nulls else "="
    key_aliases = {key: f"_their_{key}" for key in (_ROUTE_COLUMN, *keys)}
    lookup_df = lookup_df.selectExpr(
        f"{key_hash} AS {key_aliases[_ROUTE_COLUMN]}",
        *(f"`{name}` AS `{key_aliases.get(name, name)}`" for name in lookup_df.columns),
    )
    join_condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return (
        df.selectExpr("*", f"{key_hash} AS {_ROUTE_COLUMN}")
        .join(lookup_df, F.expr(f"{join_condition} AND ({where})"), how)
        .drop(_ROUTE_COLUMN, *key_aliases.values())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_KEYS else df


def get_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df`` for use in a join; see :func:`broadcast_if_small`."""
    return broadcast_if_small(df.select(*keys).distinct())


def repartition_across_cores(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition across all cores before work that is expensive relative to the data size."""
    return df.repartition(get_task_count(df.sparkSession), *partition_cols)


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left_df`` whose keys are in ``right_df``, treating nulls as equal."""
    return skew_safe_join(
        left_df, right_df.select(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left_df`` whose keys are not in ``right_df``, treating nulls as equal."""
    return skew_safe_join(
        left_df, right_df.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


class BloomFilter:
    """Test which rows may match a row of ``keys`` on its columns, without shuffling them.

    Each key sets one bit in a broadcast table of bounded size, so adding keys only raises the
    false positive rate: 3% for a million keys. Rows with equal keys get the same result, and
    nulls are treated as equal.
    """

    def __init__(self, keys: DataFrame) -> None:
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        self._keys = keys
        self._word = F.expr(f"shiftright({key_hash}, 6) & {_BLOOM_FILTER_WORDS - 1}")
        self._bit = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
        words = keys.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bit).alias("_bits")
        )
        self._words = F.broadcast(materialize(words, compact=True))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._sifted(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match a key."""
        return self._sifted(df, False)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        _validate_join_key_types(df, self._keys, self._keys.columns)
        is_bit_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(self._bit) != 0
        # An inner join lets AQE skip reading the input when the Bloom filter is empty.
        joined = df.join(
            self._words,
            self._word == F.col("_word"),
            "inner" if keep_matches else "left",
        )
        return joined.filter(is_bit_set == keep_matches).drop("_word", "_bits")
