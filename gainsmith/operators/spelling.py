"""Fuzzy matching of misspelled statement symbols to traded symbols.

Comparing every unknown symbol in an account with every traded symbol would be quadratic for a
large account. Instead, each symbol gets a few blocking signatures, chosen so that any two symbols
within edit distance two share at least one. Only symbols that share a signature are compared.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.text import normalize_identifier
from gainsmith.sources.schemas import POSITION_KEYS

_MAX_EDIT_DISTANCE = 2
_SEGMENT_COUNT = _MAX_EDIT_DISTANCE + 1
# Deletion signatures are more selective, but their number grows quadratically with text length.
_MAX_DELETION_TEXT_LENGTH = 24


def _deletion_variants(text: Column) -> Column:
    """Return the hashes of all variants of ``text`` with up to two characters deleted."""
    length = F.length(text)

    def delete_chars(first_pos: Column, second_pos: Column) -> Column:
        return F.concat(
            F.substr(text, F.lit(1), first_pos - 1),
            F.substr(text, first_pos + 1, second_pos - first_pos - 1),
            F.substr(text, second_pos + 1),
        )

    # A position past the end of the text deletes nothing.
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), length + 1),
            lambda first_pos: F.transform(
                F.sequence(first_pos + 1, F.greatest(length, first_pos) + 1),
                lambda second_pos: F.xxhash64(delete_chars(first_pos, second_pos)),
            ),
        )
    )


def _segment_signature(
    text: Column, length: Column, segment_index: Column, shift: Column
) -> Column:
    """Hash one of the equal segments of a text of the given ``length``, offset by ``shift``."""
    start, end = (
        F.floor(length * boundary / _SEGMENT_COUNT).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    return F.xxhash64(
        length, segment_index, F.substr(text, start + 1 + shift, end - start)
    )


def _segment_signatures(text: Column, max_offset: int) -> Column:
    """Return segment signatures for all length differences and shifts up to ``max_offset``.

    Two edits leave at least one of three segments intact, though shifted by up to two positions.
    """
    offsets = range(-max_offset, max_offset + 1)
    probes_sql = ", ".join(
        f"array{probe}" for probe in product(offsets, range(_SEGMENT_COUNT), offsets)
    )
    return F.transform(
        F.expr(f"array({probes_sql})"),
        lambda probe: _segment_signature(
            text, F.length(text) + probe[0], probe[1], probe[2]
        ),
    )


def _blocking_signatures(text: Column, max_offset: int) -> Column:
    """Generate join keys for matching ``text`` to texts whose length differs by up to ``max_offset``."""
    length, empty_array = F.length(text), F.array()
    deletion_hashes = F.when(
        length - max_offset <= _MAX_DELETION_TEXT_LENGTH, _deletion_variants(text)
    ).otherwise(empty_array)
    segment_hashes = F.when(
        length + max_offset > _MAX_DELETION_TEXT_LENGTH,
        _segment_signatures(text, max_offset),
    ).otherwise(empty_array)
    return F.explode(F.array_union(deletion_hashes, segment_hashes)).alias("signature")


def suggest_symbols(statements: DataFrame, sells: DataFrame) -> DataFrame:
    """For each symbol found only in an account's statements, suggest the closest found only in its sells.

    Surrounding spaces and ASCII case are ignored. Ties go to the lexicographically smallest symbol.
    """
    statement_keys_df = statements.select(*POSITION_KEYS, F.lit(True).alias("stated"))
    sell_keys_df = sells.select(*POSITION_KEYS, F.lit(False).alias("stated"))
    unmatched_df = (
        statement_keys_df.unionByName(sell_keys_df)
        .filter(F.col("symbol").isNotNull())
        .groupBy(*POSITION_KEYS)
        .agg(
            F.bool_or("stated").alias("is_stated"),
            F.bool_or(~F.col("stated")).alias("is_sold"),
        )
        .filter("is_stated <> is_sold")
        .withColumn("spelling", normalize_identifier(F.col("symbol")))
    )
    normalized_symbol = F.col("spelling")
    statement_only_df = unmatched_df.filter("is_stated").select(
        *POSITION_KEYS,
        normalized_symbol,
        _blocking_signatures(normalized_symbol, _MAX_EDIT_DISTANCE),
    )
    candidates_df = unmatched_df.filter("is_sold").select(
        "account_id",
        F.col("symbol").alias("suggested_symbol"),
        normalized_symbol.alias("suggested_spelling"),
        _blocking_signatures(normalized_symbol, 0),
    )
    return (
        statement_only_df.join(candidates_df, ["account_id", "signature"])
        .withColumn(
            "distance",
            F.levenshtein("spelling", "suggested_spelling", _MAX_EDIT_DISTANCE),
        )
        .filter(F.col("distance") >= 0)
        .groupBy(*POSITION_KEYS)
        .agg(F.min(F.struct("distance", "suggested_symbol")).alias("best"))
        .select(*POSITION_KEYS, "best.suggested_symbol", "best.distance")
    )
