"""Selective joins on wide rows, using a broadcast bitmap filter to avoid shuffling unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from fleetmeter.workspace import working_table

# Maximum number of rows (two longs each) in the broadcast bitmap, regardless of the number of keys.
BITMAP_WORDS = 2**21

_BIT_IS_SET = "coalesce(_bits & _bit, 0) != 0"


def flag_possible_matches(
    df: DataFrame, lookup: DataFrame, key: Column, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true for every row whose `key` is in `lookup`, with rare false positives.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), so false positives increase as it fills.
    """
    probed = df.withColumns(_get_bitmap_position(key)).join(
        _build_broadcast_bitmap(lookup, key), "_word", "left"
    )
    return probed.select(*df.columns, expr(_BIT_IS_SET).alias(flag_col))


def filter_possible_matches(df: DataFrame, lookup: DataFrame, key: Column) -> DataFrame:
    """Return the rows that `flag_possible_matches` would flag, using a semi join to drop the rest."""
    bitmap = _build_broadcast_bitmap(lookup, key).withColumnRenamed("_word", "_at")
    join_condition = expr(f"_word = _at AND {_BIT_IS_SET}")
    return (
        df.withColumns(_get_bitmap_position(key))
        .join(bitmap, join_condition, "left_semi")
        .select(*df.columns)
    )


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join `lookup`, which is unique on `key`. Duplicate keys in `df` must be in `lookup` and are deduplicated."""
    flagged = flag_possible_matches(df, lookup, col(key), "_noted")
    joined = flagged.filter("_noted").dropDuplicates([key]).join(lookup, key, "left")
    return (
        flagged.filter("NOT _noted")
        .unionByName(joined, allowMissingColumns=True)
        .drop("_noted")
    )


def filter_kept_documents(
    documents: DataFrame, decisions: DataFrame, key: Column, priority: Column
) -> DataFrame:
    """Return the row with the highest `priority` for each kept document, with all its columns.

    `decisions` holds each document's `key`, row count (`rows`) and `kept` flag. Documents missing from
    `decisions` are kept.
    """
    affected_keys = working_table(
        decisions.filter("NOT kept OR rows > 1").select("key", "kept"), "verdicts"
    )
    keyed = documents.select(
        key.alias("key"), priority.alias("preference"), struct("*").alias("document")
    )
    flagged = flag_possible_matches(keyed, affected_keys, col("key"), "noted")
    deduplicated = (
        flagged.filter("noted")
        .groupBy("key")
        .agg(max_by("document", "preference").alias("document"))
    )
    retained = deduplicated.join(affected_keys.filter("NOT kept"), "key", "left_anti")
    return (
        flagged.filter("NOT noted")
        .select("document.*")
        .union(retained.select("document.*"))
    )


def _get_bitmap_position(key: Column) -> dict[str, Column]:
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    return {"_word": word_index, "_bit": bit_mask}


def _build_broadcast_bitmap(lookup: DataFrame, key: Column) -> DataFrame:
    return broadcast(
        lookup.withColumns(_get_bitmap_position(key))
        .groupBy("_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
