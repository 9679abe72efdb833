"""A reproducible shuffle into shards, in built-in functions only.

Rows are numbered from 0, and a keyed Feistel network permutes the numbers (Black and Rogaway, 2002). Shard and slot
follow from the permuted number by division, so a new seed needs no new sort.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.columns import ROW_KEY, row_key, wrap_documents
from stationflow.toolkit.ranking import assign_ids

_FEISTEL_ROUNDS = 8


def _int_div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def permute_index(number: Column, n_rows: int, seed: int = 0) -> Column:
    """The image of ``number`` under a pseudo-random permutation of 0 to ``n_rows - 1``.

    The network permutes the smallest square that holds all rows. An image beyond the last row is encrypted again until
    it falls inside. Such a walk meets no spare value twice, so their count bounds it exactly.
    """
    side = isqrt(max(n_rows, 1) - 1) + 1

    def swap_halves(value: Column, step: Column) -> Column:
        left, right = _int_div(value, side), value % side
        return (
            right * side
            + (left + F.pmod(F.xxhash64(F.lit(seed), step, right), F.lit(side))) % side
        )

    def encrypted(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, swap_halves
        )

    image = encrypted(number.cast("bigint"))
    walk = F.array_repeat(
        F.lit(0), F.when(image < n_rows, 0).otherwise(side * side - n_rows)
    )
    return F.aggregate(
        walk,
        image,
        lambda value, _: F.when(value < n_rows, value).otherwise(encrypted(value)),
    )


def assign_shard_and_slot(
    row_number: Column, n_rows: int, n_shards: int, seed: int = 0
) -> dict[str, Column]:
    """Where a numbered row goes. With another seed this reshuffles stored rows for a new epoch, row by row."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    position = permute_index(row_number, n_rows, seed)
    return {
        "shard": (position % n_shards).cast("int"),
        "slot": _int_div(position, n_shards),
    }


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """The documents with ``row_number``, ``shard`` and ``slot``, which replace any columns of those names.

    The shards' row counts are at most one apart, and slots run from 0 without gaps. The result depends on the ids, the
    texts and the seed, not on files or partitions. Rows equal in id and text take their places in either order.
    """
    numbered = assign_ids(wrap_documents(docs, *row_key()), "number", ROW_KEY, after=-1)
    placement = {
        "row_number": F.col("number"),
        **assign_shard_and_slot(F.col("number"), docs.count(), n_shards, seed),
    }
    carried = (
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in placement
    )
    return numbered.select(
        *carried, *(column.alias(name) for name, column in placement.items())
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new folder with one ``shard=<n>`` each, whose files in name order hold the rows in slot order.

    Tasks take ranges of slots, so a shard may be of any size.
    """
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)
