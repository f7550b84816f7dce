"""A size-bounded Bloom filter, built from native Spark functions, for key sets that are too large to broadcast.

It rules out non-matching rows without a shuffle, so only the texts of possible matches are shuffled for the exact join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.joins import MAX_BROADCAST_BYTES

# Blocked Bloom filter: each page is one Spark bitmap, and each key sets `PROBES` bits within a single page.
PLACE_BITS, PROBES = 15, 3
PAGE_BITS = 2**PLACE_BITS
MAX_PAGES = 8 * MAX_BROADCAST_BYTES // PAGE_BITS
# The false positive rate is about 1 in 10,000 at `WANTED_BITS_PER_KEY` and about 50% at `USEFUL_BITS_PER_KEY`.
WANTED_BITS_PER_KEY, USEFUL_BITS_PER_KEY = 64, 2


def flag_possible_matches(
    rows: DataFrame, keys_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` to `rows` that is false only if the join key `on` has no match in `keys_df`.

    `on` must have the same type on both sides, and `keys_df` is read twice. If there are too many keys for the largest
    filter to be effective (about 130 million), every row is flagged.
    """
    key_count = keys_df.count()
    if key_count * USEFUL_BITS_PER_KEY > MAX_PAGES * PAGE_BITS:
        return rows.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(on)
    page_count = min(
        math.ceil(max(key_count, 1) * WANTED_BITS_PER_KEY / PAGE_BITS), MAX_PAGES
    )
    page = F.shiftrightunsigned(key_hash, PROBES * PLACE_BITS) % page_count
    bit_positions = [
        F.pmod(F.shiftright(key_hash, probe * PLACE_BITS), PAGE_BITS)
        for probe in range(PROBES)
    ]

    # Repartition by page first; otherwise every task would shuffle a full-size partial filter.
    positions_df = keys_df.select(
        page.alias("page"), F.explode(F.array(*bit_positions)).alias("place")
    ).repartition("page")
    bitmaps_df = positions_df.groupBy("page").agg(
        F.bitmap_construct_agg("place").alias("bits")
    )
    joined_df = rows.join(
        F.broadcast(bitmaps_df.select(F.struct("page", "bits").alias(flag_col))),
        page == F.col(flag_col).page,
        "left",
    )
    set_bit_count = sum(
        _get_bit(F.col(flag_col).bits, position) for position in bit_positions
    )
    return joined_df.withColumn(flag_col, set_bit_count.eqNullSafe(PROBES))


def _get_bit(bitmap: Column, place: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(place, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int"))
