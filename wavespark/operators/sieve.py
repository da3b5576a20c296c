"""Tell rows that may have one of the wanted keys from those that surely don't, without moving any.

Joining or grouping a wide table moves all of it, even if few rows have a partner. Here the hashes of the wanted keys
are marked in a bitmap that every task gets. Rows without a mark can stay where they are; those with one, of which a
few have another key with the same mark, go on to the exact join or grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 32 MB in all, however many keys there are. With more keys than bits, nearly every row has a mark.
BITS = 1 << 28
#: Bytes of the bitmap that are looked up together.
PIECE = 512


def sieve(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of the wanted keys, and the rows that have none. NULL counts as a key.

    Keys are whole numbers, text, dates or the like: floating-point numbers can be equal with different hashes.
    """
    wanted = wanted.select(*[F.col(k).cast(rows.schema[k].dataType).alias(k) for k in keys])
    slot = F.xxhash64(*keys).bitwiseAND(F.lit(BITS - 1)) + 1
    marks = wanted.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    # Keys are moved before they are marked: a bitmap of every task's own would be larger than they are.
    marks = marks.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    # Every row looks into one piece, so pieces are short.
    piece = F.explode(F.sequence(F.lit(0), F.lit(4096 // PIECE - 1))).alias("i")
    marks = marks.select("bucket", "marks", piece).select(
        ((F.col("bucket") - 1) * (4096 // PIECE) + F.col("i")).alias("_piece"), F.substring("marks", F.col("i") * PIECE + 1, F.lit(PIECE)).alias("_marks")
    )
    at = slot - 1
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(at, 3).bitwiseAND(PIECE - 1).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.shiftright(at, 3 + PIECE.bit_length() - 1) == F.col("_piece")) & (F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1)
    return tuple(rows.join(F.broadcast(marks), marked, how) for how in ("left_semi", "left_anti"))
