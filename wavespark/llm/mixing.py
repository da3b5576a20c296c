"""Mix sources to target weights: certain whole copies, then Pareto order sampling for the rest.

A source's target is its share of the words wanted, by weight, and at most
`max_repeats` times its own words; what a capped source leaves over is shared
by weight among the others. With a target of r times the source's words, every
document is taken floor(r) times for certain. The rest is drawn by order:
documents are ranked by their random odds u / (1 - u) divided by their inclusion
odds p / (1 - p), and taken from the smallest up until the target is reached. The
inclusion odds fall with the root of a document's length, so that a source's
further copies come from many documents instead of a few long ones.

u is a hash of the document, so reruns draw the same mix. The cut in the
ranking is found from word counts per slice of it, then by ordering the one
slice that holds it; no source is ever sorted as a whole. Where a long document
would overshoot the target, it is passed over and the ranking continues with
those that still fit. At last, the document whose size is nearest to the words
still missing closes the gap.

Defined cases: documents without a source form a source that sorts last. NULL
and empty texts have no words. Rows that repeat each other exactly share their
place in the ranking and are drawn together. Extra columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavespark.llm.frames import stored
from wavespark.llm.words import WORD

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
#: Words of a document whose inclusion odds are its source's; one of four times as many has half of them.
USUAL_WORDS = 256
#: Slices of the ranking for which word counts are kept per source while looking for the cut.
SLICES = 4096
#: How often the ranking is continued with documents that still fit.
BANDS = 3
#: Up to this many sources, their parameters are broadcast to the documents. Beyond, both are shuffled, and the
#: documents of a source meet its parameters in so many places.
BROADCAST_SOURCES, SALTS = 10_000, 64

_PARAMS = ["source_size", "target", "_whole", "_bands", "_closing"]


def _place(id_col: str, text_col: str) -> Column:
    """A document's place in its source's ranking, from 0 to 1: random odds over inclusion odds, as a probability.

    The share that a source needs is a factor of all its inclusion odds. It doesn't change their order, and is left out.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(7), F.col(id_col), F.col(text_col)), 11)
    u = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = u / (1 - u) / F.sqrt(USUAL_WORDS / F.greatest(_size(text_col), F.lit(1)))
    return odds / (1 + odds)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Per source: source_size and target. `sizes` has columns source and size.

    Sources fill up in the order of words allowed per unit of weight. The first
    that the common level doesn't fill sets the level for itself and all later ones.
    """
    given = F.array(*[F.lit(float(w)) for w in weights])
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(given, ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * max_repeats)
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
        .withColumn("_wanted", F.sum("source_size").over(everything) * total_share)
        .withColumn("_before", F.sum("_cap").over(by_room) - F.col("_cap"))
        .withColumn("_left", F.sum("_weight").over(everything) - F.sum("_weight").over(by_room) + F.col("_weight"))
        .withColumn("_level", (F.col("_wanted") - F.col("_before")) / F.col("_left"))
        .withColumn("_common", F.max(F.when(F.col("_room") >= F.col("_level"), F.col("_level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap"))).alias("target"),
        )
    )


def _with_sources(df: DataFrame, sources: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """Join rows and sources on the source, NULL included."""
    renamed = sources.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    if few:
        return df.join(F.broadcast(renamed), same, how).drop("_source")
    salt = F.pmod(F.hash("_place"), F.lit(SALTS)) if "_place" in df.columns else F.lit(0)
    everywhere = renamed.withColumn("_everywhere", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return df.withColumn("_salt", salt).join(everywhere, same & (F.col("_salt") == F.col("_everywhere")), how).drop("_source", "_salt", "_everywhere")


def _next_band(drawn: DataFrame, state: DataFrame, few: bool) -> DataFrame:
    """Continue every source's ranking after `_after` with documents of at most `_limit` words, up to `_gap` words.

    Returns the state after it: how far the ranking got, and the words still missing.
    """
    rest = _with_sources(drawn, state, few).where((F.col("_place") > F.col("_after")) & (F.col("size") <= F.col("_limit")))
    in_slice = F.floor(F.col("_place") * SLICES)
    slices = rest.groupBy("source", in_slice.alias("_slice")).agg(F.sum("size").alias("_words"), F.first("_gap").alias("_gap"))
    running = Window.partitionBy("source").orderBy("_slice")
    # The slice in which the running total passes the gap; none if all documents left fit.
    crossed = (
        slices.withColumn("_total", F.sum("_words").over(running))
        .groupBy("source")
        .agg(
            F.min(F.when(F.col("_total") > F.col("_gap"), F.struct("_slice", (F.col("_total") - F.col("_words")).alias("_before")))).alias("_at"),
            F.max("_total").alias("_all"),
        )
        .select("source", "_at.*", "_all")
    )
    # Inside that slice, the last document in rank order that still fits. Equal ranks count together.
    by_rank = Window.partitionBy("source").orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = (
        _with_sources(rest, crossed, few)
        .where(in_slice == F.col("_slice"))
        .withColumn("_taken", F.col("_before") + F.sum("size").over(by_rank))
        .where("_taken <= _gap")
        .groupBy("source")
        .agg(F.max("_place").alias("_last"), F.max("_taken").alias("_taken"))
    )
    ends = _with_sources(crossed, fitting, few, "left").select(
        "source",
        F.when(F.col("_slice").isNull(), 1.0).otherwise(F.coalesce("_last", F.col("_slice") / SLICES)).alias("_end"),
        F.coalesce("_taken", "_before", "_all").alias("_got"),
    )
    band = F.struct("_after", F.coalesce("_end", "_after").alias("upto"), "_limit")
    gap = F.col("_gap") - F.coalesce("_got", F.lit(0))
    return stored(
        _with_sources(state, ends, few, "left").select(
            "source",
            F.concat("_bands", F.array(band)).alias("_bands"),
            F.greatest("_after", F.coalesce("_end", "_after")).alias("_after"),
            gap.alias("_gap"),
            gap.alias("_limit"),
        )
    )


def draw_plan(drawn: DataFrame, **shares) -> tuple[DataFrame, bool]:
    """Per source, all that decides how often a document is taken. `drawn` has columns source, size and _place.

    Returns the plan and whether it has few enough rows to be broadcast.
    """
    targets = source_targets(drawn, **shares)
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = stored(targets.withColumn("_whole", whole.cast("long")))
    few = targets.count() <= BROADCAST_SOURCES
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size"))
    state = targets.where(rest > 0).select(
        "source",
        F.array().cast("array<struct<_after:double,upto:double,_limit:double>>").alias("_bands"),
        F.lit(0.0).alias("_after"),
        rest.alias("_gap"),
        F.lit(float("inf")).alias("_limit"),
    )
    for _ in range(BANDS):
        state = _next_band(drawn, state, few)
    # Among the documents not drawn, the one nearest in size to the gap, if taking it helps.
    misses = F.abs(F.col("size") - F.col("_gap"))
    closing = (
        _with_sources(drawn, state, few)
        .where(~_in_bands() & (misses < F.col("_gap")))
        .groupBy("source")
        .agg(F.min_by("_place", F.struct(misses, "_place")).alias("_closing"))
    )
    drawn_plan = _with_sources(state.select("source", "_bands"), closing, few, "left")
    return stored(_with_sources(targets, drawn_plan, few, "left").select("source", *_PARAMS)), few


def _in_bands() -> Column:
    return F.exists("_bands", lambda b: (F.col("_place") > b["_after"]) & (F.col("_place") <= b["upto"]) & (F.col("size") <= b["_limit"]))


def _copies() -> Column:
    drawn = F.coalesce(_in_bands(), F.lit(False)) | F.col("_place").eqNullSafe(F.col("_closing"))
    return F.col("_whole") + drawn.cast("long")


def _size(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Id, source, size and place of every document, stored once because the plan reads them several times."""
    keys = F.col(id_col).alias("id"), F.col(source_col).alias("source")
    return stored(docs.select(*keys, _size(text_col).alias("size"), _place(id_col, text_col).alias("_place")))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """One row per document: its id, size, source_size, target (both of its source) and taken (words, repeats counted)."""
    drawn = _sized(docs, id_col, text_col, source_col)
    plan, few = draw_plan(drawn, **shares)
    return _with_sources(drawn, plan, few).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of the input."""
    plan, few = draw_plan(_sized(docs, id_col, text_col, source_col), **shares)
    keyed = docs.select(F.struct("*").alias("row"), _place(id_col, text_col).alias("_place"), F.col(source_col).alias("source"), _size(text_col).alias("size"))
    copies = F.explode(F.array_repeat(F.lit(1), _copies().cast("int")))
    return _with_sources(keyed, plan, few).select("row", copies.alias("_copy")).select("row.*")
