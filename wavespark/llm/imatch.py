"""I-Match fingerprints: hashes of a text's mid-frequency terms under many randomised lexicon subsets.

Terms that occur in very many or very few documents say little about which
documents belong together, so only terms within a band of inverse document
frequency count. A text's distinct terms from the band are sorted and hashed
once for each of many random subsets of the lexicon. Two texts that differ in a
few terms still agree on all subsets that those terms don't belong to.

The subsets come in levels: each level has `SLICES` disjoint ones, and each
level holds half the terms of the one before. A short text is told by the dense
levels, a long one by the sparse ones. There are so many levels that even of a
text with tens of thousands of terms, the sparsest subsets hold about one each.

Document frequencies are counted over all documents, by a hash of the term into
a fixed number of buckets. So the lexicon is a bit map of fixed size, whatever
the vocabulary.

Defined cases: a NULL text counts as empty. A text without any term of the band
is told by all its terms. Subsets that hold no term of a text are `0000`. Two
texts without any terms have the likeness 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of all documents that a term of the lexicon occurs in: idf from log(5) to log(1000).
MOST_DOCS, LEAST_DOCS = 0.2, 0.001
BUCKETS = 1 << 20
SLICES = 32
LEVELS = 11
_WIDTH = 4


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often it is mentioned: the element of a one-element array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _terms(text: Column) -> Column:
    """Distinct hashes of the text's runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text_col: str = "text", most: float = MOST_DOCS, least: float = LEAST_DOCS) -> list[int]:
    """The term buckets within the band, as a bit map of 64-bit integers."""
    total = docs.count()
    counts = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy(F.pmod("term", F.lit(BUCKETS)).alias("bucket")).count()
    # At most BUCKETS rows reach the driver.
    chosen = counts.where(F.col("count").between(max(2, least * total), most * total)).select("bucket").toArrow()["bucket"].to_numpy()
    bits = np.zeros(BUCKETS, dtype=np.uint8)
    bits[chosen] = 1
    return np.packbits(bits, bitorder="little").view(np.int64).tolist()


def fingerprint(text: Column, bits: list[int]) -> Column:
    """Four hex digits for each subset, level by level."""
    table = F.from_json(F.lit(str(bits)), "array<bigint>")  # one literal in the plan

    def in_lexicon(term: Column) -> Column:
        bucket = F.pmod(term, F.lit(BUCKETS))
        return F.getbit(F.get(table, F.shiftright(bucket, 6).cast("int")), (bucket % 64).cast("int")) == 1

    def chosen(terms: Column) -> Column:
        return _once(F.filter(terms, in_lexicon), lambda known: F.array_sort(F.when(F.size(known) > 0, known).otherwise(terms)))

    def digits(members: Column) -> Column:
        value = F.substring(F.hex(F.pmod(F.xxhash64(members), F.lit(65535)) + (1 + (1 << 4 * _WIDTH))), 2, _WIDTH)
        return F.when(F.size(members) == 0, "0" * _WIDTH).otherwise(value)

    def part(terms: Column, shift: int, count: int, use: Callable[[Column], Column]) -> Column:
        """`use` of the terms of each value that the bits from `shift` on can have, joined."""
        of = lambda i: _once(F.filter(terms, lambda t: F.shiftright(t, shift).bitwiseAND(F.lit(count - 1)) == i), use)
        return F.array_join(F.transform(F.array(*[F.lit(i).cast("long") for i in range(count)]), of), "")

    def subsets(terms: Column) -> Column:
        # In two steps, so that a term is looked at 12 times instead of 32.
        few = lambda some: F.when(F.size(some) == 0, "0" * (8 * _WIDTH)).otherwise(part(some, 24, 8, digits))
        return part(terms, 27, SLICES // 8, few)

    def levels(terms: Column, level: int = 0) -> Column:
        if level == LEVELS:
            return F.lit("")
        half = F.filter(terms, lambda t: F.shiftright(t, 40 + level).bitwiseAND(F.lit(1)) == 0)
        rest = F.concat(subsets(terms), _once(half, lambda fewer: levels(fewer, level + 1)))
        return F.when(F.size(terms) == 0, "0" * (_WIDTH * SLICES * (LEVELS - level))).otherwise(rest)

    return _once(_terms(text), lambda terms: _once(chosen(terms), lambda known: F.lower(levels(known))))


def likeness(one: Column, other: Column) -> Column:
    """Of the subsets that hold a term of either text, the share whose hashes agree."""
    hashes = [F.regexp_extract_all(c, F.lit("." * _WIDTH), F.lit(0)) for c in (one, other)]
    none = F.lit("0" * _WIDTH)
    # 1 for agreement, 0 for a difference, NULL for a subset without terms.
    marks = F.array_compact(F.zip_with(*hashes, lambda a, b: F.when((a != none) | (b != none), (a == b).cast("int"))))
    share = F.aggregate(marks, F.lit(0), lambda total, mark: total + mark) / F.size(marks)
    return F.when(one == other, 1.0).otherwise(share)
