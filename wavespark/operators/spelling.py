"""Group spellings of the same word: equal but for case and blanks, or one character apart.

Two words of one length that differ in one place become equal when that place is
left out. A word with one character more than another becomes it when that
character is left out. So all pairs are found by grouping and joining words by
what is left of them, without comparing every two.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.sources.workspace import checkpoint_root

#: The longer of two words that are one character apart has at least this many.
LEAST_LENGTH = 5


@F.pandas_udf(T.StringType())
def composed(s: pd.Series) -> pd.Series:
    """Unicode NFC."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def near_words(words: DataFrame) -> DataFrame:
    """Links (a, b) that connect all words of a field that chains of single edits connect. `words` has field and word."""
    words = words.select("field", "word").distinct()
    places = F.sequence(F.lit(1), F.length("word"))
    rest = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.concat(F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.length("word")))).alias("left")))
    cut = words.where(F.length("word") >= LEAST_LENGTH).select("field", "word", F.explode(rest).alias("r")).select("field", "word", "r.*")
    replaced = cut.groupBy("field", "at", "left").agg(F.min("word").alias("first"))
    same_length = cut.join(replaced, ["field", "at", "left"]).select("field", F.col("first").alias("a"), F.col("word").alias("b"))
    shorter = words.select("field", F.xxhash64("word").alias("left"), F.col("word").alias("a"))
    one_more = cut.join(shorter, ["field", "left"]).select("field", "a", F.col("word").alias("b"))
    # What is left of a word is compared by its hash, so the words themselves decide.
    return same_length.union(one_more).where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) >= 0)).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(field, word, root) for all linked words of a field: the smallest word that chains of links reach.

    Every round, a word takes the smallest root among its neighbours, and then that root's own root, so the number
    of rounds grows with the logarithm of the longest chain in all but contrived cases.
    """
    checkpoint_root(links.sparkSession)
    links = links.union(links.select("field", F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = links.groupBy("field", F.col("a").alias("word")).agg(F.least(F.min("b"), F.col("a")).alias("root")).checkpoint()
    while True:
        near = links.join(roots, (links["field"] == roots["field"]) & (links["b"] == roots["word"])).select(links["field"], links["a"].alias("word"), "root")
        lowest = near.union(roots).groupBy("field", "word").agg(F.min("root").alias("root"))
        above = lowest.select("field", F.col("word").alias("root"), F.col("root").alias("top"))
        after = lowest.join(above, ["field", "root"]).select("field", "word", F.col("top").alias("root")).checkpoint()
        moved = not after.exceptAll(roots).isEmpty()
        roots = after
        if not moved:
            return roots


def misspellings(spellings: DataFrame) -> DataFrame:
    """Spellings to replace by the commonest of their group. `spellings` has field, value and responses, one row each.

    Returns field, pattern (the spelling), replacement and responses. Spellings are alike if, composed, in lower case
    and without blanks, they are equal or one character apart; a group is all that chains of alike ones link.
    """
    keyed = spellings.withColumn("word", F.replace(F.lower(composed("value")), F.lit(" "), F.lit(""))).checkpoint()
    roots = connected(near_words(keyed))
    grouped = keyed.join(roots, ["field", "word"], "left").withColumn("root", F.coalesce("root", "word"))
    order = F.struct((-F.col("responses")).alias("rows"), "value")
    names = grouped.groupBy("field", "root").agg(F.min(order)["value"].alias("replacement"))
    found = grouped.join(names, ["field", "root"]).where(F.col("value") != F.col("replacement"))
    return found.select("field", F.col("value").alias("pattern"), "replacement", "responses")
