"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then the full hash.

Texts are equal when they are identical after replacing every run of blanks by
one space. Rows are first grouped by the length and the hash of the first
characters of that text, which only moves two numbers per row. Only texts in
groups of two or more are hashed in full; all others are known to be unique.
Every grouping is combined before the shuffle, and joins spread the rows of a
text that occurs very often over many tasks.

Defined cases: a NULL text equals an empty one. A NULL id sorts after every
other id. Rows that repeat an id count like any others. Extra columns pass
through `drop_duplicates`, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavespark.llm.frames import one_blank
from wavespark.llm.groups import join_groups, part, parts_met

#: Characters covered by the second step's hash.
HEAD_CHARS = 256


def _suspects(rows: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """The rows with their length and head hash, and the (length, head) groups with two rows or more. `rows` has _part."""
    body = one_blank(text)
    keyed = rows.withColumn("_length", F.length(body)).withColumn("_head", F.xxhash64(F.substring(body, 1, HEAD_CHARS)))
    groups = keyed.groupBy("_length", "_head").agg(F.count("*").alias("_rows"), parts_met())
    return keyed, groups.where("_rows > 1").select("_length", "_head", "_parts", F.lit(True).alias("_suspect"))


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that occurs twice or more: text_sha256, keep_id (smallest id), group_size, and the rows' _parts."""
    keyed, groups = _suspects(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), part(id_col)), "_text")
    full = join_groups(keyed, groups, ["_length", "_head"]).select("_id", "_part", F.coalesce(F.sha2(one_blank("_text"), 256), F.lit("")).alias("text_sha256"))
    return (
        full.groupBy("text_sha256")
        .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"), parts_met())
        .where("group_size > 1")
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, text_sha256, keep_id, group_size and kept (whether this row's id stays).

    The digest is part of the result here, so it is computed while scanning and
    the texts themselves are not shuffled for the last join.
    """
    # Declared never NULL; else the optimizer checks that before the refinement, which hashes every text once more.
    digest = F.coalesce(F.sha2(one_blank(text_col), 256), F.lit(""))
    digests = docs.select(F.col(id_col), digest.alias("text_sha256"), part(id_col))
    return join_groups(digests, repeated_texts(docs, id_col, text_col), ["text_sha256"], "left").select(
        F.col(id_col),
        F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col(id_col))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row per text, that with the smallest id; the columns of the input."""
    text = f"row.`{text_col}`"
    keyed, groups = _suspects(docs.select(F.struct("*").alias("row"), part(id_col)), text)
    marked = join_groups(keyed, groups, ["_length", "_head"], "left")
    # Rows that tie on the id are told apart by their content, so that reruns keep the same row.
    name = F.col(f"row.`{id_col}`")
    first = F.struct(name.isNull(), name, F.xxhash64("row.*"))
    firsts = marked.where("_suspect").groupBy(F.sha2(one_blank(text), 256)).agg(F.min_by("row", first).alias("row"))
    return marked.where("_suspect IS NULL").select("row.*").union(firsts.select("row.*"))
