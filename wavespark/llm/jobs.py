"""The operators applied to the tables `documents`, `labels`, `conversations` and `embeddings` of a folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavespark.llm import bpe, chat_template, exact_dedup, imatch, mixing, ngram_scores, secrets, simhash_dedup, toxicity, vector_search, whitening, window_dedup
from wavespark.llm.token_alignment import TokenAlignment
from wavespark.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Every so manieth vector, by its id, asks for its nearest neighbours.
ASKING = 100
TOXIC_FROM = 0.5
HOLD_OUT_FOLDS = 5


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % HOLD_OUT_FOLDS == 0, F.lit(False))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicate_components(documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return exact_dedup.mark_duplicates(documents(spark, root))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them.

    `vocabulary` is the path of the vocabulary file, by default the one in the folder $TOKENIZER_DIR.
    """
    pairs = bpe.BytePairs(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return documents(spark, root).select("doc_id", pairs.round_trip(F.col("text")).alias("coded")).select(
        "doc_id",
        bpe.token_count(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def toxicity_model(docs: DataFrame, root: str) -> toxicity.FactorizationMachine:
    labels = docs.sparkSession.read.parquet(table_path(root, "labels"))
    return toxicity.fit(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth."""
    docs = documents(spark, root)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(toxicity_model(docs, root), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_report(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How ordinary every document's word sequences are, judged by all other documents."""
    return ngram_scores.score_documents(documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens, with counts and a digest of the basic kinds."""
    found = secrets.find_secrets(documents(spark, root).select("doc_id", "text"))
    basic = len(secrets.BASE_RULES)
    rules = F.transform("secrets", lambda s: s["rule"])
    counts = [
        (F.size(rules) - F.size(F.array_remove(rules, i))).cast("long").alias(f"n_{rule.kind}")
        for i, rule in enumerate(secrets.BASE_RULES)
    ]
    base = secrets.describe(F.filter("secrets", lambda s: s["rule"] < basic))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secrets.describe(F.col("secrets")).alias("spans"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that repeat anywhere: word counts, and a digest of the text left."""
    left = window_dedup.remove_repeats(documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_likeness(docs: DataFrame) -> DataFrame:
    """I-Match fingerprints of `text` and `edited`, and their likeness to each other and to the next document's.

    `docs` has doc_id, text, edited and next_text.
    """
    bits = imatch.lexicon(docs)
    prints = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *[imatch.fingerprint(F.col(c), bits).alias(name) for c, name in (("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next_text", "next_fingerprint"))],
    )
    return prints.withColumns(
        {
            "near_edited": imatch.likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
            "near_next": imatch.likeness(F.col("fingerprint"), F.col("next_fingerprint")),
        }
    ).drop("next_fingerprint")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text, and of the text to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                said = chat_template.read_back(row["formatted"])
                learnt = chat_template.learnt_text(row["formatted"], [(s["start"], s["end"]) for s in row["learn"]])
                whole = "".join(f"{role}\n{text}\n" for role, text in said)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, learnt)]
                rows.append((row["conv_id"], len(said), digests[0], len(learnt), digests[1], len(row["formatted"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    formatted = chat_template.format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how common the pairings are in the corpus.

    `tokenizers` is the folder of the vocabulary files, by default $TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    alignment = TokenAlignment(spark, os.path.join(folder, VOCABULARY_FILE), os.path.join(folder, PIECE_MODEL_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.rate_links(alignment.align(documents(spark, root)).withColumn("groups_sha256", digest).drop("groups"))


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth, searched among all."""
    vectors = embeddings(spark, root)
    return vector_search.nearest_rows(vectors, vectors.where(F.col("vec_id") % ASKING == 0))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the directions of largest variance, one row per direction, with figures that describe the fit."""
    rows, found = whitening.whiten(embeddings(spark, root).select("vec_id", "embedding"))
    explained = F.array(*[F.lit(e).cast("double") for e in found.explained]) if found else F.array().cast("array<double>")
    return rows.select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n if found else None).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(found.identity_error if found else None).cast("double").alias("identity_error"),
    )
