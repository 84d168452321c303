"""Corpus processing jobs with their production settings. Each reads from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_pairs import BytePairCodec
from wardflow.llm.chunks import tokenizer_file
from wardflow.llm.exact_dedup import content_digest, mark_exact_duplicates
from wardflow.llm.language_id import fit_language_profiles, identify_languages
from wardflow.llm.language_model import score_documents, train_language_model
from wardflow.llm.near_dedup import mark_near_duplicates
from wardflow.llm.packing import PackingConfig, split_into_pieces, pack_pieces
from wardflow.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from wardflow.llm.tables import in_fold, read_corpus_table
from wardflow.llm.token_counts import token_count

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048

EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM contents
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using five-word shingles and weighted Jaccard similarity >= 0.8."""
    return mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents when fitting the profiles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 5)
    )
    return score_documents(
        docs, train_language_model(docs.filter("NOT held_out")), ["doc_id", "held_out"]
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the document to keep in each group of exact duplicates, and include each text's digest for auditing."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", content_digest("text")
    )
    marked = mark_exact_duplicates(docs, ["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than one training sequence."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file(WORD_TOKENIZER)).alias("n_tokens"),
    )
    return doc_sizes.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    round_trip = BytePairCodec(spark, tokenizer_file(BYTE_RANKS)).round_trip("text")
    results = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return results.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's ids with a checksum to avoid shuffling tokens."""
    config = PackingConfig(SEQUENCE_TOKENS)
    pieces = split_into_pieces(docs, tokenizer_file(WORD_TOKENIZER), config)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), config
    )
