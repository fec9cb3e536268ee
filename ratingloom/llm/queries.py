"""Corpus queries that apply each operator, with its production settings, to the tables in a directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.llm import (
    backoff,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    sharding,
)
from ratingloom.llm.embedding_dedup import find_embedding_duplicates
from ratingloom.llm.frames import text_bytes
from ratingloom.llm.language_id import LanguageFilters
from ratingloom.llm.quality_classifier import QualityClassifier
from ratingloom.llm.shingles import NearDuplicateMatcher

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
GOOD_QUALITY_SCORE = 0.7


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's number of matches at cosine similarity >= 0.95 and its duplicate cluster."""
    return find_embedding_duplicates(read(spark, sf_dir, "embeddings"))


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's predictability using leave-one-out trigram counts."""
    return backoff.score_corpus(read(spark, sf_dir))


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and marking the rest ``held_out`` for evaluation."""
    docs = read(spark, sf_dir).withColumn("held_out", _in_fold(0, 5))
    filters = LanguageFilters.fit(docs.filter("NOT held_out"))
    return filters.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding ``held_out`` labels from training."""
    docs = read(spark, sf_dir)
    held_out = _in_fold(2, 4)
    scored_df = QualityClassifier.fit(
        docs, read(spark, sf_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and text checksum, with shards balanced by row count."""
    return sharding.assign_shards(read(spark, sf_dir), SHARDS).select(
        "doc_id",
        (text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack stored documents into 2,048-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return packing.pack_documents(
        packing.coalesce_small_partitions(docs), tokenizer_path, end_id=END_OF_DOCUMENT
    )


def pieces_with_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, with their source and packed positions, token ids and checksum."""
    return packing.explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "`offset`",
        "row_id",
        "ids",
    )


def packing_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and the checksum of its token ids."""
    return pieces_with_checksums(training_sequences(read(spark, sf_dir))).drop(
        "row_id", "ids"
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on five-word shingles."""
    return near_dedup.find_near_duplicates(
        read(spark, sf_dir), NearDuplicateMatcher(similarity=0.85)
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document, removing shared lines and long runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_runs(read(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality_rules.evaluate_quality(read(spark, sf_dir))
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")
