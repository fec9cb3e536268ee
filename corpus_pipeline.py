"""Pipeline from raw documents to training sequences: filter, deduplicate lines and documents, mix and pack.

Each stage takes the SparkSession, the full output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, and all return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.llm import line_dedup, mixing, near_dedup, quality_rules, queries
from ratingloom.llm.frames import nest_columns, unnest_columns
from ratingloom.runtime import scratch_folder, scratch_scope


def _project_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only ``columns`` to an operator, so that the columns it adds cannot overwrite input columns."""
    return nest_columns(docs, **{name: F.col(name) for name in columns})


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality_rules.filter_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and long spans, keeping the first occurrence, and drop documents left blank as a result."""
    updated_columns = [name for name in ("text", "n_chars") if name in docs.columns]
    deduped_df = line_dedup.remove_repeated_runs(
        _project_columns(docs, "doc_id", *updated_columns)
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return unnest_columns(
        filtered_df, **{name: F.col(name) for name in updated_columns}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size. Copies keep their ``doc_id``."""
    return unnest_columns(
        mixing.mix_sources(_project_columns(docs, "doc_id", "text", "source"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, in the mixed order, into 2,048-token sequences and return their segments with token ids."""
    return queries.pieces_with_checksums(queries.training_sequences(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet for the next stage to read."""
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
