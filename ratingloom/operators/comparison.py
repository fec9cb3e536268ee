"""Submission comparison: pairwise agreement and bootstrap confidence intervals for scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS, SEED
from ratingloom.functions import metrics
from ratingloom.functions.numbers import clip
from ratingloom.operators.joins import lookup_join
from ratingloom.runtime import repartition_without_coalescing

_ERRORS_PER_SHARD = 10_000


def file_agreement(predictions: DataFrame) -> DataFrame:
    """Compare every two files on the pairs that both predict: exact matches, RMS difference and correlation.

    ``predictions`` has one value per file and pair. To avoid a self-join, each pair's values are
    collected once, and their combinations are aggregated in the task that generates them.
    """
    entry = F.struct("file_name", clip(F.col("prediction")))
    per_pair = predictions.groupBy(*PAIR_KEYS).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    both_have_variance = "min(a) < max(a) AND min(b) < max(b)"
    return (
        per_pair.selectExpr("entries", "inline(entries) AS (file_a, a)")
        .selectExpr("file_a", "a", "inline(entries) AS (file_b, b)")
        .filter("file_a < file_b")
        .groupBy("file_a", "file_b")
        .agg(
            F.expr("count(*) AS common_pairs"),
            F.expr("count_if(a = b) AS equal_pairs"),
            F.expr("sqrt(avg(pow(a - b, 2))) AS rms_difference"),
            F.expr(
                f"IF({both_have_variance}, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL) AS correlation"
            ),
        )
    )


def score_intervals(
    matches: DataFrame, resamples: int = 400, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Return each file's score per stage, with a bootstrap confidence interval.

    Uses the Poisson bootstrap: every row gets a Poisson(1) weight in each resample, so the shards of a
    file can be resampled independently. Rows with equal errors are pre-aggregated and sampled
    together. Shards and their seeds are derived deterministically from the data, so the bounds are reproducible.
    """
    group_keys = ["file_name", "stage"]
    errors = matches.groupBy(
        *group_keys, F.abs(metrics.clipped_error()).alias("error")
    ).agg(F.count("*").alias("rows"))
    shard_counts = errors.groupBy(*group_keys).agg(
        F.ceil(F.sum("rows") / _ERRORS_PER_SHARD).alias("shards")
    )
    shard_index = F.pmod(F.xxhash64("error"), "shards")
    sharded = lookup_join(errors, shard_counts, group_keys).withColumn(
        "shard", F.xxhash64(*group_keys, shard_index)
    )

    def resample(key: tuple, shard: pa.Table) -> pa.Table:
        file_name, stage, shard_id = key
        shard = shard.sort_by("error")
        abs_errors = shard["error"].to_numpy()
        counts = shard["rows"].to_numpy()
        draws = np.random.default_rng([seed, shard_id.as_py() % 2**64]).poisson(
            counts, (resamples, len(counts))
        )
        weights = np.vstack([counts, draws]).astype(float)
        return pa.table(
            {
                "file_name": pa.repeat(file_name, len(weights)),
                "stage": pa.repeat(stage, len(weights)),
                "draw": np.arange(len(weights)),
                "rows": weights.sum(axis=1),
                "absolute": weights @ abs_errors,
                "squared": weights @ np.square(abs_errors),
            }
        )

    # Draw 0 is the original sample.
    partial_sums = (
        repartition_without_coalescing(sharded, "shard")
        .groupBy(*group_keys, "shard")
        .applyInArrow(
            resample,
            "file_name string, stage string, draw bigint, rows double, absolute double, squared double",
        )
    )
    row_count = F.sum("rows")
    score = metrics.score(
        F.sqrt(F.try_divide(F.sum("squared"), row_count)),
        F.try_divide(F.sum("absolute"), row_count),
    )
    scores = partial_sums.groupBy(*group_keys, "draw").agg(
        row_count.alias("rows"), clip(score, 0.0, 1.0).alias("score")
    )
    bootstrap_score = F.expr("IF(draw > 0, score, NULL)")
    tail_probability = (1 - confidence) / 2
    return scores.groupBy(*group_keys).agg(
        F.min_by("rows", "draw").cast("bigint").alias("matched_rows"),
        F.min_by("score", "draw").alias("score"),
        F.round(F.percentile(bootstrap_score, tail_probability), 12).alias("score_low"),
        F.round(F.percentile(bootstrap_score, 1 - tail_probability), 12).alias(
            "score_high"
        ),
    )
