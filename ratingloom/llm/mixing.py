"""Mix sources to target weights with Poisson resampling, using only DataFrame operations."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    text_bytes,
    unnest_columns,
    hash_to_uniform,
)
from ratingloom.runtime import (
    repartition_without_coalescing,
    materialize,
    create_report_df,
)

_COPIES_PER_RUN = 256


def _source_key() -> Column:
    # Structs with null fields compare equal, which makes this join key null-safe.
    return F.struct(F.col("source").cast("string").alias("source"))


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` of the mixture and required sampling ``rate`` for each ``source``.

    ``weights`` are normalized over the sources present in the data; unlisted sources get zero
    weight. By default, a source's weight is its size to the power ``1 / temperature``. The mixture
    is ``epochs`` times the input size. ``size`` measures a document and defaults to its UTF-8 byte
    length plus one for the end of the document. A null source is valid and uses the key None.
    """
    validate_and_configure(docs, "text", "source")
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or temperature <= 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive."
        )
    doc_size = text_bytes() + 1 if size is None else size
    sizes = docs.groupBy(_source_key().alias("key")).agg(
        F.sum(doc_size).cast("double").alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_report_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = sizes.join(
            weights_df.select(_source_key().alias("key"), "weight"), "key", "left"
        )
    effective_weight = F.expr("CASE WHEN size > 0 THEN coalesce(weight, 0) ELSE 0 END")
    weighted = materialize(weighted.withColumn("weight", effective_weight), "sources")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.when(
        share > 0, share * epochs * (total_size or 0.0) / F.col("size")
    ).otherwise(0.0)
    return weighted.select(
        "key.source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as the array ``cumulative``, starting at the count ``fewest``.

    Counts over nine standard deviations from the mean are too unlikely for a 53-bit uniform draw to resolve.
    Probabilities are computed by recurrence in log space to avoid underflow at any rate.
    """
    half_width = 9 * F.sqrt("rate") + 20
    min_count = F.greatest(F.floor(F.col("rate") - half_width), F.lit(0))
    counts = rates.filter("rate > 0").select(
        _source_key().alias("key"),
        "rate",
        min_count.alias("fewest"),
        F.explode(F.sequence(min_count, F.ceil(F.col("rate") + half_width))).alias(
            "count"
        ),
    )
    source_window = Window.partitionBy("key")
    cumulative_window = source_window.orderBy("count")
    log_ratio = F.expr("CASE WHEN count > fewest THEN ln(rate / count) ELSE 0 END")
    relative_probs = counts.withColumn(
        "odds", F.exp(F.sum(log_ratio).over(cumulative_window))
    )
    cdf = relative_probs.withColumn(
        "level",
        F.sum("odds").over(cumulative_window) / F.sum("odds").over(source_window),
    )
    return cdf.groupBy("key", "fewest").agg(
        F.sort_array(F.collect_list("level")).alias("cumulative")
    )


def _split_long_runs(runs: DataFrame) -> DataFrame:
    """Split and repartition long runs of copies to avoid task skew when exploding a small, heavily weighted source."""
    is_long = F.col("last") >= _COPIES_PER_RUN
    chunks = runs.filter(is_long).withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(_COPIES_PER_RUN)))
    )
    chunks = materialize(
        chunks.withColumn(
            "last", F.least("last", F.col("first") + _COPIES_PER_RUN - 1)
        ),
        "runs",
    )
    return runs.filter(~is_long).union(
        repartition_without_coalescing(chunks, "draw", "first")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Replicate each document by a Poisson-distributed count whose mean is its source's ``rate``, then shuffle.

    Returns the columns of ``docs`` with ``copy`` (0-based) and ``shuffle_key`` added or replaced,
    sorted by ``shuffle_key``. A document's count and keys are deterministic given the
    seed, its id and its text (either may be null), so reruns and task retries produce the same
    rows. Duplicate rows each get the same count. Sources without a rate and empty inputs produce no rows.
    """
    validate_and_configure(docs, "doc_id", "text", "source")
    hashed = nest_columns(
        docs, key=_source_key(), draw=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    cdf_idx = F.size(
        F.filter("cumulative", lambda prob: prob <= hash_to_uniform(F.col("draw")))
    )
    copy_counts = hashed.join(materialize(_build_poisson_cdfs(rates), "poisson"), "key")
    copy_counts = copy_counts.select(
        "row", "draw", (F.col("fewest") + cdf_idx).alias("copies")
    ).filter("copies > 0")

    runs = copy_counts.selectExpr("row", "draw", "0L AS first", "copies - 1 AS last")
    if not rates.filter(F.col("rate") > _COPIES_PER_RUN).isEmpty():
        runs = _split_long_runs(runs)
    copies = runs.withColumn("copy", F.explode(F.sequence("first", "last")))
    mixed = unnest_columns(
        copies, copy=F.col("copy"), shuffle_key=F.xxhash64("draw", "copy")
    )
    return mixed.orderBy("shuffle_key", "doc_id", "copy")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    seed: int = SEED,
    **sampling_kwargs,
) -> DataFrame:
    """Resample ``docs`` so that each source has its target share in expectation, in a globally shuffled order.

    ``weights`` and ``sampling_kwargs`` are passed to ``compute_sampling_rates``. See ``replicate`` for the output.
    """
    return replicate(
        docs, compute_sampling_rates(docs, weights, **sampling_kwargs), seed
    )
