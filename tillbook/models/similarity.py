"""Approximate nearest neighbour search for the most correlated series.

After centring and scaling to unit length, the dot product of two series is their correlation. Sorting by
random-hyperplane LSH signatures (Charikar, 2002) places similar series close together, and each series is
compared with its neighbours in several such orderings. The cost is linear in the number of series. Even
if a third of them are identical, they only form a long run that is split into blocks like any other.

The number of orderings is determined empirically: an exhaustive search on a sample provides ground truth,
and the search continues until the sample reaches the target recall. A pass that makes no progress doubles
the block size, so the worst case is an exhaustive search.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from tillbook.models.histories import build_recent_vectors
from tillbook.models.matrices import to_matrix
from tillbook.operators.joins import salted_join
from tillbook.schema import AREA, LABEL, SERIES
from tillbook.storage import checkpoint_to_storage

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = "id bigint, match_id bigint, correlation double"
_SIGNATURE_BITS = 48
_ROWS_PER_TASK = 500_000
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Match count, accuracy target and per-pass settings for the similarity search.

    A match is a hit if its correlation is within ``tolerance`` of the exact match at the same rank. The
    search stops when the hit rate for ``audit_size`` sampled series reaches ``recall``.
    """

    matches: int = 5
    tolerance: float = 0.01
    recall: float = 0.97
    audit_size: int = 400
    orderings_per_pass: int = 8
    neighbours: int = 1024


def find_similar_series(
    sales: DataFrame, years: int = 2, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each series' most correlated matches in any area, over the ``years`` before the table's latest year.

    Series that have gaps or are constant in that period are excluded. Correlations are exact; only the
    choice of matches is approximate.
    """
    vectors = checkpoint_to_storage(
        _build_unit_vectors(sales, years).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    series_keys = vectors.select("id", *SERIES)
    matched = salted_join(
        find_nearest_neighbours(vectors.select("id", "shape"), settings).join(
            series_keys, "id"
        ),
        series_keys.toDF("match_id", "match_area_id", "match_label"),
        ["match_id"],
        spread_by=["id"],
        fan_out=2,
    )
    return matched.select(
        AREA, LABEL, "match_rank", "match_area_id", "match_label", "correlation"
    )


def find_nearest_neighbours(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the nearest neighbours of each ``id``, ranked by the dot product of the unit vectors in ``shape``."""
    top_matches = vectors.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, match_rank int"
    ).limit(0)
    num_vectors = vectors.count()
    wanted = min(settings.matches, num_vectors - 1)
    if wanted < 1:
        return top_matches
    sample = (
        vectors.orderBy(xxhash64("id"))
        .limit(settings.audit_size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    exact_matches = _select_top_matches(
        vectors.mapInArrow(
            partial(_match_against_sample, sample, wanted), _MATCHES_SCHEMA
        ),
        wanted,
    )
    ground_truth = checkpoint_to_storage(
        exact_matches.select("id", "match_rank", col("correlation").alias("attainable"))
    )
    is_hit = col("correlation") >= col("attainable") - settings.tolerance

    progress = (0.0, 0)
    for pass_idx in count():
        orderings = range(
            pass_idx * settings.orderings_per_pass,
            (pass_idx + 1) * settings.orderings_per_pass,
        )
        candidates = _search_orderings(
            vectors, num_vectors, to_matrix(sample["shape"]), orderings, settings
        )
        top_matches = checkpoint_to_storage(
            _select_top_matches(
                top_matches.drop("match_rank").unionByName(candidates), wanted
            )
        )
        recall = top_matches.join(ground_truth, ["id", "match_rank"]).where(
            is_hit
        ).count() / (len(sample) * wanted)
        logger.info(
            "Similarity search: recall %.3f after %d orderings", recall, orderings.stop
        )
        prev_progress = progress
        progress = (recall, top_matches.count())
        if recall >= settings.recall and progress[1] == num_vectors * wanted:
            return top_matches
        if progress == prev_progress:
            settings = replace(settings, neighbours=2 * settings.neighbours)


def _build_unit_vectors(sales: DataFrame, years: int) -> DataFrame:
    def repeat_sum(values: Column) -> Column:
        return array_repeat(
            aggregate(values, lit(0.0), lambda acc, value: acc + value), 12 * years
        )

    # Subtract the first value before casting from decimal to double to preserve small changes in a large series.
    deltas = transform(
        "values", lambda value: (value - col("values")[0]).cast("double")
    )
    centred = zip_with(
        "shape",
        repeat_sum(col("shape")),
        lambda value, total: value - total / (12 * years),
    )
    squares = transform("shape", lambda value: value * value)
    normalised = zip_with(
        "shape", repeat_sum(squares), lambda value, total: value / sqrt(total)
    )
    return (
        build_recent_vectors(sales, years)
        .where(array_min("values") < array_max("values"))
        .select(*SERIES, deltas.alias("shape"))
        .withColumn("shape", centred)
        .withColumn("shape", normalised)
    )


def _search_orderings(
    vectors: DataFrame,
    num_vectors: int,
    sample: np.ndarray,
    orderings: range,
    settings: SearchSettings,
) -> DataFrame:
    """Find each series' best matches among its neighbours in each of the given orderings."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for ordering in orderings:
                planes = np.random.default_rng(ordering).normal(
                    size=(sample.shape[1], _SIGNATURE_BITS)
                )
                # Threshold at the sample median so that every bit splits the series evenly, however similar they are.
                bits = to_matrix(batch["shape"]) @ planes > np.median(
                    sample @ planes, axis=0
                )
                signature = bits @ (1 << np.arange(_SIGNATURE_BITS)) + (
                    ordering << _SIGNATURE_BITS
                )
                yield batch.append_column("signature", pa.array(signature))

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield blocks of neighbours per ordering, buffering each batch's last block as the next may continue it."""
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["signature"].to_numpy() >> _SIGNATURE_BITS)
                )
                + 1
            )
            *complete_blocks, last_block = (
                batch.slice(indices[0], len(indices))
                for run in np.split(np.arange(len(batch)), boundaries)
                for indices in np.array_split(run, -(-len(run) // settings.neighbours))
            )
            yield from complete_blocks
            pending = [last_block]
        yield from pending

    def match_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                yield _find_best_matches(
                    block.slice(start, _QUERY_BATCH_SIZE), block, settings.matches
                )

    num_rows = num_vectors * len(orderings)
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        num_rows // (4 * settings.neighbours),
    )
    sort_keys = ["signature", xxhash64("id", "signature")]
    return (
        vectors.mapInArrow(
            add_signatures, "id bigint, shape array<double>, signature bigint"
        )
        .repartitionByRange(
            max(
                1, parallelism, num_rows // max(_ROWS_PER_TASK, 4 * settings.neighbours)
            ),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(match_within_blocks, _MATCHES_SCHEMA)
    )


def _match_against_sample(
    sample: pa.RecordBatch, wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_find_best_matches(sample, batch, wanted) for batch in filter(len, batches))


def _find_best_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, wanted: int
) -> pa.RecordBatch:
    ids = queries["id"].to_numpy()
    match_ids = candidates["id"].to_numpy()
    dot_products = to_matrix(queries["shape"]) @ to_matrix(candidates["shape"]).T
    # Select one extra candidate, because a series may match itself.
    top_k = min(wanted + 1, len(candidates))
    col_idx = np.argpartition(dot_products, -top_k, axis=1)[:, -top_k:].ravel()
    row_idx = np.repeat(np.arange(len(queries)), top_k)
    matches = {
        "id": ids[row_idx],
        "match_id": match_ids[col_idx],
        "correlation": dot_products[row_idx, col_idx].clip(-1, 1),
    }
    return pa.record_batch(matches).filter(ids[row_idx] != match_ids[col_idx])


def _select_top_matches(matches: DataFrame, wanted: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("correlation"), "match_id")
    )
    deduplicated = matches.groupBy("id", "match_id").agg(
        F.max("correlation").alias("correlation")
    )
    return deduplicated.withColumn("match_rank", rank).where(
        col("match_rank") <= wanted
    )
