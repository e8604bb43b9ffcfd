"""Exact top-k search by integer inner product, for sparse term weights or quantised vectors.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. One task
searches each cell (a shard-block pair) with MaxScore, and per-shard results are merged per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfline.llm.maxscore import ShardIndex
from shelfline.llm.texts import flatten_lists, sum_segments
from shelfline.operators.hot_keys import compute_partition_count
from shelfline.operators.joins import filter_not_null

# Below this many query terms, shuffling and indexing a shard takes longer than searching it.
_MIN_BLOCK_POSTINGS = 50_000


def quantise_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to ``top_k`` input: term ``i`` has weight ``floor(scale * vector[i])``.

    Vectors that are null, or have a null or non-finite component, are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return vectors.filter(is_finite).select(
        col(id_column).alias("id"),
        transform(vector, lambda _, index: index).alias("terms"),
        transform(vector, lambda x: floor(scale * x)).alias("weights"),
    )


def _flatten_rows(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    (terms, bounds), (weights, weight_bounds) = flatten_lists(
        table["terms"]
    ), flatten_lists(table["weights"])
    if not np.array_equal(bounds, weight_bounds):
        raise ValueError("every row needs as many weights as terms")
    return table["id"].to_numpy(), bounds, terms, weights


def _choose_score_dtype(
    weights: np.ndarray, query_weights: np.ndarray, query_bounds: np.ndarray
) -> type:
    """Return the narrowest, and therefore fastest, integer dtype that no score can overflow."""
    max_score = np.abs(weights.astype(float)).max(initial=1)
    max_score *= sum_segments(np.abs(query_weights.astype(float)), query_bounds).max(
        initial=1
    )
    if max_score >= 2**62:
        raise OverflowError(
            "these weights can give scores beyond 64 bits; scale them down"
        )
    return np.int32 if max_score < 2**30 else np.int64


def _search_cell(cell: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    ids, bounds, terms, weights = _flatten_rows(
        cell.filter(~pc.field("is_query")).sort_by("id")
    )
    query_ids, query_bounds, query_terms, query_weights = _flatten_rows(
        cell.filter(pc.field("is_query"))
    )
    dtype = _choose_score_dtype(weights, query_weights, query_bounds)
    index = ShardIndex(ids, bounds, terms, weights.astype(dtype))
    results = [
        index.top(
            k,
            query_terms[span],
            query_weights[span],
            query_id if exclude_self else None,
        )
        for query_id, span in zip(query_ids, map(slice, query_bounds, query_bounds[1:]))
    ]
    list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "query_id": query_ids,
            "ids": pa.array([ids for ids, _ in results], list_type),
            "scores": pa.array([scores for _, scores in results], list_type),
        }
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    array_columns = (col(name).cast("array<long>") for name in ("terms", "weights"))
    df = filter_not_null(df, "id", "terms", "weights").select(
        col("id").cast("long"), *array_columns
    )
    return df.filter(~exists("terms", isnull) & ~exists("weights", isnull))


def _postings(df: DataFrame) -> int:
    return df.select(F.sum(size("terms") + 1)).first()[0] or 1


def _choose_block_count(
    query_postings: int, block_postings: int, cores_per_shard: float
) -> int:
    """Minimise the block count unless cores would be idle, since each block replicates all rows."""
    parallel_blocks = min(cores_per_shard, query_postings / _MIN_BLOCK_POSTINGS)
    return math.ceil(max(query_postings / block_postings, parallel_blocks))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    shard_postings: int = 1_000_000,
    block_postings: int = 1_000_000,
) -> DataFrame:
    """Return up to ``k`` highest-scoring corpus rows per query as ``query_id, rank, id, score``.

    Both inputs have an ``id``, an array of distinct integer ``terms`` and a matching array of
    integer ``weights``. Only shared terms contribute, so a row with none scores 0 and is still
    ranked. Ties are broken by ascending id. ``exclude_self`` skips rows with the query's own id.

    Rows with a null in these columns, or inside their arrays, are dropped. Duplicate corpus rows are
    ranked separately, while queries are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and an empty input gives an empty result. Mismatched array lengths, or
    scores that could overflow 64 bits, raise an error.

    Args:
        shard_postings: Terms per shard, which bounds a task's memory.
        block_postings: Maximum terms per query block, which bounds a task's runtime. Every corpus
            row is replicated once per block.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    corpus = _filter_valid_rows(corpus)
    max_vector = F.max(struct("terms", "weights")).alias("vector")
    queries = (
        _filter_valid_rows(queries)
        .groupBy("id")
        .agg(max_vector)
        .select("id", "vector.*")
    )
    spark = corpus.sparkSession
    n_shards = math.ceil(_postings(corpus) / shard_postings)
    query_postings = _postings(queries)
    n_blocks = _choose_block_count(
        query_postings, block_postings, spark.sparkContext.defaultParallelism / n_shards
    )
    shard_id, block_id = (
        pmod(xxhash64("id"), lit(count)) for count in (n_shards, n_blocks)
    )

    def replicate_to_cells(
        df: DataFrame, is_query: bool, first_cell: Column, count: int, step: int
    ) -> DataFrame:
        cell_ids = sequence(first_cell, first_cell + (count - 1) * step, lit(step))
        return df.withColumns({"is_query": lit(is_query), "cell": explode(cell_ids)})

    cells_df = replicate_to_cells(corpus, False, shard_id * n_blocks, n_blocks, 1)
    cells_df = cells_df.unionByName(
        replicate_to_cells(queries, True, block_id, n_shards, n_blocks)
    )
    n_tasks = min(
        n_shards * n_blocks,
        compute_partition_count(
            spark, n_shards * query_postings, min(query_postings, _MIN_BLOCK_POSTINGS)
        ),
    )
    # Assign cells round-robin; hashing so few keys would leave some tasks idle and overload others.
    cells_df = cells_df.withColumn("task", (col("cell") % n_tasks).cast("int"))
    candidates_df = (
        cells_df.repartitionById(n_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(
            lambda cell: _search_cell(cell, k, exclude_self),
            "query_id long, ids array<long>, scores array<long>",
        )
        .select("query_id", inline(arrays_zip("ids", "scores")).alias("id", "score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
