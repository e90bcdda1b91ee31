"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Every vector is stored in one bucket of each hash table, and buckets are partitioned into cells. A
query is replicated to each cell in which it probes a bucket and scored exactly against those
buckets' vectors, keeping only its top k. Oversized cells are split into blocks of vectors and of
queries, which bounds task size without losing candidates. Results from all tables are merged by
exact score.

The vectors are shuffled once per hash table. Duplicate detection and tuning shuffle only narrow rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.joins import skew_aware_lookup_join
from fleetloom.llm.stable_hashing import StableHashing, tune_index
from fleetloom.session import shuffle_partitions
from fleetloom.sources.scratch import materialise, tidy

# How many vector components a block holds, and how many scores are computed at once.
BLOCK_VALUES = 1 << 21
_MIN_CELLS_PER_TABLE = 4
_ROWS_PER_BUCKET = 256
_ASSIGNMENT_BATCH_ROWS = 1_000
_SCORED_SCHEMA = "query_id long, id long, score double"


@tidy
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 12,
    target_recall: float = 0.96,
    sample_queries: int = 200,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, the key and ``score``.

    Both inputs have an integer key and a vector. The score is the inner product in double
    precision, ties go to the smaller key, and a query never matches the row with its own key. The
    index is tuned to reach ``target_recall`` on ``sample_queries`` queries, sampled by hash. It
    uses up to ``tables`` hash tables, choosing the number that shuffles the fewest rows. Queries
    with fewer than ``k`` results fall back to exhaustive search.

    Rows are excluded if their key or vector is null, or the vector is empty, zero or contains a
    null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by key,
    keeping the vector that sorts first. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    corpus, valid_queries, exhaustive_index, corpus_size = _prepare_search_inputs(
        vectors, queries, k, key, vector
    )
    sample = materialise(
        valid_queries.orderBy(F.xxhash64("id"), "id").limit(sample_queries)
    )
    ground_truth = _brute_force_search(
        corpus, sample.toArrow(), k, exhaustive_index.dimension
    )
    pairs = (
        corpus.join(F.broadcast(ground_truth), "id")
        .join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
        .select("query", "vector")
        .toArrow()
    )
    index = exhaustive_index
    if len(pairs):
        pair_matrices = (
            _to_matrix(column, index.dimension) for column in pairs.columns
        )
        n_buckets = corpus_size / _ROWS_PER_BUCKET
        n_queries = valid_queries.count()
        _, n_cells = _compute_block_layout(corpus_size, index.dimension, block_values)

        def estimate_shuffle_rows(probes: int) -> int:
            return corpus_size + n_queries * min(probes, n_cells)

        index = tune_index(
            replace(index, tables=tables),
            *pair_matrices,
            n_buckets,
            target_recall,
            estimate_shuffle_rows,
        )

    neighbours = materialise(
        _search_index(corpus, valid_queries, k, index, corpus_size, block_values)
    )
    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = materialise(
        valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if not incomplete_queries.isEmpty():
        fallback_neighbours = _search_index(
            corpus, incomplete_queries, k, exhaustive_index, corpus_size, block_values
        )
        neighbours = neighbours.join(complete_ids, "query_id", "left_semi").unionByName(
            fallback_neighbours
        )
    return neighbours.toDF("query_id", "rank", key, "score")


@tidy
def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Compute ``nearest_neighbours`` exactly by scoring every query against all vectors, in blocks."""
    corpus, valid_queries, exhaustive_index, corpus_size = _prepare_search_inputs(
        vectors, queries, k, key, vector
    )
    neighbours = _search_index(
        corpus, valid_queries, k, exhaustive_index, corpus_size, BLOCK_VALUES
    )
    return neighbours.toDF("query_id", "rank", key, "score")


def compute_recall(
    approximate: DataFrame, exact: DataFrame, *, key: str = "vec_id"
) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", key, F.lit(1).alias("hit"))
    recall = exact.join(hits, ["query_id", key], "left").agg(
        F.avg(F.coalesce("hit", F.lit(0)))
    )
    return recall.fillna(1.0).first()[0]


def _prepare_search_inputs(
    vectors: DataFrame, queries: DataFrame, k: int, key: str, vector: str
) -> tuple[DataFrame, DataFrame, StableHashing, int]:
    """Return the materialised corpus and queries, an exhaustive-search index and the corpus size."""
    # Ties go to the smaller key, so only the first k + 1 duplicates of a vector can be in any result.
    corpus = materialise(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors, key, vector), k + 1)
    )
    valid_queries = materialise(_filter_valid_vectors(queries, key, vector))
    max_length = F.max(F.size("vector"))
    corpus_size, corpus_dimension, max_norm = corpus.agg(
        F.count("*"), max_length, F.max(_norm("vector"))
    ).first()
    dimension = max(
        corpus_dimension or 1, valid_queries.agg(max_length).first()[0] or 1
    )
    return corpus, valid_queries, StableHashing(dimension, max_norm or 1.0), corpus_size


def _norm(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda norm, value: F.hypot(norm, value))


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_df = df.filter(F.isnotnull("id") & is_finite & is_nonzero)
    duplicate_ids = (
        df.select("id").dropna().groupBy("id").count().filter(F.col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return valid_df
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest IDs per distinct vector, identified by a 128-bit fingerprint."""
    hash_exprs = {"high": F.xxhash64("vector"), "low": F.xxhash64(F.lit(1), "vector")}
    df = df.withColumns(hash_exprs)
    fingerprint_cols = list(hash_exprs)
    group_sizes = df.groupBy(*fingerprint_cols).agg(F.count("*").alias("copies"))
    oversized_groups = materialise(group_sizes.filter(F.col("copies") > max_copies))
    if not oversized_groups.isEmpty():
        members = skew_aware_lookup_join(
            df.drop("vector"),
            oversized_groups,
            fingerprint_cols,
            weight="copies",
            spread_by="id",
        )
        # Spark also applies this limit before the shuffle, which shrinks large groups in each task.
        row_number = F.row_number().over(
            Window.partitionBy(*fingerprint_cols).orderBy("id")
        )
        cutoffs = (
            members.dropna()
            .withColumn("place", row_number)
            .filter(F.col("place") == max_copies)
        )
        cutoffs = materialise(
            cutoffs.select(*fingerprint_cols, "copies", F.col("id").alias("last"))
        )
        df = skew_aware_lookup_join(
            df, cutoffs, fingerprint_cols, weight="copies", spread_by="id"
        )
        df = df.filter(F.col("id") <= F.coalesce("last", "id"))
    return df.select("id", "vector")


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(lists))
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = np.asarray(pc.list_flatten(lists))
    return matrix


def _compute_block_layout(
    corpus_size: int, dimension: int, block_values: int
) -> tuple[int, int]:
    """Return rows per block and cells per table, sized so that cells average at most half a block."""
    block_rows = max(block_values // dimension, 1)
    return block_rows, max(
        math.ceil(2 * corpus_size / block_rows), _MIN_CELLS_PER_TABLE
    )


def _search_index(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    index: StableHashing,
    corpus_size: int,
    block_values: int,
) -> DataFrame:
    """Return each query's top ``k`` (query_id, rank, id, score) from the buckets that it probes."""
    block_rows, n_cells = _compute_block_layout(
        corpus_size, index.dimension, block_values
    )
    assignments = _assign_cells(corpus, index, n_cells, False).union(
        _assign_cells(queries, index, n_cells, True)
    )
    is_query = F.col("is_query")
    layout = materialise(
        assignments.groupBy("cell").agg(
            F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
            F.ceil(F.count_if(~is_query) / block_rows).alias("stored_blocks"),
            F.count("*").alias("size"),
        )
    )

    def explode_block_ids(count_col: str, is_own_side: Column) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("id"), count_col))
        return F.explode(
            F.when(is_own_side, own_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tile_cols = "cell", "query_block", "stored_block"
    candidates = (
        skew_aware_lookup_join(
            assignments, layout, ["cell"], weight="size", spread_by="id"
        )
        .filter(F.least("query_blocks", "stored_blocks") > 0)
        .withColumn("query_block", explode_block_ids("query_blocks", is_query))
        .withColumn("stored_block", explode_block_ids("stored_blocks", ~is_query))
        .select(*tile_cols, "is_query", "id", "vector", "buckets")
        .repartition(shuffle_partitions(corpus.sparkSession), *tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(
            lambda table: _top_k_in_tile(table, k, index.dimension), _SCORED_SCHEMA
        )
    )
    return _rank_top_k(candidates, k)


def _brute_force_search(
    corpus: DataFrame, queries: pa.Table, k: int, dimension: int
) -> DataFrame:
    """Return the exact top ``k`` for a small query set, broadcast to avoid shuffling the corpus."""
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries)
    query_rows = np.arange(len(queries))
    chunk_size = max(BLOCK_VALUES // 2 // max(len(queries), dimension), 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                block = pa.table(batch.slice(offset, chunk_size))
                all_pairs = [(query_rows, np.arange(len(block)))]
                yield from _top_k_candidates(
                    broadcast_queries.value, block, all_pairs, k, dimension
                ).to_batches()

    return _rank_top_k(corpus.mapInArrow(score_batches, _SCORED_SCHEMA), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct rows by descending score, with their ``rank``."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _assign_cells(
    df: DataFrame, index: StableHashing, n_cells: int, is_query: bool
) -> DataFrame:
    """Emit each row once per ``cell`` that it hashes to, with its ``buckets`` in that cell."""

    def assign_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = _to_matrix(batch["vector"], index.dimension)
        bucket_keys = (
            index.probed(matrix) if is_query else index.buckets(matrix)[:, :, None]
        )
        row_and_table = np.arange(len(batch) * index.tables).reshape(
            -1, index.tables, 1
        )
        row_cell_keys = (
            row_and_table * n_cells + (bucket_keys >> 16) % n_cells
        ).ravel()
        order = np.argsort(row_cell_keys, kind="stable")
        row_cell_keys, offsets = np.unique(row_cell_keys[order], return_index=True)
        row, cell = np.divmod(row_cell_keys, index.tables * n_cells)
        buckets = pa.ListArray.from_arrays(
            np.append(offsets, len(order)), bucket_keys.ravel()[order]
        )
        return (
            batch.take(row)
            .append_column("cell", cell)
            .append_column("buckets", buckets)
        )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fanout = index.tables * (min(index.probes, n_cells) if is_query else 1)
        chunk_size = min(
            max(BLOCK_VALUES // (fanout * index.dimension), 1), _ASSIGNMENT_BATCH_ROWS
        )
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                yield assign_chunk(batch.slice(offset, chunk_size))

    vector_type = df.schema["vector"].dataType.simpleString()
    assignments = df.mapInArrow(
        assign_batches, f"id long, vector {vector_type}, cell long, buckets array<long>"
    )
    return assignments.withColumn("is_query", F.lit(is_query))


def _top_k_in_tile(tile: pa.Table, k: int, dimension: int) -> pa.Table:
    """For each query in a tile, return the top ``k`` vectors that share a bucket with it."""
    queries = tile.filter(tile["is_query"])
    corpus = tile.filter(pc.invert(tile["is_query"]))
    return _top_k_candidates(
        queries,
        corpus,
        _iter_bucket_candidates(queries["buckets"], corpus["buckets"]),
        k,
        dimension,
    )


def _top_k_candidates(
    queries: pa.Table,
    corpus: pa.Table,
    candidate_groups: Iterable[tuple],
    k: int,
    dimension: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates. Each group pairs query and corpus row indices."""
    query_matrix = _to_matrix(queries["vector"], dimension)
    corpus_matrix = _to_matrix(corpus["vector"], dimension)
    query_ids = queries["id"].to_numpy()
    corpus_ids = corpus["id"].to_numpy()
    # Matrix products round in no fixed order, so use them only to shortlist, within this tolerance.
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(corpus_matrix).max(initial=0)
    )
    thresholds = np.full(len(query_matrix), -np.inf)
    top_k, shortlist, n_pending = (
        (np.empty(0, int), np.empty(0, int), np.empty(0)),
        [],
        0,
    )

    def rerank_shortlist() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        q, v, approx_scores = map(np.concatenate, zip(top_k, *shortlist))
        keep = (approx_scores >= thresholds[q]) & (query_ids[q] != corpus_ids[v])
        q, v = q[keep], v[keep]
        scores = np.zeros(len(q))
        for left, right in zip(query_matrix.T.copy(), corpus_matrix.T.copy()):
            scores += left[q] * right[v]
        order = np.lexsort((corpus_ids[v], -scores, q))
        order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
        return q[order], v[order], scores[order]

    for query_rows, corpus_rows in candidate_groups:
        approx_scores = query_matrix[query_rows] @ corpus_matrix[corpus_rows].T
        if len(corpus_rows) > k:
            cutoffs = (
                np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
                - tolerance[query_rows]
            )
            thresholds[query_rows] = np.maximum(thresholds[query_rows], cutoffs)
        row, column = np.nonzero(approx_scores >= thresholds[query_rows, None])
        shortlist.append(
            (query_rows[row], corpus_rows[column], approx_scores[row, column])
        )
        if (n_pending := n_pending + len(row)) > BLOCK_VALUES // 2:
            top_k, shortlist, n_pending = rerank_shortlist(), [], 0
    q, v, scores = rerank_shortlist()
    return pa.table({"query_id": query_ids[q], "id": corpus_ids[v], "score": scores})


def _iter_bucket_candidates(
    query_buckets: pa.ChunkedArray, corpus_buckets: pa.ChunkedArray
) -> Iterator[tuple]:
    """Yield (query rows, corpus rows) per bucket, largest bucket first, with the queries in chunks."""
    row_by_probe = np.repeat(
        np.arange(len(query_buckets)), np.asarray(pc.list_value_length(query_buckets))
    )
    query_buckets, corpus_buckets = np.asarray(
        pc.list_flatten(query_buckets)
    ), np.asarray(pc.list_flatten(corpus_buckets))
    probe_order = np.argsort(query_buckets)
    corpus_order = np.argsort(corpus_buckets)
    buckets, bucket_offsets, counts = np.unique(
        corpus_buckets[corpus_order], return_index=True, return_counts=True
    )
    starts, stops = (
        np.searchsorted(query_buckets[probe_order], buckets, side)
        for side in ("left", "right")
    )
    for bucket in np.argsort(-counts):
        corpus_rows = corpus_order[bucket_offsets[bucket] :][: counts[bucket]]
        query_rows = np.unique(
            row_by_probe[probe_order[starts[bucket] : stops[bucket]]]
        )
        chunk_size = max(BLOCK_VALUES // 2 // len(corpus_rows), 1)
        for offset in range(0, len(query_rows), chunk_size):
            yield query_rows[offset : offset + chunk_size], corpus_rows
