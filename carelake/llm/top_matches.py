"""Exact nearest vectors by distributed histogram selection.

Every candidate is scored against every query. Instead of sorting the scores, each round counts
them in a coarse histogram per query, keeps the bin that holds the k-th best, and divides it
again, until the k-th best score is known exactly. Then only scores from it on are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries scored in one pass; their vectors travel with the job.
QUERIES_PER_PASS = 4096
BINS = 256
#: Scores computed at once in a task.
SCORES_AT_ONCE = 1 << 22


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows whose vector is null or empty, or has a null, infinite or NaN component, are left out,
    and so are rows without an id.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return embeddings.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )


def scored(batches, ids: np.ndarray, vectors: np.ndarray):
    """(candidate ids, scores by candidate and query) for blocks of Arrow rows of equal width.

    A query's own row scores minus infinity.
    """
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        batch = batch.filter(pa.array(widths == vectors.shape[1]))
        for low in range(0, len(batch), step):
            part = batch.slice(low, step)
            own = part.column("vec_id").to_numpy()
            values = part.column("vector").flatten().to_numpy().reshape(len(part), -1)
            scores = values @ vectors.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            yield own, scores


def kth_scores(candidates: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of every query, or the lowest bound if it has fewer candidates."""
    norm = candidates.select(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0
    reach = np.ceil(np.sqrt(norm) * np.sqrt((vectors**2).sum(axis=1))) + 1
    low, width = -reach, np.full(len(ids), float(BINS) ** np.ceil(np.log(2 * reach.max() + 1) / np.log(BINS)))
    while width.max() > 1:
        width = width / BINS
        bounds = candidates.sparkSession.sparkContext.broadcast((ids, vectors, low, width))

        def count(batches, bounds=bounds):
            ids, vectors, low, width = bounds.value
            counts = np.zeros((len(ids), BINS + 1), np.int64)
            queries = np.arange(len(ids)) * (BINS + 1)
            for _, scores in scored(batches, ids, vectors):
                bins = np.clip((scores - low) // width, -1, BINS)
                flat = (bins.astype(np.int64) + queries)[bins >= 0]
                counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
            better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, bin_ = np.nonzero((counts > 0) & (better < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(bin_), pa.array(counts[query, bin_])], ["query", "bin", "n"]
            )

        counts = candidates.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n"))
        best = Window.partitionBy("query").orderBy(F.desc("bin"))
        total = F.sum("sum(n)").over(best)
        reached = counts.withColumn("total", total).where(F.col("total") >= k).groupBy("query").agg(F.max("bin"))
        found = np.array(reached.collect(), np.int64).reshape(-1, 2)
        low = low.copy()
        low[found[:, 0]] += width[found[:, 0]] * np.minimum(found[:, 1], BINS - 1)
    return low


def best_of_block(candidates: DataFrame, queries: list, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of one block of queries."""
    ids = np.array([q["vec_id"] for q in queries], np.int64)
    vectors = np.array([q["vector"] for q in queries], float)
    least = kth_scores(candidates, ids, vectors, k)
    shared = candidates.sparkSession.sparkContext.broadcast((ids, vectors, least))

    def select(batches):
        ids, vectors, least = shared.value
        kept = np.zeros((0, 3), np.int64)
        for own, scores in scored(batches, ids, vectors):
            row, query = np.nonzero((scores >= least) & np.isfinite(scores))
            kept = np.concatenate([kept, np.stack([query, own[row], scores[row, query].astype(np.int64)], axis=1)])
            # More than k rows of a query in one task cannot all be among its k best.
            kept = kept[np.lexsort((kept[:, 1], -kept[:, 2], kept[:, 0]))]
            starts = np.flatnonzero(np.r_[True, kept[1:, 0] != kept[:-1, 0]]) if len(kept) else []
            place = np.arange(len(kept)) - np.repeat(starts, np.diff(np.r_[starts, len(kept)]).astype(int))
            kept = kept[place < k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[kept[:, 0]]), pa.array(kept[:, 1]), pa.array(kept[:, 2])], ["query_id", "vec_id", "score"]
        )

    near = candidates.mapInArrow(select, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_matches(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for each query, exactly.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and fewer rows
    come back if there are fewer candidates. Both tables have vec_id and embedding; a query is not
    its own match. Queries run in blocks of bounded size, each against all rows. Vectors match
    only those of their own length. Unusable vectors take no part (see ``whole_vectors``). A query
    that comes several times is answered once, for the smallest vector of its vec_id; a repeated
    candidate is a match for each of its rows. Other columns are ignored.
    """
    candidates = whole_vectors(embeddings, scale)
    wanted = whole_vectors(queries, scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    wanted = wanted.withColumn("width", F.size("vector"))
    result = candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for width, count in wanted.groupBy("width").count().orderBy("width").collect():
        passes = -(-count // QUERIES_PER_PASS)
        for number in range(passes):
            block = F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number
            rows = wanted.where((F.col("width") == width) & block).orderBy("vec_id").collect()
            if rows:
                result = result.unionByName(best_of_block(candidates, rows, k))
    return result


def nearest_of_every_fiftieth(embeddings: DataFrame) -> DataFrame:
    """The five best matches of every row whose vec_id is divisible by 50."""
    return top_matches(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
