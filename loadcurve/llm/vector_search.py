"""Exact highest inner products by a pivot-distance index.

One more coordinate gives all vectors the same length; then the highest inner
product is the smallest distance, and the triangle inequality holds. Vectors
are keyed by their nearest pivot and their distance to it and packed into
annuli: blocks of neighbouring distance. A query's best matches in its own
annulus bound how far better ones can lie, and only annuli that reach into that
radius are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import materialize

FOUND = "query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; NULL for a NULL or empty vector or one with a NULL or non-finite component."""
    infinite = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    result = np.zeros((len(column), width))
    result[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return result


def _top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
    """Each query's ``k`` best vectors that reach its ``floor``: query row, vector row and score.

    ``ids`` ascend, so that of equal scores the smaller id is taken. A query's own id is left out.
    """
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        cut = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        floor = np.maximum(floor, cut)
    row, col = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    score = scores[row, col]
    order = np.lexsort((col, -score, row))
    row, col, score = row[order], col[order], score[order]
    first = np.searchsorted(row, np.arange(len(queries)))
    best = np.arange(len(row)) - first[row] < k
    return row[best], col[best], score[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 32, block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest integer inner products.

    ``vectors`` has ``vec_id`` and ``vector`` (array<long>, as from ``scaled``);
    ``is_query`` marks the queries among its rows. Candidates are all rows but the
    query's own; equal scores go to the smaller ``vec_id``, and fewer rows than
    ``k`` are all returned. Rows with a NULL id or vector take no part, rows that
    repeat an id count once (the smallest vector), and shorter vectors are
    treated as ending in zeros. At most ``pivots`` rows, the lowest by hash, serve
    as pivots; they speed the search up and don't change its result. Vectors travel
    in blocks of up to ``block_rows``, and queries of neighbouring annuli together
    in blocks of about ``query_rows``. Inner products are exact below 2 ** 53.
    """
    rows = vectors.where("vec_id is not null and vector is not null")
    rows = materialize(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("is_query", is_query))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = rows.agg(F.max(F.size("vector")).alias("width"), F.max(norm).alias("square")).first()
    width, longest = size.width or 0, size.square or 0.0
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    centres = np.array([r.vector + [0] * (width - len(r.vector)) for r in chosen], float).reshape(len(chosen), width)

    def lifted(points: np.ndarray) -> np.ndarray:
        """The coordinate that gives every vector the greatest length."""
        return np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))

    centre_lift = lifted(centres)
    # Sums of products stay exact in the smaller type below 2 ** 24.
    number = np.float32 if longest < 2**24 else np.float64

    def distances(points: np.ndarray, lift: np.ndarray) -> np.ndarray:
        square = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
        return np.sqrt(np.maximum(square + (lift[:, None] - centre_lift) ** 2, 0))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"], width)
            far = distances(points, lifted(points))
            pivot = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pivot, pa.int32()), pa.array(far[np.arange(len(far)), pivot]), *batch.columns],
                ["pivot", "distance", *batch.schema.names],
            )

    block = "pivot int, low double, high double, ids binary, matrix binary, query_ids binary, queries binary, floors binary"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut rows in order of pivot and distance into annuli; bound each query by its own annulus."""
        waiting: list[pa.RecordBatch] = []

        def annuli(final: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            pivot = table["pivot"].to_numpy()
            at = 0
            while at < len(pivot):
                end = min(at + block_rows, int(np.searchsorted(pivot, pivot[at], side="right")))
                if end == len(pivot) and not final:
                    break
                part = table.slice(at, end - at).combine_chunks()
                far, ids = part["distance"].to_numpy(), part["vec_id"].to_numpy()
                points = _matrix(part["vector"].combine_chunks(), width).astype(number)
                order = np.argsort(ids)
                ids, points, asked = ids[order], points[order], part["is_query"].to_numpy()[order]
                floors = np.full(asked.sum(), -np.inf)
                if asked.any() and len(ids) > k:
                    row, _, score = _top(points[asked], ids[asked], points, ids, k, floors)
                    full = np.bincount(row, minlength=len(floors)) == k
                    np.minimum.at(lowest := np.full(len(floors), np.inf), row, score)
                    floors = np.where(full, lowest, -np.inf)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "pivot": int(pivot[at]), "low": far.min(), "high": far.max(), "ids": ids.tobytes(), "matrix": points.tobytes(),
                            "query_ids": ids[asked].tobytes(), "queries": points[asked].tobytes(), "floors": floors.tobytes(),
                        }
                    ],
                    schema,
                )
                at = end
            rest = table.slice(at)
            waiting[:] = rest.to_batches() if len(rest) else []

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) > 2 * block_rows:
                yield from annuli(final=False)
        if waiting:
            yield from annuli(final=True)

    binary = pa.binary()
    schema = pa.schema(
        [("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64())]
        + [(name, binary) for name in ("ids", "matrix", "query_ids", "queries", "floors")]
    )
    near = rows.mapInArrow(keyed, "pivot int, distance double, vec_id long, vector array<long>, is_query boolean")
    sorted_rows = near.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    blocks = materialize(sorted_rows.mapInArrow(packed, block).withColumn("block", F.monotonically_increasing_id()))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the queries of neighbouring annuli of a pivot together, so that fewer blocks are sent around."""
        names, near, waiting = ["query_ids", "queries", "floors"], None, []

        def block_of_queries() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(c)], pa.binary()) for c in zip(*waiting)], names)

        for batch in batches:
            for pivot, *part in zip(*(batch[c].to_pylist() for c in ["pivot", *names])):
                if waiting and (pivot != near or sum(len(w[0]) for w in waiting) >= 8 * query_rows):
                    yield block_of_queries()
                    waiting.clear()
                near = pivot
                waiting.append(part)
        if waiting:
            yield block_of_queries()

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of queries and each pivot, the distances at which a better match can lie."""
        for batch in batches:
            for name, queries, floors in zip(*(batch[c].to_pylist() for c in ("asking", "queries", "floors"))):
                points = np.frombuffer(queries, number).reshape(-1, width).astype(float)
                far = distances(points, np.zeros(len(points)))
                square = (points**2).sum(axis=1) + longest - 2 * np.frombuffer(floors)
                # Rounding must not shut out a vector on the edge.
                radius = (np.sqrt(np.maximum(square, 0)) * (1 + 1e-9) + 1e-3)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(centres), name)),
                        pa.array(np.arange(len(centres)), pa.int32()),
                        pa.array((far - radius).min(axis=0)),
                        pa.array((far + radius).max(axis=0)),
                    ],
                    ["asking", "pivot", "nearest", "farthest"],
                )

    asking = blocks.where(F.length("queries") > 0).select("pivot", "query_ids", "queries", "floors")
    asking = asking.mapInArrow(gathered, "query_ids binary, queries binary, floors binary")
    questions = materialize(asking.withColumn("asking", F.monotonically_increasing_id()))
    reach = questions.select("asking", "queries", "floors").mapInArrow(reaches, "asking long, pivot int, nearest double, farthest double")
    pairs = blocks.select("pivot", "low", "high", "block").join(reach, "pivot").where("low <= farthest and high >= nearest")
    work = pairs.select("block", "asking").join(questions, "asking").join(blocks.select("block", "ids", "matrix"), "block")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = {c: batch[c][i].as_py() for c in ("query_ids", "queries", "floors", "ids", "matrix")}
                query_ids, ids = np.frombuffer(part["query_ids"], np.int64), np.frombuffer(part["ids"], np.int64)
                queries, points = (np.frombuffer(part[c], number).reshape(-1, width) for c in ("queries", "matrix"))
                row, col, score = _top(queries, query_ids, points, ids, k, np.frombuffer(part["floors"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(ids[col]), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"]
                )

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        work.select("query_ids", "queries", "floors", "ids", "matrix")
        .mapInArrow(searched, FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
