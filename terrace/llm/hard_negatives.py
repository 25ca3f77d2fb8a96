"""Mine hard negatives: for each anchor and positive, the nearest vectors of other labels in a window of scores.

Vectors are rotated and stored as one-bit codes: the signs of a rotated vector, with how far
the vector goes along them (its alignment), then the same for what is left over, several
times. A score is estimated by counting bits that a code shares with the bit planes of the
anchor, and by Cauchy and Schwarz the estimate is off by no more than the lengths of what
the codes leave out. So each score lies in a known interval, most vectors are ruled out by
it, and only the others are scored with whole numbers. Results are exact.

Blocks of vectors meet blocks of anchors, so that memory is bounded and work spreads at any
size; the best of each block are then ranked together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.words import stored

LEVELS = 5
PLANES = 7
BLOCK_VECTORS = 1 << 13
BLOCK_ANCHORS = 1 << 11
Scores = tuple[float, float]  # lowest and highest
ANY_SCORE = (-np.inf, np.inf)


@cache
def rotation(width: int) -> np.ndarray:
    """The same random rotation for all vectors of a width."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x levels x words), alignments (rows x levels), and the lengths of each vector and of what is left over.

    The width must be divisible by 64.
    """
    rest = vectors @ rotation(vectors.shape[1]).T
    codes, along, length = [], [], np.linalg.norm(rest, axis=1)
    for _ in range(LEVELS):
        codes.append(np.packbits(rest > 0, axis=1).view(np.uint64))
        along.append(np.abs(rest).mean(axis=1))
        rest = rest - np.where(rest > 0, 1, -1) * along[-1][:, None]
    return np.stack(codes, 1), np.stack(along, 1), np.stack([length, np.linalg.norm(rest, axis=1)], 1)


class Block:
    """Vectors of the index whose scores can be bounded and taken."""

    def __init__(self, rows: pa.Table):
        n = rows.num_rows
        self.rows, self.ids = rows["row"].to_numpy(), rows["vec_id"].to_numpy()
        self.vectors = rows_of(rows["vector"], n)
        codes = rows_of(rows["codes"], n).view(np.uint64).reshape(n, LEVELS, -1)
        self.codes = codes.transpose(1, 2, 0).copy()  # levels x words x rows
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.along = rows_of(rows["along"], n).T.copy()
        self.lengths, self.left = rows_of(rows["lengths"], n).T.copy()

    def bounds(self, anchor: np.ndarray, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the scores of rows."""
        turned = rotation(len(anchor)) @ anchor
        low = turned.min()
        step = (turned.max() - low) / ((1 << PLANES) - 1) or 1.0
        whole = np.rint((turned - low) / step).astype(np.int64)
        planes = [np.packbits(whole >> p & 1).view(np.uint64) for p in range(PLANES)]
        rough = low + step * whole
        estimate = np.zeros(rows.stop - rows.start)
        for codes, ones, along in zip(self.codes, self.ones, self.along):
            shared = np.zeros(len(estimate), np.int64)
            for p, plane in enumerate(planes):
                for code, part in zip(codes, plane):
                    shared += np.bitwise_count(code[rows] & part).astype(np.int64) << p
            estimate += along[rows] * (2 * (low * ones[rows] + step * shared) - rough.sum())
        # What the codes leave out of the vectors, what the planes leave out of the anchor, and rounding.
        size = np.linalg.norm(rough)
        error = self.left[rows] * size + self.lengths[rows] * (np.linalg.norm(turned - rough) + 1e-9 * size) + 1e-6
        return estimate - error, estimate + error

    def best(self, anchor: np.ndarray, rows: slice, windows: list[Scores], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all vectors that can be among the k best of a window of scores, and few others."""
        lower, upper = self.bounds(anchor, rows)
        able = np.flatnonzero(np.any([(upper >= low) & (lower <= high) for low, high in windows], axis=0))
        able = able[np.argsort(-upper[able])]
        upper, able, scores = upper[able], able + rows.start, np.zeros(0, np.int64)
        while len(scores) < len(able):
            # Read on from the highest bound, until no window can gain a better score.
            scores = np.append(scores, self.vectors[able[len(scores):2 * len(scores) + 8 * k]] @ anchor)
            reached = [np.sort(scores[(scores >= low) & (scores <= high)])[-k:] for low, high in windows]
            least = min(inside[0] if len(inside) == k else low for inside, (low, _) in zip(reached, windows))
            if len(scores) < len(able) and upper[len(scores)] < least:
                break
        return able[:len(scores)], scores


def code_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """The stored index: row, vec_id, label, each component x as floor(scale * x), and the codes.

    Rows without vec_id or label are left out, and so are vectors that are NULL or hold a NULL
    or non-finite component. Shorter vectors count as filled up with zeros.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                      F.transform(values, lambda x: F.floor(x * scale)).alias("vector")))
    width = -(-max(usable.agg(F.max(F.size("vector"))).first()[0] or 0, 1) // 64) * 64

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, along, lengths = encode(rows_of(batch.column("vector"), batch.num_rows))
            columns = [*batch.columns, *map(lists_of, (codes.reshape(len(codes), -1).view(np.int64), along, lengths))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "codes", "along", "lengths"])

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
    numbered = usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", filled.alias("vector"))
    return stored(numbered.mapInArrow(add_codes, "row long, vec_id long, label long, vector array<long>, codes array<long>, "
                                                 "along array<double>, lengths array<double>"), "vector-codes")


def rows_of(column: pa.Array | pa.ChunkedArray, n: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def lists_of(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def search_blocks(index: DataFrame, anchors: DataFrame, schema: str,
                  search: Callable[..., list[tuple]]) -> DataFrame:
    """What search finds for each anchor (a row of anchors) in each block of index.

    Blocks are sorted by label; search gets the slice that has the anchor's label.
    """
    n_blocks, n_groups = -(-index.count() // BLOCK_VECTORS) or 1, -(-anchors.count() // BLOCK_ANCHORS) or 1

    def placed(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Columns of its own: both sides stem from the same index.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumns({
            own: F.pmod(F.xxhash64("row"), F.lit(n_own)), other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))})

    def meet(vectors: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and group.num_rows:
            vectors = vectors.sort_by("label")
            block, labels = Block(vectors), vectors["label"].to_numpy()
            asked = group.drop_columns(["vector"]).to_pandas()
            for anchor, vector in zip(asked.itertuples(), rows_of(group["vector"], group.num_rows)):
                same = slice(*np.searchsorted(labels, [anchor.label, anchor.label + 1]))
                found += search(block, same, anchor, vector)
        names = [field.split()[0] for field in schema.split(", ")]
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    return (placed(index, "block", n_blocks, "group", n_groups).groupBy("block", "group")
            .cogroup(placed(anchors, "group", n_groups, "block", n_blocks).groupBy("block", "group")).applyInArrow(meet, schema))


def hard_negatives(embeddings: DataFrame, anchors: str | Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows of (vec_id, label, embedding).

    anchors is the condition on vec_id and label that makes a row an anchor. Its positives are
    the best other rows of its label. Negatives are the best rows of other labels whose score
    is within window, in percent of the positive's score; no score is, where that is negative.
    Scores are inner products of whole numbers, higher ones come first, ties by smaller vec_id.
    Fewer rows are returned where there are fewer. Repeated rows are rows of their own.
    """
    index = code_vectors(embeddings)
    asked = index.where(anchors).select("row", "vec_id", "label", "vector")

    def nearest(block: Block, same: slice, anchor, vector: np.ndarray) -> list[tuple]:
        rows, scores = block.best(vector, same, [ANY_SCORE], positives + 1)  # one more, as an anchor finds itself
        return [(anchor.row, block.ids[r], s) for r, s in top(block, rows, scores, positives, block.rows[rows] != anchor.row)]

    def in_windows(block: Block, same: slice, anchor, vector: np.ndarray) -> list[tuple]:
        windows = [(-(-p * window[0] // 100), p * window[1] // 100) for p in anchor.scores.tolist()]
        open_windows = [(low, high) for low, high in windows if low <= high]
        if not open_windows:
            return []
        parts = [block.best(vector, part, open_windows, negatives) for part in (slice(0, same.start), slice(same.stop, len(block.ids)))]
        rows, scores = map(np.concatenate, zip(*parts))
        return [(anchor.row, place, block.ids[r], s) for place, (low, high) in enumerate(windows)
                for r, s in top(block, rows, scores, negatives, (scores >= low) & (scores <= high))]

    order = Window.partitionBy("row").orderBy(F.desc("score"), "positive_id")
    near = (search_blocks(index, asked, "row long, positive_id long, score long", nearest)
            .withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives))
    near = stored(near, "positives")
    scores = near.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("scores"))
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    far = (search_blocks(index, stored(asked.join(scores, "row"), "anchors"), "row long, place long, negative_id long, negative_score long", in_windows)
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives))
    names = asked.select("row", F.col("vec_id").alias("anchor_id"))
    return (far.join(near.withColumnRenamed("score", "positive_score"), ["row", "place"]).join(names, "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def top(block: Block, rows: np.ndarray, scores: np.ndarray, k: int, allowed: np.ndarray) -> list[tuple[int, int]]:
    """The k best of the allowed rows with their scores; ties go to the smaller id."""
    rows, scores = rows[allowed], scores[allowed]
    order = np.lexsort((block.ids[rows], -scores))[:k]
    return list(zip(rows[order], scores[order]))
