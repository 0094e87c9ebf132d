"""Hard negatives: for an anchor and a similar vector of its label, the vectors of other labels that are
nearly as similar to the anchor.

Every anchor is compared with all vectors, but mostly on few of their dimensions.  Vectors are kept by
dimension, in blocks whose smallest and largest value of each dimension are known.  An anchor reads the
dimensions in which it is largest first.  The extreme values bound what the remaining ones can still
add to a score, so most vectors soon drop out, and only those left at the end have exact scores.

The vectors are divided among tasks.  The anchors lie in the shared checkpoint folder, and every task
reads them in small batches, so neither side has to fit into memory.  A task hands on only its own best
partners of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage
from ledgerlake.session import new_run_dir

BLOCK_ROWS, ROWS_IN_MEMORY, ANCHORS_AT_ONCE = 16_384, 131_072, 1_000
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                    ("partner_id", pa.int64()), ("score", pa.int64())])


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


class Block:
    """Some vectors, stored by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self._low, self._high = self.columns.min(axis=1), self.columns.max(axis=1)

    def best(self, anchor: np.ndarray, rows: np.ndarray, floors: np.ndarray, ceilings: np.ndarray, wanted: int
             ) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that can be among the ``wanted`` best of any window of scores, and their scores.

        Window i reaches from ``floors[i]`` to ``ceilings[i]``.  Floors rise to scores that enough rows
        are sure to reach; later blocks go on from there.
        """
        width = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        anchor = anchor[order]
        extremes = np.sort([anchor * self._low[order], anchor * self._high[order]], axis=0)
        # What all dimensions from a place in the order on add at least and at most.
        rest_least, rest_most = np.c_[np.cumsum(extremes[:, ::-1], axis=1)[:, ::-1], [0, 0]]
        known, at, step = np.zeros(len(rows)), 0, 4
        while len(rows):
            dims = order[at:at + step]
            known = known + anchor[at:at + step] @ self.columns[dims[:, None], rows]
            at, step = at + len(dims), 2 * step
            least, most = known + rest_least[at], known + rest_most[at]
            open_ = np.zeros(len(rows), bool)
            for i, ceiling in enumerate(ceilings):
                sure = least[(least >= floors[i]) & (most <= ceiling)]
                if len(sure) >= wanted:
                    floors[i] = np.partition(sure, -wanted)[-wanted]
                open_ |= (most >= floors[i]) & (least <= ceiling)
            rows, known = rows[open_], known[open_]
            if at == width:
                break
        return rows, known


def _blocks(batches: list[pa.RecordBatch]) -> list[Block]:
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors, order = _matrix(table["vector"].combine_chunks()), np.lexsort((ids, labels))
    return [Block(ids[part], labels[part], vectors[part])
            for part in (order[i:i + BLOCK_ROWS] for i in range(0, len(order), BLOCK_ROWS))]


def _partners(blocks: list[Block], anchor_id: int, label: int, vector: np.ndarray, windows: list[dict],
              same_label: bool, wanted: int) -> Iterator[tuple]:
    """The ``wanted`` best partners of an anchor in each window: highest scores first, then smallest ids."""
    floors, ceilings = np.array([[w["low"], w["high"]] for w in windows], float).T.copy()
    ids, scores = [], []
    for block in blocks:
        fits = block.labels == label if same_label else block.labels != label
        rows, found = block.best(vector, np.flatnonzero(fits & (block.ids != anchor_id)), floors, ceilings, wanted)
        ids.append(block.ids[rows])
        scores.append(found)
    ids, scores = np.concatenate(ids), np.concatenate(scores)
    order = np.lexsort((ids, -scores))
    for window, floor, ceiling in zip(windows, floors, ceilings):
        inside = order[(scores[order] >= floor) & (scores[order] <= ceiling)]
        for i in inside[:wanted]:
            yield anchor_id, window["positive_id"], window["positive_score"], int(ids[i]), int(scores[i])


def _search(anchors: str, same_label: bool, wanted: int) -> Callable:
    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= ROWS_IN_MEMORY:
                yield held
                held, rows = [], 0
        if rows:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(anchors)
        for slab in slabs(batches):
            blocks = _blocks(slab)
            for some in dataset.dataset(path, filesystem=store, format="parquet").to_batches(
                    batch_size=ANCHORS_AT_ONCE, batch_readahead=1, fragment_readahead=1):
                if not len(some):
                    continue
                rows = zip(some["id"].to_pylist(), some["label"].to_pylist(), _matrix(some["vector"]),
                           some["windows"].to_pylist())
                found = [partner for row in rows for partner in _partners(blocks, *row, same_label, wanted)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(_FOUND))], schema=_FOUND)

    return run


def _best_partners(vectors: DataFrame, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """The ``wanted`` best partners of every anchor and window among all vectors, with their rank."""
    path = new_run_dir(vectors.sparkSession, "anchors")
    anchors.select("id", "label", "vector", "windows").write.parquet(path)
    types = ", ".join(f"{name} long" for name in _FOUND.names)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "partner_id"))
    return vectors.mapInArrow(_search(path, same_label, wanted), types).withColumn("rank", rank).where(
        F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                        vector: str = "embedding", steps: int = 256, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives`` best rows of its label.

    Components count in whole steps of ``1 / steps``, rounded down, and a score is the inner product of two
    such vectors.  A negative scores between ``least_percent`` and ``most_percent`` of the positive; higher
    scores come first, then smaller ids.  Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    ``anchors`` is a condition on the rows.  Rows with a NULL key, label, vector or component, or with a
    component that is infinite or not a number, take no part.  Of rows with the same key one counts, that
    with the smallest label, then vector.  Missing dimensions of shorter vectors count as 0.  An anchor without
    positives, or a positive without negatives, has no rows.
    """
    component = F.col(vector)
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    chosen = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & component.isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"),
                                                      F.coalesce(anchors, F.lit(False)).alias("is_anchor")).alias("row"))
    # Comparing takes far longer than reading, so even small tables go to all cores.
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    rows = stage(chosen.repartition(tasks, "id").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"),
                 "vectors")
    window = F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"),
                      F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    own = rows.where("is_anchor")
    close = _best_partners(rows, own.withColumn("windows", F.array(window)), True, positives)
    # A positive below zero leaves no room between the two percentages.
    ranges = close.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {least_percent} + 99) div 100").cast("double").alias("low"),
        F.expr(f"score * {most_percent} div 100").cast("double").alias("high"))).alias("windows"))
    return _best_partners(rows, own.join(ranges, "id"), False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
