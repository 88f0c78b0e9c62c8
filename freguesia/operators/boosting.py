"""Gradient-boosted trees for two classes, trained on sums over all rows.

The method is that of MLlib's ``GBTClassifier``: log loss, trees of least variance over binned features, the mean gradient as
value of a leaf. MLlib keeps objects for each row and goes through them one by one. Here a task holds the bin numbers of
many rows as arrays and adds them up per level of a tree, so that many trees over many rows take a fraction of the time.
Only these sums, whose size doesn't depend on the number of rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.session import checkpoint_root

# Quantiles of a feature, over all rows, among which its bounds are chosen.
QUANTILES = 10_000
# Trees after which the rows' margins are stored, so that a lost executor doesn't replay all trees. They are first stored
# before the first tree, so that it doesn't repeat the query that made the rows either.
CHECKPOINT_EVERY = 50

Tree = tuple[list[int], list[int], list[float]]  # of each inner node the feature and the last bin that goes left; the leaves' values


def bin_bounds(values: np.ndarray, max_bins: int) -> list[float]:
    """Up to ``max_bins`` - 1 bounds between distinct values that cut the sorted ``values`` into parts of about equal size."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return middles.tolist()
    step = len(values) / max_bins
    bounds, target, upto = [], step, np.cumsum(counts)
    for middle, before, after in zip(middles.tolist(), upto[:-1].tolist(), upto[1:].tolist()):
        if abs(before - target) < abs(after - target):
            bounds.append(middle)
            target += step
    return bounds


def binned(columns: list[np.ndarray], bounds: list[list[float]]) -> np.ndarray:
    """Bin numbers, one line for each feature."""
    kind = np.min_scalar_type(max(map(len, bounds)) + 1)
    return np.stack([np.searchsorted(b, c).astype(kind) for c, b in zip(columns, bounds)])


def places(bins: np.ndarray, tree: Tree, levels: int) -> np.ndarray:
    """The node that each row reaches after ``levels`` levels, counted from the left."""
    at = np.zeros(bins.shape[1], np.min_scalar_type(2**levels))
    for level in range(levels):
        right = np.zeros(len(at), bool)
        for place in range(2**level):
            node = 2**level - 1 + place
            right |= (at == place) & (bins[tree[0][node]] > tree[1][node])
        at = 2 * at + right
    return at


def level_sums(bins: np.ndarray, wanted: np.ndarray, tree: Tree, level: int, n_bins: int) -> np.ndarray:
    """Rows and summed ``wanted`` values for each node of a level, feature and bin."""
    start = places(bins, tree, level).astype(np.intp) * n_bins
    size = 2**level * n_bins
    sums = np.empty((2, len(bins), size))
    for feature, line in enumerate(bins):
        cell = start + line
        sums[0, feature] = np.bincount(cell, minlength=size)
        sums[1, feature] = np.bincount(cell, wanted, size)
    return sums.reshape(2, len(bins), 2**level, n_bins)


def grow(tree: Tree, sums: np.ndarray) -> None:
    """Splits each node of the lowest level where it lowers the variance most; ``tree`` then holds the values of its new leaves."""
    features, cuts, values = tree
    n_bins, leaves = sums.shape[-1], []
    for place, value in enumerate(values):
        rows, total = sums[:, :, place].cumsum(axis=2)
        all_rows, whole = rows[0, -1], total[0, -1]
        left, right = rows[:, :-1], all_rows - rows[:, :-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = total[:, :-1] ** 2 / left + (whole - total[:, :-1]) ** 2 / right - whole**2 / all_rows
        gain = np.where((left > 0) & (right > 0), gain, 0.0)
        feature, cut = divmod(int(gain.argmax()), n_bins - 1) if gain.size else (0, 0)
        if gain.size and gain[feature, cut] > 1e-12 * all_rows:
            features.append(feature)
            cuts.append(cut)
            leaves += [float(total[feature, cut] / left[feature, cut]), float((whole - total[feature, cut]) / right[feature, cut])]
        else:  # All rows go left.
            features.append(0)
            cuts.append(n_bins)
            leaves += [value, value]
    values[:] = leaves


class BoostedTrees(Model, HasInputCols, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the probabilities of both classes, as a vector."""

    bounds = Param(Params._dummy(), "bounds", "bounds between the bins of each feature")
    trees = Param(Params._dummy(), "trees", "features, cuts and weighted leaf values of each tree")

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, bounds: list[list[float]] | None = None, trees: list[Tree] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bounds, trees = self.getOrDefault(self.bounds), self.getOrDefault(self.trees)

        def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                bins = binned([c.to_numpy() for c in columns], bounds)
                margin = np.zeros(bins.shape[1])
                for tree in trees:
                    margin += np.take(tree[2], places(bins, tree, len(tree[2]).bit_length() - 1))
                yield pd.Series(1 / (1 + np.exp(-2 * margin)))

        p = F.pandas_udf(probability, "double")(*self.getInputCols())
        return dataset.withColumn(self.getProbabilityCol(), p).withColumn(self.getProbabilityCol(), array_to_vector(F.array(1 - F.col(self.getProbabilityCol()), self.getProbabilityCol())))


def _blocks(rows: DataFrame, inputs: list[str], label: str, bounds: list[list[float]]) -> RDD:
    """Blocks of rows: bin numbers, classes as -1 and 1, and margins, which start at 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, classes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bins = binned(columns, bounds)
            yield pa.record_batch([pa.array([bins.tobytes()]), pa.array([(2 * classes - 1).astype(np.int8).tobytes()])], ["bins", "classes"])

    kind, features = np.min_scalar_type(max(map(len, bounds)) + 1), len(inputs)

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        classes = np.frombuffer(row["classes"], np.int8)
        return np.frombuffer(row["bins"], kind).reshape(features, -1), classes, np.zeros(len(classes))

    return rows.select(*inputs, F.col(label).cast("double")).mapInArrow(pack, "bins binary, classes binary").rdd.map(unpack)


def fit_boosted_trees(rows: DataFrame, inputs: list[str], label: str, trees: int, depth: int, learning_rate: float, max_bins: int = 32) -> BoostedTrees:
    """Trees that tell label 1 from 0 by the numbers in ``inputs``, none of them null. Every tree goes over all rows."""
    checkpoint_root(rows.sparkSession)
    n = min(rows.count(), QUANTILES)
    if not n:
        raise ValueError("there are no rows to train on")
    quantiles = rows.approxQuantile(inputs, [(i + 0.5) / n for i in range(n)], 1 / QUANTILES)
    bounds = [bin_bounds(np.array(q), max_bins) for q in quantiles]
    n_bins = max(map(len, bounds)) + 1
    # Tasks go through their blocks one by one, and each pass is short, so more tasks than cores would only cost time.
    blocks = _blocks(rows, inputs, label, bounds).coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    earlier, found = None, []
    for number in range(trees):
        tree: Tree = ([], [], [0.0])

        def sums(block, tree=tree, first=number == 0):
            bins, classes, margin = block
            # The first tree learns the classes themselves, the others what is still missing.
            wanted = classes.astype(float) if first else 4 * classes / (1 + np.exp(2 * classes * margin))
            return level_sums(bins, wanted, tree, len(tree[2]).bit_length() - 1, n_bins)

        for _ in range(depth):
            grow(tree, blocks.map(sums).reduce(np.add))
            if earlier:
                earlier.unpersist()
                earlier = None
        tree[2][:] = [v * (learning_rate if number else 1.0) for v in tree[2]]
        found.append(tree)

        def moved(block, tree=tree):
            bins, classes, margin = block
            return bins, classes, margin + np.take(tree[2], places(bins, tree, depth))

        if number + 1 < trees:
            earlier, blocks = blocks, blocks.map(moved).persist(StorageLevel.MEMORY_AND_DISK)
            if (number + 1) % CHECKPOINT_EVERY == 0:
                blocks.checkpoint()
    blocks.unpersist()
    return BoostedTrees(inputCols=inputs, bounds=bounds, trees=found)
