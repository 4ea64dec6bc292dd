"""Gradient-boosted trees for features that are whole numbers from 0 to 255.

Spark sums the loss's slopes over every example, for all values of all features at
once; the driver only sees these sums, whose number does not depend on that of the
examples, and picks the splits.  Slopes are summed as whole numbers, so the trees do
not depend on how the examples are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features have values below this.
VALUES = 256
#: Slopes are rounded to whole multiples of one divided by this.
UNITS = 1 << 20


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth: every node asks whether a feature is above a limit.

    ``features`` and ``limits`` are (trees, inner nodes), ``values`` is (trees, leaves).
    """

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        margin = np.full(len(rows), self.start)
        for features, limits, values in zip(self.features, self.limits, self.values):
            margin += values[node_of_rows(rows, features, limits) - len(features)]
        return 1 / (1 + np.exp(-margin))


def node_of_rows(rows: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The first node that every row reaches beyond the given ones, which are whole levels from the root."""
    each, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for _ in range((len(features) + 1).bit_length() - 1):
        node = 2 * node + 1 + (rows[each, features[node]] > limits[node])
    return node


def by_kind(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Every kind in a batch of examples, with its features and how many examples have label 1 and are there at all."""
    kinds = batch.column("kind").to_numpy(zero_copy_only=False)
    rows = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.uint8).reshape(len(kinds), -1)
    ones, count = (batch.column(name).to_numpy() for name in ("ones", "count"))
    for kind in sorted(set(kinds)):
        own = kinds == kind
        yield kind, rows[own], ones[own], count[own]


def _slopes(trees: dict[str, Trees], features: dict[str, np.ndarray], limits: dict[str, np.ndarray]) -> Callable:
    """Sums of slopes and bends of the loss by kind, node of the new tree's lowest level, feature and value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for kind, rows, ones, count in by_kind(batch) if batch.num_rows else ():
                chance = trees[kind].score(rows)
                node = node_of_rows(rows, features[kind], limits[kind]) - len(features[kind])
                cells = ((node[:, None] * rows.shape[1] + np.arange(rows.shape[1])) * VALUES + rows).ravel()
                size = (len(features[kind]) + 1) * rows.shape[1] * VALUES
                for at, value in enumerate((ones - count * chance, count * chance * (1 - chance))):
                    units = np.repeat(np.rint(value * UNITS), rows.shape[1])
                    sums.setdefault(kind, np.zeros((2, size), np.int64))[at] += np.bincount(cells, units, size).astype(np.int64)
        for kind, (slope, bend) in sums.items():
            cells = np.flatnonzero((slope != 0) | (bend != 0))
            columns = [pa.array([kind] * len(cells), pa.string()), pa.array(cells), pa.array(slope[cells]), pa.array(bend[cells])]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "cell", "slope", "bend"])

    return run


def _best_split(slope: np.ndarray, bend: np.ndarray) -> tuple[int, float, list[tuple[float, float]]]:
    """The feature and limit that lower a node's loss most, and the sums of slope and bend on both sides.

    Both arrays are (features, values).  If nothing is gained, all rows stay on the first side.
    """
    total, weight = slope[0].sum(), bend[0].sum()
    up, up_weight = total - slope.cumsum(1), weight - bend.cumsum(1)
    gain = up**2 / (up_weight + 1) + (total - up) ** 2 / (weight - up_weight + 1) - total**2 / (weight + 1)
    feature, limit = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, limit] <= 1e-6:
        return 0, np.inf, [(total, weight), (0.0, 0.0)]
    above = up[feature, limit], up_weight[feature, limit]
    return int(feature), float(limit), [(total - above[0], weight - above[1]), above]


def boost(examples: DataFrame, width: int, trees: int = 40, depth: int = 3, rate: float = 0.3) -> dict[str, Trees]:
    """Fits trees of every kind to the logistic loss over all examples, each to what the earlier ones leave over.

    ``examples`` has the columns ``kind``, ``features`` (``width`` bytes), ``count`` and ``ones``: how many examples
    are alike in these, and how many of them have label 1.  It is read once for every level of a tree, for all kinds
    together, so it should be a written table.  Kinds whose examples all have one label get no trees.
    """
    shares = {row.kind: row.ones / row.count_ for row in examples.groupBy("kind").agg(F.sum("ones").alias("ones"), F.sum("count").alias("count_")).collect()}
    shares = {kind: share for kind, share in sorted(shares.items()) if 0 < share < 1}
    examples = examples.where(F.col("kind").isin(list(shares)))
    none = np.zeros((0, 2**depth - 1))
    found = {k: Trees(none.astype(np.int64), none, np.zeros((0, 2**depth)), float(np.log(s / (1 - s)))) for k, s in shares.items()}
    for _ in range(trees if found else 0):
        features, limits = {kind: np.zeros(0, np.int64) for kind in found}, {kind: np.zeros(0) for kind in found}
        for level in range(depth):
            sums = examples.mapInArrow(_slopes(found, features, limits), "kind string, cell long, slope long, bend long")
            table = sums.groupBy("kind", "cell").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend")).toArrow()
            kinds, cells = table["kind"].to_numpy(), table["cell"].to_numpy()
            sides = {}
            for kind in found:
                dense = np.zeros((2, 2**level * width * VALUES))
                dense[:, cells[kinds == kind]] = [table[name].to_numpy()[kinds == kind] / UNITS for name in ("slope", "bend")]
                splits = [_best_split(*node) for node in dense.reshape(2, 2**level, width, VALUES).swapaxes(0, 1)]
                features[kind] = np.append(features[kind], [split[0] for split in splits])
                limits[kind] = np.append(limits[kind], [split[1] for split in splits])
                sides[kind] = np.array([side for split in splits for side in split[2]])
        for kind, old in found.items():
            values = rate * sides[kind][:, 0] / (sides[kind][:, 1] + 1)
            found[kind] = Trees(
                np.vstack([old.features, features[kind]]), np.vstack([old.limits, limits[kind]]), np.vstack([old.values, values]), old.start
            )
    return found
