"""Random-hyperplane locality-sensitive hashing (LSH): similar unit vectors share a cell with a target probability.

Embeddings often share a direction, so hyperplanes through the origin put most of them in a few cells. Hyperplanes
through the centroid split them evenly. However, the angle between a similar pair widens as it approaches the
centroid, so the number of hash tables for each vector depends on its distance from the centroid.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from fleetmeter.llm.arrays import lengths_to_bounds, matrix_to_list_array

# Within this many threshold distances of the centre, angles are too wide for LSH, so vectors also share an extra cell.
_INNER_RADIUS_FACTOR = 1.3
_INNER_CELL_ID = -1
# Below this mean cosine similarity, hyperplanes through the origin split the vectors evenly enough.
_MIN_SHARED_FRACTION = 0.1


@dataclass(frozen=True)
class CellIndex:
    """An LSH index of independent hash tables, each with `planes` hyperplanes through `centre` or the origin."""

    planes: int
    threshold: float
    recall: float
    centre: np.ndarray | None = None

    @classmethod
    def for_recall(
        cls, num_rows: int, cell_rows: int, threshold: float, recall: float
    ) -> Self:
        """Create an index with about `cell_rows` unrelated vectors per cell and the given recall at the threshold."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        return cls(
            math.ceil(math.log2(max(num_rows / cell_rows, 2))), threshold, recall
        )

    def centred_on(self, unit_vectors: np.ndarray) -> Self:
        """Centre the hyperplanes on the vectors' mean if that reduces cost. The recall holds for any centre."""
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        mean_cosine = centre @ centre
        if (
            mean_cosine < _MIN_SHARED_FRACTION
            or 1 - mean_cosine <= (_INNER_RADIUS_FACTOR * self._reach) ** 2
        ):
            return self
        # Wider angles require more tables per hyperplane, so drop one hyperplane and double the cell size.
        return type(self)(max(self.planes - 1, 1), self.threshold, self.recall, centre)

    def cells(self, unit_vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return each vector's cell id per table, using planes through the origin. Ids are unique across tables."""
        return self._sides(
            unit_vectors, int(self._tables(math.acos(self.threshold))), seed
        )

    def cell_lists(self, unit_vectors: np.ndarray, seed: int) -> pa.Array:
        """Return the list of cell ids for each vector.

        A pair collides in the tables of the vector farther from the centre, whose distance bounds their angle.
        """
        if self.centre is None or len(self.centre) != unit_vectors.shape[1]:
            return matrix_to_list_array(self.cells(unit_vectors, seed))
        centred = unit_vectors - self.centre
        scaled_radii = np.linalg.norm(centred, axis=1) / self._reach
        num_tables = self._tables(
            np.arcsin(1 / np.maximum(scaled_radii, _INNER_RADIUS_FACTOR))
        )
        cells = np.column_stack(
            [
                self._sides(centred, num_tables.max(), seed),
                np.full(len(unit_vectors), _INNER_CELL_ID),
            ]
        )
        mask = np.column_stack(
            [
                np.arange(num_tables.max()) < num_tables[:, None],
                scaled_radii < _INNER_RADIUS_FACTOR,
            ]
        )
        return pa.ListArray.from_arrays(
            lengths_to_bounds(mask.sum(axis=1)).astype(np.int32), cells[mask]
        )

    @property
    def _reach(self) -> float:
        """The Euclidean distance between two unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def _tables(self, angle: np.ndarray | float) -> np.ndarray:
        collision_probability = (1 - angle / np.pi) ** self.planes
        return np.ceil(
            np.log1p(-self.recall) / np.log1p(-collision_probability)
        ).astype(int)

    def _sides(self, vectors: np.ndarray, num_tables: int, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        bit_weights = 1 << np.arange(self.planes)
        table_normals = (
            rng.standard_normal((vectors.shape[1], self.planes))
            for _ in range(num_tables)
        )
        return np.column_stack(
            [(vectors @ normals > 0) @ bit_weights for normals in table_normals]
        ) + (np.arange(num_tables) << self.planes)
