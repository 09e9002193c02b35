"""Near-duplicate detection for embeddings, using an exact pigeonhole join over subspaces.

Unit vectors with cosine similarity >= t are within a squared distance of 2 - 2t. If their
coordinates are split into blocks, at least one block contributes no more than its proportional
share of that distance. A random rotation spreads the variance evenly across the blocks, and each
block is range-joined on a grid.

Candidate generation uses only a block's coordinates and reports which vectors have a candidate
match in each tile. Only those vectors are shuffled to the tiles in full for verification. A pair
is counted in the first block that matches it, and tasks emit link counts and spanning forests, so
the pairs of a large cluster are never materialized.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.arrays import (
    limit_arrow_batch_size,
    list_array,
    list_view,
    bounded_arrow_udf,
)
from lurescope.llm.components import min_by_component, merge_roots
from lurescope.llm.staging import content_key, stage_lookup_table, materialize
from lurescope.llm.tiles import TILE_COLUMNS, split_tile, assign_tiles

MIN_COSINE = 0.98
BLOCK_SIZE = 8
ROWS_PER_SPLIT = 4096

# Rotated unit vectors are quantized to integers at this scale. Their squared distances are then
# exact in single precision, so all tasks agree on which block matches a pair.
_SCALE = 2000
_ROTATION_SEED = 42
# Factor by which each extra grid axis reduces the rows per cell, net of the replicas it adds.
_PRUNING_FACTOR_PER_AXIS = 1.8
_ROW_BATCH_SIZE = 256
_CELL_COLUMNS = ("label", "length", "block", "cell")


class _Subspaces(NamedTuple):
    """Block layout for vectors of a given length, padded to a whole number of blocks."""

    length: int
    block_size: int
    min_cosine: float

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.length / self.block_size)

    @property
    def radius(self) -> int:
        """Per-block search radius, including a margin for quantization error."""
        block_sq_distance = (2 - 2 * self.min_cosine) / self.n_blocks
        return math.ceil(
            _SCALE * math.sqrt(block_sq_distance) + math.sqrt(self.block_size)
        )

    def rotation(self) -> np.ndarray:
        shape = self.n_blocks * self.block_size, self.length
        return np.linalg.qr(
            np.random.default_rng(_ROTATION_SEED).normal(size=shape)
        ).Q.T

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs in one block that are within the search radius."""
        partial_sq_distances = left @ (-2 * right.T)
        partial_sq_distances += (right * right).sum(axis=1)
        return partial_sq_distances <= self.radius**2 - (left * left).sum(
            axis=1, keepdims=True
        )

    def cells(
        self, points: np.ndarray, n_axes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and cell IDs: each point's home cell first, then its replica cells.

        Cells are twice the radius wide, so a point reaches at most one neighbour per axis. It is
        replicated only to cells after its own, so a pair is compared once, in the later home cell.
        """
        width = 2 * self.radius + 1
        coordinates = points[:, :n_axes].astype(np.int64)
        home, offsets = np.divmod(coordinates, width)
        step = np.where(offsets < self.radius, -1, 1)
        sq_distances = np.where(step < 0, offsets + 1, width - offsets) ** 2
        # Cell IDs may overflow. Colliding cells are too far apart to produce duplicate pairs.
        strides = np.int64(2 * (_SCALE // width) + 7) ** np.arange(n_axes)
        yield np.arange(len(points)), home @ strides
        for crossed_axes in map(np.array, list(np.ndindex(*[2] * n_axes))[1:]):
            is_later_cell = step[:, crossed_axes.argmax()] > 0
            rows = np.flatnonzero(
                is_later_cell & (sq_distances @ crossed_axes <= self.radius**2)
            )
            yield rows, (home[rows] + step[rows] * crossed_axes) @ strides


def _to_matrix(lists: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return list_view(lists.combine_chunks())[0].reshape(len(lists), -1).astype(dtype)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squares finite without changing cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _is_valid_embedding(label: Column, vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)


class _PigeonholeJoin:
    def __init__(self, min_cosine: float, block_size: int, part_rows: int):
        self._min_cosine = min_cosine
        self._block_size = block_size
        self._part_rows = part_rows
        self._rotations: dict[int, np.ndarray] = {}

    def _subspaces(self, length: int) -> _Subspaces:
        return _Subspaces(length, self._block_size, self._min_cosine)

    def rotate(self, vectors: pa.Array) -> pa.Array:
        values, offsets = list_view(vectors)
        lengths = np.diff(offsets)
        padded_offsets = np.append(0, np.cumsum(lengths + -lengths % self._block_size))
        rotated = np.empty(padded_offsets[-1], np.int16)
        for length in np.unique(lengths).tolist():
            if length not in self._rotations:
                self._rotations[length] = self._subspaces(length).rotation()
            rows = np.flatnonzero(lengths == length)
            rotation = self._rotations[length]
            matrix = _rescale_vectors(
                values[offsets[rows, None] + np.arange(length)].astype(np.float64)
            )
            matrix *= _SCALE / np.linalg.norm(matrix, axis=1, keepdims=True)
            output_indices = padded_offsets[rows, None] + np.arange(rotation.shape[1])
            rotated[output_indices] = np.rint(matrix @ rotation)
        return list_array(rotated, padded_offsets)

    def _place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in (pa.Table.from_batches([batch]) for batch in batches):
            grids = np.stack(
                [points["length"].to_numpy(), points["n_axes"].to_numpy()], axis=1
            )
            for grid in np.unique(grids, axis=0):
                yield from self._place_alike(
                    points.filter((grids == grid).all(axis=1)), *grid
                )

    def _place_alike(
        self, points: pa.Table, length: int, n_axes: int
    ) -> Iterator[pa.RecordBatch]:
        subspaces = self._subspaces(length)
        blocks = np.hsplit(_to_matrix(points["rotated"], np.int16), subspaces.n_blocks)
        for block, coordinates in enumerate(blocks):
            rows, cells = map(
                np.concatenate, zip(*subspaces.cells(coordinates, n_axes))
            )
            offsets = np.arange(len(rows) + 1) * subspaces.block_size
            columns = {
                name: points[name].take(rows) for name in ("node", "label", "length")
            } | {
                "block": np.full(len(rows), block, np.int32),
                "cell": cells,
                "at_home": np.arange(len(rows)) < len(points),
                "point": list_array(coordinates[rows].ravel(), offsets),
            }
            yield from pa.table(columns).to_batches()

    def _candidates(
        self, tile: pa.Table, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a tile's candidate pairs in batches of (row indices, column indices, pair mask)."""
        subspaces = self._subspaces(tile["length"][0].as_py())
        is_home = tile["at_home"].to_numpy()
        left, right, is_self_join = split_tile(tile)
        for i in range(0, len(left), _ROW_BATCH_SIZE):
            rows = left[i : i + _ROW_BATCH_SIZE]
            columns = right[i:] if is_self_join else right
            mask = subspaces.in_range(points[rows], points[columns])
            if is_self_join:
                mask[:, : len(rows)] &= ~np.tri(len(rows), dtype=bool)
            row_mask = mask.any(axis=1)
            col_mask = mask.any(axis=0)
            rows = rows[row_mask]
            columns = columns[col_mask]
            mask = mask[row_mask][:, col_mask]
            yield rows, columns, mask & (is_home[rows, None] | is_home[columns])

    def _with_partners(self, tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns, mask in self._candidates(
            tile, _to_matrix(tile["point"], np.float32)
        ):
            is_candidate[rows[mask.any(axis=1)]] = is_candidate[
                columns[mask.any(axis=0)]
            ] = True
        return tile.drop_columns("point").filter(is_candidate)

    def _verify(self, tile: pa.Table) -> pa.Table:
        subspaces = self._subspaces(tile["length"][0].as_py())
        block = tile["block"][0].as_py()
        blocks = np.hsplit(_to_matrix(tile["rotated"], np.float32), subspaces.n_blocks)
        vectors = _rescale_vectors(_to_matrix(tile["vector"], np.float64))
        sq_norms = (vectors * vectors).sum(axis=1)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for rows, columns, linked in self._candidates(tile, blocks[block]):
            for earlier_block in blocks[:block]:
                linked &= ~subspaces.in_range(
                    earlier_block[rows], earlier_block[columns]
                )
            norm_products = np.sqrt(np.outer(sq_norms[rows], sq_norms[columns]))
            linked &= (
                vectors[rows] @ vectors[columns].T / norm_products >= self._min_cosine
            )
            n_links[rows] += linked @ copies[columns]
            n_links[columns] += copies[rows] @ linked
            src, dst = np.nonzero(linked)
            roots = merge_roots(roots, rows[src], columns[dst])
        result = pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links})
        return result.filter(n_links > 0)

    def links(self, points: DataFrame) -> DataFrame:
        """Return rows of `node`, a `root` it is connected to, and a partial `n_links` count."""
        axes_needed = F.log(_PRUNING_FACTOR_PER_AXIS, F.count("*") / self._part_rows)
        n_axes = F.least(
            F.greatest(F.ceil(axes_needed), F.lit(0)), F.lit(self._block_size)
        )
        grids = points.groupBy("label", "length").agg(
            n_axes.cast("int").alias("n_axes")
        )
        rotated = points.select("node", "label", "length", "rotated")
        rotated = rotated.join(stage_lookup_table(grids, "grids"), ["label", "length"])
        schema = points.select("node", "label", "length").schema.toDDL()
        schema += ", block int, cell long, at_home boolean, point array<short>"

        tiles = assign_tiles(
            rotated.mapInArrow(self._place, schema), _CELL_COLUMNS, self._part_rows
        )
        candidates = tiles.groupBy(*_CELL_COLUMNS, *TILE_COLUMNS).applyInArrow(
            lambda tile: self._with_partners(tile), tiles.drop("point").schema
        )
        full_vectors = points.select("node", "vector", "rotated", "copies")
        tiles = (
            materialize(candidates, "suspects")
            .join(full_vectors, "node")
            .groupBy(*_CELL_COLUMNS, *TILE_COLUMNS)
        )
        return tiles.applyInArrow(
            lambda tile: self._verify(tile), "node long, root long, n_links long"
        )


def embedding_groups(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    label: str | None = "label",
    block_size: int = BLOCK_SIZE,
    part_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Link `embedding` vectors with the same `label` and length and a cosine >= `min_cosine`.

    Returns, for each row, its `vec_id`, `n_links` (the number of directly linked rows),
    `component_id` (the lowest ID in its connected component) and `kept` (whether that ID is its
    own). If `label` is None, rows are compared regardless of label. `block_size` and `part_rows`
    tune performance and do not affect the result.

    Rows with a null label, or with a vector that is null, empty, all zeros or contains anything
    but finite numbers, are never linked. Duplicate rows are linked like any identical vectors. A
    null ID never identifies a component and is not kept. Other columns are ignored, and empty
    input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    spark = df.sparkSession
    join = _PigeonholeJoin(min_cosine, block_size, part_rows)
    limit_arrow_batch_size(spark)
    group = F.col(label) if label else F.lit(0)
    vector = F.col("embedding")
    key = F.when(_is_valid_embedding(group, vector), content_key(group, vector))
    keyed = df.select(
        "vec_id", group.alias("label"), vector.alias("vector"), key.alias("key")
    )

    grouped = keyed.where("key is not null").groupBy("key", "label", "vector")
    rotate = bounded_arrow_udf(spark, "array<short>")(
        lambda vectors: join.rotate(vectors)
    )
    points = grouped.agg(F.count("*").alias("copies"), F.min("vec_id").alias("value"))
    points = points.withColumns(
        {"length": F.size("vector"), "rotated": rotate("vector")}
    )
    points = materialize(
        points.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    links = materialize(join.links(points), "links")
    link_counts = stage_lookup_table(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "counts"
    )
    component_ids = min_by_component(points.select("node", "value"), links)
    results = (
        points.join(link_counts, "node", "left")
        .join(component_ids, "node", "left")
        .select(
            "key",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least", "value").alias("least"),
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return keyed.join(
        stage_lookup_table(results.where("n_links > 0"), "linked"), "key", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
