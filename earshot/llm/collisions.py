"""Near-duplicate embedding detection with collision-counting LSH (based on Huang et al., 2015).

Unit vectors are projected onto many random directions. Two vectors collide on a projection if one falls
in a window centered on the other. Pairs with enough collisions are verified by exact cosine similarity.

Even unrelated vectors collide on some projections, so counting over the whole dataset would be quadratic.
Vectors are therefore bucketed into cells by the signs of separate projections, in several hash tables,
and collisions are counted within each cell. Both steps are calibrated jointly to the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    posexplode,
    zeroifnull,
)

from earshot.kernels.columns import lengths, matrix, vectors
from earshot.llm.components import connected_components, union_roots, with_component
from earshot.llm.staging import stage
from earshot.llm.tiles import TileIndices, by_tile, replicate_to_all_chunks
from earshot.llm.words import combine_hashes
from earshot.operators.skew import lookup
from earshot.session import pieces

# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_WIDTH = 2.0
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class ProjectionLsh:
    """Random-projection LSH calibrated to a cosine similarity threshold and target recall.

    Attributes:
        lines: number of random projections used for collision counting.
        reach: half-width of the collision window.
        least_collisions: minimum number of collisions for a pair to be verified.
        tables, sign_bits: number of hash tables, and number of sign bits per table.
    """

    threshold: float
    lines: int
    reach: float
    least_collisions: int
    tables: int
    sign_bits: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, cells: int, lines: int, seed: int
    ) -> ProjectionLsh:
        """Calibrate for about `cells` cells so a pair at the threshold is found with probability at least `recall`."""
        if not 0 < threshold < 1 or not 0 < recall < 1:
            raise ValueError("threshold and recall must lie between 0 and 1")
        miss_prob = (1 - recall) / 2
        collision_prob = math.erf(_WINDOW_WIDTH / math.sqrt(2))
        pmf = (
            math.comb(lines, n)
            * collision_prob**n
            * (1 - collision_prob) ** (lines - n)
            for n in range(lines + 1)
        )
        min_collisions = sum(cdf <= miss_prob for cdf in accumulate(pmf))
        sign_bits = max(1, (cells - 1).bit_length())
        same_cell_prob = (1 - math.acos(threshold) / math.pi) ** sign_bits
        num_tables = math.ceil(math.log(miss_prob) / math.log1p(-same_cell_prob))
        return cls(
            threshold,
            lines,
            _WINDOW_WIDTH * math.sqrt(2 - 2 * threshold),
            min_collisions,
            num_tables,
            sign_bits,
            seed,
        )

    def _project(
        self, points: np.ndarray, stream_id: int, num_projections: int
    ) -> np.ndarray:
        directions = np.random.default_rng([self.seed, stream_id]).standard_normal(
            (points.shape[1], num_projections)
        )
        return points @ directions / np.linalg.norm(points, axis=1, keepdims=True)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cell key in every hash table. Points of different dimensions never share a cell."""
        signs = self._project(points, 0, self.tables * self.sign_bits) > 0
        codes = signs.reshape(
            len(points), self.tables, self.sign_bits
        ) @ 2 ** np.arange(self.sign_bits)
        namespaces = np.broadcast_to(
            np.arange(self.tables) + points.shape[1] * self.tables, codes.shape
        )
        return combine_hashes(
            namespaces.astype(np.uint64), codes.astype(np.uint64)
        ).view(np.int64)

    def candidates(
        self, points: np.ndarray, tile_indices: TileIndices
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, target indices and a mask of the pairs with enough collisions."""
        queries, targets, is_diagonal = tile_indices
        rank_dtype = np.min_scalar_type(len(targets))
        ranks = np.empty((self.lines, len(targets)), rank_dtype)
        window_starts, window_widths = np.empty(
            (2, self.lines, len(queries), 1), rank_dtype
        )
        for i, projected in enumerate(self._project(points, 1, self.lines).T):
            order = np.argsort(projected[targets])
            ranks[i, order] = np.arange(len(targets))
            start, end = projected[targets[order]].searchsorted(
                projected[queries] + [[-self.reach], [self.reach]]
            )
            window_starts[i, :, 0], window_widths[i, :, 0] = start, end - start
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = slice(offset, offset + _QUERY_BATCH_SIZE)
            target_slice = slice(offset if is_diagonal else 0, None)
            collisions = np.zeros(
                (len(queries[query_slice]), len(targets[target_slice])),
                np.min_scalar_type(self.lines),
            )
            for rank, start, width in zip(
                ranks[:, target_slice],
                window_starts[:, query_slice],
                window_widths[:, query_slice],
            ):
                # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
                collisions += (rank - start < width).view(np.uint8)
            is_candidate = collisions >= self.least_collisions
            yield queries[query_slice], targets[target_slice], (
                np.triu(is_candidate, 1) if is_diagonal else is_candidate
            )


def _to_scaled_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two to avoid overflow or underflow when squaring."""
    points = matrix(embeddings, dimension).astype(float)
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _hash_vectors(
    batch: pa.RecordBatch, lsh: ProjectionLsh
) -> Iterator[pa.RecordBatch]:
    """Add `digest` and `cells` columns; both are null for rows with an invalid vector or a null id."""
    dimensions = lengths(batch["embedding"]) * batch["vec_id"].is_valid().to_numpy(
        zero_copy_only=False
    )
    is_invalid = np.ones(len(batch), bool)
    for dimension in np.unique(dimensions[dimensions > 0]):
        rows = np.flatnonzero(dimensions == dimension)
        points = _to_scaled_vectors(batch["embedding"].take(rows), dimension)
        is_valid = np.isfinite(points).all(axis=1) & points.any(axis=1)
        rows, points = rows[is_valid], points[is_valid]
        is_invalid[rows] = False
        digests = pa.array(
            [xxhash.xxh3_128_digest(point) for point in points], pa.binary()
        )
        yield batch.take(rows).append_column("digest", digests).append_column(
            "cells", vectors(lsh.cells(points))
        )
    invalid_batch = batch.filter(is_invalid).append_column(
        "digest", pa.nulls(is_invalid.sum(), pa.binary())
    )
    yield invalid_batch.append_column(
        "cells", pa.nulls(len(invalid_batch), pa.list_(pa.int64()))
    )


def _link_tile_members(tile: pa.Table, lsh: ProjectionLsh) -> pa.Table:
    """Return the link count and local component root of each vector that has links within the tile."""
    tile = tile.sort_by("vec_id")
    points = _to_scaled_vectors(tile["embedding"], len(tile["embedding"][0]))
    table_index = tile["table"][0].as_py()
    norms = np.linalg.norm(points, axis=1)
    copy_counts = tile["copies"].to_numpy()
    earlier_cells = lsh.cells(points).T[:table_index]
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, targets, is_candidate in lsh.candidates(points, TileIndices.of(tile)):
        query_mask = is_candidate.any(axis=1)
        target_mask = is_candidate.any(axis=0)
        queries = queries[query_mask]
        targets = targets[target_mask]
        cosines = (
            points[queries]
            @ points[targets].T
            / np.outer(norms[queries], norms[targets])
        )
        matches = np.nonzero(
            is_candidate[np.ix_(query_mask, target_mask)] & (cosines >= lsh.threshold)
        )
        left = queries[matches[0]]
        right = targets[matches[1]]
        # Count each pair only in the first hash table where it shares a cell.
        for cell_keys in earlier_cells:
            is_new_pair = cell_keys[left] != cell_keys[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        union_roots(roots, left, right)
    result = tile.select(["digest", "vec_id"]).append_column(
        "root", tile["vec_id"].take(roots)
    )
    return result.append_column("n_links", [n_links]).filter(n_links > 0)


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    lines: int = 48,
    cell_size: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Group `vec_id, embedding` rows whose cosine similarity, in double precision, is at least `threshold`.

    Pairs below the threshold are never linked. A vector stays unlinked if it is null, empty or zero,
    has a null or non-finite element, or has a null id; vectors of different dimensions are never linked.
    Identical vectors are deduplicated before the search and always linked. Every input row is returned,
    and duplicate rows count as separate vectors; rows with the same id belong to the same group.

    Args:
        recall: probability of finding a pair exactly at the threshold, regardless of dataset size.
        cell_size: approximate number of vectors per cell. Oversized cells are split into tiles and searched in full.

    Returns:
        `vec_id`, `n_links` (number of other rows linked directly), `component_id` (minimum id in the
        connected component) and `kept` (whether `vec_id` equals `component_id`).
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding_type = "array<float>" if is_float32 else "array<double>"
    inputs = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast(embedding_type)
    )
    lsh = ProjectionLsh.calibrated(
        threshold, recall, pieces(inputs.count(), cell_size), lines, seed
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            hashed
            for batch in batches
            for hashed in _hash_vectors(batch, lsh)
            if len(hashed)
        )

    schema = (
        f"vec_id bigint, embedding {embedding_type}, digest binary, cells array<bigint>"
    )
    hashed = stage(inputs.mapInArrow(hash_batches, schema), "vectors")
    by_digest = hashed.filter("digest IS NOT NULL").groupBy("digest")
    first_values = (first(name).alias(name) for name in ("embedding", "cells"))
    unique_vectors = stage(
        by_digest.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies"), *first_values
        ),
        "classes",
    )

    entries = unique_vectors.select(
        "digest",
        "vec_id",
        "copies",
        "embedding",
        posexplode("cells").alias("table", "bucket"),
    )
    colliding_buckets = entries.groupBy("bucket").count().filter("count > 1")
    cells = stage(
        colliding_buckets.select(
            "bucket", ceil(col("count") / (2 * cell_size)).alias("chunks")
        ),
        "cells",
    )
    tiles = by_tile(
        replicate_to_all_chunks(
            lookup(entries, cells, "bucket", "inner", rescan=True), "digest"
        )
    )
    schema = "digest binary, vec_id bigint, root bigint, n_links bigint"
    links = stage(
        tiles.applyInArrow(lambda tile: _link_tile_members(tile, lsh), schema), "links"
    )

    duplicate_links = unique_vectors.select(
        "digest", "vec_id", (col("copies") - 1).alias("n_links")
    )
    links_by_vector = duplicate_links.unionByName(links.drop("root")).groupBy(
        "digest", "vec_id"
    )
    link_counts = stage(
        links_by_vector.agg(F.sum("n_links").alias("n_links")), "totals"
    )
    groups = stage(
        with_component(
            link_counts, connected_components(links.select("vec_id", "root")), "vec_id"
        ),
        "groups",
    )
    joined = lookup(
        hashed.select("vec_id", "digest"), groups.drop("vec_id"), "digest", rescan=True
    )
    component_id = coalesce("component_id", "vec_id")
    is_canonical = component_id.eqNullSafe(col("vec_id")).alias("kept")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        is_canonical,
    )
