"""Neural collaborative filtering (He et al., 2017): an MLP over concatenated user and item embeddings.

The embeddings grow with the data and are stored as DataFrames. The fixed-size dense layers are sent in task closures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    lit,
    sequence,
    size,
    transform,
)

from earshot.defaults import LAYERS, SEED
from earshot.functions.arrays import array_sum
from earshot.functions.draws import normal, seeded_hash
from earshot.kernels import columns, dense, sparse
from earshot.operators.sharding import (
    PairWorkload,
    bucket,
    distribute_to_shards,
    in_tasks,
)
from earshot.operators.skew import is_broadcastable
from earshot.session import TaskLimits, pieces
from earshot.sources.tables import SCHEMAS

# Standard deviation used to initialize user and item embeddings.
VECTOR_SPREAD = 0.01

# Number of pairs whose activations a task holds in memory at once.
BLOCK = 2_048


@dataclass(frozen=True)
class Network:
    """Model weights: the `user_id, vec` and `item_id, vec` embedding tables and the dense layers."""

    user_vectors: DataFrame
    song_vectors: DataFrame
    layers: dense.Layers

    @classmethod
    def from_tables(
        cls,
        user_vectors: DataFrame,
        song_vectors: DataFrame,
        dense_layers: DataFrame,
        layer_sizes: Sequence[int] | None = None,
    ) -> Network:
        """Load stored weights; raise ValueError if they are inconsistent or don't match `layer_sizes`, when given."""
        network = cls(user_vectors, song_vectors, _load_layers(dense_layers))
        if layer_sizes is not None and network.sizes != tuple(layer_sizes):
            raise ValueError(
                f"the weights have layers {network.sizes}, not {tuple(layer_sizes)}"
            )
        vectors = user_vectors.select("vec").union(song_vectors.select("vec"))
        num_invalid = vectors.where(
            ~equal_null(size("vec") * 2, lit(network.sizes[0]))
        ).count()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} vectors are not half as wide as the first layer's {network.sizes[0]} inputs"
            )
        return network

    @classmethod
    def random(
        cls, ratings: DataFrame, layer_sizes: Sequence[int] = LAYERS, seed: int = SEED
    ) -> Network:
        """Randomly initialize a network for all users and items in `ratings`."""
        users, items = (
            ratings.select(key)
            .distinct()
            .withColumn("vec", random_vector(key, layer_sizes[0] // 2, seed))
            for key in ("user_id", "item_id")
        )
        return cls(users, items, random_layers(layer_sizes, seed))

    @property
    def sizes(self) -> tuple[int, ...]:
        """The sizes of the input and hidden layers."""
        return tuple(len(weights) for weights, _ in self.layers)

    @property
    def width(self) -> int:
        """The dimension of the user and item embeddings."""
        return self.sizes[0] // 2

    def dense_layers(self) -> DataFrame:
        """Return the dense layers as a DataFrame with one row per unit."""
        units = [
            {
                "layer": layer_number,
                "unit": unit,
                "weights": weights[:, unit].tolist(),
                "bias": float(bias),
                "activation": _activation_name(layer_number, len(self.layers)),
            }
            for layer_number, (weights, biases) in enumerate(self.layers, 1)
            for unit, bias in enumerate(biases)
        ]
        return self.user_vectors.sparkSession.createDataFrame(
            pa.Table.from_pylist(units), SCHEMAS["dense_layers"]
        )

    def score(self, pairs: DataFrame | PairWorkload) -> DataFrame:
        """Add the network's output as `score` to distinct `user_id, item_id` rows; 0 if either has no embedding."""
        workload = pairs if isinstance(pairs, PairWorkload) else PairWorkload.of(pairs)
        if is_broadcastable(self.song_vectors):
            # Use smaller shards when the item embeddings are cheap to replicate.
            workload = workload._replace(tasks=workload.tasks * workload.parts, parts=1)
        if not is_broadcastable(self.user_vectors):
            # With few pairs per user, the user embeddings dominate task memory.
            min_tasks = pieces(
                self.user_vectors.count(),
                TaskLimits.of(workload.rows.sparkSession).users_per_task,
            )
            workload = workload._replace(tasks=max(workload.tasks, min_tasks))
        sharded = workload.sharded()
        vectors = self._vectors_for(
            sharded, workload.tasks, scattered=bool(workload.hot)
        )
        return in_tasks(
            sharded,
            vectors,
            "shard",
            workload.tasks,
            partial(_score_shard, self.layers),
            workload.scored_schema(),
        )

    def rank_in_lists(self, lists: DataFrame, tasks: int) -> DataFrame:
        """Return `user_id, rank` for the item at index `positive` in each user's `items`; earlier items win ties.

        Ranks are computed within the scoring task, so scores are never shuffled.
        """
        sharded = lists.withColumn("shard", bucket(tasks, "user_id"))
        vectors = self._vectors_for(
            sharded.withColumn("item_id", explode("items")), tasks, scattered=False
        )
        return in_tasks(
            sharded,
            vectors,
            "shard",
            tasks,
            partial(_rank_shard, self.layers),
            "user_id bigint, rank int",
        )

    def _vectors_for(self, pairs: DataFrame, shards: int, scattered: bool) -> DataFrame:
        """Return the embeddings for `shard, user_id, item_id` rows, once per shard rather than once per pair."""
        items = distribute_to_shards(
            self.song_vectors,
            pairs.select("shard", "item_id"),
            shards,
            fits=is_broadcastable(self.song_vectors),
        )
        if scattered:
            users = distribute_to_shards(
                self.user_vectors, pairs.select("shard", "user_id"), shards, fits=False
            )
        else:
            users = self.user_vectors.withColumn("shard", bucket(shards, "user_id"))
        return users.unionByName(items, allowMissingColumns=True)

    def summary(self) -> DataFrame:
        """Return one `layer_name, inputs, outputs, activation, parameters, sum_squares` row per layer."""

        def sum_of_squares(column: str) -> Column:
            return array_sum(col(column), lambda value: value * value)

        def summarize_embedding(name: str, vectors: DataFrame) -> DataFrame:
            return vectors.agg(
                lit(name).alias("layer_name"),
                count("*").alias("inputs"),
                lit(self.width).alias("outputs"),
                lit(None).cast("string").alias("activation"),
                (count("*") * self.width).alias("parameters"),
                coalesce(F.sum(sum_of_squares("vec")), lit(0.0)).alias("sum_squares"),
            )

        layers = (
            self.dense_layers()
            .groupBy(concat(lit("dense_"), "layer"))
            .agg(
                F.max(size("weights")),
                count("*").cast("int"),
                F.max("activation"),
                F.sum(size("weights") + 1),
                F.sum(sum_of_squares("weights") + col("bias") * col("bias")),
            )
        )
        users = summarize_embedding("user_embedding", self.user_vectors)
        songs = summarize_embedding("song_embedding", self.song_vectors)
        return users.union(songs).union(layers)

    def stacked(self) -> DataFrame:
        """Return all weights as `kind, id, width, bias, vec` rows, one per user, item and dense unit."""

        def select_weights(
            df: DataFrame, kind: Column, key: str, bias: Column, vector_column: str
        ) -> DataFrame:
            return df.select(
                kind,
                col(key).cast("bigint"),
                size(vector_column),
                bias.cast("double"),
                vector_column,
            )

        users = select_weights(
            self.user_vectors, lit("user"), "user_id", lit(None), "vec"
        )
        items = select_weights(
            self.song_vectors, lit("item"), "item_id", lit(None), "vec"
        )
        units = select_weights(
            self.dense_layers(),
            concat(lit("dense_"), "layer"),
            "unit",
            col("bias"),
            "weights",
        )
        return (
            users.union(items).union(units).toDF("kind", "id", "width", "bias", "vec")
        )


def random_vector(key: str, width: int, seed: int) -> Column:
    """Initialize an embedding of independent normal values for each id in the `key` column."""
    indices = sequence(lit(1), lit(width))
    return transform(
        indices,
        lambda index: VECTOR_SPREAD
        * normal(seeded_hash(seed, f"{key} vector", key, index)),
    )


def random_layers(layer_sizes: Sequence[int], seed: int) -> dense.Layers:
    """Initialize dense layers with Glorot-uniform hidden weights, LeCun-uniform output weights and zero biases."""
    rng = np.random.default_rng(seed)
    *hidden_shapes, output_shape = dense.get_layer_shapes(layer_sizes)
    limits = [
        math.sqrt(6 / (fan_in + fan_out)) for fan_in, fan_out in hidden_shapes
    ] + [math.sqrt(3 / output_shape[0])]
    return [
        (rng.uniform(-limit, limit, shape), np.zeros(shape[1]))
        for shape, limit in zip([*hidden_shapes, output_shape], limits)
    ]


def _compute_row_preactivations(layers: dense.Layers, vectors: pa.Table) -> np.ndarray:
    """Compute each embedding's contribution to the first-layer preactivations, copying one batch at a time."""
    num_inputs, num_units = layers[0][0].shape
    dtype = np.result_type(*layers[0], vectors["vec"].type.value_type.to_pandas_dtype())
    preacts = np.empty((vectors.num_rows, num_units), dtype)
    for start in range(0, vectors.num_rows, BLOCK):
        batch = vectors.slice(start, BLOCK)
        values = columns.matrix(batch["vec"], num_inputs // 2)
        is_user = np.asarray(batch["user_id"].is_valid())
        preacts[start : start + BLOCK] = np.where(
            is_user, *dense.compute_preactivations(values, values, layers)
        ).T
    return preacts


def _score_pairs(
    layers: dense.Layers, pairs: pa.Table, vectors: pa.Table
) -> np.ndarray:
    vector_indices = (
        pc.index_in(pairs[key], vectors[key], skip_nulls=True)
        for key in ("user_id", "item_id")
    )
    user_indices, item_indices = (
        np.asarray(indices.fill_null(-1)) for indices in vector_indices
    )
    preacts = _compute_row_preactivations(layers, vectors)
    matched_indices = np.flatnonzero((user_indices >= 0) & (item_indices >= 0))
    scores = np.zeros(pairs.num_rows)
    for start in range(0, len(matched_indices), BLOCK):
        batch = matched_indices[start : start + BLOCK]
        scores[batch] = dense.forward_from_preactivations(
            (preacts[user_indices[batch]] + preacts[item_indices[batch]]).T, layers
        )
    return scores


def _score_shard(
    layers: dense.Layers, _: int, pairs: pa.Table, vectors: pa.Table
) -> Iterator[dict]:
    yield {**columns.named(pairs), "score": _score_pairs(layers, pairs, vectors)}


def _rank_shard(
    layers: dense.Layers, _: int, lists: pa.Table, vectors: pa.Table
) -> Iterator[dict]:
    user_indices = columns.owners(lists["items"])
    items = columns.flat(lists["items"]).astype(np.int64)
    pairs = pa.table({"user_id": lists["user_id"].take(user_indices), "item_id": items})
    scores = sparse.quantize_scores(_score_pairs(layers, pairs, vectors))
    positive_indices = (
        columns.starts(columns.lengths(lists["items"])) + np.asarray(lists["positive"])
    )[user_indices]
    outranks_positive = (scores > scores[positive_indices]) | (
        scores == scores[positive_indices]
    ) & (np.arange(len(scores)) < positive_indices)
    yield {
        "user_id": lists["user_id"],
        "rank": 1
        + np.bincount(user_indices[outranks_positive], minlength=lists.num_rows),
    }


def _activation_name(layer: int, layers: int) -> str:
    return "sigmoid" if layer == layers else "relu"


def _load_layers(df: DataFrame) -> dense.Layers:
    """Collect and validate the dense layers on the driver. Their size depends on the architecture, not the data."""
    units = sorted(df.collect(), key=lambda unit: (unit.layer, unit.unit))
    if not units:
        raise ValueError("a network needs at least one dense unit")
    units_by_layer = [
        list(layer_units)
        for _, layer_units in groupby(units, key=lambda unit: unit.layer)
    ]
    if len(units_by_layer[-1]) != 1:
        raise ValueError("the last layer must have exactly one unit")
    layers, num_inputs = [], len(units[0].weights)
    for layer_number, layer_units in enumerate(units_by_layer, 1):
        activation = _activation_name(layer_number, len(units_by_layer))
        if any(
            len(unit.weights) != num_inputs or unit.activation != activation
            for unit in layer_units
        ):
            raise ValueError(
                f"every unit of layer {layer_number} must be {activation} with {num_inputs} weights"
            )
        layers.append(
            (
                np.array([unit.weights for unit in layer_units]).T,
                np.array([unit.bias for unit in layer_units]),
            )
        )
        num_inputs = len(layer_units)
    return layers
