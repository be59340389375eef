"""Exact full-batch gradient descent on labelled pairs, in double precision.

Each shard computes the gradient for its pairs, a shuffle sums the gradients per parameter row, and the
optimizer's update rule is applied to every row. Results are independent of the sharding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    sqrt,
    stack,
    struct,
    when,
)

from earshot.kernels import columns, dense
from earshot.kernels.optimizers import Optimizer, optimizer_named
from earshot.operators.interactions import PAIR_KEYS
from earshot.operators.network import BLOCK, Network
from earshot.operators.parameters import (
    DENSE,
    ITEM,
    KEY,
    USER,
    ShardParameters,
    dense_penalties,
    merge_shards,
    to_network,
    to_parameters,
)
from earshot.operators.sharding import PairWorkload, in_tasks, replicate
from earshot.operators.skew import lookup
from earshot.session import run_concurrently
from earshot.sources.storage import materialize, materialize_counted

# Per-row state: the updated values, the optimizer's two moments, the initial values and the L2 coefficients;
# then the row's pre-update contributions to the loss, the penalty and the squared distance from the initial values.
_STATE_ARRAY_COLUMNS = ("vec", "mean", "square", "origin", "l2")
_STATE_SCHEMA = (
    "kind int, id bigint, vec array<double>, mean array<double>, square array<double>, origin array<double>, "
    "l2 array<double>, loss double, penalty double, moved double"
)


def build_labelled_pairs(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Return distinct `user_id, item_id, label` rows: 1 for pairs in `positives`, 0 for pairs only in `negatives`."""
    labelled = positives.select(*PAIR_KEYS, lit(1).alias("label")).union(
        negatives.select(*PAIR_KEYS, lit(0))
    )
    return labelled.groupBy(*PAIR_KEYS).agg(F.max("label").alias("label"))


class FullBatchTrainer:
    """Train a network by minimizing the mean cross-entropy over labelled pairs, which are sharded once.

    Pairs whose user or item has no embedding are skipped.

    Args:
        penalties: the L2 coefficients for all embeddings and for each hidden layer's weights.
    """

    def __init__(
        self,
        network: Network,
        labelled: DataFrame,
        penalties: Sequence[float] | None = None,
    ):
        spark = labelled.sparkSession
        self.sizes = network.sizes
        self.width = network.width
        valid_pairs = lookup(
            labelled, network.user_vectors.select("user_id"), "user_id", "left_semi"
        )
        valid_pairs = lookup(
            valid_pairs, network.song_vectors.select("item_id"), "item_id", "left_semi"
        )
        valid_pairs, self.pairs = materialize_counted(valid_pairs, "labelled")
        workload = PairWorkload.of_stored(valid_pairs, self.pairs)
        self.shards = workload.tasks
        sharded = workload.sharded()
        packed = sharded.groupBy("shard", "user_id").agg(
            collect_list(struct("item_id", "label")).alias("pairs")
        )
        required_keys = sharded.select(
            "shard",
            stack(lit(2), lit(USER), "user_id", lit(ITEM), "item_id").alias(*KEY),
        )
        self.packed, self.needs, self.start = run_concurrently(
            spark,
            partial(
                materialize,
                packed.select("shard", "user_id", "pairs.item_id", "pairs.label"),
                "packed",
            ),
            partial(materialize, required_keys.distinct(), "needs"),
            partial(
                materialize,
                _with_penalties(network, penalties or (0.0,) * len(self.sizes)),
                "start",
            ),
        )
        self.first_gradients = materialize(self._gradients(self.start), "gradients")

    def descend(
        self, optimizer: str, steps: int, learning_rate: float = 0.001
    ) -> tuple[Network, DataFrame]:
        """Run `steps` optimizer steps from the initial weights and return the final weights and a report.

        The report has one row per step, starting at 0: `step, pairs, loss, penalty`, and the parameters'
        distances from their initial values: `user_shift, song_shift, dense_shift` and the overall `shift`.
        """
        update_rule = optimizer_named(optimizer)
        mean, square = (
            array_repeat(lit(value), self.width) for value in (0.0, update_rule.start)
        )
        state = self.start.withColumns(
            {"origin": col("vec"), "mean": mean, "square": square}
        )
        gradients, step_states = self.first_gradients, []
        for step in range(steps + 1):
            if step:
                gradients = self._gradients(state)
            # The last pass only computes the final metrics, so its learning rate is zero.
            apply_step = partial(
                _apply_optimizer_step,
                update_rule,
                step + 1,
                learning_rate if step < steps else 0.0,
                self.width,
            )
            with_gradients = state.select(*KEY, *_STATE_ARRAY_COLUMNS).join(
                gradients, KEY, "left"
            )
            with_gradients = with_gradients.withColumn(
                "gradient", coalesce("gradient", array())
            )
            state = materialize(
                with_gradients.mapInArrow(apply_step, _STATE_SCHEMA), "step"
            )
            step_states.append(state.withColumn("step", lit(step)))
        return to_network(state, self.sizes), self._report(
            reduce(DataFrame.union, step_states)
        )

    def _gradients(self, state: DataFrame) -> DataFrame:
        """Compute the loss `gradient` for every parameter row in use, and the `loss` from each user's pairs."""
        rows = state.select(*KEY, "vec")
        is_dense = col("kind") == DENSE
        embeddings = rows.filter(~is_dense).join(self.needs, KEY)
        shard_params = embeddings.unionByName(
            replicate(rows.filter(is_dense), self.shards, "shard")
        )
        compute_gradients = partial(_compute_shard_gradients, self.sizes, self.pairs)
        schema = "kind int, id bigint, gradient array<double>, loss double"
        shard_gradients = in_tasks(
            self.packed, shard_params, "shard", self.shards, compute_gradients, schema
        )
        return merge_shards(shard_gradients, self.shards, self.width)

    def _report(self, step_states: DataFrame) -> DataFrame:
        def compute_shift(*kinds: int) -> Column:
            return sqrt(
                F.sum(when(col("kind").isin(*kinds), col("moved")).otherwise(0.0))
            )

        return step_states.groupBy("step").agg(
            lit(self.pairs).cast("bigint").alias("pairs"),
            F.sum("loss").alias("loss"),
            F.sum("penalty").alias("penalty"),
            compute_shift(USER).alias("user_shift"),
            compute_shift(ITEM).alias("song_shift"),
            compute_shift(DENSE).alias("dense_shift"),
            compute_shift(USER, ITEM, DENSE).alias("shift"),
        )


def _apply_optimizer_step(
    optimizer: Optimizer,
    step: int,
    learning_rate: float,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply one optimizer step to the parameter rows and record their pre-update metrics."""
    for batch in batches:
        vec, mean, square, initial_vec, l2 = (
            columns.matrix(batch[name], width) for name in _STATE_ARRAY_COLUMNS
        )
        gradient = columns.matrix(batch["gradient"], width) + 2 * l2 * vec
        direction, mean, square = optimizer.rule(gradient, mean, square, step)
        state_arrays = (vec - learning_rate * direction, mean, square, initial_vec, l2)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY},
                **dict(zip(_STATE_ARRAY_COLUMNS, map(columns.vectors, state_arrays))),
                "loss": batch["loss"],
                "penalty": (l2 * vec**2).sum(axis=1),
                "moved": ((vec - initial_vec) ** 2).sum(axis=1),
            }
        )


def _with_penalties(network: Network, penalties: Sequence[float]) -> DataFrame:
    """Return the network's parameter rows with an `l2` column holding each value's penalty coefficient."""
    dense_l2 = dense_penalties(network.sizes, penalties)
    dense_rows = pa.table(
        {
            "kind": np.full(len(dense_l2), DENSE, np.int32),
            "id": np.arange(len(dense_l2)),
            "l2": columns.vectors(dense_l2),
        }
    )
    rows = to_parameters(network).join(
        network.user_vectors.sparkSession.createDataFrame(dense_rows), KEY, "left"
    )
    return rows.withColumn(
        "l2", coalesce("l2", array_repeat(lit(float(penalties[0])), network.width))
    )


def _compute_shard_gradients(
    sizes: Sequence[int], total: int, _: int, packed: pa.Table, rows: pa.Table
) -> Iterator[dict]:
    """Compute one shard's contribution to the mean loss over `total` pairs and to its gradient."""
    shard_params = ShardParameters(rows, "id")
    width = sizes[0] // 2
    values = columns.matrix(shard_params.table["vec"], width)
    user_idx = shard_params.rows_of(USER, np.asarray(packed["user_id"]))[
        columns.owners(packed["item_id"])
    ]
    pairs = np.column_stack(
        [user_idx, shard_params.rows_of(ITEM, columns.flat(packed["item_id"]))]
    )
    labels = columns.flat(packed["label"])

    layers = dense.unflatten(values[shard_params.dense_rows].ravel(), sizes)
    gradient = np.zeros_like(values)
    logits = np.empty(len(labels))
    for offset in range(0, len(labels), BLOCK):
        block = slice(offset, offset + BLOCK)
        layer_gradients = np.zeros((len(shard_params.dense_rows), width))
        inputs = values[pairs[block]].reshape(-1, 2 * width)
        logits[block], input_gradients = dense.backpropagate(
            inputs,
            labels[block],
            layers,
            1 / total,
            dense.unflatten(layer_gradients.ravel(), sizes),
        )
        np.add.at(
            gradient.ravel(),
            (pairs[block, :, None] * width + np.arange(width)).ravel(),
            input_gradients.ravel(),
        )
        gradient[shard_params.dense_rows] += layer_gradients
    yield {
        "kind": shard_params.kinds,
        "id": shard_params.table["id"],
        "gradient": columns.vectors(gradient),
        "loss": np.bincount(user_idx, dense.cross_entropy(logits, labels), len(values))
        / total,
    }
