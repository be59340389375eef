"""Save and load a network's three weight tables as Parquet in a model directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from earshot.operators.network import Network
from earshot.session import run_concurrently
from earshot.sources.storage import (
    join_path,
    exists,
    is_partial_write,
    reads_from,
    write_table,
)
from earshot.sources.tables import read_tables

WEIGHT_TABLES = ("user_vectors", "song_vectors", "dense_layers")


def model_name(layer_sizes: Sequence[int]) -> str:
    """Return a directory name that encodes the layer sizes, such as MLP_64-32-16-8."""
    return f"MLP_{'-'.join(map(str, layer_sizes))}"


def save_network(network: Network, folder: str) -> None:
    """Write the weight tables to a model directory, overwriting any previous ones."""
    spark = network.user_vectors.sparkSession
    weight_dfs = (
        network.user_vectors,
        network.song_vectors,
        network.dense_layers().coalesce(1),
    )
    paths = [join_path(folder, f"{name}.parquet") for name in WEIGHT_TABLES]
    if any(map(reads_from, weight_dfs, paths)):
        raise ValueError(
            f"the weights cannot be saved in {folder}, from where they are being read"
        )
    run_concurrently(
        spark, *(partial(write_table, df, path) for df, path in zip(weight_dfs, paths))
    )


def load_network(
    spark: SparkSession, folder: str, layer_sizes: Sequence[int] | None = None
) -> Network:
    """Load a network from a model directory.

    Raises:
        FileNotFoundError: a weight table is missing or only partially written.
        ValueError: the weights are inconsistent with each other, or with `layer_sizes` if given.
    """
    for name in WEIGHT_TABLES:
        path = join_path(folder, f"{name}.parquet")
        if not exists(spark, path) or is_partial_write(spark, path):
            raise FileNotFoundError(
                f"the model in {folder} is incomplete: it lacks {name}"
            )
    return Network.from_tables(*read_tables(spark, folder, *WEIGHT_TABLES), layer_sizes)
