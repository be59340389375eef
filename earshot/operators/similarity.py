"""Item-item cosine similarity: all pairs, top-k neighbors, or pairs above a threshold."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    stack,
    transform,
    zeroifnull,
)

from earshot.defaults import SCORE_DECIMALS, SEED
from earshot.functions.arrays import array_sum
from earshot.functions.draws import seeded_hash, uniform
from earshot.functions.metrics import rounded_score_desc
from earshot.operators.cooccurrence import (
    CellFilter,
    top_k_cosines,
    dot_products,
    explode_packets,
)
from earshot.operators.histories import Histories
from earshot.operators.numbering import first_within
from earshot.operators.skew import HotKeys, lookup

STRONG_SIMILARITY = 0.2

# Items with up to this many listeners are not sampled; an estimate's variance is below cosine / OVERSAMPLING.
OVERSAMPLING = 400


def _clipped_similarity() -> Column:
    return least("value", lit(1.0)).alias("sim")


def item_similarity(histories: Histories) -> DataFrame:
    """Return `item_a, item_b, sim` for every pair of distinct items that share a user, in both directions."""
    upper_triangle = explode_packets(
        dot_products(histories, "loadings", CellFilter(upper=True))
    )
    pairs = histories.decode(
        upper_triangle, histories.partners(), item_a="row", item_b="column"
    )
    symmetric_pairs = stack(lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "item_a", "item_b"
    )
    return pairs.select(symmetric_pairs, _clipped_similarity())


def item_dot_products(histories: Histories, collectors: bool = True) -> DataFrame:
    """Return the integer dot products of items that share a user as `item_a, item_b, dot`, lower id first."""
    upper_triangle = explode_packets(
        dot_products(
            histories, "weights", CellFilter(upper=True, collectors=collectors)
        )
    )
    pairs = histories.decode(
        upper_triangle, histories.partners(), item_a="row", item_b="column"
    )
    return pairs.select("item_a", "item_b", col("value").cast("bigint").alias("dot"))


def add_heavy_user_dot_products(
    pairs: DataFrame, item_cols: Sequence[str], heavy_user_vectors: DataFrame
) -> DataFrame:
    """Add `collected`, the heavy users' contribution to the dot product, to materialized item pairs.

    Each row of `heavy_user_vectors` holds an item and its array of (heavy user, value) entries.
    """
    joined = pairs
    for item_col in item_cols:
        joined = lookup(
            joined,
            heavy_user_vectors.toDF(item_col, f"{item_col}_holders"),
            item_col,
            hot=partial(HotKeys.of, pairs, item_col),
        )
    vectors = (map_from_entries(f"{item_col}_holders") for item_col in item_cols)
    products = map_values(map_zip_with(*vectors, lambda _, left, right: left * right))
    return joined.select(
        *pairs.columns, zeroifnull(array_sum(products, zeroifnull)).alias("collected")
    )


def top_k_similar_items(
    histories: Histories,
    count: int,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each item's `count` nearest neighbors as `item_id, rank, similar_id, sim`; ties go to the higher id.

    Each tile keeps only its top entries, so the full similarity matrix is never materialized.

    Args:
        enrich: adds columns, such as a title, to rows with a `similar_id`. It is applied to the catalog
            rather than to the much larger neighbor lists, and its columns are appended to the result.
    """
    top_entries = first_within(
        explode_packets(top_k_cosines(histories, count)),
        "row",
        [rounded_score_desc("value"), desc("column")],
        count,
    )
    # The entries are already partitioned by `row`, so decoding `item_id` first avoids shuffling them.
    neighbors = histories.decode(top_entries, lit(count), item_id="row")
    output_cols = ["item_id", "rank", "similar_id", _clipped_similarity()]
    if enrich is None:
        return histories.decode(
            neighbors, histories.partners(), similar_id="column"
        ).select(*output_cols)
    enriched_catalog = enrich(
        histories.catalog.select("position", "item_id").toDF("column", "similar_id")
    )
    find_hot_keys = partial(
        HotKeys.counted, histories.catalog, ["position"], histories.partners()
    )
    return lookup(neighbors, enriched_catalog, "column", hot=find_hot_keys).select(
        *output_cols, *enriched_catalog.drop("column", "similar_id").columns
    )


def approx_similar_pairs(
    histories: Histories,
    floor: float = STRONG_SIMILARITY,
    oversampling: float = OVERSAMPLING,
    seed: int = SEED,
) -> DataFrame:
    """Return `item_a, item_b, sim` for pairs with an estimated cosine of at least `floor`, lower id first.

    Listeners of popular items are sampled and reweighted (DIMSUM; Zadeh and Carlsson, 2013), so
    the cost stops growing with item popularity. The estimate is unbiased, and pairs below the
    threshold are filtered out within each tile.
    """

    def sampling_probability(entry: Column) -> Column:
        return least(entry["loadings"] * math.sqrt(oversampling), lit(1.0))

    def is_sampled(entry: Column) -> Column:
        return uniform(
            seeded_hash(seed, "listener", "user_id", entry["positions"])
        ) < sampling_probability(entry)

    sampled_entries = col("drawn")
    sampled_segments = (
        histories.segments.withColumn(
            "drawn", F.filter(arrays_zip("positions", "loadings"), is_sampled)
        )
        .filter(size(sampled_entries) > 0)
        .withColumn("positions", sampled_entries["positions"])
        .withColumn(
            "loadings",
            transform(
                sampled_entries,
                lambda entry: entry["loadings"] / sampling_probability(entry),
            ),
        )
    )
    cells = explode_packets(
        dot_products(
            replace(histories, segments=sampled_segments),
            "loadings",
            CellFilter(upper=True, floor=floor),
        )
    )
    pairs = histories.decode(cells, histories.partners(), item_a="row", item_b="column")
    return pairs.select(
        "item_a", "item_b", F.round(_clipped_similarity(), SCORE_DECIMALS).alias("sim")
    )
