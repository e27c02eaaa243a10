"""Product recommendations from implicit feedback."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.operators.ingest import assign_ids
from rowtide.operators.ordered import top_n_per_group
from rowtide.operators.skew import lookup_join
from rowtide.scratch import materialize
from rowtide.session import empty_dataframe, shuffle_partitions

# Maximum number of users and products that one task scores against each other.
TILE_USERS = 8192
TILE_PRODUCTS = 16384
_USERS_PER_BATCH = 256
_PAIRS_PER_TRAINING_BLOCK = 50_000

_RECOMMENDATIONS_SCHEMA = "user_id bigint, place int, product_id bigint, score double"


def recommend_products(
    rows: DataFrame, places: int = 10, rank: int = 24, seed: int = 0
) -> DataFrame:
    """Return the top ``places`` products for each user, excluding those they have interacted with.

    ALS learns ``rank`` latent factors from user-product interactions. Counts are log-scaled, so the
    guest account and scrapers carry little more weight than other users.
    """
    spark = rows.sparkSession
    pairs = rows.groupBy("user_id", "product_id").agg(
        F.log2(F.count("*") + 1).alias("rating")
    )
    pairs = materialize(pairs, "interests")
    if pairs.isEmpty():
        return empty_dataframe(spark, StructType.fromDDL(_RECOMMENDATIONS_SCHEMA))
    users = _index_ids(pairs, "user_id", "user")
    products = _index_ids(pairs, "product_id", "item")
    ratings = lookup_join(
        lookup_join(pairs, products, ["product_id"], "inner"),
        users,
        ["user_id"],
        "inner",
    )

    n_blocks = min(
        shuffle_partitions(spark), ceil(pairs.count() / _PAIRS_PER_TRAINING_BLOCK) + 1
    )
    als = ALS(
        rank=rank, maxIter=6, regParam=0.5, alpha=4.0, implicitPrefs=True, seed=seed
    )
    model = als.setNumBlocks(n_blocks).fit(ratings)
    candidates = _score_tiles(
        model.userFactors.withColumnRenamed("id", "user").join(users, "user"),
        model.itemFactors.withColumnRenamed("id", "item").join(products, "item"),
        ratings,
        (
            max(n_blocks, ceil(users.count() / TILE_USERS)),
            ceil(products.count() / TILE_PRODUCTS),
        ),
        places,
    )
    top_products = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], places
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _index_ids(pairs: DataFrame, id_column: str, number: str) -> DataFrame:
    """Map 64-bit ids to sequential indices, because ALS supports only 32-bit ids."""
    indexed = assign_ids(
        pairs.select(id_column).distinct(), [id_column], 0, number, like=pairs
    )
    return materialize(
        indexed.withColumn(number, F.col(number).cast("int")), f"{number}s"
    )


def _score_tiles(
    users: DataFrame,
    products: DataFrame,
    ratings: DataFrame,
    grid_shape: tuple[int, int],
    places: int,
) -> DataFrame:
    """Multiply the two factor matrices tile by tile, keeping each user's top products per tile.

    Every product is scored, so ranking these candidates gives the exact overall top N.
    """
    n_user_groups, n_product_groups = grid_shape

    def explode_group_ids(n_groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))

    product_group = (F.col("item") % n_product_groups).alias("product_group")
    seen_items = ratings.groupBy("user", product_group).agg(
        F.collect_list("item").alias("known")
    )
    user_side = (
        users.withColumn("user_group", F.col("user") % n_user_groups)
        .withColumn("product_group", explode_group_ids(n_product_groups))
        .join(seen_items, ["user", "product_group"], "left")
    )
    product_side = products.select(
        "*", product_group, explode_group_ids(n_user_groups).alias("user_group")
    )
    tile_keys = ["user_group", "product_group"]
    tiles = user_side.groupBy(*tile_keys).cogroup(product_side.groupBy(*tile_keys))
    return tiles.applyInPandas(
        _make_tile_scorer(places), "user_id long, product_id long, score double"
    )


def _make_tile_scorer(
    places: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return a scoring closure. It is pickled by value, so executors do not need this package."""

    def score_tile(users: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        if users.empty:
            return pd.DataFrame()
        products = products.sort_values("item")
        items = products["item"].to_numpy()
        product_ids = products["product_id"].to_numpy()
        item_factors = np.stack(products["features"]).astype(np.float64).T
        top_n = min(places, len(products))
        results = []
        for start in range(0, len(users), _USERS_PER_BATCH):
            batch = users.iloc[start : start + _USERS_PER_BATCH]
            scores = np.stack(batch["features"]) @ item_factors
            for row, seen_items in enumerate(batch["known"]):
                if seen_items is not None:
                    scores[row, np.searchsorted(items, seen_items)] = -np.inf
            top_indices = np.argpartition(scores, -top_n, axis=1)[:, -top_n:]
            batch_result = {
                "user_id": np.repeat(batch["user_id"].to_numpy(), top_n),
                "product_id": product_ids[top_indices].ravel(),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
            results.append(pd.DataFrame(batch_result))
        candidates = pd.concat(results)
        return candidates[np.isfinite(candidates["score"])]

    return score_tile
