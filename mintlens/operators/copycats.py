"""Launched tokens that reuse a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import name_key
from ..session import materialize, small_side
from .ranks import ranked_values


def copycat_launches(launches: DataFrame, listing: DataFrame) -> DataFrame:
    """Launches whose name an earlier launch or a listed coin has.

    ``launches`` has one row per mint with ``created_at`` and ``name``; ``listing`` has ``id`` and ``name``.  Names
    compare by :func:`~mintlens.functions.names.plain_name`; those without a letter or digit match nothing.
    Launches go by time, then mint.  ``original_mint`` is NULL for the first launch of a name.

    A popular name may hold a large share of all launches, so they are counted by
    ranges of time instead of being sorted in one task per name.
    """
    named = launches.select("mint", "created_at", "name", name_key("name").alias("key")).where(F.col("key").isNotNull())
    named = named.select("*", F.struct("created_at", "mint").alias("place"), F.lit(1).alias("count"))
    ranked = materialize(ranked_values(named, ["key"], "place"))
    first = ranked.where(F.col("below") == 0).select("key", F.col("mint").alias("first_mint"))
    listed = listing.select("id", "name").distinct().select("id", name_key("name").alias("key")).where(
        F.col("key").isNotNull()).groupBy("key").agg(F.min("id").alias("listed_id"))
    again = ranked.where(F.col("below") > 0).join(first, "key")
    found = again.unionByName(ranked.where(F.col("below") == 0), True).join(small_side(listed), "key", "left")
    return found.where((F.col("below") > 0) | F.col("listed_id").isNotNull()).select(
        "mint", "created_at", "name", F.col("first_mint").alias("original_mint"), F.col("below").cast("long").alias("earlier"), "listed_id")
