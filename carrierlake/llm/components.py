"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.stored import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``, both long).

    A component is named by its smallest node. Each round attaches every node's
    larger neighbours, and then the node itself, to the smallest neighbour, until
    each component is a star around its smallest node. Rounds grow with the
    logarithm of the component size; every round is stored, and no neighbour list
    is ever gathered in one place.
    """
    stars = store(_directed(edges), "edges")
    state = _state(stars)
    while state[0]:
        stars = store(_small_stars(_large_stars(stars)), "edges")
        before, state = state, _state(stars)
        if state == before:
            break
    centres = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return centres.union(stars.select("b", "b").distinct())


def _directed(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(centre, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_stars(edges: DataFrame) -> DataFrame:
    down = _directed(edges)
    centre = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(centre, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(centre.select("a", "m")).distinct()
