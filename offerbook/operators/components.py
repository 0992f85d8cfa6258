"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.operators.skew import salted_join
from offerbook.scratch import materialize

_ORDERED_STEPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``vertex`` of the bigint edges ``(a, b)``.

    Each step merges the vertices that pick the same neighbour. The first steps pick the lowest ID,
    which quickly resolves stars and other shallow graphs. Later steps pick by a reseeded hash,
    which removes a constant fraction of vertices each time, so long paths take O(log n) steps.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_pick_neighbours(edges, len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract(edges, mapping))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_vertices(mapping, "component", labels, spread_by="vertex")
    return labels


def _pick_neighbours(edges: DataFrame, step: int) -> DataFrame:
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.withColumn("vertex", endpoints).withColumn("option", endpoints)
    rank = (
        F.col("option") if step < _ORDERED_STEPS else F.xxhash64(F.lit(step), "option")
    )
    return candidates.groupBy("vertex").agg(F.min_by("option", rank).alias("component"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    merged = _relabel_vertices(
        _relabel_vertices(edges, "a", mapping, spread_by="b"),
        "b",
        mapping,
        spread_by="a",
    )
    ordered = merged.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_vertices(
    df: DataFrame, col_name: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each vertex in ``col_name`` with its component label, if it has one."""
    lookup = labels.select(
        F.col("vertex").alias(col_name), F.col("component").alias("label")
    )
    labelled = salted_join(df, lookup, [col_name], spread_by, "left")
    return labelled.withColumn(col_name, F.coalesce("label", col_name)).select(
        *df.columns
    )
