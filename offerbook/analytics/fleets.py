"""Detect fleets: groups of wallets that repeatedly post identical offers in the same second.

An *event* is a distinct (offer, second) pair. A self-join on event would be quadratic for large
events (flagged ``crowded``), so links are found in two ways that together give an exact result:

* Small events generate a bounded number of candidate pairs per request. The large events shared by
  each candidate pair are then looked up.
* Links based only on large events are found per group. Nodes with exactly the same set of large
  events form a *clique*, represented by a single node. Two cliques active in a and b of the same k
  seconds share at least a + b - k, so cliques that cover most of one set of seconds form a *bloc*,
  which is fully connected without enumerating its pairs. Only cliques in different blocs are
  paired. Linked cliques share more seconds than either one may exclude, so each excludes the
  seconds with its largest events and generates candidates only from the rest (prefix filtering;
  Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerbook.analytics.timing import filter_timestamped_requests
from offerbook.functions.records import node
from offerbook.operators.components import connected_components
from offerbook.operators.skew import salted_join, salted_many_to_many_join
from offerbook.schemas import OFFER_COLUMNS
from offerbook.scratch import materialize

# Two independent 64-bit hashes of a node's set of large events.
_SIGNATURE_COLUMNS = ["habit_0", "habit_1"]
# Number of MinHash rounds used to merge groups with similar majority events.
_REGROUP_ITERATIONS = 3
_EVENT_JOIN_KEYS = ["second", "crowded"]


def lockstep_fleets(
    requests: DataFrame, min_seconds: int = 3, crowd_size: int = 16
) -> DataFrame:
    """Return each node with its fleet's lowest address and size, and its number of direct links.

    Two nodes are linked if they share events in at least ``min_seconds`` distinct seconds. A fleet
    is a connected component of the link graph; an unlinked node is a fleet of one. Events with at
    least ``crowd_size`` requests count as large. This threshold affects cost but not the result.
    """
    node_events = materialize(_shared_node_events(requests, crowd_size))
    candidates = materialize(_candidate_nodes(node_events, min_seconds))
    candidate_events = materialize(
        salted_join(node_events, candidates, ["dproc"], spread_by="event").drop("dproc")
    )
    links = _small_event_links(candidate_events, min_seconds)
    large_events = candidate_events.filter(F.col("crowded") & F.col("leads"))
    if not large_events.isEmpty():
        blocs = materialize(_assign_blocs(large_events, min_seconds))
        candidates, large_events = (
            materialize(_apply_bloc_assignments(df, blocs))
            for df in (candidates, large_events)
        )
        links = links.union(_large_event_links(large_events, min_seconds))
    links = materialize(links)
    return (
        requests.select(node())
        .distinct()
        .join(_link_counts(candidates, links), "dproc", "left")
        .join(_assign_fleets(candidates, links), "dproc", "left")
        .select(
            "dproc", F.coalesce("fleet", "dproc").alias("fleet"), "fleet_nodes", "links"
        )
        .fillna({"fleet_nodes": 1, "links": 0})
    )


def _shared_node_events(requests: DataFrame, crowd_size: int) -> DataFrame:
    """Return one row per node and shared event. Events are keyed by their lowest request id."""
    event_keys = ["createdAt", *OFFER_COLUMNS]
    timestamped = filter_timestamped_requests(requests).select(
        "dproc", "dpRequestId", *event_keys
    )
    node_hash = F.xxhash64("dproc")
    events = materialize(
        timestamped.groupBy(*event_keys)
        .agg(
            F.min("dpRequestId").alias("event"),
            F.count("*").alias("event_size"),
            (F.min(node_hash) != F.max(node_hash)).alias("shared"),
        )
        .filter("shared")
    )
    return (
        salted_join(timestamped, events, event_keys, spread_by="dpRequestId")
        .groupBy("dproc", "event", "event_size", F.col("createdAt").alias("second"))
        .agg(F.min("dpRequestId").alias("first_request"))
        .withColumn("crowded", F.col("event_size") >= crowd_size)
    )


def _candidate_nodes(node_events: DataFrame, min_seconds: int) -> DataFrame:
    """Return the nodes that may have links. Nodes and cliques are keyed by their first request id.

    A node with large events in fewer than ``min_seconds`` seconds is a singleton clique. Each
    clique starts as its own bloc.
    """
    is_large_event = F.col("crowded")
    signatures = [
        F.bit_xor(F.when(is_large_event, F.xxhash64(F.lit(name), "event")))
        for name in _SIGNATURE_COLUMNS
    ]
    nodes = materialize(
        node_events.groupBy("dproc")
        .agg(
            F.count("*").alias("visits"),
            F.min("first_request").alias("node"),
            F.count_distinct(F.when(is_large_event, F.col("second"))).alias(
                "crowded_seconds"
            ),
            *[
                signature.alias(name)
                for signature, name in zip(signatures, _SIGNATURE_COLUMNS)
            ],
        )
        .filter(F.col("visits") >= min_seconds)
    )
    cliques = (
        nodes.filter(F.col("crowded_seconds") >= min_seconds)
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
    )
    clique = F.struct(
        F.coalesce("leader", "node").alias("name"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )
    is_representative = F.col("node").eqNullSafe(F.col("leader")).alias("leads")
    return salted_join(
        nodes, cliques, _SIGNATURE_COLUMNS, spread_by="node", how="left"
    ).select(
        "dproc",
        "visits",
        "node",
        is_representative,
        clique.alias("clique"),
        clique.alias("bloc"),
    )


def _assign_blocs(large_events: DataFrame, min_seconds: int) -> DataFrame:
    """Assign a ``new_bloc`` to each clique that covers enough of its group's majority events.

    Grouping is heuristic: groups merge when their majority events have the same MinHash. A poor
    grouping leaves more cliques to compare pairwise, but cannot change the result.
    """
    clique_events = large_events.select(
        "clique", "event", "second", F.col("node").alias("group")
    )
    for seed in range(_REGROUP_ITERATIONS):
        minhash = F.min(F.xxhash64(F.lit(seed), "event")).alias("lowest")
        group_hashes = _majority_events(clique_events).groupBy("group").agg(minhash)
        with_hash = salted_join(
            clique_events, group_hashes, ["group"], spread_by="event", how="left"
        )
        clique_events = materialize(
            with_hash.withColumn("group", F.nvl("lowest", "group")).drop("lowest")
        )

    majority_events = materialize(_majority_events(clique_events))
    overlap = salted_join(
        clique_events,
        majority_events,
        ["group", "event"],
        spread_by="clique",
        how="left_semi",
    )
    overlap = materialize(
        overlap.groupBy("group", "clique").agg(F.count("*").alias("kept"))
    )
    coverage = salted_join(
        overlap, majority_events.groupBy("group").count(), ["group"], spread_by="clique"
    )
    eligible_cliques = materialize(
        coverage.filter(2 * F.col("kept") - F.col("count") >= min_seconds)
    )
    bloc = F.struct(
        F.min("clique.name").alias("name"), F.sum("clique.size").alias("size")
    )
    blocs = eligible_cliques.groupBy("group").agg(bloc.alias("new_bloc"))
    return salted_join(eligible_cliques, blocs, ["group"], spread_by="clique").select(
        "clique", "new_bloc"
    )


def _majority_events(clique_events: DataFrame) -> DataFrame:
    """Return the events shared by over half the cliques in a ``group``, at most one per second."""
    group_sizes = clique_events.groupBy("group").agg(
        F.count_distinct("clique").alias("cliques")
    )
    return (
        salted_join(clique_events, group_sizes, ["group"], spread_by="event")
        .groupBy("group", "cliques", "second", "event")
        .count()
        .filter(2 * F.col("count") > F.col("cliques"))
        .groupBy("group", "second")
        .agg(F.min("event").alias("event"))
    )


def _apply_bloc_assignments(df: DataFrame, blocs: DataFrame) -> DataFrame:
    salted = df.withColumn("lot", F.hash(*df.columns))
    joined = salted_join(salted, blocs, ["clique"], spread_by="lot", how="left")
    return joined.withColumn("bloc", F.nvl("new_bloc", "bloc")).select(*df.columns)


def _small_event_links(node_events: DataFrame, min_seconds: int) -> DataFrame:
    """Return the node-level links that large events alone would not produce."""
    pairs = _count_shared_seconds(
        node_events.withColumns({"aside": F.col("crowded"), "host": F.lit(False)})
    )
    is_linked = (F.col("seconds") >= min_seconds) & (
        F.col("crowded_seconds") < min_seconds
    )
    return pairs.filter(is_linked).select("a", "b", F.lit(False).alias("whole_cliques"))


def _large_event_links(large_events: DataFrame, min_seconds: int) -> DataFrame:
    """Return the pairs of cliques in different blocs whose nodes are all linked to one another."""
    cost_window = Window.partitionBy("node").orderBy(F.desc("cost"), "second")
    excluded_seconds = (
        large_events.groupBy("node", "second")
        .agg(F.sum("event_size").alias("cost"))
        .withColumn("place", F.row_number().over(cost_window))
        .filter(F.col("place") < min_seconds)
    )
    largest_bloc = F.max_by("bloc", F.struct("count", "bloc")).alias("largest")
    largest_blocs = (
        large_events.groupBy("event", "bloc").count().groupBy("event").agg(largest_bloc)
    )
    with_largest_bloc = materialize(
        salted_join(large_events, largest_blocs, ["event"], spread_by="node")
    )
    flagged = salted_join(
        with_largest_bloc, excluded_seconds, ["node", "second"], "event", "left"
    ).withColumns(
        {"aside": F.col("place").isNotNull(), "host": F.col("bloc") == F.col("largest")}
    )
    linked_pairs = _count_shared_seconds(materialize(flagged)).filter(
        F.col("seconds") >= min_seconds
    )
    return linked_pairs.select("a", "b", F.lit(True).alias("whole_cliques"))


def _count_shared_seconds(node_events: DataFrame) -> DataFrame:
    """Count all shared seconds for each candidate pair of nodes from different blocs.

    A shared event generates a candidate pair unless both nodes exclude it (``aside``) or both are
    flagged ``host``, which implies the same bloc. In each pair, ``a`` is the node with fewer
    events, so lookups start from that side.
    """
    node_info = F.struct("visits", "node", F.col("bloc.name").alias("bloc"))
    partner_host_flags = F.when(F.col("host"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = node_events.filter(~F.col("aside")).select(
        "event", node_info.alias("seeker"), F.explode(partner_host_flags).alias("host")
    )
    matches = materialize(
        salted_many_to_many_join(
            node_events, probes, ["event", "host"], spread_by="node"
        )
        .filter(node_info["bloc"] != F.col("seeker.bloc"))
        .filter((node_info < F.col("seeker")) | F.col("aside"))
        .select(
            F.least(node_info, "seeker").node,
            F.greatest(node_info, "seeker").node,
            *_EVENT_JOIN_KEYS,
        )
        .toDF("a", "b", *_EVENT_JOIN_KEYS)
    )
    excluded_events = node_events.filter("aside").select(
        "node", "event", *_EVENT_JOIN_KEYS
    )
    pairs = materialize(matches.select("a", "b").distinct())
    candidate_matches = salted_join(
        pairs, excluded_events.withColumnRenamed("node", "a"), ["a"], spread_by="b"
    )
    verified_matches = salted_join(
        candidate_matches,
        excluded_events.withColumnRenamed("node", "b"),
        ["b", "event"],
        "a",
        "left_semi",
    )
    return (
        matches.unionByName(verified_matches.drop("event"))
        .groupBy("a", "b", "second")
        .agg(F.bool_or("crowded").alias("crowded"))
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("seconds"),
            F.count_if("crowded").alias("crowded_seconds"),
        )
    )


def _link_counts(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Count each candidate's ``links`` as the sum of intra-bloc, clique and node-level links."""
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("name", "node")
    edges = links.select("whole_cliques", both_directions)
    clique_degrees = (
        salted_join(
            edges.filter("whole_cliques"), candidates, ["node"], spread_by="name"
        )
        .groupBy("name")
        .agg(F.sum("clique.size").alias("of_clique"))
    )
    node_degrees = (
        edges.filter("NOT whole_cliques").groupBy("node").agg(F.count("*").alias("own"))
    )
    total_degree = F.col("size") - 1 + F.col("of_clique") + F.col("own")
    memberships = candidates.select("dproc", "node", "clique.name", "bloc.size")
    return (
        salted_join(memberships, clique_degrees, ["name"], spread_by="node", how="left")
        .join(node_degrees, "node", "left")
        .fillna(0)
        .select("dproc", total_degree.alias("links"))
    )


def _assign_fleets(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Assign ``fleet`` and ``fleet_nodes`` to each linked candidate using connected components."""
    bloc_edges = candidates.select("node", "bloc.name").filter("node != name")
    labels = connected_components(links.select("a", "b").union(bloc_edges)).toDF(
        "node", "label"
    )
    labelled_nodes = materialize(
        candidates.select("dproc", "node").join(labels, "node")
    )
    fleets = labelled_nodes.groupBy("label").agg(
        F.min("dproc").alias("fleet"), F.count("*").alias("fleet_nodes")
    )
    return salted_join(labelled_nodes, fleets, ["label"], spread_by="dproc")
