"""Networks of hospitals that transfer patients to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from claimloom.operators.skew import join_lookup, rank_in_groups
from claimloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(u, v)`` to the ``root`` of its component.

    The root is the component's smallest node and has no output row of its own. Uses the large-star,
    small-star algorithm of Kiveris et al. (2014): in practice it converges in a logarithmic number
    of iterations even for a long chain, and the edge list never grows.
    """
    edges = edges.filter("u != v")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        if _is_star_forest(edges):
            return edges.selectExpr("u as node", "v as root")


def build_transfer_networks(claims: DataFrame) -> DataFrame:
    """Compute ``n_partners``, ``network_id`` and ``network_size`` for each hospital.

    Two hospitals are partners if a patient's claim at one starts zero or one days after their claim
    at the other ends. ``claims`` holds inpatient claims with ``prvdr_num``.
    """
    provider_claims = claims.filter("prvdr_num is not null")
    hospitals = rank_in_groups(
        provider_claims.select("prvdr_num").distinct(), [], ["prvdr_num"], "node"
    )
    hospitals = materialize(hospitals, "hospitals")
    moves = materialize(
        extract_hospital_moves(join_lookup(provider_claims, hospitals, "prvdr_num")),
        "moves",
    )
    degrees = _build_partner_bitmaps(moves).groupBy("node")
    degrees = degrees.agg(expr("sum(bit_count(bits)) as n_partners"))
    members = hospitals.join(
        connected_components(build_transfer_edges(moves)), "node", "left"
    )
    members = members.withColumn("root", coalesce("root", "node"))
    networks = members.groupBy("root").agg(
        F.min("prvdr_num").alias("network_id"), count("*").alias("network_size")
    )
    return join_lookup(
        members.join(degrees, "node", "left"), networks, "root"
    ).selectExpr(
        "prvdr_num",
        "coalesce(n_partners, 0) as n_partners",
        "network_id",
        "network_size",
    )


def extract_hospital_moves(claims: DataFrame) -> DataFrame:
    """Return distinct arrival and possible departure days per person and hospital ``node``."""
    unpivot_sql = "stack(3, from_dt, true, thru_dt, false, date_add(thru_dt, 1), false)"
    return (
        claims.selectExpr("bene_id", "node", f"{unpivot_sql} as (day, arrives)")
        .filter("bene_id is not null and day is not null")
        .distinct()
    )


def build_transfer_edges(moves: DataFrame) -> DataFrame:
    """Build at most one edge per move while preserving the connectivity of the transfer graph.

    If a person has both a departure and an arrival on a day, all hospitals involved are connected.
    """
    hubs = (
        moves.groupBy("bene_id", "day")
        .agg(
            F.min("node").alias("v"), expr("min(arrives) != max(arrives) as transfers")
        )
        .filter("transfers")
    )
    return (
        join_lookup(moves, hubs, ["bene_id", "day"])
        .selectExpr("node as u", "v")
        .distinct()
    )


def _build_partner_bitmaps(moves: DataFrame) -> DataFrame:
    """Encode each hospital's partners as a sparse bitmap, with 64 hospitals per ``word`` in ``bits``.

    A placeholder patient ID can have arrivals and departures at many hospitals on one day. To avoid
    enumerating every pair, each direction is packed into bitmap words and joined to the other.
    """
    opposite_bitmaps = moves.groupBy(
        "bene_id", "day", expr("not arrives as arrives"), expr("node div 64 as word")
    ).agg(expr("bit_or(shiftleft(1L, int(node % 64))) as bits"))
    self_mask = "if(word = node div 64, shiftleft(1L, int(node % 64)), 0)"
    return (
        join_lookup(moves, opposite_bitmaps, ["bene_id", "day", "arrives"])
        .groupBy("node", "word")
        .agg(expr(f"bit_or(bits & ~{self_mask}) as bits"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, u, v, v, u) as (u, v)")


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("u").agg(expr("least(min(v), u) as smallest"))
    return join_lookup(edges, min_neighbours, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = _with_smallest_neighbour(_symmetrize_edges(edges))
    return (
        neighbourhoods.filter("v > u").selectExpr("v as u", "smallest as v").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbourhoods = _with_smallest_neighbour(edges)
    return neighbourhoods.selectExpr(
        "if(v = smallest, u, v) as u", "smallest as v"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("u")
        .agg(expr("min(v) < u and count(*) > 1 as tangled"))
    )
    return nodes.filter("tangled").isEmpty()
