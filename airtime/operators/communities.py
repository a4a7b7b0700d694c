"""Community detection on a weighted graph, using local search to maximize modularity."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.sources.scratch import IterationCheckpointer, ScratchDir

_MIN_GAIN = 1e-9

# Total edge weight from each node to each adjacent community. Weights sum to 1.
_COMMUNITY_EDGES_SQL = """
    SELECT own.node, own.strength, own.community AS source, own.volume AS source_volume,
           other.community AS target, other.volume AS target_volume, sum(weight) AS weight
    FROM {links} link JOIN {members} other ON other.node = link.partner JOIN {members} own ON own.node = link.node
    GROUP BY ALL
"""
# Every move that increases modularity, with half its gain and the node strength it transfers. A null mover means the
# whole source community merges into the target.
_CANDIDATE_MOVES_SQL = """
    WITH held AS (
        SELECT *, sum(if(target = source, weight, 0)) OVER (PARTITION BY node) - strength * (source_volume - strength)
            AS hold
        FROM {ties}
    ),
    steps AS (
        SELECT node AS mover, source, if(target = source, {prefix} || node, target) AS target, strength,
               if(target = source, 0, weight - strength * target_volume) - hold AS gain
        FROM held
        UNION ALL
        SELECT NULL, source, target, max(source_volume), sum(weight) - max(source_volume * target_volume)
        FROM {ties} WHERE (round(source_volume, 12), source) < (round(target_volume, 12), target)
        GROUP BY source, target
    )
    SELECT mover, source, target, strength, round(gain, 12) AS gain FROM steps WHERE gain > {least}
"""
# Moves that can be applied in the same iteration. Each community's best move assigns it one role: receive nodes, give
# up individual nodes, or merge into another. Two moves sharing a source or target then reduce each other's gain by at
# most the product of their strengths, so a move is accepted if its gain exceeds that penalty summed over all
# higher-ranked moves. The top-ranked move is always accepted.
_COMPATIBLE_MOVES_SQL = """
    WITH ranked AS (SELECT *, struct(-gain, mover, source, target) AS place FROM {steps}),
    roles AS (
        SELECT community, min_by(role, place) AS role
        FROM ranked,
             LATERAL stack(2, target, 'takes', source, if(mover IS NULL, 'merges', 'gives')) AS (community, role)
        GROUP BY community
    ),
    allowed AS (
        SELECT ranked.*, row_number() OVER (PARTITION BY source, mover ORDER BY place) AS choice
        FROM ranked JOIN roles giver ON giver.community = source JOIN roles taker ON taker.community = target
        WHERE taker.role = 'takes' AND giver.role = if(mover IS NULL, 'merges', 'gives')
    ),
    charged AS (
        SELECT *, sum(strength) OVER (PARTITION BY source ORDER BY place)
                + sum(strength) OVER (PARTITION BY target ORDER BY place) - 2 * strength AS ahead
        FROM allowed WHERE choice = 1
    )
    SELECT mover, source, target FROM charged WHERE gain > strength * ahead
"""


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``community``, identified by the smallest node ID in it.

    ``edges`` must contain every edge in both directions, as ``node``, ``partner`` and ``weight``. The search starts
    from singleton communities and stops when no node move or community merge increases modularity. Each iteration
    applies a batch of moves that together are guaranteed to increase it. The algorithm is deterministic.
    """
    spark = edges.sparkSession
    checkpointer = IterationCheckpointer(edges.sparkSession)
    with ScratchDir(spark) as scratch:
        edges = scratch.store(edges)
        edges = edges.withColumn(
            "weight", F.col("weight") / edges.agg(F.sum("weight")).first()[0]
        )
        strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
        members = checkpointer.store(
            strengths.selectExpr("*", "'0:' || node AS community", "strength AS volume")
        )
        for iteration in itertools.count(1):
            with ScratchDir(spark) as iter_scratch:
                community_edges = spark.sql(
                    _COMMUNITY_EDGES_SQL, links=edges, members=members
                )
                moves = iter_scratch.store(
                    spark.sql(
                        _CANDIDATE_MOVES_SQL,
                        ties=community_edges,
                        prefix=f"{iteration}:",
                        least=_MIN_GAIN,
                    )
                )
                if moves.isEmpty():
                    break
                members = checkpointer.store(
                    _apply_moves(spark.sql(_COMPATIBLE_MOVES_SQL, steps=moves), members)
                )
    community_ids = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(community_ids, "community").selectExpr(
        "node", "name AS community"
    )


def _apply_moves(moves: DataFrame, members: DataFrame) -> DataFrame:
    joined = members.join(
        moves, F.expr("community = source AND (mover IS NULL OR mover = node)"), "left"
    )
    reassigned = joined.selectExpr(
        "node", "strength", "coalesce(target, community) AS community"
    )
    return reassigned.selectExpr(
        "*", "sum(strength) OVER (PARTITION BY community) AS volume"
    )
