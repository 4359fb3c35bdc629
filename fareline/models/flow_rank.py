"""PageRank over zones: the long-run distribution of cabs if each drop-off is the next pickup.

Teleportation is modelled as a transition through a virtual node, with a null zone id, that links
uniformly to all zones. This preserves the zones' relative scores and reduces each iteration to a
join and a sum, so several iterations can run in one query plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.frames import union_by_name
from fareline.functions.numbers import coalesce_zero
from fareline.sources.scratch import materialize, workspace

DAMPING_FACTOR = 0.85

_STEPS_PER_CHECK = 8
# A self-loop on the virtual node keeps the chain aperiodic, so scores cannot oscillate forever.
_SELF_LOOP_PROBABILITY = 0.25


def _build_transitions(
    routes: DataFrame, zone_totals: DataFrame, nb_zones: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) between zones, including the virtual node."""
    zone = F.col("zone_id")
    virtual_node = F.lit(None).cast("bigint")
    edges = routes.join(zone_totals, F.col("from_zone") == zone)
    teleport_probability = F.when(F.col("trips_out") > 0, 1 - damping).otherwise(1.0)
    parts = [
        edges.select(zone, "to_zone", damping * F.col("nb_trips") / F.col("trips_out")),
        zone_totals.select(zone, virtual_node, teleport_probability),
        zone_totals.select(
            virtual_node, zone, F.lit((1 - _SELF_LOOP_PROBABILITY) / nb_zones)
        ),
        zone_totals.sparkSession.range(1).select(
            virtual_node, virtual_node, F.lit(_SELF_LOOP_PROBABILITY)
        ),
    ]
    return union_by_name(part.toDF("from_zone", "to_zone", "chance") for part in parts)


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    outgoing = scores.join(transitions, F.col("zone_id").eqNullSafe(F.col("from_zone")))
    incoming = outgoing.groupBy(F.col("to_zone").alias("zone_id"))
    return incoming.agg(F.sum(F.col("score") * F.col("chance")).alias("score"))


def _l1_distance(scores: DataFrame, other_scores: DataFrame) -> float:
    signed_scores = scores.union(other_scores.withColumn("score", -F.col("score")))
    abs_diffs = signed_scores.groupBy("zone_id").agg(F.abs(F.sum("score")).alias("gap"))
    return abs_diffs.agg(coalesce_zero(F.sum("gap"))).first()[0]


def flow_rank(
    routes: DataFrame, follow: float = DAMPING_FACTOR, tolerance: float = 1e-12
) -> DataFrame:
    """Return each zone's stationary probability (``score``) and outgoing and incoming trip counts.

    ``follow`` is the damping factor: the probability that a cab follows a random trip from its
    zone. Otherwise, and always from a zone with no pickups, it teleports to a random zone.
    ``routes`` holds trip counts per zone pair. Iteration stops when the L1 change in scores
    between convergence checks is at most ``tolerance``.
    """
    if not 0 <= follow < 1:
        raise ValueError("scores settle only if follow is at least 0 and below 1")
    with workspace(routes.sparkSession) as checkpoint:
        routes, nb_trips = checkpoint(routes.dropna()), F.col("nb_trips")
        outgoing = routes.select(
            F.col("from_zone").alias("zone_id"), nb_trips.alias("trips_out")
        )
        incoming = routes.select(
            F.col("to_zone").alias("zone_id"), nb_trips.alias("trips_in")
        )
        sums = [
            coalesce_zero(F.sum(name)).alias(name) for name in ("trips_out", "trips_in")
        ]
        zone_totals = checkpoint(
            union_by_name([outgoing, incoming]).groupBy("zone_id").agg(*sums)
        )
        nb_zones = max(zone_totals.count(), 1)
        transitions = checkpoint(
            _build_transitions(routes, zone_totals, nb_zones, follow).hint("rebalance")
        )

        scores, converged = (
            zone_totals.select("zone_id", F.lit(1 / nb_zones).alias("score")),
            False,
        )
        while not converged:
            previous_scores = scores
            for _ in range(_STEPS_PER_CHECK):
                scores = _propagate_scores(scores, transitions)
            scores = checkpoint(scores)
            converged = _l1_distance(previous_scores, scores) <= tolerance

        total_zone_score = scores.dropna().agg(F.sum("score")).first()[0]
        normalized_score = (F.col("score") / F.lit(total_zone_score)).alias("score")
        scored_zones = zone_totals.join(scores, "zone_id")
        return materialize(
            scored_zones.select("zone_id", normalized_score, "trips_out", "trips_in")
        )
