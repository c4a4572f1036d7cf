"""Hitting probabilities of a goal state in a Markov chain built from observed transitions.

States are eliminated one set at a time, as in Grassmann, Taksar and Heyman (1985): a transition into a state is
replaced by that state's outgoing transitions, and self-loops are dropped. The method needs no subtraction or
convergence, so the result is exact regardless of loop weights. A sparse chain takes a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from ordertide.operators.skew import lookup_join
from ordertide.session import keeps_only_result, materialize


@keeps_only_result
def reach_probabilities(moves: DataFrame, goal: str) -> DataFrame:
    """Return each `state` with its outgoing weight, `moves_out`, and its `probability` of reaching `goal`.

    `moves` has one row per transition: source, target and weight.
    """
    moves = materialize(moves.toDF("source", "target", "weight"))
    endpoints = moves.select("source", "weight").union(moves.select("target", lit(0)))
    states = endpoints.groupBy(col("source").alias("state")).agg(
        F.sum("weight").alias("moves_out")
    )

    remaining = moves.filter(
        (col("source") != goal) & (col("source") != col("target")) & (col("weight") > 0)
    )
    while not (
        waypoints := materialize(_rank_intermediate_states(remaining))
    ).isEmpty():
        remaining = materialize(_bypass(remaining, waypoints, goal))

    goal_fraction = F.sum(when(col("target") == goal, col("weight"))) / F.sum("weight")
    hit_probabilities = remaining.groupBy(col("source").alias("state")).agg(
        goal_fraction.alias("odds")
    )
    probability = when(col("state") == goal, 1.0).otherwise(coalesce("odds", lit(0.0)))
    return states.join(hit_probabilities, "state", "left").select(
        "state", "moves_out", probability.alias("probability")
    )


def _rank_intermediate_states(moves: DataFrame) -> DataFrame:
    """Return the states that have both incoming and outgoing transitions.

    `turn` is the elimination order: states whose removal creates fewer transitions come first.
    """
    endpoints = moves.select(col("source").alias("state"), "weight").union(
        moves.select("target", lit(None))
    )
    cost = count("weight") * (count("*") - count("weight"))
    states = (
        endpoints.groupBy("state")
        .agg(F.sum("weight").alias("total"), cost.alias("cost"))
        .filter(col("cost") > 0)
    )
    priority = struct(
        floor(log(4.0, "cost")).alias("cost"), xxhash64("state").alias("draw"), "state"
    )
    return states.select("state", "total", priority.alias("turn"))


def _bypass(moves: DataFrame, waypoints: DataFrame, goal: str) -> DataFrame:
    """Eliminate the intermediate states that rank before all their neighbours, rerouting their transitions.

    Absorbing states other than `goal` are merged into a null target so that they don't multiply the transitions.
    """
    for side in ("source", "target"):
        moves = lookup_join(
            moves,
            waypoints.toDF(side, f"{side}_total", f"{side}_turn"),
            [side],
            stored_table=True,
        )
    may_reach_goal = (col("target") == goal) | col("target_turn").isNotNull()
    moves = moves.withColumn("target", when(may_reach_goal, col("target")))

    neighbours = moves.dropna(subset=["source_total", "target_total"])
    deferred = neighbours.select(
        greatest("source_turn", "target_turn")["state"].alias("source")
    ).distinct()
    outgoing = moves.dropna(subset=["source_total"]).join(
        deferred, "source", "left_anti"
    )
    outgoing = outgoing.selectExpr(
        "source AS target", "target AS beyond", "weight / source_total AS share"
    )
    target = when(col("share").isNull(), col("target")).otherwise(col("beyond"))
    return (
        moves.join(outgoing, "target", "left")
        .groupBy("source", target.alias("target"))
        .agg(F.sum(col("weight") * coalesce("share", lit(1.0))).alias("weight"))
        .filter(~col("source").eqNullSafe(col("target")) & (col("weight") > 0))
    )
