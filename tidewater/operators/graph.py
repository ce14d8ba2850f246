"""Connected components of a membership graph, without materialising pairs, and importance of nodes.

Members (vessels) belong to groups (port-hours); two members are linked when
they share a group. Instead of emitting every pair of a group, which is
quadratic in a hot group, labels flow through the groups: each round a group
takes the smallest label of its members, each member the smallest label of
its groups, and then every member jumps to the label of its label (pointer
jumping), which shortens long chains geometrically. Labels are member ids,
so the final label of a component is its smallest member. Every round is two
aggregations and a join; lineage is cut each round with a reliable
checkpoint in the shared folder, so a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_memberships(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Distinct (member, group) rows of groups holding at least two different members."""
    distinct = memberships.select(member, group).where(F.col(member).isNotNull()).distinct()
    spread = (distinct.groupBy(group).agg(F.min(member).alias("_lo"), F.max(member).alias("_hi"))
              .where(F.col("_lo") != F.col("_hi")).select(group))
    return distinct.join(spread, group, "left_semi")


def connected_components(memberships: DataFrame, member: str = "member", group: str = "group") -> DataFrame:
    """(member, component, component_size) for members sharing a group with another member.

    ``component`` is the smallest member id of the component. The rounds go on
    until a round changes no label.
    """
    edges = linked_memberships(memberships, member, group).checkpoint()
    labels = edges.select(member).distinct().withColumn("label", F.col(member)).checkpoint()
    changed = True
    while changed:
        group_label = (edges.join(labels, member).groupBy(group).agg(F.min("label").alias("label")))
        member_label = (edges.join(group_label, group).groupBy(member).agg(F.min("label").alias("hop")))
        jumped = (member_label.join(labels.select(F.col(member).alias("hop"), F.col("label").alias("hop_label")),
                                    "hop", "left")
                  .select(member, F.least("hop", F.coalesce("hop_label", "hop")).alias("next")))
        step = (labels.join(jumped, member)
                .select(member, F.least("label", "next").alias("label"),
                        (F.least("label", "next") != F.col("label")).alias("_changed"))
                .checkpoint())
        changed = not step.where("_changed").isEmpty()
        labels = step.drop("_changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(member, F.col("label").alias("component"), "component_size"))


def node_importance(nodes: DataFrame, moves: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """(node, importance) by weighted PageRank; importances sum to 1.

    ``nodes`` holds each node once, ``moves`` (source, target, weight) each pair once. Mass that
    no move carries on is spread evenly over all nodes. Such an even share only scales the result,
    so the rounds solve ``score = 1 + damping * arriving`` and the scores are scaled at the end.
    Rounds go on until five of them shift less than ``tolerance`` of all scores.
    """
    leaving = moves.groupBy("source").agg(F.sum("weight").alias("_all"))
    shares = (moves.join(leaving, "source")
              .select("source", "target", (damping * F.col("weight") / F.col("_all")).alias("_share")).checkpoint())
    floor = nodes.select("node", F.lit(1.0).alias("score")).checkpoint()
    scores, shifted = floor.withColumn("score", F.lit(1 / (1 - damping))), 1.0
    while shifted > tolerance:
        step = scores
        for _ in range(5):
            arriving = (shares.join(step, shares["source"] == step["node"])
                        .select(F.col("target").alias("node"), (F.col("_share") * F.col("score")).alias("score")))
            step = floor.unionByName(arriving).groupBy("node").agg(F.sum("score").alias("score"))
        step = step.checkpoint()
        both = step.join(scores.withColumnRenamed("score", "_old"), "node")
        total, moved = both.agg(F.sum("score"), F.sum(F.abs(F.col("score") - F.col("_old")))).first()
        scores, shifted = step, moved / total if total else 0.0
    return scores.select("node", (F.col("score") / F.lit(total)).alias("importance"))
