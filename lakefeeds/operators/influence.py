"""How much a discussion replies to each author, replies from influential authors weighing more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeeds.operators.discussion import latest_posts
from lakefeeds.session import materialize


def reply_counts(pages: DataFrame) -> DataFrame:
    """Number of ``replies`` from each author to each other one (``source``, ``target``)."""
    posts = latest_posts(pages, ["author_id", "in_reply_to_user_id"])
    return (posts.where(F.col("author_id") != F.col("in_reply_to_user_id"))
            .groupBy(F.col("author_id").alias("source"), F.col("in_reply_to_user_id").alias("target"))
            .agg(F.count(F.lit(1)).alias("replies")))


def influence(replies: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Influence of every author and the number of replies received.

    Each author passes on ``damping`` of their influence to those they reply to, in
    proportion to the replies; the rest, and all that authors without replies pass on,
    goes to everyone in equal parts. Influence adds up to 1.

    Equal parts make the solution a multiple of y = 1 + damping * (what y sends along
    the replies). So the step only follows replies, and y is the sum of ever smaller
    flows. The loop ends once the flows still to come are within ``tolerance`` of every
    row's y. Every step joins the replies with one number per author; a hot author's
    replies are split by the skew join and summed before the shuffle.
    """
    counted = materialize(replies)
    sent = counted.groupBy("source").agg(F.sum("replies").alias("sent"))
    shares = materialize(counted.join(sent, "source").select(
        "source", "target", (damping * F.col("replies") / F.col("sent")).alias("share")))
    received = counted.groupBy(F.col("target").alias("author_id")).agg(
        F.sum("replies").alias("replies"))
    authors = received.unionByName(counted.select(F.col("source").alias("author_id"),
                                                  F.lit(0).cast("long").alias("replies")))
    state = materialize(authors.groupBy("author_id").agg(F.sum("replies").alias("replies")).select(
        "*", *[F.lit(1.0).alias(c) for c in ("total", "flow")], F.lit(None).cast("double").alias("both")))
    while True:
        came = (shares.join(state.select(F.col("author_id").alias("source"), "flow"), "source")
                .groupBy(F.col("target").alias("author_id"))
                .agg(F.sum(F.col("share") * F.col("flow")).alias("came")))
        came_in = F.coalesce("came", F.lit(0.0))
        state = materialize(state.join(came, "author_id", "left").select(
            "author_id", "replies", (F.col("total") + came_in).alias("total"), came_in.alias("flow"),
            (F.col("flow") + came_in).alias("both"), F.col("both").alias("both_before")))
        if _left_over(state, damping) <= tolerance:
            break
        state = state.drop("both_before")
    whole = state.agg(F.sum("total")).first()[0]
    return state.select("author_id", (F.col("total") / F.lit(whole)).alias("influence"), "replies")


def _left_over(state: DataFrame, damping: float) -> float:
    """Bound of the flows still to come, relative to each author's total.

    If two successive flows together shrink at every author by a factor below 1, all
    later ones do too. Otherwise the sum of all flows, which shrinks by ``damping`` at
    least, bounds what can still reach any one author.
    """
    worst = state.agg(F.max(F.when(F.col("both") > 0, F.col("both") / F.col("both_before"))).alias("factor"),
                      F.max(F.col("both") / F.col("total")).alias("part"),
                      F.sum("flow").alias("flow")).first()
    if not worst.flow:
        return 0.0
    bound = worst.flow * damping / (1 - damping)
    if worst.factor is not None and worst.factor < 1:
        bound = min(bound, worst.part * worst.factor / (1 - worst.factor))
    return bound
