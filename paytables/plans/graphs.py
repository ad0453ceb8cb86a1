"""Cards linked through a shared IBAN or a shared card user.

Cards sharing an IBAN are linked through the IBAN's smallest card, one edge
per card, so an IBAN held by many cards yields a star rather than all pairs.
A card and a user are linked when at least two distinct payment ids carry
that card and user.  Components come from the star-contraction operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.operators.components import connected_components
from paytables.sources import read_tables

# Node labels: cards sort before users, so a component's smallest label is
# its smallest card whenever it holds one.
_CARD = "0"
_USER = "1"
MIN_SHARED_PAYMENTS = 2


def card_link_edges(credit_card: DataFrame, payment: DataFrame) -> DataFrame:
    """Edges (a, b) between card and user nodes."""
    cards = credit_card.select("id", "iban")
    first_of_iban = cards.groupBy("iban").agg(F.min("id").alias("first"))
    iban_edges = cards.join(first_of_iban, "iban").select(
        F.concat(F.lit(_CARD), "id").alias("a"), F.concat(F.lit(_CARD), "first").alias("b")
    )
    known = payment.where(F.col("user_id").isNotNull()).join(
        cards.select(F.col("id").alias("credit_card_id")), "credit_card_id", "left_semi"
    )
    use = known.groupBy("credit_card_id", "user_id").agg(F.count_distinct("id").alias("ids"))
    user_edges = use.where(F.col("ids") >= MIN_SHARED_PAYMENTS).select(
        F.concat(F.lit(_CARD), "credit_card_id").alias("a"),
        F.concat(F.lit(_USER), F.col("user_id").cast("string")).alias("b"),
    )
    return iban_edges.unionByName(user_edges)


def linked_card_groups(credit_card: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per card in a group of two or more linked cards."""
    components = connected_components(card_link_edges(credit_card, payment))
    cards = components.where(F.col("node").startswith(_CARD)).select(
        F.substring("node", 2, 1 << 30).alias("credit_card_id"),
        F.substring("component", 2, 1 << 30).alias("group_id"),
    )
    sizes = cards.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        cards.join(sizes.where(F.col("group_size") >= 2), "group_id")
        .select("credit_card_id", "group_id", "group_size")
    )


def run_linked_card_groups(spark: SparkSession, root: str) -> DataFrame:
    return linked_card_groups(*read_tables(spark, root, "credit_card", "payment"))
