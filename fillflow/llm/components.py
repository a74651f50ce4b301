"""Connected components of a link table, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id`` and ``component``, from long pairs ``a``, ``b``.

    In every round an id takes the smallest label among its neighbours and the id that labels it,
    and hands it on to that id too, so groups merge whole and chains shorten fast. Minima combine
    before the shuffle, and the join over links reads checkpointed tables on both sides, so adaptive
    execution can split it at hot ids. Links with a null and links of an id with itself are ignored.
    """
    pairs = links.select("a", "b").filter("a != b")
    pairs = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = pairs.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("component")).checkpoint()
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = pairs.union(labels.select("id", "component")).join(labels.select(F.col("id").alias("b"), F.col("component").alias("low")), "b")
        heard = near.groupBy(F.col("a").alias("id")).agg(F.min("low").alias("low")).join(labels, "id")
        offers = heard.select("id", "low").union(heard.select("component", "low"))
        labels = offers.groupBy("id").agg(F.min("low").alias("component")).checkpoint()
