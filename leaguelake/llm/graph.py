"""Connected components of an undirected graph, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many links, a round is one small task: the least neighbours are broadcast, as Spark may shuffle for other joins.
ONE_TASK_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b) but the roots themselves; ``root`` is
    the smallest id of the component.

    A distributed union-find: two steps alternate until every id is linked to its root
    alone. First each id hands its larger neighbours to its smallest one, then each id
    hands its smaller neighbours to the smallest of them. Either way a component stays
    connected and its paths get shorter, by about half each time. The links of each
    round are fixed in the shared checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a > b").distinct().checkpoint()
    seen = None
    while True:
        sign = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sign == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = sign
        small = sign["n"] <= ONE_TASK_LINKS
        if small:
            links = links.coalesce(1)
        lowest = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        large = links.join(F.broadcast(lowest) if small else lowest, links["b"] == lowest["of"], "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        lowest = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        handed = large.join(F.broadcast(lowest) if small else lowest, large["a"] == lowest["of"]).select(
            F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = handed.filter("a > b").distinct().checkpoint()
