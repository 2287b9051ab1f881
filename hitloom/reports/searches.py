"""Search term rankings and similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.urls import search_term
from hitloom.operators.joins import lookup_join, salted_lookup_join, tiled_join
from hitloom.operators.ranking import top_n_per_group, with_rank
from hitloom.sources.scratch import checkpoint_dataframe, materialize


def term_leaderboard(requests: DataFrame) -> DataFrame:
    """Rank search terms, with the distinct IP count and mean price of each.

    Requests without a parseable term are grouped under a null ``term``.
    """
    term_stats = requests.groupBy(search_term(F.col("origin")).alias("term")).agg(
        F.count("*").alias("count"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.avg("price").alias("mean_price"),
    )
    return with_rank(checkpoint_dataframe(term_stats)).drop("share")


def related_terms(requests: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most similar terms for each term, based on shared clients.

    ``similarity`` is the Jaccard index of the two terms' client sets. A pair must share at least
    two clients, so the self-join can skip each term's top client (the one with the most distinct
    terms, such as a gateway) without missing any pair. That client is then checked separately for
    each candidate pair.
    """
    request_terms = requests.select(search_term(F.col("origin")).alias("term"), "ip")
    term_ips = materialize(request_terms.filter(F.col("term") != "").distinct())
    terms_per_ip = term_ips.groupBy("ip").agg(F.count("*").alias("breadth"))
    term_stats = materialize(
        salted_lookup_join(term_ips, terms_per_ip, ["ip"], "term")
        .groupBy("term")
        .agg(
            F.max(F.struct("breadth", "ip")).alias("busiest"),
            F.count("*").alias("clients"),
        )
    )

    pruned = lookup_join(term_ips, term_stats, ["term"], "ip").filter(
        F.col("ip") != F.col("busiest.ip")
    )
    pruned = materialize(
        pruned.select("ip", F.struct("busiest", "term", "clients").alias("a"))
    )
    cooccurrences = tiled_join(pruned, pruned.toDF("ip", "b"), ["ip"]).filter(
        F.col("a") < F.col("b")
    )

    # Of the two terms' top clients, only the lower-ranked one (a's) can be in both client sets.
    shares_top_client = (F.col("term") == F.col("b.term")) & (
        F.col("ip") == F.col("a.busiest.ip")
    )
    shared_count = F.col("count") + F.isnotnull("ip").cast("int")
    pairs = (
        cooccurrences.groupBy("a", "b")
        .count()
        .join(term_ips, shares_top_client, "left")
        .filter(shared_count >= 2)
    )
    both_directions = F.array(F.array("a.term", "b.term"), F.array("b.term", "a.term"))
    similarities = pairs.withColumn("terms", F.explode(both_directions)).select(
        F.col("terms")[0].alias("term"),
        F.col("terms")[1].alias("related_term"),
        shared_count.alias("shared_clients"),
        (shared_count / (F.col("a.clients") + F.col("b.clients") - shared_count)).alias(
            "similarity"
        ),
    )
    top_related = top_n_per_group(
        similarities, ["term"], [F.desc("similarity"), "related_term"], top_n
    )
    return top_related.select(
        "term", "position", "related_term", "shared_clients", "similarity"
    )
