"""Items that share users: the most similar others of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_similar(uses: DataFrame, item: str, user: str, most: int) -> DataFrame:
    """For each item up to ``most`` others by Jaccard similarity of their users, the smaller item first on ties.

    Returns ``item``, ``position`` (from 1), ``related``, ``n_shared`` and
    ``similarity``.  Items that share no user with another have no row; rows
    with NULL in either column are left out.

    Users of exactly the same items are counted together before items are
    paired, so the pairs grow with the different tastes, not with the users.
    An item that nearly all users have adds one pair per taste and other item.
    """
    known = uses.select(F.col(item).alias("item"), F.col(user).alias("user")).dropna().distinct()
    sizes = known.groupBy("item").agg(F.count("*").alias("n_users"))
    tastes = known.groupBy("user").agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 1)
    tastes = tastes.groupBy("items").agg(F.count("*").alias("n"))
    # the second item of a pair is taken from the rest of the list, so each pair is counted in one direction only
    firsts = tastes.select("n", F.posexplode("items").alias("at", "item"), "items")
    pairs = firsts.select("item", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("related"), "n")
    pairs = pairs.groupBy("item", "related").agg(F.sum("n").alias("n_shared"))
    pairs = pairs.join(sizes, "item").join(sizes.select(F.col("item").alias("related"), F.col("n_users").alias("n_related")), "related")
    pairs = pairs.withColumn("n_either", F.col("n_users") + F.col("n_related") - F.col("n_shared"))
    both = F.array(F.struct("item", "related"), F.struct(F.col("related").alias("item"), F.col("item").alias("related")))
    pairs = pairs.select(F.explode(both).alias("pair"), "n_shared", "n_either").select("pair.*", "n_shared", "n_either")
    # 26 decimal places tell apart any two fractions of up to ten trillion users
    exact = F.col("n_shared").cast("decimal(38,26)") / F.col("n_either").cast("decimal(12,0)")
    order = Window.partitionBy("item").orderBy(F.desc("exact"), "related")
    ranked = pairs.withColumn("exact", exact).withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return ranked.select("item", "position", "related", "n_shared", (F.col("n_shared") / F.col("n_either")).alias("similarity"))
