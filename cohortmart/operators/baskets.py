"""Products bought together, and recommendations drawn from them."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.operators.joins import lookup_join
from cohortmart.operators.kpis import clean_orders

#: Products of one order that are paired at a time. Orders with more are cut into chunks, and pairs of chunks are dealt out.
CHUNK = 200
#: Similar products kept for each product, and orders by which chance evidence for a pair is tempered.
SIMILAR, TEMPER = 20, 25


def baskets(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(transaction_id, skus): the distinct products of every clean order, sorted."""
    clean = clean_orders(orders).filter(F.col("transaction_id").isNotNull()).select("transaction_id")
    return (lines.filter(F.col("product_sku").isNotNull()).join(clean, "transaction_id", "left_semi")
            .groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_sku")).alias("skus")))


def product_affinity(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every pair of products in one order: how many orders hold both, and how much more than chance would give.

    Each order is a sparse row of products; pairs come from its product with
    itself, added up before they are shuffled. A product paired with itself
    counts the orders that hold it. Nothing, paired with the first product of
    each order, counts all orders. So orders are read once.
    """
    sold = baskets(lines, orders)
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size("skus") - 1) / CHUNK)),
                         lambda i: F.slice("skus", (i * CHUNK + 1).cast("int"), F.lit(CHUNK)))
    with_nothing = lambda products: F.concat(F.array(F.lit(None).cast("string")), products)
    small = sold.filter(F.size("skus") <= CHUNK).select(with_nothing(F.col("skus")).alias("left"), F.col("skus").alias("right"))
    large = (sold.filter(F.size("skus") > CHUNK).select("transaction_id", chunks.alias("chunks"))
             .select("transaction_id", "chunks", F.posexplode("chunks").alias("i", "left"))
             .select("transaction_id", "i", "left", F.posexplode(F.slice("chunks", F.col("i") + 1, F.size("chunks"))).alias("j", "right"))
             .repartition("transaction_id", "i", "j")
             .select(F.when(F.col("i") + F.col("j") == 0, with_nothing(F.col("left"))).otherwise(F.col("left")).alias("left"), "right"))
    first = F.slice("right", 1, 1)
    partners = F.when(F.col("product_a").isNull(), first).otherwise(F.filter("right", lambda b: b >= F.col("product_a")))
    counts = (small.unionByName(large).select(F.explode("left").alias("product_a"), "right")
              .select("product_a", F.explode(partners).alias("product_b"))
              .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).checkpoint(eager=True))
    pairs = counts.filter(F.col("product_a") < F.col("product_b"))
    held = counts.filter(F.col("product_a") == F.col("product_b")).select(F.col("product_a").alias("sku"), F.col("orders_together").alias("orders"))
    total = counts.filter(F.col("product_a").isNull()).agg(F.sum("orders_together")).scalar()
    a, b, both = F.col("orders_a"), F.col("orders_b"), F.col("orders_together")
    return (pairs.join(held.select(F.col("sku").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(held.select(F.col("sku").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (both / a).alias("confidence_a_to_b"), (both / b).alias("confidence_b_to_a"),
                    (both * total / (a * b)).alias("lift")))


def product_recommendations(lines: DataFrame, orders: DataFrame, products: int = 10) -> DataFrame:
    """The `products` best products that each customer has not bought: customer_id, rank, product_sku, score.

    A product's score is its share of all orders, raised by its likeness to what
    the customer bought. Candidates are the products similar to theirs, and as
    many of the most popular ones as it takes to find enough new ones, so every
    customer gets a full list, or all products that are new to them.
    """
    sold = _customer_products(lines, orders)
    held = sold.groupBy("product_sku").agg(F.count("*").alias("orders"))
    # The catalogue is ranked in one place; it is no longer than the shop's list of products.
    catalogue = (held.select("product_sku", (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share"),
                             F.row_number().over(Window.orderBy(F.desc("orders"), "product_sku")).alias("place"))
                 .checkpoint(eager=True))
    place_of = catalogue.select("product_sku", "place")
    similar = similar_products(product_affinity(lines, orders))
    similar = (similar.join(place_of.toDF("of", "seed"), "of").join(place_of.toDF("similar", "alike"), "similar")
               .select("seed", "alike", "likeness").toPandas())
    ranked = catalogue.orderBy("place").toPandas()
    # From here on a product is its place in the catalogue, and each customer one row.
    bought = (lookup_join(sold.filter(F.col("customer_id").isNotNull()), place_of.withColumnRenamed("product_sku", "_sku"),
                          F.col("product_sku") == F.col("_sku"), "inner")
              .groupBy("customer_id").agg(F.collect_set("place").alias("own")))
    return bought.mapInPandas(_recommender(ranked, similar, products), "customer_id string, rank int, product_sku string, score double")


def _recommender(catalogue: pd.DataFrame, similar: pd.DataFrame, products: int):
    """A function from batches of (customer_id, own), the places of a customer's products, to their best new ones."""
    size = len(catalogue)
    skus, share = catalogue["product_sku"].to_numpy(object), catalogue["share"].to_numpy(float)
    by_sku = np.empty(size, int)
    by_sku[sorted(range(size), key=lambda i: skus[i].encode())] = np.arange(size)
    alike, likeness = np.zeros((size, SIMILAR), int), np.zeros((size, SIMILAR))
    column = similar.groupby("seed").cumcount().to_numpy()
    alike[similar["seed"] - 1, column] = similar["alike"] - 1
    likeness[similar["seed"] - 1, column] = similar["likeness"]

    def best(own: np.ndarray):
        popular = np.arange(min(len(own) + products, size))
        places, at = np.unique(np.concatenate([popular, alike[own].ravel()]), return_inverse=True)
        raised = np.bincount(at[len(popular):], likeness[own].ravel() / len(own), len(places))
        new = np.isin(places, own, invert=True)
        places, score = places[new], share[places[new]] * (1 + raised[new])
        order = np.lexsort((by_sku[places], -score))[:products]
        return places[order], score[order]

    def recommend(batches):
        for batch in batches:
            found = [best(np.asarray(own) - 1) for own in batch["own"]]
            counts = [len(places) for places, _ in found]
            if sum(counts):
                yield pd.DataFrame({
                    "customer_id": np.repeat(batch["customer_id"].to_numpy(object), counts),
                    "rank": np.concatenate([np.arange(1, n + 1) for n in counts]).astype("int32"),
                    "product_sku": skus[np.concatenate([places for places, _ in found])],
                    "score": np.concatenate([score for _, score in found])})

    return recommend


def _customer_products(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_id, product_sku) once for each clean order and product in it, the order without an id included."""
    clean = clean_orders(orders).select("transaction_id", "customer_id")
    named = lines.filter(F.col("product_sku").isNotNull()).select("transaction_id", "product_sku")
    without_id = F.col("transaction_id").isNull()
    keyed = named.join(clean, "transaction_id").distinct()
    rest = (named.filter(without_id).select("product_sku").distinct()
            .crossJoin(F.broadcast(clean.filter(without_id).select("customer_id"))))
    return keyed.select("customer_id", "product_sku").unionByName(rest)


def similar_products(affinity: DataFrame) -> DataFrame:
    """(of, similar, likeness): for each product the ones bought with it most above chance, seldom pairs tempered."""
    def side(of: str, similar: str) -> DataFrame:
        return affinity.select(F.col(of).alias("of"), F.col(similar).alias("similar"), _above_chance().alias("likeness"))

    both = side("product_a", "product_b").unionByName(side("product_b", "product_a")).filter(F.col("likeness") > 0)
    closest = Window.partitionBy("of").orderBy(F.desc("likeness"), "similar")
    return both.withColumn("_n", F.row_number().over(closest)).filter(F.col("_n") <= SIMILAR).drop("_n")


def _above_chance() -> Column:
    expected = F.col("orders_together") / F.col("lift")
    return (F.col("orders_together") - expected) / (expected + TEMPER)
