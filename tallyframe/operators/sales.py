"""Pricing sale lines against a product catalogue.

Titles match products exactly, and a null product matches a null title (null-safe
equality). A title listed twice charges the line once per listing. The catalogue is a
short lookup list, so it is broadcast when its size check passes: then a product that takes a
large share of all lines causes no skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.periods import month_code
from tallyframe.runtime import broadcast_if_small

# Largest catalogue broadcast to every task; a bigger one is joined with a shuffle.
CATALOGUE_BROADCAST_ROWS = 2_000_000


def _catalogue(catalogue: DataFrame) -> DataFrame:
    return broadcast_if_small(catalogue.select("title", "price"), CATALOGUE_BROADCAST_ROWS)


def purchases_priced(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each sale line with every catalogue entry of its title, and the line amount."""
    cat = _catalogue(catalogue).alias("c")
    p = purchases.alias("p")
    joined = p.join(cat, F.col("p.product").eqNullSafe(F.col("c.title")), "inner")
    amount = F.col("c.price") * F.col("p.quantity")
    return joined.select(
        F.col("p.dataset").alias("dataset"),
        F.col("p.sale_id").alias("sale_id"),
        F.col("p.product").alias("product"),
        F.col("p.quantity").alias("quantity"),
        F.col("c.price").alias("price"),
        amount.alias("amount"),
        (F.col("c.price").isNull() | F.col("p.quantity").isNull()).alias("incomplete"),
    )


def purchases_unmatched(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sale lines whose product matches no catalogue title."""
    cat = _catalogue(catalogue).select("title").alias("c")
    p = purchases.alias("p")
    return p.join(cat, F.col("p.product").eqNullSafe(F.col("c.title")), "left_anti").select(
        "dataset", "sale_id", "sale_date", "product", "quantity"
    )


def sales_total(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum of price x quantity per case; incomplete pairs add nothing; no pair gives 0.00."""
    cat = _catalogue(catalogue).alias("c")
    p = purchases.select("dataset", "product", "quantity").alias("p")
    joined = p.join(cat, F.col("p.product").eqNullSafe(F.col("c.title")), "left")
    total = F.coalesce(F.sum(F.col("c.price") * F.col("p.quantity")), F.lit(0))
    return joined.groupBy(F.col("p.dataset").alias("dataset")).agg(
        total.cast("decimal(38,2)").alias("total")
    )


def sales_by_product(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per product: sale lines, quantity, catalogue listings and priced value.

    The catalogue is first reduced to one row per title (listings and summed price), so the
    join is one-to-one: a line's value is its quantity times the sum of its title's prices,
    the same as charging it once per listing. Products without a listing have 0 listings
    and value 0.00; a null product is its own row.
    """
    titles = catalogue.groupBy("title").agg(
        F.count(F.lit(1)).alias("_listings"), F.sum("price").alias("_price_sum")
    )
    cat = broadcast_if_small(titles, CATALOGUE_BROADCAST_ROWS).alias("c")
    p = purchases.select("product", "quantity").alias("p")
    joined = p.join(cat, F.col("p.product").eqNullSafe(F.col("c.title")), "left")
    return joined.groupBy(F.col("p.product").alias("product")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("p.quantity").cast("long").alias("quantity"),
        F.coalesce(F.max("c._listings"), F.lit(0)).cast("long").alias("listings"),
        F.coalesce(F.sum(F.col("p.quantity") * F.col("c._price_sum")), F.lit(0)).cast("decimal(38,2)").alias("value"),
    )


#: Products of one sale that meet all its others in one task; larger sales are cut into such blocks.
SALE_BLOCK = 500


def bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products bought in the same sale: sales with both and with each, and their lift.

    Lines with a product and a positive quantity count, and a product counts once per sale. The
    lift is how much more often the two meet than if they were bought independently. A sale with
    very many products is cut into blocks, each of which meets all its products in a task of its own.
    """
    sale = ["dataset", "sale_id"]
    baskets = purchases.where("product is not null and quantity > 0").select(*sale, "product").distinct()
    sizes = baskets.groupBy(*sale).agg(F.ceil(F.count(F.lit(1)) / SALE_BLOCK).alias("_blocks"))
    sold = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_sales"))
    cut = baskets.join(sizes, sale)
    left = cut.select(*sale, F.pmod(F.xxhash64("product"), "_blocks").alias("_block"), F.col("product").alias("product_a"))
    right = cut.select(*sale, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"), F.col("product").alias("product_b"))
    pairs = left.join(right, [*sale, "_block"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product").alias(f"product_{side}"), F.col("_sales").alias(f"sales_{side}")), f"product_{side}")
    total = sizes.agg(F.count(F.lit(1))).scalar()
    lift = F.col("together").cast("double") * total / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return pairs.select("product_a", "product_b", "together", "sales_a", "sales_b", lift.alias("lift"))


def sale_month(text: Column) -> Column:
    """Month code of a date written as dd/mm/yy (of this century) or yyyy-mm-dd; null for anything else."""
    short = F.when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{2}\\z"), F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2)))
    written = F.coalesce(short, F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), text))
    return month_code(written.try_cast("date"))


def sales_by_month(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Amounts sold and returned per calendar month and product type; lines without a real date have month null."""
    cat = broadcast_if_small(catalogue.select("title", "type", "price"), CATALOGUE_BROADCAST_ROWS)
    priced = purchases.join(cat, purchases["product"].eqNullSafe(cat["title"])).withColumn("amount", F.col("price") * F.col("quantity"))

    def total(which: Column, sign: int) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount") * sign)), F.lit(0)).cast("decimal(38,2)")

    dated = priced.where("amount is not null").groupBy(sale_month(F.col("sale_date")).alias("month"), "type")
    return dated.agg(total(F.col("quantity") > 0, 1).alias("sold"), total(F.col("quantity") < 0, -1).alias("returned"))


#: Catalogue titles that a product is compared with in one row.
TITLE_BLOCK = 500


def title_repairs(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The nearest catalogue title for each product sold under an unknown name, with the sales at stake.

    The distance is the least number of characters to insert, delete or replace; of equally near
    titles the first in code point order is suggested. Lines are first reduced to one row per
    unknown product. Each of these meets the titles in blocks, so that a large catalogue is
    spread over tasks too. Without any title, suggestion and distance are null.
    """
    unknown = purchases_unmatched(purchases, catalogue).where("product is not null").groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")
    )
    titles = catalogue.where("title is not null").select("title").distinct()
    blocks = F.greatest(F.ceil(titles.agg(F.count(F.lit(1))).scalar() / TITLE_BLOCK), F.lit(1))
    listed = titles.groupBy(F.pmod(F.xxhash64("title"), blocks).alias("_block")).agg(F.collect_list("title").alias("_titles"))
    near = F.array_min(F.transform("_titles", lambda t: F.struct(F.levenshtein("product", t).alias("distance"), t.alias("title"))))
    met = unknown.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).join(listed, "_block", "left")
    best = met.groupBy("product", "lines", "quantity").agg(F.min(near).alias("_best"))
    return best.select("product", F.col("_best.title").alias("suggestion"), F.col("_best.distance").alias("distance"), "lines", "quantity")
