"""Sales reports that need the wide export, the order table, or both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import stored_price
from orderloom.functions.text import fold, strip_ws
from orderloom.plans import reports
from orderloom.schema import KEY
from orderloom.sources.tables import read_table


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export, each row once."""
    return read_table(spark, tables_dir, "export_rows").dropDuplicates(["row_id"])


def export_date(text: Column) -> Column:
    """The date of a text like 3/14/2024, or null if it isn't one."""
    part = [F.regexp_extract(text, r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", k) for k in (1, 2, 3)]
    iso = F.concat_ws("-", part[2], F.lpad(part[0], 2, "0"), F.lpad(part[1], 2, "0"))
    return F.when(part[2] != "", iso.try_cast("date"))


def sales_mart(export: DataFrame) -> DataFrame:
    """Orders, customers, quantity, sales and profit by month, market area and category, with all subtotals.

    One pass makes all levels; each sum adds up to that of the next level.
    """
    rows = export.select(
        F.trunc(export_date(F.col("order_date")), "month").alias("month"), strip_ws(F.col("market_area")).alias("market_area"), strip_ws(F.col("category")).alias("category"),
        "order_id", "customer_id", "quantity", stored_price(F.col("sales")).alias("sales"), stored_price(F.col("profit")).alias("profit"),
    )
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "category", 1, "market_area", 3, "month", 7, "all")]), F.grouping_id().cast("int"))
    totals = rows.rollup("month", "market_area", "category").agg(
        level.alias("level"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum("sales").cast("decimal(22,4)").alias("sales"),
        F.sum("profit").cast("decimal(22,4)").alias("profit"),
    )
    return totals.select("level", "month", "market_area", "category", "orders", "customers", "quantity", "sales", "profit")


def monthly_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly sales mart of the whole export."""
    return sales_mart(export_rows(spark, tables_dir))


def retention(export: DataFrame) -> DataFrame:
    """How many customers of each month's cohort order in each later month, and for how much.

    A customer belongs to the month of their first order. Rows without a
    customer or a readable date are left out. Each customer's rows are summed by
    month first, so a customer with very many orders is no large group.
    """
    rows = export.select("customer_id", F.trunc(export_date(F.col("order_date")), "month").alias("month"), stored_price(F.col("sales")).alias("sales"))
    months = rows.where("customer_id is not null and month is not null").groupBy("customer_id", "month").agg(F.sum("sales").alias("sales"))
    placed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = placed.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("customers"), F.sum("sales").cast("decimal(22,4)").alias("sales"))
    # All of a cohort order in its own month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select("cohort_month", "months_later", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"), "sales")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention of all customers of the export."""
    return retention(export_rows(spark, tables_dir))


def revenue_by_customer(table: DataFrame, export: DataFrame) -> DataFrame:
    """What each customer's orders are worth; orders that the export can't place come under null.

    Both sides have one row for each order before they are joined, so repeated
    export rows multiply nothing and no order makes a large join key.
    """
    known = export.where("order_id is not null and customer_id is not null")
    customers = known.groupBy(strip_ws(F.col("order_id")).alias("order_id")).agg(F.min_by("customer_id", "row_id").alias("customer_id"))
    orders = table.groupBy("order_id").agg(
        F.count("*").alias("order_lines"), F.count_if(F.col("order_tier") == "HIGH").alias("high_lines"), F.sum("total_amount").alias("total_amount")
    )
    sums = [F.sum(name).alias(name) for name in ("order_lines", "high_lines")]
    return orders.join(customers, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), *sums, F.sum("total_amount").cast("decimal(24,2)").alias("total_amount")
    )


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders in the order table after the feed's load."""
    return revenue_by_customer(reports.table_after_load(spark, tables_dir), read_table(spark, tables_dir, "export_rows"))


def sub_category_pairs(table: DataFrame) -> DataFrame:
    """How often two sub-categories are in one order, and how much more often than chance.

    An order's basket holds each folded sub-category once, however many lines
    it has. Equal baskets are counted before their pairs are listed.
    """
    baskets = table.groupBy("order_id").agg(F.array_sort(F.collect_set(fold(F.col("sub_category")))).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("n")).checkpoint()
    each = baskets.select(F.explode("basket").alias("one"), "n").groupBy("one").agg(F.sum("n").alias("n"))
    later = F.expr("flatten(transform(basket, (a, i) -> transform(slice(basket, i + 2, size(basket)), b -> struct(a, b))))")
    pairs = baskets.select(F.explode(later).alias("pair"), "n").groupBy("pair.a", "pair.b").agg(F.sum("n").alias("orders_both"))
    named = pairs.join(each.toDF("a", "orders_a"), "a").join(each.toDF("b", "orders_b"), "b")
    total = baskets.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return named.select(F.col("a").alias("sub_category_a"), F.col("b").alias("sub_category_b"), "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sub-categories in the orders of the table after the feed's load."""
    return sub_category_pairs(reports.table_after_load(spark, tables_dir))


def reconcile(export: DataFrame, table: DataFrame) -> DataFrame:
    """Compare the order table with the export it was loaded from, key by key.

    ``difference`` is what the table has more than the export's sales: less than
    zero where only the last of several lines was kept, more where a line total
    was taken for a price. Nothing is mended.
    """
    key = [F.coalesce(strip_ws(F.col(name)), F.lit("")).alias(name) for name in KEY]
    lines = export.dropDuplicates(["row_id"]).select(*key, stored_price(F.col("sales")).alias("sales")).groupBy(*KEY)
    sums = lines.agg(F.count("*").alias("export_lines"), F.sum("sales").cast("decimal(22,4)").alias("export_sales"))
    stored = table.select(*KEY, F.col("total_amount").alias("stored_total"))
    difference = (F.col("stored_total") - F.col("export_sales")).cast("decimal(23,4)")
    return sums.join(stored, KEY, "left").select(*KEY, "export_lines", "export_sales", "stored_total", difference.alias("difference"))
