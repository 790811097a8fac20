"""What customers owe: payments matched to the orders they pay for, and debts beyond the credit limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from relsnap.functions.text import match_key
from relsnap.operators.current import current_orders
from relsnap.operators.periods import fold_states, state_on, timelines
from relsnap.operators.running import sum_before
from relsnap.plans.customers import CANCELLED, order_values
from relsnap.plans.sales import REVENUE
from relsnap.session import cut_lineage
from relsnap.sources.tables import read_table


def billed_orders(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """order_number, customer_number, order_date and total of every order that isn't cancelled; 0 without lines."""
    current = current_orders(order_headers, "order_date", "status", "customer_number").where(match_key("status") != CANCELLED)
    return current.join(order_values(orderdetails), "order_number", "left").select(
        "order_number", "customer_number", "order_date", F.coalesce("value", F.lit(0)).cast(REVENUE).alias("total"))


def payment_allocation(order_headers: DataFrame, orderdetails: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid and open amount of every order, when each customer's money pays its oldest orders first.

    Payments don't name an order, so only their sum matters. An order takes the part of that sum that
    lies between what the older orders take and what they and it take together.
    """
    orders = cut_lineage(billed_orders(order_headers, orderdetails).withColumn("_due", F.greatest("total", F.lit(0)).cast(REVENUE)))
    ahead = sum_before(orders, "customer_number", ["order_date", "order_number"], F.trunc("order_date", "month"), "_due", "_ahead")
    money = payments.groupBy("customer_number").agg(F.sum("amount").alias("_money"))
    left = F.coalesce("_money", F.lit(0)) - F.col("_ahead")
    paid = F.greatest(F.least("_due", left), F.lit(0)).cast(REVENUE)
    return ahead.join(money, "customer_number", "left").select(
        "order_number", "customer_number", "order_date", "total", paid.alias("paid"), (F.col("total") - paid).cast(REVENUE).alias("open"))


def credit_exposure_history(order_headers: DataFrame, orderdetails: DataFrame, payments: DataFrame, customer_extracts: DataFrame) -> DataFrame:
    """The longest periods of days in which each customer owed more than the credit limit it had then.

    Debt and limit only change on days with an order, a payment or a new customer record, so those days are enough: what
    holds on one of them holds until the next.
    """
    states = fold_states(customer_extracts, "customer_number", "extracted_at").select("customer_number", "valid_from", "credit_limit")
    changes = billed_orders(order_headers, orderdetails).select("customer_number", F.col("order_date").alias("day"), F.col("total").alias("amount")).unionByName(
        payments.select("customer_number", F.col("payment_date").alias("day"), (-F.col("amount")).cast(REVENUE).alias("amount"))).unionByName(
        states.select("customer_number", F.to_date("valid_from").alias("day"), F.lit(0).cast(REVENUE).alias("amount")))
    days = cut_lineage(changes.groupBy("customer_number", "day").agg(F.sum("amount").cast(REVENUE).alias("amount")))
    owed = sum_before(days, "customer_number", ["day"], F.trunc("day", "month"), "amount", "_before")
    limit = state_on(F.col("timeline"), F.col("day"))["credit_limit"]
    measured = owed.join(timelines(states, "customer_number", "credit_limit"), "customer_number").select(
        "customer_number", "day", (F.col("_before") + F.col("amount") - limit).cast(REVENUE).alias("excess"))

    in_order = Window.partitionBy("customer_number").orderBy("day")
    over = measured.withColumns({"over": F.coalesce(F.col("excess") > 0, F.lit(False)), "next": F.lead("day").over(in_order)})
    turns = over.withColumn("turn", (F.col("over") != F.lag("over", 1, False).over(in_order)).cast("int"))
    return turns.withColumn("period", F.sum("turn").over(in_order)).where("over").groupBy("customer_number", "period").agg(
        F.min("day").alias("from_day"), F.date_sub(F.max_by("next", "day"), 1).alias("to_day"), F.max("excess").alias("peak_excess")).drop("period")


def credit_exposure_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_exposure_history(*(read_table(spark, folder, name) for name in ("order_headers", "orderdetails", "payments", "customer_extracts")))


def payment_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_allocation(*(read_table(spark, folder, name) for name in ("order_headers", "orderdetails", "payments")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

PAYMENT_ALLOCATION_SQL = """
WITH o AS (SELECT DISTINCT order_number, customer_number, order_date, status FROM order_headers
           QUALIFY rank() OVER (PARTITION BY order_number ORDER BY extracted_at DESC) = 1),
v AS (SELECT order_number, sum(quantity_ordered * price_each) AS total FROM orderdetails GROUP BY 1),
b AS (SELECT o.order_number, customer_number, order_date, CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS total
      FROM o LEFT JOIN v ON o.order_number = v.order_number WHERE lower(rtrim(status, ' ')) <> 'cancelled'),
m AS (SELECT customer_number, greatest(sum(amount), 0) AS money FROM payments GROUP BY 1),
r AS (SELECT b.*, coalesce(money, 0) AS money,
             sum(greatest(total, 0)) OVER (PARTITION BY b.customer_number ORDER BY order_date, order_number) AS due
      FROM b LEFT JOIN m ON b.customer_number = m.customer_number),
p AS (SELECT *, CASE WHEN due <= money THEN greatest(total, 0) ELSE greatest(greatest(total, 0) - (due - money), 0) END AS paid FROM r)
SELECT order_number, customer_number, order_date, total, CAST(paid AS DECIMAL(38,2)) AS paid, CAST(total - paid AS DECIMAL(38,2)) AS open
FROM p
"""
