"""Sales organisation reports: representatives, offices and reporting trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relsnap.operators.hierarchy import place_in_tree, subtree_totals
from relsnap.plans.sales import REVENUE, SALES_FACT_SQL, sales_fact_from
from relsnap.sources.tables import read_table


def sales_rep_performance(fact: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Revenue, customers and orders per sales representative.

    A customer's representative is the greatest non-null number among its
    rows.  Lines are first reduced to (customer, order) pairs, then joined
    to the representatives, so the join moves one row per order.
    """
    reps = customers.groupBy("customer_number").agg(
        F.max("sales_rep_employee_number").alias("employee_number"))
    per_order = (fact.where(F.col("_customer_found"))
                 .groupBy("customer_number", "order_number")
                 .agg(F.sum("amount").alias("_rev")))
    # Each (customer, order) row is one order, and every order one customer,
    # so plain counts over staged groups give the distinct counts.
    per_customer = per_order.join(reps, "customer_number", "left").groupBy(
        "employee_number", "customer_number").agg(
        F.sum("_rev").alias("_rev"), F.count(F.lit(1)).alias("_orders"))
    per_rep = per_customer.groupBy("employee_number").agg(
        F.count("customer_number").alias("customers"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_rev").cast(REVENUE).alias("revenue"),
    )
    names = employees.groupBy("employee_number").agg(
        F.min("last_name").alias("last_name"), F.min("office_code").alias("office_code"))
    return per_rep.join(names, "employee_number", "left").select(
        "employee_number", "last_name", "office_code", "customers", "orders", "revenue")


def office_territory_sales(reps: DataFrame, offices: DataFrame) -> DataFrame:
    """Revenue per sales office, through the representatives' office codes.

    The representative's code loses its trailing spaces; leading spaces
    still count.  Revenue with no known office forms one NULL row.
    """
    o = offices.select(F.col("office_code").alias("_oc"), "city", "territory")
    joined = reps.join(o, F.rtrim(reps["office_code"]) == o["_oc"], "left")
    return joined.groupBy(F.col("_oc").alias("office_code")).agg(
        F.min("city").alias("city"), F.min("territory").alias("territory"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def manager_rollup(reps: DataFrame, employees: DataFrame) -> DataFrame:
    own = reps.where(F.col("employee_number").isNotNull()).select("employee_number", "revenue")
    t = subtree_totals(employees, "employee_number", "reports_to", own, "revenue")
    return t.select("employee_number", F.col("own").cast(REVENUE).alias("own_revenue"),
                    F.col("subtree").cast(REVENUE).alias("subtree_revenue"),
                    F.col("team_size").cast("bigint").alias("team_size"))


# ---------------------------------------------------------------------------
# Jobs


def sales_rep_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rep_performance(sales_fact_from(spark, folder, keep_flags=True),
                                 read_table(spark, folder, "customers"),
                                 read_table(spark, folder, "employees"))


def office_territory_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return office_territory_sales(sales_rep_performance_job(spark, folder),
                                  read_table(spark, folder, "offices"))


def org_hierarchy_job(spark: SparkSession, folder: str) -> DataFrame:
    return place_in_tree(read_table(spark, folder, "employees"), "employee_number", "reports_to")


def manager_rollup_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return manager_rollup(sales_rep_performance_job(spark, folder),
                          read_table(spark, folder, "employees"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

SALES_REP_PERFORMANCE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
r AS (SELECT customer_number, max(sales_rep_employee_number) AS employee_number
      FROM customers GROUP BY 1),
e AS (SELECT employee_number, min(last_name) AS last_name, min(office_code) AS office_code
      FROM employees GROUP BY 1),
p AS (SELECT r.employee_number, count(DISTINCT f.customer_number) AS customers,
             count(DISTINCT f.order_number) AS orders,
             CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue
      FROM fact f LEFT JOIN r ON f.customer_number = r.customer_number
      WHERE f.customer_found GROUP BY 1)
SELECT p.employee_number, e.last_name, e.office_code, customers, orders, revenue
FROM p LEFT JOIN e ON p.employee_number = e.employee_number
"""

OFFICE_TERRITORY_SALES_SQL = f"""
WITH reps AS ({SALES_REP_PERFORMANCE_SQL})
SELECT o.office_code, min(o.city) AS city, min(o.territory) AS territory,
       CAST(sum(reps.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(reps.orders) AS BIGINT) AS orders
FROM reps LEFT JOIN offices o ON rtrim(reps.office_code, ' ') = o.office_code
GROUP BY o.office_code
"""
