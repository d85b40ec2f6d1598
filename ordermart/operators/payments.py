"""Payment reports: payment mix by month, installment profile and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start
from ordermart.functions.numbers import exact_money, money_sum, pct, to_double


def payment_type_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type and purchase month: rows, orders, value and mean installments."""
    months = (orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", month_start("order_purchase_timestamp").alias("month_start")))
    per_order = (payments.join(months, "order_id", "inner")
                 .groupBy("payment_type", "month_start", "order_id").agg(
                     F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("value"),
                     F.sum("payment_installments").alias("_inst"),
                     F.count("payment_installments").alias("_inst_n")))
    agg = per_order.groupBy("payment_type", "month_start").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("value"), F.sum("_inst").alias("_inst"),
        F.sum("_inst_n").alias("_inst_n"))
    return agg.select("payment_type", "month_start", "payments", "orders",
                      to_double("value").alias("value"),
                      (F.col("_inst").cast("double") / F.col("_inst_n")).alias("avg_installments"))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit card payments by number of installments, with each count's share of value."""
    agg = (payments.where(F.col("payment_type") == "credit_card")
           .groupBy("payment_installments").agg(
               F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("value"),
               F.count("payment_value").alias("_valued")))
    total = F.sum("value").over(Window.partitionBy())
    return agg.select("payment_installments", "payments", to_double("value").alias("value"),
                      (to_double("value") / F.col("_valued")).alias("avg_value"),
                      pct("value", total).alias("value_share_pct"))


def payment_item_reconciliation(fact: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from item value plus freight by more than ``tolerance``."""
    paid, owed = exact_money("total_payment_value"), exact_money("total_order_value")
    diff = paid - owed
    one_missing = paid.isNull() != owed.isNull()
    kind = (F.when(paid.isNull(), F.lit("no_payment"))
            .when(owed.isNull(), F.lit("no_items"))
            .when(diff > 0, F.lit("overpaid"))
            .otherwise(F.lit("underpaid")))
    return fact.where(one_missing | (F.abs(diff) > F.lit(str(tolerance)).cast("decimal(10,2)"))
                      ).select("order_id", "order_status", "total_payment_value",
                               "total_order_value", to_double(diff).alias("difference"),
                               kind.alias("kind"))
