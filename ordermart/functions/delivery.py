"""Business rules of order delivery, as Column expressions over raw order columns.

"Delivered" means status exactly 'delivered' and a customer delivery time.  A NULL
status is not "other than delivered": with a delivery time it still gets a numbered
delay bucket, and with none the order is contradictory and dropped from the fact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between, whole_hours_between

STATUS = "order_status"
PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"

# Delay bucket labels; the numeric prefix makes them sort in business order.
NOT_DELIVERED = "not_delivered"
EARLY_7_PLUS = "1_early_7plus_days"
EARLY_1_TO_6 = "2_early_1to6_days"
ON_TIME = "3_on_time"
SLIGHTLY_LATE = "4_slightly_late_1to3_days"
LATE_4_TO_14 = "5_late_4to14_days"
VERY_LATE = "6_very_late_15plus_days"
DELAY_BUCKETS = (NOT_DELIVERED, EARLY_7_PLUS, EARLY_1_TO_6, ON_TIME, SLIGHTLY_LATE,
                 LATE_4_TO_14, VERY_LATE)


def is_delivered() -> Column:
    """Status exactly 'delivered' with a delivery time; NULL status gives NULL."""
    return (F.col(STATUS) == "delivered") & F.col(DELIVERED).isNotNull()


def is_contradictory() -> Column:
    """No delivery time while marked delivered or without any status (never NULL)."""
    return F.col(DELIVERED).isNull() & (F.col(STATUS).isNull() | (F.col(STATUS) == "delivered"))


def contradiction_reason() -> Column:
    return (F.when(F.col(STATUS).isNull(), F.lit("null_status_without_time"))
            .otherwise(F.lit("delivered_without_time")))


def delivery_minus_estimate_days() -> Column:
    return days_between(F.col(DELIVERED), F.col(ESTIMATE))


def is_late() -> Column:
    """1 when delivered on a date after the estimated date, else 0 (never NULL)."""
    late = is_delivered() & (F.to_date(F.col(DELIVERED)) > F.to_date(F.col(ESTIMATE)))
    return F.when(late, F.lit(1)).otherwise(F.lit(0)).cast("long")


def delay_bucket() -> Column:
    """Delivery delay bucket, first match wins.

    A delivered order with no estimate falls through to the last bucket.  The bucket is
    decided on the raw date difference, so a NULL status with a delivery time is bucketed
    even though its ``delay_days`` is NULL.
    """
    d = delivery_minus_estimate_days()
    not_delivered = (F.col(STATUS) != "delivered") | F.col(DELIVERED).isNull()
    return (F.when(not_delivered, F.lit(NOT_DELIVERED))
            .when(d <= -7, F.lit(EARLY_7_PLUS))
            .when(d < 0, F.lit(EARLY_1_TO_6))
            .when(d == 0, F.lit(ON_TIME))
            .when(d <= 3, F.lit(SLIGHTLY_LATE))
            .when(d <= 14, F.lit(LATE_4_TO_14))
            .otherwise(F.lit(VERY_LATE)))


def stage_hours(start: str, end: str) -> Column:
    """Whole hours of one lifecycle stage; NULL when an end is missing or it is not positive."""
    h = whole_hours_between(F.col(start), F.col(end))
    return F.when(h > 0, h)


def delivered_only(value: Column) -> Column:
    """``value`` for delivered orders, NULL otherwise."""
    return F.when(is_delivered(), value)
