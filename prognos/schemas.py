"""Declared schemas of the source tables.

Every source is checked against its declaration when it is loaded, so a report
never runs on a column that silently changed type or vanished.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RESTAURANTS = _struct(
    ("id", T.LongType()), ("name", T.StringType()), ("company", T.StringType()),
    ("parent_restaurant", T.StringType()), ("city", T.StringType()),
    ("opened_on", T.DateType()), ("is_active", T.BooleanType()),
)

MONITORED_RESTAURANTS = _struct(("site_pos", T.IntegerType()), ("restaurant", T.StringType()))

SALES_DATA = _struct(
    ("gastronomic_day", T.DateType()), ("restaurant", T.StringType()), ("hour", T.IntegerType()),
    ("total_net", AMOUNT), ("total_gross", AMOUNT), ("guests", T.IntegerType()), ("loaded_at", TS),
)

# Read only by the product reports, so it is no part of a run's snapshot.
PRODUCT_SALES = _struct(
    ("gastronomic_day", T.DateType()), ("restaurant", T.StringType()), ("product_group", T.StringType()),
    ("supergroup", T.StringType()), ("quantity", T.IntegerType()), ("total_net", AMOUNT), ("loaded_at", TS),
)

PREDICTIONS = _struct(
    ("id", T.LongType()), ("date", T.DateType()), ("restaurant", T.StringType()),
    ("total_gross", AMOUNT), ("created_at", TS), ("percentage_difference", AMOUNT),
    ("company", T.StringType()), ("parent_restaurant", T.StringType()),
)

PREDICTIONS_BY_HOUR = _struct(
    ("id", T.LongType()), ("date", T.DateType()), ("hour", T.IntegerType()),
    ("restaurant", T.StringType()), ("total_gross", AMOUNT), ("created_at", TS),
)

SUPERGROUP_PREDICTIONS = _struct(
    ("id", T.LongType()), ("date", T.DateType()), ("restaurant", T.StringType()),
    ("supergroup", T.StringType()), ("total_gross", AMOUNT), ("created_at", TS),
)

PRODUCT_MIX_PREDICTIONS = _struct(
    ("id", T.LongType()), ("date", T.DateType()), ("restaurant", T.StringType()),
    ("product_group", T.StringType()), ("quantity", T.IntegerType()), ("created_at", TS),
)

TYPE_PREDICTIONS = _struct(
    ("id", T.LongType()), ("date", T.DateType()), ("restaurant", T.StringType()),
    ("sales_type", T.StringType()), ("total_gross", AMOUNT), ("created_at", TS),
)

USER_PREDICTIONS = _struct(
    ("id", T.LongType()), ("date", T.DateType()), ("restaurant", T.StringType()),
    ("total_gross", AMOUNT), ("comment", T.StringType()), ("created_at", TS),
    ("created_by", T.LongType()),
)

OPENING_HOURS = _struct(
    ("id", T.LongType()), ("restaurant_id", T.LongType()), ("day_of_week", T.IntegerType()),
    ("start_hour", T.IntegerType()), ("end_hour", T.IntegerType()),
    ("start_date", T.DateType()), ("end_date", T.DateType()),
)

# Source tables in the order a run stages them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "predictions": PREDICTIONS,
    "predictions_by_hour": PREDICTIONS_BY_HOUR,
    "supergroup_predictions": SUPERGROUP_PREDICTIONS,
    "product_mix_predictions": PRODUCT_MIX_PREDICTIONS,
    "type_predictions": TYPE_PREDICTIONS,
    "user_predictions": USER_PREDICTIONS,
    "sales_data": SALES_DATA,
    "opening_hours": OPENING_HOURS,
    "opening_hours_baseline": OPENING_HOURS,
    "restaurants": RESTAURANTS,
    "monitored_restaurants": MONITORED_RESTAURANTS,
}

# The five forecast feeds watched for freshness, in report column order:
# (feed name, source table).
FEEDS: tuple[tuple[str, str], ...] = (
    ("daily", "predictions"),
    ("hourly", "predictions_by_hour"),
    ("supergroup", "supergroup_predictions"),
    ("product_mix", "product_mix_predictions"),
    ("type", "type_predictions"),
)
