"""Ready-made results over a folder of Parquet tables.

The folder holds ``purchases`` (order lines as landed from the order files),
``catalog`` (product catalog rows) and ``order_messages`` (records of the
order topic, with Kafka's columns), each as ``<name>.parquet``.  Every function
takes ``(spark, folder)`` and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import dates as D
from marketlens.functions.codecs import encode_activity_value
from marketlens.operators import activity as ACT
from marketlens.operators import catalog as CAT
from marketlens.operators import categories as CGR
from marketlens.operators import cleaning as CLEAN
from marketlens.operators import customers as CUS
from marketlens.operators import forecast as AHEAD
from marketlens.operators import life_cycles as LIFE
from marketlens.operators import locations as LOC
from marketlens.operators import price_range as RANGE
from marketlens.operators import pricing as PR
from marketlens.operators import quality as QA
from marketlens.operators import recent as REC
from marketlens.operators import recommend as RECOMMEND
from marketlens.operators import sales as SAL
from marketlens.operators import reconcile as RC
from marketlens.plans import report as REP
from marketlens.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from marketlens.session import run_folder
from marketlens.sources.files import write_table


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/purchases.parquet")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/catalog.parquet")


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/order_messages.parquet")


def _both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return purchases(spark, folder), catalog(spark, folder)


# --- catalog and join ---------------------------------------------------------

def rename_product_key(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.rename_product_key(catalog(spark, folder)).select(
        "brandname", "categoryname", "product_id", "productname"
    )


def catalog_orders(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.catalog_orders(*_both(spark, folder))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.orphan_orders(*_both(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.unsold_products(*_both(spark, folder))


def duplicate_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.duplicate_catalog_ids(catalog(spark, folder))


def near_match_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.near_match_product_ids(*_both(spark, folder))


# --- sales ----------------------------------------------------------------------

def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    return SAL.classify_status(purchases(spark, folder))


def gross_sales(spark: SparkSession, folder: str) -> DataFrame:
    return SAL.gross_sales(*_both(spark, folder))


def net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return SAL.net_sales(*_both(spark, folder))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return SAL.sales_totals(*_both(spark, folder))


def seller_location_activity(spark: SparkSession, folder: str) -> DataFrame:
    return SAL.seller_location_activity(purchases(spark, folder))


def product_reversal_rate(spark: SparkSession, folder: str) -> DataFrame:
    return SAL.product_reversal_rate(*_both(spark, folder))


def monthly_category_brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    return CGR.monthly_category_brand_sales(*_both(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return CUS.customer_cohorts(purchases(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return CUS.bought_together(purchases(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return RECOMMEND.recommend_products(purchases(spark, folder))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order table, written beside a quarantine of the unusable rows."""
    target = run_folder(spark, "clean-orders")
    return CLEAN.write_clean_orders(*_both(spark, folder), f"{target}/orders", f"{target}/quarantine")


def forecast_product_demand(spark: SparkSession, folder: str, first_day: date = date(2024, 12, 3), days: int = 28) -> DataFrame:
    """The stored forecast; its error on days whose sales are known is written beside it."""
    target, orders = run_folder(spark, "demand-forecast"), purchases(spark, folder)
    AHEAD.forecast_product_demand(orders, first_day, days).write.parquet(f"{target}/forecast")
    forecast = spark.read.parquet(f"{target}/forecast")
    AHEAD.forecast_errors(forecast, orders).write.json(f"{target}/errors")
    return forecast


def order_life_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return LIFE.order_life_cycles(purchases(spark, folder))


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price quantiles, from daily summaries stored first."""
    stored = run_folder(spark, "daily-prices")
    RANGE.daily_price_summaries(purchases(spark, folder)).write.parquet(stored)
    return RANGE.price_quantiles(spark.read.parquet(stored), F.trunc("day", "month"))


# --- recent sales ------------------------------------------------------------------

def last_selling_day(spark: SparkSession, folder: str) -> DataFrame:
    return REC.last_selling_day(*_both(spark, folder))


def lookback_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return REC.lookback_cutoff(*_both(spark, folder))


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return REC.recent_orders(*_both(spark, folder))


def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return REC.daily_order_counts(*_both(spark, folder))


def avg_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return REC.avg_daily_sales(*_both(spark, folder))


def avg_daily_sales_by_lookback(spark: SparkSession, folder: str, lookback_days: int = 365) -> DataFrame:
    return REC.avg_daily_sales(*_both(spark, folder), lookback_days=lookback_days)


# --- locations ----------------------------------------------------------------------

def location_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return LOC.location_order_counts(*_both(spark, folder))


def rank_locations(spark: SparkSession, folder: str) -> DataFrame:
    return LOC.rank_locations(LOC.location_order_counts(*_both(spark, folder)))


def top_selling_location(spark: SparkSession, folder: str) -> DataFrame:
    return LOC.top_selling_location(*_both(spark, folder))


def approx_top_selling_location(spark: SparkSession, folder: str) -> DataFrame:
    return LOC.approx_top_selling_location(*_both(spark, folder))


# --- report and prices ---------------------------------------------------------------

def product_report(spark: SparkSession, folder: str) -> DataFrame:
    return REP.product_report(*_both(spark, folder))


def product_report_dedup_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return REP.product_report(*_both(spark, folder), dedup_catalog=True)


def next_order_price(spark: SparkSession, folder: str) -> DataFrame:
    return PR.next_order_price(*_both(spark, folder))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return PR.price_changes(*_both(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return PR.product_price_history(*_both(spark, folder))


# --- date readers --------------------------------------------------------------------

def parse_order_time(spark: SparkSession, folder: str) -> DataFrame:
    return purchases(spark, folder).select("order_date", D.parse_order_time("order_date").alias("order_ts"))


def order_day(spark: SparkSession, folder: str) -> DataFrame:
    return purchases(spark, folder).select("order_date", D.order_day("order_date").alias("day"))


def event_time_millis(spark: SparkSession, folder: str) -> DataFrame:
    return purchases(spark, folder).select("order_date", D.event_time_millis("order_date").alias("event_time_ms"))


def window_end_millis(spark: SparkSession, folder: str) -> DataFrame:
    ms = event_time_millis(spark, folder)
    return ms.select("event_time_ms", D.window_end_millis("event_time_ms").alias("window_end_ms"))


def project_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ACT.project_orders(purchases(spark, folder))


# --- audits --------------------------------------------------------------------------

def status_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return QA.status_vocabulary(purchases(spark, folder))


def order_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    return QA.order_date_formats(purchases(spark, folder))


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return QA.repeated_order_lines(purchases(spark, folder))


def repeated_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return QA.repeated_order_messages(order_messages(spark, folder))


def location_variants(spark: SparkSession, folder: str) -> DataFrame:
    return QA.location_variants(purchases(spark, folder))


# --- topic, bounded -------------------------------------------------------------------

def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded orders; the records set aside are written to a quarantine
    folder under the shared checkpoint folder."""
    records = order_messages(spark, folder)
    ACT.write_quarantine(records, run_folder(spark, "quarantine"))
    return ACT.decode_orders(records)


def validate_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: written with the raw values, returned without them."""
    written = ACT.write_quarantine(order_messages(spark, folder), run_folder(spark, "quarantine"))
    return written.select("partition", "offset", "reason")


def activity_backfill(spark: SparkSession, folder: str) -> DataFrame:
    events = ACT.order_events(order_messages(spark, folder), strict=False)
    return ACT.location_activity(events, watermark_delay=None)


def approx_activity_backfill(spark: SparkSession, folder: str) -> DataFrame:
    events = ACT.order_events(order_messages(spark, folder), strict=False)
    return ACT.location_activity(events, watermark_delay=None, approx_rsd=ACT.DEFAULT_RSD)


def encode_activity(spark: SparkSession, folder: str) -> DataFrame:
    rows = activity_backfill(spark, folder)
    return rows.select("location", "date", encode_activity_value().alias("value"))


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ACT.late_message_audit(order_messages(spark, folder))


def late_rows_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return ACT.late_rows_by_window(order_messages(spark, folder))


def reconcile_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """The product report written as JSON to a fresh folder and read back,
    diffed against the report itself: no rows when the round trip is exact."""
    report = REP.product_report(*_both(spark, folder))
    target = run_folder(spark, "report-roundtrip")
    write_table(report, target, "json", "overwrite")
    back = spark.read.schema(REPORT_SCHEMA).json(target)
    return RC.table_diff(back, report, list(REPORT_COLUMNS))


# Reference SQL (DuckDB): a correct JSON round trip leaves no difference.
RECONCILE_PRODUCT_REPORT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS BIGINT) AS net_sales_amount,
       CAST(NULL AS DOUBLE) AS net_sales_price, CAST(NULL AS BIGINT) AS gross_sales_amount,
       CAST(NULL AS DOUBLE) AS gross_sales_price,
       CAST(NULL AS DOUBLE) AS avarage_sales_amount_of_last_5_selling_days,
       CAST(NULL AS VARCHAR) AS top_selling_location, CAST(NULL AS VARCHAR) AS side, CAST(NULL AS BIGINT) AS copies
WHERE false
"""
