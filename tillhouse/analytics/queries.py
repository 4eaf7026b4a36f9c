"""Analytical reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    bundles,
    centrality,
    cube,
    customers,
    estimates,
    identity,
    pairs,
    products,
    revenue,
)
from tillhouse.models.staging import clean_products
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.inputs import read_input, read_inputs, read_sales


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, units and amount for every combination of month, category and status."""
    return cube.sales_cube(
        *read_sales(spark, data_dir), _read_clean_products(spark, data_dir)
    )


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling seven-day and month-to-date totals and week-over-week growth."""
    return revenue.compute_running_totals(*read_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    return products.get_top_products(
        *read_sales(spark, data_dir), _read_clean_products(spark, data_dir)
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(
        *read_sales(spark, data_dir), _read_clean_products(spark, data_dir)
    )


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged for each product with its current list price."""
    return products.price_realization(
        *read_sales(spark, data_dir), _read_clean_products(spark, data_dir)
    )


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's paid orders and revenue, split into first and repeat purchases."""
    return customers.summarize_first_and_repeat_purchases(*read_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return customers.compute_cohort_retention(*read_sales(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(*read_sales(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts using current emails from the source and historical emails from the warehouse."""
    return identity.resolve_identities(
        union_by_name(read_inputs(spark, data_dir, "src_customers", "raw_customers"))
    )


def merged_customer_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid orders and spend per person, treating accounts linked by email as one person."""
    return identity.compute_cluster_metrics(
        customer_identity_clusters(spark, data_dir), *read_sales(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three paid orders, with their lift."""
    return pairs.compute_pair_lift(*read_sales(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets that appear in at least five paid orders and at least 0.1% of the total."""
    return bundles.find_frequent_itemsets(*read_sales(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.compute_copurchase_rank(*read_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7- and 30-day distinct buyers from the raw orders."""
    return estimates.estimate_distinct_buyers(read_input(spark, data_dir, "raw_orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th and 99th percentile of paid order values per month."""
    return estimates.compute_order_value_quantiles(*read_sales(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on roughly 0.5% or more of raw order lines, with estimated counts."""
    return estimates.find_heavy_hitter_products(
        read_input(spark, data_dir, "raw_order_items")
    )


def _read_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(read_input(spark, data_dir, "src_products"))
