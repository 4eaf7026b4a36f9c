"""Identity resolution: cluster the accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
)

from tillhouse.functions.money import total
from tillhouse.functions.text import clean_email
from tillhouse.models.marts import customer_metrics, fill_default_metrics
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.joins import skew_join


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Cluster customers transitively by shared email, returning each id with its cluster's minimum id and size.

    `accounts` may have multiple rows per `customer_id`, one for each current or former `email`. Emails are normalized
    before matching, and blank emails never match.
    """
    valid_accounts = accounts.filter(isnotnull("customer_id"))
    emails = valid_accounts.select(
        "customer_id", clean_email("email").alias("email")
    ).filter(col("email") != "")
    # Linking each account to the minimum id for its email connects them all with one edge each instead of all pairs.
    shared_emails = (
        emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("least_holder"),
            F.max("customer_id").alias("greatest_holder"),
        )
        .filter(col("least_holder") < col("greatest_holder"))
    )
    edges = skew_join(emails, shared_emails, "email").select(
        "customer_id", "least_holder"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")

    clustered = (
        valid_accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    non_root_counts = count_occurrences(components, "cluster_id", name="others")
    return skew_join(
        clustered, non_root_counts, "cluster_id", "left", keys_like=components
    ).select(
        "customer_id",
        "cluster_id",
        (coalesce("others", lit(0)) + 1).alias("cluster_size"),
    )


def compute_cluster_metrics(
    clusters: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate accounts, paid orders and spend for each cluster from `resolve_identities`.

    `main_customer_id` is the primary contact account: the one with the most paid orders, with ties broken by lowest id.
    """
    accounts = fill_default_metrics(
        clusters.join(customer_metrics(orders, lines), "customer_id", "left")
    )
    return accounts.groupBy("cluster_id").agg(
        min_by("customer_id", struct(-col("total_orders"), "customer_id")).alias(
            "main_customer_id"
        ),
        count("*").alias("accounts"),
        count_if(col("total_orders") > 0).alias("buying_accounts"),
        F.sum("total_orders").alias("total_orders"),
        total("total_spend").alias("total_spend"),
    )
