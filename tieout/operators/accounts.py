"""Entity resolution for accounts, so a customer's exposure is not split across duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length

from tieout.catalog import ACTIVE
from tieout.distributed.graphs import connected_components
from tieout.distributed.joins import lookup_join, null_safe_join
from tieout.distributed.scratch import materialize
from tieout.distributed.similarity import find_similar_text_pairs
from tieout.functions.money import sum_or_zero
from tieout.functions.text import name_key

# Shorter names produce too many false matches within an edit distance of 2.
_MIN_COMPARED_LENGTH = 8


def account_groups(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by name and country or by a renewal.

    Name matches are clustered in one aggregation, without generating pairs. Only renewals that
    span different clusters are passed to the iterative connected components algorithm.
    """
    clusters = materialize(_cluster_by_name(accounts), "name-clusters")
    renewal_edges = (
        contracts.selectExpr("renewal_of AS contract_id", "account_id AS later_account")
        .join(contracts.select("contract_id", "account_id"), "contract_id")
        .filter("later_account != account_id")
        .join(clusters.toDF("account_id", "node"), "account_id")
        .join(clusters.toDF("later_account", "other"), "later_account")
        .select("node", "other")
        .distinct()
    )
    components = connected_components(renewal_edges)

    active_acv = (
        contracts.filter(col("status") == ACTIVE)
        .groupBy("account_id")
        .agg(F.sum("acv").alias("active_acv"))
    )
    members = clusters.join(
        components.toDF("cluster", "component"), "cluster", "left"
    ).select("account_id", coalesce("component", "cluster").alias("component"))
    groups = (
        members.join(active_acv, "account_id", "left")
        .groupBy("component")
        .agg(
            F.min("account_id").alias("group_id"),
            count("*").alias("group_size"),
            sum_or_zero("active_acv").alias("group_active_acv"),
        )
    )
    return lookup_join(members, groups, "component").drop("component")


def similar_account_names(accounts: DataFrame) -> DataFrame:
    """Return all same-country account pairs whose name keys have an edit distance of 1 or 2."""
    name_keys = accounts.select(
        "account_id",
        col("country").alias("block"),
        name_key("account_name").alias("text"),
    ).filter(col("block").isNotNull() & (length("text") >= _MIN_COMPARED_LENGTH))
    return (
        find_similar_text_pairs(name_keys.select("block", "text").distinct())
        .join(name_keys, ["block", "text"])
        .join(
            name_keys.toDF("other_id", "block", "other_text"), ["block", "other_text"]
        )
        .selectExpr(
            "least(account_id, other_id) AS account_id",
            "greatest(account_id, other_id) AS other_account_id",
            "block AS country",
            "distance AS edit_distance",
        )
    )


def _cluster_by_name(accounts: DataFrame) -> DataFrame:
    """Map each account to the lowest id with the same country and name key, or to its own id."""
    name_keys = accounts.select(
        "account_id", "country", name_key("account_name").alias("name")
    )
    duplicate_names = (
        name_keys.filter((col("name") != "") & col("country").isNotNull())
        .groupBy("country", "name")
        .agg(F.min("account_id").alias("cluster"), count("*").alias("namesakes"))
        .filter("namesakes > 1")
    )
    return null_safe_join(
        name_keys, duplicate_names, ["country", "name"], "left"
    ).select("account_id", coalesce("cluster", "account_id").alias("cluster"))
