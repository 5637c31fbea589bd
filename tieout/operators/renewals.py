"""Resolve contract renewal chains and check renewal links for consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, when, zeroifnull

from tieout.catalog import CHURNED, RENEWED
from tieout.distributed.frames import explode_matches, first_match
from tieout.distributed.graphs import find_roots
from tieout.distributed.joins import lookup_join


def contract_roots(contracts: DataFrame) -> DataFrame:
    """Run ``find_roots`` on renewals, returning ``contract_id, root_contract_id, depth, broken``."""
    edges = contracts.selectExpr("contract_id AS node", "renewal_of AS parent")
    return find_roots(edges).withColumnsRenamed(
        {"node": "contract_id", "root": "root_contract_id"}
    )


def renewal_chains(contracts: DataFrame) -> DataFrame:
    """Return each contract's chain state, root, depth and the number of contracts with that root."""
    roots = contract_roots(contracts)
    counts_by_root = roots.groupBy("root_contract_id").agg(
        count("*").alias("family_size")
    )
    state = first_match(
        {"broken": col("broken"), "complete": ~col("broken")}
    ).otherwise("loop")
    return lookup_join(roots, counts_by_root, "root_contract_id").select(
        "contract_id",
        state.alias("chain_state"),
        "root_contract_id",
        col("depth").cast("int"),
        "family_size",
    )


def renewal_faults(contracts: DataFrame) -> DataFrame:
    """Check renewal links against contract status, dates and account; return one row per failure."""
    successors = contracts.groupBy(col("renewal_of").alias("contract_id")).agg(
        count("*").alias("successors")
    )
    predecessors = contracts.selectExpr(
        "contract_id AS renewal_of", "struct(account_id, end_date) AS predecessor"
    )
    joined = contracts.join(predecessors, "renewal_of", "left").join(
        successors, "contract_id", "left"
    )

    status = col("status")
    successor_count = zeroifnull("successors")
    days_apart = datediff("start_date", "predecessor.end_date")
    checks = {
        "renewed_without_successor": (status == RENEWED) & (successor_count == 0),
        "churned_with_successor": (status == CHURNED) & (successor_count > 0),
        "several_successors": successor_count > 1,
        "unknown_predecessor": col("renewal_of").isNotNull()
        & col("predecessor").isNull(),
        "gap": days_apart > 0,
        "overlap": days_apart < 0,
        "account_changed": col("account_id") != col("predecessor.account_id"),
    }
    return explode_matches(joined, checks, "fault").select(
        "contract_id",
        "fault",
        successor_count.alias("successor_count"),
        when(col("fault").isin("gap", "overlap"), days_apart).alias("days_apart"),
        "acv",
    )
