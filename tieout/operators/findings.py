"""Run the six detectors on the staged tables and union their findings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tieout import catalog
from tieout.catalog import LEAK_TYPES, LeakType
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import union_by_name
from tieout.functions.money import total
from tieout.operators import attribution, billing, bills, commissions, invoices, stages
from tieout.sources.schemas import BILLING_TABLES, STAGE_HISTORY_TABLE
from tieout.sources.staging import Tables

# A case groups all findings with the same leak type and entity.
CASE_KEY = ("leak_type", "entity_id")


class Detectors:
    """Lazily built reconciliations and detectors for one set of staged tables.

    Labels are never used, and each result requires only the tables it reads.
    """

    def __init__(self, tables: Tables, config: AuditConfig = DEFAULT_CONFIG) -> None:
        self.tables = tables
        self.config = config

    @cached_property
    def priced_payouts(self) -> DataFrame:
        """Payouts with their variance from plan and the deal's ``account_id``."""
        tables = self.tables
        return commissions.compute_payout_variance(
            commissions.with_approvals(
                tables["commissions"], tables["commission_adjustments"]
            ),
            tables["opportunities"],
            commissions.rep_rates(tables["reps"], tables["commission_plans"]),
        )

    @cached_property
    def billing_position(self) -> DataFrame:
        """Contracts with their expected, billed and credited amounts."""
        return billing.billing_position(*self._billing_tables(), self.config)

    @cached_property
    def all_positions(self) -> DataFrame:
        """Billing positions with duplicate invoice counts, including unmatched contract IDs."""
        return billing.with_position(
            *self._billing_tables(), self.config, keep_unknown=True
        )

    @cached_property
    def current_stage(self) -> DataFrame:
        """Open stage intervals with their time in stage."""
        return stages.current_stage(self.tables[STAGE_HISTORY_TABLE], self.config)

    def detect(self, leak_type: LeakType) -> DataFrame:
        """Return the findings for one leak type, including their evidence columns."""
        tables, config = self.tables, self.config
        match leak_type:
            case catalog.OVERPAYMENT:
                return commissions.commission_overpayments(self.priced_payouts, config)
            case catalog.UNDER_BILLING:
                return billing.underbilled_contracts(self.billing_position, config)
            case catalog.SILENT_CHURN:
                billed = bills.last_billed(tables["invoices"])
                return billing.silent_churn(
                    tables["contracts"].join(billed, "contract_id"), config
                )
            case catalog.DUPLICATE:
                return invoices.duplicate_invoices(tables["invoices"])
            case catalog.ATTRIBUTION_GAP:
                return attribution.attribution_gaps(
                    tables["opportunities"], tables["leads"]
                )
            case catalog.STALLED_DEAL:
                return stages.stalled_deals(
                    self.current_stage, tables["opportunities"], config
                )
        raise ValueError(f"No detector reports {leak_type.name}")

    def findings(self) -> DataFrame:
        """Return the findings of all six detectors as one DataFrame."""
        contracts = self.billing_position.select(self._contract_finding()).dropna()
        duplicates = union_findings(
            {catalog.DUPLICATE.mart: self.detect(catalog.DUPLICATE)}
        )
        return union_by_name(
            [self._sales_findings(), contracts.select("finding.*"), duplicates]
        )

    def tallies(self) -> DataFrame:
        """Return rows whose ``leak_count`` and ``euro_impact`` totals match the findings per type.

        Duplicates are counted in the billing position aggregation instead of being listed, so
        invoices are scanned once and never shuffled row by row.
        """
        duplicate = catalog.DUPLICATE
        billing_counts = self.all_positions.select(
            "*", self._contract_finding()
        ).selectExpr(
            f"""stack(2,
                finding.leak_type, finding.impact_class, 1L, finding.euro_impact,
                '{duplicate.name}', '{duplicate.impact_class}', copies, copied_amount
            ) AS (leak_type, impact_class, leak_count, euro_impact)"""
        )
        sales_counts = with_leak_count(self._sales_findings())
        return union_by_name([sales_counts, billing_counts.dropna(subset="leak_type")])

    def _billing_tables(self) -> list[DataFrame]:
        return [self.tables[table] for table in BILLING_TABLES]

    def _contract_finding(self) -> Column:
        """Build a contract's ``finding`` struct, or null. The two types are mutually exclusive."""
        churn_cols = _finding_columns(
            catalog.SILENT_CHURN, col("acv"), catalog.BILLING_STOPPED
        )
        gap = billing.billing_gap()
        underbilled_cols = _finding_columns(
            catalog.UNDER_BILLING, gap, catalog.BILLED_BELOW_CONTRACT
        )
        return (
            when(billing.is_silent(self.config), struct(churn_cols))
            .when(billing.is_underbilled(self.config, gap), struct(underbilled_cols))
            .alias("finding")
        )

    def _sales_findings(self) -> DataFrame:
        # Select overpayments directly from priced_payouts, which still has account_id.
        overpaid = self.priced_payouts.filter(
            commissions.is_overpaid(self.config.tolerance)
        ).select(
            _finding_columns(
                catalog.OVERPAYMENT,
                col("unexplained_variance"),
                catalog.PAID_ABOVE_PLAN,
            )
        )
        deal_leak_types = (catalog.ATTRIBUTION_GAP, catalog.STALLED_DEAL)
        deal_findings = union_findings(
            {leak.mart: self.detect(leak) for leak in deal_leak_types}
        )
        return union_by_name([overpaid, deal_findings])


def all_findings(tables: Tables, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run all detectors on the staged tables.

    Returns:
        ``leak_type, impact_class, entity_id, account_id, euro_impact, reason_code``, with one row
        per detector output row.
    """
    return Detectors(tables, config).findings()


def union_findings(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union marts, keyed by name, into the findings schema. Overpayments get a null account ID."""
    dfs = []
    for leak_type in LEAK_TYPES:
        if leak_type.mart in marts:
            df = marts[leak_type.mart]
            if "account_id" not in df.columns:
                df = df.withColumn("account_id", lit(None).cast("string"))
            dfs.append(
                df.select(
                    _finding_columns(leak_type, col("euro_impact"), col("reason_code"))
                )
            )
    return union_by_name(dfs)


def with_leak_count(leaks: DataFrame) -> DataFrame:
    """Add a ``leak_count`` of 1 to findings or labels, unless the column already exists."""
    return (
        leaks
        if "leak_count" in leaks.columns
        else leaks.withColumn("leak_count", lit(1))
    )


def aggregate_cases(findings: DataFrame) -> DataFrame:
    """Aggregate findings to one row per case, with its impact class and total impact."""
    return findings.groupBy("impact_class", *CASE_KEY).agg(
        total("euro_impact").alias("euro_impact")
    )


def _finding_columns(
    leak_type: LeakType, impact: Column, reason: Column | str
) -> list[Column]:
    return [
        lit(leak_type.name).alias("leak_type"),
        lit(leak_type.impact_class).alias("impact_class"),
        col(leak_type.entity_key).alias("entity_id"),
        col("account_id"),
        impact.alias("euro_impact"),
        lit(reason).alias("reason_code"),
    ]
