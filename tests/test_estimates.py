"""Test queries that have no exact SQL equivalent against brute-force implementations."""

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support.books import read_dataset
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows, to_multiset, connect, collect_sorted
from tieout.catalog import CLOSING_STAGES, WORKING_STAGES
from tieout.operators import estimates
from tieout.operators.bills import BILL_KEY, distinct_bills
from tieout.plans import billing, customers, deals, invoices
from tieout.plans.sql import statement
from tieout.sources.folders import read_staged_list, read_staged_table
from tieout.sources.schemas import BILLING_TABLES, STAGE_HISTORY_TABLE
from tieout.sources.store import TableStore


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_bills_match_builtin_distinct(spark, folder):
    invoices_df = read_staged_table(spark, folder, "invoices")
    expected_df = invoices_df.select("account_id", *BILL_KEY).distinct()
    assert_same_rows(
        to_multiset(distinct_bills(invoices_df, "account_id")), to_multiset(expected_df)
    )


def test_dwell_quantiles_are_within_rank_error_bound(spark, folder):
    dwell_days = defaultdict(list)
    intervals = {
        tuple(row.values())
        for row in read_dataset(folder, STAGE_HISTORY_TABLE)[STAGE_HISTORY_TABLE]
    }
    for _, _, stage, entered_at, exited_at in intervals:
        if None not in (stage, entered_at, exited_at) and exited_at >= entered_at:
            dwell_days[stage, entered_at.year].append((exited_at - entered_at).days)

    result = collect_sorted(deals.approx_stage_dwell(spark, folder))
    assert [row[:2] for row in result] == sorted(dwell_days)
    for stage, year, count, *quantiles in result:
        sorted_days = sorted(dwell_days[stage, year])
        assert count == len(sorted_days) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, days in enumerate(sorted_days, start=1)
                if days == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_low_cardinality_account_counts_are_exact_for_any_month_range(
    spark, folder, tmp_path
):
    accounts_by_month = defaultdict(list)
    for row in read_dataset(folder, "invoices")["invoices"]:
        if row["account_id"] is not None and row["period_month"]:
            accounts_by_month[row["period_month"].replace(day=1)].append(
                row["account_id"]
            )

    expected = []
    for month, accounts in sorted(accounts_by_month.items()):
        trailing_year_ids = [
            ids
            for m, ids in accounts_by_month.items()
            if month.replace(year=month.year - 1) < m <= month
        ]
        expected.append(
            (
                month,
                len(accounts),
                len(set(accounts)),
                len(set().union(*trailing_year_ids)),
            )
        )
    assert (
        collect_sorted(invoices.approx_billed_accounts(spark, folder, tmp_path))
        == expected
    )

    sketches_df = TableStore(spark, tmp_path).read("billed_account_sketches")
    total_accounts = sketches_df.agg(estimates.estimate_distinct_accounts()).first()[0]
    assert total_accounts == len(set().union(*accounts_by_month.values()))


def test_high_cardinality_account_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    invoices_df = spark.range(600_000).selectExpr(
        "concat('A', id % 250000) AS account_id",
        "make_date(2026, 1 + id div 200000, 1) AS period_month",
    )

    def estimate_account_counts(df):
        result_df = estimates.approx_billed_accounts(
            estimates.billed_account_sketches(df)
        )
        return collect_sorted(
            result_df, "billing_month", "accounts_in_month", "accounts_in_year"
        )

    baseline = estimate_account_counts(invoices_df)
    assert [row[1] for row in baseline] == pytest.approx([200_000] * 3, rel=0.03)
    assert [row[2] for row in baseline] == pytest.approx(
        [200_000, 250_000, 250_000], rel=0.03
    )
    assert (
        estimate_account_counts(invoices_df.union(invoices_df).coalesce(1)) == baseline
    )


def test_full_sample_matches_full_audit(spark, messy_dir):
    tables = read_staged_list(spark, messy_dir, *BILLING_TABLES)
    churn_row, _ = collect_sorted(
        estimates.sampled_billing_estimate(*tables, fraction=Decimal(1))
    )
    assert (churn_row[2], churn_row[4]) == (
        billing.silent_churn(spark, messy_dir).count(),
        0,
    )


def test_win_probabilities_match_markov_chain_absorption_probabilities(
    splitting_spark, folder
):
    states = [*WORKING_STAGES, *CLOSING_STAGES]
    with connect(folder) as connection:
        stage_history = connection.sql(
            f"SELECT rep_id, opportunity_id, stays.stage FROM ({statement('stage_history_upsert')})"
            " AS stays JOIN opportunities USING (opportunity_id)"
            " WHERE entered_at IS NOT NULL AND rep_id IS NOT NULL ORDER BY entered_at, history_id"
        ).fetchall()
    paths = defaultdict(list)
    transition_counts = defaultdict(lambda: np.zeros((6, 6)))
    for rep_id, opportunity_id, stage in stage_history:
        if stage in states:
            paths[rep_id, opportunity_id].append(states.index(stage))
    for (rep_id, _), path in paths.items():
        for source, target in pairwise(path):
            transition_counts[rep_id][source, target] += (
                states[source] in WORKING_STAGES
            )

    expected = []
    for rep_id, counts in transition_counts.items():
        totals = counts.sum(axis=1)
        transition_matrix = counts / np.maximum(totals, 1)[:, None] + np.diag(
            totals == 0
        )
        win_probs = np.linalg.matrix_power(transition_matrix, 2**14)[
            :, states.index("Closed Won")
        ]
        expected += [
            (rep_id, states[i], totals[i], win_probs[i]) for i in np.flatnonzero(totals)
        ]

    result = collect_sorted(deals.stage_win_probability(splitting_spark, folder))
    assert result == [
        (*row[:3], pytest.approx(row[3], rel=1e-9, abs=0)) for row in sorted(expected)
    ]


def test_similar_account_names_match_brute_force_within_two_edits(spark, folder):
    accounts_by_country = defaultdict(list)
    for row in read_dataset(folder, "accounts")["accounts"]:
        cleaned_name = "".join(
            c for c in row["account_name"] or "" if c.isalnum() or not c.isascii()
        )
        normalized_name = re.sub("[A-Z]", lambda match: match[0].lower(), cleaned_name)
        if len(normalized_name) >= 8 and row["country"] is not None:
            accounts_by_country[row["country"]].append(
                (row["account_id"], normalized_name)
            )

    expected = Counter(
        (left_id, right_id, country, distance)
        for country, accounts in accounts_by_country.items()
        for (left_id, left_name), (right_id, right_name) in combinations(
            sorted(accounts), 2
        )
        if (distance := edit_distance(left_name, right_name, limit=2))
    )
    assert_same_rows(
        to_multiset(customers.similar_account_names(spark, folder)), expected
    )
