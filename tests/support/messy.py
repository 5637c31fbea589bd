"""Generate a small dataset full of edge cases. All names and text are synthetic.

Values are sampled from small pools so that ties, cycles, duplicates and boundary cases are common.
Nulls appear wherever allowed, and each table is skewed: one hot key has about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.books import months
from tieout import catalog

_EDGE_CASE_DATES = [
    date(2024, 2, 29),
    date(2024, 5, 31),
    date(2024, 6, 30),
    date(2025, 5, 31),
    date(2025, 6, 1),
    date(2026, 2, 19),
    date(2026, 2, 20),
    date(2026, 3, 1),
    date(2026, 3, 2),
    date(2026, 4, 30),
    date(2026, 5, 1),
    date(2026, 5, 31),
    date(2026, 6, 1),
    date(2026, 7, 15),
]
_AMOUNTS = [
    "0",
    "0.06",
    "-0.06",
    "1.00",
    "1.01",
    "49.50",
    "50.25",
    "999.00",
    "1000.00",
    "-1000.00",
]
_PRICES = [
    "0",
    "0.30",
    "100.02",
    "-1200.06",
    "12000.00",
    "12000.06",
    "12001.01",
    "99999.99",
]
_STAGES = [*catalog.WORKING_STAGES, *catalog.CLOSING_STAGES, "proposal", "On Hold"]
_STATUSES = [*catalog.CONTRACT_STATUSES, "Active", "Active", "active", "Renewed "]
_SOURCES = [
    "Webinar",
    " webinar ",
    "WEBINAR",
    "",
    "  ",
    "\tFair",
    "İlan",
    "unknown",
    "Unattributed",
]
_NAMES = [
    "Northwind Traders",
    "NORTHWIND  traders.",
    "Northwand Traders",
    "Nortwind Trader",
    "Nórthwind Traders",
    'Quote "Co", Ltd\\',
    "Line\nBreak\r\nGmbH",
    " \U0001f642\U0001f642 smiling ",
    "\U0001f642￮ smiling",
    "NA",
    "---",
    "",
]


class _MessyDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def day(self) -> date | None:
        if self.random() < 0.3:
            return self.pick(_EDGE_CASE_DATES)
        return self.maybe(date(2023, 1, 1) + timedelta(days=self.randrange(1400)))

    def link(self, ids: list[str]) -> str | None:
        """Sample a foreign key skewed to the first ID; some are malformed, unknown, empty or null."""
        if self.random() < 0.33:
            return ids[0]
        valid_id = self.choice(ids)
        return self.pick(
            [valid_id] * 16 + [valid_id.lower(), f"{valid_id} ", "nowhere", ""]
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 6)
        )
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_messy_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables. The output is deterministic for a given seed."""
    rng = _MessyDataGenerator(seed)
    sizes = {
        "PL": 5,
        "R": 30,
        "A": 70,
        "L": 150,
        "D": 260,
        "C": 220,
        "P": 200,
        "H": 700,
        "X": 60,
    }
    ids = {
        prefix: [f"{prefix}{i}" for i in range(size)] for prefix, size in sizes.items()
    }
    tables = {
        **_generate_dimension_tables(rng, ids),
        **_generate_sales_tables(rng, ids),
        **_generate_adjustments(rng, ids),
    }
    tables["contracts"] = _generate_contracts(rng, ids)
    tables["invoices"] = _generate_invoices(rng, ids, tables["contracts"])
    tables["leak_labels"] = _generate_labels(
        rng, ids, [row["invoice_id"] for row in tables["invoices"]]
    )
    tables["orders"] = _generate_orders(rng)
    return tables


def _generate_dimension_tables(rng: _MessyDataGenerator, ids: dict) -> dict:
    rates = ["0.1", "0.041667", "0.000005", "0", None]
    return {
        "commission_plans": [
            {
                "commission_plan_id": plan_id,
                "plan_name": rng.pick(_NAMES),
                "commission_rate": rate,
            }
            for plan_id, rate in zip(ids["PL"], rates)
        ],
        "reps": [
            {
                "rep_id": rep_id,
                "rep_name": rng.pick(_NAMES),
                "region": rng.pick(["EMEA", "emea", "AMER", "", None]),
                "commission_plan_id": rng.link(ids["PL"]) if rep_id != "R0" else "PL0",
                "hire_date": rng.day(),
            }
            for rep_id in ids["R"]
        ],
        "accounts": [
            {
                "account_id": account_id,
                "account_name": rng.pick(
                    [*_NAMES, *[f"{account_id} {account_id} {account_id}"] * 12]
                ),
                "industry": rng.pick(["Software", "Farming", "unknown", "all"]),
                "segment": rng.pick([*catalog.SEGMENTS, "smb", ""]),
                "country": rng.pick(["NA", "NA", "na", "PL"]),
                "created_date": rng.day(),
            }
            for account_id in ids["A"]
        ],
    }


def _generate_sales_tables(rng: _MessyDataGenerator, ids: dict) -> dict:
    leads = [
        {
            "lead_id": rng.link(ids["L"] + [f"spare{i}" for i in range(60)]),
            "account_id": rng.link(ids["A"]),
            "source": rng.pick(_SOURCES),
            "created_date": rng.day(),
            "status": rng.pick([*catalog.LEAD_STATUSES, "open"]),
        }
        for _ in range(400)
    ]
    opportunities = [
        {
            "opportunity_id": opportunity_id,
            "account_id": rng.link(ids["A"]),
            "lead_id": rng.link(ids["L"]),
            "rep_id": rng.link(ids["R"]),
            "created_date": rng.day(),
            "close_date": rng.day(),
            "stage": rng.pick(_STAGES),
            "amount": rng.pick([*_PRICES, "1000.00"]),
            "is_closed": rng.pick([0, 0, 1, -3]),
            "is_won": rng.pick([0, 1, 1, 2]),
        }
        for opportunity_id in ids["D"]
    ]
    history = [
        {
            "history_id": rng.choice(ids["H"]),
            "opportunity_id": rng.link(ids["D"]) or "D0",
            "stage": rng.pick(_STAGES),
            "entered_at": rng.day(),
            "exited_at": rng.maybe(rng.day(), 0.4),
        }
        for _ in range(1000)
    ]
    commissions = [
        {
            "commission_id": commission_id,
            "opportunity_id": rng.link(ids["D"]),
            "rep_id": rng.link(ids["R"]),
            "contract_id": rng.link(ids["C"]),
            "commission_amount": rng.pick([*_AMOUNTS, "1201.00", "1201.01", "1250.00"]),
            "paid_date": rng.day(),
        }
        for commission_id in ids["P"]
    ]
    return {
        "leads": rng.redelivered(leads),
        "opportunities": opportunities,
        "opportunity_stage_history": rng.redelivered(history),
        "commissions": rng.redelivered(commissions),
    }


def _generate_adjustments(rng: _MessyDataGenerator, ids: dict) -> dict:
    def generate_rows(key_column: str, entity_ids: list[str]) -> list[dict]:
        rows = [
            {
                "adjustment_id": rng.link(ids["X"]),
                key_column: rng.link(entity_ids),
                "adjustment_type": rng.pick(["spiff", "credit_note"]),
                "adjustment_amount": rng.pick(_AMOUNTS),
                "approved_by": rng.pick(["Finance", "", "  ", "\t"]),
                "approved_date": rng.day(),
            }
            for _ in range(160)
        ]
        return rng.redelivered([*rows, {}])

    return {
        "commission_adjustments": generate_rows("commission_id", ids["P"]),
        "billing_adjustments": generate_rows("contract_id", ids["C"]),
    }


def _generate_contracts(rng: _MessyDataGenerator, ids: dict) -> list[dict]:
    rows = []
    for i, contract_id in enumerate(ids["C"]):
        start = rng.day()
        end = start and start + timedelta(
            days=rng.choice([-40, 0, 30, 365, 365, 730, 1095])
        )
        previous_id = ids["C"][i - 1]
        renewal_of = rng.choice(
            [None, None, "", contract_id, previous_id, previous_id, rng.link(ids["C"])]
        )
        rows.append(
            {
                "contract_id": contract_id,
                "opportunity_id": rng.link(ids["D"]),
                "account_id": rng.link(ids["A"]) if i % 4 == 0 else ids["A"][i // 8],
                "renewal_of": renewal_of if i else None,
                "start_date": start,
                "end_date": rng.choice([end, end, end, rng.day()]),
                "term_months": rng.pick([1, 12, 24, -5]),
                "acv": rng.pick([*_PRICES, "12000.00", "12000.00"]),
                "status": rng.pick(_STATUSES),
            }
        )
    return rows


def _generate_invoices(
    rng: _MessyDataGenerator, ids: dict, contracts: list[dict]
) -> list[dict]:
    charges = [("C0", date(2026, 5, 1), "49.00")] * 150 + [(None, None, None)] * 40
    for row in contracts:
        if row["start_date"] and rng.random() < 0.8:
            billing_end = min(
                row["end_date"] or date.max, rng.choice(_EDGE_CASE_DATES[5:12])
            )
            periods = months(f"{row['start_date']:%Y-%m}", f"{billing_end:%Y-%m}")
            charges += [
                (row["contract_id"], p, "1000.00")
                for p in periods
                if rng.random() < 0.93
            ]
    charges += [(rng.link(ids["C"]), rng.day(), rng.pick(_AMOUNTS)) for _ in range(300)]
    charges += [
        (
            "C0",
            rng.choice(_EDGE_CASE_DATES[7:9]),
            Decimal(rng.randrange(-5300, 5300)) / 100,
        )
        for _ in range(500)
    ]
    rows = [
        {
            "invoice_id": f"{rng.choice(['I', 'I', 'H', 'i', chr(0xFFEE), chr(0x1F642)])}{i}",
            "contract_id": contract_id,
            "account_id": rng.link(ids["A"]),
            "invoice_date": rng.choice([period, period, period, rng.day()]),
            "period_month": period,
            "amount": amount,
        }
        for i, (contract_id, period, amount) in enumerate(charges)
    ]
    return rng.redelivered(rows)


def _generate_labels(
    rng: _MessyDataGenerator, ids: dict, invoice_ids: list[str]
) -> list[dict]:
    entity_ids = {
        "commission_id": ids["P"],
        "contract_id": ids["C"],
        "invoice_id": invoice_ids,
        "opportunity_id": ids["D"],
        "cohort_month": ["2024-02"],
    }
    leaks = rng.choices([*catalog.LEAK_TYPES, catalog.COHORT_DECAY], k=400)
    return [
        {
            "leak_id": f"K{i}",
            "leak_type": rng.choice([leak.name] * 9 + [leak.name.upper()]),
            "impact_class": rng.pick([leak.impact_class, "unknown"]),
            "entity_type": leak.entity_key.split("_")[0],
            "entity_id": rng.link(entity_ids[leak.entity_key]) or "nowhere",
            "euro_impact": rng.pick(_AMOUNTS),
            "description": rng.pick([*_NAMES, 'Long, "quoted" line.\n' * 900]),
        }
        for i, leak in enumerate(leaks)
    ]


def _generate_orders(rng: _MessyDataGenerator) -> list[dict]:
    prices = [
        1.005,
        -2.675,
        0.1 + 0.2,
        1e-7,
        1e15,
        1e16,
        1e300,
        float("nan"),
        float("-inf"),
    ]
    timestamps = [
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2000, 1, 1),
        datetime(1969, 12, 31, 12),
    ]
    return [
        {
            "o_orderkey": i - 3,
            "o_custkey": rng.pick([0, -1, 2**62]),
            "o_orderstatus": rng.pick(["F", "P", "O", "f", "F ", ""]),
            "o_totalprice": rng.pick(prices),
            "o_orderdate": rng.pick(timestamps),
        }
        for i in range(80)
    ]
