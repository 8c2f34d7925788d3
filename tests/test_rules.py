"""Test the four fraud rules against hand-computed results. All test data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from ledgerwatch.fraud.incremental import ALERTS, fraud_report_delta
from ledgerwatch.fraud.sequences import amount_probing_runs, rule_different_cities
from ledgerwatch.loads.transactions import FACT
from ledgerwatch.sources.warehouse import Warehouse, writing
from tests.support import (
    HEADER,
    assert_rows,
    make_open_version,
    make_payment,
    write_table,
    write_tables,
)

TWO_CITIES = [
    make_open_version("A", "POS", "Omsk", "1 Main St"),
    make_open_version("B", "POS", "Perm", "2 Main St"),
]
R, S = "REJECT", "SUCCESS"
PAYMENT_SCENARIOS = {
    "travel": [
        ("10:00:00", 10, S, "A"),
        ("10:59:59", 10, S, "B"),
        ("11:59:59", 10, S, "A"),
    ],
    "probe": [("10:00:00", 300, R), ("10:10:00", 200, R), ("10:19:59", 100, S)],
    "slow": [("10:00:00", 300, R), ("10:10:00", 200, R), ("10:20:00", 100, S)],
    "level": [("10:00", 200, R), ("10:01", 200, R), ("10:02", 100, S)],
    "long": [("09:40", 500, R), ("10:00", 400, R), ("10:01", 300, R), ("10:02", 200, R)]
    + [("10:03", 100, S)],
    "broken": [
        ("10:00", 300, R),
        ("10:01", 200, S),
        ("10:02", 150, R),
        ("10:03", 100, S),
    ],
    "barred": [("10:00", 10, S, "A"), ("10:30", 10, S, "B")],
    "barred later": [("10:00", 10, S)],
    "last day": [("10:00", 10, S)],
    "both expired": [("10:00", 10, S)],
    "account expired": [("10:00", 10, S)],
    "unused": [],
}
PASSPORT_EXPIRY_DATES = {
    "last day": "2024-03-01",
    "both expired": "2024-02-29",
    "unused": "2030-01-01",
}
ACCOUNT_EXPIRY_DATES = {"both expired": "2024-02-29", "account expired": "2024-02-29"}
SAME_DAY_ALERTS = [
    ("travel 1", "different cities"),
    ("probe 3", "selection amount"),
    ("long 5", "selection amount"),
    ("barred 1", "different cities"),
    ("barred 2", "invalid passport"),
    ("both expired 1", "invalid passport"),
    ("account expired 1", "invalid account"),
]
RETROACTIVE_ALERTS = [
    ("barred later 1", "invalid passport"),
    ("last day 1", "invalid passport"),
]


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    """Write each scenario, using its name as the card, account, client and passport ID."""
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        fact_transactions=[
            make_payment(f"{case} {number}", time, case, *rest)
            for case, payments in PAYMENT_SCENARIOS.items()
            for number, (time, *rest) in enumerate(payments, 1)
        ],
        card_hist=[make_open_version(f"{case}  ", case) for case in PAYMENT_SCENARIOS],
        account_hist=[
            make_open_version(case, ACCOUNT_EXPIRY_DATES.get(case), case)
            for case in PAYMENT_SCENARIOS
        ],
        client_hist=[
            make_open_version(
                case,
                "Last",
                "First",
                None,
                None,
                case,
                PASSPORT_EXPIRY_DATES.get(case),
                "+0",
            )
            for case in PAYMENT_SCENARIOS
        ],
        terminal_hist=TWO_CITIES,
        fact_blacklist=[("barred", "2024-03-01"), ("barred later", "2024-03-02")],
    )


def test_amount_probing_run_looks_back_to_time_limit(spark, cases_dir):
    runs_df = amount_probing_runs(spark, cases_dir).select(
        "trans_id", "rejects", "first_amt"
    )
    assert_rows(runs_df, [("probe 3", 2, Decimal(300)), ("long 5", 3, Decimal(400))])


def test_different_cities_rule_accepts_custom_time_limit(spark, cases_dir):
    alerts_df = rule_different_cities(
        spark, cases_dir, limit=timedelta(hours=1, seconds=1)
    )
    expected = [("travel 1", 3599), ("travel 2", 3600), ("barred 1", 1800)]
    assert_rows(alerts_df.select("trans_id", "gap_seconds"), expected)


def test_late_transactions_retract_and_add_stored_alerts(spark, tmp_path):
    payments = [
        make_payment("1", "2024-03-01 23:50"),
        make_payment("2", "2024-03-02 00:10", terminal="B"),
    ]
    data_dir = write_tables(
        tmp_path, fact_transactions=payments, terminal_hist=TWO_CITIES
    )

    def ingest_line(line):
        lines = [
            ("f", "2024-03-09", number, text)
            for number, text in ((1, HEADER), (2, line))
        ]
        write_table(tmp_path / "transaction_lines.parquet", "transaction_lines", lines)
        return fraud_report_delta(spark, data_dir, data_dir)[
            ["trans_id", "old_alerts", "new_alerts"]
        ]

    assert_rows(
        ingest_line("3;2024-03-02 00:00:00;1;K;;;A"), [("1", 1, 0), ("3", 0, 1)]
    )
    assert_rows(ingest_line("4;2024-03-02 01:09:59;1;K;;;A"), [("2", 0, 1)])
    assert_rows(Warehouse(spark, data_dir)[ALERTS].select("trans_id"), [("2",), ("3",)])
    with writing(spark, data_dir, data_dir) as warehouse:
        warehouse.replace(FACT, warehouse[FACT].filter("trans_id != '2'"))
    assert ingest_line("5;2024-03-09 00:00:00;1;K;;;A").isEmpty()
    assert Warehouse(spark, data_dir)[ALERTS].isEmpty()
