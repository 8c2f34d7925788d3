"""Generate a small bank dataset with frequent edge cases and data quality problems.

All data is synthetic, including the corrupted lines and personal data. Values have low
cardinality, so ties, nulls, overlaps and exact time boundaries are common. Every table has a hot
key with about a third of the rows, and one transaction is heavily duplicated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from ledgerwatch.model import OPEN_END
from tests.support import HEADER, write_tables

LAST_LOADED = date(2024, 3, 31)
SNAPSHOT_DAYS = [date(2024, 4, day) for day in (1, 2, 4, 7)]
CITIES = ["Omsk", "Omsk", "OMSK", "Тверь", "Perm", "", None]
GAP_SECONDS = [
    0,
    0,
    1,
    60,
    300,
    599,
    600,
    1199,
    1200,
    3599,
    3600,
    3601,
    86_400,
    86_401,
    0.5,
]
CORRUPTED_LINES = [
    "",
    HEADER,
    "1;2024-04-01 10:00:00;5,00;K1;PAYMENT;SUCCESS",
    "2;2024-04-01 10:00:00;5,00;K1;PAYMENT;SUCCESS;T1;",
    "3;2024-02-30 10:00:00;5,00;K1;PAYMENT;SUCCESS;T1",
    "4;2024-04-01 24:00:00;5,00;K1;PAYMENT;SUCCESS;T1",
    "5;2024-04-01 23:59:60;5,00;K1;PAYMENT;SUCCESS;T1",
    "6;2024-4-1 10:00:00;5,00;K1;PAYMENT;SUCCESS;T1",
    "7;2024-04-01 10:00:00;12.50;K1;PAYMENT;SUCCESS;T1",
    "8;2024-04-01 10:00:00;123456789;K1;PAYMENT;SUCCESS;T1",
    "9;2024-04-01 10:00:00;١٢,٥;K1;PAYMENT;SUCCESS;T1",
    ";;;;;;",
    '"10";0001-01-01 00:00:00;-0,5; K1;payment;"a"";T1 ',
]


class _BankDataGenerator(Random):
    def key(self, prefix: str, cardinality: int, hot: int | None = None) -> str | None:
        if hot is not None and self.random() < 1 / 3:
            return f"{prefix}{hot}"
        return (
            None if self.random() < 0.04 else f"{prefix}{self.randrange(cardinality)}"
        )

    def day(self, min_offset: int, max_offset: int) -> date:
        return LAST_LOADED + timedelta(self.randint(min_offset, max_offset))

    def expiry(self) -> date | None:
        return self.choice(
            [None, None, OPEN_END, OPEN_END, self.day(-20, 0), self.day(-1, 32)]
        )

    def passport(self) -> str | None:
        number = self.randrange(45)
        return self.choice([f"00 {number}"] * 12 + [f"00{number}"] * 5 + ["none", None])

    def card(self) -> tuple:
        card_num = self.key("K", 22, hot=21)
        return card_num and card_num + " " * self.choice([0, 1, 1, 1, 2]), self.key(
            "A", 16
        )

    def account(self) -> tuple:
        return self.key("A", 18, hot=15), self.expiry(), self.key("C", 18)

    def client(self) -> tuple:
        last_name = self.choice(
            ["Ivanov"] * 6 + ["Ёлкин", "O'Neil ", "𝒜" * 100, "x" * 101, None]
        )
        personal_details = (
            last_name,
            "Ann",
            self.choice(["B", "B", None]),
            date(1980, 1, 1),
        )
        passport_and_phone = self.passport(), self.expiry(), self.key("+0 ", 150)
        return self.key("C", 24, hot=17), *personal_details, *passport_and_phone

    def terminal(self) -> tuple:
        address = self.choice(["Main St"] * 6 + [' "A" & <B>; _x0041_\t', None])
        return (
            self.key("T", 16, hot=15),
            self.choice(["POS", "ATM"]),
            self.choice(CITIES),
            address,
        )

    def newcomer(self, row_factory) -> tuple:
        key, *attributes = row_factory()
        return key and f"new {key}", *attributes

    def history(self, row_factory, count: int, undated: bool = True) -> list[tuple]:
        versions = []
        for _ in range(count):
            start = self.choice(
                [self.day(-400, -60), self.day(-400, -60), self.day(-25, 0)]
            )
            end = self.choice([OPEN_END, OPEN_END, OPEN_END, self.day(-20, 0)])
            deleted = int(self.random() < 0.1)
            if undated and self.random() < 0.1:
                start = OPEN_END if deleted else None
            unchanged = versions and self.random() < 0.15
            versions.append(
                (
                    *(versions[-1][:-3] if unchanged else row_factory()),
                    start,
                    end,
                    deleted,
                )
            )
        return versions + self.sample(versions, count // 15)

    def source(self, row_factory, history: list[tuple]) -> list[tuple]:
        rows = [version[:-3] for version in self.sample(history, len(history) // 3)]
        rows += [row_factory() for _ in range(15)] + [
            self.newcomer(row_factory) for _ in range(15)
        ]
        dated_rows = [
            (
                *row,
                self.choice([None, self.day(-99, 5)]),
                self.choice([None, self.day(-9, 9)]),
            )
            for row in rows
        ]
        return dated_rows + self.sample(dated_rows, 5)

    def transactions(
        self, num_sequences: int, min_offset: int, max_offset: int
    ) -> list[tuple]:
        rows = []
        for _ in range(num_sequences):
            card, amount = (
                self.key("K", 26, hot=1),
                Decimal(self.randrange(4000, 9000)) / 100,
            )
            time = datetime.combine(
                self.day(min_offset, max_offset), datetime.min.time()
            )
            time += timedelta(minutes=self.choice([0, 180, 720, 1380, 1430]))
            is_probing = self.random() < 0.4
            for remaining in reversed(range(self.randint(1, 7))):
                time += timedelta(
                    seconds=self.choice(GAP_SECONDS[:7] if is_probing else GAP_SECONDS)
                )
                amount -= self.choice(
                    [0, 1, 2, 5, 10, 20] if is_probing else [-30, 0, 30]
                )
                results = ["REJECT" if remaining else "SUCCESS"] * (
                    30 if is_probing else 1
                )
                result = self.choice([*results, "SUCCESS", "SUCCESS", "success", None])
                operation = self.choice(["PAYMENT", "WITHDRAW", None])
                trans_date, amt = (
                    None if self.random() < 0.03 else value for value in (time, amount)
                )
                terminal = self.key("T", 17, hot=2)
                rows.append(
                    (
                        self.key("", 3000, hot=7),
                        trans_date,
                        card,
                        operation,
                        amt,
                        result,
                        terminal,
                    )
                )
        return rows + self.sample(rows, len(rows) // 25)

    def lines(self) -> list[tuple]:
        raw_lines = list(CORRUPTED_LINES)
        for (
            trans_id,
            time,
            card,
            operation,
            amount,
            result,
            terminal,
        ) in self.transactions(70, -6, 7):
            formatted = time and f"{time:%Y-%m-%d %H:%M:%S}", str(amount or "").replace(
                ".", ","
            )
            fields = trans_id, *formatted, card, operation, result, terminal
            raw_lines.append(";".join(field or "" for field in fields))
        files = {
            (day, file_no): [HEADER]
            for day in SNAPSHOT_DAYS[1:]
            for file_no in range(2)
        }
        for line in raw_lines:
            self.choice(list(files.values())[1:]).append(line)
        return [
            (f"transactions_{day}_{file_no}.csv", day, line_no, line)
            for (day, file_no), content in files.items()
            for line_no, line in enumerate(content, 1)
        ]

    def sheets(self, row_factory, rows: list[tuple], days: list[date]) -> list[tuple]:
        snapshot_rows = []
        for day in days:
            rows = [*rows, *(row_factory() for _ in range(5))]
            snapshot_rows += [(*row, day) for row in rows if self.random() < 0.6]
        return snapshot_rows


def write_edge_case_bank(data_dir: Path, seed: int = 1) -> str:
    gen = _BankDataGenerator(seed)
    cards = gen.history(gen.card, 110)
    accounts = gen.history(gen.account, 90)
    clients = gen.history(gen.client, 90)
    # Regardless of the seed, reassign the hot card to a client who is then blacklisted.
    scd_fields = (date(2024, 3, 20), OPEN_END, 0)
    passport_expiry = date(2024, 4, 30)
    cards.append(("K1 ", "main", *scd_fields))
    accounts.append(("main", LAST_LOADED, "main", *scd_fields))
    clients.append(
        ("main", "Roe", None, None, None, "11 1", passport_expiry, "+0 1", *scd_fields)
    )
    terminals = gen.history(gen.terminal, 45, undated=False)
    blacklist = [(gen.passport(), gen.day(-30, -2)) for _ in range(14)]
    transactions = gen.transactions(260, -22, 0)
    duplicate = (
        "7",
        datetime(2024, 3, 30, 12),
        "K1",
        "PAYMENT",
        Decimal("9.99"),
        "REJECT",
        "T2",
    )
    return write_tables(
        data_dir,
        fact_transactions=transactions + [duplicate] * 300,
        fact_blacklist=blacklist + blacklist[:2],
        card_hist=cards,
        account_hist=accounts,
        client_hist=clients,
        terminal_hist=terminals,
        bank_cards=gen.source(gen.card, cards),
        bank_accounts=gen.source(gen.account, accounts),
        bank_clients=gen.source(gen.client, clients),
        transaction_lines=gen.lines(),
        terminal_sheets=gen.sheets(
            lambda: gen.newcomer(gen.terminal),
            [row[:-3] for row in terminals],
            SNAPSHOT_DAYS,
        ),
        blacklist_sheets=gen.sheets(
            lambda: (
                gen.choice([None, gen.day(-9, 7), gen.day(-9, 7)]),
                gen.passport(),
            ),
            [entry[::-1] for entry in blacklist]
            + [(gen.day(-9, 0), "11 1") for _ in range(3)],
            SNAPSHOT_DAYS[:3],
        ),
    )
