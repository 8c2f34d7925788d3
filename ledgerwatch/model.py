"""Table schemas, feed schemas and sentinel dates for the card warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel end date for the current version of a record.
OPEN_END = date(5999, 12, 1)
# Watermark for a feed that has never been loaded.
INITIAL_WATERMARK = date(1900, 1, 1)

# Default business dates for jobs. The CLI always requires an explicit date.
DEFAULT_RUN_DATE = date(2024, 4, 7)
DEFAULT_REPORT_DATE = date(2024, 3, 31)

# Operation results and types.
SUCCESS = "SUCCESS"
REJECT = "REJECT"
WITHDRAW = "WITHDRAW"
DEPOSIT = "DEPOSIT"
OPERATION_TYPES = ("PAYMENT", WITHDRAW, DEPOSIT, "TRANSFER")

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
COUNT = LongType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_VALIDITY = {"effective_from": DAY, "effective_to": DAY, "deleted_flg": IntegerType()}
_CHANGE_DATES = {"create_dt": DAY, "update_dt": DAY}
_TERMINAL = {
    "terminal_id": TEXT,
    "terminal_type": TEXT,
    "terminal_city": TEXT,
    "terminal_address": TEXT,
}
_CLIENT = {
    "client_id": TEXT,
    "last_name": TEXT,
    "first_name": TEXT,
    "patronymic": TEXT,
    "date_of_birth": DAY,
    "passport_num": TEXT,
    "passport_valid_to": DAY,
    "phone": TEXT,
}

FEED_SCHEMAS = {
    "transaction_lines": build_schema(
        file_name=TEXT, file_dt=DAY, line_no=LongType(), line_text=TEXT
    ),
    "terminal_sheets": build_schema(**_TERMINAL, file_dt=DAY),
    "blacklist_sheets": build_schema(entry_dt=DAY, passport_num=TEXT, file_dt=DAY),
    "bank_cards": build_schema(card_num=TEXT, account=TEXT, **_CHANGE_DATES),
    "bank_accounts": build_schema(
        account=TEXT, valid_to=DAY, client=TEXT, **_CHANGE_DATES
    ),
    "bank_clients": build_schema(**_CLIENT, **_CHANGE_DATES),
}

WAREHOUSE_SCHEMAS = {
    "fact_transactions": build_schema(
        trans_id=TEXT,
        trans_date=TIME,
        card_num=TEXT,
        oper_type=TEXT,
        amt=MONEY,
        oper_result=TEXT,
        terminal=TEXT,
    ),
    "fact_blacklist": build_schema(passport_num=TEXT, entry_dt=DAY),
    "terminal_hist": build_schema(**_TERMINAL, **_VALIDITY),
    "card_hist": build_schema(card_num=TEXT, account_num=TEXT, **_VALIDITY),
    "account_hist": build_schema(
        account_num=TEXT, valid_to=DAY, client=TEXT, **_VALIDITY
    ),
    "client_hist": build_schema(**_CLIENT, **_VALIDITY),
    "rep_fraud": build_schema(
        event_dt=TIME,
        passport=TEXT,
        fio=TEXT,
        phone=TEXT,
        event_type=TEXT,
        report_dt=DAY,
    ),
}

SCHEMAS = FEED_SCHEMAS | WAREHOUSE_SCHEMAS

# Tables partitioned by day, mapped to the column that the partition date is derived from.
DAY_PARTITION_COLUMNS = {"fact_transactions": "trans_date", "rep_fraud": "report_dt"}

TRANSACTION_COLUMNS = tuple(SCHEMAS["fact_transactions"].names)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 history table and its source feed.

    The feed has the key and attributes in the same order as the history table, though column names
    may differ. ``link`` is the attribute used as the join key to the next dimension.
    """

    name: str
    history: str
    source: str
    link: str

    @property
    def columns(self) -> list[str]:
        """The key column followed by the attribute columns, as named in the history table."""
        return [name for name in SCHEMAS[self.history].names if name not in _VALIDITY]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def source_key(self) -> str:
        return SCHEMAS[self.source].names[0]

    @property
    def renames(self) -> dict[str, str]:
        """A mapping from each retained feed column to its name in the history table."""
        return dict(zip(SCHEMAS[self.source].names, self.columns))


CARDS = Dimension("cards", "card_hist", "bank_cards", link="account_num")
ACCOUNTS = Dimension("accounts", "account_hist", "bank_accounts", link="client")
CLIENTS = Dimension("clients", "client_hist", "bank_clients", link="passport_num")
TERMINALS = Dimension(
    "terminals", "terminal_hist", "terminal_sheets", link="terminal_city"
)

BANK_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)
