"""Table layouts of the warehouse and the description of each dimension.

A dimension is configuration, not code: its business key, the tracked columns
whose change opens a new version, how its source names map onto warehouse
names, and whether its audit stamps come from the source or from the batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    tracked: tuple[str, ...]
    # source column -> warehouse column, for the operational source tables
    source_renames: dict[str, str] = field(default_factory=dict)
    # True when stamps are the batch date (file feeds carry no audit columns)
    batch_stamps: bool = False
    # False when the history table has no update_dt column
    history_update_dt: bool = True

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked, "create_dt", "update_dt"]

    @property
    def history_columns(self) -> list[str]:
        stamps = ["create_dt", "update_dt"] if self.history_update_dt else ["create_dt"]
        return [self.key, *self.tracked, *stamps, "effective_to", "is_current"]


CLIENTS = DimensionSpec(
    name="clients",
    key="client_id",
    tracked=(
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)

ACCOUNTS = DimensionSpec(
    name="accounts",
    key="account_num",
    tracked=("valid_to", "client"),
    source_renames={"account": "account_num"},
)

CARDS = DimensionSpec(
    name="cards",
    key="card_num",
    tracked=("account_num",),
    source_renames={"account": "account_num"},
)

TERMINALS = DimensionSpec(
    name="terminals",
    key="terminal_id",
    tracked=("terminal_type", "terminal_city", "terminal_address"),
    batch_stamps=True,
    history_update_dt=False,
)

SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
ALL_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS, TERMINALS)
DIMENSIONS_BY_NAME = {d.name: d for d in ALL_DIMENSIONS}

# Operational source table feeding each dimension.
SOURCE_TABLE = {"clients": "bank_clients", "accounts": "bank_accounts", "cards": "bank_cards"}

FACT_COLUMNS = ["trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
FACT_VALUE_COLUMNS = FACT_COLUMNS[1:]

REPORT_COLUMNS = ["trans_id", "event_dt", "passport", "fio", "phone", "event_type", "report_dt"]

BLACKLIST_COLUMNS = ["passport_num", "entry_dt"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("report_dt", T.DateType()),
    ]
)

BLACKLIST_SCHEMA = T.StructType(
    [T.StructField("passport_num", T.StringType()), T.StructField("entry_dt", T.DateType())]
)

_DIM_TYPES = {
    "client_id": T.StringType(),
    "last_name": T.StringType(),
    "first_name": T.StringType(),
    "patronymic": T.StringType(),
    "date_of_birth": T.DateType(),
    "passport_num": T.StringType(),
    "passport_valid_to": T.DateType(),
    "phone": T.StringType(),
    "account_num": T.StringType(),
    "valid_to": T.DateType(),
    "client": T.StringType(),
    "card_num": T.StringType(),
    "terminal_id": T.StringType(),
    "terminal_type": T.StringType(),
    "terminal_city": T.StringType(),
    "terminal_address": T.StringType(),
    "create_dt": T.TimestampNTZType(),
    "update_dt": T.TimestampNTZType(),
    "effective_to": T.DateType(),
    "is_current": T.BooleanType(),
}


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([T.StructField(c, _DIM_TYPES[c]) for c in spec.columns])


def history_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([T.StructField(c, _DIM_TYPES[c]) for c in spec.history_columns])
