"""Declared shape of the payment tables.

A contract holds what a table promises and what Spark cannot enforce on
Parquet: the schema the reader must apply, the primary key, the required
columns, the declared text widths and the links to parent tables.  Readers
always pass the contract's schema, so nothing is inferred from files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """A link from a child column to a parent table's key."""

    column: str
    parent: str
    parent_column: str
    name: str


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=lambda: MappingProxyType({}))
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("credit_card_id", T.StringType(), True),
        T.StructField("company_id", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("declined", T.ByteType(), True),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]

CARD_COLUMNS = ["id", "iban", "pan", "pin", "cvv", "expiring_date"]

# Declared text widths of the raw card table, in characters.
CARD_WIDTHS = MappingProxyType(
    {"id": 20, "iban": 40, "pan": 20, "pin": 5, "cvv": 5, "expiring_date": 10}
)

# Widths after the card table upgrade.
UPGRADED_CARD_WIDTHS = MappingProxyType({"iban": 50, "pin": 4})

PAYMENT = TableContract(
    name="payment",
    schema=PAYMENT_SCHEMA,
    key="id",
    required=("id",),
    foreign_keys=(
        ForeignKey("credit_card_id", "credit_card", "id", "card_transaction"),
        ForeignKey("company_id", "company", "id", "company_transaction"),
        ForeignKey("user_id", "card_user", "id", "user_transaction"),
    ),
)

COMPANY = TableContract(
    name="company",
    schema=_strings("id", "company_name", "phone", "country", "website"),
    key="id",
    required=("id",),
)

CREDIT_CARD = TableContract(
    name="credit_card",
    schema=_strings(*CARD_COLUMNS),
    key="id",
    required=tuple(CARD_COLUMNS),
    widths=CARD_WIDTHS,
)

CARD_USER = TableContract(
    name="card_user",
    schema=_strings("id", "name", "surname", "email"),
    key="id",
    required=("id",),
)

CARD_FIX = TableContract(
    name="card_fix",
    schema=T.StructType(
        [
            T.StructField("card_id", T.StringType(), True),
            T.StructField("iban", T.StringType(), True),
            T.StructField("requested_at", T.TimestampNTZType(), True),
        ]
    ),
    required=("card_id", "requested_at"),
)

PAYMENT_CANCEL = TableContract(
    name="payment_cancel",
    schema=T.StructType(
        [
            T.StructField("transaction_id", T.StringType(), True),
            T.StructField("requested_at", T.TimestampNTZType(), True),
        ]
    ),
    required=("requested_at",),
)

PAYMENT_BATCH = TableContract(
    name="payment_batch", schema=PAYMENT_SCHEMA, key="id", required=("id",)
)

CARD_BATCH = TableContract(
    name="card_batch",
    schema=_strings(*CARD_COLUMNS),
    key="id",
    required=tuple(CARD_COLUMNS),
    widths=CARD_WIDTHS,
)

COMPANY_BATCH = TableContract(name="company_batch", schema=COMPANY.schema, key="id", required=("id",))

USER_BATCH = TableContract(name="user_batch", schema=CARD_USER.schema, key="id", required=("id",))

CARD_LOG = TableContract(
    name="card_log",
    schema=T.StructType(
        [
            T.StructField("card_id", T.StringType(), True),
            T.StructField("iban", T.StringType(), True),
            T.StructField("changed_at", T.TimestampNTZType(), True),
        ]
    ),
    required=("card_id",),
)

PAYMENT_FEED = TableContract(
    name="payment_feed",
    schema=T.StructType(
        [
            *PAYMENT_SCHEMA.fields,
            T.StructField("merchant_category", T.StringType(), True),
            T.StructField("card_present", T.BooleanType(), True),
            T.StructField("received_at", T.TimestampNTZType(), True),
            T.StructField("delivery", T.IntegerType(), True),
        ]
    ),
    required=("id", "received_at", "delivery"),
)

CARD_NOTICE = TableContract(
    name="card_notice",
    schema=T.StructType(
        [
            T.StructField("card_id", T.StringType(), True),
            T.StructField("registered_at", T.TimestampNTZType(), True),
        ]
    ),
    required=("card_id", "registered_at"),
)

# The user table after the schema upgrade: renamed, integer key, renamed email.
DATA_USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("surname", T.StringType(), True),
        T.StructField("personal_email", T.StringType(), True),
    ]
)

CONTRACTS: Mapping[str, TableContract] = MappingProxyType(
    {
        c.name: c
        for c in (
            PAYMENT,
            COMPANY,
            CREDIT_CARD,
            CARD_USER,
            CARD_FIX,
            PAYMENT_CANCEL,
            PAYMENT_BATCH,
            CARD_BATCH,
            COMPANY_BATCH,
            USER_BATCH,
            CARD_LOG,
            PAYMENT_FEED,
            CARD_NOTICE,
        )
    }
)

# The four tables of the payments database, parents first.
CORE_TABLES = ("company", "credit_card", "card_user", "payment")
