"""Names, schemas and partitioning of the warehouse tables.

`ds` holds source detail, `dm` the marts, `logs` the audit trail and `quarantine` rejected input.
The spellings `debet` and `reduced_cource` match the bank's source files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.money import MONEY, RATE

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
STRING = StringType()


def layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Table:
    schema_name: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    # Applies only when the warehouse is configured with a bucket count.
    bucket_by: str | None = None
    # Sort order for unpartitioned tables, which enables data skipping via Parquet statistics.
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_columns(self, **columns: DataType) -> Table:
        return replace(self, schema=StructType([*self.schema, *layout(**columns)]))

    def with_columns_of(self, df: DataFrame) -> Table:
        """Return a copy of this table with any extra columns from `df` added to its schema."""
        extra_fields = (field for field in df.schema if field.name not in self.columns)
        return self.with_columns(
            **{field.name: field.dataType for field in extra_fields}
        )

    def partitioned(self, *columns: str) -> Table:
        return replace(self, partition_by=columns)

    def named(self, schema_name: str, name: str) -> Table:
        return replace(self, schema_name=schema_name, name=name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name, ordered and cast to match the schema."""
        return df.selectExpr(
            *(
                f"CAST({quote_identifier(field.name)} AS {field.dataType.simpleString()})"
                f" AS {quote_identifier(field.name)}"
                for field in self.schema
            )
        )

    def pad(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema, filling missing columns with typed nulls."""
        existing_cols = set(df.columns)
        missing_cols = {
            name: F.lit(None) for name in self.columns if name not in existing_cols
        }
        return self.conform(df.withColumns(missing_cols))


_POSTINGS_BASE = Table(
    "ds",
    "ft_posting_f",
    layout(
        oper_date=DATE,
        credit_account_rk=BIGINT,
        debet_account_rk=BIGINT,
        credit_amount=MONEY,
        debet_amount=MONEY,
    ),
    partition_by=("oper_date",),
)
# Deduplication key: rows that match on these columns are duplicates of the same posting.
POSTING_CONTENT_COLUMNS = tuple(_POSTINGS_BASE.columns)
POSTINGS = _POSTINGS_BASE.with_columns(received_at=TIMESTAMP)
RAW_POSTINGS = _POSTINGS_BASE.with_columns(note=STRING)

OPENING_BALANCES = Table(
    "ds",
    "ft_balance_f",
    layout(account_rk=BIGINT, currency_rk=BIGINT, balance_out=MONEY, on_date=DATE),
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    layout(
        account_rk=BIGINT,
        account_number=STRING,
        char_type=STRING,
        currency_rk=BIGINT,
        currency_code=INT,
        data_actual_date=DATE,
        data_actual_end_date=DATE,
    ),
    cluster_by=("data_actual_end_date", "data_actual_date", "account_rk"),
)
ACCOUNT_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")
MERGED_ACCOUNTS = ACCOUNTS.with_columns(change_id=BIGINT)
ACCOUNT_CHANGES = replace(
    MERGED_ACCOUNTS.with_columns(received_at=TIMESTAMP),
    name="md_account_delta",
    cluster_by=(),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    layout(
        currency_rk=BIGINT,
        reduced_cource=RATE,
        data_actual_date=DATE,
        data_actual_end_date=DATE,
    ),
)

CHART_OF_ACCOUNTS = Table(
    "ds",
    "md_ledger_account_s",
    layout(
        ledger_account=INT,
        chapter=STRING,
        characteristic=STRING,
        ledger_account_name=STRING,
    ),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    layout(currency_rk=BIGINT, currency_code=STRING, symbol=STRING),
)
RAW_CURRENCIES = CURRENCIES.with_columns(currency_name=STRING)

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    layout(
        on_date=DATE,
        account_rk=BIGINT,
        credit_amount=MONEY,
        credit_amount_rub=MONEY,
        debet_amount=MONEY,
        debet_amount_rub=MONEY,
    ),
    partition_by=("on_date",),
    bucket_by="account_rk",
)

UNCONVERTED_BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    OPENING_BALANCES.schema,
    partition_by=("on_date",),
    bucket_by="account_rk",
)
BALANCES = UNCONVERTED_BALANCES.with_columns(balance_out_rub=MONEY)

BALANCE_INTERVALS = Table(
    "dm",
    "dm_account_balance_interval_f",
    layout(
        account_rk=BIGINT,
        from_date=DATE,
        to_date=DATE,
        currency_rk=BIGINT,
        balance_out=MONEY,
        balance_out_rub=MONEY,
    ),
)

# Form 101 reports four figures, each split into rouble, foreign-currency and all accounts.
FORM_101_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_MEASURES = tuple(
    f"{figure}_{split}"
    for figure in FORM_101_FIGURES
    for split in ("rub", "val", "total")
)
FORM_101 = Table(
    "dm",
    "dm_f101_round_f",
    layout(
        from_date=DATE,
        to_date=DATE,
        chapter=STRING,
        ledger_account=INT,
        characteristic=STRING,
        # The form reserves an `r_` column after each measure. It is never populated.
        **{
            name: MONEY
            for measure in FORM_101_MEASURES
            for name in (measure, f"r_{measure}")
        },
    ),
    partition_by=("from_date", "to_date"),
)
FORM_101_COPY = FORM_101.named("dm", "dm_f101_round_f_v2").partitioned()
# Report rows exported by the offices, with each row's output file name.
EXPORTED_FORMS = FORM_101_COPY.named("dm", "f101_exported").with_columns(
    file_name=STRING
)

AUDIT_LOG = Table(
    "logs",
    "load",
    layout(
        id=BIGINT,
        schema_name=STRING,
        table_name=STRING,
        stage_name=STRING,
        start_stage=TIMESTAMP,
        end_stage=TIMESTAMP,
        description=STRING,
    ),
)
