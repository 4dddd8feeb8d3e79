"""Source table definitions: columns, data types and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TOPIC_PREFIX = "crm.raw."

# Placeholder type for a column that has only contained nulls so far. It is not written, and is read as a string.
UNKNOWN_TYPE = "void"

# Replica metadata columns: the timestamps of a row's latest streamed change and latest reconciled change.
TIMESTAMP_COLUMNS = {"stream_ts": "bigint", "batch_ts": "bigint"}


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def struct_type(columns: Mapping[str, str]) -> str:
    return f"struct<{schema_ddl(columns)}>"


@dataclass(frozen=True)
class AllowedValuesConstraint:
    """A column's allowed values and the rule name used to report violations."""

    rule: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A source table definition. The primary key is always a bigint ``id`` and is not listed in ``columns``.

    ``parents`` maps each foreign key column to the table whose natural key it references. ``is_partial`` marks a
    projection of a subset of the source columns.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    choices: Mapping[str, AllowedValuesConstraint] = field(default_factory=dict)
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    topic_prefix: str = TOPIC_PREFIX
    is_partial: bool = False

    @property
    def topic(self) -> str:
        return self.topic_prefix + self.name

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def wire_columns(self) -> dict[str, str]:
        """The column types used in messages and replicas, where dates are days since 1970-01-01."""
        return {
            name: "int" if data_type == "date" else data_type
            for name, data_type in self.columns.items()
        }

    @property
    def date_columns(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == "date"]

    @property
    def image_type(self) -> str:
        """The struct type for parsing a row image. With no columns, it only detects whether the image is null."""
        return struct_type(self.wire_columns or {"id": "bigint"})

    def only(self, *names: str) -> TableSpec:
        """Return a spec projected to the given columns, so the JSON parser skips the rest."""
        columns = {name: self.columns[name] for name in names}
        return TableSpec(
            self.name, columns, topic_prefix=self.topic_prefix, is_partial=True
        )


OPEN_STAGES = ("Prospecting", "Engaging")
WON = "Won"
LOST = "Lost"
DEAL_STAGES = (*OPEN_STAGES, WON, LOST)

ACCOUNTS = TableSpec(
    "accounts",
    {
        "account": "string",
        "sector": "string",
        "year_established": "int",
        "revenue": "decimal(20,2)",
        "employees": "int",
        "office_location": "string",
        "subsidiary_of": "string",
    },
    natural_key="account",
    required=(
        "account",
        "sector",
        "year_established",
        "revenue",
        "employees",
        "office_location",
    ),
)

PRODUCTS = TableSpec(
    "products",
    {"product": "string", "series": "string", "sales_price": "decimal(10,2)"},
    natural_key="product",
)

SALES_TEAMS = TableSpec(
    "sales_teams",
    {"sales_agent": "string", "manager": "string", "regional_office": "string"},
    natural_key="sales_agent",
)

DEALS = TableSpec(
    "deals",
    {
        "opportunity_id": "string",
        "sales_agent": "string",
        "product": "string",
        "account": "string",
        "deal_stage": "string",
        "engage_date": "date",
        "close_date": "date",
        "close_value": "decimal(20,2)",
    },
    natural_key="opportunity_id",
    choices={"deal_stage": AllowedValuesConstraint("stage", DEAL_STAGES)},
    parents={"sales_agent": SALES_TEAMS, "product": PRODUCTS, "account": ACCOUNTS},
)

SEED_TABLES = (ACCOUNTS, PRODUCTS, SALES_TEAMS)
CRM_TABLES = (*SEED_TABLES, DEALS)

# Corrections for known misspellings in the exports, as {table: {column: {wrong value: correct value}}}.
KNOWN_CORRECTIONS = {"deals": {"product": {"PumpPro": "Pump Pro"}}}
