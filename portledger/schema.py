"""Table definitions for the star schema and the raw inputs that are loaded into it.

Parquet enforces none of these constraints. The loader validates incoming records against them, and the
data quality checks look for stored rows that violate them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
MIN_SCORE, MAX_SCORE = 0, 100

# Sentinel default value that resolves to the row's load timestamp.
LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is given as a string and applies when the input lacks the column."""

    name: str
    type: str
    required: bool = True
    default: str | None = None
    max_length: int | None = None
    padded: bool = False
    allowed: tuple[str, ...] = ()
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The surrogate key, if there is one, is generated on insert."""

    name: str
    fields: tuple[Field, ...]
    surrogate_key: str | None = None
    unique_keys: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def input_fields(self) -> tuple[Field, ...]:
        """The fields that a source normally supplies: all except the surrogate key."""
        return tuple(field for field in self.fields if field.name != self.surrogate_key)

    @property
    def with_own_key(self) -> Table:
        """A variant of this table for sources that supply the surrogate key for some or all rows."""
        fields = tuple(
            replace(f, required=False) if f.name == self.surrogate_key else f
            for f in self.fields
        )
        return Table(
            self.name, fields, unique_keys=((self.surrogate_key,), *self.unique_keys)
        )

    @property
    def business_fields(self) -> tuple[Field, ...]:
        """The input fields without the audit timestamps."""
        return tuple(field for field in self.input_fields if field.default != LOAD_TIME)

    @property
    def business_columns(self) -> list[str]:
        return [field.name for field in self.business_fields]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """A mapping of foreign key column to parent table. The column has the same name in both tables."""
        return {field.name: field.parent for field in self.fields if field.parent}


def _string_field(name: str, max_length: int, **kwargs) -> Field:
    return Field(name, "string", max_length=max_length, **kwargs)


_CREATED_AT = Field("created_at", "timestamp_ntz", default=LOAD_TIME)
_UPDATED_AT = Field("updated_at", "timestamp_ntz", default=LOAD_TIME)

DATES = Table(
    "dim_date",
    unique_keys=(("date_key",), ("full_date",)),
    fields=(
        Field("date_key", "bigint"),
        Field("full_date", "date"),
        Field("year", "smallint"),
        Field("quarter", "smallint"),
        Field("month", "smallint"),
        _string_field("month_name", 9),
        Field("week", "smallint"),
        Field("day_of_month", "smallint"),
        Field("day_of_week", "smallint"),
        _string_field("day_name", 9),
        Field("is_weekend", "boolean", default="false"),
        Field("is_holiday", "boolean", default="false"),
        Field("fiscal_year", "smallint"),
        Field("fiscal_quarter", "smallint"),
    ),
)

IMPORTERS = Table(
    "dim_importer",
    surrogate_key="importer_key",
    unique_keys=(("importer_id",),),
    fields=(
        Field("importer_key", "bigint"),
        _string_field("importer_id", 20),
        _string_field("importer_name", 200),
        _string_field("tax_id", 30, required=False),
        _string_field("country_code", 2, padded=True),
        _string_field("country_name", 100),
        _string_field("city", 100, required=False),
        Field("registration_date", "date", required=False),
        _string_field("importer_type", 50, required=False, default="STANDARD"),
        Field("is_active", "boolean", default="true"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

EXPORTERS = Table(
    "dim_exporter",
    surrogate_key="exporter_key",
    unique_keys=(("exporter_id",),),
    fields=(
        Field("exporter_key", "bigint"),
        _string_field("exporter_id", 20),
        _string_field("exporter_name", 200),
        _string_field("country_code", 2, padded=True),
        _string_field("country_name", 100),
        _string_field("city", 100, required=False),
        _string_field("exporter_type", 50, required=False, default="STANDARD"),
        Field("is_active", "boolean", default="true"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

COMMODITIES = Table(
    "dim_commodity",
    surrogate_key="commodity_key",
    unique_keys=(("hs_code",),),
    fields=(
        Field("commodity_key", "bigint"),
        _string_field("hs_code", 10),
        _string_field("hs_chapter", 2),
        _string_field("hs_heading", 4),
        _string_field("hs_subheading", 6),
        _string_field("description", 500),
        _string_field("chapter_desc", 200, required=False),
        _string_field("heading_desc", 200, required=False),
        _string_field("unit_of_measure", 20, required=False, default="KG"),
        Field("duty_rate", "decimal(5,2)", required=False, default="0"),
        Field("is_restricted", "boolean", default="false"),
        Field("is_prohibited", "boolean", default="false"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

ROUTES = Table(
    "dim_route",
    surrogate_key="route_key",
    unique_keys=(
        (
            "origin_country_code",
            "origin_port",
            "dest_country_code",
            "dest_port",
            "transport_mode",
        ),
    ),
    fields=(
        Field("route_key", "bigint"),
        _string_field("origin_country_code", 2, padded=True),
        _string_field("origin_country_name", 100),
        _string_field("origin_port", 100, required=False),
        _string_field("dest_country_code", 2, padded=True),
        _string_field("dest_country_name", 100),
        _string_field("dest_port", 100, required=False),
        _string_field("transport_mode", 20),
        _string_field("route_description", 300, required=False),
        Field("distance_km", "int", required=False),
        Field("avg_transit_days", "smallint", required=False),
        _CREATED_AT,
    ),
)

POSTS = Table(
    "dim_customs_post",
    surrogate_key="customs_post_key",
    unique_keys=(("post_code",),),
    fields=(
        Field("customs_post_key", "bigint"),
        _string_field("post_code", 10),
        _string_field("post_name", 150),
        _string_field("region", 100, required=False),
        _string_field("post_type", 50, default="BORDER"),
        _string_field("country_code", 2, padded=True),
        Field("is_active", "boolean", default="true"),
        _CREATED_AT,
    ),
)

FACT = Table(
    "fact_declarations",
    surrogate_key="declaration_id",
    unique_keys=(("declaration_no",),),
    fields=(
        Field("declaration_id", "bigint"),
        _string_field("declaration_no", 30),
        Field("date_key", "bigint", parent=DATES.name),
        Field("importer_key", "bigint", parent=IMPORTERS.name),
        Field("exporter_key", "bigint", parent=EXPORTERS.name),
        Field("commodity_key", "bigint", parent=COMMODITIES.name),
        Field("route_key", "bigint", parent=ROUTES.name),
        Field("customs_post_key", "bigint", parent=POSTS.name),
        Field("declared_value", "decimal(15,2)"),
        Field("statistical_value", "decimal(15,2)", required=False),
        Field("weight_kg", "decimal(12,3)"),
        Field("quantity", "decimal(12,3)", required=False),
        Field("duty_amount", "decimal(12,2)", default="0"),
        Field("tax_amount", "decimal(12,2)", default="0"),
        Field("risk_score", "decimal(5,2)", default="0"),
        _string_field("risk_level", 10, default="LOW", allowed=RISK_LEVELS),
        Field("is_flagged", "boolean", default="false"),
        _string_field("inspection_result", 20, required=False),
        _string_field("declaration_type", 10, default="IMPORT"),
        _string_field("currency_code", 3, padded=True, default="USD"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

STAR_TABLES = {
    table.name: table
    for table in (FACT, DATES, IMPORTERS, EXPORTERS, COMMODITIES, ROUTES, POSTS)
}

# Columns that define message arrival order. Feed rows with the same feed_id are duplicates of one message.
ARRIVAL_ORDER = ("received_at", "feed_id")
_ENVELOPE_FIELDS = (Field("feed_id", "bigint"), Field("received_at", "timestamp_ntz"))

DECLARATION_FEED = Table("declaration_feed", _ENVELOPE_FIELDS + FACT.business_fields)
IMPORTER_FEED = Table(
    "importer_feed", _ENVELOPE_FIELDS + IMPORTERS.fields[:1] + IMPORTERS.business_fields
)

# CSV files from the drop folder, one row per line. The row with the lowest line_no in a file is its header.
CSV_LINES = Table(
    "csv_lines",
    (
        Field("file_name", "string"),
        Field("target_table", "string"),
        Field("line_no", "bigint"),
        Field("line_text", "string"),
    ),
)

INPUT_TABLES = {
    table.name: table for table in (DECLARATION_FEED, IMPORTER_FEED, CSV_LINES)
}


def get_star_table(name: str) -> Table:
    """Return the definition of one of the seven star schema tables. Raise ValueError for any other name."""
    if name not in STAR_TABLES:
        raise ValueError(
            f"{name!r} is not a warehouse table; choose from {', '.join(STAR_TABLES)}"
        )
    return STAR_TABLES[name]
