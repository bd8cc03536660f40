"""Source fields and target tables for each feed.

Schemas, conversions, validation and profiling are all derived from these declarations,
so adding a feed only requires a new :class:`Feed`.
"""

from dataclasses import dataclass, replace

DECIMAL = "decimal(24,8)"
INTEGERS = ("int", "bigint")
COLUMN_TYPES = ("string", "date", *INTEGERS, DECIMAL)


@dataclass(frozen=True)
class Field:
    """A mapping from a source JSON key to a warehouse column.

    ``limit`` is the maximum length of a string column. ``fallback_keys`` are tried in order
    when the source key is missing or null.
    """

    name: str
    dtype: str
    key: str | None = None
    limit: int | None = None
    fallback_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.dtype not in COLUMN_TYPES:
            raise ValueError(
                f"Column {self.name} has the unsupported type {self.dtype}"
            )

    @property
    def source_key(self) -> str:
        return self.key or self.name


@dataclass(frozen=True)
class Feed:
    """A JSON feed, its landing table of untyped records and its typed fact table."""

    name: str
    endpoint: str
    records_table: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_keys(self) -> list[str]:
        return [field.source_key for field in self.fields]

    def with_fallback(self, column: str, key: str) -> "Feed":
        """Return a copy of this feed with ``key`` added as a fallback key for ``column``."""
        if column not in self.columns:
            raise ValueError(f"Feed {self.name} has no column {column}")
        fields = tuple(
            (
                replace(field, fallback_keys=(*field.fallback_keys, key))
                if field.name == column
                else field
            )
            for field in self.fields
        )
        return replace(self, fields=fields)


# Public CDC datasets, with their JSON keys, warehouse column types and length limits.
DEATHS = Feed(
    name="covid_deaths",
    endpoint="https://data.cdc.gov/resource/r8kw-7aab.json",
    records_table="deaths_records",
    fields=(
        Field("data_as_of", "date"),
        Field("start_week", "date"),
        Field("end_week", "date"),
        Field("state", "string", limit=100),
        Field("condition_group", "string", limit=255),
        Field("condition", "string", limit=255),
        Field("icd10_codes", "string", limit=100),
        Field("age_group", "string", limit=50),
        Field("covid_19_deaths", "int"),
        Field("number_of_mentions", "int"),
        Field("flag", "string", limit=10),
    ),
)

CHRONIC = Feed(
    name="chronic_disease",
    endpoint="https://data.cdc.gov/resource/g4ie-h725.json",
    records_table="chronic_records",
    fields=(
        Field("year_start", "int", key="yearstart"),
        Field("year_end", "int", key="yearend"),
        Field("location_abbr", "string", key="locationabbr", limit=10),
        Field("location_desc", "string", key="locationdesc", limit=100),
        Field("category", "string", limit=255),
        Field("topic", "string", limit=255),
        Field("question", "string"),
        Field("data_value_type", "string", key="datavaluetype", limit=100),
        Field("data_value", DECIMAL, key="datavalue"),
        Field("data_value_unit", "string", key="datavaluunit", limit=50),
        Field("stratification1", "string", key="stratificationcategory1", limit=100),
    ),
)

VACCINATION = Feed(
    name="vaccination",
    endpoint="https://data.cdc.gov/resource/unsk-b7fc.json",
    records_table="vaccination_records",
    fields=(
        Field("date", "date"),
        Field("location", "string", limit=10),
        Field("mmwr_week", "int"),
        Field("administered_dose1", "bigint", key="administered_dose1_recip"),
        Field("series_complete", "bigint", key="series_complete_yes"),
        Field("additional_doses", "bigint"),
    ),
)

FEEDS = (DEATHS, CHRONIC, VACCINATION)

# Records per batch (committed or rolled back as a unit) and records per API request.
BATCH_SIZE = 1000
PAGE_SIZE = 5000
