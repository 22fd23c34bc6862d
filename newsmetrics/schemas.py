"""Declared schemas of the raw inputs and stored tables, and the operator that holds rows to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

OBSERVATIONS = T.StructType([
    T.StructField("location_key", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("aggregation_level", T.IntegerType()),
    T.StructField("new_confirmed", T.LongType()),
    T.StructField("new_deceased", T.LongType()),
    T.StructField("new_recovered", T.LongType()),
    T.StructField("new_tested", T.LongType()),
    T.StructField("new_persons_vaccinated", T.LongType()),
    T.StructField("new_persons_fully_vaccinated", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_key", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("subregion1_code", T.StringType()),
    T.StructField("subregion1_name", T.StringType()),
    T.StructField("subregion2_code", T.StringType()),
    T.StructField("subregion2_name", T.StringType()),
    T.StructField("aggregation_level", T.IntegerType()),
    T.StructField("population", T.LongType()),
])

ARCHIVE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("period_year", T.IntegerType()),
    T.StructField("period_month", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

# The six observation columns the metrics build reads.
METRIC_INPUT_COLUMNS = (
    "country_name", "country_code", "date",
    "new_confirmed", "new_deceased", "new_persons_vaccinated",
)

# ------------------------------------------------------------- stored tables
# ``nullable=False`` marks a required column; ``conform`` enforces it.

DAILY_METRICS = T.StructType([
    T.StructField("country_name", T.StringType(), False),
    T.StructField("country_code", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("total_new_confirmed", T.LongType()),
    T.StructField("total_new_deceased", T.LongType()),
    T.StructField("total_new_persons_vaccinated", T.LongType()),
])

NEWS = T.StructType([
    T.StructField("country_name", T.StringType(), False),
    T.StructField("abstract", T.StringType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("word_count", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

# Per-slot article columns, in the order they appear in the result.
SLOT_FIELDS = (
    ("abstract", T.StringType()),
    ("snippet", T.StringType()),
    ("author", T.StringType()),
    ("word_count", T.LongType()),
    ("published_at", T.TimestampNTZType()),
)


def result_schema(slots: int = 3, declared_form: bool = False) -> T.StructType:
    """Schema of the result table.

    Slot word counts and times keep the types the build produces (bigint and
    timestamp).  ``declared_form=True`` gives the text-typed variant in which
    both are strings.
    """
    fields = [
        T.StructField("country_name", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("total_new_confirmed", T.LongType()),
        T.StructField("total_new_deceased", T.LongType()),
        T.StructField("total_new_persons_vaccinated", T.LongType()),
    ]
    for n in range(1, slots + 1):
        for name, dtype in SLOT_FIELDS:
            if declared_form and name in ("word_count", "published_at"):
                dtype = T.StringType()
            fields.append(T.StructField(f"news_{n}_{name}", dtype))
    return T.StructType(fields)


RESULT = result_schema()

ARTICLES = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("period_year", T.IntegerType(), False),
    T.StructField("period_month", T.IntegerType(), False),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("doc_index", T.IntegerType(), False),
    T.StructField("article_id", T.StringType()),
    T.StructField("doc", T.StringType()),
])


class SchemaViolation(ValueError):
    """Raised on the driver when a frame cannot be held to a declared schema."""


def _required(column: Column, name: str, table: str) -> Column:
    message = f"required column {name} of {table} is NULL"
    return F.coalesce(column, F.raise_error(F.lit(message)))


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Hold ``df`` to ``schema``: names, order and types, and required columns.

    Columns are selected in schema order and cast to the declared type; a
    missing column is an error raised here, on the driver.  A required
    (non-nullable) column that holds a NULL makes the job fail when it runs,
    so a write of the conformed frame never completes with bad rows.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaViolation(f"{table}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = _required(c, f.name, table)
        cols.append(c.alias(f.name))
    return df.select(*cols)
