"""Table schemas and the schema validation that jobs run before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TAGS = ArrayType(StringType())
REVS = MapType(StringType(), DoubleType())
COUNTS = MapType(StringType(), LongType())
NARROW_COUNTS = MapType(StringType(), IntegerType())

PAGE_DAY_KEY = ("url", "date")

PAGE_DAY = _build_schema(
    url=StringType(),
    date=DateType(),
    tags=TAGS,
    revs=REVS,
    rev=DoubleType(),
    pic=DoubleType(),
    pif=DoubleType(),
    pi=IntegerType(),
    counts=COUNTS,
)
# The range job adds rev_micros to the dates it writes.
PAGE_DAY_WITH_MICROS = StructType([*PAGE_DAY, StructField("rev_micros", LongType())])
COLUMN_WRITE = _build_schema(
    write_id=LongType(),
    url=StringType(),
    date=DateType(),
    written_at=TimestampNTZType(),
    pi=IntegerType(),
    pif=DoubleType(),
    tags=TAGS,
    counts=COUNTS,
)
DUMP_LINE = _build_schema(line_no=LongType(), line=StringType())
CAMPAIGN = _build_schema(
    list_pos=LongType(), name=StringType(), tag=StringType(), budget=DoubleType()
)
SHARE_REQUEST = _build_schema(
    request_id=LongType(), url=StringType(), sent_at=TimestampNTZType()
)
SHARE_RESPONSE = _build_schema(
    request_id=LongType(),
    url=StringType(),
    received_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)
RECORDED_REPLY = _build_schema(
    url=StringType(),
    run_no=LongType(),
    delay_ms=IntegerType(),
    http_status=IntegerType(),
    body=StringType(),
)
REQUEST_BODY = _build_schema(url=StringType(), body=StringType(), date=DateType())


def page_day_schema(*columns: str) -> StructType:
    """Return a schema with the page-day key columns followed by ``columns``."""
    return StructType([PAGE_DAY[name] for name in (*PAGE_DAY_KEY, *columns)])


def require_columns(
    df: DataFrame, required_schema: StructType, label: str
) -> DataFrame:
    """Validate the column names and types of ``df`` and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in required_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    return df


def require_column_type(
    df: DataFrame, column: str, *allowed_types: DataType
) -> DataType:
    """Return the allowed type that matches the column. Raise ``SchemaError`` if it is missing or none matches."""
    types_by_name = {dtype.simpleString(): dtype for dtype in allowed_types}
    actual_type = dict(df.dtypes).get(column)
    if actual_type not in types_by_name:
        raise SchemaError(
            f"{column} is {actual_type or 'missing'}, but must be {' or '.join(types_by_name)}"
        )
    return types_by_name[actual_type]
