"""Parse and validate JSON dump lines into typed page-days, assigning a status to each line."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.functions import json_values as json
from pageledger.plans.lookups import broadcast_if_small
from pageledger.schemas import PAGE_DAY, PAGE_DAY_KEY

LOADED = "loaded"
SUPERSEDED = "superseded"
MALFORMED = "malformed"
BAD_KEY = "bad_key"
BAD_VALUE = "bad_value"

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _all_valid(values: Column, validator: Callable[[Column], Column]) -> Column:
    """Return true if every element passes ``validator``. A null collection or null element gives false."""
    return F.coalesce(F.forall(values, validator), F.lit(False))


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "tags": lambda value: _all_valid(json.array_elements(value), json.is_string),
    "revs": lambda value: _all_valid(F.map_values(json.members(value)), json.is_number),
    "rev": json.is_number,
    "pic": json.is_number,
    "pif": json.is_number,
    "pi": lambda value: json.is_integer(value) & value.try_cast("int").isNotNull(),
    "counts": lambda value: _all_valid(
        F.map_values(json.members(value)), json.is_integer
    ),
}


def _first_error() -> Column:
    """Return a line's first validation error, or null if valid. Expects ``members`` and a column for each field."""
    url, date = F.col("url"), F.col("date")
    date_str = F.when(json.is_string(date), date.cast("string"))
    is_valid_url = json.is_string(url) & (url.cast("string") != "")
    is_valid_date = F.coalesce(
        date_str.rlike(_DAY_PATTERN) & date_str.try_cast("date").isNotNull(),
        F.lit(False),
    )
    value_checks = [
        json.is_absent(F.col(name)) | validator(F.col(name))
        for name, validator in _VALIDATORS.items()
    ]
    return (
        F.when(F.col("members").isNull(), MALFORMED)
        .when(~(is_valid_url & is_valid_date), BAD_KEY)
        .when(~reduce(operator.and_, value_checks), BAD_VALUE)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into page-day columns, and record each invalid line's first error in ``fault``.

    The error is ``malformed`` if the line is not a JSON object, ``bad_key`` if it lacks a non-empty url or a
    valid ``yyyy-MM-dd`` date, and ``bad_value`` if a field has the wrong JSON type. Unknown fields are
    ignored. The raw text is kept only for invalid lines.
    """
    is_valid = F.col("fault").isNull()
    typed_columns = [
        F.when(is_valid, F.col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in PAGE_DAY
    ]
    return (
        json.with_parsed_json(
            lines.select("line_no", "line"), F.col("line"), "document"
        )
        .withColumn("members", json.members(F.col("document")))
        .withColumns({name: F.col("members")[name] for name in PAGE_DAY.names})
        .withColumn("fault", _first_error())
        .select(
            "line_no",
            "fault",
            F.when(~is_valid, F.col("line")).alias("line"),
            *typed_columns,
        )
    )


def with_status(parsed: DataFrame) -> DataFrame:
    """Add ``status``: the validation error, ``superseded`` if a later valid line has the same key, or ``loaded``."""
    # Join on duplicate keys only, and find their last line by aggregation, since one key may dominate the dump.
    duplicate_keys = (
        parsed.filter(F.col("fault").isNull())
        .groupBy(*PAGE_DAY_KEY)
        .agg(F.max("line_no").alias("last_line"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
        .drop("lines")
    )
    status = F.coalesce(
        "fault",
        F.when(F.col("line_no") < F.col("last_line"), SUPERSEDED).otherwise(LOADED),
    )
    lines = parsed.join(broadcast_if_small(duplicate_keys), list(PAGE_DAY_KEY), "left")
    return lines.select("line_no", status.alias("status"), "line", *PAGE_DAY.names)
