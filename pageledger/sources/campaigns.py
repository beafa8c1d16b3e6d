"""Load campaign lists from a table or from inline definitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from numbers import Real

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.schemas import CAMPAIGN, require_columns


@dataclass(frozen=True)
class Campaign:
    """A campaign whose daily ``budget`` is allocated across the pages tagged with ``tag``."""

    name: str
    tag: str
    budget: float

    def __post_init__(self) -> None:
        if not isinstance(self.name, str) or not isinstance(self.tag, str):
            raise ValueError(f"a campaign's name and tag must be text: {self}")
        is_numeric = isinstance(self.budget, Real | Decimal) and not isinstance(
            self.budget, bool
        )
        if not is_numeric or not math.isfinite(self.budget):
            raise ValueError(f"a campaign's budget must be a finite number: {self}")


CampaignSource = DataFrame | str | Sequence[Campaign]


def load_campaigns(spark: SparkSession, source: CampaignSource) -> DataFrame:
    """Load and validate campaigns from a DataFrame, a Parquet path or an ordered sequence of ``Campaign`` objects."""
    if isinstance(source, str):
        df = spark.read.parquet(source)
    elif isinstance(source, DataFrame):
        df = source
    elif isinstance(source, Sequence) and all(
        isinstance(item, Campaign) for item in source
    ):
        columns = {
            "list_pos": pa.array(range(1, len(source) + 1), pa.int64()),
            "name": pa.array([campaign.name for campaign in source], pa.string()),
            "tag": pa.array([campaign.tag for campaign in source], pa.string()),
            "budget": pa.array(
                [float(campaign.budget) for campaign in source], pa.float64()
            ),
        }
        df = spark.createDataFrame(pa.table(columns))
    else:
        raise ValueError(f"not a campaign list: {source!r}")
    return require_columns(df, CAMPAIGN, "campaign list").select(*CAMPAIGN.names)


def fingerprint(campaigns_df: DataFrame) -> str:
    """Return a hash that identifies this version of the campaign list, regardless of row order or partitioning."""
    return campaigns_df.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*CAMPAIGN.names))))
    ).first()[0]
