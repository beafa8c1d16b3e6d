"""Deterministic train/test split of pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def assign_split(label_column: str) -> Column:
    """Assign each page to a split, deterministically holding out about 20% of labelled pages by url length."""
    return (
        F.when(F.col(label_column).isNull(), UNLABELLED)
        .when(F.length("url") % 5 == 0, TEST)
        .otherwise(TRAIN)
    )


def is_train() -> Column:
    """Return a predicate for rows whose ``subset`` is the training split."""
    return F.col("subset") == TRAIN
