"""Tests that job output and ranking order are unchanged when shuffle output is lost mid-run."""

from __future__ import annotations

import pytest

from pageledger.queries.catalog import all_queries
from tests.support.losses import assert_recovers_from_shuffle_loss
from tests.support.settings import NO_BROADCAST_CONF


@pytest.mark.parametrize(
    "name",
    [
        "revenue_day_job",
        "share_enrichment_job",
        "apply_column_writes",
        "exact_micro_allocation",
    ],
)
def test_shuffle_loss_does_not_change_results(spark, odd_dir, settings, name):
    settings(NO_BROADCAST_CONF)
    assert_recovers_from_shuffle_loss(spark, all_queries()[name], odd_dir)
