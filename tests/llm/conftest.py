"""Fixture that forces large-scale code paths on small inputs."""

import pytest

from pannier import runtime
from pannier.llm import near_duplicates


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Disable broadcast joins and lower the skew thresholds so a few rows make a hot key."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(near_duplicates, "HOLDERS_PER_SLICE", 4)
    monkeypatch.setattr(runtime, "MIN_SLICE_ROWS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
