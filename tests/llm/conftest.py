import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def every_key_is_hot(monkeypatch, settings):
    """Force salted shuffle joins to simulate a large, skewed corpus."""
    monkeypatch.setattr("gradehouse.operators.salting.HOT_ROWS", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
