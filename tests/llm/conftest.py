"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql import functions as F

from paywarden.llm import embeddings, simhash, substrings
from paywarden.llm.frames import checkpoint_to_parquet
from paywarden.llm.tasks import map_groups


@pytest.fixture
def largest_group(monkeypatch):
    """Return a callable that reports the row count of the largest group passed to `map_groups` during the test."""
    max_group_sizes = []

    def spy_map_groups(df, keys, *args, **kwargs):
        df = checkpoint_to_parquet(df)
        max_group_sizes.append(df.groupBy(keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args, **kwargs)

    for module in (embeddings, simhash, substrings):
        monkeypatch.setattr(module, "map_groups", spy_map_groups)
    return lambda: max(max_group_sizes)
