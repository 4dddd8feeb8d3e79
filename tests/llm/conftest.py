"""Fixtures for the corpus operators."""

import pytest

from dealwake.session import MAX_BROADCAST_BYTES_CONF


@pytest.fixture
def without_broadcasts(configure):
    """Exercise the large-table code paths by disabling broadcasts and splitting groups across Arrow batches."""
    configure(MAX_BROADCAST_BYTES_CONF, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
