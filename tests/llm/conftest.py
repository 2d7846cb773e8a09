import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def documents_of(spark):
    """Builds documents from texts, with ids from 0 and columns whose names clash with results."""
    def build(texts):
        rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")
    return build
