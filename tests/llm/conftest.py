"""Fixtures for the sample corpus."""

import pytest

from isopleth.llm.queries import read_table
from tests.support import collect_rows


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    """Return the text of every sample document, keyed by document ID."""
    return dict(
        collect_rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
