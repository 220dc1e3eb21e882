"""Fixtures that generate synthetic documents for the corpus tests."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.texts import DOCUMENT_SCHEMA, TextGenerator

# Property-based tests compete with Spark for resources, so Hypothesis timing checks are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture
def writer() -> TextGenerator:
    return TextGenerator(seed=7)


@pytest.fixture
def docs_of(frame):
    """Return a factory that builds a repartitioned documents DataFrame from ``{doc_id: text}`` or rows."""

    def make_docs(texts, num_partitions: int = 3):
        return frame(
            texts.items() if isinstance(texts, dict) else texts, DOCUMENT_SCHEMA
        ).repartition(num_partitions)

    return make_docs
