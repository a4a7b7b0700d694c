"""Model fixtures shared across test modules."""

import pytest

from airtime.llm.pii import SpanModel, fit_span_model
from airtime.llm.pii_examples import generate_synthetic_examples
from airtime.llm.tokenizer import Tokenizer, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def span_model(spark) -> SpanModel:
    return fit_span_model(generate_synthetic_examples(spark))
