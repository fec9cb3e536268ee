import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratingloom.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import CLASHING_NAMES, DOCUMENT_SCHEMA, edge_case_documents


@pytest.fixture
def documents(frame):
    """Build a documents DataFrame from texts, with ids starting at 0, or from full row tuples."""
    return lambda rows: frame(
        DOCUMENT_SCHEMA,
        *[
            row if isinstance(row, tuple) else (doc_id, row, "en", "web")
            for doc_id, row in enumerate(rows)
        ]
    )


@pytest.fixture
def odd_docs(documents):
    """Return the edge-case documents, with extra columns that each hold their own name to detect collisions."""
    return documents(edge_case_documents()).select(
        "*", *[F.lit(name).alias(name) for name in CLASHING_NAMES]
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
