import duckdb
import hypothesis
import pytest
from tokenizers import Tokenizer

from closebell.llm.chunk_cache import resolve_tokenizer_path
from closebell.llm.queries import WORD_TOKENIZER
from tests.support import LARGE_DATA_CONF, settings

# A test's first example often includes import time, so deadlines would be flaky. Derandomize for reproducible runs.
hypothesis.settings.register_profile(
    "untimed",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def word_ids():
    """Return a function that encodes text to reference token IDs using the word tokenizer from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def sample_sql(sample):
    """Yield a function that runs a DuckDB query on the sample documents, labels, pages and benchmark tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).fetchall()
