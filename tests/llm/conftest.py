from pathlib import Path

import pytest

from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def corpus(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture
def as_if_huge(configure):
    """Force small inputs to use the code paths for large datasets."""
    configure(LARGE_DATA_CONF)
