import os

import pytest


@pytest.fixture(scope="session")
def snapshot(request):
    """Return the snapshot directory. Synthetic ledgers have no corpus, so they use the default."""
    name = request.config.getoption("--snapshot", "sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01" if ":" in name else name)
