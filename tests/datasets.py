"""Where the given tables live: folders below TEST_DATA_DIR."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """Folder of one set of given tables below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
