"""Where the tests find their tables: TEST_DATA_DIR names the folder that
holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)
