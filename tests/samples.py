"""Where the sample tables lie."""

import os

#: Folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd); no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)
