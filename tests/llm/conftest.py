from __future__ import annotations

import os
from pathlib import Path

import pytest

from siltworks.llm import tiles


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files", False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def tiled_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of rows replicated into tiles each time oversized buckets are tiled."""
    counts = []
    original_covering_tiles = tiles.covering_tiles

    def covering_tiles_spy(*args):
        tiled_df = original_covering_tiles(*args)
        counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(tiles, "covering_tiles", covering_tiles_spy)
    return counts
