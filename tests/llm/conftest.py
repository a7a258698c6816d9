"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from hypothesis import settings

from bursar.llm.recipe import TOKENIZER_FILE
from bursar.sources.scratch import Scratch

settings.register_profile("corpus", deadline=None, database=None, derandomize=True)
settings.load_profile("corpus")


@pytest.fixture
def dice():
    return random.Random(0)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}.")
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


@pytest.fixture
def whole_plan(monkeypatch, capsys):
    """Return a function that captures the physical plans of a DataFrame and its materialized intermediate tables."""
    original_save = Scratch.save

    def explain_and_save(self, name, df):
        df.explain()
        return original_save(self, name, df)

    def capture_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    return capture_plans
