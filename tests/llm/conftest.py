"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.support.settings import session_settings
from tieout.distributed.settings import HOT_GROUP_ROWS_SETTING
from tieout.llm.queries import read_table
from tieout.llm.support.packets import TASK_RECORDS_SETTING
from tieout.llm.tokenizing import default_tokenizer_path


@pytest.fixture
def cramped_spark(spark):
    """Spark session with low size thresholds, so a small corpus is partitioned like a large one."""
    with session_settings(
        spark, {TASK_RECORDS_SETTING: "4000", HOT_GROUP_ROWS_SETTING: "20"}
    ):
        yield spark


@pytest.fixture(scope="session")
def small_corpus(spark, small_dir) -> list[tuple[int, str]]:
    return sorted(
        map(tuple, read_table(spark, small_dir).select("doc_id", "text").collect())
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())
