"""Fixtures that load the modelling extract into pandas for brute-force reference implementations of the jobs."""

import pandas as pd
import pytest

from tests.support import load


@pytest.fixture(scope="session")
def records(data_dir) -> pd.DataFrame:
    return load(data_dir, "member_years").set_index("record_id").sort_index()


@pytest.fixture(scope="session")
def labelled(records) -> pd.DataFrame:
    return records[records.lapsed.notna()]
