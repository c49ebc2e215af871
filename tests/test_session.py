"""Test that the library preserves existing Spark session settings."""

from __future__ import annotations

import pytest

from tests.awkward_tables import TABLES
from tests.support import write_tables
from voltreel import plans
from voltreel.session import build_session, scoped_settings


def test_defaults_do_not_override_existing_settings(spark):
    with scoped_settings(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        assert build_session().conf.get("spark.sql.files.openCostInBytes") == "8m"


@pytest.mark.parametrize("name", ["rating_prediction", "running_click_count_stream"])
def test_jobs_restore_session_settings(spark, tmp_path, name):
    original_settings = spark.conf.getAll
    getattr(plans, name)(spark, write_tables(tmp_path, **TABLES))
    assert spark.conf.getAll == original_settings
