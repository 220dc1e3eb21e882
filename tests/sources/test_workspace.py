import math

import pytest

from cohortkit.session import CHECKPOINT_SETTING
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace
from tests.support import assert_rows_equal, read_report
from tests.tables import write_rows


def test_save_overwrites_existing_output(spark, workspace):
    workspace.save("table", spark.range(3))
    workspace.save("table", spark.range(1))
    assert_rows_equal(workspace.read("table"), [(0,)])


def test_failed_publish_preserves_previous_output(spark, workspace):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    workspace.save("table", spark.range(1))
    with pytest.raises(InterruptedError):
        workspace.publish("table", write_then_fail)
    assert_rows_equal(workspace.read("table"), [(0,)])
    assert_rows_equal(workspace.save("table", spark.range(2)), [(0,), (1,)])


def test_stage_is_reused_only_when_inputs_match(spark, workspace):
    workspace.stage("step", "june", lambda: spark.range(1))
    assert_rows_equal(
        workspace.stage("step", "june", lambda: pytest.fail("built again")), [(0,)]
    )
    assert workspace.stage("step", "july", lambda: spark.range(2)).count() == 2


def test_read_raises_on_missing_output(workspace):
    assert workspace.location("table") is None
    with pytest.raises(FileNotFoundError):
        workspace.read("table")


def test_report_accepts_dataframes_and_callables(spark, workspace):
    workspace.report(ready=spark.range(1), built=lambda: spark.range(2))
    assert (
        len(read_report(workspace, "ready")),
        len(read_report(workspace, "built")),
    ) == (1, 2)


def test_root_defaults_to_unique_path_in_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert Workspace(spark).root != Workspace(spark).root


def test_nan_in_source_table_is_read_as_null(spark, make_tables):
    source_dir = make_tables(care_roster=[{"row_no": 1, "urgency": math.nan}])
    assert_rows_equal(
        Tables(spark, source_dir)["care_roster"].select("row_no", "urgency"),
        [(1, None)],
    )


def test_signature_changes_when_file_is_added(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    write_rows(
        tmp_path / "contacts.parquet" / "a.parquet", "contacts", [{"case_id": 1}]
    )
    before = tables.signature("contacts")
    assert tables.signature("contacts") == before
    write_rows(
        tmp_path / "contacts.parquet" / "b.parquet", "contacts", [{"case_id": 2}]
    )
    assert tables.signature("contacts") != before
