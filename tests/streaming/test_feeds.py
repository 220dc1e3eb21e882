from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortkit.streaming import claim_totals
from cohortkit.streaming.claim_totals import update_monthly_totals
from cohortkit.streaming.enrollment_upsert import update_latest_enrolment
from cohortkit.streaming.feed import STATE_SETTINGS, UpsertTable
from tests.support import assert_rows_equal
from tests.tables import write_rows


def line(line_id, claim_id, day, paid="1.10", status="P"):
    amount = paid and Decimal(paid)
    return dict(
        line_id=line_id,
        claim_id=claim_id,
        member_id="01",
        service_date=day,
        paid=amount,
        status=status,
    )


def test_monthly_totals_handle_duplicates_late_data_and_crash_recovery(
    spark, tmp_path, workspace, monkeypatch
):
    feed_dir = tmp_path / "feed"
    first = date(2020, 1, 1)
    last = date(2020, 1, 31)

    def update():
        return update_monthly_totals(spark, str(feed_dir), output=workspace.root)

    ignored = [line(8, 8, first, status="D"), line(9, 9, None)]
    write_rows(
        feed_dir / "1.parquet",
        "claim_lines",
        [line(1, 1, first), line(1, 1, first), line(2, 1, last), *ignored],
    )
    assert_rows_equal(update(), [("01", 2020, 1, 2, 1, 2, 2.2)])

    def upsert_then_fail(
        table, updates_df, batch_id, original_upsert=UpsertTable.upsert
    ):
        original_upsert(table, updates_df, batch_id)
        raise InterruptedError

    late_line = line(4, 1, date(2018, 3, 9), paid=None)
    write_rows(
        feed_dir / "2.parquet",
        "claim_lines",
        [line(1, 1, first), line(3, 2, last, "-0.20"), late_line],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        update()
    assert_rows_equal(
        update(), [("01", 2020, 1, 3, 2, 2, 2.0), ("01", 2018, 3, 1, 1, 1, 0.0)]
    )
    stored_lines_df = spark.read.parquet(f"{workspace.root}/lines").select(
        "month", "line_id"
    )
    assert_rows_equal(
        stored_lines_df, [(202001, 1), (202001, 2), (202001, 3), (201803, 4)]
    )
    assert not (Path(workspace.root) / "progress" / "state").exists()

    # Inject a corrupt file to check partition pruning: a batch for another month must not read it.
    (Path(workspace.root) / "lines" / "month=202001" / "damaged.parquet").write_text(
        "not Parquet"
    )
    write_rows(
        feed_dir / "3.parquet", "claim_lines", [line(5, 1, date(2018, 3, 9)), late_line]
    )
    assert_rows_equal(
        update(), [("01", 2020, 1, 3, 2, 2, 2.0), ("01", 2018, 3, 2, 1, 1, 1.1)]
    )


def test_late_arriving_span_does_not_overwrite_newer_span(spark, tmp_path, workspace):
    def ingest_spans(filename, *spans):
        columns = ("person_id", "span_id", "eff_date", "member_id")
        write_rows(
            tmp_path / "feed" / filename,
            "enrollment",
            [dict(zip(columns, span)) for span in spans],
        )
        latest_df = update_latest_enrolment(
            spark, str(tmp_path / "feed"), output=workspace.root
        )
        return latest_df.select("person_id", "span_id", "member_id")

    old, new = date(2018, 1, 1), date(2020, 1, 1)
    assert_rows_equal(
        ingest_spans("1.parquet", (1, 1, new, "*01 "), (2, 2, new, "02")),
        [(1, 1, "01"), (2, 2, "02")],
    )
    updated_df = ingest_spans(
        "2.parquet",
        (1, 7, old, "x"),
        (1, 8, None, "y"),
        (2, 3, new, " "),
        (3, 4, None, "03"),
    )
    assert_rows_equal(updated_df, [(1, 1, "01"), (2, 3, None), (3, 4, "03")])
    assert list(
        Path(workspace.root).rglob("*.changelog")
    ), "the state is not in RocksDB"
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_upsert_is_idempotent_across_snapshots(frame, workspace):
    table = UpsertTable(workspace, ["id"], snapshot_every=2)
    batches = [[(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, "c")]]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(frame(batches[batch_id], "id int, value string"), batch_id)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_large_batch_recomputes_affected_member_months_in_two_shuffles(
    frame, tmp_path, monkeypatch
):
    def recompute_totals(*lines):
        schema = "line_id long, claim_id long, member_id string, service_date date, paid decimal(12,2), status string"
        batch = frame([(*row, Decimal("1.10"), "P") for row in lines], schema)
        return claim_totals._append_and_recompute_totals(
            str(tmp_path / "lines"), claim_totals.filter_paid_lines(batch)
        )

    monkeypatch.setattr(claim_totals, "SMALL_BATCH_LINES", 0)
    first = date(2020, 12, 1)
    last = date(2020, 12, 31)
    recompute_totals((1, 1, "01", first), (2, 2, "01", first), (3, 3, "02", first))
    totals = recompute_totals(
        (1, 1, "01", first), (4, 1, "01", last), (4, 1, "01", last)
    )
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert_rows_equal(totals, [("01", 2020, 12, 3, 2, 2, 3.3)])


@pytest.mark.parametrize("small_batch_lines", [0, claim_totals.SMALL_BATCH_LINES])
def test_each_input_line_is_read_once(
    spark, tmp_path, workspace, monkeypatch, small_batch_lines
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(*args, original_read_feed=claim_totals.read_feed):
        lines = original_read_feed(*args)
        return lines.mapInArrow(count_rows, lines.schema)

    monkeypatch.setattr(claim_totals, "read_feed", read_and_count)
    monkeypatch.setattr(claim_totals, "SMALL_BATCH_LINES", small_batch_lines)
    feed_dir = tmp_path / "feed"
    day = date(2020, 1, 1)
    write_rows(
        feed_dir / "1.parquet", "claim_lines", [line(1, 1, day), line(2, 1, day)]
    )
    write_rows(
        feed_dir / "2.parquet", "claim_lines", [line(2, 1, day), line(3, 2, day)]
    )
    totals = update_monthly_totals(
        spark, str(feed_dir), files_per_batch=1, output=workspace.root
    )
    assert_rows_equal(totals, [("01", 2020, 1, 3, 2, 1, 3.3)])
    assert rows_read.value == 4


def test_monthly_totals_handle_empty_batches_null_ids_and_reused_line_id(
    spark, tmp_path, workspace
):
    def ingest_lines(filename, *lines):
        write_rows(tmp_path / "feed" / filename, "claim_lines", lines)
        return update_monthly_totals(
            spark, str(tmp_path / "feed"), output=workspace.root
        )

    day = date(2020, 1, 1)
    assert_rows_equal(ingest_lines("1.parquet"), [])
    null_member_totals = (None, 2020, 1, 1, 1, 1, 1.1)
    totals = ingest_lines(
        "2.parquet",
        line(None, 1, day),
        line(2, None, day),
        {**line(3, 3, day), "member_id": None},
    )
    assert_rows_equal(totals, [("01", 2020, 1, 2, 1, 1, 2.2), null_member_totals])
    totals = ingest_lines("3.parquet", line(None, 1, day), line(2, 2, day, "5.00"))
    assert_rows_equal(totals, [("01", 2020, 1, 3, 2, 1, 7.2), null_member_totals])
    assert_rows_equal(
        ingest_lines("4.parquet", line(8, 8, day, status="D"), line(9, 9, None)),
        totals.collect(),
    )
