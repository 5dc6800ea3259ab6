"""Streams fed in shuffled pieces, stopped and restarted, end where the batch definitions do."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from celltide.errors import ConfigError, DataQualityError
from celltide.functions.levels import DEFAULT_LIMITS
from celltide.operators.models import RiskModel
from celltide.queries import live
from celltide.queries.landing import STREAM_LANDING_INGEST_SQL
from celltide.sources import tables
from celltide.sources.inputs import read_input, stream_table
from celltide.sources.lake import Lake
from celltide.streaming.activity import start_activity_stream
from celltide.streaming.closing import (
    compute_high_water_mark,
    start_closed_hours_stream,
)
from celltide.streaming.landing import (
    ingest_landing_table_backlog,
    start_landing_folder_stream,
)
from celltide.streaming.risk import start_risk_stream
from tests.awkward import make_edge_case_tables
from tests.builders import (
    HEADER,
    MODELS,
    landing_file_rows,
    file_name,
    hour,
    write_landing_file,
    csv_line,
    raw_row,
    hourly_series,
    values,
    write_table,
)
from tests.comparing import assert_same_rows, run_sql


class FileStreamSource:
    """A folder that rows arrive in, one file at a time."""

    def __init__(self, spark, folder, layout):
        self._spark = spark
        self._folder = Path(folder, "feed")
        self._layout = layout
        self._files = 0

    def send(self, rows):
        """Add a file, and return a fresh stream over the folder."""
        self._files += 1
        write_table(self._folder / f"{self._files}.parquet", self._layout, rows)
        return stream_table(self._spark, str(self._folder), self._layout, batch_bytes=1)


def assert_table_matches_sql(lake, table, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert_same_rows(
        lake.read(table).select([name for name, _ in columns]).collect(), rows
    )


def rows_written_by(stream, lake, table):
    """The cells and times in the files that a stream adds to a table."""
    before = set(lake.snapshot().paths(table))
    stream().awaitTermination()
    after = set(lake.snapshot().paths(table))
    assert before < after
    return values(lake.spark.read.parquet(*after - before), *table.key)


def crash_before_checkpoint_commit(start, monkeypatch):
    """Stop a stream at the worst moment: its batch is published, but its checkpoint doesn't know."""
    publish = Lake._publish

    def publish_and_crash(lake, release):
        publish(lake, release)
        raise SystemError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went down"
    ):
        patch.setattr(Lake, "_publish", publish_and_crash)
        start().awaitTermination()


def test_live_sums_alerts_and_flags_survive_any_order_and_a_crash(
    spark, lake, tmp_path, awkward_dir, monkeypatch
):
    rows = make_edge_case_tables()["raw_activity"]
    random.Random(5).shuffle(rows)
    feed = FileStreamSource(spark, tmp_path, "raw_activity")
    history = read_input(spark, awkward_dir, "warehouse_activity")

    def start(piece, facts=history):
        return start_activity_stream(lake, feed.send(piece), DEFAULT_LIMITS, facts)

    start(rows[:200]).awaitTermination()
    assert not lake.read(tables.LIVE_ALERTS).isEmpty()
    crash_before_checkpoint_commit(lambda: start(rows[200:-3]), monkeypatch)
    start(rows[-3:], facts=history.limit(0)).awaitTermination()

    assert_table_matches_sql(
        lake, tables.LIVE_HOURLY, live.STREAM_HOURLY_GRID_ACTIVITY_SQL, awkward_dir
    )
    assert_table_matches_sql(
        lake, tables.LIVE_ALERTS, live.STREAM_THRESHOLD_ALERTS_SQL, awkward_dir
    )
    assert_table_matches_sql(
        lake, tables.LIVE_SCORES, live.STREAM_ANOMALY_FLAGS_SQL, awkward_dir
    )
    assert lake.read(tables.QUARANTINED_LIVE).count() == 3


def test_a_stream_refuses_to_start_without_the_checkpoint_of_its_tables(
    spark, lake, tmp_path
):
    with lake.release() as release:
        release.marks["live_activity_batch"] = 4
    with pytest.raises(ConfigError, match="checkpoint"):
        start_activity_stream(
            lake, FileStreamSource(spark, tmp_path, "raw_activity").send([])
        )


def test_closed_hours_are_appended_once(spark, lake, tmp_path, monkeypatch):
    feed = FileStreamSource(spark, tmp_path, "raw_activity")

    def start(*offsets):
        return start_closed_hours_stream(
            lake, feed.send([raw_row(1, offset, smsin=1.0) for offset in offsets])
        )

    start(50, 50.5, 52).awaitTermination()
    assert lake.read(tables.CLOSED_HOURS).isEmpty()
    crash_before_checkpoint_commit(lambda: start(50, 53), monkeypatch)
    start(53).awaitTermination()
    start(50, 56).awaitTermination()
    closed = values(lake.read(tables.CLOSED_HOURS), "ts", "total_activity")
    assert closed == [(hour(50), 3), (hour(52), 1), (hour(53), 2)]
    assert values(lake.read(tables.LATE_HOURS), "ts", "record_count") == [(hour(50), 1)]


@pytest.mark.parametrize("pieces", [1, 3])
def test_closed_open_late_and_refused_records_add_up(spark, lake, tmp_path, pieces):
    rows = make_edge_case_tables()["raw_activity"]
    feed = FileStreamSource(spark, tmp_path, "raw_activity")
    start_closed_hours_stream(
        lake, [feed.send(rows[piece::pieces]) for piece in range(pieces)][-1]
    ).awaitTermination()
    counted = [
        values(lake.read(table), "record_count")
        for table in (tables.CLOSED_HOURS, tables.OPEN_HOURS)
    ]
    late = values(lake.read(tables.LATE_HOURS), "record_count")
    refused = lake.read(tables.QUARANTINED_CLOSING)
    assert sum(
        count
        for part in (*counted, late, values(refused, "copies"))
        for (count,) in part
    ) == len(rows)
    assert bool(late) == (pieces > 1)


def test_a_record_from_the_future_closes_nothing(spark, lake, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "raw_activity")
    for offsets in ([0, 1], [9000], [1, 2, 4]):
        records = feed.send([raw_row(1, offset, smsin=1.0) for offset in offsets])
        start_closed_hours_stream(lake, records).awaitTermination()
    assert values(lake.read(tables.CLOSED_HOURS), "ts", "record_count") == [
        (hour(0), 1),
        (hour(1), 2),
    ]
    assert values(lake.read(tables.OPEN_HOURS), "ts") == [
        (hour(2),),
        (hour(4),),
        (hour(9000),),
    ]


def test_a_feed_is_followed_across_an_outage_but_not_to_stray_times():
    assert (
        compute_high_water_mark(
            {-9000: 1, 0: 50, 1: 50, 100: 80, 101: 80, 9000: 3}, lateness_hours=2
        )
        == 101
    )


def test_one_late_record_writes_only_its_own_cell_and_hour(spark, lake, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "raw_activity")
    rows = [
        raw_row(cell, offset, smsin=1.0) for cell in range(5) for offset in range(30)
    ]
    start_activity_stream(lake, feed.send(rows)).awaitTermination()
    late = feed.send([raw_row(3, 2, smsin=4.0)])
    assert rows_written_by(
        lambda: start_activity_stream(lake, late), lake, tables.LIVE_HOURLY
    ) == [(3, hour(2))]
    assert values(lake.read(tables.LIVE_HOURLY), "total_activity") == [(1,)] * 149 + [
        (5,)
    ]


def test_one_late_row_writes_only_the_scores_that_it_changes(spark, lake, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "warehouse_activity")
    model = RiskModel(**MODELS[1])
    rows = hourly_series(1, range(1, 81)) + hourly_series(2, range(1, 81))
    start_risk_stream(lake, feed.send(rows[:30] + rows[31:]), model).awaitTermination()
    written = rows_written_by(
        lambda: start_risk_stream(lake, feed.send([rows[30]]), model),
        lake,
        tables.LIVE_RISK,
    )
    assert written == [(1, hour(offset)) for offset in range(30, 42)]


def test_risk_scores_are_corrected_by_late_rows(spark, lake, tmp_path, awkward_dir):
    chance = random.Random(6)
    pieces = [[], [], [], []]
    for row in make_edge_case_tables()["warehouse_activity"]:
        is_late = row["ts"] >= hour(100) and chance.random() < 0.05
        pieces[
            3 if is_late else (row["ts"] >= hour(5)) + (row["ts"] >= hour(130))
        ].append(row)
    feed = FileStreamSource(spark, tmp_path, "warehouse_activity")
    for piece in (1, 2, 0, 3):
        start_risk_stream(
            lake, feed.send(pieces[piece]), RiskModel(**MODELS[1])
        ).awaitTermination()
    assert_table_matches_sql(
        lake, tables.LIVE_RISK, live.STREAM_RISK_SCORING_SQL, awkward_dir
    )


def test_a_late_idle_row_can_withdraw_a_score(spark, lake, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "warehouse_activity")
    model = RiskModel(**MODELS[1])
    start_risk_stream(
        lake, feed.send(hourly_series(1, [9] * 7 + [0] * 5, first=2, step=2)), model
    ).awaitTermination()
    assert values(lake.read(tables.LIVE_RISK), "feature_timestamp") == [(hour(24),)]
    start_risk_stream(
        lake, feed.send(hourly_series(1, [0], first=23)), model
    ).awaitTermination()
    assert values(lake.read(tables.LIVE_RISK), "feature_timestamp") == [(hour(23),)]


def test_deliveries_count_once_wherever_batches_cut_them(
    spark, lake, tmp_path, awkward_dir, monkeypatch
):
    lines = make_edge_case_tables()["landing_lines"]
    feed = FileStreamSource(spark, tmp_path, "landing_lines")
    random.Random(7).shuffle(lines)
    crash_before_checkpoint_commit(
        lambda: ingest_landing_table_backlog(lake, feed.send(lines[0::3])), monkeypatch
    )
    feed.send(lines[1::3])
    ingest_landing_table_backlog(lake, feed.send(lines[2::3]), load_bytes=1)
    assert_table_matches_sql(
        lake, tables.LANDED_HOURLY, STREAM_LANDING_INGEST_SQL, awkward_dir
    )
    assert lake.read(tables.INGESTION_LOG).count() == 15
    assert lake.read(tables.WAITING_LINES).isEmpty()


def test_lines_for_a_judged_delivery_are_kept_and_fail_one_call(spark, lake, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "landing_lines")
    lines = landing_file_rows(
        file_name("a"), [HEADER, csv_line(1, 0, "2"), csv_line(1, 0, "3")]
    )
    ingest_landing_table_backlog(lake, feed.send(lines[:2]))
    with pytest.raises(DataQualityError, match=file_name("a")):
        ingest_landing_table_backlog(
            lake,
            feed.send(
                lines[2:]
                + landing_file_rows(file_name("b"), [HEADER, csv_line(1, 0, "10")])
            ),
        )
    ingest_landing_table_backlog(lake, feed.send([]))
    assert values(lake.read(tables.REJECTED_LINES), "line_text") == [
        (csv_line(1, 0, "3"),)
    ]
    assert values(lake.read(tables.LANDED_HOURLY), "total_activity") == [(12,)]


def test_a_watched_folder_adds_later_files_to_stored_hours(lake, tmp_path):
    folder = tmp_path / "landing"
    write_landing_file(
        folder, file_name("a"), [HEADER, csv_line(1, 0, "2"), csv_line(1, 0, "3")]
    )
    write_landing_file(folder, file_name("b"), [HEADER])
    start_landing_folder_stream(lake, str(folder)).awaitTermination()
    write_landing_file(folder, file_name("b"), [HEADER, csv_line(1, 0, "10")])
    write_landing_file(folder, file_name("c"), [HEADER, csv_line(1, 0, "100")])
    start_landing_folder_stream(lake, str(folder)).awaitTermination()
    assert values(
        lake.read(tables.LANDED_HOURLY), "total_activity", "line_count", "file_count"
    ) == [(115, 4, 3)]
    assert [path.name for path in Path(lake.zones["rejected"]).glob("*.csv")] == [
        file_name("b")
    ]
