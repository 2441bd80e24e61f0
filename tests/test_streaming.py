"""Test that streaming results match batch despite out-of-order data and mid-batch failures."""

from datetime import timedelta

import pytest

from stakewatch.functions.money import cast_decimals_to_double
from stakewatch.jobs import medallion
from stakewatch.operators.partitions import BY_MONTH, with_period
from stakewatch.schemas import EVENT_KEY
from stakewatch.sources import versions
from stakewatch.streaming import activity, flag_watch, ingestion, sessions
from stakewatch.streaming.runner import stream_feed
from stakewatch.streaming.sinks import append_batch, unseen
from tests.comparing import assert_same_rows, count_scanned_rows
from tests.inventing import (
    FEED_START,
    make_bet,
    make_delivery,
    make_event,
    make_events_df,
    make_feed_df,
)

MINUTES_PER_DAY = 24 * 60


def make_table_reader(table):
    return lambda warehouse: warehouse.read(table)


# Job name -> (job function, result reader, write operation after which the job is interrupted).
JOBS = {
    "stream_silver_fanout": (
        ingestion.fan_out,
        ingestion.routed_deliveries,
        "change",
    ),
    "stream_drop_resends": (
        ingestion.drop_resends,
        make_table_reader(ingestion.NEW_EVENTS),
        "append",
    ),
    "stream_daily_activity": (
        activity.track_daily_activity,
        make_table_reader(activity.LIVE_DAILY_ACTIVITY),
        "change",
    ),
    "stream_deposit_alerts": (
        activity.alert_on_deposits,
        make_table_reader(activity.DEPOSIT_ALERTS),
        "change",
    ),
    "stream_play_sessions": (
        sessions.track_sessions,
        lambda warehouse: cast_decimals_to_double(
            make_table_reader(sessions.SESSIONS)(warehouse)
        ),
        "change",
    ),
    "stream_bets_after_flag": (
        flag_watch.watch_flagged_customers,
        make_table_reader(flag_watch.BETS_AFTER_FLAG),
        "change",
    ),
}


def process_arrivals(warehouse, job, *batches, read=stream_feed):
    landing_path = warehouse.path("landing")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_path)
    job(warehouse, read(warehouse.spark, landing_path)).awaitTermination()


def test_deduplication_skips_files_of_other_customers(spark, warehouse, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    history = [
        make_bet(f"c{i:03}", f"2022-0{month}-01")
        for i in range(400)
        for month in (1, 2)
    ]
    medallion.overwrite_table(
        warehouse, medallion.BRONZE_TABLE, make_events_df(spark, *history), BY_MONTH
    )
    late_bets = [
        make_bet("c007"),
        make_bet("c007", "2022-02-01"),
        make_bet("c007", "2022-02-01", wager=4),
    ]
    batch_df = with_period(make_events_df(spark, *late_bets), BY_MONTH)
    new_events_df = unseen(
        batch_df, warehouse.read_partitioned(medallion.BRONZE_TABLE), EVENT_KEY
    )
    assert [row.wager_amount for row in new_events_df.collect()] == [4]
    assert 0 < count_scanned_rows(new_events_df) < len(history) / 3


def test_micro_batch_appends_are_idempotent_and_compacted(spark, warehouse):
    for batch_id in (*range(10), 9, 10):
        append_batch(
            warehouse, "numbers", spark.range(batch_id, batch_id + 1), batch_id
        )
    assert sorted(warehouse.read("numbers").collect()) == [(n,) for n in range(11)]
    assert (
        len(versions.get_current_version(spark, warehouse.path("numbers")).changes) == 1
    )


def test_late_bet_merges_two_sessions_across_midnight(spark, warehouse):
    def make_bets_df(*minutes):
        return make_feed_df(
            spark, *(make_delivery(int(m), m, make_bet()) for m in minutes)
        )

    def get_session_bounds():
        rows = (
            warehouse.read(sessions.SESSIONS)
            .select("session_start", "session_end")
            .collect()
        )
        return sorted(
            tuple((ts - FEED_START) / timedelta(minutes=1) for ts in row)
            for row in rows
        )

    process_arrivals(
        warehouse,
        sessions.track_sessions,
        make_bets_df(
            MINUTES_PER_DAY - 30, MINUTES_PER_DAY + 30, MINUTES_PER_DAY + 60.5
        ),
    )
    assert len(get_session_bounds()) == 3
    process_arrivals(warehouse, sessions.track_sessions, make_bets_df(MINUTES_PER_DAY))
    assert get_session_bounds() == [
        (MINUTES_PER_DAY - 30, MINUTES_PER_DAY + 30),
        (MINUTES_PER_DAY + 60.5, MINUTES_PER_DAY + 60.5),
    ]


def test_late_flag_matches_previously_processed_bets(spark, warehouse):
    bets = [
        make_delivery(i, m, make_bet())
        for i, m in enumerate(
            [10, 10.01, MINUTES_PER_DAY + 10, MINUTES_PER_DAY + 10.01]
        )
    ]
    flag = make_delivery(9, 10, make_event("flagged_high_risk"))
    process_arrivals(
        warehouse, flag_watch.watch_flagged_customers, make_feed_df(spark, *bets)
    )
    process_arrivals(
        warehouse, flag_watch.watch_flagged_customers, make_feed_df(spark, flag)
    )
    matches_df = warehouse.read(flag_watch.BETS_AFTER_FLAG).select(
        "flag_delivery_id", "bet_delivery_id"
    )
    assert_same_rows(matches_df.collect(), [(9, 1), (9, 2)])


def test_running_stream_processes_new_deliveries(spark, warehouse):
    landing_path = warehouse.path("landing")
    make_feed_df(spark).write.parquet(landing_path)
    query = activity.alert_on_deposits(
        warehouse, stream_feed(spark, landing_path), every="1 second"
    )
    try:
        for i, expected_alerts in enumerate([0, 0, 4]):
            deposit_df = make_feed_df(spark, make_delivery(i, i, make_event("deposit")))
            deposit_df.write.mode("append").parquet(landing_path)
            query.processAllAvailable()
            assert warehouse.read(activity.DEPOSIT_ALERTS).count() == expected_alerts
    finally:
        query.stop()
