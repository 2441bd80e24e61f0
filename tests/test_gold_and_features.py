"""Tests for the gold layer and customer features against hand-computed values."""

from datetime import datetime
from decimal import Decimal

from stakewatch.functions.money import cast_decimals_to_double
from stakewatch.plans import features, gold
from stakewatch.schemas import REQUEST_SCHEMA
from stakewatch.sources.records import from_records
from tests.comparing import assert_same_rows
from tests.inventing import LARGEST_AMOUNT, make_bet, make_event, make_events_df

SPORTS = "sports betting"


def collect_gold_rows(spark, *events, **options) -> list:
    return cast_decimals_to_double(
        gold.daily_activity(make_events_df(spark, *events), **options)
    ).collect()


def get_feature_row(spark, *events, **options):
    """Add a registration event for customer 'a' and return their single feature row."""
    history = make_events_df(spark, make_event("register"), *events)
    (row,) = cast_decimals_to_double(
        features.customer_features(history, **options)
    ).collect()
    return row


def test_daily_activity_aggregates_all_event_types(spark):
    rows = collect_gold_rows(
        spark,
        make_bet(wager="0.57", result=2),
        make_bet(number=None, wager="0.58", result=None),
        make_bet(wager=None, result="-0.5"),
        make_event("deposit", deposit_amount=20, wager_amount=999),
        make_event("deposit"),
        make_event("withdrawal", withdrawal_amount=3),
        make_event("flagged_high_risk"),
        make_event("Bet", wager_amount=999),
    )
    assert rows == [
        ("a", "2022-01-01", 2, 1.15, 0.57, 0.58, 0.58, 1.5, 2, 20.0, 1, 3.0, 1)
    ]


def test_duplicate_flags_fan_out_daily_rows_unless_deduplicated(spark):
    events = [make_bet(), *[make_event("flagged_high_risk")] * 3]
    assert len(collect_gold_rows(spark, *events)) == 3
    assert len(collect_gold_rows(spark, *events, dedupe_flags=True)) == 1
    duplicated, deduplicated = (
        get_feature_row(spark, *events, dedupe_flags=dedupe) for dedupe in (False, True)
    )
    assert (duplicated.total_wagered_amt, duplicated.is_high_risk) == (30, 3)
    assert (deduplicated.total_wagered_amt, deduplicated.is_high_risk) == (10, 1)


def test_event_types_are_not_merged_for_null_customer_id(spark):
    rows = collect_gold_rows(
        spark,
        make_bet(None),
        make_bet(None),
        make_event("deposit", None, deposit_amount=5),
    )
    assert_same_rows(
        ((row.num_bets, row.num_deposits) for row in rows), [(2, 0), (0, 1)]
    )


def test_largest_amounts_do_not_overflow_or_lose_precision(spark):
    max_bets = [make_bet(wager=LARGEST_AMOUNT, game_type=SPORTS)] * 1200
    history = make_events_df(
        spark, make_event("register"), *max_bets, *[make_event("flagged_high_risk")] * 2
    )
    assert gold.daily_activity(history).first().mean_wager == Decimal(LARGEST_AMOUNT)
    row = features.customer_features(history).first()
    assert row.total_wagered_amt == 2400 * Decimal(LARGEST_AMOUNT)
    assert row.avg_daily_wager == 1200 * Decimal(LARGEST_AMOUNT)
    assert row.sports_pct_of_wagers == Decimal("0.5")


def test_casino_from_zero_counts_bets_of_casino_only_customers(spark):
    slots_bet = make_bet(game_type="slots")
    assert get_feature_row(spark, slots_bet).casino_num_of_bets == 0
    corrected = get_feature_row(spark, slots_bet, casino_from_zero=True)
    assert (corrected.casino_num_of_bets, corrected.casino_pct_of_wagers) == (1, 1)


def test_division_by_zero_returns_zero(spark):
    row = get_feature_row(spark, make_event("deposit", deposit_amount=5))
    assert (row.lifetime_days, row.active_betting_days_freq, row.win_rate) == (0, 0, 0)
    assert row.deposit_freq == 1


def test_inactive_customer_has_zero_metrics_and_null_dates(spark):
    row = get_feature_row(spark, make_bet("someone else"))
    assert {value for value in row[3:]} == {0, None}
    assert (row.registration_date, row.last_active_date) == (None, None)


def test_dates_are_ordered_lexicographically(spark):
    row = get_feature_row(
        spark, make_bet(date="2022-9-01"), make_bet(date="2022-10-01")
    )
    assert (row.last_active_date, row.lifetime_days) == ("2022-9-01", -30)
    assert row.active_betting_days_freq == -0.07


def test_ratios_are_rounded_from_exact_quotient(spark):
    results = ["win"] * 23 + ["loss"] * 17
    row = get_feature_row(
        spark, *(make_bet(game_type=SPORTS, win_loss=result) for result in results)
    )
    assert row.sports_win_rate == 0.58


def test_point_in_time_features_exclude_events_on_or_after_request_date(spark):
    history = make_events_df(
        spark,
        make_bet(date="2022-01-01", wager=2),
        make_bet(date="2022-01-02", wager=10),
    )
    timestamps = [
        datetime(2022, 1, 1, 23),
        datetime(2022, 1, 2, 23),
        datetime(2022, 1, 3),
        None,
    ]
    requests = [
        {"request_id": n, "customer_id": "a", "requested_at": t}
        for n, t in enumerate(timestamps)
    ]
    result = features.point_in_time_features(
        from_records(spark, requests, REQUEST_SCHEMA), history
    )
    assert [row.avg_daily_wager for row in sorted(result.collect())] == [0, 2, 6, None]
