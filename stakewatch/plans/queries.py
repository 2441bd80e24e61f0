"""Entry points for running read-only analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.functions.money import cast_decimals_to_double
from stakewatch.plans import (
    behaviour,
    customers,
    features,
    gold,
    ledger,
    profiling,
    quality,
    revenue,
    risk,
    sketches,
)
from stakewatch.plans.facts import event_facts
from stakewatch.schemas import EVENT_COLUMNS
from stakewatch.sources.datasets import read_events, read_feed, read_requests


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_facts(read_events(spark, data_dir))


def _read_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_events = read_feed(spark, data_dir).selectExpr(*EVENT_COLUMNS)
    return read_events(spark, data_dir).unionByName(feed_events)


def daily_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bet count, wager amounts and net winnings per customer-day."""
    return cast_decimals_to_double(gold.daily_bets(read_events(spark, data_dir)))


def daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit count and total per customer-day."""
    return cast_decimals_to_double(gold.daily_deposits(read_events(spark, data_dir)))


def daily_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawal count and total per customer-day."""
    return cast_decimals_to_double(gold.daily_withdrawals(read_events(spark, data_dir)))


def daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged customer-days with their flag counts."""
    return gold.daily_flags(read_events(spark, data_dir))


def gold_daily_activity_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity without duplicate rows from repeated flags, so it is safe to sum."""
    return cast_decimals_to_double(
        gold.daily_activity(read_events(spark, data_dir), dedupe_flags=True)
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals, averages and frequencies for each active customer."""
    return cast_decimals_to_double(
        features.customer_activity(read_events(spark, data_dir))
    )


def sports_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sports bet count, amount wagered, net winnings and win count."""
    return cast_decimals_to_double(
        features.sports_activity(read_events(spark, data_dir))
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35 demographic, account and betting features for each registration."""
    return cast_decimals_to_double(
        features.customer_features(read_events(spark, data_dir))
    )


def corrected_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features with days deduplicated and casino-only customers' casino play included."""
    events = read_events(spark, data_dir)
    corrected = features.customer_features(
        events, dedupe_flags=True, casino_from_zero=True
    )
    return cast_decimals_to_double(corrected)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request with model features built from events before its date."""
    requests = read_requests(spark, data_dir)
    return features.point_in_time_features(requests, read_events(spark, data_dir))


def registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dated history of each customer's gender and age band."""
    return customers.registration_history(_read_history_and_feed(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by event type."""
    return quality.event_quality_report(read_events(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose amounts are duplicated or dropped across silver, gold and features."""
    return quality.layer_reconciliation(read_events(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose opening balance differs from the previous closing balance."""
    return ledger.balance_breaks(read_events(spark, data_dir))


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs missing from both the history and the feed."""
    return ledger.transaction_gaps(_read_history_and_feed(spark, data_dir))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's month-end balances."""
    return ledger.month_end_balances(read_events(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total wagers, net loss, deposits and withdrawals."""
    return revenue.customer_spend(_read_facts(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide customer counts, wagers, revenue and cash flow per day."""
    return revenue.daily_kpis(_read_facts(spark, data_dir))


def game_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate players, wagers, revenue and margin by month and game, with totals."""
    return revenue.game_revenue_rollup(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bettor retention by month for each monthly sign-up cohort."""
    return revenue.cohort_retention(_read_facts(spark, data_dir))


def risk_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flag rate and the mean and median net loss by gender and age band."""
    events = read_events(spark, data_dir)
    return risk.risk_by_demographics(
        customers.first_registrations(events), event_facts(events)
    )


def top_monthly_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by net loss for each month."""
    return risk.top_monthly_losses(_read_facts(spark, data_dir))


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of losses by percentile of customers with a net loss."""
    return risk.loss_concentration(_read_facts(spark, data_dir))


def activity_around_first_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in the 30 days before and after each customer's first flag."""
    return risk.activity_around_first_flag(_read_facts(spark, data_dir))


def time_to_first_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of remaining unflagged, by days since registration."""
    return risk.time_to_first_flag(_read_facts(spark, data_dir))


def deposit_limit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers each candidate monthly deposit limit would have affected."""
    return risk.deposit_limit_impact(_read_facts(spark, data_dir))


def rolling_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's wagers, losses and deposits over the trailing 7 and 30 days."""
    return behaviour.rolling_exposure(_read_facts(spark, data_dir))


def wager_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a customer wagered far more than their baseline."""
    return behaviour.wager_spike_days(read_events(spark, data_dir))


def loss_chasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each customer increases their wager immediately after a loss."""
    return behaviour.loss_chasing(read_events(spark, data_dir))


def losing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's longest streak of losing bets."""
    return behaviour.losing_streaks(read_events(spark, data_dir))


def redeposit_after_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each withdrawal to the customer's next deposit within a week."""
    return behaviour.redeposit_after_withdrawal(read_events(spark, data_dir))


def game_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between games for flagged and unflagged customers."""
    return behaviour.game_transitions(read_events(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active bettors."""
    return sketches.approx_active_customers(_read_facts(spark, data_dir))


def approx_wager_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper wager percentiles for each game."""
    return sketches.approx_wager_quantiles(read_events(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with an outsized share of bets, deposits or withdrawals."""
    return sketches.approx_heavy_customers(read_events(spark, data_dir))


def risk_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's summary statistics for flagged and unflagged customers."""
    return profiling.feature_contrast(
        features.labelled_features(read_events(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model features and the label."""
    return profiling.feature_correlations(
        features.labelled_features(read_events(spark, data_dir))
    )
