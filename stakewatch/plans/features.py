"""Per-customer features: demographics, account activity and betting activity.

Amounts stay exact decimals here; see :func:`stakewatch.functions.money.cast_decimals_to_double`.
Some column names are misleading, but are kept because models and reports depend on them:

* ``active_betting_days`` counts all gold rows with a date, including those without a bet.
* ``registration_date`` is the first activity date in lexicographic order.
* ``total_num_of_wins`` counts days that ended in profit, and ``win_rate`` divides it by bets.
"""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns, filtered_aggregates
from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.events import IS_REGISTRATION, IS_SPORTS_BET
from stakewatch.functions.money import (
    MONEY_TOTAL,
    count_ratio,
    cast_decimals_to_double,
    money_ratio,
)
from stakewatch.operators.joins import lookup_join, rows_in
from stakewatch.plans.customers import DEMOGRAPHICS, first_registrations
from stakewatch.plans.gold import daily_activity_with_copies
from stakewatch.schemas import LABEL, MODEL_FEATURES

# Feature table columns that follow the key and demographics, in schema order.
ACTIVITY_FEATURES = (
    "active_betting_days",
    "total_num_of_bets",
    "avg_daily_bets",
    "total_wagered_amt",
    "avg_daily_wager",
    "total_win_loss_amount",
    "total_num_of_wins",
    "total_num_of_deposits",
    "active_deposit_days",
    "total_deposit_amt",
    "total_num_of_withdrawals",
    "active_withdrawal_days",
    "total_withdrawal_amt",
    "registration_date",
    "last_active_date",
    "is_high_risk",
    "win_rate",
    "deposit_freq",
    "withdrawal_freq",
    "lifetime_days",
    "active_betting_days_freq",
)
SPORTS_FEATURES = (
    "sports_num_bets",
    "sports_total_wagered",
    "sports_total_win_loss_amt",
    "sports_wins",
    "sports_win_rate",
)
GAME_MIX_FEATURES = (
    "sports_pct_of_bets",
    "sports_pct_of_wagers",
    "casino_num_of_bets",
    "casino_total_wagered",
    "casino_pct_of_bets",
    "casino_pct_of_wagers",
)
_COMPUTED_FEATURES = (*ACTIVITY_FEATURES, *SPORTS_FEATURES, *GAME_MIX_FEATURES)
_GOLD_MONEY_COLUMNS = (
    "total_wagered",
    "winnings_losses",
    "total_deposit_amt",
    "total_withdrawal_amt",
)
# Number of salt buckets for each customer-day's requests, one per bit of a BIGINT bitmask.
_REQUEST_SALTS = 64

# Aggregates over gold rows, each of which represents ``copies`` identical rows.
_ACTIVITY_TOTALS = {
    "gold_rows": "sum(copies)",
    "active_betting_days": "sum(if(date IS NULL, 0, copies))",
    "total_num_of_bets": "sum(num_bets * copies)",
    "total_wagered_amt": "sum(total_wagered * copies)",
    "total_win_loss_amount": "sum(winnings_losses * copies)",
    "total_num_of_wins": "sum(if(winnings_losses > 0, copies, 0))",
    "total_num_of_deposits": "sum(num_deposits * copies)",
    "active_deposit_days": "sum(if(num_deposits > 0, copies, 0))",
    "total_deposit_amt": "sum(total_deposit_amt * copies)",
    "total_num_of_withdrawals": "sum(num_withdrawals * copies)",
    "active_withdrawal_days": "sum(if(num_withdrawals > 0, copies, 0))",
    "total_withdrawal_amt": "sum(total_withdrawal_amt * copies)",
    "registration_date": "min(date)",
    "last_active_date": "max(date)",
    "is_high_risk": "sum(is_high_risk * copies)",
}

# Aggregates over events. All are null for a customer without sports bets.
_SPORTS_TOTALS = filtered_aggregates(
    IS_SPORTS_BET,
    sports_num_bets="sum(int(wager_amount IS NOT NULL))",
    sports_total_wagered="sum(wager_amount)",
    sports_total_win_loss_amt="sum(win_loss_amount)",
    sports_wins="sum(int(win_loss <=> 'win'))",
)

# Aggregates over the output of ``_daily_activity_with_sports``.
_TOTALS = {**_ACTIVITY_TOTALS, **{name: f"sum({name})" for name in _SPORTS_TOTALS}}

_LIFETIME_DAYS = f"datediff({try_parse_date('last_active_date')}, {try_parse_date('registration_date')})"
_CASINO_BETS = "total_num_of_bets - sports_num_bets"
_CASINO_WAGERED = "total_wagered_amt - sports_total_wagered"

# Features derived from the totals above.
_DERIVED_FEATURES = {
    "avg_daily_bets": count_ratio("total_num_of_bets", "gold_rows"),
    "avg_daily_wager": money_ratio("total_wagered_amt", "gold_rows"),
    "win_rate": count_ratio("total_num_of_wins", "total_num_of_bets"),
    "deposit_freq": count_ratio("active_deposit_days", "active_betting_days"),
    "withdrawal_freq": count_ratio("active_withdrawal_days", "active_betting_days"),
    "lifetime_days": _LIFETIME_DAYS,
    "active_betting_days_freq": count_ratio("active_betting_days", _LIFETIME_DAYS),
    "sports_win_rate": count_ratio("sports_wins", "sports_num_bets"),
    "sports_pct_of_bets": count_ratio("sports_num_bets", "total_num_of_bets"),
    "sports_pct_of_wagers": money_ratio("sports_total_wagered", "total_wagered_amt"),
    "casino_num_of_bets": _CASINO_BETS,
    "casino_total_wagered": _CASINO_WAGERED,
    "casino_pct_of_bets": count_ratio(_CASINO_BETS, "total_num_of_bets"),
    "casino_pct_of_wagers": money_ratio(_CASINO_WAGERED, "total_wagered_amt"),
}


def _feature_exprs(names: tuple[str, ...]) -> list[str]:
    """Return SQL expressions that select the named features from a DataFrame of totals."""
    return [f"{_DERIVED_FEATURES.get(name, name)} AS {name}" for name in names]


def _daily_activity_with_sports(
    events: DataFrame, dedupe_flags: bool = False
) -> DataFrame:
    """Build gold daily activity rows with sports totals, avoiding a second pass over the bets."""
    customer_events = events.filter("customer_id IS NOT NULL")
    return daily_activity_with_copies(customer_events, dedupe_flags, **_SPORTS_TOTALS)


def _customer_totals(events: DataFrame, dedupe_flags: bool = False) -> DataFrame:
    return (
        _daily_activity_with_sports(events, dedupe_flags)
        .groupBy("customer_id")
        .agg(*named_columns(**_TOTALS))
    )


def _sports_totals(bets: DataFrame) -> DataFrame:
    return (
        bets.filter(IS_SPORTS_BET)
        .groupBy("customer_id")
        .agg(*named_columns(**_SPORTS_TOTALS))
    )


def _select_all_features(
    totals: DataFrame, casino_from_zero: bool = False
) -> DataFrame:
    if casino_from_zero:
        totals = totals.fillna(0, ["sports_num_bets", "sports_total_wagered"])
    return totals.selectExpr("customer_id", *_feature_exprs(_COMPUTED_FEATURES))


def _join_to_registrations(registrations: DataFrame, features: DataFrame) -> DataFrame:
    """Join features to registrations. Null customer ids bypass the join to avoid skew."""
    joined = lookup_join(
        registrations.filter("customer_id IS NOT NULL"), features, ["customer_id"]
    )
    null_id_rows = registrations.filter("customer_id IS NULL")
    return joined.unionByName(null_id_rows, allowMissingColumns=True).fillna(0)


def customer_activity(events: DataFrame) -> DataFrame:
    """Compute lifetime totals, averages and frequencies per active customer, registered or not."""
    totals = (
        daily_activity_with_copies(events)
        .groupBy("customer_id")
        .agg(*named_columns(**_ACTIVITY_TOTALS))
    )
    return totals.selectExpr("customer_id", *_feature_exprs(ACTIVITY_FEATURES))


def sports_activity(events: DataFrame) -> DataFrame:
    """Compute sports bet count, stakes, net result, wins and win rate for each sports bettor."""
    return _sports_totals(events).selectExpr(
        "customer_id", *_feature_exprs(SPORTS_FEATURES)
    )


def customer_features(
    events: DataFrame, dedupe_flags: bool = False, casino_from_zero: bool = False
) -> DataFrame:
    """Build the 35 feature columns per registration; a customer who registered twice has two rows.

    The defaults preserve two known inaccuracies. ``dedupe_flags`` prevents a day with multiple
    flags from being counted more than once. ``casino_from_zero`` computes casino features for
    customers without sports bets; otherwise those features are null and filled with 0.
    """
    registrations = events.filter(IS_REGISTRATION).select("customer_id", *DEMOGRAPHICS)
    features = _select_all_features(
        _customer_totals(events, dedupe_flags), casino_from_zero
    )
    return _join_to_registrations(registrations, features)


def keyed_features(events: DataFrame) -> DataFrame:
    """Like :func:`customer_features`, but keep only each customer's first registration."""
    customers = first_registrations(events).select("customer_id", *DEMOGRAPHICS)
    return customers.join(
        _select_all_features(_customer_totals(events)), "customer_id", "left"
    ).fillna(0)


def features_for_customers(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute :func:`keyed_features` for the given customer ids, aggregating only their events.

    ``customers`` should be materialized so that Spark can pick a join strategy from its size.
    """
    return keyed_features(rows_in(events, customers, ["customer_id"]))


def compute_features(
    registrations: DataFrame,
    bets: DataFrame,
    daily_activity: DataFrame,
    casino_from_zero: bool = False,
) -> DataFrame:
    """Compute :func:`customer_features` from the silver and gold tables instead of raw events."""
    daily_rows = daily_activity.selectExpr(
        *(name for name in daily_activity.columns if name not in _GOLD_MONEY_COLUMNS),
        *(f"CAST({name} AS {MONEY_TOTAL}) AS {name}" for name in _GOLD_MONEY_COLUMNS),
        "1L AS copies",
    )
    activity = daily_rows.groupBy("customer_id").agg(*named_columns(**_ACTIVITY_TOTALS))
    totals = activity.join(_sports_totals(bets), "customer_id", "left")
    customers = registrations.select("customer_id", *DEMOGRAPHICS)
    features = _select_all_features(totals, casino_from_zero)
    return _join_to_registrations(customers, features)


def with_model_features(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Add the model features, as doubles, to a DataFrame with one row per customer."""
    features = _customer_totals(events).selectExpr(
        "customer_id", *_feature_exprs(MODEL_FEATURES)
    )
    joined = customers.join(features, "customer_id", "left")
    return cast_decimals_to_double(joined).fillna(0, MODEL_FEATURES)


def labelled_features(events: DataFrame) -> DataFrame:
    """Return the model features, as doubles, and the 0/1 label for every registered customer."""
    label = f"int({LABEL} > 0) AS {LABEL}"
    return cast_decimals_to_double(
        keyed_features(events).selectExpr("customer_id", *MODEL_FEATURES, label)
    )


def point_in_time_features(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the model features for each request using only events before the request date.

    This prevents data leakage in backtests. Events and requests are first aggregated to one row per
    customer-day, which keeps the running-total window small even for the most active accounts.

    Requests are salted by request id to avoid skew from a hot or null customer id. Each day's
    features are replicated only to the salt buckets that contain requests for them.
    """
    salt = f"pmod(hash(request_id), {_REQUEST_SALTS})"
    salted_requests = (
        requests.select("request_id", "customer_id", "requested_at")
        .distinct()
        .selectExpr("*", "CAST(requested_at AS DATE) AS day", f"{salt} AS salt")
    )
    request_days = requests.dropna(subset=["customer_id", "requested_at"]).selectExpr(
        "customer_id",
        "CAST(requested_at AS DATE) AS day",
        f"shiftleft(1L, {salt}) AS salts",
    )
    active_days = (
        _daily_activity_with_sports(events)
        .selectExpr("*", f"{try_parse_date()} AS day")
        .dropna(subset="day")
    )
    window_spec = "PARTITION BY customer_id ORDER BY day"
    prior_days = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    agg_funcs = {"registration_date": "min", "last_active_date": "max"}
    running_totals = {
        name: f"{agg_funcs.get(name, 'sum')}({name}) OVER ({prior_days})"
        for name in _TOTALS
    }
    snapshots = (
        active_days.unionByName(request_days, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(*named_columns(**_TOTALS, salts="bit_or(salts)"))
        .select("customer_id", "day", "salts", *named_columns(**running_totals))
        .filter("salts IS NOT NULL")
        .selectExpr("customer_id", "day", "salts", *_feature_exprs(MODEL_FEATURES))
        .fillna(0)
    )
    salted_snapshots = (
        cast_decimals_to_double(snapshots)
        .selectExpr("*", f"explode(sequence(0, {_REQUEST_SALTS - 1})) AS salt")
        .filter("bit_get(salts, salt) = 1")
        .drop("salts")
    )
    return lookup_join(
        salted_requests, salted_snapshots, ["customer_id", "day", "salt"]
    ).drop("day", "salt")
