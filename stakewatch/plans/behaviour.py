"""Markers of harmful play: growing exposure, loss chasing, long losing streaks and redeposits."""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.events import IS_BET, IS_DEPOSIT, IS_WITHDRAWAL
from stakewatch.functions.money import cast_decimals_to_double, total
from stakewatch.operators.repeat import repeat_rows
from stakewatch.operators.sequences import with_next_value, with_previous
from stakewatch.plans.customers import with_label
from stakewatch.plans.facts import HAS_CUSTOMER_AND_DAY, roll_up
from stakewatch.plans.transactions import (
    POSITION_COLUMNS,
    distinct_transactions,
    select_sequenced_events,
    with_blocks,
)

_BET_ORDER = ("date_transaction_id", "wager_amount", "win_loss_amount")


def _trailing_window(start_days_ago: int, end_days_ago: int = 0) -> str:
    """Return a per-customer SQL window spec from ``start_days_ago`` to ``end_days_ago``."""
    return (
        "(PARTITION BY customer_id ORDER BY day_number "
        f"RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING)"
    )


def _settled_bets(events: DataFrame) -> DataFrame:
    return distinct_transactions(
        events.filter(IS_BET), "wager_amount", "win_loss_amount"
    )


def rolling_exposure(facts: DataFrame) -> DataFrame:
    """Compute rolling 7- and 30-day stakes, losses and deposits for each active customer-day."""
    rolling_sums = {
        f"{measure}_{days}d": f"sum({measure}) OVER {_trailing_window(days - 1)}"
        for days in (7, 30)
        for measure in ("wagered", "net_loss", "deposited")
    }
    betting_days = f"int(count_if(played) OVER {_trailing_window(29)})"
    return cast_decimals_to_double(
        roll_up(
            facts.filter(f"transacted AND {HAS_CUSTOMER_AND_DAY}"), "customer_id", "day"
        )
        .selectExpr("*", "unix_date(day) AS day_number")
        .select(
            "customer_id",
            "day",
            *named_columns(**rolling_sums, betting_days_30d=betting_days),
        )
    )


def wager_spike_days(
    events: DataFrame, lookback_days: int = 90, min_days: int = 5, factor: int = 3
) -> DataFrame:
    """Find days when a customer staked more than ``factor`` times their recent daily median.

    The baseline uses the betting days in the previous ``lookback_days`` and requires at least
    ``min_days`` of them.
    """
    daily_wagers = (
        events.filter(IS_BET)
        .selectExpr("customer_id", f"{try_parse_date()} AS day", "wager_amount")
        .dropna()
        .groupBy("customer_id", "day")
        .agg(*named_columns(wagered="sum(wager_amount)", day_number="unix_date(day)"))
    )
    baseline = (
        f"sort_array(collect_list(wagered) OVER {_trailing_window(lookback_days, 1)})"
    )
    median = "(baseline[int((size(baseline) - 1) / 2)] + baseline[int(size(baseline) / 2)]) * 0.5"
    spikes = (
        daily_wagers.select("*", *named_columns(baseline=baseline))
        .select(
            "customer_id",
            "day",
            "wagered",
            *named_columns(
                baseline_days="size(baseline)",
                baseline_median=f"if(size(baseline) >= {min_days}, {median}, NULL)",
            ),
        )
        .filter(f"baseline_median > 0 AND wagered > {factor} * baseline_median")
    )
    return cast_decimals_to_double(spikes).selectExpr(
        "*", "wagered / baseline_median AS ratio"
    )


def loss_chasing(events: DataFrame) -> DataFrame:
    """Compute each customer's rate of same-day stake increases after losses and other outcomes."""
    bets = with_previous(
        _settled_bets(events), ["customer_id", "day"], ["block"], _BET_ORDER
    )
    prev_lost = "previous.win_loss_amount < 0"
    raised = "wager_amount > previous.wager_amount"
    return (
        bets.filter("previous IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                after_loss=f"count_if({prev_lost})",
                raised_after_loss=f"count_if({prev_lost} AND {raised})",
                after_other=f"count_if(NOT {prev_lost})",
                raised_after_other=f"count_if(NOT {prev_lost} AND {raised})",
            )
        )
        .selectExpr(
            "*",
            "try_divide(raised_after_loss, after_loss) AS chase_rate",
            "try_divide(raised_after_other, after_other) AS base_rate",
        )
    )


def _summarise_losing_runs(bets: DataFrame) -> DataFrame:
    """Aggregate each block of bets to the three losing runs needed to merge streaks across blocks.

    Every non-losing bet starts a new, possibly empty, run. ``head`` continues from the previous
    block, ``tail`` may continue into the next, and ``best`` is the longest run that starts in this
    block. ``opened`` counts the non-empty runs that start in this block.
    """
    block_keys = ("customer_id", "day", "block")
    window_spec = (
        f"PARTITION BY {', '.join(block_keys)} ORDER BY {', '.join(_BET_ORDER)}"
    )
    run_id = (
        f"count_if(win_loss_amount >= 0) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    is_loss = "win_loss_amount < 0"
    return (
        bets.select("*", *named_columns(run=run_id))
        .groupBy(*block_keys, "run")
        .agg(
            *named_columns(
                bets=f"count_if({is_loss})",
                amount=total("-win_loss_amount", where=is_loss),
            )
        )
        .groupBy(*block_keys)
        .agg(
            *named_columns(
                head="max(if(run = 0, struct(bets, amount), NULL))",
                best="max_by(struct(bets, amount), if(run > 0, struct(bets, -run), NULL))",
                tail="max_by(struct(bets, amount), nullif(run, 0))",
                opened="count_if(run > 0 AND bets > 0)",
            )
        )
    )


def losing_streaks(events: DataFrame) -> DataFrame:
    """Count each customer's losing streaks and report the length, dates and loss of the longest.

    Runs are computed within blocks of bets and then merged across blocks, so the per-customer
    window processes at most three rows per block.
    """
    # A block's best run represents all streaks contained in the block. If it is also the tail, the
    # duplicate is harmless because the merged run is at least as long.
    unpivot_expr = """stack(3,
        0, head, NULL,
        1, best, opened - int(tail.bets > 0),
        2, tail, NULL) AS (place, piece, inner_streaks)"""
    window_spec = (
        "PARTITION BY customer_id ORDER BY day, block, place ROWS UNBOUNDED PRECEDING"
    )
    runs = (
        _summarise_losing_runs(_settled_bets(events))
        .selectExpr("customer_id", "day", "block", unpivot_expr)
        .filter("piece IS NOT NULL")
        .select("*", *named_columns(run=f"count_if(place > 0) OVER ({window_spec})"))
        .filter("piece.bets > 0")
        .groupBy("customer_id", "run")
        .agg(
            *named_columns(
                streaks="coalesce(max(inner_streaks), 1)",
                longest="sum(piece.bets)",
                first_day="min(day)",
                last_day="max(day)",
                amount_lost="double(sum(piece.amount))",
            )
        )
    )
    longest_streak = "max_by(struct(longest, first_day, last_day, amount_lost), struct(longest, -run))"
    return (
        runs.groupBy("customer_id")
        .agg(*named_columns(streaks="sum(streaks)", record=longest_streak))
        .select("customer_id", "streaks", "record.*")
    )


def redeposit_after_withdrawal(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Match each withdrawal to the customer's next deposit, if it occurs within ``within_days``.

    If several deposits share a transaction id, the largest is used. A deposit with the same id as
    the withdrawal does not count as later, so deposits sort first.
    """
    payments = select_sequenced_events(
        events.filter(f"{IS_DEPOSIT} OR {IS_WITHDRAWAL}"),
        f"{IS_WITHDRAWAL} AS is_withdrawal",
        f"if({IS_WITHDRAWAL}, withdrawal_amount, NULL) AS withdrawal_amount",
        "deposit_amount",
    )
    deposit = "if(is_withdrawal, NULL, struct(day, max(deposit_amount) AS amount))"
    payment_counts = payments.groupBy(
        *POSITION_COLUMNS, "is_withdrawal", "withdrawal_amount"
    ).agg(*named_columns(copies="count(*)", deposit=deposit))
    payment_blocks = with_blocks(
        payment_counts, payments, ["is_withdrawal", "withdrawal_amount"]
    )
    order_cols = ["date_transaction_id", "is_withdrawal"]
    redeposit = f"if(datediff(next_value.day, day) <= {within_days}, next_value, NULL)"
    withdrawals = (
        with_next_value(
            payment_blocks, ["customer_id"], ["day", "block"], order_cols, "deposit"
        )
        .filter("is_withdrawal")
        .select("*", *named_columns(redeposit=redeposit))
        .selectExpr(
            *POSITION_COLUMNS,
            "withdrawal_amount",
            "redeposit.day AS deposit_day",
            "redeposit.amount AS deposit_amount",
            "datediff(redeposit.day, day) AS days_between",
            "copies",
        )
    )
    return repeat_rows(withdrawals, "copies")


def game_transitions(events: DataFrame) -> DataFrame:
    """Compute same-day game transition counts and shares for flagged and unflagged customers."""
    bets = distinct_transactions(events.filter(IS_BET), "game_type")
    customer_transitions = (
        with_previous(
            bets,
            ["customer_id", "day"],
            ["block"],
            ["date_transaction_id", "game_type"],
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            "customer_id",
            *named_columns(from_game="previous.game_type", to_game="game_type"),
        )
        .agg(*named_columns(moves="count(*)"))
    )
    share = "moves / sum(moves) OVER (PARTITION BY is_high_risk, from_game)"
    return (
        with_label(customer_transitions, events)
        .groupBy("is_high_risk", "from_game", "to_game")
        .agg(*named_columns(moves="sum(moves)", customers="count(*)"))
        .select("*", *named_columns(share=share))
    )
