"""Input schemas and shared column definitions for events and model features."""

MONEY = "DECIMAL(18,2)"

# Event fields, in the column order of the raw CSV files.
EVENT_FIELDS = {
    "customer_id": "STRING",
    "age_band": "STRING",
    "gender": "STRING",
    "date": "STRING",
    "date_transaction_id": "INT",
    "event_type": "STRING",
    "game_type": "STRING",
    "wager_amount": MONEY,
    "win_loss": "STRING",
    "win_loss_amount": MONEY,
    "initial_balance": MONEY,
    "ending_balance": MONEY,
    "withdrawal_amount": MONEY,
    "deposit_amount": MONEY,
}
EVENT_COLUMNS = tuple(EVENT_FIELDS)
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_FIELDS.items()
)

# Natural key of a transaction. A correction has the same key as the event it corrects.
EVENT_KEY = ("customer_id", "date", "date_transaction_id")

FEED_SCHEMA = f"delivery_id BIGINT, received_at TIMESTAMP_NTZ, {EVENT_SCHEMA}"
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
REQUEST_SCHEMA = (
    "request_id BIGINT, customer_id STRING, requested_at TIMESTAMP_NTZ, channel STRING"
)
TRIAL_SCHEMA = (
    "trial_id BIGINT, search_id BIGINT, started_at TIMESTAMP_NTZ, status STRING, max_depth INT, "
    "learning_rate DOUBLE, gamma DOUBLE, reg_alpha DOUBLE, reg_lambda DOUBLE, "
    "min_child_weight INT, n_estimators INT"
)
TRIAL_SCORE_SCHEMA = "trial_id BIGINT, customer_id STRING, score DOUBLE"

# Input features and target label of the risk model.
MODEL_FEATURES = (
    "active_betting_days_freq",
    "avg_daily_bets",
    "avg_daily_wager",
    "deposit_freq",
    "total_deposit_amt",
    "withdrawal_freq",
    "total_withdrawal_amt",
    "sports_pct_of_bets",
    "sports_pct_of_wagers",
    "win_rate",
)
LABEL = "is_high_risk"
