"""Early-warning model that predicts future flags from data available before a cut-off date."""

from datetime import date

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.money import total
from stakewatch.ml.trees import Settings
from stakewatch.ml.validation import split_and_score
from stakewatch.plans.facts import HAS_CUSTOMER_AND_DAY, event_facts
from stakewatch.plans.features import with_model_features
from stakewatch.schemas import MODEL_FEATURES

CUT_OFF = date(2022, 10, 1)
LABEL_COLUMN = "flagged_later"

# Unlike lifetime features, these distinguish lapsed customers from those whose play is escalating.
_RECENT_ACTIVITY_FEATURES = {
    "days_since_last_bet": "min(if(played AND age > 0, age, NULL))",
    "bets_last_30d": total("bets", where="age BETWEEN 1 AND 30"),
    "deposited_last_30d": total("deposited", where="age BETWEEN 1 AND 30"),
}
FEATURES = (*MODEL_FEATURES, *_RECENT_ACTIVITY_FEATURES)

# Future flags are rare and hard to predict, so the trees are kept small.
SETTINGS = Settings(max_depth=2, min_child_weight=5, n_estimators=50)


def build_customer_snapshot(events: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """Build point-in-time features and ``flagged_later`` for bettors unflagged at ``cut_off``."""
    cut_off_sql = f"DATE '{cut_off}'"
    customers = (
        event_facts(events)
        .filter(f"(transacted OR flagged) AND {HAS_CUSTOMER_AND_DAY}")
        .select("*", *named_columns(age=f"datediff({cut_off_sql}, day)"))
        .groupBy("customer_id")
        .agg(
            *named_columns(
                **_RECENT_ACTIVITY_FEATURES, first_flag="min(if(flagged, day, NULL))"
            )
        )
        .filter(
            f"days_since_last_bet IS NOT NULL AND (first_flag < {cut_off_sql}) IS NOT TRUE"
        )
        .selectExpr(
            "customer_id",
            f"int(first_flag IS NOT NULL) AS {LABEL_COLUMN}",
            *_RECENT_ACTIVITY_FEATURES,
        )
    )
    return with_model_features(
        customers, events.filter(f"{try_parse_date()} < {cut_off_sql}")
    )


def compute_early_warning_scores(
    events: DataFrame, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return each customer's label, split and probability of a future flag as of ``cut_off``."""
    return split_and_score(
        build_customer_snapshot(events, cut_off), FEATURES, LABEL_COLUMN, SETTINGS
    )
