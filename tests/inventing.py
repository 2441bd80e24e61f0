"""Test data factories. All customers, amounts and corrupted text are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stakewatch import schemas
from stakewatch.sources.records import from_records

_SCHEMAS = {
    "clickstream": schemas.EVENT_SCHEMA,
    "clickstream_feed": schemas.FEED_SCHEMA,
    "clickstream_lines": schemas.LINE_SCHEMA,
    "score_requests": schemas.REQUEST_SCHEMA,
    "tuning_trials": schemas.TRIAL_SCHEMA,
    "trial_scores": schemas.TRIAL_SCORE_SCHEMA,
}
_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(18, 2),
}
FEED_START = datetime(2023, 4, 1)
LARGEST_AMOUNT = "9999999999999999.99"


def make_event(
    event_type, customer_id="a", date="2022-01-01", number=None, **fields
) -> dict:
    """Build an event record. Unspecified fields are null."""
    key = {"customer_id": customer_id, "date": date, "date_transaction_id": number}
    values = {**fields, **key, "event_type": event_type}
    return {
        name: (
            Decimal(str(values[name]))
            if dtype == schemas.MONEY and values.get(name) is not None
            else values.get(name)
        )
        for name, dtype in schemas.EVENT_FIELDS.items()
    }


def make_bet(
    customer_id="a", date="2022-01-01", number=1, wager=10, result=-10, **fields
) -> dict:
    """Build a bet event, defaulting to a loss."""
    return make_event(
        "bet",
        customer_id,
        date,
        number,
        wager_amount=wager,
        win_loss_amount=result,
        **fields,
    )


def make_delivery(delivery_id: int, offset_minutes: float, event: dict) -> dict:
    """Build a feed record for an event received ``offset_minutes`` after ``FEED_START``."""
    received_at = FEED_START + timedelta(minutes=offset_minutes)
    return {**event, "delivery_id": delivery_id, "received_at": received_at}


def make_events_df(spark: SparkSession, *events: dict) -> DataFrame:
    return from_records(spark, events, schemas.EVENT_SCHEMA)


def make_feed_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return from_records(spark, deliveries, schemas.FEED_SCHEMA)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in _SCHEMAS.items():
        fields = (field.split(" ") for field in ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


_CUSTOMERS = (
    [f"c{n}" for n in range(60)]
    + ["shop"] * 35
    + [None, None, "", "C1", "c1 ", "é", "😀"]
)
_EDGE_CASE_DATES = [
    *(
        None,
        None,
        "",
        "unknown",
        "2022-02-30",
        "0000-00-00",
        "31/01/2022",
        "+2022-01-03",
        "20220",
    ),
    *(
        "2022-1-3",
        " 2022-01-03 ",
        "2022-01-03T10:00:00Z",
        "2022-01-03 x",
        "2022-01",
        "2022",
    ),
    *("2022-01 10:00", "1970-01-01", "2022-9-01", "2022-10-01", "2022-10-02"),
]
_EVENT_TYPES = [
    *(["bet"] * 22 + ["deposit"] * 8 + ["withdrawal"] * 5 + ["register"] * 2),
    *("flagged_high_risk", "login", "Bet", None),
]
# Includes IDs on both sides of the transaction block boundaries.
_TRANSACTION_IDS = [
    1,
    1,
    2,
    2,
    3,
    4,
    6,
    None,
    0,
    -5000,
    4095,
    4096,
    4097,
    8192,
    20000,
    2**31 - 1,
    -(2**31),
]
_EDGE_CASE_LINES = [
    ",".join(schemas.EVENT_COLUMNS),
    "",
    "   ",
    "\t",
    "\x1a",
    "\x00\x00",
    *["\ufeffc1,,,2022-01-01,1,bet,slots,1,loss,-1,5,4,,"] * 40,
    "upload interrupted",
    "#c1,,,2022-01-01,1,bet,slots,1,loss,-1,5,4,,",
    "c1,,,2022-01-01,1,bet,slots,1,loss,-1,5,4,,,surplus",
    ",,,,,,,,,,,,,",
    "c1,,,2022-01-01,1,bet,slots,1,loss,-1,5,4,," * 2000,
    '"","","","2022-01-01","1","deposit","","","","","0","1","","1"',
    *(
        f"c2,,,2022-01-02,{number},bet,slots,{amount},win,1,5,6,,"
        for number, amount in [
            *(
                ("1", text)
                for text in ("1e2", "1.005", "-1.005", ".5", "5.", "+3", "1E-9", "1e17")
            ),
            *(
                ("2", text)
                for text in ('"1,5"', " 5", "5 ", "NaN", "0x10", "1_0", "5d", "٣", "-")
            ),
            *(
                (text, "1")
                for text in ("+7", "007", "1.0", "1e1", "2147483648", " 1", "t1")
            ),
        ]
    ),
]
_FILE_NAMES = ["a.csv", "b b+c.csv", "_hidden.csv", "100%=é#?.csv", "007", "x.csv.gz"]
_FILE_NAMES += ["выгрузка_событий_игроков_за_январь_" * 3 + ".csv"]


def _generate_dirty_event(rng: random.Random) -> dict:
    def random_amount():
        if rng.random() < 0.15:
            return rng.choice([None, None, 0, "0.01", -7, "123456789012.35"])
        return rng.choice([5, 10, 10, Decimal(rng.randrange(1, 9000)) / 100])

    event_type = rng.choice(_EVENT_TYPES)
    customer_id = rng.choice(_CUSTOMERS)
    event_date = date(2022, 1, 1) + timedelta(int(rng.random() ** 3 * 130))
    result = random_amount()
    return make_event(
        event_type,
        customer_id,
        rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.15 else event_date.isoformat(),
        (
            rng.choice(_TRANSACTION_IDS)
            if event_type != "register" or rng.random() < 0.1
            else None
        ),
        gender=rng.choice(["F", "M", "f", "", "unknown", None]),
        age_band=rng.choice(["18-24", "65+", None]),
        game_type=rng.choice(
            ["sports betting", "slots", 'slots "x"', "a, b", "Slots", None]
        ),
        win_loss=rng.choice(["win", "loss", "WIN", None]),
        wager_amount=random_amount(),
        win_loss_amount=(
            result if result is None or rng.random() < 0.35 else -Decimal(result)
        ),
        initial_balance=random_amount(),
        ending_balance=random_amount(),
        withdrawal_amount=random_amount(),
        deposit_amount=random_amount(),
    )


def to_csv_line(event: dict) -> str:
    """Serialize an event as a raw CSV line."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(event[name]) for name in schemas.EVENT_COLUMNS)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, key conflicts and ties.

    The data is skewed: one customer accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    history = [_generate_dirty_event(rng) for _ in range(2500)]
    history += rng.choices(history, k=400)
    history += [
        make_event("register", "idle"),
        make_event("register", "casino"),
        make_bet("casino"),
    ]
    history += [make_bet("late", wager=4), make_bet("unregistered")]

    feed_events = [_generate_dirty_event(rng) for _ in range(500)] + rng.choices(
        history, k=100
    )
    feed_events += rng.choices(feed_events, k=100) + [make_event("register", "late")]
    ids = rng.sample(range(10_000), len(feed_events))
    feed = [
        make_delivery(n, 30 * rng.randrange(200), event)
        for n, event in zip(ids, feed_events)
    ]

    csv_lines = [to_csv_line(event) for event in history[:900]] + _EDGE_CASE_LINES
    lines = [
        {"line_id": n, "file_name": rng.choice(_FILE_NAMES), "line": text}
        for n, text in enumerate(csv_lines)
    ]
    lines.append({"line_id": len(lines), "file_name": "blank.csv", "line": " "})

    request_times = [
        None,
        *(datetime(2021, 12, 31) + timedelta(hours=h**2) for h in range(0, 90, 6)),
    ]
    requests = [
        {
            "request_id": n,
            "customer_id": rng.choice(
                [*_CUSTOMERS, "idle", "stranger", "unregistered"]
            ),
            "requested_at": rng.choice(request_times),
            "channel": "audit",
        }
        for n in range(200)
    ]
    trials = [
        {
            "trial_id": n,
            "search_id": n % 3,
            "started_at": FEED_START + timedelta(days=n % 2),
            "status": "failed" if n == 4 else "ok",
            "max_depth": 3,
            "learning_rate": 0.1,
            "gamma": rng.uniform(-2, 5),
            "reg_alpha": 0.2,
            "reg_lambda": 1.0,
            "min_child_weight": 1,
            "n_estimators": 50,
        }
        for n in range(9)
    ]
    edge_case_scores = [None, float("nan"), -0.1, 1.1, 0.0, 1.0, 0.5, 0.3, 0.7]
    scores = [
        {
            "trial_id": rng.choice([0, 1, 2, 4, 5, 7, 99]),
            "customer_id": rng.choice([*_CUSTOMERS, "stranger"]),
            "score": rng.choice([rng.random(), rng.choice(edge_case_scores)]),
        }
        for _ in range(900)
    ]
    scores += [{**row, "trial_id": 3} for row in scores if row["trial_id"] == 0]
    scores.append({"trial_id": 8, "customer_id": "stranger", "score": 0.4})
    return {
        "clickstream": history,
        "clickstream_feed": feed,
        "clickstream_lines": lines,
        "score_requests": requests + rng.choices(requests, k=30),
        "tuning_trials": trials,
        "trial_scores": scores,
    }
