"""Small synthetic e-commerce datasets that exercise edge cases.

Low-cardinality users, products and timestamps make ties, duplicates and exact boundary gaps common. One skewed session
holds a third of the rows, one event occurs 100 times, and dirty values are injected into every field at random.
"""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from cartflow.functions.events import EVENT_TYPES
from cartflow.operators.features import NUMERIC_PREDICTORS
from cartflow.sources import datasets
from tests.support import START, make_arrow_table, make_event

DAY_OFFSETS = (-37, -6, 0, 7, 14, 25, 26, 60)
SECOND_OFFSETS = (0, 0, 1, 900, 1799, 1800, 1801, 3600, 3601, 5402, 50_399, 50_400)

# File name order differs from landing order, two files share a timestamp, and one lands exactly at the cutoff.
LANDING_TIMES = {
    "a.csv": datetime(2024, 1, 20, tzinfo=UTC),
    "b b.csv": datetime(2024, 3, 1, tzinfo=UTC),
    "c+%20.csv": datetime(2024, 1, 10, tzinfo=UTC),
    "d.csv": datetime(2024, 1, 10, tzinfo=UTC),
    "e.csv": datetime(2024, 2, 1, tzinfo=UTC),
    "no-rows.csv": datetime(2024, 1, 1, tzinfo=UTC),
}
FILES = ("a.csv", "b b.csv", "c+%20.csv", "d.csv", "e.csv", "unlisted.csv")

DIRTY_VALUES = {
    "event_time": (
        None,
        "",
        "2024-02-30 10:00:00 UTC",
        "2024-01-06 10:00:00",
        " 2024-02-01 01:30:00 +02:00 ",
    ),
    "event_type": (None, "", " CART ", "view\t", "wishlist"),
    "product_id": (None, "02", "2.0", "99999999999999999999", "-3", "\t4"),
    "category_id": (None, "3.1E+18", "none"),
    "price": (
        None,
        "0",
        "0.004",
        "0.005",
        "-1",
        "1,5",
        "1.25e1",
        "NaN",
        "99999999999999999",
    ),
    "user_id": (None, "guest", "007", "+3", " 2 "),
    "user_session": (None, " ", " t1 ", "T1", "t|1"),
}
CATEGORIES = (
    "toys.kits.big",
    " Toys.Kits",
    "toys.",
    "toys",
    ".odd",
    "décor .wall",
    "\U0001f9f8.x",
    "Ａ.x",
    None,
)
BRANDS = (
    "acme",
    " ACME ",
    'say "hi", ok',
    "back\\slash",
    "café",
    "café",
    "acme ",
    "",
    None,
)
PRICES = ("9.99", "9.995", "10", "49.99", "50", "99.99", "100", "1234567.89")


def generate_raw_events(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for _ in range(130):
        user_id = rng.randint(1, 25)
        session = f"t{rng.randint(1, 400)}"
        day = rng.choice(DAY_OFFSETS)
        file = rng.choice(FILES)
        for _ in range(rng.randint(1, 9)):
            is_outlier = rng.random() < 0.15
            rows.append(
                _generate_event(
                    rng,
                    user_id,
                    session,
                    *(
                        (rng.choice(DAY_OFFSETS), rng.choice(FILES))
                        if is_outlier
                        else (day, file)
                    ),
                )
            )
    rows += [
        _generate_event(rng, 7, "robot", rng.choice(DAY_OFFSETS), rng.choice(FILES))
        for _ in range(400)
    ]
    rows += [row | {"source_file": rng.choice(FILES)} for row in rng.sample(rows, 80)]
    rows += [
        make_event(
            "purchase", 1800, user_id=7, user_session="robot", source_file="a.csv"
        )
    ] * 100
    rows.append(dict.fromkeys(rows[0]) | {"source_file": "a.csv"})
    rng.shuffle(rows)
    return rows


def generate_cart_sessions(count: int = 150, seed: int = 2) -> list[dict]:
    """Generate cart sessions whose label depends only on ``remove_count``."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        row = {name: rng.randint(0, 6) for name in NUMERIC_PREDICTORS} | {
            "is_weekend": 0,
            "distinct_brands": 3,
        }
        label = int(rng.random() < 1 / (1 + math.exp(1.5 - row["remove_count"])))
        row |= {
            "session_id": f"session-{i}",
            "user_id": rng.randint(1, 40),
            "session_start": START,
            "cohort_month": rng.choice(("2023-08", "2023-09", "2023-10")),
            "label_abandonment": label,
            "event_count": row["view_count"]
            + row["cart_count"]
            + row["remove_count"]
            + 1
            - label,
            "avg_event_price": rng.choice(
                (None, math.nan, -0.0, *(rng.uniform(1, 90) for _ in range(9)))
            ),
            "duration_seconds": rng.choice((None, *range(0, 2000, 100))),
            "first_category": (
                f"rare-{i}"
                if i < 12
                else rng.choice(("toys", "Toys", "", "__unknown", None))
            ),
            "first_price_range": rng.choice(("low", "high", "\U0001f9f8", "Ａ", None)),
        }
        rows.append(row)
    return rows


def generate_scored_sessions(seed: int = 3) -> list[dict]:
    rng = random.Random(seed)
    thresholds = [step * (1 / 39) for step in range(40)]
    boundary_scores = thresholds + [math.nextafter(value, 0) for value in thresholds]
    models = {
        "Logistic Regression": lambda label: rng.betavariate(1 + (label == 1), 1.5),
        "coarse": lambda label: rng.choice(
            (0.0, -0.0, 0.5, 0.5, 1.0, None, math.nan, 1.5, -0.1)
        ),
        "edges": lambda label: rng.choice(boundary_scores),
        "leaky": lambda label: 0.9 if label == 1 else 0.1,
        "leaky ": lambda label: 0.7 if label == 1 else 0.6,
        "only positives": lambda label: 0.8 if label == 1 else None,
        "only negatives": lambda label: 0.3 if label == 0 else None,
        "failed": lambda label: None,
    }
    rows = []
    for i in range(300):
        label, month = rng.choice((1, 1, 1, 0, 0, None, 2)), rng.choice(
            ("2023-01", "2023-02", "2023-03")
        )
        row = {
            "session_id": f"session-{i}",
            "cohort_month": month,
            "label_abandonment": label,
        }
        rows += [
            row | {"modelo": name, "probability": predict(label)}
            for name, predict in models.items()
        ]
    return rows + rng.sample(rows, 100)


def generate_model_runs() -> list[dict]:
    entries = [
        ("seed", "7"),
        ("a-b", "1"),
        ("a", "2"),
        ("a", "2"),
        (None, "x"),
        ("weightCol", None),
    ]
    params = [{"param": param, "setting": setting} for param, setting in entries]
    return [
        {
            "modelo": "Logistic Regression",
            "run_name": "baseline",
            "params": [*params, None],
        },
        {"modelo": "coarse", "run_name": "no parameters", "params": None},
        {"modelo": "edges", "run_name": "empty parameters", "params": []},
        {"modelo": "never scored", "run_name": "unused", "params": params},
    ]


def write_datasets(output_dir: Path, empty: bool = False) -> str:
    file_listing = [
        {"source_file": name, "source_file_modification_time": time}
        for name, time in LANDING_TIMES.items()
    ]
    rows_by_dataset = {
        datasets.RAW_EVENTS: generate_raw_events(),
        datasets.LANDING_FILES: file_listing,
        datasets.CART_SESSIONS: generate_cart_sessions(),
        datasets.SCORED_SESSIONS: generate_scored_sessions(),
        datasets.MODEL_RUNS: generate_model_runs(),
    }
    for dataset, rows in rows_by_dataset.items():
        pq.write_table(
            make_arrow_table([] if empty else rows, dataset.schema),
            output_dir / f"{dataset.name}.parquet",
        )
    return str(output_dir)


def _generate_event(
    rng: random.Random, user_id: int, session: str, day_offset: int, source_file: str
) -> dict:
    row = make_event(
        rng.choices(EVENT_TYPES, weights=(4, 5, 2, 2))[0],
        day_offset * 86_400 + rng.choice(SECOND_OFFSETS),
        product_id=rng.randint(1, 3),
        category_id=rng.randint(1, 4),
        category_code=rng.choice(CATEGORIES),
        brand=rng.choice(BRANDS),
        price=rng.choice(PRICES),
        user_id=user_id,
        user_session=session,
        source_file=source_file,
    )
    return row | {
        field: rng.choice(dirty_values)
        for field, dirty_values in DIRTY_VALUES.items()
        if rng.random() < 0.03
    }
