"""Small input datasets for tests. All rows, including the malformed lists, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import SCHEMAS

Tables = dict[str, list[tuple]]


def append_table_file(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to a table's directory. The file appears atomically, as streaming sources require."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, tables: Tables, files: int = 1) -> str:
    """Write all twelve tables, splitting each round-robin across `files` files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            append_table_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def make_date(month_day: str) -> date:
    return date.fromisoformat(f"2021-{month_day}")


def at(month_day_time: str) -> datetime:
    return datetime.fromisoformat(f"2021-{month_day_time}")


TOPPING_NAMES = "Bacon Spinach Beef Cheese Anchovy Mushroom Garlic Ham Peppers Salami Olives Corn".split()

# Small enough to compute every expected result by hand.
WORKED_EXAMPLE: Tables = {
    "menu": [(1, "sushi", 7), (2, "noodles", 11), (3, "soup", 5)],
    "members": [(1, make_date("01-10")), (2, make_date("01-20"))],
    "purchases": [
        (1, make_date("01-05"), 2),
        (1, make_date("01-05"), 1),
        (1, make_date("01-10"), 3),
        (1, make_date("01-16"), 2),
        (1, make_date("01-17"), 2),
        (1, make_date("02-02"), 1),
        (2, make_date("01-25"), 3),
        (3, make_date("01-03"), 1),
        (3, make_date("01-03"), 1),
    ],
    "customer_orders": [
        (1, 10, 1, None, None, at("01-01 10:00:50")),
        (2, 10, 1, "4", "1", at("01-02 23:50")),
        (2, 10, 1, "", "", at("01-02 23:50")),
        (3, 20, 2, "4, 9", "5", at("01-03 12:00")),
        (4, 20, 1, None, "10", at("01-03 12:30")),
    ],
    "runner_orders": [
        (1, 1, at("01-01 10:12:10"), Decimal("10.0"), 30),
        (2, 1, at("01-03 00:10"), Decimal("6.0"), 0),
        (3, 2, at("01-03 12:15"), Decimal("12.5"), 25),
        (4, 2, None, None, None),
    ],
    "runners": [
        (1, make_date("01-01")),
        (2, make_date("01-03")),
        (3, make_date("01-08")),
    ],
    "pizza_names": [(1, "Meat Lovers"), (2, "Vegetarian")],
    "pizza_recipes": [(1, "1, 3, 4, 6, 10"), (2, "2, 4, 6, 9, 11, 12")],
    "pizza_toppings": list(enumerate(TOPPING_NAMES, start=1)),
    "rating_table": [(1, 4), (2, None)],
    "rating_submissions": [
        (1, 3, 2, at("01-04 09:00")),
        (1, 3, 2, at("01-04 09:00")),
        (2, 3, 5, at("01-04 10:00")),
        (3, 3, 300, at("01-04 08:00")),
        (4, 2, 3, at("01-04 11:00")),
        (5, None, 9, at("01-04 12:00")),
    ],
    "subscriptions": [
        (1, 1, at("01-01"), "trial"),
        (2, 1, at("01-08"), "basic monthly"),
        (3, 1, at("02-01"), "pro annual"),
        (4, 2, at("01-02"), "trial"),
        (5, 2, at("01-09"), "churn"),
        (6, 3, at("01-03"), "trial"),
        (7, 3, at("01-10"), "pro monthly"),
        (8, 3, at("03-01"), "churn"),
    ],
}

# The worked example plus key violations: dispatches with null or duplicate ids, and orders unmatched on either side.
INVALID_ORDER_KEY_TABLES: Tables = WORKED_EXAMPLE | {
    "customer_orders": [
        *WORKED_EXAMPLE["customer_orders"],
        (8, None, 2, None, "1", at("01-04 09:00")),
        (5, 30, None, None, None, None),
    ],
    "runner_orders": [
        *WORKED_EXAMPLE["runner_orders"],
        WORKED_EXAMPLE["runner_orders"][0],
        (3, 1, at("01-03 12:20"), Decimal("2.5"), 5),
        (None, 3, at("01-04 09:10"), Decimal("1.0"), 5),
        (5, None, at("01-05 09:00"), None, None),
        (6, 3, at("01-05 09:10"), Decimal("4.0"), 5),
        (7, 3, None, Decimal("8.0"), None),
    ],
}

MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1
MALFORMED_TOKENS = [
    *[
        "",
        " ",
        "null",
        "04",
        "0",
        "77",
        "4x",
        "3;5",
        "1 6",
        "+4",
        "-4",
        "4.0",
        "4e0",
        "\t4",
        "4\n",
        "4 ",
    ],
    *["４", "٤", "sans 🧀", str(MAX_LONG), str(MAX_LONG + 1), "0" * 30 + "6"],
]
# Month ends, model cutoffs, and the hours skipped or repeated by New York's DST transitions.
BOUNDARY_TIMESTAMPS = [
    *[
        datetime(2020, 12, 31, 23, 59, 59, 999999),
        at("01-31"),
        at("03-14 02:30"),
        at("05-09 12:00"),
    ],
    *[at("09-30 23:59:59"), at("10-01"), at("11-07 01:30"), at("12-04"), at("12-30")],
]


def generate_edge_case_tables(seed: int, size: int = 240) -> Tables:
    """Generate random tables with nulls, ties, duplicates, orphan ids, extreme values and one hot key each.

    Only the constraints of the real tables are respected: their keys and their few non-nullable columns.
    """
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_id)

    def random_date():
        return maybe_null(
            rng.choice([make_date("01-01"), make_date("01-28"), make_date("09-28")])
            + timedelta(rng.randint(-2, 9))
        )

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            seconds=rng.choice([0, 0, 0, 0.5, -59, 59, -61, 80, 3600, 7200, 7201])
        )

    def random_timestamp() -> datetime:
        return add_jitter(rng.choice(BOUNDARY_TIMESTAMPS))

    def random_topping_list():
        if rng.random() < 0.4:
            return rng.choice([None, None, "", " ", "4, 1", "6,9"])
        tokens = [
            (
                rng.choice(MALFORMED_TOKENS)
                if rng.random() < 0.3
                else str(rng.randint(1, 6))
            )
            for _ in range(5)
        ]
        return rng.choice([",", ", ", " , "]).join(tokens[: rng.randint(1, 5)])

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    num_orders = size // 3
    order_times = {
        order_id: rng.choice(BOUNDARY_TIMESTAMPS)
        for order_id in range(-1, num_orders + 4)
    }

    def make_order_line(order_id: int) -> tuple:
        customer_id = order_id % 9 if rng.random() < 0.9 else skewed_id(9)
        order_time = maybe_null(add_jitter(order_times[order_id]))
        return (
            order_id,
            maybe_null(customer_id),
            maybe_null(skewed_id(7)),
            random_topping_list(),
            random_topping_list(),
            order_time,
        )

    def make_dispatch(order_id: int) -> tuple:
        distance = Decimal(
            rng.choice(
                ["0.0", "0.1", "0.5", "2.5", "3.0", "7.3", "10.0", "-0.5", "99999.9"]
            )
        )
        duration = rng.choice([0, 4, 12, 16, 25, 48, -12, MAX_INT])
        values = (skewed_id(6), add_jitter(order_times[order_id]), distance, duration)
        return order_id, *(
            value if order_id == 1 else maybe_null(value) for value in values
        )

    plans = [
        "trial",
        "basic monthly",
        "pro monthly",
        "pro annual",
        "churn",
        "churn",
        "Churn",
        "",
        "a > b",
    ]
    ratings = [1, 2, 3, 4, 5, 5, 0, 6, 300]
    return {
        "menu": [
            *[
                (1, "sushi", 7),
                (2, "twin", 11),
                (3, "twin", 5),
                (4, ' "odd", 海苔 ', 0),
                (5, "gold", MAX_INT),
            ],
            *[(0, "refund", -9), (6, "", 3), (50, "unsold", 4)],
        ],
        "members": [
            (1, make_date("01-28")),
            *[(customer_id, random_date()) for customer_id in range(2, 40, 2)],
        ],
        "purchases": with_duplicates(
            [
                (maybe_null(skewed_id(30)), random_date(), maybe_null(skewed_id(7)))
                for _ in range(size)
            ]
        ),
        "customer_orders": with_duplicates(
            [make_order_line(skewed_id(num_orders)) for _ in range(size)]
        ),
        "runner_orders": [
            make_dispatch(order_id)
            for order_id in order_times
            if order_id == 1 or rng.random() < 0.9
        ],
        "runners": [
            (runner_id, random_date()) for runner_id in (1, 2, 3, 4, *range(20, 40))
        ],
        "pizza_names": [
            (1, "Meat"),
            (2, "Garden"),
            (3, "Piñata"),
            (4, ""),
            (6, "No recipe"),
        ],
        "pizza_recipes": [
            (1, "6, 4,4, 1 ,3"),
            (2, "04, 2, 77, 5,6, x,"),
            (3, ""),
            (4, f"0,{MAX_LONG}"),
            (5, "4,1"),
        ],
        "pizza_toppings": [
            *[
                (1, "Bacon"),
                (2, "za'atar"),
                (3, "Épice"),
                (4, "Cheese"),
                (5, "Cheese"),
                (6, "🍄 caps, sliced"),
            ],
            *[(0, ""), (-4, "Negative"), (9, "Peppers"), (MAX_LONG, "Ｗide")],
        ],
        "rating_table": [
            (order_id, maybe_null(rng.randint(1, 5)))
            for order_id in order_times
            if order_id % 3 != 1
        ],
        "rating_submissions": with_duplicates(
            [
                (
                    submission_id,
                    maybe_null(skewed_id(num_orders + 9)),
                    maybe_null(rng.choice(ratings)),
                    random_timestamp(),
                )
                for submission_id in range(size)
            ]
        ),
        "subscriptions": [
            (
                change_id,
                maybe_null(skewed_id(40)),
                maybe_null(random_timestamp()),
                maybe_null(rng.choice(plans)),
            )
            for change_id in rng.sample(range(size), size)
        ],
    }
