"""A small edge-case dataset with skew, nulls, ties, duplicates and malformed lines.

All data is synthetic, including the corrupted JSON. One user, one business and one city each
account for about a third of the rows or more.
"""

import json
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.sources import schemas
from platewise.sources.tables import table_path
from tests import tiny_lexicon
from tests.support import START

PLACES = (
    [("Marrowgate", "QA")] * 8
    + [("Brook", "BB")] * 3
    + [
        ("marrowgate ", "QA"),
        ("Marrowgate", "Q/D"),
        ("Bro", "okBB"),
        ("", ""),
        (None, "QA"),
        ("Brook", None),
    ]
)
CATEGORIES = [
    "Restaurants, Thai",
    "Latin American,Restaurants",
    " American , Restaurants,,American",
    "Restaurant Supplies",
    "Thai, Restaurants",
    "restaurants",
    "Shopping",
    "",
    None,
]
NAMES = [
    'The "Spot", Inc.',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "Café 😋",
    "#1",
    "",
    None,
]
WORDS = (
    "pizza Pizzas sushi sushi! ramen dishes food patio waiter price prices table takeout ate "
    "great GOOD cheap cheaper bad the was not never wasn't zzzz hen egg 123 café so-so"
).split()
SEPARATORS = [" "] * 6 + [", ", ". ", "\t", "\n", "\x0b", "\xa0"]
DATES = ["2021-03-01", "2021-03-07", "2022-12-31", "2023-01-01", "2023-06-15"] * 3 + [
    "2019-02-30",
    "3/1/2021",
    "2021-03-01\n",
    "2021-3-1",
    "",
    None,
]
MALFORMED_LINES = [
    None,
    "",
    "  ",
    "null",
    "[]",
    '"text"',
    '{"stars": 5',
    '{"stars": 5} {"stars": 4}',
    '{"stars": 5},1]',
    "{'stars': 5}",
    "{}",
]
INVALID_VALUES = [
    None,
    "",
    "4",
    4.5,
    7,
    3.0,
    True,
    2**40,
    [],
    ["a", "", "Restaurants"],
    ["a", 1],
    {},
]


def tables(seed: int = 11) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice

    def random_user_id():
        valid_ids = ["u-hot", f"u{rng.randrange(40)}", f"U{rng.randrange(8)}"]
        return choice(valid_ids * 9 + [None, ""])

    def random_business_id():
        return choice(
            ["b0", f"b{rng.randrange(12)}", f"b{rng.randrange(54)}"] * 9 + [None]
        )

    def random_text():
        fragments = (
            choice(WORDS) + choice(SEPARATORS) for _ in range(rng.randrange(14))
        )
        return choice(["".join(fragments)] * 12 + [None, "很好吃"])

    def random_timestamp(max_hours):
        return START + timedelta(minutes=10 * rng.randrange(6 * max_hours))

    def make_business(index):
        city, state = choice(PLACES)
        return {
            "business_id": f"b{index}",
            "name": choice(NAMES),
            "address": choice(NAMES),
            "city": city,
            "state": state,
            "postal_code": choice(["00501", "", None]),
            "stars": choice([3.5, 4.0, 5.0, None]),
            "review_count": choice([3, None]),
            "categories": choice(CATEGORIES) if index else "Restaurants",
            "attributes": choice([None, {"takeout": True}]),
            "opening_hours": choice([None, [], ["Mon"]]),
        }

    def make_review(index):
        return {
            "review_id": f"r{index}",
            "user_id": random_user_id(),
            "business_id": random_business_id(),
            "stars": choice([1, 2, 3, 4, 5] * 4 + [0, 10, -2, None]),
            "date": choice(DATES),
            "text": random_text(),
            "useful": choice([0, 1, 2, -1, None]),
            "funny": 0,
            "cool": choice([0, 3]),
        }

    def make_feed(records):
        lines = []
        for record in records:
            if rng.random() < 0.3:
                record[choice(list(record))] = choice(INVALID_VALUES)
            if "postal_code" in record and rng.random() < 0.3:
                record["postal code"] = record.pop("postal_code")
                record |= {"extra": {"a": {"b": 1}, "a.b": 2}, "Extra": [{"c": 3}]}
            lines.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))
        lines = with_duplicates(lines) + MALFORMED_LINES
        return [
            (n, f"file-{n // 4}", random_timestamp(400), line)
            for n, line in enumerate(lines)
        ]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 25

    burst_overrides = {"business_id": "b53", "date": "2020-02-29", "stars": 1}
    keywords = ["sushi"] * 5 + [
        "ramen-udon",
        "Pizzas",
        "dish--patio-",
        "food-Waiter ",
        "-",
        "",
        None,
    ]
    cuisines = [
        None,
        [],
        ["Thai"],
        ["American", None],
        [" Thai"],
        [None],
        ["Thai", "Restaurants"],
    ]
    return tiny_lexicon.TABLES | {
        "businesses": [make_business(index) for index in [*range(50), 99]],
        "reviews": with_duplicates(
            [make_review(n) | (burst_overrides if n > 693 else {}) for n in range(700)]
            + [
                make_review(700)
                | {"business_id": "b1", "text": "great pizza, bad table " * 300}
            ]
        ),
        "review_feed": make_feed(
            make_review(rng.randrange(640, 760)) for _ in range(150)
        ),
        "business_feed": make_feed(
            make_business(rng.randrange(30, 60)) for _ in range(70)
        ),
        "visitor_searches": with_duplicates(
            [
                (
                    n,
                    random_timestamp(60),
                    *choice(PLACES),
                    choice(keywords),
                    choice([8, 8, 1, 3, 5000, 0, -1, None]),
                )
                for n in range(120)
            ]
        ),
        "page_requests": with_duplicates(
            [
                (
                    n,
                    random_timestamp(choice([12, 400])),
                    random_user_id(),
                    choice(cuisines),
                )
                for n in range(200)
            ]
        ),
    }


def write(folder: str, rows_by_table: dict[str, list]) -> str:
    """Write every table as Parquet, empty if it has no rows. Requires an active Spark session."""
    for name, ddl in schemas.TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = rows_by_table.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return folder
