"""Small tables of edge-case rows. All data, including the malformed messages, is synthetic."""

import math
import random

from tests.support.inputs import DAY, HOUR, MINUTE, timestamp_at, message, order_json
from weirflow.ml.water import MEASUREMENTS
from weirflow.plans.customers import (
    CUSTOMER_ID,
    CUSTOMER_NAME,
    OTHER_CUSTOMER_ID,
    USER_IDS,
)
from weirflow.schemas import HOUSE_SCHEMA, as_struct

STATUSES = [
    "created",
    "delivered",
    "delivered",
    "Delivered",
    " delivered",
    "",
    None,
    "livré",
    'say "hi"\t\\',
    7,
    True,
]
CUSTOMERS = ["c1", "c1", "c2", "C2", "c3", "", "stranger", None, CUSTOMER_ID]
ORDER_IDS = ["hot", "hot", "hot", "HOT", "", None, "o1", "o2", "o3", "o4", "😀", "～"]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    f"[{order_json()}]",
    order_json()[:-5],
    order_json() + order_json(),
    order_json() + "!",
    "{'a':1}",
]
EDGE_CASE_PAYLOADS = [
    "{}",
    '{"ORDER_ID":"o1"}',
    '{"old":{"order_id":"o1"}}',
    order_json(status={"a": [1, None]}),
    f"\n {order_json()}\n",
]
CITIES = [
    "Alder",
    "Alder",
    "Alder",
    "alder",
    "Alder ",
    "Birch",
    "Éden",
    "",
    None,
    "😀",
    "～",
]

# CSV parsing edge cases, each appended after the first field of a line.
CSV_LINE_SUFFIXES = [
    ",a",
    ",",
    "",
    ',""',
    ", padded ",
    ',"a, b"',
    r',"say \"hi\""',
    ",b,surplus",
    ",ünï",
    ",#",
    r",back\slash",
]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(7)
    names = [
        CUSTOMER_NAME,
        CUSTOMER_NAME,
        CUSTOMER_NAME.upper(),
        f"{CUSTOMER_NAME} ",
        "",
        None,
        "Яна",
    ]
    cids = [
        "c1",
        "c2",
        "c3",
        "",
        "3",
        "é",
        CUSTOMER_ID,
        CUSTOMER_ID.upper(),
        OTHER_CUSTOMER_ID + "0",
    ]
    pair_keys = [
        "1",
        "+2",
        "-3",
        "007",
        " 4",
        "5.0",
        "2147483647",
        "2147483648",
        "key",
        "",
        '"6"',
        "#7",
        "\t",
    ]
    categories = [
        "toys",
        "toys",
        "Toys",
        " toys",
        "",
        '"a,b"',
        "café",
        "product_category_name",
    ]
    return {
        "order_messages": _generate_messages(rng, "orders", 400),
        "order_item_messages": _generate_messages(rng, "items", 150),
        "order_archive": [_generate_archived_order(rng) for _ in range(60)]
        + [{"msg_offset": 0}] * 2,
        "customer_names": [
            {"cid": cid, "full_name": names[i % len(names)]}
            for i, cid in enumerate(cids)
        ],
        "customer_name_writes": [
            {
                "write_id": write_id,
                "cid": rng.choice(CUSTOMERS),
                "full_name": rng.choice(names),
            }
            for write_id in rng.sample(range(-20, 80), 40)
        ],
        "users_many": [
            {"user_id": USER_IDS[0] + delta, "created_at": timestamp_at(delta)}
            for delta in (-1, 0, 2)
        ],
        "rate_ticks": [
            {"tick_value": value, "tick_at": timestamp_at(value % 7)}
            for value in [*range(-21, 22), 2**62]
        ],
        "pair_lines": _files(
            rng,
            None,
            [key + suffix for key in pair_keys for suffix in CSV_LINE_SUFFIXES],
        ),
        "category_lines": _files(
            rng,
            "name,english",
            [name + suffix for name in categories for suffix in CSV_LINE_SUFFIXES],
        ),
        "scoring_lines": _generate_scoring_lines(rng),
        "house_prices": [
            {"row_id": row_id, **_generate_house_sale(rng)}
            for row_id in range(-50, 550)
        ],
        "water_samples": [
            {"row_id": row_id, **_generate_water_sample(rng)}
            for row_id in range(-50, 550)
        ],
    }


def _generate_messages(rng: random.Random, topic: str, count: int) -> list[dict]:
    """Generate bursts at and near window boundaries over five days (one empty), with late and future-dated events."""
    bursts = [
        0,
        10 * MINUTE,
        DAY - 30,
        DAY + 2 * HOUR,
        3 * DAY,
        4 * DAY,
        4 * DAY + 20 * MINUTE,
    ]
    arrival_times = sorted(
        rng.choice(bursts) + rng.choice([0, 0, 1e-6, 29.999999, 30, 60, 120])
        for _ in range(count)
    )
    offsets = {0: -1, 1: 2**14 - 40, 5: 2**39 - 70}
    rows = []
    for received in arrival_times:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 1, 2, 64, 65])
        valid_payload = order_json(
            rng.choice(ORDER_IDS), rng.choice(STATUSES), rng.choice(CUSTOMERS)
        )
        value = (
            rng.choice(MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS)
            if rng.random() < 0.2
            else valid_payload
        )
        lag = rng.choice([0, 0, 0, 5, HOUR, HOUR + MINUTE, DAY, 3 * DAY, -10 * MINUTE])
        metadata = {
            "topic": topic,
            "msg_partition": partition,
            "msg_offset": offsets[partition],
        }
        rows.append(
            message(
                value,
                received,
                received - lag,
                msg_key=rng.choice([None, b"", b"c1"]),
                **metadata,
            )
        )
    return rng.sample(rows, count)


def _generate_archived_order(rng: random.Random) -> dict:
    order_id = rng.choice(["hot", "o1", "o2", "gone", "", None])
    status = rng.choice(STATUSES[:8])
    return {
        "order_id": order_id,
        "order_status": status,
        "msg_offset": rng.randrange(3),
    }


def _files(
    rng: random.Random,
    header: str | None,
    lines: list[str],
    first_id: int = 0,
    **columns,
) -> list[dict]:
    """Distribute lines across files that land out of name order. Two share a timestamp and one has no data rows."""
    lines = rng.sample([*lines, "", "   ", lines[0]], len(lines) + 3)
    files = [
        ("d.csv", 0, lines[::3]),
        ("b.csv", 2 * DAY, lines[1::3]),
        ('c, "é".csv', 2 * DAY, lines[2::3]),
    ]
    rows = [
        {
            "file_name": name,
            "landed_at": timestamp_at(landed),
            "line_no": line_no,
            "line_text": text,
            **columns,
        }
        for name, landed, body in [*files, ("a.csv", 3 * DAY, [])]
        for line_no, text in enumerate([header, *body] if header else body, start=1)
    ]
    return [
        {"line_id": line_id, **row}
        for line_id, row in enumerate(rng.sample(rows, len(rows)), first_id)
    ]


def _generate_scoring_lines(rng: random.Random) -> list[dict]:
    def to_noisy_csv_line(values) -> str:
        fields = [
            "" if value is None or value != value or value == math.inf else str(value)
            for value in values
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(3, 6)] = rng.choice(
                ["n/a", "2.5", "3000000000", "1e2", "1d", '"4"']
            )
        return ",".join(
            rng.choice(
                [fields, fields, fields, fields[:-1], fields[:4], [*fields, "surplus"]]
            )
        )

    column_names = as_struct(HOUSE_SCHEMA).names
    new_houses = [
        {**_generate_house_sale(rng), "city": rng.choice([*CITIES, "Newtown"])}
        for _ in range(60)
    ]
    house_lines = [
        to_noisy_csv_line(house[name] for name in column_names) for house in new_houses
    ]
    water_lines = [
        to_noisy_csv_line(_generate_water_sample(rng).values()) for _ in range(60)
    ]
    return [
        *_files(rng, ",".join(column_names), house_lines, feed="houses"),
        *_files(
            rng,
            ",".join([*map(str.title, MEASUREMENTS), "Potability"]),
            water_lines,
            1000,
            feed="water",
        ),
    ]


def _generate_house_sale(rng: random.Random) -> dict:
    """Generate a sale with constant ``waterfront`` and collinear areas (living = above + basement)."""
    above = rng.randrange(500, 3000)
    basement = rng.choice([0, 0, 400, 900])
    house = {
        "sale_date": timestamp_at(0),
        "price": rng.choice([0, 10, *[1] * 50])
        * (200.0 * above + 90 * basement + rng.gauss(0, 30_000)),
        "bedrooms": float(rng.randrange(6)),
        "bathrooms": rng.randrange(12) / 4,
        "sqft_living": above + basement,
        "sqft_lot": rng.randrange(1000, 900_000),
        "floors": rng.choice([1.0, 1.5, 2.0]),
        "waterfront": 0,
        "view_rating": rng.choice([0, 0, 0, 4]),
        "condition_rating": rng.randrange(1, 6),
        "sqft_above": above,
        "sqft_basement": basement,
        "yr_built": rng.randrange(1900, 2020),
        "yr_renovated": rng.choice([0, 0, 2005]),
        "street": "1 Main St",
        "city": (
            rng.choice(CITIES) if rng.random() < 0.95 else f"Hamlet {rng.randrange(99)}"
        ),
        "statezip": None,
        "country": rng.choice(["Norland", "Norland", "NORLAND", None]),
    }
    if rng.random() < 0.1:
        house.update(
            rng.choice(
                [
                    {"price": None},
                    {"price": math.nan},
                    {"floors": math.inf},
                    {"yr_built": None},
                ]
            )
        )
    return house


def _generate_water_sample(rng: random.Random) -> dict:
    """Generate a water sample with constant ``turbidity`` and discrete values that produce many ties."""
    sample = {
        name: rng.randrange(20, 60) * 10.0 ** (i % 4 - 1)
        for i, name in enumerate(MEASUREMENTS)
    }
    is_potable = int(sample["ph"] * 10 - sample["hardness"] + rng.gauss(0, 15) > 0)
    sample.update(turbidity=4.0, potability=rng.choice([None, -1, *[is_potable] * 30]))
    if rng.random() < 0.3:
        sample[rng.choice(["ph", "sulfate", "trihalomethanes", "solids"])] = rng.choice(
            [None, math.nan, math.inf]
        )
    return sample
