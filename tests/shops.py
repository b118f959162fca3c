"""Small shop datasets for tests. All rows are synthetic, including the malformed strings."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import SparkSession

from shelfrank.sources.shop import (
    CATEGORY_TREE_SCHEMA,
    EVENTS_SCHEMA,
    PROPERTIES_SCHEMA,
    PROPERTY_TABLES,
    REQUESTS_SCHEMA,
    ShopSource,
)
from shelfrank.tracking.ledger import (
    METRIC_NAMES,
    METRICS_SCHEMA,
    PRODUCTION_SOURCE,
    RUNS_SCHEMA,
)
from shelfrank.tracking.registry import ALIAS_HISTORY_SCHEMA
from tests.support import append_parquet_file, day_timestamp, day_epoch_ms

LINES_SCHEMA = "line_id bigint, file_name string, line string"
EXTERNAL_RECS_SCHEMA = (
    "list_id bigint, recommender string, user_id bigint, slot int, item_id bigint"
)
EVENTS_CSV_HEADER = "timestamp,visitorid,event,itemid,transactionid"

USER_IDS = [-(2**63), 2**63 - 1, 0, -7, *range(2**40, 2**40 + 140)]
ITEM_IDS = [2**63 - 1, -(2**63), 0, *range(2**33, 2**33 + 45)]
EDGE_CASE_EVENT_TYPES = ["View", "view ", "purchase", "", None]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    9_214_646_399_999,
    9_214_646_400_000,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_PRICES = [
    *[
        None,
        "",
        "n",
        "NaN",
        "Infinity",
        "n36d",
        "N720",
        "n1.299,90",
        "n5 n6",
        "0x1p3",
        "n1e999",
    ],
    *[
        "n0",
        "n-50",
        "-0.0",
        " n7.5 ",
        "\tn7",
        "n7\n",
        "1n2n.5",
        "+.5",
        "5.",
        "1E2",
        "٣",
        ".",
    ],
]
EDGE_CASE_TEXTS = [
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "NA",
    "é",
    "é",
    "😀",
]
EDGE_CASE_PARAMS = [
    None,
    "",
    "007",
    " +5 ",
    "1.0",
    "1e-05",
    str(2**63),
    "NaN",
    "True",
    "0,5",
    "5\t",
]


def write_simple_shop(spark: SparkSession, data_dir: Path) -> ShopSource:
    """Write a shop where 30 users each buy 6 of 10 items, spread so every split has them all."""
    events = [
        (
            day_epoch_ms(step + user / 100),
            user,
            "transaction",
            (user + step * (1 + user % 2 * 2)) % 10,
            step,
        )
        for user in range(30)
        for step in range(6)
    ]
    prices = [(day_epoch_ms(0), item, "790", f"n{10 + item}.000") for item in range(10)]
    append_parquet_file(
        data_dir, "shop_events", [*events, (None, 1, "view", 1, None)], EVENTS_SCHEMA
    )
    for index, table in enumerate(PROPERTY_TABLES):
        append_parquet_file(data_dir, table, prices[index::2], PROPERTIES_SCHEMA)
    append_parquet_file(data_dir, "category_tree", [(1, None)], CATEGORY_TREE_SCHEMA)
    requests = [
        ("a", day_timestamp(9), 1, 2),
        ("b", day_timestamp(9), 999, None),
        ("c", day_timestamp(9), None, 1),
    ]
    append_parquet_file(data_dir, "rec_requests", requests, REQUESTS_SCHEMA)
    append_parquet_file(
        data_dir,
        "event_lines",
        [(1, "monday", f"{day_epoch_ms(9)},77,view,3,")],
        LINES_SCHEMA,
    )
    return ShopSource(spark, str(data_dir))


def write_edge_case_shop(data_dir: Path) -> None:
    """Write every source table with nulls, duplicates, ties and extreme IDs.

    The data is skewed: one item and one visitor each account for about a third of the events.
    """
    rng = random.Random(7)
    properties = generate_edge_case_properties(rng)
    tables = {
        "shop_events": (generate_edge_case_events(rng, 3600), EVENTS_SCHEMA),
        PROPERTY_TABLES[0]: (properties[::2], PROPERTIES_SCHEMA),
        PROPERTY_TABLES[1]: (properties[1::2], PROPERTIES_SCHEMA),
        "category_tree": (_build_category_tree(), CATEGORY_TREE_SCHEMA),
        "event_lines": (_lines(rng), LINES_SCHEMA),
        "rec_requests": (generate_edge_case_requests(rng), REQUESTS_SCHEMA),
        "outside_lists": (_generate_external_recs(rng), EXTERNAL_RECS_SCHEMA),
        "model_runs": (_generate_runs(rng), RUNS_SCHEMA),
        "run_metrics": (_generate_run_metrics(rng), METRICS_SCHEMA),
        "alias_moves": (_generate_alias_history(rng), ALIAS_HISTORY_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        append_parquet_file(data_dir, name, rows, schema)


def _maybe_inject_edge_case(rng: random.Random, value, edge_cases=(None,)):
    return rng.choice(edge_cases) if rng.random() < 0.04 else value


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def generate_edge_case_events(rng: random.Random, count: int) -> list[tuple]:
    """Generate events with frequent timestamp ties, including times in the US spring DST gap."""
    events = [(None,) * 5, (None,) * 5]
    for _ in range(count):
        user = rng.choice([USER_IDS[0], *rng.choices(USER_IDS, k=2)])
        item = rng.choice(
            [
                ITEM_IDS[0],
                *rng.choices(ITEM_IDS[user % 3 :: rng.choice([1, 3, 3])], k=2),
            ]
        )
        timestamp = day_epoch_ms(60 + rng.randrange(20)) + rng.choice(
            [0, 9_000_001, rng.randrange(86_400_000)]
        )
        event = rng.choices(["view", "addtocart", "transaction"], [5, 2, 2])[0]
        transaction_id = rng.randrange(3) if event == "transaction" else None
        timestamp = _maybe_inject_edge_case(rng, timestamp, EDGE_CASE_TIMESTAMPS)
        event = _maybe_inject_edge_case(rng, event, EDGE_CASE_EVENT_TYPES)
        events.append(
            (
                timestamp,
                _maybe_inject_edge_case(rng, user),
                event,
                _maybe_inject_edge_case(rng, item, [None, 5]),
                transaction_id,
            )
        )
    return _with_duplicates(rng, events)


def generate_edge_case_properties(rng: random.Random) -> list[tuple]:
    """Generate property rows in which the hot item also has a very long price history."""
    categories = [
        "1",
        "01",
        " 1",
        "2",
        "5",
        "9",
        "21",
        "31",
        "404",
        "x",
        "9" * 19,
        None,
    ]
    rows = [
        (None,) * 4,
        (day_epoch_ms(90), ITEM_IDS[5], "790", "n-3"),
        (day_epoch_ms(90), ITEM_IDS[6], "790", "n0"),
    ]
    rows += [
        (day_epoch_ms(62 + n / 10), ITEM_IDS[0], "790", f"n{n + 1}") for n in range(150)
    ]
    for item in [*ITEM_IDS[:-2], 77, None] * 3:
        timestamp = _maybe_inject_edge_case(
            rng, day_epoch_ms(rng.choice([56, 63, 70])), EDGE_CASE_TIMESTAMPS
        )
        rows += [
            (
                timestamp,
                item,
                "790",
                f"n{rng.randrange(1, 900)}.{rng.randrange(1000):03}",
            ),
            (
                day_epoch_ms(rng.choice([49, 56, 70])),
                item,
                "790",
                rng.choice(EDGE_CASE_PRICES),
            ),
            (timestamp, item, "categoryid", rng.choice(categories)),
            (
                timestamp,
                item,
                rng.choice([None, "790 ", str(rng.randrange(30))]),
                rng.choice(EDGE_CASE_TEXTS),
            ),
        ]
    return _with_duplicates(rng, rows)


def generate_edge_case_requests(rng: random.Random) -> list[tuple]:
    """Generate requests with duplicate IDs, unknown users and out-of-range list lengths."""
    lengths = [None, None, 1, 3, 0, -1, 1000, 2**31 - 1]
    users = [*USER_IDS, *[USER_IDS[0]] * 60, 123, 456, None, None]
    requests = [
        (f"r{rng.randrange(99)}", day_timestamp(81), user, rng.choice(lengths))
        for user in users
    ]
    return _with_duplicates(rng, requests)


def _build_category_tree() -> list[tuple]:
    chain = [(1, None), *((n, n - 1) for n in range(2, 12))]
    cycles = [(20, 21), (21, 22), (22, 20), (23, 21), (30, 30), (31, 30)]
    return [*chain, *cycles, (40, 999)]


def _lines(rng: random.Random) -> list[tuple]:
    events = generate_edge_case_events(rng, 200)
    lines = [
        ",".join("" if field is None else str(field) for field in row) for row in events
    ]
    lines += [
        "",
        "\r",
        "\r\r",
        EVENTS_CSV_HEADER,
        f"{EVENTS_CSV_HEADER}\r",
        "1,2,view,3,\r",
        "1,2,view,3",
        "1;2;view;3;",
    ]
    lines += [
        "1,2,view,3,,",
        "1.0,2,view,3,",
        "+1,2,view,3,",
        " 1,2,view,3,",
        '1,2,"view",3,',
    ]
    lines += [
        f"1,{2**63},view,3,",
        "1,-,view,3,",
        "1,2,view,3,4\n",
        "1,2,vi\new,3,",
        "01,2,,3,",
    ]
    rng.shuffle(lines)
    rows = [
        (3 * n, rng.choice(["a", "a", "A", "b"]), line) for n, line in enumerate(lines)
    ]
    return [*rows, (-1, "only a header", EVENTS_CSV_HEADER)]


def _generate_external_recs(rng: random.Random) -> list[tuple]:
    rows = [(0, "unusable", None, 1, ITEM_IDS[0])]
    for list_id in range(1, 300):
        recommender = rng.choice(["x", "X", "y"])
        user = _maybe_inject_edge_case(rng, rng.choice(USER_IDS))
        for _ in range(rng.choice([1, 5, 25])):
            slot = _maybe_inject_edge_case(rng, rng.randrange(1, 15))
            item = _maybe_inject_edge_case(rng, rng.choice([5, *ITEM_IDS]))
            rows.append((list_id, recommender, user, slot, item))
    return _with_duplicates(rng, rows)


def _generate_runs(rng: random.Random) -> list[tuple]:
    runs = []
    for run_number in range(120):
        tags = (
            rng.choice(["itemknn", "itemknn", "ItemKNN", "popularity", "als", None]),
            rng.choice(["final", "final", "tuning", None]),
            rng.choice([PRODUCTION_SOURCE, PRODUCTION_SOURCE, "notebook", None]),
        )
        param_names = rng.choices(
            ["factors", "alpha", "recommendation_k", None], k=rng.randrange(4)
        )
        params = [
            _maybe_inject_edge_case(rng, (name, rng.choice(EDGE_CASE_PARAMS)))
            for name in param_names
        ]
        run_info = (
            f"run{run_number}",
            rng.choice([1, rng.randrange(16)]),
            None,
            None,
            "FAILED",
        )
        runs.append(
            (
                *run_info,
                day_timestamp(rng.randrange(4)),
                _maybe_inject_edge_case(rng, tags),
                _maybe_inject_edge_case(rng, params),
            )
        )
    return runs


def _generate_run_metrics(rng: random.Random) -> list[tuple]:
    names = [*METRIC_NAMES, *METRIC_NAMES.values(), "NDCG", "ndcg "]
    values = [0.0, 0.25, 0.5, 0.5, -1.0, float("nan"), float("inf"), float("-inf")]
    rows = [
        (
            f"run{rng.randrange(130)}",
            rng.choice(names),
            rng.choice(values),
            day_timestamp(rng.randrange(2)),
        )
        for _ in range(2000)
    ]
    return _with_duplicates(rng, rows)


def _generate_alias_history(rng: random.Random) -> list[tuple]:
    aliases = ["staging", "staging", "production", "Staging", "shadow"]
    history = []
    for move_id in range(60):
        version = rng.randrange(1, 3)
        timestamp = day_timestamp(rng.choice([0, 1, 99_999]))
        alias_key = rng.randrange(4, 20), rng.choice(aliases)
        history.append(
            (move_id, *alias_key, version, f"run{rng.randrange(2)}", timestamp)
        )
    return history
