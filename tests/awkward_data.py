"""Generate a small synthetic test dataset that is dense in edge cases.

The data is skewed: one session holds a third of the events. Gaps between events fall exactly on, just below and just
above every time threshold, days and whole weeks are missing, and names differ only in case or whitespace or collide
with subtotal labels.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from clickloom.functions.calendar import DAY_MS, HOUR_MS
from clickloom.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    millis_to_datetime,
    make_log_line,
    make_rule_line,
)

FIRST_DAY = date(2024, 12, 21)
START_MS = 1_734_739_200_000
EVENT_DAY_OFFSETS = (0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 30, 31, 45)
STREAM_START_MS = START_MS + 45 * DAY_MS

GAP_THRESHOLDS_MS = (3_999, 60_000, 120_000, 300_000, 1_800_000)
EVENT_GAPS_MS = (
    0,
    0,
    0,
    1,
    500,
    7_000,
    20_000,
    *(threshold + offset for threshold in GAP_THRESHOLDS_MS for offset in (-1, 0, 1)),
)
ARRIVAL_LAGS_MS = (
    0,
    5,
    900,
    900,
    40_000,
    200_000,
    HOUR_MS,
    HOUR_MS + 1,
    -HOUR_MS,
    -HOUR_MS - 1,
    30 * HOUR_MS,
    2 * DAY_MS,
)

UIDS = (
    "hot",
    "",
    "U1",
    "u1",
    "u1 ",
    "ü",
    "￮",
    "\U0001f9e6",
    *(f"v{i}" for i in range(25)),
)
SIDS = (None, None, "unknown", "", *(f"s{i}" for i in range(400)))
EVENT_NAMES = (
    ("e_pv",) * 5
    + ("e_bp",) * 7
    + ("e_ad", "e_ad", "e_s", "e_s", "e_l", "E_PV", "all", "(all)")
)
PLATFORMS = ("pc", "pc", "pc", "ios", "PC", " pc", "all", "unknown", "", None)
PRODUCTS = (
    *map(str, range(1, 13)),
    "1",
    "2",
    "007",
    "10",
    "9" * 18,
    "9" * 19,
    " 3",
    "3\n",
    "+4",
    "-4",
    "５",
    "",
    None,
)
LOCATIONS = (
    ("C", "P", "X"),
    ("C", "P", "X "),
    ("C", "P", ""),
    ("C", "P", "all"),
    ("C", "all", "all"),
    ("C", "Q'r", "X"),
    ("all", "P", "城"),
    ("unknown", "unknown", "unknown"),
)
SITE = "https://shop.example"
URLS = (
    f"{SITE}/",
    f"{SITE}/",
    f"{SITE}/?a#b",
    f"{SITE}/a#x?y",
    *(f"{SITE}/{page}" for page in "aabbcdeA"),
    "?q",
    None,
)
EXTERNAL_REFERRERS = (
    None,
    None,
    "",
    "http://A.test:80/x",
    "https://a.test?x",
    "HTTP://b.test/",
    "ftp://c.test",
)
EXTERNAL_REFERRERS += ("https://Ä.test#", "https:///")
KEYWORDS = (
    None,
    "",
    " \t",
    "Socks",
    " socks\n",
    "red \t socks",
    "RED SOCKS",
    "Ü",
    "a b",
    " ",
)
IP_ADDRESSES = (
    "10.0.0.1",
    "10.0.0.9",
    "010.000.001.000",
    "10.0.1.77",
    "10.1.255.255",
    "10.2.0.0",
    "9.9.9.9",
    "255.255.255.255",
)
LINE_SUFFIXES = (
    "",
    "",
    "",
    "",
    "||",
    "?",
    "&",
    "&ip=1.1.1.1&city=Z",
    "&x=1&x=2&x=",
    "&%73id=spelt",
    "&n=a%FFb&k+y==",
    "&a=b=c",
)
BAD_LINES = (
    "",
    " \t",
    "|||",
    "10.0.0.1|1|h|",
    make_log_line() + "|x",
    make_log_line(ip="10.0.0.256"),
    make_log_line(ip=" 10.0.0.1"),
    make_log_line("-5"),
    make_log_line("1" * 14),
    make_log_line() + "&a=%+1",
    make_log_line() + "&%z=1",
    make_log_line(uid=""),
    make_log_line() + "?again",
)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all edge-case tables and write them to `data_dir`."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    tables = {
        "event_log": events,
        "access_log": _generate_access_log(rng, events),
        "log_topic": _generate_log_topic(rng),
        "ip_rules": list(enumerate(_generate_ip_rules(rng))),
        "text_feed": _generate_text_feed(rng),
        **_generate_warehouse_tables(rng),
    }
    write_tables(data_dir, tables)


def write_tables(data_dir: Path, tables: dict[str, list]) -> None:
    """Write every source table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def _generate_actions(
    rng: random.Random, num_visits: int, day_starts_ms: list[int]
) -> list[dict]:
    actions = []
    for _ in range(num_visits):
        uid, sid = (
            ("hot", "hot")
            if rng.random() < 1 / 3
            else (rng.choice(UIDS), rng.choice(SIDS[: rng.choice((6, None))]))
        )
        time_ms = rng.choice(day_starts_ms) + rng.choice(
            (0, 9 * HOUR_MS, 9 * HOUR_MS + rng.randrange(HOUR_MS), DAY_MS - 60_000)
        )
        for _ in range(rng.choice((1, 1, 2, 3, 6, 14))):
            fields = {
                "event_name": rng.choice(EVENT_NAMES),
                "platform": rng.choice(PLATFORMS),
                "url": rng.choice(URLS),
            }
            product_id = (
                actions[-1]["product_id"]
                if actions and rng.random() < 0.3
                else rng.choice(PRODUCTS)
            )
            actions.append(
                {
                    "access_time": time_ms,
                    "uid": uid,
                    "sid": sid,
                    "product_id": product_id,
                    **fields,
                }
            )
            time_ms += rng.choice(EVENT_GAPS_MS)
    return actions


def _generate_events(rng: random.Random) -> list[dict]:
    events = _generate_actions(
        rng, 220, [START_MS + day * DAY_MS for day in EVENT_DAY_OFFSETS]
    )
    for event in events:
        client_time = str(event["access_time"] + rng.choice((0, 300_000, -300_001)))
        event |= dict(zip(("country", "province", "city"), rng.choice(LOCATIONS))) | {
            "ip": rng.choice((*IP_ADDRESSES, "::1", "")),
            "referrer": rng.choice(EXTERNAL_REFERRERS + URLS),
            "keyword": rng.choice(KEYWORDS),
            "browser_name": rng.choice(("b", "all", None)),
            "os_name": rng.choice(("o", "all", "unknown", None)),
            "client_time": rng.choice(
                (client_time, client_time, "1.5", "9" * 14, None)
            ),
            "tracker_version": rng.choice(("1", "unknown", None)),
        }
    # Add a crawler that follows a long chain of pages and peaks at exactly 60 requests per minute.
    for step in range(70):
        link_fields = {
            "url": f"{SITE}/deep/{step // 3}",
            "referrer": f"{SITE}/deep/{step // 3 - 1}" if step > 2 else f"{SITE}/",
        }
        crawler_fields = {
            "access_time": START_MS + 9 * DAY_MS + 30_000 + 1000 * step,
            "uid": "crawler",
            "sid": "c",
            "ip": "9.9.9.9",
        }
        events.append(
            events[0]
            | crawler_fields
            | link_fields
            | {"event_name": "e_bp", "product_id": str(step)}
        )
    deduplicated = {
        (row["access_time"], row["uid"], row["event_name"]): row for row in events
    }.values()
    return [
        row | {"row_key": f"{row['access_time']}_{rng.getrandbits(48)}"}
        for row in deduplicated
    ]


def _generate_log_line(rng: random.Random, action: dict) -> str:
    param_to_column = {
        "uid": "uid",
        "sid": "sid",
        "en": "event_name",
        "pl": "platform",
        "pid": "product_id",
        "url": "url",
    }
    params = {
        name: action[column]
        for name, column in param_to_column.items()
        if action[column] is not None
    }
    return make_log_line(
        action["access_time"], rng.choice(IP_ADDRESSES), **params
    ) + rng.choice(LINE_SUFFIXES)


def _with_resent_actions(rng: random.Random, actions: list[dict]) -> list[dict]:
    return actions + [
        action | {"sid": rng.choice(SIDS), "platform": rng.choice(PLATFORMS)}
        for action in actions[::5]
    ]


def _generate_access_log(rng: random.Random, events: list[dict]) -> list[tuple]:
    late_events = [
        row | {"access_time": row["access_time"] + rng.choice(EVENT_GAPS_MS)}
        for row in rng.sample(events, 60)
    ]
    actions = _with_resent_actions(
        rng,
        _generate_actions(rng, 40, [STREAM_START_MS, STREAM_START_MS + DAY_MS])
        + late_events,
    )
    new_visitor_actions = [
        action | {"uid": f"new{i % 5}"} for i, action in enumerate(actions[:20])
    ]
    lines = [
        _generate_log_line(rng, action) for action in actions + new_visitor_actions
    ] + [*BAD_LINES, make_log_line(0), make_log_line("9" * 13)]
    log_dates = [FIRST_DAY + timedelta(days=day) for day in (45, 46, 49)]
    return [(i, rng.choice(log_dates), line) for i, line in enumerate(lines)]


def _generate_log_topic(rng: random.Random) -> list[tuple]:
    actions = _with_resent_actions(
        rng,
        _generate_actions(
            rng, 110, [STREAM_START_MS + day * DAY_MS for day in range(4)]
        ),
    )
    new_visitor_actions = [
        action | {"uid": f"new{i % 7}"}
        for i, action in enumerate(rng.sample(actions, 30))
    ]
    messages = [
        (
            action["access_time"] + rng.choice(ARRIVAL_LAGS_MS),
            _generate_log_line(rng, action),
        )
        for action in actions + new_visitor_actions
    ]
    messages += [
        (STREAM_START_MS, line)
        for line in (*BAD_LINES, None, make_log_line(0), make_log_line("9" * 13))
    ]
    return [
        (i, rng.randrange(3), millis_to_datetime(arrival_ms), line)
        for i, (arrival_ms, line) in enumerate(messages)
    ]


def _generate_ip_rules(rng: random.Random) -> list[str]:
    base = 10 << 24
    ranges = [
        (base, base + 2**17 - 1),
        (base + 1, base + 9),
        (base + 1, base + 9),
        (2**32 - 1, 2**32 - 1),
    ]
    ranges += [
        (start, start + rng.choice((0, 3, 300)))
        for start in rng.sample(range(base, base + 3_000), 80)
    ]
    lines = [
        make_rule_line(start, end, "|".join((*rng.choice(LOCATIONS), "more")))
        for start, end in ranges
    ]
    return lines + [
        "",
        "# comment",
        make_rule_line(5, 4),
        make_rule_line(0, 2**32),
        make_rule_line(" 1", 2),
        make_rule_line(1, 2, "C|P|"),
    ]


def _generate_text_feed(rng: random.Random) -> list[tuple]:
    lines = (None, "", "  ", "a a  b", " A\ta a b ", "b, b", "\U0001f9e6")
    feeds = ("socket_1", "socket_2", "socket_3", "topic", "other")
    times_ms = [
        STREAM_START_MS + second * 1000 + offset
        for second in range(12)
        for offset in (-1, 0, 500)
    ]
    return [
        (
            i,
            rng.choice(feeds),
            millis_to_datetime(rng.choice(times_ms)),
            rng.choice(lines),
        )
        for i in range(200)
    ]


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate warehouse tables with orphan fact keys just above the max dimension IDs, which must not be reused."""
    dates = {
        date_id: FIRST_DAY + timedelta(days=offset)
        for date_id, offset in ((7, -9), (2, -3), (4, 1), (9, 6), (5, 46))
    }
    locations = dict(zip((3, 1, 8, 6, 11, 12), (*LOCATIONS[:5], ("C", "Q", "all "))))
    fact_keys = [
        (date_id, location_id)
        for date_id in (*dates, *range(10, 26))
        for location_id in (*locations, *range(13, 29))
    ]
    return {
        "dimension_date": [
            (date_id, day.year, 4, day.month, 51, day.day, str(day), "day")
            for date_id, day in dates.items()
        ],
        "dimension_platform": [(5, "pc"), (2, "kiosk")],
        "dimension_location": [
            (location_id, *location) for location_id, location in locations.items()
        ],
        "stored_location_flow": [
            (*key, *(rng.randrange(3) for _ in range(5)), "2020-01-01")
            for key in fact_keys
        ],
        "stored_top_products": [
            (*key, 1, 2, "b,a") for key in fact_keys + fact_keys[:30]
        ],
    }
