"""Generate random tables from small pools of edge-case values, so ties and collisions are common.

All data is synthetic, including the deliberately corrupted text.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from feedlens.feeds import CHRONIC, DEATHS, FEEDS, VACCINATION, Feed, Field
from feedlens.labels import AGE_ADJUSTED
from tests.building import page

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PLACES = ["United States", "Puerto Rico", "A", "a", "A ", "", "é", "e\u0301", "Ａ", "𝔸"]
CODES = ["US", "PR", "AA", "aa", "A", "", "BB", "CC", "Ａ", "𝔸"]
AGES = ["All Ages", "All Ages", "All Ages", "Not stated", "0-17", "80+", "all ages"]
VALUES = [Decimal(text) for text in ("0", "0", "1.005", "-2.675", "10", "20")]
ENDPOINTS = ["https://b.example", "https://a.example"]
STATUSES = ["SUCCESS", "PARTIAL", "NO_DATA", "FAILED", "FAILED", "failed"]

ACCEPTED_NUMBERS = [
    "",
    " ",
    "n/a",
    "nan",
    "1d",
    "0x1p3",
    "1_0",
    "١٢",
    "+3",
    ".5",
    "7.",
    "1E3",
]
ACCEPTED_NUMBERS += [
    "1,2,3",
    "\t8\n",
    "-7.9",
    "1e-400",
    "0e99",
    "2147483647.9",
    "0.000000005",
]
REJECTED_NUMBERS = [
    "inf",
    " -Infinity",
    "1e400",
    "2147483648",
    "9223372036854775808",
    "-1e19",
]
ACCEPTED_DATES = ["", "2021-03-13T23:30:00-08:00", "2021-03-20 (est.)", "2020-02-29"]
REJECTED_DATES = [
    "2021-02-30",
    " 2021-03-13",
    "2021-3-13",
    "0000-01-01",
    "31/12/2022",
    " ",
    "2021",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    " [\n] ",
    "<html>",
    '[{"date":',
    "[1] [2]",
    "[{}] x",
    "['a']",
]
EDGE_CASE_BODIES += ['{"error":true}', "null", "7", '"[]"']
EDGE_CASE_ELEMENTS = [None, 17, True, "text", '{"state":"A"}', [{"state": "A"}], {}]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, values):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-(2**21), 2**23, 5), count - 1) + [2**40]

    def day(self, step_days: int, count: int) -> date | None:
        return self.pick(
            [date(2021, 2, 27) + timedelta(days=step_days * n) for n in range(count)]
        )

    def time(self) -> datetime | None:
        """Pick a nullable timestamp near New York's daylight saving gap or on a later day."""
        minutes = [*range(0, 300, 20), *range(1370, 60_000, 2900)]
        return self.pick(
            [datetime(2021, 3, 14) + timedelta(minutes=n) for n in minutes]
        )

    def death(self) -> dict:
        return {
            "data_as_of": self.day(32, 5),
            "start_week": self.day(7, 1),
            "end_week": (
                self.day(7, 20) if self.random.random() < 0.95 else self.day(40, 9)
            ),
            "state": self.pick(PLACES),
            "condition": self.pick(["c1", "c2"] * 9 + ["c3", "c4", "C1"]),
            "age_group": self.pick(AGES),
            "covid_19_deaths": self.pick(
                [None, None, -10, 0, 0, 10, 10, 10, 11, 25, 500]
            ),
            "flag": self.pick(["suppressed", "late", None]),
        }

    def indicator(self) -> dict:
        location_idx = self.random.randrange(len(PLACES))
        return {
            "year_start": self.pick([2011, 2012, 2015, 2022]),
            "location_abbr": self.pick([CODES[location_idx]] * 150 + CODES),
            "location_desc": self.pick(
                [PLACES[location_idx]] * 9 + [f"P{self.random.randrange(30)}"]
            ),
            "category": self.pick(["x", "X", "x y", "", "Ａ", "𝔸"]),
            "topic": self.pick(["x"]),
            "question": self.pick(["q", "q" * 2500, "q" * 2500 + "?"]),
            "data_value_type": self.pick(
                [AGE_ADJUSTED] * 5 + ["Number", AGE_ADJUSTED.upper()]
            ),
            "data_value": self.pick(VALUES),
            "stratification1": self.pick(["Overall", "Overall", "Sex"]),
        }

    def reading(self) -> dict:
        return {
            "date": self.day(1, 12) if self.random.random() < 0.6 else self.day(29, 10),
            "location": self.pick(CODES),
            "mmwr_week": self.pick([1]),
            "administered_dose1": self.pick(
                [-5, 0, 40, 80, 160, self.random.randrange(999)]
            ),
            "series_complete": self.pick([0, 25, 40, 90, 100]),
            "additional_doses": self.pick([None, 2**53, 2**53 + 1]),
        }

    def run(self) -> dict:
        return {
            "feed_name": self.pick([feed.name for feed in FEEDS] + ["other"]),
            "rows_fetched": self.pick([0, 0, 8, 400]),
            "rows_inserted": self.pick([0, 1, 7]),
            "rows_failed": self.pick([0, 3]),
            "status": self.pick(STATUSES),
            "started_at": self.time(),
            "completed_at": self.time(),
        }

    def fact(self, feed: Feed) -> dict:
        return {DEATHS: self.death, CHRONIC: self.indicator, VACCINATION: self.reading}[
            feed
        ]()

    def text(self, field: Field, value: object) -> str | None:
        if field.dtype == "string":
            limit = field.limit or 3000
            accepted = ["𝔸" * limit, "x" * limit + "   "]
            rejected = ["x" * limit + "\t"]
        elif field.dtype == "date":
            accepted = ACCEPTED_DATES
            rejected = REJECTED_DATES
        else:
            accepted = ACCEPTED_NUMBERS
            rejected = REJECTED_NUMBERS
        original = [None if value is None else str(value)]
        (choices,) = self.random.choices([original, accepted, rejected], [92, 7, 1])
        return self.random.choice(choices)

    def record(self, feed: Feed) -> dict:
        fact = self.fact(feed)
        return {
            field.source_key: self.text(field, fact.get(field.name))
            for field in feed.fields
        }

    def records(self, feed: Feed) -> list[dict]:
        records = [
            {"run_id": run_id, "src_pos": position, **self.record(feed)}
            for run_id in (3, 5, 2**33)
            for position in self.random.sample(range(-1000, 40_000, 111), 130)
        ]
        return records + self.random.sample(records, 30)

    def element(self, feed: Feed) -> object:
        if self.random.random() < 0.1:
            return self.random.choice(EDGE_CASE_ELEMENTS)
        extra_fields = {
            "State": "B",
            "geo": {"state": "C"},
            "datavalueunit": "%",
            "a.b": None,
            "": 1,
        }
        payload = {
            key: value
            for key, value in extra_fields.items()
            if self.random.random() < 0.04
        }
        for key, text in self.record(feed).items():
            if self.random.random() < 0.95:
                payload[key] = int(text) if text in ("10", "40") else text
        return payload

    def pages(self) -> list[dict]:
        pages = []
        for run_id in range(12):
            for feed_name, feed in [
                *((feed.name, feed) for feed in FEEDS),
                ("other", DEATHS),
            ]:
                for offset in (0, 995, 1500, 2**32):
                    elements = [
                        self.element(feed) for _ in range(self.random.randrange(9))
                    ]
                    body = json.dumps(
                        elements, indent=self.pick([1]), ensure_ascii=run_id < 6
                    )
                    page_row = page(
                        (
                            self.random.choice(EDGE_CASE_BODIES)
                            if self.random.random() < 0.2
                            else body
                        ),
                        feed_name,
                        run_id=run_id,
                        page_offset=offset,
                        http_status=self.pick([200] * 9 + [500]) if run_id else 503,
                        source_endpoint=self.random.choice(ENDPOINTS),
                    )
                    pages.append(page_row)
        return pages


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = {
        "feed_pages": generator.pages(),
        "load_audit": [
            {"id": row_id, **generator.run()} for row_id in generator.ids(200)
        ],
    }
    for feed in FEEDS:
        tables[feed.records_table] = generator.records(feed)
        tables[feed.table] = [
            {"id": row_id, **generator.fact(feed), "ingested_at": generator.time()}
            for row_id in generator.ids(400 if feed is VACCINATION else 2500)
        ]
    return tables
