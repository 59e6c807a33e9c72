"""Small randomized test tables that are only guaranteed to conform to the schemas.

Values are drawn from short lists of query boundary values, so ties, duplicates and edge cases are
common. Any nullable column may be null, any foreign key may be orphaned, and keys are skewed so
that one listing and one realtor account for a third of the rows. All names, phone numbers, passport
numbers and malformed lines are synthetic.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from estate_analytics import defaults
from estate_analytics.vocabulary import FLAT
from tests.tables import FEED_START, LOOKUPS, Rows, with_sequential_ids

LISTINGS, REALTORS = 150, 24

EXTRA_LOOKUPS = [
    {"id": 4, "kind": "type", "name": FLAT},
    {"id": 5, "kind": "type", "name": FLAT.lower()},
    {"id": 6, "kind": "type", "name": None},
    {"id": 13, "kind": "district", "name": defaults.HOME_DISTRICT},
    {"id": 14, "kind": "district", "name": None},
    {"id": 15, "kind": "district", "name": "Д" * 33},
    {"id": 16, "kind": "district", "name": "Пустошь"},
    {"id": 22, "kind": "material", "name": defaults.MATERIAL + " "},
    {"id": 32, "kind": "criterion", "name": defaults.CRITERION},
    {"id": 33, "kind": "criterion", "name": None},
]
DAYS = [date.fromisoformat(day) for day in """
        2010-09-20 2011-12-31 2012-01-01 2017-01-10 2017-10-20 2017-10-21 2017-10-24 2017-10-25
        2018-02-10 2018-02-11 2018-09-20 2019-05-01 2019-05-31 2020-02-29 2021-12-31 2022-01-01
        2022-05-31 2022-06-01 2022-08-31 2022-09-01 2022-11-30 2022-12-01 2023-01-01 2023-01-02
        2023-01-31 2023-02-28 2023-05-01 2023-05-02 2023-05-31
    """.split()]
SWIPE_DAYS = [
    date(2023, 4, 24) + timedelta(days)
    for days in (0, 1, 7, 13, 14, 15, 20, 21, 27, 28)
]
TIMES_OF_DAY = [time.fromisoformat(time_str) for time_str in """
        00:00 07:30 08:59:59.999999 09:00 09:00:00.000001 09:10 12:59:59 13:00 13:30 14:00 14:20
        18:00 18:00:00.5 21:00 23:59:59.999999
    """.split()]
PRICES = [
    0.0,
    -5e5,
    2.5,
    3.5,
    1000.125,
    1_990_000.0,
    2e6,
    2.4e6,
    3e6,
    1e7,
    11_012_345.0,
    2**31 - 1.0,
    7e12,
]
AREAS = [0.0, -1.0, 10.0, 16.0, 30.0, 30.0, 30.1, 49.9, 50.0, 65.0, 120.0, 400.0]
ROOM_AREAS = [0.0, -2.0, 0.1, 0.5, 1.5, 4.2, 10.0, 16.0, 20.0, 900.0]
ADDRESSES = [
    "ул. Первая, 1",
    "УЛ. ПЕРВАЯ, 1",
    "ул. Вторая, 2",
    "",
    "я" * 64,
    "я" * 65,
    "🏠" * 64,
]
OPERATIONS = ["INSERT", "INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE", "DELETE"]

VALID_FIELD_VALUES = {
    "id": ["1", "2", "007", "9999", "-3", ""],
    "new_id": ["1", "500", "501", "502", "503", "504", "505", ""],
    "district": ["11", "12", "1", ""],
    "material": ["21", "21", "11", ""],
    "number": ["12", "-0.5", "3.25", "9" * 18, ""],
    "flag": ["true", "FALSE", "True", ""],
    "day": ["7.3.2019", "07.03.2019", "2019-03-07", "29.2.2020", "1.1.1500", ""],
    "moment": ["2023-06-05,9:04:00", "2023-06-05 09:04:00", "2023-03-26 2:30:00", ""],
    "text": [*ADDRESSES, ' "quoted" ', "\\N"],
}
INVALID_FIELD_VALUES = [
    *(
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1e3",
        "1,5",
        "1.",
        ".5",
        "9" * 19,
        "٣",
        "NaN",
        "yes",
        "t",
    ),
    *("31.2.2019", "2019-3-7", "7.3.19", "2019", "0000-01-01"),
    *(
        "2023-06-05 24:00:00",
        "2023-02-30,9:04:00",
        "2023-06-05T09:04:00",
        "2023-06-05 09:60:00",
    ),
]
LISTING_LINE_FIELDS = (
    "district text id id id flag number text material number day".split()
)
LINE_FIELDS = {
    "listings": LISTING_LINE_FIELDS,
    "reo": ["new_id", *LISTING_LINE_FIELDS],
    "deals": ["id", "day", "id", "number"],
    "badge_events": ["id", "moment", "id"],
    "other": ["text"],
}


class _RowGenerator(random.Random):
    def some(self, values: Sequence) -> object:
        return None if self.random() < 0.07 else self.choice(values)

    def key(self, count: int) -> int | None:
        return 1 if self.random() < 1 / 3 else self.some(range(1, count + 4))

    def listing(self) -> dict:
        return {
            "district_id": self.some([11, 11, 12, 13, 14, 15, 1, 99]),
            "address": self.some(ADDRESSES),
            "floor": self.some([2, 2, 2, 0, -1]),
            "rooms": self.some([1, 2, 2, 3]),
            "type_id": self.some([1, 1, 1, 2, 2, 3, 4, 5, 6, 11]),
            "status": self.some([True, True, False]),
            "cost": self.some(PRICES),
            "description": self.some(["", "тихий двор", "длинно " * 2000]),
            "material_id": self.some([21, 21, 22, 99]),
            "square": self.some(AREAS),
            "date": self.some(DAYS),
            "cost_per_m2": self.some([None, 0.0, 60_000.0, 100_000.0]),
        }

    def realtor(self) -> dict:
        return {
            "s_name": self.some(
                [defaults.SURNAME, defaults.SURNAME, "Ёлкина", "Smith", "", "Я" * 33]
            ),
            "f_name": self.some(
                ["Тимур", "Тимур", "Агата", "агата", "", "Ия Львовна", "𝒜нна"]
            ),
            "t_name": self.some(["Ильич", "Ильич", "Львовна", "Ильич\n", "Я", None]),
            "contacts": self.some(
                ["70001112233", "7000", "", "7\n0$1\\01112233", "0" * 25]
            ),
            "passport": self.some(
                ["0000 000000", "abcd efgh\nj", "0000 00000", "🪪000 000000", "0" * 12]
            ),
            "base_salary": self.some(
                [Decimal(text) for text in ("0", "0.02", "100.10", "10000.50")]
            ),
        }

    def deal(self, prefix: str = "", num_listings: int = LISTINGS) -> dict:
        return {
            f"{prefix}object_id": self.key(num_listings),
            f"{prefix}date": self.some(DAYS),
            f"{prefix}realtor_id": self.key(REALTORS),
            f"{prefix}cost": self.some(PRICES),
        }

    def rating(self) -> dict:
        listing_id = self.key(LISTINGS)
        rates = [2.0, 3.5, 4.0, 5.0, 5.5, 6.0, 7.0, 8.0, 9.0]
        return {
            "object_id": listing_id,
            "date": self.some(DAYS),
            "parameter_id": self.some([31, 32, 33, 1]),
            "rate": self.some(
                rates if listing_id == 1 else [*rates, *rates, -1.0, 0.0, 55.0]
            ),
        }

    def room(self, num_listings: int = LISTINGS) -> dict:
        return {
            "object_id": self.key(num_listings),
            "room_type_id": self.some([1, 2, 3, 4, 1, 2, 3, 4, 0, 5]),
            "square": self.some(ROOM_AREAS),
        }

    def swipe(self) -> dict:
        action_time = datetime.combine(
            self.choice(SWIPE_DAYS), self.choice(TIMES_OF_DAY)
        )
        return {
            "realtor_id": self.key(REALTORS),
            "action_time": self.some([action_time]),
            "action_type": self.some([1, 1, 1, 2, 2, 2, 3]),
        }

    def posting(self) -> dict:
        return {
            "realtor_id": self.key(REALTORS),
            "month": self.some([0, 1, 5, 13]),
            "year": self.some([2017, 2023]),
            "salary": self.some([None, 0.0, 15_000.5, 90_000.0]),
        }

    def deal_change(self) -> dict:
        op = self.choice(OPERATIONS)
        old = {} if op == "INSERT" else self.deal("old_", 20)
        new = {} if op == "DELETE" else self.deal("new_", 20)
        return {"op": op, "deal_id": self.randrange(370, 430), **old, **new}

    def listing_change(self) -> dict:
        op = self.choice(OPERATIONS)
        values = {} if op == "DELETE" else self.listing()
        return {"op": op, "object_id": self.key(12) or LISTINGS + 1, **values}

    def feed(self, changes: Rows) -> Rows:
        """Build a shuffled change feed with duplicate rows and tied or out-of-order timestamps."""
        rows = []
        for i, values in enumerate(changes):
            hours = 48 * i // len(changes) + self.choice([0, 0, 0, -3, 2])
            ts = FEED_START + timedelta(
                hours=hours, microseconds=self.choice([0, 0, 999_999])
            )
            rows.append(
                {"seq": 7 * i - 20, "ts": ts, "actor": self.choice(["a", ""]), **values}
            )
        rows += self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def line(self, index: int) -> dict:
        table = self.choice(list(LINE_FIELDS))
        fields = [
            self.choice(VALID_FIELD_VALUES[field_type])
            for field_type in LINE_FIELDS[table]
        ]
        if self.random() < 0.35:
            fields[self.randrange(len(fields))] = self.choice(INVALID_FIELD_VALUES)
        output_fields = self.choice(
            [fields] * 12 + [fields[:2], [*fields, ""], [], ["", ""]]
        )
        return {
            "line_no": 3 * index,
            "table_name": table,
            "raw_line": self.some(["\t".join(output_fields)]),
        }


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate all twelve input tables from the given random seed."""
    generator = _RowGenerator(seed)
    return {
        "lookups": LOOKUPS + EXTRA_LOOKUPS,
        "realtors": with_sequential_ids(
            *[generator.realtor() for _ in range(REALTORS)]
        ),
        "listings": with_sequential_ids(
            *[generator.listing() for _ in range(LISTINGS)]
        ),
        "listing_rooms": [
            room
            for room in (generator.room() for _ in range(400))
            if room["object_id"] != 1
        ],
        "ratings": with_sequential_ids(*[generator.rating() for _ in range(600)]),
        "deals": with_sequential_ids(*[generator.deal() for _ in range(400)]),
        "badge_events": with_sequential_ids(*[generator.swipe() for _ in range(400)]),
        "salary_postings": [generator.posting() for _ in range(60)],
        "deal_changes": generator.feed([generator.deal_change() for _ in range(250)]),
        "listing_changes": generator.feed(
            [generator.listing_change() for _ in range(60)]
        ),
        "room_requests": generator.feed(
            [generator.room(generator.choice([12, LISTINGS])) for _ in range(200)]
        ),
        "import_lines": generator.sample(
            [generator.line(index) for index in range(600)], 600
        ),
    }
