"""Generate source extracts for tests. All names, addresses and malformed values are synthetic."""

import csv
import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import to_arrow_table
from tillhouse.sources.extract import SCHEMAS

LOAD_IDS = (-3, 0, 4, 40)
NAMES = (
    *("Ona Velt", "ona velt", " Ona Velt", "Zoë Brum", "Zoe\u0308 Brum"),
    *("", "  ", 'Pim "P", Jr', "Ib\nOs", "\U0001f6d2 Ux"),
)
CITIES = ("bad ORLEN", "Bad orlen", " velm", "üBER-all", "", "Velm ", "łom")
SKUS = (*(f"K-{number}" for number in range(12)), "k-1", "K-1 ", "")
BIRTH_DATES = ("2000-02-29", "2005-03-01", "1995-02-28", "2030-01-01", "0001-01-01")
EDGE_CASE_DATES = ("0000-01-01", "2001-02-30", "2001-2-3", "1999")
EDGE_CASE_TIMESTAMPS = (
    *(
        "",
        " ",
        "2025-01-05",
        "05.01.2025 10:00",
        "2025-02-30 10:00:00",
        "2025-01-05 24:00:00",
        "2025-01-05 23:59:60",
    ),
    *(
        "2025-01-05T10:00:00",
        "2025-1-5 1:00:00",
        " 2025-01-05 10:00:00",
        "2025-01-05 10:00:00\n",
    ),
    *(
        'a,"b"\\',
        "two\r\nlines",
        "lone\rreturn",
        "～",
        "\U0001f6d2",
        "2025-01-05 10:00:00.5",
        "#",
        '""',
        "NULL",
    ),
    *(
        "2025-03-30 02:00:00",
        "2025-03-30 03:00:00",
        "2024-10-27 02:00:00",
        "2024-10-27 02:59:59",
    ),
    *(
        "2024-10-27 03:00:00",
        "2025-03-09 02:30:00",
        "2025-02-28 12:00:00",
        "2025-03-01 00:00:00",
    ),
    "0000-01-01 00:00:00",
)
EDGE_CASE_NUMBERS = (
    *(
        "7",
        "7.0",
        "7.",
        "+7",
        "-007",
        " 7 ",
        "7\t",
        "7\n",
        "2.5",
        "2.50",
        ".5",
        "1,50",
        "1e3",
        "1e999",
        "NaN",
        "nan",
    ),
    *(
        "",
        " ",
        "Infinity",
        "1d",
        "0x1F",
        "٧",
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "-0",
    ),
)
EDGE_CASE_BODIES = (
    *("", " ", "[]", "{}", "7", '"up"', "null", "[1]"),
    *("[{}, null]", "[[]]", '[{"a": 1}', '{"a": 1} x', "{}{}", "{}]"),
)


def write(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write an extract as Parquet files and return its path. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with duplicates, nulls, skewed keys and negative IDs.

    Arrival sequence numbers are independent of load IDs.
    """
    gen = _EdgeCaseRowGenerator(seed)
    sales = [gen.sale() for _ in range(1800)]
    requests = [gen.request(request_id) for request_id in range(-5, 300)]
    return {
        "sale_records": [
            (*gen.choice(sales), gen.choice(LOAD_IDS)) for _ in range(2500)
        ],
        "customer_feed": gen.feed([gen.customer() for _ in range(50)], 90),
        "product_feed": gen.feed([gen.product() for _ in range(60)], 110),
        "stock_feed": gen.feed(
            [gen.stock_count() for _ in range(90)], 200, LOAD_IDS[1:]
        ),
        "sale_requests": gen.choices(requests, k=500),
        "price_list": gen.numbered([gen.price_line() for _ in range(40)]),
        "customer_list": gen.numbered(
            [(gen.pick(*range(9)), gen.pick(*NAMES[::3], "")) for _ in range(30)]
        ),
        "api_responses": [gen.answer(response_id) for response_id in range(-3, 300)],
        "stock_export": gen.numbered([(gen.document(),) for _ in range(400)]),
        "lookup_files": gen.numbered([gen.lookup_file() for _ in range(60)]),
        "sale_texts": gen.numbered([gen.sale_text() for _ in range(500)]),
        "run_log": gen.numbered([gen.log_entry() for _ in range(300)]),
    }


class _EdgeCaseRowGenerator(random.Random):
    def pick(self, *values):
        """Return a random element of `values`, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(values)

    def feed(
        self, records: list[tuple], n_rows: int, load_ids: Sequence[int] = LOAD_IDS
    ) -> list[tuple]:
        return [
            (seq, self.choice(load_ids), *self.choice(records))
            for seq in self.sample(range(-50, 5000), n_rows)
        ]

    def numbered(self, records: list[tuple]) -> list[tuple]:
        return [
            (seq, *self.choice(records))
            for seq in self.sample(range(-9, 999), len(records))
        ]

    def moment(self) -> datetime:
        days = self.choice((0, 1, 40, 130, 150, 154, 175))
        return datetime(2024, 10, 27) + timedelta(
            days=days, minutes=30 * self.randrange(7)
        )

    def customer(self) -> tuple:
        email = self.pick(
            *(f"{letter}@x.test" for letter in "abcdefghijklm"), "A@x.test ", "", " "
        )
        profile = (
            self.pick(*NAMES),
            email,
            self.pick("f", "F", "m"),
            self.pick(*BIRTH_DATES, *EDGE_CASE_DATES),
        )
        return (
            self.pick(*range(-1, 20)),
            *profile,
            self.pick(*CITIES),
            self.pick(*NAMES[-2:]),
        )

    def product(self) -> tuple:
        attributes = (
            self.pick(*CITIES),
            self.pick("a", "A"),
            self.pick("b", "b "),
            self.pick(2020, 2021),
        )
        return (
            self.pick(*range(-1, 24)),
            self.pick(*NAMES, "long " * 8000),
            self.pick(*SKUS),
            *attributes,
        )

    def stock_count(self) -> tuple:
        ts = self.pick(
            "pending",
            "2024-02-31T00:00:00Z",
            "2024-10-27 00:30:00",
            *[f"{self.moment():%FT%TZ}"] * 20,
        )
        stock_key = self.pick(*SKUS), self.pick("North", "north", "")
        return (
            f"id{self.randrange(25)}",
            *stock_key,
            self.pick(-5, 0, 7, 90, 400),
            self.pick(0.0, 1.1, 2.3),
            ts,
        )

    def sale(self) -> tuple:
        sold_at = (
            self.pick(*EDGE_CASE_TIMESTAMPS)
            if self.random() < 0.15
            else str(self.moment())
        )
        sale_id = self.pick(10, self.randrange(-70, 1500), self.randrange(-70, 1500))
        product_id = self.pick(1, self.randrange(5), self.randrange(-2, 18))
        price = self.pick(0.0, 0.125, 2.5, 2.5, 7.5, 19.99, -1.0, 1e7)
        return (
            sale_id,
            self.pick(*range(-2, 22)),
            product_id,
            self.pick(-1, 0, 1, 1, 2, 3, 40),
            price,
            sold_at,
        )

    def sale_text(self) -> tuple:
        return *[
            self.pick(*["1"] * 70, *EDGE_CASE_NUMBERS) for _ in range(5)
        ], self.pick(*EDGE_CASE_TIMESTAMPS[:3])

    def request(self, request_id: int) -> tuple:
        base_ts = datetime(2025, 10, 26) + timedelta(
            minutes=30 * self.choice((0, 1, 2, 3, 7, 8, 20))
        )
        ts = base_ts + timedelta(
            microseconds=self.choice(
                (0, 0, 1, 999_999, 10_000_000, 10_000_001, 25_000_000)
            )
        )
        names = (*NAMES, *NAMES[:1] * 8)
        return (
            request_id,
            ts,
            self.pick(*names),
            self.pick(*names),
            self.pick(-1, 0, 1, 1, 1, 3),
        )

    def price_line(self) -> tuple:
        return (
            self.pick(*range(26)),
            self.pick(*NAMES[:8]),
            self.pick(2.675, 0.005, 1e7, -1.005, 0.0001),
        )

    def log_entry(self) -> tuple:
        step = f"pipeline_{self.choice(('bronze', 'silver', 'gold', 'Gold'))}"
        return (
            step,
            self.choice(("SUCCESS", "SUCCESS", "ERROR", "error")),
            None,
            self.moment(),
        )

    def answer(self, response_id: int) -> tuple:
        endpoint = self.choice(("customers", "products", "Other feed"))
        load_id = self.choice(LOAD_IDS)
        ids = (*[1, 2, 2**53 + 1] * 12, "7", 7.0, 2**63, True)
        fields = {"customer_id": ids, "Email": ("a@x.test", 5, 2.5, False)}
        fields |= {"product_ID": ids, "sk u": SKUS[:2], "model_year": (2020,)}
        if load_id >= 0:
            fields |= {
                "email": ("e",),
                " Eco--Score ": (1,) if load_id < 40 else (1.5,),
                "ecoScore": ([1], {"a": 1}),
            }
            fields |= {"load_id": (1,) if load_id < 4 else ("one",), "never": (None,)}
            fields |= {"": (1,), "Größe": ("L",), "a.b`c": (True,)}
        valid_payload = self.choice(
            (self._object(fields), [self._object(fields) for _ in range(3)])
        )
        body = (
            self.pick(*EDGE_CASE_BODIES)
            if self.random() < 0.35
            else self._json(valid_payload)
        )
        status = self.pick(*[200] * 8, 399, 400, 503)
        return (
            response_id,
            load_id,
            endpoint,
            f"https://feeds.test/{response_id}",
            status,
            body,
        )

    def document(self) -> str | None:
        fields = {
            "_id": ({"$oid": "ab"}, "ab", 12, "12", {"$oid": 5}, 1.5, [1]),
            "sku": (*SKUS[:2], 5, True),
            "current_stock": (3, 3, 3, 3.0, "3", 2**63),
            "unit_cost_price": (5, 5.0, 0.1, 1e22, "5"),
            "SKU": ("other",),
        }
        return (
            self.pick(*EDGE_CASE_BODIES, '[{"_id": 1}]')
            if self.random() < 0.15
            else self._json(self._object(fields))
        )

    def lookup_file(self) -> tuple:
        entity = self.choice(("customer", "product"))
        numbers = (*"123456789" * 4, *filter(str.isascii, EDGE_CASE_NUMBERS))
        columns = {
            f"{entity}_id": numbers,
            f"{entity}_name": (*NAMES[:4], *NAMES[5:9]),
            "price": numbers,
            "x,": ("y",),
        }
        header = self.sample(sorted(columns), self.choice((2, 4, 4)))
        buffer = io.StringIO()
        quoting = self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        rows = [
            [self.choice(columns[name]) for name in self.pick(header) or ()]
            for _ in range(self.randrange(8))
        ]
        csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(("\n", "\r\n"))
        ).writerows([header, *rows])
        return f"{entity}s", self.pick(buffer.getvalue().encode("latin-1"))

    def _object(self, fields: Mapping[str, Sequence]) -> dict:
        return {
            key: self.pick(*fields[key])
            for key in self.sample(sorted(fields), len(fields) - self.randrange(3))
        }

    def _json(self, value: object) -> str:
        return json.dumps(
            value, indent=self.choice((None, 1)), ensure_ascii=self.random() < 0.5
        )
