"""Generate small test tables in which nearly every row is an edge case. All names and values are synthetic.

Values are sampled from short lists to produce duplicate IDs, tied timestamps, adjacent intervals and key skew:
one user, one vehicle and one location each account for about a third of the rentals.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hireledger.session import HOT_KEY_ROWS, LARGE_UPLOAD_BYTES, LINKS_PER_TASK
from hireledger.sources.feeds import (
    DELIVERIES,
    FEEDS,
    LOCATIONS,
    RENTALS,
    UPLOADS,
    USERS,
    VEHICLES,
    Feed,
)

# Force small tables through the code paths for large, skewed data: hot keys, large files, no broadcast joins.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS.key: 3,
    LARGE_UPLOAD_BYTES.key: 600,
    LINKS_PER_TASK.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

NAN = float("nan")

USER_IDS = [*(f"u{n}" for n in range(14)), "U1", "u1 ", "", "ü", "￮", "𠮷", None]
VEHICLE_IDS = [*(f"v{n}" for n in range(9)), "V1", " v1", "", None]
LOCATION_IDS = [*range(1, 10), 0, -4, 2**40, None]
NAMES = [
    "Ann",
    "Bo",
    " Cy ",
    'Di "D"',
    "O'E, Jr.",
    "back\\slash",
    "𠮷田",
    "two\nlines",
    "a\r\nb",
    " ",
    "",
    None,
]
VEHICLE_TYPES = [
    "suv",
    "suv",
    "SUV",
    "suv ",
    "van/cargo",
    "a=b",
    "007",
    "sédan",
    "",
    None,
]
CITIES = ["Ayr", "AYR", "007", "N/Y", "Zone=4", "St. Mary's", "Åre", "50%", "", None]
AMOUNTS = [
    10.0,
    10.0,
    25.5,
    19.99,
    0.125,
    -0.375,
    0.0,
    -0.0,
    -40.0,
    99.95,
    4_000.0,
    0.5,
    NAN,
    None,
]
INVALID_TIMESTAMPS = [
    "03/14/2023 09:30",
    "2023-02-30 10:00:00",
    "0000-00-00",
    "N/A",
    "2023",
    "2023-03-01 10:00",
    "",
]
RAW_NUMERIC_STRINGS = [
    "7",
    "+3",
    "-2",
    "12.5",
    "134.0",
    "1e2",
    "NaN",
    "n/a",
    "$12.5",
    "12,5",
    " 4",
    "",
    "9" * 20,
]


class _EdgeCaseGenerator(random.Random):
    def busy(self, values: list):
        return values[0] if self.random() < 0.3 else self.choice(values)

    def moment(self) -> datetime:
        day_offset = self.choice(
            [-2, 0, 1, 4, 30, 31, 59, 61, 150, 272, 275, 303, 333, 334, 340, 364, 365]
        )
        return datetime(2023, 1, 1) + timedelta(
            days=day_offset, minutes=30 * self.choice([0, 1, 2, 3, 20, 47])
        )

    def written(self, timestamp: datetime) -> str | None:
        if self.random() < 0.08:
            return self.choice([*INVALID_TIMESTAMPS, None])
        return self.choice(
            [
                *[f"{timestamp:%Y-%m-%d %H:%M:%S}"] * 4,
                f"{timestamp:%Y-%m-%dT%H:%M:%S}.987Z",
                f"{timestamp - timedelta(hours=5):%Y-%m-%dT%H:%M:%S}-05:00",
                f"{timestamp + timedelta(minutes=330):%Y-%m-%d %H:%M:%S}.5+05:30",
                f"{timestamp:%Y-%m-%d}",
            ]
        )

    def rental(self) -> tuple:
        start_time = self.moment()
        duration_hours = self.choice(
            [-1, 0, 0.5, 0.5, 1, 1, 1.5, 9, 24, 24.5, 72, 800, 700_000]
        )
        return (
            self.choice([*(f"r{n}" for n in range(250)), *["r1", "R1", "", None] * 4]),
            self.busy(USER_IDS),
            self.busy(VEHICLE_IDS),
            self.written(start_time),
            self.written(start_time + timedelta(hours=duration_hours)),
            self.busy(LOCATION_IDS),
            self.choice(LOCATION_IDS),
            self.choice(AMOUNTS),
        )

    def user(self) -> tuple:
        return (
            self.choice([*USER_IDS[:12], *USER_IDS[14:], "idle"]),
            self.choice(NAMES),
            self.choice(NAMES[:3]),
            self.choice(
                [
                    *(f"p{n}@mail.example" for n in range(90)),
                    *[" P1@Mail.example ", "", None] * 2,
                ]
            ),
            self.choice(
                ["555-0100", "(555) 0100", *["000-000-0000", "none", None] * 6]
            ),
            self.choice(["DL1", "dl1 ", *[" ", None] * 9]),
            self.written(self.moment()),
            self.written(self.moment()),
            self.choice([1, 1, 0, None]),
        )

    def vehicle(self) -> tuple:
        return (
            self.choice([1, 1, 0, None]),
            *(self.choice(NAMES) for _ in range(3)),
            self.written(self.moment()),
            None,
            self.written(self.moment()),
            self.choice([2020, 2021, 21, None]),
            None,
            self.choice(NAMES),
            self.choice([*VEHICLE_IDS[:8], "", None, "spare"]),
            self.written(self.moment().replace(hour=0, minute=0)),
            self.choice(["Kes", "KES", "Ys", None]),
            self.choice(VEHICLE_TYPES),
        )

    def location(self) -> tuple:
        return (
            self.choice([*LOCATION_IDS[:8], 2**40, 77, None]),
            self.choice(NAMES),
            self.choice(NAMES),
            self.choice(CITIES),
            self.choice(["AA", "AA", "aa", "BB", "", None]),
            self.choice([501, None]),
            self.choice([40.5, 40.5, -33.25, 0.0, 90.0, -104.0, NAN, None]),
            self.choice([-104.0, 18.5, 180.0, -179.5, 0.0, 181.0, None]),
        )

    def with_repeats(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def csv_field(self, value) -> str:
        if isinstance(value, int | float):
            value = self.choice(RAW_NUMERIC_STRINGS)
        text = (value or "").replace("\r", "").replace("\n", "")
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random() < 0.1
            else text
        )

    def upload(self, file_index: int) -> tuple:
        row_factories = [self.rental, self.user, self.vehicle, self.location]
        feed, row_factory = self.choices(
            list(zip(FEEDS, row_factories, strict=True)), [5, 4, 1, 1]
        )[0]
        header = [
            *feed.columns,
            *self.sample(
                ["note", "", 'a"b,c', feed.columns[1]], self.choice([0, 0, 2])
            ),
        ]
        self.shuffle(header)
        header = self.choice(
            [*[header] * 5, header[1:], [name.upper() for name in header]]
        )
        lines = [header]
        for row in self.with_repeats(row_factory, self.choice([0, 3, 8, 20])):
            fields = [
                dict(zip(feed.columns, row, strict=True)).get(name, 1)
                for name in header
            ]
            lines.append(
                self.choice([*[fields] * 8, fields[:-2], [*fields, "x", ""], [], [" "]])
            )
        line_ending = self.choice(["\n", "\r\n"])
        text = line_ending.join(",".join(map(self.csv_field, line)) for line in lines)
        content = self.choice(
            [*[text, text + line_ending, line_ending + text] * 4, "", line_ending]
        )
        uploaded_at = datetime(2024, 1, self.choice([1, 2, 3]), tzinfo=UTC)
        return (
            f"raw/{file_index}.csv",
            feed.name if file_index else "invoices",
            uploaded_at,
            content,
        )


def generate_edge_case_tables(seed: int) -> list[tuple[Feed, list[tuple]]]:
    generator = _EdgeCaseGenerator(seed)
    arrival_times = [
        datetime(2023, 12, 30, tzinfo=UTC) + timedelta(days=days)
        for days in (0, 2, 2.5, 3, 20, 45)
    ]
    delivery_rows = generator.with_repeats(generator.rental, 250)
    ids = generator.sample(range(10_000), len(delivery_rows))
    return [
        (RENTALS, [*generator.with_repeats(generator.rental, 400), *[(None,) * 8] * 2]),
        (USERS, generator.with_repeats(generator.user, 40)),
        (VEHICLES, generator.with_repeats(generator.vehicle, 30)),
        (LOCATIONS, generator.with_repeats(generator.location, 18)),
        (
            DELIVERIES,
            [
                (n, generator.choice(arrival_times), *row)
                for n, row in zip(ids, delivery_rows, strict=True)
            ],
        ),
        (UPLOADS, [generator.upload(file_index) for file_index in range(50)]),
    ]


def write_rows(path: Path, feed: Feed, rows: list[tuple]) -> None:
    records = [dict(zip(feed.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(feed.schema)),
        path,
        write_statistics=False,
    )


def write_tables(output_dir: Path, tables: list[tuple[Feed, list[tuple]]]) -> str:
    for feed, rows in tables:
        write_rows(output_dir / f"{feed.name}.parquet", feed, rows)
    return str(output_dir)
