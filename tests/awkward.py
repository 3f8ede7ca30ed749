"""Generate small input tables that cover the edge cases allowed in the input data.

All data is synthetic, including the deliberately corrupted fields and the rider comments.
Values are sampled from short lists, so ties, boundary values and collisions are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripstrata.schema import FEEDBACK_TYPES, TRIP_FILE_TYPES, TRIP_RECORD_TYPES

NAN, INFINITY = float("nan"), float("inf")
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "outline": pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()})),
}
TABLE_SCHEMAS = {
    "trips": TRIP_RECORD_TYPES,
    "zones": {
        "zone_id": "bigint",
        "zone_name": "string",
        "district": "string",
        "outline": "outline",
    },
    "tariffs": {
        "tariff_id": "bigint",
        "ratecodeid": "bigint",
        "valid_from": "timestamp_ntz",
    }
    | dict.fromkeys(["base_fare", "per_mile", "per_minute"], "double"),
    "landing_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
    },
    "landing_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
}

# Covers a clock reset, month ends, a leap day and the hour skipped by daylight saving time in New York.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2024, 1, 7, 22),
    datetime(2024, 1, 31, 21),
    datetime(2024, 2, 7, 21),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 24, 22),
]

ZONE_POLYGONS = {
    1: [(0, 0), (2, 0), (2, 2), (0, 2)],
    2: [(2, 0), (4, 0), (4, 4), (3, 1), (2, 4)],
    3: [(1, 1), (3, 3), (3, 1), (1, 3)],
    4: [(-1, -1), (4, 4)],
    5: [(-1, -1), (5, -1), (5, None), (-1, 5)],
    6: [],
    7: None,
}

EXTRA_CHARGE_COLUMNS = (
    "extra",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "surcharge",
)
IGNORED_FILE_PATHS = (
    "_x.csv",
    ".x.csv",
    "X.CSV",
    "x.csv.tmp",
    "k=1/x.csv",
    "d.csv/x.csv",
)

FIELD_SAMPLES_BY_TYPE = {
    "int": (["1", "2", "+3", "-4", ""], ["two", "3000000000", " 1", "1.5"]),
    "bigint": (["7", "9007199254740993", "-12", ""], ["T-1x", "99999999999999999999"]),
    "double": (
        ["12", "12.00", ".80", "0", "-3.5", "5.", ""],
        ["n/a", "$12.50", "12d", "1..2"],
    ),
    "timestamp_ntz": (
        ["2024-01-31 23:59:59", "2024-03-10 02:30:00", ""],
        ["2024-02-30 10:00:00", "2024-01-01 24:00:00"],
    ),
    "string": (["N", " Y", "a,b", 'say "hi"', "back\\", "#", ""], []),
    "boolean": (["true", "FALSE", ""], ["y"]),
    "date": (["2024-02-29", ""], ["2023-02-29", "2024"]),
}
COMMENTS = [
    " outer ",
    "one\n\n  \ntwo",
    '"\n"',
    "ends in\\",
    "a,\nb\r\nc",
    "ロヴェ 🚕",
    '""' * 9000 + "\nx",
    "\n",
    "",
]


def write_tables(output_dir: Path, with_rows: bool = True, seed: int = 0) -> str:
    """Write the five input tables. If ``with_rows`` is false, trips is empty and landing files have only headers."""
    rng = random.Random(seed)
    files, lines = _generate_landing_data(rng, 25 if with_rows else 0)
    zones = [
        (
            zone_id,
            ["Same", "same ", None][zone_id % 3],
            ["Süd", None][zone_id % 2],
            polygon,
        )
        for zone_id, polygon in ZONE_POLYGONS.items()
    ]
    tariffs = [
        (1, 1, datetime(2023, 6, 1), 2.0, 2.0, 0.1),
        (3, 1, datetime(2024, 2, 1), 1.0, 1.0, 0.0),
        (2, 1, datetime(2024, 2, 1), 90.0, 1.0, 0.0),
        (4, 2, datetime(2024, 2, 1), 9.0, 0.0, 0.0),
        (5, 2, datetime(2024, 3, 10, 2, 30), 9.0, None, 0.0),
    ]
    trips = _generate_trips(rng) if with_rows else []
    for name, rows in zip(
        TABLE_SCHEMAS, (trips, zones, tariffs, files, lines), strict=True
    ):
        rng.shuffle(rows)
        pq.write_table(
            build_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def build_arrow_table(table_name: str, rows: list) -> pa.Table:
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _generate_trips(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    records = []
    for record_id in [*range(-500, -490), *range(590), 2**62, 2**62 + 1]:
        pickup = choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            minutes=30 * rng.randrange(12), microseconds=choice([0, 0, 0, 1])
        )
        dropoff = pickup + timedelta(
            seconds=choice([-60, 0, 0.5, 600, 1800, 1800, 3600, 10800, 10800.5])
        )
        fare = choice(
            [5.0, 7.5, 10.0, 10.0, 10.0, 20.0] * 12
            + [-10.0] * 9
            + [0.0, -0.0, 900.0, NAN, INFINITY]
        )
        values = {
            "trip_id": rng.randrange(450),
            "vendor_id": choice([1, 1, 2, 3]),
            "cab_id": choice([1] * 5 + list(range(2, 12))),
            "pickup_at": pickup,
            "dropoff_at": dropoff + timedelta(days=400 if record_id == 7 else 0),
            "passenger_count": choice([-1, 0, 1, 2]),
            "trip_distance": choice(
                [1.0, 2.0, 2.0, 2.5, 5.0] * 9
                + [0.0, -0.0, -1.0, 0.01, 20.0, 100.0, 1e6, NAN]
            ),
            "ratecodeid": choice([1, 1, 2, 99]),
            "store_and_fwd_flag": choice(["Y", "N", " y ", "n", "", "yes"]),
            "payment_type": choice([1, 1, 2, 3, 4, 0]),
            "fare_amount": fare,
            "total_amount": fare,
            **{name: choice([0.0, 0.0, 0.5]) for name in EXTRA_CHARGE_COLUMNS},
        }
        for endpoint in ("pickup", "dropoff"):
            values[f"{endpoint}_zone_id"] = choice(
                [1, 1, 1, 2, 3, 999] + [7] * (endpoint == "dropoff")
            )
            for axis in ("longitude", "latitude"):
                values[f"{endpoint}_{axis}"] = choice(
                    [0.0, 1.0, 2.0, 2.5, 3.0, 4.0, -1 / 2048, 1 / 1024] * 4
                    + [NAN, 500.0]
                )
        values = {
            name: None if rng.random() < 0.04 else value
            for name, value in values.items()
        }
        received_at = pickup.replace(year=2024) + timedelta(
            hours=choice([0, 1, 1, 24, 25, 25.5, 72, 73])
        )
        values |= {"record_id": record_id, "received_at": received_at}
        records.append(tuple(values[name] for name in TRIP_RECORD_TYPES))
    return records + rng.sample(records, 40) + [records[13]] * 320


def _line(rng: random.Random, fields: list[str]) -> str:
    quote_all = rng.random() < 0.2
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\n')
            else field
        )
        for field in fields
    )


def _generate_csv_text(
    rng: random.Random, header: list[str], num_records: int, corruption_rate: float
) -> str:
    column_types = (
        TRIP_FILE_TYPES
        | FEEDBACK_TYPES
        | {"congestion_fee": "double", "shared_ride": "boolean"}
    )
    lines = [*rng.choice([[], [], ["", "  "]]), _line(rng, header)]
    for _ in range(num_records):
        fields = []
        for name in header:
            dtype = column_types.get(name.lower(), "string")
            valid, corrupt = (
                (COMMENTS, [])
                if name == "comment_text"
                else FIELD_SAMPLES_BY_TYPE[dtype]
            )
            fields.append(
                rng.choice(
                    corrupt if corrupt and rng.random() < corruption_rate else valid
                )
            )
        line = _line(
            rng,
            rng.choice(
                [fields] * 8 + [fields[:3], [*fields, ""], [*fields, "dump,1", "2"]]
            ),
        )
        lines += rng.choice([[line]] * 6 + [[line, line], ["", line], [line, "   "]])
    return "".join(f"{line}\n" for line in lines)


def _generate_landing_data(
    rng: random.Random, records_per_file: int
) -> tuple[list[tuple], list[tuple]]:
    default_header = [
        name.replace("ratecodeid", "RateCodeID") for name in TRIP_FILE_TYPES
    ]

    def make_csv(
        header: list[str] = default_header,
        corruption_rate: float = 0.0,
        count: int = records_per_file,
    ) -> str:
        return _generate_csv_text(rng, header, count, corruption_rate)

    original = make_csv()
    header_line, *record_lines = original.lstrip("\n ").splitlines(keepends=True)
    contents = {
        "inbox/a blank.csv": "\n  \n",
        "inbox/b.csv": original,
        "inbox/c+50%20.csv": header_line + "".join(reversed(record_lines)),
        "inbox/d[1]{x}.csv": header_line + "".join(record_lines + record_lines[:2]),
        "inbox/e.csv": make_csv([name.upper() for name in default_header], 0.02),
        "inbox/f.csv": make_csv(count=0),
        "inbox/g.csv": "",
        "inbox/h.csv": original,
        **{f"inbox/{name}": make_csv(["other"]) for name in IGNORED_FILE_PATHS},
        "paused/notes.txt": "Nothing today.\n",
        "fleets/0.csv": "",
        "fleets/1.csv": make_csv(corruption_rate=0.03)
        + (",".join(default_header) + "\n" if records_per_file else ""),
        "fleets/2.csv": make_csv([name.upper() for name in default_header], 0.03),
        "fleets/3.csv": make_csv(sorted(default_header), 0.1),
        "fleets/4.csv": make_csv(
            [
                *default_header,
                "congestion_fee",
                "Shared_Ride",
                "sent_on",
                " odd.name,`x`",
            ],
            0.03,
        ),
        "fleets/5.csv": make_csv(["EXTRA", *default_header, "extra"], 0.05),
        "fleets/6.csv": make_csv(
            [name for name in default_header if name != "trip_distance"]
        ),
        "fleets/7.csv": make_csv(count=0),
        **{f"feedback/{i}.csv": make_csv(list(FEEDBACK_TYPES), 0.1) for i in range(3)},
    }
    arrival_times = [
        datetime(2024, 1, 5),
        datetime(2024, 1, 5),
        datetime(2024, 2, 1),
        datetime(2024, 3, 1),
    ]
    files = []
    lines = [(9999, 1, "a line of no file")]
    for file_id, (path, content) in enumerate(contents.items()):
        files.append(
            (file_id, *path.rsplit("/", 1), arrival_times[file_id % len(arrival_times)])
        )
        line_no = -6000
        for line in content.split("\n")[:-1]:
            line_no += rng.choice([1, 1, 2, 5000])
            lines.append((file_id, line_no, line))
    return files, lines
