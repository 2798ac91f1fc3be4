"""Four CSV feeds small enough to verify results by hand. All users and rentals are synthetic."""

from pathlib import Path

FEED_CSVS = {
    "users": """\
user_id,first_name,last_name,email,phone_number,creation_date,is_active
u1,Ann,Lee,ann@example.com,,2023-01-01,1
u2,Bob,Ray,bob@example.com,,2023-02-01,0
u3,Cat,Orr,,,2023-03-01,1
u4,Dan,Fox,dan@example.com,,2023-04-01,
u5,Eve,Kim,eve@example.com,,2023-05-01,1
""",
    "vehicles": """\
vehicle_type,vehicle_id
SUV,v1
Sedan,v2
,v3
""",
    "locations": """\
location_id,location_name,city,state
1,Airport,LA,CA
2,Downtown,SF,CA
3,,Reno,NV
""",
    "rental_transactions": """\
rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,pickup_location,dropoff_location,total_amount
r01,u1,v1,2024-01-01 10:00:00,2024-01-01 12:30:00,1,2,100.0
r02,u1,v2,2024-01-02 08:00:00,2024-01-03 08:00:00,1,1,50.0
r03,u2,v1,2024-01-02 08:00:00.9,2024-01-02 09:00:00.1,2,1,25.5
r04,u2,v3,2024-01-05 00:00:00,2024-01-04 00:00:00,2,2,74.5
r05,u4,v2,bad-ts,2024-01-06 00:00:00,3,1,10.0
r06,u3,v1,2024-01-06 00:00:00,2024-01-06 06:00:00,99,1,20.0
r07,u9,v2,2024-01-06 00:00:00,2024-01-06 02:00:00,1,2,30.0
r08,u1,v9,2024-01-06 00:00:00,2024-01-06 02:00:00,1,1,40.0
r09,,v1,2024-01-07 00:00:00,2024-01-07 03:00:00,1,1,60.0
r10,u1,v1,2024-01-07 00:00:00,2024-01-07 03:00:00,1,,15.0
r11,u1,v1,2024-01-07 00:00:00,2024-01-07 03:00:00,1,1,NaN
r11,u1,v1,2024-01-07 00:00:00,2024-01-07 03:00:00,1,1,NaN
r12,u2,v2,2024-01-07 00:00:00,2024-01-07 03:00:00,1,1,abc
""",
}


def write_feeds(base_dir: Path, **overrides: str) -> str:
    """Write each feed to ``<base_dir>/<name>/<name>.csv``, using CSV text from ``overrides`` where provided."""
    for name, text in (FEED_CSVS | overrides).items():
        (base_dir / name).mkdir(parents=True, exist_ok=True)
        (base_dir / name / f"{name}.csv").write_text(text)
    return str(base_dir)


def snapshot_files(base_dir: str | Path, substring: str = "") -> dict[Path, bytes]:
    """Return the contents of every file whose path contains ``substring``, so tests can detect file changes."""
    return {
        path: path.read_bytes()
        for path in Path(base_dir).rglob("*")
        if path.is_file() and substring in str(path)
    }
