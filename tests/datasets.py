"""A complete set of input tables covering edge cases. All data is synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.feature_sets import HOURLY, MONTHLY
from panelcast.functions.clock import datetime_month_start
from panelcast.models.ensemble import NODE_TYPE
from panelcast.sources.schemas import SCHEMAS, TREE_NODES
from tests.builders import NAN, make_random_model, make_training_workbook

END = datetime(2024, 9, 30, 23)
DST_GAP_HOUR = datetime(2024, 3, 31, 3)
HUGE_ID = 2**62 + 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TREE_NODES: pa.list_(NODE_TYPE),
}
_GROUP_COLUMNS = {"g_7": "double", "g_9000000000": "double", "g_total": "double"}


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = SCHEMAS[name] | (_GROUP_COLUMNS if name == "wide_consumption" else {})
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet; tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_hourly_timestamps(end: datetime, count: int) -> list[datetime]:
    return [end - timedelta(hours=offset) for offset in reversed(range(count))]


def simulate_demand(baseline: float, timestamp: datetime) -> float:
    """Simulate demand as a daily sine wave around a baseline, reduced at weekends."""
    return (
        baseline
        * (1 + 0.3 * math.sin(timestamp.hour * math.pi / 12))
        * (0.8 if timestamp.weekday() >= 5 else 1)
    )


def model_trees() -> list[tuple]:
    models = [make_random_model(HOURLY), make_random_model(MONTHLY)]
    rows = [
        (model.features.grain, *pair)
        for model in models
        for pair in zip(model.round_numbers, model.trees)
    ]
    return [(100 - i, *row) for i, row in reversed(list(enumerate(rows)))]


def meter_readings() -> list[tuple]:
    rng = random.Random(11)
    months = [datetime_month_start(END, -offset) for offset in range(3, 40)]
    dst_transition_hours = make_hourly_timestamps(
        DST_GAP_HOUR + timedelta(hours=30), 260
    )
    meters = [
        *((1, months + make_hourly_timestamps(END, 1000)) for _ in range(4)),
        (
            2,
            months[::2]
            + [ts for ts in make_hourly_timestamps(END, 1000) if ts.day % 7],
        ),
        (3, dst_transition_hours),
        (4, make_hourly_timestamps(END, 15)),
        (5, months),
        (6, make_hourly_timestamps(END, 1500)[::5]),
        (-8, [END]),
        (
            HUGE_ID,
            months[:12] + make_hourly_timestamps(END - timedelta(hours=100), 900),
        ),
    ]
    rows = []
    for meter_id, (group_id, timestamps) in enumerate(meters):
        for ts in timestamps:
            value = round(simulate_demand(2 + meter_id, ts) + rng.random(), 3)
            value = rng.choices(
                [value, None, NAN, -value, 0.0, value * 50], [200, 2, 2, 1, 1, 0.3]
            )[0]
            if rng.random() > 0.02 or ts == END:
                rows.append((group_id, meter_id, ts, value))
    rows += [(9, 90, ts, 0.1) for ts in make_hourly_timestamps(END, 200)]
    rows += [(10, 91, ts, NAN) for ts in make_hourly_timestamps(END, 30)]
    rows += [(1, 0, END, 2.5), (1, 0, END, 2.5), (1, 0, None, 1.0), (11, 92, None, 1.0)]

    def sample_arrival_time(measured_at: datetime | None) -> datetime:
        return (measured_at or END) + timedelta(hours=rng.choices([2, 900], [20, 1])[0])

    rows_with_ids = [
        (3 * i, *row, sample_arrival_time(row[2])) for i, row in enumerate(rows)
    ]
    rows_with_duplicates = (
        rows_with_ids
        + rng.sample(rows_with_ids, 300)
        + [rows_with_ids[100]] * 500
        + rows_with_ids[-2:]
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def spot_prices() -> list[tuple]:
    rng = random.Random(12)
    hours = make_hourly_timestamps(END + timedelta(hours=20), 5000)
    published_hours = (
        [ts for ts in hours if rng.random() > 0.02] + rng.sample(hours, 300) + [None]
    )
    rng.shuffle(published_hours)
    prices = [
        rng.choices([round(rng.uniform(-3, 30), 2), None, NAN], [60, 1, 1])[0]
        for _ in published_hours
    ]
    return [(2 * i, *pair) for i, pair in enumerate(zip(published_hours, prices))]


def panel_corrections() -> list[tuple]:
    earlier_ts = END + timedelta(days=1)
    later_ts = END + timedelta(days=2)
    hour = timedelta(hours=1)
    rows = [
        (1, later_ts, 1, END - 300 * hour, 7.0),
        (2, earlier_ts, 1, END - 300 * hour, 8.0),
        (3, earlier_ts, 1, END - 5 * hour, 1.0),
        (4, earlier_ts, 1, END - 5 * hour, NAN),
        (5, earlier_ts, 2, datetime(2024, 9, 14, 12), 3.0),
        (6, earlier_ts, 9, END - 10 * hour, None),
        (7, earlier_ts, 77, END - 3 * hour, 4.0),
        (8, earlier_ts, 4, END + 5 * hour, 4.0),
        (9, earlier_ts, 78, END + hour, None),
        (10, earlier_ts, 5, None, 4.0),
    ]
    return rows + rows[:3]


def forecast_log() -> list[tuple]:
    rng = random.Random(13)
    runs = [("monthly", datetime_month_start(END, -offset)) for offset in (14, 3)]
    runs += [("hourly", END - timedelta(hours=offset)) for offset in (60, 30)]
    runs.append(("hourly", DST_GAP_HOUR - timedelta(hours=2)))
    rows = []
    for grain, origin in runs:
        is_hourly = grain == "hourly"
        for group_id in [
            1,
            2,
            3,
            5,
            10,
            -8,
            HUGE_ID,
            *([] if is_hourly else range(100, 330)),
        ]:
            for step in range(1, 49 if is_hourly else 13):
                ts = (
                    origin + timedelta(hours=step)
                    if is_hourly
                    else datetime_month_start(origin, step)
                )
                for _ in range(rng.choices([1, 0, 2], [20, 1, 1])[0]):
                    value = rng.choices(
                        [round(rng.uniform(-1, 9000), 4), None, NAN], [30, 1, 1]
                    )[0]
                    rows.append(
                        (
                            grain,
                            origin,
                            group_id,
                            ts,
                            NAN if step == 7 or group_id == 10 else value,
                        )
                    )
    rows_with_ids = [(5 * i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]
    return rows_with_ids + rng.sample(rows_with_ids, 200)


def submission_templates() -> list[tuple]:
    return [
        (
            1,
            "hourly",
            "plain.csv",
            "measured_at;2;1\r\n2024-10-01T00:00:00.000Z;1,0;2,0\r\n",
        ),
        (2, "monthly", "plain.csv", f"\ufeff\n5;measured_at;{HUGE_ID};5"),
        (
            3,
            "hourly",
            "../monthly ä%.csv",
            "measured_at; 1;01;+1;-8;Σ övrigt;;404;99999999999999999999;3;10\n",
        ),
        (4, "monthly", "empty.csv", ""),
        (5, "hourly", "blank.csv", "\ufeff\r\n\r\n"),
        (6, "monthly", "untimed.csv", "1;11;Measured_At\n"),
        (-7, "monthly", "_twice.csv", "measured_at;1;measured_at\n"),
    ]


def submission_files() -> list[tuple]:
    hourly_lines = [
        f"{ts:%Y-%m-%dT%H:%M:%S}.000Z;1,500000000;-0,250000000"
        for ts in make_hourly_timestamps(END, 48)
    ]
    monthly_lines = [
        f"1,000000000;{datetime_month_start(END, offset):%Y-%m-%d}T00:00:00.000Z"
        for offset in range(-8, 4)
    ]
    hourly_csv = "\r\n".join(["measured_at;2;1", *hourly_lines, ""])
    monthly_csv = "\n".join(
        [
            f"5;measured_at;{HUGE_ID};5",
            *(line + ";2,000000000" * 2 for line in monthly_lines),
        ]
    )
    submissions = [
        (1, hourly_csv),
        (2, "\ufeff" + monthly_csv + "\n\n"),
        (None, hourly_csv),
        (404, hourly_csv),
        (4, hourly_csv),
        (1, None),
        (1, "\r\n"),
        (1, hourly_csv.replace("2;1", "1;2", 1)),
        (6, "1;11;Measured_At\n1;2;3"),
        (1, hourly_csv[:-16]),
        (1, hourly_csv + hourly_lines[0]),
        (1, "measured_at;2;1"),
        (1, hourly_csv.replace("2024-09-30T05", "2024-09-31T05")),
        (1, hourly_csv.replace("2024-09-30T05", "2024-09-30T06")),
        (1, hourly_csv.replace(":00:00.000Z", ":30:00.000Z")),
        (2, monthly_csv.replace("-01T", "-02T")),
        (
            1,
            hourly_csv.replace("1,500000000", "1.5", 1)
            .replace("1,500000000", " 7 ", 1)
            .replace("-0,25", "nan", 1),
        ),
    ]
    return [
        (i, template_id, "sent.csv", content)
        for i, (template_id, content) in enumerate(submissions)
    ]


def wide_consumption() -> list[tuple]:
    raw_timestamps = [
        "2024-03-31T03:00:00.000Z",
        "2024-03-31 03:00",
        " 2024-06-01T03:00:00.25+03:00 ",
        "2024-06-01",
        "2024-06-01Z",
        "2023-02-29 00:00",
        "2024-06-01 24:00",
        "2024-06-01 03:00:60",
        "2024-06-01\n",
        "week total",
        "",
        None,
    ]
    rows = [
        (sheet, ts, [1.5, NAN][sheet], i * 0.5, None)
        for sheet in (0, 1)
        for i, ts in enumerate(raw_timestamps)
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def workbooks() -> list[tuple]:
    baselines = {1: 2.0, 2: 9.0, 5: 20.0, 6: 35.0}
    months = [datetime_month_start(END, -offset) for offset in reversed(range(2, 45))]
    readings = [
        [str(ts), *(baseline * 700 + ts.month for baseline in baselines.values())]
        for ts in months
    ]
    hours = make_hourly_timestamps(END, 1464)
    readings += [
        [
            ts.isoformat(),
            *(
                round(simulate_demand(baseline, ts), 3)
                for baseline in baselines.values()
            ),
        ]
        for ts in hours
    ]
    prices = [
        ["measured_at", "eur_per_mwh"],
        *([str(ts), 20 + ts.hour] for ts in hours),
    ]
    return [
        (
            1,
            "history.xlsx",
            make_training_workbook([["measured_at", *baselines], *readings], prices),
        ),
        (
            2,
            "restated.xlsx",
            make_training_workbook(
                [["2", "measured_at"], [8.5, str(END)], [1.0, "soon"]]
            ),
        ),
        (3, "broken.xlsx", b"not a workbook"),
        (4, "lost.xlsx", None),
    ]


def odd_tables() -> dict[str, list[tuple]]:
    customer_groups = [
        (1, "first", " ÖSTRA ", "Farm", "spot"),
        (2, None, "östra", " FARM", ""),
        (HUGE_ID, "x" * 5000, None, "office/shop", "  "),
        (404, "no readings", "west", "mill", "fixed"),
    ]
    builders = [
        meter_readings,
        spot_prices,
        panel_corrections,
        forecast_log,
        submission_templates,
        submission_files,
        wide_consumption,
        workbooks,
        model_trees,
    ]
    return {"customer_groups": customer_groups} | {
        builder.__name__: builder() for builder in builders
    }
