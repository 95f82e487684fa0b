"""Small test tables covering edge cases. All values, text and data defects are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dipsift.catalog import (
    CANDIDATE,
    CATALOG_SCHEMA,
    CLASS_COLUMN,
    CONFIRMED,
    DELIVERY_SCHEMA,
    EXPORT_SCHEMA,
    FALSE_POSITIVE,
    FLAG_COLUMNS,
    MEASURES,
    VETTING_SCHEMA,
)

CLASSES = [CONFIRMED, FALSE_POSITIVE] * 12 + [CANDIDATE] * 8
EDGE_CASE_CLASSES = [
    None,
    "",
    "candidate",
    "CANDIDATE ",
    " FALSE POSITIVE",
    'so, "maybe"',
    "#?",
    "é",
]
TEXTS = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "# no remark",
    "再観測",
    "😀",
]
LINE_BREAKS = [
    "two\nlines",
    "dos\r\nbreak",
    "mac\rbreak",
    "\n# no remark\n\n",
    "x" * 20_000,
]
HAND_TYPED_NUMBERS = [
    None,
    "",
    "0.5",
    " -.25 ",
    "+1.",
    "3E-2",
    "1,5",
    "NaN",
    "1e999",
    "1d",
    "\t1",
    "٣",
]
GRID_TEXTS = [
    None,
    "",
    ";",
    "0.1;;1",
    "1;2\n3",
    "0,1",
    "low",
    "-1;0;0",
    " +1.;.5\r\n",
    "1d",
    "NaN",
]
LATEST_GRID = (0.03, 3e-3, 0.6)
START_TIME = datetime(2024, 1, 1)


def write_tables(data_dir: Path) -> None:
    """Write all test tables to `data_dir` as Parquet, splitting larger ones into multiple files."""
    rng = random.Random(7)
    tables = {
        "koi_catalog": _make_catalog(rng),
        "koi_export_lines": _make_export_lines(rng),
        "koi_deliveries": _make_deliveries(rng),
        "koi_vettings": _make_vettings(rng),
        "koi_vectors": _make_vectors(rng),
        "saved_models": _make_models(rng),
        "grid_files": _make_grids(),
    }
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part, offset in enumerate(range(0, len(table), 600)):
            pq.write_table(
                table.slice(offset, 600),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )


def make_catalog_row(
    rng: random.Random, rowid: int | None, texts: list = TEXTS
) -> dict:
    """Build a row whose class correlates weakly with its measures and strongly with its flags."""
    row = {name: rng.choice(texts) for name in CATALOG_SCHEMA.names}
    row |= {"rowid": rowid, CLASS_COLUMN: rng.choice(CLASSES + EDGE_CASE_CLASSES)}
    is_false_positive = row[CLASS_COLUMN] == FALSE_POSITIVE
    for index, name in enumerate(MEASURES):
        value = rng.gauss(0.8 * is_false_positive * (index % 7 == 0), 1) * 10 ** (
            index % 5 - 2
        )
        row[name] = (
            rng.choice([None, math.nan, 0.0, -0.0]) if rng.random() < 0.03 else value
        )
    return row | {
        "kepid": rng.choice([None, 7, rng.randrange(300)]),
        "koi_vet_stat": "Active" if row[CLASS_COLUMN] == CANDIDATE else "Done",
        "koi_vet_date": rng.choice([None, date(2024, 2, 29), date(1999, 12, 31)]),
        **{
            flag: rng.choice([None, 2] + [int(is_false_positive)] * 40)
            for flag in FLAG_COLUMNS
        },
        "koi_eccen_err1": None,
        "koi_depth": rng.paretovariate(1.1),
        "koi_period_err2": row["koi_period_err1"] and -row["koi_period_err1"],
        "koi_time0": 2_454_900 + rng.uniform(0, 365),
        "koi_eccen": rng.choice([None] + [0.0] * 20),
        "koi_longp": None,
        "koi_ingress": math.nan,
        "koi_ldm_coeff3": rng.choice([0.0, -0.0]),
        "koi_cadence": 1.0 if row[CLASS_COLUMN] == CANDIDATE else 29.4,
        "koi_count": rng.randrange(1, 5),
        "koi_num_transits": rng.choice([None, 2**31 - 1] + [rng.randrange(900)] * 50),
        "koi_tce_plnt_num": 2 if rowid == 1399 else 1,
    }


def csv_line(values: list) -> str:
    """Serialize the values as a single CSV record."""
    buffer = io.StringIO()
    fields = ["NaN" if value != value else value for value in values]
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_catalog(rng: random.Random) -> pa.Table:
    rowids = [-5, 0, 2**40, 3, 3, 4, *range(1, 1400)]
    rows = [make_catalog_row(rng, rowid, TEXTS * 20 + LINE_BREAKS) for rowid in rowids]
    for row, disposition in zip(rows[-2:], ["two\nlines", CONFIRMED]):
        row |= {CLASS_COLUMN: disposition, "koi_vet_stat": "Done", "koi_cadence": 29.4}
    return pa.Table.from_pylist(rows + rows[:40:3], to_arrow_schema(CATALOG_SCHEMA))


def _make_export_lines(rng: random.Random) -> pa.Table:
    def make_record(index: int) -> str:
        row = make_catalog_row(rng, rng.choice([None, 3, 2**40] + [index] * 60))
        if index % 25 == 0:
            row[rng.choice(FLAG_COLUMNS)] = rng.choice(
                ["?", "1.0", " 1", "+1", str(2**31)]
            )
        if index % 40 == 0:
            row["koi_eccen_err1"] = rng.choice(
                ["1d", "Infinity", "0x1p3", "1,5", "1e3"]
            )
            row["koi_vet_date"] = rng.choice(["2023-02-29", "2024-1-1", "2024-01-01"])
        if index == 333:
            row["koi_count"] = 1.5
        values = [index, *(row[name] for name in CATALOG_SCHEMA.names)]
        return csv_line(
            rng.choice([values[:30], values[:-1], values + [None]] + [values] * 40)
        )

    header_lines = [
        '# a remark, with an open " quote',
        "",
        csv_line(EXPORT_SCHEMA.names),
    ]
    records = [make_record(index) for index in range(800)]
    files = {
        1: [*header_lines, *records[:300], "", f"#{records[0]}", *records[298:700]],
        2: header_lines,
        -3: [header_lines[-1], *records[700:], "17,,,,,,Done"],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    rng.shuffle(lines)
    column_types = {
        "file_id": pa.int64(),
        "line_no": pa.int32(),
        "line_text": pa.string(),
    }
    table = pa.Table.from_pylist(lines, pa.schema(column_types))
    return table.add_column(0, "line_id", pa.array(range(len(lines))))


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        days=rng.randrange(0, 90, 10), hours=rng.choice([0, 23])
    )


def _make_deliveries(rng: random.Random) -> pa.Table:
    rows = [
        make_catalog_row(rng, rng.choice([None, 3, 3, 3] + [rng.randrange(2000)] * 5))
        | {"delivery_id": delivery_id, "received_at": _random_timestamp(rng)}
        | {
            "fitted_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            )
        }
        for delivery_id in range(1300)
    ]
    return pa.Table.from_pylist(
        rows + rows[::20] + rows[:1] * 50, to_arrow_schema(DELIVERY_SCHEMA)
    )


def _make_vettings(rng: random.Random) -> pa.Table:
    rows = [
        {name: rng.choice(HAND_TYPED_NUMBERS) for name in VETTING_SCHEMA.names}
        | {
            "vetting_id": vetting_id,
            "rowid": rng.choice([None, 3, 3, 3] + [rng.randrange(1600)] * 5),
            CLASS_COLUMN: rng.choice(CLASSES + EDGE_CASE_CLASSES),
            "decided_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            "received_at": _random_timestamp(rng),
        }
        for vetting_id in rng.sample(range(1300), 1300)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(VETTING_SCHEMA))


def _make_vectors(rng: random.Random) -> pa.Table:
    rows = []
    for vector_id in range(700):
        disposition = rng.choice(CLASSES + EDGE_CASE_CLASSES)
        size = rng.choice([0, 1, 30, 60, 117])
        is_dense = rng.random() < 0.3
        indices = (
            range(size) if is_dense else sorted(rng.sample([*range(117), 119], size))
        )
        mean_shift = disposition == FALSE_POSITIVE
        values = [
            rng.choice([0.0, -0.0] + [rng.gauss(mean_shift * (i < 9), 1)] * 9)
            for i in indices
        ]
        rows.append((vector_id, disposition, None if is_dense else indices, values))
    column_types = {"vector_id": pa.int64(), CLASS_COLUMN: pa.string()}
    column_types |= {
        "positions": pa.list_(pa.int32()),
        "entries": pa.list_(pa.float64()),
    }
    return pa.table(list(zip(*rows)), schema=pa.schema(column_types))


def _make_models(rng: random.Random) -> pa.Table:
    def make_model(
        model_id: int, day: int, reg_param: float, n_terms: int, weight_std: float
    ) -> dict:
        terms = [
            {
                "feature": name,
                "centre": rng.gauss(0, 0.01),
                "spread": rng.choice(
                    [0.0] + [10.0 ** (MEASURES.index(name) % 5 - 2)] * 6
                ),
                "weight": rng.choice([0.0] + [rng.gauss(0, weight_std)] * 3),
            }
            for name in rng.sample(MEASURES[:30], n_terms)
        ]
        metadata = {"model_id": model_id, "saved_at": START_TIME + timedelta(days=day)}
        return metadata | {"reg_param": reg_param, "intercept": 0.2, "terms": terms}

    latest_model = make_model(9, 5, 0.002, 25, 0.4)
    duplicate_model = latest_model | {"model_id": 4}
    older_models = [
        make_model(11, 1, 0.0, 30, 900),
        make_model(2, 2, 1.0, 9, 0),
        make_model(3, 3, 0.1, 8, 1e-6),
    ]
    empty_model = make_model(5, 0, 0.5, 0, 0) | {"intercept": 0.0}
    return pa.Table.from_pylist(
        [*older_models, latest_model, duplicate_model, empty_model]
    )


def _make_grids() -> pa.Table:
    texts = [*GRID_TEXTS, ";".join(map(str, LATEST_GRID)) + ";;\n\n"]
    columns = {
        "grid_id": range(len(texts)),
        "saved_at": [START_TIME] * len(texts),
        "file_text": texts,
    }
    return pa.table(columns)
