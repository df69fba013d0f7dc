"""Generate a copy of the input tables with synthetic data quality issues for testing."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns for each table. The first column is the row key.
NON_NULL_COLUMNS = {
    "glucose_windows": ["id", "p_num", "time_of_day"],
    "loan_applications": ["id"],
    "passengers": ["passenger_id", "pclass", "sex", "sibsp", "parch"],
    "flowers": ["row_id"],
    "phone_specs": ["id"],
    "machine_readings": ["reading_id", "machine_id"],
    "employee_surveys": ["emp_id"],
    "tumor_csv_lines": ["line_id", "file_name", "line_no"],
    "card_accounts": ["cust_id"],
    "digit_images": ["image_id", "image_set"],
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
}
TINY_SOURCE_TABLES = {"glucose_windows", "digit_images", "documents"}
TABLES_WITH_DUPLICATES = {"machine_readings", "employee_surveys"}
VALID_CSV_LINE = "61,Group A,Wed,T1,N1,2A,low,3,Near,13,pos,pos,12,1,46,living"
EDGE_CASE_VALUES = {
    ("documents", "text"): [
        "",
        "a",
        "line\r\nbreak\n",
        "e\u0301 \U0001f600\U00010348 \uffff" * 40,
        "x" * 129,
    ],
    ("embeddings", "embedding"): [
        [],
        [1.0],
        [700.0, -700.0, 700.0],
        [1.0, None],
        [float("nan")],
        [0.0, -0.0],
    ],
    ("digit_images", "pixels"): [
        [0] * 784,
        [0] * 784,
        [],
        [1] * 783 + [None],
        [-1] + [0] * 783,
        [-1] + [None] * 783,
    ],
    ("digit_images", "digit"): [3, 4, 5, 6, 7, 8, -1, 10],
    ("loan_applications", "loan_status"): [2, -1],
    ("loan_applications", "intent"): [
        "",
        "it's \\ `odd`",
        "\U0001f600",
        "\uff5e",
        "${x}",
    ]
    * 3,
    ("passengers", "survived"): [2],
    ("passengers", "embarked"): ["k", "k", "k", "k", ""],
    ("flowers", "species"): ["Meravel", "Meravel", "Meravel"],
    ("machine_readings", "failed"): [2],
    ("phone_specs", "price_range"): [4, -1],
    ("glucose_windows", "activity_0_00"): ["", " Jog", "Cycling"],
    ("tumor_csv_lines", "line_text"): [
        VALID_CSV_LINE.replace("Wed", '""'),
        VALID_CSV_LINE.replace("Wed", 'W"ed'),
        VALID_CSV_LINE.replace("Wed", '"Wed'),
        VALID_CSV_LINE.replace("Wed", '"Wed"x'),
        VALID_CSV_LINE.replace("Wed", '"' + 'a,""' * 20_000 + '"'),
        VALID_CSV_LINE.replace("61", '"61"'),
        VALID_CSV_LINE.replace("61", "\u0666\u0661"),
        VALID_CSV_LINE.replace("61", "1234567890"),
        VALID_CSV_LINE.replace("living", ""),
        "," * 15,
        " ",
    ],
}


def write_messy_copy(tiny_dir: Path, small_dir: Path, output_dir: Path) -> None:
    """Write the dirty dataset, with each table as a directory of three Parquet files."""
    rng = np.random.default_rng(7)
    for name in [*NON_NULL_COLUMNS, "activity_lines", "network_weights"]:
        table = pq.read_table(
            (tiny_dir if name in TINY_SOURCE_TABLES else small_dir) / f"{name}.parquet"
        )
        rows = (
            _corrupt_rows(name, table, rng)
            if name in NON_NULL_COLUMNS
            else table.to_pylist()
        )
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for i in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[i::3], table.schema),
                output_dir / f"{name}.parquet/{i}.parquet",
            )


def _corrupt_rows(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> list[dict]:
    key = NON_NULL_COLUMNS[table_name][0]
    rows = list({row[key]: row for row in table.slice(0, 600).to_pylist()}.values())
    nullable_fields = [
        field
        for field in table.schema
        if field.name not in NON_NULL_COLUMNS[table_name]
    ]
    for row in rows[30::3]:
        row.update({field.name: rows[29][field.name] for field in nullable_fields})
    for field in nullable_fields:
        missing = (
            [None, float("nan"), float("inf"), float("-inf")]
            if pa.types.is_floating(field.type)
            else [None]
        )
        for row_index in rng.choice(np.arange(1, len(rows)), len(rows) // 60):
            rows[row_index][field.name] = missing[rng.integers(len(missing))]
        for row, value in zip(
            rows[1:], EDGE_CASE_VALUES.get((table_name, field.name), [])
        ):
            row[field.name] = value
    rows[-1].update(dict.fromkeys(field.name for field in nullable_fields))
    if table_name == "glucose_windows":
        for row in rows:
            row.update(carbs_0_05=None, bg_5_55=5.5, insulin_0_10=0.1)
    return rows + rows[::7] if table_name in TABLES_WITH_DUPLICATES else rows
