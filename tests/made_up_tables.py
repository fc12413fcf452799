"""Small synthetic patient tables with a high proportion of edge cases.

All names, values and malformed lines in this module are fake test data.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfold.operators.voting import WEIGHTS
from tallyfold.patients import PATIENTS

CLASSES = ["β slow", 'Type "2", adult', "Type 10", "early"]
CHOICES = ["Yes", "No"]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "yes",
    "No ",
    "nan",
    "it's ${x}\\",
    'a,"b"',
    "😀" * 300,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "0",
    " 7 ",
    "+7",
    "7.0",
    "7e0",
    "7.5",
    "inf",
    "1e999",
    "3000000000",
    "1d",
    "٧",
]
NAMES = [None, "", "Ann Oak", "ann oak", "Zoë Elm", "Zoë Elm"]
TIME = pa.timestamp("us")
ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()


def write_tables(output_dir: Path) -> None:
    """Shuffle each table's rows and write them to a directory of two Parquet files."""
    generator = SyntheticTableGenerator()
    for name in (
        name for name in vars(SyntheticTableGenerator) if not name.startswith("_")
    ):
        schema, rows = getattr(generator, name)()
        generator.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
        )
        (output_dir / f"{name}.parquet").mkdir()
        for i, part in enumerate((table[: len(rows) // 2], table[len(rows) // 2 :])):
            pq.write_table(part, output_dir / f"{name}.parquet" / f"{i}.parquet")


def get_feature_types(numeric_type: pa.DataType) -> dict:
    return {
        name: numeric_type if name in PATIENTS.numerics else TEXT
        for name in PATIENTS.features
    }


def heading(name: str) -> str:
    return name.replace("_", " ").title()


class SyntheticTableGenerator(random.Random):
    """Seeded test data generator. Each table has a method that returns its schema and rows."""

    def __init__(self):
        super().__init__(11)

    def _patient(self, class_index: int) -> dict:
        """Generate features that separate the four classes well, but not perfectly. Two features are constant."""
        values = {}
        for feature_index, name in enumerate(PATIENTS.features):
            is_class_feature = feature_index % len(CLASSES) == class_index % len(
                CLASSES
            )
            if name in PATIENTS.numerics:
                values[name] = round(self.gauss(40 + 18 * is_class_feature, 10))
            else:
                values[name] = CHOICES[self.random() < 0.25 + 0.5 * is_class_feature]
        return values | {"neurological_assessments": 2, "ethnicity": "No"}

    def _spoiled(
        self,
        values: dict,
        columns: tuple[str, ...],
        edge_cases: list,
        probability: float,
    ) -> dict:
        return (
            values | {self.choice(columns): self.choice(edge_cases)}
            if self.random() < probability
            else values
        )

    def _time(self) -> datetime:
        """Pick a timestamp from a set that spans a year boundary and is small enough to produce ties."""
        return datetime(2025, 1, 1) + self.choice(
            [timedelta(0), timedelta(microseconds=-1), timedelta(days=70)]
        )

    def patient_records(self):
        rows, duplicate_values = [], self._patient(0)
        for i in range(400):
            values = self._spoiled(
                self._patient(i), PATIENTS.categoricals[:2], EDGE_CASE_CATEGORIES, 0.1
            )
            values = self._spoiled(values, PATIENTS.numerics, [None, -1], 0.05)
            target = {7: "only once", 8: None, 10: None}.get(i, CLASSES[i % 4])
            if i % 3 == 0:
                values = duplicate_values
                target = CLASSES[i % 90 == 0]
            rows.append((3 * i - 20, target, *values.values()))
        return {"record_id": ID, "target_class": TEXT, **get_feature_types(INT)}, rows

    def intake_lines(self):
        lines = [
            (name, 1, ",".join(["Target", *map(heading, PATIENTS.features)]))
            for name in ("a", "B", "é", "empty")
        ]
        for i in range(300):
            values = self._spoiled(
                self._patient(i),
                PATIENTS.categoricals[:2],
                [*EDGE_CASE_CATEGORIES, "N/A"],
                0.1,
            )
            values = self._spoiled(
                values, ("neurological_assessments",), EDGE_CASE_NUMBERS, 0.1
            )
            values = self._spoiled(values, ("age", "bmi"), [" 7 ", "+7", "7.5"], 0.05)
            values = self._spoiled(values, ("bmi",), ["inf"], 0.01)
            line = io.StringIO()
            writer = csv.writer(
                line,
                quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                lineterminator="",
            )
            writer.writerow([CLASSES[i % 4] if i % 50 else "NA", *values.values()])
            text = line.getvalue()
            malformed_lines = [
                None,
                "",
                text[:50],
                text + ",extra",
                text.replace(",", ";"),
                text + '"',
            ]
            lines.append(
                (
                    self.choice("aaBé"),
                    2 + i // 2,
                    self.choice(malformed_lines) if i % 13 == 1 else text,
                )
            )
        rows = [(1_000 - i, *line) for i, line in enumerate(lines + lines[-9:])]
        return {
            "line_id": ID,
            "file_name": TEXT,
            "line_no": ID,
            "line_text": TEXT,
        }, rows

    def form_fields(self):
        rows = []
        for field_no, name in enumerate(PATIENTS.features, 1):
            if name in PATIENTS.numerics:
                rule = (
                    ("integer", None, 1, 120, "1")
                    if name == "age"
                    else ("integer", None, None, None, None)
                )
            else:
                rule = ("choice", CHOICES, None, None, "No")
            rows.append((name, field_no, heading(name), *rule))
        schema = {
            "field_name": TEXT,
            "field_no": INT,
            "heading": TEXT,
            "field_kind": TEXT,
            "choices": pa.list_(TEXT),
        }
        return (
            schema | {"min_value": INT, "max_value": INT, "default_value": TEXT},
            rows,
        )

    def submissions(self):
        rows = []
        for submission_id in range(160):
            values = {
                name: str(value) for name, value in self._patient(submission_id).items()
            }
            values = self._spoiled(values, ("age", "bmi"), EDGE_CASE_NUMBERS, 0.4)
            values = self._spoiled(
                values, PATIENTS.categoricals, EDGE_CASE_CATEGORIES, 0.2
            )
            rows.append(
                (submission_id, self._time(), self.choice(NAMES), *values.values())
            )
        rows += [*rows[:9], (-1, self._time(), *[None] * 34)]
        return {
            "submission_id": ID,
            "submitted_at": TIME,
            "full_name": TEXT,
            **get_feature_types(TEXT),
        }, rows

    def request_messages(self):
        rows = []
        for i in range(120):
            values = self._spoiled(
                self._patient(i),
                ("age", "bmi"),
                [*EDGE_CASE_NUMBERS, 7.0, 7.5, True, [7]],
                0.4,
            )
            values = self._spoiled(
                values,
                PATIENTS.categoricals,
                [*EDGE_CASE_CATEGORIES, False, 1, {"a": "No"}],
                0.2,
            )
            text = json.dumps(
                {"Full name": self.choice(NAMES)}
                | {heading(name): v for name, v in values.items()}
            )
            edge_cases = [
                None,
                "null",
                "{}",
                f"[{text}]",
                text[:-1],
                text + "x",
                text[:-1] + ', "Age": 121, "N": {"Bmi": 0}}',
            ]
            rows.append(
                (
                    i,
                    self._time(),
                    edge_cases[i % len(edge_cases)] if i % 5 == 0 else text,
                )
            )
        return {"message_id": ID, "sent_at": TIME, "payload": TEXT}, rows + rows[:9]

    def referrals(self):
        feature_types = dict(sorted(get_feature_types(pa.float64()).items()))
        rows = []
        for referral_id in range(90):
            values = self._spoiled(
                self._patient(referral_id),
                PATIENTS.numerics,
                [None, math.nan, -math.inf, 0.1],
                0.2,
            )
            values = self._spoiled(
                values,
                PATIENTS.categoricals[1:4],
                [*EDGE_CASE_CATEGORIES, "unheard of"],
                0.2,
            )
            note = self.choice([*EDGE_CASE_CATEGORIES, "NA", "two\r\nlines\n", "#1"])
            rows.append((referral_id, note, *(values[name] for name in feature_types)))
        return {"referral_id": ID, "referral_note": TEXT, **feature_types}, rows

    def referral_labels(self):
        rows = []
        for referral_id in self.choices(range(10, 100), k=150):
            class_code = sorted([*CLASSES, "only once"]).index(CLASSES[referral_id % 4])
            rows.append(
                (
                    referral_id,
                    self.choice([class_code] * 12 + [None, -1, 0, 5]),
                    self._time(),
                )
            )
        return {"referral_id": ID, "class_code": INT, "labelled_at": TIME}, rows + rows[
            :9
        ]

    def model_votes(self):
        models = [*WEIGHTS, *WEIGHTS, "KNN", None]
        classes = [*CLASSES, "Unknown", "unknown", "", None]
        rows = [
            (
                vote_id,
                self.randrange(90) if vote_id % 3 else 0,
                self.choice(models),
                self.choice(classes),
                self._time(),
            )
            for vote_id in range(1_800)
        ]
        rows += rows[:99]
        return {
            "vote_id": ID,
            "case_id": ID,
            "model_name": TEXT,
            "voted_class": TEXT,
            "voted_at": TIME,
        }, rows

    def case_outcomes(self):
        rows = [
            (case_id, self.choice([*CLASSES, "never voted", None]), self._time())
            for case_id in (0, *range(9, 99))
        ]
        return {"case_id": ID, "confirmed_class": TEXT, "confirmed_at": TIME}, rows

    def embeddings(self):
        vectors = [
            [float(self.randrange(2)) for _ in range(63)] + [0.1] for _ in range(50)
        ]
        vectors += [*vectors[:9], None, [], vectors[0][1:]]
        vectors += [
            [invalid_value, *vectors[0][1:]]
            for invalid_value in (None, math.nan, math.inf)
        ]
        rows = [
            (vec_id, vector, self.choice([-1, 2, 10, 10, None]))
            for vec_id, vector in enumerate(vectors)
        ]
        return {"vec_id": ID, "embedding": pa.list_(pa.float32()), "label": INT}, rows

    def orders(self):
        domains = (
            [*range(9), None],
            ["O", None],
            [1.5, 20.0, 0.0, math.inf, math.nan, None],
            EDGE_CASE_CATEGORIES,
        )
        rows = [(order_key, *map(self.choice, domains)) for order_key in range(80)]
        schema = {"o_orderkey": ID, "o_custkey": ID, "o_orderstatus": TEXT}
        return schema | {"o_totalprice": pa.float64(), "o_orderpriority": TEXT}, rows

    def customer(self):
        rows = list(
            zip(
                range(8),
                [1.0, -2.0, 3.0, 4.0, 5.0, 6.0, None, math.nan],
                EDGE_CASE_CATEGORIES,
            )
        )
        return {"c_custkey": ID, "c_acctbal": pa.float64(), "c_mktsegment": TEXT}, rows
