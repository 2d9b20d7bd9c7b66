"""Small edge-case input tables with ties, duplicates, invalid definitions and unusual strings.

All data is synthetic, and many strings are intentionally malformed.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import add_input_file, make_step

NUMBER_TEXTS = [
    *(
        "200",
        "200.9",
        "-200.9",
        "+5",
        "1e3",
        "1E2",
        "1.5e2",
        ".",
        "5.",
        ".5",
        "-.5",
        "-.",
        "-0",
    ),
    *(
        "",
        "  ",
        " 7 ",
        "\t7.9\n",
        "\x007\x1f",
        "7\x7f",
        " 7",
        "٧",
        "abc",
        "null",
        "-",
        "+",
        None,
    ),
    *(
        "127",
        "128",
        "-128.9",
        "-129.0",
        "32768",
        "2147483647.9",
        "-2147483648.9",
        "2147483648.1",
    ),
    *(
        "9223372036854775807.5",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "1",
    ),
    *(
        "1_000",
        "1,000",
        "0x1F",
        "0x1p3",
        "1.2.3",
        "1.a",
        "12 3",
        "200L",
        "1d",
        "1.5F",
        "1e",
        "e5",
    ),
    *(
        "NaN",
        "+NaN",
        "nand",
        "Infinity",
        "-inf",
        "+INF",
        "1e39",
        "1e400",
        "1e-50",
        "0e50",
    ),
    *(
        "16777217",
        "0.005",
        "-0.005",
        "0.00499999999999999999",
        "99999999.994",
        "99999999.995",
    ),
    *("12.345", "1.e1"),
]
BOOLEAN_TEXTS = [
    *("t", "TRUE", " yes ", "Y", "1", "f", "False", "n", "No\n", "0"),
    *("on", "2", "1.0", "yeſ"),
]
TIME_TEXTS = [
    *(
        "2024",
        "2024-1",
        "2024-1-1",
        "2024-02-29",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
    ),
    *(
        "1582-10-10",
        " 2025-06-15 ",
        "2025-06-15 noon",
        "2025-06-15T8",
        "2025-06-15 8:5",
    ),
    *(
        "2025-06 08:00",
        "20250615",
        "2025-03-09 02:30:00",
        "2025-11-02 01:30:00.1234567",
    ),
    *("2025-06-15 24:00:00", "2025/06/15", "12025", "2025-10-26T01:30:00Z"),
    *("2025-10-26 02:30:00.5-05:00", "2025-06-15 08:30Z", "10:11:12", "+2025"),
    *(
        "2025-06-15 08:30:00 UTC",
        "2025-06-15 08:30:60",
        "9999-12-31 23:59:59.999999",
        "0001-01-01",
    ),
]
PAIR_TEXTS = [
    *(
        "null",
        "2025/03/09 02:30:00.0",
        "2025/03/09 02:30:00.1",
        "2025/02/30 10:00:00.0",
        None,
    ),
    *("2025/03/09 02:30:00", " 2025/03/09 02:30:00.0", "2025/03/09 02:30:00.0\n"),
]
OTHER_TEXTS = ["crate", "Crate ", "🧮" * 20, "🧮" * 21, "9" * 20_000]
TEXTS = [*NUMBER_TEXTS, *BOOLEAN_TEXTS, *TIME_TEXTS, *OTHER_TEXTS]

SUPPORTED_TYPES = [
    *(
        "String",
        "VarChar(40)",
        "char( 8 )",
        "Binary",
        "Byte",
        "SmallInt",
        " INT ",
        "Big Int",
    ),
    *("Long", "Real", "Double", "Boolean", "Date", "TimeStamp", "Dec", "Numeric(3)"),
    *("decimal(10, 2)", "Decimal(38,38)", "Decimal(38,0)", "decimal(01,01)"),
]
UNSUPPORTED_TYPES = [
    *(None, "", "VarChar", "array<int>"),
    *("Decimal(39)", "Decimal(0)", "dec(2,3)", "int\n"),
]

_COLUMN_NAMES = [
    *(
        "label",
        "qty",
        "amount",
        "price",
        "active",
        "due_on",
        "seen_at",
        "unit cost",
        "owner's.tag",
    ),
    *("Label", "odd`name", "größe", "GRÖßE", "￿", "🧮", "", "now", "before"),
]
_N_STEPS = 45
# Rows cluster around a daylight saving gap and overlap in New York, and around two midnights.
_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 28),
    datetime(2025, 11, 1),
    datetime(2025, 11, 2, 5),
    datetime(2025, 11, 2, 6),
]


class EdgeCaseTableGenerator:
    """Generates all input tables from one seed. Steps 1 to 3 are valid and get half of all rows."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._steps = [self._step(step_id) for step_id in range(1, _N_STEPS + 1)]

    def write(self, data_dir: Path) -> None:
        add_input_file(data_dir, "step_defs", self._steps)
        add_input_file(data_dir, "polls", self._rows(200, self._poll))
        add_input_file(data_dir, "part", self._rows(20, self._part))
        log_tables = {
            "added_rows": self._rows(300, self._added_row),
            "raw_rows": self._rows(400, self._raw_row),
            "clock_ticks": self._rows(400, self._tick),
            "step_commands": self._rows(200, self._command),
            "step_reruns": self._rows(40, self._rerun),
            "events": self._rows(60, self._event),
        }
        for name, rows in log_tables.items():
            n_skewed_rows = 2500 if name == "added_rows" else 30
            rows = [
                *rows,
                *self._random.choices(rows, k=len(rows) // 5),
                *[rows[0]] * n_skewed_rows,
            ]
            self._random.shuffle(rows)
            add_input_file(data_dir, name, rows[::2])
            add_input_file(data_dir, name, rows[1::2])
        add_input_file(data_dir, "landed_ticks", self._rows(500, self._landing))

    def _rows(self, count: int, row_factory) -> list[tuple]:
        return [(row_id, *row_factory()) for row_id in range(-5, count - 5)]

    def _step_id(self) -> int:
        return self._pick(
            [self._random.randint(1, 3), self._random.randint(-1, _N_STEPS + 2)]
        )

    def _time(self, base_times=_TIMESTAMPS) -> datetime:
        micros = self._pick([0, 0, 0, -1, 9_000, 778_549])
        base_time = self._pick(base_times)
        seconds = self._random.randint(-6, 6)
        return base_time + timedelta(seconds=seconds, microseconds=micros)

    def _texts(self, count: int) -> list[str | None]:
        return self._random.choices(TEXTS, k=max(count, 0))

    def _step(self, step_id: int) -> dict:
        mode = ["bounded", "fed", "continuous"][step_id % 3]
        if step_id <= 3:
            types = (
                "String Int Double Dec(10,2) Boolean Date Timestamp Real Byte".split()
            )
            names = _COLUMN_NAMES[: len(types)]
            values = self._texts(len(types))
            return make_step(
                step_id,
                mode,
                column_names=names,
                column_types=types,
                column_values=values,
            )
        n_columns = self._pick([0, 2, 4, 6, 8])
        n_types = n_columns + self._pick([0, 0, 1])
        types = self._random.choices(
            SUPPORTED_TYPES * 12 + UNSUPPORTED_TYPES, k=n_types
        )
        return make_step(
            step_id,
            self._pick([mode] * 20 + ["Bounded"]),
            flow_id=self._pick([1, 1, 1, 2]),
            step_name=self._pick(
                ["Step One", "step-one", "STEP🧮ONE", "", "select", "1 größe"]
            ),
            column_names=self._random.choices([*_COLUMN_NAMES, None], k=n_columns),
            column_types=types,
            column_values=self._texts(n_columns + self._pick([0, 0, -2, 1])),
            row_limit=self._pick([None, -3, 0, 1, 5, 6, 17]),
            delay_ms=self._pick([None, -1, 0, 50, 333, 1000, 1000, 60_000, 2**63 - 1]),
            cur_time_field=self._pick(["now", "now", "qty", None]),
            prev_time_field=self._pick(["before", "before", "now", None]),
            set_up_at=self._time(),
        )

    def _added_row(self) -> tuple:
        values = self._pick([None, ["tie", "200"], *map(self._texts, (0, 2, 9, 12))])
        return self._step_id(), self._time(), values

    def _raw_row(self) -> tuple:
        step_id = self._step_id()
        random_cells = dict(
            zip(self._random.sample(_COLUMN_NAMES, 12), self._texts(12))
        )
        random_cells |= {
            "now": self._pick(PAIR_TEXTS),
            "before": self._pick(PAIR_TEXTS),
        }
        step_def = self._steps[(step_id - 1) % _N_STEPS]
        template = dict(zip(step_def["column_names"], step_def["column_values"]))
        template = {
            name: text for name, text in reversed(template.items()) if name is not None
        }
        choices = [
            None,
            {},
            template,
            template,
            random_cells,
            random_cells,
            random_cells,
        ]
        return step_id, self._time(), self._pick(choices)

    def _tick(self) -> tuple:
        arrived_at = self._time()
        lag = timedelta(seconds=self._pick([0, 0, 0.01, 2, -3, 3599.999999, 3600]))
        return self._step_id(), self._pick([None, *[arrived_at - lag] * 9]), arrived_at

    def _landing(self) -> tuple:
        return self._pick([-1, 2, 10]), self._random.randint(1, 60), *self._tick()

    def _command(self) -> tuple:
        command = self._pick(["start", "start", "stop", "stop", "drain", "Stop"])
        return self._step_id(), self._time(_TIMESTAMPS[1:2]), command

    def _rerun(self) -> tuple:
        limits = [None, -1, 0, 3, 12]
        return (
            self._step_id(),
            self._pick(_TIMESTAMPS),
            self._texts(2),
            self._pick(limits),
        )

    def _poll(self) -> tuple:
        requested_columns = self._pick(
            [None, [], ["qty", None, "qty", "nowhere", "Label", ""]]
        )
        return self._step_id(), self._time(), requested_columns

    def _part(self) -> tuple:
        name = self._pick(TEXTS[:20])
        size = self._pick([None, -1, 0, 1, 11])
        return name, None, size, self._pick([None, 9.5])

    def _event(self) -> tuple:
        json_objects = [
            '{"k": 87}',
            '{"k": " 7.9 ", "none": 3}',
            '{"K": 1}',
            '{"k": [1]}',
        ]
        props = [*json_objects, '{"k": 1', "7", None]
        value = self._pick([None, 0.1 + 0.2, -0.0, 1e22, 5e-324, math.nan, -math.inf])
        return self._pick(["click", "12.7", "null", None]), value, self._pick(props)
