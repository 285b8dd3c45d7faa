"""A small snapshot, made up for the tests, that is dense in ties, odd spellings and bad lines."""

import random
from pathlib import Path

from tallyhouse.feed import DAILY_FILE_PATTERN, HEADER
from tallyhouse.tables import (
    FACTS,
    FREE_FORM_LINES,
    LANDING_ARCHIVE,
    LEDGER,
    QUARANTINE,
    REGISTRY,
    RULE_REQUESTS,
    RUN_LOG,
    STAGING,
    STATUS_EVENTS,
)
from tests.support import (
    make_fact_row,
    make_csv_line,
    make_staging_rows,
    parse_utc,
    write_snapshot,
)

TIMESTAMP_STRINGS = [
    "2026-01-02T10:00:00",
    "2026-01-02 10:00",
    "2026-01-02T11:00+01",
    "\t2026-01-01T23:30:00-0500 ",
    "2026-01-03",
    "2026-03-08T02:30:00.1234567",
    "2026-03-14T09:00:00Z",
    "1969-12-31T23:59:59.5",
]
BAD_VALUES = {
    "transaction_id": ["", " "],
    "sold_at": [
        "2026",
        "10:00",
        "2026-02-30",
        "2026-01-01T24:00",
        "2026-01-01Z",
        "0000-01-01",
        "",
    ],
    "sku": ["X" * 51],
    "name": ["", " "],
    "quantity": ["0", "-1", "2.0", "1e2", "2147483648", "٣", ""],
    "price": ["0", "-0.004", "NaN", "99999999.995", "1e-25", "1,5", "1.0d", ""],
}
STORES = ["north", "North", "", "süd"]
STAGED_FILES = [
    "sales_day_2.csv",
    "sales_day_002.csv",
    "sales_day_3.csv",
    "sales_day_10.csv",
    "sales_day_73.csv",
    "sales_day_99999999999.csv",
    "sales_till_1.csv",
]


def write_edge_case_snapshot(output_dir: Path) -> None:
    rng = random.Random(7)
    staged_files = {name: _make_lines(rng, 30) for name in STAGED_FILES}
    staged_files["sales_till_2.csv"] = ["TOTAL"]
    staged_files["sales_till_3.csv"] = [make_csv_line("alone", quantity=0)]
    landed_files = _make_landed_files(rng, staged_files)
    write_snapshot(
        output_dir,
        {
            STAGING.name: make_staging_rows(staged_files),
            FREE_FORM_LINES.name: [
                (*row, None) for row in make_staging_rows(staged_files)
            ],
            LANDING_ARCHIVE.name: [
                (name, 1000 * index - 1500, line)
                for name, lines in landed_files.items()
                for index, line in enumerate(lines)
            ],
            FACTS.name: _make_fact_rows(rng),
            LEDGER.name: _make_ledger_rows(landed_files),
            QUARANTINE.name: _make_quarantine_rows(rng),
            RUN_LOG.name: _make_run_log_rows(rng),
            STATUS_EVENTS.name: _make_status_events(rng),
            REGISTRY.name: [
                (DAILY_FILE_PATTERN, HEADER, None, 1),
                ("sales_kiosk|stand", f"{HEADER},terminal_id", "Kiosks", 2),
                ("sales_till", HEADER, "Tills", 3),
                ("sales_till_9", "never,chosen", "Ties with the rule above", 3),
            ],
            RULE_REQUESTS.name: [
                (9, "returns", "too,late", "Second request"),
                (3, "returns", None, "Unfinished"),
                (5, "returns", HEADER, None),
                (5, "returns", HEADER, None),
                (4, "sales_", HEADER, "Catch-all"),
                (2, "sales_till", "a,b", "Already registered"),
                (1, None, HEADER, None),
            ],
        },
    )


def _make_lines(rng: random.Random, count: int) -> list[str]:
    lines = []
    for _ in range(count):
        fields = {
            "transaction_id": rng.choice(["hot", f"t{rng.randrange(60)} ", "T\t1"]),
            "sold_at": rng.choice(TIMESTAMP_STRINGS),
            "store": rng.choice([*STORES, " north "]),
            "sku": rng.choice(["A", "B", "", "😀" * 50]),
            "name": rng.choice(["mug", " Crème ", '12" pan']),
            "quantity": rng.choice(["1", "+2", "\t03", "2147483647"]),
            "price": rng.choice(
                ["1.005", "0.004", ".5", "5.", "1049e-2", "99999999.994"]
            ),
        }
        if rng.random() < 0.5:
            fields["transaction_id"] = f"t{rng.randrange(60)}"
        if rng.random() < 0.3:
            invalid_field = rng.choice(list(BAD_VALUES))
            fields[invalid_field] = rng.choice(BAD_VALUES[invalid_field])
        lines.append(make_csv_line(**fields).strip())
    return lines + lines[:2]


def _make_landed_files(
    rng: random.Random, staged_files: dict[str, list[str]]
) -> dict[str, list]:
    base_lines = _make_lines(rng, 6)
    return {
        "sales_day_2.csv": [
            HEADER,
            *staged_files["sales_day_2.csv"][3:],
            *_make_lines(rng, 3),
        ],
        "sales_day_3.csv": [
            HEADER,
            *staged_files["sales_day_3.csv"][1:],
            make_csv_line("edited"),
        ],
        "sales_day_10.csv": [HEADER],
        "sales_day_73.csv": ["id,when", *_make_lines(rng, 2)],
        "sales_day_0.csv": [
            None,
            f" {HEADER}\r",
            "",
            *_make_lines(rng, 25),
            "\u00a0\x1f",
            HEADER,
        ],
        "sales_day_4.csv": [HEADER, *base_lines],
        "sales_day_5.csv": [f"\ufeff{HEADER}", *_make_lines(rng, 2)],
        "sales_day_6.csv": [None],
        "sales_day_7.csv": ["", HEADER, *_make_lines(rng, 2)],
        "sales_day_8.csv": [
            ",".join(reversed(HEADER.split(","))),
            *reversed(base_lines),
        ],
        "sales_till_9 [copy] 100%+é{a}*.csv": [
            HEADER,
            "",
            *(f"\u3000{line}\r" for line in base_lines),
        ],
        "sales_till_1.csv": [HEADER, *_make_lines(rng, 10)],
        "sales_kiosk_1.csv": [
            f"{HEADER},terminal_id",
            *(f"{line},K1" for line in base_lines),
            make_csv_line("k"),
        ],
        "old_stand.csv": [HEADER],
        "_hidden.csv": [HEADER, make_csv_line("hidden")],
        "returns.csv": [HEADER, make_csv_line("returned")],
        "sales_till_4.CSV": ["any header", *base_lines],
        "notes.txt.gz": ["not compressed"],
    }


def _make_fact_rows(rng: random.Random) -> list[tuple]:
    facts = [
        make_fact_row(
            f"t{i}" if i < 30 else f"old{i}",
            rng.choice(
                ["2026-01-02T10:00", f"2026-01-{rng.randint(10, 28)}", "2026-02-01"]
            ),
            rng.choice(STORES),
            rng.choice(["A", "A", "A", "B", "", f"C{rng.randrange(8)}"]),
            rng.choice(["", f"NAME {rng.randrange(60)}"]),
            rng.randint(1, 3),
            rng.choice(["0.00", "1.00", "3.00", "3.00", "9.00", "9.01"]),
            rng.choice([*STAGED_FILES[:5], "gone.csv"]),
        )
        for i in range(120)
    ]
    return [
        *facts,
        make_fact_row("held out", "2026-02-14", "newcomer"),
        make_fact_row(
            "a,b",
            "2025-12-30T01:02:03.999",
            name=f'two\n{HEADER}\n"lines"\r',
            price="0.05",
        ),
        make_fact_row(
            '"', "2026-03-08T02:30", sku="\n", name=" padded ", quantity=2**31 - 1
        ),
    ]


def _make_ledger_rows(landed_files: dict[str, list]) -> list[tuple]:
    day_3_size_bytes = sum(
        len(line.encode()) + 1 for line in landed_files["sales_day_3.csv"]
    )
    entries = [
        ("sales_day_2.csv", 1, 3, "SUCCESS"),
        ("sales_day_002.csv", 1, 0, "FAILED"),
        ("sales_day_3.csv", day_3_size_bytes, 4, "SUCCESS"),
        ("sales_day_10.csv", 1, 3, "SUCCESS"),
        ("sales_day_73.csv", 1, 4, "SUCCESS"),
        ("sales_day_20.csv", 1, 0, "PROCESSING"),
        ("sales_till_1.csv", 1, 0, "PROCESSING"),
        ("returns.csv", 1, 1, "SUCCESS"),
    ]
    return [
        (
            name,
            f"/old/{name}",
            size,
            row_count,
            status,
            None,
            parse_utc("2026-01-01"),
            None,
        )
        for name, size, row_count, status in entries
    ]


def _make_quarantine_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            i,
            rng.choice([*STAGED_FILES, "unlogged.csv"]),
            rng.choice([None, 1, 2, 3]),
            line,
            rng.choice(["NULL_SKU_NAME", "NULL_SKU_NAME", "INVALID_PRICE"]),
            parse_utc(f"2026-01-0{rng.randint(1, 3)}"),
        )
        for i, line in enumerate([*_make_lines(rng, 40), "TOTAL", " , "])
    ]


def _make_run_log_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            i,
            rng.choice(STAGED_FILES),
            rng.randint(3, 4),
            *(rng.randint(-1, 6) for _ in range(4)),
            parse_utc(f"2026-01-0{rng.randint(1, 3)}"),
        )
        for i in range(15)
    ]


def _make_status_events(rng: random.Random) -> list[tuple]:
    events = [
        (
            i,
            rng.choice(["sales_day_2.csv", "new.csv", f"other{rng.randrange(4)}.csv"]),
            f"/inbox/{i}",
            i,
            rng.choice(["PROCESSING", "PROCESSING", "SUCCESS", "FAILED"]),
            rng.choice([None, 5]),
            rng.choice([None, "😀" * 301]),
            parse_utc(f"2026-04-01T10:{rng.randrange(60):02d}"),
        )
        for i in range(-5, 40)
    ]
    return rng.sample(events, len(events)) + events[:10]
