"""Generate small input tables dominated by edge cases.

All data, including the malformed CSV files, is synthetic. Values are sampled from small
pools so that ties, duplicates and collisions are frequent.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratingloom.sources.schemas import TABLES

NAN = float("nan")
USERS = [-7, -1, 0, *range(1, 22), 2**40, 2**63 - 1]
BOOKS = [-(2**63), -1, 0, *range(1, 44), 2**45]
WORDS = [
    "мир",
    "Мир",
    "ВОЙНА",
    "aa",
    "bb",
    "a",
    "x_y",
    "42",
    "é²",
    "e\u0301e",
    "𝒜𝒷",
    "ｚｚ",
    "sea",
    "sun",
    "old",
    "new",
]
TITLES = [
    "Мир",
    " мир\t",
    "\u00a0МИР\x1c",
    "ми р",
    "мира",
    "мор",
    "«Мир»",
    "ab",
    "b",
    "a",
    "abc",
    "abd",
    "",
    "NaN",
    None,
    "!",
]
NUMBER_CELLS = [
    "7",
    "7.25",
    " 3.5 ",
    "+8",
    ".5",
    "9.",
    "6.90e+00",
    "-0.5",
    "12",
    "0",
    "10",
    "-0",
]
BAD_CELLS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "nan",
    "7,5",
    "8d",
    "1e999",
    "inf",
    "\t7",
    "7\n",
    "٣",
    "0x10",
    ".",
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for name, rows in _tables(random.Random(seed)).items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in TABLES[name].types.items()
            ]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    # This timestamp falls in the daylight saving time gap in New York.
    start = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        None,
        start,
        start + timedelta(days=90),
        start + timedelta(days=90, seconds=1),
        datetime(1969, 12, 31, 23, 59),
    ]
    timestamps += [
        start
        + timedelta(days=rng.randint(-400, 200), microseconds=choice([0, 1, 10**9]))
        for _ in range(60)
    ]

    def sample_batch_day(event_time: datetime | None = None) -> date:
        return (event_time or start).date() + timedelta(
            days=choice([-2, 0, 0, 7, 8, 40])
        )

    reading_log = []
    for _ in range(700):
        event_time, rating = choice(timestamps), choice(
            [None, NAN, -1, 11, 0, 0.1, 7.5, *range(1, 11)]
        )
        user, book = choice([3, choice(USERS), choice(USERS[:-3])]), choice(
            [5, choice(BOOKS[:-4]), choice(BOOKS[:-4])]
        )
        reading_log.append(
            (
                user,
                book,
                choice([1, 1, 1, 1, 0, 0, 2, None]),
                rating,
                event_time,
                sample_batch_day(event_time),
            )
        )
    reading_log += [
        (*row[:-1], sample_batch_day(row[-2])) for row in rng.choices(reading_log, k=80)
    ]

    pairs = list(
        dict.fromkeys((choice([*USERS, 99]), choice([*BOOKS, 999])) for _ in range(60))
    )
    test_pairs = pairs + pairs[:3]
    books = [
        (
            row_ord,
            choice(BOOKS[:20] + BOOKS[23:]),
            choice(TITLES),
            choice([-1, 1, 2, 3, 2**50]),
            choice(["Ann", "ANN\u3000", "A.nn", "Bo", None, "nan"]),
            choice([None, NAN, 0, 9999, 1999.5, 2001, 12345678]),
            choice([None, "1", "en", "EN", "-1"]),
            choice([None, "", "x", " x"]),
            choice([None, NAN, 5.41, 8]),
        )
        for row_ord in rng.sample(range(-(2**60), 2**60), 70)
    ]
    texts = [None, "", "! ?", "𝒜𝒷 aa", "ｚｚ aa", " ".join(rng.choices(WORDS, k=900))]
    texts += [
        choice([" ", ", ", "\n", "📚"]).join(rng.choices(WORDS, k=rng.randint(1, 9)))
        for _ in range(40)
    ]
    tokens = ["[CLS]", "[SEP]", "мир", "aa", "bb", "42", "𝒜𝒷", "sea", "Sun", "old"]

    return {
        "reading_log": reading_log,
        "test_pairs": [
            (index * 2**50 - 5, *pair) for index, pair in enumerate(test_pairs)
        ],
        "users": [
            (
                user,
                choice([None, "1", "2"]),
                choice([None, NAN, 4.9, 5, 33.1, 40, 100, 100.5, -1]),
            )
            for user in USERS[2:]
        ],
        "books": books,
        "genres": [(1, "one"), (2, None), (3, "three")],
        "book_genres": [(choice([*BOOKS, 998]), rng.randint(0, 5)) for _ in range(80)],
        "book_descriptions": [
            (choice([*BOOKS, 997]), choice(texts), sample_batch_day())
            for _ in range(55)
        ]
        + [
            (2000 + index, text, sample_batch_day())
            for index, text in enumerate(texts[:6])
        ],
        "token_vectors": [
            (
                token,
                [
                    choice([None, NAN, *[rng.gauss(0, 1)] * 6])
                    for _ in range(choice([2, 4, 4]))
                ],
            )
            for token in tokens
        ],
        "submissions": _submissions(rng, pairs, test_pairs),
        "solutions": _solutions(rng, pairs),
        "inbox_files": _inbox(rng),
    }


def _submissions(rng: random.Random, pairs: list, test_pairs: list) -> list[tuple]:
    invalid_pairs = [(None, 1), (1, None), (None, None), (555, 555)]
    files = {
        "in_order.csv": [(*pair, rng.choice(["1", "7.5"])) for pair in test_pairs],
        "sound.csv": [
            (*pair, rng.choice(NUMBER_CELLS)) for pair in [*pairs, (None, 1)]
        ],
        "constant.csv": [(*pair, "6.1") for pair in [(None, 1), *reversed(pairs)]],
        "Copy of constant.csv": [(*pair, "6.1") for pair in [*pairs, (None, 1)]],
        "short.csv": [(*pair, rng.choice(NUMBER_CELLS)) for pair in pairs[:20]],
        "команда/1=%.csv": [
            (*pair, rng.choice(NUMBER_CELLS * 2 + BAD_CELLS))
            for pair in rng.choices(pairs + invalid_pairs * 3, k=150)
        ],
        "useless.csv": [(None, None, "NA")],
    }
    lines = [(*line, name) for name, rows in files.items() for line in rows]
    numbered_lines = [(index**5 - 100, *line) for index, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))


def _solutions(rng: random.Random, pairs: list) -> list[tuple]:
    stages = ["public", "private"]
    official_rows = [
        (
            *pair,
            rng.choice(["0", "4.5", " 7", "10"]),
            rng.choice(stages),
            "solution.csv",
        )
        for pair in [*pairs, (None, 1)]
    ]
    draft_rows = [
        (
            *pair,
            rng.choice(NUMBER_CELLS + BAD_CELLS),
            rng.choice(["public", "Public", "private ", " ", "", "NA", None]),
            "draft.csv",
        )
        for pair in rng.choices([*pairs[:20], (None, None), (None, 2)], k=60)
    ]
    return official_rows + draft_rows


def _inbox(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    ids = ["1", "2", "3", " 4 ", "+5", "-6", "007", "700"] * 4 + [
        "",
        "NA",
        "1.0",
        "9223372036854775808",
        "x",
    ]
    numbers = NUMBER_CELLS * 3 + ["0.1", "", "NA", "NaN", "8d", "7,5", "1e999"]
    texts = [
        "Мир",
        " a ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "",
        "NA",
        " NA",
        '"',
        "\n",
    ]
    timestamps = [
        "2025-01-04",
        "2025-01-04 04:08:03",
        "2024-03-10T02:30:00",
        " 2024-02-29 ",
        "NA",
        "1500-02-28",
    ] * 4
    timestamps += [
        "2025-02-30",
        "2025-01-04 24:00:00",
        "2025-1-4",
        "2025-01-04 04:08",
        "2025-01-04 04:08:03Z",
        "0000-01-01",
    ]
    feeds = {
        "train": {
            "user_id": ids,
            "book_id": ids,
            "has_read": ["0", "1", "1", "", "2147483648"],
            "rating": numbers,
            "timestamp": timestamps,
        },
        "users": {"user_id": ids, "gender": texts, "age": numbers},
        "books": {
            "book_id": ids,
            "author_id": ids,
            "publication_year": numbers,
            "avg_rating": numbers,
        }
        | dict.fromkeys(["title", "author_name", "language", "publisher"], texts),
    }

    def format_csv_line(cells: list[str]) -> str:
        quoted = [
            (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set('",\n') or rng.random() < 0.1
                else cell
            )
            for cell in cells
        ]
        return ",".join(quoted)

    files = [
        ("users", text)
        for text in (
            None,
            "",
            "\ufeff",
            "\n\r\n",
            "user_id,gender,age",
            '""',
            " ",
            'a\n\n""\n1\n',
        )
    ]
    files += [
        ("users", f"user_id,gender,age\n1,{cell},3")
        for cell in ('"open', 'a"b', '"a"b', ' "a"', '"a" ', "bare\rreturn")
    ]
    files += [("reviews", "a,b\n1,2"), ("reviews", None)]
    for _ in range(60):
        feed = choice(list(feeds))
        columns = [
            *feeds[feed].items(),
            *choice([[], [("note", texts)], [("user_id", texts)], [("", ids)]]),
        ]
        columns = rng.sample(columns, len(columns) - (rng.random() < 0.1))
        lines = [format_csv_line([name for name, _ in columns])]
        for _ in range(rng.randint(0, 9)):
            cells = [choice(pool) for _, pool in columns]
            lines.append(
                format_csv_line(choice([cells] * 12 + [cells[1:], [*cells, ""], []]))
            )
        line_ending = choice(["\n", "\r\n"])
        files.append(
            (
                feed,
                choice(["", "\ufeff", line_ending])
                + line_ending.join(lines)
                + choice(["", line_ending]),
            )
        )
    files += files[-5:]
    file_ids = rng.sample(range(1000), len(files))
    return [
        (file_id, feed, datetime(2025, 1, choice([1, 2, 3])), text)
        for file_id, (feed, text) in zip(file_ids, files)
    ]
