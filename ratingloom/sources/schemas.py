"""Input table schemas: column names, data types and CSV file names."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ratingloom.errors import SchemaError

# Maps CSV headers to table column names where the two differ.
HEADER_ALIASES = {"timestamp": "event_time", "language": "language_code"}


@dataclass(frozen=True)
class TableSpec:
    """The expected schema of an input table.

    ``columns`` are required and ``optional`` ones are cast if present; any others pass through.
    ``ordered`` inputs record their line order in ``row_ord``. ``multiline`` inputs may have line
    breaks inside quoted cells, so their CSV files cannot be split across tasks.
    """

    csv_name: str
    columns: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    ordered: bool = False
    multiline: bool = False

    @property
    def required(self) -> dict[str, str]:
        return {**({"row_ord": "bigint"} if self.ordered else {}), **self.columns}

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


TABLES = {
    "reading_log": TableSpec(
        "train.csv",
        {
            "user_id": "bigint",
            "book_id": "bigint",
            "has_read": "int",
            "rating": "float",
            "event_time": "timestamp_ntz",
        },
        optional={"batch_day": "date"},
    ),
    "test_pairs": TableSpec(
        "test.csv", {"user_id": "bigint", "book_id": "bigint"}, ordered=True
    ),
    "users": TableSpec(
        "users.csv", {"user_id": "bigint", "gender": "string", "age": "float"}
    ),
    "books": TableSpec(
        "books.csv",
        {
            "book_id": "bigint",
            "title": "string",
            "author_id": "bigint",
            "author_name": "string",
            "publication_year": "float",
            "language_code": "string",
            "publisher": "string",
            "avg_rating": "float",
        },
        ordered=True,
        multiline=True,
    ),
    "genres": TableSpec(
        "genres.csv", {"genre_id": "bigint", "genre_name": "string"}, multiline=True
    ),
    "book_genres": TableSpec(
        "book_genres.csv", {"book_id": "bigint", "genre_id": "bigint"}
    ),
    "book_descriptions": TableSpec(
        "book_descriptions.csv",
        {"book_id": "bigint", "description": "string"},
        optional={"batch_day": "date"},
        multiline=True,
    ),
    "token_vectors": TableSpec(
        "token_vectors.csv", {"token": "string", "embedding": "array<float>"}
    ),
    "submissions": TableSpec(
        "submission.csv",
        {"user_id": "bigint", "book_id": "bigint", "rating_predict": "string"},
        optional={"file_name": "string"},
        ordered=True,
    ),
    "solutions": TableSpec(
        "solution.csv",
        {
            "user_id": "bigint",
            "book_id": "bigint",
            "rating": "string",
            "stage": "string",
        },
        optional={"file_name": "string"},
    ),
    "inbox_files": TableSpec(
        "inbox_files.csv",
        {
            "file_id": "bigint",
            "feed": "string",
            "received_at": "timestamp_ntz",
            "csv_text": "string",
        },
        multiline=True,
    ),
}

# Each entry is (referencing table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("reading_log", "user_id", "users"),
    ("reading_log", "book_id", "books"),
    ("test_pairs", "user_id", "users"),
    ("test_pairs", "book_id", "books"),
    ("book_genres", "book_id", "books"),
    ("book_genres", "genre_id", "genres"),
    ("book_descriptions", "book_id", "books"),
)


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise a ``SchemaError`` listing all of the ``columns`` missing from ``df``, if there are any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(
            f"{input_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns) or 'none'}."
        )
