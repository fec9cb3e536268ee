"""Column names and constants for the book-rating domain."""

RATING_MIN = 0.0
RATING_MAX = 10.0

SEED = 42
TRAIN_RATIO = 0.8

# Values of the ``source`` column of the fact table.
TRAIN = "train"
TEST = "test"

# Values of a solution's ``stage`` column, and the solution file used for official scoring.
STAGES = ("public", "private")
OFFICIAL_SOLUTION = "solution.csv"

PAIR_KEYS = ("user_id", "book_id")
USER_ATTRIBUTES = ("gender", "age")
BOOK_ATTRIBUTES = (
    "title",
    "author_id",
    "author_name",
    "publication_year",
    "language_code",
    "publisher",
    "avg_rating",
)

# Columns that models treat as categorical, even when they are numeric.
CATEGORICAL_FEATURES = (
    "user_id",
    "book_id",
    "gender",
    "age",
    "author_id",
    "publication_year",
    "language_code",
    "publisher",
)
HISTORY_FEATURES = (
    "user_mean_rating",
    "user_ratings_count",
    "book_mean_rating",
    "book_ratings_count",
    "author_mean_rating",
)
