"""Text normalisation and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (the highest code point is U+3000) and the four ASCII separator characters.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A token is a sequence of two or more letters, numbers or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def normalize_text(text: Column | str, null_as: str | None = "nan") -> Column:
    """Lowercase ``text``, trim surrounding whitespace and replace null with ``null_as``."""
    return F.coalesce(F.btrim(F.lower(text), F.lit(WHITE_SPACE)), F.lit(null_as))


def letters_and_numbers(text: Column | str) -> Column:
    """Lowercase ``text`` and remove whitespace, punctuation and symbols."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def tokens(text: Column | str) -> Column:
    """Return the lowercased tokens of ``text`` in order, or an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def word_ngrams(words: Column | str, n: int) -> Column:
    """Return all n-grams of ``words`` as space-separated strings."""
    count = F.greatest(F.size(words) - (n - 1), F.lit(0))
    ngrams = F.slice(words, 1, count)
    for start in range(2, n + 1):
        ngrams = F.zip_with(
            ngrams,
            F.slice(words, start, count),
            lambda ngram, word: F.concat(ngram, F.lit(" "), word),
        )
    return ngrams
