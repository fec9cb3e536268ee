"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu"

# Names that collide with the operators' intermediate and output columns, plus some that need escaping.
CLASHING_NAMES = (
    "row",
    "key",
    "draw",
    "count",
    "document",
    "lines",
    "group",
    "values",
    "rank",
    "position",
    "seat",
    "turn",
    "root",
    "verdict",
    "measures",
    "chunk",
    "tile",
    "label",
    "content",
    "vector",
    "first",
    "a.b",
    "with `tick`",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed, num_words: int, syllables: str = SYLLABLES, words_per_line: int = 12
) -> str:
    """Generate pseudo-words of two to four ``syllables``, in lines of ``words_per_line`` words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, num_replacements: int, seed) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, ties, duplicates, and blank, short, non-ASCII and very long texts."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", None),
        (3, " \t\r\n\x0b\x0c ", None, "web"),
        (4, "one", "en", "web"),
        (5, "One", None, None),
        (6, "Größe ΟΔΟΣ 世界 😀 é #1 a\x00b c\x1cd <|endoftext|>", "de", "books"),
        (7, generate_text(7, 60_000), "en", "books"),
        (8, "x" * 100_000, "en", "web"),
        (9, generate_text(9, 80), "en", "web"),
        (9, generate_text(9, 80), "en", "web"),
        (10, generate_text(9, 80), "en", "books"),
        (-(2**63), generate_text(11, 70), "en", "web"),
        (2**63 - 1, generate_text(12, 70), "en", "web"),
        (None, generate_text(13, 70), "en", "web"),
        (None, None, None, None),
    ]
