import random
from collections import Counter

import pytest

from ratingloom.llm import queries
from ratingloom.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from tests.llm.corpus import CLASHING_NAMES, edge_case_documents
from tests.support import physical_plan, collect_sorted


def brute_force(rows, min_lines=3, min_chars=200, shared_lines=True):
    """Deduplicate lines by comparing every run of up to eight non-blank lines with all earlier runs."""
    seen, expected = set(), []
    doc_freq = Counter(
        stripped
        for row in rows
        for stripped in {line.strip(" \t\v\f\r") for line in row[1].split("\n")}
    )
    for doc_id, text in sorted(row[:2] for row in rows):
        lines = text.split("\n")
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed, boundaries = set(), [i for i, _ in non_blank] + [len(lines)]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + 8, len(non_blank)) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                is_long = (
                    len(run) >= min_lines
                    or min_chars
                    and sum(map(len, run)) >= min_chars
                )
                if run in seen and (
                    is_long or shared_lines and all(doc_freq[line] > 1 for line in run)
                ):
                    removed.update(range(line_numbers[0], boundaries[end]))
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected.append((doc_id, deduped_text, len(removed)))
    return expected


def found(deduped):
    return collect_sorted(deduped, "doc_id", "text", "n_removed_lines")


def test_repeated_runs_match_hand_computed_values(documents):
    long_line = "y" * 200
    texts = [
        f"a\nb\nc\nd\n{long_line}",
        "x\nb\r\n\n  c\nd\n\nz",
        "a\nb\nq\nc\nd",
        f"p\n{long_line}\nr",
    ]
    docs = documents([*texts, "k\nk\nk\nk\nk"])
    expected = [
        (0, f"a\nb\nc\nd\n{long_line}", 0),
        (1, "x\nz", 5),
        (2, "a\nb\nq\nc\nd", 0),
        (3, "p\nr", 1),
        (4, "k", 4),
    ]
    assert found(remove_repeated_runs(docs, shared_lines=False)) == expected
    assert found(remove_repeated_runs(docs)) == [
        *expected[:2],
        (2, "q", 4),
        *expected[3:],
    ]
    runs = find_repeated_runs(docs, shared_lines=False).where("document.doc_id = 1")
    assert collect_sorted(
        runs, "first_line", "last_line", "origin.document.doc_id", "origin.first_line"
    ) == [(1, 5, 0, 1)]


def test_deduplicates_short_lines_shared_by_two_documents(documents):
    texts = [
        "Home\none\nTerms\nHelp",
        " Home\r\n\ntwo\nHome",
        "three\nTerms\nHelp",
        "refrain\nfour\nrefrain",
    ]
    expected = [(0, texts[0], 0), (1, "two", 3), (2, "three", 2), (3, texts[3], 0)]
    assert found(remove_repeated_runs(documents(texts))) == expected


@pytest.mark.parametrize("shared_lines", [False, True])
@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, None), (2, None), (3, 12), (5, None), (5, 14)]
)
def test_winnowing_finds_all_repeats_with_few_distinct_lines(
    documents, min_lines, min_chars, shared_lines
):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", "a ", "bb", "ccc", "dddddd", "e" * 12]
    docs = documents(
        ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    )
    dedup_args = min_lines, min_chars, shared_lines
    assert found(remove_repeated_runs(docs, *dedup_args)) == brute_force(
        docs.collect(), *dedup_args
    )


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    deduped = queries.documents_without_repeats(spark, small_dir)
    assert found(deduped) == brute_force(queries.read(spark, small_dir).collect())
    assert deduped.where("n_chars <> length(text)").isEmpty()
    assert not any(
        node in physical_plan(deduped) for node in ("Python", "Arrow", "Pandas")
    )


def test_handles_documents_with_many_lines(documents):
    lines = [f"line {i}" for i in range(200_000)]
    deduped = remove_repeated_runs(
        documents(["\n".join(lines[:100_000]), "\n".join(lines)]).repartition(2)
    )
    assert found(deduped)[1] == (1, "\n".join(lines[100_000:]), 100_000)


def test_duplicate_rows_trigger_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    columns = "least(id, 1) AS doc_id", r"'a\nb\nc' AS text", "xxhash64(id) AS tag"
    deduped = remove_repeated_runs(spark.range(0, 20_000, 1, 8).selectExpr(*columns))
    assert (
        sorted(row.n_removed_lines for row in deduped.collect()) == [0] + [3] * 19_999
    )
    assert any(
        "skew=true" in node and "LeftOuter" in node
        for node in physical_plan(deduped).splitlines()
    )


def test_edge_case_rows(odd_docs):
    rows = [(*row, *CLASHING_NAMES) for row in edge_case_documents()]
    expected = [(10, "", *row[2:], 7) if row[0] == 10 else (*row, 0) for row in rows]
    assert sorted(collect_sorted(remove_repeated_runs(odd_docs)), key=str) == sorted(
        expected, key=str
    )


def test_empty_input(documents):
    assert remove_repeated_runs(documents([])).isEmpty()
