"""Data-quality rules for submissions and solutions.

Every check reports all of its rules for every file, as rows of ``file_name``, ``rule_no``,
``rule``, ``violations`` and ``passed``. ``enforce_rules`` raises if a report contains a failed rule.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS, STAGES
from ratingloom.errors import RuleViolation
from ratingloom.functions import cells
from ratingloom.operators.joins import first_per_key, lookup_join, top_n_per_key
from ratingloom.operators.ordering import with_row_number
from ratingloom.operators.submissions import (
    replicate_per_file,
    assign_file_numbers,
    is_out_of_range,
    truth_rows,
    with_parsed_number,
)
from ratingloom.runtime import run_concurrently, materialize
from ratingloom.sources.schemas import require_columns

SUBMISSION_COLUMNS = ("file_name", *PAIR_KEYS, "rating_predict")
SOLUTION_COLUMNS = ("file_name", *PAIR_KEYS, "rating", "stage")
SUBMISSION_RULES = (
    "numeric",
    "missing",
    "duplicates",
    "row_count",
    "missing_pairs",
    "extra_pairs",
)


def pair_key() -> Column:
    """Return the user and book ids as a struct, for use as a null-safe composite key."""
    return F.struct(*PAIR_KEYS).alias("pair")


def _build_rule_report(per_file: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Unpivot ``per_file`` to one row per file and rule; ``rules`` maps each rule name to its violation count."""
    entries = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule).alias("rule"),
            count.cast("bigint").alias("violations"),
        )
        for rule_no, (rule, count) in enumerate(rules.items(), start=1)
    ]
    return per_file.select("file_name", F.inline(F.array(entries))).withColumn(
        "passed", F.expr("violations = 0")
    )


def enforce_rules(
    report: DataFrame, format_details: Callable[[str, str], str] | None = None
) -> None:
    """Raise ``RuleViolation`` for the first failed rule, appending ``format_details(file_name, rule)`` if given."""
    if failure := report.filter("NOT passed").orderBy("file_name", "rule_no").first():
        message = f"{failure.file_name} breaks the rule '{failure.rule}' {failure.violations} time(s)."
        raise RuleViolation(
            message
            + (
                format_details(failure.file_name, failure.rule)
                if format_details
                else ""
            )
        )


def _solution_row_rules() -> dict[str, Column]:
    """Return the violation predicate of each row-level solution rule. Expects the parsed rating in ``number``."""
    stage = cells.to_text(F.col("stage"))
    return {
        "numeric": F.col("is_non_numeric"),
        "missing": F.col("is_missing"),
        "range": is_out_of_range("number"),
        "stage_missing": stage.isNull(),
        "stage_value": ~stage.isin(*STAGES),
    }


def check_solutions(solutions: DataFrame) -> DataFrame:
    """Check the rules that a ground-truth file must pass before it is used for scoring."""
    require_columns(solutions, SOLUTION_COLUMNS, "The solution")
    rules = {
        "duplicates": F.count("*") - F.count_distinct(pair_key()),
        **{
            rule: F.count_if(predicate)
            for rule, predicate in _solution_row_rules().items()
        },
        **{
            f"has_{stage}": F.count_if(F.col("stage") == stage) == 0 for stage in STAGES
        },
    }
    parsed = with_parsed_number(solutions, "rating", "number")
    counts = parsed.groupBy("file_name").agg(
        *[count.alias(rule) for rule, count in rules.items()]
    )
    return _build_rule_report(counts, {rule: F.col(rule) for rule in rules})


def _flag_examples(
    df: DataFrame, examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_example``, which is true for rows whose ``keys`` appear in ``examples``."""
    return lookup_join(
        df, examples.select(*keys, F.lit(True).alias("is_example")), keys
    ).fillna({"is_example": False})


def solution_violations(solutions: DataFrame, max_examples: int = 5) -> DataFrame:
    """Return the distinct violating rows per file and rule, with ``row_count``, flagging the first ``max_examples``.

    For ``stage_value``, the first row of every invalid value is flagged instead.
    """
    require_columns(solutions, SOLUTION_COLUMNS, "The solution")
    rows = solutions.select(*SOLUTION_COLUMNS, pair_key())
    duplicates = rows.groupBy("file_name", "pair").count().filter("count > 1")
    rows = with_parsed_number(
        lookup_join(rows, duplicates, ["file_name", "pair"]), "rating", "number"
    )
    rules = {"duplicates": F.isnotnull("count"), **_solution_row_rules()}
    violated_rule = F.explode(
        F.array_compact(
            F.array([F.when(predicate, rule) for rule, predicate in rules.items()])
        )
    )
    keys = ["file_name", "rule", "line"]
    violations = rows.select(
        "file_name", violated_rule, F.struct(*PAIR_KEYS, "rating", "stage")
    ).toDF(*keys)
    violations = materialize(
        violations.groupBy(keys).agg(F.count("*").alias("row_count")), "violations"
    )

    is_stage_value = F.col("rule") == "stage_value"
    top_n = top_n_per_key(
        violations.filter(~is_stage_value),
        ["file_name", "rule"],
        ["line"],
        max_examples,
    ).drop("place")
    examples = top_n.union(
        first_per_key(
            violations.filter(is_stage_value), ["file_name", "line.stage"], "line"
        )
    )
    return _flag_examples(violations, examples, keys).select(
        "file_name", "rule", "line.*", "row_count", "is_example"
    )


def enforce_solutions(solutions: DataFrame) -> None:
    """Raise ``RuleViolation`` for the first rule that a solution fails, with example rows in the message."""

    def format_examples(file_name: str, rule: str) -> str:
        violations = solution_violations(
            solutions.filter(F.col("file_name") == file_name)
        )
        examples = violations.filter(
            F.col("is_example") & (F.col("rule") == rule)
        ).orderBy(*PAIR_KEYS, "rating", "stage")
        template = (
            "\n  pair ({user_id}, {book_id}) with rating {rating!r} and stage {stage!r}"
        )
        return "".join(
            template.format(**row.asDict()) for row in examples.toLocalIterator()
        )

    enforce_rules(check_solutions(solutions), format_examples)


def find_unmatched_pairs(
    submissions: DataFrame, solution: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Return the pairs without a valid prediction per file and stage, flagging the first ``max_examples``.

    ``truth_rows`` counts a pair's ground-truth rows in the stage, and ``file_rows`` its rows in the submission.
    """
    truth = (
        truth_rows(solution)
        .groupBy("stage", *PAIR_KEYS)
        .agg(F.count("*").alias("truth_rows"))
    )
    submitted = with_parsed_number(submissions).groupBy("file_name", *PAIR_KEYS)
    submitted = submitted.agg(
        F.count("*").alias("file_rows"), F.count("prediction").alias("numbers")
    )
    expected = (
        replicate_per_file(truth, assign_file_numbers(submissions))
        .join(submitted, ["file_name", *PAIR_KEYS], "left")
        .fillna(0)
    )
    keys = ["file_name", "stage", *PAIR_KEYS]
    unmatched = materialize(
        expected.filter("numbers = 0").select(*keys, "truth_rows", "file_rows"),
        "unmatched",
    )
    return _flag_examples(
        unmatched,
        top_n_per_key(unmatched, ["file_name", "stage"], PAIR_KEYS, max_examples),
        keys,
    )


def describe_unmatched(unmatched: DataFrame) -> str:
    """Format one file's ``find_unmatched_pairs`` output as one line per stage, with its count and examples."""
    examples = F.sort_array(
        F.collect_list(F.when(F.col("is_example"), F.struct(*PAIR_KEYS)))
    )
    stages = (
        unmatched.groupBy("stage")
        .agg(F.sum("truth_rows"), examples)
        .orderBy(F.desc("stage"))
        .collect()
    )
    return "".join(
        f"\n  {count} {stage} pair(s) without a prediction, such as {', '.join(str(tuple(pair)) for pair in pairs)}"
        for stage, count, pairs in stages
    )


def submission_violations(
    submissions: DataFrame, solution: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per file, with a violation count for each of the ``SUBMISSION_RULES``.

    ``extra_aggs`` are additional aggregates over the file's distinct pairs. They can reference each pair's
    ``prediction`` and, if it has a match in the solution, its ``rating`` and ``stage``.
    """
    require_columns(submissions, SUBMISSION_COLUMNS, "The submission")
    require_columns(solution, SOLUTION_COLUMNS, "The solution")
    truth = with_parsed_number(solution, "rating", "rating").select(
        pair_key(), "rating", "stage"
    )
    expected = first_per_key(truth, "pair", "stage", "rating").withColumn(
        "is_matched", F.lit(True)
    )
    pairs = (
        with_parsed_number(submissions)
        .groupBy("file_name", pair_key())
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_non_numeric").alias("non_numeric"),
            F.count_if("is_missing").alias("missing"),
            F.min("prediction").alias("prediction"),
        )
    )
    row_count = F.sum("lines")
    pair_count = F.count("*")
    matched_count = F.count("is_matched")
    counts = (
        F.sum("non_numeric"),
        F.sum("missing"),
        row_count - pair_count,
        F.abs(row_count - truth.agg(F.count("*")).scalar()),
        truth.agg(F.count_distinct("pair")).scalar() - matched_count,
        pair_count - matched_count,
    )
    violations = [
        count.alias(rule) for rule, count in zip(SUBMISSION_RULES, counts, strict=True)
    ]
    return (
        pairs.join(expected, "pair", "left")
        .groupBy("file_name")
        .agg(*violations, *extra_aggs)
    )


def check_submissions(submissions: DataFrame, solution: DataFrame) -> DataFrame:
    """Check the evaluator's rules: one number per ``solution`` pair and no other rows. Order and range are ignored."""
    return _build_rule_report(
        submission_violations(submissions, solution),
        {rule: F.col(rule) for rule in SUBMISSION_RULES},
    )


def check_against_test(submissions: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Check before upload that each file has the test file's pairs, in order, with predictions on the rating scale."""
    require_columns(submissions, ("row_ord", *SUBMISSION_COLUMNS), "The submission")
    require_columns(test_pairs, ("row_ord", *PAIR_KEYS), "The test file")
    is_unusable = F.coalesce(is_out_of_range("prediction"), F.lit(True)).alias(
        "is_unusable"
    )
    flagged = with_parsed_number(submissions).select(
        "file_name", "row_ord", pair_key(), "is_missing", is_unusable
    )
    submitted, expected = run_concurrently(
        submissions.sparkSession,
        lambda: with_row_number(flagged, ["row_ord"], within=["file_name"]),
        lambda: with_row_number(
            test_pairs.select("row_ord", pair_key().alias("expected")), ["row_ord"]
        ),
    )
    totals = (
        submitted.join(expected.drop("row_ord"), "position", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_missing").alias("missing"),
            F.count_if(F.expr("pair = expected")).alias("in_place"),
            F.count_if("is_unusable").alias("unusable"),
        )
    )
    test_row_count = test_pairs.agg(F.count("*")).scalar()
    rules = {
        "length": F.abs(F.col("lines") - test_row_count),
        "missing": F.col("missing"),
        "order": F.greatest("lines", test_row_count) - F.col("in_place"),
        "range": F.col("unusable"),
    }
    return _build_rule_report(totals, rules)


def pair_differences(
    submissions: DataFrame, solution: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Return each file's missing, extra and duplicate pairs, flagging the first ``max_examples`` of each kind."""
    rows = submissions.select("file_name", pair_key(), "row_ord")
    submitted = rows.groupBy("file_name", "pair").agg(
        F.count("*").alias("lines"), F.min("row_ord").alias("first_line")
    )
    expected = replicate_per_file(
        solution.select(pair_key(), F.lit(True).alias("is_due")).distinct(),
        assign_file_numbers(submissions),
    )
    mismatches = submitted.join(expected, ["file_name", "pair"], "full").filter(
        "lines IS DISTINCT FROM 1 OR is_due IS NULL"
    )
    mismatches = materialize(mismatches, "suspect-pairs")

    duplicates = (
        rows.join(mismatches.filter("lines > 1"), ["file_name", "pair"])
        .filter("row_ord > first_line")
        .groupBy("file_name", "pair", "lines")
        .agg(F.min("row_ord").alias("second_line"))
    )
    missing_or_extra = mismatches.filter("lines IS NULL OR is_due IS NULL").selectExpr(
        "file_name",
        "pair",
        "coalesce(lines, 0) AS lines",
        "IF(is_due, 'missing', 'extra') AS problem",
    )
    problems = duplicates.withColumn("problem", F.lit("repeated")).unionByName(
        missing_or_extra, allowMissingColumns=True
    )

    keys = ["file_name", "problem", "pair"]
    examples = top_n_per_key(
        problems, ["file_name", "problem"], ["second_line", "pair"], max_examples
    )
    flagged = _flag_examples(problems, examples, keys)
    return flagged.selectExpr(
        "file_name", "problem", "pair.*", "lines AS file_rows", "is_example"
    )
