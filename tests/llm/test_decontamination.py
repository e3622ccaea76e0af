"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from civitally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.sample_data import make_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market every morning and meets {} on the way. If {} turns back after "
    "{} {} of the road, how far is the market from where {} stands?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", 12, "miles", "Ann", "Tom", 5, "miles", "Ann")
SHORT_ITEM = "Which of the moons of the planet is largest?"
INSTRUCTION_PREFIX = "Read the following passage with great care and then pick the one answer that fits best:"

BENCHMARK = [(1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, "too short"), (4, None)]
BENCHMARK += [(None, prose(5, 30))]
BENCHMARK += [(10 + n, f"{INSTRUCTION_PREFIX} {prose(100 + n, 20)}") for n in range(50)]

# Each case is a document text and its expected (item_id, is_verbatim) match, or None if clean.
CASES = {
    "verbatim": (f"{prose(1, 30)} {ITEM} {prose(2, 30)}", (1, True)),
    "other case and signs": (" !!\n".join(ITEM.upper().split()), (1, True)),
    "lower case": (ITEM.lower().replace(",", ""), (1, True)),
    "its second half": (ITEM[80:], (1, True)),
    "a whole short item": (f"Quiz. {SHORT_ITEM}", (2, True)),
    "at the end of a long text": (f"{prose(3, 300_000)} {ITEM}", (1, True)),
    "one of a family": (BENCHMARK[-1][1], (59, True)),
    "other parameters": (
        QUESTION_TEMPLATE.format(
            "Mary Jo", "1,200.5", "km", "Li", "Mary Jo", "twenty one", "km", "Li"
        ),
        (1, False),
    ),
    "names that do not recur": (
        QUESTION_TEMPLATE.format("Bo", 7, "km", "Li", "Ed", 3, "km", "Al"),
        None,
    ),
    "two names made one": (
        QUESTION_TEMPLATE.format("Bo", 7, "km", "Bo", "Bo", 3, "km", "Bo"),
        None,
    ),
    "units that disagree": (
        QUESTION_TEMPLATE.format("Bo", 7, "km", "Li", "Bo", 3, "kg", "Li"),
        None,
    ),
    "a common phrase": (
        "She went to the market every morning and meets Ann on Sundays.",
        None,
    ),
    "a tiny item": ("This is too short to tell.", None),
    "an item without id": (prose(5, 30), None),
    "only placeholders": ("Tom 12 miles Ann 5 miles " * 10, None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, BENCHMARK, "item_id bigint, text string, doc_id int")


@pytest.fixture(scope="module")
def leaks(spark, benchmark):
    matches = find_contamination(
        documents(spark, [text for text, _ in CASES.values()]), benchmark
    )
    return collect_sorted_rows(matches, "doc_id", "item_id", "is_verbatim")


@pytest.mark.parametrize("case", CASES)
def test_detects_contamination_without_false_positives(leaks, case):
    matches = [leak[1:] for leak in leaks if leak[0] == list(CASES).index(case)]
    assert matches == list(filter(None, [CASES[case][1]]))


def test_edge_cases_are_not_flagged_and_duplicates_count_once(spark, benchmark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, (None, ITEM), (-1, ITEM), (-1, ITEM)])
    clean_rows = [(n, False, 0, 0) for n in [*range(len(EDGE_CASE_TEXTS)), None]]
    assert (
        collect_sorted_rows(flag_contamination(docs, benchmark))
        == [(-1, True, 1, 34)] * 2 + clean_rows
    )
    decontaminated = drop_contaminated(docs, benchmark)
    assert (decontaminated.columns, decontaminated.count()) == (
        docs.columns,
        len(clean_rows),
    )
    assert find_contamination(docs, benchmark.limit(0)).isEmpty()
