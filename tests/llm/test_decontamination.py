"""Tests for benchmark decontamination, covering the boundary cases of each rule."""

import pytest

from tests.builders import make_df
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_distinct_words,
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_passages,
)

BENCHMARK_ITEMS = [
    (10, make_distinct_words("q", 15)),
    (9, make_distinct_words("q", 13, first=2)),
    (9, make_distinct_words("q", 13, first=2)),
    (2, "Café, AU lait?"),
    (None, "any ID"),
    (3, None),
    (4, "?!"),
]
# doc_id -> (text, word count, matched word count, matched item ids, is contaminated)
CASES = {
    1: (make_distinct_words("q", 12), 12, 0, [], False),
    2: (
        f"(see) {make_distinct_words('Q', 15).replace(' ', '_\n')}. End",
        17,
        15,
        ["10", "9"],
        True,
    ),
    3: (make_distinct_words("q", 13) + " x" * 247, 260, 13, ["10"], True),
    4: (make_distinct_words("q", 13) + " x" * 248, 261, 13, ["10"], False),
    5: ("CAFÉ au lait", 3, 0, [], False),
    6: ("CAFé au lait or café-au-lait!", 7, 6, ["2"], True),
}
ROWS = [(doc_id, case[0]) for doc_id, case in CASES.items()]
FINDING_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id="bigint", text="string")


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(spark, ROWS + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def findings(spark, documents):
    return find_contamination(documents, make_benchmark_df(spark, BENCHMARK_ITEMS))


def test_returns_one_finding_per_row(findings):
    word_counts = [
        (9001, 0),
        (9002, 0),
        (9003, 0),
        (9004, 500_000),
        (9005, 4),
        (9005, 4),
        (9006, 6),
    ]
    clean_rows = [(*row, 0, [], False) for row in [*word_counts, (9006, 5), (None, 0)]]
    expected = [(doc_id, *case[1:]) for doc_id, case in CASES.items()] + [
        (None, 3, 2, [], True),
        *clean_rows,
    ]
    assert values(findings, *FINDING_COLUMNS) == sort_rows(expected)


def test_drops_contaminated_documents_and_leaves_others_unchanged(documents, findings):
    clean_df = drop_contaminated(documents, findings)
    expected = [
        row
        for row in ROWS + EDGE_CASE_ROWS
        if row[0] not in (2, 3, 6) and row != EDGE_CASE_ROWS[-2]
    ]
    assert values(clean_df, "doc_id", "text") == sort_rows(expected)
    assert clean_df.columns == documents.columns


def test_removes_matched_passages_without_dropping_rows(documents, findings):
    result_df = remove_passages(documents, findings)
    assert set(values(result_df, "doc_id", "text")) - set(ROWS + EDGE_CASE_ROWS) == {
        (2, "(see) End"),
        (3, " ".join("x" * 247)),
        (4, " ".join("x" * 248)),
        (6, "or "),
        (None, "without "),
    }
    assert result_df.count() == documents.count() and preserves_extra_columns(result_df)


def test_saturated_hash_set_does_not_change_findings(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CELL_BITS", 1)
    benchmark_df = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS, (5, make_distinct_words("filler", 2000))]
    )
    findings_df = find_contamination(make_documents_df(spark, ROWS), benchmark_df)
    assert values(findings_df, *FINDING_COLUMNS) == [
        (doc_id, *case[1:]) for doc_id, case in CASES.items()
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        values(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    findings_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert values(findings_df, *FINDING_COLUMNS) == [(1, 2, 0, [], False)]
