"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_distinct_words,
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
    generate_text,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.frames import document_key
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.session import configured
from tillhouse.sources.scratch import saved

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")
SMALL_COUNTER_LIMIT = 5000


def brute_force_dedup(rows, threshold):
    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            tokens = set(line.lower().split())
            if not tokens or all(
                len(tokens & prev) < threshold * len(tokens | prev) for prev in seen
            ):
                kept_lines.append(line)
            seen.append(tokens)
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_dedup_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    base_lines = [
        generate_text(seed, size).split()
        for seed, size in enumerate([1, 3, 5, 9, 12, 20, 45, 600] * 2)
    ]

    def make_edited_line():
        words = [word for word in rng.choice(base_lines) if rng.random() > 0.1]
        return " ".join(words + generate_text(rng.random(), rng.randrange(3)).split())

    rows = [
        (doc_id, "\n".join(make_edited_line() for _ in range(6)))
        for doc_id in rng.sample(range(500), 70)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, rows), float(threshold), SMALL_COUNTER_LIMIT
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        rows, Fraction(threshold)
    )


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    rows = [
        (2, "a b c d\n\nA  b\tc d e\r\n\na b c d e f\na b c"),
        (1, "without any id"),
        (3, "d c b a a"),
    ]
    result_df = dedup_lines(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), counters=SMALL_COUNTER_LIMIT
    )
    unchanged = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in [rows[1], *EDGE_CASE_ROWS[:-2], EDGE_CASE_ROWS[-1]]
    ]
    # In document 2, the five-token line matches at exactly 4/5. The six-token line is also
    # removed, even though it matches only that removed line.
    changed = [(2, "a b c d\n\n\na b c", 6, 2), (3, "", 1, 1), (None, "", 1, 1)]
    assert values(result_df, *RESULT_COLUMNS) == sort_rows(unchanged + changed)
    assert preserves_extra_columns(result_df)


def test_large_cluster_of_similar_lines_avoids_quadratic_join(spark, monkeypatch):
    original_matching = line_dedup._matching
    join_sizes = []

    def matching_spy(later, earlier, **kwargs):
        join_sizes.append(later.join(earlier, "token").count())
        return original_matching(later, earlier, **kwargs)

    monkeypatch.setattr(line_dedup, "_matching", matching_spy)
    rows = [
        (doc_id, f"{make_distinct_words('w', 20)} own{doc_id}")
        for doc_id in range(1500)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, rows), counters=SMALL_COUNTER_LIMIT
    )

    assert values(result_df.filter("n_removed = 0"), "doc_id") == [(0,)]
    assert sum(join_sizes) < 50 * len(rows)


def test_prefix_index_is_computed_once_and_reuses_exchange(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "b a")]).withColumn(
        "document", document_key()
    )
    with configured(spark, line_dedup.DEDUP_SPARK_CONF):
        lines_df = saved(line_dedup._get_distinct_lines(docs_df))
        frequencies_df = saved(line_dedup._estimate_token_frequencies(lines_df, 8))
        threshold = Fraction(4, 5)
        index_df = line_dedup._build_prefix_index(
            lines_df, frequencies_df, 8, threshold
        )
        candidates_df = line_dedup._filter_candidate_entries(index_df, threshold)
        assert len(candidates_df.collect()) == 2
    candidates_df.explain()
    final_plan = capsys.readouterr().out.split("\n+- == Initial Plan")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("sort_array") == 1


def test_lines_of_very_different_lengths_share_no_join_keys(spark):
    rows = [(size, make_distinct_words("w", size)) for size in (10, 40, 160)]
    docs_df = make_documents_df(spark, rows).withColumn("document", document_key())
    with configured(spark, line_dedup.DEDUP_SPARK_CONF):
        lines_df = saved(line_dedup._get_distinct_lines(docs_df))
        frequencies_df = saved(line_dedup._estimate_token_frequencies(lines_df, 1))
        index_df = line_dedup._build_prefix_index(
            lines_df, frequencies_df, 1, Fraction(4, 5)
        )
        tokens = values(index_df, "token")
    assert len(tokens) == len(set(tokens)) == 3 + 9 + 33


@pytest.mark.parametrize(
    "hashes", [None, 61], ids=["distinct hashes", "colliding hashes"]
)
def test_finds_matches_at_threshold_for_all_line_lengths(spark, monkeypatch, hashes):
    if hashes:
        monkeypatch.setattr(
            line_dedup, "_hashed", lambda word: pmod(F.hash(word), hashes)
        )
    rows = []
    for size in range(2, 140):
        min_overlap = -(-4 * size // 5)
        for line_sizes in [
            (size, min_overlap),
            (min_overlap, size),
            (size, min_overlap - 1),
        ]:
            doc_id = len(rows)
            rows.append(
                (
                    doc_id,
                    "\n".join(
                        make_distinct_words(f"d{doc_id}w", n) for n in line_sizes
                    ),
                )
            )
    result_df = dedup_lines(make_documents_df(spark, rows), counters=1)
    assert values(result_df, "doc_id", "n_removed") == [
        (doc_id, int(doc_id % 3 < 2)) for doc_id, _ in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(dedup_lines(make_documents_df(spark, []), counters=1)) == []
