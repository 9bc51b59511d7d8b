"""Tests for corpus queries on the sample data.

Results are checked against SQL, reference libraries, brute force or held-out labels.
"""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm.corpora import TOKENIZER_DIR
from tillhouse.llm import queries
from tillhouse.llm.sql import get_corpus_sql

EXACT_QUERIES = [
    "deduplicated_lines",
    "near_duplicate_groups",
    "benchmark_contamination",
]
OTHER_QUERIES = (
    "similar_embeddings quality_scores toxicity_scores token_counts bpe_round_trip secret_spans "
    "mixture_shards"
).split()


@pytest.fixture(scope="module")
def result(spark, sample):
    def run_query(name):
        return getattr(queries, name)(spark, sample).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(run_query, name) for name in EXACT_QUERIES + OTHER_QUERIES
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(duck):
    return dict(duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall())


def index_by_id(table):
    rows = {row.pop("doc_id"): tuple(row.values()) for row in table.to_pylist()}
    assert len(rows) == len(table)
    return rows


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(result, duck, name):
    assert_same_rows(result(name), duck.sql(get_corpus_sql(name)).to_arrow_table())


def test_neighbours_have_exact_scores_and_at_least_90_percent_recall(result, duck):
    vectors = dict(duck.sql("SELECT vec_id, embedding FROM embeddings").fetchall())
    ids = np.array([vec_id for vec_id, vector in vectors.items() if vector])
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    results_by_query = (
        result("similar_embeddings").sort_by("rank").to_pandas().groupby("query_id")
    )
    assert set(results_by_query.groups) == set(ids[ids % 20 == 0])

    recalls = []
    for query_id, rows in results_by_query:
        scores = dict(zip(ids, matrix @ vectors[query_id]))
        del scores[query_id]
        assert (
            list(rows["rank"]) == list(range(1, 21))
            and rows.score.is_monotonic_decreasing
        )
        assert list(rows.score) == pytest.approx(
            [scores[vec_id] for vec_id in rows.vec_id], abs=1e-12
        )
        recalls.append(rows.vec_id.isin(sorted(scores, key=scores.get)[-20:]).mean())
    assert np.mean(recalls) >= 0.9


def test_token_counts_match_reference_tokenizer(result, texts):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert index_by_id(result("token_counts")) == {
        doc_id: (len(text.encode()), len(tokens), len(tokens) > 2048)
        for (doc_id, text), tokens in zip(texts.items(), encoded)
    }


def test_token_ids_match_reference_tokenizer_and_round_trip(result, texts):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert index_by_id(result("bpe_round_trip")) == {
        doc_id: (
            len(tokens),
            sha256(np.array(tokens.ids, "<u4")),
            sha256(text.encode()),
        )
        for (doc_id, text), tokens in zip(texts.items(), encoded)
    }


def test_secret_spans_match_reference_regex_search(result, texts):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {"assign": (assignment_pattern, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18)}
    rules["hex"] = ("[0-9a-f]+", 0, 16)

    def build_expected_row(text):
        matches = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        spans = ",".join(
            "%s:%d:%d" % span for span in sorted(matches, key=lambda span: span[1])
        )
        counts = Counter(kind for kind, _, _ in matches)
        return (*(counts[kind] for kind in rules), sha256(spans.encode()), spans)

    rows = index_by_id(result("secret_spans"))
    assert rows == {doc_id: build_expected_row(text) for doc_id, text in texts.items()}
    assert any(row[-1] for row in rows.values())


def test_documents_are_evenly_distributed_across_40_shards(result, texts):
    rows = index_by_id(result("mixture_shards"))
    assert {doc_id: row[:3] for doc_id, row in rows.items()} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    }
    sizes = Counter(row[3] for row in rows.values())
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {row[3:5] for row in rows.values()} == {
        (shard, i) for shard in sizes for i in range(sizes[shard])
    }
