"""End-to-end corpus pipeline tests, using synthetic documents that trigger each filter stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import values
from tests.llm.corpora import EDGE_CASE_ROWS, TOKENIZER_DIR, sort_rows, generate_text
from tillhouse.sources.scratch import saved

CLEAN_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)}.\n{generate_text(doc_id + 500, 50)}.")
    for doc_id in range(60)
]
LOW_QUALITY_DOCS = [
    (doc_id, "### ".join(generate_text(doc_id, 40).upper().split()))
    for doc_id in range(100, 130)
]
SHORTENED = 200
COPY = 201
REWRAPPED = 202
LEAK = 203
BENCHMARK_QUESTION = generate_text(1000, 30)
INJECTED_DOCS = [
    (SHORTENED, f"{generate_text(200, 70)}.\n{generate_text(1, 60)} too."),
    (COPY, CLEAN_DOCS[2][1]),
    (REWRAPPED, CLEAN_DOCS[3][1].replace("\n", " ")),
    (LEAK, f"{generate_text(203, 80)} {BENCHMARK_QUESTION}."),
]
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "kept",
    "n_removed",
    "digest",
    "document",
    "token_ids",
    "decoded",
)


def write_input_tables(path, rows, labels, items) -> str:
    schemas = {
        "documents": {"doc_id": "int64", "text": "string", "n_chars": "int64"}
        | dict.fromkeys(["lang", "source", *CONFLICTING_COLUMNS], "string"),
        "labels": {"doc_id": "int64", "quality": "int32"},
        "benchmark": {"item_id": "int64", "text": "string"},
    }
    documents = [(*row, None, None, None, *CONFLICTING_COLUMNS) for row in rows]
    for (name, schema), table_rows in zip(schemas.items(), (documents, labels, items)):
        records = [dict(zip(schema, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), path / f"{name}.parquet"
        )
    return str(path)


def test_applies_all_filters_and_encodes_clean_documents_unchanged(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[10:]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[5:]
    ]
    input_dir = write_input_tables(
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
        labels,
        [(1, BENCHMARK_QUESTION)],
    )
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))

    encoded = values(
        corpus_pipeline.run(spark, input_dir), "doc_id", "token_ids", "round_trip"
    )
    expected_docs = [*CLEAN_DOCS, (SHORTENED, f"{generate_text(200, 70)}.")]
    assert encoded == [
        (doc_id, tokenizer.encode(text).ids, True) for doc_id, text in expected_docs
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    input_dir = write_input_tables(tmp_path, rows, labels=[], items=[])
    input_df = docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = saved(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes

    assert values(docs_df) == values(input_df.distinct())
    round_trips = values(encode(spark, docs_df, input_dir), "doc_id", "round_trip")
    assert round_trips == sort_rows((doc_id, True) for doc_id, _ in set(rows))
