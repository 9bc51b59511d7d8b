"""Tests for Python worker batch sizes and peak memory usage. The texts are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpora import TOKENIZER_DIR
from tillhouse.llm.bpe.codec import Codec, compile_codec
from tillhouse.llm.bpe.vocabulary import vocabulary_of
from tillhouse.llm.workers import configure_text_session

BYTE_BPE = TOKENIZER_DIR / "byte_bpe_50k.json"
TEXT = "It's a long way to the café, 12 miles or so.\n" * 100
MIB = 2**20


def make_single_partition_df(spark, size_bytes):
    ids_df = configure_text_session(spark).range(
        size_bytes // len(TEXT), numPartitions=1
    )
    return ids_df.select(col("id").alias("doc_id"), lit(TEXT).alias("text"))


def test_large_partition_is_split_into_small_arrow_batches_without_row_loss(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    documents = make_single_partition_df(spark, 12 * MIB)
    batch_stats = documents.mapInArrow(
        measure_batches, "rows bigint, size bigint"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == documents.count()
    assert max(batch.size for batch in batch_stats) < 5 * MIB


def test_large_partition_is_encoded_correctly_with_bounded_memory(spark, tmp_path):
    peak_memory_path = tmp_path / "peaks"

    class MemoryProfilingCodec(Codec):
        def _round_trip(self, texts):
            vocabulary_of(self.definition)
            tracemalloc.start()
            try:
                return super()._round_trip(texts)
            finally:
                with peak_memory_path.open("a") as log_file:
                    print(tracemalloc.get_traced_memory()[1], file=log_file)
                tracemalloc.stop()

    documents = make_single_partition_df(spark, 5 * MIB)
    codec = MemoryProfilingCodec(**vars(compile_codec(documents, BYTE_BPE)))
    [result] = (
        codec.round_trip(documents).groupBy("token_ids", "decoded").count().collect()
    )

    expected_ids = (
        Tokenizer.from_file(str(BYTE_BPE)).encode(TEXT, add_special_tokens=False).ids
    )
    assert result == (expected_ids, TEXT, documents.count())
    assert max(map(int, peak_memory_path.read_text().split())) < 16 * MIB
