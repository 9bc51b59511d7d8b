"""Corpus encoding and decoding, with token ids that match the tokenizers library.

The corpus's frequent words are compiled into a transducer that every executor memory-maps. All
other words fall back to exact BPE merging, so the lexicon affects performance but never results.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, log2

from tillhouse.functions.binding import with_struct_fields
from tillhouse.llm.bpe.splitting import split_words
from tillhouse.llm.bpe.transducer import Transducer
from tillhouse.llm.bpe.vocabulary import SHORT_WORD_LENGTH, Vocabulary, vocabulary_of
from tillhouse.llm.frames import SHUFFLE_CLEANUP_CONF, text_or_empty
from tillhouse.llm.workers import (
    to_list_array,
    write_shared_file,
    ship_package,
    make_sliced_udf,
    slice_by_size,
    to_struct_array,
)
from tillhouse.session import configured
from tillhouse.sources.scratch import ScratchFolder

# Splitting and merging need dozens of bytes of memory per input byte, so they use smaller slices.
CODEC_SLICE_SIZE = 2**19


@dataclass(frozen=True)
class Codec:
    """A tokenizer definition and the `SparkFiles` name of its compiled lexicon."""

    definition: bytes
    lexicon: str

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add `token_ids` to every row, regardless of its `doc_id`, without a shuffle.

        Texts are not truncated, and null or empty text yields an empty array. No special tokens
        are added, but any that appear literally in a text are encoded to their ids.
        """
        encode_udf = make_sliced_udf(
            documents.sparkSession, self._encode, "array<int>", CODEC_SLICE_SIZE
        )
        return documents.withColumn("token_ids", encode_udf(text_or_empty()))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids`, including special tokens, into a `decoded` column.

        A null array decodes to an empty string. Null and unknown ids are skipped, and invalid
        UTF-8 is replaced.
        """
        decode_udf = make_sliced_udf(
            encoded_df.sparkSession, self._decode, "string", CODEC_SLICE_SIZE
        )
        return encoded_df.withColumn("decoded", decode_udf("token_ids"))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Add `token_ids`, `ids_sha256` and `decoded` in a single pass.

        The digest is computed over the ids as little-endian 32-bit integers. Chaining `encode` and
        `decode` instead would make Spark re-encode a text for every reference to its ids.
        """
        schema = "token_ids array<int>, ids_sha256 string, decoded string"
        round_trip_udf = make_sliced_udf(
            documents.sparkSession, self._round_trip, schema, CODEC_SLICE_SIZE
        )
        base_df = documents.drop("token_ids", "ids_sha256", "decoded")
        return with_struct_fields(base_df, round_trip_udf(text_or_empty()))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        lexicon = Transducer.mapped(SparkFiles.get(self.lexicon))
        return encode_texts(texts, vocabulary_of(self.definition), lexicon)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        return vocabulary_of(self.definition).decode(ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        flat_ids = ids.values.to_numpy().astype("<u4")
        spans = pairwise(ids.offsets.to_pylist())
        digests = pa.array(
            [hashlib.sha256(flat_ids[a:b]).hexdigest() for a, b in spans], pa.string()
        )
        return to_struct_array(
            token_ids=ids, ids_sha256=digests, decoded=self._decode(ids)
        )


def compile_codec(
    documents: DataFrame, tokenizer_path: str | Path, lexicon_words: int = 2**17
) -> Codec:
    """Build a codec from a byte-level BPE file, precompiling the documents' most frequent words.

    The codec can encode any text and remains valid for the lifetime of the Spark session.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_bytes()
    vocabulary = Vocabulary(definition)
    words = find_frequent_words(documents, list(vocabulary.special), lexicon_words)
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    entries |= {
        token.encode(): [token_id] for token, token_id in vocabulary.special.items()
    }
    path = write_shared_file(
        spark, ".lexicon", Transducer.compile(entries).cells.tobytes()
    )
    spark.sparkContext.addFile(path)
    return Codec(definition, path.rpartition("/")[2])


def find_frequent_words(
    documents: DataFrame, special_tokens: list[str], max_words: int
) -> pa.Array:
    """Return up to `max_words` of the corpus's most frequent words that occur more than once.

    The frequency cutoff comes from a log-scale histogram, so no task has to rank all the words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count_words(batch.column(0), special_tokens)
            pa.default_memory_pool().release_unused()

    spark = documents.sparkSession
    ship_package(spark)
    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_words, "word binary, uses bigint"
    )
    word_levels = (
        partial_counts.filter(length("word") <= SHORT_WORD_LENGTH)
        .groupBy("word")
        .agg(floor(8 * log2(F.sum("uses"))).alias("level"))
        .filter("level > 0")
    )
    with ScratchFolder(spark) as scratch, configured(spark, SHUFFLE_CLEANUP_CONF):
        word_levels = scratch.save(word_levels)
        histogram = sorted(word_levels.groupBy("level").count().collect(), reverse=True)
        running_totals = np.cumsum([num_words for _, num_words in histogram])
        top_levels = [
            row.level
            for row, total in zip(histogram, running_totals)
            if total <= max_words
        ]
        frequent_words = word_levels.filter(col("level").isin(top_levels)).select(
            "word"
        )
        return frequent_words.toArrow()["word"].combine_chunks()


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Encode each text. Distinct words are looked up once, falling back to BPE on a miss."""
    words = split_words(texts, vocabulary.special)
    dict_encoded = words.flatten().dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(dict_encoded.dictionary)
    merged_ids = vocabulary.merge(dict_encoded.dictionary.filter(~in_lexicon))
    indices = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    ids = pa.concat_arrays([lexicon_ids, merged_ids]).take(
        indices[dict_encoded.indices.to_numpy()]
    )
    return to_list_array(ids.values, ids.offsets.to_numpy()[words.offsets.to_numpy()])


def _count_words(texts: pa.Array, special_tokens: list[str]) -> pa.RecordBatch:
    words = [
        split_words(texts[part], special_tokens).flatten()
        for part in slice_by_size(texts, CODEC_SLICE_SIZE)
    ]
    counts = pc.value_counts(pa.chunked_array(words))
    return pa.record_batch(counts.flatten(), names=["word", "uses"])
