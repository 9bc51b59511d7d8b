"""Cached token counting: each distinct text is encoded once per tokenizer version."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from importlib.metadata import version
from itertools import repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, octet_length, regexp_replace, sha2, trim, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.frames import SHUFFLE_CLEANUP_CONF, text_or_empty
from tillhouse.llm.words import TokenizedTexts
from tillhouse.llm.workers import make_sliced_udf
from tillhouse.operators.rows import join_aggregate
from tillhouse.session import configured
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import ScratchFolder, saved

LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

# A tokenizer that uses only these steps discards whitespace and encodes each word independently.
WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Limits for each Python worker's word cache: number of entries and word length in characters.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a `.json` file for tokenizers or a `.model` file for sentencepiece."""
        path = Path(path)
        if path.suffix not in LIBRARY_BY_SUFFIX:
            raise ValueError(f"expected a .json or .model tokenizer, not {path.name}")
        return cls(LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @cached_property
    def digest(self) -> str:
        """SHA-256 hash of the library name, library version and tokenizer definition."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    @cached_property
    def ignores_spacing(self) -> bool:
        """Whether encoding word by word is guaranteed to match encoding the whole text."""
        if self.library != "tokenizers":
            return False
        definition = json.loads(self.content)
        normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
        splitter, *other_steps = _get_stage_steps(
            definition["pre_tokenizer"], "pretokenizers"
        ) or [None]
        added_token_chars = "".join(
            token["content"] for token in definition["added_tokens"]
        )
        return (
            all(step in WORD_LOCAL_NORMALIZERS for step in normalizers)
            and splitter in WORD_PRE_TOKENIZERS
            and all(step["type"] == "ByteLevel" for step in other_steps)
            and not any(map(str.isspace, added_token_chars))
        )

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so cannot change the token count."""
        if not self.ignores_spacing:
            return text
        return trim(regexp_replace(text, r" \s+|[\t-\r]\s*", " "))


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, without adding special tokens.

    `cache_dir` is a shared directory, which need not exist yet. Uncached texts are deduplicated,
    encoded, and their counts appended to the cache. Lookups join on digests only. Texts are re-read
    only when there are cache misses, and if those are few, no other text is shuffled.

    Texts are never truncated. A null text is treated as empty, and rows with a null or duplicate
    id are counted like any other.
    """
    spark = documents.sparkSession
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.digest}"
    schema = "digest binary, n_tokens bigint"

    def read_cache() -> DataFrame:
        if Files(spark, cache_path).exists(cache_path):
            return spark.read.schema(schema).parquet(cache_path)
        return spark.createDataFrame([], schema).limit(0)

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(tokenizer)(texts), pa.int64())

    contents = documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        tokenizer.normalised(text_or_empty()).alias("content"),
    ).withColumn("digest", unhex(sha2("content", 256)))
    doc_digests = saved(contents.drop("content"))
    with ScratchFolder(spark) as scratch, configured(spark, SHUFFLE_CLEANUP_CONF):
        misses = scratch.save(
            doc_digests.select("digest").distinct().join(read_cache(), "digest", "anti")
        )
        if not misses.isEmpty():
            deduplicated = contents.groupBy("digest").agg(
                first("content").alias("content")
            )
            n_tokens = make_sliced_udf(spark, token_count, "bigint")("content").alias(
                "n_tokens"
            )
            new_counts = deduplicated.join(misses, "digest", "semi").select(
                "digest", n_tokens
            )
            new_counts.write.mode("append").parquet(cache_path)
    counts = read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_aggregate(doc_digests, counts, ["digest"], "left").drop("digest")


class _CachingTokenCounter:
    """Counts tokens by summing per-word counts, encoding only the words that are not cached."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts)
        vocab = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known.get, vocab, repeat(-1)), np.int64, len(vocab)
        )
        miss_indices = np.flatnonzero(counts < 0)
        for batch in np.array_split(miss_indices, len(miss_indices) // 1000 + 1):
            counts[batch] = self._learn(vocab[batch].tolist())
        return np.bincount(words.text, counts[words.codes], len(texts)).astype(np.int64)

    def _learn(self, words: list[str]) -> list[int]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        ).tolist()
        if len(self._known) >= MAX_CACHED_WORDS:
            self._known.clear()
        self._known.update(
            pair
            for pair in zip(words, counts)
            if len(pair[0]) <= MAX_CACHED_WORD_LENGTH
        )
        return counts


@lru_cache(maxsize=2)
def _get_token_counter(
    file: TokenizerFile,
) -> Callable[[pa.Array], np.ndarray | list[int]]:
    """Return the token counting function, built once per Python worker and reused across tasks."""
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if file.ignores_spacing:
        return _CachingTokenCounter(tokenizer)
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    """List the steps of a tokenizer stage, which may be missing, a single step or a sequence."""
    return [] if stage is None else stage.get(key, [stage])
