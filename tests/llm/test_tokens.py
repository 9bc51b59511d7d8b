"""Test token counts and BPE against the reference libraries. The garbled texts are synthetic."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TOKENIZER_DIR,
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
)
from tillhouse.llm import token_counts
from tillhouse.llm.bpe.codec import compile_codec, encode_texts, find_frequent_words
from tillhouse.llm.bpe.transducer import NUM_LABELS, Transducer
from tillhouse.llm.bpe.vocabulary import Vocabulary
from tillhouse.llm.token_counts import TokenizerFile, count_tokens

BYTE_BPE = TOKENIZER_DIR / "byte_bpe_50k.json"
WORD_BPE = TOKENIZER_DIR / "word_bpe_49k.json"
BYTE_LIBRARY, WORD_LIBRARY = (
    Tokenizer.from_file(str(path)) for path in (BYTE_BPE, WORD_BPE)
)
VOCABULARY = Vocabulary(BYTE_BPE.read_bytes())

TEXT_FRAGMENTS = [
    *" \t\n\r\v\f\x00\x1c\x85\u00a0\u2003\u200b\u3000'!1٣½aAsStdmΣİéé\u0301中🌿",
    *["  ", " the", "'re", "'ll", "'ve", "ab" * 40, "=" * 70],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|end"],
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)
EDGE_CASE_TEXTS = list(
    enumerate(
        [
            "".join(TEXT_FRAGMENTS),
            " ".join(TEXT_FRAGMENTS),
            "a" * 3000,
            " a  b\n",
            "a b",
        ]
    )
)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_encode_matches_library_and_round_trips(texts):
    lexicon = Transducer.compile(
        {b" the": [262], b"a": [64], b"<|endoftext|>": [50256]}
    )
    ids = encode_texts(pa.array(texts), VOCABULARY, lexicon)
    assert ids.to_pylist() == [
        encode_with_library(BYTE_LIBRARY, text) for text in texts
    ]
    assert VOCABULARY.decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(94, 260) | st.integers(0, 50_300)))
def test_decode_matches_library(ids):
    [text] = VOCABULARY.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == BYTE_LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_per_word_token_counting_matches_library(texts):
    token_counter = token_counts._get_token_counter(TokenizerFile.read(WORD_BPE))
    assert list(token_counter(pa.array(texts))) == [
        len(encode_with_library(WORD_LIBRARY, text)) for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=4), st.lists(st.integers(0, 3), max_size=3)
    ),
    st.lists(st.text("abé", max_size=5)),
)
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    words = [*lexicon, *extra_words]
    is_known, ids = transducer.look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon.get(word, []) for word in words]


def test_memory_mapped_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"stalk": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    lexicon = {
        stem + suffix: [a, b]
        for stem, a in stems.items()
        for suffix, b in suffixes.items()
    }
    Transducer.compile(lexicon).cells.tofile(tmp_path / "lexicon")
    transducer = Transducer.mapped(str(tmp_path / "lexicon"))

    # Expected states: the start state, "s", one shared path for "alk", one path each for
    # "ed" and "ing", and their shared final state.
    assert len(set(transducer.keys // NUM_LABELS)) == 10
    assert transducer.look_up(pa.array([b"stalking"]))[1].to_pylist() == [[3, 9]]


def test_find_frequent_words_returns_top_words_up_to_limit(spark):
    documents = make_documents_df(
        spark, [(n, " often" * 3 + " twice" * 2 + " once") for n in range(4)]
    )
    assert sorted(find_frequent_words(documents, [], 2).to_pylist()) == [
        b" often",
        b" twice",
    ]


def test_edge_case_rows_round_trip(spark):
    rows = EDGE_CASE_ROWS + EDGE_CASE_TEXTS
    documents = make_documents_df(spark, rows)
    codec = compile_codec(documents, BYTE_BPE, lexicon_words=50)
    result = codec.decode(codec.encode(documents))

    expected = [
        (doc_id, text or "", encode_with_library(BYTE_LIBRARY, text))
        for doc_id, text in rows
    ]
    assert values(result, "doc_id", "decoded", "token_ids") == sort_rows(expected)
    assert values(codec.round_trip(result), *result.columns) == values(result)
    assert preserves_extra_columns(result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    assert values(compile_codec(empty_df, BYTE_BPE).encode(empty_df)) == []
    assert (
        values(count_tokens(empty_df, TokenizerFile.read(WORD_BPE), str(tmp_path)))
        == []
    )


def test_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        Vocabulary(WORD_BPE.read_bytes())


def test_counts_match_libraries_when_tokenizers_share_a_cache(spark, tmp_path):
    sentencepiece_path = TOKENIZER_DIR / "piece_bpe_32k.model"
    encoders = {
        WORD_BPE: lambda text: encode_with_library(WORD_LIBRARY, text),
        BYTE_BPE: lambda text: encode_with_library(BYTE_LIBRARY, text),
        sentencepiece_path: SentencePieceProcessor(
            model_file=str(sentencepiece_path)
        ).encode,
    }
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS + EDGE_CASE_TEXTS]
    documents = make_documents_df(spark, EDGE_CASE_ROWS + EDGE_CASE_TEXTS)
    for path, encode in encoders.items():
        counts = count_tokens(documents, TokenizerFile.read(path), str(tmp_path))
        expected = [
            (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows
        ]
        assert values(counts) == sort_rows(expected)


def test_cache_appends_only_distinct_misses_and_reuses_hits(spark, tmp_path):
    tokenizer = TokenizerFile.read(WORD_BPE)

    def get_token_counts(cache_dir: Path, *texts):
        documents = make_documents_df(spark, list(enumerate(texts)))
        return [
            row[-1]
            for row in values(count_tokens(documents, tokenizer, str(cache_dir)))
        ]

    assert get_token_counts(tmp_path / "cache", "a b", " a\n\nb ", "a b") == [2, 2, 2]
    cache_df = spark.read.parquet(str(tmp_path / "cache"))
    assert cache_df.count() == 1

    fake_cache_dir = tmp_path / "forged"
    sentinel_df = cache_df.selectExpr("digest", "bigint(77) AS n_tokens")
    sentinel_df.write.parquet(f"{fake_cache_dir}/tokenizer={tokenizer.digest}")
    assert get_token_counts(fake_cache_dir, "a  b", "c", "c") == [77, 1, 1]
    assert spark.read.parquet(str(fake_cache_dir)).count() == 2
