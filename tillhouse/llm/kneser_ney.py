"""Two Kneser-Ney bigram models, one per class, that back off to shared counts.

For class c, with absolute discounting of the class-specific counts:

    P_c(w | v) = own_c(v, w) / count_c(v) + rest_c(v) * B_c(w)
    B_c(w)     = (own_c(w) + own_c(s) * shared(w | s)) / continuations_c + rest_c * shared(w)

`own` is a discounted class-specific count. At the unigram level this is a continuation count: the
number of distinct words that a word follows. `shared` is the continuation distribution over both
classes, and `rest` is the backoff weight (the leftover probability mass). Words too rare for
class-specific counts are pooled under their stem s, so unseen word forms can still be scored.

Class-specific counts are kept only for discriminative n-grams. The full count of every other
n-gram goes to the backoff distribution. Otherwise sampling noise from rare n-grams would outweigh
the few informative ones. An n-gram's *support* (the `attested` columns) is its document frequency,
capped at its number of distinct predecessors, so neither repetition nor copied passages can make
it discriminative.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    shiftright,
    when,
)

from tillhouse.llm.words import TokenizedTexts, hash_strings, mix64
from tillhouse.llm.workers import ship_package, slice_by_size
from tillhouse.operators.rows import join_aggregate
from tillhouse.sources.scratch import ScratchFolder

CLASSES = (0, 1)
DISCOUNT = 0.75
START_OF_TEXT = 0
STEM_LENGTH = 5

# An n-gram is discriminative if the G-test statistic of its support reaches MIN_EVIDENCE
# (p < 0.001) and it is at least MIN_LIFT times as frequent in one class as in the other.
MIN_EVIDENCE = 10.83
MIN_LIFT = 4

# Interpolation weight of the pooled estimate in the probability of a discriminative bigram.
POOLED_WEIGHT = 0.5

NGRAM_COUNTS_SCHEMA = "previous long, word long, label int, uses long, texts long, word_texts long, predecessors long"


@dataclass(frozen=True)
class ClassLanguageModels:
    """Lookup tables for discriminative n-grams, indexed by hash, with one column per class.

    `words` holds B_c(w), `pairs` the first term of P_c(w | v), and `contexts` rest_c(v). For any
    other word, B_c(w) is its shared probability (which cancels out of the ratio) multiplied by its
    entry in `stems`, or by `rest` if it has no entry.
    """

    words: pd.DataFrame
    stems: pd.DataFrame
    pairs: pd.DataFrame
    contexts: pd.DataFrame
    rest: np.ndarray

    def log_ratio(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-word log-likelihood ratio of class 1 to 0, or 0 if it has no words."""
        tokens, previous, current = _extract_bigrams(texts)
        backoff_probs = _lookup(
            self.words, current, _lookup(self.stems, current >> 32, self.rest)
        )
        backoff_weights = _lookup(self.contexts, previous, np.ones(2))
        bigram_probs = _lookup(
            self.pairs, _hash_bigrams(previous, current), np.zeros(2)
        )
        likelihoods = bigram_probs + backoff_weights * backoff_probs
        return pa.array(tokens.mean(np.log(likelihoods[:, 1] / likelihoods[:, 0])))


def fit_class_models(
    examples: DataFrame, scratch: ScratchFolder
) -> ClassLanguageModels:
    """Fit per-class bigram models on a bounded set of texts, each with a `label` of 0 or 1."""
    ship_package(examples.sparkSession)
    bigrams = scratch.save(_count_bigrams(examples))
    word_counts = bigrams.groupBy("word").agg(
        count("*").alias("follows"),
        *(count_if(col(f"uses{c}") > 0).alias(f"follows{c}") for c in CLASSES),
        *(F.sum(f"word_texts{c}").alias(f"attested{c}") for c in CLASSES),
    )
    capped_support = {
        f"attested{c}": least(f"attested{c}", f"follows{c}") for c in CLASSES
    }
    words = scratch.save(word_counts.withColumns(capped_support))
    sum_exprs = [F.sum(name).alias(name) for name in words.columns[1:]]
    totals = words.agg(*sum_exprs).fillna(0).first()
    is_discriminative = _is_discriminative(totals.attested0, totals.attested1)

    contexts = bigrams.groupBy("previous").agg(
        *(F.sum(f"uses{c}").alias(f"all{c}") for c in CLASSES)
    )
    selected_bigrams = scratch.save(
        join_aggregate(bigrams.where(is_discriminative), contexts, ["previous"])
    )
    end_words = (
        selected_bigrams.select("word").distinct().withColumn("ends_pair", lit(True))
    )
    flagged_words = words.withColumn("telling", is_discriminative).join(
        end_words, "word", "left"
    )
    stems = (
        words.where(~is_discriminative)
        .groupBy(shiftright("word", 32).alias("stem"))
        .agg(*sum_exprs)
    )
    count_dfs = [
        flagged_words.where("telling OR ends_pair"),
        stems.where(is_discriminative),
        selected_bigrams,
    ]
    return _estimate_models(*(df.toArrow().to_pandas() for df in count_dfs), totals)


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Aggregate `uses`, `attested` and the `word_texts` contribution per bigram and class."""

    def build_class_aggregates(c: int) -> list[Column]:
        def mask_to_class(name: str) -> Column:
            return when(col("label") == c, col(name)).otherwise(0)

        # Linear counting: estimate the number of distinct predecessors from their 64-bit bitmap.
        n_predecessors = F.round(
            -64 * log(1 - bit_count(bit_or(mask_to_class("predecessors"))) / 64)
        )
        return [
            F.sum(mask_to_class("uses")).alias(f"uses{c}"),
            least(F.sum(mask_to_class("texts")), n_predecessors.cast("long")).alias(
                f"attested{c}"
            ),
            F.sum(mask_to_class("word_texts")).alias(f"word_texts{c}"),
        ]

    partial_counts = examples.select("text", "label").mapInArrow(
        _count_batches, NGRAM_COUNTS_SCHEMA
    )
    return partial_counts.groupBy("previous", "word").agg(
        *build_class_aggregates(0), *build_class_aggregates(1)
    )


def _estimate_models(
    words: pd.DataFrame, stems: pd.DataFrame, bigrams: pd.DataFrame, totals: Row
) -> ClassLanguageModels:
    def class_probs(table: pd.DataFrame) -> np.ndarray:
        class_totals = np.array([totals.follows0, totals.follows1])
        return _discounted_probabilities(
            table[["follows0", "follows1"]].to_numpy(), class_totals
        )

    def shared_probs(table: pd.DataFrame) -> np.ndarray:
        return table[["follows"]].to_numpy() / max(totals.follows, 1)

    words = words.set_index("word").sort_index()
    stems = stems.set_index("stem").sort_index()
    is_discriminative = words[["telling"]].to_numpy(bool)
    backoff_weights = (
        1
        - (is_discriminative * class_probs(words)).sum(axis=0)
        - class_probs(stems).sum(axis=0)
    )
    stem_weights = pd.DataFrame(
        backoff_weights + class_probs(stems) / shared_probs(stems), stems.index
    )
    word_weights = _lookup(stem_weights, words.index.to_numpy() >> 32, backoff_weights)
    backoff_probs = np.where(
        is_discriminative,
        class_probs(words) + backoff_weights * shared_probs(words),
        word_weights * shared_probs(words),
    )

    bigrams = bigrams.sort_values(["previous", "word"])
    counts = bigrams[["uses0", "uses1"]].to_numpy()
    context_counts = bigrams[["all0", "all1"]].to_numpy()
    pooled_probs = _discounted_probabilities(
        counts.sum(axis=1, keepdims=True), context_counts.sum(axis=1, keepdims=True)
    )
    bigram_probs = pd.DataFrame(
        (1 - POOLED_WEIGHT) * _discounted_probabilities(counts, context_counts)
        + POOLED_WEIGHT * pooled_probs
    )
    previous = bigrams["previous"].to_numpy()
    return ClassLanguageModels(
        words=pd.DataFrame(backoff_probs, words.index),
        stems=stem_weights,
        pairs=bigram_probs.set_axis(
            _hash_bigrams(previous, bigrams["word"].to_numpy())
        ),
        contexts=1 - bigram_probs.groupby(previous).sum(),
        rest=backoff_weights,
    )


def _discounted_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)


def _is_discriminative(total0: int, total1: int) -> Column:
    """Test `attested0` and `attested1` against the class totals with a G-test and a minimum lift."""
    if not total0 or not total1:
        return lit(False)
    observed = [col("attested0"), col("attested1")]
    lifts = [
        n / sum(observed) * ((total0 + total1) / total)
        for n, total in zip(observed, (total0, total1))
    ]
    g_statistic = 2 * sum(
        when(n > 0, n * log(lift)).otherwise(0) for n, lift in zip(observed, lifts)
    )
    return (g_statistic >= MIN_EVIDENCE) & (
        greatest(*lifts) >= MIN_LIFT * least(*lifts)
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram counts.

    `word_texts` counts the texts in which the bigram's second word first occurs in that bigram.
    """
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            tokens, previous, current = _extract_bigrams(batch["text"][chunk])
            bigrams = pd.DataFrame(
                {"previous": previous, "word": current, "text": tokens.text}
            )
            grouped = bigrams.assign(
                label=batch["label"][chunk].to_numpy()[tokens.text],
                uses=1,
                texts=~bigrams.duplicated(["text", "previous", "word"]),
                word_texts=~bigrams.duplicated(["text", "word"]),
            ).groupby(["previous", "word", "label"], sort=False, as_index=False)
            bitmaps = np.zeros(grouped.ngroups, np.int64)
            predecessors = tokens.shifted(current, 2, START_OF_TEXT)
            np.bitwise_or.at(
                bitmaps, grouped.ngroup().to_numpy(), 1 << (predecessors & 63)
            )
            counts = (
                grouped[["uses", "texts", "word_texts"]]
                .sum()
                .assign(predecessors=bitmaps)
            )
            yield pa.RecordBatch.from_pandas(counts, preserve_index=False, nthreads=1)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash words, ignoring case and surrounding punctuation. The upper 32 bits hash the stem."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), punctuation)
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)
    return (hash_strings(stems) << 32 | hash_strings(normalized) >> 32).view(np.int64)


def _extract_bigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts and the previous and current word hashes at each position."""
    tokens = TokenizedTexts(texts)
    current = hash_words(tokens.distinct)[tokens.codes]
    return tokens, tokens.shifted(current, 1, START_OF_TEXT), current


def _hash_bigrams(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return mix64(previous.view(np.uint64)).view(np.int64) ^ current


def _lookup(table: pd.DataFrame, keys: np.ndarray, default: np.ndarray) -> np.ndarray:
    indices = table.index.get_indexer(keys)
    values = np.array(np.broadcast_to(default, (len(keys), len(CLASSES))))
    values[indices >= 0] = table.to_numpy()[indices[indices >= 0]]
    return values
