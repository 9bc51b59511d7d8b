"""Document quality classifier: a factorisation machine on word, structure and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from tillhouse.llm.examples import training_examples
from tillhouse.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.words import TokenizedTexts, hash_strings
from tillhouse.llm.workers import (
    to_list_array,
    sizes_to_offsets,
    make_sliced_udf,
    to_struct_array,
)
from tillhouse.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the column expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1. Does not shuffle.

        Texts are not truncated. Null text is scored as an empty string, and null metadata is a
        separate category. Rows with the same text and metadata get the same score, regardless of id.
        """
        machine = self.machine

        def quality_score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            features = extract_features(
                texts, metadata_hashes, machine.parameters.shape[1]
            )
            return pa.array(machine.probabilities(features))

        score_udf = make_sliced_udf(documents.sparkSession, quality_score, "double")
        return documents.withColumn(
            "score", score_udf(text_or_empty(), _hashed(self.metadata))
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    num_features: int = 2**16,
    rank: int = 8,
    rows_per_class: int = 10_000,
    bytes_per_class: int = 2**27,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on `labels` (`doc_id`, `label`), where 1 marks a high-quality document.

    `metadata` lists low-cardinality column expressions; bucket numeric values first. Words and
    metadata are hashed into `num_features` features, each with `rank` latent factors. Training uses
    at most `rows_per_class` documents and `bytes_per_class` bytes of text per class. With no
    labelled documents, all scores are close to 0.5.
    """

    def quality_features(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        features = extract_features(texts, metadata_hashes, num_features)
        return to_struct_array(
            slots=to_list_array(features.slots, features.offsets),
            values=to_list_array(features.values, features.offsets),
        )

    spark = documents.sparkSession
    features_udf = make_sliced_udf(
        spark, quality_features, "slots array<int>, values array<float>"
    )
    input_df = documents.select("doc_id", "text", _hashed(metadata).alias("metadata"))
    with ScratchFolder(spark) as scratch:
        examples = training_examples(
            input_df, labels, scratch, rows_per_class, bytes_per_class
        )
        features_df = examples.withColumn("features", features_udf("text", "metadata"))
        training_df = scratch.save(
            features_df.select("doc_id", "label", "weight", "features.*")
        )
        return QualityModel(
            fit_factorisation_machine(training_df, num_features, rank, seed), metadata
        )


def extract_features(
    texts: pa.Array, metadata_hashes: pa.ListArray, num_features: int
) -> SparseRows:
    """Build a sparse vector per text: structure features first, then hashed words and metadata."""
    words = TokenizedTexts(texts)
    structure_features = _extract_structure_features(texts, words)
    num_rows, num_reserved = structure_features.shape

    def to_feature_index(hashes: np.ndarray) -> np.ndarray:
        return num_reserved + (hashes % (num_features - num_reserved)).astype(np.int64)

    word_features = to_feature_index(hash_strings(pc.utf8_lower(words.distinct)))[
        words.codes
    ]
    flat_idx, term_counts = np.unique(
        words.text * num_features + word_features, return_counts=True
    )
    row_idx, feature_idx = np.divmod(flat_idx, num_features)
    hashes = metadata_hashes.flatten().to_numpy()
    coo_entries = [
        (
            *np.divmod(np.arange(structure_features.size), num_reserved),
            structure_features.ravel(),
        ),
        # Square roots of relative term frequencies give short and long texts the same L2 norm.
        (row_idx, feature_idx, np.sqrt(term_counts / words.counts[row_idx])),
        (
            pc.list_parent_indices(metadata_hashes).to_numpy(),
            to_feature_index(hashes),
            np.full(len(hashes), 0.25),
        ),
    ]
    row_idx, feature_idx, values = map(np.concatenate, zip(*coo_entries))
    order = np.argsort(row_idx, kind="stable")
    offsets = sizes_to_offsets(np.bincount(row_idx, minlength=num_rows))
    return SparseRows(
        offsets, feature_idx[order].astype(np.int32), values[order].astype(np.float32)
    )


def _extract_structure_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a row of structure statistics per text. The first column is a constant bias term."""

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.mean(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    stripped = pc.utf8_trim(words.distinct, punctuation)
    length = pc.utf8_length(words.distinct)
    stripped_length = pc.utf8_length(stripped)
    newline_counts = pc.count_substring(texts, "\n").to_numpy()
    text_word_keys = np.sort(words.text * len(words.distinct) + words.codes)
    features = [
        words.counts == 0,
        np.log1p(words.counts) / 20,
        newline_counts / np.maximum(newline_counts + words.counts, 1),
        mean_per_text(pc.min_element_wise(length, 30)) / 30,
        mean_per_text(pc.and_(pc.less_equal(length, 3), pc.utf8_is_alpha(stripped))),
        mean_per_text(pc.invert(pc.utf8_is_alpha(stripped))),
        mean_per_text(pc.utf8_is_upper(stripped)),
        mean_per_text(pc.utf8_is_title(stripped)),
        mean_per_text(pc.utf8_is_digit(stripped)),
        mean_per_text(pc.equal(stripped_length, 0)),
        mean_per_text(pc.greater(pc.subtract(length, stripped_length), 1)),
        mean_per_text(pc.ends_with(words.distinct, ".")),
        words.mean(words.codes == words.shifted(words.codes, 1, -1)),
        words.mean(words.codes == words.shifted(words.codes, 2, -1)),
        words.mean(np.diff(text_word_keys, prepend=-1) == 0),
    ]
    return np.column_stack(
        [np.ones(len(texts)), *(2.0 * feature for feature in features)]
    )


def _hashed(metadata: Sequence[Column]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return array(*hashes).cast("array<bigint>")
