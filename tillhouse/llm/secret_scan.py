"""Detect and redact credentials in text.

The `assign`, `access` and `hex` kinds are reported on a pattern match alone. Private keys and
signed tokens are reported only after they have been decoded and their structure validated.
"""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from tillhouse.llm import key_formats
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.workers import make_sliced_udf

PATTERN_ONLY_EVIDENCE = "pattern"

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, evidence: string, sha256: string>>"
FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int32",
        "end": "int32",
        "evidence": "string",
        "sha256": "string",
    }
)


@dataclass(frozen=True)
class Detector:
    """A detection rule. `confirm` returns the evidence for a `pattern` match, or None to reject it.

    `clue` is a prefilter regex, evaluated on a whole batch. Only texts that match it are searched.
    """

    kind: str
    clue: str
    pattern: str
    confirm: Callable[[re.Match], str | None] = lambda _: PATTERN_ONLY_EVIDENCE


DETECTORS = [
    Detector(
        "assign",
        "(?i)password|passwd|secret|token|api_?key",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: PATTERN_ONLY_EVIDENCE if len(match[2]) >= 12 else None,
    ),
    Detector("access", "AKIA", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16}", "[0-9a-f]{16,}"),
    Detector(
        "private_key",
        "-----BEGIN ",
        key_formats.PEM_BLOCK_PATTERN.pattern,
        lambda match: key_formats.detect_pem_key(match[0]),
    ),
    Detector(
        "private_key",
        "[A-Za-z0-9+/_-]{48}",
        "[A-Za-z0-9+/_-]{48,}={0,2}",
        lambda match: key_formats.detect_encoded_key(match[0].removeprefix("0x")),
    ),
    Detector(
        "signed_token",
        r"\.[\w-]{43}",
        r"(?<![\w-])(?=e[wy])[\w-]{14,}+\.[\w-]*+\.[\w-]{43,}",
        lambda match: key_formats.detect_jws_algorithm(match[0]),
    ),
]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add a `secrets` column to every row, regardless of its id. Does not shuffle.

    The column lists each finding's `kind`, `start`, `end`, `evidence` and the `sha256` of its text,
    sorted by start and then in `DETECTORS` order. Offsets are 0-based code point indices, and the
    end is exclusive. A detector's matches are leftmost and non-overlapping, but matches from
    different detectors may overlap. The evidence is the validated structure, or
    `PATTERN_ONLY_EVIDENCE`.

    Texts are scanned in full. Null or empty text has no findings.
    """
    scan_udf = make_sliced_udf(documents.sparkSession, find_secrets, FINDINGS_SCHEMA)
    return documents.withColumn("secrets", scan_udf(text_or_empty()))


def redact(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each span of `text` covered by findings with `mask`, merging overlapping findings."""

    def redact_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), secrets.to_pylist())
        return pa.array(
            [text and _mask_findings(text, findings, mask) for text, findings in rows],
            pa.string(),
        )

    redact_udf = make_sliced_udf(scanned_df.sparkSession, redact_batch, "string")
    return scanned_df.withColumn("text", redact_udf("text", "secrets"))


def build_exposure_report(scanned_df: DataFrame) -> DataFrame:
    """Return the occurrence count and lowest `doc_id` of each secret, identified by its digest."""
    return (
        scanned_df.select("doc_id", inline("secrets"))
        .groupBy("kind", "evidence", "sha256")
        .agg(count("*").alias("occurrences"), F.min("doc_id").alias("first_doc_id"))
    )


def find_secrets(texts: pa.Array) -> pa.Array:
    """Return the findings for each text in a batch."""
    findings = [[] for _ in range(len(texts))]
    for detector in DETECTORS:
        candidate_mask = pc.match_substring_regex(texts, detector.clue).to_numpy(
            zero_copy_only=False
        )
        for row_idx in np.flatnonzero(candidate_mask).tolist():
            for match in re.finditer(
                detector.pattern, texts[row_idx].as_py(), re.ASCII
            ):
                if evidence := detector.confirm(match):
                    digest = hashlib.sha256(match[0].encode()).hexdigest()
                    findings[row_idx].append(
                        (detector.kind, *match.span(), evidence, digest)
                    )
    return pa.array(
        [sorted(row, key=itemgetter(1)) for row in findings],
        pa.list_(FINDING_ARROW_TYPE),
    )


def _mask_findings(text: str, findings: list[dict], mask: str) -> str:
    unmasked_segments, end = [], 0
    for finding in findings:
        if finding["start"] >= end:
            unmasked_segments.append(text[end : finding["start"]])
        end = max(end, finding["end"])
    return mask.join([*unmasked_segments, text[end:]])
