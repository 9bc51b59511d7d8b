"""Read and write envelope files, each of which stores the raw bodies of many valid responses.

A file is a sequence of JSON records, each terminated by the ASCII record separator. Valid JSON
cannot contain that character, so bodies can keep their line breaks. Each record has the form
`{"origin": {...}, "envelope": <body>}`. Files are written with gzip; uncompressed files can also
be read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from tillhouse.functions.json_values import HIGH_LIMIT_PARSER_OPTIONS, to_json_string
from tillhouse.sources.files import Files
from tillhouse.tables import FEED_PAYLOADS

RECORD_SEPARATOR = "\x1e"
ORIGIN_PREFIX = '{"origin":'
BODY_PREFIX = ',"envelope":'

# Gzip files are not splittable, so write a large run as multiple files to parallelize reads.
ENVELOPES_PER_FILE = 2000

ORIGIN_COLUMNS = {
    "payload_id": "bigint",
    "entity": "string",
    "run_id": "string",
    "page_no": "bigint",
    "tries": "bigint",
    "fetched_at": "timestamp",
    "element_types": "array<string>",
    "record_ids": "array<bigint>",
}
ORIGIN_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in ORIGIN_COLUMNS.items())}>"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_envelopes(payloads_df: DataFrame, path: str) -> None:
    """Write the `ORIGIN_COLUMNS` and `body` of valid payloads, partitioned by `run_id`."""
    origin_json = to_json(struct(*ORIGIN_COLUMNS), JSON_OPTIONS)
    record_json = concat(
        lit(ORIGIN_PREFIX), origin_json, lit(BODY_PREFIX), "body", lit("}")
    )
    writer = payloads_df.select("run_id", record_json).write.option(
        "maxRecordsPerFile", ENVELOPES_PER_FILE
    )
    writer.partitionBy("run_id").text(
        path, compression="gzip", lineSep=RECORD_SEPARATOR
    )


def read_bodies(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per stored payload, with its origin metadata and unmodified body."""
    record_json = col("value")
    origin_json = substring_index(record_json, BODY_PREFIX, 1)
    body_start = length(origin_json) + len(BODY_PREFIX) + 1
    parsed_df = spark.read.text(list(paths), lineSep=RECORD_SEPARATOR).select(
        from_json(
            concat(origin_json, lit("}")), f"origin {ORIGIN_TYPE}", JSON_OPTIONS
        ).alias("_"),
        substring(record_json, body_start, length(record_json) - body_start).alias(
            "body"
        ),
    )
    return parsed_df.select("_.origin.*", "body")


def read_elements(spark: SparkSession, paths: Sequence[str], entity: str) -> DataFrame:
    """Explode each envelope's `entity` array into one row per element; fail if it is missing.

    Each row has the origin metadata, `record_no` (1-based), `content` (the element's raw JSON,
    byte for byte; null for a null element) and `record_id` (its `id`, if it can be parsed).
    """
    schema = f"origin {ORIGIN_TYPE}, envelope struct<`{entity}`: array<string>>"
    reader = spark.read.schema(schema).options(
        lineSep=RECORD_SEPARATOR, **JSON_OPTIONS, **HIGH_LIMIT_PARSER_OPTIONS
    )
    error_message = concat(
        lit(f"no {entity} array in an envelope of "), "_metadata.file_path"
    )
    raw_elements = coalesce(col("envelope")[entity], raise_error(error_message))
    array_cols = ["element_types", "record_ids"]
    zipped = arrays_zip(
        raw_elements.alias("text"), *(col("origin")[c].alias(c) for c in array_cols)
    )
    origin_cols = [name for name in ORIGIN_COLUMNS if name not in array_cols]
    elements_df = reader.json(list(paths)).select(
        *(f"origin.{name}" for name in origin_cols),
        posexplode(zipped).alias("place", "element"),
    )

    # The JSON reader returns raw text for non-string elements but unquotes strings, so re-encode them.
    text = col("element.text")
    element_type = col("element.element_types")
    return elements_df.select(
        *origin_cols,
        expr("place + 1 AS record_no"),
        when(element_type == "string", to_json_string(text))
        .otherwise(text)
        .alias("content"),
        col("element.record_ids").alias("record_id"),
    )


def read_response_files(
    spark: SparkSession, path: str, entity: str, run_id: str
) -> DataFrame:
    """Read plain files containing one response body each as `FEED_PAYLOADS` rows.

    The page number is the last number in the file name, or 0 if there is none. The fetch time is
    the file's modification time. Returns an empty DataFrame if the directory does not exist.
    """
    if not Files(spark, path).exists(path):
        return FEED_PAYLOADS.empty(spark)
    page_no = regexp_extract("_metadata.file_name", r"(\d+)\D*\z", 1).try_cast("bigint")
    payloads_df = spark.read.text(path, wholetext=True).select(
        xxhash64(lit(entity), lit(run_id), "_metadata.file_path").alias("payload_id"),
        lit(entity).alias("entity"),
        lit(run_id).alias("run_id"),
        coalesce(page_no, lit(0)).alias("page_no"),
        lit(1).alias("attempt"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )
    return FEED_PAYLOADS.conform(payloads_df)
