"""Write web pages as WARC 1.1 records into seekable Zstandard bundles, and read them back.

Records are built and parsed with column expressions; ``bundles`` handles framing and storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substr,
    substring_index,
    when,
)

from starloom.llm.bundles import (
    BUNDLE_BYTES,
    FRAME_BYTES,
    read_index,
    read_records,
    write_bundles,
)
from starloom.llm.corpus import BROADCAST_ROWS, Corpus, read_table
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stored_step,
)

REVISIT_BYTES = 1000

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.zst`` files in ``folder``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id stores the
    payload, and its duplicates become revisit records. The index supports lookups by ``record_id``
    or ``page_id``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and line breaks
    and spaces in URLs are percent-encoded. Records larger than a frame are not split. Every row
    produces one record, even with a null or duplicate id; see ``corpus`` for how such ids and extra
    columns are handled. Empty input produces an empty index and no bundles.
    """
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    with scratch_scope():
        corpus = Corpus.of(pages, "page_id", "html", largest_wins=True)
        revisits = broadcast_if_small(_revisits(corpus, revisit_bytes), BROADCAST_ROWS)
        captures = corpus.rows.join(revisits, "row", "left").select(
            corpus.id,
            corpus.column("url"),
            corpus.text,
            _record_id(col("row"), f"{folder} {warc_date}").alias("record_id"),
            _record_id(col("original"), f"{folder} {warc_date}").alias("refers_to"),
        )
        records = captures.select(
            "record_id", "page_id", _record(warc_date).alias("record")
        )
        write_bundles(records, folder, ".warc.zst", frame_bytes, bundle_bytes)


def read_warc(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read an archive, optionally filtered to the ``record_id`` or ``page_id`` values in ``keys``.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``refers_to``
    (the original record, for revisits) and ``payload`` (for responses).
    """
    index = read_index(spark, folder)
    entries = index if keys is None else index.join(keys, keys.columns, "left_semi")
    headers = substring_index(col("record").cast("string"), _BLANK_LINE, 2)
    records = read_records(entries, folder).withColumn("heads", headers)

    def extract_header(name: str) -> Column:
        return nullif(regexp_extract("heads", f"\r\n{name}: ([^\r]*)", 1), lit(""))

    offset = octet_length("heads") + len(_BLANK_LINE)
    payload = substr("record", offset + 1, length("record") - offset - len(_BLANK_LINE))
    return records.select(
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("Page-ID")
        .cast(index.schema["page_id"].dataType)
        .alias("page_id"),
        extract_header("WARC-Target-URI").alias("url"),
        extract_header("WARC-Date").cast("timestamp").alias("captured_at"),
        extract_header("WARC-Refers-To").alias("refers_to"),
        when(extract_header("WARC-Type") == "response", payload).alias("payload"),
    )


@stored_step
def _revisits(corpus: Corpus, revisit_bytes: int) -> DataFrame:
    """Map each duplicate ``row`` to the ``original`` row that stores its payload."""
    eligible = corpus.texts.filter(octet_length("text") >= revisit_bytes)
    digests = materialize(
        eligible.select("row", sha2("text", 256).alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(
        F.max("row").alias("original"), count("*").alias("n")
    )
    originals = groups.filter("n > 1").drop("n")
    return (
        skew_join(digests, originals, "digest").filter("row <> original").drop("digest")
    )


def _record_id(row_key: Column, namespace: str) -> Column:
    """Build a name-based UUID, so a revisit can reference the original record without a lookup."""
    digest = md5(concat(lit(f"{namespace} "), row_key.cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _record(warc_date: str) -> Column:
    """Serialise a capture as a WARC record, omitting header fields with null values."""
    is_revisit = isnotnull("refers_to")
    blank_line = lit(_BLANK_LINE)
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), octet_length("text").cast("string"), blank_line
    )
    body = when(is_revisit, "").otherwise(col("text"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("text")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(warc_header, blank_line, http_header, body, blank_line)


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and resolve each revisit to its payload."""
    folder = create_scratch_folder(spark, "warc").uri
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder).select(
        "page_id",
        "record_type",
        coalesce("refers_to", "record_id").alias("response"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "payload_bytes", "payload_digest", "page_id AS original"
    )
    pages = records.select("page_id", "record_type", "response")
    return skew_join(pages, responses, "response", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest, max(page_id) OVER copies AS original,
           strlen(coalesce(html, '')) >= 1000
               AND row_number() OVER (copies ORDER BY page_id DESC NULLS LAST) > 1 AS revisit
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, original, NULL) AS refers_to
FROM payloads
"""
