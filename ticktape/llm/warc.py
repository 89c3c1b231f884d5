"""WARC archives: writing captures with duplicates as revisits, and assembling them again.

Every capture is three records: the request, the response (or the revisit of an earlier
one) and metadata. Request and metadata name the response's record in
``WARC-Concurrent-To``; reading joins the three on that identifier.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.tables import read_corpus, stored
from ticktape.workspace import new_run_dir

#: Records per archive file; readers hold one file in memory at a time.
RECORDS_PER_FILE = 3000
#: A header of revisits: the capture whose response they refer to.
CAPTURE_HEADER = "WARC-Refers-To-Capture"
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(capture: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{capture}')}>"


def _one_line(value: str | None) -> str:
    """A header value ends at a line break; breaks inside a URL become percent codes."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _record(kind: str, ident: str, headers: dict[str, str], block: str) -> str:
    head = {"WARC-Type": kind, "WARC-Record-ID": ident, "WARC-Date": DATE, **headers,
            "Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + block


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Write each row as one capture to archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes`` the one with the smallest id is
    the response; the others become revisits without a payload. A NULL payload counts as
    empty, a NULL url as no target. Ids must be distinct and not NULL.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("capture"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.sha1("html")))
    # copies are combined as (digest, id) before the shuffle; stored, their table lets Spark split a hot digest in the join
    first = stored(rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1 AND digest IS NOT NULL").select("digest", F.col("first").cast("string")), "first-captures")
    marked = (rows.join(first, "digest", "left")
              .withColumn("first", F.when(F.col("first") != F.col("capture"), F.col("first"))))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for capture, url, html, earlier in zip(*(batch[c].to_pylist() for c in ("capture", "url", "html", "first"))):
                payload, answer = html.encode(), record_id(capture, "response")
                target = {"WARC-Target-URI": _one_line(url)} if url is not None else {}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
                about = {**target, "Content-Type": "application/http;msgtype=response",
                         "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
                if earlier is None:
                    out.append(_record("response", answer, about, http + html))
                else:
                    about |= {"WARC-Refers-To": record_id(earlier, "response"), CAPTURE_HEADER: earlier,
                              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    out.append(_record("revisit", answer, about, http))
                beside = {**target, "WARC-Concurrent-To": answer}
                out.append(_record("request", record_id(capture, "request"),
                                   beside | {"Content-Type": "application/http;msgtype=request"}, "GET / HTTP/1.1\r\n\r\n"))
                out.append(_record("metadata", record_id(capture, "metadata"),
                                   beside | {"Content-Type": "application/warc-fields"}, f"capture: {capture}\r\n"))
            yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.string())})

    (marked.select("capture", "url", "html", "first").mapInArrow(compose, "value string")
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        yield head, content[end + 4:end + 4 + size]
        at = end + size + 8


RECORD = ("answer string, kind string, url string, digest string, refers_to string, first_capture string, payload_bytes bigint, "
          "payload binary, request string, capture string")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, one row each; ``answer`` is what a capture's records share."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        names = [f.split()[0] for f in RECORD.split(", ")]
        schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])
        for batch in batches:
            for content in batch["content"]:
                out = []
                for head, block in parse_archive(gzip.decompress(content.as_py())):
                    kind = head["WARC-Type"]
                    row = {"kind": kind, "answer": head.get("WARC-Concurrent-To", head["WARC-Record-ID"])}
                    if kind in ("response", "revisit"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        row |= {"url": head.get("WARC-Target-URI"),
                                "digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                "refers_to": head.get("WARC-Refers-To"), "first_capture": head.get(CAPTURE_HEADER),
                                "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                                "payload": payload if kind == "response" else None}
                    elif kind == "request":
                        row["request"] = block.decode()
                    else:
                        row["capture"] = block.decode().removeprefix("capture: ").rstrip("\r\n")
                    out.append(row)
                    if len(out) == 500:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                yield pa.RecordBatch.from_pylist(out, schema)

    return files.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture, answer, response, request``.

    ``response`` has kind, url, digest, refers_to, first_capture, payload_bytes and payload. A missing request
    or metadata record leaves its part NULL; a repeated response gives a repeated capture.
    """
    answers = (records.where(F.col("kind").isin("response", "revisit"))
               .select("answer", F.struct("kind", "url", "digest", "refers_to", "first_capture", "payload_bytes", "payload").alias("response")))
    beside = (records.where(F.col("kind").isin("request", "metadata"))
              .groupBy("answer").agg(F.max("request").alias("request"), F.max("capture").alias("capture")))
    return answers.join(beside, "answer", "left").select("capture", "answer", "response", "request")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and return what each capture says."""
    path = new_run_dir(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    return (assemble_captures(read_records(spark, path))
            .select(F.col("capture").cast("long").alias("page_id"), "response.payload_bytes",
                    F.col("response.digest").alias("payload_digest"), F.col("response.kind").alias("record_type"),
                    F.col("response.first_capture").cast("long").alias("refers_to")))
