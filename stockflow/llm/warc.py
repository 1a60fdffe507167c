"""Web archives in Zstandard: one frame per record, with a shared dictionary.

A file begins with a skippable frame that holds the compression dictionary;
every record after it is a frame of its own, so that a reader can decode
records one at a time. Pages whose payload another page already has are kept as
``revisit`` records without the payload.

Spark writes and reads the files, so they can lie in any store that Spark
reaches. The text writer ends each row with a separator; the one used here is
an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import checkpoint_dir, cut_lineage

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that carries a dictionary
FRAME_MAGIC = 0xFD2FB528
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # skippable, length 0
CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EPOCH = "1970-01-01T00:00:00Z"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers(fields: list[tuple[str, object]]) -> bytes:
    return b"".join(f"{name}: {value}".encode() + CRLF for name, value in fields) + CRLF


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and drops the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http + (payload if refers_to is None else b"")
    target = " ".join((url or "").split())
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", EPOCH), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
              ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1" + CRLF + headers(fields) + block + CRLF + CRLF


def parse_headers(data: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in data.decode("utf-8").split("\r\n")[1:])}


def parse_record(data: bytes) -> dict:
    """The record's fields. Raises ValueError if its headers, lengths or digests don't agree."""
    head, _, rest = data.partition(CRLF * 2)
    if not head.startswith(b"WARC/1."):
        raise ValueError("a record does not begin with a WARC version")
    fields = parse_headers(head)
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != CRLF * 2:
        raise ValueError(f"{fields['warc-record-id']}: the block has {len(rest) - 4} bytes, its header says {length}")
    block = rest[:length]
    if fields["warc-block-digest"] != f"sha1:{base32_sha1(block)}":
        raise ValueError(f"{fields['warc-record-id']}: the block does not match its digest")
    http, _, payload = block.partition(CRLF * 2)
    size, kind = int(parse_headers(http)["content-length"]), fields["warc-type"]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    return {"page_id": number("warc-record-id"), "url": fields["warc-target-uri"], "record_type": kind, "payload_bytes": size,
            "payload_digest": digest, "refers_to": number("warc-refers-to"), "payload": payload if kind == "response" else None}


def frames(archive: bytes):
    """The decoded records of an archive, one at a time."""
    import zstandard

    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends inside a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC:
                held = bytes(view[8 : 8 + size])
                if held[:4] == FRAME_MAGIC.to_bytes(4, "little"):  # it may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
        elif magic == FRAME_MAGIC:
            reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
            parts, end = [], at
            while not reader.eof and end < len(view):
                parts.append(reader.decompress(view[end : end + 65_536]))
                end = min(end + 65_536, len(view))
            if not reader.eof:
                raise ValueError("the archive ends inside a record")
            at = end - len(reader.unused_data)
            yield b"".join(parts)
        else:
            raise ValueError(f"byte {at} begins no Zstandard frame")


def train_dictionary(pages: DataFrame, html_col: str = "html", sample: int = 500, size: int = 65_536) -> bytes:
    """Shared content for the compressor: a dictionary made of at most ``sample`` pages' first 8 KB."""
    import zstandard

    rows = pages.filter(F.octet_length(html_col) > 0).select(F.substring(html_col, 1, 8192).alias("html")).limit(sample).collect()
    texts = [r["html"].encode("utf-8", "replace") for r in rows]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:  # too few or too short pages to learn from: plain content serves as well
        return b"".join(texts)[:size] or b"<!DOCTYPE html><html>"


def payload() -> Column:
    return F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256)).alias("payload")


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, payload, refers_to) of pages whose payload an earlier page id has.

    Payloads are compared by SHA-256 and length. The first page of each payload
    comes from an aggregate; it is written before it meets the pages, so that a
    payload that a third of all pages share can be split over many tasks.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    keyed = pages.filter(size >= min_bytes).select("page_id", payload())
    first = cut_lineage(keyed.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                        .filter("n > 1").drop("n"))
    return keyed.join(first, "payload").filter("page_id > refers_to").select("page_id", "payload", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, min_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in ``folder``, one file per task.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes the one with the smallest id keeps it. Rows
    without an id can't be referred to and are refused.
    """
    revisits = cut_lineage(find_revisits(pages, min_revisit_bytes))
    # The payload is compared too, because a page id can stand in several rows.
    rows = pages.select("page_id", "url", "html", payload()).join(revisits, ["page_id", "payload"], "left")

    def encode(batches):
        import zstandard

        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor, first = zstandard.ZstdCompressor(level=3, dict_data=shared), True
        for batch in batches:
            for start in range(0, len(batch), 500):
                out = []
                for row in batch.slice(start, 500).to_pylist():
                    if row["page_id"] is None:
                        raise ValueError("a page has no page_id")
                    data = compressor.compress(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"]))
                    if first:  # the file's leading frame travels with its first record
                        data, first = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary + data, False
                    out.append(data)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    encoded = rows.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    encoded.write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the Zstandard archives in ``folder``: page_id, url,
    record_type, payload_bytes, payload_digest, refers_to and payload (null for
    revisits). A damaged archive stops the job with the reason. Each file is
    read by one task; files can be up to 2 GB.
    """
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
              "payload binary")
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def decode(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for data in frames(archive.as_py()):
                    rows.append(parse_record(data))
                    held += len(data)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("content")
    return files.mapInArrow(decode, schema)


def archive_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in a new folder and return the records read back.

    The folder defaults to a new one in the shared checkpoint folder. An empty
    table gives an empty result.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(pages, folder, train_dictionary(pages), min_revisit_bytes)
    return read_archives(spark, folder)
