"""WARC files: writing captures, reading records back and putting segmented ones together again."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from triadic.llm.common import free_name
from triadic.session import fresh_work_dir, shuffle_width, stored

FILE_BYTES = 256_000_000
# A longer record is cut into segments, so that readers never hold more of it at once.
SEGMENT_BYTES = 1_000_000
# No segment is shorter than this, unless it is the record's last.
LEAST_SEGMENT = 1024
# Record content handed to Spark at a time.
BATCH_BYTES = 16_000_000
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(captures: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``captures`` with ``original``: id and address of the capture whose payload a row repeats, null for originals.

    ``captures`` has ``capture_id`` (long), ``uri``, ``payload_digest`` and
    ``payload_bytes``.  Of equal payloads of at least ``min_bytes`` the one of
    largest id is the original, and so are repetitions of its row.  A capture
    without an id is an original only if no equal one has an id.  Every row
    stays one row.  Only ids and digests are compared; the captures themselves
    then look up whether they are a repetition.
    """
    name, key = free_name(captures, "original"), F.struct("capture_id", "payload_digest")
    large = captures.where(F.col("payload_bytes") >= min_bytes).select(key.alias("key"), "capture_id", "payload_digest", "uri")
    originals = stored(large.groupBy("payload_digest").agg(F.max(F.struct("capture_id", "uri")).alias("original"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"), "archive-originals")
    repeats = large.join(originals, "payload_digest").where(~F.col("capture_id").eqNullSafe(F.col("original.capture_id"))).groupBy("key").agg(
        F.first("original").alias("original")).select(F.struct("key", "original").alias(free_name(captures, "repeat")))
    repeat = F.col(repeats.columns[0])
    return captures.join(repeats.hint("shuffle_hash"), key == repeat["key"], "left").select(
        *[captures[f"`{c}`"] for c in captures.columns], repeat["original"].alias(name))


class ArchiveWriter:
    """Writes records one after the other, starting a new file when one is full.

    A record that is longer than a segment, or does not fit into the rest of a
    file, is written as a chain of segments.
    """

    def __init__(self, stem: str, file_bytes: int, segment_bytes: int = SEGMENT_BYTES) -> None:
        self.stem, self.file_bytes, self.segment_bytes = stem, file_bytes, segment_bytes
        self.where, path = fs.FileSystem.from_uri(stem)
        self.where.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.files: list[str] = []
        self.out, self.room = None, 0

    def _open(self) -> None:
        self.close()
        self.files.append(f"{self.stem}-{len(self.files):05d}.warc.gz")
        self.out, self.room = self.where.open_output_stream(fs.FileSystem.from_uri(self.files[-1])[1], compression=None), self.file_bytes

    def _put(self, fields: dict[str, object], block: bytes) -> None:
        head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
        record = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
        self.out.write(gzip.compress(record, 1, mtime=0))
        self.room -= len(block)

    def write(self, record_id: str, fields: dict[str, object], block: bytes) -> None:
        at, number, first = 0, 1, f"<{record_id}>"
        while at < len(block) or number == 1:
            if self.room < min(LEAST_SEGMENT, len(block) - at) or self.out is None:
                self._open()
            part = block[at:at + min(self.room, self.segment_bytes)]
            at += len(part)
            if len(part) == len(block):
                self._put({"WARC-Record-ID": first, **fields}, part)
                return
            own = {"WARC-Record-ID": first, **fields} if number == 1 else {
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{number}')}>",
                "WARC-Type": "continuation", "WARC-Date": fields.get("WARC-Date"),
                "WARC-Target-URI": fields.get("WARC-Target-URI"), "WARC-Segment-Origin-ID": first}
            total = len(block) if at == len(block) else None
            self._put(own | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part)
            number += 1

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def write_archives(captures: DataFrame, date: str, file_bytes: int = FILE_BYTES, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Writes one record per capture and returns the files, one row each (``file``).

    ``captures`` has ``capture_id, uri, message`` (the HTTP response as
    received), ``payload_digest`` and ``original``, see ``mark_revisits``.  Rows
    with an original become revisit records without content, which name its
    address, date and digest.  Record ids are unique and end with the capture's
    id, if it has one, so repeated rows are records of their own.

    Every task writes files under names of its own and reports them when it is
    done, so files of failed attempts are never read.
    """
    folder = fresh_work_dir(captures.sparkSession, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, n = uuid.uuid4().hex, 0
        out = ArchiveWriter(f"{folder}/part-{TaskContext.get().partitionId():06d}-{run}", file_bytes, segment_bytes)
        for rows in batches:
            for row in rows.itertuples(index=False):
                fields = {"WARC-Type": "revisit" if row.revisits else "response", "WARC-Date": date, "WARC-Target-URI": one_line(row.uri),
                          "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{row.payload_digest}"}
                if row.revisits:
                    fields |= {"WARC-Refers-To-Target-URI": one_line(row.original_uri), "WARC-Refers-To-Date": date, "WARC-Profile": REVISIT_PROFILE}
                out.write(f"urn:capture:{run}-{n}:{row.capture_id or ''}", fields, b"" if row.revisits else row.message)
                n += 1
        out.close()
        yield pd.DataFrame({"file": out.files}, dtype="object")

    # Ids travel as text: a number column with nulls would reach pandas as floating point.
    revisits = F.col("original").isNotNull()
    needed = captures.select(F.col("capture_id").cast("string").alias("capture_id"), "uri", "payload_digest", revisits.alias("revisits"),
                             F.col("original.uri").alias("original_uri"), F.when(~revisits, F.col("message")).alias("message"))
    return stored(needed.mapInPandas(write, "file string"), "archive-files")


def one_line(uri: str | None) -> str | None:
    """An address as it can stand in a header field."""
    return None if uri is None else "".join(uri.split())


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and content of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


RECORD_FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number", "total_length": "warc-segment-total-length", "payload_digest": "warc-payload-digest",
}


def read_records(files: DataFrame) -> DataFrame:
    """Every record of the files: the columns of ``RECORD_FIELDS`` and its ``content``.

    ``segment`` and ``total_length`` are null in records that are not segmented.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for uri in (uri for files in batches for uri in files["file"]):
            where, path = fs.FileSystem.from_uri(uri)
            rows, size = [], 0
            with where.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, content in parse_records(stream):
                    rows.append([fields.get(f, "").strip("<>") or None for f in RECORD_FIELDS.values()] + [content])
                    size += len(content)
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=[*RECORD_FIELDS, "content"])
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=[*RECORD_FIELDS, "content"])

    schema = ", ".join(f"{name} string" for name in RECORD_FIELDS) + ", content binary"
    return files.repartition(shuffle_width(files.sparkSession), "file").mapInPandas(read, schema).withColumns(
        {"segment": F.col("segment").cast("int"), "total_length": F.col("total_length").cast("long")})


def decode_chunks(body: bytes) -> bytes | None:
    """The content of a chunked HTTP body; None if its framing is broken or ends early."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        at = end + 2
        if size < 0 or size and body[at + size:at + size + 2] != b"\r\n":
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[at:at + size])
        at += size + 2


def chunked_response(payload: bytes, size: int = 4096) -> bytes:
    """An HTTP response that sends ``payload`` in chunks of ``size`` bytes."""
    chunks = (payload[i:i + size] for i in range(0, len(payload), size))
    return RESPONSE_HEAD + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


@F.pandas_udf(BinaryType())
def chunked_responses(payloads: pd.Series) -> pd.Series:
    """``chunked_response`` of a binary column without nulls."""
    return payloads.map(chunked_response)


def http_payload(message: bytes) -> bytes | None:
    """The payload of an HTTP response, its transfer framing removed."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not found:
        return None
    chunked = any(name.strip().lower() == b"transfer-encoding" and b"chunked" in value.lower()
                  for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:]))
    return decode_chunks(body) if chunked else body


def assemble_responses(records: DataFrame) -> DataFrame:
    """``(record_id, record_type, payload_digest, payload)``, one row per response or revisit.

    Segments are grouped by the record they continue and joined in order of
    their numbers.  ``payload`` is null for revisits, and for responses that
    lack a segment, differ from the stated total length or have broken framing.
    Records in one piece need no grouping and are not shuffled.
    """
    columns = ["record_id", "record_type", "payload_digest"]
    whole = records.where("segment IS NULL AND record_type IN ('response', 'revisit')").select(*columns, "content")
    pieces = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns[1:]],
        F.max("total_length").alias("total"), F.max("segment").alias("last"),
        F.sort_array(F.collect_set(F.struct("segment", "content"))).alias("parts"))

    def joined(parts: pd.Series) -> pd.Series:
        return parts.map(b"".join)

    joined.__annotations__ = {"parts": pd.Series, "return": pd.Series}
    content = F.pandas_udf(joined, BinaryType())(F.col("parts.content"))
    segmented = pieces.where("record_type = 'response'").select(
        *columns, "total", (F.size("parts") == F.col("last")).alias("complete"), content.alias("content")).select(
        *columns, F.when(F.col("complete") & (F.octet_length("content") == F.col("total")), F.col("content")).alias("content"))

    def payloads(contents: pd.Series) -> pd.Series:
        return contents.map(lambda c: None if c is None else http_payload(c))

    payloads.__annotations__ = {"contents": pd.Series, "return": pd.Series}
    return whole.unionByName(segmented).select(
        *columns, F.pandas_udf(payloads, BinaryType())(F.when(F.col("record_type") == "response", F.col("content"))).alias("payload"))


def describe_payloads(responses: DataFrame) -> DataFrame:
    """``(capture_id, record_type, refers_to, payload_bytes, payload_digest)``, one row per record.

    Revisits show the payload that they refer to: that of the response with
    the digest they state.  ``refers_to`` is that response's capture id.
    """
    capture = F.regexp_extract("record_id", r"^urn:capture:[^:]*:(-?\d+)$", 1)
    own = stored(responses.select(
        F.when(capture != "", capture).cast("long").alias("capture_id"), "record_type", F.col("payload_digest").alias("stated"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")), "archive-payloads")
    found, repeated = own.where("record_type = 'response'"), own.where("record_type = 'revisit'").select("capture_id", "record_type", "stated")
    originals = found.groupBy("stated").agg(F.max(F.struct("capture_id", "payload_bytes", "payload_digest")).alias("original"))
    revisits = repeated.join(originals, "stated", "left").select(
        "capture_id", "record_type", F.col("original.capture_id").alias("refers_to"), "original.payload_bytes", "original.payload_digest")
    return revisits.unionByName(found.select("capture_id", "record_type", F.lit(None).cast("long").alias("refers_to"), "payload_bytes", "payload_digest"))
