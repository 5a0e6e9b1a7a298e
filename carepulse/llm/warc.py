"""WARC archives compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the dictionary its records
are compressed with.  Pages with equal payloads are stored once; the others
become revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import ROW_KEY, read_corpus, with_row_key
from carepulse.session import new_output_dir

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame: readers pass over it, so it can end each row of a text file.
ROW_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_PAGES = 500
DICTIONARY_BYTES = 32 << 10
SAMPLE_CHARS = 16 << 10
FEED_BYTES = 32 << 10
RECORD_END = b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most DICTIONARY_PAGES pages, drawn by a hash; empty if they are too few."""
    drawn = (pages.filter("html != ''").select("page_id").distinct()
             .orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES))
    rows = (pages.select("page_id", F.substring("html", 1, SAMPLE_CHARS).alias("html")).join(F.broadcast(drawn), "page_id")
            .filter("html != ''").groupBy("page_id").agg(F.min("html").alias("html")).orderBy("page_id").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.html.encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(page_id, url, payload: bytes, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda key: f"<urn:x-page:{'' if key is None else key}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": name(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + RECORD_END


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every row of ``page_id``, ``url``, ``html`` as a record below ``folder``.

    Of equal payloads the row with the smallest id is the response, and one row
    only where ids repeat; null ids come last.  A null page is an empty payload.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = with_row_key(pages, "page_id", "url", "html", digest.alias("digest"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", *ROW_KEY)).alias("first")
    repeated = keyed.groupBy("digest").agg(F.count("*").alias("copies"), first).filter("copies > 1").drop("copies")
    is_first = (F.col("row_file") == F.col("first.row_file")) & (F.col("row_index") == F.col("first.row_index"))
    marked = keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.coalesce(~is_first, F.lit(False)).alias("revisit"), F.col("first.page_id").alias("refers_to"))
    dictionary = train_dictionary(pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        start = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256).to_pylist()
                records = [compressor.compress(record_bytes(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"],
                                                            r["revisit"], date)) for r in rows]
                yield pa.RecordBatch.from_pydict({"frame": pa.array(start + records, pa.binary())})
                start = []

    # The text writer copies the bytes of a row as they are and commits files as any Spark table.
    (marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", ROW_END).text(folder))


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive, each decoded from its own frame."""
    view, at = memoryview(data), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"archive ends inside a frame header at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_FRAMES:
            if at + 8 + size > len(view):
                raise ValueError(f"archive ends inside a skippable frame at byte {at}")
            if at == 0 and magic == DICTIONARY_FRAME:
                held = bytes(view[8:8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompress(held)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        frame, parts, start = decoder.decompressobj(), [], at
        while not frame.eof:
            fed = view[at:at + FEED_BYTES]
            if not len(fed):
                raise ValueError(f"archive ends inside the frame at byte {start}")
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``problem`` tells what is wrong with it, if anything."""
    head, _, rest = record.partition(RECORD_END)
    fields = _fields(head)
    length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else -1
    http_head, _, payload = rest[:max(length, 0)].partition(RECORD_END)
    http_length = _fields(http_head).get("content-length", "")
    number = lambda text: int(n) if (n := (text or "").removeprefix("<urn:x-page:").removesuffix(">")).lstrip("-").isdigit() else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    response = fields.get("warc-type") == "response"
    problem = None
    if not head.startswith(b"WARC/1."):
        problem = "no WARC version"
    elif missing := [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]:
        problem = f"no {missing[0]}"
    elif len(rest) != length + len(RECORD_END) or not rest.endswith(RECORD_END):
        problem = "wrong record length"
    elif response and str(len(payload)) != http_length:
        problem = "wrong payload length"
    elif response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        problem = "wrong payload digest"
    return {"page_id": number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(http_length) if http_length.isdigit() else None, "payload_digest": digest,
            "record_type": fields.get("warc-type"), "refers_to": number(fields.get("warc-refers-to")),
            "payload": payload if response else None, "problem": problem}


RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload", pa.binary()), ("problem", pa.string())])


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for every record of the archives in ``folder``.

    Lengths and digests are checked; a record that fails one has a ``problem``.
    A broken frame raises an error, since nothing after it can be found.
    ``payloads`` false leaves the payloads out once they are checked.
    """
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held = []
                for record in read_frames(content.as_buffer()):
                    held.append(parse_record(record))
                    if len(held) == 256:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    columns = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
               + "payload binary, " * payloads + "problem string")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(records, columns)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the whole page table, read the archives back and list their records."""
    folder = new_output_dir(spark, "warc")
    write_archives(read_corpus(spark, base, "pages"), folder)
    return (read_archives(spark, folder, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem"))
