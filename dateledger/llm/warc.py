"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table at
the end of each file gives the frames' sizes, and an index maps every record to
its file, frame and offset in the frame, so one record costs one frame.  A
payload that occurs more than once is stored once; the other records revisit it.

Files are written through ``pyarrow.fs`` into a folder that all executors share.
A task that runs again writes new files; the index names only those of the
attempt that counted.

Defined results: a null payload counts as empty, a null URL as an empty one.
Records with a null id are written; they refer to, or are referred to by, nothing.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateledger.llm.common import runs, save_table
from dateledger.streaming.runtime import new_run_dir

FRAME_BYTES = 1 << 18
FILE_BYTES = 1 << 26
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, file string, frame int, offset int, length int"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, response: int | None) -> bytes:
    """One WARC record: the response itself, or a revisit of page ``response`` without the payload."""
    revisit = response is not None and response != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: {name(response)}"] if revisit else []), f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:] if ": " in x), rest


def parse(data: bytes) -> dict:
    """The fields of ``RECORD`` and the payload (null for a revisit) of one WARC record.

    Length and digest of a response are those of the payload itself, whatever its headers say.
    """
    warc, block = _headers(data)
    http, payload = _headers(block[:int(warc["Content-Length"])])
    number = lambda key: int(n) if (n := warc.get(key, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = warc["WARC-Type"] == "revisit"
    size, digest = (int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")) if revisit else (
        len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": warc["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


class BundleWriter:
    """Writes records into one seekable file."""

    def __init__(self, folder: str):
        self.file = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        fs, path = FileSystem.from_uri(self.file)
        fs.create_dir(path.rpartition("/")[0])
        self.out = fs.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open = bytearray()
        self.written = 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        """Place of the record: file, frame, offset, length."""
        place = self.file, len(self.frames), len(self.open), len(data)
        self.open += data
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
            self.out.write(packed)
            self.written += len(packed)
            self.frames.append((len(packed), len(self.open)))
            self.open = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


def read_frame(uri: str, frame: int) -> bytes:
    """One frame of a bundle, found through the seek table at its end."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as f:
        size = f.size()
        f.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table at the end of {uri}")
        f.seek(size - 9 - 8 * count)
        packed = [n for n, _ in struct.iter_unpack("<II", f.read(8 * count))]
        f.seek(sum(packed[:frame]))
        return zstandard.ZstdDecompressor().decompress(f.read(packed[frame]))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per page (``page_id, url, html``) and return the index of the records.

    Of the pages with an equal payload of ``min_bytes`` or more, the one with
    the largest id holds it; the others revisit that page.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    holders = save_table(rows.filter(F.length("payload") >= min_bytes).groupBy("digest")
                         .agg(F.max("page_id").alias("response")), "payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for b in batches:
            places = []
            for page_id, url, data, digest, response in zip(*(c.to_pylist() for c in b.columns)):
                if bundle is None or bundle.written >= FILE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                response = None if page_id is None else response
                places.append((page_id, *bundle.add(record(page_id, url, data, digest, response))))
            names = ["page_id", "file", "frame", "offset", "length"]
            types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*places)) or [()] * 5, types)], names)
        if bundle:
            bundle.close()

    placed = rows.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", "response")
    return save_table(placed.mapInArrow(write, INDEX), "record-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, read back from their archives, without the payloads.

    A revisit has the length and digest of the response it refers to, or null if
    that page has no response with the payload that the revisit names.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for group in runs(batches, ["file", "frame"]):
            data = read_frame(group["file"][0].as_py(), group["frame"][0].as_py())
            found = [parse(data[o:o + n]) for o, n in zip(group["offset"].to_pylist(), group["length"].to_pylist())]
            yield pa.RecordBatch.from_pylist([{k: r[k] for k in schema.names} for r in found], schema)

    found = save_table(index.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
                       .mapInArrow(read, RECORD), "records")
    revisits = found.filter("record_type = 'revisit'")
    held = save_table(
        found.filter("record_type = 'response'").join(revisits.select(F.col("refers_to").alias("page_id")), "page_id", "semi")
        .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"),
                F.col("payload_digest").alias("digest")).distinct(), "revisited")
    same = (revisits["refers_to"] == held["refers_to"]) & (revisits["payload_digest"] == held["digest"])
    return found.filter("record_type = 'response'").union(
        revisits.join(held, same, "left").select(
            "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
            revisits["refers_to"]))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in a new shared folder and read every record back."""
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_records(write_archives(pages, folder))
