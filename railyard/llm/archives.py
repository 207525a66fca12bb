"""WARC archives in seekable Zstandard files.

Records are grouped into frames that can be decompressed alone. A skippable frame
at the end of the file lists their sizes (the seekable format), so any Zstandard
tool can read an archive from the start, and a record can be read by itself from its
frame and its offset there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from datetime import datetime, timezone
from uuid import UUID

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.steps import join_side, stored

INDEX = "page_id long, file string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NO_ID = 1 << 64


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{UUID(int=_NO_ID if page_id is None else page_id % _NO_ID)}>"


def _page_id(record_id: str | None) -> int | None:
    if not record_id:
        return None
    number = UUID(record_id[10:-1]).int
    return None if number == _NO_ID else number - _NO_ID if number >= _NO_ID // 2 else number


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if the page repeats another's."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes):
    """The records in a decompressed frame, as tuples in the order of RECORD."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        block = data[head + 4:head + 4 + int(fields["Content-Length"])]
        at = head + 4 + len(block) + 4
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        first = fields["WARC-Type"] == "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if first else fields["WARC-Payload-Digest"][5:]
        yield (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
               _page_id(fields.get("WARC-Refers-To")), size, digest, payload if first else None)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame, from the compressed and plain size of each frame before it."""
    table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(table)) + table


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """Start, compressed and plain size of each frame of an open archive."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    file.seek(file.size() - 9 - 8 * count)
    frames, start = [], 0
    for packed, plain in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, packed, plain))
        start += packed
    return frames


def _write(folder: str, date: str, frame_size: int):
    def run(batches):
        from zstandard import ZstdCompressor

        # A name of its own for each attempt: only what a finished task has listed is ever read.
        task = TaskContext.get()
        path = f"{folder}/records-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        system, local = _open(path)
        out, frames, start = None, [], 0
        records, held = [], 0

        def flush():
            nonlocal out, start, records, held
            if out is None:
                system.create_dir(local.rsplit("/", 1)[0], recursive=True)
                out = system.open_output_stream(local, compression=None)
            packed = ZstdCompressor(3).compress(b"".join(r for _, r in records))
            out.write(packed)
            rows, at = [], 0
            for page_id, record in records:
                rows.append((page_id, path, start, len(packed), at, len(record)))
                at += len(record)
            frames.append((len(packed), held))
            start, records, held = start + len(packed), [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))],
                                              names=[c.split()[0] for c in INDEX.split(", ")])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns)):
                payload = (html.as_py() or "").encode()
                record = format_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                records.append((page_id.as_py(), record))
                held += len(record)
                if held >= frame_size:
                    yield flush()
        if records:
            yield flush()
        if out is not None:
            out.write(seek_table(frames))
            out.close()
    return run


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, frame_size: int = 1 << 20) -> DataFrame:
    """Write a record for each row of pages (`page_id`, `url`, `html`) below `folder`, a new folder all executors reach.

    Of pages with equal payloads of at least `revisit_from` bytes, the one with the
    smallest page_id keeps the payload and the others refer to it. Null html is an empty
    payload. Rows without a page_id, and rows that share the smallest one, keep theirs.
    Returns the index: where each record lies, also stored in `folder`/index. Other
    columns are ignored; an empty table gives no file.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.octet_length(payload).alias("size"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    digests = digests.where((F.col("size") >= revisit_from) & F.col("page_id").isNotNull()).drop("size")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = stored(digests.join(shared, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = (pages.withColumn("digest", F.unhex(F.sha1(payload.cast("binary")))).join(join_side(revisits), ["page_id", "digest"], "left")
            .select("page_id", "url", "html", "refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_write(folder, date, frame_size), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives below `folder`: the columns of RECORD, `payload` null for revisits."""
    def run(batches):
        from zstandard import ZstdDecompressor

        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = _open(path)
                with system.open_input_file(local) as file:
                    for start, packed, plain in read_seek_table(file):
                        file.seek(start)
                        rows = list(parse_records(ZstdDecompressor().decompress(file.read(packed), max_output_size=plain)))
                        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                         names=[c.split()[0] for c in RECORD.split(", ")])

    # A given number of partitions is kept, however short the list of files is.
    files = spark.read.parquet(f"{folder}/index").select("file").distinct()
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInArrow(run, RECORD)


def read_record(entry) -> tuple:
    """One record, from its row of the index, reading its frame only."""
    from zstandard import ZstdDecompressor

    system, local = _open(entry.file)
    with system.open_input_file(local) as file:
        file.seek(entry.frame_start)
        frame = ZstdDecompressor().decompressobj().decompress(file.read(entry.frame_bytes))
    return next(parse_records(frame[entry.record_start:entry.record_start + entry.record_bytes]))
