"""Web pages in ZIP-packaged WARC archives, written and read by ranges.

An archive is a ZIP file whose members are stored, not compressed again:
``archive/pages.warc.gz`` holds one gzip member per WARC record, and
``indexes/index.jsonl`` says where each record lies.  The reader parses the
ZIP's central directory (the ZIP64 one for large files), finds the members'
places in the file, and reads the records it wants straight from there.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import open_folder, stored, work_path

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Neighbouring records are fetched together up to this many bytes.
RANGE_BYTES = 4_000_000

READ = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, html string")


# ------------------------------------------------------------------- records

def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped record; a revisit keeps the HTTP header and no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """A record's page, with the payload checked against its digest."""
    head, rest = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    warc = _fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
    return (_page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], int(_fields(http)["Content-Length"]), digest,
            warc["WARC-Type"], _page(warc.get("WARC-Refers-To")),
            payload.decode() if warc["WARC-Type"] == "response" else None)


# ------------------------------------------------------------------ archives

class Archive:
    """Stored members of a ZIP file, read by ranges."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.source = files.open_input_file(path)
        size = self.source.size()
        tail_at = max(0, size - 65_557 - 20)  # the longest comment, and the ZIP64 locator
        tail = self.source.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError(f"{path} has no central directory")
        length, at = struct.unpack_from("<II", tail, end + 12)
        if tail[max(0, end - 20):end][:4] == b"PK\6\7":
            wide = self.source.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
            length, at = struct.unpack_from("<QQ", wide, 40)
        self.members = dict(self._directory(self.source.read_at(length, at)))

    @staticmethod
    def _directory(data: bytes) -> Iterator[tuple[str, tuple[int, int]]]:
        """Name, place of the local header and size of every stored member."""
        at = 0
        while data[at:at + 4] == b"PK\1\2":
            method, = struct.unpack_from("<H", data, at + 10)
            packed, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", data, at + 20)
            header, = struct.unpack_from("<I", data, at + 42)
            name = data[at + 46:at + 46 + n_name].decode()
            extra, at = at + 46 + n_name, at + 46 + n_name + n_extra + n_comment
            stop = extra + n_extra
            while extra < stop:
                kind, n = struct.unpack_from("<HH", data, extra)
                if kind == 1:  # ZIP64: only the numbers that did not fit, in this order
                    wide = iter(struct.unpack_from(f"<{n // 8}Q", data, extra + 4))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                extra += 4 + n
            if method == zipfile.ZIP_STORED:
                yield name, (header, size)

    def place(self, name: str) -> tuple[int, int]:
        """Where a member's bytes begin in the file, and their number."""
        header, size = self.members[name]
        n_name, n_extra = struct.unpack("<HH", self.source.read_at(4, header + 26))
        return header + 30 + n_name + n_extra, size

    def records(self) -> Iterator[tuple]:
        """Every page of the archive, by ranges that the index names."""
        at, size = self.place(INDEX)
        first, _ = self.place(RECORDS)
        entries = [json.loads(line) for line in self.source.read_at(size, at).splitlines()]
        k = 0
        while k < len(entries):
            begin, last = entries[k]["offset"], k + 1
            while last < len(entries) and entries[last]["offset"] + entries[last]["length"] - begin <= RANGE_BYTES:
                last += 1
            end = entries[last - 1]["offset"] + entries[last - 1]["length"]
            data = self.source.read_at(end - begin, first + begin)
            for e in entries[k:last]:
                yield parse_record(data[e["offset"] - begin:e["offset"] - begin + e["length"]])
            k = last


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of ``min_bytes`` or
    more, the smallest ``page_id`` is kept and the others point to it.  Pages
    without an id never point anywhere."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha2("html", 256))
    groups = keyed.where(F.octet_length("html") >= min_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("kept"), F.max("page_id").alias("last")).where(F.col("kept") < F.col("last"))
    # Stored, so that the join can split a payload that very many pages share.
    groups = stored(groups.select("digest", "kept"), "payloads")
    return keyed.join(groups, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("kept"), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, date: str, min_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write a WARC record for every page; return the folder and one row
    (``file, records``) per archive.  A null ``html`` is an empty payload.

    A task writes under a name of its own and renames the whole archive, so a
    repeated task leaves one complete file.
    """
    folder = work_path(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, path = open_folder(folder)
        name = f"pages-{task.partitionId():06d}.wacz"
        draft = f"{path}/.{name}-{task.taskAttemptId()}"
        index, offset = [], 0
        with files.open_output_stream(draft) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for row in batch.to_pylist():
                        data = warc_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                        member.write(data)
                        index.append(json.dumps({"page": row["page_id"], "offset": offset, "length": len(data)}))
                        offset += len(data)
            archive.writestr(INDEX, "\n".join(index))
        files.move(draft, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(index)]})

    return folder, stored(mark_revisits(pages, min_bytes).mapInArrow(write, "file string, records long"), "archive-list")


def read_archives(folder: str, written: DataFrame) -> DataFrame:
    """Every record of the archives; ``html`` is null for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        names = [f.split(" ")[0] for f in READ.split(", ")]
        kinds = [pa.string() if "string" in f else pa.int64() for f in READ.split(", ")]
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, size = [], 0
                for row in Archive(files, f"{path}/{file}").records():
                    rows.append(row)
                    size += row[2]
                    if size > RANGE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return written.repartition(max(1, written.count())).select("file").mapInArrow(read, READ)
