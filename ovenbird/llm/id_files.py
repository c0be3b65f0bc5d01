"""Binary files of token ids with Elias-Fano document boundaries.

A file holds the ids of many documents end to end, then two Elias-Fano lists:
the documents' ids and the boundaries between them.  Such a list keeps each
number's low bits as they are and its high bits as gaps in a bit string, about
two bits and the low ones for a number.  Every 256th set bit has its place
stored, so any boundary is found by reading a few words, without a table of
64-bit offsets.

Layout, all numbers little-endian: ids; document ids; boundaries; a footer of
eight 64-bit numbers (documents, ids, bytes an id, documents without an id,
smallest document id, where document ids and boundaries begin, and MAGIC).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.llm.common import open_folder, stored, text_slices, work_path
from ovenbird.llm.tokens import encoder

MAGIC = int.from_bytes(b"IDSEFANO", "little")
SAMPLE = 256
FOOTER = 64
# Ids and documents read at once.
READ_IDS, READ_DOCUMENTS = 2_000_000, 4096

WRITTEN = "file string, n_documents long, n_ids long"
READ = "doc_id long, start long, n_tokens long, ids binary"


class EliasFano:
    """A non-decreasing list of numbers from 0 on, in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(places[-1]) + 1 if n else 0) + 7 & ~7, np.uint8)
        bits[places] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = (values[:, None] >> shifts & np.uint64(1)).astype(np.uint8)
        return cls(n, low_bits, np.packbits(low, bitorder="little"),
                   np.packbits(bits, bitorder="little"), places[::SAMPLE].astype("<u8"))

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<u8")
        return b"".join(a.tobytes() for a in (head, self.samples, self.low, self.high))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, n_low, n_high = (int(v) for v in np.frombuffer(data, "<u8", 4))
        n_samples = -(-count // SAMPLE)
        at = 32 + 8 * n_samples
        return cls(count, low_bits, np.frombuffer(data, np.uint8, n_low, at),
                   np.frombuffer(data, np.uint8, n_high, at + n_low),
                   np.frombuffer(data, "<u8", n_samples, 32))

    def select(self, i: int) -> int:
        """The ``i``-th number: from the nearest stored place, count set bits."""
        at = int(self.samples[i // SAMPLE])
        wanted, byte = i % SAMPLE, at // 8
        wanted += int(np.bitwise_count(self.high[byte] & np.uint8((1 << at % 8) - 1)))
        while True:
            chunk = np.cumsum(np.bitwise_count(self.high[byte:byte + 64]), dtype=np.int64)
            if chunk[-1] > wanted:
                break
            wanted -= int(chunk[-1])
            byte += 64
        inside = int(np.searchsorted(chunk, wanted, side="right"))
        wanted -= int(chunk[inside - 1]) if inside else 0
        bits = np.flatnonzero(np.unpackbits(self.high[byte + inside:byte + inside + 1], bitorder="little"))
        high = (byte + inside) * 8 + int(bits[wanted]) - i
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def between(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` to ``last - 1``, read from the nearest stored
        place before them to the next one after."""
        if last <= first:
            return np.zeros(0, np.int64)
        begin, after = int(self.samples[first // SAMPLE]), -(-last // SAMPLE)
        end = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else len(self.high)
        places = np.flatnonzero(np.unpackbits(self.high[begin // 8:end], bitorder="little")) + begin // 8 * 8
        places = places[places >= begin][first % SAMPLE:][:last - first]
        high = (places - np.arange(first, last)) << self.low_bits
        bit = first * self.low_bits
        low = np.unpackbits(self.low[bit // 8:-(-last * self.low_bits // 8)], bitorder="little")
        low = low[bit % 8:][:(last - first) * self.low_bits].reshape(last - first, self.low_bits)
        return high | (low * (1 << np.arange(self.low_bits))).sum(axis=1, dtype=np.int64)


class IdFile:
    """One file, read by ranges: the footer and lists first, ids on demand."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.source = files.open_input_file(path)
        size = self.source.size()
        footer = np.frombuffer(self.source.read_at(FOOTER, size - FOOTER), "<i8")
        if int(footer[-1]) != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        self.count, self.n_ids, self.width, self.without_id, self.base, keys, ends = map(int, footer[:-1])
        self.keys = EliasFano.from_bytes(self.source.read_at(ends - keys, keys))
        self.ends = EliasFano.from_bytes(self.source.read_at(size - FOOTER - ends, ends))

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """Ids of some documents; those without one come first."""
        known = self.keys.between(max(0, first - self.without_id), max(0, last - self.without_id)) + self.base
        return [None] * (last - first - len(known)) + known.tolist()

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self.source.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document alone."""
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_id_files(documents: DataFrame, tokenizer: str, end_id: int) -> tuple[str, DataFrame]:
    """Write all documents in ascending order of their ids; return the folder
    and one row per file: ``file, n_documents, n_ids``.

    A task writes under a name of its own and renames the whole file, so a
    repeated task leaves one complete file.  A null text is empty; documents
    without an id come first.
    """
    folder = work_path(documents.sparkSession, "ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, to_ids = TaskContext.get(), encoder(tokenizer)
        width = 2 if max(to_ids.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        files, path = open_folder(folder)
        name = f"ids-{task.partitionId():06d}"
        keys, counts, without_id = [], [], 0
        draft = f"{path}/.{name}-{task.taskAttemptId()}"
        with files.open_output_stream(draft) as out:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    flat, n = to_ids.encode(part.column("text"))
                    out.write(np.insert(flat, np.cumsum(n), end_id).astype(f"<u{width}").tobytes())
                    doc_ids = part.column("doc_id")
                    without_id += doc_ids.null_count
                    keys.append(np.asarray(doc_ids.drop_null(), np.int64))
                    counts.append(n + 1)
            key, ends = np.concatenate([np.zeros(0, np.int64), *keys]), np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))
            base = int(key[0]) if len(key) else 0
            total = int(ends[-1]) if len(ends) else 0
            lists = EliasFano.of(key - base).to_bytes(), EliasFano.of(ends).to_bytes()
            for data in lists:
                out.write(data)
            at = total * width
            out.write(np.array([len(ends), total, width, without_id, base, at, at + len(lists[0]), MAGIC], "<i8").tobytes())
        files.move(draft, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "n_documents": [len(ends)], "n_ids": [total]})

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return folder, stored(ordered.mapInArrow(write, WRITTEN), "id-files")


def read_id_files(folder: str, written: DataFrame) -> DataFrame:
    """Every document as its file holds it: ``doc_id, start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit numbers).  The files are numbered in document order; summing their
    sizes takes one row per file."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for name, first in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist()):
                file = IdFile(files, f"{path}/{name}")
                row = 0
                while row < file.count:
                    begin = file.ends.select(row - 1) if row else 0
                    ends = file.ends.between(row, min(file.count, row + READ_DOCUMENTS))
                    n = max(1, int(np.searchsorted(ends, begin + READ_IDS, side="right")))
                    ids = file.ids(begin, int(ends[n - 1])).astype("<u4")
                    cuts = np.concatenate([[begin], ends[:n]]) - begin
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.doc_ids(row, row + n), pa.int64()),
                        pa.array(cuts[:-1] + begin + first),
                        pa.array(np.diff(cuts)),
                        pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])
                    row += n

    return placed.repartition(max(1, written.count())).mapInArrow(read, READ)
