"""BAM files to canonical alignment rows, one file split across many tasks.

BAM is a chain of BGZF blocks (independently deflated pieces of at most
64 KiB) holding a binary header and then length-prefixed records; records
cross block boundaries freely. The reader is a Python data source:

* planning cuts the compressed file into byte ranges of ``splitSize`` bytes,
  one input partition each, from the file size alone;
* a task owns the records that *start* in a block whose compressed offset
  lies in its range. It finds the first block at or after its range start,
  searches its whole range for the first record boundary, a place from which
  several consecutive records parse consistently, and decodes records until
  one starts in a block at or past its range end. It reads on past the end as
  far as the last record, or the check of a boundary, needs.

So every record is produced exactly once whatever the split size. Each task
checks that the next one starts at the record where it stopped, and fails
rather than lose one. Rows are yielded as Arrow record batches.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gtrack import schemas as S

BGZF_MAGIC = b"\x1f\x8b\x08\x04"
# Sequence letters for the 4-bit base codes, in code order (SAM specification).
BASES = "=ACMGRSVTWYHKDBN"
# CIGAR operation letters for op codes 0..8, in code order (SAM specification).
CIGAR_OPS = "MIDNSHP=X"
_REF_CONSUMING = {0, 2, 3, 7, 8}
DEFAULT_SPLIT = 32 * 1024 * 1024
# Splits that each core gets where files are small, and the size below which starting a task costs more than its work.
_SPLITS_A_CORE = 4
_SMALLEST_SPLIT = 64 * 1024
_LETTERS = bytes.maketrans(b"0123456789abcdef", BASES.encode())
_PHRED33 = bytes(min(255, q + 33) for q in range(256))


def _block_at(data: bytes, at: int):
    """``(total_size, payload)`` of the BGZF block starting at ``at``, or None if none starts there."""
    if data[at:at + 4] != BGZF_MAGIC or len(data) < at + 18:
        return None
    xlen = struct.unpack_from("<H", data, at + 10)[0]
    extra = data[at + 12:at + 12 + xlen]
    bsize = None
    i = 0
    while i + 4 <= len(extra):
        si1, si2, slen = extra[i], extra[i + 1], struct.unpack_from("<H", extra, i + 2)[0]
        if si1 == 66 and si2 == 67 and slen == 2:
            bsize = struct.unpack_from("<H", extra, i + 4)[0]
        i += 4 + slen
    if bsize is None:
        return None
    total = bsize + 1
    if len(data) < at + total:
        return None
    cdata = data[at + 12 + xlen:at + total - 8]
    try:
        payload = zlib.decompress(cdata, -15)
    except zlib.error:
        return None
    crc, isize = struct.unpack_from("<II", data, at + total - 8)
    if isize != len(payload) or zlib.crc32(payload) & 0xFFFFFFFF != crc:
        return None
    return total, payload


class _BlockReader:
    """Sequential BGZF blocks of one file from a compressed offset, read in chunks."""

    def __init__(self, fh, offset: int, chunk: int = 1 << 20):
        self.fh, self.offset, self.chunk = fh, offset, chunk
        self.buf, self.buf_at = b"", offset

    def _ensure(self, n: int) -> None:
        have = self.buf_at + len(self.buf) - self.offset
        if have < n:
            self.fh.seek(self.buf_at + len(self.buf))
            more = self.fh.read(max(self.chunk, n - have))
            self.buf = self.buf[self.offset - self.buf_at:] + more
            self.buf_at = self.offset

    def next_block(self):
        """``(compressed offset, payload)`` of the next block, or None at end of file."""
        self._ensure(18)
        rel = self.offset - self.buf_at
        if len(self.buf) - rel < 18:
            return None
        xlen = struct.unpack_from("<H", self.buf, rel + 10)[0]
        self._ensure(12 + xlen + 8)
        rel = self.offset - self.buf_at
        header_end = rel + 12 + xlen
        bsize = None
        i = rel + 12
        while i + 4 <= header_end:
            slen = struct.unpack_from("<H", self.buf, i + 2)[0]
            if self.buf[i] == 66 and self.buf[i + 1] == 67 and slen == 2:
                bsize = struct.unpack_from("<H", self.buf, i + 4)[0]
            i += 4 + slen
        if bsize is None:
            raise ValueError(f"corrupt BGZF block at offset {self.offset}")
        self._ensure(bsize + 1)
        rel = self.offset - self.buf_at
        got = _block_at(self.buf, rel)
        if got is None:
            raise ValueError(f"corrupt BGZF block at offset {self.offset}")
        total, payload = got
        at = self.offset
        self.offset += total
        return at, payload


def find_block(fh, start: int, file_size: int, window: int = 1 << 18) -> int | None:
    """Compressed offset of the first valid BGZF block at or after ``start``."""
    pos = start
    while pos < file_size:
        fh.seek(pos)
        data = fh.read(window + 65536)
        i = data.find(BGZF_MAGIC)
        while 0 <= i < window:
            if _block_at(data, i) is not None:
                return pos + i
            i = data.find(BGZF_MAGIC, i + 1)
        pos += window
    return None


@dataclass
class Header:
    names: list[str]
    lengths: list[int]
    first_record: tuple[int, int]  # (block offset, offset inside the decompressed block)


def read_header(fh) -> Header:
    """Reference names and lengths, and the virtual offset of the first record."""
    reader = _BlockReader(fh, 0)
    data = b""
    starts = []  # (block offset, position of that block's first byte in data)
    need = 8
    pos = 0
    stage = 0
    n_ref = l_text = 0
    names, lengths = [], []
    while True:
        while len(data) < pos + need:
            block = reader.next_block()
            if block is None:
                raise ValueError("BAM header is truncated")
            starts.append((block[0], len(data)))
            data += block[1]
        if stage == 0:
            if data[:4] != b"BAM\x01":
                raise ValueError("not a BAM file")
            l_text = struct.unpack_from("<i", data, 4)[0]
            pos, need, stage = 8, l_text + 4, 1
        elif stage == 1:
            n_ref = struct.unpack_from("<i", data, pos + l_text)[0]
            pos, need, stage = pos + l_text + 4, 4, 2
            if n_ref == 0:
                break
        else:
            l_name = struct.unpack_from("<i", data, pos)[0]
            if len(data) < pos + 4 + l_name + 4:
                need = 4 + l_name + 4
                continue
            names.append(data[pos + 4:pos + 4 + l_name - 1].decode())
            lengths.append(struct.unpack_from("<i", data, pos + 4 + l_name)[0])
            pos += 4 + l_name + 4
            need = 4
            if len(names) == n_ref:
                break
    block_at, block_pos = [s for s in starts if s[1] <= pos][-1]
    if pos - block_pos == len(data) - block_pos and reader.offset:
        # The header ends exactly at a block end: records begin in the next block.
        return Header(names, lengths, (reader.offset, 0))
    return Header(names, lengths, (block_at, pos - block_pos))


class _Unpacked:
    """Decompressed data of one file from a block on, loaded as far as it is asked for."""

    def __init__(self, reader: _BlockReader):
        self.reader, self.data, self.exhausted = reader, bytearray(), False
        self.blocks, self.places = [], []  # compressed offset of each block, and where its bytes start in data

    def holds(self, size: int) -> bool:
        """Load blocks until ``data`` has ``size`` bytes; False if the file ends before."""
        while len(self.data) < size and not self.exhausted:
            block = self.reader.next_block()
            if block is None:
                self.exhausted = True
            elif block[1]:
                self.blocks.append(block[0])
                self.places.append(len(self.data))
                self.data += block[1]
        return len(self.data) >= size

    def owner(self, at: int) -> int:
        """Compressed offset of the block that byte ``at`` lies in."""
        return self.blocks[bisect_right(self.places, at) - 1]

    def place(self, at: int) -> tuple[int, int]:
        """Compressed offset of the block that byte ``at`` lies in, and its place there."""
        block = bisect_right(self.places, at) - 1
        return self.blocks[block], at - self.places[block]

    def drop(self, upto: int) -> int:
        """Forget the blocks before the one that ``upto`` lies in; returns how many bytes went."""
        block = bisect_right(self.places, upto) - 1
        cut = self.places[block]
        del self.data[:cut], self.blocks[:block]
        self.places = [place - cut for place in self.places[block:]]
        return cut


def _record_size(unpacked: _Unpacked, at: int, lengths: list[int]) -> int | None:
    """Size of a record whose structure fits at ``at``, or None. Its values may be unusual: names with spaces, places past the end."""
    if not unpacked.holds(at + 36):
        return None
    block_size, ref_id, pos, l_name, _mapq, _bin, n_cigar, _flag, l_seq, next_ref, next_pos = struct.unpack_from(
        "<iiiBBHHHiii", unpacked.data, at
    )
    if not (-1 <= ref_id < len(lengths)) or not (-1 <= next_ref < len(lengths)) or l_name < 1 or l_seq < 0:
        return None
    if pos < -1 or next_pos < -1:
        return None
    if 32 + l_name + 4 * n_cigar + (l_seq + 1) // 2 + l_seq > block_size:
        return None
    ops_at = at + 36 + l_name
    if not unpacked.holds(ops_at + 4 * n_cigar):
        return None
    name = unpacked.data[at + 36:ops_at]
    if name.find(0) != l_name - 1:
        return None
    if any(op & 15 >= len(CIGAR_OPS) for op in struct.unpack_from(f"<{n_cigar}I", unpacked.data, ops_at)):
        return None
    return block_size + 4


def first_record(unpacked: _Unpacked, end: int, lengths: list[int], checks: int = 4) -> int | None:
    """First place, in a block before compressed offset ``end``, from which ``checks`` records parse or the file ends."""
    at = 0
    while unpacked.holds(at + 1) and unpacked.owner(at) < end:
        cur = at
        for _ in range(checks):
            size = _record_size(unpacked, cur, lengths)
            if size is None or not unpacked.holds(cur + size):
                break
            cur += size
            if not unpacked.holds(cur + 1):
                return at
        else:
            return at
        at += 1
    return None


def _open_range(fh, start: int, end: int, size: int, header: Header) -> tuple[_Unpacked, int] | None:
    """Data from compressed offset ``start`` on, and where in it the first record of the range starts; None without one."""
    first_block, skip = header.first_record
    if first_block < start:
        first_block, skip = find_block(fh, start, size), None
    if first_block is None or first_block >= end:
        return None
    unpacked = _Unpacked(_BlockReader(fh, first_block))
    at = first_record(unpacked, end, header.lengths) if skip is None else skip
    return None if at is None else (unpacked, at)


def _tag_value(data: bytes, i: int, typ: str):
    """(value or None, next offset) of one typed tag value."""
    fixed = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}
    if typ in fixed:
        return None, i + fixed[typ]
    if typ in "ZH":
        end = data.index(0, i)
        return data[i:end].decode(), end + 1
    if typ == "B":
        sub = chr(data[i])
        count = struct.unpack_from("<i", data, i + 1)[0]
        values = struct.unpack_from(f"<{count}I", data, i + 5) if sub == "I" else None
        return values, i + 5 + count * fixed[sub]
    raise ValueError(f"unknown tag type {typ!r}")


def decode_record(data: bytes, at: int, names: list[str], lengths: list[int]) -> tuple:
    """One canonical alignment row from the record at ``at``."""
    (block_size, ref_id, pos, l_name, mapq, _bin, n_cigar, flag, l_seq, next_ref, next_pos,
     tlen) = struct.unpack_from("<iiiBBHHHiiii", data, at)
    end_at = at + 4 + block_size
    i = at + 36
    read_name = data[i:i + l_name - 1].decode("utf-8", "replace")
    i += l_name
    ops = struct.unpack_from(f"<{n_cigar}I", data, i)
    i += 4 * n_cigar
    packed = data[i:i + (l_seq + 1) // 2]
    i += (l_seq + 1) // 2
    quals = data[i:i + l_seq]
    i += l_seq
    read_group = None
    while i + 3 <= end_at:
        tag, typ = data[i:i + 2].decode(), chr(data[i + 2])
        value, i = _tag_value(data, i + 3, typ)
        if tag == "RG" and typ == "Z":
            read_group = value
        elif tag == "CG" and value and n_cigar == 2 and ops[0] == l_seq << 4 | CIGAR_OPS.index("S"):
            ops = value  # more operations than the record's own field can count
    contig = names[ref_id] if ref_id >= 0 else None
    start = pos if pos >= 0 and contig is not None else None
    cigar = "".join(f"{op >> 4}{CIGAR_OPS[op & 15]}" for op in ops) if n_cigar else None
    span = sum(op >> 4 for op in ops if (op & 15) in _REF_CONSUMING)
    end = start + span if start is not None and cigar is not None else None
    seq = packed.hex().encode().translate(_LETTERS)[:l_seq].decode() if l_seq else None
    qual = None if not l_seq or quals[0] == 0xFF else quals.translate(_PHRED33).decode("latin-1")
    return (
        read_name, flag, contig, start, end, None if mapq == 255 else mapq, cigar,
        names[next_ref] if next_ref >= 0 else None, next_pos if next_pos >= 0 else None, tlen,
        seq, qual, read_group, lengths[ref_id] if ref_id >= 0 else None,
    )


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int


def _filesystem(path: str):
    """``(filesystem, path inside it, scheme and authority prefix)`` for a local path or storage URI.

    Uses Arrow's filesystems, so the same reader opens local files, HDFS and
    object stores with random-access reads.
    """
    import pyarrow.fs as pafs

    uri = path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    fs, inner = pafs.FileSystem.from_uri(uri)
    prefix = uri[: len(uri) - len(inner)] if uri.endswith(inner) else ""
    if isinstance(fs, pafs.LocalFileSystem):
        prefix = ""
    return fs, inner, prefix


def _open(path: str):
    """``(random-access file, size)`` of ``path``."""
    fs, inner, _ = _filesystem(path)
    return fs.open_input_file(inner), fs.get_file_info(inner).size


class BamReader(DataSourceReader):
    def __init__(self, schema, options):
        self.paths = [p for p in options["paths"].split("\n") if p]
        self.split = int(options.get("splitSize", DEFAULT_SPLIT))
        self.batch_rows = int(options.get("batchRows", 4096))

    def partitions(self):
        parts = []
        for path in self.paths:
            fh, size = _open(path)
            fh.close()
            for start in range(0, size, self.split):
                parts.append(ByteRange(path, start, min(size, start + self.split)))
        return parts

    def read(self, partition: ByteRange):
        import pyarrow as pa

        def batch(rows):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_schema)]
            return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

        arrow_schema = pa.schema(
            [
                ("read_name", pa.string()), ("flag", pa.int32()), ("contig", pa.string()), ("start", pa.int64()),
                ("end", pa.int64()), ("mapq", pa.int32()), ("cigar", pa.string()), ("mate_contig", pa.string()),
                ("mate_start", pa.int64()), ("insert_size", pa.int64()), ("sequence", pa.string()),
                ("qual", pa.string()), ("read_group", pa.string()), ("contig_length", pa.int64()),
            ]
        )
        fh, size = _open(partition.path)
        with fh:
            header = read_header(fh)
            opened = _open_range(fh, partition.start, partition.end, size, header)
            if opened is None:
                return
            unpacked, cursor = opened
            rows = []
            while unpacked.holds(cursor + 1) and unpacked.owner(cursor) < partition.end:
                whole = unpacked.holds(cursor + 4)
                block_size = struct.unpack_from("<i", unpacked.data, cursor)[0] if whole else 0
                if not whole or not unpacked.holds(cursor + 4 + block_size):
                    raise ValueError(f"truncated BAM record in {partition.path}")
                rows.append(decode_record(unpacked.data, cursor, header.names, header.lengths))
                cursor += 4 + block_size
                if len(rows) >= self.batch_rows:
                    yield batch(rows)
                    rows = []
                if cursor > 1 << 20 and unpacked.holds(cursor + 1):
                    cursor -= unpacked.drop(cursor)
            if rows:
                yield batch(rows)
            if unpacked.holds(cursor + 1):
                stopped = unpacked.place(cursor)
                # The task whose range the next record lies in must find that record first, or some would be lost or read twice.
                start = stopped[0] // self.split * self.split
                following = _open_range(fh, start, min(size, start + self.split), size, header)
                if following is None or following[0].place(following[1]) != stopped:
                    raise ValueError(f"no clear record border in {partition.path} after compressed offset {start}; read it with a larger splitSize")


class BamDataSource(DataSource):
    """``spark.read.format("bam").option("splitSize", n).load(paths)``: canonical alignment rows."""

    @classmethod
    def name(cls):
        return "bam"

    def schema(self):
        return S.ALIGNMENTS

    def reader(self, schema: T.StructType):
        return BamReader(schema, self.options)


def _even_split(spark: SparkSession, files: list[str]) -> int:
    """A split size that gives every core a few tasks, so that their number doesn't grow with small files."""
    total = 0
    for path in files:
        fs, inner, _ = _filesystem(path)
        total += fs.get_file_info(inner).size
    share = total // (_SPLITS_A_CORE * spark.sparkContext.defaultParallelism) + 1
    return min(DEFAULT_SPLIT, max(_SMALLEST_SPLIT, share))


def read_bam(spark: SparkSession, path: str | list[str], split_size: int | None = None) -> DataFrame:
    """Canonical alignment rows of one or more BAM files (paths or folders of ``.bam`` files, any filesystem).

    Without a ``split_size`` in bytes, the files are divided evenly among the cores.
    """
    import pyarrow.fs as pafs

    paths = [path] if isinstance(path, str) else list(path)
    files = []
    for p in paths:
        fs, inner, prefix = _filesystem(p)
        if fs.get_file_info(inner).type == pafs.FileType.Directory:
            found = fs.get_file_info(pafs.FileSelector(inner, recursive=True))
            files.extend(sorted(prefix + f.path for f in found
                                if f.type == pafs.FileType.File and f.path.lower().endswith(".bam")))
        else:
            files.append(p)
    spark.dataSource.register(BamDataSource)
    return (
        spark.read.format("bam").option("paths", "\n".join(files)).option("splitSize", str(split_size or _even_split(spark, files))).load()
    )
