"""Byte-level BPE encoding and decoding with a public rank file.

Each partition splits its texts into words by the vocabulary's pattern. An
in-memory DuckDB encodes the words that are new to it with a recursive query: one row per token and position joins the merge table, and every step
contracts the leftmost pair of lowest rank in each word until none is left.
Decoding joins token ids to their bytes and puts them together with an ordered
aggregation.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from contextlib import closing
from heapq import heapify, heappop, heappush
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: The vocabulary's split pattern. White space is Unicode's, as ``\s`` has four control characters more here.
_SPACE = r"\p{White_Space}"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+"
)
#: Steps times tokens that one recursive query may hold, as it keeps every step; and tokens or bytes handled at once.
_QUERY_ROWS = 1_000_000
_CHUNK = 150_000
_TEXT_CHUNK = 1_000_000
#: Encoded words a partition keeps, and the bytes beyond which a word is merged with a heap:
#: the query takes one step for each contraction, which long runs of one kind of character would square.
_KEPT_WORDS = 400_000
_LONG_WORD = 256

_ENCODE = """
with recursive step as (
  select word, pos, token, 1 as round from start
  union all
  select word, pos, case when pos = pick then (best >> 32)::int else token end, round + 1
  from (
    select s.word, s.pos, s.token, s.round, best, best & 4294967295 as pick,
           case when lag(s.word) over () = s.word then lag(s.pos) over () end as before
    from step s join (
      select word, min((merged::bigint << 32) | pos) as best
      from (select word, pos, token, case when lead(word) over () = word then lead(token) over () end as follow from step)
      join merges on left_token = token and right_token = follow
      group by word
    ) using (word)
  )
  where before is distinct from pick
)
select word, token
from step join (select word, max(round) as round from step group by word) using (word, round)
order by word, pos
"""
_DECODE = """
select doc, from_hex(string_agg(piece, '' order by pos)) as decoded
from tokens join pieces using (token) group by doc
"""


class Codec:
    """One partition's vocabulary: its merge table in DuckDB, and the words it has encoded lately.

    Spark keeps Python workers for later tasks of any kind, so a partition
    closes its codec rather than leave the memory taken.
    """

    def __init__(self, rank_file: bytes, merges: bool = True):
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines()) if piece}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        if merges:
            pairs = np.array([
                (self.ranks[piece[:i]], self.ranks[piece[i:]], rank) for piece, rank in self.ranks.items()
                for i in range(1, len(piece)) if piece[:i] in self.ranks and piece[i:] in self.ranks
            ], np.int32).reshape(-1, 3)
            self._table("merges", left_token=pairs[:, 0].copy(), right_token=pairs[:, 1].copy(), merged=pairs[:, 2].copy())
        self._table("pieces", token=pa.array(self.pieces, pa.int32()), piece=[p.hex() for p in self.pieces.values()])

    def close(self) -> None:
        self.known.clear()
        self.db.close()

    def _table(self, name: str, **columns) -> None:
        self.db.register("source", pa.table(columns))
        self.db.execute(f"create table {name} as select * from source")
        self.db.unregister("source")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _encode_new(self, words: list[str]) -> None:
        raw = [word.encode() for word in words]
        lengths = np.array([len(r) for r in raw])
        ends = np.cumsum(lengths)
        found = self._query(
            _ENCODE, "start", word=np.repeat(np.arange(len(raw), dtype=np.int32), lengths),
            pos=np.arange(ends[-1]) - np.repeat(ends - lengths, lengths), token=self.bytes[np.frombuffer(b"".join(raw), np.uint8)],
        )
        tokens = found["token"].to_numpy().astype(np.int32)
        cuts = np.searchsorted(found["word"].to_numpy(), np.arange(len(raw) + 1))
        for i, (word, piece) in enumerate(zip(words, raw)):
            ids = tokens[cuts[i]:cuts[i + 1]]
            # The query counts on DuckDB to keep the order of rows; were it lost, the pieces would not fit together.
            if b"".join([self.pieces[t] for t in ids.tolist()]) != piece:
                raise RuntimeError(f"encoding {word!r} lost the order of its tokens")
            self.known[word] = ids.tobytes()

    def encode(self, words: Iterable[str]) -> list[bytes]:
        """Token ids of every word, as packed 32-bit integers."""
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        short = []
        for word in new:
            if len(word) * 4 > _LONG_WORD and len(raw := word.encode()) > _LONG_WORD:
                self.known[word] = np.array(merge_long(raw, self.ranks), np.int32).tobytes()
            else:
                short.append(word)
        # A word takes at most one step for each of its bytes.
        part = np.cumsum([len(word.encode()) ** 2 for word in short]) // _QUERY_ROWS
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
        for start, end in zip(cuts, cuts[1:]):
            self._encode_new(short[start:end])
        return [self.known[word] for word in words]

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of every text, as packed 32-bit integers."""
        split = [SPLIT.findall(text or "") for text in texts]
        self.encode(dict.fromkeys(chain.from_iterable(split)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, tokens: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Bytes of each document, from all documents' ids in a row and the number each has."""
        decoded = [b""] * len(lengths)
        ends = np.cumsum(lengths)
        found = self._query(
            _DECODE, "tokens", doc=np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            pos=np.arange(len(tokens)) - np.repeat(ends - lengths, lengths), token=tokens,
        )
        for doc, text in zip(found["doc"].to_pylist(), found["decoded"].to_pylist()):
            decoded[doc] = text
        return decoded


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same contraction with a heap of pairs, in n log n steps."""
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [(ranks[word[a:a + 2]], a, a + 1, a + 2) for a in range(n - 1) if word[a:a + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, a, b, c = heappop(pairs)
        if after[a] != b or after[b] != c:
            continue
        after[a], after[b] = c, -1
        if c < n:
            before[c] = a
        for left in (a, before[a]):
            middle = after[left] if left >= 0 else n
            if middle < n and (rank := ranks.get(word[left:after[middle]])) is not None:
                heappush(pairs, (rank, left, middle, after[middle]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


def _rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _chunks(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to at most ``most``, or of one larger row."""
    start, held = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if at > start and held + size > most:
            yield start, at
            start, held = at, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids``: token ids of every row's whole ``text``, without special tokens.

    Null and empty texts have an empty list. Repeated rows are encoded alike.
    """
    ranks = _rank_file(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(ranks)) as codec:
            for batch in batches:
                sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
                for start, end in _chunks(sizes, _TEXT_CHUNK):
                    part = batch.slice(start, end - start)
                    encoded = codec.encode_texts(part.column("text").to_pylist())
                    offsets = np.cumsum([0, *[len(ids) // 4 for ids in encoded]])
                    ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)], ["doc_id", "ids"]
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that each row's ``ids`` stand for; none for a null or empty list."""
    ranks = _rank_file(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(ranks, merges=False)) as codec:
            for batch in batches:
                held = pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False)
                for start, end in _chunks(held, _CHUNK):
                    part = batch.slice(start, end - start)
                    lists = part.column("ids").fill_null([])
                    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                    decoded = codec.decode(lists.flatten().to_numpy(), lengths)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("ids"), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
                    )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")
