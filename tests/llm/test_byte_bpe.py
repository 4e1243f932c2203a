"""Token ids against the tiktoken library, and exact round trips."""

import base64
import os
import random

import tiktoken

from gtrack.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "\n\n  x", "It's we'll THEY'RE don't", "  two  spaces\t\ttabs\r\n", "naïve Übergröße ñandú çà",
    "数字と漢字 混じり 文。", "a b c​d　", "1234 ½ ²x ٣٤", "😀😀👩‍👩‍👧 ok", "=" * 5000, "ab" * 900 + "=" * 7,
    "\x00\x01 <|endoftext|>", "漢字仮名" * 120, "x" * 255 + " " + "y" * 256 + " " + "é" * 200,
]


def library():
    with open(jobs.rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_decodes_to_the_text(spark, documents, prose, data_dir):
    texts = [*TEXTS, *[prose(i, 50 * i) for i in range(12)], TEXTS[6]]
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    texts += [r.text for r in table.select("text").collect()]
    encoded = byte_bpe.encode_documents(documents(list(enumerate(texts))), jobs.rank_file())
    got = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, jobs.rank_file()).collect()}
    codec = library()
    for i, text in enumerate(texts):
        assert got[i].ids == codec.encode_ordinary(text or ""), text
        assert bytes(got[i].decoded).decode() == (text or "")


def test_many_long_words_without_spaces(spark, documents):
    draw = random.Random(1)
    texts = [".".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(500)) for _ in range(8)]
    got = {r.doc_id: r.ids for r in byte_bpe.encode_documents(documents(list(enumerate(texts))), jobs.rank_file()).collect()}
    codec = library()
    assert [got[i] for i in range(8)] == [codec.encode_ordinary(text) for text in texts]


def test_heap_and_query_agree():
    with open(jobs.rank_file(), "rb") as file:
        codec = byte_bpe.Codec(file.read())
    words = [" crossing", "aaaaaaaaaaaa", " the", "Übergrößen", "abababababab", "''''''''", "x"]
    assert [byte_bpe.np.frombuffer(e, "int32").tolist() for e in codec.encode(words)] == [
        byte_bpe.merge_long(w.encode(), codec.ranks) for w in words
    ]


def test_empty_table_and_null_lists(spark, documents):
    assert byte_bpe.encode_documents(documents([]), jobs.rank_file()).count() == 0
    rows = spark.createDataFrame([("a", None), ("b", [])], "doc_id string, ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode_documents(rows, jobs.rank_file()).collect()] == [b"", b""]
