"""Duplicate marks and variant calls against plain loops over the same rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from gtrack import schemas as S
from gtrack.operators.calling import call_variants
from gtrack.operators.duplicates import mark_duplicates

NAMES = S.column_names(S.ALIGNMENTS)
CIGARS = ["10M", "2S8M", "8M2S", "3H2S6M2S1H", "4M2D6M", "3M2I5M", "2=1X7M", "5M100N5M", "1S3M1I2M1D3M", "9M"]
REFERENCE = {"c1": "".join(random.Random(1).choices("ACGTacgtN", k=2500)), "c2": "ACGT" * 20}


def make_rows(seed, n=900):
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        cigar = draw.choice(CIGARS)
        items = [(int(k), op) for k, op in re.findall(r"(\d+)(\D)", cigar)]
        contig = draw.choice(["c1", "c1", "c2", None])
        start = draw.choice([1020, 1022, 1023, 5, 7])
        missing = draw.random() < 0.03
        row = dict.fromkeys(NAMES)
        row.update(
            read_name=draw.choice([None] + [f"r{i}" for i in range(200)]), contig=contig, start=start, cigar=draw.choice([cigar, cigar, cigar, None]),
            flag=sum(bit for bit in (4, 16, 256, 512, 1024, 2048) if draw.random() < (0.5 if bit == 16 else 0.08)),
            end=start + sum(k for k, op in items if op in "MDN=X"), mapq=draw.choice([None, 19, 20, 60, 60]),
            sequence="".join(draw.choices("ACGTacgtN", k=10)), qual=draw.choice([None, "5" * 10, "I/0I4I5IAI", "5" * 9]),
            sample=draw.choice([None, "", "s"]),
        )
        rows.append(row)
    return rows + rows[:150] + [{**row, "flag": row["flag"] ^ 1024} for row in rows[:60]]


def table(spark, rows):
    schema = T.StructType(S.ALIGNMENTS.fields + [T.StructField("sample", T.StringType())])
    return spark.createDataFrame([tuple(row[name] for name in (*NAMES, "sample")) for row in rows], schema)


def plain_marks(rows):
    templates = defaultdict(list)
    for row in rows:
        if row["read_name"] is not None:
            templates[row["sample"], row["read_name"]].append(row)
    ends, score = {}, {}
    for key, some in templates.items():
        used = [r for r in some if not r["flag"] & (4 | 256 | 2048) and None not in (r["contig"], r["start"], r["end"], r["cigar"])]
        ends[key] = frozenset(
            (r["contig"], r["flag"] & 16, r["end"] + sum(map(int, re.findall(r"\d+", re.search(r"(\d+[SH])*$", r["cigar"])[0]))) if r["flag"] & 16
             else r["start"] - sum(map(int, re.findall(r"\d+", re.match(r"(\d+[SH])*", r["cigar"])[0])))) for r in used
        )
        distinct = {tuple({**r, "flag": r["flag"] & ~1024}.items()): r["qual"] or "" for r in used}
        score[key] = sum(ord(c) - 33 for qual in distinct.values() for c in qual if ord(c) - 33 >= 15)
    groups = defaultdict(list)
    for (sample, name), places in ends.items():
        if places:
            groups[sample, places].append((-score[sample, name], name))
    several = {(sample, end) for (sample, places) in groups if len(places) > 1 for end in places}
    marked = set()
    for (sample, places), some in groups.items():
        shared = len(places) == 1 and (sample, *places) in several
        marked |= {(sample, name) for _, name in (sorted(some) if shared else sorted(some)[1:])}
    return [{**r, "flag": r["flag"] & ~1024 | 1024 * ((r["sample"], r["read_name"]) in marked)} for r in rows], marked


def test_marks_equal_plain_loops(spark):
    rows = make_rows(3)
    expected, marked = plain_marks(rows)
    assert len(marked) > 40
    found = mark_duplicates(table(spark, rows))
    assert found.columns == NAMES
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[n] for n in NAMES) for r in expected)


def plain_calls(rows):
    counts = defaultdict(Counter)
    for row in {tuple(r.items()): r for r in rows}.values():
        if row["flag"] & (4 | 256 | 512 | 1024 | 2048) or (row["mapq"] or 0) < 20 or None in (row["contig"], row["start"], row["cigar"], row["qual"]):
            continue
        items = [(int(k), op) for k, op in re.findall(r"(\d+)(\D)", row["cigar"])]
        if not len(row["sequence"]) == len(row["qual"]) == sum(k for k, op in items if op in "MIS=X"):
            continue
        at, i = row["start"], 0
        for k, op in items:
            for j in range(k if op in "M=X" else 0):
                if ord(row["qual"][i + j]) - 33 >= 20 and row["sequence"][i + j].upper() in "ACGT":
                    counts[row["sample"], row["contig"], at + j][row["sequence"][i + j].upper()] += 1
            at += k * (op in "MDN=X")
            i += k * (op in "MIS=X")
    for (sample, contig, at), bases in counts.items():
        ref, depth = REFERENCE[contig][at:at + 1].upper(), sum(bases.values())
        for base, n in bases.items():
            if ref and ref in "ACGT" and base != ref and depth >= 4 and n >= 2 and 5 * n >= depth:
                yield sample, contig, at, at + 1, ref, base, depth, n


def test_calls_equal_plain_loops(spark):
    rows = make_rows(5, 2500)
    pieces = [(name, at, min(at + 700, len(text)), at // 700, 4, len(text), text[at:at + 700]) for name, text in REFERENCE.items() for at in range(0, len(text), 700)]
    fragments = spark.createDataFrame(pieces + pieces[:2], S.FRAGMENTS)
    expected = Counter(plain_calls(rows))
    assert len(expected) > 60
    assert Counter(map(tuple, call_variants(table(spark, rows).distinct(), fragments).collect())) == expected


@pytest.mark.parametrize("rows", [[], [dict.fromkeys([*NAMES, "sample"]) | {"flag": 1028}]])
def test_nothing_to_do(spark, rows):
    fragments = spark.createDataFrame([], S.FRAGMENTS)
    assert [r.flag for r in mark_duplicates(table(spark, rows)).collect()] == [4] * len(rows)
    assert call_variants(table(spark, rows), fragments).collect() == []
