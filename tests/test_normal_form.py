"""Normal forms against a search over every way to write the same change."""

import random

import pytest

from gtrack import schemas as S
from gtrack.operators import normal_form as NF


def equivalent_forms(contig, start, ref, alt):
    """Every (length of ref, start, ref, alt) that turns the contig into the same text."""
    changed = contig[:start] + alt + contig[start + len(ref):]
    for s in range(len(contig)):
        if contig[:s] != changed[:s]:
            break
        for n in range(1, len(contig) - s + 1):
            m = n + len(changed) - len(contig)
            if m >= 1 and contig[s + n:] == changed[s + m:]:
                yield n, s, contig[s:s + n], changed[s:s + m]


def best_form(contig, start, ref, alt):
    n, s, ref, alt = min(equivalent_forms(contig, start, ref, alt))
    return s, s + n, ref, alt


def fragments(spark, contigs, size):
    rows = []
    for name, text in contigs.items():
        cuts = range(0, len(text), size)
        rows += [(name, at, min(at + size, len(text)), i, len(cuts), len(text), text[at:at + size]) for i, at in enumerate(cuts)]
    return spark.createDataFrame(rows + rows[:2], S.FRAGMENTS)


@pytest.fixture(scope="module")
def case():
    draw = random.Random(4)
    unit = lambda n: "".join(draw.choices("ACGT", k=n))
    contigs = {
        "c1": unit(30) + "CA" * 40 + unit(20) + "A" * 50 + "acg" * 5, "c2": "T" * 60 + unit(9), "c3": "ACT" * 30, "c4": "G", "c5": "N" * 70 + "AC",
    }
    rows = []
    for name, text in contigs.items():
        for _ in range(120):
            start = draw.randrange(len(text))
            ref = text[start:start + draw.randint(1, 7)]
            alt = draw.choice([ref[0], ref + ref[-1], ref + text[start:start + 4], unit(draw.randint(1, 4)), ref[:-1] or "A", ref[0] + ref])
            if ref.upper() != alt.upper():
                rows.append((name, start, start + len(ref), ref, alt.lower() if draw.random() < 0.2 else alt))
    return contigs, rows


@pytest.mark.parametrize("window", [1, 64])
def test_equal_to_search_over_all_forms(spark, case, monkeypatch, window):
    monkeypatch.setattr(NF, "_WINDOW", window)
    monkeypatch.setattr(NF, "_PROBES", 4)
    contigs, rows = case
    # Odd rows: symbolic, missing and empty alleles, a wrong reference base, an unknown contig, a place past the end.
    odd = [("c1", 3, 4, "A", "<DEL>"), ("c1", 3, 4, "A", None), ("c1", 3, 3, "", "A"), ("c4", 0, 1, "T", "A"), ("9", 0, 1, "A", "C"),
           ("c4", 5, 6, "G", "A"), (None, 3, 4, "A", "C"), ("c4", 0, 1, "G", "g")]
    track, called = rows[::2] + odd + odd[:2], rows[1::2] + odd[:3] + rows[:40]
    table = lambda some: spark.createDataFrame(some, S.VARIANT_ROWS)
    merged = NF.merge_variants(table(track), table(called), fragments(spark, contigs, 16)).collect()
    expected = {}
    for which, some in enumerate((track, called)):
        for row in some:
            fits = row not in odd
            key = (row[0], *best_form(contigs[row[0]].upper(), row[1], row[3].upper(), row[4].upper())) if fits else row
            expected.setdefault((*key, fits), [0, 0])[which] += 1
    found = {tuple(r)[:6]: [r.track_rows, r.file_rows] for r in merged}
    assert len(found) == len(merged)
    assert found == expected
    again = NF.merge_variants(table([tuple(r)[:5] for r in merged]), table([]), fragments(spark, contigs, 16)).collect()
    assert {tuple(r)[:6] for r in again} == set(found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], S.VARIANT_ROWS)
    assert NF.merge_variants(none, none, spark.createDataFrame([], S.FRAGMENTS)).collect() == []
