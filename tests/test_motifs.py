"""Places of short sequences against a plain search at every position."""

import random

import pytest

from gtrack import schemas as S
from gtrack.operators.sequences import find_motifs
from gtrack.plans import jobs
from gtrack.plans.tables import Tables

MOTIFS = ["GAATTC", "gaattc", "AAA", "ACG", "T", "ACGTTGCAAC" * 3]


def plain_search(contigs, motifs):
    found = set()
    for motif in {m.upper() for m in motifs}:
        reverse = motif[::-1].translate(str.maketrans("ACGT", "TGCA"))
        for contig, text in contigs.items():
            for at in range(len(text) - len(motif) + 1):
                here = text[at:at + len(motif)].upper()
                found |= {(motif, contig, at, at + len(motif), strand) for strand, want in ((1, motif), (-1, reverse)) if here == want}
    return found


def fragments_of(spark, contigs, size, missing=()):
    rows = [
        (name, at, min(at + size, len(text)), at // size, -(-len(text) // size), len(text), text[at:at + size])
        for name, text in contigs.items() for at in range(0, len(text), size) if (name, at // size) not in missing
    ]
    return spark.createDataFrame(rows + rows[:3], S.FRAGMENTS)


@pytest.mark.parametrize("size, window", [(7, 50), (100, 30), (64, 64), (1000, 200_000)])
def test_equals_plain_search_across_borders(spark, size, window):
    draw = random.Random(size)
    contigs = {"c1": "".join(draw.choices("ACGTacgtNR", k=600)) + MOTIFS[-1] + "GAATTC" * 3, "c2": "A" * 90, "c3": "G"}
    found = [tuple(r) for r in find_motifs(fragments_of(spark, contigs, size), MOTIFS, window).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_search(contigs, MOTIFS)


def test_missing_fragment_joins_nothing(spark):
    fragments = fragments_of(spark, {"c": "GAA" + "CCC" + "TTC"}, 3, missing={("c", 1)})
    assert find_motifs(fragments, ["GAATTC"]).collect() == []


def test_stored_reference(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    contigs = {}
    for row in sorted(Tables(spark, root).fragments().distinct().collect(), key=lambda r: (r.contig, r.start)):
        text = contigs.setdefault(row.contig, "")
        contigs[row.contig] = text.ljust(row.start, "-") + row.sequence
    found = [tuple(r) for r in jobs.find_sequence_motifs(spark, root).collect()]
    assert found and len(found) == len(set(found))
    assert set(found) == plain_search(contigs, jobs.EXAMPLE_MOTIFS)


def test_empty_and_unfit_input(spark):
    none = spark.createDataFrame([], S.FRAGMENTS)
    assert find_motifs(none, ["ACG"]).collect() == [] == find_motifs(none, []).collect()
    with pytest.raises(ValueError):
        find_motifs(none, ["ACN"])
