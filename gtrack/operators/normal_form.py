"""One spelling for every variant: the leftmost and shortest form of a change.

An inserted or deleted piece inside a repeat can be written at many places.
Its leftmost one is found in the reference text just before it. Where a repeat
reaches further back, prefix hashes of the reference turn the rest into a
search: each round compares the text at 64 distances at once, so a handful of
rounds crosses any repeat, however many fragments it spans.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.operators.variants import reference_text
from gtrack.plans.prefix import blocked_scan
from gtrack.plans.workspace import written_table

#: Bases before a variant that are looked at first; longer alleles look at as many as they have.
_WINDOW = 64
_PIECE = 1024
_PROBES = 64
#: Two bases modulo one prime below 2^31 make hashes of 62 bits whose products fit a long.
_PRIME = (1 << 31) - 1
_BASES = (911_382_323, 972_663_749)
_ALLELE = ["contig", "start", "end", "ref_allele", "alt_allele"]


def _shared(a: str, b: str) -> int:
    """Length of the longest common ending."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[-1 - i] != b[-1 - i]), n)


def place_change(start: int, ref: str, alt: str, before: str) -> tuple[int, str, str, int | None]:
    """Start and alleles of a change's normal form, and null.

    ``before`` is the reference text that ends at ``start``. If a repeat fills
    it and the contig goes on to the left, the bare change comes back instead:
    its start, what it deletes and inserts, and the bases it has moved so far.
    """
    n = _shared(ref, alt)
    deleted, inserted, after = ref[:len(ref) - n], alt[:len(alt) - n], ref[len(ref) - n:]
    n = _shared(deleted[::-1], inserted[::-1])
    left, deleted, inserted, at = before + deleted[:n], deleted[n:], inserted[n:], start + n
    if deleted and inserted:
        return at, deleted, inserted, None
    piece = deleted or inserted
    moved = _shared(left, left + piece)
    if moved == len(left) < at:
        return at, deleted, inserted, moved
    turn = moved % len(piece)
    turned = piece[len(piece) - turn:] + piece[:len(piece) - turn]
    if moved < len(left):
        anchor = left[len(left) - moved - 1]
        return at - moved - 1, anchor + turned * bool(deleted), anchor + turned * bool(inserted), None
    # The change reaches the contig's start, so the base after it is its anchor.
    anchor = turned[0] if moved else after[0]
    return 0, turned * bool(deleted) + anchor, turned * bool(inserted) + anchor, None


@functools.cache
def _place_udf():
    def place(start: pd.Series, ref: pd.Series, alt: pd.Series, before: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([place_change(*row) for row in zip(start, ref, alt, before)], columns=["at", "ref", "alt", "moved"])

    return F.pandas_udf(place, "at long, ref string, alt string, moved long")


@functools.lru_cache(4)
def _powers(base: int) -> np.ndarray:
    table = [1]
    for _ in range(_PIECE):
        table.append(table[-1] * base % _PRIME)
    return np.array(table, np.int64)


@functools.cache
def _hash_udf(base: int):
    def hashed(texts: pd.Series, starts: pd.Series) -> pd.Series:
        """Sum of each base times the power of its place, modulo the prime."""
        codes = (np.frombuffer(text.encode("latin-1", "replace"), np.uint8).astype(np.int64) for text in texts)
        sums = (int((c * _powers(base)[:len(c)] % _PRIME).sum()) for c in codes)
        return pd.Series([s * pow(base, start, _PRIME) % _PRIME for s, start in zip(sums, starts.tolist())], dtype="int64")

    return F.pandas_udf(hashed, "long")


@functools.cache
def _power_udf(base: int):
    return F.pandas_udf(lambda n: pd.Series([pow(base, k, _PRIME) for k in n.tolist()], dtype="int64"), "long")


def _hashed_pieces(fragments: DataFrame) -> DataFrame:
    """``contig, piece, from, text, h0, h1``: short pieces of the reference, with the hashes of all text before them."""
    copies = fragments.dropDuplicates(["contig", "start"]).where(F.length("sequence") > 0)
    pieces = copies.select(
        "contig", "start", "end", F.upper("sequence").alias("sequence"),
        F.explode(F.sequence(F.floor(F.col("start") / _PIECE), F.floor((F.col("end") - 1) / _PIECE))).alias("piece"),
    )
    start, end = F.greatest("start", F.col("piece") * _PIECE), F.least("end", (F.col("piece") + 1) * _PIECE)
    cut = pieces.select("contig", "piece", start.alias("from"), F.substr(
        "sequence", (start - F.col("start") + 1).cast("int"), (end - start).cast("int")
    ).alias("text"))
    sums = {f"h{i}": _hash_udf(base)("text", "from") for i, base in enumerate(_BASES)}
    scanned = blocked_scan(cut, "contig", "from", sums=sums, block_size=_PIECE * 10_000)
    return written_table(scanned.select(
        "contig", "piece", "from", "text", *[F.pmod(f"h{i}_before", F.lit(_PRIME)).alias(f"h{i}") for i in range(len(_BASES))]
    ), "reference-hashes")


def common_endings(queries: DataFrame, fragments: DataFrame) -> DataFrame:
    """``contig, at, lag, shared``: how long the texts that end at ``at`` and at ``at + lag`` end alike.

    ``queries`` has distinct ``contig, at, lag``.
    """
    pieces = _hashed_pieces(fragments)
    keys = ["contig", "at", "lag"]
    # The texts agree over "low" bases and not over "high" ones.
    open_ = written_table(queries.select(*keys, F.lit(0).cast("long").alias("low"), (F.col("at") + 1).alias("high"), *[
        _power_udf(base)("lag").alias(f"p{i}") for i, base in enumerate(_BASES)
    ]), "repeat-search")
    done = None
    while True:
        found = open_.where(F.col("high") - F.col("low") == 1).select(*keys, F.col("low").alias("shared"))
        done = found if done is None else done.unionByName(found)
        open_ = open_.where(F.col("high") - F.col("low") > 1)
        if open_.isEmpty():
            return done
        step = F.ceil((F.col("high") - F.col("low")) / _PROBES)
        probes = open_.select("*", F.explode(F.sequence(F.col("low") + step, F.greatest(F.col("high") - 1, F.col("low") + step), step)).alias("n"))
        probes = probes.where(F.col("n") < F.col("high"))
        # Equal texts have equal differences of prefix hashes, once the earlier one is moved by the lag.
        ends = F.array(*[
            F.struct(place.alias("place"), F.lit(moved).alias("moved"), F.lit(sign).alias("sign")) for place, moved, sign in (
                (F.col("at"), True, 1), (F.col("at") - F.col("n"), True, -1),
                (F.col("at") + F.col("lag"), False, -1), (F.col("at") + F.col("lag") - F.col("n"), False, 1),
            )
        ])
        points = probes.select("*", F.explode(ends).alias("end")).select("*", "end.*").where(F.col("place") > 0)
        points = points.withColumn("piece", F.floor((F.col("place") - 1) / _PIECE))
        met = points.join(pieces, ["contig", "piece"]).where(
            (F.col("from") < F.col("place")) & (F.col("place") <= F.col("from") + F.length("text"))
        ).withColumn("head", F.substr("text", F.lit(1), (F.col("place") - F.col("from")).cast("int")))
        value = lambda i, base: F.col("sign") * F.pmod(
            F.pmod(F.col(f"h{i}") + _hash_udf(base)("head", "from"), F.lit(_PRIME)) * F.when(F.col("moved"), F.col(f"p{i}")).otherwise(1), F.lit(_PRIME)
        )
        state = [*keys, "low", "high", "p0", "p1"]
        compared = met.select(*state, "n", *[value(i, base).alias(f"v{i}") for i, base in enumerate(_BASES)]).groupBy(*state, "n").agg(
            *[F.pmod(F.sum(f"v{i}"), F.lit(_PRIME)).alias(f"v{i}") for i in range(len(_BASES))]
        )
        same = (F.col("v0") == 0) & (F.col("v1") == 0)
        open_ = written_table(compared.groupBy(*state).agg(
            F.max(F.when(same, F.col("n"))).alias("_low"), F.min(F.when(~same, F.col("n"))).alias("_high")
        ).select(
            *keys, F.coalesce("_low", "low").alias("low"), F.coalesce("_high", "high").alias("high"), "p0", "p1"
        ), "repeat-search")


def _moved_far(bare: DataFrame, fragments: DataFrame) -> DataFrame:
    """Normal forms of bare changes whose repeat reaches beyond the text before them."""
    size = F.greatest(F.length("ref"), F.length("alt")).cast("long")
    # An inserted piece that has moved by its own length repeats the text before it.
    lagged = bare.withColumn("lag", size).withColumn("end_at", F.col("at") - F.when(F.col("ref") == "", F.col("lag")).otherwise(0))
    endings = common_endings(lagged.select("contig", F.col("end_at").alias("at"), "lag").distinct(), fragments)
    far = lagged.join(endings.withColumnRenamed("at", "end_at"), ["contig", "end_at", "lag"]).withColumn(
        "left", F.col("end_at") - F.col("shared")
    ).withColumn("turn", ((F.col("at") - F.col("left")) % F.col("lag")).cast("int"))
    far = far.withColumn("from", F.greatest(F.col("left") - 1, F.lit(0)))
    anchors = reference_text(far.select("contig", F.col("from").alias("start"), F.lit(1).cast("long").alias("n")).distinct(), fragments)
    piece = F.concat("ref", "alt")
    turned = F.concat(F.substr(piece, (F.col("lag") - F.col("turn") + 1).cast("int")), F.substr(piece, F.lit(1), (F.col("lag") - F.col("turn")).cast("int")))
    far = far.join(anchors.select("contig", F.col("start").alias("from"), F.col("reference").alias("anchor")), ["contig", "from"]).withColumn("turned", turned)
    whole = F.when(F.col("left") > 0, F.concat("anchor", "turned")).otherwise(F.concat("turned", F.substr("turned", F.lit(1), F.lit(1))))
    base = F.when(F.col("left") > 0, F.col("anchor")).otherwise(F.substr("turned", F.lit(1), F.lit(1)))
    return far.select(
        "contig", "start", "ref_allele", "alt_allele", F.col("from").alias("at"),
        F.when(F.col("ref") == "", base).otherwise(whole).alias("ref"), F.when(F.col("ref") == "", whole).otherwise(base).alias("alt"),
    )


def normal_forms(variants: DataFrame, fragments: DataFrame) -> DataFrame:
    """``contig, start, ref_allele, alt_allele, at, ref, alt`` for distinct upper-case changes that fit the reference.

    ``at, ref, alt`` is the same change with the shortest reference allele, and
    of those the leftmost. Changes that don't fit the reference are left out.
    """
    reach = F.greatest(F.lit(_WINDOW), F.length("ref_allele"), F.length("alt_allele")).cast("long")
    from_ = F.greatest(F.col("start") - reach, F.lit(0))
    keyed = variants.withColumn("from", from_).withColumn("n", F.col("start") - F.col("from") + F.length("ref_allele"))
    text = reference_text(keyed.select("contig", F.col("from").alias("start"), "n").distinct(), fragments)
    fitting = keyed.join(text.withColumnRenamed("start", "from"), ["contig", "from", "n"]).where(
        (F.length("reference") == F.col("n")) & F.endswith("reference", F.col("ref_allele"))
    )
    before = F.substr("reference", F.lit(1), (F.col("start") - F.col("from")).cast("int"))
    keys = ["contig", "start", "ref_allele", "alt_allele"]
    placed = written_table(
        fitting.select(*keys, _place_udf()("start", "ref_allele", "alt_allele", before).alias("p")).select(*keys, "p.*"), "variant-places"
    )
    near, far = placed.where(F.col("moved").isNull()).drop("moved"), placed.where(F.col("moved").isNotNull())
    return near if far.isEmpty() else near.unionByName(_moved_far(far, fragments))


def merge_variants(track: DataFrame, called: DataFrame, fragments: DataFrame) -> DataFrame:
    """``contig, start, end, ref_allele, alt_allele, normalized, track_rows, file_rows``: each change of both once.

    Changes that fit the reference take their normal form. All others, such as
    symbolic or missing alleles, stay as they are. The counts say how many rows
    of ``track`` and of ``called`` a change had. Merging the result again
    changes no allele.
    """
    tagged = track.select(*_ALLELE, F.lit(1).alias("_t"), F.lit(0).alias("_c")).unionByName(
        called.select(*_ALLELE, F.lit(0).alias("_t"), F.lit(1).alias("_c"))
    )
    counted = written_table(tagged.groupBy(*_ALLELE).agg(F.sum("_t").alias("_t"), F.sum("_c").alias("_c")), "variant-counts").withColumns(
        {"_ref": F.upper("ref_allele"), "_alt": F.upper("alt_allele")}
    )
    plain = F.col("_ref").rlike("^[ACGTN]+$") & F.col("_alt").rlike("^[ACGTN]+$") & (F.col("_ref") != F.col("_alt")) & (F.col("start") >= 0)
    forms = normal_forms(
        counted.where(plain).select("contig", "start", F.col("_ref").alias("ref_allele"), F.col("_alt").alias("alt_allele")).distinct(), fragments
    ).withColumnsRenamed({"ref_allele": "_ref", "alt_allele": "_alt"})
    fits = F.col("at").isNotNull()
    return counted.join(forms, ["contig", "start", "_ref", "_alt"], "left").select(
        "contig", F.coalesce("at", "start").alias("start"),
        F.when(fits, F.col("at") + F.length("ref")).otherwise(F.col("end")).alias("end"),
        F.coalesce("ref", "ref_allele").alias("ref_allele"), F.when(fits, F.col("alt")).otherwise(F.col("alt_allele")).alias("alt_allele"),
        fits.alias("normalized"), "_t", "_c",
    ).groupBy(*_ALLELE).agg(
        F.max("normalized").alias("normalized"), F.sum("_t").alias("track_rows"), F.sum("_c").alias("file_rows")
    )
