"""Table-level jobs: each takes a session and a folder of tables and returns a lazy DataFrame.

These are the entry points a data team schedules. They open the standard
tables of the folder (see :class:`gtrack.plans.tables.Tables`) and compose the
operators of :mod:`gtrack.operators`. Region jobs take the region as keyword
arguments; their defaults are example regions only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtrack import schemas as S
from gtrack.operators import calling as CL
from gtrack.operators import coverage as CO
from gtrack.operators import dictionaries as D
from gtrack.operators import duplicates as DU
from gtrack.operators import graph as GR
from gtrack.operators import normal_form as NF
from gtrack.operators import recalibration as BQ
from gtrack.operators import sequences as SQ
from gtrack.operators import variants as VA
from gtrack.operators import features as FE
from gtrack.operators import reads as R
from gtrack.operators import requests as RQ
from gtrack.operators import summaries as SU
from gtrack.plans import catalog as CA
from gtrack.plans import workspace as W
from gtrack.plans.tables import Tables
from gtrack.sources import convert as CV
from gtrack.sources import export as EX
from gtrack.sources import fasta as FA
from gtrack.sources import sam as SAM
from gtrack.sources import tracks as TR
from gtrack.sources import vcf as VCF
from gtrack.sources import writers as WR

#: Three cutting sites, a promoter box and a telomere repeat.
EXAMPLE_MOTIFS = ("GAATTC", "GGTCTC", "GCGGCCGC", "TATATA", "TTAGGGTT")


def _dictionary(t: Tables) -> DataFrame:
    return D.sequence_dictionary(D.stored_alignment_names(t.alignments_stored()))


# Canonical tracks -----------------------------------------------------------

def normalize_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Flat canonical alignment rows of the stored alignment track."""
    return Tables(spark, root).alignments()


def normalize_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Flat canonical fragment rows with their true end."""
    return Tables(spark, root).fragments()


def normalize_variants(spark: SparkSession, root: str) -> DataFrame:
    """Flat canonical variant rows, one per alternate allele."""
    return Tables(spark, root).variants()


# Region queries ------------------------------------------------------------

def alignments_in_region(spark: SparkSession, root: str, contig: str = "chrM", start: int = 2000,
                         end: int = 9000) -> DataFrame:
    """Canonical reads overlapping one region, unordered."""
    return FE.alignments_in_region(Tables(spark, root).alignments(), contig, start, end)


def variants_in_region(spark: SparkSession, root: str, contig: str = "chr1", start: int = 20000,
                       end: int = 120000) -> DataFrame:
    return FE.variants_in_region(Tables(spark, root).variants(), contig, start, end)


def fragments_in_region(spark: SparkSession, root: str, contig: str = "chr2", start: int = 19990,
                        end: int = 30001) -> DataFrame:
    return FE.fragments_in_region(Tables(spark, root).fragments(), contig, start, end)


def alignment_region_features(spark: SparkSession, root: str, contig: str = "chrM", start: int = 2000,
                              end: int = 9000, compat: bool = False) -> DataFrame:
    """Sorted display features of the reads overlapping one region, with a rank."""
    t = Tables(spark, root)
    return FE.region_features(t.alignments(), "Alignment", contig, start, end, dictionary=_dictionary(t),
                              compat=compat)


def alignment_region_features_compat(spark: SparkSession, root: str, contig: str = "chrM", start: int = 2000,
                                     end: int = 9000) -> DataFrame:
    """The region query with text order of starts and the reversed strand sign."""
    return alignment_region_features(spark, root, contig, start, end, compat=True)


def track_region_features(spark: SparkSession, track_path: str, kind: str, contig: str, start: int, end: int,
                          compat: bool = False) -> DataFrame:
    """Sorted display features of one region of a track written by ``write_track``.

    The region filter prunes the contig partition and row groups; alignment
    tracks number contigs from their stored dictionary sidecar.
    """
    track = TR.read_track(spark, track_path, kind)
    dictionary = WR.dictionary_of(spark, track_path) if kind == S.ALIGNMENT else None
    return FE.region_features(track, kind, contig, start, end, dictionary=dictionary, compat=compat)


def variant_region_features(spark: SparkSession, root: str, contig: str = "chr1", start: int = 20000,
                            end: int = 120000) -> DataFrame:
    return FE.region_features(Tables(spark, root).variants(), "Variants", contig, start, end)


def fragment_region_features(spark: SparkSession, root: str, contig: str = "chr2", start: int = 19990,
                             end: int = 30001, compat: bool = False) -> DataFrame:
    return FE.region_features(Tables(spark, root).fragments(), "Reference", contig, start, end, compat=compat)


def fragment_region_features_compat(spark: SparkSession, root: str, contig: str = "chr2", start: int = 19990,
                                    end: int = 30001) -> DataFrame:
    """Fragment region query with estimated fragment ends and text order of starts."""
    return fragment_region_features(spark, root, contig, start, end, compat=True)


# Whole-track projections ----------------------------------------------------

def alignment_features(spark: SparkSession, root: str) -> DataFrame:
    """Every read as a display feature, unmapped reads included."""
    t = Tables(spark, root)
    return FE.alignment_features(t.alignments(), _dictionary(t))


def fragment_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.fragment_features(Tables(spark, root).fragments())


def variant_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.variant_features(Tables(spark, root).variants())


# Dictionaries and per-read projections ----------------------------------------

def sequence_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Contigs named by reads or mates, with their largest length and index."""
    return _dictionary(Tables(spark, root))


def read_group_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return D.read_group_dictionary(D.stored_read_groups(Tables(spark, root).alignments_stored()))


def alignment_header(spark: SparkSession, root: str) -> DataFrame:
    """SAM header lines rebuilt from the track's dictionaries."""
    t = Tables(spark, root)
    stored = t.alignments_stored()
    return D.alignment_header(
        D.sequence_dictionary(D.stored_alignment_names(stored)),
        D.read_group_dictionary(D.stored_read_groups(stored)),
    )


def reference_indexes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.with_reference_indexes(t.alignments(), _dictionary(t)).select(
        "read_name", "contig", "start", "mate_contig", "mate_start", "ref_index", "mate_ref_index"
    )


def decode_qualities(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_qualities(Tables(spark, root).alignments_stored().withColumnRenamed("readName", "read_name"))


def pack_flags(spark: SparkSession, root: str) -> DataFrame:
    return R.pack_flags(Tables(spark, root).alignments_stored())


def read_strand(spark: SparkSession, root: str) -> DataFrame:
    return R.read_strand(Tables(spark, root).alignments_stored())


def alignment_sam_records(spark: SparkSession, root: str) -> DataFrame:
    """Every canonical read as a SAM text record."""
    return R.sam_records(Tables(spark, root).alignments())


def dedupe_alignment_records(spark: SparkSession, root: str, track: str | None = None) -> DataFrame:
    """The alignment track with each distinct record once, which takes the track's place.

    ``track`` is the canonical track to replace. Without one, the folder's
    stored track stays as it is and a scratch copy of it is replaced.
    """
    if track is None:
        track = W.scratch_path(spark, "alignments")
        WR.write_table(Tables(spark, root).alignments(), track)
    WR.replace_table(R.dedupe_records(TR.read_track(spark, track, S.ALIGNMENT)), track)
    return spark.read.parquet(track)


def mark_duplicate_reads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The alignment track with duplicates marked anew, written to ``target`` or a fresh track in the shared folder."""
    target = target or W.scratch_path(spark, "marked-alignments")
    WR.write_track(DU.mark_duplicates(TR.normalize_alignments(Tables(spark, root).alignments_stored(), with_sample=True)), target)
    return TR.read_track(spark, target, S.ALIGNMENT)


def mate_pair_consistency(spark: SparkSession, root: str) -> DataFrame:
    return R.mate_pair_consistency(Tables(spark, root).alignments())


# Summaries ----------------------------------------------------------------------

def contig_extents(spark: SparkSession, root: str) -> DataFrame:
    return SU.contig_extents(Tables(spark, root).fragments())


def contig_extents_compat(spark: SparkSession, root: str) -> DataFrame:
    return SU.contig_extents(Tables(spark, root).fragments(), compat=True)


def contig_read_counts(spark: SparkSession, root: str) -> DataFrame:
    return SU.contig_read_counts(Tables(spark, root).alignments())


def flag_stats(spark: SparkSession, root: str) -> DataFrame:
    return SU.flag_stats(Tables(spark, root).alignments())


def insert_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return SU.insert_size_histogram(Tables(spark, root).alignments())


def approx_insert_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return SU.approx_insert_size_quantiles(Tables(spark, root).alignments())


def approx_distinct_reads_per_contig(spark: SparkSession, root: str) -> DataFrame:
    return SU.approx_distinct_reads_per_contig(Tables(spark, root).alignments_stored())


def variant_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return SU.variant_type_counts(Tables(spark, root).variants())


def sample_contig_depth(spark: SparkSession, root: str) -> DataFrame:
    return SU.sample_contig_depth(Tables(spark, root).alignments_stored())


# Catalog and request log ----------------------------------------------------------

def _entries(t: Tables) -> list[CA.TrackEntry]:
    return CA.open_catalog(t.spark, t.catalog(), t.path)


def _served(t: Tables, entries: list[CA.TrackEntry]) -> dict[str, tuple[str, DataFrame]]:
    return {e.track_id: (e.file_type, e.rows()) for e in CA.servable(entries)}


def _answerable(t: Tables, entries: list[CA.TrackEntry]) -> DataFrame:
    return RQ.answerable(t.requests(), CA.present_tracks(t.spark, entries))


def open_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every configured track: present, layout checked, rows counted; missing ones reported."""
    t = Tables(spark, root)
    return CA.open_tracks(spark, _entries(t))


def global_track_stats(spark: SparkSession, root: str) -> DataFrame:
    """Feature count, density and score summary (mapq for reads) of every present track."""
    t = Tables(spark, root)
    out = None
    for e in CA.servable(_entries(t)):
        score = "mapq" if e.file_type == S.ALIGNMENT else None
        stats = SU.track_stats(e.rows(), score=score).select(
            F.lit(e.track_id).alias("track_id"), F.lit(e.file_type).alias("file_type"), "*"
        )
        out = stats if out is None else out.unionByName(stats)
    return out


def request_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How long requests take to reach the log, per track."""
    return RQ.arrival_delay_percentiles(Tables(spark, root).requests())


def request_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Each logged request with its rejection reason and warnings.

    Rejected requests are also written to ``quarantine``, or to a fresh table
    in the shared folder, with their reason.
    """
    t = Tables(spark, root)
    entries = _entries(t)
    checked = RQ.validate_requests(t.requests(), CA.present_tracks(spark, entries), t.fragments().select("contig"))
    WR.write_table(checked.where("NOT ok"), quarantine or W.scratch_path(spark, "rejected-requests"))
    return checked


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """All (request, overlapping feature) pairs of the whole log."""
    t = Tables(spark, root)
    entries = _entries(t)
    return RQ.request_features(_answerable(t, entries), _served(t, entries))


def region_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    entries = _entries(t)
    return RQ.region_stats(_answerable(t, entries), _served(t, entries))


def request_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    entries = _entries(t)
    return RQ.request_feature_counts(_answerable(t, entries), _served(t, entries))


def region_feature_densities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    entries = _entries(t)
    return RQ.region_feature_densities(_answerable(t, entries), _served(t, entries))


def original_answer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reference requests that the original service answered with wrong fragments."""
    t = Tables(spark, root)
    return RQ.estimated_end_audit(_answerable(t, _entries(t)), t.fragments())


def top_requested_regions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RQ.top_requested_regions(_answerable(t, _entries(t)))


# Ingest ---------------------------------------------------------------------------

def _converted(spark: SparkSession, lines: DataFrame, kind: str, label: str) -> DataFrame:
    target = W.scratch_path(spark, label)
    CV.convert_lines(lines, kind, target)
    return TR.read_track(spark, target, kind)


def convert_sam(spark: SparkSession, root: str) -> DataFrame:
    """Convert the SAM files of the ``sam_lines`` table to a track; returns the written track."""
    return _converted(spark, Tables(spark, root).lines("sam_lines"), S.ALIGNMENT, "alignments")


def convert_sam_tags(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every optional tag of the SAM records, written to ``target`` or a fresh table in the shared folder.

    Malformed optional fields go to a quarantine inside the table's folder.
    """
    tags, malformed = SAM.optional_tags(Tables(spark, root).lines("sam_lines"))
    target = target or W.scratch_path(spark, "alignment-tags")
    WR.write_table(tags, target, before_publish=lambda staged: malformed.write.parquet(f"{staged}/{WR.QUARANTINE_SIDECAR}"))
    return spark.read.schema(tags.schema).parquet(target)


def convert_vcf(spark: SparkSession, root: str) -> DataFrame:
    return _converted(spark, Tables(spark, root).lines("vcf_lines"), S.VARIANTS, "variants")


def convert_fasta(spark: SparkSession, root: str) -> DataFrame:
    return _converted(spark, Tables(spark, root).lines("fasta_lines"), S.REFERENCE, "fragments")


def _all_lines(t: Tables) -> DataFrame:
    return t.lines("sam_lines").unionByName(t.lines("vcf_lines")).unionByName(t.lines("fasta_lines"))


def convert_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """Convert every file of the three line tables by extension; one outcome row per file."""
    t = Tables(spark, root)
    lines = _all_lines(t)
    base = W.scratch_path(spark, "batch")
    return CV.convert_batch(lines, {k: f"{base}/{k.lower()}" for k in S.KINDS}, f"{base}/rejected")


def fasta_index(spark: SparkSession, root: str) -> DataFrame:
    return FA.fasta_index(Tables(spark, root).lines("fasta_lines"))


def sam_file_headers(spark: SparkSession, root: str) -> DataFrame:
    return SAM.file_headers(Tables(spark, root).lines("sam_lines"))


def write_sorted_track(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the alignment track partitioned by contig and sorted by start; returns it read back."""
    target = W.scratch_path(spark, "sorted-alignments")
    WR.write_track(Tables(spark, root).alignments(), target)
    return TR.read_track(spark, target, S.ALIGNMENT)


def alignment_track_validation(spark: SparkSession, root: str) -> DataFrame:
    """Contradicting fields of alignment records; the problems are also written as a quarantine table."""
    problems = R.validate_alignments(Tables(spark, root).alignments_stored())
    target = W.scratch_path(spark, "alignment-problems")
    WR.write_table(problems, target)
    return spark.read.parquet(target)


# Coverage, variants, reference ----------------------------------------------------

def coverage_bins(spark: SparkSession, root: str, bin_size: int = 1000) -> DataFrame:
    """Mean depth of counted reads in fixed bins along every dictionary contig."""
    t = Tables(spark, root)
    return CO.coverage_bins(t.alignments(), _dictionary(t), bin_size)


def coverage_islands(spark: SparkSession, root: str) -> DataFrame:
    return CO.coverage_islands(Tables(spark, root).alignments())


def coverage_islands_by_sample(spark: SparkSession, root: str) -> DataFrame:
    """Coverage islands of each sample, to compare libraries side by side."""
    return CO.coverage_islands_by_sample(Tables(spark, root).alignments_stored())


def cohort_allele_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and carriers of each allele over the samples of all VCF files."""
    return VCF.allele_frequencies(Tables(spark, root).lines("vcf_lines"))


def variant_read_depth(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return VA.variant_read_depth(t.variants(), t.alignments())


def variant_allele_support(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return VA.variant_allele_support(t.variants(), t.alignments())


def variant_reference_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return VA.variant_reference_check(t.variants(), t.fragments())


def merge_variant_calls(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The variant track and all VCF files as one track at ``target``, each change once and in its leftmost, shortest form.

    Malformed lines go to a quarantine inside the track's folder. Without a
    ``target``, the track is a fresh one in the shared folder.
    """
    t = Tables(spark, root)
    called, malformed = VCF.parse_vcf(t.lines("vcf_lines"))
    target = target or W.scratch_path(spark, "merged-variants")
    merged = NF.merge_variants(t.variants(), called, t.fragments())
    WR.write_track(merged, target, malformed)
    return spark.read.schema(merged.schema).parquet(target).select(*merged.columns)


def call_sample_variants(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Single-base variants of every sample, written as a variant track to ``target`` or a fresh one in the shared folder."""
    t = Tables(spark, root)
    called = CL.call_variants(TR.normalize_alignments(t.alignments_stored().distinct(), with_sample=True), t.fragments())
    target = target or W.scratch_path(spark, "sample-variants")
    WR.write_track(called, target)
    return spark.read.schema(called.schema).parquet(target).select(*called.columns)


def contig_sequences(spark: SparkSession, root: str) -> DataFrame:
    return SQ.contig_sequences(Tables(spark, root).fragments())


def find_sequence_motifs(spark: SparkSession, root: str, motifs: Iterable[str] = EXAMPLE_MOTIFS) -> DataFrame:
    """Every place of the given short sequences on both strands of the reference."""
    return SQ.find_motifs(Tables(spark, root).fragments(), motifs)


def scaffold_link_components(spark: SparkSession, root: str, min_links: int = 3) -> DataFrame:
    return GR.scaffold_link_components(Tables(spark, root).alignments(), min_links)


def request_features_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON features document per answerable request, written to a folder and read back."""
    t = Tables(spark, root)
    entries = _entries(t)
    served = _served(t, entries)
    dictionaries = {
        e.track_id: D.sequence_dictionary(D.stored_alignment_names(e.stored()))
        for e in CA.servable(entries) if e.file_type == S.ALIGNMENT
    }
    docs = RQ.features_json(_answerable(t, entries), served, dictionaries)
    target = W.scratch_path(spark, "feature-documents")
    EX.write_documents(docs, target)
    return EX.read_documents(spark, target)


def base_quality_recalibration(spark: SparkSession, root: str) -> DataFrame:
    """Empirical quality per read group and reported quality, known variant sites masked."""
    t = Tables(spark, root)
    return BQ.base_quality_table(t.alignments(), t.fragments(), t.variants())
