"""Reference SQL (DuckDB dialect) stating what the table-level jobs return.

Each constant is a standalone query over the stored tables registered as
views under their names (``aligned_reads``, ``reference_fragments``,
``called_variants``, ``sam_lines``, ``vcf_lines``, ``fasta_lines``,
``region_requests``, ``track_catalog``). The tests compare every job with
its constant; they are written for clarity, not speed. Region queries use
the same example regions as the job defaults.
"""

from __future__ import annotations

TAB = "chr(9)"

ALIGNMENTS_CTE = """
alignments AS (
  SELECT readName AS read_name,
    CAST((CASE WHEN readPaired THEN 1 ELSE 0 END) + (CASE WHEN properPair THEN 2 ELSE 0 END)
      + (CASE WHEN NOT readMapped THEN 4 ELSE 0 END) + (CASE WHEN readPaired AND NOT mateMapped THEN 8 ELSE 0 END)
      + (CASE WHEN readNegativeStrand THEN 16 ELSE 0 END) + (CASE WHEN mateNegativeStrand THEN 32 ELSE 0 END)
      + (CASE WHEN firstOfPair THEN 64 ELSE 0 END) + (CASE WHEN secondOfPair THEN 128 ELSE 0 END)
      + (CASE WHEN secondaryAlignment THEN 256 ELSE 0 END) + (CASE WHEN failedVendorQualityChecks THEN 512 ELSE 0 END)
      + (CASE WHEN duplicateRead THEN 1024 ELSE 0 END) + (CASE WHEN supplementaryAlignment THEN 2048 ELSE 0 END)
      AS INTEGER) AS flag,
    contigName AS contig, start, "end", mapq, cigar, mateContigName AS mate_contig,
    mateAlignmentStart AS mate_start, inferredInsertSize AS insert_size, sequence, qual,
    NULLIF(recordGroupName, '') AS read_group, contigLength AS contig_length
  FROM aligned_reads)"""

FRAGMENTS_CTE = """
fragments AS (
  SELECT contigName AS contig, fragmentStartPosition AS start,
    fragmentStartPosition + length(fragmentSequence) AS "end", fragmentNumber AS fragment_number,
    numberOfFragmentsInContig AS fragment_count, contigLength AS contig_length, fragmentSequence AS sequence
  FROM reference_fragments)"""

VARIANTS_CTE = """
variants AS (
  SELECT contigName AS contig, start, "end", referenceAllele AS ref_allele, alternateAllele AS alt_allele
  FROM called_variants)"""

DICTIONARY_CTE = """
dictionary AS (
  SELECT name AS contig, max(len) AS contig_length,
    CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS ref_index
  FROM (SELECT contigName AS name, contigLength AS len FROM aligned_reads
        UNION ALL SELECT mateContigName, mateContigLength FROM aligned_reads)
  WHERE name IS NOT NULL GROUP BY name)"""

QUAL_SCORES = """CASE WHEN {q} IS NULL THEN NULL WHEN {q} = '' THEN ''
  ELSE array_to_string(list_transform(string_split({q}, ''), lambda c: CAST(ascii(c) - 33 AS VARCHAR)), ' ') END"""

ALIGNMENT_FEATURE_SELECT = f"""
  SELECT a.read_name AS name, a.sequence AS seq, a.start, a."end", a.cigar, a.mapq AS map_qual, a.mate_start,
    a.read_name || '_' || CAST(a.start AS VARCHAR) AS unique_id, {QUAL_SCORES.format(q='a.qual')} AS qual,
    a.flag, a.insert_size, coalesce(d.ref_index, -1) AS ref_index, coalesce(m.ref_index, -1) AS mate_ref_index,
    -1 AS "as", CASE WHEN a.flag & 16 <> 0 THEN {{reverse}} ELSE {{forward}} END AS strand, a.read_group AS rg
  FROM {{source}} a LEFT JOIN dictionary d ON a.contig = d.contig LEFT JOIN dictionary m ON a.mate_contig = m.contig"""

ALIGNMENT_RANK = """row_number() OVER (ORDER BY {start_key} NULLS FIRST, name NULLS FIRST, flag NULLS FIRST,
  "end" NULLS FIRST, cigar NULLS FIRST, seq NULLS FIRST, qual NULLS FIRST, map_qual NULLS FIRST,
  mate_start NULLS FIRST, insert_size NULLS FIRST, rg NULLS FIRST, ref_index, mate_ref_index)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _region(source: str, contig: str, start: int, end: int) -> str:
    return f"""SELECT * FROM {source} WHERE contig = '{contig}' AND start < {end} AND "end" > {start}"""


NORMALIZE_ALIGNMENTS_SQL = _with(ALIGNMENTS_CTE) + "\nSELECT * FROM alignments"
NORMALIZE_FRAGMENTS_SQL = _with(FRAGMENTS_CTE) + "\nSELECT * FROM fragments"
NORMALIZE_VARIANTS_SQL = _with(VARIANTS_CTE) + "\nSELECT * FROM variants"
WRITE_SORTED_TRACK_SQL = NORMALIZE_ALIGNMENTS_SQL

ALIGNMENTS_IN_REGION_SQL = _with(ALIGNMENTS_CTE) + "\n" + _region("alignments", "chrM", 2000, 9000)
VARIANTS_IN_REGION_SQL = _with(VARIANTS_CTE) + "\n" + _region("variants", "chr1", 20000, 120000)
FRAGMENTS_IN_REGION_SQL = _with(FRAGMENTS_CTE) + "\n" + _region("fragments", "chr2", 19990, 30001)


def _alignment_region_features(compat: bool) -> str:
    hits = "hits AS (" + _region("alignments", "chrM", 2000, 9000) + ")"
    feats = "feats AS (" + ALIGNMENT_FEATURE_SELECT.format(
        source="hits", reverse="1" if compat else "-1", forward="-1" if compat else "1") + ")"
    start_key = "CAST(start AS VARCHAR)" if compat else "start"
    return _with(ALIGNMENTS_CTE, DICTIONARY_CTE, hits, feats) + (
        "\nSELECT *, " + ALIGNMENT_RANK.format(start_key=start_key) + " AS rank FROM feats"
    )


ALIGNMENT_REGION_FEATURES_SQL = _alignment_region_features(False)
ALIGNMENT_REGION_FEATURES_COMPAT_SQL = _alignment_region_features(True)

ALIGNMENT_FEATURES_SQL = _with(ALIGNMENTS_CTE, DICTIONARY_CTE) + ALIGNMENT_FEATURE_SELECT.format(
    source="alignments", reverse="-1", forward="1"
)

FRAGMENT_FEATURES_SQL = _with(FRAGMENTS_CTE) + """
SELECT sequence AS seq, fragment_number AS flag, start, contig AS seq_id FROM fragments"""


def _fragment_region_features(compat: bool) -> str:
    if compat:
        cond = """contig = 'chr2' AND start < 30001 AND start + contig_length // fragment_count > 19990"""
        key = "CAST(start AS VARCHAR)"
    else:
        cond = """contig = 'chr2' AND start < 30001 AND "end" > 19990"""
        key = "start"
    return _with(FRAGMENTS_CTE) + f"""
SELECT sequence AS seq, fragment_number AS flag, start, contig AS seq_id,
  row_number() OVER (ORDER BY {key}, contig, fragment_number, sequence) AS rank
FROM fragments WHERE {cond}"""


FRAGMENT_REGION_FEATURES_SQL = _fragment_region_features(False)
FRAGMENT_REGION_FEATURES_COMPAT_SQL = _fragment_region_features(True)

# Spark's to_json of the canonical variant row: compact, null fields left out.
VARIANT_JSON = """'{' || concat_ws(',',
    CASE WHEN contig IS NOT NULL THEN '"contig":"' || contig || '"' END,
    CASE WHEN start IS NOT NULL THEN '"start":' || CAST(start AS VARCHAR) END,
    CASE WHEN "end" IS NOT NULL THEN '"end":' || CAST("end" AS VARCHAR) END,
    CASE WHEN ref_allele IS NOT NULL THEN '"ref_allele":"' || ref_allele || '"' END,
    CASE WHEN alt_allele IS NOT NULL THEN '"alt_allele":"' || alt_allele || '"' END) || '}'"""

VARIANT_FEATURE_SELECT = f"""
SELECT start, "end", contig AS seq_id, ref_allele AS reference_allele, [alt_allele] AS alternative_alleles,
  'Alternate alleles called at this site' AS alleles_description, {VARIANT_JSON} AS debug_to_string"""

VARIANT_FEATURES_SQL = _with(VARIANTS_CTE) + VARIANT_FEATURE_SELECT + " FROM variants"

VARIANT_REGION_FEATURES_SQL = _with(
    VARIANTS_CTE, "hits AS (" + _region("variants", "chr1", 20000, 120000) + ")",
    "feats AS (" + VARIANT_FEATURE_SELECT + " FROM hits)",
) + """
SELECT *, row_number() OVER (ORDER BY start, "end", reference_allele, alternative_alleles[1] NULLS FIRST,
  seq_id, debug_to_string) AS rank FROM feats"""

SEQUENCE_DICTIONARY_SQL = _with(DICTIONARY_CTE) + "\nSELECT contig, contig_length, ref_index FROM dictionary"

READ_GROUP_DICTIONARY_CTE = """
groups AS (
  SELECT recordGroupName AS read_group,
    CASE WHEN count(DISTINCT recordGroupSample) = 1 THEN max(recordGroupSample) END AS sample, count(*) AS reads
  FROM aligned_reads WHERE recordGroupName IS NOT NULL AND recordGroupName <> '' GROUP BY recordGroupName)"""

READ_GROUP_DICTIONARY_SQL = _with(READ_GROUP_DICTIONARY_CTE) + "\nSELECT * FROM groups"

ALIGNMENT_HEADER_SQL = _with(DICTIONARY_CTE, READ_GROUP_DICTIONARY_CTE) + f"""
SELECT CAST(row_number() OVER (ORDER BY sec, idx, k) AS INTEGER) AS line_no, line FROM (
  SELECT 0 AS sec, ref_index AS idx, '' AS k,
    '@SQ' || {TAB} || 'SN:' || contig || {TAB} || 'LN:' || coalesce(CAST(contig_length AS VARCHAR), '') AS line
  FROM dictionary
  UNION ALL
  SELECT 1, 0, read_group, '@RG' || {TAB} || 'ID:' || read_group
    || CASE WHEN sample IS NOT NULL THEN {TAB} || 'SM:' || sample ELSE '' END
  FROM groups)"""

REFERENCE_INDEXES_SQL = _with(ALIGNMENTS_CTE, DICTIONARY_CTE) + """
SELECT a.read_name, a.contig, a.start, a.mate_contig, a.mate_start,
  coalesce(d.ref_index, -1) AS ref_index, coalesce(m.ref_index, -1) AS mate_ref_index
FROM alignments a LEFT JOIN dictionary d ON a.contig = d.contig LEFT JOIN dictionary m ON a.mate_contig = m.contig"""

DECODE_QUALITIES_SQL = f"""
SELECT readName AS read_name, qual, {QUAL_SCORES.format(q='qual')} AS scores,
  CAST(length(qual) AS INTEGER) AS n_scores
FROM aligned_reads"""

PACK_FLAGS_SQL = _with(ALIGNMENTS_CTE) + "\nSELECT read_name, contig, start, flag FROM alignments"

READ_STRAND_SQL = """
SELECT readName AS read_name, contigName AS contig, start,
  CASE WHEN readNegativeStrand THEN -1 ELSE 1 END AS strand,
  CASE WHEN readNegativeStrand THEN 1 ELSE -1 END AS compat_strand
FROM aligned_reads"""

ALIGNMENT_SAM_RECORDS_SQL = _with(ALIGNMENTS_CTE) + f"""
SELECT read_name, concat_ws({TAB}, coalesce(read_name, '*'), CAST(flag AS VARCHAR), coalesce(contig, '*'),
    coalesce(CAST(start + 1 AS VARCHAR), '0'), coalesce(CAST(mapq AS VARCHAR), '255'), coalesce(cigar, '*'),
    CASE WHEN mate_contig IS NULL THEN '*' WHEN mate_contig = contig THEN '=' ELSE mate_contig END,
    coalesce(CAST(mate_start + 1 AS VARCHAR), '0'), coalesce(CAST(insert_size AS VARCHAR), '0'),
    coalesce(sequence, '*'), coalesce(qual, '*'))
  || CASE WHEN read_group IS NOT NULL THEN {TAB} || 'RG:Z:' || read_group ELSE '' END AS line
FROM alignments"""

DEDUPE_ALIGNMENT_RECORDS_SQL = _with(ALIGNMENTS_CTE) + "\nSELECT *, count(*) AS copies FROM alignments GROUP BY ALL"

MATE_PAIR_CONSISTENCY_SQL = _with(ALIGNMENTS_CTE) + """,
rows AS (SELECT DISTINCT * FROM alignments WHERE flag & 256 = 0 AND flag & 2048 = 0 AND flag & 1 = 1),
per AS (SELECT read_name, count(*) FILTER (WHERE flag & 64 <> 0) AS n1, count(*) FILTER (WHERE flag & 128 <> 0) AS n2
        FROM rows GROUP BY read_name),
pairs AS (
  SELECT p.read_name,
    a.mate_contig IS NOT DISTINCT FROM b.contig AND a.mate_start IS NOT DISTINCT FROM b.start
    AND b.mate_contig IS NOT DISTINCT FROM a.contig AND b.mate_start IS NOT DISTINCT FROM a.start
    AND coalesce(a.insert_size + b.insert_size = 0, false) AS consistent
  FROM per p
  JOIN rows a ON a.read_name IS NOT DISTINCT FROM p.read_name AND a.flag & 64 <> 0
  JOIN rows b ON b.read_name IS NOT DISTINCT FROM p.read_name AND b.flag & 128 <> 0
  WHERE p.n1 = 1 AND p.n2 = 1)
SELECT p.read_name, CASE WHEN p.n1 = 1 AND p.n2 = 1 THEN 'pair' ELSE 'incomplete' END AS status, x.consistent
FROM per p LEFT JOIN pairs x ON x.read_name IS NOT DISTINCT FROM p.read_name"""

CONTIG_EXTENTS_SQL = _with(FRAGMENTS_CTE) + """
SELECT contig AS name, min(start) AS start, max("end") AS "end",
  CAST(row_number() OVER (ORDER BY contig) AS INTEGER) AS rank
FROM fragments WHERE start >= 0 GROUP BY contig"""

CONTIG_EXTENTS_COMPAT_SQL = _with(FRAGMENTS_CTE) + """,
kept AS (SELECT * FROM fragments WHERE start >= 0),
n AS (SELECT greatest(count(*), 1) AS n FROM kept)
SELECT contig AS name, min(start) AS start, max(start + contig_length // n.n) AS "end",
  CAST(row_number() OVER (ORDER BY contig) AS INTEGER) AS rank
FROM kept, n GROUP BY contig"""

CONTIG_READ_COUNTS_SQL = _with(ALIGNMENTS_CTE) + """
SELECT contig, max(contig_length) AS contig_length, count(*) FILTER (WHERE flag & 4 = 0) AS mapped,
  count(*) FILTER (WHERE flag & 4 <> 0) AS unmapped
FROM alignments GROUP BY contig"""

FLAG_STATS_SQL = _with(ALIGNMENTS_CTE) + """,
g AS (SELECT NULLIF(read_group, '') AS read_group, flag, contig, mate_contig,
        flag & 256 = 0 AND flag & 2048 = 0 AND flag & 1 <> 0 AS p FROM alignments)
SELECT read_group, count(*) AS total,
  count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
  count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary,
  count(*) FILTER (WHERE flag & 1024 <> 0) AS duplicates,
  count(*) FILTER (WHERE flag & 4 = 0) AS mapped,
  count(*) FILTER (WHERE p) AS paired,
  count(*) FILTER (WHERE p AND flag & 64 <> 0) AS read1,
  count(*) FILTER (WHERE p AND flag & 128 <> 0) AS read2,
  count(*) FILTER (WHERE p AND flag & 2 <> 0 AND flag & 4 = 0) AS properly_paired,
  count(*) FILTER (WHERE p AND flag & 12 = 0) AS both_mapped,
  count(*) FILTER (WHERE p AND flag & 8 <> 0 AND flag & 4 = 0) AS singletons,
  count(*) FILTER (WHERE p AND flag & 12 = 0 AND mate_contig <> contig) AS mate_other_contig
FROM g GROUP BY read_group"""

INSERT_SIZE_HISTOGRAM_SQL = _with(ALIGNMENTS_CTE) + """
SELECT NULLIF(read_group, '') AS read_group, abs(insert_size) AS insert_size, count(*) AS reads
FROM alignments
WHERE flag & 67 = 67 AND flag & 2308 = 0 AND insert_size IS NOT NULL AND insert_size <> 0
GROUP BY ALL"""

VARIANT_TYPE_COUNTS_SQL = _with(VARIANTS_CTE) + """,
k AS (SELECT *, CASE WHEN alt_allele IS NULL THEN 'none' WHEN starts_with(alt_allele, '<') THEN 'symbolic'
    WHEN length(ref_allele) = 1 AND length(alt_allele) = 1 THEN 'snv'
    WHEN length(ref_allele) = length(alt_allele) THEN 'mnv'
    WHEN length(alt_allele) > length(ref_allele) THEN 'insertion' ELSE 'deletion' END AS kind FROM variants)
SELECT contig, kind, count(*) AS alleles, count(DISTINCT {'s': start, 'e': "end", 'r': ref_allele}) AS sites
FROM k GROUP BY contig, kind"""

SAMPLE_CONTIG_DEPTH_SQL = """
WITH kept AS (
  SELECT recordGroupSample AS sample, contigName AS contig, start, "end" FROM aligned_reads
  WHERE contigName IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL AND readMapped
    AND NOT secondaryAlignment AND NOT supplementaryAlignment AND NOT duplicateRead),
lens AS (SELECT contigName AS contig, max(contigLength) AS len FROM aligned_reads GROUP BY contigName)
SELECT k.sample, k.contig, count(*) AS reads, CAST(sum(k."end" - k.start) AS BIGINT) AS aligned_bases,
  CASE WHEN max(l.len) > 0 THEN sum(k."end" - k.start) / max(l.len) END AS mean_depth
FROM kept k LEFT JOIN lens l ON k.contig = l.contig GROUP BY k.sample, k.contig"""

PRESENT_TABLES = "('aligned_reads', 'reference_fragments', 'called_variants')"

OPEN_TRACKS_SQL = f"""
SELECT track_id, file_type, file_path IN {PRESENT_TABLES} AS present, file_path IN {PRESENT_TABLES} AS layout_ok,
  CASE file_path WHEN 'aligned_reads' THEN (SELECT count(*) FROM aligned_reads)
    WHEN 'reference_fragments' THEN (SELECT count(*) FROM reference_fragments)
    WHEN 'called_variants' THEN (SELECT count(*) FROM called_variants) END AS rows
FROM track_catalog"""


def _track_stats(table: str, source: str, score: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, count(*) AS n,
    (SELECT sum(span) FROM (SELECT max("end") - min(start) AS span FROM {source}
       WHERE contig IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL GROUP BY contig)) AS span,
    min({score}) AS smin, max({score}) AS smax, avg({score}) AS smean, stddev_pop({score}) AS ssd
  FROM {source} WHERE contig IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL"""


GLOBAL_TRACK_STATS_SQL = _with(ALIGNMENTS_CTE, FRAGMENTS_CTE, VARIANTS_CTE) + f""",
stats AS ({_track_stats('aligned_reads', 'alignments', 'CAST(mapq AS DOUBLE)')}
  UNION ALL {_track_stats('reference_fragments', 'fragments', 'CAST(NULL AS DOUBLE)')}
  UNION ALL {_track_stats('called_variants', 'variants', 'CAST(NULL AS DOUBLE)')})
SELECT c.track_id, c.file_type, s.n AS feature_count,
  CASE WHEN s.span <> 0 THEN s.n / s.span END AS feature_density,
  s.smin AS score_min, s.smax AS score_max, s.smean AS score_mean, s.ssd AS score_stddev
FROM track_catalog c JOIN stats s ON c.file_path = s.table_name"""

ANSWERABLE_CTE = f"""
firsts AS (
  SELECT * FROM region_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, track_id NULLS FIRST,
    contig NULLS FIRST, start NULLS FIRST, "end" NULLS FIRST, requested_at NULLS FIRST, client_id NULLS FIRST) = 1),
answerable AS (
  SELECT f.*, c.file_type, c.file_path FROM firsts f JOIN track_catalog c ON f.track_id = c.track_id
  WHERE c.file_path IN {PRESENT_TABLES} AND f."end" IS NOT NULL AND f.start <= f."end")"""

PAIRS_CTE = """
pairs AS (
  SELECT q.request_id, q.track_id, q.file_type, t.contig AS feature_contig, t.start AS feature_start,
    t."end" AS feature_end, t.read_name AS feature_label, CAST(t.mapq AS DOUBLE) AS score
  FROM answerable q JOIN alignments t ON q.file_path = 'aligned_reads' AND t.contig = q.contig
    AND t.start < q."end" AND t."end" > q.start
  UNION ALL
  SELECT q.request_id, q.track_id, q.file_type, t.contig, t.start, t."end", CAST(t.fragment_number AS VARCHAR),
    CAST(NULL AS DOUBLE)
  FROM answerable q JOIN fragments t ON q.file_path = 'reference_fragments' AND t.contig = q.contig
    AND t.start < q."end" AND t."end" > q.start
  UNION ALL
  SELECT q.request_id, q.track_id, q.file_type, t.contig, t.start, t."end", t.alt_allele, CAST(NULL AS DOUBLE)
  FROM answerable q JOIN variants t ON q.file_path = 'called_variants' AND t.contig = q.contig
    AND t.start < q."end" AND t."end" > q.start)"""

_REQUEST_BASE = _with(ALIGNMENTS_CTE, FRAGMENTS_CTE, VARIANTS_CTE, ANSWERABLE_CTE, PAIRS_CTE)

REQUEST_FEATURES_SQL = _REQUEST_BASE + """
SELECT request_id, track_id, file_type, feature_contig, feature_start, feature_end, feature_label FROM pairs"""

REGION_STATS_SQL = _REQUEST_BASE + """
SELECT a.request_id, count(p.request_id) AS feature_count,
  CASE WHEN a."end" <> a.start THEN count(p.request_id) / (a."end" - a.start) END AS feature_density,
  min(p.score) AS score_min, max(p.score) AS score_max, avg(p.score) AS score_mean, stddev_pop(p.score) AS score_stddev
FROM answerable a LEFT JOIN pairs p ON a.request_id = p.request_id
GROUP BY a.request_id, a.start, a."end" """

REQUEST_FEATURE_COUNTS_SQL = _REQUEST_BASE + """
SELECT a.request_id, a.track_id, a."end" - a.start AS width, count(p.request_id) AS features,
  (epoch_us(a.received_at) - epoch_us(a.requested_at)) / 1000000.0 AS delay_seconds
FROM answerable a LEFT JOIN pairs p ON a.request_id = p.request_id
GROUP BY a.request_id, a.track_id, a.start, a."end", a.received_at, a.requested_at"""

REGION_FEATURE_DENSITIES_SQL = _REQUEST_BASE + """,
bins AS (
  SELECT request_id, CAST(b AS INTEGER) AS bin, start + b * 1000 AS bin_start,
    least("end", start + (b + 1) * 1000) AS bin_end
  FROM (SELECT request_id, start, "end", unnest(range(0, CAST(ceil(("end" - start) / 1000.0) AS BIGINT))) AS b
        FROM answerable WHERE "end" > start))
SELECT b.request_id, b.bin, b.bin_start, b.bin_end, count(p.request_id) AS features
FROM bins b LEFT JOIN pairs p ON b.request_id = p.request_id AND p.feature_start < b.bin_end
  AND p.feature_end > b.bin_start
GROUP BY b.request_id, b.bin, b.bin_start, b.bin_end"""

ORIGINAL_ANSWER_AUDIT_SQL = _with(FRAGMENTS_CTE, ANSWERABLE_CTE) + """,
f AS (SELECT DISTINCT contig, start, "end", start + contig_length // fragment_count AS estimated FROM fragments),
q AS (SELECT a.* FROM answerable a JOIN track_catalog t USING (track_id) WHERE t.file_type = 'Reference'),
h AS (SELECT q.request_id, coalesce(f."end" > q.start, false) AS t, coalesce(f.estimated > q.start, false) AS o
      FROM q LEFT JOIN f ON f.contig = q.contig AND f.start < q."end")
SELECT request_id, count_if(t) AS true_fragments, count_if(o) AS original_fragments, count_if(t AND NOT o) AS missed,
  count_if(o AND NOT t) AS extra FROM h GROUP BY request_id"""

TOP_REQUESTED_REGIONS_SQL = _with(ANSWERABLE_CTE) + """,
touched AS (
  SELECT track_id, contig, unnest(range(CAST(floor(start / 10000.0) AS BIGINT),
    CAST(floor(("end" - 1) / 10000.0) AS BIGINT) + 1)) AS "window"
  FROM answerable WHERE "end" > start),
counts AS (SELECT track_id, contig, "window", count(*) AS requests FROM touched GROUP BY ALL)
SELECT track_id, CAST(rank AS INTEGER) AS rank, contig, "window", requests FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY requests DESC, contig, "window") AS rank FROM counts)
WHERE rank <= 20"""

REQUEST_VALIDATION_SQL = f"""
WITH r AS (SELECT *, min(received_at) OVER (PARTITION BY request_id) AS first_at FROM region_requests),
present AS (SELECT track_id FROM track_catalog WHERE file_path IN {PRESENT_TABLES}),
refc AS (SELECT DISTINCT contigName AS c FROM reference_fragments)
SELECT request_id, received_at,
  CASE WHEN received_at > first_at THEN 'retry'
    WHEN track_id NOT IN (SELECT track_id FROM present) THEN 'unknown_track'
    WHEN "end" IS NULL THEN 'null_end' WHEN start > "end" THEN 'reversed' END AS reason,
  CASE WHEN start < 0 THEN 'negative_start'
    WHEN contig NOT IN (SELECT c FROM refc) AND lower(trim(contig)) IN (SELECT lower(trim(c)) FROM refc)
      THEN 'contig_spelling'
    WHEN contig NOT IN (SELECT c FROM refc) THEN 'unknown_contig' END AS warning,
  (received_at <= first_at AND track_id IN (SELECT track_id FROM present) AND "end" IS NOT NULL
    AND start <= "end") AS ok
FROM r"""

COUNTED_READS = """SELECT contig, start, "end" FROM alignments
  WHERE flag & 3332 = 0 AND contig IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL"""

COVERAGE_BINS_SQL = _with(ALIGNMENTS_CTE, DICTIONARY_CTE) + f""",
bins AS (
  SELECT contig, CAST(b AS INTEGER) AS bin, b * 1000 AS bin_start, least(contig_length, (b + 1) * 1000) AS bin_end
  FROM (SELECT contig, contig_length, unnest(range(0, CAST(ceil(contig_length / 1000.0) AS BIGINT))) AS b
        FROM dictionary WHERE contig_length > 0)),
reads AS ({COUNTED_READS})
SELECT b.contig, b.bin, b.bin_start, b.bin_end,
  CAST(coalesce(sum(CASE WHEN r.contig IS NOT NULL THEN least(r."end", b.bin_end) - greatest(r.start, b.bin_start) END),
    0) AS BIGINT) AS covered_bases,
  coalesce(sum(CASE WHEN r.contig IS NOT NULL THEN least(r."end", b.bin_end) - greatest(r.start, b.bin_start) END), 0)
    / (b.bin_end - b.bin_start) AS mean_depth
FROM bins b LEFT JOIN reads r ON r.contig = b.contig AND r.start < b.bin_end AND r."end" > b.bin_start
GROUP BY b.contig, b.bin, b.bin_start, b.bin_end"""

COVERAGE_ISLANDS_SQL = _with(ALIGNMENTS_CTE) + f""",
r AS ({COUNTED_READS} AND "end" > start),
o AS (SELECT *, max("end") OVER (PARTITION BY contig ORDER BY start, "end"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r),
g AS (SELECT *, sum(CASE WHEN prev_max IS NULL OR start > prev_max THEN 1 ELSE 0 END)
        OVER (PARTITION BY contig ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS gid FROM o)
SELECT contig, min(start) AS island_start, max("end") AS island_end, count(*) AS reads FROM g GROUP BY contig, gid"""

COVERAGE_ISLANDS_BY_SAMPLE_SQL = """
WITH r AS (SELECT recordGroupSample AS sample, contigName AS contig, start, "end" FROM aligned_reads
  WHERE readMapped AND NOT secondaryAlignment AND NOT supplementaryAlignment AND NOT duplicateRead
    AND contigName IS NOT NULL AND "end" > start),
o AS (SELECT *, max("end") OVER (PARTITION BY sample, contig ORDER BY start, "end"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r),
g AS (SELECT *, sum(CASE WHEN prev_max IS NULL OR start > prev_max THEN 1 ELSE 0 END)
        OVER (PARTITION BY sample, contig ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS gid FROM o)
SELECT sample, contig, min(start) AS island_start, max("end") AS island_end, count(*) AS reads
FROM g GROUP BY sample, contig, gid"""

VARIANT_READ_DEPTH_SQL = _with(ALIGNMENTS_CTE, VARIANTS_CTE) + f""",
sites AS (SELECT contig, start, "end", count(DISTINCT alt_allele) AS alleles FROM variants GROUP BY ALL),
reads AS ({COUNTED_READS})
SELECT s.contig, s.start, s."end", s.alleles, count(r.contig) AS reads
FROM sites s LEFT JOIN reads r ON r.contig = s.contig AND r.start < s."end" AND r."end" > s.start
GROUP BY s.contig, s.start, s."end", s.alleles"""

VARIANT_REFERENCE_CHECK_SQL = _with(FRAGMENTS_CTE, VARIANTS_CTE) + """,
frags AS (SELECT DISTINCT ON (contig, start) contig, start, "end", sequence FROM fragments),
lens AS (SELECT contig, max(contig_length) AS len FROM fragments GROUP BY contig),
v AS (SELECT row_number() OVER () AS rid, * FROM variants WHERE alt_allele IS NULL OR NOT starts_with(alt_allele, '<')),
pieces AS (
  SELECT v.rid, f.start AS fs,
    substr(f.sequence, CAST(greatest(v.start, f.start) - f.start + 1 AS BIGINT),
      CAST(least(v.start + length(v.ref_allele), f."end") - greatest(v.start, f.start) AS BIGINT)) AS piece
  FROM v JOIN frags f ON f.contig = v.contig AND f.start < v.start + length(v.ref_allele) AND f."end" > v.start),
txt AS (SELECT rid, upper(string_agg(piece, '' ORDER BY fs)) AS ref FROM pieces GROUP BY rid),
checked AS (
  SELECT v.*, t.ref, CASE WHEN l.len IS NULL THEN 'unknown_contig'
      WHEN v.start + length(v.ref_allele) > l.len THEN 'out_of_range'
      WHEN upper(v.ref_allele) = coalesce(t.ref, '') THEN 'match' ELSE 'mismatch' END AS status
  FROM v LEFT JOIN lens l ON v.contig = l.contig LEFT JOIN txt t ON v.rid = t.rid)
SELECT contig, start, ref_allele, alt_allele,
  CASE WHEN status IN ('match', 'mismatch') THEN coalesce(ref, '') END AS reference, status
FROM checked"""

CONTIG_SEQUENCES_SQL = _with(FRAGMENTS_CTE) + """,
d AS (SELECT DISTINCT * FROM fragments)
SELECT contig, max(contig_length) AS contig_length, CAST(sum(length(sequence)) AS BIGINT) AS assembled_length,
  (count(*) = max(fragment_count) AND count(DISTINCT fragment_number) = max(fragment_count)
   AND min(fragment_count) = max(fragment_count) AND min(fragment_number) = 0
   AND max(fragment_number) = max(fragment_count) - 1 AND sum(length(sequence)) = max(contig_length)) AS complete,
  CASE WHEN sum(length(sequence)) - sum(length(sequence) - length(regexp_replace(sequence, '[Nn]', '', 'g'))) > 0
    THEN sum(length(sequence) - length(regexp_replace(sequence, '[GCgc]', '', 'g')))
      / (sum(length(sequence)) - sum(length(sequence) - length(regexp_replace(sequence, '[Nn]', '', 'g')))) END
    AS gc_fraction,
  string_agg(sequence, '' ORDER BY fragment_number, sequence) AS sequence
FROM d GROUP BY contig"""

CIGAR_SPAN = """coalesce(list_sum(list_transform(regexp_extract_all({c}, '([0-9]+)[MDN=X]', 1),
  lambda x: CAST(x AS BIGINT))), 0)"""
CIGAR_QUERY = """coalesce(list_sum(list_transform(regexp_extract_all({c}, '([0-9]+)[MIS=X]', 1),
  lambda x: CAST(x AS BIGINT))), 0)"""

ALIGNMENT_TRACK_VALIDATION_SQL = f"""
WITH p AS (
  SELECT readName AS read_name, contigName AS contig, start, 'end_mismatch' AS problem FROM aligned_reads
  WHERE start IS NOT NULL AND "end" IS NOT NULL AND cigar IS NOT NULL AND "end" <> start + {CIGAR_SPAN.format(c='cigar')}
  UNION ALL SELECT readName, contigName, start, 'cigar_length' FROM aligned_reads
  WHERE cigar IS NOT NULL AND sequence IS NOT NULL AND {CIGAR_QUERY.format(c='cigar')} <> length(sequence)
  UNION ALL SELECT readName, contigName, start, 'qual_length' FROM aligned_reads
  WHERE qual IS NOT NULL AND sequence IS NOT NULL AND length(qual) <> length(sequence)
  UNION ALL SELECT readName, contigName, start, 'beyond_contig' FROM aligned_reads WHERE "end" > contigLength
  UNION ALL SELECT readName, contigName, start, 'mapped_without_position' FROM aligned_reads
  WHERE readMapped AND start IS NULL
  UNION ALL SELECT readName, contigName, start, 'empty_read_group' FROM aligned_reads WHERE recordGroupName = '')
SELECT * FROM p"""

SAM_LINES_CTE = """
l AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line FROM sam_lines),
l2 AS (SELECT * FROM l WHERE line <> ''),
sq AS (
  SELECT file_path, line_no,
    substr(list_filter(string_split(line, chr(9)), lambda f: starts_with(f, 'SN:'))[1], 4) AS contig,
    TRY_CAST(substr(list_filter(string_split(line, chr(9)), lambda f: starts_with(f, 'LN:'))[1], 4) AS BIGINT)
      AS contig_length
  FROM l2 WHERE starts_with(line, '@SQ'))"""

INT_FIELD = "(regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS {t}) IS NOT NULL)"

CONVERT_SAM_SQL = _with(SAM_LINES_CTE) + f""",
rec AS (SELECT file_path, string_split(line, chr(9)) AS f FROM l2 WHERE NOT starts_with(line, '@')),
ok AS (SELECT * FROM rec WHERE len(f) >= 11 AND {' AND '.join(INT_FIELD.format(i=i, t=t) for i, t in ((2, 'INTEGER'), (4, 'BIGINT'), (5, 'INTEGER'), (8, 'BIGINT'), (9, 'BIGINT')))}),
parsed AS (
  SELECT file_path, f[1] AS read_name, CAST(f[2] AS INTEGER) AS flag, NULLIF(f[3], '*') AS contig,
    CASE WHEN CAST(f[4] AS BIGINT) <> 0 AND f[3] <> '*' THEN CAST(f[4] AS BIGINT) - 1 END AS start,
    NULLIF(f[6], '*') AS cigar, CAST(f[5] AS INTEGER) AS mapq0, f[7] AS rnext, CAST(f[8] AS BIGINT) AS pnext,
    CAST(f[9] AS BIGINT) AS insert_size, NULLIF(f[10], '*') AS sequence, NULLIF(f[11], '*') AS qual,
    substr(list_filter(f[12:], lambda t: starts_with(t, 'RG:Z:'))[1], 6) AS read_group
  FROM ok),
lens AS (SELECT file_path, contig, max(contig_length) AS contig_length FROM sq GROUP BY ALL)
SELECT p.read_name, p.flag, p.contig, p.start,
  CASE WHEN p.cigar IS NOT NULL THEN p.start + {CIGAR_SPAN.format(c='p.cigar')} END AS "end",
  CASE WHEN p.mapq0 <> 255 THEN p.mapq0 END AS mapq, p.cigar,
  CASE WHEN p.rnext = '=' THEN p.contig WHEN p.rnext <> '*' THEN p.rnext END AS mate_contig,
  CASE WHEN p.pnext <> 0 THEN p.pnext - 1 END AS mate_start, p.insert_size, p.sequence, p.qual, p.read_group,
  s.contig_length
FROM parsed p LEFT JOIN lens s ON p.file_path = s.file_path AND p.contig = s.contig"""

SAM_FILE_HEADERS_SQL = _with(SAM_LINES_CTE) + """,
hd AS (SELECT file_path, arg_min(substr(list_filter(string_split(line, chr(9)), lambda f: starts_with(f, 'SO:'))[1], 4),
         line_no) AS sort_order
       FROM l2 WHERE starts_with(line, '@HD') GROUP BY file_path),
rg AS (SELECT file_path, CAST(count(*) FILTER (WHERE starts_with(line, '@RG')) AS INTEGER) AS read_groups
       FROM l2 WHERE starts_with(line, '@') GROUP BY file_path)
SELECT s.file_path, CAST(row_number() OVER (PARTITION BY s.file_path ORDER BY s.line_no) - 1 AS INTEGER) AS ref_index,
  s.contig, s.contig_length, hd.sort_order, rg.read_groups
FROM sq s LEFT JOIN hd ON s.file_path = hd.file_path LEFT JOIN rg ON s.file_path = rg.file_path"""

CONVERT_VCF_SQL = """
WITH l AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line FROM vcf_lines),
rec AS (SELECT string_split(line, chr(9)) AS f FROM l WHERE line <> '' AND NOT starts_with(line, '#')),
ok AS (SELECT * FROM rec WHERE len(f) >= 8 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) >= 1)
SELECT f[1] AS contig, CAST(f[2] AS BIGINT) - 1 AS start,
  coalesce(TRY_CAST(substr(list_filter(string_split(f[8], ';'), lambda x: starts_with(x, 'END='))[1], 5) AS BIGINT),
    CAST(f[2] AS BIGINT) - 1 + length(f[4])) AS "end",
  f[4] AS ref_allele,
  unnest(CASE WHEN f[5] = '.' THEN [CAST(NULL AS VARCHAR)] ELSE string_split(f[5], ',') END) AS alt_allele
FROM ok"""

FASTA_LINES_CTE = """
l AS (SELECT file_path, line_no, line, starts_with(line, '>') AS hdr, regexp_replace(line, '\\r+$', '') AS txt,
        strlen(line) + 1 AS bytes FROM fasta_lines),
s AS (SELECT *, sum(bytes) OVER w - bytes AS off, max(CASE WHEN hdr THEN line_no END) OVER w AS hline
      FROM l WINDOW w AS (PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING)),
heads AS (SELECT file_path, line_no AS hline, regexp_extract(txt, '^>(\\S*)', 1) AS contig FROM s WHERE hdr),
seqs AS (SELECT * FROM s WHERE NOT hdr AND hline IS NOT NULL AND length(txt) > 0)"""

FASTA_INDEX_SQL = _with(FASTA_LINES_CTE) + """,
per AS (SELECT file_path, hline, sum(length(txt)) AS length, arg_min(off, line_no) AS off,
          arg_min(length(txt), line_no) AS line_bases, arg_min(bytes, line_no) AS line_width
        FROM seqs GROUP BY file_path, hline)
SELECT h.file_path, h.contig, CAST(coalesce(p.length, 0) AS BIGINT) AS length, CAST(p.off AS BIGINT) AS offset,
  CAST(p.line_bases AS INTEGER) AS line_bases, CAST(p.line_width AS INTEGER) AS line_width
FROM heads h LEFT JOIN per p ON h.file_path = p.file_path AND h.hline = p.hline"""

CONVERT_FASTA_SQL = _with(FASTA_LINES_CTE) + """,
contigs AS (SELECT h.contig, string_agg(q.txt, '' ORDER BY q.line_no) AS seq
            FROM heads h JOIN seqs q ON h.file_path = q.file_path AND h.hline = q.hline GROUP BY h.file_path, h.hline, h.contig),
frags AS (SELECT contig, seq, unnest(range(0, CAST(ceil(length(seq) / 10000.0) AS BIGINT))) AS k FROM contigs)
SELECT contig, k * 10000 AS start, k * 10000 + length(substr(seq, CAST(k * 10000 + 1 AS BIGINT), 10000)) AS "end",
  CAST(k AS INTEGER) AS fragment_number, CAST(ceil(length(seq) / 10000.0) AS INTEGER) AS fragment_count,
  CAST(length(seq) AS BIGINT) AS contig_length, substr(seq, CAST(k * 10000 + 1 AS BIGINT), 10000) AS sequence
FROM frags"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
