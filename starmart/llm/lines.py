"""Fuzzy line-level deduplication using only DataFrame and SQL functions.

1. Exact deduplication: lines are normalised to their words, and identical lines are reduced to
   their first occurrence. Only numeric data is shuffled.
2. Candidate generation: lines are bucketed by each of their rarest word shingles. An edit changes
   only the shingles it overlaps, and each line goes into one more bucket than the allowed edits can
   affect, so every similar pair shares a bucket (prefix filtering, Chaudhuri et al., 2006). A pair
   shares nothing rarer than its first common shingle, so it is a candidate only if both lines have
   enough more frequent shingles left (positional filtering, Xiao et al., 2008). Pairs that also
   shared their previous bucket are skipped, and a word bitmap prunes pairs that merely quote the
   same passage (bitmap filtering, Sandes et al., 2017).
3. Verification: a candidate pair matches if its word-level edit similarity meets the threshold.
   Lines in a large bucket are first compared with its pivots, and then only with lines that the
   pivots have not already connected them to. A large cluster of near-duplicates therefore costs a
   few comparisons per line, even among many unrelated lines.
4. Removal: each connected component keeps its first occurrence, and the documents are rebuilt
   without the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    Materializer,
    document_key,
    select_keyed_texts,
    settle,
    unique_column_name,
    working_tables,
)
from starmart.llm.words import WORD_PATTERN, normalised_words_sql
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join
from starmart.runtime import union_all

_LINES = r"split(coalesce(text, ''), '\n')"

# The shingles are larger than the input text, so they are counted sequentially in this many hash slices.
_SLICES = 4

# Edit distance takes quadratic time, so lines are first compared in chunks of this many words.
_SHORT_PIECE, _LONG_PIECE = 16, 512

# Buckets with more lines than this sample about this many random pivots, plus one per size class.
_PANEL = 16
_SIZE_CLASS = "int(log(1.05, line.size))"

# Positional and repeated-pair filters. A matching pair passes both in the bucket of its rarest shared shingle.
_ENOUGH_LEFT = "one_rank >= other_needs AND other_rank >= one_needs"
_NOT_JUST_MET = "coalesce(one_previous != other_previous, true)"

# Names of the 64-bit fields that make up a line's bitmap.
_PARITIES = [f"parity{i}" for i in range(8)]

# Aggregates that summarise a cluster, so that a line can be ruled out against all of its members at once.
_OUTLINE = (
    "if(count(previous) = count(*) AND min(previous) = max(previous), min(previous), NULL) AS previous",
    "min(line.size) AS shortest",
    "max(line.size) AS longest",
    *(f"bit_and(line.{name}) AS {name}_all" for name in _PARITIES),
    *(f"bit_or(line.{name}) AS {name}_any" for name in _PARITIES),
)


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for fuzzy line matching.

    Two lines match if and only if their word-level edit distance is at most ``1 - min_similarity``
    times the longer line's word count. ``crowded`` is the bucket size above which pivots are used;
    it doesn't affect the result.
    """

    min_similarity: float = 0.8
    crowded: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("Need 0 < min_similarity <= 1.")

    @property
    def shingle_words(self) -> int:
        """The largest shingle size, up to three words, at which matching lines are guaranteed to share a shingle."""
        return max(
            length for length in (1, 2, 3) if length * (1 - self.min_similarity) <= 1
        )

    @property
    def spoilable(self) -> str:
        """SQL for the maximum number of shingles of ``line`` that a matching line of any length can lack."""
        return self._editable(f"{self.shingle_words}L * line.size")

    @property
    def edits_allowed(self) -> str:
        """SQL for the maximum edit distance at which the lines ``one`` and ``other`` match."""
        return self._editable("greatest(one.size, other.size)")

    @property
    def comparable(self) -> str:
        """SQL predicate that prunes pairs by edit distance lower bounds, before their words are joined in."""
        bit_diffs = [f"one.{name} ^ other.{name}" for name in _PARITIES]
        return self._may_link(bit_diffs, "abs(one.size - other.size)", "other.size")

    @property
    def within_reach(self) -> str:
        """SQL predicate on a cluster summary that is false only if ``one`` fails ``comparable`` for every member."""
        bit_diffs = [
            f"(one.{name} & ~{name}_any) | (~one.{name} & {name}_all)"
            for name in _PARITIES
        ]
        return self._may_link(
            bit_diffs, "greatest(0, shortest - one.size, one.size - longest)", "longest"
        )

    def _may_link(
        self, bit_diffs: Sequence[str], size_diff: str, other_size: str
    ) -> str:
        """Return a SQL predicate that checks an edit distance lower bound against the allowed edits.

        A substitution flips at most two bits. An insertion or deletion flips one and changes the size by one.
        """
        total_diff = " + ".join(
            [size_diff, *(f"bit_count({bits})" for bits in bit_diffs)]
        )
        max_edits = self._editable(f"greatest(one.size, {other_size})")
        return f"greatest(1, {size_diff}, ({total_diff} + 1) DIV 2) <= {max_edits}"

    def _editable(self, words: str) -> str:
        """Return SQL for ``floor(words * (1 - min_similarity))``, using integers because decimals are slow in joins."""
        return f"int({words} * {round(1_000_000 * (1 - round(self.min_similarity, 6)))}L DIV 1000000)"


def dedup_lines(
    docs: DataFrame,
    matching: LineDedupConfig = LineDedupConfig(),
    with_counts: bool = True,
) -> DataFrame:
    """Remove duplicate lines from ``text``, optionally adding the counts ``n_lines`` and ``n_lines_removed``.

    Each group of identical or matching lines keeps the occurrence with the smallest ``doc_id`` (nulls
    first) and line number. Ties between texts with the same id are broken by text hash. Retained lines
    keep their content and order, and lines without a letter or digit are never removed.

    Null text stays null and, like empty text, counts as zero lines. A text with all of its lines removed
    becomes empty. Texts and lines are never truncated. Rows with the same id and text are treated as one
    document and get the same result. Other columns pass through, except that the counts overwrite columns
    of the same name. Empty input produces empty output.
    """
    key_col, kept_col, lines_col = (
        unique_column_name(docs, name) for name in ("doc", "kept", "lines")
    )
    with working_tables(docs.sparkSession) as store:
        with working_tables(docs.sparkSession) as temp_store:
            distinct_lines = temp_store(_get_distinct_lines(select_keyed_texts(docs)))
            positions = store(distinct_lines.select("place"))
            isolated_ids = _find_isolated_lines(distinct_lines, matching, temp_store)
            candidates = store(
                distinct_lines.join(isolated_ids, F.expr("line.id = id"), "anti")
            )
        duplicates = connected_components(
            _find_similarity_edges(candidates, matching, store)
        ).selectExpr("node AS place")
        retained_by_doc = positions.join(duplicates, "place", "anti").groupBy(
            F.col("place.doc").alias(key_col)
        )
        retained_indices = settle(
            retained_by_doc.agg(F.collect_list("place.number").alias(kept_col))
        )

    non_word_indices = f"filter(sequence(0, size({lines_col}) - 1), n -> {lines_col}[n] NOT RLIKE {WORD_PATTERN})"
    joined = (
        docs.withColumn(key_col, document_key())
        .join(retained_indices, key_col, "left")
        .withColumn(lines_col, F.expr(_LINES))
    )
    with_indices = joined.withColumn(
        kept_col,
        F.expr(
            f"sort_array(concat(coalesce({kept_col}, array()), {non_word_indices}))"
        ),
    )
    output_exprs = {
        "text": rf"if(text IS NULL, NULL, array_join(transform({kept_col}, n -> {lines_col}[n]), '\n'))"
    }
    if with_counts:
        output_exprs["n_lines"] = f"if(text != '', bigint(size({lines_col})), 0)"
        output_exprs["n_lines_removed"] = (
            f"bigint(size({lines_col}) - size({kept_col}))"
        )
    return with_indices.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    ).drop(key_col, kept_col, lines_col)


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised line's first position (``place``), hashed ``words`` and ``line`` (id, size)."""
    lines = texts.selectExpr(
        "doc", f"posexplode_outer({_LINES}) AS (number, text)"
    ).filter(f"text RLIKE {WORD_PATTERN}")
    tokenised = lines.selectExpr(
        "struct(doc, number) AS place", f"{normalised_words_sql('text')} AS words"
    )
    hashed = tokenised.selectExpr(
        "place",
        "xxhash64(words) AS digest",
        "transform(words, word -> hash(word)) AS words",
    )
    distinct_lines = hashed.groupBy("digest", "words").agg(
        F.min("place").alias("place")
    )
    line_expr = (
        "struct(monotonically_increasing_id() AS id, size(words) AS size) AS line"
    )
    return distinct_lines.selectExpr("place", "words", line_expr)


def _find_similarity_edges(
    candidates: DataFrame, matching: LineDedupConfig, store: Materializer
) -> DataFrame:
    """Return edges between line positions that give the same connected components as all matching pairs."""
    bucket = ["shingle"]
    rarest_shingles = store(_select_rarest_shingles(candidates, matching))
    entries = store(
        skew_join(
            rarest_shingles, _find_candidate_buckets(rarest_shingles), bucket
        ).join(_with_bitmaps(candidates), "id")
    )
    encoded_lines = store(
        _encode_words_as_chars(
            candidates.join(entries.select("id"), F.expr("line.id = id"), "semi")
        )
    )

    small_buckets = entries.filter(f"crowd <= {matching.crowded}").drop("id", "crowd")
    self_joined = _rename_for_join_side(small_buckets, "one").join(
        _rename_for_join_side(small_buckets, "other"), bucket
    )
    small_bucket_pairs = self_joined.filter(
        f"one.id < other.id AND {_ENOUGH_LEFT} AND {_NOT_JUST_MET}"
    ).select("one", "other")

    large_buckets = entries.filter(f"crowd > {matching.crowded}").drop("id")
    pivot_pairs = (
        _pair_with_pivots(large_buckets, _sample_pivots(large_buckets))
        .drop(*bucket)
        .union(_pair_with_likely_matches(large_buckets, matching))
    )
    pivot_components = connected_components(
        _verified(_get_candidate_pairs(pivot_pairs, matching), encoded_lines, matching)
    )
    cluster_filter = f"{_NOT_JUST_MET} AND {matching.within_reach}"
    cross_cluster_pairs = _across_families(
        large_buckets.drop("crowd"),
        encoded_lines,
        pivot_components,
        bucket,
        store,
        _OUTLINE,
        cluster_filter,
    )
    pairs = _get_candidate_pairs(
        small_bucket_pairs.union(
            cross_cluster_pairs.filter(_NOT_JUST_MET).select("one", "other")
        ),
        matching,
    )
    return _verified(pairs, encoded_lines, matching).union(pivot_components)


def _explode_shingles(lines: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``line`` and ``shingle`` rows, padding both ends so that every word is in ``shingle_words`` shingles."""
    end_positions = lines.selectExpr(
        "line",
        "words",
        f"explode(sequence(0, line.size + {shingle_words - 2})) AS last",
    )
    hash_args = ", ".join(
        f"coalesce(get(words, last - {offset}), 0)" for offset in range(shingle_words)
    )
    return end_positions.selectExpr("line", f"xxhash64({hash_args}) AS shingle")


def _find_isolated_lines(
    lines: DataFrame, matching: LineDedupConfig, store: Materializer
) -> DataFrame:
    """Return the ``id`` of each line with too many globally unique shingles to match any other line."""
    shingles = _explode_shingles(lines, matching.shingle_words)
    partial_counts = [lines.selectExpr("line.id", f"-{matching.spoilable} AS count")]
    for slice_id in range(_SLICES):
        grouped = shingles.filter(f"pmod(shingle, {_SLICES}) = {slice_id}").groupBy(
            "shingle"
        )
        unique_shingles = grouped.agg(
            F.count("*").alias("uses"), F.min("line.id").alias("id")
        ).filter("uses = 1")
        partial_counts.append(store(unique_shingles.groupBy("id").count()))
    return (
        union_all(partial_counts)
        .groupBy("id")
        .agg(F.sum("count").alias("excess"))
        .filter("excess > 0")
        .select("id")
    )


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Return ``id`` and the ``line`` struct, extended with a parity bitmap in which each word flips one bit."""
    words = lines.selectExpr("line.id", "explode(words) AS word")
    field_index = f"pmod(shiftright(word, 6), {len(_PARITIES)})"
    bit_mask = "shiftleft(1L, word & 63)"
    bitmap = ", ".join(
        f"bit_xor(if({field_index} = {i}, {bit_mask}, 0)) AS {name}"
        for i, name in enumerate(_PARITIES)
    )
    return words.groupBy("id").agg(
        F.expr(f"struct(id, int(count(*)) AS size, {bitmap}) AS line")
    )


def _select_rarest_shingles(lines: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return each line's ``id`` with its ``spoilable + 1`` rarest shingles, excluding those that occur only once.

    All lines use the same shingle ordering, so a matching pair's rarest shared shingle is returned for both.
    ``rank`` is the shingle's position in the line by descending frequency, and ``needs`` is the minimum shingle
    overlap for a match. ``previous`` is the line's next rarer shingle, if any.
    """
    min_overlap = (
        f"line.size + {matching.shingle_words - 1} - {matching.spoilable} AS needs"
    )
    shingles = _explode_shingles(lines, matching.shingle_words).selectExpr(
        "line.id", min_overlap, "shingle"
    )
    repeated = skew_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    window = "OVER (PARTITION BY id ORDER BY count DESC, shingle)"
    ranked = repeated.selectExpr(
        "*", f"row_number() {window} AS rank", f"lead(shingle) {window} AS previous"
    )
    return ranked.filter("rank >= needs AND previous IS DISTINCT FROM shingle").drop(
        "count"
    )


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return each ``shingle`` with its bucket size (``crowd``).

    Single-line buckets and buckets whose lines all share the same previous bucket are skipped.
    """
    buckets = entries.groupBy("shingle").agg(
        F.expr("count(*) AS crowd"),
        F.expr("count(previous) < count(*) OR min(previous) < max(previous) AS mixed"),
    )
    return buckets.filter("crowd > 1 AND mixed").drop("mixed")


def _sample_pivots(members: DataFrame, *within: Column) -> DataFrame:
    """Return ``shingle`` and one pseudo-random pivot ``line`` per bucket, or per group ``within`` each bucket."""
    pivots = members.groupBy("shingle", *within).agg(
        F.expr("min(struct(xxhash64(line.id), line)).line AS line")
    )
    return pivots.select("shingle", "line")


def _pair_with_pivots(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Join each bucket member (``one``) to its bucket's pivots (``other``) on ``shingle``."""
    return skew_join(
        members.selectExpr("shingle", "line AS one"),
        _rename_for_join_side(pivots, "other"),
        "shingle",
    )


def _pair_with_likely_matches(
    members: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Pair each line (``one``) that is far from its largest bucket's pivot with up to three candidates (``other``).

    A single pivot rarely belongs to a minority cluster, so these lines are paired with comparable lines from a
    sample of the bucket: the nearest by bitmap; the shortest, which is the likeliest match for lines that quote
    a passage; and a random one, which connects the clusters formed around different pivots.
    """
    bit_diff_counts = (f"bit_count(one.{name} ^ other.{name})" for name in _PARITIES)
    total_diff = " + ".join(["abs(one.size - other.size)", *bit_diff_counts])
    large_buckets = members.filter(f"crowd > {_PANEL}")
    size_pivots = _sample_pivots(large_buckets, F.expr(_SIZE_CLASS))
    pivots = size_pivots.union(
        large_buckets.filter(f"pmod(xxhash64(line.id), crowd) < {_PANEL}").select(
            "shingle", "line"
        )
    )
    largest_bucket = large_buckets.groupBy("line").agg(
        F.expr("max(struct(crowd, shingle)).shingle AS shingle")
    )
    outliers = _pair_with_pivots(largest_bucket, _sample_pivots(size_pivots)).filter(
        f"{total_diff} > {matching.edits_allowed}"
    )
    pairs = _pair_with_pivots(outliers.selectExpr("shingle", "one AS line"), pivots)
    candidates = pairs.filter(f"one.id != other.id AND {matching.comparable}")
    sort_keys = (total_diff, "other.size", "xxhash64(one.id, other.id)")
    top_candidates = F.array(
        *(F.expr(f"min(struct({sort_key}, other)).other") for sort_key in sort_keys)
    )
    return (
        candidates.groupBy("one")
        .agg(top_candidates.alias("others"))
        .selectExpr("one", "explode(others) AS other")
    )


def _rename_for_join_side(entries: DataFrame, side: str) -> DataFrame:
    renames = {name: f"{side}_{name}" for name in ("rank", "needs", "previous")}
    return entries.withColumnsRenamed({"line": side, **renames})


def _get_candidate_pairs(pairs: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Filter to comparable ``one``/``other`` pairs, drop their bitmaps and deduplicate them across buckets."""
    line_structs = "struct(one.id, one.size), struct(other.id, other.size)"
    candidates = pairs.filter(f"one.id != other.id AND {matching.comparable}")
    return candidates.selectExpr(
        f"least({line_structs}) AS one", f"greatest({line_structs}) AS other"
    ).distinct()


def _encode_words_as_chars(lines: DataFrame) -> DataFrame:
    """Return ``line``, ``place`` and ``spelling``, which encodes each word as a single character.

    Word hashes are mapped onto about a million code points, each four bytes long in UTF-8.
    """
    code_points = (
        "transform(words, word -> lpad(hex(65536 + pmod(word, 1048576)), 8, '0'))"
    )
    encoded_expr = f"binary(decode(unhex(array_join({code_points}, '')), 'UTF-32'))"
    return lines.selectExpr("line", "place", f"{encoded_expr} AS spelling")


def _across_families(
    members: DataFrame,
    encoded_lines: DataFrame,
    pivot_components: DataFrame,
    bucket: list,
    store: Materializer,
    summary_exprs: Sequence[str] = (),
    cluster_filter: str = "true",
) -> DataFrame:
    """Return the pairs in each large bucket that its pivots haven't connected into one cluster (``family``).

    Pairs within a cluster are never generated. Lines probe only the larger clusters in their bucket, so the
    largest never fans out. The aggregates in ``summary_exprs`` summarise each cluster, and a line probes it
    only if ``cluster_filter`` holds for that summary.
    """
    clusters = encoded_lines.join(
        pivot_components, F.expr("place = node"), "left"
    ).selectExpr("line.id", "nvl(root, place) AS family")
    labelled = store(members.join(clusters, F.expr("line.id = id")).drop("id"))
    by_cluster = labelled.groupBy(*bucket, "family")
    probe_lines = skew_join(
        labelled, by_cluster.agg(F.expr("count(*) AS kin")), [*bucket, "family"]
    )
    cluster_stats = by_cluster.agg(
        *map(
            F.expr,
            [
                "count(*) AS rival_kin",
                "max(rank) AS rank",
                "min(needs) AS needs",
                *summary_exprs,
            ],
        )
    )
    probes = (
        skew_join(
            _rename_for_join_side(probe_lines, "one"),
            _rename_for_join_side(cluster_stats, "other").withColumnRenamed(
                "family", "rival"
            ),
            bucket,
        )
        .filter(
            f"{_ENOUGH_LEFT} AND (kin < rival_kin OR kin = rival_kin AND family < rival) AND {cluster_filter}"
        )
        .select("rival", *_rename_for_join_side(members, "one").columns)
    )
    target_lines = _rename_for_join_side(labelled, "other").withColumnRenamed(
        "family", "rival"
    )
    return skew_join(probes, target_lines, [*bucket, "rival"]).filter(_ENOUGH_LEFT)


def _verified(
    pairs: DataFrame, encoded_lines: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return the positions of the ``one``/``other`` pairs that meet the similarity threshold.

    Linear-time bounds resolve most pairs: the chunked edit distance is an upper bound, and the number
    of words in one line that are missing from the other is a lower bound.
    """
    for side, encoded_col in (("one", "a"), ("other", "b")):
        aliased = encoded_lines.selectExpr(
            f"line AS {side}", f"place AS {side}_place", f"spelling AS {encoded_col}"
        )
        pairs = skew_join(pairs, aliased, side)
    max_edits = matching.edits_allowed
    missing_words = "greatest(length(translate(string(a), string(b), '')), length(translate(string(b), string(a), '')))"
    is_match = f"""CASE WHEN {_distance_in_pieces(_SHORT_PIECE)} <= {max_edits} THEN true
                       WHEN {missing_words} > {max_edits} THEN false
                       WHEN {_distance_in_pieces(_LONG_PIECE)} <= {max_edits} THEN true
                       WHEN greatest(one.size, other.size) <= {_LONG_PIECE} THEN false
                       ELSE levenshtein(string(a), string(b), {max_edits}) >= 0 END"""
    return pairs.filter(is_match).select("one_place", "other_place")


def _distance_in_pieces(words: int) -> str:
    """Return SQL that sums the edit distances of the encoded lines ``a`` and ``b`` over chunks of ``words`` words."""
    chunk_a, chunk_b = (
        f"string(substr({encoded_col}, 4 * start + 1, {4 * words}))"
        for encoded_col in "ab"
    )
    offsets = f"sequence(0, greatest(one.size, other.size) - 1, {words})"
    return f"aggregate({offsets}, 0, (sum, start) -> sum + levenshtein({chunk_a}, {chunk_b}))"
