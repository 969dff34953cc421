"""Remove exact and near-duplicate lines across a corpus. No Python runs on executors.

1. Compute a MinHash signature over all character shingles of each distinct line, using a separate
   permutation per signature row. Hash each band of the signature to an LSH bucket.
2. Compare every line in a bucket with the bucket's leader, its most frequent line.
3. Compare lines outside their leader's component with the bucket's lines from other components, in
   batches of increasing size. Already connected lines are never paired, so a large cluster costs
   about one comparison per line without losing any connection within a bucket.
4. Verify candidate pairs by exact Jaccard similarity and merge them with union-find.

Lines and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from tramlake.llm.frames import (
    WORD_PATTERN,
    pack_columns,
    filter_bloom_matches,
    shuffle_cleanup_enabled,
    flag_bloom_matches,
    unchecked_arithmetic,
    unpack_columns,
)
from tramlake.llm.union_find import find, build_union_find_forest
from tramlake.runtime import materialize, materialize_and_count

_WHITESPACE = " \t\r"
_TURN_GROWTH = 256
_SKETCH_WORDS = 24
_FOLDED_WORDS = 4
_ROUNDING_TOLERANCE = 1e-9
_FRACTION_TOLERANCE = 1e-15
_HASH_MASK = (1 << 31) - 1
# The first MinHash pass considers about this many of the lowest hashes, plus this fraction of the rest.
_LOW_HASH_COUNT = 8
_LOW_HASH_FRACTION = 1 / 64
# Updating an aggregate costs far more than permuting a hash, so hashes are aggregated in blocks.
# Each block is permuted by a few multipliers at a time (a sweep), which keeps the hot path short.
# Much larger blocks or sweeps make Spark generate a method too long for the JVM to compile.
_HASH_COLUMNS = [f"draw_{i}" for i in range(36)]
_MULTIPLIER_COLUMNS = [f"factor_{i}" for i in range(5)]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Lines of similarity ``s`` share a bucket with probability ``1 - (1 - s ** rows) ** bands``:
    by default 99.1% at 0.8 and 99.998% at 0.9. Characters outside the Unicode BMP count as two.
    """

    threshold: float = 0.8
    shingle_length: int = 8
    bands: int = 12
    rows: int = 5

    def shingle_starts(self, encoded: str) -> str:
        """Return SQL for the shingle byte offsets. A line below the shingle length has just one."""
        return f"sequence(1, greatest(length({encoded}) - {2 * self.shingle_length - 1}, 1), 2)"

    def shingle(self, encoded: str, start: str) -> str:
        """Return SQL for one shingle's hash. The fixed-width encoding makes this constant time."""
        return f"xxhash64(substring({encoded}, {start}, {2 * self.shingle_length}))"

    def shingles(self, line: str) -> str:
        """Return SQL for the array of a line's shingle hashes."""
        hashes = f"transform({self.shingle_starts('bytes')}, i -> {self.shingle('bytes', 'i')})"
        return f"transform(array(encode({line}, 'UTF-16BE')), bytes -> {hashes})[0]"


def _document_key() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("edition")]


def _explode_lines(documents: DataFrame) -> DataFrame:
    indexed_lines = posexplode(split("text", "\n")).alias("position", "line")
    # Trimming a set of characters scans the whole line, whereas trimming only spaces does not.
    line = col("line")
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    trimmed = (
        when(~is_padded, line)
        .when(line.contains("\t") | line.contains("\r"), btrim(line, lit(_WHITESPACE)))
        .otherwise(trim(line))
    )
    return (
        documents.select(*_document_key(), "text")
        .select("doc_id", "edition", indexed_lines)
        .withColumn("line", trimmed)
        .filter("line <> ''")
        .withColumn("line_id", xxhash64("line"))
    )


def _bin_shingle_hashes(shingles: DataFrame, num_bins: int) -> DataFrame:
    """Split each shingle's hash into a ``bin`` index and an independent 31-bit hash, ``draw``."""
    return shingles.selectExpr(
        "line_id",
        f"shiftright(shiftrightunsigned(shingle, 32) * {num_bins}, 32) AS bin",
        f"int(shingle & {_HASH_MASK}) AS draw",
    )


def _to_signed_int_sql(value: str) -> str:
    """Return SQL that maps 31-bit values to even signed 32-bit integers, preserving order."""
    return f"({value}) * 2 - {_HASH_MASK + 1}"


def _permutation_multiplier(row_index: int) -> int:
    """Return an odd multiplier that permutes the signed hashes. Requires wraparound on overflow."""
    return int.from_bytes(sha256(str(row_index).encode()).digest()) & _HASH_MASK | 1


def _build_hash_blocks(
    lines: DataFrame, similarity: LineSimilarity, fraction: float
) -> DataFrame:
    """Return all shingle hashes, one block per row, padding each line with its last shingle.

    About ``fraction`` of a line's hashes, plus ``_LOW_HASH_COUNT``, fall below its ``bound``.
    """
    last_offset = (
        f"greatest(length(encoded) - {2 * similarity.shingle_length - 1}, 1) AS last"
    )
    bound = (
        f"bigint({_HASH_MASK + 1} * ({2 * _LOW_HASH_COUNT} / (last + 1) + {fraction}D))"
    )
    offsets = (f"least(start + {2 * i}, last)" for i in range(len(_HASH_COLUMNS)))
    hashes = (
        _to_signed_int_sql(f"{similarity.shingle('encoded', offset)} & {_HASH_MASK}L")
        for offset in offsets
    )
    return (
        lines.selectExpr("line_id", "edition", "encode(line, 'UTF-16BE') AS encoded")
        .selectExpr("*", last_offset)
        .selectExpr(
            "*", f"int(least({_to_signed_int_sql(bound)}, {_HASH_MASK})) AS bound"
        )
        .selectExpr(
            "*", f"explode(sequence(1, last, {2 * len(_HASH_COLUMNS)})) AS start"
        )
        .selectExpr("*", *map("int({}) AS {}".format, hashes, _HASH_COLUMNS))
    )


def _compute_block_minima(blocks: DataFrame, rows: int) -> DataFrame:
    """Return one row per block and ``sweep``, with the block's minimum hash for each multiplier."""
    sweeps = ", ".join(
        f"struct({sweep}, {', '.join(str(_permutation_multiplier(first_row + i)) for i in range(len(_MULTIPLIER_COLUMNS)))})"
        for sweep, first_row in enumerate(range(0, rows, len(_MULTIPLIER_COLUMNS)))
    )
    minima = (
        f"least(bound, {', '.join(f'{hash_column} * {multiplier}' for hash_column in _HASH_COLUMNS)}) AS least_{i}"
        for i, multiplier in enumerate(_MULTIPLIER_COLUMNS)
    )
    multipliers = (
        f"inline(array({sweeps})) AS (sweep, {', '.join(_MULTIPLIER_COLUMNS)})"
    )
    return blocks.selectExpr("*", multipliers).selectExpr("*", *minima)


def _compute_signatures(
    lines: DataFrame, similarity: LineSimilarity, low_only: bool
) -> DataFrame:
    """Compute each distinct line's MinHash ``signature``, stored as one hash per band.

    Also returns the line's occurrence count (``copies``) and one ``edition`` that contains it.

    With ``low_only``, only hashes below a low bound are considered, which saves most of the work.
    If any signature row has no such hash, ``has_gaps`` is true and the signature is ``[-1]``.
    Otherwise the signature is exact.
    """
    minhash_columns = [f"row_{i}" for i in range(similarity.bands * similarity.rows)]
    minima = (
        f"min(least_{i % len(_MULTIPLIER_COLUMNS)}) FILTER (WHERE sweep = {i // len(_MULTIPLIER_COLUMNS)}) AS {column}"
        for i, column in enumerate(minhash_columns)
    )
    occurrence_filter = "FILTER (WHERE sweep = 0 AND start = 1)"
    occurrence_aggs = [
        f"count(*) {occurrence_filter} AS copies",
        f"min(edition) {occurrence_filter} AS edition",
    ]
    band_hashes = ", ".join(
        f"xxhash64({start + 1}, {', '.join(minhash_columns[start : start + similarity.rows])})"
        for start in range(0, len(minhash_columns), similarity.rows)
    )
    signature = f"if(has_gaps, array(-1L), array({band_hashes})) AS signature"
    with unchecked_arithmetic(lines.sparkSession):
        return (
            _compute_block_minima(
                _build_hash_blocks(
                    lines, similarity, _LOW_HASH_FRACTION if low_only else 1.0
                ),
                len(minhash_columns),
            )
            .groupBy("line_id", "bound")
            .agg(*map(expr, [*occurrence_aggs, *minima]))
            .selectExpr("*", f"bound IN ({', '.join(minhash_columns)}) AS has_gaps")
            .selectExpr("line_id", "copies", "edition", "has_gaps", signature)
        )


def _explode_bands(signatures: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one row per line and band, or one with a null ``bucket`` for incomplete signatures."""
    is_complete = f"size(signature) = {similarity.bands} AND NOT has_gaps"
    buckets = f"explode_outer(if({is_complete}, signature, NULL)) AS bucket"
    return signatures.selectExpr("line_id", "copies", buckets)


def _assign_lsh_buckets(
    lines: DataFrame, similarity: LineSimilarity, documents: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct line and band, recomputing incomplete signatures in a full pass.

    If ``documents`` is given, that pass splits only about one document per incomplete signature.
    """
    initial_signatures = _compute_signatures(lines, similarity, low_only=True)
    initial_signatures, incomplete_count = materialize_and_count(
        initial_signatures, "has_gaps", "line-signatures"
    )
    buckets = _explode_bands(initial_signatures, similarity)
    if not incomplete_count:
        return buckets
    pending = initial_signatures.filter("has_gaps").select(
        "line_id", "copies", "edition"
    )
    pending = materialize(pending.hint("rebalance"), "pending-lines")
    if documents is not None:
        keyed_documents = documents.select(*_document_key(), "text")
        lines = _explode_lines(
            filter_bloom_matches(keyed_documents, pending, "edition")
        )
    pending_lines = (
        filter_bloom_matches(lines, pending, "line_id")
        .join(pending, "line_id", "semi")
        .hint("rebalance")
    )
    recomputed = _compute_signatures(pending_lines, similarity, low_only=False).drop(
        "copies", "edition"
    )
    recomputed = materialize(recomputed.join(pending, "line_id"), "line-signatures")
    return buckets.filter("bucket IS NOT NULL").union(
        _explode_bands(recomputed, similarity)
    )


def _find_candidate_buckets(buckets: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one line, along with the bucket ``size``."""
    sizes = buckets.groupBy("bucket").agg(expr("count(*) AS size")).filter("size > 1")
    sizes = materialize(sizes, "bucket-sizes")
    members = filter_bloom_matches(buckets.drop("copies"), sizes, "bucket").join(
        sizes, "bucket"
    )
    return materialize(members, "shared-buckets")


def _find_line_occurrences(
    lines: DataFrame, candidate_ids: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Find all occurrences of candidate and duplicate lines, retaining the text of candidates.

    The result may include Bloom filter false positives.
    """
    line_ids = materialize(
        candidate_ids.union(duplicate_ids).distinct(), "recurring-ids"
    )
    flagged = flag_bloom_matches(
        filter_bloom_matches(lines, line_ids, "line_id"), candidate_ids, "line_id"
    )
    occurrences = flagged.withColumn("line", expr("if(passes, line, NULL)")).drop(
        "passes"
    )
    return materialize(occurrences, "line-places")


def _build_candidates(
    occurrences: DataFrame, candidate_ids: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each candidate's text, occurrence count, distinct shingle count and parity sketch."""
    texts = (
        occurrences.filter("line IS NOT NULL")
        .groupBy("line_id")
        .agg(expr("any_value(line) AS line"), expr("count(*) AS copies"))
        .join(candidate_ids, "line_id")
    )
    texts = materialize(texts, "candidate-texts")
    # Spark codegen does not support lambdas, so hashing is kept in a separate projection.
    # Sorting deduplicates faster than a hash set, and an inner explode would recompute the hashes.
    hashed = texts.selectExpr(
        "line_id", f"sort_array({similarity.shingles('line')}) AS hashes"
    )
    shingles = hashed.selectExpr("*", "posexplode_outer(hashes) AS (place, shingle)")
    shingles = shingles.filter("NOT shingle <=> get(hashes, place - 1)")
    sketch_words = (
        f"coalesce(bit_xor(shiftleft(1L, draw)) FILTER (WHERE bin = {i}), 0)"
        for i in range(_SKETCH_WORDS)
    )
    sketches = (
        _bin_shingle_hashes(shingles, _SKETCH_WORDS)
        .groupBy("line_id")
        .agg(
            expr("count(*) AS shingles"),
            expr(f"array({', '.join(sketch_words)}) AS sketch"),
        )
    )
    return materialize(texts.join(sketches, "line_id"), "candidate-lines")


def _with_leaders_and_turns(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each bucket's leader and give its other lines a ``turn`` in [0, size) for batching."""
    leaders = (
        members.join(candidates.select("line_id", "copies"), "line_id")
        .groupBy("bucket")
        .agg(expr("max_by(line_id, struct(copies, line_id)) AS leader"))
    )
    followers = members.join(leaders.hint("rebalance"), "bucket").filter(
        "line_id <> leader"
    )
    scheduled = followers.selectExpr(
        "bucket", "line_id", "leader", "pmod(line_id, size) AS turn"
    )
    return materialize(scheduled, "bucket-turns")


def _with_folded_sketches(sketches: DataFrame) -> DataFrame:
    """XOR-fold each sketch into a few columns, giving a coarser sketch that is faster to compare."""
    sketch_words = [f"get(sketch, {i})" for i in range(_SKETCH_WORDS)]
    folded_words = (
        f"{' ^ '.join(sketch_words[i::_FOLDED_WORDS])} AS fold_{i}"
        for i in range(_FOLDED_WORDS)
    )
    return sketches.selectExpr("*", *folded_words)


def _similarity_prefilter(threshold: float, folded: bool = False) -> Column:
    """Build a similarity predicate on lines ``a`` and ``b`` that has no false negatives.

    Each distinct shingle flips one bit of a sketch. Shared shingles cancel, so the Hamming distance
    between two sketches is a lower bound on the number of shingles found in only one of the lines.
    """
    word_template, num_words = (
        ("{}.fold_{}", _FOLDED_WORDS)
        if folded
        else ("get({}.sketch, {})", _SKETCH_WORDS)
    )
    hamming_distance = " + ".join(
        f"bit_count({word_template.format('a', i)} ^ {word_template.format('b', i)})"
        for i in range(num_words)
    )
    max_distance_ratio = (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE
    return (
        expr(hamming_distance) <= expr("a.shingles + b.shingles") * max_distance_ratio
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct ``pairs`` of line ids whose Jaccard similarity meets the threshold."""
    # A union builds one hash set, whereas an intersection builds two.
    union_size = f"size(array_union({', '.join(map(similarity.shingles, ['a.line', 'b.line']))}))"
    overlap = f"a.shingles + b.shingles - {union_size}"
    # Solve overlap / (a + b - overlap) >= threshold for overlap so the union is computed only once.
    min_overlap_ratio = (
        similarity.threshold / (1 + similarity.threshold) - _FRACTION_TOLERANCE
    )
    is_similar = expr(overlap) >= expr("a.shingles + b.shingles") * min_overlap_ratio
    return (
        pairs.toDF("x", "y")
        .selectExpr("least(x, y) AS one", "greatest(x, y) AS other")
        .distinct()
        .join(candidates.alias("a"), expr("one = a.line_id"))
        .join(candidates.alias("b"), expr("other = b.line_id"))
        .filter(_similarity_prefilter(similarity.threshold) & is_similar)
        .select("one", "other")
    )


def _generate_candidate_pairs(
    followers: DataFrame, batch: range, threshold: float
) -> DataFrame:
    """Generate cross-component pairs for the lines in ``batch`` not connected to their leader.

    Pairs are limited to a single bucket and exclude those already compared in that bucket.
    """
    followers = _with_folded_sketches(followers)
    batch_lines = followers.filter(
        f"NOT is_led AND turn >= {batch.start} AND turn < {batch.stop}"
    )
    is_new_pair = expr(
        "a.bucket = b.bucket AND a.component <> b.component AND "
        "(b.is_led OR b.turn > a.turn OR b.turn = a.turn AND b.line_id > a.line_id)"
    )
    passes_prefilter = _similarity_prefilter(
        threshold, folded=True
    ) & _similarity_prefilter(threshold)
    with unchecked_arithmetic(followers.sparkSession):
        pairs = batch_lines.alias("a").join(
            followers.alias("b"), is_new_pair & passes_prefilter
        )
    return pairs.select("a.line_id", "b.line_id")


def _get_pending_followers(
    followers: DataFrame, forest: DataFrame, batch_start: int
) -> DataFrame:
    """Return the followers left to compare, in buckets where they span multiple components."""
    with_components = find(
        find(followers, forest, "line_id", "component"), forest, "leader", "led_set"
    )
    pending = with_components.selectExpr(
        *followers.columns, "component", "component = led_set AS is_led"
    )
    pending = pending.filter(f"is_led OR turn >= {batch_start}")
    bucket_flags = pending.groupBy("bucket").agg(
        expr("min(component) < max(component) AS is_mixed")
    )
    return pending.join(
        bucket_flags.filter("is_mixed").hint("rebalance"), "bucket", "semi"
    )


def _build_near_duplicate_forest(
    members: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    followers = _with_leaders_and_turns(members, candidates)
    edges = _verify_pairs(followers.select("line_id", "leader"), candidates, similarity)
    forest = build_union_find_forest(materialize(edges, "line-links"))
    batch = range(_TURN_GROWTH)
    while True:
        pending = _get_pending_followers(followers, forest, batch.start)
        is_deferred = f"NOT is_led AND turn >= {batch.stop}"
        pending, deferred_count = materialize_and_count(
            pending, is_deferred, "unsettled-lines"
        )
        pending_candidates = filter_bloom_matches(candidates, pending, "line_id")
        with_sketches = pending.join(
            pending_candidates.select("line_id", "shingles", "sketch"), "line_id"
        )
        pairs = _generate_candidate_pairs(with_sketches, batch, similarity.threshold)
        edges = _verify_pairs(pairs, pending_candidates, similarity)
        edges, edge_count = materialize_and_count(edges, "true", "line-links")
        if edge_count:
            forest = build_union_find_forest(forest.union(edges))
        if not deferred_count:
            return forest
        followers = pending.select(followers.columns)
        batch = range(batch.stop, batch.stop * _TURN_GROWTH)


def repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """List the lines to remove: in each component, all but the first by ``doc_id`` and position.

    Returns ``doc_id``, ``edition`` (the hash of its text), the line's zero-based ``position``, and
    the ``kept_doc_id`` and ``kept_position`` of the retained line.
    """
    lines = _explode_lines(documents)
    with shuffle_cleanup_enabled(documents.sparkSession):
        buckets = _assign_lsh_buckets(lines, similarity, documents)
        members = _find_candidate_buckets(buckets)
        candidate_ids = materialize(
            members.select("line_id").distinct(), "candidate-ids"
        )
        occurrences = _find_line_occurrences(
            lines, candidate_ids, buckets.filter("copies > 1").select("line_id")
        )
        forest = _build_near_duplicate_forest(
            members,
            _build_candidates(occurrences, candidate_ids, similarity),
            similarity,
        )
    occurrences = find(occurrences.drop("line"), forest, "line_id", "component")
    occurrence_key = "struct(doc_id, edition, position)"
    first_occurrences = (
        occurrences.groupBy("component")
        .agg(expr(f"min({occurrence_key}) AS kept"), expr("count(*) AS size"))
        .filter("size > 1")
    )
    return (
        occurrences.join(first_occurrences.hint("rebalance"), "component")
        .filter(f"NOT {occurrence_key} <=> kept")
        .selectExpr(
            "doc_id",
            "edition",
            "position",
            "kept.doc_id AS kept_doc_id",
            "kept.position AS kept_position",
        )
    )


def remove_duplicate_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    count_column: str | None = "lines_removed",
    drop_emptied: bool = False,
) -> DataFrame:
    """Keep one line from each near-duplicate cluster in ``text``, and count the removed lines.

    Every row is returned with its other columns, unless removals leave it blank and
    ``drop_emptied`` is set. An existing ``count_column`` is replaced. Lines of any length are
    compared in full, case-sensitively and ignoring surrounding whitespace. Blank lines are kept,
    and null and empty texts are unchanged. A null ``doc_id`` sorts first. Rows with the same
    ``doc_id`` and ``text`` count as one document and get the same result. Empty input returns no rows.
    """
    removals = (
        repeated_lines(documents, similarity)
        .groupBy(col("doc_id").alias("cut_id"), col("edition").alias("cut_edition"))
        .agg(collect_set("position").alias("removed"))
    )
    join_condition = expr("edition = cut_edition AND doc_id <=> cut_id")
    joined = pack_columns(documents, *_document_key()).join(
        removals, join_condition, "left"
    )

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), col("removed"))
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    # Exploding a one-element array prevents downstream steps from recomputing the new text.
    is_unchanged = col("removed").isNull()
    deduplicated_text = transform(array(split("row.text", "\n")), join_remaining_lines)
    text = explode(when(is_unchanged, array("row.text")).otherwise(deduplicated_text))
    rewritten = joined.withColumn("text", text)
    if drop_emptied:
        rewritten = rewritten.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    extra_columns = (
        {count_column: when(is_unchanged, 0).otherwise(size("removed"))}
        if count_column
        else {}
    )
    return unpack_columns(rewritten, {"text": col("text"), **extra_columns})
