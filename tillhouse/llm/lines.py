"""Fuzzy line deduplication with a partition-based edit distance join, using only DataFrame functions.

If a line is split into k + 1 segments, at least one is unchanged after k edits. Each distinct line is therefore
indexed by its segments, and probes the index with its substrings at every position where a segment from a line
of similar length could appear. Candidates are verified with banded bit-parallel edit distance.

Candidate generation shuffles only hashes. Exact duplicates are removed first, using a 128-bit hash. A line needs
only one earlier match, so it is compared with its bucket in rounds of increasing size and skipped once matched.
A large cluster of near duplicates thus costs only a few pairs per line. Large buckets are compared in tiles.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    with_document_key,
    raw_text,
)
from tillhouse.llm.edit_distance import let, within_edit_distance
from tillhouse.llm.steps import ShuffleCleanupSteps

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Segments at least this wide stay selective when their width is rounded down, which leaves fewer widths to probe.
ROUNDED_FROM, ROUNDED_TO = 16, 4
ROUND_GROWTH_FACTOR = 32
TILE_LINES = 1024

# The most frequent letters in Western languages, plus the digits.
COUNTED_CHARACTERS = "abcdefghiklmnoprstuvwy0123456789"


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_fuzzy_chars: int = 30
) -> DataFrame:
    """Remove lines that match an earlier line in the corpus, either exactly or within `max_edits` edits.

    Fuzzy matching requires both lines to have at least `min_fuzzy_chars` characters, since a few edits can turn
    a short line into an unrelated one. Lines are split on \\n and compared against the original input; blank
    lines are always kept. Lines are ordered by the key from `with_document_key`, then by line number. Duplicate
    rows count as one document and get identical results. Overwrites `text` (null becomes an empty string) and
    adds or overwrites n_lines and n_removed_lines, both of which exclude blank lines.
    """
    if min_fuzzy_chars <= max_edits:
        raise ValueError(
            "min_fuzzy_chars must exceed max_edits, so that no segment is empty"
        )
    texts = with_document_key(docs, text=raw_text)
    with ShuffleCleanupSteps(docs.sparkSession) as steps:
        lines = steps.write(_distinct_lines(texts, max_edits, min_fuzzy_chars))
        candidates_by_doc = steps.write(
            _group_by_document(_find_candidate_lines(lines, max_edits))
        )
        candidates = steps.write(
            _with_text(candidates_by_doc, texts).withColumn(
                "probes", _probe_keys(max_edits)
            )
        )
        near_duplicates = _find_near_duplicates(candidates, max_edits, steps)
        retained_by_doc = ShuffleCleanupSteps(docs.sparkSession).write(
            _group_by_document(lines.join(near_duplicates, "place", "anti"))
        )

    joined, result_col = join_document_results(docs, retained_by_doc)
    retained_indices = F.coalesce(
        F.col(result_col)["line_numbers"], F.array().cast("array<int>")
    )
    # Use a generator so Spark splits each text once, rather than once per reference to its lines.
    lines_struct = F.struct(
        F.split(raw_text(), "\n").alias("lines"), retained_indices.alias("kept")
    )
    joined = joined.withColumn(result_col, F.explode(F.array(lines_struct)))
    all_lines = F.col(result_col)["lines"]
    retained_indices = F.col(result_col)["kept"]
    blank_indices = F.array_compact(
        F.transform(all_lines, lambda line, i: F.when(_is_blank(line), i))
    )
    n_lines = (F.size(all_lines) - F.size(blank_indices)).cast("long")
    text = F.array_join(
        F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)),
            lambda i: all_lines[i],
        ),
        "\n",
    )
    return joined.withColumns(
        {
            "text": text,
            "n_lines": n_lines,
            "n_removed_lines": n_lines - F.size(retained_indices),
        }
    ).drop(result_col)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def _segment_width(length: Column, max_edits: int) -> Column:
    width = (length / (max_edits + 1)).cast("int")
    return F.when(width < ROUNDED_FROM, width).otherwise(width - width % ROUNDED_TO)


def _keys(utf32_line: Column, width: Column, max_edits: int) -> Column:
    """Hash a line's segments of the given width, aligning the last to the line's end and the rest to its start.

    There is always an unchanged segment preceded by no more edits than segments, and if it is the last segment,
    no edits follow it. This bounds how far a probe has to shift each segment.
    """

    def hash_segment(segment: int, start: Column) -> Column:
        return F.xxhash64(
            F.lit(segment), width, F.substring(utf32_line, 4 * start + 1, 4 * width)
        )

    shifts = [
        (segment, shift)
        for segment in range(max_edits)
        for shift in range(-segment, segment + 1)
    ]
    last_key = hash_segment(max_edits, F.col("length") - width)
    return F.array(
        *(hash_segment(segment, segment * width + shift) for segment, shift in shifts),
        last_key,
    )


def _probe_keys(max_edits: int) -> Column:
    """Build a line's probe keys for its own segment width first, then for those of all lengths within `max_edits`."""
    lengths = (
        F.col("length") + difference
        for difference in sorted(range(-max_edits, max_edits + 1), key=abs)
    )
    widths = F.array_distinct(
        F.array(*(_segment_width(length, max_edits) for length in lengths))
    )

    def build_keys(utf32_line: Column) -> Column:
        return F.flatten(
            F.transform(widths, lambda width: _keys(utf32_line, width, max_edits))
        )

    # UTF-32 uses four bytes per character, so a substring can be located without scanning the line.
    return let(F.encode("line", "UTF-32"), build_keys)


def _index_keys(max_edits: int) -> Column:
    """Select a line's index keys: the unshifted probe keys for its own segment width."""
    positions = [segment * (segment + 1) for segment in range(max_edits)] + [
        max_edits**2
    ]
    return F.when(
        F.isnotnull("probes"),
        F.array(*(F.col("probes")[position] for position in positions)),
    )


def _distinct_lines(
    texts: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Deduplicate non-blank lines, returning the first occurrence's `place`, line_hash and probes, but no text."""
    is_fuzzy = F.col("length") >= min_fuzzy_chars
    return (
        texts.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(~_is_blank(F.col("line")))
        .withColumn("length", F.length("line"))
        .select(
            F.xxhash64("line").alias("line_hash"),
            F.xxhash64("length", "line").alias("second_hash"),
            F.struct(*DOCUMENT_KEY, "number").alias("place"),
            F.when(is_fuzzy, _probe_keys(max_edits)).alias("probes"),
        )
        .groupBy("line_hash", "second_hash")
        .agg(F.min("place").alias("place"), F.first("probes").alias("probes"))
        .drop("second_hash")
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return lines whose probes match another line's segment, including both sides of any pair within `max_edits`."""
    buckets = (
        lines.select("line_hash", F.explode(_index_keys(max_edits)).alias("key"))
        .groupBy("key")
        .agg(F.when(F.count("*") == 1, F.min("line_hash")).alias("only_line"))
    )
    hits = lines.select("line_hash", F.explode("probes").alias("key")).join(
        buckets.hint("shuffle_hash"), "key"
    )
    candidate_hashes = hits.filter(
        ~F.col("line_hash").eqNullSafe(F.col("only_line"))
    ).select("line_hash")
    return lines.join(candidate_hashes, "line_hash", "semi")


def _group_by_document(lines: DataFrame) -> DataFrame:
    return (
        lines.select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("number").alias("line_numbers"))
    )


def _with_text(candidates_by_doc: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate line's location (`place`), text, length and character count signature (`tally`)."""
    return (
        texts.join(candidates_by_doc.hint("shuffle_hash"), DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY,
            "line_numbers",
            F.explode(F.array(F.split("text", "\n"))).alias("lines"),
        )
        .select(
            *DOCUMENT_KEY,
            F.inline(
                F.transform(
                    "line_numbers",
                    lambda n: F.struct(
                        n.alias("number"), F.get("lines", n).alias("line")
                    ),
                )
            ),
        )
        .select(F.struct(*DOCUMENT_KEY, "number").alias("place"), "line")
        .distinct()
        .withColumns(
            {"length": F.length("line"), "tally": _char_count_signature(F.col("line"))}
        )
    )


def _char_count_signature(line: Column) -> Column:
    """Pack the counts of 32 characters as 2-bit Gray codes, so that one edit flips at most two bits."""
    counts = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(char)))
        for char in COUNTED_CHARACTERS
    )
    packed = reduce(
        Column.bitwiseOR,
        (F.shiftleft((n % 4).cast("long"), 2 * i) for i, n in enumerate(counts)),
    )
    return packed.bitwiseXOR(
        F.shiftrightunsigned(packed, 1).bitwiseAND(0x5555555555555555)
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, steps: ShuffleCleanupSteps
) -> DataFrame:
    """Return the `place` of each line that is within `max_edits` edits of an earlier line."""
    metadata_cols = ["place", "length", "tally"]
    index = candidates.select(
        F.explode(_index_keys(max_edits)).alias("key"),
        F.struct(*metadata_cols).alias("earlier"),
    )
    buckets = steps.write(
        index.groupBy("key").agg(
            F.count("*").alias("size"), F.min("earlier.place").alias("first")
        )
    )
    probes = candidates.select(
        F.explode(F.array_distinct("probes")).alias("key"), *metadata_cols
    )
    probe_side = (
        probes.join(buckets, "key")
        .filter(F.col("first") < F.col("place"))
        .drop("first")
    )
    index_side = index.join(buckets, "key").withColumn(
        "turn", F.pmod(F.xxhash64("earlier"), "size")
    )

    duplicates = candidates.select("place").limit(0)
    slots = range(ROUND_GROWTH_FACTOR)
    max_bucket_size = buckets.agg(F.max("size")).first()[0] or 0
    while slots.start < max_bucket_size:
        unmatched = probe_side.filter(F.col("size") > slots.start).join(
            duplicates, "place", "anti"
        )
        pairs = steps.write(_candidates(unmatched, index_side, slots, max_edits))
        duplicates = duplicates.union(
            steps.write(_verify_pairs(pairs, candidates, max_edits))
        )
        slots = range(slots.stop, slots.stop * ROUND_GROWTH_FACTOR)
    return duplicates


def _candidates(
    probe_side: DataFrame, index_side: DataFrame, slots: range, max_edits: int
) -> DataFrame:
    """Return (place, earlier) pairs for index rows with `turn` in `slots`, pruned by length and character counts."""
    n_lanes = F.ceil(F.col("size") / TILE_LINES)
    last_slot = F.least(F.lit(slots.stop), "size") - 1
    probe_side = probe_side.withColumn(
        "lane", F.pmod(F.xxhash64("place"), n_lanes)
    ).withColumn(
        "tile",
        F.explode(
            F.sequence(
                F.lit(slots.start // TILE_LINES), F.floor(last_slot / TILE_LINES)
            )
        ),
    )
    index_side = index_side.filter(
        F.col("turn").between(slots.start, slots.stop - 1)
    ).select(
        "key",
        "earlier",
        F.floor(F.col("turn") / TILE_LINES).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_lanes - 1)).alias("lane"),
    )
    is_candidate = (
        (
            F.bit_count(F.col("tally").bitwiseXOR(F.col("earlier.tally")))
            <= 2 * max_edits
        )
        & (F.abs(F.col("length") - F.col("earlier.length")) <= max_edits)
        & (F.col("earlier.place") < F.col("place"))
    )
    pairs = probe_side.join(index_side, ["key", "tile", "lane"]).filter(is_candidate)
    return pairs.select("place", F.col("earlier.place").alias("earlier")).distinct()


def _verify_pairs(pairs: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    lines = candidates.select("place", "line")
    with_lines = pairs.join(lines.toDF("earlier", "earlier_line"), "earlier").join(
        lines, "place"
    )
    return (
        with_lines.filter(
            within_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
        )
        .select("place")
        .distinct()
    )
