"""Deduplication of repeated line sequences using content-defined chunking.

A rolling hash is computed over the line hashes of a text, and each local minimum ends a chunk. Boundaries depend
on a few neighbouring lines rather than on absolute position, so a passage splits into the same chunks in every
text that contains it, except at its two edges. Overlapping line windows cover the edges of passages that exceed
a minimum word count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from blotter.llm.expressions import bind, document_key, index_range, row_struct
from blotter.operators.joins import join_salted
from blotter.runtime import MaterializationScope, materialize


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, passage_words: int = 50
) -> DataFrame:
    """Remove duplicate chunks from ``text`` across the corpus and add a ``removed_lines`` column.

    A chunk has at least two lines, three on average, and the rolling hash spans ``window`` lines. A repeated passage
    of whole lines with more than ``passage_words`` words is also removed, regardless of chunk boundaries and even if
    it is a single line. Other single lines and blank chunks are always kept. Hash matches only select candidates:
    a chunk or passage line is removed when its bytes equal those of an earlier one, ordered by ``doc_id`` (nulls last)
    and then by line. The first occurrence of every line is therefore kept. ``removed_lines`` lists the zero-based
    numbers of the removed lines.

    All rows and columns are preserved, and an existing ``removed_lines`` is overwritten. Null text stays null, and
    text with all its lines removed becomes empty. Rows with the same id and text are treated as one document and get
    the same result. Empty input returns no rows.
    """
    candidates = _find_candidate_spans(docs, window, passage_words)
    # ``element_at`` prevents nested field pruning, so both branches below reuse the same shuffle.
    wrapped = docs.select(
        document_key(docs).alias("document"), array(row_struct(docs)).alias("rows")
    )
    joined = wrapped.join(candidates, "document", "left")
    row = element_at("rows", 1)

    def extract_chunks(lines: Column) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                span.alias("span"),
                _span_bytes(lines, _unpack_span(span)).alias("bytes"),
            ),
        )

    chunks = when(
        col("spans").isNotNull(), bind(_split_lines(row["text"]), extract_chunks)
    )
    occurrences = joined.select("document", inline(chunks))
    first_seen = (
        occurrences.groupBy("bytes")
        .agg(F.min(struct("document", "span")).alias("first"))
        .select("first.*")
    )
    protected = candidates.select("document", explode("spared").alias("span"))
    retained = (
        first_seen.unionByName(protected)
        .groupBy("document")
        .agg(collect_list("span").alias("kept"))
    )

    duplicates = array_except(coalesce("spans", array()), coalesce("kept", array()))
    flagged = joined.join(retained, "document", "left").select(
        "rows", sort_array(_line_numbers(duplicates)).alias("cut")
    )
    text = when(size("cut") == 0, row["text"]).otherwise(
        _remove_lines(row["text"], col("cut"))
    )
    updated_row = row.withField("text", text).withField("removed_lines", col("cut"))
    return flagged.select(updated_row.alias("row")).select("row.*")


def line_chunks(text: Column, window: int = 2) -> Column:
    """Return the removable chunks of a text as structs of ``hash`` and a line ``span``, ``[start, stop)``."""

    def find_spans(lines: Column, hashes: Column) -> Column:
        def is_removable(span: Column) -> Column:
            return (span["stop"] - span["start"] > 1) & exists(
                _part(lines, span), lambda line: line.rlike(r"(?U)\S")
            )

        return F.filter(
            bind(_rolling_hash(hashes, window), _split_at_minima), is_removable
        )

    return _hash_spans(text, find_spans)


def passage_windows(text: Column, threshold: int = 50) -> Column:
    """Return the shortest windows of more than ``threshold`` words that start or end at each line.

    The schema matches ``line_chunks``. Windows inside a longer passage are independent of the surrounding text
    and cover all the words of that passage.
    """

    def index_words(line: Column, line_number: Column) -> Column:
        return array_repeat(
            line_number,
            least(size(array_remove(split(line, " "), "")), lit(threshold + 1)),
        )

    def scan_forward(word_lines: Column) -> Column:
        def find_bounds(current_line: Column, index: Column) -> Column:
            # Every line here has at least one word, so the number of words still needed bounds the lookahead.
            last_line = get(
                flatten(
                    F.slice(word_lines, index + 1, threshold + 2 - size(current_line))
                ),
                threshold,
            )
            return sort_array(array(current_line[0], last_line))

        full_windows = F.filter(
            transform(word_lines, find_bounds), lambda bounds: bounds[0].isNotNull()
        )
        return transform(
            full_windows, lambda bounds: _pack_span(bounds[0], bounds[1] + 1)
        )

    def scan_both_directions(word_lines: Column) -> Column:
        return transform(
            array_union(
                scan_forward(word_lines), bind(reverse(word_lines), scan_forward)
            ),
            _unpack_span,
        )

    def find_spans(lines: Column, _: Column) -> Column:
        return bind(
            F.filter(transform(lines, index_words), lambda indices: size(indices) > 0),
            scan_both_directions,
        )

    return _hash_spans(text, find_spans)


def _hash_spans(text: Column, find_spans: Callable[[Column, Column], Column]) -> Column:
    """Return each span found by ``find_spans(lines, line_hashes)`` together with its ``hash``."""

    def attach_hashes(lines: Column, hashes: Column) -> Column:
        return transform(
            find_spans(lines, hashes),
            lambda span: struct(
                _chunk_hash(_part(hashes, span)).alias("hash"), span.alias("span")
            ),
        )

    def hash_line_spans(lines: Column) -> Column:
        return bind(
            transform(lines, lambda line: xxhash64(line)),
            lambda hashes: attach_hashes(lines, hashes),
        )

    return bind(_split_lines(text), hash_line_spans)


def _find_candidate_spans(
    docs: DataFrame, window: int, passage_words: int
) -> DataFrame:
    """Return each document's packed ``spans`` for byte comparison, and the ``spared`` subset that is never removed.

    Candidates are the chunks and windows whose hash occurs more than once in the corpus. Windows are split into
    single lines so that overlaps are compared only once. A line is protected from removal if all its windows are
    the first occurrence of their hash.
    """
    span_arrays = array(
        line_chunks(col("text"), window), passage_windows(col("text"), passage_words)
    )
    by_type = docs.select(document_key(docs).alias("document"), "text").select(
        "document", posexplode(span_arrays)
    )
    exploded = by_type.select(
        "document", (col("pos") == 1).alias("is_window"), inline_outer("col")
    )
    packed = exploded.where(col("span").isNotNull()).withColumns(
        {
            "hash": xxhash64("hash", "is_window"),
            "span": _pack_span(col("span.start"), col("span.stop")),
        }
    )

    def collect_spans(condition: Column) -> Column:
        return collect_set(when(condition, col("span")))

    def to_line_spans(line_numbers: Column) -> Column:
        return transform(
            line_numbers, lambda line_number: _pack_span(line_number, line_number + 1)
        )

    with MaterializationScope(docs.sparkSession) as scope:
        hashed = scope.store(packed)
        duplicate_hashes = (
            hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
        )
        candidates = scope.store(
            join_salted(hashed, duplicate_hashes, "hash", "document")
        )
        first_seen = (
            candidates.where("is_window")
            .groupBy("hash")
            .agg(F.min(struct("document", "span")).alias("first"))
        )
        flagged = candidates.unionByName(
            first_seen.select("first.*", lit(True).alias("is_first")),
            allowMissingColumns=True,
        )
        windows = collect_spans(col("is_window"))
        later_window_lines = _line_numbers(
            array_except(windows, collect_spans(col("is_first")))
        )
        spans = concat(
            collect_spans(~col("is_window")), to_line_spans(_line_numbers(windows))
        )
        protected = to_line_spans(
            array_except(_line_numbers(windows), later_window_lines)
        )
        return materialize(
            flagged.groupBy("document").agg(
                spans.alias("spans"), protected.alias("spared")
            )
        )


def _rolling_hash(hashes: Column, window: int) -> Column:
    """Compute a Gear hash at each line. Older line hashes are shifted further and drop out after ``window`` lines."""

    def hash_window(rolled: Column, line_number: Column) -> Column:
        for lag in range(1, window):
            rolled = rolled.bitwiseXOR(
                shiftleft(coalesce(get(hashes, line_number - lag), lit(0)), lag)
            )
        return rolled

    return transform(hashes, hash_window)


def _split_at_minima(rolled: Column) -> Column:
    """Split into spans after each local minimum. Minima are never adjacent, and the last line is never isolated."""
    line_count = size(rolled)

    def is_boundary(stop: Column) -> Column:
        is_interior = stop.between(2, line_count - 2)
        return is_interior & (
            get(rolled, stop - 1) < least(get(rolled, stop - 2), get(rolled, stop))
        )

    def to_spans(boundaries: Column) -> Column:
        return zip_with(
            array_prepend(boundaries, 0),
            array_append(boundaries, line_count),
            _make_span,
        )

    return bind(F.filter(index_range(line_count), is_boundary), to_spans)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), line_numbers), lambda i: lines[i]
        )

    return array_join(bind(_split_lines(text), filter_lines), "\n")


def _chunk_hash(line_hashes: Column) -> Column:
    return xxhash64(line_hashes)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _make_span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _pack_span(start: Column, stop: Column) -> Column:
    """Pack a span into one order-preserving integer. Spark's set functions hash integers but compare structs pairwise.

    The low 32 bits hold the length: the JVM hashes a long by XORing its halves, so a nearby start and stop would cancel.
    """
    return shiftleft(start.cast("bigint"), 32) + (stop - start)


def _unpack_span(span: Column) -> Column:
    start = shiftright(span, 32).cast("int")
    return _make_span(start, start + span.bitwiseAND(2**32 - 1).cast("int"))


def _line_numbers(packed_spans: Column) -> Column:
    spans = transform(packed_spans, _unpack_span)
    return array_distinct(
        flatten(
            transform(spans, lambda span: sequence(span["start"], span["stop"] - 1))
        )
    )


def _part(items: Column, span: Column) -> Column:
    return F.slice(items, span["start"] + 1, span["stop"] - span["start"])


def _span_bytes(lines: Column, span: Column) -> Column:
    return array_join(_part(lines, span), "\n").cast("binary")
