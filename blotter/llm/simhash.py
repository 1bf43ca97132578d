"""SimHash fingerprints (Charikar, STOC 2002) and near-duplicate search (Manku, Jain and Das Sarma, WWW 2007).

Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from blotter.functions.columns import complex_literal, named
from blotter.llm.expressions import bind, text_or_empty, index_range
from blotter.llm.tiles import assign_tiles
from blotter.operators.components import connected_components
from blotter.operators.joins import join_salted, force_shuffle_join
from blotter.runtime import MaterializationScope, materialize

BITS = 64
MAX_TERM_WEIGHT = 12

# Each 64-bit sum packs the vote counts for two bits, one in each half. A text's weights add up to less than its
# length, so neither half can overflow.
_HALF_BITS = BITS // 2
_LOW_BIT_PER_HALF = 1 << _HALF_BITS | 1

# Number of a fingerprint's nearest neighbours to try as intermediate nodes when pruning redundant links.
_MAX_INTERMEDIATE_NEIGHBOURS = 24

# A text with more shingles than this counts as multiple sets when sizing tiles.
_SHINGLES_PER_SET = 1000

# Number of hash buckets for document ids. Bounds the broadcast that filters out unneeded texts before a shuffle.
_ID_MARKS = 2**20


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keys`` columns and a bigint ``fingerprint`` of the whole ``text``, one row per distinct key.

    The terms are the distinct lower-cased words. Each votes for the set bits of its hash and against the others,
    weighted by its length up to ``MAX_TERM_WEIGHT``. Short words are the most frequent in any language, so this
    favours informative words while keeping fingerprints comparable between corpora. A tied bit is 0.

    A text that is null or has no words has fingerprint 0. Null keys are grouped like any other key. Votes are summed
    across rows with the same key, so repeats of a row change nothing. Empty input returns no rows, and other columns
    are ignored. Votes are aggregated map-side, so only one row per document is shuffled.
    """
    words = array_distinct(split(lower(text_or_empty("text")), r"\s+"))
    terms = docs.select(
        *(named(key).alias(f"key_{i}") for i, key in enumerate(keys)),
        explode(words).alias("term"),
    )
    key_columns = terms.columns[:-1]
    weight = least(length("term"), lit(MAX_TERM_WEIGHT))
    hashed_terms = terms.select(
        *key_columns, xxhash64("term").alias("hash"), weight.alias("weight")
    )
    votes = [
        expr(f"sum((shiftrightunsigned(hash, {bit}) & {_LOW_BIT_PER_HALF}) * weight)")
        for bit in range(_HALF_BITS)
    ]
    vote_totals = hashed_terms.groupBy(*key_columns).agg(
        F.sum("weight").alias("total"), array(*votes).alias("votes")
    )

    def append_bits(acc: Column, packed_votes: Column) -> Column:
        halves = packed_votes.bitwiseAND(2**_HALF_BITS - 1), shiftrightunsigned(
            packed_votes, _HALF_BITS
        )
        low, high = ((2 * half > col("total")).cast("bigint") for half in halves)
        return shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(shiftleft(high, _HALF_BITS))

    fingerprint = aggregate(reverse("votes"), lit(0).cast("bigint"), append_bits)
    return vote_totals.select(*key_columns, fingerprint).toDF(*keys, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), BITS // 4, "0")


def find_hamming_neighbours(
    df: DataFrame, radius: int = 3, blocks: int = 6, tile_size: int = 1000
) -> DataFrame:
    """Return ``(fingerprint, neighbours)`` for each distinct fingerprint that has others within ``radius`` bits.

    The bits are split into ``blocks``. Two neighbours match in at least ``blocks - radius`` of them, so there is one
    hash table per such combination, keyed by the chosen blocks as if they were permuted to the front. Only the first
    table containing a pair emits it. Hot keys are split into tiles of about ``tile_size`` fingerprints, and a
    neighbour list is bounded by the number of bit patterns within the radius. Null fingerprints are ignored.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"blocks must be more than the radius and at most {BITS}")
    tables = complex_literal(
        _build_table_masks(radius, blocks),
        "array<struct<key: bigint, skipped: array<bigint>>>",
    )
    fingerprint = col("fingerprint")

    def build_bucket_key(table: Column, index: Column) -> Column:
        return struct(
            index.alias("table"), fingerprint.bitwiseAND(table["key"]).alias("key")
        )

    entries = (
        df.select(fingerprint)
        .dropna()
        .distinct()
        .select(fingerprint, explode(transform(tables, build_bucket_key)).alias("slot"))
    )
    tiles = assign_tiles(entries, "slot", "fingerprint", lit(1), tile_size).groupBy(
        "slot", "low", "high"
    )
    sides = tiles.agg(
        collect_list(when(~col("is_high"), fingerprint)).alias("lows"),
        collect_list(when(col("is_high"), fingerprint)).alias("highs"),
    ).withColumn("skipped", tables[col("slot.table")]["skipped"])

    def find_matches(probe_col: str, candidate_col: str) -> Column:
        def match_probe(probe: Column) -> Column:
            def is_match(candidate: Column) -> Column:
                is_first_table = forall(
                    "skipped",
                    lambda mask: probe.bitwiseXOR(candidate).bitwiseAND(mask) != 0,
                )
                return (
                    (hamming_distance(probe, candidate) <= radius)
                    & (probe != candidate)
                    & is_first_table
                )

            return struct(
                probe.alias("fingerprint"),
                F.filter(candidate_col, is_match).alias("found"),
            )

        return F.filter(
            transform(probe_col, match_probe), lambda probe: size(probe["found"]) > 0
        )

    cross_matches = concat(find_matches("lows", "highs"), find_matches("highs", "lows"))
    matches = sides.select(
        inline(
            when(col("low") == col("high"), find_matches("lows", "lows")).otherwise(
                cross_matches
            )
        )
    )
    return matches.groupBy("fingerprint").agg(
        sort_array(flatten(collect_list("found"))).alias("neighbours")
    )


def _build_table_masks(radius: int, blocks: int) -> list[dict]:
    """Return each hash table's key mask and the masks of the earlier blocks it skips."""
    masks = [
        2**stop - 2**start
        for start, stop in pairwise(
            BITS * block // blocks for block in range(blocks + 1)
        )
    ]
    masks[-1] -= 2**BITS
    return [
        {
            "key": reduce(int.__or__, (masks[block] for block in key_blocks)),
            "skipped": [
                masks[block]
                for block in range(key_blocks[-1])
                if block not in key_blocks
            ],
        }
        for key_blocks in combinations(range(blocks), blocks - radius)
    ]


def find_near_duplicate_classes(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return ``(doc_id, fingerprint, class_id, n_neighbours)`` for each row of a materialized fingerprint table.

    A class is a connected component under links of at most ``radius`` bits, identified by its smallest ``doc_id``.
    ``n_neighbours`` counts the other distinct fingerprints within the radius. Fingerprints are deduplicated before
    the search. A null fingerprint forms a singleton class, and a class with only null ids has a null ``class_id``.

    About half of all near duplicates differ by more than three bits, and a wider radius also links unrelated texts.
    If the texts are available, use ``find_verified_classes``.
    """
    df = fingerprints.select("doc_id", "fingerprint")
    with MaterializationScope(df.sparkSession) as scope:
        distinct = scope.store(
            df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        neighbours = scope.store(find_hamming_neighbours(distinct, radius, blocks))
        return _assign_classes(df, distinct, neighbours, radius, scope)


def find_verified_classes(
    fingerprints: DataFrame,
    docs: DataFrame,
    radius: int = 6,
    blocks: int = 8,
    accept_radius: int = 3,
    width: int = 5,
    threshold_pct: int = 80,
    tile_size: int = 1000,
) -> DataFrame:
    """Like ``find_near_duplicate_classes``, but search a wider radius and verify candidates against ``docs``.

    Fingerprints within ``accept_radius`` bits are linked without verification. Others within ``radius`` bits are
    linked if any pair of their texts reaches a Jaccard similarity of ``threshold_pct`` percent on shingles of
    ``width`` words, as defined in ``jaccard``. ``n_neighbours`` counts the linked fingerprints. Near duplicates beyond
    the radius share a class only transitively; ``jaccard.link_near_duplicates`` finds them all. ``tile_size`` only
    affects task size.
    """
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    df = fingerprints.select("doc_id", "fingerprint")
    fingerprint = col("fingerprint")
    accepted = F.filter(
        "neighbours",
        lambda neighbour: hamming_distance(fingerprint, neighbour) <= accept_radius,
    )
    with MaterializationScope(df.sparkSession) as scope:
        distinct = scope.store(
            df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        neighbours = scope.store(
            find_hamming_neighbours(distinct, radius, blocks, tile_size)
        )
        candidates = neighbours.select(
            fingerprint, array_except("neighbours", accepted).alias("others")
        ).where(size("others") > 0)
        sets = scope.store(
            _build_shingle_sets(
                docs,
                force_shuffle_join(df).join(candidates, "fingerprint", "left_semi"),
                width,
            )
        )
        verified = _verify_candidate_pairs(
            sets, candidates, accept_radius, radius, threshold_pct, tile_size
        )
        matches = (
            neighbours.select(fingerprint, accepted.alias("found"))
            .unionByName(verified)
            .where(size("found") > 0)
        )
        linked = matches.groupBy(fingerprint).agg(
            array_distinct(flatten(collect_list("found"))).alias("neighbours")
        )
        return _assign_classes(df, distinct, scope.store(linked), accept_radius, scope)


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return ``(fingerprint, set_id, shingles, load)`` for each distinct non-blank text of the candidate documents."""
    id_bucket = pmod(xxhash64(col("doc_id").cast("string")), lit(_ID_MARKS)).alias(
        "mark"
    )
    candidate_buckets = broadcast(candidates.select(id_bucket).distinct())
    prefiltered = docs.select(col("doc_id").alias("id"), "text", id_bucket).join(
        candidate_buckets, "mark", "left_semi"
    )
    join_condition = col("id").eqNullSafe(col("doc_id"))
    texts = (
        prefiltered.join(force_shuffle_join(candidates), join_condition)
        .select("fingerprint", "text")
        .distinct()
    )

    def hash_shingles(words: Column) -> Column:
        starts = index_range(greatest(size(words) - width + 1, lit(1)))
        return array_distinct(
            transform(starts, lambda start: xxhash64(F.slice(words, start + 1, width)))
        )

    words = array_remove(
        split(translate("text", ascii_uppercase, ascii_lowercase), r"\s+"), ""
    )
    sets = texts.where(col("text").rlike(r"\S")).select(
        "fingerprint",
        xxhash64("text").alias("set_id"),
        bind(words, hash_shingles).alias("shingles"),
    )
    return sets.withColumn(
        "load", greatest(size("shingles") / _SHINGLES_PER_SET, lit(1.0))
    )


def _verify_candidate_pairs(
    sets: DataFrame,
    candidates: DataFrame,
    accept_radius: int,
    radius: int,
    threshold_pct: int,
    tile_size: int,
) -> DataFrame:
    """Return ``(fingerprint, found)`` rows listing the candidates in ``others`` that meet the Jaccard threshold.

    Fingerprints are hashed into buckets, and each pair is verified in the cell for its two buckets. A set is replicated
    once per bucket containing its candidates, rather than once per candidate. Oversized cells are split into tiles.
    """
    num_buckets = int(2 * (sets.agg(F.sum("load")).first()[0] or 0) / tile_size) + 1

    def get_cell_id(*pair: Column) -> Column:
        bucket_ids = [
            pmod(xxhash64(fingerprint), lit(num_buckets)) for fingerprint in pair
        ]
        return least(*bucket_ids) * num_buckets + greatest(*bucket_ids)

    join_keys = ["fingerprint", "set_id"]
    cells = array_distinct(
        transform(
            "others", lambda candidate: get_cell_id(col("fingerprint"), candidate)
        )
    )
    set_cells = force_shuffle_join(sets.select(*join_keys, "load")).join(
        candidates.select("fingerprint", cells.alias("cells")), "fingerprint"
    )
    assignments = set_cells.select(*join_keys, "load", explode("cells").alias("cell"))
    tiles = assign_tiles(assignments, "cell", "set_id", col("load"), tile_size).join(
        force_shuffle_join(sets.drop("load")), join_keys
    )
    member = struct("fingerprint", "shingles")
    sides = tiles.groupBy("cell", "low", "high").agg(
        collect_list(when(~col("is_high"), member)).alias("lows"),
        collect_list(when(col("is_high"), member)).alias("highs"),
    )

    def find_matches(probe_col: str, candidate_col: str) -> Column:
        def match_probe(probe: Column) -> Column:
            def is_similar(candidate: Column) -> Column:
                pair = probe["fingerprint"], candidate["fingerprint"]
                needs_check = (hamming_distance(*pair) <= radius) & (
                    hamming_distance(*pair) > accept_radius
                )
                overlap = size(
                    array_intersect(probe["shingles"], candidate["shingles"])
                ).cast("bigint")
                total_size = size(probe["shingles"]).cast("bigint") + size(
                    candidate["shingles"]
                )
                return (
                    needs_check
                    & (get_cell_id(*pair) == col("cell"))
                    & ((100 + threshold_pct) * overlap >= threshold_pct * total_size)
                )

            matches = array_distinct(F.filter(candidate_col, is_similar)["fingerprint"])
            return struct(
                probe["fingerprint"].alias("fingerprint"), matches.alias("found")
            )

        return F.filter(
            transform(probe_col, match_probe), lambda probe: size(probe["found"]) > 0
        )

    cross_matches = concat(find_matches("lows", "highs"), find_matches("highs", "lows"))
    return sides.select(
        inline(
            when(col("low") == col("high"), find_matches("lows", "lows")).otherwise(
                cross_matches
            )
        )
    )


def _assign_classes(
    df: DataFrame,
    distinct: DataFrame,
    neighbours: DataFrame,
    accept_radius: int,
    scope: MaterializationScope,
) -> DataFrame:
    """Assign each row its connected component in ``neighbours``, which must link all pairs within ``accept_radius``."""
    edges = neighbours.select(
        col("fingerprint").alias("a"),
        explode(_prune_redundant_links(accept_radius)).alias("b"),
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    counts = neighbours.select("fingerprint", size("neighbours").alias("n_neighbours"))
    joined = distinct.join(force_shuffle_join(counts), "fingerprint", "left").join(
        force_shuffle_join(components), "fingerprint", "left"
    )
    members = scope.store(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    class_ids = members.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = materialize(
        join_salted(force_shuffle_join(members), class_ids, "component", "fingerprint")
    )
    return join_salted(
        force_shuffle_join(df), classes, "fingerprint", "doc_id", "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_neighbours", lit(0)).cast("bigint").alias("n_neighbours"),
    )


def _prune_redundant_links(accept_radius: int) -> Column:
    """Drop neighbours that are also reachable through two shorter links, to reduce the edge count of dense classes.

    Links are ordered by distance and then by their endpoints. The last link of a triangle in that order is in no
    minimum spanning tree, so dropping it preserves connectivity. Two neighbours are only guaranteed to be linked
    to each other if they are within ``accept_radius`` bits.
    """
    fingerprint = col("fingerprint")

    def build_sort_key(left: Column, right: Column) -> Column:
        endpoints = least(left, right).alias("low"), greatest(left, right).alias("high")
        return struct(hamming_distance(left, right).alias("distance"), *endpoints)

    def prune_neighbours(nearest: Column) -> Column:
        def is_redundant(neighbour: Column) -> Column:
            def has_two_hop_path(direct_key: Column) -> Column:
                def is_intermediate(hop: Column) -> Column:
                    is_linked = hamming_distance(hop["end"], neighbour) <= accept_radius
                    return (
                        is_linked
                        & (hop["length"] < direct_key)
                        & (build_sort_key(hop["end"], neighbour) < direct_key)
                    )

                return exists(nearest, is_intermediate)

            return bind(build_sort_key(fingerprint, neighbour), has_two_hop_path)

        return F.filter(
            "neighbours",
            lambda neighbour: (neighbour < fingerprint) & ~is_redundant(neighbour),
        )

    links = transform(
        "neighbours",
        lambda neighbour: struct(
            build_sort_key(fingerprint, neighbour).alias("length"),
            neighbour.alias("end"),
        ),
    )
    return bind(
        F.slice(sort_array(links), 1, _MAX_INTERMEDIATE_NEIGHBOURS), prune_neighbours
    )
