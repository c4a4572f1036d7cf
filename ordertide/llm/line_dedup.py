"""Remove near-duplicate lines across a corpus, using an exact set-similarity join in Spark SQL.

The join is PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each line's words
are sorted rarest first, and two lines can match only if their prefixes share a word. Candidate pairs go through
length, positional and bitmap (Sandes et al., 2020) filters before their word sets are compared.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.functions.expressions import let
from ordertide.llm.frames import (
    meets_jaccard_threshold,
    threshold_as_fraction,
    unique_column_name,
    with_struct_fields,
)
from ordertide.llm.words import has_word, split_words
from ordertide.operators.merge import earliest
from ordertide.operators.skew import prefilter
from ordertide.session import keeps_only_result, materialize, setting

# Word frequencies are counted in this many hash buckets. Every task receives one byte per bucket.
RARITY_BITS = 18
RARITY_CELLS = 2**RARITY_BITS
# The token join runs in this many sequential passes to reduce peak shuffle storage.
NUM_JOIN_PARTS = 2

_ANCHOR_CHUNK_SIZE = 128
_NEIGHBOURS = 16

_POSITION_COLUMNS = ["doc", "number"]
# The line's text hash disambiguates lines from rows with duplicate keys.
_LINE_COLUMNS = [*_POSITION_COLUMNS, "digest"]
_SKETCH_COLUMNS = ["size", "bits", "more_bits"]


def deduplicate_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *, threshold: float = 0.8
) -> DataFrame:
    r"""Remove lines in `text` that match an earlier line, and add `n_lines` (the original count) and `n_removed`.

    Lines are split on `\n` and ordered by `key`, then line number. Two lines match if the Jaccard similarity of their
    case-sensitive word sets is at least `threshold`. The earlier line may be in the same document and may itself be
    removed. There are no false negatives. Lines without words are always kept.

    A null text stays null and has zero lines. Rows with a null key pass through unchanged. Lines with the same key and
    line number never match each other, so duplicate rows get identical results. Texts are never truncated.

    Empty input produces empty output, and existing `n_lines` and `n_removed` columns are overwritten.
    """
    return _remove_marked_lines(
        docs,
        _find_duplicate_lines(docs, key, text, threshold_as_fraction(threshold)),
        key,
        text,
    )


@keeps_only_result
def _find_duplicate_lines(
    docs: DataFrame, key: str, text: str, least: Fraction
) -> DataFrame:
    """Return markers for the lines that match an earlier line, grouped by key. Keys with none are omitted."""
    lines = _explode_lines(docs, key, text)
    signatures = materialize(
        _build_line_signatures(lines, _frequency_levels(docs, text), least)
    )

    # Exact duplicates and most near-duplicates share an anchor. Resolve them first to avoid quadratic pair counts.
    shared_anchors = materialize(
        signatures.groupBy("anchor").count().filter(col("count") > 1)
    )
    anchor_lines = materialize(prefilter(signatures, shared_anchors, ["anchor"]))
    originals = materialize(
        earliest(anchor_lines, ["digest", "bits"], _POSITION_COLUMNS)
    )
    exact_matches = anchor_lines.select(*_LINE_COLUMNS).join(
        originals, _LINE_COLUMNS, "left_anti"
    )
    anchor_matches = _verify_pairs(_find_anchor_pairs(originals, least), lines, least)

    flagged = materialize(
        originals.join(
            anchor_matches.withColumn("settled", lit(True)), _LINE_COLUMNS, "left"
        )
    )
    distinct_lines = prefilter(
        signatures, shared_anchors, ["anchor"], "left_anti"
    ).unionByName(flagged, allowMissingColumns=True)
    pair_dfs = [
        materialize(_find_candidate_pairs(distinct_lines, least, part))
        for part in range(NUM_JOIN_PARTS)
    ]
    prefix_matches = _verify_pairs(
        reduce(lambda acc, df: acc.union(df), pair_dfs).distinct(), lines, least
    )
    marker = _encode_line_marker(col("number"), col("digest"))
    return (
        exact_matches.union(anchor_matches)
        .union(prefix_matches)
        .groupBy("doc")
        .agg(collect_set(marker).alias("marks"))
    )


def _encode_line_marker(number: Column, digest: Column) -> Column:
    return shiftleft(number.cast("long"), 32) + shiftrightunsigned(digest, 32)


def _explode_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    lines = docs.select(
        col(key).alias("doc"), posexplode(split(text, "\n")).alias("number", "line")
    )
    return lines.filter(col("doc").isNotNull() & has_word(col("line"))).withColumn(
        "digest", xxhash64("line")
    )


def _frequency_levels(docs: DataFrame, text: str) -> Column:
    """Return an array of log-scaled corpus word counts, one per hash bucket.

    Counts are approximate: a collision can make a rare word look common, and words are split only on spaces and
    newlines here. Both can add candidates but never lose a match, as any token order works if all lines share it.
    """
    lines = docs.select(explode(split(text, "\n")).alias("line"))
    words = lines.select(explode_outer(split("line", " ")).alias("word"))
    word_buckets = words.select(
        F.hash("word").bitwiseAND(RARITY_CELLS - 1).alias("cell")
    )
    all_buckets = docs.sparkSession.range(RARITY_CELLS).select(col("id").cast("int"))
    with setting(
        docs.sparkSession,
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
        str(RARITY_BITS),
    ):
        counts = materialize(word_buckets.groupBy("cell").count())
    counts = all_buckets.toDF("cell").join(counts, "cell", "left").fillna(1)
    level = (2 * log2("count")).cast("byte")
    return counts.agg(
        sort_array(collect_list(struct("cell", level.alias("level"))))["level"]
    ).scalar()


def _parity_bits(tokens: Column) -> Column:
    """Build a 64-bit bitmap where bit i is set if an odd number of `tokens` have i as their lowest six bits."""

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), token))

    return aggregate(tokens, lit(0).cast("long"), toggle_bit)


def _build_line_signatures(
    lines: DataFrame, levels: Column, least: Fraction
) -> DataFrame:
    """Compute each line's word set sketch, `prefix` of rarest tokens, and `anchor` (a blocking key).

    A token packs a word's frequency level into the high bits and its hash into the low bits, so tokens sort rarest
    first. Colliding words remain separate tokens, so collisions can only let more pairs through the filters. The
    anchor combines the two lowest hashes just past the prefix. Near-duplicates tend to share it because the rare words
    they differ in sort first, while unrelated lines usually don't.
    """

    def encode_token(word_hash: Column) -> Column:
        level = zeroifnull(get("levels", word_hash.bitwiseAND(RARITY_CELLS - 1)))
        return shiftleft(level, 24).bitwiseOR(shiftrightunsigned(word_hash, 8))

    hashes = transform(
        array_distinct(split_words(col("line"))), lambda word: F.hash(word)
    )
    tokenized = lines.withColumn("levels", levels).withColumn(
        "tokens", sort_array(transform(hashes, encode_token))
    )
    tokens, size = col("tokens"), F.size("tokens")
    prefix_length = _scale_by_fraction(size, 1 - least) + 1
    next_hashes = transform(
        F.slice(tokens, prefix_length, prefix_length + 2),
        lambda token: shiftleft(token, 8),
    )
    token_subset = F.filter(tokens, lambda token: token.bitwiseAND(64) == 0)
    return tokenized.select(
        *_LINE_COLUMNS,
        size.cast("long").alias("size"),
        _parity_bits(tokens).alias("bits"),
        when(size > 64, _parity_bits(token_subset)).alias("more_bits"),
        xxhash64(F.slice(sort_array(next_hashes), 1, 2)).alias("anchor"),
        F.slice(tokens, 1, prefix_length).alias("prefix"),
    )


def _scale_by_fraction(size: Column, fraction: Fraction) -> Column:
    return (size.cast("long") * fraction.numerator / fraction.denominator).cast("int")


def _overlap_upper_bound(sketch: Column, other: Column) -> Column:
    """Return an upper bound on the number of words two lines share, based on their sizes and bitmaps."""
    full_xor, subset_xor = (
        zeroifnull(sketch[name].bitwiseXOR(other[name]))
        for name in ("bits", "more_bits")
    )
    # Each differing bit implies a token that appears in only one of the two lines.
    hamming_distance = bit_count(subset_xor) + bit_count(
        full_xor.bitwiseXOR(subset_xor)
    )
    return F.least(
        sketch["size"],
        other["size"],
        shiftright(sketch["size"] + other["size"] - hamming_distance, 1),
    )


def _find_anchor_pairs(lines: DataFrame, least: Fraction) -> DataFrame:
    """Pair each line with its best candidates in a window of preceding lines with the same anchor.

    Large anchor groups are split into chunks.
    """
    anchor_counts = materialize(
        lines.groupBy("anchor").count().filter(col("count") > 1)
    )
    window = Window.partitionBy(
        "anchor", pmod("digest", ceil(col("count") / _ANCHOR_CHUNK_SIZE))
    ).orderBy(*_POSITION_COLUMNS)
    sketch = struct(*_SKETCH_COLUMNS)
    position = struct(*_POSITION_COLUMNS)
    preceding = collect_list(struct(*_SKETCH_COLUMNS, position.alias("place"))).over(
        window.rowsBetween(-_NEIGHBOURS, -1)
    )

    def score_candidate(other: Column) -> Column:
        overlap = _overlap_upper_bound(sketch, other)
        max_similarity = overlap / (sketch["size"] + other["size"] - overlap)
        return struct(max_similarity.alias("bound"), other["place"].alias("earlier"))

    top_k = when(col("count") > _NEIGHBOURS, 3).otherwise(1)
    candidates = F.slice(
        sort_array(transform("before", score_candidate), asc=False), 1, top_k
    )
    pairs = (
        lines.join(anchor_counts, "anchor")
        .withColumn("before", preceding)
        .select(position.alias("later"), inline(candidates))
    )
    return pairs.filter(col("bound") >= float(least)).filter("earlier < later")


def _find_candidate_pairs(lines: DataFrame, least: Fraction, part: int) -> DataFrame:
    """Return pairs that pass all filters and whose first shared token is in both prefixes and token partition `part`.

    A true match passes the positional filter at its first shared token, since all other shared tokens follow it. That
    token occurs earlier in the shorter line, so each line is indexed by a shorter prefix and probes only for lines no
    longer than itself. Known duplicates (`settled`) don't need to probe, and are indexed by their full prefix.
    """
    is_duplicate = col("settled").isNotNull()
    size = col("size")
    position = col("position")
    postings = lines.select("*", posexplode("prefix").alias("position", "token"))
    postings = postings.filter(col("token") % NUM_JOIN_PARTS == part).withColumn(
        "previous", get("prefix", position - 1)
    )
    probes = postings.filter(~is_duplicate).alias("one")
    index = postings.filter(
        is_duplicate | (position <= _scale_by_fraction(size, (1 - least) / (1 + least)))
    ).alias("other")
    is_earlier = (
        "other.doc < one.doc OR other.doc = one.doc AND other.number < one.number"
    )
    remaining = expr("least(one.size - one.position, other.size - other.position)")
    size_sum = expr("one.size + other.size")

    def build_pair_structs(names: list[str]) -> list[Column]:
        return [
            struct(*(f"{side}.{name}" for name in names)) for side in ("one", "other")
        ]

    return (
        probes.join(index, "token")
        .filter(
            f"if(other.settled OR other.size = one.size, {is_earlier}, other.size < one.size)"
        )
        .filter(meets_jaccard_threshold(remaining, size_sum, least))
        .filter(
            meets_jaccard_threshold(
                _overlap_upper_bound(*build_pair_structs(_SKETCH_COLUMNS)),
                size_sum,
                least,
            )
        )
        .filter("(one.previous = other.previous) IS NOT TRUE")
        .select(
            greatest(*build_pair_structs(_POSITION_COLUMNS)).alias("later"),
            F.least(*build_pair_structs(_POSITION_COLUMNS)).alias("earlier"),
        )
    )


@keeps_only_result
def _verify_pairs(pairs: DataFrame, lines: DataFrame, least: Fraction) -> DataFrame:
    """Verify candidate `pairs` by exact Jaccard similarity and return the `later` line of each match."""
    pairs = materialize(pairs.select("later", "earlier"))
    candidate_lines = prefilter(
        lines, pairs.select(inline(array("later", "earlier"))), _POSITION_COLUMNS
    )
    line_texts = materialize(
        candidate_lines.select(
            struct(*_POSITION_COLUMNS).alias("later"), "digest", "line"
        )
    )
    pair_texts = pairs.join(line_texts, "later").join(
        line_texts.selectExpr("later AS earlier", "line AS earlier_line"), "earlier"
    )

    def is_match(sets: Column) -> Column:
        overlap = F.size(array_intersect(sets[0], sets[1]))
        size_sum = F.size(sets[0]) + F.size(sets[1])
        return meets_jaccard_threshold(
            overlap.cast("long"), size_sum.cast("long"), least
        )

    word_sets = array(
        *(array_distinct(split_words(col(name))) for name in ("line", "earlier_line"))
    )
    return (
        pair_texts.filter(let(word_sets, is_match))
        .select("later.*", "digest")
        .distinct()
    )


def _remove_marked_lines(
    docs: DataFrame, markers: DataFrame, key: str, text: str
) -> DataFrame:
    """Rebuild each text without the lines in `markers`, in time linear in the text length."""
    markers_col = unique_column_name(docs, "marks")

    def rebuild_text(lines: Column) -> Column:
        retained_markers = array_except(
            transform(
                lines, lambda line, number: _encode_line_marker(number, xxhash64(line))
            ),
            markers_col,
        )
        retained_lines = transform(
            retained_markers, lambda marker: lines[shiftright(marker, 32).cast("int")]
        )
        return let(
            when(col(markers_col).isNull(), lines).otherwise(retained_lines),
            lambda output_lines: struct(
                array_join(output_lines, "\n").alias(text),
                zeroifnull(array_size(lines)).alias("n_lines"),
                zeroifnull(array_size(lines) - array_size(output_lines)).alias(
                    "n_removed"
                ),
            ),
        )

    keyed_docs = docs.filter(col(key).isNotNull()).join(
        markers.toDF(key, markers_col), key, "left"
    )
    all_docs = docs.filter(col(key).isNull()).unionByName(
        keyed_docs, allowMissingColumns=True
    )
    return with_struct_fields(all_docs, let(split(text, "\n"), rebuild_text)).drop(
        markers_col
    )
