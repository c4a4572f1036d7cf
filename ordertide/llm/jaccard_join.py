"""Exact Jaccard self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Deduplicate identical sets, and prune sets with too many shingles that appear in no other document.
2. Partition the rest into size-bounded groups of similar sets. Each matrix row is a group's token union.
3. Look up each set's rarest tokens in the matrix columns to find candidate groups.
4. Use a set's overlap with a group's union as an upper bound on its overlap with each member. Compare the set with
   the individual members only if that bound meets the threshold.

Tasks never emit the matching pairs. For each set, they emit only its link count and its minimum connected id.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.frames import (
    meets_jaccard_threshold,
    threshold_as_fraction,
    unique_column_name,
)
from ordertide.llm.shingles import count_private_shingles, compute_shingle_sets
from ordertide.llm.tasks import list_array, map_texts, lengths_to_offsets, sanitize_text
from ordertide.operators.components import connected_components
from ordertide.operators.skew import lookup_join
from ordertide.session import keeps_only_result, materialize

# Approximate limits on sets and shingles per group. A single oversized set can exceed the shingle limit.
GROUP_SETS = 512
SHINGLES_PER_GROUP = 2**18

# Each matrix column is searched in chunks of about this many groups.
_COLUMN_PIECE = 1_024
_GROUP_SCHEMA = "group long, ids array<long>, copies array<long>, tokens array<long>, sizes array<long>, members array<int>"


class _Group(NamedTuple):
    """A group of shingle sets.

    `tokens` is their sorted union. `members` concatenates each set's indexes into it, with lengths given by `sizes`.
    """

    ids: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Group":
        return cls(*(row[name].values.to_numpy() for name in cls._fields))

    def sets(self) -> list[np.ndarray]:
        return np.split(self.members, lengths_to_offsets(self.sizes)[1:-1])

    def bitmaps(self, positions: np.ndarray) -> np.ndarray:
        """Return a packed membership bitmap for each set, over the given `positions` in the token union."""
        rows = []
        for token_indexes in self.sets():
            has_token = np.zeros(len(self.tokens), bool)
            has_token[token_indexes] = True
            rows.append(np.packbits(has_token[positions]))
        return np.array(rows)


@keeps_only_result
def link_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per integer `key`, with `n_shingles`, `n_links` and `component_id` (the minimum connected key).

    Each document is represented by its distinct `width`-word shingles, with A-Z lower-cased. A shorter text forms a
    single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`. There are no false
    negatives; shingles are compared by 64-bit hash. Null texts and texts without words have no links.

    Rows with a null key are dropped. Duplicate keys are resolved by keeping the text with the highest hash. Texts are
    never truncated. Other columns are ignored, and empty input produces empty output.
    """
    least = threshold_as_fraction(threshold)
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    ).dropna(subset="id")
    texts = texts.withColumn("version", xxhash64("text"))
    documents = materialize(_summarize_documents(texts, width))
    sets = materialize(_deduplicate_sets(documents))
    groups = materialize(
        _build_groups(
            _filter_sets_by_overlap(sets, documents, texts, width, least), texts, width
        )
    )
    links = materialize(
        _open_groups(groups, _find_candidate_group_pairs(groups, least), least)
    )

    components = connected_components(links.select("id", "lowest")).toDF(
        "id", "component"
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = sets.join(components, "id", "left").join(link_counts, "id", "left")
    clusters = clusters.select(
        "digest",
        coalesce("component", "id").alias("component"),
        (col("copies") - 1 + zeroifnull("links")).alias("links"),
    )
    return lookup_join(documents, clusters, ["digest"]).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
        zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep the row with the lowest key in each near-duplicate cluster. Rows with a null key are always kept."""
    clusters = link_near_duplicates(docs, key, text, width=width, threshold=threshold)
    canonical_keys = materialize(
        clusters.filter(col(key) == col("component_id")).select(key)
    )
    rank_col = unique_column_name(docs, "version")
    rank = row_number().over(
        Window.partitionBy(key).orderBy(xxhash64(sanitize_text(text)).desc())
    )
    deduped = (
        docs.filter(col(key).isNotNull())
        .withColumn(rank_col, rank)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(col(key).isNull()).unionByName(
        deduped.join(canonical_keys, key, "left_semi")
    )


def _summarize_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return each id's row count, selected `version`, and shingle set `size`, `digest` and min/max hashes."""

    def summarize_batch(batch: pa.Array) -> pa.Array:
        shingles, sizes = compute_shingle_sets(batch, width)
        sets = np.split(shingles.view(np.int64), lengths_to_offsets(sizes)[1:-1])
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        hash_bounds = [
            pa.array([hashes[i] if len(hashes) else 0 for hashes in sets], pa.int64())
            for i in (0, -1)
        ]
        return pa.StructArray.from_arrays(
            [sizes, digests, *hash_bounds], ["size", "digest", "low", "high"]
        )

    fields = "size: long, digest: binary, low: long, high: long"
    summary = map_texts(
        texts.sparkSession, "text", summarize_batch, f"struct<{fields}>"
    )
    versions = texts.select(
        "id", struct("version", summary.alias("set")).alias("chosen")
    )
    deduped = versions.groupBy("id").agg(
        F.max("chosen").alias("chosen"), count("*").alias("rows")
    )
    return deduped.select("id", "rows", "chosen.version", "chosen.set.*")


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return the lowest-id document for each distinct non-empty set, with the set's document count in `copies`."""
    first_doc = F.min(struct("id", "rows", "version", "size", "low", "high")).alias(
        "first"
    )
    deduped = (
        documents.filter(col("size") > 0)
        .groupBy("digest")
        .agg(first_doc, count("*").alias("copies"))
    )
    return deduped.select("digest", "copies", "first.*")


def _filter_sets_by_overlap(
    sets: DataFrame, documents: DataFrame, texts: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Keep sets that overlap enough with the union of all other documents, an upper bound for any single group."""
    total_shingles = documents.agg(F.sum(col("size") * col("rows"))).first()[0] or 0
    sets_with_counts = sets.join(
        count_private_shingles(texts, width, total_shingles), "id", "left"
    )
    overlap = col("size") - when(col("rows") == 1, zeroifnull("private")).otherwise(0)
    return materialize(
        sets_with_counts.filter(
            meets_jaccard_threshold(overlap, col("size") + overlap, least)
        )
    )


def _build_groups(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Build the token-group matrix, with one row per group.

    Sets are grouped by minimum hash, which similar sets tend to share. Oversized groups, e.g. from a common phrase,
    are split by maximum hash, which still keeps similar sets together. Any that remain too large are split by id.
    """
    load_factor = greatest(count("*") / GROUP_SETS, F.sum("size") / SHINGLES_PER_GROUP)
    assigned = sets.withColumn("group", col("low"))
    for split_col in ("high", "id"):
        oversized = (
            assigned.groupBy("group")
            .agg(ceil(load_factor).alias("parts"))
            .filter(col("parts") > 1)
        )
        salt = pmod(xxhash64(split_col), coalesce("parts", lit(1)))
        assigned = (
            lookup_join(assigned, oversized, ["group"])
            .withColumn("group", xxhash64("group", salt))
            .drop("parts")
        )

    def build_group_row(table: pa.Table) -> pa.Table:
        shingles, sizes = compute_shingle_sets(table["text"].combine_chunks(), width)
        tokens, members = np.unique(shingles.view(np.int64), return_inverse=True)
        group = _Group(
            table["id"].to_numpy(),
            table["copies"].to_numpy(),
            tokens,
            sizes,
            members.astype(np.int32),
        )
        columns = {
            name: list_array(values, [len(values)])
            for name, values in group._asdict().items()
        }
        return pa.table({"group": table["group"][:1]} | columns)

    members = texts.dropDuplicates(["id", "version"]).join(assigned, ["id", "version"])
    return (
        members.select("group", "id", "copies", "text")
        .groupBy("group")
        .applyInArrow(build_group_row, _GROUP_SCHEMA)
    )


def _find_candidate_group_pairs(groups: DataFrame, least: Fraction) -> DataFrame:
    """Return the (`group`, `other`) pairs that pass the prefix and positional filters.

    With tokens ordered by group frequency, two sets can match only if their prefixes (just over 1 - `least` of each
    set) share a token. A common phrase therefore yields no candidates unless it makes up most of a text. Even then,
    the overlap is bounded by `room`, the number of tokens in either set from the first shared token onward.
    """
    postings = groups.select("group", posexplode("tokens").alias("position", "token"))
    token_counts = materialize(
        postings.groupBy("token")
        .agg(count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    shared_tokens = postings.join(token_counts, "token").groupBy("group")
    shared_tokens = shared_tokens.agg(
        collect_list(struct("position", "groups")).alias("shared")
    )

    @arrow_udf("array<struct<token: long, groups: long, room: long>>")
    def extract_prefixes(rows: pa.Array) -> pa.Array:
        row_prefixes = [_get_prefix_tokens(row, least) for row in rows]
        return list_array(
            pa.concat_arrays(row_prefixes), [len(tokens) for tokens in row_prefixes]
        )

    prefixes = groups.join(shared_tokens, "group").select(
        "group",
        array_min("sizes").alias("shortest"),
        extract_prefixes(struct(*_Group._fields, "shared")).alias("rarest"),
    )
    prefixes = materialize(prefixes).select("group", "shortest", inline("rarest"))
    num_chunks = ceil(col("groups") / _COLUMN_PIECE)
    probes = prefixes.withColumn(
        "piece", explode(sequence(lit(0), num_chunks - 1))
    ).alias("asking")
    index = prefixes.withColumn("piece", pmod("group", num_chunks)).alias("filed")
    return (
        probes.join(index, ["token", "piece"])
        .filter(col("asking.group") < col("filed.group"))
        .filter(
            meets_jaccard_threshold(
                F.least("asking.room", "filed.room"),
                expr("asking.shortest + filed.shortest"),
                least,
            )
        )
        .select("asking.group", col("filed.group").alias("other"))
        .distinct()
    )


def _get_prefix_tokens(row: pa.StructScalar, least: Fraction) -> pa.StructArray:
    """Return the tokens that are in any member set's rarest-first prefix and also occur in another group."""
    group = _Group.of(row)
    positions, counts = (field.to_numpy() for field in row["shared"].values.flatten())
    group_counts = np.ones(len(group.tokens), np.int64)
    group_counts[positions] = counts
    max_overlap = np.zeros(len(group.tokens), np.int64)
    for token_indexes in map(np.sort, group.sets()):
        max_unmatched = (
            len(token_indexes)
            * (least.denominator - least.numerator)
            // least.denominator
        )
        prefix = token_indexes[
            np.argsort(group_counts[token_indexes], kind="stable")[: max_unmatched + 1]
        ]
        max_overlap[prefix] = np.maximum(
            max_overlap[prefix], len(token_indexes) - np.arange(len(prefix))
        )
    mask = (max_overlap > 0) & (group_counts > 1)
    return pa.StructArray.from_arrays(
        [group.tokens[mask], group_counts[mask], max_overlap[mask]],
        ["token", "groups", "room"],
    )


def _open_groups(groups: DataFrame, pairs: DataFrame, least: Fraction) -> DataFrame:
    """Compare sets within groups and across `pairs`, returning link counts and minimum connected ids (`lowest`)."""
    structs = groups.select("group", struct(*_Group._fields).alias("queries"))
    cross_group = (
        pairs.join(structs, "group")
        .join(structs.toDF("other", "candidates"), "other")
        .select("queries", "candidates")
    )
    same_group = structs.filter(size("queries.ids") > 1).select(
        "queries", col("queries").alias("candidates")
    )
    return cross_group.unionByName(same_group).mapInArrow(
        partial(_find_links, least=least), "id long, lowest long, links long"
    )


def _find_links(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.zeros((3, 0), np.int64)]
        for queries, group in zip(
            map(_Group.of, batch["queries"]), map(_Group.of, batch["candidates"])
        ):
            adjacency = _compare_groups(queries, group, least)
            query_min_ids, member_min_ids = _min_connected_ids(
                adjacency, queries.ids, group.ids
            )
            results.append(
                np.array([queries.ids, query_min_ids, adjacency @ group.copies])
            )
            if queries.ids[0] != group.ids[0]:
                results.append(
                    np.array([group.ids, member_min_ids, queries.copies @ adjacency])
                )
        link_stats = np.hstack(results)
        yield pa.record_batch(
            list(link_stats[:, link_stats[2] > 0]), names=["id", "lowest", "links"]
        )


def _compare_groups(queries: _Group, group: _Group, least: Fraction) -> np.ndarray:
    """Return the boolean adjacency matrix of links between `queries` (rows) and members of `group` (columns)."""
    if queries.ids[0] == group.ids[0]:
        # Within its own group, compare each set against the union of the other members.
        query_positions = group_positions = np.flatnonzero(
            np.bincount(group.members) > 1
        )
    else:
        _, query_positions, group_positions = np.intersect1d(
            queries.tokens, group.tokens, assume_unique=True, return_indices=True
        )
    query_bitmaps = queries.bitmaps(query_positions)
    max_overlap = np.bitwise_count(query_bitmaps).sum(axis=1, dtype=np.int64)
    can_match = meets_jaccard_threshold(
        max_overlap, queries.sizes + np.maximum(max_overlap, group.sizes.min()), least
    )
    adjacency = np.zeros((len(queries.ids), len(group.ids)), bool)
    if can_match.any():
        member_bitmaps = group.bitmaps(group_positions)
        for query in np.flatnonzero(can_match):
            overlap = np.bitwise_count(member_bitmaps & query_bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            not_self = group.ids != queries.ids[query]
            adjacency[query] = not_self & meets_jaccard_threshold(
                overlap, queries.sizes[query] + group.sizes, least
            )
    return adjacency


def _min_connected_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id reachable from each row and column of `adjacency`, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        )
        next_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, sentinel).min(axis=1)
        )
        if (next_row_ids == row_ids).all():
            return row_ids, col_ids
        row_ids = next_row_ids
