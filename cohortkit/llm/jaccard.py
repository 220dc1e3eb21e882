"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents of similar size are compared in tiles: popcounts of their signatures give an upper bound on the overlap, and
the remaining pairs are intersected exactly. Tiling all documents of a size band would be quadratic in the corpus size,
so tiles are built from candidate *blocks*, with no false negatives:

1. Every shingle is counted over the corpus. Its *anchor* is the first document that contains it.
2. With all shingles ordered from rare to common, two linked documents must share a shingle in their prefixes (the
   prefix filter of Chaudhuri, Ganti and Kaushik, 2006). The anchors of a document's prefix are its blocking keys.
   Most documents have only unique shingles there and are pruned, while near-duplicates cluster around a few anchors.
3. In a large block, the documents close enough to its consensus shingle set must all be linked with each other.
   They form a *clique*, whose links are counted without pairwise comparison.
4. A block is split into size bands, and a band into tiles of bounded size, which compare all remaining pairs. A tile
   returns a link count and a local root per document, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.numeric import ceil_divide
from cohortkit.llm.batches import (
    Columns,
    bucket_count,
    map_buckets,
    map_texts,
    text_chunks,
)
from cohortkit.llm.boilerplate import (
    PHRASE_COUNTS_SCHEMA,
    PROFILE_CHUNK_BYTES,
    Boilerplate,
    count_frequent_phrases,
)
from cohortkit.llm.corpus import deduplicate_documents
from cohortkit.llm.parcels import ColumnEncoding, shuffle_packed
from cohortkit.llm.shingle_sets import (
    consensus_shingles,
    consensus_diffs,
    hamming_distances,
    digest,
    in_clique,
    intersection_sizes,
    shingle_sets,
    signatures,
)
from cohortkit.llm.words import mix, concat_ranges, find_runs
from cohortkit.operators.graph import connected_components
from cohortkit.operators.joins import LookupTable, lookup_join, broadcast_if_small
from cohortkit.runtime import materialize

BUCKET_SHINGLES = 1_000_000
TILE_DOCUMENTS = 256
TILE_SHINGLES = 400_000
CONSENSUS_SAMPLE_SIZE = 16

# Shingles are counted by 31 bits of their hash. The upper half of the 32-bit key space is reserved for boilerplate.
_BOILERPLATE = 2**31
_TILE_KEYS = ["anchor", "band", "first_part", "second_part"]


def jaccard_groups(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more, and group them.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked documents). Shingles are compared by 64-bit hashes,
    after ASCII lowercasing. The threshold is inclusive.

    A text of fewer than ``shingle_words`` words is a single shingle. A null or blank text has no shingles and no
    links. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the text that sorts first.
    """
    return _compute_groups(
        deduplicate_documents(docs.select("doc_id", "text")), shingle_words, threshold
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`jaccard_groups`, with all its columns."""
    docs = deduplicate_documents(docs)
    duplicate_ids = (
        _compute_groups(docs, shingle_words, threshold)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        docs.schema
    )


def _compute_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_jaccard = Fraction(str(threshold)).limit_denominator(10**6)
    docs = docs.select("doc_id", "text")
    schema = f"{PHRASE_COUNTS_SCHEMA}, n_shingles bigint, digest binary"
    profile = materialize(
        map_texts(
            docs, partial(_profile_chunk, shingle_words), schema, PROFILE_CHUNK_BYTES
        )
    )
    sizes = profile.where("phrase IS NULL").select("doc_id", "n_shingles", "digest")

    # Deduplicate identical shingle sets so that each is compared once, under its smallest id.
    digest_groups = (
        sizes.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    )
    sizes = lookup_join(sizes, digest_groups.where("copies > 1"), "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(original, doc_id) AS original",
        "coalesce(copies, 1) AS copies",
    )
    originals = sizes.where("doc_id = original").drop("original")
    members = materialize(
        _candidate_anchors(
            _count_shared_shingles(docs, profile, shingle_words), originals, min_jaccard
        )
    )
    members = _with_cliques(members, docs, shingle_words, min_jaccard)
    tiles, n_buckets = _tiles(members, docs, min_jaccard)
    compare = partial(_compare_tiles, shingle_words, min_jaccard)
    tile_edges = materialize(
        map_buckets(
            tiles, n_buckets, compare, "original bigint, root bigint, links bigint"
        )
    )
    edges = tile_edges.union(
        members.where("clique_links > 0").select("doc_id", "clique", "clique_links")
    )

    components = connected_components(edges.select("original", "root")).toDF(
        "original", "component"
    )
    link_stats = (
        edges.groupBy("original")
        .agg(F.sum("links").alias("links"))
        .join(components, "original")
    )
    return lookup_join(sizes, link_stats, "original").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, original) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def _profile_chunk(
    shingle_words: int, ids: np.ndarray, texts: list[bytes]
) -> Iterator[Columns]:
    sets = shingle_sets(texts, shingle_words)
    sizes = [len(shingles) for shingles in sets]
    yield {
        "doc_id": ids,
        "n_shingles": sizes,
        "digest": [digest(shingles) for shingles in sets],
    }
    yield count_frequent_phrases(np.concatenate(sets), np.repeat(ids, sizes))


def _count_shared_shingles(
    docs: DataFrame, survey: DataFrame, shingle_words: int
) -> DataFrame:
    """Return partial counts of the ``shingles`` each document shares with others, by ``frequency`` and ``anchor``.

    Shingles whose truncated hashes collide are counted as one, which can only add candidates. Boilerplate takes its
    statistics from the corpus profile (``survey``) and is partitioned by document to avoid bucket skew.
    """
    boilerplate = Boilerplate(survey)
    n_buckets = bucket_count(
        docs.sparkSession,
        survey.agg(F.sum("n_shingles")).first()[0] or 0,
        BUCKET_SHINGLES,
    )

    def emit_postings(ids: np.ndarray, texts: list[bytes]) -> Iterator[Columns]:
        sets = shingle_sets(texts, shingle_words)
        shingles = np.concatenate(sets)
        doc_ids = np.repeat(ids, [len(shingle_set) for shingle_set in sets])
        keys = shingles & (_BOILERPLATE - 1)
        partition_keys = shingles >> 32
        positions, boilerplate_idx = boilerplate.find(shingles)
        keys[positions], partition_keys[positions] = (
            _BOILERPLATE + boilerplate_idx,
            mix(doc_ids[positions]),
        )
        yield {
            "route": partition_keys,
            "key": keys.astype(np.uint32),
            "doc_id": doc_ids,
        }

    def count_postings(bucket: Columns) -> Columns:
        keys = bucket["key"]
        order = np.argsort(keys)
        starts, counts = find_runs(keys[order])
        boilerplate_idx = keys[order[starts]].astype(np.int64) - _BOILERPLATE
        is_shared = (counts > 1) | (boilerplate_idx >= 0)
        counts = counts[is_shared]
        boilerplate_idx = boilerplate_idx[is_shared]
        doc_ids = bucket["doc_id"][order[concat_ranges(starts[is_shared], counts)]]
        frequency = counts.copy()
        anchor = np.minimum.reduceat(doc_ids, np.cumsum(counts) - counts)
        is_boilerplate = boilerplate_idx >= 0
        frequency[is_boilerplate] = (
            _BOILERPLATE + boilerplate.sightings[boilerplate_idx[is_boilerplate]]
        )
        anchor[is_boilerplate] = boilerplate.first_ids[boilerplate_idx[is_boilerplate]]
        entries = pa.table(
            {
                "doc_id": doc_ids,
                "frequency": frequency.repeat(counts),
                "anchor": anchor.repeat(counts),
            }
        )
        totals = entries.group_by(entries.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        totals = totals.sort_by("doc_id")
        return {
            "shingles": totals["count_all"],
            **{name: totals[name] for name in entries.column_names},
        }

    schema = "doc_id bigint, frequency bigint, anchor bigint, shingles bigint"
    return shuffle_packed(
        docs,
        emit_postings,
        {"key": ColumnEncoding.HASHES, "doc_id": ColumnEncoding.NUMBERS},
        n_buckets,
        count_postings,
        schema,
    )


def _candidate_anchors(
    shared_counts: DataFrame, originals: DataFrame, least: Fraction
) -> DataFrame:
    """Apply the prefix filter and return the ``anchors`` of each document that may have a link.

    The rarest shingle it shares with a match must be followed by enough others to reach the threshold ``least``.
    """
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("anchor")
    )
    return (
        shared_counts.repartition("doc_id")
        .groupBy("doc_id", "frequency", "anchor")
        .agg(F.sum("shingles").alias("shingles"))
        .withColumn("reach", F.sum("shingles").over(frequency_window))
        .join(originals, "doc_id")
        .where(
            F.col("reach") * least.denominator >= F.col("n_shingles") * least.numerator
        )
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )


def _with_cliques(
    members: DataFrame, docs: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Add ``clique`` (the smallest id in each member's clique) and ``clique_links`` (its link count within it).

    Most members are singletons. Each document is tested in its largest block. The block is split into parts, and a
    sample of its documents (``voter``) is replicated to every part so that all parts compute the same consensus. The
    sample affects only performance, never the result.
    """
    memberships = members.select(
        "doc_id", "n_shingles", "copies", F.explode("anchors").alias("anchor")
    )
    sizes = memberships.groupBy("anchor").agg(
        F.count("*").alias("documents"), F.sum("n_shingles").alias("load")
    )
    large_blocks = sizes.withColumn(
        "parts", _part_count(F.col("documents"), F.col("load"))
    ).where("parts > 1")
    if not (total_shingles := large_blocks.agg(F.sum("load")).first()[0]):
        return members.selectExpr("*", "doc_id AS clique", "0L AS clique_links")
    assignments = (
        lookup_join(memberships, large_blocks, "anchor", "inner")
        .groupBy("doc_id", "copies")
        .agg(F.max(F.struct("documents", "anchor", "parts")).alias("crowd"))
    )
    n_buckets = bucket_count(docs.sparkSession, total_shingles, TILE_SHINGLES)
    doc_hash = F.xxhash64("doc_id")
    target_parts = F.when(
        F.col("voter"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array("own_part"))
    bucketed_docs = (
        docs.join(
            broadcast_if_small(assignments.select("doc_id", "copies", "crowd.*")),
            "doc_id",
        )
        .withColumns(
            {
                "own_part": F.pmod(doc_hash, "parts"),
                "voter": F.pmod(doc_hash, "documents") < CONSENSUS_SAMPLE_SIZE,
            }
        )
        .select(
            "doc_id",
            "text",
            "copies",
            "anchor",
            "own_part",
            "voter",
            F.explode(target_parts).alias("part"),
        )
        .withColumn(
            "bucket", F.pmod(F.hash("anchor") + F.col("part"), F.lit(n_buckets))
        )
    )
    find_members = partial(_find_clique_members, shingle_words, least)
    clique_members = materialize(
        map_buckets(
            bucketed_docs,
            n_buckets,
            find_members,
            "doc_id bigint, anchor bigint, copies bigint",
        )
    )
    cliques = clique_members.groupBy("anchor").agg(
        F.min("doc_id").alias("least_id"), F.sum("copies").alias("total")
    )
    doc_cliques = lookup_join(clique_members, cliques, "anchor").select(
        "doc_id", "least_id", "total"
    )
    clique_exprs = [
        "coalesce(least_id, doc_id) AS clique",
        "coalesce(total - copies, 0) AS clique_links",
    ]
    return materialize(
        members.join(doc_cliques, "doc_id", "left").selectExpr(
            *members.columns, *clique_exprs
        )
    )


def _find_clique_members(
    shingle_words: int, least: Fraction, bucket: pa.Table
) -> Columns:
    bucket = bucket.sort_by([("anchor", "ascending"), ("part", "ascending")])
    sets = _bucket_shingle_sets(bucket, shingle_words)
    cols = {
        name: bucket[name].to_numpy()
        for name in ("doc_id", "copies", "anchor", "part", "own_part", "voter")
    }
    is_member = cols["part"] == cols["own_part"]
    for start, count in zip(*find_runs(cols["anchor"], cols["part"])):
        part = slice(start, start + count)
        is_member[part] &= in_clique(
            consensus_shingles(list(compress(sets[part], cols["voter"][part]))),
            sets[part],
            least,
        )
    return {name: cols[name][is_member] for name in ("doc_id", "anchor", "copies")}


def _plan_bands(memberships: DataFrame) -> DataFrame:
    """Return the bands that have pairs to compare, with their number of ``parts`` and total tile ``load``.

    If the largest clique of a band spans several parts, it is the ``main_clique`` and the last parts are reserved for
    it. All other documents are assigned to the first ``loose_parts``.
    """
    documents = F.col("documents")
    load = F.col("load")
    cliques = memberships.groupBy(
        "anchor",
        "band",
        F.when(F.col("clique_links") > 0, F.col("clique")).alias("clique"),
    ).agg(
        F.count("*").alias("documents"),
        F.sum("n_shingles").alias("load"),
        F.bool_and("guest").alias("only_guests"),
    )
    is_large = F.col("clique").isNotNull() & (_part_count(documents, load) > 1)
    bands = cliques.groupBy("anchor", "band").agg(
        F.sum(documents).alias("documents"),
        F.sum(load).alias("load"),
        F.bool_and("only_guests").alias("only_guests"),
        F.max(F.when(is_large, F.struct(documents, load, "clique"))).alias("main"),
    )
    main_documents = F.zeroifnull("main.documents")
    main_load = F.zeroifnull("main.load")
    loose_parts = _part_count(documents - main_documents, load - main_load)
    parts = loose_parts + _part_count(main_documents, main_load)
    return bands.where(
        (documents > 1) & ~F.col("only_guests") & (loose_parts > 0)
    ).select(
        *("anchor", "band", F.col("main.clique").alias("main_clique")),
        loose_parts.alias("loose_parts"),
        parts.alias("parts"),
        ((load - main_load) * parts + main_load * loose_parts).alias("load"),
    )


def _part_count(documents: Column, n_shingles: Column) -> Column:
    return F.greatest(
        ceil_divide(documents, TILE_DOCUMENTS), ceil_divide(n_shingles, TILE_SHINGLES)
    )


def _tiles(
    members: DataFrame, docs: DataFrame, least: Fraction
) -> tuple[DataFrame, int]:
    """Return one row per tile and document, including its text, and the number of buckets the tiles are spread over.

    Bands are wide enough that matches fall in the same or adjacent bands, so each document is also replicated to the
    band below (``guest``). A large band is split into parts, with one tile per pair of parts unless both belong to
    the main clique.
    """
    size_band = F.floor(F.log("n_shingles") / math.log(1.001 / least))
    memberships = (
        members.select(
            "doc_id",
            "n_shingles",
            "clique",
            "clique_links",
            F.explode("anchors").alias("anchor"),
        )
        .withColumn("guest", F.explode(F.lit([False, True])))
        .withColumn("band", size_band - F.col("guest").cast("int"))
    )
    bands = LookupTable(_plan_bands(memberships), ["anchor", "band"])
    assignments = (
        bands.join(memberships, "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct(
                    "anchor", "band", "guest", "main_clique", "loose_parts", "parts"
                )
            ).alias("seats")
        )
    )
    banded_docs = docs.join(
        broadcast_if_small(members.join(assignments, "doc_id")), "doc_id"
    ).select("doc_id", "text", "copies", "clique", "anchors", F.inline("seats"))
    n_buckets = bucket_count(
        docs.sparkSession, bands.table.agg(F.sum("load")).first()[0] or 0, TILE_SHINGLES
    )
    in_main_clique = F.col("clique") == F.col("main_clique")
    doc_hash = F.xxhash64("doc_id")
    loose_parts = F.col("loose_parts")
    parts = F.col("parts")
    part_id = F.when(
        in_main_clique, loose_parts + F.pmod(doc_hash, parts - loose_parts)
    ).otherwise(F.pmod(doc_hash, loose_parts))
    # Number a band's tiles consecutively to spread large tiles across tasks.
    tile_number = F.expr(
        "hash(anchor, band) + first_part * (2 * parts - first_part - 1) DIV 2 + second_part"
    )
    tiles = (
        banded_docs.withColumn("part", part_id)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_main_clique, loose_parts).otherwise(parts) - 1
                )
            ),
        )
        .withColumns(
            {
                "first_part": F.least("part", "other"),
                "second_part": F.greatest("part", "other"),
            }
        )
        .select(
            *(*_TILE_KEYS, "doc_id", "text", "copies", "clique", "guest", "part"),
            F.filter("anchors", lambda anchor: anchor < F.col("anchor")).alias(
                "earlier_anchors"
            ),
            F.pmod(tile_number, F.lit(n_buckets)).alias("bucket"),
        )
    )
    return tiles, n_buckets


def _bucket_shingle_sets(bucket: pa.Table, shingle_words: int) -> list[np.ndarray]:
    return [
        shingles
        for _, texts in text_chunks(bucket["text"])
        for shingles in shingle_sets(texts, shingle_words)
    ]


def _compare_tiles(shingle_words: int, least: Fraction, bucket: pa.Table) -> Columns:
    bucket = bucket.sort_by(
        [(name, "ascending") for name in (*_TILE_KEYS, "part", "doc_id")]
    )
    sets = _bucket_shingle_sets(bucket, shingle_words)
    cols = {
        name: bucket[name].to_numpy()
        for name in (*_TILE_KEYS, "part", "doc_id", "copies", "clique", "guest")
    }
    earlier_anchors = bucket["earlier_anchors"].to_pylist()
    roots = cols["doc_id"].copy()
    links = np.zeros(len(sets), np.int64)
    for start, count in zip(*find_runs(*(cols[name] for name in _TILE_KEYS))):
        tile = slice(start, start + count)
        is_diagonal = cols["first_part"][start] == cols["second_part"][start]
        pair_mask = _candidate_pairs(
            cols["part"][tile], is_diagonal, cols["guest"][tile], earlier_anchors[tile]
        )
        pair_mask &= cols["clique"][tile, None] != cols["clique"][tile]
        tile_roots = roots[tile]
        tile_links = links[tile]
        copies = cols["copies"][tile]
        for row, matches in _verify_candidates(sets[tile], pair_mask, least):
            tile_links[row] += copies[matches].sum()
            tile_links[matches] += copies[row]
            if (tile_roots[matches] != tile_roots[row]).any():
                roots_to_merge = np.append(tile_roots[matches], tile_roots[row])
                tile_roots[np.isin(tile_roots, roots_to_merge)] = roots_to_merge.min()
    has_links = links > 0
    return {
        "original": cols["doc_id"][has_links],
        "root": roots[has_links],
        "links": links[has_links],
    }


def _candidate_pairs(
    parts: np.ndarray,
    is_diagonal: bool,
    is_replica: np.ndarray,
    earlier: Sequence[list[int]],
) -> np.ndarray:
    """Return a mask of this tile's pairs. A pair belongs to its first common anchor and the band of its smaller set."""
    pair_mask = np.triu(
        ~np.outer(is_replica, is_replica) & (is_diagonal | (parts[:, None] != parts)), 1
    )
    rows_by_anchor: dict[int, list[int]] = {}
    for row, anchors in enumerate(earlier):
        for anchor in anchors:
            rows_by_anchor.setdefault(anchor, []).append(row)
    for rows in rows_by_anchor.values():
        if len(rows) > 1:
            pair_mask[np.ix_(rows, rows)] = False
    return pair_mask


def _verify_candidates(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray, least: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Verify candidate pairs against the Jaccard threshold, yielding row indices with their matching rows."""

    def meets_threshold(overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return overlap * least.denominator >= (total - overlap) * least.numerator

    rows = np.flatnonzero(pair_mask.any(axis=1))
    if not len(rows):
        return
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = signatures(sets)
    diffs = consensus_diffs(sets)
    # The overlap of two sets is the mean of their adjusted sizes plus the overlap of their consensus diffs.
    adjusted_sizes = sizes - [len(shingles) for shingles in diffs]
    for row in rows:
        candidates = np.flatnonzero(pair_mask[row])
        total = sizes[candidates] + sizes[row]
        candidates = candidates[
            meets_threshold(
                (total - hamming_distances(bitmaps[row], bitmaps[candidates])) // 2,
                total,
            )
        ]
        if len(candidates):
            overlaps = intersection_sizes(
                diffs[row], [diffs[candidate] for candidate in candidates.tolist()]
            )
            overlaps += (adjusted_sizes[candidates] + adjusted_sizes[row]) // 2
            yield row, candidates[
                meets_threshold(overlaps, sizes[candidates] + sizes[row])
            ]
