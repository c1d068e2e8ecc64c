"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Text is tokenized on ASCII whitespace, with A-Z lowercased, and represented as a set of distinct shingles. Text
shorter than the shingle size yields one shingle; null or blank text yields none and never matches.

1. Count shingles in a fixed-size table to distinguish common shingles from rare ones.
2. Deduplicate identical sets to one representative, and generate keys for its size bands (``band_keys``).
3. For each shared key, choose the document with the fewest rare shingles as the leader. The documents under a
   leader's keys form its cell in that band. Matching documents therefore share a cell, and a cluster of
   near-duplicates needs only a few cells.
4. Process each cell as a single tile, or split it into blocks of bounded size and pair them into tiles.
5. Compare the sets in each tile by size, then by bitmap, and finally exactly (``find_tile_pairs``).

Text is shuffled only for documents that share a key. Candidate pairs are never capped or sampled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitline.llm.components import connected_components
from kitline.llm.frames import limit_arrow_batches, sparse_join
from kitline.llm.shingles import (
    BAND_MASK,
    NUM_COUNTERS,
    SimilarityConfig,
    band_keys,
    frequency_grades,
    counter_index,
    shingle_sets,
    find_tile_pairs,
)
from kitline.operators.frames import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from kitline.operators.joins import skew_safe_join
from kitline.session import get_shuffle_partitions

DEFAULT_SIMILARITY = SimilarityConfig(words=5, percent=80)
DOCUMENTS_PER_BLOCK = 256

_SHINGLES_PER_BLOCK = 1 << 20
# Chain tiling replicates each text twice regardless of block size, and smaller blocks balance better across tasks.
_CHAIN_BLOCKS_PER_BLOCK = 8
_COUNTER_SLICES = 256
_CELL_KEYS = ["leader", "band"]
_TILE_KEYS = [*_CELL_KEYS, "low_block", "high_block"]


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs of distinct shingle sets, and the mapping from documents to their representatives.

    Attributes:
        pairs: ``doc_id``, a smaller ``other_id`` and their ``similarity``, for matching representatives.
        members: ``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with an identical set.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> SimilarPairs:
    """Self-join ``documents`` (``doc_id``, ``text``) on Jaccard similarity. Rows with a null id never match.

    The pair count is quadratic in the size of a near-duplicate cluster. :func:`near_copy_groups` avoids that cost.
    """
    join = _SimilarityJoin(documents, similarity, block_documents)
    pairs = join.compare(
        join.grid_tiles(join.cells.rows.withColumn("settled", lit(False))),
        spanning=False,
    )
    return SimilarPairs(pairs.distinct(), join.members)


def near_copy_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the row's connected component, including its own. Rows with the same id
    share their edges; a row with a null id has no edges and a null component. ``block_documents`` limits the block
    size (half a tile) and does not affect the result.
    """
    join = _SimilarityJoin(documents, similarity, block_documents)
    labelled = skew_safe_join(join.members, join.components().for_join(), ["doc_id"])
    return labelled.select(
        "doc_id", "n_shingles", coalesce("other_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``documents``, keeping the full row with the smallest ``doc_id`` in each near-duplicate cluster.

    If several rows have that id, one with the smallest text is kept. All rows with a null id are kept.
    """
    join = _SimilarityJoin(documents, similarity, DOCUMENTS_PER_BLOCK)
    near_duplicate_ids = join.components().rows.select("doc_id")
    repeated_ids = (
        join.members.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    tied_ids = materialize_with_stats(
        repeated_ids.join(near_duplicate_ids, "doc_id", "left_anti")
    )
    unique_docs = sparse_join(
        documents,
        materialize_with_stats(near_duplicate_ids.union(tied_ids.rows)),
        "doc_id",
        "left_anti",
    )
    if not tied_ids.count:
        return unique_docs
    min_text_row = min_by(struct("*"), struct("text")).alias("row")
    resolved_ties = (
        sparse_join(documents, tied_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return unique_docs.union(resolved_ties.select("row.*"))


class _SimilarityJoin:
    """Builds the candidate cells for a corpus and provides methods to tile and compare them."""

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig, block_documents: int
    ) -> None:
        limit_arrow_batches(documents.sparkSession)
        self._texts = documents.select(
            col("doc_id").cast("long"), col("text").cast("string")
        )
        self._similarity = similarity
        max_docs_by_shingles = ceil(lit(_SHINGLES_PER_BLOCK) / F.pow(2, "band"))
        self._block_size = least(lit(block_documents), max_docs_by_shingles)

        signatures = materialize(_compute_set_signatures(self._texts, similarity))
        by_digest = signatures.where("n_shingles > 0").groupBy("digest")
        id_ranges = by_digest.agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        duplicate_digests = materialize_with_stats(
            id_ranges.where("first_id < last_id").drop("last_id")
        )
        representative = when(isnotnull("doc_id"), coalesce("first_id", "doc_id"))
        signatures = sparse_join(
            signatures, duplicate_digests, "digest", "left"
        ).withColumn("representative_id", representative)

        self.members = signatures.select("doc_id", "n_shingles", "representative_id")
        self.cells = materialize_with_stats(
            _build_cells(signatures.where("doc_id = representative_id"))
        )

    def components(self) -> MaterializedFrame:
        """Map each matched ``doc_id`` to ``other_id``, the smallest id in its connected component.

        Large cells are first compared along a chain of overlapping tiles that each include the leader, which
        connects near-duplicates at linear cost. Members outside a cell's largest component are then compared with
        all other members, unless they have too many unique shingles to reach the similarity threshold.
        """
        num_blocks = self._blocks(col("count") * _CHAIN_BLOCKS_PER_BLOCK)
        cell_sizes = (
            self.cells.rows.groupBy(_CELL_KEYS).count().withColumn("blocks", num_blocks)
        )
        large_cells = materialize_with_stats(
            cell_sizes.where("blocks > 2").drop("count")
        )
        chain_edges = self.compare(
            _chain_tiles(
                skew_safe_join(self.cells.rows, large_cells.for_join(), _CELL_KEYS)
            ),
            spanning=True,
        )
        duplicate_edges = self.members.select(
            "doc_id", col("representative_id").alias("other_id")
        )
        initial_components = connected_components(
            duplicate_edges.union(chain_edges.drop("similarity"))
        )
        if not large_cells.count:
            return initial_components

        candidates = skew_safe_join(
            skew_safe_join(
                self.cells.rows, large_cells.for_join(), _CELL_KEYS, "left_semi"
            ),
            initial_components.for_join(),
            ["doc_id"],
        )
        candidates = materialize(
            candidates.select(
                *_CELL_KEYS, "doc_id", coalesce("other_id", "doc_id").alias("group")
            )
        )
        if (candidates := _filter_multi_group_cells(candidates)).count:
            candidates = _filter_multi_group_cells(
                materialize(self._linkable(candidates.rows))
            )
        if not candidates.count:
            return initial_components
        missed_edges = materialize_with_stats(
            self.compare(self.grid_tiles(candidates.rows), spanning=True).drop(
                "similarity"
            )
        )
        return (
            connected_components(initial_components.rows.union(missed_edges.rows))
            if missed_edges.count
            else initial_components
        )

    def grid_tiles(self, cells: DataFrame) -> DataFrame:
        """Assign tiles so that every pair of members in a cell shares a tile, unless both are ``settled``."""
        is_settled = col("settled")
        block_counts = cells.groupBy(_CELL_KEYS).agg(
            self._blocks(count_if(~is_settled)).alias("open_blocks"),
            self._blocks(count_if(is_settled)).alias("settled_blocks"),
        )
        open_blocks = col("open_blocks")
        settled_blocks = col("settled_blocks")
        block = when(is_settled, open_blocks + _assign_block(settled_blocks)).otherwise(
            _assign_block(open_blocks)
        )
        paired_blocks = sequence(
            lit(0), open_blocks + when(is_settled, 0).otherwise(settled_blocks) - 1
        )

        def build_tile(paired_block: Column) -> Column:
            side = when(paired_block == block, col("doc_id")).otherwise(block)
            return _tile_struct(
                least(block, paired_block), greatest(block, paired_block), side
            )

        return skew_safe_join(cells, block_counts, _CELL_KEYS, "inner").withColumn(
            "tiles", transform(paired_blocks, build_tile)
        )

    def compare(self, tiled_cells: DataFrame, spanning: bool) -> DataFrame:
        """Join texts to their ``tiles`` and return all matches, or if ``spanning`` enough to preserve connectivity."""
        group = col("group" if "group" in tiled_cells.columns else "doc_id").alias(
            "group"
        )
        tile_assignments = materialize_with_stats(
            tiled_cells.select(*_CELL_KEYS, "doc_id", group, "tiles")
        )
        rows = sparse_join(self._texts, tile_assignments, "doc_id", "inner")
        rows = rows.select(*_CELL_KEYS, inline("tiles"), "doc_id", "group", "text")
        tiles = rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, "doc_id")
        similarity = self._similarity
        return tiles.mapInArrow(
            lambda batches: _compare_tiles(batches, similarity, spanning),
            "doc_id long, other_id long, similarity double",
        )

    def _linkable(self, cells: DataFrame) -> DataFrame:
        """Prune members that provably match no other member, such as pages that only share a long template.

        A set can overlap another only in its public shingles, those that also occur in another member of any cell.
        The symmetric difference includes at least the set's private shingles, plus the other set's shingles that
        are private or in excess of that public count.
        """
        shingle_size = self._similarity.words
        threshold_pct = self._similarity.percent
        texts = sparse_join(
            self._texts,
            materialize_with_stats(cells.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        members = materialize(
            skew_safe_join(
                cells, _count_private_shingles(texts, shingle_size), ["doc_id"]
            ).fillna(0, ["private", "size"])
        )
        cell_minimums = members.groupBy(_CELL_KEYS).agg(
            F.min("private").alias("least_private"), F.min("size").alias("least_size")
        )
        min_difference = col("private") + greatest(
            "least_private", col("least_size") - col("public")
        )
        can_match = threshold_pct * min_difference <= (100 - threshold_pct) * col(
            "public"
        )
        return (
            skew_safe_join(members, cell_minimums, _CELL_KEYS)
            .where(can_match | isnull("public"))
            .select(cells.columns)
        )

    def _blocks(self, num_members: Column) -> Column:
        return ceil(num_members / self._block_size)


def _build_cells(signatures: DataFrame) -> DataFrame:
    """Return ``leader``, ``band`` and ``doc_id`` for the members of every cell."""
    postings = signatures.select("n_rare", "doc_id", explode("keys").alias("key"))
    filtered_postings = skew_safe_join(
        postings,
        postings.groupBy("key").count().where("count > 1"),
        ["key"],
        "left_semi",
    )
    shared_postings = materialize(filtered_postings)
    # The join's two largest shuffles are no longer needed. Spark would otherwise keep their files until garbage collection.
    filtered_postings.rdd.cleanShuffleDependencies(blocking=True)
    leaders = shared_postings.groupBy("key").agg(
        F.min(struct("n_rare", "doc_id"))["doc_id"].alias("leader")
    )
    band = col("key").bitwiseAND(BAND_MASK).alias("band")
    return (
        skew_safe_join(shared_postings, leaders, ["key"], "inner")
        .select("leader", band, "doc_id")
        .distinct()
    )


def _chain_tiles(cells: DataFrame) -> DataFrame:
    """Build a tile from each pair of adjacent blocks plus the leader. A cell with null ``blocks`` is one tile."""
    num_blocks = coalesce("blocks", lit(2))
    low_block = col("low")
    block = _assign_block(num_blocks)
    low_blocks = sequence(greatest(block - 1, lit(0)), least(block, num_blocks - 2))
    non_leaders = cells.where("doc_id != leader").select(
        *_CELL_KEYS, "doc_id", explode(low_blocks).alias("low")
    )
    leaders = non_leaders.select(
        *_CELL_KEYS, col("leader").alias("doc_id"), low_block
    ).distinct()
    return non_leaders.union(leaders).withColumn(
        "tiles", array(_tile_struct(low_block, low_block + 1, col("doc_id")))
    )


def _filter_multi_group_cells(cells: DataFrame) -> MaterializedFrame:
    """Keep cells with more than one ``group``, and flag the members of each cell's largest group as ``settled``."""
    by_cell = cells.groupBy(*_CELL_KEYS, "group").count().groupBy(_CELL_KEYS)
    largest_groups = by_cell.agg(
        max_by("group", struct("count", "group")).alias("main"),
        count("*").alias("groups"),
    )
    members = skew_safe_join(
        cells, largest_groups.where("groups > 1"), _CELL_KEYS, "inner"
    )
    return materialize_with_stats(
        members.select(
            *_CELL_KEYS,
            "doc_id",
            "group",
            (col("group") == col("main")).alias("settled"),
        )
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", *_CELL_KEYS), num_blocks)


def _tile_struct(low_block: Column, high_block: Column, side: Column) -> Column:
    return struct(
        low_block.alias("low_block"), high_block.alias("high_block"), side.alias("side")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Find similar pairs in rows sorted by tile, holding one tile in memory at a time."""

    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            tile_keys = zip(*[batch[name].to_pylist() for name in _TILE_KEYS])
            fields = [batch[name].to_pylist() for name in ("doc_id", "side", "group")]
            yield from zip(
                tile_keys, *fields, shingle_sets(batch["text"], similarity.words)
            )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(column) for column in zip(*rows)],
            ["doc_id", "other_id", "similarity"],
        )

    pairs = []
    for (_, band, _, _), tile in groupby(iter_members(), key=lambda member: member[0]):
        _, ids, sides, groups, sets = zip(*tile)
        tile_pairs = find_tile_pairs(
            sets,
            band,
            np.array(sides),
            np.array(groups) if spanning else None,
            similarity,
        )
        pairs += [
            (max(ids[i], ids[j]), min(ids[i], ids[j]), score)
            for i, j, score in tile_pairs
        ]
        if len(pairs) >= 10_000:
            yield to_record_batch(pairs)
            pairs = []
    if pairs:
        yield to_record_batch(pairs)


def _compute_set_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the size, rare shingle count, 128-bit digest and band keys of each text's shingle set."""
    grades = texts.sparkSession.sparkContext.broadcast(
        frequency_grades(_count_shingles(texts, similarity.words))
    )

    def compute_signature(shingles: np.ndarray) -> tuple:
        n_rare = np.count_nonzero(grades.value[counter_index(shingles)] == 0)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return (
            len(shingles),
            n_rare,
            digest,
            band_keys(shingles, grades.value, similarity),
        )

    return _map_sets(
        texts,
        similarity.words,
        compute_signature,
        "n_shingles long, n_rare long, digest binary, keys array<long>",
    )


def _count_private_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document's set ``size`` and its counts of unique (``private``) and shared (``public``) shingles.

    An id with multiple texts gets the most conservative values for pruning.
    """

    def append_set_hash(shingles: np.ndarray) -> tuple:
        set_hash = xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63
        return set_hash, len(shingles), np.append(shingles.view(np.int64), set_hash)

    # Count each set's hash as a sentinel shingle so that sets with no private shingles still appear in the output.
    sets = _map_sets(
        texts,
        shingle_size,
        append_set_hash,
        "owner long, size long, shingles array<long>",
    )
    by_shingle = sets.withColumn("shingle", explode("shingles")).groupBy("shingle")
    min_exprs = [F.min(name).alias(name) for name in ("doc_id", "owner", "size")]
    private_shingles = by_shingle.agg(
        *min_exprs, F.max("owner").alias("last_owner")
    ).where("owner = last_owner")
    private_counts = private_shingles.groupBy("doc_id", "owner", "size").agg(
        (count("*") - 1).alias("own")
    )
    agg_exprs = [
        "min(size) AS size",
        "min(own) AS private",
        "max(size - own) AS public",
    ]
    return private_counts.groupBy("doc_id").agg(*map(expr, agg_exprs))


def _map_sets(
    texts: DataFrame,
    shingle_size: int,
    map_fn: Callable[[np.ndarray], tuple],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each text's shingle set, returning ``doc_id`` and the columns in ``fields_ddl``."""
    schema = StructType.fromDDL(f"doc_id long, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*map(map_fn, shingle_sets(batch["text"], shingle_size)))
            yield pa.record_batch([batch["doc_id"], *columns], arrow_schema)

    return texts.mapInArrow(map_batches, schema)


def _count_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Count all shingles in ``NUM_COUNTERS`` hash buckets, merging per-partition counts by slice."""
    schema = "slice long, counts binary"

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([values.tobytes() for values in slices.values()], pa.binary())
        return pa.record_batch(
            [pa.array(list(slices), pa.int64()), counts], ["slice", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], shingle_size):
                counters[counter_index(shingles)] += 1
        if counters.any():
            yield to_record_batch(
                dict(enumerate(counters.reshape(_COUNTER_SLICES, -1)))
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for index, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[index] = totals.get(index, 0) + np.frombuffer(
                    counts.as_py(), np.int64
                )
        yield to_record_batch(totals)

    counters = np.zeros((_COUNTER_SLICES, NUM_COUNTERS // _COUNTER_SLICES), np.int64)
    slice_totals = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
    )
    for index, counts in slice_totals.collect():
        counters[index] = np.frombuffer(counts, np.int64)
    return counters.ravel()
