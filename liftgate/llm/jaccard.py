"""Exact Jaccard similarity self-join on word n-grams, using blocked sparse matrix multiplication.

Given the document-by-shingle incidence matrix A, ``A @ A.T`` holds all pairwise overlaps. Two sets
of sizes a and b are linked at threshold t if their overlap is at least ``t * (a + b) / (1 + t)``.
Almost all pairs fall far below that bound and are pruned without being computed:

1. Drop rows with too many unshared shingles, and deduplicate identical rows.
2. Apply prefix filtering: with columns sorted by ascending frequency, two rows can link only if
   their short *prefixes* share a column. Partition the rows into bounded blocks by prefix column
   and size.
3. Multiply each block by itself and by the hub (most central row) of each of its prefix columns.
   This connects a near-duplicate cluster of any size in linear time.
4. Multiply every pair of blocks that shares a prefix column, passes the size filter and is not
   already known to be in the same component, so no link that would change a component is missed.

Counting links also requires the pairs within each component. In that mode, steps 3 and 4 are
replaced by one multiplication per pair of blocks that shares a prefix column and passes the size
filter.

Each product is computed in a single task, which emits a few values per row rather than all pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    runs,
    argsort_hashes,
    unmix64,
)
from liftgate.llm.batches import map_texts, to_list_array
from liftgate.llm.components import connected_components
from liftgate.llm.exchange import SHUFFLE_BLOCK_SCHEMA, Exchange, Records
from liftgate.llm.scratch import ScratchDirectory
from liftgate.llm.words import Words

# Target number of entries per block. A fixed overhead per row also bounds the block's row count.
BLOCK_ENTRIES = 1 << 18
ROW_OVERHEAD_ENTRIES = 512

# Components with at least this many rows get dedicated blocks, which need not be multiplied by
# each other.
LARGE_COMPONENT_SIZE = 32

# Approximate number of a shingle's blocks that each task pairs with that shingle's other blocks.
BLOCKS_PER_PAIRING = 64

# Number of shared columns per dense panel when accumulating overlaps.
PANEL_COLUMNS = 2048


def jaccard_components(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest reachable id) per row.

    Each text is represented by its set of ``ngram``-word shingles; a shorter text becomes a single
    shingle. Words are split on ASCII whitespace, A-Z are lowercased, and shingles are compared by
    64-bit hash. Two sets are linked if their exact Jaccard similarity is at least ``threshold``.

    ``partner_id`` identifies a directly linked row, and is null only if there is none. Later exact
    duplicates point to the first. The choice among near duplicates may depend on the partitioning.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. Exact
    duplicates add no cost, but a cluster of distinct near duplicates takes quadratic time.

    Text that is null or has no words yields an empty set and no links. Rows with a null id have no
    links and a null component. Rows with duplicate ids are each evaluated on their own text. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "ngram must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with ScratchDirectory(docs.sparkSession) as scratch:
        isolated_docs = scratch.table(_find_isolated_docs(texts, ngram, min_similarity))
        # Most documents are isolated, so avoid a broadcast. A hash join also avoids sorting texts.
        candidates = texts.join(
            isolated_docs.hint("shuffle_hash"), "doc_id", "left_anti"
        )
        schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
        shingled = map_texts(
            candidates,
            partial(_build_shingle_sets, ngram),
            schema,
            "text",
            F.col("doc_id"),
        )
        shingle_sets = scratch.table(shingled)
        distinct_sets = aggregate_by(
            shingle_sets.filter("doc_id IS NOT NULL AND n_shingles > 0"),
            ["digest", "n_shingles"],
            first_id="min(doc_id)",
            last_id="max(doc_id)",
            copies="count(*)",
            shingles="first(shingles)",
        )
        matrix = scratch.table(
            with_columns(distinct_sets, node="monotonically_increasing_id()")
        )

        count_columns = ["n_links"] * count_links
        components, products = (_link_all_rows if count_links else _link_rows)(
            matrix, min_similarity, scratch
        )
        links = aggregate_by(
            products, ["node"], partner="min(partner)", n_links="sum(n_links)"
        )
        nodes = matrix.drop("shingles", "n_shingles").join(links, "node", "left")
        labelled_nodes = scratch.table(_with_component_labels(nodes, components))
        component_ids = scratch.table(
            aggregate_by(labelled_nodes, ["label"], smallest="min(first_id)")
        )
        partner_expr = "IF(doc_id > first_id, first_id, nvl(partner, IF(copies > 1, last_id, NULL)))"
        candidate_results = with_columns(
            shingle_sets.join(
                labelled_nodes.join(component_ids, "label"), "digest", "left"
            ),
            component_id="IF(doc_id IS NULL, NULL, coalesce(smallest, doc_id))",
            partner_id=f"IF(doc_id IS NULL, NULL, {partner_expr})",
            n_links="IF(doc_id IS NULL, 0, coalesce(n_links, 0) + coalesce(copies - 1, 0))",
        )
        isolated_results = with_columns(
            isolated_docs,
            component_id="doc_id",
            partner_id="bigint(NULL)",
            n_links="0L",
        )
        columns = ["doc_id", "n_shingles", "component_id", "partner_id", *count_columns]
        return checkpoint(
            candidate_results.select(columns).union(isolated_results.select(columns))
        )


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the original row with the smallest id in each :func:`jaccard_components` cluster.

    Ties on id are broken by the smallest text. Rows with a null id are always kept.
    """
    components = jaccard_components(docs, ngram, threshold).filter("doc_id IS NOT NULL")
    id_stats = aggregate_by(
        components,
        ["doc_id"],
        leads="bool_or(doc_id = component_id)",
        copies="count(*)",
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        ids_to_dedupe = scratch.result(id_stats.filter("NOT leads OR copies > 1"))
        repeated_ids = scratch.result(ids_to_dedupe.filter("leads"))
    rows = docs.selectExpr("doc_id", "text", "struct(*) AS original")
    repeated_rows = rows.join(repeated_ids, "doc_id", "left_semi")
    deduped_rows = aggregate_by(
        repeated_rows, ["doc_id"], original="min_by(original, coalesce(text, ''))"
    )
    passthrough_rows = rows.drop("text").join(ids_to_dedupe, "doc_id", "left_anti")
    return passthrough_rows.unionByName(deduped_rows).select("original.*")


def _build_incidence_matrix(
    texts: list[bytes], ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and shingle hash of each nonzero matrix entry, sorted by shingle."""
    words = Words(texts, lower=True)
    window_starts, shingles = words.windows(ngram)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < ngram))
    short_row_hashes = (
        words.hashes[words.offsets[row] : words.offsets[row + 1]] for row in short_rows
    )
    shingles = np.append(
        shingles,
        np.fromiter(map(xxhash.xxh3_64_intdigest, short_row_hashes), np.uint64),
    )
    order = argsort_hashes(shingles)
    rows = np.append(words.rows[window_starts], short_rows)[order]
    shingles = shingles[order]
    distinct_mask = run_start_mask(shingles, rows)
    return rows[distinct_mask], shingles[distinct_mask]


def _argsort_by_row(rows: np.ndarray) -> np.ndarray:
    return argsort_hashes(rows.view(np.uint64) << 32)


def _find_isolated_docs(texts: DataFrame, ngram: int, least: Fraction) -> DataFrame:
    """Find documents sharing too few shingles with the rest of the corpus to meet the threshold."""
    exchange = Exchange(texts)
    routes, (numerator, denominator) = exchange.routes, least.as_integer_ratio()

    def map_shingles(batch_texts: list[bytes], doc_ids: np.ndarray) -> Records:
        """Emit each distinct shingle with its row's set size, or 0 if several rows contain it."""
        rows, shingles = _build_incidence_matrix(batch_texts, ngram)
        starts, doc_freqs = runs(shingles)
        sizes = np.where(doc_freqs == 1, np.bincount(rows)[rows[starts]], 0)
        return Records(shingles[starts], doc_ids[rows[starts]], sizes).take(
            _argsort_by_row(rows[starts])
        )

    def combine_shingles(records: Records) -> Records:
        starts, run_lengths = runs(records.hashes)
        shingles, ids, sizes = records.take(starts)
        return Records(
            shingles,
            np.where(run_lengths == 1, ids, 0),
            np.where(run_lengths == 1, sizes, 0),
        )

    def count_unshared_shingles(records: Records) -> dict[str, object]:
        """Count unshared shingles per document, keyed by hashed id and tagged with set size."""
        unshared = (combined := combine_shingles(records)).take(combined.numbers > 0)
        unshared_table = pa.table(
            {"doc_id": unshared.tags, "n_shingles": unshared.numbers}
        )
        grouped = unshared_table.group_by(
            unshared_table.column_names, use_threads=False
        )
        ids, sizes, counts = map(
            np.array, grouped.aggregate([([], "count_all")]).columns
        )
        return routes.send(
            Records(mix64(ids), sizes, counts), sender=int(records.hashes[0] >> 1)
        )

    def select_isolated_docs(counts: Records) -> dict[str, object]:
        hashed_ids, sizes, unshared_counts = counts.totals()
        is_isolated = (sizes - unshared_counts) * denominator < sizes * numerator
        return {
            "doc_id": unmix64(hashed_ids[is_isolated]),
            "n_shingles": sizes[is_isolated],
        }

    counts = exchange.reduce_by_hash(
        map_shingles, count_unshared_shingles, SHUFFLE_BLOCK_SCHEMA, combine_shingles
    )
    isolated_docs = routes.deliver(
        counts, select_isolated_docs, "doc_id long, n_shingles long", Records.totals
    )
    return isolated_docs.join(
        texts.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )


def _build_shingle_sets(
    ngram: int, texts: list[bytes], doc_ids: pa.Array
) -> dict[str, object]:
    rows, shingles = _build_incidence_matrix(texts, ngram)
    shingles = shingles[_argsort_by_row(rows)].view(np.int64)
    sizes = np.bincount(rows, minlength=len(texts))
    offsets = lengths_to_offsets(sizes)
    return {
        "doc_id": doc_ids,
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "shingles": to_list_array(shingles, offsets),
    }


def _link_rows(
    matrix: DataFrame, least: Fraction, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the rows' connected components as star graphs, and the products used to find them."""
    prefixes = scratch.table(_prefix_filter(matrix, least, scratch))
    nodes = scratch.table(prefixes.select("node", "n_shingles", "family").distinct())
    entries = prefixes.drop("family")

    blocks = _assign_blocks(with_columns(nodes, label="node"), scratch)
    diagonal_products = scratch.table(
        _multiply(_diagonal_tiles(entries, blocks, scratch), matrix, least)
    )
    components = connected_components(_extract_links(diagonal_products), scratch)

    component_sizes = components.groupBy(F.col("parent").alias("label")).count()
    large_components = scratch.table(
        component_sizes.filter(f"count >= {LARGE_COMPONENT_SIZE}")
    )
    regrouped_nodes = with_columns(
        _with_component_labels(nodes, components).join(
            large_components, "label", "left"
        ),
        family="IF(count IS NULL, family, xxhash64(family, label))",
    )
    tiles = scratch.table(
        _candidate_tiles(entries, _assign_blocks(regrouped_nodes, scratch), scratch)
    )
    if tiles.count() == 0:
        return components, diagonal_products
    remaining_products = scratch.table(_multiply(tiles, matrix, least))
    return connected_components(
        components.unionByName(_extract_links(remaining_products)), scratch
    ), diagonal_products.union(remaining_products)


def _link_all_rows(
    matrix: DataFrame, least: Fraction, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return connected components as star graphs, and products that count each link exactly once."""
    prefixes = scratch.table(_prefix_filter(matrix, least, scratch))
    nodes = scratch.table(prefixes.select("node", "n_shingles", "family").distinct())
    # Label each node as its own component so that no block pair that could link is pruned.
    blocks = _assign_blocks(with_columns(nodes, label="node"), scratch)
    tiles = scratch.table(_candidate_tiles(prefixes.drop("family"), blocks, scratch))
    products = scratch.table(_multiply(tiles, matrix, least))
    return connected_components(_extract_links(products), scratch), products


def _extract_links(products: DataFrame) -> DataFrame:
    return products.filter("parent < node").select("node", "parent")


def _prefix_filter(
    matrix: DataFrame, least: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return each row's prefix: the entries that could be the rarest shingle shared with a match.

    For such a match, the overlap is at most ``reach``, the number of entries from that one onward,
    which gives the maximum size of the matching set, ``largest``. The blocking key ``family``
    combines the row's size bucket with the first prefix shingle in its highest frequency bucket,
    which near duplicates tend to share.
    """
    numerator, denominator = least.as_integer_ratio()
    entries = matrix.selectExpr("node", "n_shingles", "explode(shingles) AS shingle")
    shared_shingles = scratch.table(
        entries.groupBy("shingle").count().filter("count > 1")
    )
    max_overlap_expr = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle))"
    )
    ranked = with_columns(
        entries.join(shared_shingles, "shingle"), reach=max_overlap_expr
    )
    blocking_shingle_expr = (
        "max_by(shingle, struct(int(log2(count)), reach)) OVER (PARTITION BY node)"
    )
    return ranked.filter(
        f"reach * {denominator} >= n_shingles * {numerator}"
    ).selectExpr(
        "node",
        "n_shingles",
        "shingle",
        f"reach * {denominator + numerator} DIV {numerator} - n_shingles AS largest",
        f"xxhash64({blocking_shingle_expr}, int(log(1.5, n_shingles))) AS family",
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        nodes.join(components, "node", "left"), label="coalesce(parent, node)"
    ).drop("parent")


def _assign_blocks(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each node's ``label`` and ``block``, hashing a large ``family`` into many blocks."""
    block_counts = scratch.table(
        aggregate_by(nodes, ["family"], blocks=_blocks_needed())
    )
    block_expr = "xxhash64(family, pmod(xxhash64(node), blocks)) AS block"
    return scratch.table(
        nodes.join(block_counts, "family").selectExpr("node", "label", block_expr)
    )


def _blocks_needed() -> str:
    return f"ceil(sum(n_shingles + {ROW_OVERHEAD_ENTRIES}) / {BLOCK_ENTRIES})"


def _block_column_stats(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute size bounds per prefix column and block, plus the ``label`` if all nodes share it."""
    return aggregate_by(
        entries.join(blocks, "node"),
        ["shingle", "block"],
        smallest="min(n_shingles)",
        largest="max(largest)",
        label="IF(min(label) = max(label), min(label), NULL)",
    )


def _diagonal_tiles(
    entries: DataFrame, blocks: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Build tiles that combine each block with the hub nodes of its prefix columns.

    A column's hub is the node with the highest ratio of maximum match size to its own size. Hubs
    that together exceed the block size are split across multiple tiles.
    """
    hub_expr = "max(struct(largest / n_shingles, node, n_shingles, largest))"
    hubs = scratch.table(aggregate_by(entries, ["shingle"], hub=hub_expr))
    candidate_hubs = _block_column_stats(entries, blocks).join(hubs, "shingle")
    block_hubs = candidate_hubs.filter(
        "hub.n_shingles <= largest AND smallest <= hub.largest"
    )
    block_hubs = scratch.table(
        block_hubs.select("block", "hub.node", "hub.n_shingles").distinct()
    )
    tile_counts = aggregate_by(block_hubs, ["block"], parties=_blocks_needed())
    replicated_blocks = blocks.join(tile_counts, "block", "left").selectExpr(
        "block", "node", "explode(sequence(0L, coalesce(parties, 1) - 1)) AS party"
    )
    salted_hubs = block_hubs.join(tile_counts, "block").selectExpr(
        "block", "node", "pmod(hash(node), parties)"
    )
    tile_nodes = replicated_blocks.union(salted_hubs)
    return tile_nodes.selectExpr(
        "xxhash64(block, party) AS tile", "block", "node"
    ).distinct()


def _candidate_tiles(
    entries: DataFrame, blocks: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Build a ``tile`` of nodes for each pair of blocks that could still merge two components.

    In such a pair, at least one block has nodes outside the column's dominant component. Joining
    only those blocks against the rest avoids enumerating the pairs within a large cluster. Columns
    with many such blocks are salted to spread their pairs across tasks.
    """
    column_stats = scratch.table(_block_column_stats(entries, blocks))
    label_counts = column_stats.groupBy("shingle", "label").count()
    dominant_labels = aggregate_by(
        label_counts,
        ["shingle"],
        main="max_by(label, IF(label IS NULL, 0, count))",
        salts=f"ceil((sum(count) - max(IF(label IS NULL, 0, count))) / {BLOCKS_PER_PAIRING})",
    )
    unresolved_columns = scratch.table(
        column_stats.join(scratch.table(dominant_labels.filter("salts > 0")), "shingle")
    )
    non_dominant_blocks = with_columns(
        unresolved_columns.filter("(label = main) IS NOT TRUE"),
        salt="pmod(block, salts)",
    )
    replicated_blocks = unresolved_columns.selectExpr(
        "*", "explode(sequence(0L, salts - 1)) AS salt"
    )
    join_condition = F.expr(
        "a.shingle = b.shingle AND a.salt = b.salt AND coalesce(a.label != b.label, true)"
        " AND a.smallest <= b.largest AND b.smallest <= a.largest"
    )
    pairs = non_dominant_blocks.alias("a").join(
        replicated_blocks.alias("b"), join_condition
    )
    tiles = pairs.selectExpr(
        "array_distinct(sort_array(array(a.block, b.block))) AS pair"
    )
    tile_blocks = tiles.distinct().selectExpr(
        "xxhash64(pair) AS tile", "explode(pair) AS block"
    )
    return tile_blocks.join(blocks, "block").select("tile", "block", "node")


def _multiply(tiles: DataFrame, matrix: DataFrame, least: Fraction) -> DataFrame:
    """Return the smallest reachable node, a partner id and ``n_links`` per tile and linked node.

    Two-block tiles count only cross-block links, to avoid double counting across tiles.
    """

    def multiply_tile(tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by("node")
        nodes, blocks, ids, copies = map(np.array, sorted_tile.select(columns).columns)
        adjacency = _build_adjacency_matrix(sorted_tile, least)
        parents = nodes[_propagate_min_labels(adjacency)]
        np.fill_diagonal(adjacency, False)
        partners = np.where(adjacency, ids, ids.max()).min(axis=1)
        group_ids = nodes if np.all(blocks == blocks[0]) else blocks
        n_links = (adjacency & np.not_equal.outer(group_ids, group_ids)) @ copies
        result = {
            "node": nodes,
            "parent": parents,
            "partner": partners,
            "n_links": n_links,
        }
        return pa.table(result).filter(adjacency.any(axis=1))

    columns = ["node", "block", "first_id", "copies"]
    rows = tiles.join(matrix, "node").select("tile", *columns, "shingles")
    schema = "node long, parent long, partner long, n_links long"
    return rows.groupBy("tile").applyInArrow(multiply_tile, schema)


def _build_adjacency_matrix(tile: pa.Table, least: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the tile's row pairs that meet the similarity threshold."""
    numerator, denominator = least.as_integer_ratio()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = overlap_counts(sizes, shingle_sets.flatten().to_numpy().view(np.uint64))
    return (
        overlaps * (denominator + numerator) >= np.add.outer(sizes, sizes) * numerator
    )


def overlap_counts(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Compute ``A @ A.T`` for a sparse matrix given as row ``sizes`` and flattened ``shingles``."""
    order = argsort_hashes(shingles)
    _, doc_freqs = runs(shingles[order])
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(doc_freqs), PANEL_COLUMNS):
        panel_freqs = doc_freqs[start : start + PANEL_COLUMNS]
        columns = np.repeat(np.arange(len(panel_freqs)), panel_freqs)
        panel = np.zeros((len(sizes), len(panel_freqs)), np.float32)
        panel[rows[offsets[start] : offsets[start] + len(columns)], columns] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _propagate_min_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
