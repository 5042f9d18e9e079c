"""Extracts the main text of pages with a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged so that elements at the same path become one node. Content that repeats
across a site carries little information. For a node found on m pages, base-m entropy scores this from 0 to 1:

* presentation importance is the entropy of the node's styles, i.e. its distinct sequences of children;
* content importance is one minus the mean entropy of the node's words across its pages. A word on every page has
  entropy 1 and a word on a single page has entropy 0, so boilerplate is detected even if it has a date or a counter.

Low-importance branches are then pruned from each page (see ``pruning``). The tree is a table with one row per node,
built by partial aggregation, so it tolerates skewed hosts. Pages with the same nodes share a layout, and each layout
is classified once.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import double, named_exprs
from evenstep.llm.arrays import (
    Batches,
    blocks,
    positions_in_runs,
    run_lengths,
    run_starts,
    splitmix64,
    sum_by,
)
from evenstep.llm.buckets import BUCKET_RECORDS, CELL_SCHEMA, Buckets, BucketReader
from evenstep.llm.frames import salt_expr, salted_join, store
from evenstep.llm.outlines import extract_outlines
from evenstep.llm.pruning import ImportanceConfig, Node, classify_layout_nodes
from evenstep.llm.words import hash_words
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import with_totals

# Number of hash bits that identify a word within a node.
_WORD_BITS = 32
_CHARS_PER_WORD = 8
# A large node's words are counted across several buckets. The split threshold grows to cap the number of such nodes.
_MAX_LARGE_NODES = 1 << 20


def _materialise_outlines(pages: DataFrame) -> DataFrame:
    return store(
        extract_outlines(pages).withColumn("page_no", F.monotonically_increasing_id()),
        "outlines",
    )


def _deduplicate_outlines(outlines: DataFrame) -> DataFrame:
    """Drop duplicate pages, whose content would otherwise be mistaken for site boilerplate."""
    pages = outlines.select("layout", "wording", "digest", "page_no")
    first = "min(struct(digest, page_no)).page_no"
    duplicates = with_totals(
        pages, ["layout", "wording"], salt_expr(pages, "page_no"), first=first
    ).where("page_no != first")
    return Lookup.of(duplicates.select("page_no")).join_to(
        outlines, ["page_no"], "left_anti"
    )


def _word_spreads(outlines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the ``spread`` of each ``node``: the mean log document frequency of its words across its pages.

    The mean is over all occurrences. The second occurrence of a word on a page counts only the pages that contain it
    at least twice, and so on, so variable text is distinguished from a template even if its vocabulary is tiny.
    """
    n_chars = nodes.agg(F.sum("n_chars")).first()[0] or 0
    buckets = Buckets.for_records(n_chars // _CHARS_PER_WORD, outlines)
    part_chars = max(BUCKET_RECORDS.of(outlines), n_chars // _MAX_LARGE_NODES)
    large = (
        nodes.where(f"n_chars > {part_chars}")
        .selectExpr("node", f"n_chars div {part_chars} + 1 AS n")
        .toArrow()
    )
    n_parts = outlines.sparkSession.sparkContext.broadcast(
        pd.Series(large["n"].to_numpy(), large["node"].to_numpy())
    )

    def partition_word_counts(batches: Batches) -> Batches:
        for pages in blocks(batches, "n_chars", 8 << 20):
            words, n_words = hash_words(pages["texts"].flatten())
            node_idx, ids = pd.factorize(pages["nodes"].flatten().to_numpy())
            page_idx = np.repeat(
                pc.list_parent_indices(pages["texts"]).to_numpy(), n_words
            )
            features = np.repeat(node_idx, n_words) << _WORD_BITS | words % (
                1 << _WORD_BITS
            )
            order = np.argsort(features, kind="stable")
            features, occurrence_idx = features[order], positions_in_runs(
                run_lengths(features[order], page_idx[order])
            )
            features = np.sort(
                features ^ splitmix64(occurrence_idx) % (1 << _WORD_BITS)
            )
            node_idx, words = np.divmod(features[run_starts(features)], 1 << _WORD_BITS)
            salt = words % n_parts.value.reindex(ids, fill_value=1).to_numpy()[node_idx]
            yield buckets.deal(
                buckets.of(ids[node_idx] + salt),
                ids[node_idx],
                words,
                run_lengths(features),
            )

    def aggregate_bucket(_: int, reader: BucketReader) -> Batches:
        node, words, n_pages = reader.whole(3)
        node_idx, ids = pd.factorize(node)
        feature_idx, features = pd.factorize(node_idx << _WORD_BITS | words)
        n_pages, node_idx = (
            sum_by(feature_idx, len(features), n_pages),
            features >> _WORD_BITS,
        )
        sums = (
            np.bincount(node_idx, weights)
            for weights in (n_pages, n_pages * np.log(n_pages))
        )
        yield pa.record_batch([ids, *sums], ["node", "n_words", "spread"])

    texts = outlines.selectExpr(
        "blocks.text AS texts",
        "transform(blocks, block -> nodes[block.place].node) AS nodes",
        "aggregate(nodes.n_chars, 0L, (sum, n) -> sum + n) AS n_chars",
    )
    cells = buckets.delivered(texts.mapInArrow(partition_word_counts, CELL_SCHEMA))
    sums = buckets.each(
        aggregate_bucket, "node long, n_words double, spread double", cells
    )
    return sums.groupBy("node").agg(*named_exprs(spread="sum(spread) / sum(n_words)"))


def _find_template_blocks(
    outlines: DataFrame, nodes: DataFrame, importance: ImportanceConfig
) -> DataFrame:
    """Return the ``stock`` of each ``node``: hashes of the blocks repeated verbatim on nearly all of its pages."""
    block_hashes_sql = "inline(transform(blocks, block -> (nodes[block.place].node, xxhash64(block.text) AS text)))"
    text_counts = (
        outlines.selectExpr("page_no", block_hashes_sql)
        .distinct()
        .groupBy("node", "text")
        .count()
    )
    repeated = text_counts.where(f"count >= {max(importance.min_pages, 2)}")
    with_page_counts = salted_join(
        repeated, nodes.select("node", "n_pages"), "node", "text"
    )
    template_blocks = with_page_counts.where(
        f"count >= {double(importance.stock_share)} * (n_pages + 1)"
    )
    return template_blocks.groupBy("node").agg(*named_exprs(stock="collect_list(text)"))


def _build_style_trees(outlines: DataFrame, importance: ImportanceConfig) -> DataFrame:
    """Build the style trees of all sites, with one row per ``node``."""
    outlines = _deduplicate_outlines(outlines)
    sums = {name: f"sum({name})" for name in ("n_chars", "link_chars", "n_blocks")}
    styles = (
        outlines.selectExpr("inline(nodes)")
        .groupBy("node", "style")
        .agg(*named_exprs(n="count(*)", **sums))
    )
    metrics = named_exprs(
        n_pages="sum(n)",
        n_styles="count(*)",
        style_spread="sum(n * ln(n)) / sum(n)",
        **sums,
    )
    nodes = store(styles.groupBy("node").agg(*metrics), "style-nodes")
    score_sql = f"if(n_pages < {max(importance.min_pages, 2)}, 1d, round(greatest(1 - {{}} / ln(n_pages), 0d), 9))"
    # Materialize separately so that the largest shuffle is released before the next one is written.
    tree = nodes.join(
        store(_word_spreads(outlines, nodes), "word-spreads"), "node", "left"
    )
    tree = tree.join(
        _find_template_blocks(outlines, nodes, importance), "node", "left"
    ).selectExpr(
        "node",
        "n_pages",
        "n_styles",
        f"{score_sql.format('style_spread')} AS presentation",
        f"{score_sql.format('spread')} AS content",
        "1 - try_divide(link_chars, n_chars) AS plain_share",
        "n_chars / n_pages AS mean_chars",
        "n_blocks / n_pages AS mean_blocks",
        # A node whose text barely varies is kept or dropped as a whole.
        f"if(content >= {double(importance.threshold)} AND stock IS NOT NULL, stock, array()) AS stock",
    )
    return store(tree, "style-tree")


def _classify_layouts(outlines: DataFrame, importance: ImportanceConfig) -> DataFrame:
    """Return each ``layout`` with its ``classify_layout_nodes`` flags and its nodes' template hashes (``stock``)."""

    def classify_batches(batches: Batches) -> Batches:
        for batch in blocks(batches, "nodes", 1 << 16):
            layouts = (
                [Node(**node) for node in nodes] for nodes in batch["nodes"].to_pylist()
            )
            flags = zip(
                *(classify_layout_nodes(nodes, importance) for nodes in layouts)
            )
            yield pa.record_batch(
                [batch["layout"], batch["stock"], *map(pa.array, flags)], list(dtypes)
            )

    shapes = outlines.selectExpr(
        "layout",
        "transform(nodes, n -> (n.node, n.parent, n.role, n.shape, n.n_blocks > 0))",
    )
    layouts = store(shapes.toDF("layout", "nodes").distinct(), "layouts")
    layout_nodes = layouts.selectExpr("layout", "posexplode(nodes)").select(
        "layout", "pos", "col.*"
    )
    layout_nodes = layout_nodes.toDF(
        "layout", "place", "node", "parent", "role", "shape", "has_text"
    )
    scored = salted_join(
        layout_nodes, _build_style_trees(outlines, importance), "node", "layout"
    )
    text_metrics = {
        name: F.expr(f"if(has_text, {name}, 0)")
        for name in Node._fields[Node._fields.index("content") :]
    }
    sorted_nodes_sql = (
        f"sort_array(collect_list((place, ({', '.join(Node._fields)}) AS node, stock)))"
    )
    grouped = (
        scored.withColumns(text_metrics)
        .groupBy("layout")
        .agg(*named_exprs(all=sorted_nodes_sql))
    )
    dtypes = dict(
        layout="long",
        stock="array<array<long>>",
        in_article="array<boolean>",
        is_important="array<boolean>",
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return grouped.selectExpr("layout", "all.node AS nodes", "all.stock").mapInArrow(
        classify_batches, schema
    )


def build_site_trees(
    pages: DataFrame, importance: ImportanceConfig = ImportanceConfig()
) -> DataFrame:
    """Build the style tree of every host in ``pages``, for inspecting a site's boilerplate.

    Columns:
        node, parent, label: an element, identified by tag, classes and id. A root has no parent; its label is the host.
        n_pages, n_styles: the number of distinct pages with the node, and of its distinct sequences of children.
        presentation, content: importance scores from 0 to 1; ``content`` is null if the node never has direct text.
    """
    outlines = _materialise_outlines(pages)
    label_sql = (
        "(own.node, if(i > 0, nodes[own.parent].node, NULL) AS parent, own.label)"
    )
    labels = outlines.selectExpr(
        f"inline(transform(nodes, (own, i) -> {label_sql}))"
    ).distinct()
    return labels.join(_build_style_trees(outlines, importance), "node").selectExpr(
        *labels.columns,
        "n_pages",
        "n_styles",
        "presentation",
        "if(mean_blocks > 0, content, NULL) AS content",
    )


def extract_main_text(
    pages: DataFrame, importance: ImportanceConfig = ImportanceConfig()
) -> DataFrame:
    """Extract the main text of each row of ``pages`` (``page_id, url, html``) as ``page_id, url, text, n_chars``.

    The text contains the important blocks in page order, one per line, plus the article headings that introduce them,
    however often the site repeats those headings. It is empty for null or empty html and for boilerplate-only pages.
    There is no limit on page length or depth. Pages without a host are treated as one site. Duplicate rows and rows
    without an id are each extracted, but duplicates count as one page of their site. Pages are parsed once.
    """
    outlines = _materialise_outlines(pages)
    classified = Lookup.of(_classify_layouts(outlines, importance)).join_to(
        outlines.drop("nodes"), ["layout"]
    )
    is_template = (
        "size(stock[b.place]) > 0 AND array_contains(stock[b.place], xxhash64(b.text))"
    )
    is_content = f"is_important[b.place] AND NOT ({is_template})"
    main_blocks = f"filter(blocks, b -> {is_content} OR in_article[b.place] AND is_important[b.announced])"
    # Whitespace only needs normalizing where an inline element has split a line.
    joined = r"array_join(transform(kept, (b, i) -> if(b.line = get(kept, i - 1).line, b.text, '\n' || b.text)), '')"
    normalized = rf"btrim(regexp_replace(regexp_replace({joined}, '  +', ' '), ' ?\n[ \n]*', '\n'), ' \n')"
    has_split_lines = "size(array_distinct(blocks.line)) < size(blocks) AS is_cut"
    texts = classified.selectExpr(
        "page_id", "url", has_split_lines, f"explode(array({main_blocks})) AS kept"
    ).selectExpr(
        "page_id",
        "url",
        rf"if(is_cut, {normalized}, array_join(kept.text, '\n')) AS text",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
