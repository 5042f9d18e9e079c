"""Parse pages into outlines: the site style tree nodes present in each page, and the text at each node."""

from collections import Counter
from enum import IntEnum
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenstep.llm.arrays import Batches, blocks
from evenstep.llm.html_blocks import TEXT_BLOCK_TAGS, Page, Role
from evenstep.llm.urls import extract_host

# Elements that act as headings for the text after them, and wrappers that only group such headings.
_HEADINGS = frozenset("caption dt h1 h2 h3 h4 h5 h6 summary th".split())
_HEADING_GROUPS = frozenset("header hgroup thead tr".split())

# Fields shared across pages come first, then per-page values. ``parent`` is an index into the node list.
_NODE_TYPE = pa.struct(
    dict(
        node=pa.int64(),
        parent=pa.int32(),
        label=pa.string(),
        role=pa.int8(),
        shape=pa.int8(),
    )
    | dict(
        style=pa.int64(), n_chars=pa.int64(), link_chars=pa.int64(), n_blocks=pa.int32()
    )
)
_BLOCK_TYPE = pa.struct(
    dict(text=pa.string(), line=pa.int32(), place=pa.int32(), announced=pa.int32())
)
_OUTLINE_SCHEMA = pa.schema(
    dict(
        page_id=pa.int64(),
        url=pa.string(),
        layout=pa.int64(),
        wording=pa.int64(),
        digest=pa.int64(),
    )
    | dict(nodes=pa.list_(_NODE_TYPE), blocks=pa.list_(_BLOCK_TYPE))
)


class Shape(IntEnum):
    """The structural type of a node. ``TWIN`` is a container that shares its label with a sibling."""

    CONTAINER = 0
    TWIN = 1
    PROSE = 2
    HEADING = 3
    HEADLINE = 4

    @staticmethod
    def of(tag: str, is_repeated: bool) -> "Shape":
        if tag in ("h1", "h2", "h3"):
            return Shape.HEADLINE if tag == "h1" else Shape.HEADING
        if tag in TEXT_BLOCK_TAGS or tag in ("header", "hgroup"):
            return Shape.PROSE
        return Shape.TWIN if is_repeated else Shape.CONTAINER


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _build_nodes(page: Page, host: str) -> tuple[list[list], list[int]]:
    """Return a page's distinct nodes, parents first, and the node index of each element.

    Text block elements under the same parent collapse into one node per label. Sibling containers that share a label
    are identified by their position within the parent's style. All others are identified by label alone, so that an
    optional sibling does not change their ids.
    """
    node_ids, repeated = {0: _hash(host)}, set()
    nodes, index_by_id, node_indices = [], {}, []
    for element in page.elements:
        node_id, style = node_ids[element.number], 0
        if element.children:
            containers = [
                child.label
                for child in element.children
                if child.tag not in TEXT_BLOCK_TAGS
            ]
            style = _hash(
                "/".join(
                    label
                    for label, _ in groupby(child.label for child in element.children)
                )
            )
            label_counts, containers_hash, position = (
                Counter(containers),
                _hash("/".join(containers)),
                0,
            )
            repeated.update(
                child
                for child in element.children
                if label_counts.get(child.label, 0) > 1
            )
            for child in element.children:
                position += child.tag not in TEXT_BLOCK_TAGS
                sibling_key = (
                    f"{containers_hash}:{position}" if child in repeated else ""
                )
                node_ids[child.number] = _hash(
                    f"{child.label}/{child.role:d}/{sibling_key}", node_id
                )
        node_indices.append(index_by_id.setdefault(node_id, len(nodes)))
        if node_indices[-1] == len(nodes):
            parent, label = (
                (node_indices[element.parent.number], element.label)
                if element.parent
                else (0, host)
            )
            nodes.append(
                [
                    node_id,
                    parent,
                    label,
                    element.role,
                    Shape.of(element.tag, element in repeated),
                    style,
                    0,
                    0,
                    0,
                ]
            )
    for block in page.blocks:
        node = nodes[node_indices[block.element.number]]
        node[-3:] = (
            node[-3] + len(block.text),
            node[-2] + block.link_chars,
            node[-1] + 1,
        )
    return nodes, node_indices


def _find_heading_targets(page: Page, boilerplate_roots: list[int]) -> list[int | None]:
    """For each heading block, return the element index of the next text in its section, or None if there is none.

    Other blocks map to None. An ``h1`` skips the ads and buttons that often separate it from its article.
    """
    subtree_end = list(range(len(page.elements)))
    for element in reversed(page.elements[1:]):
        subtree_end[element.parent.number] = max(
            subtree_end[element.parent.number], subtree_end[element.number]
        )
    sections = [0]
    for parent in (element.parent for element in page.elements[1:]):
        sections.append(
            sections[parent.number] if parent.tag in _HEADING_GROUPS else parent.number
        )
    targets, next_text, next_text_by_root = [], -1, {}
    for element in (block.element for block in reversed(page.blocks)):
        if element.tag in _HEADINGS:
            target = (
                next_text_by_root.get(boilerplate_roots[element.number], -1)
                if element.tag == "h1"
                else next_text
            )
            section = sections[element.number]
            targets.append(
                target if section <= target <= subtree_end[section] else None
            )
        else:
            next_text = next_text_by_root[boilerplate_roots[element.number]] = (
                element.number
            )
            targets.append(None)
    return targets[::-1]


def _build_outline(html: str, host: str) -> tuple:
    page = Page(html)
    nodes, node_indices = _build_nodes(page, host)
    boilerplate_roots, is_boilerplate = [0], [False]
    for element in page.elements[1:]:
        boilerplate_roots.append(
            element.number
            if element.role >= Role.SUSPECT
            else boilerplate_roots[element.parent.number]
        )
        is_boilerplate.append(
            element.role == Role.FURNITURE or is_boilerplate[element.parent.number]
        )
    block_rows = [
        (
            block.text,
            block.line,
            node_indices[block.element.number],
            None if target is None else node_indices[target],
        )
        for block, target in zip(
            page.blocks, _find_heading_targets(page, boilerplate_roots)
        )
    ]
    layout_hash = _hash(str([(node[0], node[-1] > 0) for node in nodes]))
    content_text = "\n".join(
        block.text for block in page.blocks if not is_boilerplate[block.element.number]
    )
    return (
        layout_hash,
        _hash(content_text or html),
        _hash(html),
        list(map(tuple, nodes)),
        block_rows,
    )


def extract_outlines(pages: DataFrame) -> DataFrame:
    """Return the outline of each row of ``pages`` (``page_id, url, html``).

    Columns:
        page_id, url
        layout: a hash shared by pages of a site with the same nodes in the same order and text at the same nodes.
        wording, digest: hashes of the non-boilerplate text and of the full HTML, respectively.
        nodes: the page's nodes, root first.
        blocks: the page's text blocks. ``place`` is the block's node index. For a heading, ``announced`` is the node
            index of the text it introduces.
    """

    def parse_pages(batches: Batches) -> Batches:
        for block in blocks(batches, "html"):
            rows = zip(block["html"].to_pylist(), block["host"].to_pylist())
            fields = zip(
                *(
                    _build_outline(html.decode(errors="replace"), host)
                    for html, host in rows
                )
            )
            columns = (
                pa.array(values, dtype)
                for values, dtype in zip(fields, _OUTLINE_SCHEMA.types[2:])
            )
            yield pa.record_batch(
                [block["page_id"], block["url"], *columns], _OUTLINE_SCHEMA.names
            )

    url = F.col("url").cast("string")
    inputs = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.make_valid_utf8(extract_host(url)).alias("host"),
        F.expr("binary(coalesce(string(html), '')) AS html"),
    )
    return inputs.mapInArrow(parse_pages, from_arrow_schema(_OUTLINE_SCHEMA))
