"""Classifies the subtrees of a page layout as content or noise, using node importance from the site's style tree.

A node's *information* is its non-link text length per page multiplied by its content importance. The article is the
subtree with most of the information, and low-importance nodes inside it are pruned.

Entropy cannot detect reader comments or rotating ads, which differ on every page, and gives no signal for a host with
a single page. Markup therefore scales a subtree's information, but never excludes it outright: a penalized subtree
that still outweighs the unpenalized rest of its page is treated as an article wrapper and its penalty is removed.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

from evenstep.llm.html_blocks import Role
from evenstep.llm.outlines import Shape

# Weakens the markup penalty by this factor for a subtree with the page's only varying headline or its main element.
_HEADLINE_BONUS = 50
# Weighted characters a penalized subtree needs to qualify as an article. With three blocks, a third of this is enough.
_MIN_ARTICLE_CHARS = 30


@dataclass(frozen=True)
class ImportanceConfig:
    """Node scoring settings. With all three markup weights set to 1, only entropy and link density are used.

    Attributes:
        threshold: a node is important if it reaches this fraction of the importance of the article's main text.
        attenuation: a node with l styles inherits ``attenuation ** l`` of its importance from its descendants.
        min_pages: minimum number of pages needed to detect repetition. A node on fewer pages keeps an importance of 1.
        stock_share: a paragraph in an important node is still removed if it appears verbatim on this fraction of the
            node's pages. The fraction is smoothed with one extra page without it, to guard against small samples.
        article_share: the article search descends while one child holds this fraction of the information. For twin
            siblings, which may be sections of one article, only half as much information may be excluded.
        outside_weight: weight for nodes outside the article.
        furniture_weight: weight for menus, footers, ads and comments that the markup explicitly identifies.
        suspect_weight: weight for forms and for names containing a word such as "sidebar" or "banner".
        article_weight: weight for ``main`` and ``article`` elements.
    """

    threshold: float = 0.3
    attenuation: float = 0.9
    min_pages: int = 3
    stock_share: float = 0.8
    article_share: float = 0.6
    outside_weight: float = 0.1
    furniture_weight: float = 0.002
    suspect_weight: float = 0.1
    article_weight: float = 10


class Node(NamedTuple):
    """A layout node with its site-wide statistics. Text statistics are 0 if the node has no text in this layout."""

    parent: int
    role: Role
    shape: Shape
    n_styles: int
    presentation: float
    content: float
    plain_share: float
    mean_chars: float
    mean_blocks: float

    @property
    def information(self) -> float:
        return self.content * self.plain_share * self.mean_chars

    @property
    def is_headline(self) -> bool:
        """Whether this is an article headline. Excludes text that is the same on every page, such as the site name."""
        return self.shape == Shape.HEADLINE and self.content > 0


def _propagate_weights(nodes: list[Node], markup_weights: list[float]) -> list[float]:
    """Return the minimum markup weight on the path from the root to each node."""
    path_weights = markup_weights[:1]
    for node, weight in zip(nodes[1:], markup_weights[1:]):
        path_weights.append(min(weight, path_weights[node.parent]))
    return path_weights


def _markup_weights(nodes: list[Node], config: ImportanceConfig) -> list[float]:
    """Return each node's weight based on its own markup, or 1 if the node wraps the article."""
    weight_by_role = {
        Role.SUSPECT: config.suspect_weight,
        Role.FURNITURE: config.furniture_weight,
    }
    markup_weights = [weight_by_role.get(node.role, 1) for node in nodes]
    # A region is the root or a penalized node plus its descendants, excluding nested penalized subtrees.
    regions = []
    information = Counter()
    n_chars = Counter()
    n_blocks = Counter()
    headline_regions = set()
    for idx, node in enumerate(nodes):
        regions.append(
            region := (
                idx if markup_weights[idx] < 1 or not idx else regions[node.parent]
            )
        )
        information[region] += node.information
        n_chars[region] += node.plain_share * node.mean_chars
        n_blocks[region] += node.mean_blocks
        if node.is_headline or node.role == Role.MAIN and region:
            headline_regions.add(region)
    path_weights = _propagate_weights(nodes, markup_weights)

    def score_region(region: int) -> float:
        weight = min(
            1,
            path_weights[region]
            * (
                _HEADLINE_BONUS
                if region in headline_regions and 0 not in headline_regions
                else 1
            ),
        )
        is_eligible = (
            not region
            or weight * n_chars[region] * min(n_blocks[region], 3) >= _MIN_ARTICLE_CHARS
        )
        return weight * information[region] * is_eligible

    wrapper = max(information, key=score_region)
    while wrapper:
        markup_weights[wrapper], wrapper = 1, nodes[wrapper].parent
    return markup_weights


def _relative_importance(nodes: list[Node], weights: list[float]) -> list[float]:
    """Return each node's content importance relative to the main text, which is the node with the most information."""
    main_node, _ = max(
        zip(nodes, weights),
        key=lambda pair: (pair[1] == 1, pair[0].information, pair[0].mean_chars),
    )
    return [
        min(1, node.content / main_node.content) if main_node.content else 1
        for node in nodes
    ]


def _subtree_totals(
    nodes: list[Node], markup_weights: list[float], values: Iterable[float]
) -> list[float]:
    """Sum ``values`` over each node and its descendants, excluding nested penalized subtrees."""
    totals = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        totals[nodes[idx].parent] += totals[idx] * (markup_weights[idx] == 1)
    return totals


def _find_dominant_path(
    nodes: list[Node], markup_weights: list[float], config: ImportanceConfig
) -> list[int]:
    """Return the path from the root through the children that hold most of the information."""
    subtree_info = [node.information for node in nodes]
    n_chars = [node.plain_share * node.mean_chars for node in nodes]
    weighted_info = subtree_info[:]
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        # Composite importance times subtree text length. Varied presentation raises it; uniformity is not penalized.
        inherited = config.attenuation**node.n_styles
        composite = max(
            subtree_info[idx],
            inherited * subtree_info[idx]
            + (1 - inherited) * node.presentation * n_chars[idx],
        )
        is_article = node.role in (Role.MAIN, Role.ARTICLE) and node.shape != Shape.TWIN
        weight = config.article_weight if is_article else markup_weights[idx]
        # An article repeated on every page of a site has zero information, but must still outweigh an ad.
        weighted_info[idx] = weight * max(composite, is_article and n_chars[idx] / 100)
        subtree_info[node.parent] += weighted_info[idx]
        n_chars[node.parent] += weight * n_chars[idx]
    path = [0]
    for idx, node in enumerate(nodes[1:], 1):
        min_share = (
            (1 + config.article_share) / 2
            if node.shape == Shape.TWIN
            else config.article_share
        )
        if (
            node.parent == path[-1]
            and markup_weights[idx] == 1
            and weighted_info[idx] > min_share * subtree_info[node.parent]
        ):
            path.append(idx)
    return path


def _find_article_root(
    nodes: list[Node], markup_weights: list[float], config: ImportanceConfig
) -> int:
    """Find the article root on the dominant path: an explicit article element, or else the first indivisible container.

    A container is indivisible if it directly contains important paragraphs, its dominant child is a single block, or it
    groups twin siblings under one headline. A main element is only narrowed to a subtree that contains the headline.
    """
    path = _find_dominant_path(nodes, markup_weights, config)
    idx_by_role = {
        nodes[idx].role: idx for idx in reversed(path) if config.article_weight > 1
    }
    if Role.ARTICLE in idx_by_role:
        return idx_by_role[Role.ARTICLE]
    n_headlines = _subtree_totals(
        nodes, markup_weights, (node.is_headline for node in nodes)
    )
    n_blocks = _subtree_totals(
        nodes, markup_weights, (node.mean_blocks for node in nodes)
    )
    scored_nodes = zip(
        nodes,
        markup_weights,
        _relative_importance(nodes, _propagate_weights(nodes, markup_weights)),
    )
    is_prose = [
        node.shape in (Shape.PROSE, Shape.HEADING)
        and weight * importance * node.plain_share >= config.threshold
        for node, weight, importance in scored_nodes
    ]
    prose_parents = {node.parent for node in compress(nodes, is_prose)}
    n_prose = _subtree_totals(nodes, markup_weights, is_prose)

    def is_indivisible(idx: int, child: int) -> bool:
        if n_headlines[child] and not nodes[child].is_headline:
            return idx in prose_parents or n_blocks[child] < 2 and n_prose[idx] > 0
        return (
            idx in prose_parents
            or n_blocks[child] < 2
            or nodes[child].shape == Shape.TWIN
            and n_headlines[idx] > 0
        )

    article_root = next(
        (idx for idx, child in pairwise(path) if is_indivisible(idx, child)), path[-1]
    )
    if Role.MAIN in idx_by_role and not (
        n_headlines[article_root]
        and n_blocks[article_root] >= 2
        and article_root > idx_by_role[Role.MAIN]
    ):
        return idx_by_role[Role.MAIN]
    return article_root


def _collect_subtrees(
    nodes: list[Node], roots: Iterable[int], min_shape: Shape = Shape.CONTAINER
) -> set[int]:
    collected = set(roots)
    for idx, node in enumerate(nodes):
        if node.parent in collected and node.shape >= min_shape:
            collected.add(idx)
    return collected


def _find_article_lead(
    nodes: list[Node], weights: list[float], article_root: int
) -> range:
    """Find the title preceding an article with no headline, plus the nodes in between if both share a container."""
    container, titles = nodes[article_root].parent, []
    for idx, node in enumerate(nodes[:article_root]):
        if weights[idx] == 1 and (
            node.is_headline or node.shape == Shape.HEADING and node.parent == container
        ):
            titles.append((node.is_headline, idx))
    if not titles or any(
        nodes[idx].is_headline for idx in _collect_subtrees(nodes, [article_root])
    ):
        return range(0)
    _, title = max(titles)
    return range(
        title,
        (
            article_root
            if container and title in _collect_subtrees(nodes, [container])
            else title + 1
        ),
    )


def classify_layout_nodes(
    nodes: list[Node], config: ImportanceConfig
) -> tuple[list[bool], list[bool]]:
    """Return whether each node is in the article and whether it is important. Parents must precede their children."""
    markup_weights = _markup_weights(nodes, config)
    article_root, weights = _find_article_root(
        nodes, markup_weights, config
    ), _propagate_weights(nodes, markup_weights)
    lead = _find_article_lead(nodes, weights, article_root)
    article_nodes = _collect_subtrees(nodes, [article_root, *lead])
    prose_nodes = _collect_subtrees(nodes, [article_root, *lead[:1]], Shape.PROSE)
    weights = [
        weight * (1 if idx in article_nodes else config.outside_weight)
        for idx, weight in enumerate(weights)
    ]
    importances = _relative_importance(nodes, weights)
    for idx, node in enumerate(nodes):
        weights[idx] *= 1 if article_root and idx in prose_nodes else node.plain_share
    is_important = [
        weight * importance >= config.threshold
        for weight, importance in zip(weights, importances)
    ]
    return [weight >= config.threshold for weight in weights], is_important
