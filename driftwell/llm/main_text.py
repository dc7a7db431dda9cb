"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. The node with the largest sum of child densities is taken as
the main content node. The minimum density on the path from that node to the body is the threshold that other subtrees
must reach to be included.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from driftwell.llm.batches import with_kernel_columns, sanitize_text
from driftwell.llm.html_tree import HEADING_TAGS, Node, is_hidden, parse

# Boilerplate markers: element names, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" and "tag-social" describe an element's content, not its role in the page.
DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")


def _accumulate_subtree_counts(nodes: list[Node], *count_attrs: str) -> None:
    for attr in count_attrs:
        for node in nodes[:0:-1]:
            vars(node.parent)[attr] += vars(node)[attr]


def _with_ancestors(nodes: list[Node], targets: Iterable[Node]) -> set[Node]:
    """Return the target nodes and all their ancestors."""
    result = set(targets)
    for node in nodes[:0:-1] if result else ():
        if node in result:
            result.add(node.parent)
    return result


def _find_headline_containers(nodes: list[Node]) -> set[Node]:
    """Return the ``h1`` and ``main`` elements, the first article if it contains an ``h2``, and their ancestors."""
    h2_containers = _with_ancestors(nodes, (node for node in nodes if node.tag == "h2"))
    first_article = {next((node for node in nodes if node.tag == "article"), None)}
    return _with_ancestors(
        nodes,
        {node for node in nodes if node.tag in ("h1", "main")}
        | (first_article & h2_containers),
    )


def _find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return the elements marked as boilerplate and all their descendants.

    The form and class/id rules are skipped for a wrapper that contains the headline and most of the page's text. A
    header inside an article is treated as part of that article.
    """
    headline_containers = _find_headline_containers(nodes)
    article_nodes = set()
    boilerplate = set()
    for node in nodes[1:]:
        if node.parent in boilerplate:
            boilerplate.add(node)
        elif node.tag:
            if node.tag == "article" or node.parent in article_nodes:
                article_nodes.add(node)
            is_wrapper = node in headline_containers and 2 * node.chars > nodes[0].chars
            if _is_marked_boilerplate(
                node, is_wrapper, excused={"header"} if node in article_nodes else set()
            ):
                boilerplate.add(node)
    return boilerplate


def _is_marked_boilerplate(node: Node, is_wrapper: bool, excused: set[str]) -> bool:
    attributes = node.attributes
    if (node.tag in BOILERPLATE_TAGS and node.tag not in excused) or (
        node.tag == "form" and not is_wrapper
    ):
        return True
    if not attributes:
        return False
    if is_hidden(attributes) or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    # Ignore heading ids: they are anchors generated from the heading text, e.g. "related-work".
    element_id = "" if node.tag in HEADING_TAGS else attributes.get("id", "")
    names = DESCRIPTIVE_NAME.sub("", f"{attributes.get('class', '')} {element_id}")
    return not is_wrapper and not BOILERPLATE_WORDS.isdisjoint(
        {word.lower() for word in NAME_WORD.findall(names)} - excused
    )


def composite_density(node: Node, body: Node) -> float:
    """Return the composite text density: characters per tag, weighted to penalise link text and link tags."""
    if node.chars == node.link_chars:
        return 0.0
    n_tags = max(node.tags, 1)
    weighted_link_chars = node.chars / (node.chars - node.link_chars) * node.link_chars
    # Assume at least one link character, otherwise the logarithm's base would be 1 on a page without links.
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(
            inverse_link_ratio,
            math.log(weighted_link_chars + expected_link_chars + math.e),
        )
    )


def _is_link_list(node: Node) -> bool:
    return node.link_tags >= 3 and node.link_chars >= 0.8 * node.chars


def _compute_densities(nodes: list[Node]) -> tuple[dict[Node, float], set[Node]]:
    """Return each node's density and the set of boilerplate nodes. Boilerplate text is counted as link text."""
    _accumulate_subtree_counts(nodes, "chars")
    boilerplate = _find_boilerplate(nodes)
    for node in nodes[1:]:
        if node.tag:
            node.parent.tags += 1
        elif node in boilerplate:
            node.link_chars = node.chars
    _accumulate_subtree_counts(nodes, "link_chars", "tags", "link_tags")
    return {node: composite_density(node, nodes[0]) for node in nodes}, boilerplate


def extract(page: str) -> str:
    """Extract the main text of an HTML page, with one line per text block."""
    nodes = parse(page)
    body = nodes[0]
    density, boilerplate = _compute_densities(nodes)
    density_sum = dict.fromkeys(nodes, 0.0)
    for node in nodes[1:]:
        density_sum[node.parent] += density[node]
    densest = {node: node for node in nodes}
    for node in nodes[:0:-1]:
        densest[node.parent] = max(
            node.parent, densest[node], densest[node.parent], key=density_sum.get
        )

    path = [densest[body]]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[node] for node in path)
    container = next((node for node in path if node.tag in ("article", "main")), body)

    dense_nodes = set()
    content_nodes = {container if container.tag == "article" else path[0]}
    for node in nodes:
        if (node is container or node.parent in dense_nodes) and density[
            node
        ] >= threshold:
            dense_nodes.add(node)
            content_nodes.add(densest[node])
        if node.parent in content_nodes and (
            density[node] >= threshold or not _is_link_list(node)
        ):
            content_nodes.add(node)
    return "\n".join(
        node.text
        for node in nodes
        if node.text and node in content_nodes and node not in boilerplate
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the main content of each full page, without menus, adverts, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. If the densest subtree is inside an ``article`` or ``main`` element, everything outside that element
    is dropped; within an article, only boilerplate and link lists are removed. Density ties go to the outermost
    subtree, then the earliest. Null, empty and boilerplate-only pages yield an empty string. Duplicate rows get
    identical results, and an existing ``text`` column is overwritten.
    """
    return with_kernel_columns(
        pages,
        sanitize_text(html_col),
        "text string",
        lambda: lambda htmls: [map(extract, htmls.to_pylist())],
    )
