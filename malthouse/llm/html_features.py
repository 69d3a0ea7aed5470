"""Extract model features for HTML leaf blocks from their ancestors, text and position on the page."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from malthouse.llm.html_blocks import BLOCK_TAGS, TextBlock, Element

# Keywords commonly found in class names, ids and roles, grouped by the type of content they usually indicate.
HINTS = {
    "article": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination search skip toc",
    "frame": "bottom colophon contentinfo copyright foot footer legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar tags teaser trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsense advert advertisement advertising banner promo promotion sponsor sponsored",
    "form": "login newsletter share sharing signup social subscribe",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "hidden": "hidden",
}
# Tags that mark an element as boilerplate regardless of its attributes.
BOILERPLATE_TAGS = frozenset(
    {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
)
# Container tags that group paragraphs into a page region.
REGION_TAGS = frozenset(
    {
        "article",
        "body",
        "div",
        "header",
        "html",
        "main",
        "section",
        "td",
        *BOILERPLATE_TAGS,
    }
)

_HINT_BY_WORD = {word: hint for hint, words in HINTS.items() for word in words.split()}
_ARTICLE_FEATURES = frozenset({"in:article", "in:main", "hint:article"})


class AncestorContext(NamedTuple):
    """The features inherited by an element's descendants, and its nearest enclosing region."""

    features: frozenset[str]
    region: Element | None


def extract_block_features(blocks: Sequence[TextBlock]) -> list[list[str]]:
    """Return the active feature names for each block of a page."""
    subtree_prose = _sum_by_subtree(blocks, [block.prose for block in blocks])
    wrappers = _find_content_wrappers(blocks, subtree_prose)
    root_context = AncestorContext(frozenset(), None)
    contexts = _propagate_from_ancestors(
        blocks,
        root_context,
        lambda context, element: _extend_ancestor_context(
            context, element, element in wrappers
        ),
    )
    content_indices = [
        i for i, context in enumerate(contexts) if "furniture" not in context.features
    ]

    region_prose = Counter()
    for i in content_indices:
        region_prose[contexts[i].region] += blocks[i].prose
    max_prose = max(region_prose.values(), default=0) or 1
    has_article = any(contexts[i].features & _ARTICLE_FEATURES for i in content_indices)

    anchor_index, anchor_type = _find_article_start(
        blocks, {i: region_prose[contexts[i].region] for i in content_indices}
    )
    container = (
        None
        if anchor_index is None
        else _find_article_container(
            contexts[anchor_index].region,
            subtree_prose,
            blocks[anchor_index],
            anchor_type,
        )
    )
    in_container = _propagate_from_ancestors(
        blocks, False, lambda is_inside, element: is_inside or element is container
    )

    block_features = []
    for i, (block, (inherited, region)) in enumerate(zip(blocks, contexts)):
        features = [
            *inherited,
            *_extract_local_features(block),
            f"region_prose:{int(4 * region_prose[region] / max_prose)}",
        ]
        features += ["outside_article"] * (
            has_article and not inherited & _ARTICLE_FEATURES
        )
        if anchor_index is not None:
            location = (
                "right_in_home"
                if region is container
                else "within_home" if in_container[i] else "outside_home"
            )
            order = (
                "before" if i < anchor_index else "at" if i == anchor_index else "after"
            )
            features += [
                location,
                f"{location}_of_{anchor_type}",
                f"{order}_{anchor_type}",
            ]
        block_features.append(features)
    return block_features


def _find_article_start(
    blocks: Sequence[TextBlock], region_prose: Mapping[int, float]
) -> tuple[int | None, str]:
    """Return the index of the likely first article block and its type: "title" (h1) or "prose" (largest region)."""
    headings = [i for i in region_prose if blocks[i].element.box.tag == "h1"]
    return max(headings or region_prose, key=region_prose.get, default=None), (
        "title" if headings else "prose"
    )


def _find_article_container(
    region: Element,
    subtree_prose: Mapping[Element | None, float],
    anchor: TextBlock,
    anchor_type: str,
) -> Element:
    """Return the element most likely to contain the article, skipping any that only wrap the title."""
    while (
        anchor_type == "title"
        and region.parent
        and subtree_prose[region] <= anchor.prose
    ):
        region = region.parent
    return region


def _extract_local_features(block: TextBlock) -> list[str]:
    text, box = block.text, block.element.box
    return [
        "bias",
        f"tag:{box.tag}",
        f"parent:{box.parent.box.tag if box.parent else ''}",
        f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
        f"linked:{round(3 * block.linked)}",
        "sentence" if text[-1] in ".!?\"'”。" else "fragment",
        *(f"sign:{symbol}" for symbol in "©|»" if symbol in text),
    ]


def _extend_ancestor_context(
    context: AncestorContext, element: Element, is_wrapper: bool
) -> AncestorContext:
    hints = {_HINT_BY_WORD[name] for name in element.names if name in _HINT_BY_WORD}
    if (
        _is_header(element)
        and "article" not in hints
        and not context.features & _ARTICLE_FEATURES
    ):
        hints.add("frame")
    features = [f"hint:{hint}" for hint in hints] + [f"in:{element.tag}"] * (
        element.tag in BLOCK_TAGS
    )
    if element.tag in BOILERPLATE_TAGS or hints - {"article"}:
        features.append("furniture")
    if is_wrapper or element.tag in ("html", "body"):
        features = _ARTICLE_FEATURES.intersection(features)
    return AncestorContext(
        context.features.union(features),
        element if element.tag in REGION_TAGS else context.region,
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or not {"header", "masthead", "topbar"}.isdisjoint(
        element.names
    )


def _find_content_wrappers(
    blocks: Sequence[TextBlock], subtree_prose: Mapping[Element | None, float]
) -> set[Element]:
    """Return the non-header elements that contain an h1 and most of the page's prose.

    A wrapper is not boilerplate, even if it is a form or has a class like "has-sidebar" or "category-social".
    """
    h1_counts = _sum_by_subtree(
        blocks, [block.element.box.tag == "h1" for block in blocks]
    )
    candidates = (
        element
        for element, prose in subtree_prose.items()
        if element and h1_counts[element] and 2 * prose > subtree_prose[None]
    )
    return {element for element in candidates if not _is_header(element)}


def _sum_by_subtree(
    blocks: Sequence[TextBlock], values: Sequence[float]
) -> Counter[Element | None]:
    """Sum the per-block values over each element's subtree. The None key holds the page total."""
    topological_order: list[Element] = []
    _propagate_from_ancestors(
        blocks, None, lambda _, element: topological_order.append(element)
    )
    sums = Counter()
    for block, value in zip(blocks, values):
        sums[block.element] += value
    for element in reversed(topological_order):
        sums[element.parent] += sums[element]
    return sums


def _propagate_from_ancestors[T](
    blocks: Sequence[TextBlock], initial: T, combine: Callable[[T, Element], T]
) -> list[T]:
    """Fold ``combine`` from the root down to each block. Results are memoized, so each element is visited once."""
    cache: dict[Element | None, T] = {None: initial}
    for block in blocks:
        path, ancestor = [], block.element
        while ancestor not in cache:
            path.append(ancestor)
            ancestor = ancestor.parent
        for element in reversed(path):
            cache[element] = combine(cache[element.parent], element)
    return [cache[block.element] for block in blocks]
