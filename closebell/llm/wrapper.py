"""Wrapper induction: separate a site's template from the article content of its pages.

Each layout is aligned with the site's most common layout, and aligned blocks share a slot. A text is constant if it
appears in a slot on nearly all pages. The content is the region containing the site's varying prose, excluding any
template text inside it. Decisions use site-wide averages per slot, so a very short article is still extracted instead
of the longest notice on its page. Markup is only an additional signal, for boilerplate that varies between pages just
as articles do.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from xxhash import xxh64_intdigest

from closebell.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_NODE,
    BoilerplateSignal,
    traverse_preorder,
)
from closebell.llm.tree_matching import Block, parse_layout, simple_tree_matching

# A text is constant if it appears in a slot on multiple pages, and on at least this fraction of pages with that slot.
MIN_CONSTANT_TEXT_RATIO = 0.9
# Articles quote each other, so a content paragraph must appear on at least this many pages to count as template.
MIN_QUOTING_PAGES = 5
# Pages are treated as versions of one article if the varying fraction of their prose or content is below these ratios.
MIN_VARYING_PAGE_RATIO = 0.2
MIN_VARYING_CONTENT_RATIO = 0.5
# The content region narrows to a child block that holds more than this fraction of its parent's varying prose.
MIN_REGION_WEIGHT_RATIO = 0.85
# Weight multiplier for prose inside article markup when locating the content region.
ARTICLE_WEIGHT = 20
# A slot outside article markup is a menu if at least this fraction of its text is link text.
MENU_LINK_DENSITY = 0.7
# Elements that label the text after them. They count as content even if they appear on every page.
LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "th"}


class ConstantText(NamedTuple):
    """A constant text's hash, its page count, and its total and link character counts summed over those pages."""

    text: int
    pages: int
    chars: int
    link_chars: int


class Slot(NamedTuple):
    """Site-wide statistics for a slot: distinct page count, total and link character counts, and constant texts."""

    pages: int
    chars: int
    link_chars: int
    constants: Sequence[ConstantText] = ()

    @property
    def prose(self) -> float:
        """The mean number of non-link characters per page."""
        return (self.chars - self.link_chars) / self.pages

    def varying(self) -> "Slot":
        chars, link_chars = (
            sum(getattr(text, name) for text in self.constants)
            for name in ("chars", "link_chars")
        )
        return Slot(self.pages, self.chars - chars, self.link_chars - link_chars)

    def is_menu(self) -> bool:
        stats = self.varying() if self.varying().chars else self
        return stats.link_chars >= MENU_LINK_DENSITY * stats.chars


class ExtractionRule(NamedTuple):
    """A per-block ``content`` mask for a layout, and the hashes of ``template`` texts to exclude from that content."""

    content: list[bool]
    template: list[int]


def assign_slot_ids(layout: str, reference_layout: str, site: int) -> list[int]:
    """Return a slot id for each block of a layout, shared with the aligned blocks in the site's other layouts.

    ``reference_layout`` is the site's most common layout. A block with no match in it is identified by its parent,
    its label and its nearest preceding matched sibling.
    """

    def hash_slot_key(*parts: object) -> int:
        return xxh64_intdigest(repr((site, *parts)).encode()) >> 1

    blocks = parse_layout(layout)
    matches = simple_tree_matching(blocks[0], parse_layout(reference_layout)[0])
    slot_ids = [
        hash_slot_key(matches[block].number) if block in matches else 0
        for block in blocks
    ]
    for parent in blocks:
        anchor_id, counts = None, Counter()
        for child in parent.children:
            if child in matches:
                anchor_id = slot_ids[child.number]
            else:
                counts[anchor_id, child.label] += 1
                slot_ids[child.number] = hash_slot_key(
                    slot_ids[parent.number],
                    anchor_id,
                    child.label,
                    counts[anchor_id, child.label],
                )
    return slot_ids


def build_extraction_rule(
    layout: str, slot_stats: Mapping[int, Slot]
) -> ExtractionRule:
    """Build a layout's extraction rule from site-wide slot statistics, keyed by text block number."""
    blocks = parse_layout(layout)
    root = blocks[0]
    _remove_boilerplate(
        root,
        {
            block: slot_stats[block.number].prose
            for block in blocks
            if block.tag == TEXT_NODE
        },
    )
    slots = {leaf: slot_stats[leaf.number] for leaf in _find_text_blocks([root])}
    varying_prose = {leaf: slot.varying().prose for leaf, slot in slots.items()}
    if sum(varying_prose.values()) < MIN_VARYING_PAGE_RATIO * sum(
        slot.prose for slot in slots.values()
    ):
        slots = {leaf: slot._replace(constants=()) for leaf, slot in slots.items()}
        varying_prose = {leaf: slot.prose for leaf, slot in slots.items()}

    articles = _find_article_blocks(root)
    article_leaves = set(_find_text_blocks(articles))
    weights = {
        leaf: prose * (ARTICLE_WEIGHT if leaf in article_leaves else 1)
        for leaf, prose in varying_prose.items()
    }
    region_leaves = _find_text_blocks(
        _find_content_region(root, _compute_subtree_totals(root, weights), articles)
    )
    content = {
        leaf: slots[leaf]
        for leaf in region_leaves
        if leaf in article_leaves or not slots[leaf].is_menu()
    }
    return ExtractionRule(
        [block in content for block in blocks], _find_template_hashes(root, content)
    )


def _remove_boilerplate(root: Block, prose: Mapping[Block, float]) -> None:
    """Prune blocks marked as boilerplate in place, keeping hinted or named ones that appear to contain the article."""
    for block in traverse_preorder(root):
        block.children = [
            child
            for child in block.children
            if child.mark is not BoilerplateSignal.DECLARED
        ]
    total_prose = _compute_subtree_totals(root, prose)
    paragraph_prose = _compute_subtree_totals(
        root,
        {
            leaf: prose[leaf]
            for leaf in _find_text_blocks(
                _find_outermost_blocks([root], PROSE_TAGS - HEADING_TAGS)
            )
        },
    )
    title_counts, main_counts = (
        _compute_subtree_totals(
            root, dict.fromkeys(_find_outermost_blocks([root], {tag}), 1)
        )
        for tag in ("h1", "main")
    )

    def should_keep(block: Block) -> bool:
        has_most_prose = 2 * total_prose[block] > total_prose[root]
        match block.mark:
            case BoilerplateSignal.HINTED:
                return (
                    has_most_prose
                    or bool(main_counts[block])
                    or 2 * paragraph_prose[block] > total_prose[block]
                )
            case BoilerplateSignal.NAMED:
                is_only_article = (
                    block.tag == "article" and total_prose[block] == total_prose[root]
                )
                return bool(
                    main_counts[block]
                    or is_only_article
                    or has_most_prose
                    and title_counts[block]
                    and paragraph_prose[block]
                )
        return True

    for block in traverse_preorder(root):
        block.children = list(filter(should_keep, block.children))


def _find_content_region(
    root: Block, weights: Mapping[Block, float], articles: Sequence[Block]
) -> Sequence[Block]:
    """Find the content region by descending while one child has nearly all the weight and no title or prose sibling."""
    title_counts = _compute_subtree_totals(
        root, dict.fromkeys(_find_outermost_blocks([root], {"h1"}), 1)
    )
    article_weights = _compute_subtree_totals(
        root, {article: weights[article] for article in articles}
    )
    block, article_set = root, set(articles)
    while block.children and block not in article_set:
        heaviest = max(block.children, key=weights.get)
        siblings = [
            child
            for child in block.children
            if child is not heaviest and weights[child]
        ]
        if article_weights[heaviest]:
            has_content_sibling = any(map(article_weights.get, siblings))
        else:
            has_content_sibling = any(
                child.tag in PROSE_TAGS | {TEXT_NODE}
                or title_counts[child]
                or child.label == heaviest.label != "div"
                for child in siblings
            )
        if (
            has_content_sibling
            or heaviest.tag in PROSE_TAGS
            or not weights[heaviest] > MIN_REGION_WEIGHT_RATIO * weights[block] > 0
        ):
            break
        block = heaviest
    if article_weights[block] > MIN_REGION_WEIGHT_RATIO * weights[block]:
        return [
            descendant
            for descendant in traverse_preorder(block)
            if descendant in article_set
        ]
    return [block]


def _find_template_hashes(root: Block, content: Mapping[Block, Slot]) -> list[int]:
    """Return hashes of texts found in the content region on nearly all pages, excluding labels for varying text."""
    page_count = max((slot.pages for slot in content.values()), default=0)
    prose_leaves, label_leaves = (
        set(_find_text_blocks(_find_outermost_blocks([root], tags)))
        for tags in (PROSE_TAGS, LABEL_TAGS)
    )
    template_hashes = []
    template_prose = 0.0
    seen_varying_text = False
    for leaf, slot in reversed(content.items()):
        seen_varying_text = seen_varying_text or slot.varying().chars > 0
        min_pages = max(
            MIN_CONSTANT_TEXT_RATIO * page_count,
            MIN_QUOTING_PAGES if leaf in prose_leaves else 0,
        )
        for constant in (
            () if leaf in label_leaves and seen_varying_text else slot.constants
        ):
            if constant.pages >= min_pages:
                template_hashes.append(constant.text)
                template_prose += (constant.chars - constant.link_chars) / slot.pages
    total_prose = sum(slot.prose for slot in content.values())
    return (
        template_hashes
        if total_prose - template_prose >= MIN_VARYING_CONTENT_RATIO * total_prose
        else []
    )


def _find_article_blocks(root: Block) -> list[Block]:
    """Return the first non-empty of: titled articles, ``main`` if it has a title, all articles, or ``main``."""
    main_blocks = _find_outermost_blocks([root], {"main"})
    articles = _find_outermost_blocks(main_blocks or [root], {"article"})
    titled_articles = [
        article for article in articles if _find_outermost_blocks([article], {"h1"})
    ]
    return titled_articles or (
        main_blocks
        if _find_outermost_blocks(main_blocks, {"h1"})
        else articles or main_blocks
    )


def _find_outermost_blocks(roots: Sequence[Block], tags: set[str]) -> list[Block]:
    """Return the outermost blocks in the subtrees of ``roots`` whose tag is in ``tags``, in document order."""
    matches, stack = [], list(reversed(roots))
    while stack:
        block = stack.pop()
        if block.tag in tags:
            matches.append(block)
        else:
            stack += reversed(block.children)
    return matches


def _find_text_blocks(roots: Sequence[Block]) -> list[Block]:
    return _find_outermost_blocks(roots, {TEXT_NODE})


def _compute_subtree_totals(
    root: Block, values: Mapping[Block, float]
) -> dict[Block, float]:
    """Sum ``values`` over each block's subtree, including the block itself."""
    totals = {}
    for block in reversed(traverse_preorder(root)):
        totals[block] = values.get(block, 0) + sum(map(totals.get, block.children))
    return totals
