"""Extract the main text of web pages using min-cut boilerplate removal.

A logistic regression gives the cost of labelling each text block as content or boilerplate. These costs
become its edge capacities to the source and sink. Smoothness edges penalise giving different labels to
adjacent or sibling blocks. Solving for maximum flow then finds the minimum-cost labelling, so a one-word
paragraph is kept with its article and an isolated sentence is dropped with its sidebar.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Flag, auto

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import null_to_empty, sliced_udf
from tickloom.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from tickloom.llm.learning import bounded_sample, fit_logistic
from tickloom.llm.min_cut import min_cut_source_side

# Tags and class, id and role keywords that commonly identify page regions.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    legal login menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended
    related replies reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe
    teaser toolbar topbar trending widget""".split()
)
_HEADER_WORDS = frozenset({"banner", "header", "masthead"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_MAIN_WORDS = frozenset({"content", "main"})
_PROSE_TAGS = frozenset({"blockquote", "p", "pre"})
# Tags that only structure text. Their text is attributed to the enclosing container.
_TEXT_STRUCTURE_TAGS = HEADING_TAGS | _PROSE_TAGS | {"dd", "dl", "dt", "li", "ol", "ul"}
# Phrases typical of notices and adverts.
_BOILERPLATE_PHRASE = re.compile(
    "©|all rights reserved|advertisement|cookies|leave a (?:comment|reply)|newsletter|privacy policy|sign up|sponsored"
    "|subscribe"
)
# Headings of supplementary sections, such as comments and related articles.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|responses)(?: \(\d+\))?|leave a (?:comment|reply)|most (?:popular|read)"
    r"|related(?: articles| posts| stories)?|you (?:may|might) also like"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_MAX_NOTICE_CHARS = 300
_COST_SCALE = 1000


class _Region(Flag):
    NONE = 0
    BOILERPLATE = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()


@dataclass(frozen=True)
class BlockModel:
    """Classifier weights and cut penalties for adjacent blocks (``adjacency``) and sibling blocks (``kinship``)."""

    weights: np.ndarray
    adjacency: float = 0.6
    kinship: float = 0.6


def train(
    labelled_pages: DataFrame, max_blocks: int = 200_000, l2_penalty: float = 0.5
) -> BlockModel:
    """Fit the classifier on up to ``max_blocks`` blocks from pages with ``html`` and expected main ``text``.

    A block is labelled as content if it equals a line of that text. Rows with nulls are ignored.
    """

    def featurise_page(html: str) -> list[tuple]:
        blocks, elements = parse_blocks(html)
        return list(
            zip(
                (block.text for block in blocks),
                _extract_features(blocks, elements),
                strict=True,
            )
        )

    result_type = pa.list_(
        pa.struct({"block": pa.string(), "features": pa.list_(pa.float64())})
    )
    featurise_udf = sliced_udf(
        lambda: lambda pages: pa.array(
            map(featurise_page, pages.to_pylist()), result_type
        ),
        "array<struct<block: string, features: array<double>>>",
    )
    pages = (
        labelled_pages.select("html", "text")
        .dropna()
        .select(featurise_udf(F.col("html")).alias("blocks"), "text")
    )
    blocks = pages.select(F.inline("blocks"), F.split("text", "\n").alias("lines"))
    examples = blocks.select(
        "features", F.array_contains("lines", F.col("block")).alias("content")
    )
    sample = bounded_sample(examples, max_blocks).toArrow()
    labels = sample["content"].to_numpy()
    if labels.all() or not labels.any():
        raise ValueError("training needs both content and boilerplate")
    return BlockModel(
        fit_logistic(np.array(sample["features"].to_pylist()), labels, l2_penalty)
    )


def extract_content(
    pages: DataFrame, model: BlockModel, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in document order, joined by newlines.

    The text is empty if the page is null, empty or has no content. Pages are processed independently,
    without a shuffle. An existing ``text`` column is replaced; all other columns are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page, model) for page in batch.to_pylist()), pa.string()
        )

    return pages.withColumn(
        "text", sliced_udf(lambda: extract_batch, "string")(null_to_empty(html))
    )


def extract_main_text(html: str, model: BlockModel) -> str:
    """Return one page's main text. Only the difference between a block's two label costs, its log odds, matters."""
    blocks, elements = parse_blocks(html)
    if not blocks:
        return ""
    scaled_logits = np.rint(
        np.array(_extract_features(blocks, elements)) @ model.weights * _COST_SCALE
    ).astype(int)
    content_indices = min_cut_source_side(
        scaled_logits.tolist(), _smoothness_edges(blocks, model)
    )
    return "\n".join(blocks[index].text for index in sorted(content_indices))


def _smoothness_edges(
    blocks: list[Block], model: BlockModel
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent blocks, weighted by inverse tree distance, and between consecutive siblings."""
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(
                _COST_SCALE * model.adjacency * 2 / max(2, block.steps)
            )
        parent = block.element.box.parent
        if parent in last_index_by_parent:
            yield last_index_by_parent[parent], index, round(
                _COST_SCALE * model.kinship
            )
        last_index_by_parent[parent] = index


def _extract_features(
    blocks: list[Block], elements: list[Element]
) -> list[list[float]]:
    """Return a feature vector per block, covering its text, tag, region and membership in the main text subtree."""
    regions = _assign_regions(blocks, elements)
    candidates = [
        block for block in blocks if _Region.BOILERPLATE not in regions[block.element]
    ]
    article_blocks, main_blocks = (
        [block for block in candidates if region in regions[block.element]]
        for region in (_Region.ARTICLE, _Region.MAIN)
    )
    content_subtree = _subtree(
        _expand_to_article(
            _find_densest_element(
                article_blocks or main_blocks or candidates, elements
            ),
            candidates,
            regions,
        ),
        elements,
    )
    rows = []
    for text, element, link_density, _ in blocks:
        region, tag = regions[element], element.box.tag
        features = (
            True,
            math.log1p(min(len(text), _MAX_NOTICE_CHARS)) / 4,
            link_density,
            text.endswith((".", "!", "?", "。")),
            len(text) <= _MAX_NOTICE_CHARS
            and bool(_BOILERPLATE_PHRASE.search(text.lower())),
            tag in _PROSE_TAGS,
            tag in HEADING_TAGS,
            tag == "h1",
            _Region.BOILERPLATE in region,
            _Region.ARTICLE in region,
            _Region.MAIN in region,
            bool(article_blocks) and _Region.ARTICLE not in region,
            bool(main_blocks) and not region & (_Region.MAIN | _Region.ARTICLE),
            element in content_subtree,
        )
        rows.append(list(map(float, features)))
    return rows


def _assign_regions(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, _Region]:
    """Map each element to its region flags, including those inherited from its ancestors.

    A header is boilerplate unless it introduces the content. A page wrapper that contains the title
    and most of the text is not boilerplate, regardless of its tag or attributes.
    """
    char_counts: Counter[Element | None] = Counter()
    boilerplate_sections = set()
    for block in blocks:
        char_counts[block.element] += len(block.text)
        if (
            block.element.box.tag in HEADING_TAGS
            and block.steps > 2
            and _BOILERPLATE_HEADING.fullmatch(block.text.lower())
        ):
            boilerplate_sections.add(block.element.box.parent)
    title_containers, heading_containers = (
        {element for element in elements if element.tag in tags}
        for tags in (("h1", "main"), HEADING_TAGS)
    )
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        for containers in (title_containers, heading_containers):
            if element in containers:
                containers.add(element.parent)
    boilerplate_sections -= title_containers | {elements[0]}
    regions = {None: _Region.NONE}
    for element in elements:
        inherited = regions[element.parent]
        own = _classify_element(element)
        if element in boilerplate_sections and not own:
            regions[element] = _Region.BOILERPLATE
        elif not own or _Region.BOILERPLATE in inherited:
            regions[element] = inherited
        elif (
            element in title_containers and 2 * char_counts[element] > char_counts[None]
        ):
            regions[element] = inherited | own & (_Region.ARTICLE | _Region.MAIN)
        elif (
            _Region.BOILERPLATE in own
            or _Region.HEADER in own
            and not (inherited and element in heading_containers)
        ):
            regions[element] = _Region.BOILERPLATE
        else:
            regions[element] = inherited | own
    return regions


def _classify_element(element: Element) -> _Region:
    words = {element.tag}
    if element.names:
        words.update(
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names))
        )
    if element.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return _Region.BOILERPLATE
    if words & _HEADER_WORDS:
        return _Region.HEADER
    return (
        _Region.ARTICLE
        if words & _ARTICLE_WORDS
        else _Region.MAIN if words & _MAIN_WORDS else _Region.NONE
    )


def _find_densest_element(
    blocks: list[Block], elements: list[Element]
) -> Element | None:
    """Return the element whose own paragraphs, lists and headings contain the most non-link text.

    Text in direct child sections gets half weight, so a multi-section article can outscore its individual sections.
    """
    containers: dict[Element, Element] = {}
    for element in elements:
        is_text_markup = (
            element.tag in _TEXT_STRUCTURE_TAGS or element.box is not element
        )
        containers[element] = containers[element.parent] if is_text_markup else element
    scores: Counter[Element] = Counter()
    for block in blocks:
        container = containers[block.element]
        non_link_chars = len(block.text) * (1 - block.link_share)
        scores[container] += non_link_chars
        if container.depth > 1:
            scores[containers[container.parent]] += non_link_chars / 2
    return max(scores, key=scores.get, default=None)


def _expand_to_article(
    element: Element | None, blocks: list[Block], regions: dict[Element, _Region]
) -> Element | None:
    """Expand ``element`` to its enclosing article, then to include an ``h1``, without leaving a content region."""
    if element is None:
        return None
    while _Region.ARTICLE in regions[element.parent]:
        element = element.parent
    h1_parents = {
        block.element.box.parent for block in blocks if block.element.box.tag == "h1"
    }
    title_containers = h1_parents | {parent.parent for parent in h1_parents}
    ancestor = element
    while (
        ancestor.depth
        and ancestor not in title_containers
        and (regions[ancestor.parent] or not regions[element])
    ):
        ancestor = ancestor.parent
    return ancestor if ancestor.depth else element


def _subtree(root: Element | None, elements: list[Element]) -> set[Element]:
    subtree = {root} if root else set()
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree
