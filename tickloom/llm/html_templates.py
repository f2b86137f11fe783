"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A page's tokens are its elements and text blocks. Tokens with the same occurrence count on every page of a host form
an equivalence class, generated by one part of the host's template. Valid classes, nested like their elements, make
up the template; all other text fills its slots. The article is the innermost slot that holds most of that variable
text across the host's pages, which distinguishes even a short article from a long sidebar.
Inference uses all visible blocks. Boilerplate tags and keywords only affect the weight of variable text.

Occurrence vectors are aggregated into fingerprints, so a host's pages are never collected into one task. A page with
one token of a class contains the whole class and its ancestors, so class nesting is resolved per page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import map_texts, text_or_empty
from tickloom.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    HINTED,
    Block,
    Element,
    Page,
    parse_page,
    compute_subtree_totals,
    compute_content_weights,
)
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import checkpointed, staging

MIN_PAGES = 3
# Templates up to this size are joined to their pages in full. For larger ones, each page looks up only its own tokens.
MAX_FULL_TEMPLATE_TOKENS = 500
# A line among variable text could recur by chance, so more pages are required to classify it as fixed.
_MIN_PAGES_AMONG_CONTENT = 8
# A class of nested elements that repeats within pages is usually a list of comments or teasers, so it is down-weighted.
_RECORD_WEIGHT = 0.2
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_TOKEN_COUNT_FIELDS = dict.fromkeys(
    ("place", "token", "parent", "is_text", "count"), pa.int64()
)
_TOKENS_TYPE = pa.list_(
    pa.struct(
        _TOKEN_COUNT_FIELDS
        | dict.fromkeys(("own_chars", "own_page_chars"), pa.float64())
    )
)
_TEMPLATE_PARTS_TYPE = pa.list_(
    pa.struct({"token": pa.int64(), "is_fixed": pa.bool_(), "chars": pa.float64()})
)


class _TokenStats(NamedTuple):
    """Token statistics per page and, from ``chars`` on, per host. The last three fields identify the occurrence vector."""

    place: int
    token: int
    parent: int | None
    is_text: int
    own_chars: float
    chars: float
    page_chars: float
    pages: int
    occurrences: int
    fingerprint: int


class _TemplatePart(NamedTuple):
    """A template token and its page count: fixed text, an element, or a slot with mean text length ``chars``."""

    token: int
    is_fixed: bool
    chars: float | None
    pages: int


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _tokenize_page(html: str) -> list[tuple]:
    page = parse_page(html, with_furniture=True)
    weights = compute_content_weights(*page)
    counts = Counter()
    chars = Counter()
    occurrences = [
        ((element.token, element.parent and element.parent.token, 0), weights[element])
        for element in page.elements
    ]
    occurrences += [
        (
            (block.token, block.element.token, 1),
            block.unlinked_chars * block.element.weight,
        )
        for block in page.blocks
    ]
    for token, size in occurrences:
        counts[token] += 1
        chars[token] += size
    page_chars = weights[page.elements[0]]
    return [
        (position, *token, count, chars[token], page_chars)
        for position, (token, count) in enumerate(counts.items())
    ]


def _is_copied_article(
    elements: set[_TokenStats],
    texts: list[_TokenStats],
    enclosed_texts: list[_TokenStats],
) -> bool:
    """Detect a class from duplicate articles: it dominates its pages, fills other classes' slots and has none itself."""
    if (
        len(enclosed_texts) == len(texts)
        or 2 * sum(text.chars for text in texts) <= texts[0].page_chars
    ):
        return False
    return max(element.chars for element in elements) <= sum(
        text.chars for text in enclosed_texts
    )


def _infer_page_template(recurring_tokens: list[dict]) -> list[tuple]:
    """Infer one page's template parts. A valid class needs an element, and only text inside its elements can be fixed."""
    tokens = {
        token.token: token
        for token in sorted(_TokenStats(**row) for row in recurring_tokens)
    }

    def iter_ancestors(token: _TokenStats) -> Iterator[_TokenStats]:
        while token := tokens.get(token.parent):
            yield token

    equivalence_classes = defaultdict(list)
    for token in tokens.values():
        equivalence_classes[token[-3:]].append(token)
    layout, slot_candidates, records, fixed_texts = (
        {token for token in tokens.values() if not token.is_text},
        [],
        set(),
        [],
    )
    for members in equivalence_classes.values():
        elements = {token for token in members if not token.is_text}
        if elements and len(members) > 1:
            texts = [token for token in members if token.is_text]
            enclosed_texts = [
                text for text in texts if not elements.isdisjoint(iter_ancestors(text))
            ]
            if _is_copied_article(elements, texts, enclosed_texts):
                layout -= elements
                continue
            slot_candidates += elements
            parent_tokens = {token.parent for token in elements}
            records |= {
                token
                for token in elements
                if token.token in parent_tokens and token.occurrences > token.pages
            }
            fixed_texts += enclosed_texts

    fixed_chars = Counter()
    for text in fixed_texts:
        fixed_chars[text.parent] += text.chars

    def is_template_text(text: _TokenStats) -> bool:
        """Check that fixed text sharing an element is at most half of it; more indicates near-duplicate pages."""
        element = tokens[text.parent]
        is_minority = (
            text.pages >= _MIN_PAGES_AMONG_CONTENT
            and 2 * fixed_chars[text.parent] <= element.chars
        )
        return text.occurrences == element.occurrences or is_minority

    fixed_texts, discount = set(filter(is_template_text, fixed_texts)), Counter()
    for token in reversed(tokens.values()):
        discount[token.parent] += (
            token.own_chars if token in fixed_texts else discount[token.token]
        )
        if token in records and records.isdisjoint(iter_ancestors(token)):
            discount[token.parent] += (1 - _RECORD_WEIGHT) * (
                token.own_chars - discount[token.token]
            )
    slots = {
        candidate
        for candidate in slot_candidates
        if candidate.occurrences == candidate.pages
    }
    parts = [
        (slot.token, False, slot.own_chars - discount[slot.token]) for slot in slots
    ]
    parts += [(element.token, False, None) for element in layout - slots]
    return parts + [(text.token, True, None) for text in fixed_texts]


def _page_tokens_column() -> Column:
    return map_texts(
        lambda batch: pa.array(map(_tokenize_page, batch.to_pylist()), _TOKENS_TYPE),
        "array<struct<place: bigint, token: bigint, parent: bigint, is_text: bigint, count: bigint, "
        "own_chars: double, own_page_chars: double>>",
        _valid_utf8_html(),
    )


def deduce_templates(pages_df: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer templates for layouts shared by at least ``min_pages`` pages of a host, one row per ``host`` and ``token``.

    ``pages`` is the token's page count, and ``is_fixed`` is true for fixed text and false for elements. For slot
    elements, ``chars`` is the mean weighted length of their variable text.
    """

    def infer_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_infer_page_template(page.as_py()) for page in batch), _TEMPLATE_PARTS_TYPE
        )

    infer_udf = F.arrow_udf(
        infer_batch, "array<struct<token: bigint, is_fixed: boolean, chars: double>>"
    ).asNondeterministic()
    tokenized_df = pages_df.filter(_extract_host().isNotNull()).select(
        _extract_host().alias("host"),
        F.monotonically_increasing_id().alias("page"),
        _page_tokens_column().alias("tokens"),
    )
    with staging() as stage:
        occurrences_df = stage(tokenized_df.select("host", "page", F.inline("tokens")))
        stats_df = occurrences_df.groupBy("host", "token").agg(
            F.sum("own_chars").alias("chars"),
            F.sum("own_page_chars").alias("page_chars"),
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.bit_xor(F.xxhash64("page", "count")).alias("fingerprint"),
        )
        recurring_df = lookup_join(
            occurrences_df,
            stage(stats_df.filter(F.col("pages") >= min_pages)),
            ["host", "token"],
            "inner",
        )
        page_tokens_df = recurring_df.groupBy("host", "page").agg(
            F.collect_list(F.struct(*_TokenStats._fields)).alias("tokens")
        )
        parts_df = page_tokens_df.select(
            "host", infer_udf("tokens").alias("parts")
        ).select("host", F.inline("parts"))
        # Decimal sums are order-independent, so ties between slots do not depend on partitioning.
        mean_chars = F.avg(F.col("chars").cast("decimal(18, 4)")).cast("double")
        by_token = parts_df.groupBy("host", "token", "is_fixed")
        return checkpointed(
            by_token.agg(mean_chars.alias("chars"), F.count("*").alias("pages"))
        )


def _find_article_slot(
    page: Page, variable_blocks: list[Block], slots: dict[int, _TemplatePart]
) -> Element:
    """Descend from the root while a single container holds the content and no significant paragraph would be lost."""
    eligible = {page.elements[0]}
    for element in page.elements:
        if element.parent in eligible and (not element.mark or element.token in slots):
            eligible.add(element)
    page_weights = compute_content_weights(
        page.elements, [block for block in variable_blocks if block.element in eligible]
    )
    unmarked = [element for element in page_weights if not element.furniture]
    landmark_counts = compute_subtree_totals(
        page.elements,
        Counter(element for element in unmarked if element.tag in ("article", "main")),
    )
    title_counts = compute_subtree_totals(
        page.elements, Counter(element for element in unmarked if element.tag == "h1")
    )
    children = defaultdict(list)
    for element in page.elements:
        if element in page_weights:
            children[element.parent].append(element)

    def get_weight(element: Element) -> float:
        return (
            slots[element.token].chars
            if element.token in slots
            else page_weights[element]
        )

    def get_parent_weight(element: Element) -> float:
        """Return the parent's weight, recomputed from its children if other layouts share it and distort its mean."""
        parent = element.parent
        child_slot = slots.get(element.token)
        parent_slot = slots.get(parent.token)
        if child_slot and (not parent_slot or parent_slot.pages > child_slot.pages):
            return page_weights[parent] + sum(
                get_weight(child) - page_weights[child] for child in children[parent]
            )
        return get_weight(parent)

    def score_element(element: Element) -> tuple[bool, float]:
        num_signals = (element in landmark_counts) + (element in title_counts)
        return num_signals == 2, get_weight(element) * 3**num_signals

    section_counts = Counter(
        child.parent
        for child in page.elements
        if child.tag == "section" and child.mark <= HINTED
    )
    slot = page.elements[0]
    while slot.tag != "article" and (
        containers := [child for child in children[slot] if child.tag in CONTAINER_TAGS]
    ):
        top_ranked = max(containers, key=score_element)
        candidates = (
            child for child in containers if child is top_ranked or child.token in slots
        )
        best = max(candidates, key=lambda child: score_element(child)[1])
        has_both_signals, score = score_element(best)
        paragraph_weight = sum(
            page_weights[child] for child in children[slot] if child.tag == "p"
        )
        is_section = (
            sum(child.token == best.token for child in containers) > 1
            and best.tag != "article"
        )
        is_section |= best.tag == "section" and section_counts[slot] > 1
        is_section &= slot not in title_counts or any(
            child.tag in ("h1", "header") for child in children[slot]
        )
        if not has_both_signals and (
            2 * score < get_parent_weight(best)
            or 20 * paragraph_weight > score
            or is_section
        ):
            break
        slot = best
    return slot


def _select_article_elements(
    page: Page, slot: Element, variable_blocks: list[Block], layout_tokens: set[int]
) -> set[Element]:
    """Return the elements in the article slot, excluding boilerplate and link lists."""
    visible_chars, variable_chars, paragraph_chars = Counter(), Counter(), Counter()
    for block in page.blocks:
        visible_chars[block.element] += len(block.text)
    for block in variable_blocks:
        variable_chars[block.element] += block.unlinked_chars
        paragraph_chars[block.element.parent] += block.unlinked_chars * (
            block.element.tag == "p"
        )
    visible_chars, variable_chars = compute_subtree_totals(
        page.elements, visible_chars
    ), compute_subtree_totals(page.elements, variable_chars)
    heading_parents = {
        element.parent for element in page.elements if element.tag in HEADING_TAGS
    }

    def is_article_content(element: Element) -> bool:
        """Check whether an ambiguously named element is article content rather than boilerplate."""
        is_section = (
            element.tag == "section"
            or element in heading_parents
            and 2 * paragraph_chars[element] > visible_chars[element]
        )
        is_page_specific = (
            slot.token in layout_tokens and element.token not in layout_tokens
        )
        return (
            element.tag in HEADING_TAGS
            or (is_section or is_page_specific)
            and 2 * variable_chars[element] > visible_chars[element]
        )

    content = {slot}
    for element in page.elements:
        if element.parent in content and (
            not element.mark or element.mark == HINTED and is_article_content(element)
        ):
            content.add(element)
    content_weights = compute_content_weights(
        page.elements, [block for block in page.blocks if block.element in content]
    )
    selected = {slot}
    for element in page.elements:
        is_link_list = element.tag in ("div", "ul") and not content_weights[element]
        if element in content and element.parent in selected and not is_link_list:
            selected.add(element)
    return selected


def _is_duplicate_page(page: Page, variable_blocks: list[Block]) -> bool:
    """Check whether the only variable text is boilerplate around an article."""
    if not all(block.element.furniture for block in variable_blocks):
        return False
    content_chars = sum(
        block.unlinked_chars for block in page.blocks if not block.element.furniture
    )
    has_article = any(
        element.tag == "article" and not element.furniture for element in page.elements
    )
    return has_article or content_chars >= sum(
        block.unlinked_chars for block in variable_blocks
    )


def _extract_main_text(html: str, template: list[_TemplatePart]) -> str:
    page = parse_page(html, with_furniture=True)
    fixed_tokens = {part.token for part in template if part.is_fixed}
    variable_blocks = [
        block for block in page.blocks if block.token not in fixed_tokens
    ]
    if _is_duplicate_page(page, variable_blocks):
        variable_blocks, fixed_tokens, template = page.blocks, set(), []
    slot = _find_article_slot(
        page,
        variable_blocks,
        {part.token: part for part in template if part.chars is not None},
    )
    article_elements = _select_article_elements(
        page, slot, variable_blocks, {part.token for part in template}
    )
    h1_elements = (
        block.element for block in variable_blocks if block.element.tag == "h1"
    )
    titles = [
        element
        for element in h1_elements
        if element in article_elements or not element.furniture
    ]
    if article_elements.isdisjoint(titles):
        article_elements.update(titles[:1])
    lines, precedes_content = [], False
    for block in reversed(page.blocks):
        is_content = (
            block.token not in fixed_tokens
            or precedes_content
            and block.element.tag in HEADING_TAGS
        )
        if precedes_content := is_content and block.element in article_elements:
            lines.append(block.text)
    return "\n".join(reversed(lines))


def _extract_main_text_batch(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    parts = (
        [_TemplatePart(**part) for part in template.as_py() or ()]
        for template in templates
    )
    return pa.array(map(_extract_main_text, htmls.to_pylist(), parts), pa.string())


def _with_template(
    pages_df: DataFrame, templates: DataFrame, whole_tokens: int
) -> DataFrame:
    """Add a ``template`` column containing at least the host's template tokens that occur on the page."""
    template = F.collect_list(F.struct(*_TemplatePart._fields)).alias("template")
    large_hosts_df = checkpointed(
        templates.groupBy("host")
        .count()
        .filter(F.col("count") > whole_tokens)
        .select("host")
    )
    small_templates_df = checkpointed(
        lookup_join(templates, large_hosts_df, ["host"], "left_anti")
        .groupBy("host")
        .agg(template)
    )
    if large_hosts_df.isEmpty():
        return lookup_join(pages_df, small_templates_df, ["host"])
    small_host_pages_df = lookup_join(
        lookup_join(pages_df, large_hosts_df, ["host"], "left_anti"),
        small_templates_df,
        ["host"],
    )
    large_host_pages_df = lookup_join(
        pages_df, large_hosts_df, ["host"], "left_semi"
    ).withColumn("digest", F.unhex(F.sha2(_valid_utf8_html(), 256)))
    page_tokens_df = large_host_pages_df.withColumn(
        "tokens", _page_tokens_column()
    ).select("host", "digest", F.explode("tokens.token").alias("token"))
    page_templates_df = (
        lookup_join(page_tokens_df, templates, ["host", "token"], "inner")
        .distinct()
        .groupBy("host", "digest")
        .agg(template)
    )
    return small_host_pages_df.unionByName(
        lookup_join(
            large_host_pages_df, checkpointed(page_templates_df), ["host", "digest"]
        ).drop("digest")
    )


def extract_text(
    pages_df: DataFrame,
    templates: DataFrame,
    whole_tokens: int = MAX_FULL_TEMPLATE_TOKENS,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, extracted from the full ``html``, one block per line.

    Extraction falls back to the page's own markup and text if its ``url`` is null, its host has no template, or it
    contains only template text, as duplicate pages do. Null or empty ``html`` produces an empty string. Ties between
    slots go to the first, duplicate rows each produce a result, and other columns are ignored.
    ``whole_tokens`` is the largest template size joined to pages in full; it does not affect the result.
    """
    joined_df = _with_template(
        pages_df.select("page_id", "url", "html", _extract_host().alias("host")),
        templates,
        whole_tokens,
    )
    text = map_texts(
        _extract_main_text_batch, "string", _valid_utf8_html(), F.col("template")
    )
    return joined_df.select("page_id", "url", text.alias("text"))
