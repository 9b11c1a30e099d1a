"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels each block by its length, stop-word density and link density. The second
relabels blocks that are too short to classify using their nearest classified neighbours. See
Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011).

Forms and elements with boilerplate-like names are only boilerplate candidates. A candidate is kept
if the first-pass labels show that it contains the article or is a section of it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitize_utf8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the their
    they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich
    sie sind und von war wie zu
    au aux avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sur un une
    al como con del el las lo los más no para pero por su una y
    """.split())

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote body dd dl dt li ol p pre ul".split()
)
_WRAPPER_TAGS = frozenset("center div section".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object select svg template
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Words in a class, id or role that indicate boilerplate, and names that indicate the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply search share sharing sidebar social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# A name combining both sets, such as "content-sidebar-wrap", may describe the whole page layout.
_PERIPHERAL_WORDS = frozenset(
    "ads menu nav navbar navigation search sidebar toolbar topbar".split()
)
_LAYOUT_WORDS = frozenset(
    "container content layout left main page right site wrap wrapper".split()
)
# Boilerplate words that can also be the topic of an article section, as in "related work".
_TOPIC_WORDS = frozenset(
    "advertising copyright navigation related search sharing social".split()
)
_ARTICLE_NAME_RE = re.compile(
    r"article|post|story|(article|entry|post|story)[-_]?(body|content|text)"
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element itself.
_MODIFIER_RE = re.compile(r"(category|has|no|tag|with|without)[-_]")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD_RE = re.compile(r"\w+")

# Common phrases in notices and in the headings of comment and teaser sections.
_NOTICE_RE = re.compile(
    r"©|all rights reserved|uses? cookies|our newsletter|^(?:advertisement|copyright|sponsored)\b"
)
_ADVERT_LABEL_RE = re.compile(r"\W*(?:advertisement|sponsored)\W*", re.IGNORECASE)
_APPENDIX_HEADING_RE = re.compile(
    r"""(?: (?:\d+\s|readers?'?\s|user\s)?(?:comments?|replies) | \d+\s(?:reply|responses?)
          | leave\sa\s(?:comment|reply) | related\s(?:articles|posts|stories)
          | you\s(?:may|might)\salso\slike ) (?:\s?\(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)

# Tokenize markup as browsers do: unterminated constructs extend to the end of the page. No branch
# can fail after a long scan, so matching takes linear time on any input.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !(?=--).*?(?:--!?>|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)
             .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
_OVERLONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Content markers are bit flags, since an article may be inside or outside the main element.
_UNMARKED, _MAIN, _ARTICLE = range(3)
# Candidate types: plain boilerplate, possible layout wrapper, or possible article section.
_PLAIN, _LAYOUT, _CHAPTER = range(3)
# Block labels: "likely" is prose that is not long, and "odd" is longer text that is not prose-like.
_GOOD = "good"
_LIKELY = "likely"
_SHORT = "short"
_ODD = "odd"
_BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, densities are fractions."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.33
    max_article_link_density: float = 0.8

    @cached_property
    def alphabet(self) -> frozenset[str]:
        return frozenset("".join(self.stop_words))


def _boilerplate_evidence(tag: str, words: set[str]) -> int:
    boilerplate_words = words & _BOILERPLATE_WORDS
    if boilerplate_words <= _PERIPHERAL_WORDS and (
        tag == "form" or words & _LAYOUT_WORDS
    ):
        return _LAYOUT
    is_topic = boilerplate_words <= _TOPIC_WORDS and words - boilerplate_words
    return (
        _CHAPTER if is_topic and (tag == "section" or tag in _HEADING_TAGS) else _PLAIN
    )


class _ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    `mark` holds the main and article content marker flags. `container` is the id of the element
    shared by sibling paragraphs. `suspect` is the id of the innermost boilerplate candidate, and
    `grounds` is that candidate's type.
    """

    tag: str = ""
    unread: bool = False
    furniture: bool = False
    mark: int = _UNMARKED
    header: bool = False
    suspect: int = 0
    grounds: int = _LAYOUT
    link: bool = False
    block: str = ""
    container: int = 0

    def enter(
        self, tag: str, attributes: dict[str, str], element_id: int
    ) -> _ElementContext:
        names, hidden = [], False
        if attributes and tag not in ("html", "body"):
            values = " ".join(
                attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            names = [name for name in values.split() if not _MODIFIER_RE.match(name)]
            hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
                attributes.get("style", "")
            )
        words = {word.lower() for name in names for word in _NAME_WORD_RE.findall(name)}
        marker = _MAIN if tag == "main" or "main" in names else _UNMARKED
        if tag == "article" or any(
            _ARTICLE_NAME_RE.fullmatch(name.lower()) for name in names
        ):
            marker |= _ARTICLE
        candidate = self.suspect, self.grounds
        if tag == "form" or words & _BOILERPLATE_WORDS:
            candidate = element_id, (
                _LAYOUT if marker else _boilerplate_evidence(tag, words)
            )
        return _ElementContext(
            tag,
            self.unread or tag in _SKIPPED_TAGS or bool(hidden),
            (self.furniture or tag in _BOILERPLATE_TAGS) and tag != "main",
            self.mark | marker,
            not marker and (self.header or tag == "header" or "header" in words),
            *((0, _LAYOUT) if tag == "main" else candidate),
            self.link or (tag == "a" and "href" in attributes),
            tag if tag in _BLOCK_TAGS else self.block,
            (
                element_id
                if tag in _BLOCK_TAGS and tag not in _PROSE_TAGS
                else self.container
            ),
        )


class _Block(NamedTuple):
    text: str
    link_density: float
    place: _ElementContext


class _BlockSegmenter:
    """Splits a page at block elements and double line breaks, tolerating unbalanced tags.

    `extents` maps each container to the slice of `blocks` it contains at any depth. `suspects` maps
    each boilerplate candidate to its parent's context and its own, outer elements first.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[_Block] = []
        self.extents = {0: slice(0, None)}
        self.suspects: dict[int, tuple[_ElementContext, _ElementContext]] = {}
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _ElementContext]] = []
        self._after_break, self._numbers = False, count(1)

        html, position = _OVERLONG_CHARREF_RE.sub(r"&#\1", html), 0
        for markup in _MARKUP_RE.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._close("p")
        if tag == "a" or (
            tag in ("dd", "dt", "li", "td", "th") and self._open[-1].tag == tag
        ):
            self._close(tag)
        if tag == "br":
            self._text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            pairs = _ATTRIBUTE_RE.findall(attributes)
            parsed_attributes = {
                name.lower(): value.strip("\"'") for name, value in pairs
            }
            ctx = self._open[-1].enter(tag, parsed_attributes, next(self._numbers))
            if ctx.suspect:
                self.suspects.setdefault(ctx.suspect, (self._open[-1], ctx))
            # Per the HTML standard, a nested article is a comment or similar related content.
            is_comment = tag == "article" and self._open_tags[tag] > 0
            self._open.append(ctx._replace(furniture=True) if is_comment else ctx)
            self._open_tags[tag] += 1
            self.extents.setdefault(ctx.container, slice(len(self.blocks), None))

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags.get(tag):
            # An inline end tag, such as </b> or </a>, does not close a block opened inside it.
            if (
                self._open[-1].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _SKIPPED_TAGS
            ):
                return
            ctx = self._open.pop()
            closed_tag, container = ctx.tag, ctx.container
            self._open_tags[closed_tag] -= 1
            if container != self._open[-1].container:
                self.extents[container] = slice(
                    self.extents[container].start, len(self.blocks)
                )

    def _text(self, text: str) -> None:
        if text and not self._open[-1].unread:
            self._pieces.append((unescape(text), self._open[-1]))
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        chunks, self._pieces = self._pieces, []
        if chunks and (text := " ".join("".join(chunk for chunk, _ in chunks).split())):
            link_chars = sum(
                len(" ".join(chunk.split())) + 1 for chunk, ctx in chunks if ctx.link
            )
            _, block_ctx = max(chunks, key=lambda chunk: len(chunk[0].strip()))
            self.blocks.append(_Block(text, link_chars / len(text), block_ctx))


def _is_outside_article(ctx: _ElementContext, page_marker: int) -> bool:
    """Return whether the markup alone excludes a block from the article."""
    is_title = (
        ctx.mark and ctx.block in _HEADING_TAGS and (ctx.header or ctx.block == "h1")
    )
    is_peripheral = ctx.header or ctx.mark < page_marker
    return ctx.furniture or (is_peripheral and not is_title)


def _is_notice(text: str, rules: BlockRules) -> bool:
    return len(text) < 2 * rules.long_length and bool(_NOTICE_RE.search(text.lower()))


def _classify_by_length(block: _Block, rules: BlockRules) -> str:
    return _GOOD if len(block.text) >= rules.long_length else _LIKELY


def _classify_block(block: _Block, rules: BlockRules) -> str:
    link_limit = (
        rules.max_article_link_density if block.place.mark else rules.max_link_density
    )
    if _is_outside_article(block.place, _UNMARKED) or block.link_density > link_limit:
        return _BAD
    if len(block.text) < rules.short_length:
        return _SHORT
    # A notice looks like prose, so only neighbouring blocks show whether the article quotes it.
    if _is_notice(block.text, rules):
        return _SHORT
    words = _WORD_RE.findall(block.text.lower())
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return _GOOD
    if stop_density >= rules.low_stop_density:
        return _LIKELY
    # Stop-word density is meaningless for writing systems that the stop words do not cover.
    foreign_count = sum(
        word.isalpha() and rules.alphabet.isdisjoint(word) for word in words
    )
    return _classify_by_length(block, rules) if 2 * foreign_count > len(words) else _ODD


def _classify_blocks(page: _BlockSegmenter, rules: BlockRules) -> list[str]:
    """Assign first-pass labels. If no prose is found, assume the page is in another language."""
    appendix_indices = _find_appendix_blocks(page)
    labels = [
        _BAD if index in appendix_indices else _classify_block(block, rules)
        for index, block in enumerate(page.blocks)
    ]
    if _GOOD in labels or _LIKELY in labels:
        return labels
    return [
        _classify_by_length(b, rules) if label == _ODD else label
        for b, label in zip(page.blocks, labels)
    ]


def _find_boilerplate_false_positives(
    page: _BlockSegmenter, labels: Sequence[str]
) -> set[int]:
    """Return the boilerplate candidates to keep: the article root, its ancestors and its sections.

    The root is the candidate with the most article signals (a headline and a content marker), then
    the most prose. Unless it has both signals, it must contain more text than lies outside all
    candidates. Without a headline, it must not be inside a plain boilerplate candidate.
    """
    lengths = Counter()
    with_headline = set()
    with_marker = set()
    by_label = defaultdict(set)
    for (text, _, ctx), label in zip(page.blocks, labels):
        by_label[label].add(ctx.suspect)
        if label != _BAD and ctx.block == "h1":
            with_headline.add(ctx.suspect)
        elif label != _BAD and (label != _SHORT or ctx.mark):
            lengths[ctx.suspect] += len(text)
            if ctx.mark > (
                page.suspects[ctx.suspect][0].mark if ctx.suspect else _UNMARKED
            ):
                with_marker.add(ctx.suspect)

    def score(candidate: int) -> tuple[int, bool, int]:
        return (
            (candidate in with_headline) + (candidate in with_marker),
            candidate in layouts,
            lengths[candidate],
        )

    root, layouts = 0, {0}
    for candidate, (parent_ctx, candidate_ctx) in page.suspects.items():
        if candidate_ctx.grounds == _LAYOUT and parent_ctx.suspect in layouts:
            layouts.add(candidate)
        signals, is_layout, length = score(candidate)
        is_eligible = candidate in with_headline or (
            is_layout and (signals or candidate in by_label[_GOOD])
        )
        is_better = score(candidate) > score(root) or not (root or lengths[0])
        if is_eligible and is_better and (signals == 2 or length > lengths[0]):
            root = candidate

    false_positives = {root}
    for candidate, (parent_ctx, candidate_ctx) in page.suspects.items():
        is_prose = (
            candidate in by_label[_GOOD] or candidate in by_label[_LIKELY]
        ) and candidate not in by_label[_BAD]
        is_section = candidate_ctx.grounds == _CHAPTER and (
            is_prose or candidate_ctx.tag in _HEADING_TAGS
        )
        if is_section and parent_ctx.suspect in false_positives:
            false_positives.add(candidate)
    while root:
        root = page.suspects[root][0].suspect
        false_positives.add(root)
    return false_positives


def _find_appendix_blocks(page: _BlockSegmenter) -> set[int]:
    """Return the indices of blocks in sections with a heading such as "3 comments".

    A section ends at the next heading of equal or higher rank, or at the end of its container. Such
    a heading between the paragraphs of a marked article is treated as article content.
    """
    indices, section_end, heading_tag = set(), 0, ""
    for index, (text, _, ctx) in enumerate(page.blocks):
        if ctx.block in _HEADING_TAGS and (
            index >= section_end or ctx.block <= heading_tag
        ):
            extent = range(len(page.blocks))[page.extents[ctx.container]]
            is_separate = ctx.block != "h1" and (not ctx.mark or index == extent.start)
            section_end = (
                extent.stop
                if is_separate and _APPENDIX_HEADING_RE.fullmatch(text)
                else 0
            )
            heading_tag = ctx.block
        if index < section_end:
            indices.add(index)
    return indices


def _classify_content_marker(
    blocks: Sequence[_Block], labels: Sequence[str], marker: int
) -> str:
    """Label a marker as enclosing the article (good), possibly partial (likely) or wrong (bad).

    Any substantial prose outside the marker makes it uncertain. If the headlines lead into the
    marked content, this requires multiple outside blocks that together exceed its length. Marked
    content without a headline is bad if it is shorter than the text under an outside headline.
    """
    inside_len = 0
    outside_story_len = 0
    outside_lengths = []
    has_long = False
    has_headline = False
    leads_inside = set()
    after_headline = False
    headline_container = None
    for (text, _, ctx), label in zip(blocks, labels):
        if label == _BAD:
            continue
        is_inside = ctx.mark >= marker
        is_prose = label in (_GOOD, _LIKELY) and ctx.block not in _HEADING_TAGS
        if ctx.block == "h1":
            after_headline = True
            headline_container = ctx.container
            has_headline = has_headline or is_inside
        elif ctx.container == headline_container and not is_inside:
            outside_story_len += len(text)
        if is_inside:
            inside_len = inside_len + len(text)
            headline_container = None
        elif is_prose:
            outside_lengths.append(len(text))
            has_long = has_long or label == _GOOD
        if after_headline and (is_inside or is_prose):
            leads_inside.add(is_inside)
            after_headline = False
    if not inside_len or (outside_story_len > inside_len and not has_headline):
        return _BAD
    outside_signals = (len(outside_lengths) > 1, sum(outside_lengths) > inside_len)
    is_uncertain = (
        all(outside_signals)
        if leads_inside == {True}
        else has_long or any(outside_signals)
    )
    return _LIKELY if is_uncertain else _GOOD


def _remove_content_marker(
    blocks: list[_Block], labels: Sequence[str], marker: int
) -> list[_Block]:
    """Clear a marker from the blocks. Teasers (a link and no long prose) lose all markers."""
    teasers = {
        b.place.container
        for b, label in zip(blocks, labels)
        if label == _BAD and b.place.link
    }
    teasers -= {b.place.container for b, label in zip(blocks, labels) if label == _GOOD}

    def clear_marker(ctx: _ElementContext) -> _ElementContext:
        return ctx._replace(
            mark=_UNMARKED if ctx.container in teasers else ctx.mark & ~marker
        )

    return [
        b._replace(place=clear_marker(b.place)) if b.place.mark & marker else b
        for b in blocks
    ]


def _resolve_content_markers(
    blocks: list[_Block], labels: Sequence[str]
) -> tuple[list[_Block], int]:
    """Return the blocks without bad markers, and the most specific marker enclosing the article."""
    for marker in (_ARTICLE, _MAIN):
        marker_label = _classify_content_marker(blocks, labels, marker)
        if marker_label == _GOOD:
            return blocks, marker
        if marker_label == _BAD:
            blocks = _remove_content_marker(blocks, labels, marker)
    return blocks, _UNMARKED


def _relabel_by_headline_container(
    page: _BlockSegmenter, labels: Sequence[str]
) -> Sequence[str]:
    """Fall back to the headline's container as the article when there are no content markers.

    Its text, excluding the headline, must be longer than the prose after it plus the long prose
    before it. Its own blocks then become good, outside blocks bad, and nested ones are unchanged.
    """
    lengths = Counter()
    containers_with_prose = set()
    article_starts = {}
    for index, ((text, _, ctx), label) in enumerate(zip(page.blocks, labels)):
        if label != _BAD and ctx.block == "h1":
            article_starts.setdefault(
                ctx.container, 0 if ctx.container in containers_with_prose else index
            )
        elif label != _BAD:
            lengths[ctx.container] += len(text)
        if label == _GOOD:
            containers_with_prose.add(ctx.container)
    article_id = max(article_starts, key=lengths.__getitem__, default=None)
    extent = range(len(labels))[page.extents[article_id or 0]]
    outside_lengths = (
        len(block.text)
        for index, (block, label) in enumerate(zip(page.blocks, labels))
        if (label == _GOOD and index not in extent)
        or (label == _LIKELY and index >= extent.stop)
    )
    if lengths[article_id] <= sum(outside_lengths):
        return labels

    def relabel(index: int, label: str) -> str:
        if label == _BAD or index not in extent or index < article_starts[article_id]:
            return _BAD
        return (
            _GOOD
            if article_id and page.blocks[index].place.container == article_id
            else label
        )

    return [relabel(*indexed_label) for indexed_label in enumerate(labels)]


def _nearest_labels(labels: Sequence[str], skipped: set[str]) -> list[tuple[str, str]]:
    """Return the nearest non-skipped label before and after each block. Page edges count as bad."""

    def get_previous(ordered: Sequence[str]) -> list[str]:
        filled = accumulate(
            ordered, lambda acc, x: acc if x in skipped else x, initial=_BAD
        )
        return list(filled)[:-1]

    return list(
        zip(get_previous(labels), reversed(get_previous(labels[::-1])), strict=True)
    )


def _refine_labels(
    blocks: Sequence[_Block], labels: Sequence[str], rules: BlockRules
) -> list[str]:
    """Run the second pass, resolving likely blocks and then short blocks from their context.

    Context from the container takes precedence: blocks that share a container with prose, or are
    inside a marked article, are promoted to good. This also keeps tables, code and other languages,
    which have few stop words. A marker does not promote isolated short lines next to the prose, or
    notices that are not article paragraphs. These are labelled from their neighbours, and
    standalone ad labels are dropped.
    """
    prose_label = _GOOD if _GOOD in labels else _LIKELY
    prose_contexts = [
        block.place for block, label in zip(blocks, labels) if label == prose_label
    ]
    good_containers = {ctx.container for ctx in prose_contexts}
    non_prose_tags = (
        _WRAPPER_TAGS - {ctx.block for ctx in prose_contexts} if prose_contexts else ()
    )
    block_counts = Counter(
        b.place.container for b, label in zip(blocks, labels) if label != _BAD
    )

    def relabel_by_context(block: _Block, label: str) -> str:
        text, _, ctx = block
        if label == _BAD or (
            ctx.mark and ctx.block != "h1" and _ADVERT_LABEL_RE.fullmatch(text)
        ):
            return _BAD
        in_good_container = ctx.container and ctx.container in good_containers
        if ctx.mark and label == _SHORT and ctx.block not in _HEADING_TAGS:
            is_isolated = block_counts[ctx.container] == 1 and len(block_counts) > 1
            if _is_notice(text, rules):
                return _GOOD if ctx.mark & _ARTICLE and not is_isolated else label
            if is_isolated and ctx.block in non_prose_tags:
                return label
        return _GOOD if label == prose_label or ctx.mark or in_good_container else label

    labels = list(map(relabel_by_context, blocks, labels))
    labels = [
        _GOOD if label == _LIKELY and _GOOD in neighbours else label
        for label, neighbours in zip(labels, _nearest_labels(labels, {_LIKELY, _SHORT}))
    ]
    headings = (block.place.block in _HEADING_TAGS for block in blocks)
    return [
        (
            _GOOD
            if label == _SHORT and after == _GOOD and (before == _GOOD or is_heading)
            else label
        )
        for is_heading, label, (before, after) in zip(
            headings, labels, _nearest_labels(labels, {_SHORT})
        )
    ]


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Return the main content blocks of one page in document order, one per line."""
    page = _BlockSegmenter(html or "")
    labels = _classify_blocks(page, rules)
    false_positives = _find_boilerplate_false_positives(page, labels)
    labels = [
        label if b.place.suspect in false_positives else _BAD
        for b, label in zip(page.blocks, labels)
    ]
    blocks, marker = _resolve_content_markers(page.blocks, labels)
    if any(block.place.mark for block in blocks):
        labels = [
            _BAD if _is_outside_article(b.place, marker) else label
            for b, label in zip(blocks, labels)
        ]
    else:
        labels = _relabel_by_headline_container(page, labels)
    labels = _refine_labels(blocks, labels, rules)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == _GOOD
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add each page's main content as `text`, without menus, ads, forms, comments or markup.

    Character references are decoded and whitespace within a block is collapsed. Each row is
    processed in full and independently, so duplicates are preserved and there is no shuffle. Null,
    empty or boilerplate-only pages yield an empty string, and empty input returns no rows. An
    existing `text` column is replaced; all other columns pass through.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), rules) for page in batch), pa.string())

    return pages.withColumn("text", extract(sanitize_utf8(html_col)))
