"""Parse an HTML page into text blocks, each annotated with its markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# How strongly the markup indicates that text belongs to the article.
UNMARKED, MAIN_REGION, ARTICLE = range(3)

# Elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by the next element with the same tag.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Elements whose content is not readable text.
_SKIPPED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Elements, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus feedback foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply responses search share sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Keywords that indicate the main content region, which often contains more than the article.
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Classes such as "has-sidebar" or "comments-open" describe the page, not the element.
_STATE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b[a-z]+[-_](?:enabled|open)\b"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No code point is this large, and Python rejects integer strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class BlockContext(NamedTuple):
    """Markup context that text inherits from its enclosing elements."""

    tag: str = ""
    heading: str = ""
    region: int = UNMARKED
    in_article_header: bool = False
    in_furniture: bool = False
    in_link: bool = False
    unread: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    place: BlockContext


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [BlockContext()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_characters = 0
        self._place: BlockContext | None = None
        self._after_line_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_line_break):
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_line_break = True
        if tag in _VOID_TAGS:
            return
        if tag == "a" or (tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag):
            self._leave(tag)
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._leave("p")
        self._open.append(_child_context(self._open[-1], tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._leave(tag)

    def handle_data(self, data):
        context = self._open[-1]
        if context.unread:
            return
        self._parts.append(data)
        if visible_text := data.strip():
            self._place = self._place or context
            self._after_line_break = False
            self._link_characters += len(visible_text) * context.in_link

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        if re.match(
            "<[A-Za-z/!?]", self.rawdata
        ):  # The page was truncated inside markup.
            self.rawdata = ""
        super().close()
        self._end_block()

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._place:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._link_characters / len(text), self._place)
            )
        self._parts, self._link_characters, self._place = [], 0, None


def _child_context(
    parent: BlockContext, tag: str, attributes: dict[str, str | None]
) -> BlockContext:
    """Derive an element's context from its tag, attributes and ``parent`` context."""
    tokens = (
        _attribute_tokens(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    boilerplate_markers = (tokens & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
    is_article_header = parent.region > UNMARKED and boilerplate_markers == {"header"}
    is_boilerplate = bool(boilerplate_markers) and not is_article_header
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_block = tag in _BLOCK_TAGS
    region = (
        MAIN_REGION
        if is_main or (is_block and tokens & _CONTENT_KEYWORDS)
        else UNMARKED
    )
    return BlockContext(
        tag=tag,
        heading=tag if tag in HEADINGS else parent.heading,
        region=ARTICLE if tag == "article" else max(parent.region, region),
        in_article_header=parent.in_article_header or is_article_header,
        in_furniture=(parent.in_furniture or is_boilerplate) and not is_main,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        unread=parent.unread
        or is_hidden
        or tag in _SKIPPED_TAGS
        or (is_boilerplate and not is_block),
    )


def _attribute_tokens(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    }
