"""Parse an HTML page into text blocks annotated with markup-derived features."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Content scopes, ordered by how strongly the markup indicates main content.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Every alternative can match to the end of the input, so malformed markup is scanned only once.
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(?P<raw>script|style|textarea|title|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>"
    r".*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)"
    rf"|(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}}

# Tags, ARIA roles and class/id tokens that identify boilerplate or main content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_MODIFIER_NAMES = {"category", "has", "no", "tag", "with", "without"}


class Element(NamedTuple):
    """An open HTML element, with features derived from its own markup and its ancestors."""

    name: str = ""
    scope: int = UNMARKED
    furniture: tuple[int, ...] = ()
    heading: str | None = None
    is_link: bool = False
    is_unseen: bool = False


@dataclass
class Block:
    """Text between two block-level tags.

    `furniture` identifies the enclosing boilerplate elements, such as menus and footers.
    `shared_depth` is the number of block-level ancestors shared with the previous block.
    """

    text: str
    link_chars: int
    scope: int
    furniture: tuple[int, ...]
    heading: str | None
    shared_depth: int


def extract_blocks(page: str) -> list[Block]:
    """Return visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_RE.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["attributes"], position)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self.n_open = Counter()
        self.open_blocks = [Element()]
        self.parts: list[str] = []
        self.link_chars = self.shared_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self.elements[-1].is_unseen:
            self.parts.append(html.unescape(_shorten_long_char_refs(text)))
            if self.elements[-1].is_link:
                self.link_chars += len(" ".join(self.parts[-1].split()))

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            parent = self.open_blocks[-1]
            features = parent.scope, parent.furniture, parent.heading
            self.blocks.append(
                Block(text, self.link_chars, *features, self.shared_depth)
            )
            self.shared_depth = len(self.open_blocks)
        self.parts, self.link_chars = [], 0

    def open(self, tag: str, raw_attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.open_blocks[-1].name == "p" or self.open_blocks[
                -1
            ].name in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(self.open_blocks[-1].name)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        self.elements.append(
            _build_element(self.elements[-1], tag, raw_attributes, position)
        )
        self.n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(self.elements[-1])

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.n_open[tag] and (
            tag in _BLOCK_TAGS or self.elements[-1].name not in _BLOCK_TAGS
        ):
            closed_tag = self.elements.pop().name
            self.n_open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.open_blocks.pop()
                self.shared_depth = min(self.shared_depth, len(self.open_blocks))
            if closed_tag == tag:
                return


def _build_element(
    parent: Element, tag: str, raw_attributes: str, position: int
) -> Element:
    attributes = (
        {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )
    tokens = (
        _tokenize_attributes(attributes)
        if attributes and tag not in ("html", "body", "main")
        else set()
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not tokens.isdisjoint(
        _BOILERPLATE_NAMES
    )

    scope = parent.scope
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        scope = IN_ARTICLE
    elif tag == "main" or not tokens.isdisjoint(_CONTENT_NAMES):
        scope = max(scope, IN_MAIN)
    # A header inside an article contains the title, so it is not boilerplate.
    if parent.scope == IN_ARTICLE and (
        {tag} & _BOILERPLATE_TAGS | tokens & _BOILERPLATE_NAMES
    ) == {"header"}:
        is_boilerplate = False

    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    return Element(
        tag,
        scope,
        (*parent.furniture[-3:], position) if is_boilerplate else parent.furniture,
        tag if tag in _HEADING_TAGS else parent.heading,
        parent.is_link or (tag == "a" and "href" in attributes),
        parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
    )


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    """Split class, id and role values into lowercase tokens: "cookieBanner" yields "cookie" and "banner"."""
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_RE.findall(name)} for name in names
    )
    return set().union(
        *(tokens for tokens in token_sets if tokens.isdisjoint(_MODIFIER_NAMES))
    )


def _shorten_long_char_refs(text: str) -> str:
    """Truncate numeric character references, since Python cannot parse integers with thousands of digits."""
    return re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
