"""Extract the visible text of a web page as blocks, each with its ancestor elements. Tolerates malformed HTML."""

import html
import re
from dataclasses import dataclass

# Element categories from the HTML standard. Unlisted elements are treated as inline and do not interrupt a block.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = "script style title textarea template noscript iframe svg object canvas audio video select button".split()
# Elements with optional end tags, mapped to (open tags they implicitly close, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and keywords in class, id or role attributes, that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disclaimer disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_END_TAGS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _NON_TEXT_TAGS}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_STATE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches the nesting limit in browsers; deeper elements become siblings.
_MAX_DEPTH = 512


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``step`` is its tag path segment: the tag plus the class or id identifying its role."""

    tag: str
    step: str
    furniture: bool
    header: bool
    hidden: bool


@dataclass(slots=True)
class TextBlock:
    ancestors: tuple[Element, ...]
    text: str
    linked_share: float


def _parse_element(tag: str, raw_attributes: str) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = [
        _LAYOUT_STATE.sub("", attributes[name])
        for name in ("class", "id", "role")
        if name in attributes
    ]
    words = [word.lower() for word in _NAME_WORD.findall(" ".join(names))]
    return Element(
        tag,
        step=(
            tag if tag == "p" else f"{tag}.{attributes.get('class') or '-'.join(words)}"
        ),
        furniture=tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words),
        header=tag == "header" or "header" in words,
        hidden="hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
    )


class _PageParser:
    """Accumulates text blocks and tracks the stack of open elements."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self.in_link = False
        self._open: list[Element] = []
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, raw_text: str) -> None:
        self._pieces.append(html.unescape(raw_text))
        if self.in_link:
            self._linked += len("".join(self._pieces[-1].split()))

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.blocks.append(
                TextBlock(
                    tuple(self._open),
                    " ".join(words),
                    self._linked / sum(map(len, words)),
                )
            )
        self._pieces, self._linked = [], 0

    def close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag in boundary_tags:
                return
            if self._open[depth].tag in tags:
                self.end_block()
                del self._open[depth:]
                self.in_link = False
                return

    def open(self, element: Element) -> None:
        self.end_block()
        if self._open and (self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS):
            self.close({self._open[-1].tag})
        if element.tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[element.tag])
        self._open[_MAX_DEPTH:] = [element]


def extract_text_blocks(source: str) -> list[TextBlock]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    pos = 0
    unclosed_tags = set()
    while token := _MARKUP.search(source, pos):
        if token.start() > pos:
            parser.add_text(source[pos : token.start()])
        pos = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            parser.in_link = (
                not token["closing"] and "href" in token["attributes"].lower()
            )
        elif tag == "br":
            parser.add_text(" ")
        elif tag == "hr":
            parser.end_block()
        elif tag in _BLOCK_TAGS and token["closing"]:
            parser.close(HEADINGS if tag in HEADINGS else {tag})
        elif tag in _BLOCK_TAGS:
            parser.open(_parse_element(tag, token["attributes"]))
        elif tag in _END_TAGS and not (
            token["closing"]
            or token["attributes"].endswith("/")
            or tag in unclosed_tags
        ):
            if end_tag := _END_TAGS[tag].search(source, pos):
                pos = end_tag.end()
            elif tag in ("script", "style"):
                pos = len(source)
            else:
                unclosed_tags.add(tag)
    parser.add_text(source[pos:])
    parser.end_block()
    return parser.blocks
