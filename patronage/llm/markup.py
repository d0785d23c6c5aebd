"""HTML tokenizer that produces a balanced stream of block-level start tags, end tags and text."""

import html
import re

TEXT = "#text"
# Elements nested deeper than this only act as block separators; their text is kept.
MAX_DEPTH = 96

# Elements that hold prose, and so are treated as article content rather than article containers.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address ul ol li dl dt dd figure figcaption caption th summary".split()
)
# Elements that are never part of an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | set("div main article section center details fieldset table tr td".split())
)
# Elements whose content is not rendered as text.
_HIDDEN_TAGS = "script style title noscript template iframe object svg canvas video audio textarea select button"
_HIDDEN_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _HIDDEN_TAGS.split()
}
# Elements implicitly closed by any block-level start tag, and those closed by a sibling's start tag.
_CLOSED_BY_BLOCK_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager search
    header masthead topbar footer contentinfo sidebar aside complementary widget
    notice cookie cookies consent gdpr alert dialog modal popup disclaimer copyright
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo
    newsletter subscribe signup login share sharing social related recommended
    comment comments reply replies respond discussion
    """.split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A numeric character reference long enough to risk exceeding Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{600,};?")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

StartTag = tuple[str, str, str]
TextToken = tuple[str, int]
Token = StartTag | TextToken | None


def tokenize(page: str) -> list[Token]:
    """Tokenize an HTML page, tolerating malformed markup.

    A start tag is (tag, class, marker) and an end tag is None; `marker` is the keyword that flags the element
    as boilerplate, or an empty string. A text block is (text, link character count), with character references
    decoded and whitespace collapsed. Inline markup, comments, scripts and styles produce no tokens.
    """
    collector, position = _TokenCollector(), 0
    while match := _MARKUP.search(page, position):
        collector.text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            collector.end_block()
            collector.close(tag) if closing else collector.open(tag, attributes)
        elif tag == "a":
            collector.in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            collector.line_break()
        elif tag == "hr":
            collector.end_block()
        elif tag in _HIDDEN_END and not closing and not attributes.endswith("/"):
            end_match = _HIDDEN_END[tag].search(page, position)
            position = end_match.end() if end_match else len(page)
    collector.text(page[position:])
    return collector.finish()


class _TokenCollector:
    """Collects tokens and inserts omitted optional end tags."""

    def __init__(self):
        self.in_link = False
        self._tokens, self._open, self._parts = [], [], []
        self._linked, self._after_break = 0, False

    def text(self, raw: str) -> None:
        if raw:
            self._parts.append(
                text := html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw))
            )
            self._linked += len(text.strip()) * self.in_link
            self._after_break &= text.isspace()

    def line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as the end of the block."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._tokens.append((text, min(self._linked, len(text))))
        self._parts, self._linked, self._after_break = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        while self._open and (
            self._open[-1] in _CLOSED_BY_BLOCK_TAGS
            or self._open[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(self._open[-1])
        if len(self._open) < MAX_DEPTH:
            self._open.append(tag)
            name, boilerplate_marker = (
                _parse_attributes(attributes) if attributes else ("", "")
            )
            self._tokens.append(
                (tag, name, tag if tag in BOILERPLATE_TAGS else boilerplate_marker)
            )

    def close(self, tag: str) -> None:
        if tag in self._open:
            depth = self._open[::-1].index(tag) + 1
            del self._open[-depth:]
            self._tokens += [None] * depth
            self.in_link = False

    def finish(self) -> list[Token]:
        self.end_block()
        return self._tokens + [None] * len(self._open)


def _parse_attributes(attributes: str) -> tuple[str, str]:
    """Return an element's first class, id or role with digits removed, and its boilerplate marker."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    candidates = [
        name
        for name in names
        if not name.startswith(("tag-", "category-", "has-", "with-", "no-"))
    ]
    markers = _BOILERPLATE_WORDS.intersection(
        map(str.lower, _WORD.findall(" ".join(candidates)))
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers = {"hidden"}
    return re.sub("[0-9]", "", names[0]) if names else "", min(
        markers - {"header"} or markers, default=""
    )
