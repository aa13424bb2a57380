"""Parse HTML, including malformed markup, into a well-nested tree of block elements and text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how the parser treats them.
INLINE_TAGS = frozenset(
    """a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd label link
    mark meta nobr param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var
    wbr""".split()
)
BREAK_TAGS = frozenset({"br", "hr", "html", "head", "body"})
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center colgroup dd details dialog dir div dl dt fieldset figcaption
    figure footer form frameset header hgroup legend li main menu nav ol optgroup option p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Inline elements whose content is never prose.
WIDGET_TAGS = frozenset(
    {"audio", "button", "canvas", "object", "select", "svg", "template", "video"}
)
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
# Elements that are boilerplate unless they wrap the page's main content.
POSSIBLE_BOILERPLATE_TAGS = frozenset({"form", "header"})
# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Words in a class, id or role that indicate boilerplate. The ambiguous ones may also be an article's topic.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts breadcrumb breadcrumbs comment comments contentinfo disqus footer
    masthead nav navbar newsletter pager pagination popup promo replies sidebar signup sponsored subscribe toolbar
    widget""".split()
)
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising alert banner complementary consent cookie cookies dialog gdpr menu modal navigation notice related
    reply share sharing social sponsor""".split()
)
# Words that only describe an element's position or type, such as "posts" in "related-posts".
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container content global icons inner item items js left links
    list main media page panel post posts primary right section site slot stories this tools top wrap wrapper""".split()
)
# Boilerplate confidence levels, lowest first: no signal, a keyword that may be the topic, a boilerplate name, or an
# element that is inherently boilerplate.
UNMARKED, HINTED, NAMED, CERTAIN = range(4)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN_PATTERN = re.compile(
    rf"""([^<]++)
    |<({"|".join(RAW_TEXT_TAGS)})(?![^\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\s*>|\Z))
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?
    |(<)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementLabel(NamedTuple):
    """An element's identity for template matching, and its boilerplate confidence level (``furniture``)."""

    tag: str
    names: str = ""
    furniture: int = UNMARKED


class TextBlock(NamedTuple):
    """The text between two block tags, and the approximate number of its characters that are inside links."""

    content: str
    link_chars: int


@dataclass(slots=True)
class Element:
    label: ElementLabel
    children: list["Element | Text"] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page into a tree, dropping inline tags, scripts, styles and comments and inferring missing end tags.

    An unknown tag is treated as inline, unless it is named as boilerplate or its content begins with a block element.
    """
    builder = _TreeBuilder()
    for text, _, closing_slash, tag, attributes, stray_bracket in TOKEN_PATTERN.findall(
        html
    ):
        if not tag:
            builder.add_text(text or stray_bracket)
        elif closing_slash:
            builder.end(tag.lower())
        else:
            builder.start(tag.lower(), attributes)
    builder.end_text()
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Element(ElementLabel("html"))]
        # Count open elements by tag, so that an unmatched end tag does not require scanning a deep stack.
        self.n_open = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.widget = None
        # Unknown elements with no content yet, which may turn out to be either inline or block.
        self.undecided: list[ElementLabel] = []

    def add_text(self, text: str) -> None:
        if text and not self.widget:
            self.parts.append(unescape(text))
            self.link_chars += self.in_link * len(self.parts[-1])
            if self.undecided and not text.isspace():
                self.undecided = []

    def end_text(self) -> None:
        if self.parts:
            content = " ".join("".join(self.parts).split())
            if content:
                self.open[-1].children.append(
                    TextBlock(content, min(self.link_chars, len(content)))
                )
            self.parts, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if self.widget:
            return
        if tag in INLINE_TAGS:
            self.in_link |= tag == "a" and "href" in attributes.lower()
        elif tag in WIDGET_TAGS:
            self.widget = None if attributes.endswith("/") else tag
        elif tag in BREAK_TAGS:
            self.end_text()
        else:
            self.undecided.append(_build_label(tag, attributes))
            if tag in BLOCK_TAGS or self.undecided[-1].furniture >= NAMED:
                self.end_text()
                for label in self.undecided:
                    self._open_block(label)
                self.undecided = []

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self.in_link &= tag != "a"
        elif tag == self.widget:
            self.widget = None
        elif tag not in WIDGET_TAGS and self.widget != "template":
            self.undecided = []
            if tag in BLOCK_TAGS or tag in BREAK_TAGS or self.n_open[tag]:
                self._close_block(tag)

    def _open_block(self, label: ElementLabel) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(label.tag, ())
        while (
            (current_tag := self.open[-1].label.tag) == "p"
            or current_tag in tags_to_close
            or current_tag in HEADING_TAGS
        ):
            self._pop()
        self.open[-1].children.append(element := Element(label))
        self.open.append(element)
        self.n_open[label.tag] += 1

    def _close_block(self, tag: str) -> None:
        if not self.widget:
            self.end_text()
        if self.n_open[tag]:
            self.end_text()
            while self._pop() != tag:
                pass
            self.in_link, self.widget = False, None

    def _pop(self) -> str:
        tag = self.open.pop().label.tag
        self.n_open[tag] -= 1
        return tag


def _build_label(tag: str, attributes: str) -> ElementLabel:
    confidence = (
        CERTAIN
        if tag in BOILERPLATE_TAGS
        else NAMED if tag in POSSIBLE_BOILERPLATE_TAGS else UNMARKED
    )
    if not attributes and tag in BLOCK_TAGS:
        return ElementLabel(tag, "", confidence)
    attr_values = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    ):
        confidence = CERTAIN
    all_words = set()
    for name_source in ("class", "id", "role", "tag"):
        for name in (
            [tag] * (tag not in BLOCK_TAGS)
            if name_source == "tag"
            else attr_values.get(name_source, "").split()
        ):
            # Ignore digits, so that "post-17" and "post-18" match the same template element.
            all_words |= (
                words := {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
            )
            confidence = max(confidence, _boilerplate_level(tag, name_source, words))
    return ElementLabel(tag, " ".join(sorted(all_words)), confidence)


def _boilerplate_level(tag: str, name_source: str, words: set[str]) -> int:
    """Return the boilerplate confidence level for the words of one class, id, role or tag name.

    Ids are often generated from heading text, so they are a weaker signal.
    """
    if BOILERPLATE_WORDS.isdisjoint(words) and AMBIGUOUS_BOILERPLATE_WORDS.isdisjoint(
        words
    ):
        return UNMARKED
    has_topic = bool(
        words - BOILERPLATE_WORDS - AMBIGUOUS_BOILERPLATE_WORDS - LAYOUT_WORDS
    )
    if name_source == "id":
        return HINTED if has_topic or tag in HEADING_TAGS else NAMED
    return HINTED if has_topic and BOILERPLATE_WORDS.isdisjoint(words) else NAMED
