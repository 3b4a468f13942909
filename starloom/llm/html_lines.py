"""Parse HTML as a stream of events and emit one line per block of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = (
    frozenset("article body center div main section td".split()) | BOILERPLATE_TAGS
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr".split()
    )
    | frozenset("legend li ol p pre summary table th tr ul".split())
    | CONTAINER_TAGS
    | HEADING_TAGS
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tokens in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar""".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the content and do not mark it as boilerplate.
QUALIFIERS = frozenset("category has no tag with without".split())
# With these tokens, as in "content-sidebar-wrap" or "post comments-open", the element may contain the article itself.
CONTENT_KEYWORDS = frozenset(
    "article content entry layout main page post story".split()
)

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Region:
    """A container element. Regions with the same ``kind`` have the same path of tags and classes from the root."""

    tag: str
    parent: "Region | None"
    kind: int


@dataclass(eq=False, slots=True)
class Furniture:
    """An element flagged as boilerplate by its tag or name, and whether it might still wrap the article."""

    parent: "Furniture | None"
    may_hold_article: bool


class Line(NamedTuple):
    """A block's text, link character count, number of tags since the previous line, and position in the DOM."""

    text: str
    link_chars: int
    tags: int
    block: str
    region: Region
    article: Region | None
    furniture: Furniture | None


class _OpenElement(NamedTuple):
    """An open element and the state that its children inherit."""

    tag: str
    block: str
    region: Region
    article: Region | None = None
    furniture: Furniture | None = None
    invisible: bool = False
    linked: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return a page's lines in document order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.open = [_OpenElement("", "body", Region("body", None, 0))]
        self.open_counts: Counter[str] = Counter()
        self.headed_articles: set[Region] = set()
        self.pieces: list[str] = []
        self.link_chars = self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].block, ()):
                self._close(self.open[-1].block)
        elif tag == "br":
            self.handle_data(" ")
        self.tags += 1
        if tag not in VOID_TAGS:
            self.open.append(self._opened(tag, dict(attrs)))
            self.open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_counts[tag]:
            self._close(tag)
        elif tag == "p":
            self.end_line()
        self.tags += 1

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.invisible:
            self.pieces.append(data)
            if element.linked:
                self.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.open[-1]
            self.lines.append(
                Line(
                    text,
                    self.link_chars,
                    self.tags,
                    element.block,
                    element.region,
                    element.article,
                    element.furniture,
                )
            )
            self.tags = 0
        self.pieces.clear()
        self.link_chars = 0

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        _, block, region, article, boilerplate, is_invisible, in_link = self.open[-1]
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        in_code = tag not in BLOCK_TAGS and (
            self.open_counts["pre"] or self.open_counts["code"]
        )
        names = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body", "main") and not in_code
            else []
        )
        has_boilerplate_name = any(
            _is_boilerplate_name(tokens, article) for tokens in names
        )
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_invisible = (
            is_invisible
            or is_hidden
            or tag in INVISIBLE_TAGS
            or has_boilerplate_name
            and tag not in BLOCK_TAGS
        )
        if tag in CONTAINER_TAGS:
            region = Region(
                tag, region, hash((region.kind, tag, attributes.get("class")))
            )
        if tag == "article":
            article = article or region
        if tag in BLOCK_TAGS:
            is_article_header = tag == "header" and (
                article is not None or region.parent.tag == "main"
            )
            is_comment = tag == "article" and article in self.headed_articles
            block = tag
            if tag == "main":
                boilerplate = None
            elif (
                has_boilerplate_name
                or is_comment
                or tag in BOILERPLATE_TAGS
                and not is_article_header
            ):
                may_be_wrapper = not is_comment and _may_contain_article(tag, names)
                boilerplate = Furniture(
                    boilerplate,
                    may_be_wrapper
                    and (boilerplate is None or boilerplate.may_hold_article),
                )
            elif tag == "h1" and article and not boilerplate:
                self.headed_articles.add(article)
        return _OpenElement(
            tag,
            block,
            region,
            article,
            boilerplate,
            is_invisible,
            in_link or tag == "a" and "href" in attributes,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self.open[-1].tag in BLOCK_TAGS:
                self.end_line()
            closed_tag = self.open.pop().tag
            self.open_counts[closed_tag] -= 1


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[list[str]]:
    """Split each class, id and role name into lowercase tokens."""
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split()
    return [
        [token.lower() for token in NAME_TOKEN_PATTERN.findall(name)] for name in names
    ]


def _is_boilerplate_name(tokens: list[str], article: Region | None) -> bool:
    is_page_header = article is None and tokens in (
        ["header"],
        ["site", "header"],
        ["page", "header"],
    )
    return (
        is_page_header
        or QUALIFIERS.isdisjoint(tokens)
        and not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
    )


def _may_contain_article(tag: str, names: list[list[str]]) -> bool:
    """Return whether an element that looks like boilerplate could wrap the article.

    Some frameworks wrap the whole page in a form, and some themes name a wrapper after everything it contains.
    """
    if tag in ("article", "form"):
        return True
    tokens = {token for name in names for token in name}
    return (
        tag not in BOILERPLATE_TAGS
        and "header" not in tokens
        and not CONTENT_KEYWORDS.isdisjoint(tokens)
    )
