"""Parse a web page into text blocks inside containers, each identified by its normalised tag-class path."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

BODY_KEY = 0

# HTML tags grouped by their role in the page layout.
_CONTAINER_TAGS = {"article", "center", "div", "main", "section", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt figcaption figure li ol p pre summary table th tr ul".split()
    )
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_UNSCOPED_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo recommended related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# CSS classes that describe UI state or a specific page rather than a position in the template.
_VOLATILE_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|tag|category|author)[-_]|(?:active|even|odd|.*-open|.*-closed)$"
)
# Page-specific parts of a class or id: a standalone number, or several digits mixed with letters.
_SERIAL_NUMBER_PATTERN = re.compile(
    r"(?<![a-z0-9])[0-9]++(?![a-z])|[0-9](?:[a-z]*+[0-9]){2}[a-z0-9]*+"
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Container:
    """All elements of a page that share a normalised path. ``key`` is the hash of that path."""

    step: str
    key: int
    parent: "Container | None" = None
    is_furniture: bool = False
    score: float = 0.0

    @property
    def tag(self) -> str:
        return self.step.partition(".")[0]

    @property
    def path(self) -> str:
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return ">".join(reversed(steps))


class _Block(NamedTuple):
    text: str
    linked: int
    tag: str
    container: Container


class _Element(NamedTuple):
    tag: str
    container: Container
    is_unread: bool
    block_tag: str


class PageLayout(HTMLParser):
    """Lenient HTML parser that tolerates missing or unmatched end tags and arbitrarily deep nesting."""

    def __init__(self, html: str) -> None:
        super().__init__()
        body = Container("body", BODY_KEY)
        self._containers = {body.key: body}
        self._open = [_Element("", body, False, "")]
        self._open_tags = Counter()
        self._blocks: list[_Block] = []
        self._pieces = []
        self._linked = 0
        self._title = ""
        self._bare_children = Counter()
        # HTMLParser rejects unknown marked sections and numeric character references with thousands of digits.
        self.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-[")))
        self.close()
        self._end_block()
        self._headlines = [
            block for block in self._blocks if block.tag == "h1" and not block.linked
        ]
        self._clear_wrappers()
        self._score()

    def best(self) -> Container | None:
        """Return this page's highest-scoring container (the innermost on ties), or None if no score is positive."""
        best = max(
            reversed(self._containers.values()), key=lambda container: container.score
        )
        return best if best.score > 0 else None

    def choose(self, keys: Sequence[int]) -> Container | None:
        """Return the container for the first path key present on the page, falling back to ``best()``."""
        return (
            next(
                (self._containers[key] for key in keys if key in self._containers), None
            )
            or self.best()
        )

    def text_of(self, article: Container) -> str:
        """Extract a container's text, excluding nested boilerplate and containers with high link density.

        A headline outside the container is prepended if the page title starts with it.
        """
        total_chars, link_chars = Counter(), Counter()
        for block in self._blocks:
            total_chars[block.container] += len(block.text)
            link_chars[block.container] += block.linked
        subtree, headers = {article}, set()
        for container in self._containers.values():
            if container.parent in subtree and not container.is_furniture:
                subtree.add(container)
            elif (
                container.parent in subtree
                and container.tag == "header"
                and article.parent
            ):
                headers.add(container)
        content = {
            c for c in subtree if c is article or 2 * link_chars[c] <= total_chars[c]
        }
        blocks = [
            b
            for b in self._blocks
            if b.container in content
            or b.tag in _HEADING_TAGS
            and b.container in headers
        ]
        if blocks and not any(block.tag == "h1" for block in blocks):
            headlines = (
                block for block in self._headlines if not block.container.is_furniture
            )
            blocks[:0] = [
                block for block in headlines if self._title.startswith(block.text)
            ][:1]
        return "\n".join(block.text for block in blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _UNSCOPED_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == self._open[-1].tag and tag in ("a", "p", "li"):
            self.handle_endtag(tag)
        _, container, is_ignored, block_tag = self._open[-1]
        step, is_boilerplate, is_hidden = _classify_element(
            tag, tuple(attrs) if tag != "a" or len(attrs) > 1 else ()
        )
        if tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS or tag in ("ul", "ol"):
            container = self._child(container, step, is_boilerplate)
        elif is_boilerplate:
            is_hidden = True
        self._open.append(
            _Element(
                tag,
                container,
                is_ignored or is_hidden,
                tag if tag in _BLOCK_TAGS else block_tag,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())
        elif self._open[-1].tag == "title":
            self._title = self._title or " ".join(data.split())

    def _end_block(self) -> None:
        if self._pieces and not self._open[-1].is_unread:
            _, container, _, block_tag = self._open[-1]
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    _Block(text, min(self._linked, len(text)), block_tag, container)
                )
            self._pieces, self._linked = [], 0

    def _child(self, parent: Container, step: str, is_boilerplate: bool) -> Container:
        if step in ("div", "td"):
            # Siblings with no class or id can only be distinguished by position.
            self._bare_children[parent] += 1
            step = f"{step}[{self._bare_children[parent]}]"
        key = (
            xxhash.xxh64_intdigest(f"{step} {is_boilerplate}".encode(), parent.key) >> 1
        )
        return self._containers.setdefault(
            key, Container(step, key, parent, is_boilerplate)
        )

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on containers that wrap the main content and most of the page's body text.

        This applies even to a form or a ``sidebar-right`` wrapper.
        """
        containers = list(self._containers.values())
        main_containers = {block.container for block in self._headlines} | {
            c for c in containers if c.tag == "main"
        }
        main_containers = main_containers or set(
            [c for c in containers if c.tag == "article"][:1]
        )
        text_chars = Counter()
        for block in self._blocks:
            text_chars[block.container] += (
                0 if block.tag in _HEADING_TAGS else len(block.text) - block.linked
            )
        page_chars = text_chars.total()
        for container in reversed(containers):
            text_chars[container.parent] += text_chars[container]
            if container in main_containers:
                main_containers.add(container.parent)
                container.is_furniture &= (
                    container.tag == "header" or 2 * text_chars[container] <= page_chars
                )

    def _score(self) -> None:
        """Score containers by the length of their non-link, non-boilerplate text, halved at each ancestor level.

        Articles and containers holding a headline receive their children's scores in full and are weighted double.
        """
        containers = list(self._containers.values())
        boilerplate = set()
        for container in containers:
            if container.is_furniture or container.parent in boilerplate:
                boilerplate.add(container)
        for block in self._blocks:
            block.container.score += (
                0 if block.container in boilerplate else len(block.text) - block.linked
            )
        article_roots = {
            block.container for block in self._headlines if block.container.parent
        }
        article_roots |= {
            container for container in containers if container.tag == "article"
        }
        for container in reversed(containers[1:]):
            has_full_weight = container.parent in article_roots or container.tag in (
                "ul",
                "ol",
            )
            container.parent.score += container.score * (
                1.0 if has_full_weight else 0.5
            )
            container.score *= 2 if container in article_roots else 1


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> tuple[str, bool, bool]:
    """Return an element's normalised path step (e.g. ``div.post.post-#``) and its boilerplate and hidden flags."""
    attr_map = {name: value or "" for name, value in attrs}
    # Treat the id as an extra class, except on headings, where it just repeats the heading text.
    names = [
        name
        for name in attr_map.get("class", "").split()
        if not _VOLATILE_CLASS_PATTERN.match(name)
    ]
    names += [] if tag in _HEADING_TAGS else attr_map.get("id", "").split()
    words = re.findall(
        r"[A-Z]?[a-z0-9]+|[A-Z]+", " ".join([*names, attr_map.get("role", "")])
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or any(
        word.lower().rstrip("0123456789") in _BOILERPLATE_WORDS for word in words
    )
    is_hidden = (
        tag in _IGNORED_TAGS
        or "hidden" in attr_map
        or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
    )
    normalised_names = {_SERIAL_NUMBER_PATTERN.sub("#", name.lower()) for name in names}
    return ".".join([tag, *sorted(normalised_names)]), is_boilerplate, is_hidden
