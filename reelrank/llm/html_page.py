"""Parse an HTML page into text blocks and a container tree, tolerating malformed markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import blake2b
from heapq import nlargest
from html import unescape
from operator import attrgetter
from typing import NamedTuple

# Matches a comment, a non-text element, a tag (closing slash, name, attributes) or a declaration.
# Unclosed constructs extend to the end of the page, as in a browser.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BREAK_TAGS = frozenset(
    "address blockquote body br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary th "
    "tr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# Keywords in a class, id or role that indicate boilerplate or an article, and prefixes of class
# names that only describe a layout or topic, such as "has-sidebar" and "tag-social".
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright discussion foot footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply responses share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar topnav widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

# Fraction of a container's text weight that propagates to its parent.
SCORE_DECAY = 0.7

# Score multipliers for containers marked as an article or, failing that, containing a headline.
ARTICLE_BONUS = 2.0
HEADLINE_BONUS = 1.5
HEADLINE_WORDS = 3

# Minimum link count and link density for classifying a container as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8


class Element(NamedTuple):
    """A parsed opening tag. ``name`` combines the tag, its id and its sorted classes."""

    name: str
    is_furniture: bool
    is_article: bool


@dataclass(eq=False)
class Container:
    """A candidate article element, with its block range and its character and link counts."""

    name: str
    parent: "Container | None"
    first_block: int
    last_block: int = 0
    in_article: bool = False
    bonus: float = 1.0
    weight: float = 0.0
    chars: int = 0
    linked_chars: int = 0
    links: int = 0

    @property
    def score(self) -> float:
        return self.weight * self.bonus

    @property
    def step(self) -> str:
        """The path segment: ``name`` with numbers masked, since they tend to vary across pages."""
        return re.sub(r"[\d/]+", "*", self.name)

    @property
    def path(self) -> str:
        segments, container = [], self
        while container.parent:
            segments.append(container.step)
            container = container.parent
        return "/".join(reversed(segments))


class Page:
    """A parsed page: non-boilerplate text ``blocks`` and scored ``containers`` in source order."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.containers = [Container("", None, 0)]
        self._current = self.containers[0]
        self._pending = []
        self._open: list[tuple[str, bool, bool]] = []
        self._depths = Counter()
        self._hidden = 0
        self._linked = 0
        offset = 0
        for match in MARKUP.finditer(html):
            self._add_text(html[offset : match.start()])
            offset, (_, closing, tag, attributes) = match.end(), match.groups()
            if tag:
                self._add_tag(tag.lower(), closing, attributes)
        self._add_text(html[offset:])
        self._end_block()
        while self._open:
            self._close_innermost()
        self._current.last_block = len(self.blocks)

    def best(self, limit: int) -> list[Container]:
        """Return the top-scoring containers with text. Ties go to the first, outermost one."""
        scored = (container for container in self.containers if container.score)
        return nlargest(limit, scored, key=attrgetter("score"))

    def path_digests(self) -> dict[Container, bytes]:
        """Hash each container's path to 16 bytes, as full paths take space quadratic in depth."""
        digests = {}
        for container in self.containers:
            hash_input = digests.get(container.parent, b"") + container.step.encode()
            digests[container] = blake2b(hash_input, digest_size=16).digest()
        return digests

    def at(self, path: str) -> list[Container]:
        """Return the best container at ``path`` and, if it has classes, same-named ones there."""
        children = defaultdict(list)
        for container in self.containers:
            children[container.parent].append(container)
        matches = children[None]
        for segment in filter(None, path.split("/")):
            matches = [
                child
                for parent in matches
                for child in children[parent]
                if child.step == segment
            ]
        best = max(matches, key=attrgetter("score"), default=None)
        return [
            c for c in matches if c is best or "." in c.name and c.name == best.name
        ]

    def read(self, preferred_paths: Iterable[str] = ()) -> tuple[str, str]:
        """Return the article's path and text, using the first preferred path that has text.

        Falls back to the top-scoring path, unless a preferred path matches an empty article
        element, in which case the page is treated as having no article.
        """
        matches = [
            containers for containers in map(self.at, preferred_paths) if containers
        ]
        candidates = [
            group for group in matches if any(container.score for container in group)
        ]
        candidates += [group for group in matches if group[0].in_article]
        candidates = candidates or [
            self.at(container.path) for container in self.best(1)
        ]
        if not candidates:
            return "", ""
        blocks = (
            b for c in candidates[0] for b in self.blocks[c.first_block : c.last_block]
        )
        return candidates[0][0].path, "\n".join(blocks)

    def _add_text(self, text: str) -> None:
        if text and not self._hidden:
            self._pending.append(text := unescape(text))
            self._linked += len(text.strip()) if self._depths["a"] else 0

    def _add_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag in BREAK_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
        if (
            closing
            or tag == "a"
            or tag in ("li", "td")
            and self._open
            and self._open[-1][0] == tag
        ):
            self._close(tag)
        if not (
            closing
            or tag in VOID_TAGS
            or attributes.endswith("/")
            and "href" not in attributes
        ):
            self._open_element(
                tag, _parse_element(tag, attributes, self._current.in_article)
            )

    def _open_element(self, tag: str, element: Element) -> None:
        if self._hidden and (tag == "main" or tag == "h1" and self._depths["article"]):
            self._reveal_wrappers()
        self._depths[tag] += 1
        self._hidden += element.is_furniture
        is_container = tag in CONTAINER_TAGS and not self._hidden
        self._open.append((tag, element.is_furniture, is_container))
        self._current.links += tag == "a" and not self._hidden
        if is_container:
            child = Container(element.name, self._current, len(self.blocks))
            child.in_article = element.is_article or self._current.in_article
            child.bonus = ARTICLE_BONUS if element.is_article else 1
            self.containers.append(child)
            self._current = child

    def _reveal_wrappers(self) -> None:
        """Clear the boilerplate flag on the main content's ancestors, even a form or "sidebar"."""
        if not any(self._depths[tag] for tag in BOILERPLATE_TAGS - {"form", "header"}):
            self._open = [
                (tag, False, is_container) for tag, _, is_container in self._open
            ]
            self._hidden = 0

    def _end_block(self) -> None:
        words = "".join(self._pending).split()
        container = self._current
        if words:
            self.blocks.append(text := " ".join(words))
            # Standalone separators, such as pipes between menu links, don't count as text.
            num_chars = len(text) - (
                3 * sum(word in "|·•/-»" for word in words) if self._linked else 0
            )
            container.chars += num_chars
            container.linked_chars += self._linked
            container.weight += max(num_chars - self._linked, 0)
            if self._depths["h1"] and len(words) >= HEADLINE_WORDS and container.parent:
                container.bonus = max(container.bonus, HEADLINE_BONUS)
        self._pending, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._close_innermost()

    def _close_innermost(self) -> None:
        tag, is_boilerplate, is_container = self._open.pop()
        self._depths[tag] -= 1
        self._hidden -= is_boilerplate
        if not is_container:
            return
        child = self._current
        parent = self._current.parent
        self._current, child.last_block = parent, len(self.blocks)
        if child.links >= MENU_LINKS and child.linked_chars >= MENU_SHARE * child.chars:
            del self.blocks[child.first_block :]
            while self.containers.pop() is not child:
                continue
            return
        # Article sections, lists and tables propagate their weight to the parent without decay.
        skip_decay = parent.in_article or tag not in (
            "article",
            "div",
            "main",
            "section",
            "td",
        )
        parent.weight += child.weight * (1 if skip_decay else SCORE_DECAY)
        parent.chars += child.chars
        parent.linked_chars += child.linked_chars
        parent.links += child.links


def _parse_element(tag: str, attributes: str, in_article: bool) -> Element:
    attrs = {
        name: "".join(value) for name, *value in ATTRIBUTE.findall(attributes.lower())
    }
    classes = sorted(attrs.get("class", "").split())
    element_id = attrs.get("id", "")
    semantic_classes = [
        name for name in classes if not name.startswith(MODIFIER_PREFIXES)
    ]
    keywords = {
        tag,
        *re.findall(
            "[a-z]+", " ".join([*semantic_classes, element_id, attrs.get("role", "")])
        ),
    }
    boilerplate_markers = (keywords & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS) - (
        {"header"} if in_article else set()
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return Element(
        name=".".join([f"{tag}#{element_id}" if element_id else tag, *classes]),
        is_furniture=tag not in ("html", "body", "main")
        and (bool(boilerplate_markers) or is_hidden),
        is_article=bool(keywords & ARTICLE_WORDS),
    )
