"""Parse an HTML page into scored containers for main content extraction."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from html import unescape

# Matches comments, raw text elements, tags and declarations. Unclosed constructs extend to the end
# of the page and there is no backtracking, so matching takes linear time even on malformed HTML.
_MARKUP = re.compile(
    r"""<!--.*?(?:(?<=--)>|\Z)
    |<(script|style|title|textarea|noscript|iframe)(?:\s[^>]*+)?(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")

# HTML tag groups: void elements, candidate article containers, and other block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    "address aside blockquote caption dd details dialog dt fieldset figcaption figure footer header"
    " hgroup hr li menu nav p pre summary tbody tfoot th thead tr".split()
).union(_CONTAINER_TAGS, _LIST_TAGS, _HEADING_TAGS)

# Open blocks that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply share sharing sidebar signup social sponsor sponsored subscribe topbar"
    " widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Classes and ids that are auto-generated, or that describe state or topic rather than layout.
_VOLATILE_NAME = re.compile(
    r"(?:author|category|has|is|no|tag|with)[-_]|.*?\d[a-f]+\d", re.I
)
_NUMBER = re.compile(r"\d+")

# Weights for propagating child container scores to the parent. The higher one applies to the
# top-scoring group with the same path segment (e.g. article sections), the lower to the rest.
_FROM_ALIKE, _FROM_OTHERS = 0.6, 0.3

# A list or container with multiple links is a menu if its link density reaches this threshold.
_MENU_LINK_DENSITY = 0.8

# Longer path prefixes are replaced by their hash to avoid quadratic memory use on deep nesting.
_MAX_PATH_LENGTH = 300


class _Element:
    """An HTML element with aggregate statistics for its subtree. Class attributes are defaults."""

    path = ""
    # Non-link character count, including boilerplate. The other totals exclude boilerplate.
    prose = 0
    chars = 0
    link_chars = 0
    links = 0
    score = 0.0
    merit = 0.0

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag = self.step = tag
        self.parent = parent
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.inner_scores: dict[str, float] = {}
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.is_suspect = tag == "form"
        self.is_header = tag == "header"
        self.is_article = tag == "article"
        self.in_article = tag in ("article", "main") or (
            parent is not None and parent.in_article
        )
        self.holds_main = tag == "main"
        self.holds_headline = self.has_own_headline = tag == "h1"
        if attributes:
            self._read(attributes)
        self.in_link = parent is not None and (parent.in_link or self.links > 0)

    def _read(self, attributes: str) -> None:
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if self.tag == "a" and "href" in values:
            self.links = 1
        if self.tag == "body" or values.keys() == {"href"}:
            return
        role = values.get("role", "").lower()
        is_hidden = "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
        self.is_furniture |= is_hidden or role in _BOILERPLATE_ROLES
        self.holds_main |= role == "main"
        self.is_article |= role == "article" or values.get("itemprop") == "articleBody"
        classes, ids = (
            [
                name
                for name in values.get(attr, "").split()
                if not _VOLATILE_NAME.match(name)
            ]
            for attr in ("class", "id")
        )
        self.step = ".".join([self.tag, *sorted(classes or ids)])
        if self.block.tag != "pre":
            words = {
                word.lower() for word in _NAME_WORD.findall(" ".join(classes + ids))
            }
            self.is_suspect |= not words.isdisjoint(_BOILERPLATE_WORDS)
            self.in_article |= not words.isdisjoint(_ARTICLE_WORDS)
            self.is_header |= "header" in words and self.tag not in _HEADING_TAGS

    def settle(self, total_prose_chars: int) -> None:
        """Classify the element as boilerplate or content and propagate its totals to the parent.

        Children must be processed first. A form or an element with a boilerplate keyword is kept
        if it wraps the article. An article's header keeps its headings.
        """
        self.holds_main |= self.is_article and self.holds_headline
        is_large = 2 * self.prose > total_prose_chars and self.tag != "header"
        if self.holds_main or (self.holds_headline and is_large):
            self.is_header = False
        elif (
            self.is_suspect
            or self._is_menu()
            or (self.is_header and not self.in_article)
        ):
            self.is_furniture = True
        parent = self.parent
        parent.prose += self.prose
        if self.is_furniture:
            return
        self.rate()
        parent.chars += self.chars
        parent.link_chars += self.link_chars
        parent.links += self.links
        parent.holds_main |= self.holds_main
        parent.holds_headline |= self.holds_headline
        if self.tag in _CONTAINER_TAGS and not self.is_header:
            parent.inner_scores[self.step] = (
                parent.inner_scores.get(self.step, 0) + self.score
            )
        else:
            parent.score += self.score
            parent.has_own_headline |= self.has_own_headline

    def _is_menu(self) -> bool:
        mostly_links = (
            self.links > 1 and self.link_chars >= _MENU_LINK_DENSITY * self.chars
        )
        return mostly_links and (self.tag in _LIST_TAGS or self.tag in _CONTAINER_TAGS)

    def rate(self) -> None:
        """Add the weighted child scores and compute `merit`, the main content candidate score.

        Articles score double, as do elements with their own headline and one dominant text body.
        """
        other_score = 0.0
        if self.inner_scores:
            top_score = max(self.inner_scores.values())
            other_score = sum(self.inner_scores.values()) - top_score
            self.score += _FROM_ALIKE * top_score + _FROM_OTHERS * other_score
        self.merit = self.score
        if self.is_article:
            self.merit = 2.0 * (self.chars - self.link_chars)
        elif self.has_own_headline:
            self.merit = max(self.score, 2 * (self.score - 2 * other_score))


class Page:
    """A parsed page with containers indexed by path, such as `/body/div.content/article.post-#`.

    Containers are scored by their non-link text, discounted for each level of container nesting.
    Boilerplate (menus, footers, sidebars, notices, adverts, forms, comments) is excluded from both
    scores and extracted text. `scores` maps each path to its best score. `best_path` is the
    highest-scoring path, with ties going to the last one, or None if the page has no prose.
    """

    def __init__(self, html: str):
        self._elements = [_Element("", "", None)]
        # (element, text) runs in document order; None marks a block boundary.
        self._runs: list[tuple[_Element, str] | None] = []
        self._parse(html)
        total_prose_chars = sum(element.prose for element in self._elements)
        for element in reversed(self._elements[1:]):
            element.settle(total_prose_chars)
        self._elements[0].rate()
        self._containers = self._by_path()
        self.scores = {
            path: max(element.merit for element in elements)
            for path, elements in self._containers.items()
        }
        best = max(reversed(self.scores), key=self.scores.get)
        self.best_path = best if self.scores[best] > 0 else None

    def text(self, path: str) -> str:
        """Extract the text at `path`, with one line per block and blank lines between blocks."""
        containers = self._containers[path]
        if containers[0].step in ("div", "td"):
            # Containers with no class or id may be unrelated despite sharing a path.
            containers = [max(containers, key=lambda element: element.merit)]
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        blocks = [[]]
        for run in self._runs:
            if run is None:
                blocks.append([])
            elif run[0] in included and (
                not run[0].is_header or run[0].block.tag in _HEADING_TAGS
            ):
                blocks[-1].append(run[1])
        return "\n\n".join(
            filter(None, (" ".join("".join(runs).split()) for runs in blocks))
        )

    def _parse(self, html: str) -> None:
        """Build the tree, closing elements as a browser would and ignoring unmatched end tags."""
        current, position, after_break = self._elements[0], 0, False
        open_by_tag: dict[str, list[_Element]] = defaultdict(list)

        def close_tag(tag: str) -> None:
            nonlocal current
            while True:
                closed, current = current, current.parent
                open_by_tag[closed.tag].pop()
                if closed.block is closed:
                    self._runs.append(None)
                if closed.tag == tag:
                    return

        for match in _MARKUP.finditer(html):
            if text := html[position : match.start()]:
                self._add_text(current, text)
                after_break = after_break and text.isspace()
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head"):
                continue
            if tag == "br":
                self._runs.append(None if after_break else (current, " "))
                after_break = True
            elif is_end_tag:
                # An inline element's end tag cannot close a block.
                open_elements = open_by_tag[tag]
                if open_elements and (
                    tag in _BLOCK_TAGS or open_elements[-1].block is current.block
                ):
                    close_tag(tag)
            else:
                if tag in _BLOCK_TAGS:
                    while (
                        current.block.tag == "p"
                        or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
                    ):
                        close_tag(current.block.tag)
                    self._runs.append(None)
                if tag not in _VOID_TAGS and not _is_self_closing(attributes):
                    current = _Element(tag, attributes, current)
                    open_by_tag[tag].append(current)
                    self._elements.append(current)
        self._add_text(current, html[position:])

    def _add_text(self, element: _Element, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_NUMBER.sub("\ufffd", text))
        self._runs.append((element, text))
        size = len(text.strip())
        element.chars += size
        if element.in_link:
            element.link_chars += size
        else:
            element.prose += size
            element.score += size

    def _by_path(self) -> dict[str, list[_Element]]:
        """Group non-boilerplate containers by path, keeping numbers only to distinguish siblings."""
        root, *descendants = self._elements
        masked_steps = {
            e: _NUMBER.sub("#", e.step) for e in descendants if e.tag in _CONTAINER_TAGS
        }
        variants = {
            (element.parent, step, element.step)
            for element, step in masked_steps.items()
        }
        variant_counts = Counter(variant[:2] for variant in variants)
        containers = {"": [root]}
        for element in descendants:
            parent = element.parent
            element.is_furniture |= parent.is_furniture
            element.is_header |= parent.is_header
            element.path = parent.path
            if element in masked_steps and not element.is_furniture:
                if len(element.path) > _MAX_PATH_LENGTH:
                    element.path = hashlib.sha1(element.path.encode()).hexdigest()
                is_ambiguous = variant_counts[parent, masked_steps[element]] > 1
                element.path += "/" + (
                    element.step if is_ambiguous else masked_steps[element]
                )
                containers.setdefault(element.path, []).append(element)
        return containers


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in `/>`, ignoring the trailing slash of an unquoted URL."""
    return attributes.endswith("/") and attributes[-2:-1] in ("", " ", '"', "'")
