"""Text blocks of web pages and the tree of containers that holds them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that hold blocks and make up a page's layout.
CONTAINERS = frozenset(
    "address article aside center dialog div dl fieldset figure footer form header hgroup main menu nav ol search section table ul".split()
)
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "blockquote body caption dd details dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li option p pre summary tbody td tfoot th thead"
    " title tr".split()
)
#: Elements whose text is never shown as text of the page.
UNREAD = frozenset(
    "audio button canvas datalist iframe math noembed noframes noscript object script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Roles of containers. Comments stay comments whatever is inside them.
MAIN, HEADER, EXTRA, COMMENTS = "main", "header", "extra", "comments"
_TAG_ROLES = {"article": MAIN, "main": MAIN, "header": HEADER} | dict.fromkeys(
    "aside dialog fieldset footer form menu nav search".split(), EXTRA
)
#: Words in class, id and role attributes that tell what a container is for.
_WORD_ROLES = (
    dict.fromkeys("comment comments commentlist disqus discussion replies reply respond".split(), COMMENTS)
    | dict.fromkeys(
        "ad ads adsbygoogle advert advertisement adverts aside breadcrumb breadcrumbs complementary consent contentinfo cookie cookies"
        " copyright footer gdpr login menu menubar modal nav navbar navigation newsletter notice notices notification overlay pager"
        " pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor sponsored subscribe"
        " subscription toolbar widget widgets".split(),
        EXTRA,
    )
    | dict.fromkeys("banner header masthead".split(), HEADER)
)
_HIDDEN = re.compile(r"display\s*:\s*none")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names such as has-sidebar are about something else on the page.
_ABOUT = re.compile(r"\b(has|with|no|without)[-_]\S+")

#: Of neighbours with equal trees, such as the items of a list, so many have their own place in a layout.
OWN_PLACES = 5
#: Containers nested deeper are taken as part of the one at this depth.
MAX_DEPTH = 40


def _role(tag: str, names: str, attributes: dict[str, str | None]) -> str:
    if "hidden" in attributes or _HIDDEN.search(attributes.get("style") or ""):
        return EXTRA
    own = _TAG_ROLES.get(tag, "")
    if own == EXTRA:
        return own
    named = {_WORD_ROLES.get(word.lower(), "") for word in _NAME.findall(_ABOUT.sub("", names))}
    if COMMENTS in named:
        return COMMENTS
    if own:
        return own
    return next((role for role in (EXTRA, HEADER) if role in named), "")


@dataclass
class Page:
    """``texts`` in page order, for each its container and how many of its characters are in links."""

    layout: str = ""
    title: str = ""
    containers: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


class _Reader(HTMLParser):
    """Collects blocks; a container is ``(label, parent)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.labels, self.parents = ["page"], [-1]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.unread: list[str] = []
        self.links = 0
        self.held: list[str] = []
        self.held_linked = 0
        self.title: list[str] = []
        self.page = Page()

    def _end_block(self) -> None:
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                self.page.containers.append(self.open[-1][1])
                self.page.texts.append(text)
                self.page.linked.append(min(self.held_linked, len(text)))
            self.held, self.held_linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.append(tag)
            return
        if tag in UNREAD:
            self.unread.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.held.append(" ")
        if tag not in BLOCKS:
            return
        self._end_block()
        self.links = 0
        if tag in CONTAINERS:
            found = dict(attrs)
            names = " ".join(found.get(name) or "" for name in ("class", "id", "role"))
            if len(self.open) < MAX_DEPTH:
                first = re.sub(r"[^a-z]+", "", names.split()[0].lower())[:30] if names.split() else ""
                self.labels.append(f"{tag}.{first}.{_role(tag, names, found)}")
                self.parents.append(self.open[-1][1])
                self.open.append((tag, len(self.labels) - 1))
            else:
                self.open.append((tag, self.open[-1][1]))

    def handle_endtag(self, tag: str) -> None:
        if self.unread and self.unread[0] in ("button", "select") and any(tag == name for name, _ in self.open):
            self.unread = []  # it was never closed, but what holds it is
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.pop()
            return
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._end_block()
            if tag in CONTAINERS:
                at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag), 0)
                if at:
                    del self.open[at:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash ends void elements only; others stay open, as in browsers.
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.unread:
            if self.unread == ["title"]:
                self.title.append(data)
            return
        self.held.append(data)
        if self.links:
            self.held_linked += len(data.strip())


def read_page(html: str) -> Page:
    """The text blocks of ``html`` and its layout.

    White space within a block is one space; character references are
    decoded. Scripts, styles, form controls and the like have no text. The
    layout is the tree of containers with text in them, written as
    ``label(child child)``; of a long run of equal neighbours only the first few
    are written, and the rest share the last one's place.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    page = reader.page
    page.title = " ".join("".join(reader.title).split())
    page.layout, places = _layout(reader.labels, reader.parents, set(page.containers))
    page.containers = [places[k] for k in page.containers]
    return page


def _layout(labels: list[str], parents: list[int], filled: set[int]) -> tuple[str, dict[int, int]]:
    """The layout and the number there of each container, in the order of the written tree."""
    used = filled | {0}
    for k in range(len(labels) - 1, 0, -1):  # parents come before their children
        if k in used:
            used.add(parents[k])
    children: dict[int, list[int]] = {k: [] for k in used}
    for k in sorted(used - {0}):
        children[parents[k]].append(k)
    shapes: dict[int, str] = {}
    sizes: dict[int, int] = {}
    shared: dict[int, int] = {}  # containers that have the place of an earlier neighbour
    for k in sorted(used, reverse=True):
        own: list[int] = []
        for child in children[k]:
            if len(own) >= OWN_PLACES and {shapes[c] for c in own[-OWN_PLACES:]} == {shapes[child]}:
                shared[child] = own[-1]
            else:
                own.append(child)
        shapes[k] = labels[k] + (f"({' '.join(shapes[c] for c in own)})" if own else "")
        sizes[k] = 1 + sum(sizes[c] for c in own)
    places, todo = {0: 0}, [0]
    while todo:
        k = todo.pop()
        after = places[k] + 1
        for child in children[k]:
            if child in shared:
                places[child] = places[shared[child]]
            else:
                places[child] = after
                after += sizes[child]
            todo.append(child)
    return shapes[0], places
