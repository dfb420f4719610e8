"""Parse web pages into element trees whose leaves are runs of visible text."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from stargauge.llm.html_tokens import END, START, tokenize_html

# Node kinds. An inline element becomes a node only if it is named, in which case it splits its text block into runs.
TEXT, PARAGRAPH, HEADING, LIST, CONTAINER, INLINE = KINDS = range(6)

_HEADINGS = "h1 h2 h3 h4 h5 h6".split()
# The HTML elements that start a new block of text. All others are inline.
_KIND_BY_TAG = {
    **dict.fromkeys("p pre blockquote figcaption caption".split(), PARAGRAPH),
    **dict.fromkeys(_HEADINGS, HEADING),
    **dict.fromkeys("ul ol li dl dt dd menu".split(), LIST),
    **dict.fromkeys(
        "address article aside center details dialog div fieldset figure footer form header hgroup legend main nav"
        " section summary table tbody td tfoot th thead tr".split(),
        CONTAINER,
    ),
}
# Elements that have no end tag, and elements whose content is not visible page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noembed noframes noscript object script select style"
    " svg template textarea title video".split()
)
# Each rule lists the open tags that a start tag implicitly closes, and the scope boundaries that stop the search.
_IMPLIED_ENDS_BEFORE_BLOCK = [
    ({"svg"}, {"desc", "foreignobject"}),
    ({"p"}, _INVISIBLE_TAGS),
]
_IMPLIED_ENDS = {
    **{tag: ({tag}, set()) for tag in ("a", "button", "select")},
    **dict.fromkeys(
        ["thead", "tbody", "tfoot"], ({"caption", "thead", "tbody", "tfoot"}, {"table"})
    ),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Additional attributes that describe a container's purpose.
_NAMING_ATTRIBUTES = ("aria-label", "data-component", "data-testid", "itemprop")

_DISPLAY_STYLE_PATTERN = re.compile(r"(?<![\w-])(display|visibility)\s*+:\s*+([\w-]+)")
_NODES_PER_BATCH = 1 << 16


class Element(NamedTuple):
    """The tag and identifying attributes of an HTML element.

    ``role`` is the ARIA role, falling back to ``itemprop``. ``aliases`` holds the values of a container's other naming
    attributes.
    """

    tag: str = ""
    role: str = ""
    classes: str = ""
    id: str = ""
    aliases: tuple[str, ...] = ()


class _Node(NamedTuple):
    parent: int
    depth: int
    end: int
    kind: int
    element: int
    block: int
    chars: int
    link_chars: int


class Forest:
    """DOM trees of arbitrary depth for a batch of pages, stored as flat per-node arrays.

    Nodes are in document order, so a node's descendants lie after it and before its ``end``. ``element`` is an index
    into ``elements``. ``runs`` holds the text node indices, aligned with ``texts``. Runs with the same ``block`` form
    one line.
    """

    def __init__(self, pages: Iterable[str | None]):
        builder = _TreeBuilder()
        for html in pages:
            builder.add_page(html or "")
        nodes = _Node(
            *np.frombuffer(builder.nodes, np.int32).reshape(-1, len(_Node._fields)).T
        )
        (
            self.parent,
            self.depth,
            self.end,
            self.kind,
            self.element,
            self.block,
            self.chars,
            self.link_chars,
        ) = nodes
        self.elements = list(builder.elements)
        self.texts = builder.texts
        self.roots, self.runs = np.flatnonzero(self.parent < 0), np.flatnonzero(
            self.kind == TEXT
        )
        self.page = np.cumsum(self.parent < 0, dtype=np.int32) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Non-root nodes in top-down order, grouped into batches of equal depth and bounded size."""
        splits = np.union1d(
            np.cumsum(np.bincount(self.depth)),
            np.arange(0, len(self.depth), _NODES_PER_BATCH),
        )
        return np.split(
            np.argsort(self.depth, kind="stable"), splits[splits >= len(self.roots)]
        )[1:-1]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.cumsum(values)
        return prefix_sums[self.end - 1] - prefix_sums + values

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        deltas = np.append(values, values.dtype.type(0))
        nodes = np.flatnonzero(values)
        np.subtract.at(deltas, self.end[nodes], values[nodes])
        return np.cumsum(deltas[:-1], dtype=values.dtype)

    def is_within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` selects each node or any of its ancestors."""
        return self.sum_above(mask.astype(np.int32)) > 0

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` selects each node or any of its descendants."""
        return self.sum_below(mask) > 0

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.where(
            mask | (self.parent < 0), np.arange(len(mask), dtype=np.int32), self.parent
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def block_sum(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each text run's block, and zero for element nodes."""
        sums = np.zeros(len(values), np.float32)
        blocks = self.block[self.runs]
        sums[self.runs] = np.bincount(blocks, values[self.runs])[blocks]
        return sums

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node of each page, breaking ties by document order."""
        best = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )
        return best[np.searchsorted(best, self.roots)]

    def lines(self, keep_mask: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """Yield ``(page, block, text)`` for each non-empty block, using only the runs selected by ``keep_mask``."""
        keys = zip(memoryview(self.page[self.runs]), memoryview(self.block[self.runs]))
        for key, runs in groupby(
            compress(zip(keys, self.texts), keep_mask[self.runs]), itemgetter(0)
        ):
            if line := " ".join("".join(text for _, text in runs).split()):
                yield *key, line

    def joined(self, keep_mask: np.ndarray) -> list[str]:
        """Return the text selected by ``keep_mask`` for each page, one block per line."""
        texts = [""] * len(self.roots)
        for page, lines in groupby(self.lines(keep_mask), itemgetter(0)):
            texts[page] = "\n".join(line for *_, line in lines)
        return texts


class _OpenTag(NamedTuple):
    """An open tag, with its token number and the innermost node and block-level node enclosing its content."""

    tag: str
    number: int
    node: int
    block_node: int
    depth: int
    is_hidden: bool
    is_link: bool


class _TreeBuilder:
    """Builds DOM nodes from HTML pages. Like a browser, it infers missing end tags and ignores unmatched ones.

    Unlike a browser, it ends an unclosed inline element before its first block. Otherwise one missing end tag could
    turn the rest of an article into a link or an ad. This is only detectable later, so such pages are parsed twice.
    """

    def __init__(self):
        self.nodes = array("i")
        self.texts = []
        self.elements = {Element(): 0}
        self._stack = []
        self._places = defaultdict(list)
        self._n_nodes = 0
        self._parts = []
        self._link_chars = 0
        self._block = 0
        self._has_text = False
        # Token numbers of the tags to close before the next block, the unclosed inline tags, and the last block tag.
        self._ending = set()
        self._left_open = set()
        self._last_block_tag = 0
        self._needs_mending = False

    def add_page(self, html: str) -> None:
        n_nodes = self._n_nodes
        n_texts = len(self.texts)
        block = self._block
        self._read(html, ending=set())
        if self._needs_mending:
            del self.nodes[n_nodes * len(_Node._fields) :], self.texts[n_texts:]
            self._n_nodes, self._block = n_nodes, block
            self._read(html, ending=self._left_open)

    def _read(self, html: str, ending: set[int]) -> None:
        root = self._add(-1, 0, CONTAINER)
        self._stack, self._places = [
            _OpenTag("", 0, root, root, 0, False, False)
        ], defaultdict(list)
        self._ending, self._left_open, self._last_block_tag, self._needs_mending = (
            ending,
            set(),
            0,
            False,
        )
        for token_number, (token_type, value, attributes) in enumerate(
            tokenize_html(html), start=1
        ):
            if token_type == START:
                self._start(value, token_number, attributes)
            elif token_type == END:
                self._end(value)
            elif not self._stack[-1].is_hidden:
                self._parts.append(value)
                self._link_chars += len(value) * self._stack[-1].is_link
        self._close_down_to(1)
        self._end_block()
        self._finish(root)

    def _start(self, tag: str, token_number: int, attributes: dict[str, str]) -> None:
        kind = _KIND_BY_TAG.get(tag, INLINE)
        self._end_implied(tag)
        if kind != INLINE:
            while self._stack[-1].number in self._ending:
                self._close_down_to(len(self._stack) - 1)
            self._last_block_tag = token_number
        if (kind != INLINE or tag in ("br", "hr")) and not self._stack[-1].is_hidden:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        _, _, node, block_node, depth, is_hidden, is_link = self._stack[-1]
        is_hidden = is_hidden or _is_hidden(tag, attributes)
        if not is_hidden and (kind != INLINE or self._is_named(tag, attributes)):
            self._end_run()
            element = self.elements.setdefault(
                _build_element(tag, attributes), len(self.elements)
            )
            node = self._add(node, depth + 1, kind, element)
            depth = depth + 1
            block_node = block_node if kind == INLINE else node
        is_link = is_link or (tag == "a" and "href" in attributes)
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(tag, token_number, node, block_node, depth, is_hidden, is_link)
        )

    def _is_named(self, tag: str, attributes: dict[str, str]) -> bool:
        """Check for a class, id, role or custom tag, ignoring ``html``, ``body`` and elements inside code."""
        has_name = (
            "class" in attributes
            or "id" in attributes
            or "role" in attributes
            or "-" in tag
        )
        return (
            has_name
            and tag not in ("html", "body")
            and not (self._innermost("pre") or self._innermost("code"))
        )

    def _end(self, tag: str) -> None:
        stack_index = (
            max(map(self._innermost, _HEADINGS))
            if tag in _HEADINGS
            else self._innermost(tag)
        )
        if not stack_index and tag in ("br", "p") and not self._stack[-1].is_hidden:
            self._end_block()
        if stack_index:
            self._ending.add(self._stack[stack_index].number)
            self._close(stack_index)

    def _close(self, stack_index: int) -> None:
        # An inline element cannot close a block that was opened inside it.
        if (
            self._stack[stack_index].tag in _KIND_BY_TAG
            or self._stack[stack_index].block_node == self._stack[-1].block_node
        ):
            self._close_down_to(stack_index)

    def _close_down_to(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            top = self._stack[-1]
            if top.node != self._stack[-2].node:
                self._end_run()
                if top.node == top.block_node:
                    self._end_block()
                self._finish(top.node)
            if top.number in self._ending:
                self._ending.remove(top.number)
            elif _can_end_early(top, self._stack[-2]):
                self._left_open.add(top.number)
                self._needs_mending |= top.number < self._last_block_tag
            self._places[self._stack.pop().tag].pop()

    def _innermost(self, tag: str) -> int:
        """Return the stack index of the innermost open ``tag``, or zero if there is none."""
        stack_indices = self._places[tag]
        return stack_indices[-1] if stack_indices else 0

    def _end_implied(self, tag: str) -> None:
        block_rules = _IMPLIED_ENDS_BEFORE_BLOCK if tag in _KIND_BY_TAG else []
        for tags_to_close, boundary_tags in filter(
            None, [*block_rules, _IMPLIED_ENDS.get(tag)]
        ):
            stack_index = max(map(self._innermost, tags_to_close))
            if stack_index and stack_index > max(
                map(self._innermost, boundary_tags), default=0
            ):
                self._close(stack_index)

    def _end_run(self) -> None:
        if self._parts:
            text, top = "".join(self._parts), self._stack[-1]
            chars = len(" ".join(text.split()))
            # Whitespace-only text matters only between the runs of a block.
            if chars or self._has_text:
                self._add(
                    top.node,
                    top.depth + 1,
                    TEXT,
                    0,
                    chars,
                    min(self._link_chars, chars),
                )
                self.texts.append(text)
                self._has_text = True
            self._parts, self._link_chars = [], 0

    def _end_block(self) -> None:
        self._end_run()
        self._block, self._has_text = self._block + self._has_text, False

    def _add(
        self,
        parent: int,
        depth: int,
        kind: int,
        element: int = 0,
        chars: int = 0,
        link_chars: int = 0,
    ) -> int:
        self._n_nodes += 1
        self.nodes.extend(
            (
                parent,
                depth,
                self._n_nodes,
                kind,
                element,
                self._block,
                chars,
                link_chars,
            )
        )
        return self._n_nodes - 1

    def _finish(self, node: int) -> None:
        self.nodes[node * len(_Node._fields) + _Node._fields.index("end")] = (
            self._n_nodes
        )


def _can_end_early(element: _OpenTag, parent: _OpenTag) -> bool:
    """Check that an element is inline and that closing it exposes no hidden text. Browsers do show button text."""
    is_inline = element.tag not in _KIND_BY_TAG and element.tag not in (
        "html",
        "head",
        "body",
    )
    return is_inline and (
        element.is_hidden == parent.is_hidden or element.tag == "button"
    )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element's text is never visible to the reader.

    Hidden pages and collapsed sections count as visible, since they appear once scripts run or the section is expanded.
    """
    if tag in ("html", "body"):
        return False
    if tag in _INVISIBLE_TAGS or (
        "hidden" in attributes and attributes["hidden"].lower() != "until-found"
    ):
        return True
    style = (
        dict(_DISPLAY_STYLE_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    return style.get("display") == "none" or style.get("visibility") == "hidden"


def _build_element(tag: str, attributes: dict[str, str]) -> Element:
    role = attributes.get("role") or attributes.get("itemprop", "")
    aliases = (
        filter(None, map(attributes.get, _NAMING_ATTRIBUTES))
        if _KIND_BY_TAG.get(tag) == CONTAINER
        else ()
    )
    return Element(
        tag,
        role.lower(),
        attributes.get("class", ""),
        attributes.get("id", ""),
        tuple(aliases),
    )
