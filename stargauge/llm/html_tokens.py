"""HTML tokenizer that runs in linear time, even on malformed input.

Python's built-in parser rescans the rest of the page at every unterminated tag, so a single malformed page can stall
a task for minutes. Here, as in a browser, an unterminated tag or comment consumes the rest of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

START, END, DATA = range(3)

# Once started, each alternative matches without backtracking, so no character is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?: [^>=/]++ | /(?!>) | =\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+) (?P<close>/?>)?
      | !--(?: -?> | .*?(?:--!?>|\Z) )
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# End-tag patterns for raw text elements other than scripts. Their content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("style", "textarea", "title")
}
# Skip fallback content, and code after an apparently self-closing tag, if the next tag of that name is an end tag.
_SAME_TAG_PATTERNS = {
    tag: re.compile(rf"<(?P<slash>/?){tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("iframe", "noembed", "noframes", "noscript", "script", "style")
}
_SCRIPT_MARKER_PATTERN = re.compile(
    r"<!(?=--)|-->|</?script[\s/>]", re.IGNORECASE | re.ASCII
)
# Eight digits already exceed the maximum code point, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str] | None]]:
    """Yield ``(START, tag, attributes)``, ``(END, tag, None)`` and ``(DATA, text, None)`` tokens in document order.

    Names are lowercased and character references in text are decoded. Comments, declarations, scripts, styles and
    a leading byte order mark produce no text. A self-closing tag yields both a start and an end token.
    """
    pos = int(html.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield DATA, _decode_entities(html[pos : match.start()]), None
        pos, (slash, tag, attributes, close) = match.end(), match.groups()
        if not close:
            continue
        tag = tag.lower()
        if slash:
            yield END, tag, None
            continue
        yield START, tag, _parse_attributes(attributes) if attributes else {}
        if close == ">" and tag == "script":
            pos = _find_script_end(html, pos)
        elif close == ">" and tag in _RAW_TEXT_END_PATTERNS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end.start() if end else len(html)
        elif (
            tag in _SAME_TAG_PATTERNS
            and (end := _SAME_TAG_PATTERNS[tag].search(html, pos))
            and end["slash"]
        ):
            pos = end.start()
        elif close == "/>":
            yield END, tag, None
    if pos < len(html):
        yield DATA, _decode_entities(html[pos:]), None


def _find_script_end(html: str, start: int) -> int:
    """Return the offset of a script's end tag, skipping the end tags of scripts nested inside comment markers."""
    in_comment = in_nested_script = False
    for marker in _SCRIPT_MARKER_PATTERN.finditer(html, start):
        if marker[0] == "<!":
            in_comment = True
        elif marker[0] == "-->":
            in_comment = in_nested_script = False
        elif not marker[0].startswith("</"):
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return marker.start()
    return len(html)


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first occurrence of each name."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
