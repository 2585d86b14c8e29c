"""A lenient HTML parser for Arrow batches of pages, and the only step from pages to records that runs in Python.

Matching start and end tags in malformed HTML requires a stack, which built-in expressions lack. Instead of a DOM tree,
the parser builds flat arrays with one entry per tag. Python loops handle only distinct or irregular tags. Parsing rules:

* Tag and attribute names are case-insensitive; class names are case-sensitive.
* Comments, scripts and styles yield no text or child elements. ``<!-->`` is a complete comment.
* An end tag closes the nearest open element with that name and its descendants; unmatched end tags are ignored.
* Void and self-closing elements, including scripts, close immediately. Unclosed elements close at the end of the page.
* Entities are decoded in both text and attribute values.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from html.entities import html5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgebook.config import Selector

# HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    b"area base br col embed hr img input link meta param source track wbr".split()
)

_TOKEN_PATTERN = re.compile(
    rb"""<(?: (?P<slash>/?) (?P<name>(?<!/)(?P<raw>script|style)(?=[\s/>]) | [a-z][^\s/>]*+)
              (?P<attributes>
                  (?: [^>=]*+ =\s*+ (?:"[^"]*+"? | '[^']*+'? | [^\s>]*+) )*+  # quoted values may hold brackets
                  (?P<tail>[^>]*+))                                           # ends in a slash if self-closed
              (?P<whole>>)?                                                   # missing if the page is cut off
              (?(raw) (?: (?<=/>) | [^<]*+ (?:<(?!/(?P=raw)[\s/>])[^<]*+)*+)) # the content of a script or style
            | !--(?: -?> | .*?(?:-->|\Z) )                                    # a comment
            | [!?/][^>]*+>? )                                                 # a doctype or other non-element
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    rb"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_ENTITY_PATTERN = re.compile(r"&(?:#(?P<decimal>[0-9]++)|#?\w++);?", re.ASCII)
_PAGE_END = np.iinfo(np.int32).min


def _decode_text_entity(entity: re.Match) -> str:
    if entity["decimal"]:
        # Python rejects integer strings with thousands of digits; a valid code point has at most seven.
        digits = entity["decimal"].lstrip("0")
        return (
            unescape(f"&#0{digits};")
            if len(digits) <= 7
            else "\N{REPLACEMENT CHARACTER}"
        )
    return html5.get(entity[0][1:]) or unescape(entity[0])


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an attribute entity as browsers do, preserving query parameters such as ``&region=`` or ``&copy=``."""
    is_query_param = not entity[0].endswith(";") and entity.string.startswith(
        "=", entity.end()
    )
    is_entity = entity[0][1] == "#" or (entity[0][1:] in html5 and not is_query_param)
    return _decode_text_entity(entity) if is_entity else entity[0]


def _decode_entities(
    source: bytes, read_entity: Callable[[re.Match], str] = _decode_text_entity
) -> bytes:
    return (
        _ENTITY_PATTERN.sub(read_entity, source.decode(errors="replace")).encode()
        if ord("&") in source
        else source
    )


def _get_attribute(attributes: bytes, name: bytes) -> bytes | None:
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        attributes
    ):
        if key.lower() == name:
            return _decode_entities(
                double_quoted or single_quoted or unquoted, _decode_attribute_entity
            )
    return None


def _to_string_array(values: Iterable[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def _slice_buffer(data: pa.Buffer, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return zero-copy slices of the buffer: slice ``2i`` is range ``i``, and slice ``2i + 1`` is the gap after it."""
    offsets = np.column_stack([starts, stops]).ravel()
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _pair_tags(events: np.ndarray) -> np.ndarray:
    """Return each token's closing token index. Event ``n`` opens a tag with name ID ``n``, ``-n`` closes it, 0 is a no-op."""
    ends = np.arange(len(events))
    unpaired = np.flatnonzero(events)
    # Fast path: adjacent matching start and end tags always form a pair. Repeatedly removing them resolves most tags.
    while True:
        remaining_events = events[unpaired]
        pairs = np.flatnonzero(
            (remaining_events[:-1] > 0)
            & (remaining_events[:-1] == -remaining_events[1:])
        )
        if 50 * len(pairs) <= len(unpaired):
            break
        ends[unpaired[pairs]] = unpaired[pairs + 1]
        unpaired = np.delete(unpaired, np.concatenate([pairs, pairs + 1]))

    stack, open_counts = [], defaultdict(int)
    for token, event in zip(unpaired.tolist(), remaining_events.tolist()):
        if event > 0:
            stack.append((token, event))
            open_counts[event] += 1
        elif event == _PAGE_END or open_counts[-event]:
            closed_name_id = 0
            while stack and closed_name_id != -event:
                element, closed_name_id = stack.pop()
                ends[element] = token
                open_counts[closed_name_id] -= 1
    return ends


def _tokenize(
    data: pa.Buffer, page_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Return the tokens' start offsets, stop offsets and dictionary codes, plus the tag list that the codes index."""
    raw_bytes = np.frombuffer(data, np.uint8, page_ends[-1] + 2)
    brackets = np.flatnonzero((raw_bytes == ord("<")) | (raw_bytes == ord(">")))
    opening_indices = np.flatnonzero(raw_bytes[brackets] == ord("<"))
    starts = brackets[opening_indices]
    next_brackets = brackets[opening_indices + 1]
    stops = next_brackets + (raw_bytes[next_brackets] == ord(">"))

    # Treat each span from "<" to the next angle bracket as a candidate tag, and validate each distinct candidate once.
    candidates = (
        _slice_buffer(data, starts, stops)
        .take(np.arange(0, 2 * len(starts), 2))
        .dictionary_encode()
    )
    tags = list(
        map(_TOKEN_PATTERN.match, candidates.dictionary.to_numpy(zero_copy_only=False))
    )
    codes = candidates.indices.to_numpy().astype(np.int64)
    reparse_indices = np.flatnonzero(
        np.array([not (tag and tag["whole"] and not tag["raw"]) for tag in tags])[codes]
    )

    # Reparse the rest in context: comments, scripts and tags with quoted brackets may span later candidates.
    is_token = np.ones(len(starts), bool)
    limits = page_ends[page_ends.searchsorted(starts[reparse_indices])]
    for token, start, limit in zip(
        reparse_indices.tolist(), starts[reparse_indices].tolist(), limits.tolist()
    ):
        if start == limit or not is_token[token]:
            continue
        if tag := _TOKEN_PATTERN.match(data, start, limit):
            stops[token], codes[token] = tag.end(), len(tags)
            is_token[token + 1 : starts.searchsorted(tag.end())] = False
            tags.append(tag)
        else:
            is_token[token] = False
    return starts[is_token], stops[is_token], codes[is_token], tags


class _TagTable:
    """Parsed tags indexed by dictionary code. Name IDs start at 1 and are negated for end tags; 0 marks a non-tag."""

    def __init__(self, tags: list[re.Match | None]) -> None:
        self.numbers: dict[bytes, int] = {b"": 0}
        self.attributes: dict[int, bytes] = {}
        self.classes: dict[int, set[bytes]] = {}
        name_ids = [0] * len(tags)
        events = [0] * len(tags)
        for code, tag in enumerate(tags):
            if not (tag and tag["whole"]):
                continue
            name = tag["name"].lower()
            name_id = self.numbers.setdefault(name, len(self.numbers))
            if tag["slash"]:
                name_ids[code] = events[code] = -name_id
                continue
            name_ids[code], self.attributes[code] = name_id, tag["attributes"]
            if not (name in VOID_ELEMENTS or tag["tail"].endswith(b"/")):
                events[code] = name_id
            if tag["attributes"].lower().count(b"class"):
                self.classes[code] = set(
                    (_get_attribute(tag["attributes"], b"class") or b"").split()
                )
        self.names = np.array(name_ids)
        self.steps = np.array(events, np.int32)


class Markup:
    """A parsed batch of HTML pages. Null pages are treated as empty.

    Tags and comments are *tokens*, indexed across all pages. An element is identified by the index of its start tag,
    and ``ends`` maps it to its closing token. A *scope* is a pair of arrays holding the first and last tokens of a set
    of elements or, for ``pages``, the boundary tokens of each page.
    """

    def __init__(self, html: pa.Array) -> None:
        # Append a "<>" sentinel to each page as its end-of-page token.
        pages = pc.binary_join_element_wise(
            html.cast(pa.binary()).fill_null(b""), b"<>", b""
        )
        data = pages.buffers()[2]
        page_ends = np.cumsum(pc.binary_length(pages).to_numpy(), dtype=np.int64) - 2
        starts, stops, self._codes, tags = _tokenize(data, page_ends)
        self._tags = _TagTable(tags)
        self._pieces = _slice_buffer(data, starts, stops)
        self._before_text = np.flatnonzero(stops[:-1] < starts[1:])
        last_tokens = starts.searchsorted(page_ends)
        events = self._tags.steps[self._codes]
        events[last_tokens] = _PAGE_END
        self.ends = _pair_tags(events)
        self.pages = np.append(-1, last_tokens[:-1]), last_tokens

    def find(self, selector: Selector) -> np.ndarray:
        """Return all elements matching the selector's tag and classes, in document order."""
        matches = self._tags.names == self._tags.numbers.get(selector.tag.encode())
        if selector.classes:
            target_classes = {name.encode() for name in selector.classes}
            has_class = np.zeros_like(matches)
            has_class[
                [
                    code
                    for code, classes in self._tags.classes.items()
                    if classes & target_classes
                ]
            ] = True
            matches &= has_class
        return np.flatnonzero(matches[self._codes])

    def count(self, selector: Selector) -> pa.Array:
        """Count the matching elements on each page."""
        return pa.array(np.diff(self._page_offsets(self.find(selector))), pa.int64())

    def pick(
        self, selector: Selector, scope: tuple[np.ndarray, np.ndarray]
    ) -> pa.Array:
        """Extract the selector's value from each range in the scope, or null where it is missing."""
        matches = np.append(self.find(selector), len(self.ends))
        candidates = matches.take(
            matches.searchsorted(scope[0], "right") + selector.nth, mode="clip"
        )
        in_scope = candidates < scope[1]
        elements = candidates[in_scope]
        if selector.attribute is None:
            values = self.text_between(elements, self.ends[elements])
        else:
            name = selector.attribute.encode()
            values = _to_string_array(
                _get_attribute(self._tags.attributes[code], name)
                for code in self._codes[elements].tolist()
            )
        return values.take(pa.array(np.cumsum(in_scope) - 1, mask=~in_scope))

    def text_between(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text between each pair of tokens, untrimmed and concatenated without separators.

        The selected text is concatenated once and then sliced, so the cost of nested ranges is bounded by output size.
        """
        starts, stops = self._before_text.searchsorted([starts, stops])
        n_bounds = len(self._before_text) + 1
        is_selected = (
            np.cumsum(
                np.bincount(starts, minlength=n_bounds)
                - np.bincount(stops, minlength=n_bounds)
            )
            > 0
        )
        texts = self._pieces.take(2 * self._before_text[is_selected[:-1]] + 1).cast(
            pa.binary()
        )
        needs_decoding = pc.match_substring(texts, "&")
        decoded = pa.array(
            map(
                _decode_entities,
                texts.filter(needs_decoding).to_numpy(zero_copy_only=False),
            ),
            pa.binary(),
        )
        parts = pc.replace_with_mask(texts, needs_decoding, decoded)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b"")[
            0
        ].as_py()
        offsets = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy()))[
            np.cumsum(is_selected) - is_selected
        ]
        return _to_string_array(
            [
                joined[start:stop]
                for start, stop in zip(
                    offsets[starts].tolist(), offsets[stops].tolist()
                )
            ]
        )

    def names(self, tokens: np.ndarray) -> pa.Array:
        """Return each token's tag name, with a leading slash for end tags, or an empty string for non-tags."""
        labels = [
            *self._tags.numbers,
            *(b"/" + name for name in reversed(self._tags.numbers) if name),
        ]
        return _to_string_array(labels).take(
            self._tags.names[self._codes.take(tokens, mode="wrap")] % len(labels)
        )

    def classes(self) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (element, class) pairs as two parallel arrays, with elements in document order."""
        classes_by_tag = [
            self._tags.classes.get(code) for code in range(len(self._tags.names))
        ]
        classes_by_token = pa.array(classes_by_tag, pa.list_(pa.binary())).take(
            self._codes
        )
        return pc.list_parent_indices(
            classes_by_token
        ).to_numpy(), classes_by_token.flatten().view(pa.string())

    def per_page(self, elements: np.ndarray, columns: dict[str, pa.Array]) -> pa.Array:
        """Group per-element column values into one list of structs per page. ``elements`` must be in document order."""
        rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(self._page_offsets(elements), rows)

    def _page_offsets(self, elements: np.ndarray) -> np.ndarray:
        return np.append(0, elements.searchsorted(self.pages[1])).astype(np.int32)
