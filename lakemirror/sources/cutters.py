"""Record boundary detection for text files. Parsing record contents is left to :mod:`lakemirror.functions`.

A splitter advances from one record boundary to the next, independently of any data before that boundary.
It scans up to ``patience`` bytes for a quote, comment or element to close. Past that limit it is treated as unclosed,
which invalidates only its own record. The ``ordinary`` pattern is a fast path that matches most records in bulk, with
the same results as calling ``cut`` for each one.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile
from operator import attrgetter
from typing import NamedTuple

NO_LIMIT = sys.maxsize

# Upper bound on the length of a delimiter or element name.
_LOOKAHEAD_BYTES = 1024
_BULK_BYTES = 256 << 10

# Byte offsets of (record start, record end, next boundary). The record may be empty.
RecordBounds = tuple[int, int, int]


class ByteBuffer:
    """A buffer over a file starting at offset ``origin``. Bytes are read lazily and discarded once consumed."""

    def __init__(self, chunks: Iterator[bytes], origin: int = 0):
        self._chunks = chunks
        self._origin = origin
        self._data = bytearray()

    def reach(self, position: int) -> int:
        """Fill the buffer up to ``position`` and return that offset, or the EOF offset if it comes first."""
        while (
            self._origin + len(self._data) < position
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._data += chunk
        return min(position, self._origin + len(self._data))

    def has(self, token: bytes, position: int) -> bool:
        self.reach(position + len(token))
        return self._data.startswith(token, position - self._origin)

    def has_before(self, tokens: tuple[bytes, ...], position: int) -> bool:
        return self._data.endswith(tokens, 0, position - self._origin)

    def skip(self, pattern: re.Pattern, position: int, limit: int = NO_LIMIT) -> int:
        """Return the end offset of a greedy match at ``position``. The pattern must allow an empty match."""
        while True:
            end = pattern.match(
                self._data, position - self._origin, limit - self._origin
            ).end()
            if end + _LOOKAHEAD_BYTES < len(self._data) or not self._double(
                position, limit
            ):
                return self._origin + end

    def find(
        self, pattern: re.Pattern, position: int, limit: int
    ) -> tuple[int, bytes] | None:
        """Return the offset and bytes of the next match of a short pattern, or None if there is no match."""
        while True:
            match = pattern.search(
                self._data, position - self._origin, limit - self._origin
            )
            if (match and match.end() < len(self._data)) or not self._double(
                position, limit
            ):
                return match and (self._origin + match.start(), match[0])

    def take(self, start: int, end: int, boundary: int) -> bytearray:
        record = self._data[start - self._origin : end - self._origin]
        del self._data[: boundary - self._origin]
        self._origin = boundary
        return record

    def take_all(
        self, pattern: re.Pattern, limit: int
    ) -> tuple[list[tuple[int, bytearray]], int]:
        """Consume consecutive matches that capture group 1. Return each (offset, capture) and the end offset."""
        origin = self._origin
        stop = self.reach(limit) - self._origin
        matches = list(
            takewhile(attrgetter("lastindex"), pattern.finditer(self._data, 0, stop))
        )
        records = [(origin + match.start(1), match[1]) for match in matches]
        self.take(origin, origin, origin + (matches[-1].end() if matches else 0))
        return records, self._origin

    def _double(self, position: int, limit: int) -> bool:
        buffered_end = self._origin + len(self._data)
        return (
            self.reach(min(2 * buffered_end - position + _LOOKAHEAD_BYTES, limit))
            > buffered_end
        )


def _pattern_excluding(*tokens: bytes | None) -> bytes:
    """Build a pattern that matches one or more bytes at which none of the ``tokens`` starts."""
    tokens = list(filter(None, tokens))
    first_bytes = b"".join(re.escape(token[:1]) for token in tokens)
    return b"[^%s]++|(?!%s)." % (first_bytes, b"|".join(map(re.escape, tokens)))


def _compile_repeated(*patterns: bytes) -> re.Pattern:
    return re.compile(b"(?s:%s)*+" % b"|".join(patterns))


class LineSplitter:
    """Splits records on any of the ``delimiters``, unless it is escaped with ``escape``."""

    def __init__(self, delimiters: tuple[bytes, ...], escape: bytes | None = None):
        self._ends = delimiters
        self._end = re.compile(b"%s|" % b"|".join(map(re.escape, delimiters)))
        self._line = _compile_repeated(
            _pattern_excluding(*delimiters, escape),
            *([re.escape(escape) + b".?"] if escape else []),
        )
        self.ordinary = self._delimited(self._line.pattern)

    def _delimited(self, record_pattern: bytes) -> re.Pattern:
        return re.compile(
            b"(?s)(%s)(?>%s)(?=.)|"
            % (record_pattern, b"|".join(map(re.escape, self._ends)))
        )

    def cut(self, buf: ByteBuffer, start: int) -> RecordBounds:
        end = buf.skip(self._line, start)
        return start, end, buf.skip(self._end, end)


class QuotedRecordSplitter(LineSplitter):
    """Splits records whose quoted fields may contain delimiters."""

    def __init__(
        self,
        delimiters: tuple[bytes, ...],
        separator: bytes,
        escape: bytes | None,
        quote: bytes,
        patience: int,
    ):
        super().__init__(delimiters)
        self._separator = separator
        self._quote = quote
        self._patience = patience
        tokens = {
            b"s": re.escape(separator),
            b"e": re.escape(escape) if escape else b"(?!)",
            b"q": re.escape(quote),
        }
        self._quoted = _compile_repeated(
            _pattern_excluding(quote, escape),
            b"%(e)s(?:%(e)s|%(q)s)|(?!%(q)s)%(e)s" % tokens,
        )
        self._unquoted = _compile_repeated(_pattern_excluding(separator, *delimiters))
        unquoted_pattern = _compile_repeated(
            _pattern_excluding(separator, quote, *delimiters)
        ).pattern
        field_pattern = rb"(?>%s%s(?:%s|\Z)|%s)" % (
            tokens[b"q"],
            self._quoted.pattern,
            tokens[b"q"],
            unquoted_pattern,
        )
        self._well_formed = re.compile(
            b"%s(?:%s%s)*+" % (field_pattern, tokens[b"s"], field_pattern)
        )
        self.ordinary = self._delimited(self._well_formed.pattern)

    def cut(self, buf: ByteBuffer, start: int) -> RecordBounds:
        end = buf.skip(self._well_formed, start, start + self._patience)
        if end == start + self._patience or buf.skip(self._end, end) == end:
            end = self._damaged_end(buf, start)
        return start, end, buf.skip(self._end, end)

    def _damaged_end(self, buf: ByteBuffer, start: int) -> int:
        """Return the end offset of a record that may have misplaced quotes.

        Only a field's first character can be an opening quote. An unclosed quote can appear to be closed by the opening
        quote of a field on a later line. The record is then malformed, and ends on the line of the unclosed quote.
        """
        position, fallback_end = start, None
        while True:
            if buf.has(self._quote, position):
                limit = position + self._patience
                close_offset = buf.skip(
                    self._quoted, position + len(self._quote), limit
                )
                if close_offset == limit or not buf.has(self._quote, close_offset):
                    return fallback_end or buf.skip(self._line, position)
                line_end = buf.skip(self._line, position, close_offset)
                if line_end < close_offset and buf.has_before(
                    (self._separator, *self._ends), close_offset
                ):
                    fallback_end = fallback_end or line_end
                position = close_offset + len(self._quote)
            position = buf.skip(self._unquoted, position)
            if not buf.has(self._separator, position):
                is_malformed = buf.skip(self._well_formed, start, position) < position
                return fallback_end if fallback_end and is_malformed else position
            position += len(self._separator)


_NAME = rb"[A-Za-z_:\x80-\xff][\w.:\x80-\xff-]{0,999}+"
_IN_TAG = _compile_repeated(rb"""[^<>"']++|"[^<"]*+"?|'[^<']*+'?""")
_SPACE = _compile_repeated(rb"[ \t\r\n]++")
_DOCTYPE = rb"<!DOCTYPE[^\[<>]*+(?:\[[^\]]*+\]?\s*+)?>?"
# Matches an element with no comments, CDATA, processing instructions or nested tags of the same name.
_SIMPLE_ELEMENT = rb"%s(<(%s)(?=[\s>])%s(?<!/)>(?:[^<]++|<(?![!?]|/?\2[\s/>]))*+</\2>)|"
_ONLY_MARKUP = _compile_repeated(rb"[ \t\r\n]++|<(?!!\[)[^<>]*+>")
# Maps opening tokens to closing patterns for the sections in which tags are ignored.
_SECTION_END_PATTERNS = {
    b"<!--": re.compile(b"-->"),
    b"<?": re.compile(rb"\?>"),
    b"<![CDATA[": re.compile(rb"\]\]>"),
}


class _Tag(NamedTuple):
    start: int
    end: int
    name: bytes
    opens: bool
    closes: bool


@lru_cache(maxsize=1024)
def _compile_markup_pattern(*names: bytes | None) -> re.Pattern:
    """Compile a pattern for the start of a section or of a tag in ``names`` (any tag if no names are given)."""
    name_pattern = b"|".join(re.escape(name) for name in names if name) or _NAME
    return re.compile(rb"<(?:!--|\?|!\[CDATA\[|/?(?:%s)(?=[\s/>]))" % name_pattern)


class XmlElementSplitter:
    """Splits XML into records by tracking element depth outside comments, CDATA and processing instructions.

    With a ``row_tag``, the tags of other elements are skipped if they wrap a record or contain no text. Any other
    content between records, except whitespace, delimiters, comments and declarations, is emitted as a record so that
    it can be rejected downstream.
    """

    def __init__(
        self, row_tag: bytes | None, patience: int, delimiter: bytes | None = None
    ):
        self._row_tag, self._patience = row_tag, patience
        self._gap = _compile_repeated(
            re.escape(delimiter or b"\n"), rb"[ \t\r\n]", _DOCTYPE
        )
        name_pattern = re.escape(row_tag) if row_tag else _NAME
        self.ordinary = re.compile(
            _SIMPLE_ELEMENT % (self._gap.pattern, name_pattern, _IN_TAG.pattern)
        )
        # Cache the progress of failed searches to avoid rescanning the file for every malformed record.
        self._unclosed_elements: dict[bytes, tuple[deque[int], int]] = {}
        self._unclosed_sections: dict[bytes, range] = {}

    def cut(self, buf: ByteBuffer, boundary: int) -> RecordBounds:
        start = buf.skip(self._gap, boundary, boundary + self._patience)
        token_start, token = buf.find(
            _compile_markup_pattern(), start, start + _LOOKAHEAD_BYTES
        ) or (None, b"")
        if token_start != start or token in _SECTION_END_PATTERNS:
            if (
                token_start == start
                and token != b"<![CDATA["
                and (end := self._section_end(buf, token, start))
            ):
                return end, end, end
            return self._up_to(
                buf,
                start,
                self._tags(
                    buf, _compile_markup_pattern(), start, start + self._patience
                ),
            )

        tag = self._tag(buf, start, token)
        is_non_row_tag = self._row_tag not in (None, tag.name)
        if tag.opens and (end := self._element_end(buf, tag)):
            is_empty_document = (
                is_non_row_tag and buf.skip(_ONLY_MARKUP, start, end) == end
            )
            return end if is_empty_document else start, end, end
        if is_non_row_tag:
            return tag.end, tag.end, tag.end
        next_tags = self._tags(
            buf, _compile_markup_pattern(self._row_tag), tag.end, start + self._patience
        )
        return self._up_to(
            buf,
            start,
            (
                candidate
                for candidate in next_tags
                if self._follows(buf, tag, candidate)
            ),
        )

    def _follows(self, buf: ByteBuffer, unmatched_tag: _Tag, tag: _Tag) -> bool:
        """Return whether ``tag`` starts the next record after one that is missing its start or end tag."""
        if tag.name == unmatched_tag.name or not unmatched_tag.opens:
            return tag.opens
        content_start = buf.skip(_SPACE, tag.end, tag.end + self._patience)
        has_children = (
            not tag.closes
            and buf.has(b"<", content_start)
            and not buf.has(b"</", content_start)
        )
        return (
            has_children
            and not buf.has(b"<![", content_start)
            and buf.has_before((b"\n",), tag.start)
        )

    def _up_to(self, buf: ByteBuffer, start: int, tags: Iterator[_Tag]) -> RecordBounds:
        boundary = end = (
            tag.start
            if (tag := next(tags, None))
            else buf.reach(start + self._patience)
        )
        while start < end < start + self._patience and buf.has_before(
            (b" ", b"\t", b"\r", b"\n"), end
        ):
            end -= 1
        return start, end, boundary

    def _element_end(self, buf: ByteBuffer, open_tag: _Tag) -> int | None:
        """Return the element's end offset, or None if it is unclosed or wraps a record.

        Only tags with the same name count toward the nesting depth.
        """
        if open_tag.closes:
            return open_tag.end
        open_offsets, position = self._unclosed_elements.get(open_tag.name, (None, 0))
        while open_offsets and open_offsets[0] < open_tag.start:
            open_offsets.popleft()
        if not open_offsets or open_offsets[0] > open_tag.start:
            open_offsets = deque([open_tag.start])
            position = open_tag.end
        for tag in self._tags(
            buf,
            _compile_markup_pattern(open_tag.name, self._row_tag),
            position,
            open_tag.start + self._patience,
        ):
            if tag.name != open_tag.name:
                break
            position = tag.end
            if tag.opens:
                open_offsets.append(tag.start)
            if tag.closes and open_offsets.pop() == open_tag.start:
                return tag.end
        self._unclosed_elements[open_tag.name] = open_offsets, position
        return None

    def _tags(
        self, buf: ByteBuffer, markup_pattern: re.Pattern, position: int, limit: int
    ) -> Iterator[_Tag]:
        while match := buf.find(markup_pattern, position, limit):
            start, token = match
            if token in _SECTION_END_PATTERNS:
                position = self._section_end(buf, token, start) or start + len(token)
            else:
                yield (tag := self._tag(buf, start, token))
                position = tag.end

    def _tag(self, buf: ByteBuffer, start: int, token: bytes) -> _Tag:
        end = buf.skip(_IN_TAG, start + len(token), start + self._patience)
        is_complete = buf.has(b">", end)
        is_end_tag = token.startswith(b"</")
        closes = is_complete and (is_end_tag or buf.has_before((b"/",), end))
        return _Tag(
            start, end + is_complete, token.lstrip(b"</"), not is_end_tag, closes
        )

    def _section_end(
        self, buf: ByteBuffer, open_token: bytes, start: int
    ) -> int | None:
        position = start + len(open_token)
        limit = start + self._patience
        searched = self._unclosed_sections.get(open_token, range(0))
        if match := buf.find(
            _SECTION_END_PATTERNS[open_token],
            searched.stop if position in searched else position,
            limit,
        ):
            return match[0] + len(match[1])
        self._unclosed_sections[open_token] = range(position, limit - _LOOKAHEAD_BYTES)
        return None


def create_splitter(syntax: dict, patience: int) -> LineSplitter | XmlElementSplitter:
    """Create a splitter for a single file with the given :func:`~.framing.record_syntax`."""
    names = "delimiter", "separator", "escape", "quote", "row_tag"
    delimiter, separator, escape, quote, row_tag = (
        syntax[name].encode() if syntax[name] else None for name in names
    )
    if syntax["file_format"] == "XML":
        return XmlElementSplitter(row_tag, patience, delimiter)
    return _create_line_splitter(delimiter, separator, escape, quote, patience)


@lru_cache(maxsize=256)
def _create_line_splitter(
    delimiter: bytes | None,
    separator: bytes,
    escape: bytes | None,
    quote: bytes | None,
    patience: int,
) -> LineSplitter:
    if quote:
        return QuotedRecordSplitter(
            (delimiter,) if delimiter else (b"\r\n", b"\n"),
            separator,
            escape,
            quote,
            patience,
        )
    return LineSplitter((delimiter,) if delimiter else (b"\r\n", b"\n", b"\r"), escape)


class RecordCursor:
    """A cursor over a file's records.

    ``chunks`` must start at the record boundary ``position``. At EOF, ``position`` is set to :data:`NO_LIMIT`.
    """

    def __init__(
        self, chunks: Iterator[bytes], position: int, syntax: dict, patience: int
    ):
        self.position = position
        self._tape = ByteBuffer(chunks, position)
        self._cutter = create_splitter(syntax, patience)
        self._bulk_bytes = min(patience, _BULK_BYTES)

    def advance(self, target: int) -> Iterator[list[tuple[int, bytearray]]]:
        """Advance to the first boundary at or after ``target``, yielding batches of (offset, record) pairs."""
        buf = self._tape
        if self.position == 0 < target and buf.has(codecs.BOM_UTF8, 0):
            self.position = len(codecs.BOM_UTF8)
            buf.take(0, 0, self.position)
        while self.position < target:
            records, position = buf.take_all(
                self._cutter.ordinary, min(target, self.position + self._bulk_bytes)
            )
            if buf.reach(position + 1) == position:
                position = NO_LIMIT
            elif position < target:
                start, end, position = self._cutter.cut(buf, position)
                records.append((start, buf.take(start, end, position)))
            self.position = position
            yield records
