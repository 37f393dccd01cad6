"""Column expressions for formatting and parsing turns in the chat template.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a backslash before
the pipe in every ``<|``, and in every ``<\\|`` that could be mistaken for such an escape. Escaped
text cannot contain a control token, and text without these sequences is unchanged. Roles are
percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    concat,
    floor,
    instr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PAGE_CHARACTERS = 2048


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def turn_header(role: Column) -> Column:
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        line_end = instr(turn, "\n")
        body = substring(turn, line_end + 1, length(turn) - line_end - len(TURN_END))
        role = url_decode(substring_index(turn, "\n", 1))
        return struct(role.alias("role"), unescape(body).alias("text"))

    turns = F.filter(split(formatted, re.escape(TURN_START)), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each (start, length) span, using zero-based code point offsets.

    Locating a code point requires a scan from the start of the string, so the conversation is
    split into fixed-size pages once, and each span is extracted from the pages it overlaps.
    """

    def extract_from_pages(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_page = floor(span["start"] / _PAGE_CHARACTERS)
            page_offset = span["start"] % _PAGE_CHARACTERS
            span_pages = F.slice(
                pages,
                first_page + 1,
                ceil((page_offset + span["length"]) / _PAGE_CHARACTERS),
            )
            return unescape(
                substring(array_join(span_pages, ""), page_offset + 1, span["length"])
            )

        return transform(spans, extract_span)

    pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0)
    return transform(array(pages), extract_from_pages)[0]
