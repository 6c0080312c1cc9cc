"""RFC 4180 record splitting for one delivered file's text.

A small per-file helper: Spark distributes the files and runs this inside an
Arrow-batched ``mapInPandas`` task. It keeps what a generic CSV reader loses:
an unquoted empty field is NULL while a quoted empty field is the empty
string, spaces are kept, quoted fields may hold commas, doubled quotes and line
breaks, records end with LF or CRLF, and a missing final line break is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

_QUOTED = re.compile(r'"((?:[^"]|"")*+)"')
_PLAIN = re.compile(r'[^,\r\n"]*')
_DELIMITERS = ",\r\n"


def split_records(text: str | None) -> list[list[str | None]]:
    """All records of a CSV text, see ``iter_records``."""
    return list(iter_records(text))


def iter_records(text: str | None) -> Iterator[list[str | None]]:
    """The records of a CSV text one by one, as fields; NULL for unquoted empty fields.

    Malformed input is read leniently rather than rejected here: a quote inside
    an unquoted field, or text after a closing quote, is kept literally up to
    the next delimiter, and an unclosed quote runs to the end of the text.
    File-level rules (header, field counts) are applied by the caller.
    """
    if not text:
        return
    n = len(text)
    pos = 0
    fields: list[str | None] = []
    while True:
        value: str | None
        if text.startswith('"', pos):
            m = _QUOTED.match(text, pos)
            if m is None:
                value = text[pos + 1:].replace('""', '"')
                pos = n
            else:
                value = m.group(1).replace('""', '"')
                pos = m.end()
        else:
            m = _PLAIN.match(text, pos)
            value = m.group(0) or None
            pos = m.end()
        if pos < n and text[pos] not in _DELIMITERS:
            end = pos
            while end < n and text[end] not in _DELIMITERS:
                end += 1
            value = (value or "") + text[pos:end]
            pos = end
        fields.append(value)
        if pos >= n:
            yield fields
            break
        if text[pos] == ",":
            pos += 1
            if pos >= n:
                fields.append(None)
                yield fields
                break
            continue
        pos += 2 if text.startswith("\r\n", pos) else 1
        yield fields
        fields = []
        if pos >= n:
            break


def quote_field(value: str | None) -> str:
    """One CSV field: NULL as nothing, the empty string as "", quoting when needed."""
    if value is None:
        return ""
    if value == "" or any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value
