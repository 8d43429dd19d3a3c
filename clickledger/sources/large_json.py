"""JSON documents of any size and depth, for those that Spark's VARIANT type can't hold.

Spark's parser refuses very long texts and deeply nested values.  Such documents are
rare, so a small reader goes over them in the tasks and returns the same rows as the
column expressions in :mod:`clickledger.sources.documents`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from json.decoder import JSONDecodeError, scanstring

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = re.compile(r"[ \t\r\n]*")
SCALAR = re.compile(r"(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)")
BOOK_SHAPE = ("book_no int, title_no int, author_no int, category string, year string, price string, available string, "
              "title_lang string, title string, author string")
CLOSING = {"{": "}", "[": "]"}


def parse(text: str) -> dict | list | str | None:
    """The one JSON value that ``text`` holds; numbers, ``true`` and ``false`` stay text.

    Open lists and objects are kept in a list of their own rather than on the call
    stack, which would limit their depth.  Raises ``ValueError`` for anything else.
    """
    root: list = []
    open_values, at, key = [(root, "")], SPACE.match(text).end(), None

    def fail():
        raise JSONDecodeError("not a JSON value", "", at)

    while True:
        # A value is due here.
        inside, _ = open_values[-1]
        sign = text[at:at + 1]
        if sign in CLOSING and sign:
            value, at = {} if sign == "{" else [], at + 1
        elif sign == '"':
            value, at = scanstring(text, at + 1, True)
        else:
            found = SCALAR.match(text, at) or fail()
            value, at = None if found[0] == "null" else found[0], found.end()
        if isinstance(inside, dict):
            inside[key] = value
        else:
            inside.append(value)
        at, opened = SPACE.match(text, at).end(), isinstance(value, (dict, list))
        if opened:
            open_values.append((value, CLOSING[sign]))
        # Close what ends here, up to the next comma.
        while open_values[-1][1] and text[at:at + 1] == open_values[-1][1]:
            open_values.pop()
            at, opened = SPACE.match(text, at + 1).end(), False
        inside, closing = open_values[-1]
        if not closing:
            return root[0] if at == len(text) else fail()
        if not opened:
            if text[at:at + 1] != ",":
                fail()
            at = SPACE.match(text, at + 1).end()
        if isinstance(inside, dict):
            if text[at:at + 1] != '"':
                fail()
            key, at = scanstring(text, at + 1, True)
            at = SPACE.match(text, at).end()
            if text[at:at + 1] != ":":
                fail()
            at = SPACE.match(text, at + 1).end()


def _at(value, *path: str):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _many(value, *path: str) -> list:
    """The value at ``path`` as a list: a list as it is, another value alone, none if missing."""
    value = _at(value, *path)
    return value if isinstance(value, list) else [] if value is None else [value]


def _text(value, *path: str) -> str | None:
    value = _at(value, *path)
    return value if isinstance(value, str) else None


def _only_key(doc) -> str | None:
    return next(iter(doc)) if isinstance(doc, dict) and len(doc) == 1 else None


def facts(doc) -> Iterator[tuple]:
    """Validity, single top-level key and number of entries."""
    key = _only_key(doc)
    listed = _at(doc, "University")
    n = len(_many(doc, "bookstore", "book")) if key == "bookstore" else len(listed) if key == "University" and isinstance(listed, list) else None
    yield True, key, n


facts.invalid = (False, None, None)


def books(doc) -> Iterator[tuple]:
    """Rows of :data:`BOOK_SHAPE`."""
    for i, book in enumerate(_many(doc, "bookstore", "book") if _only_key(doc) == "bookstore" else (), 1):
        for j, title in list(enumerate(_many(book, "titles", "title"), 1)) or [(None, None)]:
            for k, author in list(enumerate(_many(book, "authors", "author"), 1)) or [(None, None)]:
                yield i, j, k, *(_text(book, c) for c in ("category", "year", "price", "available")), _text(title, "lang"), _text(title, "#text"), _text(author)


def entities(doc) -> Iterator[tuple]:
    """Students by course, programs, and courses by instructor."""
    for entry in _many(doc, "University") if _only_key(doc) == "University" else ():
        for s in _many(entry, "Students"):
            names = _text(s, "firstname"), _text(s, "lastname")
            for course in _many(s, "courses", "course") or [None]:
                yield "student_course", _text(s, "idstudent"), None if None in names else " ".join(names), _text(s, "program"), None, None, None, _text(course)
        for p in _many(entry, "Programs"):
            number = _text(p, "idprogram")
            yield ("program", _text(p, "idprograms") if number is None else number, _text(p, "program name"), None, _text(p, "host city"),
                   _text(p, "admin"), _text(p, "head"), None)
        for c in _many(entry, "Courses"):
            for person in _many(c, "instructors", "instructor") or [None]:
                yield "course_instructor", _text(c, "idcourse"), _text(c, "name"), _text(c, "program"), None, None, None, _text(person)


def read(docs: DataFrame, rows_of: Callable[..., Iterator[tuple]], shape: str) -> DataFrame:
    """The rows that ``rows_of`` finds in each valid body of ``docs``, behind the other columns.

    An invalid body gives the row ``rows_of.invalid``, or none if there isn't one.
    """
    kept = [f for f in docs.schema.fields if f.name != "body"]
    out = docs.sparkSession.createDataFrame([], shape).schema
    schema = to_arrow_schema(type(out)([*kept, *out.fields]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, body in enumerate(batch.column("body").to_pylist()):
                try:
                    rows = list(rows_of(parse(body or "")))
                except ValueError:
                    rows = [rows_of.invalid] if hasattr(rows_of, "invalid") else []
                own = [batch.column(f.name)[i].as_py() for f in kept]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [*own, *row])) for row in rows], schema)

    return docs.select(*[f.name for f in kept], "body").mapInArrow(find, type(out)([*kept, *out.fields]))
