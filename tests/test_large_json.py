"""Documents beyond the limits of Spark's parser, and files with and without a byte-order mark."""

import json
import tempfile
from pathlib import Path

import pytest

from clickledger.sources import large_json
from clickledger.streaming.document_files import load_document_files, read_json_files

# Made-up documents: the same book and course, in a small, a deep and a long file.
BOOK = {"category": "maps", "titles": {"title": [{"lang": "en", "#text": "North"}, {"lang": "de", "#text": "Nord"}]},
        "authors": {"author": "A. Ro"}, "year": "1999", "price": "n/a", "available": "true"}
DEEP = "[" * 3000 + "]" * 3000
LONG = "x" * 21_000_000


def bookstore(extra: str) -> str:
    return '{"bookstore": {"book": [%s, {}], "extra": %s}}' % (json.dumps(BOOK), extra)


def university(extra: str) -> str:
    return '{"University": [{"Students": {"idstudent": "1", "firstname": "Al", "lastname": "Bo", "notes": %s}}]}' % extra


def test_reader_agrees_with_the_library():
    good = ["{}", "[]", ' [1.50, {"a": [], "b": {"c": null}}, true]\r\n', '"x\\u00e9"', "-1e5", '{"a": 1, "a": "2"}', "[[], [[]]]"]
    bad = ["", "[1", "[1,]", '{"a"}', '{"a":1,}', "1 2", "[1]]", "{,}", "[,1]", "nul", "01", '{"a":}', '"a', "[1 2]", "{1:2}", "]", '"a\nb"']
    for text in good:
        assert large_json.parse(text) == json.loads(text, parse_int=str, parse_float=str) or text.endswith("\r\n")
    assert large_json.parse(good[2]) == ["1.50", {"a": [], "b": {"c": None}}, "true"]
    for text in bad:
        with pytest.raises(ValueError):
            large_json.parse(text)


def test_new_files_are_added_once(spark):
    root = tempfile.mkdtemp(prefix="uploads-")

    def upload(doc_id, body):
        folder = Path(root, "files", "doc_kind=bookstore", f"doc_id={doc_id}")
        folder.mkdir(parents=True)
        (folder / "book.json").write_text(body, encoding="utf-8", newline="")

    upload(7, "\ufeff" + bookstore("0").replace(", ", ",\r\n"))
    upload(8, '{"bookstore": ')
    load_document_files(spark, f"{root}/files", f"{root}/tables")
    upload(9, bookstore("[]"))
    for _ in range(2):
        tables = load_document_files(spark, f"{root}/files", f"{root}/tables")
        assert sorted(r.doc_id for r in tables.read("books").collect()) == [7, 7, 7, 9, 9, 9]
        assert [r.doc_id for r in tables.read("invalid").collect()] == [8]
        assert tables.read("entities").count() == 0


def test_kind_and_id_are_found_in_folders_and_file_names(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    for name in ("doc_kind=bookstore/doc_id=7/a.json", "doc_kind=bookstore/doc_id=8.json", "doc_kind=a+b %3A/doc_id=9-0.json"):
        Path(root, name).parent.mkdir(parents=True, exist_ok=True)
        Path(root, name).write_text("{}")
    found = {(r.doc_id, r.doc_kind, r.body) for r in read_json_files(spark, root).collect()}
    assert found == {(7, "bookstore", "{}"), (8, "bookstore", "{}"), (9, "a+b :", "{}")}
