import zlib

import pytest

from quarry.plans.files import build_file_index, build_storage_index, sync_file_index
from quarry.sources.files import read_files, read_manifest
from quarry.sources.pdf import PdfError, content_text, extract_pdf_text, extract_texts


def make_pdf(pages: list[list[str]], flate: bool = False) -> bytes:
    """A small PDF whose pages show the given strings, one Tj per line (made up for the test)."""
    objs = []
    kids = []
    next_id = 4
    for lines in pages:
        ops = "BT /F1 10 Tf 12 TL 50 780 Td\n" + "".join(
            "(" + s.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)") + ") Tj T*\n" for s in lines) + "ET"
        raw = ops.encode("latin-1")
        body = zlib.compress(raw) if flate else raw
        filt = " /Filter /FlateDecode" if flate else ""
        objs.append((next_id, b"<< /Length %d%s >>\nstream\n" % (len(body), filt.encode()) + body + b"\nendstream"))
        objs.append((next_id + 1, b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % next_id))
        kids.append(next_id + 1)
        next_id += 2
    head = [(1, b"<< /Type /Catalog /Pages 2 0 R >>"),
            (2, b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % k for k in kids) + b"] /Count %d >>" % len(kids)),
            (3, b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")]
    out = b"%PDF-1.4\n"
    for num, body in head + objs:
        out += b"%d 0 obj\n" % num + body + b"\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def squash(s: str) -> str:
    return "".join(s.split())


def test_plain_and_flate_pages_in_order():
    pages = [["Hello (world) a\\b", "ni\xf1o stra\xdfe"], ["second page"]]
    for flate in (False, True):
        text = extract_pdf_text(make_pdf(pages, flate))
        assert squash(text) == squash("Hello (world) a\\b" + "ni\xf1o stra\xdfe" + "second page")


def test_page_without_text_and_bad_files():
    assert extract_pdf_text(make_pdf([[]])).strip() == ""
    for bad in (b"", b"<html>not a pdf</html>"):
        with pytest.raises(PdfError):
            extract_pdf_text(bad)
    full = make_pdf([["abc def"], ["ghi"]])
    try:
        cut = extract_pdf_text(full[: len(full) // 2])
        assert squash("abcdefghi").startswith(squash(cut))
    except PdfError:
        pass


def test_report_mode_and_fail_mode(spark):
    # Made-up files: one readable PDF, one empty file, one HTML page saved as .pdf.
    rows = [(1, "/a/x.pdf", make_pdf([["one"]])), (2, "/b/y.pdf", b""), (3, "/c/z.pdf", b"<html></html>")]
    df = spark.createDataFrame(rows, "file_id long, path string, content binary")
    got = {r.file_id: r for r in extract_texts(df, on_error="report").collect()}
    assert squash(got[1].text) == "one" and got[1].error is None and got[1].doc_id == "x.pdf"
    assert got[2].text is None and got[2].error and got[3].error
    with pytest.raises(Exception, match="file 2|file 3"):
        extract_texts(df).collect()


def test_lines_and_wide_moves_part_words():
    assert content_text(b"BT (one) Tj T* [(t) -20 (wo) -250 (three)] TJ ET").split() == ["one", "two", "three"]


def test_index_of_listed_files_in_storage(spark, tmp_path):
    # Made-up PDFs and path list: one file is listed twice, one is not listed, one does not exist.
    folder = tmp_path / "some files"
    folder.mkdir()
    for name, lines in (("a.pdf", ["ends with lastword", "next line"]), ("b.PDF", ["other"]), ("c.pdf", ["unlisted"])):
        (folder / name).write_bytes(make_pdf([lines]))
    (tmp_path / "list.txt").write_text(f"{folder}/a.pdf\n\n {folder}/b.PDF \n{folder}/a.pdf\n{folder}/none.pdf\n")
    rows = build_file_index(spark, read_manifest(spark, str(tmp_path / "list.txt")), read_files(spark, str(folder)),
                            str(tmp_path / "index")).collect()
    assert sorted(r.doc_id for r in rows) == [f"{folder}/a.pdf", f"{folder}/b.PDF"]
    assert "lastword" in next(r.text for r in rows if r.doc_id.endswith("a.pdf")).split()


def test_storage_index_and_sync(spark, tmp_path):
    # Made-up files: one with an accent and a space in its path, one broken, one listed but missing.
    files = {"/in box/\xe9t\xe9.pdf": make_pdf([["first"]]), "/b.pdf": make_pdf([["second"]]), "/bad.pdf": b"<html>"}
    for path, content in files.items():
        target = tmp_path / "files" / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "a.txt").write_text("\n".join([*files, " /b.pdf ", "/gone.pdf", ""]), encoding="utf-8")
    root = str(tmp_path / "index")
    rows = build_storage_index(spark, str(tmp_path / "lists"), str(tmp_path / "files"), root, on_error="report").collect()
    assert {(r.doc_id, r.text) for r in rows} == {("/in box/\xe9t\xe9.pdf", "first"), ("/b.pdf", "second")}
    errors = {r.path: r.error for r in spark.read.parquet(f"{root}/errors").collect()}
    assert set(errors) == {"/bad.pdf", "/gone.pdf"} and errors["/gone.pdf"] == "missing file"

    schema = "file_id long, path string, content binary, modified_at int"
    known = spark.createDataFrame([(p, 1) for p in files], "path string, modified_at int")
    today = spark.createDataFrame([(1, "/b.pdf", make_pdf([["third"]]), 2), (2, "/bad.pdf", b"<html>", 1),
                                   (3, "/new.pdf", make_pdf([["fourth"]]), 1)], schema)
    synced = sync_file_index(spark, root, today.select("path"), today, known).collect()
    assert {tuple(r) for r in synced} == {("/in box/\xe9t\xe9.pdf", "removed", 0), ("/b.pdf", "changed", 1),
                                          ("/bad.pdf", "unchanged", 0), ("/new.pdf", "added", 1)}


def test_texts_leave_a_task_before_the_whole_batch_is_read():
    import pyarrow as pa

    from quarry.sources.pdf import FILES_AT_ONCE, text_batches

    # Made-up contents: one is missing and one cannot be read.
    contents, seen = [b"%d" % i for i in range(3 * FILES_AT_ONCE)], []
    contents[1], contents[2] = None, b"x"
    files = pa.RecordBatch.from_pydict({"file_id": list(range(len(contents))), "path": [f"/{i}" for i in range(len(contents))], "content": contents})
    found = text_batches([files], lambda data: seen.append(data) or str(int(data)), "report")
    first = next(found).to_pylist()
    assert len(seen) < FILES_AT_ONCE == len(first)
    assert [(r["text"], r["error"] and r["error"][:10]) for r in first[:4]] == [("0", None), (None, "missing fi"), (None, "ValueError"), ("3", None)]
    assert sum(b.num_rows for b in found) == 2 * FILES_AT_ONCE
