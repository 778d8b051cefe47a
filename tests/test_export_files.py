"""Reading export files from disk: line numbers per file and header copies. Lines are made up."""

from __future__ import annotations

from paylens.operators.lines import drop_header_lines
from paylens.sources.export_files import read_export_files
from tests.fixtures import GOLDEN_ROWS, HEADER


def test_line_numbers_and_headers(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, *GOLDEN_ROWS[:4], HEADER, *GOLDEN_ROWS[4:6]]) + "\n")
    (folder / "b.csv").write_text("\n".join([HEADER, *GOLDEN_ROWS[6:], ""]) + "\n")
    lines = read_export_files(spark, str(folder))
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    assert got[("a.csv", 1)] == HEADER and got[("a.csv", 6)] == HEADER
    assert got[("a.csv", 2)] == GOLDEN_ROWS[0] and got[("b.csv", 7)] == GOLDEN_ROWS[11]
    assert len({r.line_id for r in lines.collect()}) == lines.count()
    kept = drop_header_lines(lines)
    assert kept.count() == len(GOLDEN_ROWS)
