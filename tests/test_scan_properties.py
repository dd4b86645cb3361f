"""Property test: the distributed scanner agrees with Python's csv module on random files."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runup.sources.delimited import scan_records

# Made-up field values: plain text, padding, commas, quotes and line breaks.
FIELD = st.one_of(
    st.text(alphabet="ab ,", max_size=4),
    st.text(alphabet='ab,"\n', max_size=5).map(lambda s: '"' + s.replace('"', '""') + '"'),
    st.sampled_from(["", " ", "x", "ñ", "1.5"]),
    # Deliberately malformed: stray quotes and quoted fields that aren't closed.
    st.text(alphabet='ab" ', max_size=5),
)
RECORD = st.lists(FIELD, min_size=1, max_size=5).map(",".join)
FILE = st.lists(st.one_of(RECORD, st.just("")), min_size=0, max_size=8).map("\n".join)


def python_records(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(FILE, min_size=1, max_size=3), block=st.integers(min_value=1, max_value=4))
def test_scan_matches_python_csv(spark, files, block):
    rows = []
    for i, text in enumerate(files):
        for n, line in enumerate(text.split("\n"), 1):
            rows.append((f"f{i}.csv", n, line))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {}
    for r in scan_records(lines, block_lines=block).collect():
        got[(r.file_name, r.record_no)] = list(r.fields)
    expected = {}
    for i, text in enumerate(files):
        for k, rec in enumerate(python_records(text), 1):
            expected[(f"f{i}.csv", k)] = rec
    assert got == expected
