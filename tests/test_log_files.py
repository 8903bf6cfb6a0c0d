"""Loading log files from a folder. All log lines are made up for the tests."""

import gzip

from tessera.sources.log_files import load_log_files

GOOD = '10.0.0.1 - - [01/Aug/1995:00:00:01 -0400] "GET /ä HTTP/1.0" 200 12'
FILES = {
    "www1/access.log": [GOOD, "", GOOD, "junk", GOOD.replace(" 12", " 12K")],
    "www1/old/a+b 100%é.log": [GOOD, GOOD.replace("GET", "GET\r"), "\r"],
    "www2/access.log": ["x"] * 3,
    "empty.log": [],
}


def _write(folder, packed):
    for name, lines in FILES.items():
        path = folder / (name + ".gz" if name in packed else name)
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(line + "\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name in packed else content)


def _load(spark, folder, packed):
    _write(folder / "in", packed)
    return load_log_files(spark, f"file://{folder}/in", f"file://{folder}/out")


def test_packing_a_file_changes_only_that_column(spark, tmp_path):
    want = {"www1/access.log": (5, 2, 3), "www1/old/a+b 100%é.log": (3, 1, 2), "www2/access.log": (3, 0, 3), "empty.log": (0, 0, 0)}
    for i, packed in enumerate([set(), set(FILES), {"www1/access.log", "empty.log"}]):
        got = _load(spark, tmp_path / str(i), packed)
        assert {r["file_name"]: (r["compressed"], r["lines"], r["requests"], r["rejected"]) for r in got.report.collect()} == {
            name: (name in packed, *counts) for name, counts in want.items()}


def test_requests_and_rejected_lines_are_kept_with_their_file(spark, tmp_path):
    got = _load(spark, tmp_path, {"www1/old/a+b 100%é.log"})
    assert sorted(r["file_name"] for r in got.requests.collect()) == ["www1/access.log", "www1/access.log", "www1/old/a+b 100%é.log"]
    assert {r["endpoint"] for r in got.requests.collect()} == {"/ä"}
    rejected = sorted((r["file_name"], r["line"]) for r in got.quarantine.collect())
    assert rejected[:3] == [("www1/access.log", ""), ("www1/access.log", GOOD.replace(" 12", " 12K")), ("www1/access.log", "junk")]
    assert len(rejected) == 8
