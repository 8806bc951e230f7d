"""Lines on many sites go, lines on few stay, whatever their number of copies."""

from cartwise.llm.line_spread import remove_widespread_lines

DOCS = "doc_id long, text string, source string, key int, line int"


def test_against_exact_counts(spark):
    rows = []
    for site in range(12):
        lines = [f"line {k}" for k in range(12) if site < k]          # line k is on k sites
        rows.append((site, "\n".join(["own %d" % site, *lines, "", "  line 11 "]), f"s{site}", 0, 0))
    rows += [(100 + i, "line 2\nline 2", "s0", 0, 0) for i in range(50)]  # many copies, no more sites
    rows += [(200, None, "s1", 0, 0), (201, "", None, 0, 0), (202, "line 9", None, 0, 0)]
    got = {r.doc_id: r for r in remove_widespread_lines(spark.createDataFrame(rows, DOCS), min_sites=6).collect()}
    for i, text, *_ in rows:
        lines = None if text is None else text.split("\n")
        gone = {f"line {k}" for k in range(6, 12)}
        kept = None if lines is None else [x for x in lines if x.strip() not in gone]
        assert got[i].text == (None if kept is None else "\n".join(kept))
        assert got[i].n_removed == (0 if lines is None else len(lines) - len(kept))


def test_empty_table(spark):
    assert remove_widespread_lines(spark.createDataFrame([], DOCS)).count() == 0
