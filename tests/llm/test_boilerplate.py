"""Lines that many sites share are removed from every text, against plain Python on invented rows."""

from collections import defaultdict

from shotline.llm import boilerplate


def test_lines_of_many_sites_go_from_every_text(spark):
    # line k stands on k sites, and often on the first of them
    rows = [(s, f"s{s}" if s else None, "\n".join(["", f"own {s}", *(f" line {k}\r" for k in range(1, 41) if s < k), "", "end"])) for s in range(40)]
    rows += [(100 + i, "s1", "line 2\nline 2") for i in range(30)] + [(200, "s1", "line 40\nline 39"), (201, "s2", None), (202, "s2", ""), (200, "s1", "x\n\nline 40\n")]
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
    wanted = []
    for key, site, text in rows:
        lines = [] if text is None else text.split("\n")
        left = [x for x in lines if not x.strip() or len(sites[x.strip()]) < 10]
        wanted.append((key, site, None if text is None else "\n".join(left), len(lines), len(lines) - len(left)))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    found = boilerplate.remove_boilerplate(docs, sites=10).select("doc_id", "source", "text", "n_lines", "n_removed")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))


def test_no_rows(spark):
    assert boilerplate.remove_boilerplate(spark.createDataFrame([], "source string, text string")).count() == 0
