"""Web archives by exact round trip; licences on a small invented file tree."""

import hashlib
import math
import re
import textwrap
from collections import Counter

import pytest

from areatiers.llm import licenses, warc

LONG = "<p>heron</p>" * 200


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.example/x y", LONG), (2, None, LONG), (3, "http://b.example/é\n", LONG), (4, None, None), (5, "u", ""),
            (6, "u", "short"), (7, "u", "short"), (None, "u", LONG), (8, "u", "a\r\n\r\nWARC/1.1\r\n" * 300), (9, "u", "日本" * 100_000)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")


def test_archives_round_trip(spark, pages, scratch):
    warc.write_archives(pages, scratch + "/archives")
    got = {r["page"]: r for r in warc.read_archives(spark, scratch + "/archives").collect()}
    assert len(got) == pages.count()
    for page, _, html, _ in pages.collect():
        row, payload = got[None if page is None else str(page)], (html or "").encode()
        assert (row["payload_bytes"], row["payload_sha1"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = html == LONG and page != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", "3") if again else ("response", None))
        assert row["payload"] == (None if again else payload)


def test_empty_table_gives_no_archives(spark, pages, scratch):
    warc.write_archives(pages.limit(0), scratch + "/archives")
    assert warc.read_archives(spark, scratch + "/archives").count() == 0


def test_licences_are_found_and_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [
        (1, "r/LICENSE", f"Some project\n{mit}\n"), (2, "r/src/a.py", "print(1)"), (3, "r/src/b.py", f"# {apache}\nprint(2)"),
        (4, "r/vendor/LICENSE.txt", apache), (5, "r/vendor/x/y/c.py", ""), (6, "r/vendor/c.py", None), (7, "q/d.py", "nothing"),
        (8, None, mit), (9, None, "nothing"), (10, "r2/LICENSE", "no such terms"), (11, "r2/e.py", "a licence to joke"),
        (12, "top.py", ""), (7, "q/d.py", "nothing"), (None, "r/src/n.py", "x"),
    ]
    files = spark.createDataFrame([(*r, "clash", 1.0) for r in rows], "doc_id long, path string, text string, license string, cosine double")
    templates = licenses.template_table(spark)
    got = {r["doc_id"]: (r["license"], r["origin"], r["origin_dir"]) for r in licenses.license_scan(files, templates).collect()}
    none = (None, None, None)
    assert got == {1: ("MIT", "own", None), 2: ("MIT", "inherited", "r"), 3: ("Apache-2.0", "own", None), 4: ("Apache-2.0", "own", None),
                   5: ("Apache-2.0", "inherited", "r/vendor"), 6: ("Apache-2.0", "inherited", "r/vendor"), 7: none, 8: ("MIT", "own", None),
                   9: none, 10: none, 11: none, 12: none, None: ("MIT", "inherited", "r")}
    assert licenses.license_scan(files.limit(0), templates).count() == 0


def test_licence_headers_are_read_as_a_whole(spark):
    """Wrapped headers and SPDX lines in invented files."""
    def wrapped(text, mark, width=70):
        return "\n".join(mark + line for line in textwrap.wrap(text, width))

    bsd2, bsd3 = licenses.BSD_START + licenses.BSD_END, licenses.BSD_START + licenses.BSD_NAMES + licenses.BSD_END
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 500)
    rows = [
        (1, "# Copyright 2020 A. Heron\n# All rights reserved.\n#\n" + wrapped(bsd3, "# ") + "\nimport os\n", "BSD-3-Clause"),
        (2, "/*\n" + wrapped(bsd2, " * ") + "\n */\nint x;\n", "BSD-2-Clause"), (3, wrapped(mit, "// ") + "\nint x;", "MIT"),
        (4, wrapped(mit, "") + "\n\nprint(1)", "MIT"), (5, "// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"),
        (6, "/* SPDX-License-Identifier: (GPL-2.0-only OR Zlib) */", "GPL-2.0-only OR Zlib"), (7, "# a\n# licence to\n# joke\n", None),
    ]
    files = spark.createDataFrame([(i, f"{i}/x", text) for i, text, _ in rows], "doc_id long, path string, text string")
    got = {r["doc_id"]: r["license"] for r in licenses.license_scan(files, licenses.template_table(spark)).collect()}
    assert got == {i: name for i, _, name in rows}


def test_full_texts_are_known_by_their_title(spark):
    """Licence files that begin with a centred title and go on with text made up for the test."""
    titles = {name: text for name, text in licenses.TITLES}
    rest = ("\n\n  Everyone may copy this license document. The licenses for most works are released under other terms.\n"
            "  This program is covered by either version 3 of the GNU General Public License or the GNU Affero General Public License.\n")
    rows = [(i, f"{i}/COPYING", "\n" + title.replace(" Version", "\n      Version").replace(" CC0", "\n\nCC0").center(70) + rest)
            for i, title in enumerate(titles.values())]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, path string, text string"), licenses.template_table(spark))
    assert {r["doc_id"]: r["license"] for r in got.collect()} == dict(enumerate(titles))


def test_cosines_equal_a_plain_computation(spark):
    notices = ["Released under the MIT License", "this licence is released under the terms below", "GNU General Public License, version 2 or 3"]
    files = spark.createDataFrame([(i, f"f{i}", t) for i, t in enumerate(notices)], "doc_id long, path string, text string")
    total, words = len(notices), [Counter(re.findall(r"[a-z0-9]+", t.lower())) for t in notices]
    plain = [(name, text) for name, text in licenses.TEMPLATES if not re.search(r"[.-]", text)]
    idf = lambda term: math.log((1 + total) / (1 + sum(term in w for w in words))) + 1

    def cosine(a, b):
        weight = [{t: n * idf(t) for t, n in x.items()} for x in (a, b)]
        norm = [math.sqrt(sum(v * v for v in w.values())) for w in weight]
        return sum(v * weight[1].get(t, 0) for t, v in weight[0].items()) / norm[0] / norm[1]

    templates = spark.createDataFrame(plain, "license string, text string")
    got = {r["doc_id"]: r["cosine"] for r in licenses.license_scan(files, templates, min_cosine=0.01).collect()}
    for i, own in enumerate(words):
        best = max(cosine(own, Counter(re.findall(r"[a-z0-9]+", text.lower()))) for _, text in plain)
        assert math.isclose(got[i], best, rel_tol=1e-9)
