"""Fill-in-the-middle, hard negatives and page text against plain versions. All rows are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import spark  # the shared session
from tickframe.llm.fill_middle import fill_in_middle, restored
from tickframe.llm.hard_negatives import hard_negatives
from tickframe.llm.page_layouts import MARK, Layout
from tickframe.llm.page_nodes import Nodes
from tickframe.llm.page_text import extract_page_text, learn_page_text, main_texts
from tickframe.llm.wavelet import WaveletMatrix


def test_ranks_equal_counts():
    rng = np.random.default_rng(0)
    for size in (0, 1, 63, 64, 65, 1000):
        classes = rng.integers(0, 5, size).astype(np.uint8)
        places = np.arange(size + 1)
        matrix = WaveletMatrix(classes, 3)
        for item in range(5):
            assert matrix.rank(item, places).tolist() == [int((classes[:p] == item).sum()) for p in places]


ENDS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^\n \t\r\f\v]*[\n \t\r\f\v]|[^\n \t\r\f\v]+"}


@pytest.mark.parametrize("unit", ENDS)
def test_examples_equal_a_plain_version(spark, unit):
    pick = random.Random(3)
    texts = [None, "", "\n", "no end", "é\nü 👍\n\nz", "holds <S> itself", "<", "a<P"] + ["".join(pick.choices("ab \n.é日👍<", k=pick.randint(1, 80))) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "one\ntwo\n")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, drawn string")
    made = fill_in_middle(docs, unit=unit, rate=80, suffix_first=40, seed=9).withColumn("back", restored("infilled", "form"))
    assert made.columns[:3] == ["doc_id", "text", "drawn"]
    got = made.collect()
    assert len(got) == len(rows) and {r.drawn for r in got} == {"kept"}
    for r in got:
        text = r.text or ""
        units = re.findall(ENDS[unit], text)
        digest = hashlib.sha256(f"9:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 40:
            expected = ("spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}")
        else:
            expected = ("psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}")
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.infilled, r.back) == (len(units), *expected, text)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 70))
    rows = [(i, (centres[i % 6] + rng.normal(size=70) * 0.7).tolist(), int(rng.integers(0, 3))) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(120)]  # ties
    odd = [(2000, None, 1), (2010, [float("nan")] * 70, 1), (2020, rows[1][1], None), (2030, [None] * 70, 1), (None, rows[1][1], 1),
           (2040, [1.0, 2.0], 1), (2041, [1.0, 2.0], 1), (2042, [0.5, 0.9], 2), (2050, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, negatives=4).collect()]
    expected = []
    for part in (rows, odd[5:8]):
        ids, labels = np.array([r[0] for r in part]), np.array([r[2] for r in part])
        whole = np.floor(256 * np.array([r[1] for r in part])).astype(np.int64)
        for a in np.flatnonzero(ids % 10 == 0):
            score = whole @ whole[a]
            order = np.lexsort((ids, -score))
            for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
                fit = [n for n in order if labels[n] != labels[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]][:4]
                expected += [(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fit)]
    assert sorted(got) == sorted(expected) and len(got) > 500
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


PAGE = """<!doctype html><title>x</title><body><div class="menu"><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div>
<div id="content"><h1>A  title &amp; more</h1><p>First para<b>graph</b> with some words, and a few more of them.<br>Second line.
<p>Short.<div class="advert">Buy things now</div><script>var a = "<p>no</p>"</script><p>The last paragraph ends here, after all the others.</div>
<div class="comments"><div class="comment"><p>I think this is nice, really.</p></div></div><footer>&copy; Somebody</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<", "old"), (5, "<div" * 3000, "old")], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in extract_page_text(pages, learn_page_text()).collect()}
    assert found[1] == ("A title & more First paragraph with some words, and a few more of them. Second line. Short. "
                        "The last paragraph ends here, after all the others.")
    assert (found[2], found[3]) == ("", "") and len(found) == 5


def test_page_text_on_unseen_layouts():
    layout = Layout(77)
    pages = [layout.page() for _ in range(200)]
    expected = []
    for page in pages:
        nodes = Nodes()
        nodes.read(page)
        expected.append(" ".join(t[1:] for t in nodes.texts if t.startswith(MARK)))
    found = main_texts([page.replace(MARK, "") for page in pages], learn_page_text())
    assert sum(a == b for a, b in zip(found, expected)) >= 180


def test_kept_nodes_never_lie_in_dropped_ones():
    nodes = Nodes()
    nodes.read("<div><p>a<p>b<div><p>c</div></div>" * 20)
    odds = np.random.default_rng(1).normal(size=len(nodes.parent))
    kept = nodes.consistent(odds)
    assert all(kept[p] for i, p in enumerate(nodes.parent) if kept[i] and p >= 0)
