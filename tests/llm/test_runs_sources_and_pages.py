"""Repetitions, differences between sources and main texts of pages against brute force and hand-made cases.

All texts and pages are made up for the tests.
"""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmart.llm import jobs, main_text
from cohortmart.llm.main_text import extract_main_text, train_block_classifier
from cohortmart.llm.repetition import collapse_runs, periodic_runs
from cohortmart.llm.source_divergence import source_divergence


def runs_by_trial(words, min_words=6, min_repeats=4):
    """Every period is tried at every place."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i - start + period >= max(min_words, min_repeats * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words = []
    while rng.random() < 0.8:
        unit = [rng.randrange(rng.choice([1, 2, 6])) for _ in range(rng.randint(1, 9))]
        words += unit * rng.randint(1, 9) + unit[:rng.randint(0, len(unit))]
    return words


def test_runs_equal_those_found_by_trial():
    rng = random.Random(5)
    for _ in range(400):
        texts = [repetitive_text(rng) for _ in range(rng.randint(1, 4))]
        got = periodic_runs(np.array([w for t in texts for w in t], dtype="int64"), [len(t) for t in texts], 6, 4)
        want, begin = [], 0
        for text in texts:
            want += [(begin + s, n, p) for s, n, p in runs_by_trial(text)]
            begin += len(text)
        assert list(zip(*[column.tolist() for column in got])) == want


def test_repeated_words_collapse_to_their_first_period(spark):
    texts = [None, "", " \n", "a b", "x go go  go\ngo go go y", "A a A a A a A a", "  " * 6, "one two " * 40_000, "one two " * 40_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "b " * 9, 7)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [rows[i].collapsed for i in range(9)] == ["", "", "", "a b", "x go y", "A a", " ", "one two", "one two"]
    assert [tuple(r) for r in rows[4].runs] == [(1, 6, 1)] and [tuple(r) for r in rows[7].runs] == [(0, 80_000, 2)]
    assert rows[None].collapsed == "b" and rows[0].n_words == 0 and rows[3].runs == []
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, min_repeats=3)


def test_run_with_most_periods_is_reported(spark):
    docs = spark.createDataFrame([(1, "p q " * 5 + "z " + "r s t " * 5 + "z " + "u " * 4), (2, "no repeats")], "doc_id long, text string")
    first, second = jobs.repetition_digests(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 10, 2, 5000)  # of equals, the first
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None) and len(second.runs_sha256) == 64


def divergence_by_hand(rows, min_documents, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [w for w, n in documents[lang].items() if n >= min_documents]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        share = {s: shares(c) for s, c in groups.items()}
        everywhere = shares(sum(groups.values(), collections.Counter()))
        for source, p in share.items():
            pairs = [(sum((p[w] - q[w])**2 // q[w] for w in kept), s) for s, q in share.items() if s != source]
            terms = [((p[w] - everywhere[w])**2 // everywhere[w], w) for w in kept if groups[source][w] and p[w] > everywhere[w]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                result += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(result)


def test_source_divergence_equals_exact_arithmetic(spark, monkeypatch):
    monkeypatch.setattr("cohortmart.llm.source_divergence.BLOCK_COUNTS", 40)  # several blocks for each language
    rng = random.Random(2)
    words = ["Ä", "ä", "the", "THE", "x-y", " z", "中文", *map(chr, range(97, 117))]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "Ω", None]), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(30))))
            for _ in range(150)]
    rows += rows[:3] + [("en", "silent", None), ("en", "silent", "12 !"), ("fr", "a", "rare"), ("fr", "b", ""), ("it", "alone", "x x")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"n": F.lit("x"), "term": F.lit(1)})
    got = sorted(tuple(r) for r in source_divergence(docs, top_terms=5).collect())
    assert got == divergence_by_hand(rows, 3, 5)
    assert source_divergence(docs.limit(0)).count() == 0


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header><a href=/>Site</a></header><nav>Home About</nav>
<div id="cookie-notice">We use cookies. Accept them.</div><div class=wrap><main><article><header><h1>Title &amp; more</h1></header>
<p>First  para with <b>bold</b>ness<br>and a line.<script>x("<p>")</script></p><ul><li>one<li>two</ul>
<div class="advert">Buy now! It is a long advert text, really good and cheap for everyone.</div><table><tr><td>a<td>b</table>
<p>Last&nbsp;para.<footer>Posted by X</footer></article><section id=comments><article class=comment><p>I like this text very much.</p></article>
</section></main><aside><p>Sidebar text which is long as well, and ends with a full stop.</p></aside></div>
<form><label>Email</label><input></form><p hidden>Not shown.</p><footer>(c)</footer></body></html>"""
UNMARKED = """<div class=a1><a href=1>Home</a> <a href=2>News</a></div><div class=a2><h1>A headline here</h1><p>This is the first paragraph of
a story, and it has a sensible length.</p><p>Short one.</p><p>Then the third paragraph of the story goes on and on, as they do.</p></div>
<div class=a3><p><a href=1>More</a></p><p><a href=2>Other</a></p>Copyright 2020</div>"""
MARKED = """<nav><ul><li><a>News %d</a></ul></nav><main><h1>A title</h1><p>A paragraph that tells something in some words.</p>
<p>It goes on for a while, and then it ends.</p></main><footer>Page %d</footer>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    story = ("A headline here This is the first paragraph of a story, and it has a sensible length. Short one. "
             "Then the third paragraph of the story goes on and on, as they do.")
    article = "Title & more First para with boldness and a line. one two a b Last para."
    cases = [(PAGE, article), (UNMARKED, story), (None, ""), ("", ""), ("<!-- <p>x", ""), ("<article><p>a</b>b</p></article></div>", "ab"),
             ("<article>" + "<div><b>" * 20_000 + "deep", "deep"), (PAGE, article), ("<form><div><article>x</article></div></form>", "x")]
    pages = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(cases)], "page_id long, html string, text string")
    marked = spark.range(40).select(F.col("id").alias("page_id"), F.format_string(MARKED, "id", "id").alias("html"))
    for weights in (main_text.UNTRAINED, train_block_classifier(marked)):
        rows = extract_main_text(pages, weights).orderBy("page_id").collect()
        assert [r.text for r in rows] == [text for _, text in cases]
    assert (train_block_classifier(pages.limit(0)) == main_text.UNTRAINED).all()
    assert extract_main_text(pages.limit(0), main_text.UNTRAINED).count() == 0


def test_cut_costs_least_of_all_labellings():
    rng = random.Random(4)
    for _ in range(300):
        supply = [rng.randint(-5, 5) for _ in range(rng.randint(1, 7))]
        ties = [(a, b, rng.randint(0, 4)) for a in range(len(supply)) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return (sum(abs(x) for x, s in zip(supply, side) if (x > 0) != s and x) + sum(w for a, b, w in ties if side[a] != side[b]))

        labellings = [[bool(m >> i & 1) for i in range(len(supply))] for m in range(1 << len(supply))]
        assert cost(main_text.supplied_side(np.array(supply, dtype=float), ties)) == min(map(cost, labellings))
