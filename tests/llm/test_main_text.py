"""Main texts of pages: block cutting, the random field against all choices, and held-out pages."""

from __future__ import annotations

import itertools
import random

import numpy as np

from postlens.llm import main_text
from postlens.llm.page_blocks import cut_blocks
from postlens.llm.page_examples import example_pages


def test_blocks_of_untidy_markup():
    html = """<title>no</title><p>A &amp; B<b> c<br>d <i>e</i>f<p>1 &lt; 2<script>var t = "<p>no</p>"</script>
        <ul><li>x<li>y</ul>tail<!-- <p>no --> end <textarea>no</textarea><![odd[ ]]><table><tr><td>1<td>2</table><a href='"""
    assert [b.text for b in cut_blocks(html)] == ["A & B c d ef", "1 < 2", "x", "y", "tail end", "1", "2"]
    rng = random.Random(1)
    pieces = ["<", ">", "</", "<!", "<![", "<!--", "-->", "<?", "p", ' class="a"', "'", '"', "&#", "&#0;", "<svg/>", "é", "<td>"]
    for _ in range(3000):
        cut_blocks("".join(rng.choice(pieces) for _ in range(20)))


def test_chances_and_choices_equal_those_over_all_sequences():
    rng = np.random.default_rng(3)
    for size in (1, 2, 6):
        scores, steps = rng.normal(size=size) * 2, rng.normal(size=(2, 2))
        ways = list(itertools.product((0, 1), repeat=size))
        values = np.array([scores @ way + sum(steps[pair] for pair in itertools.pairwise(way)) for way in ways])
        shares = np.exp(values) / np.exp(values).sum()
        chances, pairs = main_text._expected(scores.tolist(), steps)
        assert np.allclose(chances, shares @ np.array(ways))
        want = np.zeros((2, 2))
        for way, share in zip(ways, shares, strict=True):
            for pair in itertools.pairwise(way):
                want[pair] += share
        assert np.allclose(pairs, want)
        scorer = main_text._Scorer(main_text.PageModel(np.zeros(1), steps))
        scorer.score = lambda block: block
        assert tuple(scorer.choose(scores.tolist())) == ways[int(values.argmax())]


def test_held_out_pages():
    scorer = main_text._Scorer(main_text.default_model())
    pages = example_pages(300, seed=1_000_000)
    assert sum(scorer.main_text(html) == text for html, text in pages) >= 0.9 * len(pages)


def test_articles_of_the_pages_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    found = main_text.extract_main_text(pages).collect()
    assert len(found) == pages.count()
    for row in found:
        start, end = row.html.find("<article>"), row.html.find("</article>")
        assert row.text == "\n".join(b.text for b in cut_blocks(row.html[start:end] + "</article>"))


def test_odd_rows(spark):
    pages = spark.createDataFrame([(None, 1), ("", 2), ("<p>" + "word " * 100_000, 3), ("just words, no markup.", 4)],
                                  "html string, TEXT int")
    found = main_text.extract_main_text(pages).collect()
    assert [r.text for r in found[:2]] == ["", ""]
    assert len(found) == 4 and pages.columns[0] in found[0]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
