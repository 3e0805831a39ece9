import html
import os
import re

import numpy as np
import pytest

from ingestkit.llm import pages
from ingestkit.llm.queries import extract_page_texts


def test_texts_of_articles(spark, data_root):
    """Every page of the table has one article: its blocks, by a plain search, are what should come out."""
    folder = os.path.join(data_root, "sf0.01")
    want = {}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", x)).split()) for x in re.split(r"</?(?:p|h1|div|ul|li|table|tr|td)[ >]", article)]
        want[r.page_id] = "\n".join(x.removeprefix(">").strip() for x in blocks if x.strip())
    got = {r.page_id: r.text for r in extract_page_texts(spark, folder).collect()}
    assert set(got) == set(want)
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


@pytest.fixture(scope="module")
def model(spark, data_root):
    return pages.fit_labeller(spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")))


def test_other_layouts_and_odd_pages(spark, model):
    line = "Words of the story that goes on and on for a while."
    page = (f"<html><head><title>t</title></head><body><header><a href=x>Home</a></header><div class='cookie-notice'>We use cookies.</div>"
            f"<main><h1>Title &amp; more</h1><p>{line}<p>{line}\n <b>Bold</b>&nbsp;end<br>x</main>"
            "<section class='comments'><p>Nice story!</p></section><form>Name</form><footer>Imprint</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, "<script>x</script>"), (6, page)]
    got = {r.k: r.text for r in pages.extract_text(spark.createDataFrame(rows, "k int, html string"), model).collect()}
    assert got[1] == got[6] == f"Title & more\n{line}\n{line} Bold end x"
    assert got[2] == got[3] == got[5] == ""


def test_all_words_of_a_long_block_describe_it():
    one, other = (pages.describe([(("p",), "word " * 100 + end * 100, 0)]) for end in ("left ", "down "))
    assert (one != other).any()


def test_gradients_match_differences():
    rnd = np.random.default_rng(1)
    x, mask, labels = rnd.normal(size=(2, 4, pages.FEATURES)).astype(np.float32), np.array([[1, 1, 1, 1], [1, 1, 0, 0]], np.float32), np.array([[1, 0, 1, 0], [0, 1, 0, 0]], np.float32)
    model = pages.BlockLabeller(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        p = model.chances(x, mask)
        return -(mask * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    found = model._gradients(x, mask, labels)
    for name, weight in model.weights.items():
        at = tuple(rnd.integers(0, n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 1e-2
        up = loss()
        weight[at] = old - 1e-2
        down = loss()
        weight[at] = old
        assert abs((up - down) / 2e-2 - found[name][at]) < 2e-4, name
