"""Articles on pages whose markup does not say where the article is."""

import pytest

from souk.llm.main_text import TRAINING_PAGES, blocks, inputs, label, template_pages, train

# Made-up article text.
PARAGRAPHS = ["The committee met on Tuesday to discuss the new bridge over the river. Several members asked about its cost.",
              "Work will start in spring, the mayor said, and should take about two years."] * 3


@pytest.fixture(scope="module")
def weights():
    return train(*template_pages(TRAINING_PAGES, seed=1))


@pytest.mark.parametrize("start, end", [("<div>", "</div>"), ("<div><div>", "</div></div>")])
def test_articles_in_unnamed_boxes_are_found(weights, start, end):
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    page = blocks(f"<html><body>{start}<h1>New bridge</h1>{body}{end}</body></html>")
    assert label([inputs(page)], weights)[0].all()
