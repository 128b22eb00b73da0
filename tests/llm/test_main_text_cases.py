"""Pages that a site shows more than once, odd markup and deep nesting.  All pages are made up."""

import time

from retailflow.llm import site_templates, trigrams


def extracted(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    return {r.page_id: r.text for r in site_templates.extract_main_text(pages).collect()}


def test_a_story_under_several_addresses_stays(spark):
    parts = [f"Part {i} of a short story about a lighthouse" for i in range(5)]
    story = "<body>" + "".join(f"<div><p>{part}</p></div>" for part in parts) + "</body>"
    rows = [(i, f"https://a.example/{i}", story, "old") for i in range(4)]
    # Almost the same page: its parts do recur on different pages.
    rows += [(10 + i, f"https://b.example/{i}", story + f"<!-- {i} -->", "old") for i in range(4)]
    assert set(extracted(spark, rows + rows[:1]).values()) == {"\n\n".join(parts)}
    assert extracted(spark, []) == {}


def test_markup_inside_words_and_formulas():
    page = "<article><p>Donau<wbr>dampf<br>x <math><mi>a</mi><mo>+</mo><mn>1</mn></math> end</p></article>"
    assert site_templates.Page(page).text() == "Donaudampf x a+1 end"


def test_deep_nesting_takes_time_in_proportion():
    page = "<div>" * 20_000 + "word " * 50 + "</div>" * 20_000
    start = time.process_time()
    assert site_templates.Page(page).text() == ("word " * 50).strip()
    assert time.process_time() - start < 5


def test_only_letters_are_letters():
    assert not any(map(trigrams.has_letter, [None, "", "½ ² ① _ 12", "…"]))
    assert trigrams.has_letter("½ é") and trigrams.has_letter("漢")
