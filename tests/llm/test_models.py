"""Trained operators on held-out cases, made up for the tests."""

import random

import pytest

from tablescope.llm import main_text, toxicity, urls

WORDS = [a + b for a in ("ba", "lo", "ti", "mer", "su", "gan") for b in ("ka", "ren", "dol", "is", "um", "ort")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    bad = ["grotwurm", "schleimpest", "fiesling"]  # invented insults
    rows = []
    for i in range(900):
        words = prose(rng, 80).split()
        for _ in range(4 * (i % 3 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(5000, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert sum((got[i] >= 0.5) == y for i, _, y in rows if i >= 600) >= 290
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "grotwurm " * 40_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())


def test_toxicity_with_many_marks():
    rng = random.Random(8)
    bad = ["".join(rng.choices("cfhjpqvwxyz", k=8)) for _ in range(50)]  # invented insults
    texts = [prose(rng, 60) for _ in range(1200)]
    toxic = [" ".join([t, *[bad[i % len(bad)]] * 3, prose(rng, 20)]) for i, t in enumerate(texts[:600])]
    model = toxicity.train([t.encode() for t in toxic], [t.encode() for t in texts[600:]])
    assert all(b.encode() in model.toxic for b in bad)


def test_toxic_marks_late_in_a_text_are_learned(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 1700) + " grotwurm schleimpest" * (10 * (i % 2)), i % 2) for i in range(60)]  # invented insults
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert b"grotwurm" in toxicity.learn(frame.drop("toxic"), frame.drop("text")).toxic


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    kept = toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b"), (2, None)]


def page(rng, article="article"):
    items = "".join(f"<li><a href='/{i}'>{prose(rng, 1)}</a>" for i in range(5))
    text = [prose(rng, 30) + "." for _ in range(rng.randrange(1, 6))]
    html = (f"<html><head><title>{prose(rng, 4)}</title><script>if (a<b) '</p>'</script></head><body><nav><ul>{items}</ul></nav>"
            f"<div class='ad'>{prose(rng, 5)}</div><{article}>" + "".join(f"<p>{t} &amp;\n <b>x</b>" for t in text)
            + f"</{article}><div class=comments><p>{prose(rng, 12)}.</div><footer>&copy; {prose(rng, 3)}</footer></body></html>")
    return html, "\n\n".join(f"{t} & x" for t in text)


def test_main_text_of_other_pages(spark):
    rng = random.Random(4)
    weights = main_text.train([page(rng)[0] for _ in range(200)])
    pages = [page(rng) for _ in range(60)]
    odd = [(100, None), (101, ""), (102, "<"), (103, "<script>never closed"), (104, "<div>" * 3000)]
    frame = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(pages)] + odd, "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract(frame, weights).collect()}
    assert sum(got[i] == text for i, (_, text) in enumerate(pages)) >= 57
    assert [got[i] for i, _ in odd if i != 102] == [""] * 4


def test_whole_pages_are_learned_from(spark, monkeypatch):
    page = "<article>" + "<p>text</p>" * 6000 + "</article><footer>end</footer>"
    monkeypatch.setattr(main_text, "train", list)
    assert main_text.learn(spark.createDataFrame([(page,), (None,)], "html string")) == [page]


def test_blocks_of_markup():
    read = main_text.blocks("<p title='a>b'>one<br>two&nbsp;&lt;b&gt;<!-- <p>no --><p>three<style>p{}</style><i>!</i>")
    assert [b.text for b in read] == ["one two <b>", "three!"]
    assert main_text.train(["<p>no names that tell</p>"]) is None


@pytest.mark.parametrize("rows", [
    "<table>" + "<tr><td>a<td>b" * 300 + "</table>", "<dl>" + "<dt>a<dd><p>b" * 300 + "</dl>", "<ul>" + "<li><div>a" * 300 + "</ul>", "<section>" * 300])
def test_furniture_ends_after_elements_left_open(rows):
    read = main_text.blocks(f"<body><nav>{rows}</nav><p>text")
    assert read[-1] == ("text", ("body", "p"), 0.0)
    assert all(main_text.known_label(b.path) == 0 for b in read[:-1])


def test_cells_end_where_the_next_begins():
    read = main_text.blocks("<table><tr><td class=ad>a<table><tr><td>b</table>c<td>d<tr><td>e</div></table>f")
    assert [(b.text, "ad" in b.path) for b in read] == [("a", True), ("b", True), ("c", True), ("d", False), ("e", False), ("f", False)]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("x://example.org/en/17#a", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    ("http://b.com/de/x", "b.com", "/de/x", "com/de/", "block"),
    ("http://org", "org", "", None, None),
    ("no scheme", "", "", None, None),
    (None, "", "", None, None),
])
def test_rules(spark, url, host, path, rule, verdict):
    known = [(i, f"http://{'good' if i % 2 else 'evil'}{i}.{'org/' if i % 2 else 'com/de/'}x", "k") for i in range(40)]
    pages = spark.createDataFrame([*known, (99, url, "k")], "page_id long, url string, rule string")
    got = urls.judge(pages).filter("page_id = 99").first()
    assert (got.host, got.path, got.rule) == (host, path, rule)
    assert got.verdict == verdict if verdict else got.verdict in ("allow", "block")


def test_spelling_decides_where_no_rule_fits(spark):
    known = [(i, f"http://h{i}.{'com/fr/garden' if i % 2 else 'com/de/casino'}{i}") for i in range(300)]
    pages = spark.createDataFrame([*known, (901, "http://h.net/garden9"), (902, "http://h.net/casino8")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge(pages).filter("page_id > 900").collect()} == {901: "allow", 902: "block"}
    assert urls.judge(pages.limit(0)).count() == 0
