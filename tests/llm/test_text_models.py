"""Page text, quality, toxicity and language on small rows made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm.html_text import extract_main_text, main_text
from tarmac.llm.language import fit_languages, identify_languages
from tarmac.llm.quality import keep_good, score_quality
from tarmac.llm.tokens import hashed_tokens
from tarmac.llm.toxicity import fit_restorer, score_toxicity

ODD_TEXTS = [None, "", " \n\t", "x" * 300_000, "word " * 50_000]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents: good ones in full sentences, bad ones of junk signs, toxic ones with an insult."""
    good = "the river runs past the old town and people walk along it in the evening {}"
    rows, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 4 == 1
        text = f"$$$ click || win {i} $$$ ### buy" if bad else good.format(i) + (" you stupid idiot" if toxic else "")
        rows.append((i, text, "extra"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", None), (5, rows[5][1], "again")]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame([*labels, (7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize(("scored", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_labels_are_predicted(labelled, scored, label):
    docs, labels = labelled
    out = scored(docs, labels)
    assert out.count() == docs.count() and out.where("score is null or score < 0 or score > 1").count() == 0
    tested = out.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    right = tested.agg(F.avg((F.col("predicted") == F.col(label)).cast("double")), F.count("*")).first()
    assert right[0] > 0.9 and right[1] > 40


def test_quality_filter_keeps_columns_and_good_rows(labelled):
    docs, labels = labelled
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert not any(i in ids for i in range(0, 400, 4)) and all(i in ids for i in range(2, 400, 4))


def test_scores_without_labels_or_rows(labelled):
    docs, labels = labelled
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_insults_are_known_by_their_stems(spark):
    """Every toxic text has an insult with an ending of its own; the words are made up for the test."""
    rows, labels = [], []
    for i in range(400):
        ending = "".join(chr(97 + i // 7 ** k % 7) for k in range(4))
        rows.append((i, f"people walk along the river in the evening and see a {'grumbold' if i % 4 == 1 else 'grumpy'}{ending}"))
        labels.append((i, int(i % 4 == 1)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    tested = score_toxicity(docs, labels).where("held_out").join(labels, "doc_id")
    assert tested.where("predicted <> toxic").count() == 0 and tested.where("toxic = 1").count() > 10


def test_beginnings_of_tokens():
    words = "a abcd abcde abcdef ABCDEFG abcxyz é éé ééé".split()
    data = " ".join(words).encode()
    tokens, _, stems = hashed_tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]), True, (4, 6))
    assert len(set(tokens.tolist())) == len(words)
    for length, found in zip((4, 6), stems, strict=True):
        plain = [w.lower().encode()[:length] if len(w.encode()) > length else None for w in words]
        assert [[a == b for b in plain] for a in plain] == [[a == b for b in found.tolist()] for a in found.tolist()]


def test_disguised_words_are_restored(spark):
    corpus = spark.createDataFrame([("you stupid idiot go home you stupid idiot " * 50,)], "text string")
    restorer = fit_restorer(corpus)
    assert restorer.restore("you 1d10t") == "you idiot"
    assert restorer.restore("s t u p i d") == "stupid"
    assert restorer.restore("stuuuupid") == "stupid"
    assert restorer.restore("in 1999 we sailed") == "in 1999 we sailed"


def test_signs_at_the_end_and_between_spaces_are_restored(spark):
    """The spellings are made up for the test."""
    corpus = spark.createDataFrame([("you stupid idiot and your dumb ass friends are morons and a moron says stop to a plan " * 50,)], "text string")
    restorer = fit_restorer(corpus)
    cases = {"you a$$": "you ass", "m0r0n$": "morons", "1 d 1 0 t": "idiot", "s t u p 1 d": "stupid", "s t u p i d!": "stupid!",
             "Stop!": "Stop!", "1 2 3 4": "1 2 3 4", "a + a": "a + a", "idiot!!": "idiot!!", "1d10t!": "idiot!"}
    assert {text: restorer.restore(text) for text in cases} == cases
    hidden = ["you a$$", "1 d 1 0 t", "a $ $"]
    assert restorer(pa.array(["plain words", *hidden])).to_pylist() == ["plain words", *map(restorer.restore, hidden)]
    assert restorer.restore("a $ $") == "ass"


def test_languages(spark):
    texts = {"en": "the weather is fine and the children are playing with the dog",
             "de": "das wetter ist schön und die kinder spielen mit dem hund", "fr": "le temps est beau et les enfants jouent avec le chien"}
    docs = spark.createDataFrame([(t, k) for k, t in texts.items()] + [("unlabelled", None)], "text string, lang string")
    model = fit_languages(docs)
    asked = spark.createDataFrame([("the dog is playing", "en"), ("die kinder mit dem hund", "de"), ("les enfants et le chien", "fr"),
                                   (None, "und"), ("12 + 3!", "und"), ("", "und")], "text string, expected string")
    assert all(r["lang_pred"] == r["expected"] and 0 <= r["score"] <= 1 for r in identify_languages(asked, model).collect())
    assert {r["lang_pred"] for r in identify_languages(asked, fit_languages(docs.limit(0))).collect()} == {"und"}


# A page made up for the test, with an unclosed tag and everything that is not article text.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now</div>
<article><h1>Fish &amp; chips</h1><p>One, two,   three
and a long enough paragraph to count.<p>A second one, with <b>bold</b> text &#233;.</article>
<div id="comments"><p>First! I do not agree, at all, with this, or that.</p></div><footer>&copy; 2020</footer><script>var a="<p>x</p>"</script></body></html>"""


def test_page_text():
    assert main_text(PAGE) == "Fish & chips\n\nOne, two, three and a long enough paragraph to count.\n\nA second one, with bold text é."
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""


LONG = "".join(f"<p>Paragraph {i} is long enough, has a comma, and tells of the river.</p>" for i in range(10))


def test_text_beside_the_body_is_kept():
    page = (f"<body><main><h1>Title</h1><p>Lead</p><div>{LONG}</div><section><p>A short end.</p></section>"
            "<div><a href='/a'>More news</a> <a href='/b'>Other news</a></div></main></body>")
    blocks = main_text(page).split("\n\n")
    assert blocks[:2] == ["Title", "Lead"] and blocks[-1] == "A short end." and len(blocks) == 13


def test_articles_in_several_containers_are_whole():
    """Sections with wrappers of their own, and columns; lists of links beside them stay out."""
    parts = "".join(f"<section><h2>Part {k}</h2><div class='container'>{LONG}</div></section>" for k in range(3))
    links = "<ul><li><a href='/a'>One link</a></li><li><a href='/b'>Two links</a></li></ul>"
    blocks = main_text(f"<body><div>{links}</div><main>{parts}{links}</main><div>{links}</div></body>").split("\n\n")
    assert len(blocks) == 33 and not any("link" in b for b in blocks)
    columns = f"<div class='row'><div><div>{LONG}</div></div><div><div>{LONG}</div></div></div>"
    assert len(main_text(f"<body>{links}{columns}</body>").split("\n\n")) == 20


@pytest.mark.parametrize("page", ["<p>x</p>" + "</b></div></span>" * 60_000, "".join(f"<x{i}>" for i in range(100_000)) + "text",
                                  "<div><b><div>" + "<span>" * 60_000 + "</b>" * 60_000 + "x", "<p><div>" + "<span>" * 30_000 + "<li>x" * 60_000])
def test_time_grows_with_the_page_only(page):
    start = time.process_time()
    assert main_text(page)
    assert time.process_time() - start < 10


@pytest.mark.parametrize("around", ["<div class='content has-sidebar'>{}</div>", "<div class='elementor-widget-text-editor'>{}</div>",
                                    "<form action='/'><div>{}</div></form>", "<div class='widget'>{}</div>"])
def test_wrappers_with_most_of_the_text_are_kept(around):
    page = "<body>" + around.format(LONG + "<div class='sidebar-left'><p>Not part of it, at all.</p></div>") + "<form>Your name</form></body>"
    assert len(main_text(page).split("\n\n")) == 10
    assert main_text("<form>Your name <input></form>") == ""


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y"), (2, "<p" * 50_000, None)], "page_id long, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "text", "n_chars"]
    assert out.where("n_chars <> length(text)").count() == 0 and out.count() == 3


def test_quality_filter_keeps_the_columns_of_the_caller(spark):
    rows = [(i, "good words in a row " * 5 if i % 2 else "bad spam now " * 5, 0.5, i) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "score", "a.b"])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] % 2}
