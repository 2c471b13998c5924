"""The corpus operators against brute force on small tables; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sunwind.llm import fingerprints, html_text, language, mixture, near_duplicates, nearest, packing, repeated_passages, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 40, 120]))) for _ in range(30)]
    edited = []
    for text in base:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "other"
        edited.append(" ".join(parts))
    passage = " ".join(rng.choices(words, k=60))
    return [*base, *edited, *base[:5], *[f"{t}\n{passage} end" for t in base[5:9]], None, "", "  ", "one", "ONE", "x " * 200]


def test_components_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in near_duplicates.similar_components(_docs(spark, texts), n=3, percent=80, block=4).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_short_near_copies_are_found_beside_a_common_passage(spark):
    greeting = " ".join(f"g{i}" for i in range(7))
    own = [" ".join(f"{i}x{j}" for j in range(5)) for i in range(3000)]
    texts = [f"{greeting} {t}" for t in own] + [f"{greeting} {t.rsplit(' ', 1)[0]}" for t in own]
    for percent in (80, 85):
        got = near_duplicates.similar_components(_docs(spark, texts), n=3, percent=percent)
        assert got.where("component_id != doc_id % 3000").count() == 0


@pytest.mark.parametrize("most_leaves", [10_000, 16, 0])
def test_repeated_passages_equal_brute_force(spark, texts, most_leaves):
    length = 12
    texts = [*texts, " ".join(f"v{i % 3000}" for i in range(20_000)), texts[0]]
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(_docs(spark, texts), length=length, most_leaves=most_leaves).collect()}
    words = [(t or "").split() for t in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    for doc, own in enumerate(words):
        gone = {i + j for i in range(len(own) - length + 1) if windows[tuple(own[i : i + length])] > 1 for j in range(length)}
        assert got[doc].kept == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(own), len(gone))


def test_layout_is_kept_around_a_cut(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = repeated_passages.remove_repeats(
        _docs(spark, [f"a\n\nb {passage}\n c", f"{passage} z", "q  r"]), length=12, carry=["source"], keep_layout=True
    )
    assert {r.doc_id: r.kept for r in rows.collect()} == {0: "a\n\nb\n c", 1: " z", 2: "q  r"}


def test_mixture_reaches_its_targets(spark, texts):
    sources = [["b", "a", None, "c"][i % 4] for i in range(len(texts))]
    docs = _docs(spark, texts, sources)
    mix = mixture.mix_sources(docs, schedules=(((0.0, 2.0), (1.0, 0.0)), mixture.STEADY)).toPandas()
    by_source = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    assert by_source.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (mix.taken <= 2 * mix["size"]).all() and mix.position.between(0, 1).all()
    taken = mixture.take_mixture(docs, spark.createDataFrame(mix[["doc_id", "taken", "size"]]))
    assert taken.columns == docs.columns
    assert sum(len(r.text.split()) for r in taken.collect()) == mix.taken.sum()


def test_sources_follow_their_schedules_in_every_pass(spark):
    # 3,000 documents of ten words; "a" is taken about one and a half times, "b" by half.
    docs = _docs(spark, [f"{i} " * 10 for i in range(3000)], ["ab"[i % 2] for i in range(3000)])
    schedules = (((0.0, 0.5), (1.0, 1.5)), ((0.0, 1.5), (1.0, 0.5)))
    mix = mixture.mix_sources(docs, weights=(3, 1), share=1.0, schedules=schedules)
    times = mix.select("source", F.explode("positions").alias("at")).toPandas()
    for source, low, slope in (("a", 0.5, 1), ("b", 1.5, -1)):
        at = times[times.source == source]["at"]
        for end in (0.25, 0.5, 0.75, 1.0):
            assert (at <= end).mean() == pytest.approx(low * end + slope * end * end / 2, abs=0.01)
    taken = [int(r.text.split()[0]) for r in mixture.take_mixture(docs, mix).collect()]
    half = len(taken) // 2
    assert sum(i % 2 for i in taken[:half]) > 1.5 * sum(i % 2 for i in taken[half:])


def test_mixture_keeps_documents_without_an_id(spark):
    docs = _docs(spark, ["one two", "three four five", "six"]).withColumn("doc_id", F.expr("nullif(nullif(doc_id, 0), 1)"))
    taken = corpus_pipeline.mixed_to_weights(spark, docs, "")
    assert taken.columns == docs.columns
    assert {"one two", "three four five", "six"} <= {r.text for r in taken.collect()}
    mix = mixture.mix_sources(docs)
    assert mixture.take_mixture(docs, mix).where("doc_id is null").count() >= 2


def test_cutting_passages_keeps_columns_named_like_its_counts(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    docs = _docs(spark, [f"a {passage}", f"{passage} b", passage, None]).withColumn("n_words", F.lit(7)).withColumn("kept", F.lit("k"))
    left = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text.strip(), r.n_words, r.kept) for r in left.collect()} == {(0, "a", 7, "k"), (1, "b", 7, "k"), (3, "", 7, "k")}


def test_packing_keeps_every_token_and_fills_sequences():
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 3000))[::-1]
    sequence, offset = packing.place_pieces(lengths, 100)
    for number in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all() and lengths[own].sum() <= 100
    assert sequence.max() + 1 <= 1.04 * lengths.sum() / 100


def test_fingerprints_survive_edits(spark, texts):
    rows = fingerprints.compare_with_edits(_docs(spark, texts)).orderBy(F.desc("doc_id")).collect()
    assert [r.n_chars for r in rows] == [len(t or "") for t in reversed(texts)]
    assert fingerprints.likeness(rows[0].fingerprint, rows[0].fingerprint) == 1
    assert fingerprints.edit_distance("kitten", "sitting") == 3


def test_nearest_equals_brute_force(spark):
    values = np.random.default_rng(2).normal(0, 0.3, (90, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(200, None), (201, [None] * 12), (202, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.top_products(vectors, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * values).astype(int)
    for query in range(0, 90, 20):
        scores = whole @ whole[query]
        want = [(int(i), int(scores[i])) for i in np.lexsort((np.arange(90), -scores)) if i != query][:7]
        assert [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == want


def test_main_text_of_a_page():
    page = (
        "<body><header>Site</header><nav>Menu</nav><div class=ad>Buy<article><h1>T &amp; U</h1><p>One<br>two&nbsp; three<p>Four"
        "<div class='share-buttons'>Share</div><ul><li>a<li>b</ul></article><div id=comments><article>No</article></div></div>"
        "<footer>&copy;</footer>"
    )
    assert html_text.page_blocks(page) == ["T & U", "One two three", "Four", "a", "b"]
    assert html_text.page_blocks(None) == []


def test_headings_are_not_cut_for_their_ids():
    page = "<article><h2 id=related-work>Related work</h2><p>One<h3 id=discussion>Discussion</h3><p>Two</article>"
    assert html_text.page_blocks(page) == ["Related work", "One", "Discussion", "Two"]


def test_names_and_recurring_headings_cost_no_text(spark):
    # Recipes made up for the test; every page repeats its headings and a list of links.
    links = "<ul class=more><li><a href=/a>Our shop</a><li><a href=/b>Our games</a></ul>"
    for count in (3, 40):
        rows = [
            (i, f"http://food.example/{i}", f"<article><h2>Ingredients</h2><p>Item {i}<h2>Method</h2><p class=share-price>Stir {i}"
             f"<section id=discussion>Why {i}</section><div class=social-history>Old {i}</div>{links}"
             f"<div class=newsletter-teaser>Letters by post</div><div class=related-pages><a href=/c>More on {i}</a></div></article>")
            for i in range(count)
        ]
        pages = spark.createDataFrame([*rows, rows[0], (-1, None, None)], "page_id long, url string, html string")
        got = html_text.extract_text(pages).collect()
        assert len(got) == count + 2
        for row in got:
            i = row.page_id
            want = ["Ingredients", f"Item {i}", "Method", f"Stir {i}", f"Why {i}", f"Old {i}"] if i >= 0 else []
            assert row.text == "\n\n".join(want) and row.n_chars == len(row.text)


def test_boilerplate_without_a_telling_name_goes_by_the_site(spark):
    # Pages made up for the test.  The last three are versions of one text, and one page has its own words in the box.
    def page(i):
        box = "Own words" if i == 0 else "Made with care in our town since 1950"
        return f"<div class=c1><div class=t><h2>Report</h2></div><p>A long account of what the town council said on the matter number {i}</p><div class=c2>{box}</div></div>"

    versions = [f"<section><p>One text that a site serves under several addresses</p></section><p>Read {i}" for i in range(3)]
    rows = [(i, f"http://news.example/{i}", page(i)) for i in range(12)]
    rows += [(100 + i, f"http://copy.example/{i}", html) for i, html in enumerate(versions)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Report\n\nA long account of what the town council said on the matter number 0\n\nOwn words"
    assert all(got[i] == f"Report\n\nA long account of what the town council said on the matter number {i}" for i in range(1, 12))
    assert all(got[100 + i] == f"One text that a site serves under several addresses\n\nRead {i}" for i in range(3))


def test_lexicon_matches_misspellings():
    matcher = toxicity.LexiconMatcher((toxicity.Term("grumbler", False), toxicity.Term("snark", True)))
    assert [matcher[w] for w in ("grumbler,", "grumbl3r", "grumblr", "snarkily", "grumpy")] == [1, 2, 2, 1, 0]


def test_lexicon_matches_misspelled_forms_of_a_stem():
    matcher = toxicity.LexiconMatcher((toxicity.Term("grumbl", True),))
    assert [matcher[w] for w in ("grumbling", "grunbling", "grmblers", "ggrumbled", "gruXXling")] == [1, 2, 2, 2, 0]


def test_lexicon_matches_terms_joined_to_other_words():
    matcher = toxicity.LexiconMatcher((toxicity.Term("grumbler", False),))
    assert [matcher[w] for w in ("you/grumbler", "you...grumbler!", "old-grumblr", "grumbl3r", "you/they")] == [1, 1, 2, 2, 0]


def test_language_is_told_apart(spark):
    rows = [(i, " ".join(["the thing with that"] * 9) if i % 2 else " ".join(["der schein und auch"] * 9), "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, None), (61, "123 !", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_language(docs, language.train_language_model(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[60].lang_pred == found[61].lang_pred == "und" and found[60].rejected


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, [])
    assert near_duplicates.similar_components(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert mixture.mix_sources(docs).count() == 0
    assert fingerprints.compare_with_edits(docs).count() == 0
    assert language.identify_language(docs, language.train_language_model(docs)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(pages).count() == 0
    assert nearest.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
