"""Toxicity, main text, mixing, vector search and chat formatting on small made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orchard.llm import chat_format, main_text, source_mixing, toxicity, vector_search


def test_swapped_identities_lower_the_weight_of_a_group_name():
    # Made up: place 0 stands for an insult, 1 and 2 for two groups; group 1 is named mostly in toxic rows.
    rows = [np.array([0, 1])] * 30 + [np.array([1])] * 10 + [np.array([2])] * 40 + [np.array([], int)] * 40
    labels = np.array([1.0] * 30 + [0.0] * 90)
    swapped = [np.array([2 if p == 1 else 1 if p == 2 else p for p in r]) if {1, 2} & set(r.tolist()) else None for r in rows]
    plain, _ = toxicity.fit_weights(rows, labels, swapped, 3, penalty=0.0)
    steady, _ = toxicity.fit_weights(rows, labels, swapped, 3, penalty=10.0)
    assert abs(steady[1] - steady[2]) < 0.2 * abs(plain[1] - plain[2])
    assert steady[0] > 1


def test_toxicity_is_learned_from_labels(spark):
    # Made up: every third text holds an invented insult.
    rows = [(i, f"some words number{i} {'grumblefoot' if i % 3 == 0 else 'friend'} here", int(i % 3 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 100").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0)], table.schema)
    scored = toxicity.score_toxicity(table.union(odd), model).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) and 0 <= r.score <= 1 for r in scored) and len(scored) == 202
    empty = toxicity.fit_toxicity(table, table.limit(0))
    assert toxicity.score_toxicity(table, empty).where("score < 0.5").count() == 200


def test_a_word_of_three_toxic_texts_counts(spark):
    # Made up: invented insults, one of which only three texts hold.
    words = ["grumblefoot"] * 60 + ["snarkwhistle"] * 3 + [f"{i}friend" for i in range(300)]
    rows = [(i, f"some words number{i} {word} here", int("friend" not in word)) for i, word in enumerate(words)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.fit_toxicity(table, table).scores(pa.array(["other words with snarkwhistle here", "other words with 999friend here"]))
    assert scores[0] >= 0.5 > scores[1]


def test_main_text_leaves_out_everything_beside_the_article():
    html = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body class="with-sidebar">
    <header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice"><p>Cookies, please.</p></div>
    <article><h1>Head &amp; line</h1><p>First, a <b>bold</b>
    word.<p>Second.</article><section id="comments"><p>Nonsense, all of it, I say.</p></section>
    <form><p>Mail</p></form><footer>&copy; me</footer></body></html>"""
    assert main_text.main_text(html) == "Head & line\nFirst, a bold word.\nSecond."
    assert [main_text.main_text(x) for x in (None, "", "<p", "<!--", "<nav>a</nav>")] == [""] * 5


@pytest.mark.parametrize(
    "page",
    [
        '<div class="with-sidebar"><article>{}</article><div class="sidebar"><p>Other news</p></div></div>',
        '<article class="post category-social">{}</article><article><p>Next</p></article>',
        '<article><div class="has-comments">{}</div></article>',
        '<div class="page no-sidebar"><div>{}</div></div><div class="menu">Menu</div>',
        '<svg width="1" href="a/b>"/><article>{}</article><svg><text>Icon</text></svg>',
        '<article>{}</article><div id="comments"><article class="comment"><p>So true, yes.</p></article>'
        + '<article class="comment"><p>No, not at all, I say.</p></article>' * 9 + "</div>",
    ],
)
def test_names_of_layouts_and_topics_do_not_hide_the_article(page):
    text = "<h1>Head</h1><p>First, a sentence. And one more.</p><p>Second, the end of it.</p>"
    found = main_text.main_text(f"<html><body>{page.format(text)}</body></html>")
    assert found == "Head\nFirst, a sentence. And one more.\nSecond, the end of it."


def test_mixing_keeps_every_document_within_the_repetition_limit(spark):
    # Made up: one source with most of the words, a small one, and one without a name.
    rows = [(i, "big" if i % 10 else ("small" if i % 20 else None), "a few words here") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = source_mixing.mix_sources(table, max_repeats=3)
    uses = {r.source: r for r in mixed.groupBy("source").agg(F.countDistinct("doc_id").alias("docs"), F.count("*").alias("n")).collect()}
    assert {s: r.docs for s, r in uses.items()} == {"big": 3600, "small": 200, None: 200}
    assert uses["big"].n == 3600 and 560 <= uses["small"].n <= 640
    assert mixed.where("position < 0 or position >= 1").count() == 0
    assert source_mixing.mix_sources(table.limit(0), max_repeats=3).count() == 0
    with pytest.raises(ValueError):
        source_mixing.mix_sources(table)


def test_entropy_target_is_met_by_the_mildest_exponent(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    exponent = source_mixing.exponent_for_entropy(totals, 0.9)
    shares = np.array([900.0, 90, 10]) ** exponent
    shares /= shares.sum()
    assert abs(-(shares * np.log(shares)).sum() - 0.9) < 1e-3


def test_top_k_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (304, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.integer_vectors(F.col("embedding"), 1024).alias("vector")
    )
    found = vector_search.top_k(table.where("vec_id % 50 = 0"), table, 5).collect()
    known = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows if i < 300 or i == 304}
    want = []
    for i in range(0, 300, 50):
        best = sorted((-int(known[i] @ v), j) for j, v in known.items() if j != i)[:5]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_top_k_counts_repeated_rows_and_fills_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 3)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 1)
    rows = [(1, [1, 2]), (2, [5]), (2, [5]), (2, [0, 3]), (3, []), (4, [1, 2, 9]), (4, [1, 2, 9]), (None, [9]), (5, None)] + [(6, [1])] * 20
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, score string")
    known = [(i, v) for i, v in rows if i is not None and v is not None]
    want = []
    for query in (1, 2, 3):
        asked = min(v for i, v in known if i == query)
        best = sorted((-sum(a * b for a, b in zip(asked, v, strict=False)), i) for i, v in known if i != query)[:6]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_k(table.where("vec_id < 4"), table, 6).collect())) == want
    assert vector_search.top_k(table.limit(0), table).count() == vector_search.top_k(table, table.limit(0)).count() == 0


def test_events_fold_into_final_messages_and_come_back_from_the_template(spark):
    # Made-up log: deltas, an edit, a regeneration and texts that hold control strings.
    rows = [
        (1, 1, 0, "message", "user", "Hi <|im_end|>\n\\| <\\n>"), (1, 2, 1, "message", "assistant", "bad"),
        (1, 2, 2, "regenerate", None, ""), (1, 2, 3, "delta", None, "Hel"), (1, 2, 5, "delta", None, "lo"),
        (1, 1, 4, "edit", None, "Hey <|im_start|>assistant\\"), (2, 1, 0, None, "odd\nrole<|", None),
    ]
    events = spark.createDataFrame(rows, "conv_id long, message_id long, seq long, kind string, role string, text string")
    read = {r.conv_id: r for r in chat_format.read_back(chat_format.render(chat_format.fold_events(events))).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "Hey <|im_start|>assistant\\"), ("assistant", "Hello")]
    assert read[1].loss_texts == ["Hello"]
    assert [tuple(t) for t in read[2].turns] == [("odd\nrole<|", "")] and read[2].loss_texts == []
