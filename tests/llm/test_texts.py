"""Token counts, main text, fingerprints and scores of small texts, against plain restatements of their rules."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mailroom.llm import main_text, masked_scores, text_fingerprints, text_quality, token_counts, toxicity

# Made-up texts with everything that a corpus may hold.
ODD_TEXTS = [None, "", " ", "  a  b ", "a\tb\n\nc", "</s> x<s>", "日本語 é 😀😀", "a▁b", "=" * 80, " " * 40 + "x", "word " * 30_000]


def documents(spark, texts):
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_tokenizer(spark, model_file):
    import sentencepiece

    random.seed(3)
    letters = [" ", " ", "▁", "\n", "の", "é", "😀", *"aehinorst01.-_="]
    texts = ODD_TEXTS + ["".join(random.choices(letters, k=random.randrange(60))) for _ in range(2000)]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    counted = token_counts.with_token_counts(documents(spark, texts), "text", model_file)
    found = {row["doc_id"]: row["n_tokens"] for row in counted.collect()}
    assert found == {i: len(tokenizer.encode(text or "")) for i, text in enumerate(texts)}


# A made-up page: boilerplate of all kinds around and inside an article without an article element.
PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies, and we want you to read a long text
about them before anything else on this page.</p></div><div id=content><h1>A &amp; B</h1><p>First paragraph with
<b>many words</b> about one thing,&nbsp;told at length so that nobody misses it.<p>Short.<div class=ad>Buy now</div>
<p>Last paragraph with many words about the same thing, told at length once more.</div>
<section class="comments"><p>I liked this article very much and wanted to say so at length.</p></section>
<form><p>Sign up</p></form><footer>&copy;"""


def test_main_text_leaves_boilerplate_out():
    assert main_text.main_text(PAGE).split("\n") == [
        "A & B",
        "First paragraph with many words about one thing, told at length so that nobody misses it.",
        "Short.",
        "Last paragraph with many words about the same thing, told at length once more.",
    ]
    assert [main_text.main_text(html) for html in (None, "", "<p></p>", "a<br>b", "<p>x &am")] == ["", "", "", "a b", "x &am"]


STORY = [f"Paragraph {i} of the story, with many words about one thing, told at length so that nobody misses it." for i in range(4)]
STORY_HTML = "".join(f"<p>{text}</p>" for text in STORY)


@pytest.mark.parametrize(
    "wrapper",
    ['div class="content has-sidebar"', 'div class="no-sidebar"', 'div class="post comments-open"', 'section id="related-work"'],
)
@pytest.mark.parametrize("element", ["div", "article"])
def test_main_text_stays_in_wrappers_named_for_the_layout(wrapper, element):
    end = f"</{wrapper.split()[0]}>"
    rest = '<div class="comments"><p>I liked this very much and wanted to say so at length.</p></div><footer>End</footer>'
    page = f"<body><nav>Home</nav><{wrapper}><{element}>{STORY_HTML}</{element}>{end}{rest}"
    assert main_text.main_text(page).split("\n") == STORY
    page = f"<body><article>{STORY_HTML}<{wrapper}><p>{STORY[0]}</p>{end}<div class=ad>Buy now</div></article>{rest}"
    assert main_text.main_text(page).split("\n") == [*STORY, STORY[0]]


# Made-up comments and teasers in article elements of their own.
COMMENT = "<p>I liked this story very much and wanted to say so at length, as others did before me.</p>"
TEASER = '<article><a href="/x">Another story</a></article>'


@pytest.mark.parametrize(
    "others",
    [
        f"<div id=comments><article>{COMMENT}</article><article>{COMMENT}</article></div>",
        f'<article class="comment">{COMMENT}</article>' * 2,
        f"<aside>{TEASER * 3}</aside>",
        TEASER * 3,
    ],
)
def test_main_text_is_found_beside_articles_of_others(others):
    page = f"<body><nav>Home</nav><div>{STORY_HTML}</div>{others}<footer>End</footer>"
    assert main_text.main_text(page).split("\n") == STORY


def test_main_text_has_the_headline_and_lead_before_the_article():
    lead = "What the story is about, in short."
    page = f"<body><nav>Home</nav><h1>Title</h1><p>{lead}</p><article>{STORY_HTML}</article><footer>End</footer>"
    assert main_text.main_text(page).split("\n") == ["Title", lead, *STORY]


def test_minimum_cut_is_the_cheapest_labelling():
    random.seed(5)
    for _ in range(60):
        evidence = [random.uniform(-2, 2) for _ in range(6)]
        edges = {(a, b): random.random() for a in range(6) for b in range(a + 1, 6) if random.random() < 0.5}

        def cost(kept):
            wrong = sum(abs(value) for value, keep in zip(evidence, kept) if keep != (value > 0))
            return wrong + sum(price for (a, b), price in edges.items() if kept[a] != kept[b])

        best = min(cost([bool(mask >> i & 1) for i in range(6)]) for mask in range(64))
        assert cost(main_text.minimum_cut(evidence, edges)) == pytest.approx(best)


@pytest.mark.parametrize("count", [0, 1, 40])
def test_edited_fingerprints_follow_the_documents(spark, count):
    random.seed(7)
    words = ["".join(random.choices("abcdefg", k=random.randrange(1, 9))) for _ in range(60)]
    texts = (ODD_TEXTS + [" ".join(random.choices(words, k=80)) for _ in range(30)])[:count]
    texts[20:22] = texts[22:24]
    rows = text_fingerprints.edited_fingerprints(documents(spark, texts), radius=3).orderBy("doc_id").collect()
    plain = [text or "" for text in texts]
    edited = [
        text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(plain, plain[1:] + plain[:1])
    ]
    assert [row["edited_sha256"] for row in rows] == [hashlib.sha256(text.encode()).hexdigest() for text in edited]
    marks = [int(row["fingerprint"], 16) for row in rows]
    near = [sum((a ^ b).bit_count() <= 3 for b in marks) - 1 for a in marks]
    assert [row["near_texts"] for row in rows] == near
    after = marks[1:] + marks[:1]
    assert [row["near_next"] for row in rows] == [1 - (a ^ b).bit_count() / 64 for a, b in zip(marks, after)]
    assert len(dict(zip(plain, marks))) == len(set(zip(plain, marks)))


def test_near_pairs_are_all_fingerprints_within_the_radius(spark):
    random.seed(9)
    base = [random.getrandbits(63) for _ in range(20)]
    marks = [mark ^ sum(1 << bit for bit in random.sample(range(63), i % 5)) for mark in base for i in range(10)]
    rows = spark.createDataFrame([(mark,) for mark in marks + marks[:30]], "fingerprint long")
    found = [(row["a"], row["b"]) for row in text_fingerprints.near_pairs(rows, radius=3).collect()]
    values = sorted(set(marks))
    assert sorted(found) == [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]


def voted(text):
    """The fingerprint of one text, vote by vote."""
    words = re.findall(r"[^ \t\n\x0B\f\r]+", (text or "").lower())
    votes = [(min(16, len(word)), xxhash.xxh64_intdigest(word.encode(), 42)) for word in words]
    for i, after in enumerate(words[1:]):  # the first word's hash seeds that of the second
        votes[i] = min(16, len(words[i] + after)), xxhash.xxh64_intdigest(after.encode(), votes[i][1])
    return sum(1 << bit for bit in range(64) if sum(n if code >> bit & 1 else -n for n, code in votes) > 0)


def test_pairs_of_words_vote_on_fingerprints(spark):
    texts = [*ODD_TEXTS, "One", " one two ", "ONE\tTWO", "the cat sat on the mat " * 30]
    rows = text_fingerprints.fingerprints(documents(spark, texts), "text", ["doc_id"]).orderBy("doc_id").collect()
    assert [row["fingerprint"] & (1 << 64) - 1 for row in rows] == [voted(text) for text in texts]


def labelled(spark, count, bad, good, label):
    random.seed(13)
    words = ["".join(random.choices("abcdefghij", k=6)) for _ in range(300)]
    texts = [" ".join(random.choices(words, k=60) + (bad if i % 4 == 0 else good)) for i in range(count)]
    labels = [(i, int(i % 4 == 0) if label == "toxic" else int(i % 4 > 0)) for i in range(count)]
    return documents(spark, [*texts, None, ""]), spark.createDataFrame(labels, f"doc_id long, {label} int")


def test_toxicity_is_learned_from_labels(spark):
    texts, labels = labelled(spark, 400, ["zorkan", "zorkel"], [], "toxic")  # made-up insults with one beginning
    score = toxicity.toxicity_scorer(texts, labels)
    rows = texts.select("doc_id", score("text").alias("chance")).collect()
    assert {row["doc_id"] for row in rows if row["chance"] >= 0.7} == set(range(0, 400, 4))
    assert toxicity.without_toxic(texts, labels).columns == texts.columns
    assert toxicity.without_toxic(texts, labels.limit(0)).count() == 402


def test_copies_of_a_toxic_text_do_not_hide_others(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_TRIED", 50)
    copied = " ".join(f"{a}{b}qqq" for a in "abcdefghij" for b in "klmnopqrst")  # has more words than are tried at a time
    clean = [f"plain words about thing {i}" for i in range(200)]
    # Made-up insults.
    texts = [copied] * 60 + ["plain words zorkan"] * 30 + ["words about vexlin"] * 20 + clean
    labels = spark.createDataFrame([(i, int(i < 110)) for i in range(310)], "doc_id long, toxic int")
    texts = documents(spark, texts)
    rows = texts.select("doc_id", toxicity.toxicity_scorer(texts, labels)("text").alias("chance")).collect()
    assert {row["doc_id"] for row in rows if row["chance"] >= 0.7} == set(range(110))


def test_quality_is_learned_from_labels_and_keeps_columns(spark):
    texts, labels = labelled(spark, 400, ["###", "|||", "$$$"] * 10, [], "quality")
    kept = text_quality.good_documents(texts, labels, host="score", path="doc_id")
    assert kept.columns == texts.columns
    assert {row["doc_id"] for row in kept.collect() if row["text"]} == {i for i in range(400) if i % 4}


def test_masked_scores_prefer_texts_like_the_corpus(spark):
    texts = ["one two three four " * 20] * 50 + ["four one three two " * 20, None, " "]
    rows = masked_scores.masked_scores(documents(spark, texts)).orderBy("doc_id").collect()
    assert 0 > 5 * rows[0]["mean_log_likelihood"] > rows[50]["mean_log_likelihood"]
    assert rows[0]["log_likelihood"] == pytest.approx(80 * rows[0]["mean_log_likelihood"])
    assert [(row["n_words"], row["log_likelihood"], row["mean_log_likelihood"]) for row in rows[51:]] == [(0, 0.0, None)] * 2


@pytest.mark.parametrize("well_known", [90, 50_000])
def test_masked_scores_tell_words_of_one_ending_apart(spark, monkeypatch, well_known):
    monkeypatch.setattr(masked_scores, "WELL_KNOWN", well_known)
    common = " ".join(f"w{i} w{i}" for i in range(100, 180))
    texts = [f"{common} walking talking talking"] * 20 + [f"{common} {word}" for word in ("talking", "walking", "qxzving")]
    rows = masked_scores.masked_scores(documents(spark, texts)).orderBy("doc_id").collect()
    talking, walking, gibberish = (row["log_likelihood"] for row in rows[-3:])
    assert talking - walking == pytest.approx(np.log(41 / 21), abs=1e-3)
    assert walking - gibberish == pytest.approx(np.log(21), abs=1e-3)


def test_masked_scores_see_two_neighbours_on_each_side(spark):
    # The middle word follows from the outer neighbours alone.
    texts = ["a x one x a", "b x two x b"] * 50 + ["a x two x a"]
    rows = masked_scores.masked_scores(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0]["log_likelihood"] > rows[100]["log_likelihood"] + 1


def test_masked_scores_set_texts_apart_that_the_corpus_repeats(spark):
    random.seed(4)
    texts = [" ".join(f"w{int(random.paretovariate(0.7)) % 3000}" for _ in range(120)) for _ in range(200)]
    frame = documents(spark, texts + texts[:20]).withColumn("N_words", F.lit("replaced"))
    found = {row["doc_id"]: row for row in masked_scores.masked_scores(frame).collect()}
    assert {row["n_words"] for row in found.values()} == {120}
    twice, once = [[found[i]["mean_log_likelihood"] for i in ids] for ids in ([*range(20), *range(200, 220)], range(20, 200))]
    assert min(twice) > max(once)
    assert twice[:20] == pytest.approx(twice[20:])


def test_phrases_are_cut_alike_wherever_they_stand():
    codes = masked_scores.WordCodes(["w1"])
    shared = [f"w{i}" for i in range(60)]

    def hashes(*texts):
        coded = codes.of_texts(list(texts))
        at = np.flatnonzero(masked_scores.numbers_of(coded) != 1)
        starts, found = masked_scores.phrases(coded, at, np.cumsum([len(text) for text in texts]))
        assert {*np.cumsum([0, *map(len, texts)]).tolist()} - {len(at)} <= {*starts.tolist()}
        return found.tolist()

    alone, moved = hashes(shared), hashes([], ["other", "words"], ["before", *shared, "after"], [])
    assert len(alone) > 4 and {*alone[1:-1]} <= {*moved}
    assert not {*alone} & {*hashes(shared[::-1])}
    assert hashes([], []) == []


def test_network_chances_add_up_to_one():
    counts = np.random.default_rng(1).integers(0, 3, (masked_scores.CLASSES,) * 3).astype(float)
    assert np.exp(masked_scores.fit_network(counts)).sum(axis=2) == pytest.approx(1, abs=1e-3)
