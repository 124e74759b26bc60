"""Source differences, quality rules and ranked search, against plain restatements on small made-up tables."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from math import log

import pytest
from pyspark.sql import functions as F

from mailroom.llm import quality_rules, ranked_search, source_divergence

COLUMNS = "doc_id long, text string, lang string, source string"


def corpus(seed, count=260):
    """Made-up texts in few words, some odd: nulls, empty and symbol-only texts, accents, capitals and repeated rows."""
    random.seed(seed)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 4))) for _ in range(70)]
    rows = []
    for i in range(count):
        text = " ".join(random.choices(words, k=random.choice([3, 20, 90]))) + random.choice(["", ".", " A1b-C", " É É"])
        rows.append((i, text, random.choice(["en", "de", None]), random.choice(["a", "b", "c", "ß", "Z", None])))
    odd = [(None, "en", "quiet"), ("", "en", "a"), ("12 %% --", "en", "b"), ("one two", "xx", "y"), (None, "xx", "z")]
    return rows + [(count + i, *row) for i, row in enumerate(odd)] + rows[:3]


def plain_divergence(rows):
    groups, langs, holders = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda found: found[0].lower(), term) for term in terms]
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        holders[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in holders[lang].items() if n >= 30] for lang in langs}

    def shares(lang, counts):
        total, terms = sum(counts[t] for t in kept[lang]), len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * terms) for t in kept[lang]}

    share = {group: shares(group[0], counts) for group, counts in groups.items()}
    values = defaultdict(list)
    for (lang, a), (other, b) in permutations(groups, 2):
        if lang == other:
            value = sum(abs(share[lang, a][t] - share[lang, b][t]) for t in kept[lang])
            values[lang, a, "pair"].append((-value, b.encode()))
    for (lang, source), counts in groups.items():
        usual = shares(lang, langs[lang])
        more = [(usual[t] - share[lang, source][t], t.encode()) for t in kept[lang] if counts[t] and share[lang, source][t] > usual[t]]
        values[lang, source, "term"] = sorted(more)[:50]
    return {(*key, item.decode(), -value, rank) for key, found in values.items() for rank, (value, item) in enumerate(sorted(found), 1)}


@pytest.mark.parametrize("source_block,word_block", [(32, 8192), (2, 7)])
def test_source_divergence_equals_a_plain_comparison(spark, monkeypatch, source_block, word_block):
    whole = source_divergence.source_differences
    monkeypatch.setattr(source_divergence, "source_differences", lambda a, b: whole(a, b, source_block, word_block))
    rows = corpus(3)
    found = source_divergence.source_divergence(spark.createDataFrame(rows, COLUMNS).withColumn("count", F.lit(1)))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)


def plain_search(rows, queries):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    ascii_lower = {c: c + 32 for c in range(65, 91)}
    counted = {i: Counter(re.findall(pattern, (text or "").translate(ascii_lower))) for i, text in enumerate(r[1] for r in rows)}
    n_docs, n_terms = sum(bool(c) for c in counted.values()), sum(c.total() for c in counted.values())
    holders = Counter(term for counts in counted.values() for term in counts)
    found = set()
    for item, text in queries:
        asked = Counter(re.findall(pattern, (text or "").translate(ascii_lower)))
        scores = []
        for i, counts in counted.items():
            m = 25 + 75 * counts.total() * n_docs // n_terms
            score = 0
            for term in asked.keys() & counts.keys():
                weight = int(1000 * log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += asked[term] * weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score:
                scores.append((-score, rows[i][0]))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    return found


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rows = corpus(5, 400)
    texts = [row[1] for row in rows if row[1]]
    queries = [(i, " ".join(random.choice(texts).split()[:12]) + " a1b") for i in range(30)] + [(40, None), (41, "?"), (42, "nowhere")]
    tables = spark.createDataFrame(rows, COLUMNS).repartition(3), spark.createDataFrame(queries, "item_id long, text string")
    want = plain_search(rows, queries)
    for limit in (ranked_search.QUERY_BYTES, 300):  # all queries at once, then in blocks
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", limit)
        found = [tuple(row) for row in ranked_search.search_documents(*tables).collect()]
        assert len(found) == len(want) and set(found) == want


def test_search_passes_over_short_vectors(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        rows = corpus(7, 400)
        tables = spark.createDataFrame(rows, COLUMNS).coalesce(1), spark.createDataFrame([(1, rows[0][1])], "item_id int, text string")
        assert {tuple(row) for row in ranked_search.search_documents(*tables).collect()} == plain_search(rows, [(1, rows[0][1])])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], COLUMNS)
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_documents(none, queries).count() == 0
    assert ranked_search.search_documents(spark.createDataFrame(corpus(1, 5), COLUMNS), queries.limit(0)).count() == 0
    assert source_divergence.source_divergence(none).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_their_plain_definition():
    random.seed(9)
    texts = [None, "", "a", "a a", "a a a a", " \n\t", "é € x #\n é € x #\r\n\n\n", "x\x0by\x0cz\x1fw"]
    texts += ["".join(random.choices(["a", "b", "ß", "𝄞", " ", " ", "\n", "#", "\t"], k=random.randint(0, 400))) for _ in range(300)]
    for text in texts:
        assert quality_rules.measure(None if text is None else text.encode())[0] == plain_measures(text)


def test_verdicts_learn_from_labels_and_keep_the_rest(spark):
    # Made-up texts: good ones in ordinary words, bad ones in letters drawn at random, some too short or repeating.
    random.seed(11)
    good = ["the", "house", "near", "river", "was", "sold", "last", "year", "with", "its", "garden", "and", "old", "trees"]
    rows, labels = [], []
    for i in range(600):
        words = good if i % 2 else ["".join(random.choices("qxzjkvw", k=6)) for _ in range(40)]
        rows.append((i, " ".join(random.choices(words, k=80)), "en", "a"))
        labels.append((i, i % 2))
    rows += [(600, "short and good", "en", "a"), (601, "again and again " * 40, "en", "a"), (602, None, None, None)]
    documents = spark.createDataFrame(rows, COLUMNS).withColumn("chance", F.lit("clash"))
    found = quality_rules.quality_verdicts(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {row["doc_id"]: row["kept"] for row in found.select("row.doc_id", "kept").collect()}
    assert all(kept[i] == bool(i % 2) for i in range(600)) and not any(kept[i] for i in (600, 601, 602))
    failed = found.where("base_failed").select("row.doc_id").collect()
    assert {row[0] for row in failed} >= {600, 601, 602}
    unlabelled = quality_rules.quality_verdicts(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert unlabelled.where("kept").count() == unlabelled.where("not base_failed").count()
    assert quality_rules.quality_verdicts(documents.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
