"""Text operators on small made-up documents, against brute force, the tokenizer library and labels."""

from array import array
from itertools import combinations
import random

import pytest
from pyspark.sql import functions as F

from paddock.llm import hidden_markov, length_histogram, license_digests, piece_codec, quality, similar_sets, temperature_mix, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source)."""
    return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else "web", None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def encoder():
    with open(piece_codec.model_file(), "rb") as file:
        return piece_codec.PieceEncoder(file.read())


def test_encoding_equals_the_library(encoder):
    rng = random.Random(3)
    parts = ["the", "ing", "tion", "a", "▁", " ", "  ", "\n", "\t", "é", "日本", "😀", "\x00", "--", "==", "</s>", "<0x0A>", ".", ",", "aaa"]
    texts = ["", " ", "\n\n", "x" * 3000, " " * 500, "a" + " " * 33 + "\n b"] + ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(5000)]
    for text in texts:
        assert list(array("i", encoder.encode(text))) == encoder.library.encode(text, add_eos=True), text[:80]


def test_ids_decode_to_the_text(spark):
    codec = piece_codec.PieceCodec(spark, piece_codec.model_file())
    rows = [(1, "One  text\nwith breaks "), (2, None), (3, ""), (3, ""), (None, "日本語 😀")]
    found = documents(spark, rows).select("text", codec.encode(F.col("text")).alias("ids")).select("text", "ids", codec.decode(F.col("ids")).alias("back"), codec.count(F.col("text")).alias("n")).collect()
    assert [r["back"] for r in found] == [t or "" for _, t in rows]
    assert [r["n"] for r in found] == [len(r["ids"]) for r in found]


def brute_force_groups(rows):
    sets = {i: set(similar_sets.shingle_set(t).tolist()) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_of_alike_texts_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(4000)}"
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "one two three four five"), (6, "z " * 50)]
    for size in (6, 9, 12, 14, 17, 60, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for copy in range(6):  # near copies: words changed in a few places or added at the end
                words = [*base, *(word() for _ in range(copy % 3))]
                for _ in range(copy * size // 150):
                    words[rng.randrange(len(words))] = word()
                rows.append((len(rows), " ".join(words)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_groups(documents(spark, rows)).collect()}
    assert found == brute_force_groups(rows)
    assert similar_sets.similar_groups(documents(spark, [])).isEmpty()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = documents(spark, [(7, text), (4, text), (4, text), (9, "other words"), (None, "x"), (11, None)])
    kept = similar_sets.drop_similar_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 4, 9, 11]


def test_unlike_texts_with_one_id_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    rows = [(4, texts[0]), (4, texts[0] + " more"), (4, texts[1]), (4, texts[1]), (7, texts[1]), (7, texts[2]), (8, "short"), (8, "brief")]
    kept = similar_sets.drop_similar_documents(spark, documents(spark, rows), "").collect()
    assert sorted((r["doc_id"], r["text"][:2]) for r in kept) == [(4, "a0"), (4, "b0"), (7, "c0"), (8, "br"), (8, "sh")]


def test_rule_statistics():
    assert quality.text_statistics(None)[:5] == (0, 0, 0, 0, 0)
    assert quality.text_statistics("a b c x a b c\na b\na b\n\n\n") == (11, 11, 0, 1, 6, 6)
    assert quality._repeated_words("a a a a".split()) == 4
    assert quality._repeated_words("a b c d".split()) == 0


def test_forest_rejects_unusual_documents(spark):
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(80))
    rows = [(i, plain() if i % 10 else plain().replace(" ", "*** ")) for i in range(400)] + [(None, None), (500, "")]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 300)] + [(None, 1), (999, 0)], "doc_id long, quality int")
    stats = quality.stored_statistics(spark, documents(spark, rows))
    forest = quality.fit_rule_forest(stats, labels)
    kept = {r[0] for r in stats.where(forest.kept(F.col("stats"))).select("doc_id").collect()}
    unseen = range(300, 400)
    assert sum((i in kept) == (i % 10 > 0) for i in unseen) >= 97
    assert not kept & {None, 500}
    assert quality.fit_rule_forest(stats, labels.limit(0)) is None


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(2)
    # Made-up insults and filler words.
    filler = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda toxic: " ".join(rng.choices(filler, k=60) + (["zorgwit" + rng.choice(["", "s", "ter"])] * 2 if toxic else []))
    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, rows), labels)
    scores = {r[0]: r[1] for r in documents(spark, rows + [(900, None), (901, "")]).select("doc_id", model.score(F.col("text"))).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert scores[900] == scores[901] < 0.5
    assert toxicity.fit_toxicity(documents(spark, rows), labels.limit(0)) is None


def test_grams_seen_once_count_in_the_shared_model(spark):
    rng = random.Random(5)
    once = ["".join(rng.choices("klmnopqrstuvw", k=9)) for _ in range(200)]  # made-up words
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    models = toxicity.fit_toxicity(documents(spark, [(i, f"bad cab {word}") for i, word in enumerate(once)]), labels).models.value
    models._prepare()
    assert sum(toxicity.grams(word)[-1][1:] in models.shared for word in once) > 100
    assert not any(toxicity.grams(word)[-1] in models.own for word in once)


def test_likelihood_is_a_probability_and_beats_word_shares(spark):
    rng = random.Random(4)
    kinds = [[f"{c}{i}" for i in range(40)] for c in "abc"]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=50))) for i in range(300)] + [(900, None), (900, "never seen words")]
    found = hidden_markov.score_texts(documents(spark, rows), F.col("doc_id") % 5 == 1).collect()
    held = [r for r in found if r["held_out"]]
    assert len(found) == len(rows) and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in found)
    odd = sorted((r["n_tokens"], r["n_known"]) for r in found if r["doc_id"] == 900)
    assert odd[0] == (1, 1) and odd[1][0] == 4


def test_mix_keeps_every_document_and_the_repetition_limit(spark):
    rows = [(i, "word " * (i % 7), "big" if i % 10 else "small") for i in range(2000)] + [(5000, None, None)]
    docs = documents(spark, rows)
    mixed = temperature_mix.mix_sources(docs, repeats=2.0)
    found = mixed.groupBy("document.source").agg(F.countDistinct("document.doc_id").alias("kept"), F.max("pass").alias("passes"), F.sum(temperature_mix.text_tokens(F.col("document.text"))).alias("tokens"))
    found = {r["source"]: r for r in found.collect()}
    assert {s: r["kept"] for s, r in found.items()} == {"big": 1800, "small": 200, None: 1}
    assert all(r["passes"] <= 2 for r in found.values())
    assert temperature_mix.mix_documents(spark, docs, "").columns == docs.columns


def test_licences_by_digest(spark):
    mit = license_digests.KNOWN[0][1]
    rows = [(1, mit), (2, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ")), (3, "Some text.\nReleased under the MIT Licence\nmore"), (4, None), (5, ""), (6, mit + " But not for me.")]
    found = {r["doc_id"]: (r["license"], r["notices"]) for r in license_digests.find_licenses(documents(spark, rows), license_digests.known_digests(spark)).collect()}
    assert found == {1: ("MIT", []), 2: ("MIT", []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_length_totals_equal_direct_sums(spark):
    lengths = [1, 1, 5, 9, 4096, 4097, 9000, 9000]
    found = length_histogram.length_totals(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r["n_tokens"]: (r["longer_documents"], r["truncated_tokens"]) for r in found} == {m: (sum(n > m for n in lengths), sum(min(n, m) for n in lengths)) for m in set(lengths)}
