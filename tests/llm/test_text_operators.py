import glob
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from salesdiag.llm import language, language_model, mixing, packing, quality, recurrent, surrogates, training_order

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, entities string, slot string, n string"


def docs(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: None):
    """Documents made up for a test, with extra columns whose names clash."""
    return spark.createDataFrame([(i, t, lang(i), source(i), None, "x", "y", "z", "n") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "one", "1 2 3 !!", "word " * 30_000, "same text", "same text", "é x \U0001f600", "\0"]


def test_mix_reaches_targets_and_limits(spark):
    rng = np.random.default_rng(0)
    texts = ["w " * int(n) for n in rng.integers(1, 900, 300)] + ODD
    source = lambda i: None if i % 11 == 0 else "big" if i % 2 else f"s{i % 5}"
    mixed, totals = mixing.mix(docs(spark, texts, source))
    rows = totals.collect()
    size = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size
    per_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        one = per_source.setdefault(source(r.doc_id), [r.source_size, r.target, 0])
        one[2] += r.taken
    order = sorted(per_source, key=lambda s: (s is None, s or ""))
    weights, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(size.values())
    low, high = 0.0, 1e9  # water level found by halving, against the closed form
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(2 * per_source[s][0], mid * weights[s]) for s in order) < total else (low, mid)
    for s in order:
        words, target, taken = per_source[s]
        assert target == pytest.approx(min(2 * words, low * weights[s]))
        assert abs(taken - target) <= 200
    assert mixed.count() == mixed.select("slot", "doc_id", "first_word").distinct().count()
    assert mixing.mix(docs(spark, []))[1].collect() == []


def test_packing_takes_the_tightest_compatible_bin():
    rng = np.random.default_rng(4)
    for per_source in (1, 2, 3):
        sizes = np.sort(rng.integers(1, 60, 400))[::-1].tolist()
        sources, clusters = rng.integers(0, 6, 400).tolist(), rng.integers(0, 90, 400).tolist()
        bins, starts = packing.best_fit(sizes, sources, clusters, 100, per_source)
        held = {}
        for size, source, cluster, chosen, start in zip(sizes, sources, clusters, bins, starts, strict=True):
            fits = [
                100 - sum(s for s, _, _ in items)
                for items in held.values()
                if sum(s for s, _, _ in items) + size <= 100 and all(c != cluster for _, _, c in items) and sum(o == source for _, o, _ in items) < per_source
            ]
            assert 100 - start == (min(fits) if fits else 100)
            held.setdefault(chosen, []).append((size, source, cluster))


def test_packing_is_the_same_for_any_partitioning_and_full_with_one_source(spark):
    rng = np.random.default_rng(6)
    rows = [(i % 900, "only", None, int(n)) for i, n in enumerate(rng.integers(20, 700, 1000))]
    items = spark.createDataFrame(rows, "doc_id long, source string, cluster long, size long")
    first, second = (sorted(map(tuple, packing.pack(items.repartition(n), 2048).collect())) for n in (3, 11))
    assert first == second
    assert sum(r[4] for r in first) / 2048 > 0.9 * len({r[0] for r in first})


def test_packing_covers_every_word_without_conflicts(spark):
    texts = [f"t{i} " * (1 + i * 37 % 700) for i in range(200)] + ODD
    packed = packing.pack_documents(docs(spark, texts), capacity=512).collect()
    words = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    covered, bins = Counter(), {}
    for r in packed:
        covered[r.doc_id] += r.words
        bins.setdefault(r.bin_id, []).append(r)
    assert {i: n for i, n in words.items() if n} == dict(covered)
    for rows in bins.values():
        rows.sort(key=lambda r: r.first_slot)
        ends = [0, *(r.first_slot + r.words for r in rows)]
        assert [r.first_slot for r in rows] == ends[:-1] and ends[-1] <= 512
        assert max(Counter(r.doc_id % 3 for r in rows).values()) <= 2
        assert not {206, 207} <= {r.doc_id for r in rows}
    assert packing.pack_documents(docs(spark, [])).collect() == []


def test_best_fit_takes_the_tightest_compatible_bin():
    # Bins of 10 hold 7, 6 and 5; 3 fits the first exactly, but shares its cluster.
    bins, starts = packing.best_fit([7, 6, 5, 3], [0, 1, 2, 3], [0, 1, 2, 0], 10, 1)
    assert bins == [0, 1, 2, 1] and starts == [0, 0, 0, 6]


def test_surrogates_are_one_to_one_and_keep_the_rest():
    key = b"k" * 32
    for size in (1, 2, 7, 100, 1000):
        assert sorted(surrogates.permuted(i, size, key) for i in range(size)) == list(range(size))
    # Invented people, addresses and numbers.
    text = "Dr. Emma Brown (emma.brown@site.example.org) met Paul Weber. Brown wrote to Emma: +1 (523) 555-1055, 10.2.30.4, 4111 1111 1111 1111."
    new, count = surrogates.pseudonymised(text, key)
    assert count == 10 and new == surrogates.pseudonymised(text, key)[0]
    for old in ("Emma", "Brown", "Paul", "Weber", "emma.brown", "555-1055", "10.2.30.4", "4111"):
        assert old not in new
    family = new.split()[2]
    assert new.count(family) == 2 and new.split()[1] in surrogates.GIVEN_NAMES["latin", "female"]
    card = "".join(c for c in new[-21:] if c.isdigit())
    assert len(card) == 16 and surrogates.check_digit(card[:-1]) == card[-1]
    for clean in ("Version 2.0 of 2024-01-02, 3.14 and 1,000,000 words.", "Emma said. The end", ""):
        assert surrogates.pseudonymised(clean, key) == (clean, 0)
    cards = {surrogates.new_card(f"4000{i:04d}", key) for i in range(10_000)}
    assert len(cards) == 10_000


def test_different_people_get_different_surrogates_everywhere():
    key = b"k" * 32
    listed = list(surrogates.LISTED)
    alone = {name: surrogates.pseudonymised(f"{name} Testperson", key)[0].split()[0] for name in listed}
    assert len(set(alone.values())) == len(listed) and not [n for n in listed if alone[n] == n]
    assert all(alone[n] in surrogates.LISTED[n] for n in listed)
    for first in listed:
        for second in listed:
            if first != second:
                new = surrogates.pseudonymised(f"{first} Testperson, {second} Testperson", key)[0].split()
                assert (new[0], new[2]) == (alone[first], alone[second])
    # Respelled names of a small set: all different, none unchanged, none listed.
    short = [a + b + "a" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "eiou"]
    new = [surrogates.surrogate("family", name, key) for name in short if name not in surrogates.LISTED]
    assert len(set(new)) == len(new) and not set(new) & set(surrogates.LISTED) and all(n.endswith("a") for n in new)
    assert not [1 for old, n in zip((s for s in short if s not in surrogates.LISTED), new, strict=True) if old == n]


def test_surrogates_of_tokens_accounts_and_han_names():
    # Invented values.
    for old in ("ghp_0123456789abcdefABCDEF", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "王小明"):
        new, count = surrogates.pseudonymised(f"我叫{old}, yes" if old == "王小明" else f"It is {old}, yes 1", b"k" * 32)
        assert count == 1 and old not in new, old
    new = surrogates.pseudonymised("Pay to DE89 3704 0044 0532 0130 00 now", b"k" * 32)[0]
    assert new[7:9] == "DE" and surrogates.remainder(new[7:-4]) == 1 and len(new) == 38


def test_amounts_and_times_stay():
    for clean in ("10 000 000 people", "at 1718006400000 ms", "1 234 567 890 123 stars", "We saw Leon. Then it rained.", "no IBAN: DE12 3456 7890 ABCD"):
        assert surrogates.pseudonymised(clean, b"k" * 32) == (clean, 0)


def test_surrogates_of_upper_case_secrets():
    token = "0123456789ABCDEF" * 2 + "89AB"  # made up for the test
    new, count = surrogates.pseudonymised(f'TOKEN = "{token}"', b"k" * 32)
    assert count == 1 and token not in new and new == new.upper() and len(new) == len(token) + 10


def test_surrogates_of_phone_numbers_in_any_grouping():
    # Invented numbers.
    for phone in ("+44 20 7946 0958", "+33 1 23 45 67 89", "+49 (0)30 1234567", "+1 523 555 1055", "+442079460958"):
        new, count = surrogates.pseudonymised(f"Call {phone}, please", b"k" * 32)
        assert count == 1 and phone not in new and new.startswith("Call +") and new.endswith(", please")
    assert surrogates.pseudonymised("+1 523 555 1055 20 times", b"k" * 32)[0].endswith(" 20 times")


def test_surrogates_of_names_outside_the_replacement_list():
    # Invented people.
    for text, names in (
        ("We met Priya Raman and Kevin O'Connor. Raman left.", ["Priya", "Raman", "Kevin", "Connor"]),
        ("Hello, my name is Thandeka Mokoena.", ["Thandeka", "Mokoena"]),
        ("From: Oluwaseun Adeyemi <oa17@site.example.org>", ["Oluwaseun", "Adeyemi"]),
        ("Then Łukasz Wiśniewski and Jan van der Meer spoke.", ["Łukasz", "Wiśniewski", "Meer"]),
    ):
        new = surrogates.pseudonymised(text, b"k" * 32)[0]
        assert not [n for n in names if n in new]
    for clean in ("The United States and New York", "Licensed under the Apache License, Version 2.0."):
        assert surrogates.pseudonymised(clean, b"k" * 32) == (clean, 0)


def test_surrogates_pass_other_columns_through(spark):
    given = docs(spark, ODD)
    got = surrogates.replace_personal_data(given, "k").orderBy("doc_id").collect()
    assert [r.text for r in got] == ODD and {r.entities for r in got} == {0} and {r.slot for r in got} == {"z"}


def test_quality_network_learns_and_ignores_batching(spark):
    rng = np.random.default_rng(0)
    good = [" ".join(rng.choice(["the", "cat", "sat", "mat", "on"], 50)) for _ in range(150)]
    bad = [t.replace("cat", "c%t$$") if i % 2 else "spam " * 50 for i, t in enumerate(good[:100])]
    texts = good + bad + ODD
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(250)] + [(999, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs(spark, texts), labels).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())
    held = [i for i in range(250) if got[i].held_out]
    assert np.mean([got[i].predicted == (i < 150) for i in held]) > 0.95
    net = quality.new_network(1)
    long = [b"abc " * 200_000, b"", b"x", b"hello world"]
    assert np.allclose(quality.score(net, long), [quality.score(net, [t])[0] for t in long], atol=1e-5)
    assert quality.score_quality(docs(spark, []), labels.limit(0)).collect() == []


def test_quality_sample_survives_a_very_long_text(spark):
    texts = ["a" * 5000, *["b" * 100] * 30]
    given = docs(spark, texts).withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.repeat("text", 50)).otherwise(F.col("text")))
    labels = spark.createDataFrame([(i, i % 2) for i in range(31)], "doc_id long, quality int")
    kept, _ = quality.labelled_sample(given, labels, 100, 10_000)
    short = given.filter("doc_id % 2 = 1").filter(quality.in_training_part("doc_id", 4, 2)).count()
    assert len(kept) == short > 5 and set(map(len, kept)) == {100}


def test_languages_and_spans(spark):
    rng = np.random.default_rng(0)
    words = {"en": "the and of house water with", "de": "der und von haus wasser mit", "ru": "и на вода дом это"}
    make = lambda k, n=60: " ".join(rng.choice(words[k].split(), n))
    langs = [list(words)[i % 3] for i in range(90)] + [None] * (len(ODD) + 1)
    texts = [make(k) for k in langs[:90]] + [make("en") + ". " + make("ru")] + ODD
    got = {r.doc_id: r for r in language.identify_languages(docs(spark, texts, lang=lambda i: langs[i])).collect()}
    assert all(got[i].lang_pred == langs[i] for i in range(90))
    assert [(s.first_word, s.words, s.lang) for s in got[90].spans] == [(0, 60, "en"), (60, 60, "ru")]
    assert [got[91 + i].lang_pred for i in (0, 1, 2, 4, 9)] == ["und"] * 5
    assert {r.lang_pred for r in language.identify_languages(docs(spark, ODD)).collect()} == {"und"}


def test_viterbi_equals_trying_every_sequence():
    from itertools import product

    rng = np.random.default_rng(0)
    words, start = np.array([4, 0, 6, 1]), np.array([0.1, -0.3, 0.2])
    scores = rng.standard_normal((11, 3)) * 2
    got, at = language.best_languages(scores, words, start, 1.5), 0
    for n in words:
        value = lambda path, at=at: start[path[0]] + sum(scores[at + t, s] - 1.5 * (t > 0 and s != path[t - 1]) for t, s in enumerate(path))
        if n:
            assert tuple(got[at : at + n]) == max(product(range(3), repeat=int(n)), key=value)
        at += n


def test_recurrent_slopes_equal_differences():
    rng = np.random.default_rng(0)
    texts = [np.r_[rng.integers(1, recurrent.FREQUENT + 52, n), 0].astype(np.int32) for n in (5, 9, 3, 12)]
    net = recurrent.new_net(np.arange(recurrent.FREQUENT, 0, -1), np.ones(recurrent.ENDING_CLASSES))
    net = {k: v + rng.standard_normal(v.shape) * 0.1 for k, v in net.items()}
    text, tokens, before, fresh = next(recurrent.windows(texts, 2, 50))
    real, state = text >= 0, np.zeros((2, recurrent.STATE))

    def loss(n):
        states = recurrent.run_window(n, before, fresh, state)[0]
        return -recurrent.log_chances(n, states[real].astype(float), tokens[real]).sum() / real.sum()

    slopes = recurrent.slopes_of(net, real, tokens, before, fresh, state)[1]
    for k in net:
        i = np.unravel_index(np.abs(slopes[k]).argmax(), slopes[k].shape)
        up, down = ({**net, k: net[k].copy()} for _ in range(2))
        up[k][i] += 0.01
        down[k][i] -= 0.01
        assert (loss(up) - loss(down)) / 0.02 == pytest.approx(slopes[k][i], rel=1e-3)
    alone = [recurrent.log_likelihoods(net, [t])[0] for t in texts]
    assert np.allclose(recurrent.log_likelihoods(net, texts, width=2, length=4), alone, rtol=1e-4)


def test_common_tokens_pay_for_few_members():
    assert recurrent.SIZES.sum() == recurrent.FREQUENT + recurrent.ENDING_CLASSES == len(recurrent.CLASS_OF)
    assert recurrent.SIZES[: recurrent.CLASS_OF[recurrent.FREQUENT]].sum() == recurrent.FREQUENT
    # Half the tokens are endings; of the others, the n-th word occurs 1/n times as often as the first.
    shares = np.r_[1 / np.arange(1, recurrent.FREQUENT + 1), np.ones(recurrent.ENDING_CLASSES)]
    for part in (shares[: recurrent.FREQUENT], shares[recurrent.FREQUENT :]):
        part /= 2 * part.sum()
    assert recurrent.CLASSES + shares @ recurrent.SIZES[recurrent.CLASS_OF] < 80


def test_document_scores(spark, monkeypatch):
    from zlib import crc32

    rng = np.random.default_rng(0)
    texts = [" ".join(["red green blue", "uno dos tres"][i % 2].split()[k % 3] for k in range(int(rng.integers(5, 80)))) for i in range(300)] + ODD
    # Few listed words, so that most counts come from the join.
    got = {r.doc_id: r for r in language_model.score_documents(docs(spark, texts), listed_words=4).collect()}
    read = lambda t: [*(t or "").encode().lower().split(), b""]
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    counts = Counter(w for i, t in enumerate(texts) if not held[i] for w in read(t))
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(read(t)), sum(w in counts for w in read(t)), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in read(t)))
    out = [i for i in range(300) if held[i]]
    assert sum(got[i].score for i in out) > sum(got[i].base_score for i in out)
    assert language_model.score_documents(docs(spark, [])).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_training_order_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [f"Text {i} é <|endoftext|>" * (i % 9) for i in range(200)] + ODD
    for total in (1, 2, 3, 50, 1000):
        assert sorted(training_order.slots(np.arange(total), total, 5).tolist()) == list(range(total))
    ordered = training_order.in_training_order(docs(spark, texts).coalesce(1), path, length=64, per_shard=50)
    training_order.write_shards(ordered, scratch + "/shards")
    files = sorted(glob.glob(scratch + "/shards/part-*"))
    read = [x.tolist() for x in training_order.read_shards(files, 0, 64, 50)]
    assert [x.tolist() for x in training_order.read_shards(files, 77, 64, 50)] == read[77:]
    rows = training_order.shard_rows(spark, scratch + "/shards", 64, 50).orderBy("slot").collect()
    assert len(files) > 2 and rows == ordered.orderBy("slot").collect()
    back = [read[s] for s in training_order.slots(np.arange(len(read)), len(read), 1)]
    with open(path, "rb") as file:
        tokens = training_order.encoding(file.read())
    found, own = [], []
    for t in (t for x in back for t in x):
        if t == tokens.n_vocab:
            found, own = [*found, tokens.decode(own)], []
        else:
            own.append(t)
    assert found[: len(texts)] == [t or "" for t in texts] and not any(found[len(texts) :])
    assert training_order.in_training_order(docs(spark, []), path).collect() == []


def test_token_ids_are_packed_in_less_space():
    rng = np.random.default_rng(3)
    order = rng.permutation(65_536).astype("<u2")
    places = np.argsort(order)
    for ids in (order, order[:0], np.array([0xD800, 0xDFFF, 0, 65_535], "<u2")):
        assert training_order.unpacked(training_order.packed(ids, places), order).tolist() == ids.tolist()
    # Frequencies as in natural text: the n-th token occurs about 1/n times as often as the first.
    ids = order[np.minimum(rng.zipf(1.3, 2048), 50_000)]
    assert len(training_order.packed(ids, places)) < 0.8 * len(pa.compress(ids.tobytes(), "zstd"))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_sequences_wait_for_their_order_in_little_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/sequences-*"
    before, rng = set(glob.glob(kept)), np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in ("re", "un", "in", "con") for b in ("form", "test", "port", "sign", "act") for c in ("", "s", "ed", "ing", "er")]
    texts = [" ".join(words[i % 100] for i in rng.zipf(1.3, 3000)) for _ in range(60)]
    rows = training_order.in_training_order(docs(spark, texts).coalesce(1), path).collect()
    (folder,) = set(glob.glob(kept)) - before
    # These rows are shuffled as they are.
    waiting = spark.read.parquet(folder).agg(F.sum(F.length("tokens"))).first()[0]
    assert waiting < 0.4 * sum(len(r.tokens) for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_training_sequences_are_written_as_shards(spark, sf0001):
    pattern = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/shards-*"
    before = set(glob.glob(pattern))
    rows = training_order.training_sequences(spark, sf0001).orderBy("slot").collect()
    (folder,) = set(glob.glob(pattern)) - before
    files = sorted(glob.glob(f"{folder}/part-*"))
    assert sum(map(os.path.getsize, files)) == len(rows) * 4097
    assert [r.tokens for r in rows] == [x.tobytes() for x in training_order.read_shards(files)]
    assert [(r.shard, r.slot) for r in rows] == [(i // 4096, i) for i in range(len(rows))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ordered = training_order.in_training_order(spark.read.parquet(f"{sf0001}/documents.parquet"), path)
    assert ordered.orderBy("slot").collect() == rows


def test_languages_of_a_long_text_do_not_depend_on_its_pieces(monkeypatch):
    rng = np.random.default_rng(8)
    # Made-up languages of their own letters, many of them without a word in the text.
    letters = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[i : i + 9] for i in range(15)}
    write = lambda lang, n: " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(n))
    counts, scripts = {}, {}
    for lang in letters:
        codes, _, script, _ = language.trigrams([write(lang, 2000)])
        counts[lang] = np.bincount(codes, minlength=language.TRIGRAMS + 1)[: language.TRIGRAMS]
        scripts[lang] = np.bincount(script, minlength=len(language.SCRIPT_STARTS))
    model = language.Model(counts, scripts)
    text = "1234 " * 2000 + " ".join(write(lang, 300) for lang in ("l0", "l9", "l3", "l14")) + " 99" * 3000
    whole = language.identify(model, [text], 12.0)
    monkeypatch.setattr(language, "SCORES", 1)
    assert language.piece_size(model) * 4 < len(text)
    assert language.identify(model, [text], 12.0) == whole and len(whole[0][2]) >= 4
    assert language.identify(model, ["abc", text, None], 12.0)[1] == whole[0]
    assert "".join(language.pieces("a" * 50000 + " b", 4096)) == "a" * 50000 + " b"
