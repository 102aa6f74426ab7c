"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tickframe.llm import packing, personal_data, quality, toxicity
from tickframe.llm.bpe import Encoder, merge, merge_long, read_spec, token_list
from tickframe.llm.jaccard_join import jaccard_groups
from tickframe.llm.library_ids import LibraryEncoder
from tickframe.llm.near_vectors import near_vectors
from tickframe.llm.sharding import kd_shards
from tickframe.llm.tagger import loss_and_gradient, new_weights
from tickframe.llm.token_counts import PrefixCounter, count_tokens, truncate_texts
from tickframe.llm.vector_search import nearest_vectors
from tickframe.session import build_session

ODD = ["", " ", "a  b", "x \n y", "x\n \ny ", "<|endoftext|> it's we'll", "ΑΣ İ é", "a" * 300, "日本語 👍🏽", "\x1c a", "12345 6 ½"]


@pytest.fixture(scope="module")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-ckpt-"))
    return session


def spec(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n: int) -> list[str]:
    pick = random.Random(4)
    return ["".join(pick.choice("ab é'ßtrehin\n \t .,!1Σs ") for _ in range(pick.randint(1, 50))) for _ in range(n)]


def test_encoding_equals_the_library():
    path = spec("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), Encoder(read_spec(path))
    for text in ODD + random_texts(3000):
        ids = own.encode(text)
        assert token_list(ids) == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == text
    for token in list(own.ids)[::7]:
        cuts = list(range(len(token) + 1))
        assert merge(token, list(cuts), own.rank) == merge_long(token, cuts, own.rank) == [0, len(token)]


def test_library_ids_equal_own_ids():
    path = spec("byte_bpe_50k.json")
    library, own = LibraryEncoder(read_spec(path)), Encoder(read_spec(path))
    assert library.ordered
    for text in ODD + random_texts(1000) + ["x" + " " * 1_500_000 + "y", "ab" * 50_000]:
        assert library.encode(text) == own.encode(text), repr(text[:60])
    library.ordered = False
    assert library.encode("some words") == own.encode("some words")


def test_counts_of_every_prefix():
    path = spec("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), PrefixCounter(read_spec(path))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    assert all(own.count(t) == count(t) for t in ODD + random_texts(3000))
    for word in ("unbelievable", "thinkingly", "rehtionnt"):
        assert own.word_counts(word) == [count(word[:n]) for n in range(len(word) + 1)]
    text = "the quick brown unbelievable fox"
    assert own.prefix_counts(text) == [count(text[:i]) for i in range(len(text) + 1) if i == len(text) or text[i] == " "]
    assert own.fit(text, 3) == "the quick brown"


def test_texts_are_cut_at_any_character():
    path = spec("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), PrefixCounter(read_spec(path))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = ODD + random_texts(400) + ["they're we'll 'tis", "a<<|endoftext|>b", "e\u0301te\u0301 x\u0302", "İstanbul", "日本語の文章" * 3]
    for text in texts:
        whole = own.composed(text)
        assert own.character_counts(text) == [count(whole[:n]) for n in range(len(whole) + 1)], repr(text)
        for budget in (0, 1, 3, 7):
            fitted = own.fit(text, budget)
            longest = max(n for n in range(len(whole) + 1) if count(whole[:n]) <= budget)
            assert count(fitted) <= budget and own.composed(fitted).rstrip(" ") == whole[:longest].rstrip(" "), repr(text)


def test_truncated_texts_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "unbelievable " * 50), (2, None), (3, "short"), (4, "日本語" * 500)], "doc_id long, text string")
    cut = truncate_texts(docs, read_spec(spec("word_bpe_49k.json")), 5)
    found = {r.doc_id: r.n_tokens for r in count_tokens(cut, read_spec(spec("word_bpe_49k.json")), "fitted_text").collect()}
    assert found == {1: 5, 2: 0, 3: 1, 4: 5}


def test_packing_fills_sequences_without_gaps(spark):
    rows = [(i, "word " * (i * 37 % 700)) for i in range(150)] + [(200, None), (201, "")] + [(300 + i, "same text here") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.cut_pieces(docs, read_spec(spec("byte_bpe_50k.json")), 2, capacity=256, keep_ids=True)
    packed = packing.pack_pieces(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.offset + packed.length
    assert (ends.groupby(packed.sequence_id).shift().fillna(0) == packed.offset).all() and ends.max() <= 256
    assert packed.sequence_id.nunique() <= np.ceil(packed.length.sum() / 256) * 1.05 + 1
    assert set(packed.doc_id) == {r[0] for r in rows}
    assert packing.pack_pieces(pieces.limit(0), 256).count() == 0


def test_packed_corpus_holds_its_tokens(spark):
    texts = {1: "a short text", 2: "many words " * 900, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "").toPandas().sort_values(["doc_id", "piece"])
    own = Encoder(read_spec(spec("byte_bpe_50k.json")))
    end = (2).to_bytes(4, "little")
    assert packed.groupby("doc_id").piece_ids.apply(b"".join).to_dict() == {k: own.encode(t or "") + end for k, t in texts.items()}


def test_shards_have_equal_bytes(spark):
    rows = [(i, "x" * (i * 31 % 500)) for i in range(900)] + [(1000 + i, "copy of a text" * 9) for i in range(450)] + [(5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    from pyspark.sql import functions as F
    placed = kd_shards(docs, 7, [F.length("text")]).toPandas()
    size = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(size) == 7 and size.max() - size.min() < 1100
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert kd_shards(docs.limit(0), 7, [F.length("text")]).count() == 0


def test_near_copies_equal_brute_force(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [[pick.choice(words) for _ in range(60)] for _ in range(12)]
    texts = [" ".join(w if pick.random() > 0.01 else "changed" for w in base[i % 12]) for i in range(150)] + ["too short", "too short", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_groups(docs).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    linked = lambda a, b: len(a & b) >= 0.8 * len(a | b) if a and b else False
    links = [[j for j in range(len(sets)) if j != i and linked(sets[i], sets[j])] for i in range(len(sets))]
    label = list(range(len(sets)))
    while (new := [min([label[i], *(label[j] for j in links[i])]) for i in range(len(sets))]) != label:
        label = new
    assert got == {i: (label[i], len(links[i])) for i in range(len(sets))}


def test_near_copies_without_an_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (2, text("a")), (3, text("a")), (4, text("a") + " more"), (None, text("b")), (None, text("b") + " more"),
            (7, text("c")), (None, text("d")), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.class_id, r.n_links) for r in jaccard_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 3), (2, 2, 3), (3, 2, 3), (4, 2, 3), (None, None, 1), (None, None, 1),
                                           (7, 7, 0), (None, None, 0), (None, None, 0)], key=str)
    kept = [(r.doc_id, (r.text or "")[:2]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, "a0"), (7, "c0"), (None, "b0"), (None, "d0"), (None, "")], key=str)


def vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + rng.normal(size=24) * 0.12).tolist()) for i in range(400)]
    rows += [(500 + i, rows[0][1]) for i in range(30)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_near_vectors_equal_brute_force(spark):
    rows, df = vectors(spark)
    got = {r.vec_id: r.n_links for r in near_vectors(df, tile_rows=100).collect()}
    x = np.array([r[1] for r in rows[:430]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    assert got == dict(zip([r[0] for r in rows], [*links.tolist(), 0, 0, 0, 0]))


def test_search_finds_true_neighbours(spark):
    rows, df = vectors(spark)
    found = nearest_vectors(df, df.where("vec_id % 20 = 0")).toPandas()
    x, ids = np.array([r[1] for r in rows[:430]]), np.array([r[0] for r in rows[:430]])
    hits = 0
    for query, part in found.groupby("query_id"):
        distance = np.where(ids == query, np.inf, np.linalg.norm(x - x[ids == query], axis=1))
        hits += len(set(part.vec_id) & set(ids[np.lexsort((ids, distance))[:10]]))
        assert part.sort_values("rank").score.is_monotonic_increasing
    assert hits >= 0.9 * len(found) and found.groupby("query_id").size().eq(10).all()


def test_search_fills_all_ranks(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(600)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.where("vec_id % 5 = 0"), recall=0.5).toPandas()
    assert found.groupby("query_id")["rank"].apply(sorted).map(lambda r: r == list(range(1, 11))).sum() == 120
    assert not found.duplicated(["query_id", "vec_id"]).any() and (found.query_id != found.vec_id).all()
    few = nearest_vectors(df.where("vec_id < 7"), df.where("vec_id < 7")).toPandas()
    assert few.groupby("query_id").size().tolist() == [6] * 7


def test_toxicity_on_unseen_texts(spark):
    pick = random.Random(1)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    text = lambda bad: " ".join([pick.choice(words) for _ in range(60)] + ["vilewretch"] * 3 * bad)
    sample = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(300)], "text string, label int")
    lexicon = toxicity.learn_lexicon(sample)
    docs = spark.createDataFrame([(1, text(True)), (2, text(False)), (3, text(False) + " V1LEWRЕTCH vilewretсh"), (4, None), (5, "")], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert scores[1] > 0.7 and scores[3] > 0.7 and max(scores[2], scores[4], scores[5]) < 0.7


def test_quality_on_unseen_texts(spark):
    pick = random.Random(1)
    text = lambda good: " ".join(pick.choice(["tree", "river", "stone", "cloud"]) + ("" if good else "!!") for _ in range(40))
    sample = spark.createDataFrame([(text(i % 3 > 0) + f" {i}", int(i % 3 > 0)) for i in range(200)], "text string, label int")
    docs = spark.createDataFrame([(1, text(True)), (2, text(False)), (3, None)], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(sample)).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2] and 0 <= scores[3] <= 1


def test_tagger_gradient():
    rng = np.random.default_rng(0)
    weights, x, y = new_weights(5, 3, 4, 0), rng.integers(0, 5, (6, 3)), rng.integers(0, 3, (6, 3))
    _, gradient = loss_and_gradient(x, y, weights)
    for name, values in weights.items():
        place = tuple(rng.integers(0, n) for n in values.shape)
        kept, losses = values[place], []
        for step in (1e-5, -1e-5):
            values[place] = kept + step
            losses.append(loss_and_gradient(x, y, weights)[0])
        values[place] = kept
        assert abs((losses[0] - losses[1]) / 2e-5 - gradient[name][place]) < 1e-6


def test_personal_data_is_found_and_masked(spark):
    filler = "some plain words here "
    texts = [f"{filler}mail a.b{i}@mail.example.com or +1 (555) 555-{1000 + i} from 10.0.0.{i} {filler}" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None), (100, ""), (101, filler)], "doc_id int, text string")
    weights = personal_data.learn_personal_data(docs)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, weights).collect()}
    assert masked[5] == f"{filler}mail <email> or <phone> from <ip> {filler}"
    assert (masked[99], masked[100], masked[101]) == (None, "", filler)


def test_overlapping_personal_data_is_masked_whole(spark):
    # Addresses and numbers are made up for the test.
    texts = {"to anna+20250112@mail.com now": "to <email> now", "john@10.0.0.1": "<email>", "a@b.com +1 555 555 1234": "<email> <phone>",
             "at +1 10.20.30.40 or": "at <phone> or"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in personal_data.mask_personal_data(docs, None).collect()] == list(texts.values())


def test_new_columns_replace_old_ones(spark):
    docs = spark.createDataFrame([("a b", "old", None)], "text string, n_tokens string, other string")
    assert count_tokens(docs, read_spec(spec("word_bpe_49k.json"))).first().asDict() == {"text": "a b", "n_tokens": 2, "other": None}


def test_vectors_of_another_length_do_not_hide_the_rest(spark):
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, 2.0]) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in near_vectors(df).collect()} == {0: 0} | dict.fromkeys(range(1, 6), 4)
    found = nearest_vectors(df, df).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(a, b) for a in range(1, 6) for b in range(1, 6) if a != b]


def test_long_numbers_are_no_addresses():
    # Made-up addresses, one of them padded with thousands of zeros.
    assert personal_data.base_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data.base_spans("9" * 5000 + ".1.1.1") == []
