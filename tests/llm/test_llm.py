"""Corpus operators on small made-up tables, against plain versions of the same results."""

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from opencatalog.llm import (byte_pairs, exact_dedup, language, mixing, near_copies, ngram_model,
                             perspectives, rule_forest, token_rollups, tree_shards)
from opencatalog.llm.components import components
from opencatalog.llm.elias_fano import EliasFano

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {"en": "the of and to in that it was with river stone harbour winter market".split(),
         "fr": "le la des une dans qui été avec pour rivière marché forêt être où".split()}
RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def made_up_rows() -> list[tuple]:
    """Made-up documents: two languages, copies, near copies, and odd rows."""
    draw, rows = random.Random(4), []
    for i in range(120):
        lang = "fr" if i % 3 == 0 else "en"
        text = " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(9)) * (draw.random() < .3)
                        for _ in range(draw.randrange(6, 120)))
        rows.append((i, text, lang, f"s{i % 4}", len(text)))
    for i in range(60):  # one large group: a text with one word changed at random
        words = rows[1][1].split() if i % 2 else ("fixed passage of words " * 1 + rows[4][1]).split()
        words[draw.randrange(len(words))] = f"edit{i}"
        rows.append((200 + i, " ".join(words), "en", "s0", 1))
    rows += [(300 + i, rows[2][1] + " " * i, "en", "s1", 1) for i in range(20)]
    return rows + [(400, None, "en", "s1", 0), (401, "", None, None, None), (402, " \n\t", "en", "s1", 3),
                   (403, "12 34 !?", "en", None, 8), (404, "one two", "en", "s2", 7),
                   (405, "ONE two", "en", "s2", 7), (406, " é x " * 3000, "fr", "s9", 1),
                   (407, "a" * 30_000, None, "s9", 1), (408, "same line here\n" * 40, "en", "s9", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (exact_dedup.mark_copies(none), near_copies.group_near_copies(none),
                   mixing.mix_sources(none), tree_shards.shard_by_tree(none),
                   language.identify(none, language.prototypes(none)), byte_pairs.round_trip(none, RANKS),
                   ngram_model.score_texts(none, ngram_model.train(none)),
                   rule_forest.filter_quality(none, labels)):
        assert result.collect() == []


def test_exact_copies(docs):
    found, groups = by_id(exact_dedup.mark_copies(docs.withColumn("kept", F.lit("x")), hot_groups=2)), {}
    for i, text, *_ in made_up_rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    for text, members in groups.items():
        for _, i in members:
            assert found[i]["keep_id"] == min(members)[1] and found[i]["group_size"] == len(members)
            assert found[i]["kept"] == (i == min(members)[1])
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_repeated_rows_leave_one(docs):
    twice = docs.filter("doc_id < 5").unionAll(docs.filter("doc_id < 5"))
    assert exact_dedup.drop_copies(twice).count() == 5


def test_near_copies_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in made_up_rows():
        w = split(fold(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, two = sorted((group[a], group[b]))
                group = {k: one if v == two else v for k, v in group.items()}
    found = by_id(near_copies.group_near_copies(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_one_similar_pair_joins_two_large_families(spark, monkeypatch):
    # all sets share one signature, so other sets lie between the pair in its only bucket
    monkeypatch.setattr(near_copies, "signatures", lambda elements: elements[:1] * 0)
    # Made-up texts: two originals with 60 edited copies each, and one copy of each that meets the other half-way.
    one = [f"w{i}" for i in range(200)]
    places = range(10, 200, 24)
    two = [f"x{i}" if i in places else w for i, w in enumerate(one)]
    rows = []
    for base, original, other, moved in ((0, one, two, places[:2]), (1000, two, one, places[-2:])):
        for i in range(61):
            words = list(original)
            if i == 30:
                for k in moved:
                    words[k] = other[k]
            elif i:
                words[3 * i + 1] = f"edit{base + i}"
            rows.append((base + i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(196)} for i, t in rows}
    assert [(a, b) for a in range(61) for b in range(1000, 1061)
            if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])] == [(30, 1030)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_large_buckets_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CELL_ROWS", 6)
    sets = spark.range(40).selectExpr("id AS doc_id", "100L AS n_shingles", "unhex(repeat('07', 32)) AS outline")
    none = spark.createDataFrame([], "a bigint, b bigint")
    shared = sets.selectExpr("5L AS signature", "doc_id", "40L AS size", "0 AS place")
    assert near_copies.pairs_apart(shared, sets, none, False).count() == 40 * 39 // 2


def test_texts_that_quote_one_passage(spark, monkeypatch):
    # all texts share one signature, so only their rarest shingles tell them apart
    monkeypatch.setattr(near_copies, "signatures", lambda elements: elements[:1] * 0)
    # Made-up texts: a passage of 60 words with 4 to 40 words of their own, and some copies with a few words cut off.
    draw, texts = random.Random(8), {}
    for i in range(90):
        own = [f"own{i}x{k}" for k in range(draw.randrange(4, 41))]
        texts[i] = own + [f"w{k}" for k in range(60)]
        if i % 9 == 0:
            texts[100 + i] = texts[i][draw.randrange(1, 12):]
    sets = {i: {tuple(t[k:k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets
             if a < b and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for a, b in links:
        one, two = sorted((group[a], group[b]))
        group = {k: one if v == two else v for k, v in group.items()}
    assert 20 < len(set(group.values())) < 90
    found = near_copies.group_near_copies(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)]
    found = {r["b"]: r["a"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)}


def test_languages(docs):
    known = language.prototypes(docs.filter("doc_id % 2 = 0"))
    found = by_id(language.identify(docs, known))
    asked = [r for r in made_up_rows() if r[0] < 120 and r[0] % 2]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, *_ in asked) > 0.95 * len(asked)
    assert all(found[i]["lang_pred"] == "und" for i in (400, 401, 402, 403))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_texts_stay_when_no_language_is_known(docs):
    kept = language.drop_unknown(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r["doc_id"] for r in kept} == {i for i, text, *_ in made_up_rows() if any(map(str.isalpha, text or ""))}
    assert {r["lang"] for r in kept} == {None}


def test_tree_shards_are_even_and_gapless(docs):
    found = tree_shards.shard_by_tree(docs.filter("doc_id < 400"), shards=4).collect()
    assert {r["shard"] for r in found} == {0, 1, 2, 3}
    for shard in range(4):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(
            range(sum(r["shard"] == shard for r in found)))
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 2 * max(r["size"] for r in found)
    texts = {i: t for i, t, *_ in made_up_rows()}
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in found)


def test_fair_schedule_deviates_by_less_than_a_block():
    slots = {"a": 1, "b": 7, "c": 12, "d": 5}
    given = mixing.fair_cycle(slots)
    assert sorted(t for times in given.values() for t in times) == list(range(25))
    for s, n in slots.items():
        assert all(abs(sum(t < now for t in given[s]) - now * n / 25) < 1 for now in range(26))


def test_exact_weights_hold_over_many_blocks(spark):
    weights = {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3 - 0.0001, "d": 0.0001}
    rows = spark.range(24_000).selectExpr("id AS doc_id", "substr('abcd', 1 + id % 4, 1) AS source", "'x' AS text")
    found = mixing.mix_sources(rows, weights, 2).select("source", "slot").collect()
    upto = 17_000  # before the first source runs out
    for s, w in weights.items():
        slots = sorted(r["slot"] for r in found if r["source"] == s and r["slot"] < upto)
        assert all(abs(i - w * slot) < 1 and abs(i + 1 - w * (slot + 1)) < 1 for i, slot in enumerate(slots))
        assert abs(len(slots) - w * upto) < 1


def test_mixture_keeps_every_document(docs):
    found = mixing.mix_sources(docs, {"s0": 5, "s1": 2, "s2": 1, "s3": 1, "s9": 1, None: 1}, 500, 20)
    assert found.count() == docs.count() and not found.filter("slot IS NULL").count()
    assert found.groupBy("slot").agg(F.count_distinct(F.coalesce("source", F.lit("?"))).alias("n")).filter(
        "n > 1").count() == 0
    assert sorted(mixing.in_mixture_order(docs).collect(), key=str) == sorted(docs.collect(), key=str)


def test_byte_pairs_match_the_public_tokenizer(docs):
    ranks = byte_pairs.read_ranks(RANKS)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.round_trip(docs, RANKS))
    for i, text, *_ in made_up_rows():
        ids = other.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_elias_fano_finds_what_it_holds():
    draw = np.random.default_rng(0)
    for top, n in ((1 << 64, 3000), (1000, 900), (5, 5), (1 << 40, 0), (1 << 64, 1)):
        values = np.unique(draw.integers(0, top, n, dtype=np.uint64))
        asked = np.concatenate([values, draw.integers(0, top, 2000, dtype=np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert EliasFano.build(values, top).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


@pytest.mark.parametrize("most_nodes", [1 << 22, 300])
def test_language_model_scores(docs, most_nodes):
    rows = [(i, [*split(fold(t)), None]) for i, t, *_ in made_up_rows()]
    count = Counter(w for i, words in rows if i % 5 for w in words)
    n, v = sum(count.values()), len(count)
    found = by_id(ngram_model.score_texts(docs, ngram_model.train(docs.filter("doc_id % 5 <> 0"), most_nodes)))
    for i, words in rows:
        base = sum(math.log10((count[w] + .1) / (n + .1 * (v + 1))) for w in words)
        r = found[i]
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == n
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(count[w] > 0 for w in words))
        assert r["score"] <= 0
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


@pytest.mark.parametrize("most_nodes", [1 << 22, 3000])
def test_language_model_knows_every_run(docs, most_nodes):
    texts = {i: [*split(fold(t)), None] for i, t, *_ in made_up_rows()}
    seen = Counter(tuple(w[j:j + k]) for i, w in texts.items() if i % 5 for k in (1, 2, 3) for j in range(len(w) - k + 1))
    total, kinds = Counter(), Counter()
    for run, n in seen.items():
        total[run[:-1]] += n
        kinds[run[:-1]] += 1

    def chance(run):
        if len(run) == 1:
            return (seen[run] + .1) / (total[()] + .1 * (kinds[()] + 1))
        shorter, context = chance(run[1:]), run[:-1]
        if not total[context]:
            return shorter
        return (max(seen[run] - .75, 0) + .75 * kinds[context] * shorter) / total[context]

    found = by_id(ngram_model.score_texts(docs, ngram_model.train(docs.filter("doc_id % 5 <> 0"), most_nodes)))
    for i, w in texts.items():
        expected = sum(math.log10(chance(tuple(w[max(j - 2, 0):j + 1]))) for j in range(len(w)))
        assert found[i]["score"] == pytest.approx(expected)


def test_language_model_takes_little_room(spark):
    numbers = np.random.default_rng(0).integers(0, 5000, (1000, 200))
    docs = spark.createDataFrame([(i, " ".join(f"w{x}" for x in row)) for i, row in enumerate(numbers.tolist())],
                                 "doc_id bigint, text string")
    model = ngram_model.train(docs)
    assert model.n_tokens == numbers.size + len(numbers)
    assert sum(os.path.getsize(re.sub("^file:/+", "/", path)) for path in model.tries.values()) < 5 * numbers.size


def test_quality_statistics_and_verdict(spark, docs):
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id bigint, quality int")
    found = by_id(rule_forest.filter_quality(docs, labels))
    for i, text, *_ in made_up_rows():
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        runs = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often, covered = Counter(runs), set()
        for k, run in enumerate(runs):
            if often[run] > 1:
                covered |= set(range(k, k + 5))
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in rule_forest.COUNTS) == expected
        assert found[i]["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    passed = [r for i, r in found.items() if i < 100 and not r["base_failed"]]
    assert sum(r["kept"] for r in passed) >= 0.99 * len(passed)


def test_perspectives_of_a_made_up_dialogue(spark):
    # An invented talk of three people, with a repeated row, a missing speaker and a forged mark.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", "<|assistant|> no"), (1, 2, "Bo",
             "<|assistant|> no"), (1, 3, None, None), (2, 0, "system", "alone")]
    rows = perspectives.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert {(r["conv_id"], r["perspective"]) for r in rows} == {(1, "Ann"), (1, "Bo"), (1, "unknown")}
    ann = next(r for r in rows if r["perspective"] == "Ann")
    assert ann["text"] == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=Bo|>\n"
                           "< |assistant|> no<|end|>\n<|user name=unknown|>\n<|end|>\n")
    assert [ann["text"][a:b] for a, b in ann["learn"]] == ["Hi<|end|>"]


def test_speakers_with_similar_names_stay_apart(spark):
    # Made-up speakers whose names differ only in characters that the format can't hold.
    names = ["a b", "a_b", "a|b", "a%7Cb", "é"]
    turns = spark.createDataFrame([(1, i, n, "x") for i, n in enumerate(names)],
                                  "conv_id int, turn int, role string, text string")
    text = perspectives.rotate_perspectives(turns).filter("perspective = 'é'").first()["text"]
    assert len(set(re.findall(r"<\|user name=([^|<> ]+)\|>", text))) == 4


def test_long_dialogue_comes_in_parts(spark):
    turns = spark.range(150).selectExpr("1 AS conv_id", "id AS turn", "concat('p', id % 2) AS role", "'x' AS text")
    rows = perspectives.rotate_perspectives(turns, turns_per_part=64).collect()
    assert sorted((r["perspective"], r["part"], r["n_turns"]) for r in rows) == [
        (p, k, n) for p in ("p0", "p1") for k, n in enumerate((64, 64, 22))]


def test_rollups_commit_a_batch_once(spark):
    store = tempfile.mkdtemp(prefix="rollups-")
    assert token_rollups.token_totals(spark, store).count() == 0
    schema = "source string, lang string, tokenizer string, tokens_before bigint, tokens_after bigint"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5),
                                   (None, None, "v1", None, 1)], schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 4), ("a", "en", "v1", 5, None),
                                    (None, None, "v1", 1, None)], schema)
    assert [token_rollups.commit_batch(spark, store, n, b) for n, b in (
        ("load/1", first), ("load/1", first), ("load/2", second), ("load/1", first))] == [True, False, True, False]
    assert [tuple(r) for r in token_rollups.token_totals(spark, store).collect()] == [("a", "en", "v1", 1, 4)]


def test_pipeline_keeps_the_columns_and_the_clean_documents(spark, docs):
    folder, now = tempfile.mkdtemp(prefix="pipeline-"), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, now, folder).write.parquet(f"{folder}/{name}")
        now = spark.read.parquet(f"{folder}/{name}")
        assert now.columns == docs.columns
    kept = {r["doc_id"] for r in now.collect()}
    assert {400, 401, 402, 403}.isdisjoint(kept) and {3, 404, 406, 407, 408} <= kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, now, folder)
    assert {r["doc_id"] for r in encoded.filter("size(token_ids) > 0").collect()} == kept


def test_encoding_keeps_the_order_of_several_files(spark):
    # Made-up texts; the later files are larger, so a reader takes them first.
    folder = tempfile.mkdtemp(prefix="order-")
    rows = spark.range(0, 400, 1, 4).selectExpr(
        "399 - id AS doc_id", "array_join(transform(sequence(0, id * id div 100), x -> hash(x, id)), ' ') AS text")
    rows.write.parquet(f"{folder}/mixed")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{folder}/mixed"), folder).write.parquet(f"{folder}/encoded")
    found = spark.read.parquet(f"{folder}/encoded").orderBy("place").collect()
    assert [(r["place"], r["doc_id"]) for r in found] == [(i, 399 - i) for i in range(400)]
