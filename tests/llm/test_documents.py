"""Operators on documents against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from officeflow.llm import decontamination, language, packing, ppm, quality, simhash, spotsigs, tokenfiles, tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string"


def made_up(n: int, seed: int = 0) -> list[str]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(300)]
    return [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up(60)
    texts += [texts[0], texts[1] + " more", None, "", " ", "a  b\n\n c\t", "Ünï <|endoftext|> it's", "x " * 9000]
    return spark.createDataFrame([(i * 3, t, None, None, None, "clash") for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def plain_ids():
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        tokenizer = tokens.Encoder(file.read()).tokenizer
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, plain_ids, scratch):
    tokenfiles.write_token_files(docs.repartition(5), scratch + "/ids", end_id=2)
    at = 0
    for text, got in zip([r["text"] for r in docs.orderBy("doc_id").collect()],
                         tokenfiles.read_token_files(spark, scratch + "/ids").orderBy("doc_id").collect(), strict=True):
        ids = [*plain_ids(text), 2]
        assert (got["start"], got["n_tokens"]) == (at, len(ids))
        assert np.frombuffer(got["ids"], "<u4").tolist() == ids
        at += len(ids)


@pytest.mark.parametrize("specials", [False, True])
def test_special_strings_as_text_or_tokens(specials):
    from tokenizers import Tokenizer

    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = not specials
    texts = ["a<|endoftext|> b", "<|endoftext|>", "some plain words", "<|endof text|>"]
    got = tokens.Encoder(definition, specials).encode(texts)
    assert [x.tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert (50256 in got[0]) == specials


def test_ids_of_any_white_space_and_punctuation():
    from tokenizers import Tokenizer

    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    plain, pick = Tokenizer.from_str(definition), random.Random(3)
    plain.encode_special_tokens = True
    # Made up for the test: no real text mixes white space and marks like this.
    marks = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0", " ", " ", "\n", *"aß½7三,.-'_”", "'s", "$%", "<|endoftext|>"]
    texts = ["".join(pick.choices(marks, k=pick.randint(0, 12))) for _ in range(5000)]
    got = tokens.Encoder(definition).encode([*texts, None])
    assert [x.tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]


def test_known_words_are_not_encoded_again(monkeypatch):
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    asked, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: asked.append(text) or ids_of(text))
    encoder.encode(["A title\n\nSome words,  and  others!?\n\n"])
    assert asked
    asked.clear()
    encoder.encode(["Some title\n\nA words,  and  others\n\n", "A title!?\n\nSome words\n\n"])
    assert not asked


def test_texts_without_letters_have_no_language(spark):
    texts = ["½ ² ①", "12", None, "Words."]
    got = spark.createDataFrame([(t,) for t in texts], "text string") \
        .select(language.detect({"en": b"words of a language"})("text")["lang"]).collect()
    assert [r[0] for r in got] == ["und", "und", "und", "en"]


def test_code_lengths_are_optimal_within_the_limit():
    fibonacci = [1, 1]
    while len(fibonacci) < 30:
        fibonacci.append(sum(fibonacci[-2:]))
    lengths = tokenfiles.code_lengths(np.array(fibonacci), 10)
    assert lengths.max() == 10 and sum(2.0 ** -lengths) == 1
    assert tokenfiles.code_lengths(np.array([5, 2, 1, 1]), 20).tolist() == [1, 2, 3, 3]
    assert tokenfiles.code_lengths(np.array([7])).tolist() == [1]


def test_packing_is_gapless_and_tight(docs, plain_ids):
    rows = packing.pack(docs.repartition(40), end_id=0, length=256).collect()
    held, total = defaultdict(list), 0
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in held.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    for d in docs.collect():
        mine = sorted((r for r in rows if r["doc_id"] == d["doc_id"]), key=lambda r: r["piece"])
        ids = b"".join(r["ids"] for r in mine)
        assert np.frombuffer(ids, "<u4").tolist() == [*plain_ids(d["text"]), 0]
        assert all(r["length"] == 256 for r in mine[1:])
        assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in mine)
        total += len(ids) // 4
    together = max(packing.best_fit([r["length"] for r in rows], 256)) + 1
    assert len(held) <= 1.05 * together


def test_packing_is_tight_when_lengths_come_in_clusters(spark):
    long, short = (spark.range(400, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" x"), n).alias("text"))
                   for n in (149, 89))
    rows = packing.pack(long.union(short), end_id=0, length=256).collect()
    together = max(packing.best_fit([r["length"] for r in rows], 256)) + 1
    assert len(rows) == 800 and len({r["sequence_id"] for r in rows}) <= 1.05 * together


def test_near_duplicates_equal_brute_force(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, distance=12).collect()}
    prints = {r["doc_id"]: simhash.fingerprint((r["text"] or "").encode()) for r in docs.collect()}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 12)
    assert {d: r["component_id"] for d, r in got.items()} == group
    assert {d: r["fingerprint"] for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}


def test_keep_first_handles_missing_and_repeated_ids(spark):
    text = "one two three four five six"
    rows = [(5, text), (5, text), (5, "other words"), (None, text), (None, None), (9, text), (7, "")]
    frame = spark.createDataFrame([(i, t, None, None, None, "x") for i, t in rows], SCHEMA)
    kept = simhash.keep_first(frame)
    assert kept.columns == frame.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {None: 2, 5: 1, 7: 1}


def test_dropped_ids_leave_exactly(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    groups = simhash.near_duplicates(docs).collect()
    first = sorted(r["doc_id"] for r in groups if r["doc_id"] == r["component_id"])
    assert len(first) < len(groups)
    assert sorted(r["doc_id"] for r in simhash.keep_first(docs).select("doc_id").collect()) == first


def test_word_model_and_probabilities(docs):
    marked = docs.withColumn("held_out", F.col("doc_id") % 2 == 0)
    rows = {r["doc_id"]: r for r in ppm.score(marked).collect()}
    words = {r["doc_id"]: [*(r["text"] or "").lower().split(), None] for r in docs.collect()}
    seen = Counter(w for d, ws in words.items() if d % 2 for w in ws)
    n, kinds = sum(seen.values()), len(seen)
    for d, ws in words.items():
        base = sum(np.log10((seen[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in ws)
        assert rows[d]["base_score"] == pytest.approx(base)
        assert (rows[d]["n_tokens"], rows[d]["n_known"]) == (len(ws), sum(seen[w] > 0 for w in ws))
        assert rows[d]["score"] < 0


def test_trie_probabilities_sum_to_one():
    text = np.frombuffer(ppm.END * ppm.ORDER + "".join(made_up(40)).encode(), np.uint8)
    keys = ppm.contexts(text, 0, len(text) - ppm.ORDER)
    parts = []
    for order in range(ppm.ORDER + 1):
        key, n = np.unique(keys & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True)
        owner = np.unique(key >> np.uint64(8), return_inverse=True)[1]
        total, kept = np.bincount(owner, n)[owner], n > 1
        parts.append((np.full(kept.sum(), order), key[kept], n[kept], total[kept]))
    trie = ppm.Trie(*map(np.concatenate, zip(*parts, strict=True)))
    for context in (b"abcdefg", b"zzzzzz", b"zzzabc", b" a b c", ppm.END * ppm.ORDER):
        before = int.from_bytes(context[-ppm.ORDER:], "big")
        assert (10 ** trie.score(np.array([before << 8 | b for b in range(256)], np.uint64))).sum() == pytest.approx(1)


def test_scores_are_those_of_one_trie_of_all_training_texts(docs):
    rows = {r["doc_id"]: r["score"] for r in ppm.score(docs.withColumn("held_out", F.col("doc_id") % 2 == 0)).collect()}

    def keys(texts):
        return [ppm.contexts(np.frombuffer(ppm.END * ppm.ORDER + b" ".join(words) + ppm.END, np.uint8), 0,
                             len(b" ".join(words)) + 1) for words in texts]

    texts = {d["doc_id"]: (d["text"] or "").encode().lower().split() for d in docs.collect()}
    seen = np.concatenate(keys(t for d, t in texts.items() if d % 2))
    trie = ppm.Trie(*ppm.nodes(seen, np.ones(len(seen)), range(ppm.ORDER + 1)))
    for doc, one in zip(texts, keys(texts.values()), strict=True):
        assert rows[doc] == pytest.approx(trie.score(one).sum(), rel=1e-5)


def test_rare_contexts_of_a_large_corpus_predict(spark):
    phrase = "jovial wizards"
    rows = spark.range(60).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 36, F.repeat(F.lit("a"), 1_000_000))
                                  .otherwise(phrase).alias("text"), (F.col("id") == 59).alias("held_out"))
    score = ppm.score(rows).where("held_out").first()["score"]
    assert score > -1.5  # each byte all but certain, the first apart


def test_items_are_found_by_exact_containment(spark):
    texts = made_up(80, 3)
    items = [" ".join(t.split()[:40]) for t in made_up(200, 7) if len(t.split()) >= 5][:20]
    texts += [f"{texts[i]} {item.upper()}, {texts[i + 1]}" for i, item in enumerate(items)]
    texts += [items[0][: len(items[0]) // 2], None, ""]
    found = decontamination.find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id bigint, text string"))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    assert len(want) >= 20 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_documents_with_items_go_alone_without_or_with_repeated_ids(spark, scratch):
    texts = made_up(30, 5)
    item = next(t for t in texts if len(t.split()) >= 10)
    rest = [t for t in texts if item not in t]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{rest[0]} {item}", 1), (None, rest[1], 2), (None, None, 3), (7, f"{item} {rest[2]}", 4),
            (7, rest[3], 5), (8, rest[4], 6)]
    left = decontamination.without_items(
        spark, spark.createDataFrame(rows, "doc_id bigint, text string, slot int"), scratch)
    assert sorted(r["slot"] for r in left.collect()) == [2, 3, 5, 6]


def test_classifiers_on_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rated = quality.quality_job(spark, medium).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rated]) > 0.85
    found = language.language_job(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    assert np.mean([r["lang"] == r["lang_pred"] for r in found.where("held_out").collect()]) > 0.95


def test_classifiers_without_labels(spark, docs):
    none = docs.limit(0)
    assert {r["x"]["lang"] for r in docs.select(language.detect(language.learn(none))("text").alias("x")).collect()} == {"und"}
    model = quality.learn(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r["x"] for r in docs.select(quality.rate(model, "text").alias("x")).collect()} == {0.5}


def test_signatures(spark, docs):
    rows = docs.withColumn("found", spotsigs.signatures(F.col("text"))) \
        .withColumn("print", spotsigs.fingerprint(F.col("found"))).collect()
    assert rows[0]["print"] == rows[60]["print"] != rows[1]["print"]
    assert all(bool(r["print"]) == bool(re.search(r"[^\W_]", r["text"] or "")) for r in rows)
    pair = spark.createDataFrame([(list(range(0, 80)), list(range(20, 100))), ([], []), ([1], []), ([1], list(range(50)))],
                                 "a array<bigint>, b array<bigint>")
    assert [r[0] for r in pair.select(spotsigs.likeness(F.col("a"), F.col("b"))).collect()] == [0.6, 1.0, 0.0, 0.02]


def test_similar_pairs_equal_brute_force(spark):
    pick = random.Random(5)
    sets = [pick.sample(range(40), pick.randint(0, 12)) for _ in range(120)]
    sets += [list(range(100, 110)), list(range(100, 107)), list(range(100, 105))]
    frame = spark.createDataFrame(list(enumerate(sets)), "doc_id bigint, found array<bigint>")
    for minimum in (0.3, 0.5, 0.7):
        want = {(a, b): len({*x} & {*y}) / len({*x} | {*y}) for b, y in enumerate(sets) for a, x in enumerate(sets[:b])
                if x and y and len({*x} & {*y}) / len({*x} | {*y}) >= minimum}
        assert want and {(r["a"], r["b"]): r["likeness"] for r in spotsigs.similar_pairs(frame, minimum).collect()} == want


def test_empty_tables(docs, scratch, spark):
    none = docs.limit(0)
    assert packing.pack(none, 0).count() == simhash.near_duplicates(none).count() == 0
    assert ppm.score(none.withColumn("held_out", F.lit(False))).count() == 0
    tokenfiles.write_token_files(none, scratch + "/none", 2)
    assert tokenfiles.read_token_files(spark, scratch + "/none").count() == 0
