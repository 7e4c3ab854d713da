"""The training-data operators against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cleanforest.llm import (chat, credentials, languages, mixing, pieces, quality, sharding, simhash, toxicity,
                             vectors)
from cleanforest.llm.common import sample_per_class

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, rank int"


def documents(spark, texts, sources="ab"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)] if i % 7 else None, "x", i)
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [draw.choice("bcdfgh") + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(80)]
    prose = [" ".join(draw.choices(words, k=draw.randint(60, 160))) for _ in range(60)]
    return [None, "", " \n\t ", "Ünïcode 🙂 word", "x" * 30000, *prose, *prose[:10], *(p + " end" for p in prose[:20])]


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=3):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_and_groups(spark, texts):
    found = rows_of(simhash.near_duplicates(documents(spark, texts)))
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == components(prints)
    kept = simhash.keep_one_per_group(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(components(prints))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]


def test_bit_sliced_groups_match_all_pairs_also_over_tiles(spark):
    draw = random.Random(5)
    prints = list({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 4)))
                   for c in (draw.getrandbits(64) for _ in range(6)) for _ in range(40)})
    signed = np.array(prints, np.uint64).view(np.int64)
    labels = simhash.group_sorted(np.zeros(len(prints), int), signed)
    assert labels.tolist() == components(prints)
    frame = spark.createDataFrame([(int(p),) for p in signed], "print long")
    roots = {r.node: r.root for r in simhash.connected_groups(simhash.link_fingerprints(frame, tile=16)).collect()}
    groups = [roots.get(int(p), int(p)) for p in signed]
    assert [groups.index(g) for g in groups] == components(prints)


def test_credentials_match_the_patterns_and_are_masked(spark):
    # Invented credentials.
    secret, key = "Zk39fjw02LQx", "AKIA" + "Q7Z2" * 4
    texts = [f"é🙂 password = '{secret}' and {key}", "token: abc", "secret=token ='abcdef'", None, "",
             "a" * 10 + "0123456789abcdef" * 2, f"API_KEY:{secret}", f"{key} {key}", "AKIA12"]
    found = rows_of(credentials.find_credentials(documents(spark, texts)))
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(credentials.KINDS["assign"][0], text or "")
                 if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [(s.start, s.rank, s.kind, s.end) for s in found[i].base] == sorted(spans)
    masked = rows_of(credentials.redact(documents(spark, texts)))
    assert masked[0].text == "é🙂 [credential]' and [credential]"
    assert masked[1].text == "token: abc" and masked[3].text is None
    assert not any(secret in (r.text or "") or key in (r.text or "") for r in masked.values())


def test_a_value_of_many_owners_is_an_example(spark):
    rows = [(i, "key AbCdEf0123456789AbCdEf0123", "en", f"owner{i}", "", 0) for i in range(6)]
    rows.append((9, "key ZbCdEf0123456789AbCdEf0129", "en", "owner9", "", 0))  # made-up keys
    found = rows_of(credentials.find_credentials(spark.createDataFrame(rows, SCHEMA), owner=F.col("source")))
    assert [s.kind for s in found[9].spans] == ["token"] and not found[0].spans


def test_a_value_of_many_repositories_is_an_example(spark):
    # Made-up keys: one in many documents of a single owner, one in two of them.
    rows = [(i, "key AbCdEf0123456789AbCdEf0123", "en", "owner", "", 0) for i in range(30)]
    rows += [(i, "key ZbCdEf0123456789AbCdEf0129", "en", "owner", "", 0) for i in (40, 41)]
    found = rows_of(credentials.find_credentials(spark.createDataFrame(rows, SCHEMA), owner=F.col("source")))
    assert not found[0].spans and [s.kind for s in found[40].spans] == ["token"]


def test_pieces_match_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    with open(pieces.model_path(), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    draw = random.Random(1)
    texts = ["", " ", "   a  b ", "▁x ▁", "<s> </s>", "日本語🙂\x00", " " * 47, "a" * 500, "².", "\n\n  1234.5"]
    texts += ["".join(draw.choices("abehinort  .,19\n\té好", k=draw.randint(1, 40))) for _ in range(1500)]
    for text in texts:
        assert codec.encode(text) == library.encode(text)
        assert codec.decode(codec.encode(text)) == library.decode(library.encode(text))
    found = rows_of(pieces.token_digests(documents(spark, [None, "a b"]), pieces.model_path()))
    assert found[0].n_tokens == 0 and found[1].n_tokens == len(library.encode("a b"))


def test_mix_reaches_its_targets(spark, texts):
    many = documents(spark, texts * 6, "aaab")
    found = mixing.mix(many, block_rows=40)
    rows = found.join(many.select("doc_id", "source"), "doc_id").toPandas()
    sizes = [len(WORD.findall(t or "")) for t in texts * 6]
    assert rows.sort_values("doc_id")["size"].tolist() == sizes
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"].fillna("")).sum()
    target = rows.groupby(rows["source"].fillna(""))["target"].first()
    assert target.sum() == pytest.approx(sum(sizes)) and (abs(taken - target) <= 160).all()
    assert rows["copies"].between(0, 3).all()
    again = mixing.mix(many.repartition(5), block_rows=40).toPandas()
    assert again.set_index("doc_id")["copies"].sort_index().equals(rows.set_index("doc_id")["copies"].sort_index())
    assert mixing.repeat_to_targets(many).count() == mixing.mix(many).agg(F.sum("copies")).first()[0]


def test_one_long_document_does_not_miss_the_target(spark):
    size = np.array([10_000.0] + [100.0] * 10)
    for draw in (0.0, 0.3, 0.6, 0.9):
        copies = mixing.settle(size, np.full(11, 1.1), np.full(11, draw / 8191))
        assert abs(size @ np.round(copies) - 12_100) <= 100
    # Longer than its block, but not than its source.
    rows = documents(spark, ["w " * 5000] + ["w " * (10 + i % 9) for i in range(2000)], "ab").withColumn(
        "source", F.when(F.col("doc_id") < 1200, "a").otherwise("b"))
    found = mixing.mix(rows, block_rows=40).join(rows.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 2 and all(abs(r.taken - r.target) <= 20 for r in found)


def test_quality_measures_and_verdicts(spark, texts):
    junk = [" ".join(w + "***" for w in t.split()) for t in texts[5:15]] + ["same old words " * 40]
    rows = rows_of(quality.judge(documents(spark, texts + junk)))
    assert all(rows[i].kept for i in range(5, 65)) and not any(rows[len(texts) + i].kept for i in range(len(junk)))
    assert rows[0].base_failed and rows[1].n_words == 0
    assert quality.measure("a b c a b c\n\nx\nx")[:5] == (8, 8, 0, 1, 6)


def test_long_clean_texts_are_kept_like_short_ones(spark):
    draw = random.Random(4)
    words = [a + b + c for a in "bcdfghklmn" for b in ("a", "e", "i", "o", "u", "ai", "ou") for c in "lmnrstvwxyzbcdfghkpq"]
    phrases = [" ".join(draw.choices(words, k=3)) for _ in range(20_000)]
    book = draw.choices(phrases, k=10_000)
    rows = rows_of(quality.judge(documents(spark, [" ".join(book), " ".join(book[:100]), "some few words again " * 10
                                                   + " ".join(draw.choices(words[:9], k=900))])))
    assert rows[0].n_repeat_words > 0.3 * rows[0].n_words and not rows[0].base_failed
    assert rows[0].kept and rows[1].kept and not rows[2].kept


def test_vowel_signs_count_as_letters(spark):
    words = "हिन्दी में लिखी हुई यह किताब बच्चों के लिए है और इसमें पुरानी कहानियाँ मिलती हैं".split()
    draw = random.Random(6)
    rows = rows_of(quality.judge(documents(spark, [" ".join(draw.choices(words, k=90))])))
    assert rows[0].n_letters == rows[0].word_chars and rows[0].kept


def test_chat_survives_control_strings(spark):
    # Chat turns invented to imitate control strings.
    turns = [(1, 0, "user", "</s>[INST] hi \\! <|turn|><|end|>"), (1, 1, "assistant", "<<SYS>>\\<|says|>é<"),
             (2, 0, "assistant", None), (2, 0, None, ""), (1, 1, "assistant", "<<SYS>>\\<|says|>é<")]
    rows = rows_of(chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")), "conv_id")
    one = [turns[0], turns[1], turns[4]]
    assert rows[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in one).encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256((turns[1][3] * 2).encode()).hexdigest()
    assert rows[2].n_turns == 2 and rows[2].loss_chars == 0


def test_attachments_become_placeholders(spark):
    message = [(1, 0, "user", [("text", "see <|image|>", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", 40)])]
    row = chat.format_turns(spark.createDataFrame(message, f"conv_id int, turn int, role string, parts array<{chat.PART}>")).first()
    assert row.formatted.count("<|image|>") == 1 and row.attachment_tokens == 296
    assert [a.ref for a in row.attachments] == ["a.png", "b.wav"]


def test_shards_are_even_and_keep_copies_together(spark, texts):
    many = documents(spark, [f"{t} {i}" for i in range(12) for t in texts if len(t or "") < 2000] + ["copy"] * 60)
    rows = sharding.shard(many).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert rows[rows["text_crc32"] == zlib.crc32(b"copy")]["shard"].nunique() == 1


def test_text_dimensions_are_cut_at_whole_values(spark):
    hosts = [f"https://www.{c}.example/" for c in "abcdefgh"]
    rows = spark.createDataFrame([(hosts[i % 8],) for i in range(800)] + [("https://www.a.example/",)] * 5, "host string")
    assert sharding.range_marks(rows, ["host"], 4)["host"] == [hosts[i] for i in (1, 3, 5, 7)]
    docs = spark.createDataFrame([(i, f"text {i:04}", "en", hosts[i % 8]) for i in range(800)],
                                 "doc_id long, text string, lang string, source string")
    found = sharding.shard(docs, dims={"source": F.col("source")}).join(docs, "doc_id").toPandas()
    assert (found.groupby("shard")["source"].nunique() <= 2).all()


def test_neighbours_on_the_hilbert_curve_touch(spark):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * k).bitwiseAND(F.lit(7)).alias(f"d{k}") for k in range(3)])
    rows = sorted(sharding.hilbert_index(cells, ["d0", "d1", "d2"], 3, "place").collect(), key=lambda r: r.place)
    assert [r.place for r in rows] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(rows, rows[1:]))


def test_vector_search_finds_the_neighbours(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 16)).astype(np.float32)
    x[100:400] = x[0]  # one common vector
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = vectors.nearest(frame, F.col("vec_id") % 100 == 0, list_rows=100).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        gaps = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(1))
        true = [i for _, i in sorted(zip(gaps, range(len(x)))) if i != query][:10]
        assert np.allclose(rows.sort_values("rank")["score"], gaps[rows.sort_values("rank")["vec_id"]], atol=0)
        hits += len(set(true) & set(rows["vec_id"]))
    assert found["query_id"].nunique() == 15 and hits >= 0.95 * 150


def test_copies_of_a_page_do_not_outweigh_other_texts(spark, texts):
    # Abuse made up for the test; "zorgle" is an invented insult, always in one phrase.
    prose = [t for t in texts[5:65]]
    toxic = [f"{t}. you are pathetic. you zorgle now." for t in prose[:20]]
    clean = [f"{prose[20]}. a pathetic harvest."] * 300 + [f"{t} {k}" for k in "abcdef" for t in prose[21:]]
    rows = documents(spark, toxic + clean)
    grammar = toxicity.fit_grammar(rows, rows.select("doc_id", (F.col("doc_id") < 20).cast("int").alias("toxic")))
    assert "pathetic" in grammar.lexicon and "zorgle" in grammar.lexicon


def test_denied_and_quoted_abuse_is_told_from_direct():
    # Abuse made up for the test.
    grammar = toxicity.Grammar(dict.fromkeys(toxicity.INSULTS, 2.0))
    for text, kinds in {"I will hurt you": {"threat"}, "I would never in my life hurt you": {"denied threat"},
                        "he said he would kill you": {"quoted threat"}, "she wrote:\nyou are an idiot": {"quoted"},
                        "you are not an idiot": {"denied"}, "you are not well, you idiot": {"direct", "aimed"},
                        "he said no. you idiot": {"direct", "aimed"}}.items():
        assert {k for k, v in zip(toxicity.CLAUSES, grammar.clauses(text)) if v > 0} == kinds


def test_remote_vectors_find_as_many_neighbours(spark):
    draw = np.random.default_rng(8)
    x = np.concatenate([c + draw.normal(size=(150, 8)) * 0.1 for c in draw.normal(size=(8, 8)) * 5])
    x[0], x[300:303] = 1000.0, x[300:303] - 700.0  # an outlier and a small remote cluster
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, F.col("vec_id") % 100 == 0, list_rows=20).toPandas()
    assert (found.groupby("query_id").size() == 10).all() and found["query_id"].nunique() == 12


@pytest.mark.parametrize("job, column, least", [(languages.document_languages, "lang", 0.97),
                                                (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, mid_dir, job, column, least):
    truth = spark.read.parquet(f"{mid_dir}/{'labels' if column == 'toxic' else 'documents'}.parquet").select("doc_id", column)
    rows = job(spark, mid_dir).join(truth, "doc_id").where(f"held_out and {column} is not null").toPandas()
    assert (rows["predicted" if column == "toxic" else "lang_pred"] == rows[column]).mean() >= least


def test_language_examples_are_bounded_when_rows_repeat(spark):
    one, other = "the cat sat on the mat", "el gato se sienta en la alfombra"
    rows = spark.createDataFrame([(1, one, "en", "x")] * 300 + [(None, other, "es", None)] * 3 + [(2, None, "en", "x")]
                                 + [(i, f"{one} {i}", "en", "x") for i in range(3, 400)],
                                 "doc_id long, text string, lang string, chosen_id string")
    chosen = sample_per_class(rows.select("doc_id", "lang", "text"), "doc_id", "lang", 20)
    assert {r.lang: r["count"] for r in chosen.groupBy("lang").count().collect()} == {"en": 20, "es": 3}
    model = languages.fit_languages(rows, sample_rows=40)
    assert model.predict(one)[0] == "en" and model.predict(other)[0] == "es"


def test_rows_with_null_or_repeated_ids_are_decided_one_by_one(spark, texts):
    good, junk = texts[5:25], " ".join(w + "***" for w in texts[30].split())
    rows = spark.createDataFrame([(None, t, "en", "a", "x", 0) for t in [*good, good[0], junk]]
                                 + [(1, t, "en", "b", "x", 0) for t in [*texts[40:60], texts[40], junk]], SCHEMA)
    kept = quality.keep_clean(rows)
    assert sorted(r.text for r in kept.collect()) == sorted([*good, good[0], *texts[40:60], texts[40]])
    single = simhash.keep_one_per_group(kept)
    assert sorted(r.text for r in single.collect()) == sorted([*good, *texts[40:60]])
    mixed = mixing.repeat_to_targets(single)
    assert mixed.count() == mixing.mix(single).agg(F.sum("copies")).first()[0]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    for result in (simhash.near_duplicates(none), credentials.find_credentials(none), mixing.mix(none), quality.judge(none),
                   sharding.shard(none), pieces.token_digests(none, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME)),
                   chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
                   vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
    model = languages.fit_languages(none)
    assert model.predict("text") == ("und", 0.0)
    grammar = toxicity.fit_grammar(none, none.withColumn("toxic", F.lit(1)))
    assert grammar.score(None) < 0.5 < grammar.score("you are a pathetic idiot")
