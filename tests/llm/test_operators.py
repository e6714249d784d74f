"""Every operator on small made-up rows against plain Python, with nulls, ties and repeats.

The credentials, cards and insults below are made up for these tests.
"""

import hashlib
import os
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from specimatch.llm import queries
from specimatch.llm.decontamination import find_leaks
from specimatch.llm.exact_topk import exact_top_k
from specimatch.llm.licences import scan_licences
from specimatch.llm.mixing import mix_sources, repeated
from specimatch.llm.personal_data import find_personal_data
from specimatch.llm.quality import FactorisationMachine, score_quality, train_quality
from specimatch.llm.secret_scan import find_secrets, secret_spans
from specimatch.llm.simhash import drop_near_copies, fingerprint, simhash_groups
from specimatch.llm.token_files import Encoder, read_token_files, write_token_files
from specimatch.llm.toxicity import GRAMMAR, ToxicityModel, compose, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, label string, words string"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_licence_places_and_labels(spark):
    texts = ["Under the MIT License. MIT license!", "the Apache, License", "cc by-nc 4.0", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "mit and license",
             "x " * 20_000 + "GNU General Public License"]
    got = {r["doc_id"]: r for r in scan_licences(documents(spark, texts)).collect()}
    named = {i: [tuple(n) for n in r["named"]] for i, r in got.items()}
    assert named == {0: [("mit", 2), ("mit", 4)], 1: [("apache", 1)], 2: [("cc-by", 0)], 3: [], 4: [], 5: [],
                     6: [], 7: [("gpl", 20_000)]}
    assert got[2]["worded"] == ["cc-by-nc"] and got[5]["worded"] == ["mit"]
    assert got[3]["n_words"] == 0 and got[3]["score"] == 0 and got[0]["score"] == pytest.approx(1)


def test_personal_data_spans_and_checks(spark):
    texts = ["mail a.b@mail.example.com_x@y.org", "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 or 4111111111111112", "é call +1 (415) 555-0100!",
             "GB82WEST12345698765432 GB83WEST12345698765432", None, "1" * 50_000, "a" * 100_000 + "@"]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
           for r in find_personal_data(documents(spark, texts)).collect()}
    assert got[0] == [("email", 5, 25), ("email", 25, 33)]
    assert got[1] == [("ip", 5, 13), ("ip", 32, 39), ("ip", 40, 47)]
    assert ("card", 5, 24) in got[2] and len(got[2]) == 1
    assert got[3] == [("phone", 7, 24)]
    assert got[4] == [("iban", 0, 22)]
    assert got[5] == got[6] == got[7] == []


def test_account_numbers_in_groups(spark):
    texts = ["to GB82 WEST 1234 5698 7654 32.", "ES91 2100 0418 4502 0005 1332 CALL ME", "GB83 WEST 1234 5698 7654 32",
             "GB82 WEST 1234 5698 7654 32 GB82 WEST 1234 5698 7654 32"]
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "iban"]
           for r in find_personal_data(documents(spark, texts)).collect()}
    assert got == {0: [(3, 30)], 1: [(0, 29)], 2: [], 3: [(0, 27), (28, 55)]}


def test_secrets(spark):
    key = "AKIA" + "ABCDEFGH12345678"
    code = "def load(path): config = read_config(path); client = connect(config.endpoint, private_key_data="
    texts = ["password: 'hunter22' token=abc", key, "id 0123456789abcdef0123456789", None,
             f"{code} Zx9Qv7Lm2Rt8Wp4Ks6Yb1Nc3Hd5", f"{code} server_response_index_0123"]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(documents(spark, texts)).collect()}
    start = len(code) + 1
    assert got == {0: [(0, "assign", 19)], 1: [(0, "access", 20)], 2: [(3, "hex", 29)], 3: [],
                   4: [(start, "novel", start + 27)], 5: []}


def test_secrets_of_any_alphabet_named_or_repeated():
    """The keys are random and made up for this test."""
    draw = random.Random(8)
    code = "def load(path): config = read_config(path); client = connect(config.endpoint, private_key_data= " * 3

    def found(text, key):
        return [text[a:b] for a, kind, b in secret_spans(text)].count(key)

    for alphabet in (string.ascii_lowercase + string.digits, string.ascii_letters + string.digits):
        keys = ["".join(draw.choices(alphabet, k=40)) for _ in range(50)]
        assert sum(found(f"{code}{k} )", k) == 1 for k in keys) >= 45
        assert sum(found(f"{code}{k} ); auth_data( {k} )", k) == 2 for k in keys) >= 45
        assert sum(found(f"a line\nanother line\nAWS_ACCESS_KEY={k}\n", k) == 1 for k in keys) >= 45


def test_near_copies_equal_all_pairs_search(spark):
    base = [prose(i, 60) for i in range(30)]
    texts = base + [f"{t} extra" for t in base[:10]] + base[:5] + [None, "", " \n"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["component_id"] for r in simhash_groups(docs).collect()}
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert got == dict(enumerate(group))
    kept = drop_near_copies(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_leaks_with_other_numbers(spark):
    item = "a train leaves the old station with 40 passengers and after 3 hours has lost 40 of them on the way"
    texts = [f"so {item} indeed", item.replace("40", "75").replace(" 3 ", " 9 "),
             item.replace("with 40", "with 75"), prose(1, 100), None, ""]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = find_leaks(documents(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 7), (1, 7)]
    assert find_leaks(documents(spark, texts), items, block_windows=3).count() == 2


def test_leaks_dense_in_numbers_and_names(spark):
    items = ["A car drives 60 km in 2 hours and 90 km in 3 hours. What is its speed?",
             "Janet sells 16 eggs for 2 dollars each, Mark sells 12 eggs for 3 dollars each. Who earns more?",
             "Add 5 kg, 7 kg, 9 kg, 11 kg, 13 kg, 15 kg and 17 kg"]
    texts = [f"{prose(i, 20)}. {t} {prose(i + 9, 20)}" for i, t in enumerate(items)]
    texts += [items[0].replace("60", "80").replace("90", "70"), items[0].replace("60 km in 2", "60 km in 3"),
              "1 kg, 2 kg, 3 kg, 4 kg, 5 kg, 6 kg, 7 kg, 8 kg, 9 kg"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in find_leaks(documents(spark, texts), table).collect()}
    assert got == {(0, 0): 18, (1, 1): 19, (2, 2): 16, (3, 0): 18, (4, 0): 18}


def test_leaks_of_short_items(spark):
    items = ["What is the capital of France?", "What is the capital city of the country of Australia?", "Who is Bob?"]
    texts = [f"{before} {t} {prose(1, 20)}" for t in items for before in ("It ended.", "The question was", "then,")]
    texts += ["Who is Ann?", "So Paris is the capital of Italy", "the capital city of the country of Australia"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in find_leaks(documents(spark, texts), table).collect())
    assert got == [(i, i // 3) for i in range(9)]


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "b", "b", "b", None]) for _ in range(400)]
    docs = documents(spark, [None if i == 5 else prose(i, rng.randrange(1, 60)) for i in range(400)], sources)
    rows = mix_sources(docs).collect()
    assert rows == mix_sources(docs).collect() and len(rows) == 400
    total = sum(r["mix"]["words"] for r in rows)
    targets = {r["source"]: r["mix"]["target_words"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r["mix"] for r in rows if r["source"] == source]
        assert target <= 2 * own[0]["source_words"] + 1e-6
        assert abs(sum(m["words"] * m["copies"] for m in own) - target) <= 60
    mixed = mix_sources(docs)
    assert repeated(mixed).count() == sum(r["mix"]["copies"] for r in rows)
    assert repeated(mixed).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 10 ** 5])
def test_top_k_equals_full_sort(spark, scale):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=8) * scale).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[1][1]) for i in range(40)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    got = {tuple(r) for r in exact_top_k(df, lambda v: v % 20 == 0, k=7, block_rows=8).collect()}
    ints = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors[:340]}
    want = set()
    for q in (i for i in ints if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:7]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_token_files_round_trip(spark, out_dir):
    texts = ["Hello, world!", None, "", "naïve  café\n\tx 12", "a" * 5000, "IT'S 3.5, É., Word.,. ., ..."]
    docs = documents(spark, texts)
    write_token_files(docs.union(docs.limit(1)), out_dir, queries.tokenizer_path(), end_id=2)
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(queries.tokenizer_path())
    want = [(i, plain.encode(t or "", add_special_tokens=False).ids + [2])
            for i, t in sorted([*enumerate(texts), (0, texts[0])])]
    got = list(read_token_files(spark, out_dir))
    assert [(i, ids.tolist()) for i, _, ids in got] == want
    assert [start for _, start, _ in got] == np.cumsum([0] + [len(ids) for _, ids in want])[:-1].tolist()


def test_factorisation_machine_identity():
    rng = np.random.default_rng(0)
    x, w, v = rng.normal(size=6), rng.normal(size=6), rng.normal(size=(6, 3))
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i + 1, 6))
    got = FactorisationMachine(0.5, w, v).score(x[None])[0]
    assert got == pytest.approx(1 / (1 + np.exp(-(0.5 + x @ w + pairs))))


def test_clause_grammar():
    grammar = compose(GRAMMAR)
    model = ToxicityModel({"idiot": ("insult", 1.0), "you": ("target", 0.0), "not": ("negation", 0.0),
                           "said": ("report", 0.0)}, np.zeros(3))
    weight = {t: sum(model.clauses(t, grammar)) for t in
              ("an idiot", "you idiot", "you are not an idiot", "he said idiot", "you there", None)}
    assert weight["you idiot"] > weight["an idiot"] > weight["he said idiot"] > 0
    assert weight["you are not an idiot"] < weight["an idiot"]
    assert weight["you there"] == weight[None] == 0
    french = ToxicityModel({"imbécile": ("insult", 1.0), "isn't": ("negation", 0.0)}, np.zeros(3))
    assert french.clauses("L\u2019imbécile", grammar) == french.clauses("imbécile", grammar) != []
    assert french.clauses("he isn\u2019t imbécile", grammar) < french.clauses("he is imbécile", grammar)


def test_classifiers_on_held_out_documents(spark):
    texts, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = prose(i, 40).replace(" ", "### ") if bad else prose(i, 40)
        texts.append(f"{text} you stupid fool" if i % 3 == 0 else text)
        labels.append((i, int(not bad), int(i % 3 == 0)))
    docs = documents(spark, [*texts, None])
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["quality_score"] for r in score_quality(docs, train_quality(docs, table)).collect()}
    toxic = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, train_toxicity(docs, table)).collect()}
    assert len(quality) == len(toxic) == 401 and 0 <= quality[400] <= 1 and toxic[400] < 0.5
    unseen = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(quality[i] >= 0.7) == bool(labels[i][1]) for i in unseen]) > 0.95
    unseen = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(toxic[i] >= 0.5) == bool(labels[i][2]) for i in unseen]) > 0.95


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (scan_licences(none), find_personal_data(none), find_secrets(none), simhash_groups(none),
                  find_leaks(none, items), score_quality(none, train_quality(none, labels)),
                  score_toxicity(none, train_toxicity(none, labels))):
        assert found.count() == 0


def test_span_digests_on_whole_table(spark, odd):
    """Base spans of every document against Python's regular expressions."""
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    for row in queries.document_secrets(spark, odd).collect():
        text = texts[row["doc_id"]]
        spans = [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text)
                 if m.end() - m.start() >= 24]
        assert row["n_hex"] == len(spans)
        if not row["n_assign"] and not row["n_access"]:
            joined = ",".join(s for *_, s in sorted(spans))
            assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()


# Columns that documents may bring and that operators also use inside.
CLASHING = ["mix", "quality_score", "toxicity", "words", "size", "target", "copies", "fingerprint", "component_id",
            "item_id", "hash", "t", "tokens", "label", "spans", "shard", "__kept", "__leak"]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """A folder of made-up tables: missing ids, sources and texts, repeated rows, a very long text."""
    item = "a train leaves the old station with 40 passengers and after 3 hours has lost 17 of them on the way"
    rows = [(1, prose(1, 80), "a"), (2, prose(1, 80), "a"), (None, prose(2, 80), None), (None, prose(3, 80), None),
            (None, item, "a"), (None, None, None), (3, None, "b"), (4, "", "b"), (5, item, "a"),
            (6, prose(4, 50), "a"), (6, prose(4, 50), "a"), (2 ** 60 + 1, "word " * 50_000, "c")]
    folder = str(tmp_path_factory.mktemp("odd"))
    docs = spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    tables = {
        "documents": docs.withColumns({c: F.lit("kept") for c in CLASHING}),
        "benchmark": spark.createDataFrame([(7, item), (None, None), (8, "")], "item_id long, text string"),
        "labels": spark.createDataFrame([(1, 1, 0), (2, 1, 0), (4, 1, None), (6, 1, 0), (None, 0, 1)],
                                        "doc_id long, quality int, toxic int"),
        "embeddings": spark.createDataFrame(
            [(0, [1.0, 2.0]), (None, [9.0, 9.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (100, [3.0, 1.0]),
             (100, [3.0, 1.0]), (5, [])], "vec_id long, embedding array<double>").withColumn("score", F.lit(1)),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    queries.licence_scan, queries.document_toxicity, queries.document_tokens, queries.document_secrets,
    queries.document_personal_data, queries.document_quality, queries.source_mix, queries.near_copies])
def test_jobs_give_every_odd_row(spark, odd_tables, job):
    ids = [r["doc_id"] for r in job(spark, odd_tables).collect()]
    assert len(ids) == 12 and {1, 2, 3, 4, 5, 6, 2 ** 60 + 1} <= set(ids)


def test_vectors_without_id_and_repeated_queries(spark, odd_tables):
    got = [tuple(r) for r in queries.nearest_vectors(spark, odd_tables).orderBy("query_id", "rank").collect()]
    score = 1024 * 1024 * 5
    assert got == [(0, 1, 2, score), (0, 2, 2, score), (0, 3, 100, score), (0, 4, 100, score), (0, 5, 5, 0),
                   (100, 1, 0, score), (100, 2, 2, score), (100, 3, 2, score), (100, 4, 5, 0)]


def test_stages_keep_all_columns_and_clean_rows(spark, odd_tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, odd_tables)
        rows = found.collect()
        assert found.columns == docs.columns and all(r[c] == "kept" for r in rows for c in CLASHING)
        kept[name] = sorted((r["text"] or "")[:30] for r in rows)
    texts = [prose(1, 80), prose(2, 80), prose(3, 80), prose(4, 50), "word " * 6]
    leak = "a train leaves the old station"
    assert kept["near_copies"] == sorted([t[:30] for t in texts] + [leak, ""])
    assert len(kept["benchmark_leaks"]) == 10 and leak not in kept["benchmark_leaks"]


def test_pipeline_runs_end_to_end(spark, sf0001):
    import corpus_pipeline

    index = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    ids = {r["doc_id"] for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    assert index and {r["doc_id"] for r in index} <= ids
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(index, index[1:]))


def test_encoder_gives_the_tokenizers_own_ids():
    path = queries.tokenizer_path()
    encode, plain = Encoder(path), Tokenizer.from_file(path)
    texts = ["Don't (STOP) «Été», 12.5%... it's\tfine!\r\nÇa va?", "ΟΔΟΣ σας İstanbul H̱ello", "étude NBSP", None, "",
             "...", "«»", "(a).", "x² ½. ß, µ; ª", "'s 's. it'S <|endoftext|>, word.word", "a—b. —. c", "Word word WORD, (word)"]
    for text in texts * 2:
        ids = np.frombuffer(encode(text), "<u2").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids, text


def test_leaks_in_other_letter_case(spark):
    item = "Alice gave Bob 3 apples and then Bob gave Carol 2 of the apples he had"
    texts = [f"so: {item}.", f"so: {item.lower()}.", f"so: {item.upper()}.", "Alice gave Bob a book and then he went home again", "yes"]
    items = spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (4, 2)}
    longer = find_leaks(documents(spark, texts), items, min_item_words=5)
    assert {(r["doc_id"], r["item_id"]) for r in longer.collect()} == {(0, 1), (1, 1), (2, 1)}


def test_secrets_of_letters_only():
    # Made-up keys beside ordinary words of the same length.
    assert [k for _, k, _ in secret_spans('the api credential is "qZkVbTgXwPnRmJcHdLsF" for now')] == ["novel"]
    assert secret_spans("the secret is in getAuthorizationHeader or validateAccessToken") == []
