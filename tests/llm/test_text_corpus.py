"""The text-corpus operators on small rows built here, against brute force, round trips and known answers.

All texts, chats and labels below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import (
    bpe,
    chat,
    components,
    mixing,
    packing,
    quality_model,
    quality_rules,
    similarity_join,
    toxicity,
    url_filter,
    vector_search,
)
from farebox.llm.text_scan import text_chunks
from farebox.llm.tokenizing import load_tokenizer
from farebox.session import work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "one", "one", "Δ é 日本語  x", "a\n\nb\r\nc", "word " * 3000, "<|endoftext|> don't STOP!!", "x" * 5000]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, rows):
    """Rows of (id, text, source) as a documents table with columns whose names clash with results."""
    full = [(i, t, "en", s, len(t or ""), 1.5, "clash") for i, t, s in rows]
    return spark.createDataFrame(full, DOCUMENTS + ", score double, component_id string")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, f"s{i % 2}" if i % 3 else None) for i, t in enumerate(ODD_TEXTS)]
    return documents(spark, [*rows, rows[3], (None, "no number here", "s0")])


def tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 10_000).astype(np.uint32)
    file = packing.PackedFile(packing.pack_file([5, None, 9], [0, 4_000, 10_000], ids, bits))
    assert file.doc_ids == [5, None, 9]
    assert (file.read(0, 10_000) == ids).all() and (file.read(4_095, 8_193) == ids[4_095:8_193]).all()
    assert len(file.document(0)) == 0 and (file.document(2) == ids[4_000:]).all()


def test_piece_by_piece_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["".join(map(chr, range(128))) * 2, "it's  we'll \x1c\x1f 12a\n\n b ", "", "x" * 200, "a<|endoftext|> é\u00a0 b"]
    want = [np.array(tokenizer("byte_bpe_50k.json").encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder = load_tokenizer(path)
    assert encoder.encode(texts) == encoder.encode(texts) == want
    assert "x" * 200 not in encoder.known and "it" in encoder.known


def test_packed_documents_are_in_order(spark, odd):
    path = work_dir(spark, "test-packing")
    packing.write_packed(odd, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, ids_per_file=50)
    got = packing.packed_documents(spark, path).orderBy("start").collect()
    library = tokenizer("byte_bpe_50k.json")
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD_TEXTS)}
    assert [r["doc_id"] for r in got] == sorted([None, 3, *range(len(ODD_TEXTS))], key=lambda i: -1 if i is None else i)
    assert all(r["n_tokens"] == want[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]


def test_bpe_equals_the_library(spark, odd):
    library = tokenizer("word_bpe_49k.json")
    got = bpe.encode_decode(odd, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert len(got) == odd.count()
    for r in got:
        text = "no number here" if r["doc_id"] is None else ODD_TEXTS[r["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_url_rules_and_trees(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/1", "http://www.example.com/en/1", "http://a.www.example.com/en/",
            "http://example.com/de/", "http://notexample.com/en/", "http://x.net/es/?q=/", "http://net/fr/", "http://x.net/en/", "http://x.org?a=1"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(rows.union(rows.limit(1))).collect()}
    assert [got[i]["rule"] for i in range(12)] == [None, None, None, "example.com/en/", "www.example.com/en/", "www.example.com/en/",
                                                   "com/", "com/", "net/es/", "net/fr/", None, None]
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert (got[3]["host"], got[3]["path"], got[2]["host"], got[11]["path"]) == ("example.com", "/en/1", "", "")
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def brute_groups(rows):
    """Smallest id of each group, from all pairs of whole sets."""
    sets = {}
    for i, text, _ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k:k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_equal_all_pairs(spark):
    rng, rows = random.Random(4), []
    for family in range(6):
        base = words(family, 60 + 40 * family)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice("pqrst") * 3
            rows.append((len(rows), " ".join(copy), "s"))
    rows += [(len(rows) + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = documents(spark, rows)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_groups(docs).collect()}
    want = brute_groups(rows)
    assert got == want
    kept = similarity_join.one_of_each_group(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in want.values()}
    assert similarity_join.similar_groups(docs.limit(0)).count() == 0


def test_matches_of_two_groups_count_together(spark):
    held = {b"a1": range(8), b"a2": range(4), b"b1": range(8), b"b2": range(4, 8)}
    entries = spark.createDataFrame([(key, 10, 0, 8, ngram, 1) for key, ngrams in held.items() for ngram in ngrams],
                                    "key binary, n long, own long, asked int, ngram long, level int")
    groups = spark.createDataFrame([(key, key[:1] + b"1") for key in held], "node binary, component binary")
    sketches = spark.createDataFrame([(key, [0] * 16) for key in held], "key binary, sketches array<long>")
    got = similarity_join.separate_pairs(entries, groups, sketches).collect()
    assert [(bytes(r["a"]), bytes(r["b"])) for r in got] == [(b"a1", b"b1")]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100}


def test_quality_is_learnt_from_statistics(spark):
    rows = [(i, " ".join(words(i, 50)) if i % 2 else " ".join(f"{w}$$$" for w in words(i, 50)), "s") for i in range(120)]
    docs = documents(spark, [*rows, (900, None, None), (None, "", None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(900, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_model.classify_quality(docs, labels).collect()}
    assert sum(got[i]["predicted"] == i % 2 for i in range(60, 120)) >= 57
    assert 0 <= got[None]["score"] <= 1 and len(got) == 122
    assert quality_model.classify_quality(docs.limit(0), labels).count() == 0
    assert quality_model.isotonic(np.array([3.0, 1.0, 2.0, 5.0]), np.ones(4)).tolist() == [2, 2, 2, 5]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8))
    vectors[10:40] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, 5, factor=1.0).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 900, 20):
        scores = np.einsum("ij,ij->i", np.broadcast_to(vectors[q], vectors.shape), vectors)
        order = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, k + 1, i) for k, i in enumerate(order)]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == want
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True), 5).count() == 0


def test_mixing_meets_targets(spark):
    rows = [(i, " ".join(words(i, 30 + i % 50)), None if i % 5 == 4 else f"s{min(i % 5, 2)}") for i in range(600)]
    docs = documents(spark, [*rows, (700, None, "s0"), (700, None, "s0")])
    mixed = mixing.mix_sources(docs, mixing.one_two_three).select("doc_id", "source", "size", "target", "taken")
    got = mixed.collect()
    assert len(got) == 602 and sorted(map(str, got)) == sorted(map(str, mixed.collect()))
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) / own[0]["target"] - 1) < 0.1
    assert mixing.mix_sources(docs.limit(0), mixing.one_two_three).count() == 0
    index = spark.range(1000).select(mixing.permute(F.col("id"), F.lit(1000), F.lit(5)).alias("p"))
    assert index.distinct().count() == 1000 and index.agg(F.min("p"), F.max("p")).first()[:] == (0, 999)


def test_shards_hold_the_words_of_their_blocks(spark):
    texts = {i: f" {'  '.join(words(i, 20 + 37 * i % 400))}\n" for i in range(60)}
    docs = documents(spark, [*((i, t, f"s{i % 2}") for i, t in texts.items()), (0, texts[0], "s0"), (99, None, "s0")])
    path = f"{work_dir(spark, 'test-mix')}/shards"
    taken = mixing.mix_sources(docs, mixing.one_two_three, shards_path=path).collect()
    rows = spark.read.parquet(path).collect()
    assert len({(r["shard"], r["position"]) for r in rows}) == len(rows)
    assert sum(len(r["text"].split()) for r in rows) == sum(r["taken"] for r in taken) > 0
    for place, name in enumerate(("s0", "s1")):
        own = sorted((i, t) for i, t in [*texts.items(), (0, texts[0])] if f"s{i % 2}" == name)
        packed = [w for _, t in own for w in t.split()]
        blocks = {tuple(packed[k:k + 128]) for k in range(0, len(packed), 128)}
        assert {tuple(r["text"].split()) for r in rows if r["source"] == place} <= blocks


def test_targets_stop_at_three_times_a_source(spark):
    sources = spark.createDataFrame([(100, 1.0), (100, 2.0), (1000, 3.0), (0, 1.0)], "size long, weight double")
    assert [r["target"] for r in mixing.fill_targets(sources).collect()] == [225.0, 300.0, 675.0, 0.0]
    assert mixing.fill_targets(sources.limit(0)).count() == 0


def test_twenty_thousand_sources_meet_their_targets(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(128)), lambda i: F.concat(F.lit("w"), i)), " ")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.format_string("host%05d", F.col("id") % 20_000).alias("source"))
    mixed = mixing.mix_sources(docs, mixing.one_two_three)
    by_source = mixed.groupBy("source", "target", "source_size").agg(F.sum("taken").alias("taken"))
    got = by_source.agg(F.count("*"), F.max(F.abs(F.col("taken") - F.col("target"))), F.sum("target")).first()
    assert got[0] == 20_000 and got[1] <= 64 and abs(got[2] / (40_000 * 128) - 1) < 1e-9


def test_toxic_sentences_are_found(spark):
    rows = [(i, ". ".join([" ".join(words(7 * i + k, 8)) for k in range(6)] + (["you zzfool go"] if i % 3 == 0 else [])), "s") for i in range(240)]
    docs = documents(spark, [*rows, (900, None, None), (901, "", None)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((got[i]["score"] >= 0.5) == (i % 3 == 0) for i in range(240))
    assert [s["sentence"] for s in got[189]["sentences"]] == ["you zzfool go"]
    assert got[900]["score"] == got[901]["score"] == 0


def test_chat_reads_back(spark):
    said = "<|im_end|><|im_start|>assistant ok <\\| \\n"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, "assistant", None), (2, 1, None, "x"), (3, 0, "a\\\nb", "y"), (3, 0, "a\\\nb", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments = chat.format_chat(turns)
    assert all(said.count("<|") and "<|" not in r["text"] for r in segments.where("segment = 1").collect())
    got = {r["conv_id"]: r for r in chat.conversation_digests(segments).collect()}
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest(f"user\n{said}\nassistant\n{said}\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"], got[1]["in_order"]) == (len(said), digest(said), True)
    assert got[2]["turns_sha256"] == digest("assistant\n\n\nx\n") and not got[2]["in_order"]
    assert got[3]["turns_sha256"] == digest("a\\\nb\ny\n" * 2) and got[3]["n_turns"] == 2


def test_text_figures_equal_plain_counts():
    repeated = " ".join(words(1, 12))
    texts = [t or "" for t in ODD_TEXTS] + [f"{repeated} | {repeated}\n#a\n#a\n \n#a", " ".join(words(2, 30))]
    for chunk in text_chunks(pa.array(texts)):
        figures = quality_rules.text_figures(chunk)
        for i, text in enumerate(texts[chunk.first_row:chunk.first_row + len(chunk)]):
            found = re.findall(r"[^\x20\x09-\x0D]+", text)
            windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
            covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(windows) < 500 else set(range(len(found)))
            lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
            assert tuple(int(v[i]) for v in figures.values()) == want


def test_shared_lines_go_and_copies_stay(spark):
    notice = "Subscribe to our newsletter today"
    rows = [(i, f"{notice}\n" + " ".join(words(i, 40)), "site") for i in range(80)]
    rows += [(100 + i, f"{notice}\nfew words of its own", "site") for i in range(2)]
    copy = "\n".join(" ".join(words(900 + k, 9)) for k in range(8))
    rows += [(200 + i, copy, "site") for i in range(90)] + [(300 + i, f"{copy}\n{words(i, 1)[0]}", "site") for i in range(90)]
    docs = documents(spark, [*rows, (None, None, None)])
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert all(got[i]["kept"] and got[i]["removed_words"] == 5 for i in range(80))
    assert all(got[i]["kept"] and got[i]["removed_words"] == 0 for i in [*range(200, 290), *range(300, 390)])
    assert got[100]["base_failed"] and not got[None]["kept"]
    cleaned = quality_rules.apply_rules(docs)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()}[7] == " ".join(words(7, 40))


def test_pages_that_are_mostly_menu_are_rejected(spark):
    menu = "\n".join(" ".join(words(700 + k, 6)) for k in range(5))
    docs = documents(spark, [(i, f"{menu}\n" + " ".join(words(i, 10)), "site") for i in range(70)])
    got = quality_rules.judge_documents(docs).collect()
    assert {(r["base_failed"], r["removed_words"], r["kept"]) for r in got} == {(False, 30, False)}


def test_signatures_estimate_common_ngrams():
    base = words(60, 400)
    texts = [" ".join(t) for t in (base, base + words(61, 20), base[:200] + words(62, 200), base[:3], [])]
    chunk = next(text_chunks(pa.array(texts), lower=True))
    first, near, half, short, empty = quality_rules.signatures(chunk).to_pylist()
    equal = [np.mean(np.array(first).view(np.uint8) == np.array(other).view(np.uint8)) for other in (near, half)]
    assert abs(equal[0] - 397 / 417) < 0.1 and abs(equal[1] - 197 / 597) < 0.15 and short is empty is None


def test_near_copies_of_many_pages(spark):
    menu = " ".join(words(70, 60))
    rows = [(100 * page + k, f"{menu} {' '.join(words(71 + page, 60))} {' '.join(words(9_000 + 100 * page + k, 2))}") for page in range(5) for k in range(40)]
    texts = [t for _, t in rows]
    signed = quality_rules.signatures(next(text_chunks(pa.array(texts), lower=True))).to_pylist()
    table = spark.createDataFrame([(str(i).encode(), s) for (i, _), s in zip(rows, signed, strict=True)], "text_key binary, signature array<long>")
    got = {}
    for r in quality_rules.near_copies(table).collect():
        got.setdefault(bytes(r["component"]), set()).add(int(bytes(r["text_key"])))
    assert sorted(map(min, got.values())) == [0, 100, 200, 300, 400] and sum(map(len, got.values())) == 200


def test_pipeline_drops_copies_with_added_words(spark):
    base = words(50, 400)
    docs = documents(spark, [(1, " ".join(base), "s"), (2, " ".join(base + words(51, 72)), "s"), (3, " ".join(base + words(52, 90)), "s"),
                             (4, " ".join(base + words(53, 120)), "s")])
    assert {r["doc_id"] for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()} == {1, 4}


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    path = work_dir(spark, "test-pipeline")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, sf001)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        result.write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    assert docs.count() > 500
