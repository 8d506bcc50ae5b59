"""Every operator on small rows built here: nulls, empty and long texts, repeats, ties and empty tables."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricetide.llm import huffman, language, merges, neighbours, notices, packing, quality, rules, sketches, warc
from pricetide.llm.words import library_word_encoder, tokenizer_path

# Invented texts: rare characters, white space runs, special token strings, one long text.
TEXTS = [None, "", "  ", "One two  three.\n\nFour", "don't STOP <|endoftext|>x", "é à ß İ Σ 日本語 ́x", "a\tb\x0bc\x1cd",
         "word " * 3000, "The same words stand here twice", "The same words stand here twice", "\U0001f600 1234 a_b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 2 else None, t, "en", "s", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string")


def library(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path(name))


def test_merges_equal_the_library(docs):
    path, tokenizer = tokenizer_path("word_bpe_49k.json"), library("word_bpe_49k.json")
    for row in merges.decode_ids(merges.encode_texts(docs, path), path).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decimals == " ".join(map(str, ids))
    assert merges.encode_texts(docs.limit(0), path).count() == 0


def test_letters_newer_than_python_encode_as_in_the_library():
    path, tokenizer = tokenizer_path("word_bpe_49k.json"), library("word_bpe_49k.json")
    texts = [wrap % chr(c) for c in (0x558, 0x88F, 0xC5C, 0x1C89, 0xA7DC, 0x10D50, 0x1F600) for wrap in ("a%sb", "a. %s", "%s1 Ab")]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for encoder in (merges.merge_encoder(path), library_word_encoder(path)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


@pytest.mark.parametrize("marks", [[], [1], [0], [1, 1], [1, 0]])
def test_quality_of_hardly_any_labels(marks):
    model = quality.fit([quality.terms_of("a few words")] * len(marks), np.array(marks))
    assert 0 < model.scores([quality.terms_of("other words")])[0] < 1


def test_huffman_codes_round_trip():
    ids = np.random.default_rng(0).geometric(0.01, 10_001) % 3000
    lengths = huffman.code_lengths(np.bincount(ids, minlength=3000), max_bits=12)
    assert lengths.max() <= 12 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    offsets, words = huffman.pack(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.unpack(len(ids), offsets, words, lengths) == ids).all()


def test_token_archive(docs, tmp_dir):
    tokenizer = library("word_bpe_49k.json")
    tokens = huffman.staged(huffman.tokenize(docs, tokenizer_path("word_bpe_49k.json"), end_id=1), "test-tokens")
    rows = huffman.read_archives(huffman.write_archives(tokens, tmp_dir, file_tokens=500)).orderBy("start").collect()
    assert len(rows) == len(TEXTS) and [r.doc_id for r in rows[1:]] == [i for i in range(len(TEXTS)) if i != 2]
    start = 0
    for row in rows:
        text = TEXTS[2 if row.doc_id is None else row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert row.start == start
        start += row.n_tokens


@pytest.mark.parametrize("lengths", [[5] * 9, list(range(1, 11)) * 20, [10], [6, 4] * 50, []])
def test_packing_plan_places_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=11) if lengths else np.zeros(11, dtype=int)
    sequences, runs = packing.packing_plan(counts, 10, groupings=(4,))
    tokens, seen = set(), np.zeros(11, dtype=int)
    for length, low, high, first, each, place in runs:
        seen[length] += high - low
        for i in range(high - low):
            begin = place + i % each * length
            tokens |= {(first + i // each, begin + k) for k in range(length)}
            assert begin + length <= 10
    assert (seen == counts).all() and len(tokens) == sum(lengths)
    assert sequences <= 1.25 * sum(lengths) / 10 + 1


def test_grouped_plan_wastes_next_to_nothing():
    counts = np.bincount(np.random.default_rng(3).integers(1, 2049, 20_000), minlength=2049)
    sizes = packing.grouped_sizes(counts, 682, 12)
    assert len(sizes) == 12 and sum(sizes.values()) == counts[682:2048].sum()
    plan = packing._Plan(counts, 2048)
    plan.best_fit()
    sequences = packing.packing_plan(counts, 2048)[0]
    assert sequences <= plan.sequences * 1.001 and sequences <= 1.02 * (counts @ np.arange(2049)) / 2048


def test_packed_texts_have_no_gaps(docs):
    rows = packing.pack_texts(docs, capacity=64).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    ids = library("byte_bpe_50k.json").encode(TEXTS[4], add_special_tokens=False).ids + [0]
    assert [r.ids_crc32 for r in rows if r.doc_id == 4] == [zlib.crc32(np.array(ids, "<u4").tobytes())]
    assert packing.pack_texts(docs.limit(0), capacity=64).count() == 0


def test_archived_pages_come_back(spark, tmp_dir):
    html = ["<p>é</p>" * 9000, "", None, "same", "same", "same", "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i + 1, f"http://x.example/{i}", h) for i, h in enumerate(html)] + [(None, None, "n")],
                                  "page_id long, url string, html string")
    rows = warc.payloads(warc.read_warc(warc.write_warc(pages, tmp_dir))).collect()
    assert len(rows) == 8
    found = {int(r.record_id.split(":")[2] or 0): r for r in rows}
    for i, h in enumerate(html):
        payload, row = (h or "").encode(), found[i + 1]
        assert row.payload_bytes == len(payload) and row.payload_digest == warc.sha1_base32(payload)
        assert row.record_type == ("revisit" if i in (2, 4, 5) else "response")
        assert row.payload == (None if i in (2, 4, 5) else payload)


def test_missing_segment_fails(spark):
    rows = [("a", "response", None, "d", 1, None, b"xx"), ("a", "continuation", None, None, 3, 6, b"xx")]
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassembled(spark.createDataFrame(rows, warc._RECORD)).collect()


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 500, 120)]
    texts = [" ".join(w if random.random() > 0.05 else "new" for w in base) for _ in range(40)] + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, root = [shingles(t, 2) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    rows = sketches.near_duplicates(docs, words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {
        (i, len(s), root[i]) for i, s in enumerate(sets)}


def test_sketch_estimates_similarity():
    a = np.arange(1000, dtype=np.uint64) * np.uint64(7919)
    same = np.mean(sketches.sketch(a[:800]) == sketches.sketch(a[200:]))
    assert abs(same - 0.6) < 0.12
    assert len(sketches.sketch(a[:1])) == sketches.BINS and (sketches.sketch(a[:1]) < 2 ** 64 - 1).all()


def test_notices_with_typing_errors(spark):
    text = "Under the GNU Genral Public License. CC BY, cc-by! MIT license"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing to see")], "doc_id long, text string")
    rows = {r.doc_id: r for r in notices.scan_notices(docs).collect()}
    assert sorted((p.label, p["first"]) for p in rows[1].places) == [("cc-by", 6), ("cc-by", 8), ("mit", 10)]
    assert [(s.label, s["first"], s.edits) for s in rows[1].spans if s.label == "gpl"] == [("gpl", 2, 1)]
    assert rows[2].n_words == 0 and not rows[3].spans


@pytest.mark.parametrize("text, labels", [
    ("Creative Commons Attribution-Share Alike", [("cc-by-sa", 0, 1)]),
    ("all rights reserved, Creative Commons Attribution-Non-Commercial", [("all-rights-reserved", 0, 0), ("cc-by-nc", 3, 1)]),
    ("Creative Commons Attribution", [("cc-by", 0, 0)]),
])
def test_longer_notice_wins_over_the_one_it_holds(text, labels):
    words = b" " + b" ".join(re.findall(rb"[a-z]+", text.lower().encode())) + b" "
    assert [(label, first, edits) for label, _, first, _, edits in notices.fuzzy_spans(words)] == labels


def test_notices_with_extra_letters_at_either_end():
    assert notices.fuzzy_spans(b" see mozilla public licenses here ") == [("mpl", "mozilla public licenses", 1, 3, 1)]
    assert notices.fuzzy_spans(b" amozilla public license ") == [("mpl", "amozilla public license", 0, 3, 1)]


def test_rule_counts_and_cutoffs(spark):
    docs = spark.createDataFrame([(1, "a b c a b c\nx\nx\n \n#$"), (2, None)], "doc_id long, text string")
    row = rules.text_counts(docs).where("doc_id = 1").first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (9, 10, 2, 1, 6)
    marks = [("en", 1, 0.01, 0.0, 0.0)] * 3000 + [("en", 0, 0.9, 0.0, 0.0)] * 50 + [("fr", 1, 0.0, 0.0, 0.0)] * 5
    found = rules.cutoffs(spark.createDataFrame(marks, "stratum string, quality int, " + ", ".join(
        f"{r} double" for r in rules.RATES))).collect()
    assert [(r.stratum, r.symbol_rate_cutoff) for r in found] == [("en", 0.85)]


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 16)).astype(np.float32)
    vectors[10:30] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    for q in range(0, 300, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        assert [got[q, k] for k in range(1, 6)] == np.lexsort((np.arange(300), -score))[:5].tolist()


def neighbours_by_brute_force(vectors, query, k=5):
    v = vectors.astype(float)
    score = v @ v[query] / np.linalg.norm(v, axis=1)
    score[query] = -np.inf
    return np.lexsort((np.arange(len(v)), -score))[:k].tolist()


def found_neighbours(spark, vectors, every):
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    rows = neighbours.nearest(table, F.col("vec_id") % every == 0).orderBy("query_id", "rank").collect()
    return {q: [r.vec_id for r in rows if r.query_id == q] for q in range(0, len(vectors), every)}


def test_no_neighbour_is_lost_in_a_large_table(spark):
    vectors = np.random.default_rng(4).normal(size=(200_000, 48)).astype(np.float32)
    for query, ids in found_neighbours(spark, vectors, 10_000).items():
        assert ids == neighbours_by_brute_force(vectors, query)


def test_neighbours_among_many_slightly_different_vectors(spark):
    random = np.random.default_rng(6)
    vectors = (random.normal(size=32) + 1e-4 * random.normal(size=(3000, 32))).astype(np.float32)
    for query, ids in found_neighbours(spark, vectors, 300).items():
        assert ids == neighbours_by_brute_force(vectors, query)


def test_quality_and_language_on_held_out_rows(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = quality.document_quality(spark, base).where("held_out").join(
        spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    found = language.document_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_language_without_evidence(docs):
    letters = language.fit_letters(language.document_evidence(docs))
    rows = {r.doc_id: r for r in language.identify(language.document_evidence(docs), *letters).collect()}
    assert rows[0].language is None and not rows[0].kept and rows[8].language == "en"


def test_rarely_declared_languages_are_found(spark):
    # Invented texts: thousands in two languages, three in Dutch, and one in each of many other codes.
    english = "the weather was {} and we walked along the river with our friends until evening"
    french = "le temps était {} et nous avons marché le long de la rivière avec nos amis"
    dutch = "het weer was {} en wij liepen met onze vrienden langs de rivier tot de avond viel"
    rows = [(t.format(i), code) for i in range(2500) for t, code in ((english, "en"), (french, "fr-FR"))]
    rows += [(dutch.format(word), "nl") for word in ("mooi", "koud", "zacht")]
    rows += [(f"{code}qx {code}zj " * 20, code) for code in sorted(set(language.language_codes().values()))[::400]]
    table = spark.createDataFrame([(i, t, c, "s") for i, (t, c) in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string")
    texts = language.document_evidence(table)
    found = language.identify(texts, *language.fit_letters(texts)).where("kept").groupBy("declared", "language").count()
    counts = {(r.declared, r.language): r["count"] for r in found.collect()}
    assert counts["nl", "nl"] == 3 and counts["en", "en"] == counts["fr", "fr"] == 2500


def test_pipeline_stages_keep_columns_and_rows(spark, docs):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs.where("doc_id IS NOT NULL"), base)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(11)) - {2, 9}


def test_digest_helper():
    assert merges.decimal_table(11).joined(np.array([10, 0])) == b"10 0"
    assert warc.unchunked(warc.chunked(b"x" * 20_000)) == b"x" * 20_000


def test_records_of_long_archives_compressed_or_not():
    blocks = [np.random.default_rng(n).bytes(n) for n in (0, 10, 16_384, 100_000)]
    packed = [warc.record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:made-up:{len(b)}>"}, b) for b in blocks]
    plain = b"".join(text for data in packed for text in warc.members(data))
    for archive in (b"".join(packed), plain):
        assert [block for _, block in warc.records_of(archive)] == blocks
    with pytest.raises(ValueError):
        list(warc.records_of(b"".join(packed)[:-2000]))
    assert list(warc.records_of(b"")) == []
