"""Training-data operators against brute force on small, made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import (bpe_lexicon, exact_dedup, language_id, near_dedup, packing, page_text, repeated_text,
                           secret_scan, vector_search, warc)
from orderlake.llm.components import connected_components

WORDS = "river stone glass lamp paper wind copper salt moon field north gate".split()


def _texts() -> list:
    """Made-up documents: nulls, empty and blank texts, copies, edited copies, shared passages,
    a very long text and made-up secrets."""
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(n))
    base, passage = prose(120), prose(50)
    edited = base.split()
    edited[60] = "changed"
    return [None, "", " \t\n", None, "one", "one two three", base, base, base.replace(" ", "\n ", 3), " ".join(edited),
            base.upper(), prose(30) + " " + passage, passage + " " + prose(40), prose(20_000), "same " * 80,
            'password = "made-up-value-1" and token: abc', "key AKIA" + "A1" * 8 + " " + "0f" * 14, "<|endoftext|> é漢 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en", "kept", "kept") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string, component string")


@pytest.fixture(scope="module")
def texts():
    return {i * 3: text for i, text in enumerate(_texts())}


def test_exact_copies_and_a_second_batch(spark, docs, texts, scratch):
    index = exact_dedup.open_index(spark, scratch + "/index", 4)
    got = {r.doc_id: r for r in exact_dedup.add_documents(docs, index, 4).collect()}
    fold = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, text in fold.items():
        group = [j for j in fold if fold[j] == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: r for r in exact_dedup.add_documents(docs, index, 4).collect()} == got
    later = spark.createDataFrame([(1, "one"), (2, "new")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.add_documents(later, index, 4).collect()} == \
        {(1, 12, False), (2, 2, True)}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _check_groups(rows, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(docs, texts):
    _check_groups(near_dedup.near_duplicates(docs).collect(), texts)


def test_near_duplicates_of_a_family_with_borderline_members(spark):
    # Made-up copies of one text with 1 to 14 changed words: many pairs lie near the threshold.
    pick = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(70):
        words = list(base)
        for at in pick.sample(range(150), 1 + i % 14):
            words[at] = f"x{pick.randint(0, 999)}"
        texts[i] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    _check_groups(near_dedup.near_duplicates(rows).collect(), texts)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_archive_round_trip(spark, texts, scratch):
    rows = [(i, f"http://site.example/{i} a", text) for i, text in texts.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archive(pages, scratch + "/warc")
    got = {r.page_id: r for r in warc.read_archive(spark, scratch + "/warc").collect()}
    for i, text in texts.items():
        payload = (text or "").encode()
        first = min(j for j, t in texts.items() if (t or "") == (text or ""))
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (payload if first == i else None) and r.url.endswith(f"/{i}%20a")


def test_repeated_windows_equal_brute_force(docs, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in repeated_text.remove_repeats(docs).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k:k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)


def test_the_sketch_grows_with_the_corpus(spark):
    """Sketches of 256 cells still sort out most unique windows of 60,000 words, and results stay the same."""
    pick = random.Random(9)
    texts = [" ".join(f"w{pick.getrandbits(40)}" for _ in range(300)) for _ in range(200)]
    texts += [texts[0], "new " + texts[1][:2000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5, "doc_id")
    keyed = docs.withColumnRenamed("doc_id", "doc_key")
    found = {(r.doc_key, r.run) for r in repeated_text.maybe_repeated(keyed, cell_bits=8).collect()}
    every = {(i, int(run)) for i, text in enumerate(texts) for run in repeated_text._stand_ins(
        repeated_text.word_hashes(text.encode()), 35)[1].view(np.int64)}
    unique = {(i, run) for i, run in every if 1 < i < 200}
    assert found <= every and len(found & unique) < len(unique) / 20
    small, usual = ([tuple(r) for r in repeated_text.remove_repeats(docs, **bits).orderBy("doc_id").collect()]
                    for bits in ({"cell_bits": 8}, {}))
    assert small == usual and {r[0] for r in usual if r[2]} == {0, 1, 200, 201}


def test_secrets_scanned_once_and_masked(spark, docs, texts, scratch):
    found = {r.doc_id: [tuple(x) for x in r.findings] for r in secret_scan.scan_texts(docs, scratch + "/a").collect()}
    assert found[45] == [("assign", 0, 27)] and len(found) == len(texts)
    assert [kind for kind, _, _ in found[48]] == ["access", "hex"]
    ledger = spark.read.parquet(scratch + "/a")
    before = ledger.count()
    assert before == len({t or "" for t in texts.values()})
    secret_scan.scan_texts(docs, scratch + "/a").collect()
    assert spark.read.parquet(scratch + "/a").count() == before
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, scratch + "/a").collect()}
    assert masked[48] == "key [SECRET] [SECRET]" and masked[0] is None and masked[18] == texts[18]


def _plain_secrets(text):
    """Secrets by the plain patterns, each match judged by its length afterwards."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_the_plain_patterns():
    """Random texts of made-up fragments that start, end, nest or nearly make a secret."""
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", "\t", "\n", ":", "=", "==", "AKIA",
             "AKI", "ABCDEFGH", "0123456789", "abcdef", "abcdef0123", "x", "-", "/", ".", "é", "ſ", "K", "😀", "tokens", "12345", "123456"]
    pick, hits = random.Random(11), Counter()
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        found = secret_scan.find_secrets(text)
        assert found == _plain_secrets(text), text
        hits.update(kind for kind, _, _ in found)
    assert min(hits[kind] for kind in ("assign", "access", "hex")) > 50


def test_page_text_drops_site_parts_and_templates(spark):
    body = "<article><header><h1>Title &amp; more</h1></header><p>First\n <b>part</b><br>here<p>Second &lt;p&gt;" \
           "<div class='site-comments'>made-up comment</div><script>var a='</p>'</script></article>"
    page = "<html><head><title>t</title></head><body><nav>menu</nav><div class=ad>buy</div>%s<footer>end"
    plain = "<body><div><div>Welcome to the site</div><p>Story %d</p></div>"
    rows = [(1, "http://a.example/1", page % body), (2, None, None), (3, "http://a.example/3", "a < b & c"),
            *[(i, f"http://b.example/{i}", plain % i) for i in range(10, 25)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[1] == "Title & more\n\nFirst part here\n\nSecond <p>"
    assert got[2] == "" and got[3] == "a < b & c"
    assert [got[i] for i in range(10, 25)] == [f"Story {i}" for i in range(10, 25)]


def test_copies_of_a_page_keep_their_article(spark):
    page = "<body><div>Welcome to the site</div><div class=body><p>Story %d</p></div>"
    rows = [(i, f"http://a.example/{i}", page % max(i, 20)) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {i: f"Story {max(i, 20)}" for i in range(40)}


def test_templates_of_a_section_go_whatever_the_size_of_the_host(spark):
    section = "<div>Read more in this section</div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{section if i < 12 else ''}<p>Story {i}</p>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {i: f"Story {i}" for i in range(400)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article><p>Story</p></article>",
    "<html class=menu><body class=promo><p>Story</p>",
    "<div class='page with-banner'><div class=menu>menu</div><main class=search><p>Story</p></main></div>",
    "<main><div class=with-sidebar><article class=related>Story</article></div><div class=comments><article>no</article>",
    "<div class=related><article>no</article></div><article>Story</article>"])
def test_marks_of_the_layout_around_an_article_drop_nothing(page):
    assert [block.text for block in page_text.text_blocks(page) if not block.dropped] == ["Story"]


def test_counting_alone_removes_menus_adverts_and_footers(spark):
    menu = lambda i: "".join(f"<li><a href=/{i}{j}>Topic {i * j}</a></li>" for j in range(3 + i % 4))
    page = lambda i: f"<nav><ul>{menu(i)}</ul></nav><div class=ad>Buy {i}</div>%s<footer>Visitor {i}</footer>"
    story = lambda i: f"<h1>Title {i}</h1><div><p>First {i}</p></div><ul><li>Point {i}</li></ul><p>{'Long story ' * 60}{i}</p>"
    rows = [(i, f"http://{'a' if i % 2 else 'b'}.example/{i}",
             page(i) % (f"<article>{story(i)}</article>" if i % 2 else f"<div>{story(i)}</div>")) for i in range(40)]
    rows.append((99, "http://rare.example/", page(99) % "<article>Story</article>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages, marks=False).collect()}
    for i in range(40):
        assert got[i].split("\n\n") == [f"Title {i}", f"First {i}", f"Point {i}", f"{'Long story ' * 60}{i}"]
    assert "Visitor 99" in got[99]  # too few pages to count
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == got | {99: "Story"}


def test_encoding_and_packing_equal_the_tokenizer(docs, texts):
    path = bpe_lexicon.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    for r in bpe_lexicon.encode_texts(docs, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        assert r.decoded == tokenizer.decode(want[r.doc_id], skip_special_tokens=False)
    packed = packing.pack(packing.token_pieces(docs, path).persist())
    ids, filled = {i: [] for i in texts}, {}
    for r in packed.orderBy("doc_id", "start").collect():
        piece = np.frombuffer(r.ids, "<u4")
        assert r.start == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(r.ids) and len(piece) == r.length
        ids[r.doc_id] += piece.tolist()
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: [*x, 2] for i, x in want.items()}
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 4096
    assert {r.sequence_id: r.length for r in packing.sequences(packed).collect()} == \
        {s: sum(n for _, n in p) for s, p in filled.items()}


def test_lexicon_holds_the_words_frequent_in_all_documents(spark):
    rows = [(i, f"only{'abcdefghij'[i % 10] * 3} rare{i}") for i in range(3000)] + [(9999, "Ủa " * 5000 + "x" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").orderBy("doc_id")
    lexicon = bpe_lexicon.WordTransducer(bpe_lexicon.compile_lexicon(docs, bpe_lexicon.default_tokenizer(), 12))
    numbers = lexicon.numbers([w.encode() for w in ("ủa", "rare", "onlyaaa", "onlyjjj", "missing", "x" * 50)])
    assert (numbers >= 0).tolist() == [True, True, True, True, False, False]


def test_patterns_cover_the_demand_with_few_bins():
    pick = random.Random(2)
    demand = {s: pick.randint(0, 400) for s in range(1, 30)}
    bins = packing.best_patterns(demand, 64)
    packed = Counter()
    for pattern, times in bins:
        assert sum(s * n for s, n in pattern.items()) <= 64
        packed.update({s: n * times for s, n in pattern.items()})
    assert all(packed[s] >= n for s, n in demand.items())
    assert sum(times for _, times in bins) <= 1.02 * sum(s * n for s, n in demand.items()) / 64 + 1


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language_id.identify(docs, language_id.train(docs)).join(docs.drop("text"), "doc_id").where(language_id.held_out())
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_texts_in_an_unlearned_language_are_rejected(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language_id.train(docs.where("lang != 'fr'"))
    found = language_id.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(language_id.held_out())
    share = {r.foreign: r.share for r in found.groupBy((F.col("lang") == "fr").alias("foreign")).agg(
        F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share[True] <= 0.1 and share[False] >= 0.97


def test_language_of_texts_without_letters_and_without_labels(spark, docs):
    model = language_id.train(docs.where("false"))
    got = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in language_id.identify(docs, model).collect()}
    assert got[0] == got[6] == ("und", 0.0, False) and got[12] == ("und", 0.0, True)


@pytest.mark.parametrize("text", ["²", "½ 7_", "12 !?", "\u0300"])
def test_numerals_and_marks_are_no_letters(text):
    model = language_id.LanguageModel(["en"], np.ones((language_id.BUCKETS, 1)), np.zeros(1))
    assert model.predict(text) == ("und", 0.0, False)
    assert model.predict(text + "ủ")[0] == "en"


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.normal(size=(400, 8))
    vectors[50:120] = vectors[50]  # a crowd of equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 8), (1020, [None] + [1.0] * 7), (1030, [float("nan")] * 8), (1040, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 10 == 0, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert set(got) == set(range(0, 400, 10))
    for query, found in got.items():
        scores = [(-round(float(unit[i] @ unit[query]), 9), i) for i in range(400) if i != query]
        assert found == [(i, -s) for s, i in sorted(scores)[:5]]


def test_default_search_finds_nine_in_ten_neighbours(spark, sf001):
    """Against all pairs, over a whole table and with the default share of entries visited."""
    rows = vector_search.usable_vectors(spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))).toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {(r.query_id, r.vec_id) for r in vector_search.search_embeddings(spark, sf001).collect()}
    best = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = unit @ unit[at]
        scores[at] = -2
        best |= {(ids[at], ids[i]) for i in np.lexsort((ids, -scores))[:5]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_small_tables_give_every_neighbour(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(6, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in vector_search.nearest(table, F.lit(True)).collect())
    assert found == {i: 5 for i in range(6)}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stages_take_odd_and_empty_documents(spark, docs, stage):
    for table in (docs, docs.where("false")):
        out = stage(spark, table, "")
        rows = out.collect()
        if stage is not corpus_pipeline.pack_sequences:
            assert out.columns == docs.columns and len(rows) <= table.count()
        assert rows or table is not docs


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stages_keep_columns_named_like_their_own(spark, docs, stage):
    names = ["_document", "_row", "_blob", "_findings", "blob", "keep_id", "n_shingles", "lang_pred", "ids"]
    table = docs.union(docs.limit(1).withColumn("doc_id", F.lit(None))).withColumns({n: F.lit(f"own {n}") for n in names})
    out = stage(spark, table, "")
    assert out.count()
    if stage is not corpus_pipeline.pack_sequences:
        assert out.columns == table.columns
        assert {tuple(r) for r in out.select(names).distinct().collect()} == {tuple(f"own {n}" for n in names)}


def test_copies_with_repeated_and_missing_ids_go(spark):
    # Made-up documents: rows delivered twice, an id with two texts, and copies without an id.
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "a b"), (1, "a b"), (2, "c d"), (3, "c d"), (3, "e f"), (None, "e f"), (None, "g h"), (None, "g h"),
            (None, "i j"), (None, long), (None, long + " more"), (7, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = [(1, "a b"), (2, "c d"), (3, "e f"), (None, "g h"), (None, "i j")]
    longs = [(None, long), (None, long + " more"), (7, long + " end")]
    by_text = lambda found: sorted(((r.doc_id, r.text) for r in found), key=lambda r: r[1])
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert by_text(once.collect()) == sorted(exact + longs, key=lambda r: r[1])
    for table in (once, docs.where("text != 'c d' AND (doc_id = 3 OR text != 'e f')")
                  .union(docs.where("doc_id = 2"))):
        assert by_text(corpus_pipeline.drop_near_copies(spark, table, "").collect()) == \
            sorted(exact + longs[2:], key=lambda r: r[1])


def test_operators_take_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, scratch + "/empty")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_dedup.near_duplicates(none), repeated_text.remove_repeats(none), page_text.extract_text(pages),
                   bpe_lexicon.encode_texts(none, bpe_lexicon.default_tokenizer()), warc.read_archive(spark, scratch + "/empty"),
                   secret_scan.scan_texts(none, scratch + "/none"), vector_search.nearest(vectors, F.lit(True))):
        assert result.count() == 0


def test_known_words_are_not_learnt_again_when_the_memory_is_nearly_full():
    encoder, learnt = bpe_lexicon.LexiconEncoder(bpe_lexicon.default_tokenizer()), []
    encoder.REMEMBERED, learn = 4, encoder._learn
    encoder._learn = lambda words: (learnt.append(sorted(words)), learn(words))
    ids = encoder.encode(["red green blue"])
    assert encoder.encode(["red green blue"]) == ids and learnt == [["blue", "green", "red"]]
    encoder.encode(["blue pink grey"])  # too many for the memory, which starts anew
    assert learnt[1:] == [["blue", "grey", "pink"]] and set(encoder.known) == {"blue", "grey", "pink"}
