"""The text operators against brute force, the tokenizers library and held-out data. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import exact_dedup, html_text, imatch, language_model, packing, quality, simhash, substring_dedup, url_filter, word_bpe
from tallyhouse.llm.vocabulary import default_path

SCHEMA = "doc_id long, text string, id string, kept string, name string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Invented words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(2, 8))) for _ in range(400)]
    words = lambda n: rng.choices(vocabulary, k=n)
    texts: dict[int, str | None] = {i: " ".join(words(rng.randint(1, 300))) for i in range(0, 60, 2)}
    passage, long = " ".join(words(70)), words(3000)
    for i in (101, 103, 105):
        texts[i] = f"{' '.join(words(40))} {passage} {' '.join(words(30))}"
    texts |= {201: texts[10], 203: texts[10].replace(" ", "  \n"), 205: " ".join(long), 207: " ".join([*long[:1500], "x", *long[1501:]])}
    texts |= {301: None, 303: "", 305: " \t\n", 307: "one", 309: "Ünḯ çode　ß ΣΑΣ \x1c\x85 🎉🎉", 311: "<|endoftext|>a  b   c ", 313: "same " * 400}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", "columns", "here") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(docs, texts, nothing):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[SPACE.sub(" ", text or "")].append(i)
    got = by_id(exact_dedup.exact_duplicates(docs, block_bytes=64))
    assert set(got) == set(texts)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i])[1:] == (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.exact_duplicates(nothing).isEmpty()


def test_near_duplicates(docs, texts, nothing):
    prints = {}
    for i, text in texts.items():
        hashes = simhash.shingle_hashes(text, 3)
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(nothing).isEmpty()


def test_trie_join_finds_all_close_pairs():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = sorted({centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) for _ in range(300)} - {-1})
    prints = [p & (1 << 64) - 1 for p in prints]
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2}
    found = [tuple(sorted(pair)) for pair in simhash.trie_links(prints, 2)]
    assert len(found) == len(set(found)) and set(found) == want


def test_repeated_passages_are_cut(docs, texts, nothing):
    words = {i: SPACE.sub(" ", text or "").split(" ") if (text or "").strip(" \t\n") else [] for i, text in texts.items()}
    words = {i: [w for w in ws if w] for i, ws in words.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    got = by_id(substring_dedup.without_repeats(docs))
    assert set(got) == set(texts)
    for i, ws in words.items():
        gone = {k for at in range(len(ws) - 49) if first[tuple(ws[at:at + 50])] < i for k in range(at, at + 50)}
        kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert got[i].kept == (kept if gone else texts[i])
    assert got[103].n_removed == 70 and got[101].n_removed == 0
    assert substring_dedup.without_repeats(nothing).isEmpty()


def test_words_encode_and_decode_as_the_library_does(docs, texts, nothing):
    library = Tokenizer.from_file(default_path("word_bpe_49k.json"))
    got = by_id(word_bpe.encode_and_decode(docs, default_path("word_bpe_49k.json")))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_and_decode(nothing, default_path("word_bpe_49k.json")).isEmpty()


def test_packing_places_every_token_once(docs, texts, nothing):
    library = Tokenizer.from_file(default_path("byte_bpe_50k.json"))
    rows = packing.packed_sequences(docs, default_path("byte_bpe_50k.json")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, row in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (n, at, zlib.crc32(ids[at:at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    for places in sequences.values():
        assert all(offset == sum(n for o, n in places if o < offset) for offset, _ in places) and sum(n for _, n in places) <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 2048) + 1
    assert packing.packed_sequences(nothing, default_path("byte_bpe_50k.json")).isEmpty()


def test_language_model_counts_and_beats_them(docs, texts, nothing):
    held_out = F.col("doc_id") % 7 == 3
    got = by_id(language_model.text_scores(docs, held_out))
    lower = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in lower.items() if i % 7 != 3 for w in ws)
    total = sum(counts.values())
    for i, ws in lower.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base)
    trained = [r for r in got.values() if not r.held_out]
    assert sum(r.score for r in trained) > sum(r.base_score for r in trained)
    assert language_model.text_scores(nothing, held_out).isEmpty()


def test_fingerprints_follow_edits(docs, texts, nothing):
    got = by_id(imatch.fingerprint_stability(docs))
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, cut = texts[i] or "", len(texts[i] or "") // 3
        edited = text[:len(text) - cut] + (texts[after] or "")[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[10].fingerprint == got[201].fingerprint != got[12].fingerprint
    assert got[301].fingerprint == got[303].fingerprint
    assert imatch.fingerprint_stability(nothing).isEmpty()


def test_fingerprints_of_copied_texts(spark):
    rng = random.Random(8)
    words = lambda n, first="w": [f"{first}{rng.randrange(30_000)}" for _ in range(n)]
    copied, near = words(200, "c"), words(200, "n")
    made_up = {i: " ".join(words(200)) for i in range(100)}
    made_up |= {i: " ".join(copied) for i in range(100, 150)}
    made_up |= {i: " ".join([*near[:i - 150], "x", *near[i - 149:]]) for i in range(150, 200)}
    texts = spark.createDataFrame(list(made_up.items()), "id long, text string")
    terms = {r.term for r in imatch.lexicon(texts).collect()}
    # Terms that fall into no subset, about a tenth, are left out of every lexicon.
    assert len(set(copied) & terms) > 0.8 * len(set(copied))
    got = by_id(imatch.fingerprint_stability(texts, "id", "text"), "id")
    # Near copies are alike, also when their last third gives way to another text.
    assert min(got[i].near_next for i in range(151, 200)) > 0.5 and got[150].near_edited > 0.2


def test_fingerprints_of_very_long_texts(spark):
    long = [" ".join(f"{x}{i}" for i in range(60_000)) for x in "abc"]
    long = spark.createDataFrame([(0, long[0]), (1, long[1]), (2, long[0] + " more")], "id long, text string")
    lexicon = imatch.lexicon(long, 0, 1)
    prints = {r.id: r.prints for r in imatch.fingerprints(long, lexicon, "id").collect()}
    pairs = spark.createDataFrame([(prints[0], prints[1]), (prints[0], prints[2])], "a array<int>, b array<int>")
    unrelated, edited = (r[0] for r in pairs.select(imatch.likeness(F.col("a"), F.col("b"))).collect())
    assert unrelated == 0 and edited > 0.9


def test_quality_selection_on_held_out_labels(spark, data_root, docs, nothing):
    path = f"{data_root}/sf0.1"
    table, labels = spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet")
    chosen = quality.select_quality(table, labels.where("doc_id % 2 = 0"))
    share = dict(chosen.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] > 0.98 and share[0] < 0.1
    no_labels = labels.limit(0)
    assert quality.select_quality(docs, no_labels).where("kept").count() == docs.count()
    assert quality.select_quality(docs, no_labels, keep_share=0.5).where("kept").count() == round(docs.count() * 0.5)
    assert quality.select_quality(nothing, no_labels).isEmpty()


def test_quality_selection_keeps_all_good_texts(spark):
    rng = random.Random(4)
    text = lambda first: " ".join(f"{first}{rng.randrange(50)}" for _ in range(100))
    made_up = [(i, text("bad" if i < 40 else "good")) for i in range(480)]
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(80)], "doc_id long, quality int")
    got = by_id(quality.select_quality(spark.createDataFrame(made_up, "doc_id long, text string"), labels))
    # Half of the labels are good, but eleven in twelve documents.
    assert [i for i, r in got.items() if r.kept != (i >= 40)] == []


def test_url_rules_and_trees(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "https://example.org/en/2", "http://x.com/fr/", "http://x.com/de/#a",
            "http://notorg/fr/", "http://x.org", None, "", "no url", "http://x.net/en/1", "http://x.com?u=http://y.org/es/"]
    pages = spark.createDataFrame([(i, u, "p") for i, u in enumerate(urls)], "page_id long, url string, path string")
    got = by_id(url_filter.judge_urls(pages), "page_id")
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/en/2", "org/"),
        ("x.com", "/fr/", "com/fr/"), ("x.com", "/de/", "com/de/"), ("notorg", "/fr/", None), ("x.org", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("x.net", "/en/1", None), ("x.com", "", None)]
    assert [got[i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_url_trees_know_rare_host_endings(spark):
    endings = [f"{a}{b}" for a in "klmnp" for b in "qrstvwxz"]
    verdict = {e: ("block", "allow")[n % 2] for n, e in enumerate(endings)}
    urls = [(n, f"http://site.{e}/{'ruled' if k else 'other'}/{n % 10}") for n, (e, k) in enumerate((e, k) for e in endings for k in range(10))]
    rules = [(v, e, "/ruled/") for e, v in verdict.items()]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules=rules, max_labels=60)
    rest = got.where("rule IS NULL").collect()
    assert len(rest) == 40 and [r.host for r in rest if r.verdict != verdict[r.host[5:]]] == []


def test_page_text(spark):
    page = """<!doctype html><html><head><title>T</title><script>var a="</p><p>x";</script></head><body><header>H</header><nav><a>N</a></nav>
        <article><h1>A &amp; b</h1><p>one  <b>two</b>
        three<p>four &lt; 5<div class="ad">Buy {n}</div><p>Read more</p><section id="comments">c</section></article><footer>F</footer>"""
    pages = [(i, "http://h.example/x", page.replace("{n}", str(i)).replace("four", f"four{i}")) for i in range(12)]
    pages += [(20, None, None), (21, "http://other.example", ""), (22, "http://other.example", "plain &copy; text"), (23, "x", "<p>a<br>b<!-- c")]
    got = by_id(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    # What recurs inside the article element is the article's.
    assert got[3].text == "A & b\none two three\nfour3 < 5\nRead more"
    assert [got[i].text for i in (20, 21, 22, 23)] == ["", "", "plain © text", "a b"]


def test_page_text_of_copied_pages(spark):
    page = "<nav>N</nav><article><p>{}</p><p>Read more</p></article>"
    pages = [(i, "http://copies.example/", page.format("one")) for i in range(20)] + [(20, "http://copies.example/", page.format("two"))]
    pages += [(i, "http://h.example/", page.format(f"text {i}")) for i in range(30, 50)] + [(50, "http://h.example/", page.format(""))]
    got = by_id(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert {got[i].text for i in range(20)} == {"one\nRead more"}
    assert got[30].text == "text 30\nRead more" and got[50].text == "Read more"


def test_page_text_where_tags_say_nothing(spark):
    page = "<div><div>Start | Contact</div><div><div>title {0}</div><div>made up {0}</div></div><div>All rights reserved</div></div>"
    pages = [(i, "http://plain.example/", page.format(i)) for i in range(12)]
    got = by_id(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert [got[i].text for i in range(12)] == [f"title {i}\nmade up {i}" for i in range(12)]


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<p title=it's>x ", "<p \"> \" ", "<div>", "</x>", "<!", "<!--", "<script>", "<a", "</"])
def test_broken_pages_take_linear_time(part):
    before = time.process_time()
    html_text.page_blocks(part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - before < 10  # minutes to hours if each tag looked for its end again


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.stored(kept, "stage")
    assert 0 < docs.count() < before
    assert corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("ids", [[1, None], [1, 2, 2]])
def test_pipeline_stages_refuse_missing_and_repeated_ids(spark, ids):
    docs = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES:
        with pytest.raises(ValueError, match="filled and unique"):
            stage(spark, docs, "")
