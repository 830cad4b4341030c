"""Text operators against plain Python on small made-up rows, odd ones included."""

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import decontamination, host_quality, hosts, near_duplicates, pieces, quality, separators, toxicity
from tidewater.llm.components import components
from tidewater.llm.id_files import KeyIndex, id_width, open_file, read_id_files, write_id_files
from tidewater.llm.personal_data import KINDS, masked, personal_spans, span_text
from tidewater.llm.tables import save, tokenizer_file
from tidewater.llm.words import word_blocks

WORDS = "river gauge level rises after heavy rain and the station reports water stage flow bank flood crest upstream".split()
ODD = [None, "", " \n\t", "one", "two words", "déjà vu — ça va", "x" * 5000, "a b " * 900, "日本語 テキスト"]


def prose(seed, count):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(0, 40)}" for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 120, 9)]
    texts = [*ODD, *ODD, " ".join(base), *near, *(prose(k, 60) for k in range(2, 12)), " ".join(base[:60]), *[prose(3, 60)] * 5]
    rows = [(k, text, "kept by the table") for k, text in enumerate(texts)] + [(None, "no key here at all", None), (40, None, None)]
    return save(spark.createDataFrame(rows, "doc_id long, text string, kept string"), "test-documents")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
@pytest.mark.parametrize("small_bucket", [64, 1])
def test_near_duplicates_equal_all_pairs(docs, size, percent, small_bucket, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    rows = docs.filter("doc_id is not null and doc_id <> 40").collect()
    sets = {r.doc_id: shingles(r.text, size) for r in rows}
    smallest = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= percent * len(one | two) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    found = near_duplicates.near_duplicates(docs, size=size, percent=percent).collect()
    assert len(found) == docs.count()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id in sets}
    assert got == {k: (len(s), smallest[k], smallest[k] == k) for k, s in sets.items()}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert personal_spans(none).count() == 0
    assert host_quality.judge_quality(none.withColumn("source", F.lit("a"))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert hosts.judge_urls(pages, {"net/": "block"}).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(50, 49)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(k, 0) for k in range(21)} | {(49, 49), (50, 49)}


def test_word_hashes_follow_ascii_blanks():
    texts = [*ODD, "Ab aB\x0bab", "end", "start"]
    ids = {}
    for block in word_blocks(pa.array(texts)):
        for row, hashes in block.rows():
            words = re.findall(rb"[^\x20\x09-\x0D]+", (texts[row] or "").encode().lower())
            assert len(words) == len(hashes)
            assert all(ids.setdefault(w, h) == h for w, h in zip(words, hashes.tolist(), strict=True))
    assert len(set(ids.values())) == len(ids)


def test_quality_rules_equal_python(docs):
    found = {r.doc_id: r for r in host_quality.judge_quality(docs.filter("doc_id <> 40").withColumn("source", F.expr("if(doc_id % 3 = 0, null, 'a')"))).collect()}
    for row in docs.filter("doc_id <> 40").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        got = found[row.doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert got.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))


def test_hosts_that_mostly_fail_lose_their_documents(spark):
    rows = [(k, "bad" if k < 40 else "good", "short" if k % 10 and k < 40 else prose(k, 80)) for k in range(80)]
    found = host_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(40, 80))


def test_personal_data_spans_and_mask(spark):
    # Invented addresses, numbers and secrets.
    text = "Écrire à ann.lee+x@mail.example.org, 10.0.0.255 ou 300.1.1.1; carte 4111 1111 1111 1111, tel +1 (263) 555-0123."
    labelled = [f"door pin={k:x}ab12cd34ef56{k:05x} open" for k in range(100, 108)] + ["door pin=rosebud! open", "note: nothing here", "note: more words"]
    texts = [text, None, "", *labelled, "call +12 now", "1234567890123456"]
    frame = spark.createDataFrame(list(enumerate(texts)), "spans long, text string").withColumnRenamed("spans", "doc_id")
    found = {r.doc_id: r for r in personal_spans(frame).select("doc_id", span_text(F.col("spans")).alias("s"), masked(F.col("text"), F.col("spans")).alias("m")).collect()}
    at = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    assert found[0].s == ",".join([at("email", "ann.lee+x@mail.example.org"), at("ip", "10.0.0.255"), at("card", "4111 1111 1111 1111"), at("phone", "+1 (263) 555-0123")])
    assert found[0].m == "Écrire à [EMAIL], [IP] ou 300.1.1.1; carte [CARD], tel [PHONE]."
    assert found[1].m is None and found[1].s == found[2].s == ""
    assert found[3 + 8].m == "door pin=[SECRET] open"
    assert [found[k].s for k in (12, 13, 14, 15)] == [""] * 4
    assert KINDS[0] == "email"


def masked_texts(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.m for r in personal_spans(frame).orderBy("doc_id").select(masked(F.col("text"), F.col("spans")).alias("m")).collect()]


def test_long_values_are_masked_whole(spark):
    # Invented secrets.
    texts = [f"door pin={k:x}ab12cd34ef56{k:05x} open" for k in range(100, 120)] + [f"door pin={'Zx9.' * 225} open"]
    assert masked_texts(spark, texts) == ["door pin=[SECRET] open"] * 21


def test_labels_in_quotes_and_behind_other_labels(spark):
    # Invented secrets.
    keys = [f"{k:x}ab12cd34ef56{k:05x}" for k in range(100, 120)] + ["rosebud!"]
    texts = [f'{{"pin": "{key}", "n": 1}}' for key in keys] + [f"config: code={key} end" for key in keys]
    assert masked_texts(spark, texts) == ['{"pin": "[SECRET]", "n": 1}'] * 21 + ["config: code=[SECRET] end"] * 21


def test_id_files_round_trip(docs):
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    shards = write_id_files(docs.filter("doc_id <> 40"), tokenizer, end_id=50256, plain_text=True)
    plain = Tokenizer.from_str(tokenizer)
    start, expected = 0, []
    for row in docs.filter("doc_id <> 40").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 50256], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    width = id_width(tokenizer)
    assert sorted(map(tuple, read_id_files(shards, width).collect())) == expected
    files = shards.select("path", F.col("first_key").alias("position"), "ids")
    for block in (7, 1000):
        counts = separators.token_counts(files, 50256, width, block_ids=block).orderBy("document").collect()
        assert [tuple(r) for r in counts] == [(k, s, n) for k, (_, s, n, _) in enumerate(expected)]
    with pytest.raises(FileNotFoundError):
        open_file(os.path.join("/", "no", "such.ids"))


def test_key_index_knows_only_its_keys():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 5000))
    index = KeyIndex.load(KeyIndex.build(keys, np.arange(len(keys)), np.arange(len(keys)) + 1).dump())
    assert (index.find(keys)[0] == np.arange(len(keys))).all() and (index.keys() == keys).all()
    assert (index.find(np.setdiff1d(keys + 1, keys))[0] == -1).all()


def test_pieces_equal_the_library(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = pieces.Pieces(model).processor
    coded = docs.select("text", pieces.encode_pieces(model, F.col("text")).alias("ids"), pieces.encode_and_decode(model, F.col("text")).alias("both"))
    for row in coded.select("*", pieces.decode_pieces(model, F.col("ids")).alias("back")).collect():
        assert row.ids == library.encode(row.text or "") and row.back == library.decode(row.ids) == (row.text or "")
        assert row.both.ids == row.ids and row.both.text == row.back


def test_unigram_pieces_take_the_best_path():
    proto = pieces.model_format.ModelProto()
    proto.trainer_spec.model_type = pieces.UNIGRAM
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.name = "identity"
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), ("▁a", -4, 1), ("ab", -3.5, 1), ("a", -2.5, 1), ("b", -2.25, 1), ("▁ab", -7, 1), ("ba", -4.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    own = pieces.Pieces(proto.SerializeToString())
    texts = ["ab", "abba", "b a", "aabab bab", "azb", "zz a"]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in own.encode(texts)] == [own.processor.encode(t) for t in texts]


def test_words_are_remembered_without_the_symbols_around_them():
    own = pieces.Pieces(tokenizer_file("piece_bpe_32k.model"))
    texts = ["level", "a level, (level) level.\nlevel!", "level_2 level"]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in own.encode(texts)] == [own.processor.encode(t) for t in texts]
    assert {word for word in own.known if "level" in word} == {"▁level", "level"}


@pytest.mark.parametrize("kind", [pieces.UNIGRAM, 2])
def test_words_stay_whole_where_pieces_join_letters_and_symbols(kind):
    proto = pieces.model_format.ModelProto()
    proto.trainer_spec.model_type = kind
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.name = "identity"
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("b,", -1, 1), ("ab", -2, 1), ("▁a", -3.5, 1), ("▁", -5, 1), ("a", -6, 1), ("b", -7, 1), (",", -8, 1), (".", -9, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    own = pieces.Pieces(proto.SerializeToString())
    texts = ["ab, b,a.b", "a. b", "z!", "az!?z,z .!z", ""]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in own.encode(texts)] == [own.processor.encode(t) for t in texts]


def test_memory_of_a_word_grows_with_its_length():
    own = pieces.Pieces(tokenizer_file("piece_bpe_32k.model"))
    word = "riverlevel" * 2000
    tracemalloc.start()
    ids = own.encode([word])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(ids, "<i4").tolist() == own.processor.encode(word) and peak < 20e6


def test_leaks_are_found_and_chance_likeness_is_not(spark):
    items = [prose(100 + k, 40) for k in range(12)]
    reworded = items[3].split()
    del reworded[5::9]
    texts = [f"{prose(k, 90)} {items[k]} {prose(k + 50, 30)}" for k in range(3)] + [f"{prose(9, 70)} {' '.join(reworded)}", *(prose(200 + k, 150) for k in range(20)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    index = next(decontamination.passage_indexes(docs, benchmark))
    found = docs.select("doc_id", F.inline(decontamination.leaked_items(index, F.col("text")))).collect()
    assert {(r.doc_id, r.item) for r in found} == {(k, k) for k in range(4)}


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [docs.select("doc_id", F.inline(decontamination.leaked_items(i, F.col("text")))).collect() for i in decontamination.passage_indexes(docs, benchmark)]
    return {(r.doc_id, r.item) for rows in found for r in rows}


@pytest.mark.parametrize(("length", "left_out"), [(59, 4), (150, 1000)])
def test_leaks_of_a_large_benchmark(spark, length, left_out):
    rng = np.random.default_rng(length)
    words = lambda count: [f"w{k}" for k in rng.integers(0, 20000, count)]
    items = [words(length) for _ in range(250)]
    texts = [" ".join(words(40) + [w for k, w in enumerate(item) if k % left_out != 1] + words(40)) for item in items]
    assert leaks(spark, texts, map(" ".join, items)) == {(k, k) for k in range(250)}


def test_an_item_in_a_third_of_short_documents(spark):
    rng = np.random.default_rng(8)
    words = lambda count: " ".join(f"w{k}" for k in rng.integers(0, 20000, count))
    items = [words(12), words(30)]
    texts = [f"{words(20)} {items[k % 3]} {words(20)}" if k % 3 < 2 else words(50) for k in range(600)]
    assert leaks(spark, texts, items) == {(k, k % 3) for k in range(600) if k % 3 < 2}


def test_an_item_longer_than_an_index_is_found_once(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "DIMENSIONS", 2)
    monkeypatch.setattr(decontamination, "SPACES_PER_INDEX", 2)
    items = [prose(300, 40), prose(301, 400), prose(302, 40)]
    assert leaks(spark, [f"{prose(9, 50)} {item}" for item in items], items) == {(k, k) for k in range(3)}


def test_url_rules_and_trust(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    link = lambda host: f'<a href="https://{host}/x">'
    rows = [
        (1, "http://A.example.net/en/1?q#f", ""), (2, "http://a.example.net/de/1", ""), (3, "https://b.org/fr/", link("friend.test")),
        (4, "https://friend.test", ""), (5, "https://fan.test/p", link("c.spam.net") * 3), (6, "ftp://c.spam.net/", ""), (7, None, None), (8, "no url", ""),
    ]
    found = {r.page_id: r for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [found[k].rule for k in range(1, 9)] == ["example.net/en/", "net/", "org/fr/", None, None, "net/", None, None]
    assert [found[k].verdict for k in range(1, 9)] == ["allow", "block", "allow", "allow", "block", "block", "allow", "allow"]
    assert (found[1].host, found[1].path, found[4].path, found[7].host, found[8].host) == ("a.example.net", "/en/1", "", "", "")


def test_one_bad_link_among_many_good_ones_does_not_block(spark):
    link = lambda host: f'<a href="https://{host}/x">'
    good = "".join(link(f"good{k}.test") for k in range(19))
    rows = [(1, "https://clean.test/", good + link("spam.net")), (2, "https://reader.test/", link("clean.test")), (3, "https://fan.test/", link("good1.test") + link("spam.net") * 3), (4, "https://spam.net/", "")]
    found = hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"net/": "block"}).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "allow", 3: "block", 4: "block"}


def test_one_blocked_folder_does_not_block_its_host_or_sisters(spark):
    urls = ["https://shop.test/ads/1", *(f"https://shop.test/{k}" for k in range(9)), "https://www.shop.test/", "https://a.co.test/ads/", "https://b.co.test/"]
    rows = [(k, url, "") for k, url in enumerate(urls)]
    found = hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"shop.test/ads/": "block", "a.co.test/": "block"}).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {0, 11}


def labelled(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").withColumn("held", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0)


def accuracy(rows, label):
    return np.mean([(r.score >= 0.5) == r[label] for r in rows])


def test_toxicity_on_held_out_documents(spark, data_dir):
    rows = labelled(spark, f"{data_dir}/sf0.01")
    model = toxicity.fit_toxicity(rows.filter("not held"), rows, "doc_id", "text", "toxic")
    found = rows.filter("held").select("toxic", toxicity.toxicity(model, F.col("text"))["score"].alias("score")).collect()
    assert accuracy(found, "toxic") > 0.9
    assert model.score(None)[0] == model.score("")[0] < 0.1


def test_quality_on_held_out_documents(spark, data_dir):
    rows = labelled(spark, f"{data_dir}/sf0.01").withColumn("stats", quality.text_statistics(F.col("text")))
    model = quality.fit_quality(rows.filter("not held"), "doc_id", "stats", "quality")
    found = rows.filter("held").select("quality", quality.quality_score(model, F.col("stats")).alias("score")).collect()
    assert accuracy(found, "quality") > 0.9


def test_classifiers_without_labels(docs):
    bare = docs.withColumn("label", F.lit(None).cast("int"))
    model = toxicity.fit_toxicity(bare, bare, "doc_id", "text", "label")
    trees = quality.fit_quality(bare.withColumn("stats", quality.text_statistics(F.col("text"))), "doc_id", "stats", "label")
    scores = docs.select(toxicity.toxicity(model, F.col("text"))["score"].alias("a"), quality.quality_score(trees, quality.text_statistics(F.col("text"))).alias("b")).distinct()
    assert scores.collect() == [(0.5, 0.5)]


def test_flat_file_counts_equal_the_tokenizer(docs):
    source = tokenizer_file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    rows = docs.collect()
    found = separators.document_token_counts(docs, source, 50256).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1) for r in rows)
    ends = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    assert separators.document_token_counts(docs.limit(0), source, 50256).count() == 0


def test_every_word_of_a_copied_passage_weighs_the_same_in_a_large_table(spark):
    """Made-up texts of 4.4 million words; half of them hold one passage, whose words stand nowhere else."""
    passage = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge"
    words = "concat_ws(' ', transform(sequence(1, 1000), i -> concat('n', pmod(hash(id, i), 500))))"
    docs = spark.range(2200).selectExpr(f"concat({words}, if(id % 2 = 0, ' {passage} ', ' '), {words}) AS text")
    weights = decontamination.word_weights(docs, "text")
    weigh = lambda text: [weights[int(h) >> 48] for b in word_blocks(pa.array([text]), decontamination.BREAKS) for h in b.hashes]
    assert len(set(weigh(passage))) == 1
    assert min(weigh(passage)) > max(weigh("n1 n2 n3"))


def test_word_weights_count_every_different_run_exactly(spark):
    """Made-up texts of 40 words in random order, some of them short, empty, null or copies."""
    words = [f"w{k}" for k in range(40)]
    rng = np.random.default_rng(3)
    common = np.arange(1, 41) / 820
    texts = [" ".join(rng.choice(words, rng.choice([1, 2, 3, 5, 60]), p=common)) for _ in range(400)]
    texts += texts[:100] + ["", None]
    begun, ended = {w: set() for w in words}, {w: set() for w in words}
    for said in (text.split() for text in texts if text):
        for k in range(len(said)):
            run = tuple(said[(k + j) % len(said)] for j in range(4))
            begun[run[0]].add(run)
            ended[run[-1]].add(run)
    times = np.array([min(len(begun[w]), len(ended[w])) for w in words])
    total = times.sum() + 1
    rarity = np.log(total / (times + 1)) - np.log(total**0.5)
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    for laid in (docs.repartition(7), docs.coalesce(1).orderBy("text")):
        weights = decontamination.word_weights(laid, "text")
        found = [weights[int(h) >> 48] for b in word_blocks(pa.array([" ".join(words)]), decontamination.BREAKS) for h in b.hashes]
        assert np.allclose(found, np.maximum(rarity, decontamination.LEAST_WEIGHT * weights.max()), atol=1e-5)
