"""Text-corpus operators against plain versions of the same rules, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercator.llm import (
    byte_pairs,
    hard_negatives,
    languages,
    near_copies,
    nearest,
    packing,
    pages,
    passages,
    personal_data,
    quality,
    secrets,
)

SCHEMA = "doc_id long, text string, places string, n_chars int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def _prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Odd documents: null, empty, blank, repeated, long and non-ASCII texts, beside a column with a clashing name."""
    rng = random.Random(3)
    base = _prose(rng, 120)
    texts = [None, "", " \n\t", "One.", base, base, base + " end", base.upper(), "é" * 5000, _prose(rng, 9000)]
    texts += ["same line here\nsame line here\n\nother 🙂 line", "no no no no no no"] + [_prose(rng, 80) for _ in range(8)]
    return [(i, text, "x", len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(documents, rows, empty):
    ratio = np.zeros(quality.BUCKETS, dtype=np.float32)
    found = {r.doc_id: r for r in quality.measure_quality(documents, ratio).collect()}
    for number, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, window in enumerate(windows) if window in often for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[number]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
        assert row.kept == (not row.base_failed)
    assert quality.measure_quality(empty, ratio).count() == 0
    assert not quality.fit_ratio(empty, np.array([1])).any()


def test_quality_rejects_text_unlike_the_trusted(spark):
    rng = random.Random(1)
    texts = [_prose(rng, 80) for _ in range(60)] + [re.sub(" ", "%%% ", _prose(rng, 80)) for _ in range(20)]
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    kept = quality.keep_quality(documents, quality.fit_ratio(documents, np.arange(30)))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_encoding_equals_the_tokenizers_library(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)
    library, codec = Tokenizer.from_file(path), byte_pairs.BytePairCodec(path)
    rng = random.Random(2)
    parts = ["a", " ", "the", "ing", "\n", "aaaa", "é", "中", "🙂", "'s", "12", "  ", "<|endoftext|>", "_-"]
    texts = [text or "" for _, text, *_ in rows] + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    for row in byte_pairs.digest_round_trip(documents, path).collect():
        assert row.decoded_sha256 == hashlib.sha256((rows[row.doc_id][1] or "").encode()).hexdigest()


def test_page_text_leaves_out_template_and_named_parts(spark):
    page = (
        "<html><body><header>Site</header><div class=x1><p>Always here</p></div><div class=x2><h1>T{0} &amp; co</h1>"
        "<p>Text {0}<br>goes  on<p>More {0}<form>f</form><div id='comments'><p>c{0}</p></div></div><footer>f{0}</footer>"
    )
    rows = [(i, f"http://a.example/{i}", page.format("word " * (i + 3))) for i in range(6)]
    rows += [(6, None, None), (7, "bad", ""), (8, "http://b.example", "<p>only")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    words = "word word word"
    assert found[0] == f"T{words} & co\n\nText {words} goes on\n\nMore {words}"
    assert (found[6], found[7], found[8]) == ("", "", "only")


def test_page_text_keeps_heading_and_lead_outside_the_body(spark):
    page = "<article><h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>{1}</p><p>End {0}</p></div></article><div>Fixed line</div>"
    rows = [(i, f"http://a.example/{i}", page.format(i, f"long text {i} " * 40)) for i in range(6)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for row in found:
        assert row.text.startswith(f"Title {row.page_id}\n\nLead {row.page_id}\n\nlong text") and row.text.endswith(f"\n\nEnd {row.page_id}")


def test_page_template_among_many_copies(spark):
    page = "<div class=top><p>Fixed line</p></div><div class=text><p>Text {0}</p><p>{1}</p></div>"
    texts = [page.format("copied", "same")] * 300 + [page.format(i, f"own {i}") for i in range(5)]
    near = [page.format(i, "shared by near copies" if i % 2 else f"own {i}") for i in range(40)]
    rows = [(i, "http://a.example/", text) for i, text in enumerate(texts)]
    rows += [(1000 + i, "http://b.example/", text) for i, text in enumerate(near)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    assert text[0] == "Text copied\n\nsame" and text[300] == "Text 0\n\nown 0"
    assert all(text[1000 + i] == f"Text {i}\n\nshared by near copies" for i in range(1, 40, 2))


def test_packing_places_every_piece_once(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.pack_documents(documents, path).collect()
    used = {}
    for piece in pieces:
        used.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in used.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(used) <= math.ceil(sum(p.length for p in pieces) / packing.SEQUENCE_TOKENS) + 1
    assert {p.doc_id for p in pieces} == set(range(documents.count()))
    assert packing.pack_documents(empty, path).count() == 0


def test_word_ids_equal_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    library, encoder = Tokenizer.from_file(path), packing.TextEncoder(path)
    for text in ["It's A-Z, 12 ÉTÉ İx é 🙂", "<|endoftext|> a\x1cb", "", "  x\xa0y "]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_passages_shared_by_documents_stay_once(spark, empty):
    rng = random.Random(5)
    shared = [_prose(rng, 60) for _ in range(20)]
    texts = [_prose(rng, 60) + " " + shared[i % 20] + " " + _prose(rng, 60) for i in range(60)] + [_prose(rng, 90)] * 1 + [None]
    documents = spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in passages.drop_repeated_passages(documents).collect()}
    assert all(found[i].text == texts[i] for i in [*range(20), 60, 61])
    removed = [180 - len(WORD.findall(found[i].text)) for i in range(20, 60)]
    assert min(removed) >= passages.MIN_WORDS and sum(removed) > 0.7 * 60 * 40
    assert all(row.n_chars == len(row.text or "") for row in found.values() if row.text is not None)
    assert passages.drop_repeated_passages(empty).count() == 0


def test_documents_without_repeats_need_no_join(spark):
    documents = spark.createDataFrame([(i if i else None, f"text {i}", "x", 6) for i in range(400)] + [(7, None, None, None)], SCHEMA)
    touched, untouched = passages._split_by_id(documents, documents.where("doc_id % 40 = 7").select("doc_id"))
    assert touched.schema == untouched.schema == documents.schema
    assert {row.doc_id for row in touched.collect()} == set(range(7, 400, 40))
    assert sorted(map(str, touched.union(untouched).collect())) == sorted(map(str, documents.collect()))


def test_words_of_its_own_stay_in_a_document(spark):
    rng = random.Random(13)
    # Made-up forms with the same questions and short answers, and phrases that never stand together elsewhere.
    questions = [_prose(rng, 9) for _ in range(12)]
    texts = ["\n".join(f"{question}\nanswer{i} no{k}x{i}" for k, question in enumerate(questions)) for i in range(20)]
    texts += [f"{question}\n{_prose(rng, 30)}" for question in questions] + ["\n".join(questions[::-1])]
    texts += ["\n".join(questions[::-1]) + "\nlast words"]
    documents = spark.createDataFrame([(i, t, "x", len(t)) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in passages.drop_repeated_passages(documents).collect()}
    assert [found[i] for i in range(len(texts) - 1)] == texts[:-1]
    assert found[len(texts) - 1] == "last words"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "sch", "keit", "ein"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60))
    learn = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    learnt = languages.fit_dictionaries(spark.createDataFrame(learn + [(99, None, None)], "doc_id long, text string, lang string"))
    identifier = languages.Identifier(learnt)
    assert all(identifier.identify(make(lang))[0] == lang for lang in ["aa", "bb"] * 20)
    assert [identifier.identify(text)[0] for text in (None, "", "12 %")] == ["und"] * 3


def test_top_k_equals_scoring_everything(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(700, 6)), 1)
    rows = [(i, row.tolist()) for i, row in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 6), (901, [None] * 6)]
    whole = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.search_top_k(whole, whole.where("vec_id % 50 = 0"), 5).collect()}
    scaled = np.floor(256 * vectors).astype(np.int64)
    assert len(found) == 14 * 5
    for query in range(0, 700, 50):
        scores = scaled @ scaled[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert [found[query, rank] for rank in range(1, 6)] == [(i, scores[i]) for i in order]


def test_searches_never_broadcast_the_repeated_queries(spark):
    rows = [(i, i % 3, [i % 7 / 7, i % 5 / 5]) for i in range(200)]
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    asked = vectors.where("vec_id % 50 = 0")
    for found in (nearest.search_top_k(vectors, asked, 5), hard_negatives.mine_hard_negatives(vectors, asked)):
        found.collect()
        joins = re.findall(r"(\w+Join) \[dims#\d+, slot#", found._jdf.queryExecution().executedPlan().toString())
        assert joins and set(joins) == {"SortMergeJoin"}


def test_secrets_and_random_strings(spark):
    # Made-up credentials.
    texts = ['api_key = "abcdef1"', "token: ab secret=token:abcdefgh", "AKIA" + "A1" * 8, "f0" * 12, None, "🙂 Qx7Lp2Zk9Vb4Nw8Rt3Yh6Mc1"]
    texts.append("see example0Qx7Lp2Zk9Vb4Nw8Rt3Yh")
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found}
    assert spans == {0: [("assign", 0, 18)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [], 5: [("random", 2, 26)], 6: []}


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits]
)
def test_random_strings_of_every_character_class(spark, alphabet):
    # Made-up keys; those without a letter or a digit are no candidates.
    rng = random.Random(8)
    keys = ["".join(rng.choices(alphabet, k=20)) for _ in range(600)]
    keys = [key for key in keys if re.search("[0-9]", key) and re.search("[A-Za-z]", key)]
    texts = [f"use {key} here" for key in keys] + ["see top-10-reasons-to-see-the-sea and internationalisation2"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found}
    assert sum(spans[i] == [(4, 24)] for i in range(len(keys))) >= 0.97 * len(keys)
    assert spans[len(keys)] == []


def test_near_copies(documents, rows, empty):
    def grams(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.find_components(documents, 3, 90).collect()}
    assert {i: n for i, (n, _) in found.items()} == {i: len(grams(text)) for i, text, *_ in rows}
    assert {i: c for i, (_, c) in found.items() if c != i} == {5: 4, 6: 4, 7: 4}
    assert near_copies.find_components(empty).count() == 0
    assert documents.count() - near_copies.keep_one_of_each(documents).count() == 3


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies_of_long_texts(spark, width, percent):
    """Sets just above and below the threshold, at sizes on both sides of where they are cut more finely."""
    rng = random.Random(11)
    passage, texts = _prose(rng, 300), []
    for size in (450, 500, 530, 2000, 2100, 5000):
        words = _prose(rng, size).split()
        texts += [" ".join(words), " ".join(words + _prose(rng, size // 12).split()), " ".join(words[: size * percent // 100 + 1])]
        changed = [word if i % 60 else word + "x" for i, word in enumerate(words)]
        texts += [" ".join(changed), f"{passage} {_prose(rng, size)}", " ".join(words[size // 3 :])]
    sets = [{tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.find_components(documents, width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))
    assert 6 < len(set(component)) < len(texts)


def test_only_pieces_of_similar_size_are_compared():
    """Sizes stand in the high bits of a piece's id; equal rows and unlike sizes give no candidates, also across batches."""
    rows = [(1, 100, 7), (1, 100, 7), (1, 130, 8), (2, 50, 1), (2, 79, 2), (2, 80, 3), (2, 99, 4), (2, 200, 5), (3, 10, 6), (4, 10, 6), (4, 10, 9)]
    table = pa.table({"piece": [size << 48 | number for _, size, number in rows], "gram": [gram for gram, *_ in rows]})
    for length in (1, 2, 3, len(rows)):
        kept = near_copies.with_partners(table.to_batches(max_chunksize=length), 80)
        found = [(gram, piece & 0xFF) for batch in kept for piece, gram in zip(*batch.to_pydict().values())]
        assert found == [(2, 2), (2, 3), (2, 4), (4, 6), (4, 9)]


def test_copies_of_a_text_name_its_rare_runs_once(spark):
    text = _prose(random.Random(3), 200)
    documents = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string").coalesce(1)
    assert near_copies.rare_grams(documents, 5, 80).count() == 1


def test_personal_data_and_the_name_beside_it(spark):
    rng = random.Random(6)
    # Made-up addresses and numbers; one name stands beside one address in different texts.
    texts = [f"{_prose(rng, 30)} Quillby ask@mail.example {_prose(rng, 30)}" for _ in range(6)] + [_prose(rng, 60) for _ in range(60)]
    texts += [None, "", "call +1 (944) 555-6250 or 10.0.0.256 or 10.0.0.255", "4111 1111 1111 1111"]
    documents = spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents).collect()}
    assert all("[term] [email]" in clean[i] and "Quillby" not in clean[i] for i in range(6))
    assert all(clean[i] == texts[i] for i in range(6, 68))
    assert (clean[68], clean[69]) == ("call [phone] or 10.0.0.256 or [ip]", "[card]")


def test_personal_data_is_counted_by_kind(spark, workdir):
    # Made-up addresses and numbers, more than one of a kind, in any order.
    texts = [
        "10.0.0.1 and 10.0.0.2, then ask@mail.example", "4111 1111 1111 1111", "a@b.example c@d.example +1 (944) 555-6250",
        "0" * 5000 + "10.0.0.1", "9" * 5000 + ".0.0.1", None,
    ]
    path = f"{workdir}/documents.parquet"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = personal_data.document_personal_data(spark, workdir).orderBy("doc_id").collect()
    counts = [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found]
    assert counts == [(1, 2, 0, 0), (0, 0, 1, 0), (2, 0, 0, 1), (0, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_a_name_is_removed_wherever_it_discloses_an_address(spark):
    rng = random.Random(9)
    # A made-up name and address in the fixed ending of different letters, and the name in a text of its own.
    ending = "Yours Quillby, head of the old mill by the river ask@mail.example"
    texts = [f"{_prose(rng, 60)} {ending}" for _ in range(8)] + [f"{_prose(rng, 30)} (Quillby) {_prose(rng, 30)}"]
    texts += [f"{_prose(rng, 60)} yours head of the old mill by the river" for _ in range(60)]
    documents = spark.createDataFrame([(i, t, "x", len(t)) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents).collect()}
    expected = [text.replace("Quillby", "[term]").replace("ask@mail.example", "[email]") for text in texts]
    assert [clean[i] for i in range(len(texts))] == expected


def test_versions_of_one_text_keep_their_rare_words(spark):
    rng = random.Random(10)
    # One made-up letter in versions that differ in a word.
    before, after = _prose(rng, 60), _prose(rng, 60)
    texts = [f"{before} ask@mail.example {after} version{i}" for i in range(8)] + [_prose(rng, 60) for _ in range(60)]
    documents = spark.createDataFrame([(i, t, "x", len(t)) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents).collect()}
    assert all(clean[i].count("[term]") <= 2 * personal_data.NEAR_WORDS + 5 for i in range(8))


def test_copies_of_a_text_do_not_hide_a_name(spark):
    rng = random.Random(12)
    # A made-up name beside an address, and once in a text that was copied many times.
    texts = [f"{_prose(rng, 40)} Quillby ask@mail.example {_prose(rng, 20)}" for _ in range(6)] + [_prose(rng, 60) for _ in range(60)]
    texts += [f"{_prose(rng, 30)} Quillby {_prose(rng, 30)}"] * 600
    documents = spark.createDataFrame([(i, t, "x", len(t)) for i, t in enumerate(texts)], SCHEMA)
    clean = [r.text for r in personal_data.sanitise(documents).collect()]
    assert len(clean) == len(texts) and not any("Quillby" in text for text in clean)


def test_many_secrets_in_one_text_equal_the_plain_patterns(spark):
    rng = random.Random(8)
    make = [
        lambda: "".join(rng.choices("0123456789abcdef", k=30)), lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=26)),
        lambda: "token=" + "".join(rng.choices(string.ascii_letters, k=rng.randint(4, 9))), lambda: "AKIA" + "".join(rng.choices("ABC123", k=16)),
        lambda: "é🙂 word", lambda: "secret: " + "".join(rng.choices(string.ascii_letters + string.digits, k=30)),
    ]  # made-up values
    texts = [" ".join(rng.choice(make)() for _ in range(many)) for many in (5, 700, 20_000)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        text = texts[row.doc_id]
        base = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text)
                if len(m[1]) >= secrets.MIN_ASSIGNED_CHARS]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{24,}", text)]
        assert [(s.start, s.kind, s.end) for s in row.base] == sorted(base)
        added = [(s.start, s.kind, s.end) for s in row.spans if s.kind == 3]
        assert sorted(base + added) == [(s.start, s.kind, s.end) for s in row.spans]
        covered = {at for start, _, end in base for at in range(start, end)}
        assert added and not any(at in covered for start, _, end in added for at in range(start, end))
