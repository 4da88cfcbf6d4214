"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from graphloom.llm import (
    context_mixing,
    embedding_dedup,
    encoding,
    html_extract,
    jaccard_join,
    language,
    packing,
    quality,
    simhash,
    source_mixing,
    token_files,
)

LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return [w for w in re.split("[ \t-\r]+", (text or "").translate(LOWER)) if w]


def families(sets):
    """Smallest id that links reach, by comparing all pairs."""
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] | sets[b])
            if both and 100 * len(sets[a] & sets[b]) >= 80 * both:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in ids}


def shingle_set(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())


def test_jaccard_families_match_all_pairs(docs, texts):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    want = {k: (len(sets[k]), c) for k, c in families(sets).items()}
    got = jaccard_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(want)


def test_jaccard_families_survive_blocks_and_repeated_rows(docs, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    got = jaccard_join.similar_documents(docs.unionByName(docs.filter("doc_id < 9"))).collect()
    want = families({k: shingle_set(t) for k, t in texts.items()})
    assert {r.doc_id: r.component_id for r in got} == want


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(40):
        base = rng.normal(size=16)
        for j in range(k % 4 + 1):
            rows.append((len(rows), (base + 0.04 * j * rng.normal(size=16)).tolist(), k % 3))
    rows += [(900, rows[0][1], rows[0][2]), (901, [0.0] * 16, 1), (902, None, 1), (903, [float("nan")] * 16, 1),
             (904, rows[0][1], None), (905, [None, 1.0], 1), (906, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    valid = {k: np.float32(v).astype(float) for k, v, label in rows if k <= 900}
    label = {k: x for k, _, x in rows}
    links = Counter()
    for a in valid:
        for b in valid:
            cosine = valid[a] @ valid[b] / np.linalg.norm(valid[a]) / np.linalg.norm(valid[b])
            links[a] += a != b and label[a] == label[b] and cosine >= 0.98
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(frame).collect()}
    assert len(got) == len(rows)
    assert all(got[k].n_links <= links[k] for k in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(links.values())
    assert got[900].component_id == 0 and not got[900].kept and got[901].kept


@pytest.mark.parametrize("name,end,keeps", [("word_bpe_49k.json", 1, False), ("byte_bpe_50k.json", 0, True)])
def test_encoder_equals_tokenizer(texts, name, end, keeps):
    import pyarrow as pa
    from tokenizers import Tokenizer

    from graphloom.llm.text import slices

    with open(encoding.vocabulary(name), encoding="utf-8") as f:
        vocabulary = f.read()
    plain, fast = Tokenizer.from_str(vocabulary), encoding.WordEncoder(vocabulary, end, keeps)
    column = pa.array(list(texts.values()))
    for part in slices(column):
        ids, bounds = fast.encode(part)
        for k in range(len(part)):
            text = column[part.first + k].as_py() or ""
            assert ids[bounds[k] : bounds[k + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, texts, tmp_path, monkeypatch, bits):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "CHUNK", 1000)
    with open(encoding.vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    path = f"file://{tmp_path}/ids"
    token_files.write_token_files(docs, path, vocabulary, 1, bits=bits)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start, plain = 0, Tokenizer.from_str(vocabulary)
    for doc_id in sorted(texts):
        want = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        row = got.pop(doc_id)
        assert (row.start, row.n_tokens) == (start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)
    assert not got


def test_packing_holds_each_id_once_with_little_padding(docs, texts):
    with open(encoding.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        rows = packing.pack(docs, f.read(), window=256).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    assert set(rows["doc_id"]) == set(texts)
    filled = rows.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 256 and filled.sum() >= 0.97 * 256 * len(filled)
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all()


def test_fingerprints_of_like_texts_are_near(spark, docs, texts):
    prints = simhash.fingerprints(docs)
    got = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert got[505] == got[0] and got[500] == got[501] == "0" * 32

    def apart(a, b):
        return (int(got[a], 16) ^ int(got[b], 16)).bit_count()

    long = [k for k in range(0, 90, 3) if len(texts[k].split()) >= 60]
    assert np.mean([apart(k, k + 1) for k in long]) < 20 < np.mean([apart(k, (k + 3) % 90) for k in long])
    pairs = {(r.a, r.b) for r in simhash.within_radius(prints, 9).collect()}
    every = sorted(set(got.values()))
    want = {(a, b) for i, a in enumerate(every) for b in every[i + 1 :] if (int(a, 16) ^ int(b, 16)).bit_count() <= 9}
    assert pairs == want


def test_near_copies_count_as_near(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    rows = []
    for k in range(0, 80, 2):
        text = rng.choices(words, k=100)
        changed = text[:50] + ["changed"] + text[51:]
        rows += [(k, " ".join(text)), (k + 1, " ".join(changed))]
    prints = simhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    near = [r.near_prints for r in simhash.with_near_prints(prints).collect()]
    assert len(near) == 80 and near.count(1) >= 76


def test_large_buckets_give_each_near_pair_once(monkeypatch):
    monkeypatch.setattr(simhash, "SMALL", 4)
    rng = np.random.default_rng(3)
    bits = np.repeat(rng.integers(0, 2, (40, 128)), 10, axis=0) ^ (rng.random((400, 128)) < 0.08)
    prints = np.unique(np.packbits(bits.astype(np.uint8), axis=1), axis=0)
    apart = np.bitwise_count(prints[:, None] ^ prints).sum(axis=2)
    want = {(a, b) for a, b in zip(*np.nonzero(apart <= 20)) if a < b}
    near = [rows for first in range(21) for rows in simhash.near_rows(prints, first, 20)]
    got = [tuple(sorted(pair)) for a, b in near for pair in zip(a, b)]
    assert len(want) > 500 and len(got) == len(want) and set(got) == want


def test_language_scores_of_unseen_texts(spark):
    rng = random.Random(1)
    sounds = {"xx": "la mo ri tu pe".split(), "yy": "krs gth schn vrd olk".split()}
    rows = [(k, " ".join("".join(rng.choices(sounds[x], k=3)) for _ in range(20)), x)
            for k, x in ((k, "xy"[k % 2] * 2) for k in range(400))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.filter("doc_id < 300"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !!"), (903, "é")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(frame.select("doc_id", "text").union(odd), model).collect()}
    assert all(got[k].lang_pred == x and 0.5 <= got[k].score <= 1 for k, _, x in rows if k >= 300)
    assert [got[k].lang_pred for k in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in ("xx", "yy")
    assert language.identify(odd, None).filter("lang_pred = 'und'").count() == 4


def test_quality_of_unseen_texts(spark, docs):
    rng = random.Random(1)
    good = [" ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(40)) + "." for _ in range(200)]
    rows = [(k, t if k % 4 else t.upper().replace(" ", "!! ")) for k, t in enumerate(good)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(150)], "doc_id long, quality int, toxic int")
    known = quality.learn(frame, labels)
    got = {r.doc_id: r for r in quality.score_quality(frame, known).collect()}
    assert all(got[k].predicted == int(k % 4 > 0) for k in range(150, 200))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, known).collect())
    assert quality.learn(frame, labels.limit(0)) is None


@pytest.mark.parametrize("letters,space", [("abcdefghijklmnop", " "), ("天地人山水火木金土日月星雨風花鳥", "")])
def test_quality_tells_texts_of_one_shape_apart(spark, letters, space):
    rng = random.Random(2)
    words = [["".join(rng.choices(letters, k=4)) for _ in range(60)] for _ in range(2)]
    rows = [(k, space.join(rng.choices(words[k % 2], k=40)) + ".") for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(frame, quality.learn(frame, labels)).collect()}
    assert all((got[k] > 0.5) == k % 2 for k in range(150, 200))


def test_mixture_flattens_sources_within_the_pass_limit(spark):
    rows = [(k, "a b c d e f g h i", "big" if k % 10 else f"small{k % 3}") for k in range(3000)]
    rows.append((5000, None, None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.plan_copies(frame, most_passes=3.0).toPandas()
    assert len(plan) == len(rows) and plan["copies"].max() <= 3
    tokens = (plan["copies"] * plan["n_tokens"]).sum()
    assert abs(tokens / plan["n_tokens"].sum() - 1) < 0.02
    shares = (plan["copies"] * plan["n_tokens"]).groupby(plan["source"]).sum() / tokens
    weights = plan.groupby("source")["weight"].first()
    assert (abs(shares - weights) < 0.01).all() and weights["big"] < 0.9
    mixed = source_mixing.mix_sources(frame, most_passes=3.0)
    assert mixed.columns == frame.columns and mixed.count() == plan["copies"].sum()


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>if (a < b) x = "</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
      <div class="cookie-notice">We use cookies so that this page works for all of you, every day.</div>
      <article><h1>Head &amp; line</h1><p>First   part of a text<br>with some words.<p>Yes.<!-- no --></p>
      <form>Your mail <input></form></article>
      <div id="comments"><p>What a fine article, I have read it twice and will read it again.</p></div>
      <footer>&copy; someone, all rights are reserved, and so on and so forth.</footer></body>"""
    assert html_extract.main_text(page) == "Head & line\nFirst part of a text with some words.\nYes."
    assert html_extract.main_text(None) == html_extract.main_text("") == html_extract.main_text("<p></p>") == ""
    assert html_extract.minimum_cut([2.0, -0.5, 1.0, -3.0], [(0, 1, 0.4), (1, 2, 0.4), (2, 3, 0.4)]) == [
        True, True, True, False,
    ]


def test_hidden_elements_end_where_they_close():
    text = "This sentence belongs to the article and has to stay in its text."
    for odd in ('<svg class="a>b" />', "<svg-icon></svg-icon>", "<button-group>", "<title-bar></title-bar>", "<button>",
                "<svg><title>x</title><path/></svg>", "<script>'<p>'</script >"):
        assert html_extract.main_text(f"<article><p>{text}</p>{odd}<p>{text}</p></article>") == f"{text}\n{text}"
    formula = "<math><mi>a</mi><mo>=</mo><mn>2</mn></math>"
    assert html_extract.main_text(f"<article><p>Here {formula} holds.</p></article>") == "Here a=2 holds."


def test_names_mark_no_article():
    text = "This sentence belongs to the article and has to stay in its text."
    for start in ('<article class="post category-social">', '<div class="content has-sidebar"><article>', "<article id=share>",
                  '<div class="widget"><main>', '<div class="post has-ads">', '<div class="modal"><h1>Head.</h1><article>'):
        assert html_extract.main_text(f"{start}<p>{text}</p>").endswith(text)
    answer = f'<ol class="comment-list"><li><article class="comment-body"><p>{text}</p></article></ol>'
    assert html_extract.main_text(f"<main><article><p>{text}</p></article>{answer}</main>") == text
    assert html_extract.main_text(f'<p>{text}</p><div class="site-footer">{text}</div>') == text


def test_linked_headings_and_items_of_an_article_stay():
    text = "This sentence belongs to the article and has to stay in its text."
    items = "".join(f'<li><a href="/{k}">Source {k}</a></li>' for k in range(6))
    page = f'<article><p>{text}</p><h2><a href="#x">A linked heading of five</a></h2><p>{text}</p><ul>{items}</ul></article>'
    want = [text, "A linked heading of five", text, *(f"Source {k}" for k in range(6))]
    assert html_extract.main_text(page) == "\n".join(want)
    heading, para, loose = html_extract.blocks("<div><h2>Head</h2><p>Text</p>loose</div>")
    assert heading.parent == para.parent == loose.parent
    assert html_extract.main_text(f"<ul>{items}</ul><article><p>{text}</p></article>") == text


@pytest.mark.parametrize("text", [
    "今天的天气非常好，我们决定一起去公园散步，然后在湖边吃午饭，晚上再回家休息。",
    "昨日は友だちと一緒に山へ行き、きれいな花や鳥をたくさん見ることができました。",
    "วันนี้อากาศดีมากเราจึงตัดสินใจไปเดินเล่นที่สวนสาธารณะด้วยกันแล้วกลับบ้านตอนเย็น",
])
def test_main_text_in_scripts_without_spaces(text):
    page = f'<div><a href="/">首页</a></div><div><p>{text}</p><p>{text}</p></div><div>版权</div>'
    assert html_extract.main_text(page) == f"{text}\n{text}"


def test_word_scores_match_counts(docs, texts):
    tokens = {k: [*words_of(t), None] for k, t in texts.items()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    seen = Counter(w for k, t in tokens.items() if not held[k] for w in t)
    n, v = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in context_mixing.score_texts(docs).collect()}
    assert set(got) == set(texts)
    for k, row in got.items():
        want = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[k])
        assert row.base_score == pytest.approx(want) and row.train_tokens == n and row.held_out == held[k]
        assert row.n_known == sum(seen[w] > 0 for w in tokens[k]) and row.score < 0
    long = got[507]
    assert long.bits_per_byte < 4


def test_chances_of_all_next_bytes_sum_to_one():
    rng = np.random.default_rng(0)
    words = np.array([[*begin, last] for begin in (b"ab", b"xy") for last in range(256)], np.uint8)
    sizes = np.full(len(words), 3)
    fitted, tuning = (np.repeat(rng.integers(0, most, len(words)), sizes) for most in (9, 3))
    mixer = context_mixing.WordMixer(words.ravel(), sizes)
    chances = np.exp2(mixer.log2_chances(fitted, tuning, mixer.shared_counts(fitted + tuning)))
    assert chances.reshape(2, 256, 3)[:, :, 2].sum(axis=1) == pytest.approx([1, 1])


def test_unseen_texts_score_better_than_by_word_counts(spark):
    rng = random.Random(8)
    words = [["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(3000)] for letters in ("abcdeo", "uvxyzeo")]
    common = [1 / k for k in range(1, 3001)]
    rows = [(k, " ".join(rng.choices(words[k % 2], common, k=200))) for k in range(1000)]
    got = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out").toPandas()
    assert len(got) > 50 and (got["score"] > got["base_score"]).mean() > 0.9


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    with open(encoding.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    assert jaccard_join.similar_documents(none).count() == 0
    assert packing.pack(none, vocabulary).count() == 0
    assert context_mixing.score_texts(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert simhash.with_near_prints(simhash.fingerprints(none)).count() == 0
    assert language.train(none) is None


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) quality", "0 toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, stored, str(tmp_path))
    assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert os.environ["TOKENIZER_DIR"]
