"""Spelling variants, conversation prefix trees and personal data against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from graphloom.llm import conversation_trie, personal_data, spelling

EDGE_WORDS = ["straße", "strasse", "Ärger", "ärger", "aaaaaa", "aaaaaaa", "aaaaaaaa", "abcdef", "bcdefa", "x" * 300, "x" * 301]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def variants(words: list[str]) -> dict[str, tuple]:
    """Form, root, n, n_near and form_n of each word, by comparing all pairs."""
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}
    result = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        result[w] = (form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return result


@pytest.mark.parametrize("cell,block", [(512, 2048), (4, 5)])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(7)
    words = ["".join(rng.choices("abc", k=rng.randint(4, 8))) for _ in range(400)] + EDGE_WORDS
    words = [w for w in words for _ in range(rng.choice([1, 3, 4, 7, 20]))]
    frame = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n long")
    rows = spelling.spelling_variants(frame).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(got) and got == variants(words)
    assert any(root != form for form, root, *_ in got.values() if form)
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_letter_runs_fold_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Don't ÄRGER x2Y"), (2, None), (3, "")], "doc_id long, text string")
    got = sorted(r.word for r in spelling.letter_runs(docs).collect())
    assert got == ["don", "t", "x", "y", "Ärger"]


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The nodes of all prefixes, from the members of each."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    rows = set()
    for path, convs in members.items():
        inside = list(below(path))
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
            sum(not children[p] for p in inside), sum((len(members[p]) - 1) * len(p[-1][1]) for p in inside if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("parts", [1, 4, 23])
def test_prefix_tree_matches_nested_prefixes(spark, parts):
    # The turns are made up for this test.
    rng = random.Random(parts)
    talks = {c: [(rng.choice("ua"), rng.choice(["", "hi", "yes", "Grüße 日"])) for _ in range(rng.randint(0, 5))] for c in range(150)}
    talks |= {c: [("u", "same")] * 3 for c in range(200, 260)}
    talks[300] = [("u", f"long {k}") for k in range(300)]
    rows = [(c, k if k else None, r, t or None, 1) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in conversation_trie.prefix_tree(turns, every, parts).collect()]
    assert len(got) == len(set(got)) and set(got) == tree(talks)


def test_prefix_tree_of_odd_tables(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, None, None, None)], "conv_id long, turn long, role string, text string")
    assert {tuple(r)[:4] for r in conversation_trie.prefix_tree(turns).collect()} == {(1, 0, None, 1), (1, 1, 1, 1), (1, 2, 1, 1)}
    assert conversation_trie.prefix_tree(turns.limit(0)).count() == 0


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, order of kind, kind:start:end) of each entity, by the plain patterns."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": ("[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if valid(m)]
    return sorted(found)


def test_entities_match_plain_patterns(spark):
    # Addresses and numbers are made up for this test.
    rng = random.Random(3)
    pieces = ["a.b@c.de", "x@y", "@", "a@b@c.d.e", ".", "+", "-", " ", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "0001.02.3.4",
              "+49 (30) 1234567", "+1", "😀", "é", "12", "\n", "word", "5500-0000-0000-0004", "%", "(", "4", "00000000000000"]
    texts = {k: "".join(rng.choices(pieces, k=rng.randint(1, 30))) for k in range(600)}
    texts |= {1000: None, 1001: "", 1002: "a" * 200_000, 1003: "1 " * 100_000, 1004: "+1 " * 60_000, 1005: "a@" * 60_000}
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, kind string, start int")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        if k >= 1002:
            continue  # the plain patterns take quadratic time there
        want = [s for _, _, s in plain_entities(text or "")]
        assert [s for s in got[k].spans.split(",") if s and not s.startswith("term")] == want, text
        assert got[k].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert got[k].n_email == sum(s.startswith("email") for s in want)
    assert got[1002].spans == got[1005].spans == ""


def test_words_that_disclose_an_address_are_masked(spark):
    # People and addresses are made up for this test.
    rng = random.Random(1)
    common = [f"w{chr(97 + k)}{chr(97 + j)}" for k in range(9) for j in range(9)]

    def talk(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(k, talk(30)) for k in range(200)]
    rows += [(200 + k, f"{talk(5)} Zorbel writes from zorbel@mail.example {talk(5)}") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, sanitise=True).collect()}
    for k, text in rows:
        if k < 200:
            assert got[k].clean_text == text and got[k].spans == ""
        else:
            assert "orbel" not in got[k].clean_text and "[EMAIL]" in got[k].clean_text and "[TERM]" in got[k].clean_text
    odd = spark.createDataFrame([(1, None), (1, None), (2, "a@b.c a@b.c"), (2, "a@b.c a@b.c")], "doc_id long, text string")
    assert personal_data.find_personal_data(odd).count() == 4
    assert personal_data.find_personal_data(odd.limit(0)).count() == 0


def test_disclosing_words_are_found_far_from_the_entity(spark):
    # People and addresses are made up for this test.
    rng = random.Random(2)
    common = [f"w{chr(97 + k)}{chr(97 + j)}" for k in range(9) for j in range(9)]
    filler = [" ".join(rng.choices(common, k=400)) for _ in range(200)]
    rows = list(enumerate(filler))
    rows += [(200 + k, f"(Zorbel), {filler[k]} an\u00efs.zorbel@mail.example {filler[k + 9]}\n\tzorbel!") for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    for k, text in rows:
        terms = [s for s in got[k].split(",") if s.startswith("term")]
        last = len(text) - len("zorbel!")
        assert terms == ([] if k < 200 else ["term:1:7", f"term:{last}:{last + 6}"])
