"""The corpus operators on small tables, against plain computations of what they define.

All texts here, with their odd characters, addresses and numbers, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import chat_format, chat_template, language_id, mixing, near_duplicates, packing, quality, repeated_passages, surrogates, url_rules, vector_duplicates

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    base = words(rng, 150)
    near = [w if i % 70 else "changed" for i, w in enumerate(base)]
    passage = " ".join(words(rng, 90))
    texts = [
        " ".join(base), " ".join(near).upper(), " ".join(base), None, "", " \n\t", "one two", "One  two",
        passage, "x" + passage[:430] + "é" * 30, "ab" * 500, "q" * 400, " ".join(words(rng, 30) * 3), " ".join(words(rng, 3000)),
    ]
    return [(i, t, "en" if i % 2 else None, f"src{i % 3 * 9}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT)


def test_quality_counts_and_boilerplate(spark, docs, rows):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for doc, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        covered = {i + j for i in range(len(own) - 7) if places[tuple(own[i : i + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        measures = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[doc][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures
        assert found[doc].base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
    rng = random.Random(1)
    notice = "all rights are reserved by the owner of this page"
    pages = [(i, notice + "\n" + " ".join(words(rng, 40 if i else 14)), "en", "a", 0) for i in range(12)]
    copies = [(100 + i, "\n".join(" ".join(words(random.Random(k), 12)) for k in range(4)), "en", "a", 0) for i in range(12)]
    cleaned = quality.clean_documents(spark.createDataFrame(pages + copies, DOCUMENT), max_documents=5, min_kept_share=0.7).collect()
    kept = {r.doc_id: r.text for r in cleaned}
    assert 0 not in kept and set(kept) == {*range(1, 12), *range(100, 112)}
    assert all(notice not in t for t in kept.values()) and kept[100] == copies[0][1]


@pytest.mark.parametrize("share", [50, 75, 90, 99])
def test_boilerplate_is_removed_whatever_its_share(spark, share):
    rng = random.Random(2)
    notice = [" ".join(words(rng, 20)) for _ in range(share)]
    own = [[" ".join(words(rng, 20)) for _ in range(100 - share)] for _ in range(40)]
    pages = [(i, "\n".join([*notice, *lines]), "en", "a", 0) for i, lines in enumerate(own)]
    copies = [(100 + i, "\n".join(notice[::-1]), "en", "b", 0) for i in range(40)]
    docs = spark.createDataFrame(pages + copies, DOCUMENT).withColumn("removed_lines", F.lit("x")).withColumn("kept", F.lit(1))
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert all(found[i].removed_chars == sum(map(len, notice)) and found[i].kept == (share <= 70) for i in range(40))
    assert all(found[100 + i].removed_chars == 0 and found[100 + i].kept for i in range(40))
    cleaned = {r.doc_id: (r.text, r.removed_lines) for r in quality.clean_documents(docs).collect()}
    assert cleaned == {i: ("\n".join(own[i]), "x") for i in range(40) if share <= 70} | {r[0]: (r[1], "x") for r in copies}


def test_near_duplicates_match_full_comparison(docs, rows):
    def shingles(text: str | None) -> set:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()}

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: min([j for j in sets if sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])] or [i]) for i in sets}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_separately_edited_copies_join_their_original(spark, monkeypatch):
    rng = random.Random(5)
    original = words(rng, 304)
    texts = [" ".join(original)]
    for _ in range(600):
        copy = list(original)
        for i in rng.sample(range(4, 300, 5), 7):  # each changes five shingles of 300
            copy[i] = words(rng, 1)[0] + "x"
        texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (near_duplicates.BLOCK_DOCUMENTS, 100):
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", size)
        assert {r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()} == {0}


def test_repeated_passages_match_full_comparison(docs, rows, monkeypatch):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    size = repeated_passages.LENGTH
    places = Counter(b[i : i + size] for b in data.values() for i in range(len(b) - size + 1))
    expected = {}
    for doc, b in data.items():
        gone = {i + j for i in range(len(b) - size + 1) if places[b[i : i + size]] > 1 for j in range(size)}
        if gone:
            expected[doc] = (len(gone), bytes(x for i, x in enumerate(b) if i not in gone))
    for variants, parts in ((repeated_passages.MAX_VARIANTS, repeated_passages.HOT_PARTS), (0, 10**9)):
        monkeypatch.setattr(repeated_passages, "MAX_VARIANTS", variants)
        monkeypatch.setattr(repeated_passages, "HOT_PARTS", parts)
        cleaned = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.text)) for r in repeated_passages.without_repeats(docs).collect()}
        assert cleaned == {doc: (len(b), *expected.get(doc, (0, b))) for doc, b in data.items()}


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    expected = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for r in rows}
    placed = packing.packed_documents(docs).collect()
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(docs).collect()}
    found: dict[int, list[int]] = {}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset : r.offset + r.length])
    assert found == expected and max(map(len, sequences.values())) <= packing.SEQUENCE_TOKENS
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_special_strings_have_the_ids_of_the_plain_call():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)) as file:
        definition = file.read()
    texts = ["a <|endoftext|> b", None, "<|endoftext|>", "", "a  b <|endoftext |>"]
    found = [np.frombuffer(x, "<u4").tolist() for x in packing.document_ids(pa.array(texts), definition)]
    plain = Tokenizer.from_str(definition)
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts] and len(found[0]) == 4


def test_budgets_go_to_siblings_before_other_branches():
    assert mixing.split_budget(100, [1, 1, 2], [10, 100, 100]) == pytest.approx([10, 30, 60])
    assert sum(mixing.split_budget(100, [1, 1], [10, 20])) == 30


def test_mixture_takes_each_document_once_per_epoch(docs, rows):
    found = mixing.select_mixture(docs, budget_share=1.5, max_epochs=2).collect()
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found)
    assert sum(r.n_tokens for r in found) <= 1.5 * sum(len((r[1] or "").split()) for r in rows)
    assert mixing.select_mixture(docs.limit(0)).count() == 0


def test_repeats_of_a_mixture_are_returned_and_packed(docs):
    chosen = Counter(r.doc_id for r in mixing.select_mixture(docs, budget_share=1.5).collect())
    mixed = mixing.mixed_documents(docs, budget_share=1.5)
    assert Counter(r.doc_id for r in mixed.collect()) == chosen and max(chosen.values()) == 2
    placed = packing.packed_documents(mixed).collect()
    assert Counter(r.doc_id for r in placed if r.start == 0) == chosen
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed)


#: Invented persons, phone and card numbers in the languages of the corpus.
PRIVATE = {
    "en": ["Jennifer Smith", "+44 20 7946 0958", "3782 822463 10005"],
    "de": ["Jürgen Krause", "+49 30 1234567", "+491701234567", "030/1234567"],
    "fr": ["Françoise Moreau", "+33 1 23 45 67 89", "06 12 34 56 78"],
    "es": ["Álvaro Romero", "+34 612 345 678", "612 345 678"],
}


@pytest.mark.parametrize("lang", PRIVATE)
def test_private_data_of_each_language_is_found(spark, lang):
    texts = [f"x: {found}, on 01.02.2024 12:30." for found in PRIVATE[lang]]
    rows = surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    for r in rows:
        own = PRIVATE[lang][r.doc_id]
        assert r.n_replaced == (2 if own[0].isalpha() else 1) and not set(own.split() if own[0].isalpha() else [own]) & set(re.split("[ ,]", r.text) + [r.text[3 : 3 + len(own)]])
        assert r.text.endswith(", on 01.02.2024 12:30.") and re.sub("[0-9]", "0", r.text[3:]).startswith(re.sub("[0-9]", "0", own) if not own[0].isalpha() else "")


def test_every_entity_gets_a_surrogate(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba"])
    # Invented secrets and surnames; there is only one surname of the usual length.
    texts = ["password: ________", "secret: --------", "password: _______1", "Mr Weber, Mr Krause and Mr Moreau"]
    found = {r.doc_id: r for r in surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    assert [found[i].text for i in (0, 1)] == texts[:2] and found[2].text != texts[2]
    assert len(set(re.findall(r"Mr (\w+)", found[3].text))) == 3


def test_surrogates_keep_identity_and_leave_clean_texts(spark, docs, rows):
    texts = [
        "Write to Ann.7@Mail.example.com or ann.7@mail.example.com, not to bob.7@mail.example.com.",
        "Dr Weber and Mr Weber met Anna Weber at 10.20.30.40; call +1 (678) 555-5272.",
        "TOKEN = \"9233A8ECF7C5B09FE5949719B6B82BC439E9329B\" card 4303624562121775",
    ]
    found = surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    a, b, c = re.findall(r"[\w.]+@[\w.]+\w", found[0].text)
    assert a == b != c and found[0].n_replaced == 3
    names = re.match(r"Dr (\w+) and Mr (\w+) met (\w+) (\w+) at ", found[1].text)
    assert names[1] == names[2] == names[4] != "Weber" and names[3] in surrogates.GIVEN_NAMES["female latin"] and names[3] != "Anna"
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", found[1].text) and "555-5272" not in found[1].text
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{40}" card \d{16}', found[2].text) and "9233A8" not in found[2].text
    same = surrogates.replace_private_data(docs, "k").collect()
    assert {(r.doc_id, r.text) for r in same} == {(r[0], r[1]) for r in rows}


def test_vector_groups_match_full_comparison(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 8))
    x[20:40] = x[:20] + rng.normal(scale=0.15, size=(20, 8))
    x[50] = x[51] = x[52]
    vectors = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] + [1.0] * 7), (103, [None] + [1.0] * 7), (104, [1.0])]
    u = np.array([v for _, v in vectors])
    u /= np.linalg.norm(u, axis=1)[:, None]
    near = u @ u.T >= vector_duplicates.MIN_COSINE
    group = np.arange(60)
    for _ in range(60):
        group = np.array([group[n].min() for n in near])
    expected = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(60)} | {i: (0, i) for i, _ in odd}
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_groups(table).collect()} == expected
    assert vector_duplicates.vector_groups(table.limit(0)).count() == 0


def test_vectors_are_compared_within_their_length(spark):
    vectors = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [1.0] * 9]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_groups(table).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(0)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ung", "er"]}
    made = [(i, " ".join("".join(rng.choice(parts[k]) for _ in range(3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict(table, language_id.train(table.where("doc_id < 80"))).collect()}
    assert all(found[i].lang_pred == k for i, _, k in made[80:])
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language_id.train(table.limit(0)) is None


def test_longest_url_rule_wins(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/1", "x://org", "no url", None, "http://a.com/de/", "http://a.com/frx", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, rule string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_pages(pages, rules).collect()}
    assert found[0] == ("a.example.org", "example.org/es/", "block") and found[1][1] == "example.org/en/1"
    assert found[2][1] is None and found[3] == found[4] == ("", None, "allow")
    assert found[5][2] == "block" and found[6][1] is None and found[7][1] == "org/"


def test_conversations_are_read_back(spark):
    tricky = "\\### <turn user> </turn>\n\\\\"
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", None), (2, None, None, "a"), (1, 2, "assistant", "b")]
    found = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert chat_format.read_turns(found[1].formatted) == [("user", ""), ("assistant", tricky), ("assistant", "b")]
    learned = [chat_template.unescape(found[1].formatted[s.start : s.end]) for s in found[1].loss_spans]
    assert learned == [tricky, "b"] and found[2].loss_spans == []


def test_template_constants_are_folded_and_scope_is_closed():
    tree = chat_template.fold(chat_template.parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% else %}d{% endif %}{{ y.__class__ }}"))
    assert tree.parts[0].parts[0].value == "abCd" and len(tree.parts) == 2
    assert chat_template.compile_template("{{ y.__class__ }}{% for i in z %}{{ i }}{% endfor %}")({"y": "s", "z": [1, 2]})[0] == "12"
    for wrong in ("{% if a %}", "{{ f() }}", "{{ a | eval }}", "{% while a %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.parse(wrong)


def test_secrets_that_differ_in_case_stay_apart(spark):
    # Invented passwords.
    texts = ["password: Abcdefg1x", "password: aBCDEFG1X", "password: Abcdefg1x"]
    rows = surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    found = {r.doc_id: r.text.removeprefix("password: ") for r in rows}
    assert found[0] == found[2] and found[0].lower() != found[1].lower()
    assert [c.isupper() for c in found[0]] == [c.isupper() for c in "Abcdefg1x"] and found[0] != "Abcdefg1x"
