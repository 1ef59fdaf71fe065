"""Operators on single texts: exact counterparts, round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import base64
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
import sentencepiece

from tributary.llm import language, near_copies, pieces, pseudonyms, quality, rules, secrets, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, size int"
ODD = [(1, None, None, None, 1.0, 1), (2, "", "en", "a", None, 2), (None, "word " * 30_000, "en", None, 2.0, None), (4, "12 !?", None, "b", 0.0, 4), (4, "12 !?", None, "b", 0.0, 4)]
OPERATORS = {
    "pieces": lambda docs: pieces.encode_documents(docs),
    "language": lambda docs: language.identify(docs, language.learn_profiles(docs)),
    "toxicity": lambda docs: toxicity.score(docs, toxicity.OffenceModel()),
    "quality": lambda docs: quality.score(docs, quality.fit(np.empty((0, quality.MEASURES)), np.empty((0, quality.MEASURES)))),
    "secrets": lambda docs: secrets.scan(docs),
    "pseudonyms": lambda docs: pseudonyms.pseudonymise(docs, "key"),
    "rules": lambda docs: rules.judge(rules.measure(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    found = OPERATORS[name](spark.createDataFrame(ODD, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "2", "4", "4", "None"]
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_pieces_match_the_library():
    with open(pieces.default_model(), "rb") as file:
        model = file.read()
    own, library = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(3)
    known = [p.replace("▁", " ") for p in own.ids]
    texts = ["", " ", "  two  spaces ", "a▁b", "</s><0x41>", "tab\tand\nline", "Ａ é́ 😀 執", "a" * 5000, *(" " * n + "x" for n in range(40))]
    texts += ["".join(pick.choices(known, k=6)) for _ in range(2000)]
    texts += ["".join(pick.choices("aabehinorst .,執Ａ1\n", k=25)) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert own.encode(text) == (" ".join(map(str, ids)), len(ids), library.decode(ids)), text[:60]


def test_texts_encoded_together_match_the_library():
    with open(pieces.default_model(), "rb") as file:
        model = file.read()
    own, library = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(5)
    known = [p.replace("▁", " ") for p in own.ids]
    texts = ["", " ", "a▁b", "\0 \0a", "執 😀é", "a" * 500, "x  y", ""] + ["".join(pick.choices(known, k=8)) for _ in range(3000)]
    texts += ["".join(pick.choices(["th", "er", "ing", "é", "執", "😀", " ", "&", ","], k=40)) for _ in range(3000)]
    found = own.encode_all(texts)
    assert [(ids.tolist(), decoded) for ids, decoded in found] == [(ids := library.encode(t, add_eos=True), library.decode(ids)) for t in texts]
    # To encode new words one by one takes most of the time of a text, so ordinary ones never go that way.
    own.word.cache_clear()
    own.encode_all([" ".join("".join(pick.choices("aeinrst", k=9)) for _ in range(2000))])
    assert own.word.cache_info().misses == 0


def test_ngram_counts_match_a_plain_count():
    for text in ("", "1", "Aé 執, a1\n\nab  ab", "ab ab ß", "ΑΣ Ж\U00010400x", "the then " * 50):
        letters = re.sub(r"0+", "0", "0" + "".join(c if c.isalpha() else "0" for c in text.lower()) + "0")
        grams = Counter(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)) if len(letters) > 2 else Counter()
        want = Counter()
        for gram, n in grams.items():
            code = 0
            for c in gram:
                code = code << language.CODE_BITS | (0 if c == "0" else ord(c))
            want[code] += n
        del want[0]
        codes, counts = language.ngram_counts(text)
        assert dict(zip(codes.tolist(), counts.tolist())) == want and sorted(codes) == codes.tolist()


def test_shingles_match_a_plain_count():
    pick = random.Random(6)
    texts = ["", " ", "a", "a b", "B a", "x" * 300_000 + " y z", "\ta b\vc\fd\re\nf  g "]
    texts += [" ".join(pick.choices(["a", "b", "ab", "ba", "é"], k=n)) for n in (4, 5, 6, 500, 150_000)]
    owner = {}
    for text in texts:
        words = text.lower().encode().split()
        plain = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
        found = near_copies.shingles(text).tolist()
        assert len(found) == len(plain) and found == sorted(set(found))
        for value in found:
            owner.setdefault(value, set()).add(text)
    assert all(len({t for t in owner[v] if len(t) < 6}) < 2 for v in owner)
    one, other = (near_copies.shingles(t) for t in ("w " * 60_000 + "a b c d e", "a b c d e"))
    assert np.isin(other, one).all()


def test_languages_are_told_apart(spark, medium):
    held_out = [r for r in language.predicted_languages(spark, medium).collect() if r.held_out]
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").collect()}
    assert np.mean([r.lang_pred == known[r.doc_id] for r in held_out]) > 0.95


@pytest.mark.parametrize("job,label,least", [(quality.quality_scores, "quality", 0.9), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, medium, job, label, least):
    known = {r.doc_id: r[label] for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    found = [r for r in job(spark, medium).collect() if r.held_out and known.get(r.doc_id) is not None]
    assert np.mean([r.predicted == known[r.doc_id] for r in found]) >= least
    assert all(0 <= r.score <= 1 for r in found)


def test_offending_sentence_is_located():
    # Made-up sentences: "bad" is the only word that toxic documents share.
    words = lambda text: np.array([toxicity.crc32(w.encode()) for w in text.split()], dtype=np.uint32)
    documents = [words(f"plain text{i} bad") if i % 4 == 0 else words(f"plain text{i} good") for i in range(80)]
    model = toxicity.fit(documents, np.array([i % 4 == 0 for i in range(80)]))
    score, spans = model.score("Plain good text. So bad it is! Good.")
    assert score > 0.5 and [(start, end) for start, end, _ in spans] == [(16, 29)]
    assert model.score("Plain good text.")[0] < 0.3


def der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_only_structured_secrets_are_confirmed():
    # Keys and tokens below are made up for the test; the numbers in them form no real key.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 40) for i in range(8)))
    encoded = base64.encodebytes(key).decode().strip()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2lnbmF0dXJl"
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1"
    ssh += b"".join(len(x).to_bytes(4, "big") + x for x in (b"public" * 5, b"secret" * 9))
    for text, kind in ((encoded, "der_key"), (key.hex(), "der_key"), (token, "signed_token"), (base64.b64encode(ssh).decode(), "ssh_key")):
        assert (2, 2 + len(text), kind) in secrets.find(f"é {text} end"), kind
    spoiled = base64.b64encode(key[:-5]).decode()
    assert not secrets.find(f"{spoiled} {part({'no': 1})}.{part({'sub': 1})}.abc {'Word' * 30}")
    assert [k for *_, k in secrets.find("PassWord: 'abcdefgh1' token=short AKIA0123456789AB " + "0af1" * 8)] == ["assign", "access", "hex"]


def test_pseudonyms_keep_form_and_links():
    own = pseudonyms.Pseudonyms("key")
    for bound in (2, 3, 97, 1000):
        moved = [own.permutation.apply(i, bound, "x") for i in range(bound)]
        assert sorted(moved) == list(range(bound))
        assert [own.permutation.apply(i, bound, "x", backwards=True) for i in moved] == list(range(bound))
    # The numbers are made up; they only pass the public checks on form.
    text = "4111 1111 1111 1111 or 4111111111111111, +1 (319) 555-5132, 319-555-5132, 1980-02-29 = 29.02.1980, 4111111111111112"
    new, found = own.replace(text)
    assert Counter(kind for *_, kind in found) == {"card": 2, "phone": 2, "date": 2}
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text) and new.endswith("4111111111111112")
    first, second = new.split(" or ")[0], new.split(" or ")[1][:16]
    assert first.replace(" ", "") == second and pseudonyms.luhn_digit(second[:-1]) == second[-1]
    again, _ = own.replace(new)
    assert len(own.replace(new)[1]) == len(found) and again != new


def replaced(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in pseudonyms.Pseudonyms("key").replace(text)[1]]


def test_values_next_to_other_numbers_are_replaced():
    # The numbers are made up or published examples; they only pass the public checks on form.
    card, account = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    for text in (f"{card} 123", f"{card} 12/27", f"12 {card}", f"{card} 2027", f"{card.replace(' ', '-')}-123", f"{card} 1"):
        assert [value.replace("-", " ") for _, value in replaced(text)] == [card], text
    own = pseudonyms.Pseudonyms("key")
    for code in range(1000):  # a tenth of these have a fitting check digit as one number
        assert own.replace(f"{card} {code:03}")[0] == f"{own.replace(card)[0]} {code:03}"
    for text in (f"{account} EUR", f"{account} BANK 12", f"ID12 {account}"):
        assert replaced(text) == [("iban", account)], text
    for code in range(100, 1000):
        assert replaced(f"{account} {code}") == [("iban", account)], code
    for pair in ("2024-03-05 2024-03-06", "2024-03-05 123-45-6789", "123-45-6789 2024-03-05", "01.02.2024-05.02.2024"):
        assert len(replaced(pair)) == 2, pair
    assert replaced("4111 1111 1111 1112 123") == replaced("1.5 4111111111111112") == []


def test_phone_numbers_and_addresses_of_any_range_are_replaced():
    # The numbers and addresses are made up.
    for value in ("+1 (132) 555-1352", "(017) 055-7713", "132-155-1352"):
        assert replaced(f"at {value}.") == [("phone", value)]
    for value in ("233.254.104.120", "0.1.2.3", "255.255.255.255"):
        assert replaced(f"at {value}.") == [("ip", value)]
    assert replaced("256.1.1.1 and 1.2.3.4.5") == []


def test_numbers_of_other_countries_and_all_date_marks_are_replaced():
    # The numbers are made up.
    phones = ["+49 30 1234567", "+49 (0)30 / 123 45 67", "+33 1 23 45 67 89", "+34 612 345 678", "+4915112345678", "+351 21 123 4567", "+44-20-7946-0958"]
    for phone in phones:
        assert replaced(f"Tel. {phone}, ab 8") == [("phone", phone)]
    assert replaced("+33 1 23 45 67 89 12") == [("phone", "+33 1 23 45 67 89")]
    own = pseudonyms.Pseudonyms("key")
    new = [own.replace(phone)[0] for phone in phones]
    assert re.sub(r"\D", "", new[0][3:]) == re.sub(r"\D", "", new[1][6:]) and new[1].startswith("+49 (0)") and new[2].startswith("+33 ")
    assert all(replaced(phone) == [("phone", phone)] for phone in new) and not set(new) & set(phones)
    dates = ["2024-03-05", "2024/03/05", "2024.03.05", "05-03-2024", "05/03/2024", "05.03.2024", "2024/3/5"]
    assert all(replaced(f"on {day}.") == [("date", day)] for day in dates)
    parts = [re.split(r"\D", own.replace(day)[0]) for day in dates]
    assert all(p == parts[0] for p in parts[1:3] + parts[6:]) and all(p[::-1] == parts[0] for p in parts[3:6])
    assert replaced("+49 12 and 2024-03/05 and 2024/13/45") == []


def test_keys_are_found_inside_other_files():
    # The key is made up for the test; the numbers in it form no real key.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 40) for i in range(8)))
    lines = base64.encodebytes(key).decode().strip().split("\n")
    for before, between, after in (
        ('{"key": "-----BEGIN RSA PRIVATE KEY-----\\n', "\\n", '\\n-----END RSA PRIVATE KEY-----\\n"}'),
        ("key: |\n    ", "\n    ", "\nother: value"),
        ("x/", "\r\n", "\r\nmore text of other kinds"),
        ("AMMM", "", " end"),
    ):
        text = before + between.join(lines) + after
        assert secrets.find(text) == [(len(before), len(text) - len(after), "der_key")], before


def test_a_careless_rule_is_outvoted():
    """Votes drawn from rules of known accuracy: the estimates find it, and one bad vote is not enough."""
    random = np.random.default_rng(4)
    good = random.random(40_000) < 0.8
    wrong = np.array([0.02, 0.05, 0.1, 0.3])  # the last rule calls three in ten good texts bad
    right = np.array([0.9, 0.8, 0.85, 0.4])
    bad_votes = random.random((len(good), 4)) < np.where(good[:, None], wrong, right)
    patterns = Counter(tuple(np.where(row, -1, 1).tolist()) for row in bad_votes)
    found = rules.estimate(list(patterns.items()), 4)
    assert abs(found.prior - 0.8) < 0.02
    assert np.abs(np.array([votes[-1] for votes in found.on_good]) - wrong).max() < 0.02
    assert np.abs(np.array([votes[-1] for votes in found.on_bad]) - right).max() < 0.03
    weights = found.weights()
    odds = lambda votes: found.prior / (1 - found.prior) * np.exp(sum(w[v] for w, v in zip(weights, votes)))
    assert odds((1, 1, 1, -1)) > 1 > odds((-1, -1, 1, -1))


def test_rule_verdicts_agree_with_labels(spark, medium):
    """Labels are only looked at here; the rules never see them."""
    judged = rules.rule_verdicts(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").filter("not base_failed")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1
    votes = [c for c in judged.columns if c.startswith("vote_")]
    assert judged.filter("kept").filter(" or ".join(f"{v} = -1" for v in votes)).count() > 0


def test_rule_counts_match_a_plain_count(spark, odd):
    def plain(text: str | None) -> tuple[int, ...]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in rules.rule_verdicts(spark, odd).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id])


def test_model_path_comes_from_the_environment():
    assert pieces.default_model().startswith(os.environ["TOKENIZER_DIR"])
