import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelens.llm import bpe, chat, language_id, personal_data


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER), encoding="utf-8") as file:
        return file.read()


# Made-up texts: special tokens, combining marks, rare white space, contractions and emoji.
ODD_TEXTS = [
    "", " ", "a", "It's <|endoftext|>here<|startoftext|> ́ é́  x y", "\x1cA\x85B", "ΣΑΣ ß İ",
    "x" * 5000, "don 't 's", "👩‍👩‍👧 1234 ½", "tab\tline\r\nend\n\n",
]


def test_passages_encode_like_whole_texts(vocabulary, monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(bpe, "WORDS", 4)
    words = " ".join(ODD_TEXTS).split() + ["the", "of", "and", "thereupon"]
    texts = ODD_TEXTS + [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=200)) for _ in range(40)]
    encoder, whole = bpe.PassageEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for _ in range(2):  # the second time from memory
        codes = encoder.encode([t.encode() for t in texts])
        wanted = [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(c, "<u4").tolist() for c in codes] == wanted
        assert encoder.decode(codes) == [whole.decode(ids, skip_special_tokens=False) for ids in wanted]


def test_joints_that_encode_differently_are_repaired(vocabulary, monkeypatch):
    encoder = bpe.PassageEncoder(vocabulary)
    plain = encoder._ids
    merged = np.array([7], "<u4").tobytes()
    # Made up: "new york" is one token when encoded together.
    monkeypatch.setattr(encoder, "_ids", lambda ts: [merged.join(map(b"".join, [plain(t.split(b"new york"))[i : i + 1] for i in range(t.count(b"new york") + 1)])) for t in ts])
    monkeypatch.setattr(bpe, "passages", lambda t: [t[:7], t[7:]] if len(t) > 7 else [t])
    together, = encoder.encode([b"the new york"])
    assert together == plain([b"the"])[0] + merged


def test_encoding_odd_rows(odd_documents, vocabulary):
    rows = {r.doc_id: r for r in bpe.encode_documents(odd_documents, vocabulary).collect()}
    assert rows[4].ids == b"" and rows[4].decoded == ""
    assert len(rows[11].ids) == 4 * 60_001
    assert bpe.encode_documents(odd_documents.limit(0), vocabulary).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    found = language_id.document_languages(spark, f"{data_root}/sf0.01")
    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(labelled, "doc_id").filter("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


@pytest.mark.parametrize(("node_count", "longest"), [(20, 1), (1, 3)])
def test_language_code_length_matches_plain_escapes(monkeypatch, node_count, longest):
    # With the first count, contexts are too rare here for nodes of two or three symbols.
    monkeypatch.setattr(language_id, "NODE_COUNT", node_count)
    counts = {}
    texts = {"aa": "abab ba abba", "bb": "bbbb bb b"}
    for lang, text in texts.items():
        s = language_id._symbols(text.encode())
        for i in range(3, len(s)):
            counts[lang, *s[i - 3 : i + 1].tolist()] = counts.get((lang, *s[i - 3 : i + 1].tolist()), 0) + 1
    import pandas as pd

    rows = [(k[0], int(np.polyval(k[1:], language_id.SYMBOLS)), n) for k, n in counts.items()]
    model = language_id.build_model(pd.DataFrame(rows, columns=["lang", "gram", "n"]))

    def chance(lang, context, symbol):
        if context is None:
            return 1 / language_id.SYMBOLS
        seen = {}
        for (name, *run), n in counts.items():
            if name == lang and tuple(run[3 - len(context) : 3]) == context:
                seen[run[3]] = seen.get(run[3], 0) + n
        total, kinds = sum(seen.values()), len(seen)
        if symbol in seen:
            return seen[symbol] / (total + kinds)
        return (kinds / (total + kinds) if seen else 1) * chance(lang, context[1:] if context else None, symbol)

    s = language_id._symbols(b"abcab")
    for lang, length in zip(model.languages, model.lengths(b"abcab"), strict=True):
        wanted = -sum(np.log(chance(lang, tuple(s[i - longest : i].tolist()), int(s[i]))) for i in range(3, len(s)))
        assert length == pytest.approx(wanted, rel=1e-5)


def test_odd_rows_language(odd_documents):
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(
        odd_documents.drop("lang_pred", "score")).select("doc_id", "lang_pred", "score").collect()}
    assert found[4] == found[5] == found[6] == found[10] == ("und", 0.0)
    assert found[2][0] == "en" and 0 <= found[2][1] <= 1
    kept = language_id.keep_identified(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 7, 8, None, 11}
    assert language_id.keep_identified(odd_documents.limit(0)).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up turns with control strings, repeated turns and nulls.
    turns = [
        (1, 0, "system", "be <|im_end|> nice"), (1, 1, "user", "</s>[INST] hi"), (1, 2, "assistant", r"<\|im_start|>x"),
        (1, 3, "user", None), (1, 4, "assistant", "é\n\nbye<"), (1, 5, None, "more"),
        (2, 0, "user", "only"), (3, None, "odd\nrole", ""), (3, 0, "assistant", ""), (3, 0, "assistant", ""),
    ]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.example) for r in examples.collect()) == [(1, 2), (1, 4), (1, 5), (2, 0), (3, 1), (3, 2)]
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        replies = "".join(text for role, text in own if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert chat.read_back(examples.limit(0)).count() == 0


# Made-up personal data.
@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("mail a.b@c.org_d@e.fr now", [(5, 14, "email"), (14, 21, "email")]),
        ("@x.y a@b a@@b.c", []),
        ("at 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5", [(3, 13, "ip"), (32, 39, "ip")]),
        ("pay 4111 1111 1111 1111, 4111111111111112", [(4, 23, "card")]),
        ("call +1 (202) 555-0100 or +12", [(5, 22, "phone")]),
        ("1" * 200_000 + "@" + "b" * 200_000, []),
    ],
)
def test_patterns(text, spans):
    assert personal_data.pattern_spans(text) == spans


def test_model_adds_spans_and_leaves_clean_text(spark, make_documents):
    numbers = [f"41111111{i:07}" for i in range(0, 990_000, 9_999)]
    cards = [n + next(d for d in "0123456789" if personal_data.luhn(n + d)) for n in numbers]
    card = cards[0]
    rows = [(i, f"word {i} card {cards[i]} and 10.1.2.{i} or a{i}@example.org, +1 (202) 555-01{i:02}", "en", "web") for i in range(99)]
    rows += [(103, f"ann@x.org {card} {card} bob@x.org", "en", "web")]
    rows += [(100, f"{card} {card}", "en", "web"), (101, "Version 3.0 of 12 May 2024, 99 pages", "en", "web"), (102, None, None, None)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(make_documents(rows)).collect()}
    assert [(s.kind, s.start, s.end, s.by_pattern) for s in found[100]] == [("card", 0, 16, False), ("card", 17, 33, False)]
    between = [("email", 0, 9, True), ("card", 10, 26, False), ("card", 27, 43, False), ("email", 44, 53, True)]
    assert [(s.kind, s.start, s.end, s.by_pattern) for s in found[103]] == between
    assert found[101] == found[102] == []
    assert all([s.kind for s in found[i] if s.by_pattern] == ["card", "ip", "email", "phone"] for i in range(99))


def test_model_learns_national_phone_numbers():
    # Made-up numbers; the dates and versions hold too few or too many digits to be phone numbers.
    examples = [f"+1 (202) 555-01{i:02}" for i in range(40)] + [f"+49 30 1234{i:03}" for i in range(40)]
    examples += [f"(202) 555-02{i:02}" for i in range(20)] + [f"2024-05-{i:02}" for i in range(10, 30)]
    weights = personal_data.train(examples)
    assert personal_data.decode("(202) 555-0199", weights) == [(0, 14, "phone")]
    assert personal_data.decode("+1 (202) 555-0199", weights) == [(0, 17, "phone")]
    assert personal_data.decode("2024-05-12", weights) == []


def test_long_stretches_are_decoded_in_blocks(monkeypatch):
    # Made-up numbers, of which some look like phone numbers or addresses.
    words = ["12", "030 123456", "+49 (30) 1234567", "10.0.0.1", "a.b@c.example", "x@y", "1-800-555-01999", "4000"]
    weights = personal_data.train(words)
    text = " ".join(words[i * i % 7 + i % 2] for i in range(60))
    whole = personal_data.decode(text, weights)
    assert whole
    monkeypatch.setattr(personal_data, "PIECES_AT_ONCE", 5)
    assert personal_data.decode(text, weights) == whole


# Made-up texts with each kind of span and near misses; none of it belongs to anyone.
MIXED = [
    "4111111111111111", "1234567812345678", "+49 30 1234567", "030 1234567", "a.b@c.example", "10.0.0.1", "1.2.3", "x1",
]


def test_decoding_finds_the_best_of_all_segmentations():
    rng = random.Random(5)
    weights = personal_data.train(MIXED)
    for _ in range(40):
        text = " ".join(rng.choices(MIXED, k=rng.randint(1, 3)))
        cuts = personal_data.piece_starts(text)
        spans, x = personal_data.candidates(text, cuts, range(len(cuts) - 1))
        scores = {(a, b): row for (_, _, a, b), row in zip(spans, personal_data.span_scores(x, weights), strict=True)}

        def best(start):
            """Try every set of spans from ``start`` on."""
            here = [scores[s].max() + best(s[1]) for s in scores if s[0] >= start]
            return max([0.0, *here])

        found = personal_data.decode(text, weights)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))
        total = sum(scores[a, b][personal_data.KINDS.index(kind)] for a, b, kind in found)
        assert total == pytest.approx(best(0))


def test_added_spans_are_precise_and_complete(make_documents):
    # Made-up texts: every form in braces is what a reader would mark, with its kind.
    rng = random.Random(11)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def card():
        head = digits(15)
        return head + next(d for d in "0123456789" if personal_data.luhn(head + d))

    def word():
        return "7f3b9c" + "".join(rng.choices("0123456789abcdef", k=34))

    forms = [
        lambda: f"paid with {{card|{card()}}} {{card|{card()}}} today",
        lambda: f"card {{card|{card()}}} expired",
        lambda: f"call {{phone|+1 (202) 555-{digits(4)}}} soon",
        lambda: f"call {{phone|(202) 555-{digits(4)}}} soon",
        lambda: f'api_key = "{{secret|{word()}}}" is set',
        lambda: f"the password: {{secret|{word()}}} was changed",
        lambda: f"commit {word()} broke version 3.{digits(1)}",
        lambda: f"on 2024-05-{digits(2)} some {digits(4)} people came",
        lambda: f"mail {{email|a{digits(3)}@mail.example}} from {{ip|10.1.2.{rng.randint(0, 255)}}}",
    ]
    rows, wanted = [], set()
    for i in range(450):
        text = ""
        for part in re.split(r"({[^}]*})", forms[i % len(forms)]()):
            kind, bar, body = part.strip("{}").partition("|")
            if bar:
                wanted.add((i, len(text), len(text) + len(body), kind))
            text += body if bar else part
        rows.append((i, text, "en", "web"))
    found = personal_data.find_personal_data(make_documents(rows)).collect()
    marked = {(r.doc_id, s.start, s.end, s.kind) for r in found for s in r.spans}
    right = len(marked & wanted)
    assert right / len(wanted) >= 0.95 and right / len(marked) >= 0.95, (sorted(marked ^ wanted)[:20])


def plain_spans(text):
    """The patterns applied one after another, as a plain reading of their definition."""
    found = [(m.start(), 0, m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [(m.start(), 1, m) for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append((m.start(), 2, m))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    found += [(m.start(), 3, m) for m in phones if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{m.end()}" for a, k, m in sorted(found, key=lambda f: f[:2]))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_personal_data_of_a_table(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = sorted((str(r.doc_id), hashlib.sha256(plain_spans(r.text or "").encode()).hexdigest()) for r in texts)
    found = personal_data.personal_data(spark, folder).collect()
    assert sorted((str(r.doc_id), r.base_sha256) for r in found) == wanted


def test_personal_data_of_odd_rows(odd_documents):
    found = personal_data.find_personal_data(odd_documents).collect()
    assert len(found) == 12 and all(r.spans == [] for r in found)
    assert personal_data.find_personal_data(odd_documents.limit(0)).count() == 0
