import random

from ridelens.llm import license_notices
from ridelens.llm.common import plain_words
from ridelens.llm.license_notices import NOTICES, NoticeSearch


def distance(a: str, b: str) -> int:
    """Edits between two strings."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_finds_what_comparing_every_passage_finds():
    # Made-up texts: notices with random typing errors between other words.
    rng = random.Random(5)
    notices = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "gnu general public license"))
    search = NoticeSearch(notices, 12)
    found_with_errors = 0
    for _ in range(300):
        text = " ".join(rng.choices([*(wording for _, wording in notices), "omit", "the", "général"], k=4))
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text))
            text = text[:i] + rng.choice(["", "x", text[i] + "e", " "]) + text[i + 1 :]
        words = plain_words(text.encode())
        passages = {
            (label, wording, a, b, distance(wording, " ".join(w.decode() for w in words[a:b])))
            for label, wording in notices
            for a in range(len(words))
            for b in range(a + 1, min(a + 8, len(words)) + 1)
        }
        wanted = {p for p in passages if p[4] <= len(p[1]) // 12}
        found = set(search.places(words))
        assert found <= wanted
        assert {p for p in wanted if p[4] == 0} <= found
        assert {p[:2] for p in wanted} == {p[:2] for p in found}
        found_with_errors += any(p[4] for p in found)
    assert found_with_errors > 50


def test_clean_texts_have_no_notice():
    search = NoticeSearch(NOTICES, 12)
    # Made-up sentences that come close to a notice.
    for text in ("They omit license plates.", "A summit; license fees", "Apaches licensed it", "general public licensing"):
        assert search.places(plain_words(text.encode())) == []


def test_odd_rows(odd_documents, make_documents):
    found = {r.doc_id: r for r in license_notices.find_notices(odd_documents).collect()}
    assert found[4].n_words == found[5].n_words == found[6].n_words == 0
    assert found[11].n_words == 60_001 and not any(r.places for r in found.values())
    assert license_notices.find_notices(odd_documents.limit(0)).count() == 0
    licensed = make_documents([(None, "x, MIT\n-License and the Apache Licnse", None, None)] * 2)
    for row in license_notices.find_notices(licensed).collect():
        assert [tuple(p) for p in row.places] == [("mit", "mit license", 1, 3, 0), ("apache", "apache license", 5, 7, 1)]
