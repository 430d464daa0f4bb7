"""Find e-mail addresses, IP addresses, card and phone numbers and secrets in whole texts.

Fixed patterns with checks (address parts, Luhn digits, number of digits) find
the regular forms.  A semi-Markov conditional random field adds forms that the
patterns miss, and secrets such as access tokens: it scores whole candidate spans
by features of the complete span and of what stands before it, and a dynamic
program over spans of bounded length picks boundaries and types jointly.  It
learns from what the patterns find and reject in a sample.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.sources.parquet import read_table

#: Kinds that patterns find, and all kinds.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

#: Only texts with one of these characters can hold personal data of these kinds.
HINT = "[0-9@]"
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its start fails from every later digit too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
COUNTRY_CODE = re.compile(r"\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")

#: What comes before a secret: a word for it, then a colon or equals sign.
ASSIGNED = re.compile(r"(?i)(key|token|secret|password|passwd|credentials?)[\"']?\s*[:=]\s*[\"']?\Z")
#: Long words of letters mixed with digits, as keys and checksums are.
RANDOM_WORD = r"(?=[0-9]*+[A-Za-z]++[0-9]++[A-Za-z]++[0-9])[0-9A-Za-z]{20,}"
SECRET = re.compile(rf"(?<![0-9A-Za-z]){RANDOM_WORD}")
#: Characters before a span that may tell what it is.
CONTEXT = 32

#: Pieces that spans are made of, and the most pieces that a span may have.
PIECE = re.compile(rf"{RANDOM_WORD}|[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
MAX_PIECES = 24
#: Pieces whose spans are scored together, to bound the memory that a very long stretch takes.
PIECES_AT_ONCE = 2000
#: Stretches of text that may hold spans: words with a digit or @, joined by single blanks.
WORD = re.compile(r"[A-Za-z0-9._%+@()-]+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of payment cards."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[re.Match | tuple[int, int]]:
    """Spans of ``local@domain``, found from each @ so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> list[tuple[int, int]]:
    """Where spans can lie: neighbouring words with digits or @, one blank apart."""
    found: list[tuple[int, int]] = []
    for m in WORD.finditer(text):
        if re.search(HINT, m[0]):
            if found and m.start() == found[-1][1] + 1 and text[m.start() - 1] == " ":
                found[-1] = found[-1][0], m.end()
            else:
                found.append(m.span())
    return found


def open_parts(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """What the spans ``taken``, ordered by start, leave of the stretches."""
    at = i = 0
    for start, end in stretches(text):
        at = max(at, start)
        while i < len(taken) and taken[i][0] < end:
            if at < taken[i][0]:
                yield at, taken[i][0]
            at = max(at, taken[i][1])
            i += 1
        if at < end:
            yield at, end


def features(span: str, before: str, after: str) -> list[float]:
    """What a candidate span looks like as a whole, and how the text around it fits.

    The second to sixth tell, in the order of `KINDS`, which kinds it can be at all.
    """
    digits, parts = _digits(span), span.split(".")
    name, at, host = span.partition("@")
    address = bool(at) and bool(LOCAL_PART.match(name)) and bool(DOMAIN.fullmatch(host))
    numbers = not re.search(r"[^0-9 ().+-]", span)
    return [
        1.0,
        address,
        len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
        numbers and 12 <= len(digits) <= 19 and luhn(digits),
        numbers and 9 <= len(digits) <= 15,
        bool(SECRET.fullmatch(span)),
        bool(ASSIGNED.search(before)),
        span[0] == "+",
        not numbers,
        len(digits) < 9,
        "." in span,
        before[-1:].isalnum() or before[-1:] in tuple("@.+-_%"),
        after.isalnum() or after in tuple("@-_%"),
        len(span) / 20,
    ]


N_FEATURES, POSSIBLE = 14, slice(1, 6)


def piece_starts(text: str) -> array:
    """Where the pieces of a text start, and where the last one ends."""
    return array("q", (*(m.start() for m in PIECE.finditer(text)), len(text)))


def candidates(
    text: str, cuts: array, starts: range, before: str = "", after: str = ""
) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
    """Candidate spans (first piece, end piece, start, end) that start with the given pieces, and their features.

    ``before`` and ``after`` are what stands around ``text``.
    """
    spans = [
        (i, j, cuts[i], cuts[j])
        for i in starts
        if text[cuts[i]].isalnum() or text[cuts[i]] in "+("
        for j in range(i + 1, min(i + MAX_PIECES, len(cuts) - 1) + 1)
        if text[cuts[j] - 1].isalnum() and cuts[j] - cuts[i] > 5
    ]
    rows = [
        features(text[a:b], text[a - CONTEXT : a] if a >= CONTEXT else (before + text[:a])[-CONTEXT:], text[b : b + 1] or after)
        for _, _, a, b in spans
    ]
    x = np.array(rows, np.float64).reshape(-1, N_FEATURES)
    possible = np.flatnonzero(x[:, POSSIBLE].any(1))
    return [spans[s] for s in possible], x[possible]


def span_scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each span as each kind; kinds that it can't be are out of the question."""
    return np.where(x[:, POSSIBLE] > 0, x @ weights, -1e9)


def decode(text: str, weights: np.ndarray, before: str = "", after: str = "") -> list[Span]:
    """The best set of spans that don't overlap; a piece outside all spans scores 0.

    ``before`` and ``after`` are what stands around ``text``.
    """
    cuts = piece_starts(text)
    n = len(cuts) - 1
    best, chosen = array("d", [0.0] + [-np.inf] * n), [None] * (n + 1)
    for first in range(0, n, PIECES_AT_ONCE):
        starts = range(first, min(first + PIECES_AT_ONCE, n))
        spans, x = candidates(text, cuts, starts, before, after)
        scores = span_scores(x, weights)
        ahead = list(zip(spans, scores.argmax(1).tolist(), scores.max(1).tolist(), strict=True))[::-1]
        for i in starts:
            if best[i] >= best[i + 1]:
                best[i + 1], chosen[i + 1] = best[i], None
            while ahead and ahead[-1][0][0] == i:
                (_, j, _, _), kind, score = ahead.pop()
                if best[i] + score > best[j]:
                    best[j], chosen[j] = best[i] + score, (i, kind)
    out, j = [], n
    while j:
        if chosen[j] is None:
            j -= 1
        else:
            i, kind = chosen[j]
            out.append((cuts[i], cuts[j], KINDS[kind]))
            j = i
    return out[::-1]


def national_forms(text: str, spans: list[Span]) -> set[str]:
    """The phone numbers among the spans as written within their country, without + and country code."""
    phones = (text[a:b] for a, b, kind in spans if kind == "phone")
    return {COUNTRY_CODE.sub("", phone, count=1).lstrip(" .)-") for phone in phones}


def assigned_secrets(text: str) -> list[Span]:
    """Random words that the text before them calls a key, token, password or the like."""
    return [
        (*m.span(), "secret") for m in SECRET.finditer(text) if ASSIGNED.search(text[max(m.start() - CONTEXT, 0) : m.start()])
    ]


def written_like(text: str, taken: list[Span], cards: Iterable[str], phones: Iterable[str]) -> list[Span]:
    """Spans beside ``taken`` with digits and separators in the places where the given cards and phone numbers have them.

    Cards must pass their check.  Phone numbers of digits alone are left out, as many other numbers look the same.
    """
    found = []
    for kind, known in (("card", cards), ("phone", [phone for phone in phones if not phone.isdecimal()])):
        forms = sorted({re.sub("[0-9]", "0", k) for k in known}, key=lambda form: (-len(form), form))
        if forms:
            either = "|".join(re.escape(form).replace("0", "[0-9]") for form in forms)
            for m in re.finditer(rf"(?<![0-9A-Za-z+])(?:{either})(?![0-9A-Za-z])", text):
                free = all(m.end() <= a or b <= m.start() for a, b, _ in taken + found)
                if free and (kind == "phone" or luhn(_digits(m[0]))):
                    found.append((*m.span(), kind))
    return found


def train(examples: list[str], rounds: int = 12, rate: float = 0.5) -> np.ndarray:
    """Weights per feature and kind that make the patterns' spans likely in the examples.

    Phone numbers count as examples in their national form too, which no
    pattern finds, and so does what is written like them or like a card.  Random words count as secrets where the text before calls
    them so, and the same words alone as examples of what is no secret.
    Follows the gradient of the log-likelihood: observed less expected features,
    the latter from forward and backward sums over all ways to place spans.
    """
    weights, slopes = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-6)
    prepared, known = [], [(text, pattern_spans(text) + assigned_secrets(text)) for text in examples]
    national = sorted(set().union(*(national_forms(*example) for example in known)))
    cards = {text[a:b] for text, spans in known for a, b, kind in spans if kind == "card"}
    known = [(text, spans + written_like(text, spans, cards, national)) for text, spans in known]
    known += [(text[a:b], []) for text, spans in known for a, b, kind in spans if kind == "secret"]
    for text, sure in known + [(phone, [(0, len(phone), "phone")]) for phone in national]:
        cuts = piece_starts(text)
        n = len(cuts) - 1
        spans, x = candidates(text, cuts, range(n))
        gold = {(a, b): KINDS.index(kind) for a, b, kind in sure}
        truth = np.zeros((len(spans), len(KINDS)))
        for s, (_, _, a, b) in enumerate(spans):
            if (a, b) in gold:
                truth[s, gold[a, b]] = 1
        if spans:
            prepared.append((n, spans, x, truth))
    for _ in range(rounds):
        gradient = -0.01 * weights
        for n, spans, x, truth in prepared:
            scores = span_scores(x, weights)
            total = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            order = sorted(range(len(spans)), key=lambda s: spans[s][1])
            k = 0
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                while k < len(order) and spans[order[k]][1] == j:
                    ahead[j] = np.logaddexp(ahead[j], ahead[spans[order[k]][0]] + total[order[k]])
                    k += 1
            k = len(spans) - 1
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1]
                while k >= 0 and spans[k][0] == i:
                    behind[i] = np.logaddexp(behind[i], behind[spans[k][1]] + total[k])
                    k -= 1
            around = np.array([ahead[i] + behind[j] for i, j, _, _ in spans])[:, None] - ahead[n]
            gradient += x.T @ (truth - np.exp(scores + around)) / len(prepared) * 10
        slopes += gradient**2
        weights += rate * gradient / np.sqrt(slopes)
    return weights


def training_stretches(documents: DataFrame, limit: int = 600, longest: int = 120) -> list[str]:
    """Up to ``limit`` different stretches of at most ``longest`` characters, picked by hash from all documents.

    Those that a name for secrets precedes start with that name.
    """

    def with_name(text: str, start: int, end: int) -> str:
        name = ASSIGNED.search(text[max(start - CONTEXT, 0) : start])
        return (name[0] if name else "") + text[start:end]

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [with_name(t, a, b) for a, b in stretches(t) if b - a <= longest])

    found = documents.filter(F.col("text").rlike(HINT)).select(F.explode(cut("text")).alias("stretch")).distinct()
    return [r.stretch for r in found.orderBy(F.xxhash64("stretch"), "stretch").limit(limit).collect()]


def find_personal_data(documents: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row: kind, start, end (in code points) and ``by_pattern``.

    The patterns' spans all stay; the model adds those that touch none of them.
    Spans are ordered by start, then kind.  ``weights`` are trained on a sample
    of the documents unless given.  A null or empty text has no spans; repeated
    rows get equal results; other columns are ignored.
    """
    if weights is None:
        weights = train(training_stretches(documents))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        def spans(text: str | None) -> list[dict]:
            if text is None:
                return []
            sure = pattern_spans(text)
            found = [(*s, True) for s in sure]
            for start, end in open_parts(text, sure):
                added = decode(text[start:end], weights, text[max(start - CONTEXT, 0) : start], text[end : end + 1])
                found += [(start + a, start + b, kind, False) for a, b, kind in added]
            found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            return [{"kind": k, "start": a, "end": b, "by_pattern": p} for a, b, k, p in found]

        return texts.map(spans)

    # Texts without a digit or @ needn't leave the JVM.
    hinted = F.when(F.col("text").rlike(HINT), F.col("text"))
    return documents.select("doc_id", find(hinted).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the patterns' spans, and the list of all spans.

    Secrets are no personal data and have a count and a list of their own.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(spans, kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = found.withColumns(
        {
            "sure": F.filter("spans", lambda s: s["by_pattern"]),
            "secrets": F.filter("spans", lambda s: s["kind"] == "secret"),
            "spans": F.filter("spans", lambda s: s["kind"] != "secret"),
        }
    )
    return found.select(
        "doc_id",
        *[counted("sure", kind) for kind in PATTERN_KINDS],
        F.sha2(listed("sure"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        counted("secrets", "secret"),
        listed("secrets").alias("secrets"),
    )
