"""Personal data in texts: fixed patterns, and further spans found by labelers whose reliability is learned.

E-mail addresses, IP addresses, card numbers and phone numbers follow exact patterns and always count.
Other long tokens with digits, and whatever follows a word that announces such data, are candidates for
secrets and account numbers. Labelers vote on them by
shape (patterns), by a word nearby that announces such data (a gazetteer) and by context.
Expectation-maximisation learns from the votes' agreement alone how reliable each labeler is; the
labels it infers train a logistic classifier, which decides on every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import documents, text_steps, texts_bytes

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits begins, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![\w/+-])[A-Za-z_/+-]*[0-9][\w/+-]{7,}")

#: Words that announce a secret or an account in the languages of the corpus.
ANNOUNCING = frozenset("token secret password passwd key apikey api_key bearer credential account iban konto cuenta compte passport ssn".split())
_ANNOUNCED = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(ANNOUNCING))})(?!\w)[\"')\]]?\s*(?:[:=]+>?|->)?\s*", re.IGNORECASE)
#: A printed IBAN or a number in groups.
_GROUPS = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -][A-Z0-9]{4}){2,7}(?:[ -](?=[A-Z]*[0-9])[A-Z0-9]{1,3})?(?!\w)|[0-9]+(?:[ -][0-9]+)+(?!\w)")
_VALUE = re.compile(r"""(["'])(?P<quoted>\S+?)\1|["']?(?P<plain>\S+)""")
LABELERS = ("hex shape", "mixed shape", "long digits", "announced", "assigned", "date or version", "ordinary word")
#: The votes on what follows an announcing word: an ordinary word, as in "key points", and a token that is none.
ANNOUNCED_WORD, ANNOUNCED_SECRET = (0, -1, 0, 1, 0, 0, -1), (0, 1, 0, 1, 0, 0, 0)
#: What the classifier sees of a candidate: each labeler's vote for and against, and its length class.
FEATURES = 2 * len(LABELERS) + 4
THRESHOLD = 0.5
Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping matches of local part, @ and a domain with a dot, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the exact patterns in code points, by kind and place. Matches that fail a check are dropped."""
    spans = [("email", *s) for s in emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return spans


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a candidate: 1 personal or secret, -1 not, 0 nothing."""
    token = text[start:end].replace(" ", "")
    before = re.findall(r"\w+", text[max(0, start - 40):start].lower())[-2:]
    left = text[max(0, start - 4):start].rstrip(" \"'")
    digits = sum(c.isdigit() for c in token)
    is_hex = all(c in "0123456789abcdefABCDEF" for c in token)
    mixed = digits >= 4 and len(token) - digits >= 4
    announced = bool(ANNOUNCING.intersection(before))
    odd = announced and (digits >= 12 or not plain_word(token))
    return (1 if is_hex and mixed and len(token) >= 24 else 0,
            1 if mixed and len(token) >= 16 or odd else -1 if digits < 3 else 0,
            1 if digits >= 12 and (digits == len(token) or " " in text[start:end]) else -1 if digits == len(token) and digits <= 8 else 0,
            1 if announced else 0,
            1 if left.endswith(("=", ":")) else 0,
            -1 if re.fullmatch(r"[v0-9]+([-/_.][0-9]+)+", token) else 0,
            -1 if not odd and (digits <= 2 and len(token) - digits >= 6 or token.isalpha()) else 0)


def plain_word(token: str) -> bool:
    """Whether a token is written as words and numbers are: capitals only at a start or throughout, digits only at an end."""
    parts = [part.rstrip("0123456789") for part in re.split(r"[-'’/_.,:]", token)]
    return all(not part or part.isalpha() and (part[1:] == part[1:].lower() or part.isupper()) for part in parts)


def announced_spans(text: str) -> Iterator[tuple[int, int]]:
    """The token or run of digit groups after each announcing word, and the next one if the first is a plain word."""
    lower = text.lower()
    if not any(word in lower for word in ANNOUNCING):
        return
    done, word = 0, _ANNOUNCED.search(text)
    while word:
        at = word.end()
        for _ in range(2):
            groups, value = _GROUPS.match(text, at), _VALUE.match(text, at)
            if not value:
                break
            start, end = groups.span() if groups else value.span("quoted" if value["quoted"] else "plain")
            end = start + len(text[start:end].rstrip(".,;:)]}>\"'"))
            if start >= done and end > start:
                done = end
                yield start, end
            at = max(end, start)
            if not plain_word(text[start:end]):
                break
            at += len(re.match(r"[.,;:=\s\"']*", text[at:at + 8])[0])
        word = _ANNOUNCED.search(text, max(word.end(), done if not plain_word(text[start:end]) else 0) if value else word.end())


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[str, int, int, tuple[int, ...], int]]:
    """Long tokens with digits and announced tokens that touch no fixed span: kind, span, votes and length class."""
    taken = sorted(s[1:] for s in taken)
    k = done = 0
    # Of spans that overlap, the first and longest counts.
    for start, end in sorted({*(m.span() for m in _CANDIDATE.finditer(text)), *announced_spans(text)}, key=lambda s: (s[0], -s[1])):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= done and (k == len(taken) or taken[k][0] >= end):
            done = end
            kind = "account" if text[start:end].isdigit() or _GROUPS.fullmatch(text, start, end) else "secret"
            yield kind, start, end, votes(text, start, end), min(3, max(0, (end - start).bit_length() - 4))


def worth_reading(texts: pa.Array) -> np.ndarray:
    """Texts that hold a digit, an @ or an announcing word; no pattern matches in the others."""
    data, offsets, _ = texts_bytes(texts)
    hits = np.concatenate(([0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40), dtype=np.int64)))
    announced = pc.match_substring_regex(texts, "|".join(sorted(ANNOUNCING)), ignore_case=True).to_numpy(zero_copy_only=False)
    return (hits[offsets[1:]] > hits[offsets[:-1]]) | announced.astype(bool)


def count_votes(docs: DataFrame) -> DataFrame:
    """(votes, length, n): how often each pattern of votes and length class occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = {}
        for _, texts in text_steps(batches):
            for text in texts.filter(pa.array(worth_reading(texts))).to_pylist():
                for *_, vote, length in candidates(text, fixed_spans(text)):
                    seen[vote, length] = seen.get((vote, length), 0) + 1
        yield pa.RecordBatch.from_pydict({"votes": [list(v) for v, _ in seen], "length": [k for _, k in seen], "n": list(seen.values())},
                                         schema=pa.schema([("votes", pa.list_(pa.int32())), ("length", pa.int32()), ("n", pa.int64())]))

    return docs.mapInArrow(count, "votes array<int>, length int, n long").groupBy("votes", "length").agg(F.sum("n").alias("n"))


def infer_labels(vote: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks real personal data, by expectation-maximisation.

    Each labeler says yes, no or nothing with probabilities of its own for either truth; these and the
    share of real cases are estimated in turn with the labels. The majority's view is the start.
    """
    truth = np.clip(0.5 + 0.3 * vote.sum(1), 0.05, 0.95)
    said = np.stack([vote == v for v in (-1, 0, 1)], 2).astype(float)
    for _ in range(rounds):
        odds = 0
        for side, weight in ((1, truth * n), (-1, (1 - truth) * n)):
            prior = np.array([1.0, 2.0, 1.0]) + np.array([side < 0, 0, side > 0])
            chance = np.einsum("i,ijk->jk", weight, said) + prior
            chance /= chance.sum(1, keepdims=True)
            odds = odds + side * (np.einsum("ijk,jk->i", said, np.log(chance)) + np.log(weight.sum() + 1))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def features(vote: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.hstack([vote == 1, vote == -1, length[:, None] == np.arange(4)]).astype(float)


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier. What reaches the driver is one row per vote pattern, a fixed number at most."""
    rows = count_votes(docs).collect()
    if not rows:
        return np.zeros(FEATURES)
    vote, length, n = np.array([r.votes for r in rows]), np.array([r.length for r in rows]), np.array([float(r.n) for r in rows])
    truth = infer_labels(vote, n)
    # A corpus may have only one sort of announced tokens, so one example of either is given for each length.
    vote, length = np.vstack([vote, [ANNOUNCED_WORD] * 4, [ANNOUNCED_SECRET] * 4]), np.append(length, [*range(4)] * 2)
    truth, n = np.append(truth, [0.0] * 4 + [1.0] * 4), np.append(n, np.full(8, n.sum()))
    x, weights = features(vote, length), np.zeros(FEATURES)
    n = np.sqrt(n)  # else the most frequent pattern alone decides
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (p - truth)) + 0.1 * weights
        weights -= np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 0.1 * np.eye(FEATURES), slope)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; spans are structs (kind, start, end) in code points, end exclusive.

    They are ordered by kind (email, ip, card, phone, then account and secret) and place. A null or
    empty text has none. Repeated and missing ids are treated as ``corpus.documents`` says; other
    columns are ignored.
    """
    docs = documents(docs, "text")
    weights = train(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_steps(batches):
            found = [spans_of(text, weights) if read else [] for text, read in zip(texts.to_pylist(), worth_reading(texts).tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "spans": [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found]}, schema=_FOUND)

    return docs.mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


_FOUND = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])


def spans_of(text: str, weights: np.ndarray) -> list[Span]:
    """Fixed spans, then the candidates that the classifier accepts."""
    spans = fixed_spans(text)
    more = list(candidates(text, spans))
    if more:
        score = features(np.array([m[3] for m in more]), np.array([m[4] for m in more])) @ weights
        spans += sorted(m[:3] for m, s in zip(more, score, strict=True) if s > np.log(THRESHOLD / (1 - THRESHOLD)))
    return spans


def redact(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each span of personal data in ``text`` replaced by its kind in brackets."""
    weights = train(documents(docs, "text"))

    def clean(column: pa.Array) -> list[str | None]:
        out = []
        for text in column.to_pylist():
            if text:
                parts, at = [], 0
                for kind, start, end in sorted(spans_of(text, weights), key=lambda s: (s[1], -s[2])):
                    if end > at:
                        parts += [text[at:start], f"[{kind.upper()}]"] if start >= at else []
                        at = end
                text = "".join([*parts, text[at:]])
            out.append(text)
        return out

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean(batch.column(at)), batch.schema.field(at).type))

    return docs.mapInArrow(rewrite, docs.schema)
