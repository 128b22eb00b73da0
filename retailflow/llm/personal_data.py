"""Personal data in texts: certain patterns, and further spans by weak supervision.

Emails, IP addresses, payment cards and international phone numbers have a form
that can be checked, so they are always reported.  Other numbers, names and long runs of
letters and digits may or may not be personal; a name can follow a title or a phrase such
as "my name is", or start with a known given name, and a run can be a password or an access
key.  For those, three labelers vote or abstain: a pattern labeler looks at the form (of a
secret, how random it is), a gazetteer at known names, known beginnings of keys and known harmless
neighbours (units, ISBN, versions, checksums), and a context labeler at cue words before
the span.  Expectation-maximisation over all candidates of the corpus estimates
how reliable the labelers are, and a logistic span classifier is trained on the
resulting posteriors and the form of the spans.  It decides on each candidate.

Candidates reach the driver only as counts by (form, votes), a table of at most
a few thousand rows.  Null texts count as empty.  Offsets are code points, the
end exclusive.  Repeated rows each get the same spans.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType,
                               StructField, StructType)

from ..session import ship_package
from .columns import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("number", "name", "secret")
KINDS = BASE_KINDS + MORE_KINDS

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Every IP address, card or phone number lies inside one such run.
_DIGIT_RUN = re.compile(r"[0-9][\x20().0-9-]*")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Labelers for spans that the patterns above leave open.
_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])*")
_PERSONAL_FORM = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}")
_DATE_OR_AMOUNT = re.compile(
    r"[12][0-9]{3}[-. ][0-9]{1,2}[-. ][0-9]{1,2}( .*)?|[0-9]{1,3}([. ][0-9]{3})+|[0-9]+\.[0-9]+"
    r"|[12][0-9]{3}[ -]+[12][0-9]{3}")
NUMBER_CUE = re.compile(
    r"\b(tel|telephone|phone|mobile|cell|fax|call|ssn|passport|social security|national id"
    r"|telefon|handy|teléfono|móvil|téléphone|portable)\b\W{0,3}(no|number|nr)?\W{0,4}\Z", re.I)
HARMLESS = re.compile(
    r"\b(isbn|issn|doi|version|page|order|item|part|model|figure|table|chapter|build|error|port"
    r"|invoice|serial)\b\W{0,3}(no|number|nr)?\W{0,4}\Z", re.I)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
_TITLED = re.compile(rf"\b(?:{'|'.join(TITLES)})\.? ([A-Z][\w'-]+(?: [A-Z][\w'-]+)?)")
NAME_CUE = re.compile(r"\b(dear|contact|signed|regards|name is|by|from|ask for)\W+\w+\.? \Z", re.I)
GIVEN_NAMES = frozenset(
    "Adam Alice Ana Andrea Anna Anne Antonio Barbara Ben Carlos Carmen Charles Claire Daniel David "
    "Elena Emily Emma Eva Francisco George Hans Helen Henry Isabel Jack James Jane Jean John José "
    "Juan Julia Karl Kate Klaus Laura Louis Lucas Lucy Luis Maria Marie Mark Martin Mary Max Michael "
    "Michel Nina Oliver Pablo Paul Pedro Peter Petra Pierre Richard Robert Rosa Sabine Sarah Sofia "
    "Sophie Stefan Susan Thomas Tom Ursula William Wolfgang".split())

_CUES = ("name is", "name ist", "me llamo", "mi nombre es", "m'appelle", "heiße", "dear", "signed", "regards",
         "ask for")
INTRODUCTIONS = (*_CUES, *(cue[0].upper() + cue[1:] for cue in _CUES))
_FURTHER = r"(?: [A-ZÀ-ÖØ-Þ][\w'-]+){0,2}"
# Plain alternatives come first in both patterns, which lets the search skip most letters.
_INTRODUCED = re.compile(
    rf"(?:{'|'.join(INTRODUCTIONS)})\W{{1,3}}([A-ZÀ-ÖØ-Þ][\w'-]+{_FURTHER})")
_GIVEN = re.compile(rf"(?:{'|'.join(sorted(GIVEN_NAMES))})(?![\w@-]|\.\w){_FURTHER}")
_BEFORE_GIVEN = re.compile(r"\b(contact|by|from)\W+\Z", re.I)
NOT_NAMES = frozenset(
    "All Colleague Colleagues Customer Customers Editor Friend Friends Guest Madam Member Members Reader "
    "Readers Sir Sirs Student Students Support Team The User Users".split())

# Secrets: runs that may be random, beginnings of access keys, and words that stand before either kind of run.
_RUN = re.compile(r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/=-]{0,64}[0-9])[A-Za-z0-9_+/=-]{16,512}(?![A-Za-z0-9_+/=-]|\.\w)")
KEY_BEGINNINGS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")
SECRET_CUE = re.compile(
    r"(token|secret|password|passwort|contraseña|mot de passe|passwd|pwd|credentials?|bearer|(api|access|private|auth)[ _-]?key)"
    r"[\"']?( is| ist| es| est)?[ :=>\"'`]{1,6}\Z", re.I)
PUBLIC_CUE = re.compile(
    r"\b(sha-?[0-9]+|md5|checksum|digest|hash|commit|revision|etag|uuid|guid|isbn|doi|id)[\"']?[ :=>\"'`]{1,6}\Z", re.I)
RANDOM_BITS = 3.0  # entropy of a run's characters from which it looks random

YES, NO_VOTE, NO = 2, 1, 0


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            # The part before the @ can be long; look back in growing steps.
            step = 64
            while True:
                low = max(after, at - step)
                local = _LOCAL_END.search(text[low:at])
                if local is None or local.start() > 0 or low == after:
                    break
                step *= 8
            if local:
                found.append((low + local.start(), domain.end()))
                after = domain.end()
        at = text.find("@", max(after, at + 1))
    return found


def _candidate(text: str, start: int, end: int) -> int | None:
    """Form and votes of an open number, packed; None if it can't be personal."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    if not 7 <= digits <= 13 or text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return None
    before = text[max(0, start - 40):start]
    form = YES if _PERSONAL_FORM.fullmatch(span) else NO if span.isdigit() \
        or _DATE_OR_AMOUNT.fullmatch(span) else NO_VOTE
    known = NO if HARMLESS.search(before) else NO_VOTE
    cue = YES if NUMBER_CUE.search(before) else NO_VOTE
    return _pack(0, min(3, digits - 7) + 4 * (digits != len(span)), form, known, cue)


def _untitled_names(text: str) -> list[tuple[int, int, int]]:
    """Names after an introducing phrase or with a known given name: start, end, form and votes."""
    found = []
    if any(phrase in text for phrase in INTRODUCTIONS):
        found += [(*m.span(1), True) for m in _INTRODUCED.finditer(text)
                  if not text[max(0, m.start() - 1):m.start()].isalnum()]
    found += [(*m.span(), False) for m in _GIVEN.finditer(text)
              if not m.start() or not (text[m.start() - 1].isalnum() or text[m.start() - 1] in "._@/-")]
    names, done = [], 0
    for start, end, introduced in sorted(found, key=lambda f: (f[0], not f[2])):
        words = text[start:end].split()
        if start < done or words[0] in TITLES:
            continue
        done = end
        known = YES if words[0] in GIVEN_NAMES else NO if words[0] in NOT_NAMES else NO_VOTE
        cue = YES if introduced or _BEFORE_GIVEN.search(text[max(0, start - 20):start]) else NO_VOTE
        # A given name alone can be another word, as in "Mark the date".
        form = YES if len(words) > 1 and known != NO else NO_VOTE if cue == YES else NO
        names.append((start, end, _pack(1, 2 + (len(words) > 1), form, known, cue)))
    return names


def _secrets(text: str) -> list[tuple[int, int, int]]:
    """Runs that may be passwords or access keys: start, end, form and votes."""
    found = []
    for m in _RUN.finditer(text):
        run, before = m[0], text[max(0, m.start() - 40):m.start()]
        digits = sum(c in "0123456789" for c in run)
        if digits == len(run) or not any(c.isalpha() for c in run):
            continue
        shares = np.unique(list(run), return_counts=True)[1] / len(run)
        # Words with a number, as in "chapter-12-of-the-book", have few digits in few places.
        random = -(shares * np.log2(shares)).sum() >= RANDOM_BITS and len(re.findall("[0-9]+", run)) > 2
        known = YES if run.startswith(KEY_BEGINNINGS) else NO if PUBLIC_CUE.search(before) else NO_VOTE
        cue = YES if SECRET_CUE.search(before) else NO
        found.append((*m.span(), _pack(2, min(3, len(run) // 16 - 1), YES if random else NO, known, cue)))
    return found


def _pack(kind: int, form: int, *votes: int) -> int:
    return (kind * 8 + form) * 27 + votes[0] * 9 + votes[1] * 3 + votes[2]


CODES = len(MORE_KINDS) * 8 * 27


def find_spans(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """Certain spans (start, kind, end) and open ones (start, kind, end, form and votes)."""
    base: list[tuple[int, int, int]] = []
    more: list[tuple[int, int, int, int]] = []
    if not text:
        return base, more
    base += [(start, 0, end) for start, end in _emails(text)]
    for run in _DIGIT_RUN.finditer(text):
        first, last = run.span()
        if last - first < 7:
            continue
        for m in _IP.finditer(text, first, last):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
                   for part in m[0].split(".")):
                base.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, first, last):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                base.append((m.start(), 2, m.end()))
        if first and text[first - 1] == "+":
            m = _PHONE.match(text, first - 1, last)
            if m and 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                base.append((m.start(), 3, m.end()))
        for m in _NUMBER.finditer(text, first, last):
            if m.end() - m.start() < 40 and not any(
                    s < m.end() and m.start() < e for s, _, e in base[-8:]):
                code = _candidate(text, *m.span())
                if code is not None:
                    more.append((m.start(), 4, m.end(), code))
    titled = set()
    if any(title in text for title in TITLES):
        for m in _TITLED.finditer(text):
            words = m[1].split()
            known = YES if words[0] in GIVEN_NAMES else NO_VOTE
            cue = YES if NAME_CUE.search(text[max(0, m.start(1) - 40):m.start(1)]) else NO_VOTE
            form = YES if len(words) == 2 else NO_VOTE
            more.append((m.start(1), 5, m.end(1), _pack(1, len(words) - 1, form, known, cue)))
            titled.add(m.start(1))
    more += [(start, 5, end, code) for start, end, code in _untitled_names(text) if start not in titled]
    more += [(start, 6, end, code) for start, end, code in _secrets(text)
             if not any(s < end and start < e for s, _, e in base)]
    base.sort()
    return base, more


def train(counts: dict[int, int], rounds: int = 60) -> list[bool]:
    """Decide on every (form, votes) from how often each occurs in the corpus.

    Expectation-maximisation estimates, by kind of span, the share of personal
    ones and each labeler's reliability, starting from labelers that are
    mostly right, the gazetteer most of all.  A logistic classifier then learns the posteriors from
    form and votes together.
    """
    codes = np.arange(CODES)
    weight = np.array([counts.get(int(c), 0) for c in codes], float)
    kind, form = codes // (8 * 27), codes // 27 % 8
    votes = np.stack([codes // 9 % 3, codes // 3 % 3, codes % 3], 1) - 1
    first = np.array([0.75, 0.9, 0.85])  # pattern, gazetteer, context
    right = np.tile(first, (len(MORE_KINDS), 1))
    share = np.full(len(MORE_KINDS), 0.3)
    for _ in range(rounds):
        log_odds = np.log(share / (1 - share))[kind] + (
            votes * np.log(right / (1 - right))[kind]).sum(1)
        posterior = 1 / (1 + np.exp(-log_odds))
        for k in range(len(MORE_KINDS)):
            w = weight * (kind == k)
            # As many imagined spans as real ones, and ten more, hold the estimates near their
            # start: two labelers that contradict each other don't tell which one is right.
            imagined = w.sum() + 10
            share[k] = np.clip((w @ posterior + 0.3 * imagined) / (w.sum() + imagined), 0.01, 0.7)
            for j in range(3):
                voted = (votes[:, j] != 0).astype(float)
                agree = np.where(votes[:, j] > 0, posterior, 1 - posterior) * voted
                imagined = w @ voted + 10
                right[k, j] = np.clip(
                    (w @ agree + first[j] * imagined) / (w @ voted + imagined), 0.55, 0.98)
    features = np.hstack([np.eye(len(MORE_KINDS))[kind], 0.3 * np.eye(8)[form],
                          *[votes * (kind == k)[:, None] for k in range(len(MORE_KINDS))]])
    w = (weight + 1e-2) / (weight + 1e-2).sum()
    theta = np.zeros(features.shape[1])
    for _ in range(5000):
        error = posterior - 1 / (1 + np.exp(-features @ theta))
        theta += 2 * (features.T @ (w * error) - 1e-4 * theta)
    # A span needs a vote for it: its form alone doesn't make it personal.
    return ((features @ theta > 0) & (votes == 1).any(1)).tolist()


@pandas_udf(ArrayType(IntegerType()))
def _open_codes(texts: pd.Series) -> pd.Series:
    return pd.Series([[code for *_, code in find_spans(text)[1]] for text in texts], dtype=object)


def fit_spans(docs: DataFrame, text: str = "text") -> list[bool]:
    """Train the span classifier on the candidates of all documents."""
    ship_package(docs.sparkSession)
    codes = docs.select(F.explode(_open_codes(F.col(text))).alias("code")).groupBy("code").count()
    return train({row[0]: row[1] for row in codes.collect()})


def all_spans(text: str | None, accepted: list[bool]) -> list[tuple[int, int, int]]:
    base, more = find_spans(text)
    return sorted(base + [span[:3] for span in more if accepted[span[3]]])


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("certain", BooleanType())]))


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal") -> DataFrame:
    """Add the spans of each text, by start and kind."""
    accepted = fit_spans(docs, text)

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": start, "end": end, "certain": k < 4}
                           for start, k, end in all_spans(text, accepted)] for text in texts],
                         dtype=object)

    return docs.withColumn(name, spans.asNondeterministic()(F.col(text)))


def redact(text: str | None, accepted: list[bool]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its first kind."""
    if not text:
        return text
    parts, done = [], 0
    for start, kind, end in all_spans(text, accepted):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the texts; null texts stay null, other columns as they are."""
    accepted = fit_spans(docs, text)

    @pandas_udf(StringType())
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(text, accepted) for text in texts], dtype=object)

    return docs.withColumn(text, redacted(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """For every document the counts of all kinds, a digest of the certain spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    spans = F.col("personal")
    return found.select(
        "doc_id", *[_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(F.filter(spans, lambda s: s["certain"])), 256).alias("base_sha256"),
        _joined(spans).alias("spans"), *[_count(spans, kind).alias(f"n_{kind}") for kind in MORE_KINDS])
