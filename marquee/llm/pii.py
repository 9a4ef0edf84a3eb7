"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for forms that patterns miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual forms. The field adds other
spellings, such as ``name (at) host (dot) org``, ``10[.]0[.]0[.]7``, a card number with dots or a phone number without a plus. It scores whole
candidate spans instead of single tokens, and a dynamic program over spans of at most ``MAX_TOKENS`` tokens chooses boundaries
and kinds together. Every such span has a digit or an at-sign nearby, so the program runs over those
stretches of a text only, and its cost grows with the text's length.

The field's weights are learned from sentences that ``examples`` makes up from random words, entities and look-alikes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end (characters, end exclusive), kind

# The fixed patterns. Each starts where no earlier start could match, which keeps long runs of digits linear.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by start, then kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


MAX_TOKENS = 9  # a spelled-out address whose host has four parts, each "(dot)" being a token
_BEFORE, _AFTER = 3, MAX_TOKENS - 2  # tokens on either side of one with a digit or at-sign
_LONGEST = 64  # characters of a token that can be part of an entity
_ANCHOR = re.compile(r"(?:[0-9@]|[(\[]at[)\]])\S*")
_TOKEN = re.compile(r"\S+")
_OPENING, _CLOSING = "\"'<{*", ".,;:!?\"'>}*"

_AT_FORM = re.compile(r"[\w.+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]+)+")
_IP_FORM = re.compile(r"(\d{1,3})(?:\[\.\]|\(\.\)|\.)(\d{1,3})(?:\[\.\]|\(\.\)|\.)(\d{1,3})(?:\[\.\]|\(\.\)|\.)(\d{1,3})")
_CARD_FORM = re.compile(r"\d{4}([ .-]?)\d{4}\1\d{4}\1\d{2,7}")
_PHONE_FORM = re.compile(r"(?:\+?\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}")
_CUES = (("mail", "e-mail", "email", "contact"), ("ip", "host", "address", "server"), ("card", "visa", "credit"), ("phone", "tel", "call", "mobile", "fax"))
_DOTS = ("(dot)", "[dot]")
N_FEATURES = 19 + MAX_TOKENS


def features(span: str, tokens: int, before: str, after: str) -> list[int]:
    """The features that a whole candidate span has, given the words before and after it."""
    digits = _digits(span)
    ip = _IP_FORM.fullmatch(span)
    card = _CARD_FORM.fullmatch(span) is not None
    has = [
        True,
        _AT_FORM.fullmatch(span) is not None,
        "@" in span or "at)" in span or "at]" in span,
        ip is not None and all(int(p) <= 255 for p in ip.groups()),
        card and luhn(digits),
        card and not luhn(digits),
        _PHONE_FORM.fullmatch(span) is not None,
        len(digits) == 0,
        0 < len(digits) < 7,
        7 <= len(digits) < 10,
        10 <= len(digits) < 14,
        len(digits) >= 14,
        any(c.isalpha() for c in span),
        any(c in "=/$%#_:" for c in span),
        *(tokens == n for n in range(1, MAX_TOKENS + 1)),
        *(before in words for words in _CUES),
        after in _DOTS,
    ]
    return [i for i, yes in enumerate(has) if yes]


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens around every digit or at-sign; entities lie within them."""
    run: list[tuple[int, int]] = []
    at = 0
    while anchor := _ANCHOR.search(text, at):
        start = anchor.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        floor = run[-1][1] if run else at
        low = max(floor, start - _BEFORE * _LONGEST)
        before = [m.span() for m in _TOKEN.finditer(text, low, start) if m.start() == 0 or text[m.start() - 1].isspace()][-_BEFORE:]
        if run and text[run[-1][1] : (before[0][0] if before else start)].strip():
            yield run
            run = []
        run += [*before, (start, anchor.end())]
        at = anchor.end()
        # Tokens after the anchor, unless the next anchor is among them and brings its own.
        after = [m.span() for m in _TOKEN.finditer(text, at, min(len(text), at + _AFTER * _LONGEST)) if m.end() == len(text) or text[m.end() : m.end() + 1].isspace()][:_AFTER]
        for span in after:
            if _ANCHOR.search(text, *span):
                break
            run.append(span)
            at = span[1]
    if run:
        yield run


def candidates(text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """Every span of up to ``MAX_TOKENS`` tokens: first token, token after the last, start, end, features."""
    found = []
    for i in range(len(run)):
        before = text[run[i - 1][0] : run[i - 1][1]].strip(_OPENING + _CLOSING).lower() if i else ""
        for j in range(i + 1, min(len(run), i + MAX_TOKENS) + 1):
            a, b = run[i][0], run[j - 1][1]
            if run[j - 1][1] - run[j - 1][0] > _LONGEST and j > i + 1:
                break
            part = text[a:b] if b - a <= MAX_TOKENS * _LONGEST else text[a : a + MAX_TOKENS * _LONGEST]
            left, right = len(part) - len(part.lstrip(_OPENING)), len(part) - len(part.rstrip(_CLOSING))
            span = part[left : len(part) - right]
            after = text[run[j][0] : run[j][1]] if j < len(run) and run[j][1] - run[j][0] == len(_DOTS[0]) else ""
            found.append((i, j, a + left, b - right, features(" ".join(span.split()), j - i, before, after)))
            if run[i][1] - run[i][0] > _LONGEST:
                break
    return found


class SpanField:
    """Weights per label (the four kinds, then "none") and feature, and per pair of neighbouring labels."""

    def __init__(self) -> None:
        self.spans, self.follows = np.zeros((len(KINDS) + 1, N_FEATURES)), np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, found: list) -> list[np.ndarray]:
        """Scores of each candidate per label; only single tokens can be no entity."""
        out = []
        for i, j, _, _, has in found:
            s = self.spans[:, has].sum(axis=1)
            if j > i + 1:
                s[-1] = -np.inf
            out.append(s)
        return out

    def best(self, found: list, tokens: int) -> list[tuple[int, int]]:
        """The best division into spans: (candidate, label) from left to right."""
        none = len(KINDS)
        total = np.full((tokens + 1, none + 1), -np.inf)
        total[0, none] = 0.0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for c, s in enumerate(self.scores(found)):
            i, j = found[c][:2]
            reach = total[i][:, None] + self.follows
            come, value = reach.argmax(axis=0), reach.max(axis=0) + s
            for y in np.flatnonzero(value > total[j]):
                total[j, y] = value[y]
                back[j, int(y)] = (c, int(come[y]))
        path, at, y = [], tokens, int(total[tokens].argmax())
        while at:
            c, come = back[at, y]
            path.append((c, y))
            at, y = found[c][0], come
        return path[::-1]

    def learn(self, found: list, tokens: int, truth: dict[tuple[int, int], int], rate: float) -> None:
        """One step up the likelihood of the true division, by the forward-backward recursion over spans."""
        none, scores = len(KINDS), self.scores(found)
        ahead = np.full((tokens + 1, none + 1), -np.inf)
        ahead[0, none] = 0.0
        for (i, j, *_), s in zip(found, scores):
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.follows, axis=0) + s)
        behind = np.full((tokens + 1, none + 1), -np.inf)
        behind[tokens] = 0.0
        for (i, j, *_), s in zip(reversed(found), reversed(scores)):
            behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.follows + s + behind[j], axis=1))
        whole = np.logaddexp.reduce(ahead[tokens])
        spans, follows = -0.001 * self.spans, -0.001 * self.follows
        for (i, j, _, _, has), s in zip(found, scores):
            expected = np.exp(ahead[i][:, None] + self.follows + s + behind[j] - whole)
            follows -= expected
            spans[:, has] -= expected.sum(axis=0)[:, None]
            if (i, j) in truth:
                spans[truth[i, j], has] += 1
        last = none
        for _, y in sorted(truth.items()):
            follows[last, y] += 1
            last = y
        self.spans += rate * spans
        self.follows += rate * follows


def examples(n: int = 300, seed: int = 5) -> Iterator[tuple[str, list[Span]]]:
    """Made-up sentences with the spans of their entities. None of the names and numbers is real."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    number = lambda k: "".join(str(d) for d in rng.integers(0, 10, k))
    word = lambda: "".join(pick("aeinorst") for _ in range(int(rng.integers(2, 9))))
    byte = lambda: str(int(rng.integers(0, 256)))

    def card(valid: bool) -> str:
        digits = "4" + number(14)
        digits += next(str(d) for d in range(10) if luhn(digits + str(d)) == valid)
        return pick(["", " ", "-", "."]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return pick([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+1 ({a}) {b}-{c}", f"1 {a} {b} {c}", f"{a} {b} {c}"])

    entities = (
        lambda: pick([
            "{0}.{3}@{1}.{2}", "{0} (at) {1} (dot) {2}", "{0}[at]{1}.{2}", "{0} [at] {1} [dot] {2}", "{0}@{1}.{2}",
            "{0} (at) {1} (dot) co (dot) {4}", "{0} [at] {5} [dot] {1} [dot] {2}", "{0} (at) {5} (dot) {1} (dot) co (dot) {4}",
        ]).format(word(), word(), pick(["com", "org", "net"]), number(2), pick(["uk", "jp", "nz"]), word()),
        lambda: pick([".", "[.]", "(.)"]).join((byte(), byte(), byte(), byte())),
        lambda: card(True),
        phone,
    )
    lookalikes = (
        lambda: card(False), lambda: number(int(rng.integers(1, 13))), lambda: f"{number(1)}.{number(1)}", lambda: f"{number(1)}.{number(2)}.{number(1)}",
        lambda: f'token = "{rng.bytes(20).hex()}"', lambda: f"20{number(2)}-0{number(1)}-1{number(1)}", lambda: f"{number(2)}:{number(2)}", lambda: f"${number(2)},{number(3)}",
        lambda: f"{number(3)} {number(4)}", lambda: f"@{word()}", lambda: f"{word()}{number(2)}", lambda: f"{number(3)}-{number(3)}", lambda: f"password={number(12)}",
        lambda: f"AKIA{number(4)}{word().upper()}{number(3)}", lambda: f"{number(4)} {number(4)} {number(4)}", lambda: f"300.{number(3)}.999.{byte()}", lambda: f"{number(3)} {word()} {number(3)} {number(4)}",
    )
    for _ in range(n):
        text, spans = "", []
        for _ in range(int(rng.integers(1, 4))):
            text += " ".join(word() for _ in range(int(rng.integers(0, 4)))) + " "
            if rng.random() < 0.5:
                kind = int(rng.integers(len(KINDS)))
                text += pick(["", "", f"{pick(_CUES[kind])}: "])
                entity = entities[kind]()
                spans.append((len(text), len(text) + len(entity), kind))
                text += entity
            else:
                text += pick(lookalikes)()
            text += pick(["", "", ",", "."]) + f" {word()} {word()} {word()} "
        yield text, spans


@lru_cache(maxsize=1)
def trained_field(passes: int = 7) -> SpanField:
    """The field fitted on the made-up sentences, once per process."""
    data = []
    for text, spans in examples():
        kinds = {(a, b): kind for a, b, kind in spans}
        for run in stretches(text):
            found = candidates(text, run)
            truth = {(i, j): kinds[a, b] for i, j, a, b, _ in found if (a, b) in kinds}
            covered = {t for i, j in truth for t in range(i, j)}
            truth.update({(t, t + 1): len(KINDS) for t in range(len(run)) if t not in covered})
            data.append((found, len(run), truth))
    field, rng = SpanField(), np.random.default_rng(2)
    for turn in range(passes):
        for at in rng.permutation(len(data)):
            field.learn(*data[at], rate=0.3 / (1 + turn))
    return field


def added_spans(text: str, field: SpanField, fixed: list[Span]) -> list[Span]:
    """Entities that the field finds and that overlap none of the ``fixed`` spans."""
    out = []
    for run in stretches(text):
        # A stretch that is all plain numbers or marks is still scored; one that fixed spans cover brings nothing new.
        found = candidates(text, run)
        for c, kind in field.best(found, len(run)):
            _, _, a, b, _ = found[c]
            if kind < len(KINDS):
                out.append((a, b, kind))
    if not out or not fixed:
        return out
    starts, ends = np.array([s[0] for s in fixed]), np.maximum.accumulate([s[1] for s in fixed])
    clear = []
    for a, b, kind in out:
        at = int(np.searchsorted(starts, b))
        if at == 0 or ends[at - 1] <= a:
            clear.append((a, b, kind))
    return clear


def _finder(field: SpanField):
    kind = "array<struct<kind:string,start:int,end:int,fixed:boolean>>"

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            fixed = pattern_spans(text)
            spans = [(*s, True) for s in fixed] + [(*s, False) for s in added_spans(text, field, fixed)]
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for a, b, k, f in sorted(spans, key=lambda s: (s[0], s[2]))])
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])
        return pa.array(rows, pa.list_(item))

    return find


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column: an array of (kind, start, end, fixed), by start, then kind.

    Positions are characters, the end exclusive; ``fixed`` marks matches of the fixed patterns, which always stay. Matches of different
    patterns may overlap. A null or empty text has none.
    """
    return _finder(trained_field())(text.cast("string"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets, such as ``<email>``.

    Overlapping spans are masked as one, named after the first. Null texts stay null; all rows and columns stay.
    """
    field = trained_field()

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            if text is None:
                out.append(None)
                continue
            fixed = pattern_spans(text)
            parts, at = [], 0
            for a, b, kind in sorted(fixed + added_spans(text, field, fixed), key=lambda s: (s[0], s[2])):
                if a >= at:
                    parts += [text[at:a], f"<{KINDS[kind]}>"]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, mask(F.col(f"`{text_col}`").cast("string")))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: counts of pattern matches per kind, their digest, and all spans as ``kind:start:end``, comma-joined."""
    found = docs.select(F.col(f"`{id_col}`").alias(id_col), personal_data(F.col(f"`{text_col}`")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["fixed"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("found", lambda s: s["fixed"]))
    return found.select(id_col, *map(count, KINDS), F.sha2(base, 256).alias("base_sha256"), listed("found").alias("spans"))
