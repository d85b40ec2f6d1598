"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers exactly as defined.  The
random field then reads what they leave.  It scores whole candidate spans, by features such as
their shape, their digits and the word before them, and pairs of neighbouring kinds.  Dynamic
programming picks boundaries and kinds together, so that the best reading of a passage wins.  It also
finds secrets (keys, tokens, account numbers), which have no pattern.  Spans have a bounded number of words; words without a digit or ``@`` are in no span,
so only runs of other words are read, which changes no result.

The field is trained when a job starts, by maximum likelihood on passages made up by a seeded
generator.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm import textbytes as tb

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
#: Words in a span at most.
SPAN_WORDS = 5

Span = tuple[int, int, str]  # start and end in code points, kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGES = " \t\r\n.,;:!?#*$%&|\"'<>[]{}="


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The spans of the four fixed patterns, leftmost and without overlap within each kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sort_spans(found)


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _features(span: str, before: str, words: int) -> list[str]:
    """What a whole candidate span looks like."""
    digits = sum(c.isdigit() for c in span)
    letters = [c for c in span if c.isalpha()]
    others = "".join(sorted({c for c in span if not c.isalnum() and c != " "}))[:6]
    groups = [len(g) for g in re.findall(r"[^\W_]+", span)]
    case = ("a" if any(c.islower() for c in letters) else "") + ("A" if any(c.isupper() for c in letters) else "")
    long = len(groups) == 1 and digits >= 4 and len(letters) >= 4
    return ["bias", f"words={words}", f"digits={min(digits, 20)}", f"letters={min(len(letters), 4)}{case}",
            f"signs={others}", f"long={long and min(len(span) // 8, 4)}{case}",
            f"before={before.lower().strip(_EDGES)[:12] if before else ''}",
            f"groups={'-'.join(map(str, groups[:8])) if len(groups) > 1 else ''}"]


def _possible(kind: str, span: str) -> bool:
    """A card number always passes its check digit."""
    return kind != "card" or passes_luhn("".join(c for c in span if c in "0123456789"))


Segment = tuple[int, int, str, Span | None, list[str]]  # first and end word, kind, span, features


class SpanField:
    """A semi-Markov conditional random field over runs of words.

    A run is cut into segments: spans of some kind, and single words outside of any, of kind ``""``.
    """

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def segments(self, text: str, words: list[tuple[int, int]], before: str) -> list[list[Segment]]:
        """Every possible segment, by the word that it ends with."""
        out: list[list[Segment]] = [[(i, i + 1, "", None, [])] for i in range(len(words))]
        for i, (start, _) in enumerate(words):
            for j in range(i + 1, min(i + SPAN_WORDS, len(words)) + 1):
                raw = text[start:words[j - 1][1]]
                low = start + len(raw) - len(raw.lstrip(_EDGES))
                high = start + len(raw.rstrip(_EDGES))
                if low < high:
                    last = before if i == 0 else text[slice(*words[i - 1])]
                    features = _features(text[low:high], last, j - i)
                    out[j - 1] += [(i, j, kind, (low, high, kind), features) for kind in KINDS
                                   if _possible(kind, text[low:high])]
        return out

    def _score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def _after(self, kind: str, last: str) -> float:
        return self.weights.get((kind, f"after={last}"), 0.0)

    def best(self, text: str, words: list[tuple[int, int]], before: str) -> list[Span]:
        """The most likely reading: spans and kinds chosen together."""
        # Per end word and kind of the last segment: score, last segment, kind before it.
        best: list[dict[str, tuple]] = [{"": (0.0, None, "")}]
        for ending in self.segments(text, words, before):
            options: dict[str, tuple] = {}
            for segment in ending:
                i, _, kind, _, features = segment
                ahead, last = max((score + self._after(kind, last), last)
                                  for last, (score, *_) in best[i].items())
                score = ahead + self._score(kind, features)
                if kind not in options or score > options[kind][0]:
                    options[kind] = (score, segment, last)
            best.append(options)
        found, j = [], len(words)
        kind = max(best[j], key=lambda k: best[j][k][0])
        while j:
            _, (i, _, _, span, _), last = best[j][kind]
            found += [span] if span else []
            j, kind = i, last
        return found[::-1]

    def learn(self, examples: list[tuple[str, str, list[Span]]], epochs: int = 12,
              rate: float = 0.3) -> SpanField:
        """Raise the likelihood of the right readings of (word before, run, spans)."""
        kinds = ("", *KINDS)
        for _ in range(epochs):
            for before, text, truth in examples:
                words = [m.span() for m in re.finditer(r"\S+", text)]
                scored = [(*s, math.exp(self._score(s[2], s[4])))
                          for ending in self.segments(text, words, before) for s in ending]
                follow = {(a, b): math.exp(self._after(b, a)) for a in kinds for b in kinds}
                n = len(words)
                ahead = [dict.fromkeys(kinds, 0.0) for _ in range(n + 1)]
                back = [dict.fromkeys(kinds, 0.0) for _ in range(n)] + [dict.fromkeys(kinds, 1.0)]
                ahead[0][""] = 1.0
                for i, j, kind, _, _, e in scored:  # by end word
                    ahead[j][kind] += e * sum(ahead[i][a] * follow[a, kind] for a in kinds)
                for i, j, kind, _, _, e in sorted(scored, key=lambda s: -s[0]):
                    for a in kinds:
                        back[i][a] += follow[a, kind] * e * back[j][kind]
                whole, steps = back[0][""], defaultdict(float)
                for i, j, kind, _, features, e in scored:
                    for a in kinds:
                        chance = ahead[i][a] * follow[a, kind] * e * back[j][kind] / whole
                        for f in (*features, f"after={a}"):
                            steps[kind, f] -= chance
                at, last = 0, ""
                while at < n:  # the segments of the right reading
                    starting = [s for s in scored if s[0] == at]
                    _, j, kind, _, features, _ = next((s for s in starting if s[3] in truth),
                                                      next(s for s in starting if not s[2]))
                    for f in (*features, f"after={last}"):
                        steps[kind, f] += 1
                    at, last = j, kind
                for name, step in steps.items():
                    if abs(step) > 1e-4:
                        self.weights[name] += rate * step
        return self


def _card_number(number: str) -> str:
    """``number`` with its last digit replaced by the right check digit."""
    return next(n for d in "0123456789" if passes_luhn(n := number[:-1] + d))


def made_up_runs(count: int = 400, seed: int = 11) -> list[tuple[str, str, list[Span]]]:
    """Invented passages with their right reading, to train on.  No real person's data."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda n: "".join(rng.choices("abcdefghijklmnoprstuvw", k=n))
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexadecimal, capital = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fours = lambda digits: " ".join(digits[i:i + 4] for i in range(0, 16, 4))

    def wrong_card() -> str:
        digits = number(16)
        return number(15) if passes_luhn(digits) else rng.choice([digits, fours(digits)])

    makers = {
        "email": lambda: f"{word(5)}{number(2)}@{word(6)}.{rng.choice(['com', 'org', 'co.uk'])}",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "phone": lambda: rng.choice([f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}",
                                     f"({number(3)}) {number(3)}-{number(4)}",
                                     f"{number(3)}-{number(3)}-{number(4)}",
                                     f"{number(3)}.{number(3)}.{number(4)}"]),
        "card": lambda: rng.choice([fours, str])(_card_number(number(16))),
        "secret": lambda: rng.choice([
            some(hexadecimal, rng.choice([32, 40, 64])),
            "-".join(some(hexadecimal, n) for n in (8, 4, 4, 4, 12)),  # like a UUID
            some(capital, 4) + some(capital + "0123456789", 16),  # like a cloud access key
            some(capital, 2) + number(2) + number(rng.choice([14, 16, 18])),  # like an IBAN
            some(capital + capital.lower() + "0123456789", rng.choice([24, 36, 40]))]),
        "": lambda: rng.choice([f"{number(1)}.{number(1)}", number(rng.randint(1, 5)),
                                f"20{number(2)}-0{number(1)}-1{number(1)}", f"{word(4)}{number(1)}",
                                f"{number(1)}.", f"{number(2)}%", f"{number(2)},{number(3)}", wrong_card(),
                                f"{number(4)}-{number(4)}", f"{some(capital, 2)}{number(4)}"]),
    }
    runs = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice([*makers, "", ""])
            part, quote = makers[kind](), rng.choice(['"', ""]) if kind == "secret" else ""
            text += " " * bool(text) + quote
            if kind:
                spans.append((len(text), len(text) + len(part), kind))
            text += part + quote + rng.choice(["", "", ",", ".", "***"]) * (kind != "")
        runs.append((rng.choice(["=", "key:"]) if "secret" in str(spans[:1]) else word(5), text, spans))
    return runs


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(spans of the patterns, all spans): the field adds those that overlap none of them."""
    fixed = pattern_spans(text)
    added, run, last = [], [], 0

    def read() -> None:
        if run:
            before = text[max(0, run[0][0] - 40):run[0][0]].split()[-1:]
            added.extend(field.best(text, run, before[0] if before else ""))

    for m in _NUMBERED.finditer(text):
        if run and not text[last:m.start()].isspace():
            read()
            run = []
        run.append(m.span())
        last = m.end()
    read()
    taken, k, ordered = [], 0, sorted(fixed)
    reach = 0
    for span in added:  # both ascend
        while k < len(ordered) and ordered[k][0] < span[1]:
            reach, k = max(reach, ordered[k][1]), k + 1
        if reach <= span[0]:
            taken.append(span)
    return fixed, sort_spans(fixed + taken)


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fixed, spans`` for every row: spans of the patterns, and those with the field's.

    Spans are structs of kind, start and end (code points, end exclusive), by start and kind.  NULL and
    empty texts have none.  Texts are read whole, and every row on its own.
    """
    weights = dict(SpanField().learn(made_up_runs()).weights)
    digit_or_at = np.isin(np.arange(256), [*range(48, 58), 64])
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SpanField()
        field.weights.update(weights)
        for batch in batches:
            for first, end, data, offsets in tb.text_blocks(batch.column(1)):
                hits = np.concatenate([[0], np.cumsum(digit_or_at[data])])[offsets]
                both = [([], [])] * (end - first)
                for i in np.flatnonzero(np.diff(hits)):
                    both[i] = find_spans(data[offsets[i]:offsets[i + 1]].tobytes().decode(), field)
                columns = [pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in x[side]]
                                     for x in both], struct) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *columns], [key, "fixed", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return documents.select(key, text).mapInArrow(
        find, f"`{key}` {dict(documents.dtypes)[key]}, fixed {spans}, spans {spans}")
