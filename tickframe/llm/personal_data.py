"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Exact patterns give the base spans. A character tagger, trained on spans labelled
in a sample of the texts, adds spans written in other ways, such as a phone number
without its plus sign. It reads overlapping windows around every digit and at-sign;
where windows overlap, each character takes its tag from the window in which it
lies furthest from an edge, and spans are then read off the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tickframe.llm.common import append_columns, hashed_sample
from tickframe.llm.tagger import Weights, best_tags, train_tagger

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))

# A match never starts inside a run of digits, so the lookbehind only saves time on long runs.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

WINDOW = 64
STRIDE = 32
MARGIN = 24
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")

# Character classes of the tagger: letters by case, digits, white space, other letters, and single signs.
SIGNS = " @.+-()_%[]:=\"/,"
OTHER = len(SIGNS) + 4


def luhn(digits: str) -> bool:
    """Whether the digits pass the card checksum."""
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_address(parts: list[str]) -> bool:
    """Whether all parts are numbers up to 255; leading zeros don't count."""
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in parts)


def is_card(text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= sum(c.isdigit() for c in text) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the e-mail pattern, found from their at-signs."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            yield match.span()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind that pass the kind's test."""
    spans: list[Span] = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in IP.finditer(text) if is_address(m.group().split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and is_card(m.group())]
    return spans + ([("phone", *m.span()) for m in PHONE.finditer(text) if is_phone(m.group())] if "+" in text else [])


def sign_table() -> np.ndarray:
    """Character class by code point, for the first 256; the others count as letters."""
    table = np.full(256, OTHER, dtype=np.int64)
    for code in range(256):
        c = chr(code)
        table[code] = (SIGNS.index(c) if c in SIGNS else len(SIGNS) if c.isspace() else len(SIGNS) + 1 if "0" <= c <= "9"
                       else len(SIGNS) + 2 if c.islower() else len(SIGNS) + 3 if c.isupper() else OTHER)
    return table


SIGN_TABLE = sign_table()


def signs(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.where(codes < 256, SIGN_TABLE[np.minimum(codes, 255)], len(SIGNS) + 2)


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every trigger with a margin."""
    starts: list[int] = []
    low = high = -1
    for match in TRIGGER.finditer(text):
        a, b = match.start() - MARGIN, match.end() + MARGIN
        if high < 0 or a > high:
            starts += range(low, max(high - STRIDE, low + 1), STRIDE) if high >= 0 else []
            low = max(a, 0)
        high = b
    return starts + (list(range(low, max(high - STRIDE, low + 1), STRIDE)) if high >= 0 else [])


def reworded(value: str, kind: str, pick: random.Random) -> str:
    """A span as people also write it: a phone number without its prefix, an address with a spelled-out sign."""
    if kind == "ip" and pick.random() < 0.4:
        return value.replace(".", pick.choice(["[.]", "(.)", "[.]"]))
    if kind == "phone" and "(" in value and pick.random() < 0.4:
        return value[value.index("("):]
    if kind == "email" and pick.random() < 0.3:
        return value.replace("@", pick.choice([" (at) ", "[at]", " [at] "]))
    return value


def labelled_windows(texts: list[str], seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags ``(time, windows)`` around the triggers of the texts.

    Spans are labelled by the patterns. Digit runs of a card's length are labelled
    as cards even if their checksum fails, since it is tested after tagging. Some
    spans are reworded first.
    """
    pick, xs, ys = random.Random(seed), [], []
    for text in texts:
        spans = sorted((a, b, k) for k, a, b in base_spans(text))
        spans += [(*m.span(), "card") for m in CARD.finditer(text) if 16 <= len(re.sub("[^0-9]", "", m.group())) <= 19]
        done, place, tags = "", 0, []
        for a, b, kind in sorted(set(spans)):
            if a < place:
                continue
            value = reworded(text[a:b], kind, pick)
            tag = 1 + 2 * KINDS.index(kind)
            tags += [0] * (a - place) + [tag] + [tag + 1] * (len(value) - 1)
            done, place = done + text[place:a] + value, b
        done += text[place:]
        tags += [0] * (len(text) - place)
        for start in windows(done)[:20]:  # training only: no single text should outweigh the others
            shift = max(0, min(start + pick.randint(-16, 16), len(done) - WINDOW))
            x, y = signs(done[shift:shift + WINDOW]), tags[shift:shift + WINDOW]
            xs.append(np.pad(x, (0, WINDOW - len(x))))
            ys.append(np.pad(np.array(y, dtype=np.int64), (0, WINDOW - len(y))))
    return (np.array(xs, dtype=np.int64).reshape(-1, WINDOW).T, np.array(ys, dtype=np.int64).reshape(-1, WINDOW).T)


def learn_personal_data(docs: DataFrame, text: str = "text", rows: int = 1_500, most: int = 2_500, longest: int = 20_000) -> Weights | None:
    """Tagger trained on at most ``most`` windows from ``rows`` texts that hold an at-sign or a long number.

    Texts of ``longest`` characters or more are left out of the training sample,
    which bounds its size. Without usable texts there is nothing to learn, and the
    result is None.
    """
    holding = docs.where((F.length(text) < longest) & F.col(text).rlike(r"@|[0-9]{2}")).select(F.col(text).alias("text"))
    texts = [r["text"] for r in hashed_sample(holding, "text", rows).collect()]
    x, y = labelled_windows(texts)
    chosen = np.random.default_rng(2).permutation(x.shape[1])[:most]
    return train_tagger(x[:, chosen], y[:, chosen], OTHER + 1, 1 + 2 * len(KINDS)) if y.any() else None


def tagged_spans(texts: list[str], weights: Weights) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    places = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    classes = {i: signs(texts[i]) for i in {i for i, _ in places}}
    tags: dict[int, dict[int, tuple[int, int]]] = {i: {} for i in classes}
    for first in range(0, len(places), 1024):
        part = places[first:first + 1024]
        x = np.zeros((WINDOW, len(part)), dtype=np.int64)
        for column, (i, start) in enumerate(part):
            window = classes[i][start:start + WINDOW]
            x[:len(window), column] = window
        path = best_tags(x, weights)
        for step, column in zip(*np.nonzero(path)):
            i, start = part[column]
            tags[i].setdefault(start + int(step), (0, 0))
        for column, (i, start) in enumerate(part):
            if tags[i]:
                for step in range(WINDOW):
                    central = min(step, WINDOW - 1 - step) + 1
                    at = start + step
                    if at in tags[i] and central > tags[i][at][0]:
                        tags[i][at] = (central, int(path[step, column]))
    found: list[list[Span]] = [[] for _ in texts]
    for i, by_place in tags.items():
        last = (-2, 0)
        for at in sorted(by_place):
            tag = by_place[at][1]
            if not tag or at >= len(texts[i]):
                continue
            kind = KINDS[(tag - 1) // 2]
            if tag % 2 == 0 and last == (at - 1, (tag - 1) // 2):
                found[i][-1] = (kind, found[i][-1][1], at + 1)
            elif tag % 2:
                found[i].append((kind, at, at + 1))
            else:
                continue
            last = (at, (tag - 1) // 2)
    return found


def plausible(kind: str, value: str) -> bool:
    """Whether a tagged span can be what its tag says."""
    digits = sum(c.isdigit() for c in value)
    return {"card": lambda: is_card(value), "phone": lambda: 8 <= digits <= 15 and value[:1] in "(+0123456789" and value[-1:].isdigit() and not value.isdigit(),
            "ip": lambda: bool(re.fullmatch(r"[0-9]+([(\[]\.[)\]][0-9]+){3}", value)) and is_address(re.findall("[0-9]+", value)), "email": lambda: bool(re.fullmatch(r"[\w.%+-]+ ?[(\[]at[)\]] ?[\w-]+(\.[\w-]+)+", value))}[kind]()


def all_spans(texts: list[str], weights: Weights | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Base spans of each text, and those together with the tagger's, by kind and start."""
    base = [base_spans(t) for t in texts]
    every = [list(b) for b in base]
    if weights is not None:
        for t, b, spans, extra in zip(texts, base, every, tagged_spans(texts, weights)):
            spans += [(k, s, e) for k, s, e in extra if plausible(k, t[s:e]) and not any(s < y and x < e for _, x, y in b)]
    order = lambda span: (KINDS.index(span[0]), span[1])
    return [sorted(spans, key=order) for spans in base], [sorted(spans, key=order) for spans in every]


def find_personal_data(docs: DataFrame, weights: Weights | None, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of ``kind, start, end`` in code points, by kind and start.

    ``spans`` holds the base spans and those that the tagger adds where no base
    span lies. NULL and empty texts have none. Columns named like the new ones are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = lambda found: pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], kind)

    def make():
        return lambda texts: list(map(rows, all_spans([t or "" for t in texts.to_pylist()], shared.value)))

    return append_columns(docs, [text], [StructField("base_spans", SPANS), StructField("spans", SPANS)], make)


def merged(spans: list[Span]) -> list[Span]:
    """Unions of overlapping spans, in text order; each takes the kind of its longest span."""
    unions: list[Span] = []
    longest = 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if unions and start < unions[-1][2]:
            named, first, last = unions[-1]
            unions[-1] = (kind if end - start > longest else named, first, max(last, end))
            longest = max(longest, end - start)
        else:
            unions.append((kind, start, end))
            longest = end - start
    return unions


def mask_personal_data(docs: DataFrame, weights: Weights | None, text: str = "text") -> DataFrame:
    """Replace the personal data in each text by its kind in angle brackets; NULL texts stay NULL.

    Spans that overlap are replaced as one, so that no part of them stays. All other
    columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def mask(value: str | None, spans: list[Span]) -> str | None:
        for kind, start, end in reversed(merged(spans)):
            value = f"{value[:start]}<{kind}>{value[end:]}"
        return value

    def make():
        def compute(column: pa.Array) -> list[pa.Array]:
            texts = column.to_pylist()
            return [pa.array(map(mask, texts, all_spans([t or "" for t in texts], shared.value)[1]), pa.string())]
        return compute

    return append_columns(docs, [text], [StructField(text, StringType())], make).select(*docs.columns)
