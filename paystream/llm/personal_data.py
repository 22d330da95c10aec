"""Personal data in texts: exact patterns, and a character tagger that finds further spans.

The four kinds are e-mail addresses, IP addresses, card numbers and phone
numbers. Each of them holds a digit or an at sign, so the tagger reads the
surroundings of every such character, in overlapping windows, and nothing else.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.char_tagger import CharTagger, codes_of
from paystream.llm.inputs import map_batches, read_table, small_batches

KINDS = ("email", "ip", "card", "phone")
# A run of characters that fails from its start fails from every later place in it as well, so addresses are
# only looked for at the start of a run. That keeps the time in line with the length of a text.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
ANCHOR = re.compile(r"[0-9@]+")
MARGIN, WINDOW, STRIDE = 24, 64, 32
TRAINING_WINDOWS = 4000
Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    """The checks beyond a pattern: byte range, digit counts and check digit."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def matches(kind: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches of a kind that don't overlap, before its checks."""
    if kind != "email":
        yield from PATTERNS[kind].finditer(text)
    elif "@" in text:
        end = 0
        # The next address may begin right behind the last one, inside a run.
        while found := EMAIL.match(text, end) or PATTERNS[kind].search(text, end):
            yield found
            end = found.end()


def exact_spans(text: str) -> list[Span]:
    """Leftmost matches of each pattern that pass its checks, by start and then kind."""
    spans = [(m.start(), m.end(), kind) for kind in KINDS for m in matches(kind, text) if is_valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def windows_of(text: str) -> list[int]:
    """Starts of overlapping windows that cover MARGIN characters around every digit and at sign."""
    starts, end = [], -1
    for match in ANCHOR.finditer(text):
        if match.end() + MARGIN <= end:
            continue
        start = max(match.start() - MARGIN, 0 if end < 0 else end - WINDOW + STRIDE)
        while not starts or end < min(match.end() + MARGIN, len(text)):
            starts.append(start)
            end, start = start + WINDOW, start + STRIDE
    return starts


def tags_of(spans: list[Span], start: int) -> np.ndarray:
    """Tags of a window: 0 outside, then one for the first and one for further characters of each kind."""
    tags = np.zeros(WINDOW, np.int64)
    for a, b, kind in spans:
        a, b, tag = a - start, b - start, 1 + 2 * KINDS.index(kind)
        if b > 0 and a < WINDOW:
            tags[max(a, 0):b] = tag + 1
            if a >= 0:
                tags[a] = tag
    return tags


def plausible(kind: str, found: str) -> bool:
    """What a span of the tagger must hold at least to count."""
    digits = sum("0" <= c <= "9" for c in found)
    return {"email": re.search(r"\w\s?@\s?\w", found) is not None, "ip": found.count(".") == 3 and digits >= 4,
            "card": 12 <= digits <= 19, "phone": 7 <= digits <= 15 and not re.search("[A-Za-z]", found)}[kind]


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans by the tagger. Where windows overlap, a character's tag comes from the one it lies deepest in."""
    where = [(k, start) for k, text in enumerate(texts) for start in windows_of(text)]
    decoded = (tagger.decode(np.stack([codes_of(texts[k][s:s + WINDOW], WINDOW) for k, s in where[part:part + 512]]))
               for part in range(0, len(where), 512))
    tags = (row for rows in decoded for row in rows)
    out: list[list[Span]] = [[] for _ in texts]
    for k, own in groupby(zip(where, tags), key=lambda item: item[0][0]):
        text, depth, best = texts[k], {}, {}
        for (_, start), row in own:
            for i, tag in enumerate(row[:len(text) - start].tolist()):
                if min(i, WINDOW - i) > depth.get(start + i, -1):
                    depth[start + i], best[start + i] = min(i, WINDOW - i), tag
        begin, kind, last = 0, None, -2
        for at in [*sorted(at for at, tag in best.items() if tag), len(text) + 2]:
            tag = best.get(at, 0)
            if kind is not None and (at != last + 1 or tag % 2 or KINDS[(tag - 1) // 2] != kind):
                found = text[begin:last + 1]
                begin += len(found) - len(found.lstrip(" .,;:\n"))
                found = found.strip(" .,;:\n")
                if plausible(kind, found):
                    out[k].append((begin, begin + len(found), kind))
                kind = None
            if kind is None and tag:
                begin, kind = at, KINDS[(tag - 1) // 2]
            last = at
    return out


def all_spans(texts: list[str], tagger: CharTagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the exact spans, and these with the tagger's spans that touch none of them."""
    out: list[tuple[list[Span], list[Span]]] = [([], [])] * len(texts)
    held = [k for k, text in enumerate(texts) if ANCHOR.search(text)]
    for k, further in zip(held, tagged_spans([texts[k] for k in held], tagger)):
        exact = exact_spans(texts[k])
        starts, reach = [a for a, _, _ in exact], [0, *accumulate((b for _, b, _ in exact), max)]
        free = [s for s in further if reach[bisect_left(starts, s[1])] <= s[0]]
        out[k] = exact, sorted(exact + free, key=lambda s: (s[0], KINDS.index(s[2])))
    return out


def train_tagger(docs: DataFrame, limit: int = TRAINING_WINDOWS) -> CharTagger:
    """A tagger learnt from the spans that the exact patterns mark in at most ``limit`` windows.

    Half of the phone numbers are shown without their country code, so that
    the tagger learns a form that the pattern does not know.
    """
    def columns(batch: pa.RecordBatch) -> tuple:
        pieces, tags = [], []
        for text in batch.column("text").to_pylist():
            if not text or not ANCHOR.search(text):
                continue
            spans = exact_spans(text)
            for start in windows_of(text):
                pieces.append(text[start:start + WINDOW])
                tags.append(tags_of(spans, start).astype(np.int8).tobytes())
        return pieces, tags

    found = (map_batches(docs.select("text"), columns, "piece string, tags binary").distinct()
             .orderBy(F.xxhash64("piece"), "piece", "tags").limit(limit).collect())
    tagger = CharTagger(1 + 2 * len(KINDS))
    if not found:
        return tagger
    codes, tags = np.zeros((len(found), WINDOW), np.int64), np.zeros((len(found), WINDOW), np.int64)
    phone = 1 + 2 * KINDS.index("phone")
    for k, row in enumerate(found):
        piece, tag = row.piece, np.frombuffer(row.tags, np.int8).astype(np.int64)
        prefix = re.search(r"\+[0-9]{1,3} (?=[(0-9])", piece)
        if k % 2 and prefix and tag[prefix.start()] == phone:
            piece = piece[:prefix.start()] + piece[prefix.end():]
            tag = np.concatenate([tag[:prefix.start()], tag[prefix.end():], np.zeros(len(prefix[0]), np.int64)])
            tag[prefix.start()] = phone
        codes[k], tags[k] = codes_of(piece, WINDOW), tag
    tagger.train(codes, tags)
    return tagger


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data_report(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """One row per document: exact spans counted by kind and hashed, and all spans. A NULL text has none."""
    def columns(batch: pa.RecordBatch) -> tuple:
        found = all_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
        counts = [[sum(s[2] == kind for s in exact) for exact, _ in found] for kind in KINDS]
        return (batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                [hashlib.sha256(written(exact).encode()).hexdigest() for exact, _ in found],
                [written(spans) for _, spans in found])

    return map_batches(docs.select("doc_id", "text"), columns,
                       "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                       "base_sha256 string, spans string")


def redact(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; ``n_chars`` follows the text."""
    def replaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                texts = part.column("text").to_pylist()
                for k, (_, spans) in enumerate(all_spans([t or "" for t in texts], tagger)):
                    pieces, at = [], 0
                    for start, end, kind in spans:
                        if end > at:
                            pieces += (texts[k][at:max(start, at)], f"[{kind.upper()}]" if start >= at else "")
                            at = end
                    if spans:
                        texts[k] = "".join(pieces) + texts[k][at:]
                table = pa.array(texts, part.schema.field("text").type)
                part = part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), table)
                if "n_chars" in part.schema.names:
                    kind = part.schema.field("n_chars")
                    part = part.set_column(part.schema.get_field_index("n_chars"), kind, pc.utf8_length(table).cast(kind.type))
                yield part

    return docs.mapInArrow(replaced, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return personal_data_report(docs, train_tagger(docs))
