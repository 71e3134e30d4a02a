"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands. Disguised ones, such as
"ann (at) mail dot org", spelled-out digits and look-alike letters, are found
in a normalised copy. The rewriting keeps, for every character of the copy,
its place in the source, so found spans map back exactly.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.storage import map_batches
from stationflow.session import table_path

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A digit run is taken whole, so no match starts inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(_DIGITS)
# Letters that match an i or s when case is ignored.
_FOLDED = str.maketrans("ıİſ", "iis")
# Cyrillic and Greek letters that look like Latin ones.
_ALIKE = dict(zip("авекмнорстухіјѕԁԛԝАВЕКМНОРСТХІЈЅαενορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abekmhopctyxijsdqwABEKMHOPCTXIJSaevoptuxABEZHIKMNOPTYX", strict=True))
# Invisible characters that break up words.
_HIDDEN = "­​‌‍⁠﻿"
# After a bare "at", the last part of a host starts with a letter, unlike that of a price or a time.
_DISGUISE = re.compile(
    r"(?P<at>\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?| at (?=(?:[a-z0-9-]++(?: dot |\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\.))+[a-z]))"
    r"|(?P<dot>\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?| dot (?=[a-z0-9]))"
    rf"|\b(?P<digit>{_DIGIT})\b",
    re.IGNORECASE,
)
# What may stand between a spelled digit and the numeral or spelled digit next to it.
_BETWEEN = r"(?:(?P<near>[ -])|\.| dot |\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?)"
_DIGIT_AFTER = re.compile(rf"{_BETWEEN}(?:[0-9]|(?P<word>{_DIGIT})\b)", re.IGNORECASE)
_DIGIT_BEFORE = re.compile(rf"(?:[0-9]|\b(?P<word>{_DIGIT})){_BETWEEN}\Z", re.IGNORECASE)
#: Characters that the longest match of _DIGIT_BEFORE has.
_BEFORE = 14
_ODD = re.compile(f"[{_HIDDEN}{''.join(_ALIKE)}！-～\U0001d400-\U0001d7ff]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: of each kind, leftmost matches that do not overlap, less those that fail its check."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        # Characters that may stand before the @, back to the end of the last address.
        while start > last and not _NO_LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            spans.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _rewritten(text: str) -> list[list[tuple[int, int, str]]]:
    """What stands for something else: source start, source end, replacement.

    Of a spelled digit beside a numeral, the text does not tell whether both
    form one number, as in "19 two.0.0.1", or two. Such a text has two readings:
    the first keeps what is between them and the second joins them.
    """
    found, joined = [], {}
    if not text.isascii():
        for m in _ODD.finditer(text):
            plain = _ALIKE.get(m[0], "" if m[0] in _HIDDEN else unicodedata.normalize("NFKC", m[0]))
            found.append((m.start(), m.end(), plain))
    for m in _DISGUISE.finditer(text):
        start, end = m.span()
        if not m["digit"]:
            found.append((start, end, "@" if m["at"] else "."))
            continue
        before, after = _DIGIT_BEFORE.search(text, max(0, start - _BEFORE), start), _DIGIT_AFTER.match(text, end)
        if before or after:
            digit = _DIGITS[m[0].translate(_FOLDED).lower()]
            change = (start, end + bool(after and after["near"] and after["word"]), digit)
            found.append(change)
            wide = (start - bool(before and before["near"] and not before["word"]), end + bool(after and after["near"]), digit)
            if wide != change:
                joined[change] = wide
    return [sorted(found), sorted(joined.get(c, c) for c in found)] if joined else [sorted(found)]


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, as spans of the source; one may extend a plain one."""
    first, *joined = _rewritten(text)
    found = _spans_after(text, first, plain)
    for changes in joined:
        # Joined numbers count only where nothing is found plainly; of two readings, the longer does.
        more = [s for s in _spans_after(text, changes, plain) if s not in found and not any(_overlap(s, o) for o in plain)]
        more = [s for s in more if not any(_overlap(s, o) and o[2] - o[0] >= s[2] - s[0] for o in found)]
        found = [s for s in found if not any(_overlap(s, o) for o in more)] + more
    return sorted(found)


def _overlap(one: Span, other: Span) -> bool:
    """Whether two spans of the same kind share a character."""
    return one[1] == other[1] and one[0] < other[2] and other[0] < one[2]


def _spans_after(text: str, changes: list[tuple[int, int, str]], plain: list[Span]) -> list[Span]:
    """Identifiers that show once the text is changed so."""
    if not changes:
        return []
    pieces, begins, sources, size, last = [], [], [], 0, 0
    for start, end, new in changes:
        if start < last:
            continue
        for piece, source in ((text[last:start], (last, None)), (new, (start, end))):
            if piece:
                pieces.append(piece), begins.append(size), sources.append(source)
                size += len(piece)
        last = end
    pieces.append(text[last:]), begins.append(size), sources.append((last, None))
    out = []
    for start, kind, end in plain_spans("".join(pieces)):
        i, j = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        if all(sources[k][1] is None for k in range(i, j + 1)):
            continue
        a = sources[i][0] + (start - begins[i] if sources[i][1] is None else 0)
        b = sources[j][0] + end - begins[j] if sources[j][1] is None else sources[j][1]
        b -= len(text[a:b]) - len(text[a:b].rstrip())
        if all(k != kind or e <= a or b <= s or (a <= s and e <= b and (a, b) != (s, e)) for s, k, e in plain):
            out.append((a, kind, b))
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text, ordered by start and then kind.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``disguised``. A null text has no spans. One row per input row; other
    columns are not read.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column(1).to_pylist():
            plain = plain_spans(text) if text else []
            hidden = disguised_spans(text, plain) if text else []
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden])])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), step, schema)


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets; of overlapping ones, the first names the place."""
    plain, out, last = plain_spans(text), [], 0
    for start, kind, end in sorted(plain + disguised_spans(text, plain)):
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]]) if out else text


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in ``text_col`` redacted; null texts stay null."""
    place = docs.columns.index(text_col)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text and redact(text) for text in batch.column(place).to_pylist()]
        return batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return map_batches(docs, step, docs.schema)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the plain identifiers of every document by kind, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(tables, "documents")))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counted = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
