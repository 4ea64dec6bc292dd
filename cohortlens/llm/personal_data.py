"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the spans of usual form.  Beyond them, loose generators
propose overlapping candidates, such as phone numbers without a country code or
addresses with spelled-out signs.  Boosted trees score the candidates by their
format and by what stands around them, and a threshold per kind, calibrated with
trees that have not seen the candidates they score, selects the ones that are added.

The trees learn from the texts themselves: candidates that a strict pattern
confirms are examples, the others are counter-examples.  The mark by which the
strict pattern knows a kind is hidden from the features, so what is learned is how
such data look and where they stand.

An e-mail address without its usual signs is never confirmed, and would be taken for a
counter-example.  So examples of that kind are made: confirmed addresses with their signs
spelled out, and as look-alikes the ends of sentences with the same signs between their words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.boosting import VALUES, Trees, boost, by_kind
from cohortlens.llm.storage import written

KINDS = ("email", "ip", "card", "phone")
#: The share of selected candidates that must be confirmed ones when a threshold is calibrated.
PRECISION = 0.99
#: Into how many parts candidates are divided when thresholds are calibrated.
PARTS = 3
#: Scores are told apart in steps of one divided by this when a threshold is calibrated.
SCORE_STEPS = 10_000
#: What a redacted span becomes.
MARKS = {kind: f"[{kind.upper()}]" for kind in KINDS}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NUMBER, _WORD, _BREAK = re.compile(r"[0-9]+"), re.compile(r"[\w-]+"), re.compile(r"[\W_]+")

_LOOSE_NUMBER = re.compile(r"(?<![0-9])[0-9(][0-9 ().-]{5,30}[0-9](?![0-9])")
#: A first group that may be a country code; the number is proposed with and without it.
_PREFIX = re.compile(r"[0-9]{1,3}[ .-]+(?=[0-9(])")
_LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,64}){1,5}")

#: Words that often stand before such data, by kind.
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "write"),
    "ip": ("ip", "host", "address", "server", "from"),
    "card": ("card", "visa", "credit", "mastercard", "number"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
}

#: How the signs of an address may be spelled out.
AT_SIGNS, DOTS = (" (at) ", "(at)", " [at] ", "[at]", " @ "), (".", " (dot) ", "(dot)", " [dot] ")
#: The end of a sentence: its last two words and the next one's first.
_SENTENCE_END = re.compile(r"(?<!\w)([^\W\d_]+) ([^\W\d_]+)\.\s([^\W\d_]+)")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> dict[str, list[Span]]:
    """Spans of the usual forms: the leftmost matches of each kind that don't overlap and pass its check."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        after = 0
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > after and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                after = match.end()
                found["email"].append((start, after))
    if not _DIGIT.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                found["phone"].append(match.span())
    return found


def candidates(text: str) -> Iterator[tuple[str, Span]]:
    """Loose proposals; one span may be proposed for several kinds."""
    if _DIGIT.search(text):
        for match in _LOOSE_NUMBER.finditer(text):
            start, end = match.span()
            prefix = _PREFIX.match(text, start, end)
            for start in (start, prefix.end()) if prefix else (start,):
                digits = sum(c.isdigit() for c in text[start:end])
                for kind, fewest, most in (("ip", 4, 12), ("card", 13, 19), ("phone", 7, 15)):
                    if fewest <= digits <= most:
                        yield kind, (start, end)
    if "@" in text or "at)" in text or "at]" in text:
        for match in _LOOSE_EMAIL.finditer(text):
            yield "email", match.span()


def format_and_context(text: str, kind: str, span: Span) -> list[float]:
    """Numbers that describe a candidate and its surroundings, but not a leading plus sign."""
    start, end = span
    value, before, after = text[start:end], text[max(0, start - 40) : start].rstrip("+").lower(), text[end : end + 2]
    numbers = _NUMBER.findall(value)
    digits, groups = "".join(numbers), [len(number) for number in numbers]
    words = _WORD.findall(before)
    return [
        len(value),
        len(digits),
        len(groups),
        *(groups + [0] * 4)[:4],
        max(groups, default=0),
        value.count("."),
        value.count("-"),
        value.count(" "),
        value.count("("),
        value.count("@"),
        float(len(digits) > 1 and passes_luhn(digits)),
        float(all(int(number[-4:]) <= 255 for number in numbers)),
        float(before[-1:].isalnum() or before[-1:] in "=\"'_/.-" and bool(before)),
        float(after[:1].isalnum() or after[:1] in "=\"'_/"),
        float(any(word in CUES[kind] for word in words[-3:])),
        sum(map(str.isupper, value)),
        len(_BREAK.split(value)[-1]),
    ]


def made_addresses(text: str, addresses: list[Span]) -> Iterator[tuple[str, Span, bool]]:
    """Texts with a spelled-out address or with a look-alike, its place there, and whether it is an address."""
    for start, end in addresses:
        draw = zlib.crc32(text[start:end].encode())
        local, _, domain = text[start:end].rpartition("@")
        value = local + AT_SIGNS[draw % len(AT_SIGNS)] + domain.replace(".", DOTS[draw // 8 % len(DOTS)])
        yield text[max(0, start - 40) : start] + value + text[end : end + 2], (min(start, 40), min(start, 40) + len(value)), True
    for match in _SENTENCE_END.finditer(text):
        draw, start = zlib.crc32(match[0].encode()), match.start()
        value = match[1] + AT_SIGNS[draw % len(AT_SIGNS)] + match[2] + (". ", *DOTS)[draw // 8 % (1 + len(DOTS))] + match[3]
        yield text[max(0, start - 40) : start] + value + text[match.end() : match.end() + 2], (min(start, 40), min(start, 40) + len(value)), False


@dataclass(frozen=True)
class Selector:
    """The trees and the threshold of each kind; a kind without examples selects nothing."""

    trees: dict[str, Trees]
    thresholds: dict[str, float]

    def spans(self, text: str) -> dict[str, list[Span]]:
        """Strict spans, and selected candidates that overlap none of them, best first."""
        found = strict_spans(text)
        taken = sorted(span for spans in found.values() for span in spans)
        proposed = [
            (kind, span)
            for kind, span in candidates(text)
            if self.thresholds.get(kind, 2.0) <= 1 and not any(a < span[1] and span[0] < b for a, b in taken)
        ]
        scored = []
        for kind in {kind for kind, _ in proposed}:
            own = [span for k, span in proposed if k == kind]
            scores = self.trees[kind].score(np.array([format_and_context(text, kind, span) for span in own]))
            scored += [(-score, span, kind) for score, span in zip(scores, own) if score >= self.thresholds[kind]]
        for _, span, kind in sorted(scored):
            if not any(a < span[1] and span[0] < b for a, b in taken):
                taken.append(span)
                found[kind].append(span)
        return {kind: sorted(spans) for kind, spans in found.items()}


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, features, confirmed, draws = [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            strict = strict_spans(text)
            found = [
                (kind, text, (start, end), any(a < end and start < b for a, b in strict[kind]))
                for kind, (start, end) in candidates(text)
                if kind != "email"
            ]
            found += [("email", *made) for made in made_addresses(text, strict["email"])]
            for kind, around, (start, end), is_one in found:
                kinds.append(kind)
                features.append(bytes(min(int(value), VALUES - 1) for value in format_and_context(around, kind, (start, end))))
                confirmed.append(is_one)
                draws.append(zlib.crc32(around[max(0, start - 40) : end].encode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(features, pa.binary()), pa.array(confirmed, pa.bool_()), pa.array(draws, pa.int64())],
            ["kind", "features", "confirmed", "draw"],
        )


def _score_steps(trees: dict[str, Trees]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, rows, ones, count in by_kind(batch) if batch.num_rows else ():
                steps = (trees[kind].score(rows) * SCORE_STEPS).astype(np.int64)
                columns = [pa.array([kind] * len(rows), pa.string()), pa.array(steps), pa.array(ones), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, ["kind", "step", "ones", "count"])

    return run


def learn_selector(documents: DataFrame) -> Selector:
    """Trains on all candidates in all documents, and sets the thresholds by all of them.

    Copies of a candidate, with equal text before it, count once.
    A threshold lies just below the lowest score above which ``PRECISION`` of the candidates are
    confirmed.  For this, every part of the candidates is scored by trees that learned from the other parts.
    """
    examples = documents.select("text").mapInArrow(_examples, "kind string, features binary, confirmed boolean, draw long").distinct()
    # Parted by the hash, so that nothing stands in two parts.
    alike = examples.groupBy("kind", "features", (F.col("draw") % PARTS).alias("part"))
    examples = written(alike.agg(F.count_if("confirmed").alias("ones"), F.count(F.lit(1)).alias("count")), "candidates")
    without = [F.when(F.col("part") != part, F.concat("kind", F.lit(f" without {part}"))) for part in range(PARTS)]
    lessons = examples.withColumn("kind", F.explode(F.array_compact(F.array("kind", *without)))).groupBy("kind", "features")
    lessons = written(lessons.agg(F.sum("ones").alias("ones"), F.sum("count").alias("count")), "lessons")
    trees = boost(lessons, len(format_and_context("", "ip", (0, 0))))
    unseen = examples.withColumn("kind", F.concat("kind", F.lit(" without "), "part")).where(F.col("kind").isin(list(trees)))
    steps = unseen.mapInArrow(_score_steps(trees), "kind string, step long, ones long, count long")
    kind = F.substring_index("kind", " ", 1).alias("kind")
    counts = steps.groupBy(kind, "step").agg(F.sum("ones").alias("ones"), F.sum("count").alias("all")).collect()
    trees = {kind: trees[kind] for kind in KINDS if kind in trees}
    thresholds = {}
    for kind in trees:
        own = np.array(sorted(((row.step, row.ones, row.all) for row in counts if row.kind == kind), reverse=True)).reshape(-1, 3)
        precise = np.flatnonzero(own[:, 1].cumsum() >= PRECISION * own[:, 2].cumsum())
        if len(precise):  # half-way to the next lower score
            lowest, below = np.append(own[:, 0], -1)[precise[-1] : precise[-1] + 2]
            thresholds[kind] = max(0.5, float(lowest + below + 1) / 2 / SCORE_STEPS)
    return Selector(trees, thresholds)


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def _find(selector: Selector) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            strict = [strict_spans(text) for text in texts]
            columns = [pa.array([len(spans[kind]) for spans in strict], pa.int64()) for kind in KINDS]
            listed = [pa.array(map(_listed, found), pa.string()) for found in (strict, map(selector.spans, texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, *listed], ["doc_id", *(f"n_{kind}" for kind in KINDS), "strict", "spans"]
            )

    return run


def find_personal_data(documents: DataFrame, selector: Selector) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, strict, spans`` of every row.

    The counts and ``strict`` cover the spans of usual form, ``spans`` also the
    selected candidates.  Both list ``kind:start:end`` in code points, the end
    exclusive, by kind and start, joined by commas.

    NULL and empty texts have no spans.  Repeated rows, repeated ids and NULL ids
    stay as rows of their own; other columns are ignored.
    """
    schema = documents.select("doc_id").schema
    for kind in KINDS:
        schema = schema.add(f"n_{kind}", "long")
    return documents.select("doc_id", "text").mapInArrow(_find(selector), schema.add("strict", "string").add("spans", "string"))


def redact(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with every span replaced by its kind's mark; overlapping spans become one."""
    parts, after = [], 0
    for start, end, kind in sorted((start, end, kind) for kind in KINDS for start, end in spans[kind]):
        if start >= after:
            parts += [text[after:start], MARKS[kind]]
        after = max(after, end)
    return "".join([*parts, text[after:]])


def redact_documents(documents: DataFrame, selector: Selector) -> DataFrame:
    """All rows and columns of ``documents``, with personal data in ``text`` replaced; NULL texts stay NULL.

    ``n_chars``, where there is such a column, is the new length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts = [text.as_py() for text in batch.column(names.index("text"))]
            texts = [text and redact(text, selector.spans(text)) for text in texts]
            columns = list(batch.columns)
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    redacted = documents.mapInArrow(run, documents.schema)
    if "n_chars" in documents.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return redacted
