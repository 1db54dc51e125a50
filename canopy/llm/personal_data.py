"""Finds and redacts personal data: exact rules, and boosted trees for spans that the rules miss."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.boosting import BoostedTrees, packed, unpacked
from canopy.llm.common import map_batches
from canopy.sources.storage import saved

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Loose forms that may be personal data: groups of digits with separators, four short ones in a row, and addresses written out.
NUMBERS = re.compile(r"[0-9](?:[ ().,/-]{0,3}[0-9])+")
GROUP = re.compile(r"[0-9]+")
#: Digits of the shortest phone number and of the longest card number.
FEWEST, MOST = 7, 19
PARTS = re.compile(r"(?<![0-9])(?=([0-9]{1,3}(?:(?:[ ().,/-]{1,3}| ?\[(?:\.|dot)\] ?| ?\(dot\) ?)[0-9]{1,3}){3})(?![0-9]))")
ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}((?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8})")
#: One more part of a written-out domain.
DOMAIN_PART = re.compile(r" ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}")
#: Digits next to a span that could belong to the same number.
GOES_ON, CAME_BEFORE = re.compile(r"[ ().-]{0,2}[0-9]"), re.compile(r"[0-9][ ().-]{0,2}$")
AT = re.compile(r"@|\(at\)|\[at\]")
#: Thresholds are steps of this part of the log-odds.
LEVELS = 100

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in address.split("."))


def rule_spans(text: str) -> list[Span]:
    """(start, end, kind) of all spans that the exact rules find, in order of start and kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(end, at + 1))
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if small_parts(m[0])]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def number_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """All spans from one group of digits to the same or a later one that have as many digits as a phone or card number."""
    groups, found = [m.span() for m in GROUP.finditer(text, start, end)], []
    for i, (first, _) in enumerate(groups):
        digits, opened = 0, first
        while opened > max(0, first - 2) and text[opened - 1] in "+(":
            opened -= 1
        for a, b in groups[i:]:
            digits += b - a
            if digits > MOST:
                break
            if digits >= FEWEST:
                found.append((opened, b))
    return found


def candidates(text: str) -> list[Span]:
    """Overlapping proposals: nearly all personal data is among them, and much else.

    An address may end with any part of its domain, since the next sentence can look like one more part.
    """
    found = [(m.start(), part.end(), "email") for m in ADDRESS.finditer(text) for part in DOMAIN_PART.finditer(text, *m.span(1))] if AT.search(text) else []
    if DIGIT.search(text):
        found += [(*m.span(1), "ip") for m in PARTS.finditer(text)]
        for m in NUMBERS.finditer(text):
            found += [(*span, kind) for span in number_spans(text, *m.span()) for kind in ("card", "phone")]
    return found


def span_features(text: str, span: Span) -> list[float]:
    """Format of the span and of what stands around it."""
    start, end, kind = span
    body, before, after = text[start:end], text[max(0, start - 2) : start], text[end : end + 2]
    groups = [len(g) for g in re.findall("[0-9]+", body)] or [0]
    digits = "".join(DIGIT.findall(body))
    return [
        KINDS.index(kind), sum(groups), len(groups), max(groups), groups[0], groups[-1],
        *(body.count(c) for c in ("+", "(", " ", "-", ".", "/", "@", ",")),
        kind == "card" and passes_luhn(digits), len(groups) == 4 and small_parts(".".join(re.findall("[0-9]+", body))),
        len(body), any(c.isalnum() for c in before[-1:]), any(c.isalnum() for c in after[:1]), any(c in "\"'=#$" for c in before + after), before[-1:] in ("", "\n"),
        ". " in body, after[:1] in ".([" and bool(DOMAIN_PART.match(text, end)), bool(GOES_ON.match(text, end, end + 3)), bool(CAME_BEFORE.search(text[max(0, start - 3) : start])),
    ]


def respelled(text: str, span: Span) -> tuple[str, Span]:
    """The span in another common spelling that the exact rules do not know, in its place in the text."""
    start, end, kind = span
    body = text[start:end]
    other = {"email": lambda: body.replace("@", " (at) "), "ip": lambda: body.replace(".", " . "), "card": lambda: re.sub(r"(\d{4})(?=\d)", r"\1.", re.sub("[ -]", "", body)), "phone": lambda: body.lstrip("+")}[kind]()
    near, far = text[max(0, start - 20) : start], text[end : end + 20]
    return near + other + far, (len(near), len(near) + len(other), kind)


@dataclass
class PersonalDataModel:
    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def spans(self, text: str | None) -> list[Span]:
        """All spans of the rules, and the likeliest candidates over their kind's threshold that overlap none chosen before."""
        text = text or ""
        chosen = rule_spans(text)
        if self.trees and (proposed := candidates(text)):
            chance = self.trees.probability(np.array([span_features(text, s) for s in proposed], float))
            taken = np.zeros(len(text) + 1, bool)
            for start, end, _ in chosen:
                taken[start:end] = True
            for i in np.argsort(-chance, kind="stable"):
                start, end, kind = proposed[i]
                if chance[i] >= self.thresholds[kind] and not taken[start:end].any():
                    taken[start:end] = True
                    chosen.append(proposed[i])
        return sorted(chosen, key=lambda s: (s[0], KINDS.index(s[2])))


def learn(docs: DataFrame, precision: float = 0.98) -> PersonalDataModel:
    """Fit the trees on the candidates of all ``docs`` (doc_id, text).

    No labels are needed: spans that the exact rules confirm are examples of personal data, once as they stand and
    once in another spelling, so that the trees learn format and context beyond the rules; all other
    candidates are counter-examples, also parts of a number, and spans over two when it stands in a list. On a third of the texts, which the trees do not see, each kind gets the lowest threshold that
    reaches ``precision``. With too few examples only the rules are used.
    """

    def examples(rows: dict[str, list]) -> dict[str, list]:
        out = {"apart": [], "truth": [], "features": []}

        def add(text: str, span: Span, truth: bool, apart: bool) -> None:
            for name, value in zip(out, (apart, truth, span_features(text, span))):
                out[name].append(value)

        for text in rows["text"]:
            if text and (AT.search(text) or DIGIT.search(text)):
                rules, apart = rule_spans(text), xxhash.xxh32_intdigest(text.encode()) % 3 == 0
                for span in rules:
                    add(text, span, True, apart)
                    other, (start, end, kind) = respelled(text, span)
                    add(other, (start, end, kind), True, apart)
                    if kind == "email":
                        # The address ends its sentence, and the next one begins with any word.
                        ended = f"{other[:end]}. {(other[end:].strip(' .,;:') or 'The').capitalize()}"
                        for wrong in candidates(ended):
                            add(ended, wrong, wrong[:2] == (start, end), apart)
                    if kind == "phone":
                        listed, second = f"{other[:end]}, {other[start:]}", end + 2
                        real = {(start, end), (second, second + end - start)}
                        add(listed, (second, second + end - start, kind), True, apart)
                        for wrong in candidates(listed):
                            if wrong[2] == kind and wrong[:2] not in real and wrong[0] < second + end - start and wrong[1] > start:
                                add(listed, wrong, False, apart)
                confirmed = {s for a, b, _ in rules for s in (a, b)}
                for span in candidates(text):
                    if not confirmed & set(span[:2]):
                        add(text, span, False, apart)
        return out | {"features": packed(out["features"])}

    found = map_batches(docs.where("text IS NOT NULL").select("text"), examples, "apart boolean, truth boolean, features binary")
    # Spans of one format and context are alike to the trees.
    found = saved(found.groupBy("apart", "truth", "features").agg(F.count("*").alias("n")), "personal-data")
    counts = {(r.apart, r.truth): r.n for r in found.groupBy("apart", "truth").agg(F.sum("n").alias("n")).collect()}
    if sum(counts.values()) < 40 or not {(False, True), (False, False)} <= set(counts) or not any(apart for apart, _ in counts):
        return PersonalDataModel(None, {})
    trees = BoostedTrees.fit(found.where("NOT apart"))
    return PersonalDataModel(trees, precise_thresholds(found.where("apart"), trees, precision))


def precise_thresholds(examples: DataFrame, trees: BoostedTrees, precision: float) -> dict[str, float]:
    """By kind, the lowest chance from which on the share ``precision`` of all ``examples`` (truth, features, n) is real; at least even."""

    def levels(rows: dict[str, list]) -> dict[str, list]:
        values = unpacked(rows["features"])
        return {"kind": values[:, 0].tolist(), "level": np.floor(trees.log_odds(values) * LEVELS).astype(int).tolist(), "truth": rows["truth"], "n": rows["n"]}

    # Only the counts by level go to the driver, however many examples there are.
    real = F.sum(F.when(F.col("truth"), F.col("n")).otherwise(0)).alias("real")
    found = map_batches(examples.select("truth", "features", "n"), levels, "kind int, level int, truth boolean, n long")
    counts = found.groupBy("kind", "level").agg(real, F.sum("n").alias("n")).collect()
    thresholds = {}
    for i, name in enumerate(KINDS):
        found, low, right, all_ = sorted(((r.level, r.real, r.n) for r in counts if r.kind == i), reverse=True), None, 0, 0
        # A threshold ends where the next lower level begins; below the last one nothing speaks against the even chance.
        for (_, real, n), below in zip(found, [*(level + 1 for level, _, _ in found[1:]), 0]):
            right, all_ = right + real, all_ + n
            if right >= precision * all_:
                low = max(0, below)
        thresholds[name] = 2.0 if low is None else float(1 / (1 + np.exp(-low / LEVELS)))  # no chance reaches 2
    return thresholds


def find_spans(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """(doc_id, rules, spans) for every row of ``docs`` (doc_id, text, any other columns).

    Both are arrays of (start, end, kind) in code points, end exclusive, sorted by start and kind: what the
    exact rules find, and all that is found. A null or empty text has none.
    """
    named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda rows: {"doc_id": rows["doc_id"], "rules": [named(rule_spans(t or "")) for t in rows["text"]], "spans": [named(model.spans(t)) for t in rows["text"]]},
        "doc_id long, rules array<struct<start: long, end: long, kind: string>>, spans array<struct<start: long, end: long, kind: string>>",
    )


def redact(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; spans that overlap become one."""
    if not spans:
        return text
    out, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def redacted(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with the personal data in column text replaced; null texts stay null, and all other columns stay as they are."""
    return map_batches(docs, lambda rows: rows | {"text": [redact(t, model.spans(t)) for t in rows["text"]]}, docs.schema)
