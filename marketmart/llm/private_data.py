"""Personal data in texts: patterns, and a skip-chain conditional random field that keeps labels consistent.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  The same value often comes up
again in a form that no pattern accepts: a phone number without its country code, a card number
cut short, the name of a mailbox on its own.  The field gives every token that could be meant a label
(none or one of the four kinds).  Neighbouring tokens are linked, and so are distant tokens that are equal or
end in the same digits.  Loopy message passing then carries evidence along these links.  Its weights are
fitted to made-up labelled texts; see ``fit_field``.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_AT = re.compile(r"(?<=[A-Za-z0-9._%+-])@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s]+")
_EDGES = ".,;:!?()[]{}<>\"'"
_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,3}[0-9])++")
# Last digits that two forms of a number have in common.
LAST_DIGITS = 7


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from their @ sign, so that long runs of letters are read once."""
    done = 0
    for match in _AT.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end(), "email"
            done = match.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that the patterns accept, ordered by start and then by kind."""
    found = list(_emails(text)) if "@" in text else []
    found += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() < 12:
            continue
        digits = _digits(match.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


class SkipChainField:
    """Pairwise field over the tokens of one document; labels are none and the four kinds.

    ``evidence`` is how strongly a pattern match fixes its token's label, ``prior`` how much a token without
    one leans to none, ``plain`` how much more so if it is made of letters only, as ordinary words are;
    ``chain`` and ``skip`` are how strongly neighbours and similar tokens agree.
    """

    def __init__(self, evidence: float, prior: float, plain: float, chain: float, skip: float, rounds: int = 10) -> None:
        self.evidence, self.prior, self.plain, self.chain, self.skip, self.rounds = evidence, prior, plain, chain, skip, rounds

    def beliefs(self, observed: list[int | None], plain: list[bool], neighbours: list[tuple[int, int]],
                similar: list[tuple[int, int]]) -> np.ndarray:
        """The log weight of each label for each token after message passing; ``observed`` has what patterns said."""
        size = len(KINDS) + 1
        unary = np.zeros((len(observed), size))
        for i, kind in enumerate(observed):
            unary[i, 0 if kind is None else kind] = self.prior + self.plain * plain[i] if kind is None else self.evidence
        edges = np.array([*neighbours, *similar], dtype=np.int64).reshape(-1, 2)
        strength = np.repeat([self.chain, self.skip], [len(neighbours), len(similar)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        strength = np.concatenate([strength, strength])
        back = (np.arange(len(source)) + len(edges)) % max(1, len(source))
        messages = np.zeros((len(source), size))
        for _ in range(self.rounds):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            into = belief[source] - messages[back]
            weight = np.exp(into - into.max(axis=1, keepdims=True))
            sums = weight.sum(axis=1, keepdims=True) + weight * np.expm1(strength)[:, None]
            new = np.log(sums) - np.log(sums).mean(axis=1, keepdims=True)
            if np.abs(new - messages).max(initial=0) < 1e-3:
                break
            messages = (messages + new) / 2
        belief = unary.copy()
        np.add.at(belief, target, messages)
        return belief


def _features(token: str) -> set[str]:
    """What links a token with similar ones: the token itself, its last digits, and its mailbox name."""
    digits, out = _digits(token), set()
    if len(digits) >= LAST_DIGITS:
        out = {f"#{digits}", f"#{digits[-LAST_DIGITS:]}"}
    if "@" in token:
        out.add(token.partition("@")[0].lower())
    elif len(digits) < LAST_DIGITS:
        out.add(token.lower())
    return {x for x in out if len(x) >= 6}


def _numbers_like(text: str, known: set[str]) -> Iterator[tuple[int, int]]:
    """Spans of digits, with any separators, that end like one of the ``known`` numbers.

    A span takes in all digits before that belong to the known number too.  It never cuts through a group of digits.
    """
    endings = defaultdict(list)
    for number in known:
        endings[number[-LAST_DIGITS:]].append(number)
    for run in _NUMBER.finditer(text):
        places = [i for i in range(*run.span()) if "0" <= text[i] <= "9"]
        digits = "".join(text[i] for i in places)
        free = len(digits)
        for end in range(free, LAST_DIGITS - 1, -1):
            if end > free or (end < len(digits) and places[end] == places[end - 1] + 1):
                continue
            starts = []
            for number in endings.get(digits[end - LAST_DIGITS:end], ()):
                start = end - LAST_DIGITS
                while start > 0 and end - start < len(number) and digits[start - 1] == number[start - end - 1]:
                    start -= 1
                if start == 0 or places[start - 1] + 1 < places[start]:
                    starts.append(start)
            if starts:
                first = places[min(starts)]
                yield first - (first > 0 and text[first - 1] == "(" and ")" in text[first:places[end - 1]]), places[end - 1] + 1
                free = min(starts)


def _nodes(text: str, base: list[Span]) -> list[tuple[int, int, int | None]]:
    """Start, end and label of the spans in ``base``, and of all tokens that repeat one of them in part."""
    nodes: list[tuple[int, int, int | None]] = [(a, b, KINDS.index(kind) + 1) for a, b, kind in base]
    wanted = set().union(*(_features(text[a:b]) for a, b, _ in nodes))
    numbers = {x for x in (_digits(text[a:b]) for a, b, kind in base if kind in ("card", "phone")) if len(x) >= LAST_DIGITS}
    found = list(_numbers_like(text, numbers)) if numbers else []
    for match in _TOKEN.finditer(text):
        token = match.group()
        if len(token) >= 6:
            a, b = match.start() + len(token) - len(token.lstrip(_EDGES)), match.end() - len(token) + len(token.rstrip(_EDGES))
            if b > a and len(_digits(token)) < LAST_DIGITS and not wanted.isdisjoint(_features(text[a:b])):
                found.append((a, b))
    covered, at = sorted((a, b) for a, b, _ in base), 0
    for a, b in sorted(found):
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if at == len(covered) or covered[at][0] >= b:
            nodes.append((a, b, None))
    return sorted(nodes, key=lambda x: (x[0], x[1]))


def _beliefs(text: str, nodes: list[tuple[int, int, int | None]], field: SkipChainField) -> np.ndarray:
    groups = defaultdict(list)
    for i, (a, b, _) in enumerate(nodes):
        for feature in _features(text[a:b]):
            groups[feature].append(i)
    # A group is linked as a chain from each member to the next, so links grow with tokens and not with pairs.
    similar = {(i, j) for group in groups.values() for i, j in zip(group, group[1:])}
    return field.beliefs([x[2] for x in nodes], [text[a:b].isalpha() for a, b, _ in nodes],
                         [(i, i + 1) for i in range(len(nodes) - 1)], sorted(similar))


def consistent_spans(text: str, base: list[Span], field: SkipChainField) -> list[Span]:
    """The spans of ``base`` and those that the field adds because they repeat a value found there."""
    nodes = _nodes(text, base) if base else []
    if len(nodes) == len(base):
        return base
    found = _beliefs(text, nodes, field).argmax(axis=1)
    added = [(a, b, KINDS[label - 1]) for (a, b, seen), label in zip(nodes, found.tolist(), strict=True)
             if seen is None and label]
    return sorted(set(base) | set(added), key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def made_up_examples(count: int = 60, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Invented texts with contact data, and the spans that the patterns miss.

    Numbers come again without their first digits and with other separators.  Mailbox names come again too: those
    with a dot or a digit mean the person, while names such as ``support`` are also ordinary words.
    """
    pick, examples = random.Random(seed), []
    for _ in range(count):
        text, missed = "", []
        for _ in range(pick.randint(1, 3)):
            digits = "".join(pick.choices("123456789", k=10))
            a, b, c = digits[:3], digits[3:6], digits[6:]
            name = pick.choice(["anna.berg", "r2d2fan", "support", "orders", "mail_room7", "contact"])
            text += f"Call +1 {a} {b} {c} or write to {name}@example.org. We met {pick.randint(2, 90)} people. "
            for again, kind in ((pick.choice([f"{a} {b} {c}", f"{a}-{b}-{c}", f"{b} {c}"]), "phone"), (name, "email")):
                text += "Then ask for "
                if kind == "phone" or not name.isalpha():
                    missed.append((len(text), len(text) + len(again), kind))
                text += f"{again} today. "
        examples.append((text, missed))
    return examples


@cache
def fit_field() -> SkipChainField:
    """The field whose weights make the labels of the invented texts likeliest, found weight by weight."""
    examples = []
    for text, missed in made_up_examples():
        nodes, truth = _nodes(text, pattern_spans(text)), {(a, b): KINDS.index(kind) + 1 for a, b, kind in missed}
        examples.append((text, nodes, [seen or truth.get((a, b), 0) for a, b, seen in nodes]))

    def loss(weights: list[float]) -> float:
        field, total = SkipChainField(*weights), 0.01 * sum(x * x for x in weights)
        for text, nodes, labels in examples:
            belief = _beliefs(text, nodes, field)
            belief -= belief.max(axis=1, keepdims=True)
            total -= (belief[np.arange(len(nodes)), labels] - np.log(np.exp(belief).sum(axis=1))).sum() / len(nodes)
        return total

    weights = [4.0, 1.0, 1.0, 0.5, 2.0]
    least = loss(weights)
    for step in (2.0, 1.0, 0.5):
        for i in range(len(weights)):
            for change in (step, -step):
                tried = [*weights[:i], max(0.0, weights[i] + change), *weights[i + 1:]]
                if (new := loss(tried)) < least:
                    weights, least = tried, new
    return SkipChainField(*weights)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _find(batches: Iterator[pa.RecordBatch], field: SkipChainField) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            base, every = [], []
            for text in part.column("text").to_pylist():
                spans = pattern_spans(text or "")
                base.append(_written(spans))
                every.append(_written(consistent_spans(text or "", spans, field)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(base, pa.string()), pa.array(every, pa.string())],
                                             names=[*part.schema.names, "base_spans", "spans"])


def find_private_data(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, ``base_spans`` (patterns alone) and ``spans`` (with the field's).

    Spans are written kind:start:end, joined by commas, in code points with the end exclusive.  Null
    and empty texts have none.  Existing columns of these names are replaced.
    """
    documents = documents.drop("base_spans", "spans")
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in documents.schema)
    field = fit_field()
    return documents.mapInArrow(lambda batches: _find(batches, field), f"{schema}, base_spans string, spans string")


def masked_text(text: str | None, spans: str) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, done = [], 0
    for item in spans.split(","):
        kind, a, b = item.split(":")
        if int(a) >= done:
            out += [text[done:int(a)], f"<{kind}>"]
        done = max(done, int(b))
    return "".join([*out, text[done:]])


def mask_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; an ``n_chars`` column is brought up to date."""
    names = documents.columns
    at, field = names.index("text"), fit_field()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _find(batches, field):
            texts = [masked_text(x, y) for x, y in zip(batch.column(at).to_pylist(), batch.columns[-1].to_pylist(), strict=True)]
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    masked = documents.mapInArrow(mask, documents.schema)
    if "n_chars" not in documents.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def document_private_data(spark: SparkSession, location: str) -> DataFrame:
    """Per document how many spans of each kind the patterns find, their digest, and all spans."""
    found = find_private_data(read_table(spark, location, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
