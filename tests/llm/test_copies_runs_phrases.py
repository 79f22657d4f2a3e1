"""Exact copies, periodic runs and collocations against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketmart.llm.collocations import find_collocations
from marketmart.llm.exact_copies import find_copies, golomb_decode, golomb_encode
from marketmart.llm.periodic_runs import find_periodic_runs, periodic_runs, summarize_runs

# Extra columns named like those the operators make.
EXTRA = "place string, words string, key string, count string, n string, runs string"


def with_extra(spark, rows, columns):
    clash = ("x",) * EXTRA.count(" string")
    return spark.createDataFrame([(*row, *clash) for row in rows], f"{columns}, {EXTRA}")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- Exact copies ----------------------------------------------------------------------------

def texts_with_copies() -> list[tuple[int | None, str | None]]:
    pick = random.Random(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "long " * 200_000, *(f"text {i}" for i in range(40))]
    return [*enumerate(pick.choices(texts, k=300)), (None, "a"), (None, "a"), (7, "twice"), (7, "twice"), (None, "only")]


@pytest.mark.parametrize("from_files", [True, False])
@pytest.mark.parametrize("broadcast_rows", [1 << 27, 50])
def test_copies_match_grouping_by_text(spark, tmp_path, from_files, broadcast_rows):
    rows = texts_with_copies()
    table = with_extra(spark, rows, "id long, body string").repartition(6)
    if from_files:
        table.write.parquet(str(tmp_path / "texts"))
        table = spark.read.parquet(str(tmp_path / "texts"))
    found = find_copies(table, "id", "body", broadcast_rows).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    best = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    assert Counter((r.id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (i, best[text or ""], len(groups[text or ""]), sha(text or "")) for i, text in rows)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(map(sha, groups))
    assert all(r.id == r.keep_id for r in found if r.kept)


def test_no_texts_have_no_copies(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [0, 1, 2, 3], [7, 8, 1 << 40], list(range(0, 10**6, 997))])
def test_golomb_codes_round_trip(values):
    shift, codes = golomb_encode(np.array(values, dtype=np.int64))
    assert golomb_decode(len(values), shift, codes).tolist() == values


# --- Periodic runs -------------------------------------------------------------------------------

def runs_by_all_lags(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    periods: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(least, 2 * lag):
                periods.setdefault((start, end + lag), lag)
            start = max(end, start + 1)
    return sorted((a, b - a, lag) for (a, b), lag in periods.items())


def repetitive_words(pick: random.Random) -> list[bytes]:
    """Words that often repeat a stretch of those before them."""
    words, vocabulary, length = [], pick.choice([1, 2, 3, 5, 20, 60]), pick.randint(0, 150)
    while len(words) < length:
        if words and pick.random() < 0.3:
            period = pick.randint(1, min(len(words), 40))
            for _ in range(pick.randint(1, 4 * period)):
                words.append(words[-period])
        else:
            words += [b"%d" % pick.randrange(vocabulary) for _ in range(pick.randint(1, 15))]
    return words


def test_runs_match_a_scan_of_all_lags():
    pick = random.Random(1)
    for _ in range(400):
        texts = [repetitive_words(pick) for _ in range(pick.randint(1, 4))]
        found = periodic_runs(texts)
        assert [list(map(tuple, x.tolist())) for x in found] == [runs_by_all_lags(w) for w in texts]


def test_runs_of_odd_and_long_texts(spark):
    menu = "Home Shop Cart\tHelp\n"
    rows = [(1, "See " + menu * 4 + "end"), (2, None), (3, ""), (None, "no run here"), (5, "la " * 300_000), (5, "x y " * 6)]
    table = with_extra(spark, rows, "doc_id long, text string").drop("runs")
    found = find_periodic_runs(table)
    assert {r.collapsed for r in found.collect()} == {"See Home Shop Cart Help end", "", "no run here", "la", "x y"}
    summary = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli): r for r in summarize_runs(found).collect()}
    assert set(summary) == {(1, 1, 1, 16, 4, 4000), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                            (None, 0, None, None, None, None), (5, 1, 0, 300_000, 1, 300_000_000), (5, 1, 0, 12, 2, 6000)}
    first = summary[1, 1, 1, 16, 4, 4000]
    assert first.runs_sha256 == sha("1,16,4\n") and first.collapsed_sha256 == sha("See Home Shop Cart Help end")
    assert find_periodic_runs(table.limit(0)).count() == 0


# --- Collocations ----------------------------------------------------------------------------------

def collocations_by_counting(rows, least, best, longer_percent):
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\n\x0b\x0c\r]", (text or "").encode().lower()):
            words, count = re.findall(rb"[^ \t]+", piece), counts[lang or "und"]
            count[()] += len(words)
            for size in range(1, 6):
                count.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if 2 <= len(p) <= 5 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= longer_percent * count[p[i:j]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                score, cut = min((1000 * a * count[()] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, b" ".join(phrase), count[phrase[:cut]], count[phrase[cut:]]))
        result |= {(lang, rank + 1, phrase.decode(), -a, left, right, count[()], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best])}
    return result


@pytest.mark.parametrize(("least", "best", "longer_percent"), [(20, 2000, 100), (8, 30, 60)])
def test_collocations_match_counting_all_phrases(spark, least, best, longer_percent):
    pick = random.Random(8)
    phrases = ["New  York", "in spite of", "é à la carte du jour", "the", "a", "of", "one, two", "ONE.two", "x\ty"]
    rows = [(pick.choice(["en", "fr", None]), " ".join(pick.choices(phrases, [1, 1, 1, 9, 9, 9, 1, 1, 1], k=60))) for _ in range(120)]
    # Phrases that only one text has are in no sample, or in too few, and need further passes.
    rows += [("en", "seldom but very often here; " * 40), ("en", None), ("fr", ""), (None, "word " * 90), ("de", " . ")]
    table = with_extra(spark, rows, "lang string, text string").repartition(5)
    found = find_collocations(table, least=least, best=best, longer_percent=longer_percent)
    assert set(map(tuple, found.collect())) == collocations_by_counting(rows, least, best, longer_percent)


def test_no_texts_have_no_collocations(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
