"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmart.llm.decontamination import common_in_order, find_benchmark_passages, fit_latent
from marketmart.llm.jaccard_join import near_duplicates
from marketmart.llm.packing import best_boundaries, pack
from marketmart.llm.preferences import format_preferences
from marketmart.llm.private_data import (consistent_spans, find_private_data, fit_field, made_up_examples, mask_private_data,
                                         pattern_spans)
from marketmart.llm.quality import fit_quality, score_quality
from marketmart.llm.repeated_passages import remove_repeated
from marketmart.llm.sharding import shard_rows
from marketmart.llm.token_counts import count_tokens
from marketmart.llm.vector_search import top_k

DOCUMENTS = "doc_id long, text string, shard string, score string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n)]


def made_up_texts() -> list[tuple[int, str | None]]:
    """Families of edited copies, exact copies, and null, empty, blank and very short texts."""
    rows, pick = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "one two")], random.Random(5)
    for family in range(6):
        base = words(family, 60)
        for _ in range(12):
            text = list(base)
            for _ in range(pick.randint(0, 4)):
                text[pick.randrange(60)] = words(pick.random(), 1)[0]
            rows.append((len(rows), " ".join(text)))
    return [*rows, (900, rows[10][1]), (901, rows[10][1])]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", "clash") for i, text in made_up_texts()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4).cache()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(documents, width, percent):
    sets = {}
    for i, text in made_up_texts():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(least)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if least == before:
            break
    result = near_duplicates(documents, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("length", [20, 100])
def test_repeated_strings_match_a_scan_in_order(documents, length):
    seen, expected = set(), {}
    for i, text in sorted(made_up_texts()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for start in range(len(raw) - length + 1):
            string = raw[start:start + length]
            if string in seen:
                gone[start:start + length] = True
            seen.add(string)
        expected[i] = (len(raw), int(gone.sum()), hashlib.sha256(bytes(np.frombuffer(raw, np.uint8)[~gone])).hexdigest())
    result = remove_repeated(documents, length=length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in result} == expected


def test_repeated_rows_keep_their_text(spark):
    text, other = " ".join(words(1, 60)), " ".join(words(2, 60))
    rows = [(1, text), (1, text), (2, text), (None, other), (None, other)]
    result = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.kept.decode()) for r in result) == [(0, other), (0, other), (1, text), (1, text), (2, "")]


def test_shards_are_balanced_and_move_little(documents):
    before = {r.doc_id: r for r in shard_rows(documents, "doc_id", 7).collect()}
    sizes = [sum(r.shard == s for r in before.values()) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == documents.count()
    for s in range(7):
        assert sorted(r.slot for r in before.values() if r.shard == s) == list(range(sizes[s]))
    after = {r.doc_id: r.shard for r in shard_rows(documents, "doc_id", 8).collect()}
    assert sum(before[i].shard != after[i] for i in before) < len(before) / 2


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    turns = [(1, side, turn, role, text) for side, answer in ((True, "Four."), (False, "Five <|end|>"))
             for turn, role, text in ((0, "user", "2 + 2?"), (1, "assistant", answer))]
    turns += [(2, True, 0, None, None), (2, False, 0, None, None), (3, True, 0, "user", "alone")]
    rows = {r.pair_id: r for r in format_preferences(
        spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    assert rows[1].prompt == "<|user|>\n2 + 2?\n<|end|>\n" and rows[1].usable
    (span,) = rows[1].chosen_spans
    assert rows[1].chosen[span.start:span.end] == "Four.\n<|end|>"
    assert rows[1].rejected == "<|assistant|>\nFive < |end|>\n<|end|>\n"
    assert not rows[2].usable and rows[2].prompt_turns == 1 and not rows[3].usable


def test_quality_learns_from_shapes(spark):
    good = [(i, " ".join(words(i, 50)) + ".", 1) for i in range(60)]
    bad = [(100 + i, " ".join(x.upper() + "!!" for x in words(i, 50)), 0) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (500, None, None), (501, "", None)], "doc_id long, text string, quality int")
    model = fit_quality(rows, rows.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = {r.doc_id: r.score for r in score_quality(rows, model).collect()}
    assert all((scored[i] >= 0.5) == bool(label) for i, _, label in [*good, *bad])
    assert 0 <= scored[500] == scored[501] <= 1


def test_quality_learns_from_words_of_the_same_shape(spark):
    pick = random.Random(4)
    good, bad = (["".join(pick.choices("abcdefgh", k=5)) for _ in range(40)] for _ in range(2))
    texts = [(i, " ".join(pick.choices(bad if i % 2 else good, k=60)), 1 - i % 2) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = fit_quality(rows, rows.where("doc_id < 100").select("doc_id", "quality"))
    held_out = score_quality(rows.where("doc_id >= 100"), model).collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in held_out)


def test_private_data_and_its_repeats(spark):
    # Made-up contact data.
    text = "Write to jane.roe@example.com or +1 (724) 555-7058, é 10.0.0.255. Later: 555-7058, not 5557059."
    rows = spark.createDataFrame([(1, text, 7), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in find_private_data(rows).collect()}
    kinds = [x.split(":") for x in found[1].spans.split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in kinds] == [
        ("email", "jane.roe@example.com"), ("phone", "+1 (724) 555-7058"), ("ip", "10.0.0.255"), ("phone", "555-7058")]
    assert found[2].spans == found[3].spans == ""
    masked = {r.doc_id: r for r in mask_private_data(rows).collect()}
    assert masked[1].text == "Write to <email> or <phone>, é <ip>. Later: <phone>, not 5557059."
    assert masked[1].n_chars == len(masked[1].text) and masked[2].text is None


# Made-up numbers and mailboxes; the last of each pair is what the field adds.
REPEATS = [
    ("Call +1 724 555 7058. Later 724 555 7058!", ["724 555 7058"]),
    ("Call +1 724 555 7058, then (724) 555-7058 or 2024 555 7058 99 or 724 555 70581", ["(724) 555-7058"]),
    ("card 4111 1111 1111 1111, again 1111 1111 1111, not 1111 2222 3333", ["1111 1111 1111"]),
    ("jo.lee7@example.com or support@example.com: jo.lee7 helps, support is an ordinary word", ["jo.lee7"]),
    ("no contact data here, 724 555 7058 stands alone", []),
]


@pytest.mark.parametrize(("text", "expected"), REPEATS)
def test_repeats_in_other_forms_are_found_in_full(text, expected):
    base = pattern_spans(text)
    added = set(consistent_spans(text, base, fit_field())) - set(base)
    assert [text[a:b] for a, b, _ in sorted(added)] == expected


def test_fitted_field_labels_new_texts():
    right = total = 0
    for text, missed in made_up_examples(100, seed=77):
        base = pattern_spans(text)
        right += set(consistent_spans(text, base, fit_field())) == {*base, *missed}
        total += 1
    assert right > 0.85 * total


def test_pattern_spans_match_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def accepted(kind: str, found: str) -> bool:
        digits = [int(x) for x in found if x in "0123456789"]
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    pick = random.Random(6)
    parts = ["a.b", "@", "x-1.org", ".", " ", "+", "7", "255", "300", "4111 1111 1111 1111", "10.0.0.1", "(", ")", "-", "é", "00", "5555"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        expected = [(m.start(), m.end(), kind) for kind, p in plain.items() for m in re.finditer(p, text) if accepted(kind, m.group())]
        assert pattern_spans(text) == sorted(expected, key=lambda x: (x[0], list(plain).index(x[2])))


def test_top_k_matches_all_products(spark):
    pick = np.random.RandomState(2)
    rows = [(i, [float(x) for x in pick.randn(8)]) for i in range(300)] + [(300, None), (301, [float("nan")] * 8)]
    rows += [(302 + i, rows[0][1]) for i in range(9)]
    found = top_k(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", F.col("id") % 10 == 0, 4, query_block=8)
    usable = {i: np.floor(256 * np.array(v)) for i, v in rows if v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:4]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert set(map(tuple, found.collect())) == expected


def test_benchmark_passages_are_found_when_reworded(spark):
    item, other = words(1, 40), words(2, 40)
    reworded = [w if i % 8 else "changed" for i, w in enumerate(item)]
    texts = [(i, " ".join(words(100 + i, 200))) for i in range(40)]
    texts += [(90, " ".join(words(7, 50) + item + words(8, 70))), (91, " ".join(words(9, 33) + reworded)), (92, None), (93, "")]
    found = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(90, 1), (91, 1)}
    assert common_in_order([1, 2, 3, 4], [2, 9, 4, 3, 4]) == 3


@pytest.mark.parametrize("length", [8, 12, 16, 24, 60])
def test_benchmark_passages_of_any_length_are_found_in_long_documents(spark, length):
    items = {i: words(1000 + i, length) for i in range(60)}
    texts = []
    for i, item in items.items():
        copy = [w if i % 2 or j % 5 != 1 else "changed" for j, w in enumerate(item)]
        texts.append((i, " ".join(words(2000 + i, 150 + i) + copy + words(3000 + i, 200))))
    found = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in items}


@pytest.mark.parametrize("length", [1, 2, 3, 5, 7])
def test_short_benchmark_items_are_found_word_by_word(spark, length):
    items = {i: words(1000 + i, length) for i in range(60)}
    items |= {60: items[0]}
    texts = {i: " ".join(words(2000 + i, 150) + [w.title() for w in items[i]] + words(3000 + i, 20)) for i in range(0, 60, 3)}
    texts |= {100: " ".join(items[1][:-1]), 101: items[2][0] if length > 1 else "", 102: None, 103: " ".join(items[5])}
    found = find_benchmark_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in items.items()], "item_id long, text string"))
    held = {i: f" {' '.join((text or '').lower().split())} " for i, text in texts.items()}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {
        (i, j) for i, text in held.items() for j, item in items.items() if f" {' '.join(item)} " in text}


def test_few_passages_span_few_latent_dimensions(spark):
    texts = spark.createDataFrame([(i, " ".join(words(i, 200))) for i in range(3)], "doc_id long, text string")
    assert np.any(fit_latent(texts), axis=0).sum() == 3


def test_token_counts_come_from_the_cache_the_second_time(documents, tmp_path):
    import os

    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {i: len(pieces.encode(text or "")) for i, text in made_up_texts()}
    for _ in range(2):
        result = count_tokens(documents, "doc_id", "text", path, str(tmp_path / "cache")).collect()
        assert {r.doc_id: r.n_tokens for r in result} == expected
    cached = documents.sparkSession.read.parquet(str(tmp_path / "cache"))
    assert cached.count() == len({text or "" for _, text in made_up_texts()})


def test_buckets_have_the_least_padding_and_batches_fit(spark):
    assert best_boundaries(np.array([1.0, 2.0, 9.0, 10.0]), np.array([5, 5, 1, 5]), 2) == [2, 10]
    rows = spark.createDataFrame([(i, i % 37 if i % 50 else None) for i in range(400)] + [(999, 5000)], "id long, n int")
    packed = pack(rows, "id", "n", buckets=4, token_budget=100).collect()
    assert len(packed) == 401
    batches = {}
    for r in packed:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for batch in batches.values():
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 100 or batch[0].padded_length == 0
        assert sorted(r.row_in_batch for r in batch) == list(range(len(batch)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), remove_repeated(none), shard_rows(none, "doc_id", 3), find_private_data(none),
                   score_quality(none, fit_quality(none, labels)), find_benchmark_passages(none, items),
                   pack(none.select("doc_id", F.length("text").alias("n")), "doc_id", "n")):
        assert result.count() == 0
