"""Text operators against plain Python on small rows made up for these tests.

The rows include nulls, empty and long texts, white space of all kinds,
repeated rows and columns whose names the operators use themselves.
"""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (
    exact_dedup, fingerprints, katz, lexical_search, line_dedup, mixing, ngram_join, packing, periodic_runs, substring_dedup,
    toxicity, url_filter, warc)
from ledgerloom.llm.words import span_hashes, word_bounds

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, row string"


def made_up_texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = sentence(30)
    texts = [None, "", " \t\n", "one", "one", "ONE two three", "a " * 60, "x" * 5_000]
    for k in range(40):
        texts.append(f"{sentence(rng.randint(5, 90))}\n{shared if k % 3 == 0 else sentence(30)}\n{sentence(8)}")
    texts += [texts[20], texts[20].replace(" ", "  ", 4), texts[21] + " more", " ".join(texts[22].split()[:-2]), sentence(3_000)]
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None, None if k % 7 == 0 else f"s{k % 3}", None, 1, "r") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """A repeated row, a null id and only null values."""
    return spark.createDataFrame([(1, "a b c", "l", "s", 1, 1, "r")] * 2 + [(None, "a b c", None, None, None, None, None),
                                                                         (None,) * 7], SCHEMA)


def words(text):
    return (text or "").encode().split()


def lower(value):
    return value.translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def test_exact_duplicates(docs, empty, odd):
    clean = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in TEXTS]
    expected = {(k, clean.index(text), clean.count(text), clean.index(text) == k, hashlib.sha256(text.encode()).hexdigest())
                for k, text in enumerate(clean)}
    assert {tuple(row) for row in exact_dedup.exact_duplicates(docs).collect()} == expected
    # A filter that is far too small sends more rows through the exact grouping and changes nothing.
    assert {tuple(row) for row in exact_dedup.exact_duplicates(docs, filter_bits=8).collect()} == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(odd).collect()) == [
        (0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_archives_round_trip(spark, docs, empty, odd, scratch_dir):
    warc.write_archives(docs, f"{scratch_dir}/all", "doc_id", "lang", "text", segment_bytes=300)
    rows = {row.row_id: row for row in warc.read_archives(spark, f"{scratch_dir}/all").collect()}
    assert len(rows) == len(TEXTS) and all(row.intact for row in rows.values())
    payloads = [(text or "").encode() for text in TEXTS]
    for k, payload in enumerate(payloads):
        first = payloads.index(payload)
        assert rows[k].payload_digest == warc.base32_sha1(payload)
        assert (rows[k].record_type, rows[k].refers_to) == (("response", None) if first == k else ("revisit", first))
        assert rows[k].payload == (payload if first == k else None)
    for name, frame, count in (("none", empty, 0), ("odd", odd, 4)):
        warc.write_archives(frame, f"{scratch_dir}/{name}", "doc_id", "lang", "text")
        assert warc.read_archives(spark, f"{scratch_dir}/{name}").count() == count


def test_missing_segment_is_reported(spark, scratch_dir):
    records = list(warc.row_records(1, "http://a.example/", b"z" * 1_000, None, False, 300))
    with open(f"{scratch_dir}/part-0.warc", "wb") as file:  # made-up damage: the second segment is gone
        file.write(b"".join(record + b"\r\n\r\n" for k, record in enumerate(records) if k != 1))
    assert [row.intact for row in warc.read_archives(spark, scratch_dir).collect()] == [False]


def test_tokenizer_forgets_words_before_they_fill_the_worker():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())

    def encode(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return words.encode(data, *word_bounds(data, np.array([0, len(data)]))[:2])[0].tolist()

    first = encode("one two")
    encode(" ".join(f"{i // 1000}-{i % 1000}" for i in range(600_000)))
    assert encode("one two") == first
    assert len(words.words) == 2


def test_packing_keeps_every_token(docs, empty, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in packing.pack(docs, path, capacity=256).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for k, text in enumerate(TEXTS):
        own = sorted(pieces[k], key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [row.start for row in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
    for rows in sequences.values():
        rows.sort(key=lambda row: row.offset)
        total = sum(row.length for row in rows)
        assert [row.offset for row in rows] == [sum(r.length for r in rows[:i]) for i in range(len(rows))]
        assert total == rows[0].sequence_length <= 256 and total & (total - 1) == 0
    assert packing.pack(empty, path).count() == 0
    assert packing.pack(odd, path).agg(F.countDistinct("doc_id", "doc_tokens")).first()[0] == 1


def test_sum_of_squares_prefers_the_rarer_level():
    open_ = packing.OpenSequences(10, 0)
    piece = lambda size: (0, 0, np.zeros(size, np.uint32), size)
    for size in (6, 6, 6):
        open_.place(piece(size))
    open_.place(piece(3))  # on a 6 it makes one 9 and two 6 (sum 5); alone, three 6 and one 3 (sum 10)
    assert open_.levels[6] == 2 and open_.levels[9] == 1


def test_repeated_passages(docs, empty, odd):
    seen, expected = set(), {}
    for k, text in enumerate(TEXTS):
        own = words(text)
        gone = [False] * len(own)
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        expected[k] = (b" ".join(w for w, g in zip(own, gone) if not g).decode(), len(own), sum(gone))
    rows = substring_dedup.without_repeats(docs).collect()
    assert {row.doc_id: (row.text, row.n_words, row.n_removed) for row in rows} == expected
    assert all(sum(f.length for f in row.factors) == row.n_removed for row in rows)
    assert substring_dedup.without_repeats(empty).count() == 0
    assert {row.n_removed for row in substring_dedup.without_repeats(odd).collect()} == {0}


def test_passages_that_agree_in_half_their_hash_are_no_repeats(spark):
    # Made-up texts of one window each, which differ in their first word only and so have one anchor.
    shared = " ".join(f"w{k}" for k in range(19))
    texts = [f"{k} {shared}".encode() for k in range(200_000)]
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, firsts = word_bounds(data, offsets)
    anchors, _, at, _, windows = substring_dedup.blocks(span_hashes(data, starts, ends), firsts)
    for half in (windows[at] >> np.uint64(32), windows[at] & np.uint64(2**32 - 1)):
        order = np.lexsort((half, anchors))
        same = np.flatnonzero((np.diff(half[order]) == 0) & (np.diff(anchors[order]) == 0))
        assert len(same)
        rows = [(k, texts[k].decode()) for k in map(int, order[[same[0], same[0] + 1]])]
        found = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert [row.n_removed for row in found] == [0, 0]


def dropped_lines(texts):
    strip = b" \t\n\v\f\r"
    holders = collections.defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").encode().split(b"\n"):
            holders[lower(line.strip(strip))].add(k)
    keep = lambda k, key: len(key.decode()) < 20 or len(holders[key]) < 3 or k == max(holders[key])
    return {k: "\n".join(line.decode() for line in (text or "").encode().split(b"\n") if keep(k, lower(line.strip(strip))))
            for k, text in texts.items()}


def test_line_index_is_reversible(docs, empty, odd):
    texts = dict(enumerate(TEXTS))
    result = lambda index, frame: {row.doc_id: row.text for row in index.without_repeats(frame).collect()}
    index = line_dedup.LineIndex.build(docs)
    assert result(index, docs) == dropped_lines(texts)
    later = docs.where("doc_id % 3 = 2")
    fewer = index.delete(later)
    assert result(fewer, docs.where("doc_id % 3 != 2")) == dropped_lines({k: t for k, t in texts.items() if k % 3 != 2})
    assert result(fewer.insert(later), docs) == dropped_lines(texts)
    assert line_dedup.LineIndex.build(empty).without_repeats(empty).count() == 0
    assert line_dedup.LineIndex.build(odd).without_repeats(odd).count() == 4


def test_cuckoo_filter_forgets_what_is_deleted():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3_000)
    held = line_dedup.CuckooFilter()
    assert held.insert(keys) and held.may_hold(keys).all()
    held.delete(keys[:1_000])
    assert held.may_hold(keys[1_000:]).all() and held.may_hold(keys[:1_000]).mean() < 0.01


def test_similar_groups(docs, empty, odd):
    sets = []
    for text in TEXTS:
        own = [lower(word) for word in words(text)]
        sets.append({tuple(own[i : i + 4]) for i in range(len(own) - 3)} or ({tuple(own)} if own else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = {(k, len(own), group[k]) for k, own in enumerate(sets)}
    assert len(set(group)) < len(group)
    assert {tuple(row) for row in ngram_join.similar_groups(docs).collect()} == expected
    assert ngram_join.similar_groups(empty).count() == 0
    assert sorted(row.component_id or 0 for row in ngram_join.similar_groups(odd).collect()) == [0, 0, 1, 1]


def test_count_tree_never_misses_a_similar_point():
    rng = np.random.default_rng(2)
    points = rng.poisson(3, (300, 64))
    points[150:] = points[:150] + (rng.random((150, 64)) < 0.05)
    tree = ngram_join.CountTree(points, 85)
    for k in range(0, 300, 17):
        shared = np.minimum(points, points[k]).sum(1)
        close = np.flatnonzero(shared * 185 >= 85 * (points.sum(1) + points[k].sum()))
        assert set(tree.near(k, np.ones(300, bool))) == set(close)


def test_mix_fills_sources_to_their_targets(spark, docs, empty, odd):
    rows = [(k, "w " * (k % 9 + 1), None, source, None, 1, "r") for k, source in enumerate(["a"] * 10 + ["b"] * 300 + ["c"] * 90)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    sizes = mixed.groupby("source")["size"].sum()
    targets = mixed.groupby("source")["target"].first()
    total = sizes.sum()
    open_total = total - 3 * sizes["a"]  # a and c are too small for their shares, b takes the rest
    assert targets["a"] == 3 * sizes["a"]
    assert targets["c"] == pytest.approx(min(3 * sizes["c"], open_total * 3 / 5))
    assert targets.sum() == pytest.approx(total)
    taken = (mixed["size"] * mixed["repeats"]).groupby(mixed["source"]).sum()
    assert (abs(taken - targets) <= 9).all() and mixed["repeats"].max() <= 3
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    assert mixing.mix(empty).count() == 0 and mixing.mix(odd).count() == 4


def test_fractional_repetition_depends_on_the_seed_not_on_size():
    choices, longest = set(), 0
    for seed in range(50):
        order = random.Random(seed).sample(range(100), 100)
        rows = pd.DataFrame({"doc_id": range(100), "source": "s", "size": range(1, 101), "source_size": 5_050,
                             "target": 1_515.0, "rate": 0.3, "order": order})
        taken = mixing._repeat(rows).query("repeats == 1")
        assert abs(taken["size"].sum() - 1_515) <= 1
        choices.add(tuple(sorted(taken["doc_id"])))
        longest += 99 in set(taken["doc_id"])
    assert len(choices) == 50 and 5 <= longest <= 25


def katz_by_hand(texts):
    """The model worked out with dictionaries: P(word | word before), and a word that stands for all unseen ones."""
    end, unseen = object(), object()
    tokens = lambda text: [*map(lower, words(text)), end]
    single = collections.Counter(w for text in texts for w in tokens(text))
    pairs = collections.Counter(pair for text in texts for pair in zip([end, *tokens(text)], tokens(text)))
    total = sum(single.values())

    def discounted(counts):
        n = collections.Counter(counts.values())
        large = 6 * n[6] / n[1]
        factor = {r: ((r + 1) * n[r + 1] / (r * n[r]) - large) / (1 - large) for r in range(1, 6) if n[r] and large < 1}
        return {k: c * (factor[c] if 0 < factor.get(c, 0) < 1 else 1) for k, c in counts.items()}

    share = {w: c / total for w, c in discounted(single).items()}
    left = max(1 - sum(share.values()), 1 / (total + 1))
    alone = {w: p * (1 - left) / sum(share.values()) for w, p in share.items()} | {unseen: left}
    followers = collections.defaultdict(dict)
    for (h, w), c in discounted(pairs).items():
        followers[h][w] = c / single[h]
    for h, after in followers.items():
        most = single[h] / (single[h] + 1)
        scale = min(1, most / sum(after.values()))
        followers[h] = {w: p * scale for w, p in after.items()}

    def chance(w, h):
        w, after = w if w in alone else unseen, followers.get(h, {})
        return after[w] if w in after else alone[w] * (1 - sum(after.values())) / (1 - sum(alone[v] for v in after))

    for h in single:
        assert sum(chance(w, h) for w in alone) == pytest.approx(1)
    return lambda text: sum(math.log10(chance(w, h)) for h, w in zip([end, *tokens(text)], tokens(text))), single


@pytest.mark.parametrize("held", [2**19, 12])
def test_katz_scores_equal_those_worked_out_by_hand(docs, held, monkeypatch):
    # With few words and pairs held by tasks, most are looked up in the tables.
    monkeypatch.setattr(katz, "HELD_WORDS", held)
    monkeypatch.setattr(katz, "HELD_PAIRS", held)
    model = katz.train(docs.where("doc_id % 4 != 1"))
    by_hand, single = katz_by_hand([text for k, text in enumerate(TEXTS) if k % 4 != 1])
    assert model.train_tokens == sum(single.values())
    scored = {row.doc_id: row for row in katz.score(docs, model, {"doc_id": F.col("doc_id")}).collect()}
    assert len(scored) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        counts = [single[lower(w)] for w in words(text)]
        assert scored[k].score == pytest.approx(by_hand(text), rel=1e-5)
        assert (scored[k].n_tokens, scored[k].n_known) == (len(counts) + 1, sum(c > 0 for c in counts) + 1)


def test_katz_moves_pairs_of_common_words_in_blocks(docs, monkeypatch):
    # With small ranges and few pairs held by tasks, most pairs are looked up in many blocks.
    whole = katz.train(docs.where("doc_id % 4 != 1"))
    expected = {row.doc_id: row for row in katz.score(docs, whole, {"doc_id": F.col("doc_id")}).collect()}
    monkeypatch.setattr(katz, "RANGE_TOKENS", 200)
    monkeypatch.setattr(katz, "HELD_PAIRS", 12)
    monkeypatch.setattr(katz, "HOME_BITS", 3)
    model = katz.train(docs.where("doc_id % 4 != 1"))
    assert 10 < model.blocks.count() <= 1 + model.train_tokens // 200 < model.pairs.count() / 10
    for row in katz.score(docs, model, {"doc_id": F.col("doc_id")}).collect():
        assert row.score == pytest.approx(expected[row.doc_id].score, rel=1e-5)


def test_katz_keeps_pairs_seen_once(docs):
    seen = collections.Counter(pair for text in TEXTS for own in [[None, *map(lower, words(text)), None]] for pair in zip(own, own[1:]))
    assert 1 in seen.values()
    model = katz.train(docs)
    assert model.pairs.count() == len(seen)
    assert model.pairs.where("times = 1").count() == list(seen.values()).count(1)


def test_katz_on_empty_and_odd_rows(docs, empty, odd):
    assert katz.score(docs, katz.train(empty), {"doc_id": F.col("doc_id")}).agg(F.max("n_known")).first()[0] == 0
    assert katz.score(odd, katz.train(odd), {"doc_id": F.col("doc_id")}).where("score <= 0").count() == 4
    assert katz.score(empty, katz.train(docs), {"doc_id": F.col("doc_id")}).count() == 0


def test_toxicity_generalises_to_misspellings(spark, docs, empty, odd):
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(200)]
    rows = []
    for k in range(400):  # "grumblefrotz" is a made-up insult
        text = rng.choices(plain, k=40) + ["grumblefrotz", "Grumblefrotz!"] * (k % 4 == 0)
        rng.shuffle(text)
        rows.append((k, " ".join(text), None, None, None, int(k % 4 == 0), None))
    labelled = spark.createDataFrame(rows, SCHEMA)
    weights = toxicity.train(labelled, labelled.select("doc_id", F.col("key").alias("toxic")))
    tests = [(1, "grumblefrottz " + " ".join(plain[:20])), (2, " ".join(plain[20:45])), (3, None), (4, "")]
    found = spark.createDataFrame(tests, "id int, text string").select("id", toxicity.toxicity(F.col("text"), weights)).collect()
    scores = dict(map(tuple, found))
    assert scores[1] > 0.5 > scores[2] and scores[3] == scores[4] < 0.5
    assert toxicity.train(labelled, empty.select("doc_id", F.col("key").alias("toxic"))).sum() == 0
    assert odd.select(toxicity.toxicity(F.col("text"), weights)).count() == 4


def test_fingerprints(docs, empty, odd):
    rows = {row.doc_id: row for row in fingerprints.edited_fingerprints(docs).collect()}
    for k, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[k - 1] or ""
        cut = len(text) // 3
        assert rows[k].edited_text == text[: len(text) - cut] + following[:cut]
        assert rows[k].next_hashes == rows[(k - 1) % len(TEXTS)].hashes and rows[k].hashes
    assert rows[3].hashes == rows[4].hashes
    book = docs.where(f"doc_id = {len(TEXTS) - 1}").select(
        fingerprints.sketch(F.col("text")).alias("whole"),
        fingerprints.sketch(F.substring("text", 1, 4_000)).alias("part")).select(
        fingerprints.containment(F.col("part"), F.col("whole")))
    (share,) = book.first()
    assert share > 0.9
    assert fingerprints.edited_fingerprints(empty).count() == 0 and fingerprints.edited_fingerprints(odd).count() == 4


def test_one_far_id_leaves_the_other_documents_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP_DOCUMENTS", 10)
    ids = [*range(200), 10**15]
    docs = spark.createDataFrame([(k, str(k)) for k in ids], "doc_id long, text string")
    sizes = docs.groupBy(fingerprints.id_group(docs)).count()
    assert sizes.agg(F.max("count")).first()[0] <= 20
    found = fingerprints.with_next(docs, ["text"])
    assert {row.doc_id: row.next_text for row in found.collect()} == {k: str(ids[i - 1]) for i, k in enumerate(ids)}


def test_columns_named_like_the_operators_own(spark):
    rows = [(k, f"the same long line of text\nline {k}", k % 2, "x", 7) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, `of` string, n_lines int")
    kept = line_dedup.LineIndex.build(docs).without_repeats(docs)
    assert kept.columns == ["doc_id", "text", "label", "of", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text, r.of, r.n_lines) for r in kept.collect())[0] == (0, "line 0", "x", 2)
    assert len(toxicity.train(docs, docs.select("doc_id", F.col("label").alias("toxic")))) > 0


def runs_by_hand(own):
    """All (start, length, period) of 6 words and 4 periods at least, by trying every period."""
    found = []
    for period in range(1, len(own) // 4 + 1):
        at = 0
        while at < len(own) - period:
            end = at
            while end < len(own) - period and own[end] == own[end + period]:
                end += 1
            stretch = own[at : end + period]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs(spark, empty, odd):
    rng = random.Random(11)
    texts = [*TEXTS[:20], "a " * 3 + "b", "a b " * 4, "x " + "a b c " * 5 + "a d", "a a b " * 6, "aab " * 5 + "\n" + "a a a a a a b " * 4]
    for _ in range(150):
        own = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 70))
        first, period = rng.randrange(len(own)), rng.randint(1, 12)
        texts.append(" ".join(own[:first] + [own[first + (i - first) % period] if first + (i - first) % period < len(own) else "z"
                                             for i in range(first, len(own))]))
    rows = periodic_runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts) and sum(len(row.runs) for row in rows) > 50
    for row in rows:
        own = words(texts[row.doc_id])
        runs = runs_by_hand(own)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(own)
        assert row.text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
    assert periodic_runs.collapse_runs(empty).count() == 0
    assert {row.text for row in periodic_runs.collapse_runs(odd).collect()} == {"a b c", ""}


def test_a_very_long_loop(spark):
    # A made-up text of 2.4 million bytes: 7 words over and over, with a change in the middle.
    own = [f"word{k % 7}" for k in range(400_000)]
    own[200_000] = "other"
    (row,) = periodic_runs.collapse_runs(spark.createDataFrame([(1, " ".join(own))], "doc_id long, text string")).collect()
    assert [tuple(run) for run in row.runs] == [(0, 200_000, 7), (200_001, 199_999, 7)]


def search_by_hand(texts, queries, top):
    terms = lambda text: [lower(w) for w in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())]
    counted = [collections.Counter(terms(text)) for text in texts]
    sizes = [sum(one.values()) for one in counted]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in one for one in counted) + 1)))
    for query, text in enumerate(queries):
        wanted = {w: weight(w) for w in set(terms(text))}
        scored = [(-sum(v * (10**9 * one[w] // (1000 * one[w] + 8 * (10 + 90 * size * n // total))) for w, v in wanted.items()), k)
                  for k, (one, size) in enumerate(zip(counted, sizes))]
        yield from ((query, rank, k, -score) for rank, (score, k) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1))


@pytest.mark.parametrize("tile", [4_096, 3])
def test_lexical_search(spark, docs, empty, tile, monkeypatch):
    # Narrow tiles split queries, documents and vocabulary, and small passes split the queries.
    for name in ("TILE_WORDS", "TILE_QUERIES", "TILE_DOCS"):
        monkeypatch.setattr(lexical_search, name, tile)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 1_000 * tile)
    queries = [TEXTS[9], "one", "ONE! two", None, "", "never-seen", " ".join(TEXTS[12].split()[:30]), TEXTS[-1], "one"]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = lexical_search.search(docs, asked, top=4)
    assert {tuple(row) for row in found.collect()} == set(search_by_hand(TEXTS, queries, 4))
    assert lexical_search.search(empty, asked).count() == 0 and lexical_search.search(docs, asked.limit(0)).count() == 0


def test_lexical_search_lists_repeated_rows_but_none_without_id(spark, odd):
    asked = spark.createDataFrame([(7, "b"), (7, "b"), (None, "c")], "item_id long, text string")
    rows = lexical_search.search(odd, asked).collect()
    assert sorted((row.item_id or 0, row["rank"], row.doc_id) for row in rows) == [
        (0, 1, 1), (0, 2, 1), (7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]


RULES = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "shop.org", "/ads"), url_filter.Rule("block", "com", "/")]


def test_url_rules(spark):
    urls = {"http://A.Shop.org/ads?x": ("a.shop.org", "/ads", "shop.org/ads", "block"), "x://shop.org/Ads": ("shop.org", "/Ads", "org/", "allow"),
            "http://myshop.org": ("myshop.org", "", None, None), "http://org/a#b": ("org", "/a", "org/", "allow"),
            "http://x.net?u=http://a.org/": ("x.net", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
            "http://É.COM:80/?": ("É.com:80", "/", None, None)}
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    rows = {row.page_id: row for row in url_filter.judge(pages, RULES).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[k].host, rows[k].path, rows[k]["rule"]) == (host, path, rule)
        assert rows[k].verdict == verdict if verdict else rows[k].verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_url_model_tells_unseen_urls_apart(spark):
    # Made-up hosts: accepted ones are built of one set of syllables, rejected ones of another.
    rng = random.Random(2)
    kinds = {True: ["lo", "mi", "ra", "ne", "su"], False: ["xq", "zk", "vv", "wj", "qz"]}
    url = lambda good: f"http://{''.join(rng.choices(kinds[good], k=4))}.net/{rng.randint(1, 999)}"
    model = url_filter.train(spark.createDataFrame([(url(k % 3 > 0), k % 3 > 0) for k in range(600)], "url string, accepted boolean"))
    new = spark.createDataFrame([(url(k % 2 > 0), k % 2 > 0) for k in range(200)], "url string, accepted boolean")
    right = new.where((url_filter.score(F.col("url"), model.weights) >= model.cut) == F.col("accepted")).count()
    assert right >= 195


def test_rare_url_sequences_count_too(spark, monkeypatch):
    urls = spark.createDataFrame([(f"http://{'ab' if k % 3 else 'cd'}{k}.net/{k * k}", k % 3 > 0) for k in range(60)] * 2,
                                 "url string, accepted boolean")
    scores = []
    for most in (10_000, 25):  # all weights in the constant, then nearly all in the table
        monkeypatch.setattr(url_filter, "MOST_WEIGHTS", most)
        model = url_filter.train(urls)
        scores.append([row.score for row in url_filter.scored(urls, model).orderBy("url").collect()])
        assert (model.rarer.count() > 0) == (most == 25)
    assert len(scores[0]) == 120 and scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_url_weights_add_up_to_the_models_likelihood_ratio(spark):
    urls = [("http://aab.org/a", True), ("http://aba.org/b", True), ("http://bbb.com/a", False)]
    counts = url_filter.counted_sequences(spark.createDataFrame(urls, "url string, accepted boolean"))
    weights = url_filter.as_json(url_filter.weighed_sequences(counts))
    seen = [collections.Counter(), collections.Counter()]
    for url, accepted in urls:
        data = url.encode() + b"\n"
        for size in range(6):
            seen[not accepted].update(data[i : i + size] for i in range(len(data) - size + (size > 0)))

    def chance(counts, context, byte):
        # Contexts that end a URL never occur; a context is as common as its sequence.
        if not context:
            return (counts[byte] + 2 / 256) / (counts[b""] + 2)
        return (counts[context + byte] + 2 * chance(counts, context[1:], byte)) / (counts[context] + 2)

    for url, _ in urls:  # all bytes were seen
        data = url.encode() + b"\n"
        ratio = sum(math.log(chance(seen[0], data[max(0, i - 4) : i], data[i : i + 1]) / chance(seen[1], data[max(0, i - 4) : i], data[i : i + 1]))
                    for i in range(len(data)))
        found = spark.createDataFrame([(url,)], "url string").select(url_filter.score(F.col("url"), weights)).first()[0]
        assert found == pytest.approx(ratio / len(data), abs=1e-3)
