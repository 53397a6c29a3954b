"""Operators that compare or combine documents, each against a plain computation."""
import random
import uuid
from collections import Counter, defaultdict

import pytest

from strata.llm import exact_dedup, mixing, near_dedup, repeats

SCHEMA = "doc_id long, text string, source string, id string, bucket string"


@pytest.fixture(scope="module")
def texts():
    """Random texts, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, made = " ".join(words(90)), []
    for _ in range(25):
        base = words(rng.randrange(40, 200))
        made += [" ".join(base), " ".join(base)]
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        made += [" ".join(near), " ".join(words(30)) + "\n" + passage + "\n" + " ".join(words(30))]
    return [*made, None, "", "  ", "two words", "two  words", "é" * 900, "ab" * 700]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "x", "y") for i, t in enumerate(texts)], SCHEMA)


def components(count, linked):
    group = list(range(count))
    for a in range(count):
        for b in range(a):
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    expected = components(len(texts), lambda a, b: sets[a] and sets[b] and
                          100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = {r.doc_id: r for r in near_dedup.group_near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_pairs_at_the_threshold_share_a_band(percent):
    bands, rows = near_dedup.banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 2e-6


def test_repeated_passages(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + repeats.SPAN] for d in data for i in range(len(d) - repeats.SPAN + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for number, d in enumerate(data):
        gone = {j for i in range(len(d) - repeats.SPAN + 1) if seen[d[i:i + repeats.SPAN]] > 1
                for j in range(i, i + repeats.SPAN)}
        assert bytes(found[number].kept) == bytes(b for i, b in enumerate(d) if i not in gone)


def test_many_stretches_of_one_key_give_the_same(docs, monkeypatch):
    usual = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MAX_STRETCHES", 1)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == usual


@pytest.mark.parametrize("held", [0, repeats.SORT_BYTES])
def test_suffix_order(monkeypatch, held):
    monkeypatch.setattr(repeats, "SORT_BYTES", held)
    rng = random.Random(2)
    for alphabet in (b"a", b"ab", bytes(range(256))):
        data = bytes(rng.choice(alphabet) for _ in range(1500)) * 2
        order = repeats.suffix_order(data).tolist()
        passages = [data[i:i + repeats.SPAN] for i in order]
        assert sorted(order) == list(range(len(data))) and passages == sorted(passages)


def test_exact_copies_across_batches(spark, docs, texts):
    index = f"digests_{uuid.uuid4().hex[:8]}"
    exact_dedup.create_index(spark, index, buckets=4)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join((t or "").split())].append((-len(t or ""), i))
    first = {r.doc_id: r for r in exact_dedup.add_to_index(docs, index).collect()}
    for group in groups.values():
        assert {(first[i].keep_id, first[i].group_size) for _, i in group} == {(min(group)[1], len(group))}
    assert spark.table(index).count() == len(groups)
    later = spark.createDataFrame([(900, texts[0]), (901, "never seen before")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in exact_dedup.add_to_index(later, index).collect()} == {900: False, 901: True}
    assert spark.table(index).count() == len(groups) + 1
    spark.sql(f"DROP TABLE {index}")


def test_mix_meets_targets(docs, texts):
    mix = mixing.mix_sources(docs, block_words=8)
    rows = {r.id: r for r in mix.documents.collect()}
    taken = Counter({r.id: r.taken for r in mix.taken().collect()})
    assert {i: rows[i].size for i in rows} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(taken[i] <= 3 * rows[i].size for i in rows)
    for key in {r.source_key for r in rows.values()}:
        own = [i for i in rows if rows[i].source_key == key]
        assert sum(taken[i] for i in own) == pytest.approx(rows[own[0]].target, rel=0.05)
    mixed = mixing.mixed_texts(docs, mix)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_every_slot_of_a_shard_is_drawn(spark):
    docs = spark.createDataFrame([(i, "w " * 64, "ab"[i % 2]) for i in range(2000)],
                                 "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, weights=(3.0, 1.0), shard_slots=100)
    slots = mix.slots.collect()
    assert sorted((r.shard, r.slot) for r in slots) == [(i, j) for i in range(20) for j in range(100)]
    assert Counter(r.source_key for r in slots).most_common(1)[0][1] == 1500
    shares = [sum(r.source_key == slots[0].source_key for r in slots if r.shard == i) for i in range(20)]
    assert len(set(shares)) > 5  # counts vary by chance from shard to shard
    # No block comes up again before all others of its source have.
    for key in (0, 1):
        blocks = [r.block for r in sorted(slots) if r.source_key == key]
        for i in range(0, len(blocks), 1000):
            assert len(set(blocks[i:i + 1000])) == len(blocks[i:i + 1000])
    assert slots == mixing.mix_sources(docs, weights=(3.0, 1.0), shard_slots=100).slots.collect()


def test_mixed_pieces_keep_white_space(spark):
    text = "  def f(x):\n\n\treturn x \r\n"
    pieces = spark.createDataFrame([(1, 0, 0, 0, 2), (1, 0, 1, 2, 2)],
                                   "id long, source_key int, block long, from_word long, n_words long")
    slots = spark.createDataFrame([(0, 0, 0, 1), (0, 1, 0, 0), (0, 2, 0, 1)],
                                  "shard long, slot int, source_key int, block long")
    # Further columns may have any name.
    docs = spark.createDataFrame([(1, text, "a", "b", "c")], "doc_id long, text string, _id string, id string, row string")
    mixed = mixing.mixed_texts(docs, mixing.Mix(docs, pieces, slots)).collect()
    assert [r.text for r in mixed] == ["return x \r\n", "  def f(x):\n\n\t", "return x \r\n"]
    assert mixed[0][2:] == ("a", "b", "c")


def test_targets_stop_at_three_passes():
    targets = mixing.share_targets({"a": 10, "b": 1000, None: 0}, (5, 2, 1))
    assert targets == {"a": 30.0, "b": 980.0, None: 0.0}
