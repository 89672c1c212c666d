"""Operators on documents, against brute force. All texts are made up for the tests."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from paystream.llm import contamination, language, mixing, near_duplicates, sharding
from paystream.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, _1 string"


def made_up_words(seed, n, letters="abcdefgh"):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n)]


def edited(words, share, seed):
    pick = random.Random(seed)
    return [pick.choice("xyz") * 4 if pick.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies at several distances, short, empty, null and very long texts."""
    rows = []
    for family in range(6):
        base = made_up_words(family, 150)
        rows += [" ".join(base), "  ".join(base).upper()]
        rows += [" ".join(edited(base, share, i)) for i, share in enumerate((0.005, 0.01, 0.02, 0.02, 0.05, 0.2))]
    rows += [None, "", "", "  \n", "two words", "Two  Words", "one", " ".join(made_up_words(99, 30_000))]
    return [(i, t, None, None, "extra") for i, t in enumerate(rows)] + [(3, rows[3], None, None, "again")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(table, texts):
    sets = {row[0]: shingles(row[1]) for row in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(table(texts, SCHEMA)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(table(texts, SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i, g in group.items() if g == i)


def test_pipeline_drops_near_copies_from_four_fifths_on(spark, table):
    import corpus_pipeline

    base = [f"{w}{i}" for i, w in enumerate(made_up_words(3, 200))]
    rows = [(n, " ".join("other" if i in range(10, 10 + 20 * n, 20) else w for i, w in enumerate(base)), None, None, None) for n in (0, 4, 9)]
    likeness = [len(shingles(rows[0][1]) & shingles(t)) / len(shingles(rows[0][1]) | shingles(t)) for _, t, *_ in rows]
    assert 0.8 <= likeness[1] < 0.85 and likeness[2] < 0.8
    kept = dict(corpus_pipeline.STAGES)["near duplicates"](spark, table(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 9]


def test_agreeing_coordinates_follow_the_threshold():
    assert [near_duplicates.least_matches((s, 100)) for s in (0, 80, 85, 100)] == [1, 14, 17, 32]


def test_large_family_is_cut_into_blocks(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = made_up_words(1, 100)
    rows = [(i, " ".join([*base, f"end{i}"]), None, None, None) for i in range(12)]
    assert {r.component_id for r in near_duplicates.near_duplicates(table(rows, SCHEMA)).collect()} == {0}


def test_components_of_a_chain_a_star_and_a_loop(table):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (200, 200)]
    found = {r["id"]: r["component"] for r in components(table(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in (200, 201, 202)}}


def test_contamination_equals_brute_force(table, texts):
    items = [(1, " ".join(made_up_words(0, 40)[5:30])), (2, " ".join(made_up_words(1, 40)[:10]).upper()), (3, "two, words!"), (4, None), (5, ""), (2, "one")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").lower())
    windows = collections.defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(item))
    expected = {}
    for row in texts:
        own, hit, named = words(row[1]), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit, named = hit | set(range(i, i + len(window))), named | ids
        expected[row[0]] = (len(own), len(hit), sorted(named))
    docs, bench = table(texts, SCHEMA), table(items, "item_id bigint, text string")
    for most in (contamination.MAX_SENT_SHINGLES, 0):  # with and without item shingles sent to the tasks
        contamination.MAX_SENT_SHINGLES, before = most, contamination.MAX_SENT_SHINGLES
        found = contamination.find_contamination(docs.where("length(text) < 5000 or text is null"), bench).collect()
        contamination.MAX_SENT_SHINGLES = before
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {i: expected[i] for i in {r.doc_id for r in found}}
    clean = {r.doc_id for r in contamination.drop_contaminated(docs, bench).collect()}
    assert clean == {i for i, (_, hits, _) in expected.items() if not hits}


def test_language_of_held_out_texts(table):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "klmnopqr"}
    known = {lang: made_up_words(1, 60, letters) for lang, letters in alphabets.items()}
    said = lambda lang, seed: " ".join(random.Random(seed).choices(known[lang], k=50))
    rows = [(i, said(lang, i), lang, None, None) for i, lang in enumerate(list(alphabets) * 30)]
    learned = language.learn_dictionaries(table(rows + [(999, None, "aa", None, None), (998, "abc", None, None, None)], SCHEMA))
    assert sorted(learned) == sorted(alphabets)
    new = [(i, said(lang, 1000 + i), lang, None, None) for i, lang in enumerate(list(alphabets) * 10)]
    found = language.identify_language(table(new, SCHEMA), learned).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 29 and all(0 <= r.score <= 1 for r in found)
    odd = language.identify_language(table([(1, None, None, None, None), (2, "", None, None, None), (3, "12 34!", None, None, None)], SCHEMA), learned).collect()
    assert {(r.lang_pred, r.score, r.lang_rejected) for r in odd} == {("und", 0.0, True)}


def test_hypergeometric_matches_its_law():
    import numpy as np

    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.35
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 0, 5, 3) == 0


def test_shards_have_exact_sizes_and_every_row(spark, table, texts):
    docs = table(texts, SCHEMA).unionAll(table(texts[:1] * 5, SCHEMA))
    found = sharding.shuffle_into_shards(docs, 7, seed=3)
    shards = collections.defaultdict(list)
    for r in found.collect():
        shards[r.shard].append(r.slot)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1 and sum(map(len, shards.values())) == len(texts) + 5
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    order = lambda f: sorted((r.shard, r.slot, r.doc_id) for r in f.collect())
    assert order(found) == order(sharding.shuffle_into_shards(docs.repartition(5), 7, seed=3))
    assert sharding.shuffle_into_shards(docs.where("false"), 7).collect() == []


def filled(sizes, weights=(5, 2, 1)):
    """Targets by pouring out the budget again and again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        unit = left / sum(weight[s] for s in free)
        for s in list(free):
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= 2 * sizes[s]}
        target.update({s: 2.0 * sizes[s] for s in full})
        free -= full
    return target


def test_mix_meets_its_targets(table):
    pick = random.Random(5)
    sources = ["hot"] * 300 + ["b", "c", None, "é", "z"] * 60
    rows = [(i, " ".join(["w"] * pick.randint(0, 30)), None, s, None) for i, s in enumerate(sources)]
    sizes = collections.Counter()
    for row in rows:
        sizes[row[3]] += len(row[1].split())
    ready = mixing.queued(table(rows, SCHEMA))
    found = mixing.cut_queues(ready, mixing.queue_cuts(ready)).collect()
    targets = filled(sizes)
    taken = collections.Counter()
    for r in found:
        assert r.copies in (0, 1, 2) and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    mixed = mixing.mix(table(rows, SCHEMA))
    assert mixed.columns == table(rows, SCHEMA).columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix(table(rows, SCHEMA).where("false")).count() == 0


def test_pipeline_keeps_columns_and_handles_odd_rows(spark, table, texts):
    import corpus_pipeline

    words = " ".join(made_up_words(7, 400))
    docs = table([*texts, (None, words, "aa", "s", None), (500, words[:900], "bb", "s", None)], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(made_up_words(0, 40)))], "item_id bigint, text string")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language", "near duplicates", "mixing"):
        assert stages[name](spark, docs, "").columns == docs.columns
        assert stages[name](spark, docs.where("false"), "").count() == 0
    assert contamination.drop_contaminated(docs, items).where(F.col("doc_id") == 0).count() == 0


def test_copies_of_a_row_are_shuffled_apart(table):
    rows = [(i, f"text {i}", None, None, None) for i in range(2000) for _ in range(2)]
    found = sharding.shuffle_into_shards(table(rows, SCHEMA), 40, rows_per_block=500).collect()
    places = collections.defaultdict(list)
    for r in found:
        places[r.doc_id].append((r.shard, r.slot))
    assert len(found) == 4000 and all(len(set(p)) == 2 for p in places.values())
    together = sum(a[0] == b[0] for a, b in places.values())
    assert 25 <= together <= 80  # one in 40 expected
    assert sum(a[0] == b[0] and abs(a[1] - b[1]) == 1 for a, b in places.values()) <= 5


def test_mix_keeps_columns_named_like_its_own(table):
    names = ["size", "copies", "target", "source_size", "source_key", "queue_key", "lasts", "budget", "slice", "_row"]
    rows = [(i, "a b c " * (i % 5 + 1), "ab"[i % 2], *[f"{n}{i}" for n in names]) for i in range(60)]
    mixed = mixing.mix(table(rows, "doc_id bigint, text string, source string, " + ", ".join(f"{n} string" for n in names)))
    assert mixed.columns == ["doc_id", "text", "source", *names]
    assert {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 0


def test_language_stage_keeps_columns_named_like_its_own(spark, table):
    import corpus_pipeline

    # Made-up words of two made-up languages.
    rows = [(i, " ".join(made_up_words(i, 60, "abcdef" if i % 2 else "uvwxyz")), "ab"[i % 2], f"s{i}", f"p{i}", f"r{i}") for i in range(60)]
    docs = table(rows, "doc_id bigint, text string, lang string, score string, lang_pred string, lang_rejected string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows) and kept.count() > 50
