"""Near-duplicate vectors, tokenizer alignment and ranked search, against brute force. All rows are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from paystream.llm import alignment, ranking, vectors

# ------------------------------------------------------------------ vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, cell int, copies string"


def planted(rng, n, cosine, dims=64):
    """``n`` pairs of unit vectors at the given cosine."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, n, dims)))
    across = b - (a * b).sum(1, keepdims=True) * a
    return a, cosine * a + math.sqrt(1 - cosine**2) * across / np.linalg.norm(across, axis=1, keepdims=True)


def brute_force_links(rows, least=0.9):
    """Links of each row and the smallest id of its group, comparing all rows."""
    sound = [i for i, r in enumerate(rows) if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    links, group = [0] * len(rows), list(range(len(rows)))
    for dims in {len(rows[i][1]) for i in sound}:
        own = [i for i in sound if len(rows[i][1]) == dims]
        units = np.array([np.float32(rows[i][1]) for i in own], np.float64)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        for i, j in np.argwhere(units @ units.T >= least):
            if i != j:
                links[own[i]] += 1
                old, new = group[own[i]], group[own[j]]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted(((rows[i][0], links[i], ids[group[i]], rows[i][0] == ids[group[i]]) for i in range(len(rows))), key=repr)


@pytest.fixture(scope="module")
def embeddings():
    rng = np.random.default_rng(5)
    near = [x for cosine in (0.89, 0.92, 0.97) for pair in planted(rng, 15, cosine) for x in pair]
    crowd = planted(rng, 1, 0.5)[0] + 0.01 * rng.standard_normal((40, 64))
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0], [-1.0, -2.0], [3.0], [1e30] * 64, [1e-30] * 64]
    lists = [x.tolist() for x in [*near, *crowd]] + odd + [near[0].tolist()] * 5
    rows = [(1000 - i, x, None, i, "x") for i, x in enumerate(lists)]
    return rows + [(None, near[4].tolist(), None, None, None), rows[3]]


def found_links(frame):
    return sorted((tuple(r) for r in vectors.near_duplicate_vectors(frame).collect()), key=repr)


def test_near_duplicate_vectors_equal_brute_force(table, embeddings):
    assert found_links(table(embeddings, VECTORS)) == brute_force_links(embeddings)
    assert found_links(table([], VECTORS)) == []


def test_crowded_cells_are_cut_into_chunks_without_losing_links(table, embeddings, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 5)
    assert found_links(table(embeddings, VECTORS)) == brute_force_links(embeddings)


def test_links_do_not_depend_on_how_full_cells_are(table, monkeypatch):
    pairs = np.concatenate(planted(np.random.default_rng(3), 1000, 0.901))
    frame = table([(i, x.tolist(), None, None, None) for i, x in enumerate(pairs)], VECTORS)
    roomy = found_links(frame)
    monkeypatch.setattr(vectors, "CELL_ROWS", 50)
    assert found_links(frame) == roomy


@pytest.mark.parametrize("dims, least", [(8, 0.97), (64, 0.98), (384, 0.94)])
def test_pairs_at_the_threshold_share_a_cell(dims, least):
    a, b = (vectors.cells(x) for x in planted(np.random.default_rng(1), 4000, 0.9, dims))
    met = (a[:, :1] == b).any(axis=1) | (b[:, :1] == a).any(axis=1)
    assert met.mean() >= least


def test_estimates_are_unbiased_and_bounded():
    a, b = planted(np.random.default_rng(2), 3000, 0.9)
    codes, factors = vectors.encode(a)
    estimate, error = zip(*[vectors.estimates(codes[i : i + 1], factors[i : i + 1], b[i : i + 1]) for i in range(len(a))])
    off = np.ravel(estimate) - 0.9
    assert abs(off.mean()) < 0.01
    assert (off > -vectors.CONFIDENCE * np.ravel(error)).mean() > 0.999


# ------------------------------------------------------------------ tokenizers

TEXTS = "doc_id bigint, text string, chunk int, places string"
ALPHABET = [*"ab1'.,  \n\t　\u0085ß漢é🎉", "don't", "<s>", "</s>", "<|endoftext|>", "the ", " of", "▁", "\r\n", "    "]


@pytest.fixture(scope="module")
def files():
    return alignment.Tokenizers.read(None)


def test_alignment_equals_brute_force(spark, table, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    pick = random.Random(3)
    texts = [None, "", " ", "the end", "the end", "xy" * 3000, "a▁b", "ﬁ ligature", *["".join(pick.choices(ALPHABET, k=pick.randint(1, 60))) for _ in range(300)]]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)] + [(3, "the end", 1, None), (None, "the", None, None)]
    got = sorted((tuple(r) for r in alignment.count_links(alignment.align_chunks(table(rows, TEXTS), files)).drop("n_overlaps").collect()), key=repr)

    tools = alignment.Units(files)
    spelled = [lambda i, s=s: s.letters[s.starts[i] : s.starts[i] + s.sizes[i]].tobytes() if i < len(s.sizes) else b"" for s in tools.spellings]
    parts, holders = [], Counter()
    for _, text, *_ in rows:
        whole = (" " + (text or "")).encode()
        ids = [tools.first.encode(whole.decode(), add_special_tokens=False).ids, tools.second.encode(text or "")] if text else [[], []]
        groups, at = [], [0, 0]
        if all(b"".join(map(spell, side)) == whole for spell, side in zip(spelled, ids)):
            own, ends = ([], []), [0, 0]
            while at[0] < len(ids[0]) or at[1] < len(ids[1]):
                side = 0 if ends[0] <= ends[1] else 1
                token = ids[side][at[side]]
                own[side].append(token)
                at[side] += 1
                ends[side] += len(spelled[side](token))
                if ends[0] == ends[1]:
                    groups.append(own)
                    own = ([], [])
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        holders.update(links.keys())
        parts.append((groups, links))
    highest = Counter()
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    want = []
    for (doc_id, *_), (groups, links) in zip(rows, parts):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(n for (a, b), n in links.items() if holders[a, b] == highest[a])
        tokens = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want.append((doc_id, *tokens, len(groups), sum(links.values()), written, best, sum(n * holders[p] for p, n in links.items())))
    assert got == sorted(want, key=repr)
    assert alignment.count_links(alignment.align_chunks(table([], TEXTS), files)).collect() == []


def test_products_of_sparse_matrices():
    pick = np.random.default_rng(4)
    left, right = pick.integers(0, 3, (20, 30)) * pick.integers(0, 2, (20, 30)), pick.integers(0, 3, (30, 10))
    rows = lambda m: alignment.matrix(*np.nonzero(m), m[np.nonzero(m)], len(m))
    found, dense = alignment.product(rows(left), rows(right)), np.zeros((20, 10), int)
    dense[found.rows(), found.columns] = found.values
    assert (dense == left @ right).all()


# ------------------------------------------------------------------ ranked search


def ranked_by_hand(docs, items, most=10):
    low = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low(text)))
    held = [(i, terms(text)) for i, text, *_ in docs]
    holding = Counter(term for _, own in held for term in own)
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    out = []
    for item_id, text in {(i, t) for i, t, *_ in items}:
        scores, wanted = [], terms(text)
        for doc_id, own in held:
            score = 0
            for term, repeats in wanted.items():
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    length = 25 + 75 * sum(own.values()) * n_docs // n_terms
                    score += repeats * weight * (10**9 * own[term] // (1000 * own[term] + 8 * length))
            scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0])[:most])]
    return sorted(out, key=repr)


def test_ranked_search_equals_scores_by_hand(table, monkeypatch):
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abÉßA1", k=pick.randint(1, 2)))
    text = lambda n: pick.choice(" .-_\n").join(word() for _ in range(n))
    docs = [(i, text(pick.randint(1, 40)), "x", 1) for i in range(400)]
    docs += [(500 + i, t, None, None) for i, t in enumerate([None, "", "...", "a b", "a b", "A  b", text(30_000)])] + [docs[0], (None, "a b", None, None)]
    items = [(i, text(pick.randint(1, 12)), i) for i in range(70)] + [(70, None, 0), (71, "", 0), (72, "nowhere", 0), (None, "a", 0), (0, "b1 " * 400_000, 0)]
    kinds = "doc_id bigint, text string, score string, rank int", "item_id bigint, text string, term int"
    want = ranked_by_hand(docs, items)
    found = lambda d, i: sorted((tuple(r) for r in ranking.rank_documents(table(d, kinds[0]), table(i, kinds[1])).collect()), key=repr)
    assert found(docs, items) == want
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 1_000_000)
    assert found(docs, items) == want
    assert found([], items) == found(docs, []) == []


def test_tiles_of_terms_keep_sums_exact():
    worth = np.array([[2**40, 5, 0], [7, 2**33, 2**33]])
    tiles = list(ranking.worth_tiles(worth))
    total = np.zeros_like(worth)
    for columns, part in tiles:
        assert (part.sum(axis=1) * ranking.MOST_IMPACT < ranking.EXACT).all()
        total[:, columns] += part.astype(int)
    assert (total == worth).all()


def test_tokenizer_files_come_from_a_folder(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert alignment.Tokenizers.read(spark, f"file://{folder}") == alignment.Tokenizers.read(spark, folder)
