"""Near duplicates and shared lines equal brute-force results."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from meterbox.llm import clusters, line_dedup, simhash, vectors


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(items: list, linked) -> dict:
    """Smallest reachable item of each item."""
    lowest = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def invented_documents(count: int) -> list[tuple]:
    """Made-up texts with exact copies, near copies and odd ones."""
    pick = random.Random(1)
    base = [" ".join(pick.choices(["Ab", "cd", "éf", "gh", "ij", "kl"], k=pick.randint(1, 60))) for _ in range(count)]
    near = [text + " Zz" for text in base[:count // 3]]
    texts = [*base, *near, *base[:5], None, "", " \n\t", "a\x0bb", "a" * 100_000, "a b c d"]
    return [(i, text, "en", f"site{i % 7}") for i, text in enumerate(texts)]


def test_fingerprints_and_groups(make_docs):
    rows = invented_documents(90)
    found = {r.doc_id: r for r in simhash.near_duplicates(make_docs(rows), radius=2).collect()}
    prints = {i: slow_fingerprint(text) for i, text, *_ in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = slow_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == expected


def test_one_document_of_each_group_stays(make_docs):
    rows = [(1, "a b c d", None, None), (1, "a b c d", None, None), (2, "A b c d", None, None), (3, "x y z w", None, None),
            (None, "x y z w", None, None), (None, "only here", None, None), (4, None, None, None), (5, "", None, None)]
    docs = make_docs(rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "only here"), (1, "a b c d"), (3, "x y z w"), (4, "")]
    assert simhash.drop_near_duplicates(make_docs([])).count() == 0


def test_groups_that_share_their_smallest_id_stay_apart(make_docs):
    rows = [(1, "a b c d", None, None), (1, "x y z w", None, None), (2, "x y z w", None, None)]
    kept = simhash.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "a b c d"), (1, "x y z w")]


def test_bit_planes_find_all_close_pairs():
    random_bits = np.random.default_rng(2)
    values = random_bits.integers(-2**63, 2**63 - 1, 700, dtype=np.int64)
    for radius in (1, 2, 3):
        close = values[:300].copy()
        for bit in range(radius + 1):
            flip = random_bits.integers(0, 64, 300).astype(np.uint64)
            close ^= (np.uint64(1) << flip).view(np.int64)
        both = np.unique(np.concatenate([values, close])).view(np.uint64)
        found = {pair for rows, cols in simhash.links_within(both.view(np.int64), radius)
                 for pair in zip(rows.tolist(), cols.tolist())}
        expected = {(i, i + 1 + int(j)) for i in range(len(both))
                    for j in np.flatnonzero(np.bitwise_count(both[i + 1:] ^ both[i]) <= radius)}
        assert found == expected


def test_large_groups_are_split_and_still_meet(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    values = [(1 << 40) + i for i in range(64)]
    edges = simhash.link_groups(spark.createDataFrame([(v,) for v in values], "node long"), 1)
    found = {r.node: r.component for r in clusters.connected_components(edges).collect()}
    assert found == dict.fromkeys(values, values[0])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (3, 2), (2, 3)]
    found = {r.node: r.component for r in clusters.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), 7: 7, **dict.fromkeys(range(1000, 1300), 7), 2: 2, 3: 2}


def slow_cut(rows: list[tuple], min_sites: int) -> list[tuple]:
    """Texts without lines that `min_sites` sites share, kept in the smallest document."""
    sites, home = {}, {}
    for i, text, _, site in rows:
        for line in filter(None, (x.strip(" ") for x in (text or "").split("\n"))):
            sites.setdefault(line, set()).add(site or "")
            home[line] = min(home.get(line, i), i)
    result = []
    for i, text, *_ in rows:
        seen, kept = set(), []
        for line in (text or "").split("\n"):
            key = line.strip(" ")
            if not key or len(sites[key]) < min_sites or home[key] == i and key not in seen:
                kept.append(line)
            seen.add(key)
        result.append((i, None if text is None else "\n".join(kept)))
    return result


def test_shared_lines(make_docs):
    pick = random.Random(4)
    lines = [f"line {i}" for i in range(12)] + ["", "  ", " line 1"]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(1, 9))), "en", pick.choice([None, *"abcdefghij"]))
            for i in range(80)] + [(80, None, None, "a"), (81, "", None, "a")]
    docs = make_docs(rows)
    for min_sites in (2, 6, 9, 30):
        found = line_dedup.remove_shared_lines(docs, min_sites)
        assert found.columns == docs.columns
        assert sorted((r.doc_id, r.text) for r in found.collect()) == slow_cut(rows, min_sites)
    assert line_dedup.remove_shared_lines(make_docs([]), 2).count() == 0


def test_licence_lines_of_few_sources_are_cut(spark, sf001):
    docs = line_dedup.remove_shared_lines_job(spark, sf001)
    for licence in ("Apache License", "GNU General Public License", "MIT License", "All rights reserved.", "CC BY-NC"):
        assert docs.where(docs.text.contains(licence)).count() == 1, licence


def test_vectors(spark):
    random_values = np.random.default_rng(5)
    base = random_values.normal(size=(60, 24))
    near = base[:30] + random_values.normal(size=(30, 24)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, *base[:4], 3 * base[5]])]
    odd = [(200, None), (201, [0.0] * 24), (202, [1.0, None]), (203, [float("nan")] * 24), (204, [float("inf")] * 24),
           (205, []), (206, [1.0, 2.0, 3.0])]
    found = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), tables=12).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    lowest = slow_components(list(range(len(rows))), lambda a, b: linked[a, b])
    assert [found[i].component_id for i in range(len(rows))] == list(lowest.values())
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_buckets_grow_with_the_rows():
    met, shares = [], []
    for rows in (10_000, 50_000, 1_000_000, 1_000_000_000):
        hashing = vectors.choose_hashing(rows, 64, 0.9)
        met.append(rows / (2 * hashing.axes) ** hashing.hashes)
        shares.append(1 - (1 - vectors.share_that_meets(64, 0.9, hashing)) ** hashing.tables)
    assert max(met) <= vectors.BUCKET_MEMBERS and min(shares) > 0.95


def test_default_tables_find_near_vectors(spark):
    # Made-up vectors: pairs at a cosine of exactly 0.905, all others far apart.
    random_values = np.random.default_rng(8)
    base, other = random_values.normal(size=(2, 3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (base * other).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.905 * base + np.sqrt(1 - 0.905 ** 2) * other
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links <= 1 and r.component_id in (r.vec_id, r.vec_id - 3000) for r in found)
    assert sum(r.n_links for r in found) >= 0.96 * len(rows)
