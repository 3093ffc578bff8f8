import numpy as np
import xxhash
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import simhash


def plain_fingerprint(body):
    words = (body or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest reachable position by repeated passes over all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_documents_match_all_pairs(spark):
    rng = seeded()
    bodies = [text(rng, rng.randrange(1, 300)) for _ in range(60)]
    for body in bodies[:30]:
        words = body.split(" ")
        words[len(words) // 2] = "changed"
        bodies.append(" ".join(words))
    bodies += odd_texts() + bodies[:5]
    prints = [plain_fingerprint(b) for b in bodies]
    got = simhash.near_duplicates(documents(spark, bodies, "simhash component_id bucket")).orderBy("doc_id").collect()
    assert [r.simhash & (2**64 - 1) for r in got] == prints
    assert [r.component_id for r in got] == plain_components(prints, 4)


def chains(rng, n_chains, length, flips):
    """Fingerprints that drift away from a start, some bits at a time."""
    out = []
    for _ in range(n_chains):
        at = rng.getrandbits(64)
        for _ in range(length):
            out.append(at)
            for bit in rng.sample(range(64), rng.randrange(flips + 1)):
                at ^= 1 << bit
    return out


def test_links_keep_components_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", 10)
    monkeypatch.setattr(simhash, "STEP_WORDS", 7)
    prints = sorted(set(chains(seeded(3), 12, 30, 6)))
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "simhash long, first_doc long"))
    from bidtrail.operators.components import connected_components
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == plain_components(prints, 4)


def test_bucket_distances_for_every_radius():
    rng = seeded(5)
    prints = sorted(set(chains(rng, 3, 60, 4)))
    for radius in range(8):
        labels = simhash.bucket_links(np.array(prints, np.uint64), np.array([0]), radius)
        want = plain_components(prints, radius)
        assert [labels[i] for i in range(len(prints))] == want


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (None, "alone here")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 4), (4, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
