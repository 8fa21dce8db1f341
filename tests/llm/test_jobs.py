"""Every job against a plain computation over the same rows, and on odd and
empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roadwatch.llm import jobs

JOBS = {
    jobs.scan_secrets: "documents",
    jobs.encode_documents: "documents",
    jobs.filter_urls: "pages",
    jobs.judge_toxicity: "documents",
    jobs.rate_quality: "documents",
    jobs.find_personal_data: "documents",
    jobs.mix_sources: "documents",
    jobs.group_embeddings: "embeddings",
    jobs.group_near_copies: "documents",
}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, folder: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in jobs.read(spark, folder, "documents").select("doc_id", "text").collect()}


def pattern_digest(text: str, patterns: dict[str, tuple[str, int, object]]) -> tuple[dict[str, int], str]:
    """Counts and digest of what plain pattern search finds."""
    found = []
    for order, (kind, (pattern, flags, valid)) in enumerate(patterns.items()):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text, flags) if valid(m)]
    counts = Counter(kind for *_, kind in found)
    return {kind: counts[kind] for kind in patterns}, sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found)))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_and_empty_tables(spark, odd_corpus, empty_corpus, job):
    table = JOBS[job]
    assert job(spark, odd_corpus).count() == jobs.read(spark, odd_corpus, table).count()
    assert job(spark, empty_corpus).count() == 0


def test_secret_patterns(spark, corpus):
    patterns = {
        "assign": (
            r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            re.I | re.A,
            lambda m: len(m[2]) >= 6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
    }
    documents = texts(spark, corpus)
    for row in jobs.scan_secrets(spark, corpus).collect():
        counts, digest = pattern_digest(documents[row.doc_id], patterns)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts.values())
        assert row.base_sha256 == digest


def test_personal_data_patterns(spark, corpus):
    def luhn(digits: str) -> bool:
        values = [int(d) for d in digits[::-1]]
        return sum(v if i % 2 == 0 else v * 2 - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0

    def digits(m) -> str:
        return re.sub(r"[^0-9]", "", m[0])

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 0, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", 0, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0, lambda m: 9 <= len(digits(m)) <= 15),
    }
    documents = texts(spark, corpus)
    for row in jobs.find_personal_data(spark, corpus).collect():
        counts, digest = pattern_digest(documents[row.doc_id], patterns)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts.values())
        assert row.base_sha256 == digest


def test_encoding_equals_the_tokenizers_library(spark, corpus):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = texts(spark, corpus)
    rows = jobs.encode_documents(spark, corpus).collect()
    assert len(rows) == len(documents)
    for row in rows:
        ids = library.encode(documents[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(documents[row.doc_id])


def test_fingerprints_of_edits(spark, corpus):
    documents = texts(spark, corpus)
    order = sorted(documents)
    following = dict(zip(order, [*order[1:], order[0]]))
    roots = defaultdict(set)
    rows = jobs.fingerprint_edits(spark, corpus).collect()
    assert len(rows) == len(documents)
    for row in rows:
        text, half = documents[row.doc_id], len(documents[row.doc_id]) // 2
        edited = text[: len(text) - half] + documents[following[row.doc_id]][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        roots[text].add(row.fingerprint)
        roots[edited].add(row.edited_fingerprint)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert all(len(found) == 1 for found in roots.values())
    assert len({next(iter(found)) for found in roots.values()}) == len(roots)
    assert np.mean([r.near_edited for r in rows]) > np.mean([r.near_next for r in rows]) + 0.3


def test_fingerprints_of_odd_and_empty_tables(spark, odd_corpus, empty_corpus):
    rows = jobs.fingerprint_edits(spark, odd_corpus).collect()
    # The rows of id 7 are two, and so are their matches with the rows before them.
    assert Counter(r.doc_id for r in rows) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 1, 9: 1}
    assert jobs.fingerprint_edits(spark, empty_corpus).count() == 0


def test_url_rules(spark, corpus):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = {r.page_id: r.url for r in jobs.read(spark, corpus, "pages").collect()}
    for row in jobs.filter_urls(spark, corpus).collect():
        url = pages[row.page_id] or ""
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fitting = [
            rule
            for rule in rules
            if ("." + host.lower()).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        best = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host.lower(), path, best)
        assert best is None or row.verdict == rules[best]


def test_url_terms_are_found_everywhere(spark, tmp_path):
    urls = {
        "https://example.com/go?to=casino-poker": "block",
        "https://example.com/go?to=https%3A%2F%2Fcasino.example": "block",
        "https://example.com/#xxx": "block",
        "casino.example/xxx": "block",
        "https://example.com/go?to=weather": "allow",
        "example.com/weather": "allow",
    }
    rows = [(n, url) for n, url in enumerate(urls)]
    spark.createDataFrame(rows, "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.verdict for r in jobs.filter_urls(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(urls.values()))


def test_mix_comes_to_its_targets(spark, corpus):
    documents = jobs.read(spark, corpus, "documents").collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents}
    totals = Counter()
    for r in documents:
        totals[r.source] += size[r.doc_id]
    order = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(totals.values()) - sum(3 * totals[s] for s in full)
        shares = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * totals[s] if s in full else left * weight[s] / shares for s in order}
        above = {s for s in order if target[s] > 3 * totals[s]}
        if not above:
            break
        full |= above
    rows = jobs.mix_sources(spark, corpus).collect()
    taken, largest = Counter(), Counter()
    for row in rows:
        assert (row.size, row.source_size) == (size[row.doc_id], totals[row.source])
        assert math.isclose(row.target, target[row.source], rel_tol=1e-9)
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
        largest[row.source] = max(largest[row.source], row.size)
    assert all(abs(taken[s] - target[s]) <= 2 * largest[s] for s in order)
    assert sorted(rows) == sorted(jobs.mix_sources(spark, corpus).collect())


def test_a_source_without_words_gives_nothing_to_the_mix(spark, odd_corpus):
    found = {r.doc_id: (r.source_size, r.target, r.copies) for r in jobs.mix_sources(spark, odd_corpus).collect()}
    assert found[9] == (0, 0.0, 0)
    assert found[4][2] > 0


def components(ids: list[int], links) -> dict[int, int]:
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_embedding_groups(spark, corpus):
    rows = jobs.read(spark, corpus, "embeddings").select("vec_id", "embedding").collect()
    ids = [r.vec_id for r in rows]
    vectors = np.array([r.embedding for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.9
    np.fill_diagonal(near, False)
    least = components(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    found = {r.vec_id: r for r in jobs.group_embeddings(spark, corpus).collect()}
    for n, i in enumerate(ids):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[n].sum(), least[i], least[i] == i)


def test_unusable_vectors_link_with_nothing(spark, odd_corpus):
    found = {r.vec_id: (r.n_links, r.component_id) for r in jobs.group_embeddings(spark, odd_corpus).collect()}
    assert found == {i: (0, i) for i in found} | {6: (2, 6), 7: (2, 6), 8: (2, 6)}


def test_near_copy_groups(spark, corpus):
    def fingerprint(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in texts(spark, corpus).items()}
    ids = sorted(prints)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 2]
    least = components(ids, links)
    for row in jobs.group_near_copies(spark, corpus).collect():
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", least[row.doc_id])


def test_classifiers_on_rows_they_have_not_seen(spark, data_root):
    """Trained on half of the labelled documents, judged on the other half."""
    from pyspark.sql import functions as F

    from roadwatch.llm import quality, toxicity

    folder = os.path.join(data_root, "sf0.1")
    labelled = jobs.read(spark, folder, "documents").join(jobs.read(spark, folder, "labels"), "doc_id")
    known, unseen = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half) for half in (0, 1))
    model = quality.train(known.withColumn("grade", F.col("quality") + F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))))
    chain = toxicity.train(toxicity.with_categories(known), [*toxicity.CATEGORY_TERMS, "toxic"])
    judged = unseen.select(
        "quality",
        "toxic",
        (quality.rate(model, F.col("text"))["tails"][0] >= 0.5).cast("int").alias("sound"),
        (toxicity.probabilities(chain, F.col("text"))["toxic"] >= 0.5).cast("int").alias("flagged"),
    ).toPandas()
    assert (judged.sound == judged.quality).mean() > 0.98
    assert (judged.flagged == judged.toxic).mean() > 0.96
    assert judged.flagged[judged.toxic == 0].mean() < 0.01


def test_pipeline_stages(spark, odd_documents, no_documents, odd_corpus, corpus):
    extra = odd_documents.selectExpr("*", "1 as size", "'x' as fingerprint", "2 as copies", "3 as document", "4 as component",
                                       "5 as _copies", "6 as _copy", "7 as _extra", "8 as number", "9 as row", "10 as times", "11 as own")
    for documents in (extra, no_documents):
        docs = documents
        for name, stage in corpus_pipeline.STAGES[:-1]:
            # Every stage also takes the odd rows themselves.
            assert stage(spark, documents, odd_corpus).columns == documents.columns, name
            stage(spark, documents, odd_corpus).collect()
            docs = stage(spark, docs, odd_corpus)
            docs.collect()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_corpus).count() == docs.count()
    deduplicated = corpus_pipeline.drop_near_copies(spark, odd_documents, odd_corpus)
    assert Counter(r.doc_id for r in deduplicated.collect()) == {1: 1, 4: 1, 5: 1, 6: 1, 8: 1, None: 1}
    tokens = corpus_pipeline.run(spark, corpus).collect()
    assert tokens and all(row.token_ids is not None for row in tokens)


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "a text of its own"), (1, "another text under the same id"), (2, "A text of its own"), (None, "a text of its OWN")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(tuple(row) for row in kept.collect()) == rows[:2]


def test_long_shapes_are_told_apart():
    from roadwatch.llm import quality

    one, other = ("".join("ab1"[n % 2 * 2] for n in range(100)) + ending for ending in ("-", "+"))
    assert set(quality.text_features(one)[0]) != set(quality.text_features(other)[0])


def test_harmless_single_terms(spark):
    from roadwatch.llm import urls

    pages = spark.createDataFrame([("https://x.com/free",), ("https://a.org/free/casino",), ("https://a.org/free-loan",)], "url string")
    assert [w >= urls.LIMIT for (w,) in pages.select(urls.weight(pages.url)).collect()] == [False, True, True]


def test_secret_models_know_the_words_of_every_document(spark, tmp_path):
    """Words in odd spellings (made up for the test) that only half of many documents have."""
    ids = [one.id for one in spark.range(4400).orderBy(F.xxhash64("id")).toLocalIterator()]
    rare = "zqxvkj vkjqzx jqzxvk xvkjqz kjqzxv qzxvkj"
    rows = [(doc_id, rare if at >= 2200 else "the report of the year") for at, doc_id in enumerate(ids)]
    rows.append((5000, "".join(rare.split()[:4])))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.scan_secrets(spark, str(tmp_path)).where("spans <> ''").count() == 0
