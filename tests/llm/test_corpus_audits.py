"""Languages, the Merkle manifest and source divergences on rows made up for the tests, against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantflow.llm import divergence, languages, manifest
from grantflow.llm.queries import audit_sources, tell_languages, verify_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree long, term string"


def made_documents(n: int = 400) -> list[tuple]:
    """Invented texts in two alphabets, with null and empty values, shared ids and a repeated row."""
    rng = np.random.default_rng(3)
    vocabulary = {"aa": ["Oak", "elm", "ash-", "über", "fir7", "LARCH", "yew"], "bb": ["дуб", "вяз", "Ель", "elm", "ива"]}
    rows = []
    for i in range(n):
        lang = ["aa", "bb"][i % 3 == 0]
        weights = rng.random(len(vocabulary[lang])) ** (1 + i % 4)
        text = " ".join(rng.choice(vocabulary[lang], rng.integers(1, 40), p=weights / weights.sum()))
        rows.append((i + 2**60, text, lang, f"s{i % 4}", len(text), None, None))
    rows += [(1, None, "aa", "s1", None, None, None), (2, "", "aa", None, 0, None, None), (2, "12 ?!", None, "s0", 5, None, None),
             (None, "elm oak", "aa", "only", 7, None, None), (5, "lone", "", "s0", 4, None, None), rows[7]]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def landed(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, more: int = 0) -> str:
    doc_id, text, lang, source, n_chars, *_ = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(leaves: list[str], at: int) -> tuple[list[str], list[tuple[int, str]]]:
    """The top of a tree, and the siblings of a leaf with the side they are on."""
    passed = []
    while len(leaves) > 1:
        if at ^ 1 < len(leaves):
            passed.append((at ^ 1 < at, leaves[at ^ 1]))
        else:
            passed.append((None, ""))
        leaves, at = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)], at // 2
    return leaves[0], passed


@pytest.mark.parametrize("stride", [1, 3, 10])
def test_manifest_matches_plain_python(spark, landed, monkeypatch, stride):
    monkeypatch.setattr(manifest, "STRIDE", stride)
    rows = made_documents()
    names = sorted({r[2] for r in rows}, key=lambda name: (name is not None, name or ""))
    trees = {name: sorted((r for r in rows if r[2] == name), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for name in names}
    hashes = {name: [leaf(r) for r in tree] for name, tree in trees.items()}
    subroots = [climb(hashes[name], 0)[0] for name in names]
    want = []
    for place, name in enumerate(names):
        for at, row in enumerate(trees[name]):
            root, above = climb(subroots, place)
            siblings = climb(hashes[name], at)[1] + above
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = leaf(row, int(tampered))
            for on_left, sibling in siblings:
                folded = digest(sibling, folded) if on_left else digest(folded, sibling)
            want.append((row[0], hashes[name][at], subroots[place], root, digest(*[s for _, s in siblings]), folded, folded == root))
    got = verify_manifest(spark, landed).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert 0 < sum(not row[-1] for row in want) < len(want) / 4


def test_manifest_of_one_row_and_of_none(docs):
    own = manifest.leaf_hash(F.col("doc_id"))
    one = manifest.prove_rows(docs.where("source = 'only'"), own, own).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof"] == digest("") and one["verified"]
    assert manifest.prove_rows(docs.where("false"), own, own).count() == 0


@pytest.mark.parametrize("memory", [divergence.TERMS_IN_MEMORY, 10])
def test_divergences_match_plain_python(spark, landed, monkeypatch, memory):
    monkeypatch.setattr(divergence, "TERMS_IN_MEMORY", memory)
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in made_documents():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    want = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 30]
        groups = {source: counts[own, source] for own, source in counts if own == lang}
        share = {}
        for name, group in [*groups.items(), ("(all)", sum(groups.values(), Counter()))]:
            total = sum(group[t] for t in kept)
            share[name] = {t: 1 + 10**9 * (group[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source, group in groups.items():
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(share["(all)"][t] - share[source][t], t.encode()) for t in kept if group[t]]
            for part, found in (("pair", pairs), ("term", [f for f in terms if f[0] < 0][:50])):
                want += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(sorted(found), 1)]
    got = audit_sources(spark, landed).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {"über", "Ель"} <= {row[3] for row in want}


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**12, 8 * 10**15]), 8 * 10**15 + 10**12 + 7
    want = [1 + 10**9 * (int(c) + 5) // (total + 20) for c in counts]
    assert divergence.shares(counts, np.array(total), 4).tolist() == want


def test_divergences_of_no_rows(docs):
    assert divergence.source_divergences(docs.where("false")).count() == 0


def test_languages_of_made_documents(spark, docs, landed):
    told = {(r["doc_id"], r["lang_pred"]): r for r in tell_languages(spark, landed).collect()}
    rows = made_documents()
    long = [(r[0], r[2]) for r in rows if r[1] and len(r[1]) > 40]
    assert sum(key in told for key in long) > 0.95 * len(long)
    assert all(0 <= r["score"] <= 1 for r in told.values())
    assert {(1, "und"), (2, "und")} <= told.keys() and told[1, "und"]["score"] == 0
    nothing = languages.prototypes(docs.where("false"))
    assert docs.select(languages.language(nothing, F.col("text"))["lang"]).distinct().first()[0] == "und"


def test_held_out_documents_of_the_landed_table(spark, small_folder):
    documents = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "lang")
    held_out = tell_languages(spark, small_folder).where("held_out AND lang_pred <> 'und'").join(documents, "doc_id")
    right, n = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right > 0.97 * n


def test_profiles_do_not_depend_on_the_texts_beside_them():
    texts = ["one two", "", None, "ünï " * 50, "42", "x", "z" * 9]
    together = np.concatenate([rows for _, rows in languages.profiles(texts)])
    alone = np.concatenate([rows for text in texts for _, rows in languages.profiles([text])])
    assert np.allclose(together, alone, atol=1e-6)
    assert together.any(axis=1).tolist() == [True, False, False, True, False, True, True]
