"""Corpus operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cinelens.llm import bpe, line_dedup, lm_scoring, mixing, near_dedup, quality_ranking, quality_rules, toxicity, vector_search, warc
from cinelens.session import work_path

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "ste", "vo", "zi") for c in ("n", "s", "ta", "")]
DOCS = "doc_id long, text string, lang string, source string, n_chars int, `a.b` string"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, texts, schema=DOCS):
    """Rows with an extra column whose name needs quoting."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", len(t or ""), "x") for i, t in texts], schema)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = [(i, prose(i // 3, 400) + (" extra" if i % 3 == 1 else "")) for i in range(30)]
    texts += [(40, None), (41, ""), (42, " \n"), (43, "One two"), (43, "One two"), (None, prose(0, 400))]
    found = near_dedup.near_duplicate_groups(documents(spark, texts)).toPandas()
    prints = {i: plain_fingerprint(t or "") for i, t in texts if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert len(found) == len(texts)
    for row in found.dropna(subset="doc_id").itertuples():
        assert row.print % (1 << 64) == prints[row.doc_id] and row.component_id == group[row.doc_id]
    kept = near_dedup.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(group.values())


def test_repeated_lines_keep_their_first_occurrence(spark):
    line, other = prose(1, 60), prose(2, 60)
    near = line.replace(line.split()[30], "changed", 1)
    texts = [(1, f"{line}\n{other}"), (2, f"{line.upper()}\n{prose(3)}"), (3, other), (4, None), (5, ""), (6, "a\na\nb")]
    left = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert {i: r.text for i, r in left.items()} == {1: texts[0][1], 2: prose(3), 4: None, 5: "", 6: "a\nb"}
    assert left[2].n_chars == len(prose(3))
    assert line_dedup.similar(line.encode(), near.encode()) and not line_dedup.similar(line.encode(), other.encode())
    links = list(line_dedup._links([(1, 0, line.encode()), (2, 1, near.encode()), (3, 0, other.encode())]))
    assert links == [(1, 2)]


def test_most_slightly_changed_lines_are_found(spark):
    draw = np.random.default_rng(4)
    pairs = {}
    for size in (5, 6, 8, 10, 20, 50):
        for _ in range(60):
            words = ["".join(draw.choice(list("abcdefghijklmnop"), draw.integers(2, 9))) for _ in range(size + 1)]
            new, place = words.pop(), draw.integers(size)
            pairs[len(pairs)] = size, " ".join(words), " ".join([*words[:place], new, *words[place + 1:]])
    texts = [(2 * i + n, line) for i, (_, *lines) in pairs.items() for n, line in enumerate(lines)]
    left = {r.doc_id for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    alike = pd.DataFrame([(size, line_dedup.similar(a.encode(), b.encode()), 2 * i + 1 not in left) for i, (size, a, b) in pairs.items()],
                         columns=["size", "similar", "removed"])
    assert not alike[~alike.similar].removed.any()
    assert (alike[alike.similar].groupby("size").removed.mean() >= 0.9).all()


def test_edit_distance():
    draw = np.random.default_rng(0)
    for _ in range(300):
        a, b = (bytes(draw.integers(97, 100, draw.integers(0, 12)).tolist()) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        assert line_dedup.distance(a, b) == row[-1]


def test_search_matches_all_products(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=6).round(1).tolist()) for i in range(400)]
    rows += [(500, None), (501, [1.0, None] + [0.0] * 4), (502, [float("nan")] * 6), (503, rows[0][1]), (504, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", vector_search.whole_vector("embedding").alias("vector"))
    found = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0")).toPandas()
    sound = [(i, np.floor(256 * np.array(v))) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for i, q in sound:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in sound if j != i)[:5]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found.values.tolist())) == expected


def test_language_model_counts_and_prefers_what_it_learnt(spark):
    docs = documents(spark, [(i, prose(i)) for i in range(40)] + [(90, None), (91, "Qx9 qx9"), (91, "Qx9 qx9")])
    training = docs.where("doc_id < 30")
    scored = lm_scoring.score_documents(docs, lm_scoring.corpus_counts(training), training.count(), ["doc_id"]).toPandas()
    counts = pd.Series([w for i in range(30) for w in [*prose(i).split(), ""]]).value_counts()
    assert len(scored) == 43 and (scored.train_tokens == counts.sum()).all()
    tokens = [*prose(35).split(), ""]
    row = scored[scored.doc_id == 35].iloc[0]
    expected = sum(np.log10((counts.get(w, 0) + 1) / (counts.sum() + len(counts) + 1)) for w in tokens)
    assert row.n_tokens == 81 and row.n_known == sum(w in counts for w in tokens) and abs(row.base_score - expected) < 1e-6
    unknown = scored[scored.doc_id == 91].iloc[0]
    assert unknown.n_known == 1 and unknown.score / 3 < row.score / 81 < 0
    nothing = lm_scoring.score_documents(docs, lm_scoring.corpus_counts(docs.limit(0)), 0, ["doc_id"])
    assert nothing.where("n_known > 0 or isnan(score)").count() == 0


def test_rare_contexts_count_whatever_is_sent_to_tasks(spark, monkeypatch):
    texts = [prose(i) for i in range(30)]
    docs = documents(spark, list(enumerate(texts)))
    counts = lm_scoring.corpus_counts(docs.where("doc_id < 20"))
    grams, _ = lm_scoring.byte_contexts(pa.array(texts[:20]))
    nodes = [np.unique(grams & m, return_counts=True) for m in lm_scoring._masks()]
    model = lm_scoring.ByteModel(np.repeat(np.arange(7), [len(k) for k, _ in nodes]), *map(np.concatenate, zip(*nodes)))
    monkeypatch.setattr(lm_scoring, "NODE_SHARE", 1 / 500)
    monkeypatch.setattr(lm_scoring, "PART_GRAMS", 100)
    for row in lm_scoring.score_documents(docs, counts, 20, ["doc_id"]).collect():
        expected = model.byte_scores(lm_scoring.byte_contexts(pa.array([texts[row.doc_id]]))[0]).sum()
        assert abs(row.score - expected) < 1e-3


def test_byte_model_is_a_distribution():
    grams, _ = lm_scoring.byte_contexts(pa.array([prose(i) for i in range(20)]))
    order = np.repeat(np.arange(7), len(grams))
    keys = np.concatenate([grams & m for m in lm_scoring._masks()])
    table = pd.DataFrame({"k": order, "g": keys}).value_counts().reset_index()
    model = lm_scoring.ByteModel(table.k.to_numpy(), table.g.to_numpy(np.uint64), table["count"].to_numpy())
    for context in grams[::200]:
        every = (context << np.uint64(8)) & lm_scoring._masks()[-1] | np.arange(256, dtype=np.uint64)
        assert abs((10 ** model.byte_scores(every)).sum() - 1) < 0.02


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_encoding_matches_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.vocabulary_path())
    texts = [prose(1), "It's 12 ½ ÉÉ σΣ İ́ 日本!!!?", "<|endoftext|> a<b", "", None, "ab" * 3000, "\x1c\x85 "]
    docs = bpe.encode_documents(documents(spark, list(enumerate(texts))), bpe.Bpe(bpe.vocabulary_path())).toPandas()
    for row in docs.itertuples():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(row.token_ids) == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_mixing_fills_siblings_first(spark):
    leaves = spark.createDataFrame([("en", "a", 100), ("en", "b", 900), ("fr", "c", 1000)], "lang string, source string, tokens long")
    weights = spark.createDataFrame([("lang", "en", 1.0), ("lang", "fr", 1.0), ("source", "a", 1.0), ("source", "b", 1.0)], "level string, name string, weight double")
    target = {r.source: r.target for r in mixing.leaf_budgets(leaves, ["lang", "source"], 1000, 1, weights).collect()}
    assert target == {"a": 100, "b": 400, "c": 500}


def test_mixing_reaches_its_budget(spark):
    texts = [(i, prose(i, 50)) for i in range(200)] + [(900, None), (901, "")]
    docs = documents(spark, texts)
    mixed = mixing.mix(docs, mixing.document_levels(), budget=0.5).toPandas()
    assert list(mixed.columns) == docs.columns and {900, 901} <= set(mixed.doc_id)
    assert 100 <= len(mixed) - 2 <= 102 and mixed.doc_id.is_unique
    twice = mixing.mix(docs.where("doc_id < 900"), mixing.document_levels(), budget=1.5, max_epochs=2).toPandas()
    assert 300 <= len(twice) <= 302 and twice.doc_id.nunique() == 200
    assert mixing.mix(docs.limit(0), mixing.document_levels()).count() == 0


def marked(spark, texts, target):
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)] + [(7, None)], f"doc_id long, {target} int")
    return documents(spark, [(i, t) for i, (t, _) in enumerate(texts)] + [(None, None), (5000, "")]), labels


def test_quality_models_tell_junk_from_prose(spark):
    texts = [(prose(i), 1) if i % 3 else (" ".join(f"{w}###" for w in prose(i).split()), 0) for i in range(300)]
    docs, labels = marked(spark, texts, "quality")
    ruled = docs.select("doc_id", quality_rules.rules(quality_rules.fit_quality(docs, labels)).alias("r")).select("doc_id", "r.*").toPandas()
    ranked = docs.select("doc_id", quality_ranking.quality_score(quality_ranking.fit_ranking(docs, labels)).alias("score")).toPandas()
    truth = ruled.doc_id.mod(3).gt(0) & ruled.doc_id.lt(300)
    assert (ruled.kept == truth).mean() > 0.98 and ruled.n_words.max() == 80
    known = ranked[ranked.doc_id < 300]
    assert ((known.score >= 0.5) == (known.doc_id % 3 > 0)).mean() > 0.98 and ranked.score.between(0, 1).all()
    assert docs.limit(0).select(quality_rules.rules(quality_rules.fit_quality(docs, labels.limit(0)))).count() == 0


def test_toxic_passages_are_found(spark):
    # "vilefoo" and "vilebar" are made-up insults.
    texts = [(prose(i) + (" vilefoo vilebar " + prose(i + 1000, 20) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs, labels = marked(spark, texts, "toxic")
    found = docs.select("doc_id", toxicity.toxicity(toxicity.fit_toxicity(docs, labels)).alias("t")).select("doc_id", "t.*").toPandas()
    known = found[found.doc_id < 400]
    assert ((known.score >= toxicity.TOXIC_FROM) == (known.doc_id % 4 == 0)).mean() > 0.98
    assert "vilefoo vilebar" in known[known.doc_id == 4].passages.iloc[0][0]["text"]
    assert found[found.doc_id.isna()].score.iloc[0] < toxicity.TOXIC_FROM


def test_best_segments():
    gains = np.array([1.0, -3.0, 2.0, -1.0, 2.0, -5.0, 1.0])
    found = toxicity.best_segments(np.append(0.0, np.cumsum(gains)), np.flatnonzero(gains > 0))
    assert found == [(0, 1, 1.0), (2, 5, 3.0), (6, 7, 1.0)]


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    rows = [(i, f"http://x/{i} y", f"<p>{i % 7}é</p>" * 20) for i in range(60)] + [(70, None, None), (71, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_path(spark, "archives", unique=True)
    folder = folder if ":" in folder else f"file://{folder}"
    found = warc.read_archives(warc.write_archives(pages, folder), folder).toPandas().set_index("page_id")
    last = {html or "": i for i, _, html in rows}
    assert len(found) == len(rows)
    for i, _, html in rows:
        row, payload = found.loc[i], (html or "").encode()
        assert row.payload_bytes == len(payload) and row.record_type == ("response" if last[html or ""] == i else "revisit")
        assert row.payload == payload if row.record_type == "response" else row.refers_to == last[html or ""]
