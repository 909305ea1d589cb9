"""Text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import itertools
import os
import random
import re
import string

import numpy as np
import pytest

from hingewatch.llm import (decontamination, language_spans, ngram_join, packing, quality_score, secret_scan,
                            substring_dedup)

RANDOM = random.Random(5)
COMMON = [f"w{i}" for i in range(400)]


def prose(n: int) -> list[str]:
    return RANDOM.choices(COMMON, k=n)


def edited(words: list[str], changes: int) -> list[str]:
    out = list(words)
    for at in RANDOM.sample(range(len(out)), changes):
        out[at] = f"new{RANDOM.random()}"
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages and odd texts."""
    base, passage = prose(120), prose(30)
    texts = [" ".join(prose(RANDOM.randint(1, 150))) for _ in range(25)]
    texts += [" ".join(edited(base, k % 7)) for k in range(40)] + [" ".join(base)] * 5
    texts += [" ".join(prose(20) + passage + prose(9)) for _ in range(10)]
    texts += [None, "", " \n\t", "one", "one", "Two words", "é ß Ü", " ".join(prose(9000)), " ".join(passage[:20] * 4)]
    return [(i, t, "en", f"hash{i}", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash string, n long").repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(documents, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    found = substring_dedup.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept_text).decode()) for r in found} == expected


@pytest.mark.parametrize("width,percent,paired", [(3, 90, 32), (5, 80, 3)])
def test_near_duplicate_groups(documents, rows, width, percent, paired, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRED_DOCUMENTS", paired)
    monkeypatch.setattr(ngram_join, "TILE_DOCUMENTS", 8 if paired == 3 else 4096)
    sets, group = {}, {i: i for i, *_ in rows}
    for i, text, *_ in rows:
        words = words_of(text and text.encode().lower().decode())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = ngram_join.near_duplicate_groups(documents, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_common_ngrams_tie_no_unlike_documents(spark, monkeypatch):
    """Texts that share frequent phrases but aren't alike stay out of each other's
    clusters, also when more n-grams are frequent than their order knows."""
    monkeypatch.setattr(ngram_join, "FREQUENT", 0)
    phrases = [" ".join(prose(6)) for _ in range(20)]
    texts = [" ".join(f"{RANDOM.choice(phrases)} {' '.join(f'own{i}x{k}y{j}' for j in range(3))}" for k in range(15)) for i in range(400)]
    texts += [f"{texts[i]} end" for i in range(0, 400, 100)]
    texts = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, data binary")
    sets = ngram_join._signatures(texts, 3, 80).cache()
    clusters = ngram_join._clusters(sets, sets.select("digest", "doc_id"), 80)
    assert {(r.id, r.component) for r in clusters.collect()} == {(i, i % 400 if i < 400 else (i - 400) * 100) for i in (
        0, 100, 200, 300, 400, 401, 402, 403)}


def test_slices_of_a_large_cluster_follow_its_size_bands(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_DOCUMENTS", 10)
    members = spark.createDataFrame([(i, 0, 200, 10 * 2 ** (i % 20)) for i in range(200)], "doc_id long, component long, size long, n long")
    tiles = [set(r.tiles) for r in ngram_join._tiles(members, 80).collect()]
    assert max(map(len, tiles)) <= 3


def test_benchmark_passages_are_found_in_parts_and_cut(spark, documents, rows):
    items = [("a", " ".join(words_of(rows[0][1])[:12])), ("b", "ONE"), ("c", None), (None, "two, words"), ("d", rows[70][1])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole, parts = ({r.doc_id: (r.n_words, r.hits, r["items"]) for r in decontamination.find_benchmark_passages(
        documents, benchmark, broadcast_windows=n).collect()} for n in (1000, 40))
    assert whole == parts
    assert whole[83][2] == ["b"] and whole[85][1] and whole[85][2] == [] and "d" in whole[71][2]
    clean = decontamination.remove_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns
    assert not decontamination.find_benchmark_passages(clean, benchmark).where("size(hits) > 0").count()
    assert {r.doc_id for r in clean.collect()} >= {80, 81, 82, 86}


def test_secrets(spark):
    # Made-up credentials.
    key, digest = "AKIA" + "Q7" * 8, "0f" * 20
    texts = [f"é password: {'x1' * 6} and {key}", f"token = short, secret=abcdefgh1 {digest}", "sk_9xQz7LmKp2Vw8RtYb4Nc",
             "a plainlongwordthatisnotrandom here", "123e4567-e89b-12d3-a456-426614174000", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secret_scan.find_secrets(documents).collect()}
    assert found[0] == [("assign", f"password: {'x1' * 6}"), ("access", key)]
    assert found[1] == [("assign", "secret=abcdefgh1"), ("hex", digest)]
    assert [k for k, _ in found[2]] == ["random"] and not any(found[i] for i in (3, 4, 5, 6))
    blanked = {r.doc_id: r.text for r in secret_scan.blank_secrets(documents).collect()}
    assert blanked[0] == "é [secret] and [secret]" and blanked[5] is None and blanked[3] == texts[3]


def test_random_strings_joined_to_words_and_other_secrets(spark):
    # Made-up credentials.
    keys = ["".join(random.Random(i).choices(string.ascii_letters + string.digits, k=24)) for i in range(40)]
    access, uuid = "AKIA" + "Q7" * 8, "123e4567-e89b-12d3-a456-426614174000"
    around = ["/accounts/password/reset/confirm/{}/now", "production-database-primary_{}", access + "/{}",
              f"/customers/account/{uuid}/password/{{}}", "productionDatabasePrimary/{}/customers/account/settings"]
    texts = [form.format(key) for form in around for key in keys]
    texts += [form.format("settings") for form in around]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blanked = [r.text for r in secret_scan.blank_secrets(documents).orderBy("doc_id").collect()]
    assert not [text for text, key in zip(blanked, keys * len(around)) if key[:8] in text or key[-8:] in text]
    assert blanked[-5:] == [text.replace(access, "[secret]") for text in texts[-5:]]


def test_packing_keeps_every_token_once(documents, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=200)
    pieces = packing.pack_documents(documents.withColumn("prompt", documents.n + 30), limits=limits, prompt_column="prompt").collect()
    for i, text, *_ in rows:
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(p[1] for p in own) == b"".join(t.to_bytes(4, "little") for t in ids)
    for name in {p.sequence_id for p in pieces}:
        held = sorted((p.offset, p.length, p.start) for p in pieces if p.sequence_id == name)
        assert [h[0] for h in held] == [sum(x[1] for x in held[:k]) for k in range(len(held))]
        assert sum(h[1] for h in held) <= 256 and len(held) <= 8
        assert sum(max(0, s + n - max(s, 30)) for _, n, s in held) <= 200


def test_quality_and_language_on_held_out_rows(spark):
    words = {"en": "the and of this with from that have", "de": "der und nicht mit ein auch werden schön", "el": "και το της με για είναι"}
    rows = []
    for i in range(400):
        lang = list(words)[i % 3]
        text = " ".join(RANDOM.choices(words[lang].split(), k=40))
        rows.append((i, text if i % 4 else " ".join(w.upper() + "$$!" for w in text.split()), lang, int(i % 4 > 0)))
    rows += [(400, None, "en", 1), (401, "", None, None), (402, "12 34", "de", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learn, test = table.where("doc_id % 5 > 0"), table.where("doc_id % 5 = 0 and doc_id < 400")
    scored = quality_score.score_quality(test, quality_score.fit_quality_model(learn, learn)).collect()
    assert sum((r.quality_score >= 0.5) == r.quality for r in scored) > 0.95 * len(scored)
    nothing = quality_score.score_quality(table, quality_score.fit_quality_model(learn, learn.limit(0)))
    assert {r.quality_score for r in nothing.collect()} == {0.5}
    model = language_spans.fit_language_model(learn)
    named = language_spans.identify_languages(test, model).collect()
    assert all(r.languages[0].lang == r.lang for r in named)
    odd = spark.createDataFrame([(0, None), (1, "1 2"), (2, " ".join([words["en"]] * 3 + [words["de"]] * 2))], "doc_id long, text string")
    found = {r.doc_id: [x.lang for x in r.languages] for r in language_spans.identify_languages(odd, model).collect()}
    assert found == {0: [], 1: [], 2: ["en", "de"]}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_spans, "SAMPLE_ROWS", 20)
    rows = [(f"the and of this with {i}", "en") for i in range(4000)] + [("der und nicht mit ein", "de")] * 400
    rows += [(f"och inte är som för {i}", "sv") for i in range(3)]
    model = language_spans.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en", "sv"]


def test_language_spans_of_mixed_text(spark):
    words = {"en": "the and of this with from that have", "de": "der und nicht mit ein auch werden schön"}
    model = language_spans.fit_language_model(spark.createDataFrame([(t, k) for k, t in words.items()] * 50, "text string, lang string"))
    first, second = " ".join([words["en"]] * 3), " ".join([words["de"]] * 2)
    texts = [f"😀 1. {first}; {second}!", None, "1 2", f"{second} - {first}", second]
    found = language_spans.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1), model)
    rows = {r.doc_id: r for r in found.collect()}
    assert [[(texts[i][s.start : s.end], s.lang) for s in rows[i].language_spans] for i in range(5)] == [
        [(first, "en"), (second, "de")], [], [], [(second, "de"), (first, "en")], [(second, "de")]]
    letters = [sum(map(str.isalpha, t)) for t in (first, second)]
    assert [(x.lang, x.share) for x in rows[0].languages] == [("en", letters[0] / sum(letters)), ("de", letters[1] / sum(letters))]


def test_labels_equal_trying_all_of_them():
    draw = np.random.default_rng(6)
    for words in range(1, 7):
        scores = draw.normal(0, 9, (words, 3)).astype(np.float32)
        ways = list(itertools.product(range(3), repeat=words))
        worth = [sum(scores[i, k] for i, k in enumerate(way)) - language_spans.CHANGE * sum(a != b for a, b in zip(way, way[1:])) for way in ways]
        assert tuple(language_spans.best_labels(scores, np.array([words]))) == ways[int(np.argmax(worth))]


def test_long_texts_get_the_same_languages(spark, monkeypatch):
    words = {"en": "the and of this with from that have", "de": "der und nicht mit ein auch werden schön"}
    model = language_spans.fit_language_model(spark.createDataFrame([(t, k) for k, t in words.items()] * 50, "text string, lang string"))
    texts = [" ".join(RANDOM.choice([words["en"], words["de"]]) for _ in range(40)), "x" * 900, "1 " * 900, "und " * 300, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    short = language_spans.identify_languages(table, model).collect()
    monkeypatch.setattr(language_spans, "HELD_SCORES", 200)
    slots = [model.long_labels(t)[0].tolist() for t in texts]
    assert slots == [language_spans.best_labels(s := model.word_scores(t)[0], np.array([len(s)])).tolist() if t else [] for t in texts]
    assert language_spans.identify_languages(table, model).collect() == short


def test_empty_table(documents):
    none = documents.limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none).count() == 0
