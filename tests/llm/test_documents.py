"""Document operators against plain restatements of what they return, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from vinecast.llm import decontamination, language, line_dedup, packing, simhash, token_files
from vinecast.llm.tokens import TextEncoder, text_encoder, tokenizer_file

LINE = "This invented line is long enough to count as a repeat."
PASSAGE = " ".join(f"w{i}" for i in range(20))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["vine", "Grape", "oak,", "été", "12", "soil.", "sun", "hail", "press", "cellar", "must", "yeast"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(40)]
    made += [made[0]] * 5 + [made[1] + " extra"] + [f"{LINE}\nown {i}\n {LINE.upper()} " for i in range(6)]
    made += [None, "", "  ", "\n\n", "!?", "a\tb  c", "<|endoftext|> x", f"{PASSAGE[:50]} and {PASSAGE}", "short one here", "sun " * 30000]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n_words int, score int")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_ids_equal_the_tokenizers(rows):
    encoder = text_encoder(tokenizer_file())
    for (_, text), ids in zip(rows, encoder.encode(t for _, t in rows), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_special_tokens_in_texts():
    text = "a <|endoftext|> b"
    for plain, times in ((False, 1), (True, 0)):
        ids = np.frombuffer(next(iter(TextEncoder(tokenizer_file(), 100, plain).encode([text]))), "<u4").tolist()
        assert ids.count(50256) == times


def test_packing_covers_every_token_once(documents, rows):
    pieces = packing.pack_documents(documents).toPandas()
    encoder = text_encoder(tokenizer_file())
    wanted = {i: ids + bytes(4) for (i, _), ids in zip(rows, encoder.encode(t for _, t in rows), strict=True)}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(bytes(x) for x in own.ids) == wanted.pop(doc_id)
        assert (own.doc_tokens == own.length.sum()).all()
    assert not wanted
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert own.length.sum() in {1 << k for k in range(11)}


def test_token_files_round_trip(spark, documents, rows, tmp_path):
    token_files.write_tokens(documents, str(tmp_path / "tokens"))
    found = token_files.read_tokens(spark, str(tmp_path / "tokens")).toPandas().sort_values("doc_id")
    coded = [c + np.array([2], "<u4").tobytes() for c in text_encoder(tokenizer_file()).encode(t for _, t in rows)]
    assert [bytes(x) for x in found.ids] == coded
    sizes = [len(c) // 4 for c in coded]
    assert found.n_tokens.tolist() == sizes and found.start.tolist() == [0, *np.cumsum(sizes)[:-1]]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(40)] + [0])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() == token_files.LONGEST_CODE and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_near_duplicates_equal_all_pairs(documents, rows):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        counts = Counter(xxhash.xxh64_intdigest(p.encode(), 42) for p in parts)
        return sum(1 << b for b in range(64) if 2 * sum(n for h, n in counts.items() if h >> b & 1) > len(parts))
    prints = [bits(t) for _, t in rows]
    group = list(range(len(rows)))
    while True:
        after = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
        if after == group:
            break
        group = after
    found = simhash.near_duplicates(documents).toPandas().sort_values("doc_id")
    assert [f % 2**64 for f in found.fingerprint.tolist()] == prints
    assert found.component_id.tolist() == group and group[40] == 0
    assert simhash.without_near_duplicates(documents).count() == len(set(group))


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    texts = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (1, third), (3, third.upper())]
    found = simhash.without_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in found) == [(first, 1), (second, None), (third, 1)]


def test_lines_that_share_a_key_are_told_apart():
    keys = np.array([7, 7, 7, *range(100, 1100)], np.int64)
    prints, documents, last = np.arange(len(keys)), np.full(len(keys), 9), np.arange(len(keys)) + 5000
    shard = line_dedup.LineShard(keys, prints, documents, last)
    assert shard.dropped(keys, prints, last, 5).tolist() == []
    assert shard.dropped(keys, prints, last - 1, 5).tolist() == list(range(len(keys)))
    assert shard.dropped(keys, prints + 5000, last - 1, 5).tolist() == []


def test_repeated_lines_stay_in_the_last_document(documents, rows):
    key = lambda line: lower(line.strip(" \t\r\x0b\x0c"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in found.values()) >= 10


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    texts = [(1, f"{LINE}\nown"), (1, "clean\nown"), (2, f"a\n{LINE}"), (2, f"a\n{LINE}"), (3, LINE)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), min_documents=4).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in found) == [(1, "clean\nown", 0), (1, "own", 1), (2, "a", 1), (2, "a", 1), (3, LINE, 0)]


@pytest.mark.parametrize("filtered", [True, False])
def test_shared_passages_equal_all_windows(spark, rows, monkeypatch, filtered):
    if not filtered:
        monkeypatch.setattr(decontamination, "key_filter", lambda prints: np.full(1 << 20, -1).view(np.uint64))
    # Few different words, so that runs, ties and overlaps abound.
    rng = random.Random(3)
    drawn = [" ".join(rng.choices("ab", k=rng.choice([0, 3, 12, 13, 14, 40]))) for _ in range(60)]
    rows = rows + [(1000 + i, text) for i, text in enumerate(drawn)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    items = [(1, PASSAGE), (2, "Short one"), (2, "short one"), (3, None), (4, "..."), (5, rows[3][1]),
             *((6 + i, " ".join(rng.choices("ab", k=k))) for i, k in enumerate([5, 10, 12, 13, 14, 30, 60]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    shared = decontamination.with_shared_passages(documents, benchmark)
    found = {r.doc_id: r for r in shared.collect()}
    for i, text in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            wanted = words(item)
            n = min(13, len(wanted))
            windows = {tuple(wanted[j:j + n]) for j in range(len(wanted) - n + 1)} if n else set()
            for j in range(len(own) - n + 1):
                if tuple(own[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i].hit_items) == (len(own), len(hit), sorted(names)), text
        assert {j for s in found[i].hit_spans for j in range(s.first, s.end)} == hit, text


def test_no_benchmark_or_no_documents_share_nothing(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.with_shared_passages(documents, nothing)
    assert found.count() == documents.count() and found.where("n_hit > 0 OR size(hit_items) > 0").count() == 0
    some = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert decontamination.with_shared_passages(documents.limit(0), some).count() == 0


def test_languages_are_told_apart(spark, sf01):
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = language.identify_languages(spark, sf01).join(documents.select("doc_id", "lang"), "doc_id")
    held = found.where("held_out AND lang IS NOT NULL").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.97
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in held.doc_id)


def test_every_stated_language_is_learnt(spark):
    rng = random.Random(5)
    texts = [(i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)), f"l{i}") for i in range(230)]
    documents = spark.createDataFrame(texts + [(None, texts[0][1], "l0")] * 400, "doc_id long, text string, lang string")
    found = language.with_language(documents, language.train(documents)).select("lang", "lang_pred").distinct().collect()
    assert len(found) == 230 and all(r.lang == r.lang_pred for r in found)


def test_texts_without_letters_have_no_language(documents):
    texts = [b"the vine and the sun"] * 3 + ["la vigne et l'été".encode()] * 3
    model = language.fit([language.packed_runs(t) for t in texts], ["en"] * 3 + ["fr"] * 3)
    assert not any(language.has_letter(t.encode()) for t in ("", "12 ²½Ⅷ_!", "\n")) and language.has_letter("² é".encode())
    found = {r.text: r for r in language.with_language(documents, model).collect()}
    assert all(found[t].lang_pred == "und" and found[t].score == 0 for t in (None, "", "!?"))
    assert found[PASSAGE[:50] + " and " + PASSAGE].lang_pred in ("en", "fr")


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_where_no_language_is_stated(spark, label):
    texts = ["the vine and the sun", "la vigne", None, "", "12 !?"]
    documents = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, documents, "").collect()
    assert sorted(tuple(r) for r in found) == [(0, texts[0], label), (1, texts[1], label)]


@pytest.mark.parametrize("job", [packing.pack_documents, simhash.near_duplicates, line_dedup.drop_repeated_lines])
def test_empty_tables_give_no_rows(documents, job):
    assert job(documents.limit(0)).count() == 0


def test_digest_of_kept_text(spark, sf01):
    first = line_dedup.line_dedup_report(spark, sf01).where("n_dropped = 0").orderBy("doc_id").first()
    text = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where(f"doc_id = {first.doc_id}").first().text
    assert first.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
