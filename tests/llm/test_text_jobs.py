"""The operators on documents against plain versions of the same rules."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, ordered
from textverdict.llm import decontamination, ngram_join, passage_dedup, quality_rules, source_mixing, token_files

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_similarity_join_loses_no_link(spark, size, percent):
    docs = documents(spark)
    sets, root = {}, {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = SPACED.findall((text or "").translate(LOWER))
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        if doc_id is not None:
            sets[doc_id], root[doc_id] = grams, doc_id

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = ngram_join.similar_documents(docs, size, percent).where("doc_id is not null").distinct().collect()
    assert ordered(got) == ordered((i, len(s), find(i)) for i, s in sets.items())


def test_a_full_slice_of_short_texts_keeps_its_last_text(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(22)) for i in range(4100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = ngram_join.similar_documents(docs, 3, 90).collect()
    assert ordered(got) == [(i, 20, i) for i in range(4100)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(5)]
    rows = [(None, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[1]), (3, texts[1] + " more"), (None, texts[2]),
            (None, texts[2] + " more"), (8, texts[3]), (8, texts[4]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = ngram_join.one_per_group(spark, docs, "").collect()
    assert len(left) == 6
    ids = {r["text"]: r["doc_id"] for r in left}
    assert set(ids) - {texts[2], texts[2] + " more"} == {texts[0], texts[1] + " more", texts[3], texts[4], None}
    assert ids[texts[1] + " more"] == 3


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_match_a_scan_of_all_strings(spark, keep_first):
    docs = documents(spark).where("doc_id is not null").distinct()
    rows = sorted((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect())
    size = 120
    counts = collections.Counter(t[s:s + size] for _, t in rows for s in range(len(t) - size + 1))
    earlier, expected = set(), []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for s in range(len(text) - size + 1):
            piece = text[s:s + size]
            if piece in earlier if keep_first else counts[piece] > 1:
                gone[s:s + size] = b"\1" * size
            earlier.add(piece)
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected.append((doc_id, len(text), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(left).hexdigest()))
    got = passage_dedup.remove_repeats(docs, size, keep_first).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept_sha256")
    assert ordered(got.collect()) == ordered(expected)


def test_quality_counts_and_rules(spark):
    docs = documents(spark)
    expected = []
    for doc_id, text in docs.select("doc_id", F.coalesce("text", F.lit(""))).collect():
        words = SPACED.findall(text)
        runs = list(zip(words, words[1:], words[2:], strict=False))
        counts = collections.Counter(runs)
        inside = {i + j for i, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(inside), len(words) < 50 or 2 * len(inside) > len(words)))
    got = quality_rules.judge_quality(docs)
    assert ordered(got.drop("lost_words", "kept").collect()) == ordered(expected)
    assert got.where("base_failed and kept").isEmpty()


def test_lines_that_many_texts_of_a_host_share_deplete_a_document(spark):
    rows = [(i, f"Same  boilerplate line {'again and ' * 30}\n{'own%d ' % i * 5}" if i < 30 else
             " ".join(f"w{i}x{j}" for j in range(60)), "host") for i in range(60)]
    verdicts = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                           min_words=10, max_repeat_percent=100)
    assert {r["doc_id"] for r in verdicts.where("kept").collect()} == set(range(30, 60))


def test_a_line_in_a_few_texts_of_a_large_host_is_boilerplate(spark):
    shared = " ".join(f"menu{j}" for j in range(30))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)) + (f"\n{shared}" if i < 12 else ""), "host") for i in range(400)]
    verdicts = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r["doc_id"], r["lost_words"]) for r in verdicts.where("not kept").collect()} == {(i, 30) for i in range(12)}


@pytest.mark.parametrize("max_block_words", [15, 1_000_000])
def test_overlaps_match_a_search_for_every_window(spark, max_block_words):
    docs = documents(spark)
    texts = [r["text"] for r in docs.where("length(text) > 400").orderBy("doc_id").limit(5).collect()]
    items = [(1, " ".join(texts[0].split()[5:30])), (2, " ".join(texts[1].split()[3:16]).upper()), (3, "two, WORDS!"),
             (4, None), (5, "..."), (2, " ".join(texts[2].split()[:11]))]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words, hit, names = word.findall((text or "").translate(LOWER)), set(), set()
        for name, item in items:
            known = word.findall((item or "").translate(LOWER))
            size = min(10, len(known))
            windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(str(name))
        expected.append((doc_id, len(words), len(hit), ",".join(sorted(names))))
    found = decontamination.with_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"),
                                          max_block_words=max_block_words).collect()
    assert ordered((r["doc_id"], r["overlap"]["n_words"], sum(r["overlap"]["ends"]) - sum(r["overlap"]["starts"]),
                    ",".join(r["overlap"]["items"])) for r in found) == ordered(expected)


def test_items_without_an_id_are_hits_without_a_name(spark):
    item = " ".join(f"t{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {item} after")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item)], "item_id long, text string")
    overlap = decontamination.with_overlaps(docs, items).first()["overlap"]
    assert (overlap["starts"], overlap["ends"], overlap["items"]) == ([1], [13], [])


def test_hit_spans_are_cut_out_up_to_a_coverage(spark):
    item = " ".join(f"t{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"Before, {item}. After it all goes on {'and on ' * 20}"), (2, item), (3, "clean")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, items, max_coverage=0.5).collect()}
    assert set(left) == {1, 3}
    assert left[1].startswith("Before, . After")
    assert [r["doc_id"] for r in decontamination.decontaminate(docs, items).collect()] == [3]


def test_only_largely_copied_documents_go(spark, tmp_path):
    item = " ".join(f"t{i}" for i in range(12))
    spark.createDataFrame([(1, item), (2, "two words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{item} {'and on ' * 20}"), (2, f"{item} and on"), (3, "only two words")],
                                 "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split() for r in decontamination.without_benchmark(spark, docs, str(tmp_path)).collect()}
    assert left == {1: ["and", "on"] * 20, 3: ["only"]}


def test_token_files_hold_every_id(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a  b", " a", "a ", "a\n\nb", "a\n b", "a \nb", "tab\tand space   end", "it's don't 12,5 %"]
    docs = documents(spark, odd)
    expected, start = [], 0
    for doc_id, text in ordered(docs.select("doc_id", F.coalesce("text", F.lit(""))).collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.encode_documents(docs, path).orderBy("start").collect()
    assert ordered((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == ordered(expected)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    assert [r["doc_id"] for r in got if r["doc_id"] is not None] == sorted(r["doc_id"] for r in got if r["doc_id"] is not None)


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    rows = source_mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, open_names, level = {s: i % 3 + 1 for i, s in enumerate(names)}, set(names), sum(sizes.values())
    expected = {}
    while True:  # plain water-filling: cap what is above, share the rest again
        share = {s: level * weights[s] / sum(weights[t] for t in open_names) for s in open_names}
        above = {s for s in open_names if share[s] > 3 * sizes[s]}
        if not above:
            break
        for s in above:
            expected[s] = 3 * sizes[s]
            level -= expected[s]
        open_names -= above
    expected |= share
    longest = max(r["size"] for r in rows)
    for s in names:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= longest
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(source_mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_whole_epochs_take_nothing_more_from_the_lowest_slice(spark):
    lowest = -1 << 63
    sized = spark.createDataFrame([("capped", 10, lowest + 5), ("capped", 10, 7), ("large", 500, lowest), ("large", 500, 9)],
                                  "source string, size long, ticket long")
    weights = spark.createDataFrame([("capped", 9.0), ("large", 1.0)], "source string, weight double")
    for docs, copies in ((sized, 3), (sized.where("source = 'capped'"), 1)):
        plan = source_mixing.mixing_plan(docs, weights, 3)
        taken = source_mixing.with_copies(docs, plan, 3).where("source = 'capped'").collect()
        assert [r["copies"] for r in taken] == [copies, copies]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.similar_documents(none).isEmpty()
    assert passage_dedup.remove_repeats(none).isEmpty()
    assert quality_rules.judge_quality(none).isEmpty()
    assert source_mixing.mix_report(none).isEmpty()
    assert decontamination.decontaminate(none, items).isEmpty()
    assert token_files.encode_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).isEmpty()
