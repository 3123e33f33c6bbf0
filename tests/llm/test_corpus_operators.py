"""Corpus operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from sensor_analytics.llm import (decontamination, license_scan, line_dedup, near_duplicates, packing,
                                  quality_classifier, quality_rules, repeated_bytes, toxicity, web_archive)
from sensor_analytics.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorstu", k=rng.randint(2, 8))) for _ in range(words))


# Invented texts: copies, near copies, shared passages, special tokens, blanks
# and nulls.
PASSAGE = prose(1, 80)
TEXTS = [
    None, "", "  \n\t ", "one", prose(2, 300), prose(2, 300), prose(2, 300) + " end", PASSAGE,
    prose(3, 40) + "\n" + PASSAGE + "\n" + prose(4, 40), "Short line\n" + PASSAGE + "\n\nlast",
    "a b " * 500, "naïve 你好 \U0001f600 " * 40, prose(5, 30_000), "x" * 3000,
    "a <|endoftext|> b<|endoftext|><|endoftext|>\n\n <|endoftext|>s <|endoftext",
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0. mit license",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(TEXTS)]
    # a repeated row, and rows without an id; columns that clash with results
    rows += [rows[4], (None, PASSAGE, None, None, None), (None, None, None, None, None)]
    clashes = ("n_words", "Score", "_row_key", "_runs", "_hits", "_found", "_scores", "kept_id", "kept_hash")
    return spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("clash").alias(name) for name in clashes])


def all_rows(df):
    return [tuple(r) for r in df.collect()]


def letters(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own["token_ids"]]).tolist()
        assert ids == tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


# Long runs of blanks, which the fast encoder cannot take in one go.
BLANKS = "a" + " " * 1_200_000 + "b" + "\n" * 1_100_000 + "\t\t c"


def test_very_long_blanks_get_the_same_tokens(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, BLANKS, "en")], "doc_id long, text string, lang string")
    pieces = packing.pack_documents(docs).toPandas().sort_values("start")["token_ids"]
    ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces]).tolist()
    assert ids == tokenizer.encode(BLANKS, add_special_tokens=False).ids + [1]
    row = quality_rules.apply_quality_rules(docs).first()
    assert (row.n_words, row.word_chars, row.base_failed) == (3, 3, True)


def test_balancing_gives_near_equal_windows():
    lengths = np.random.default_rng(0).integers(1, 300, 400)
    sums = np.bincount(packing.balance(lengths, 20), lengths)
    assert len(sums) == 20 and sums.max() - sums.min() <= 20


def test_license_names_and_notices(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    last = found[len(TEXTS) - 1]
    assert (last.n_base, last.first_word, last.last_word) == (3, 3, 13)
    assert last.base_labels == ["apache", "mit"] and last.labels == ["apache", "apache-2.0", "mit"] and last.score == 1
    assert all(found[i].n_words == len(letters(t)) for i, t in enumerate(TEXTS))
    assert found[0].labels == [] and found[0].first_word is None and found[0].score == 0


@pytest.mark.parametrize("notice, label", [
    ("it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either "
     "version 2 of the License, or\n# (at your option) any later version.", "gpl-2"),
    ("it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either "
     "version 3 of the License, or\n * (at your option) any later version.", "gpl-3"),
    ("it under the terms of the GNU General Public License version 2 as\n * published by the Free Software Foundation.",
     "gpl-2"),
    ("it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; "
     "either\n * version 2.1 of the License, or (at your option) any later version.", "lgpl")])
def test_standard_gnu_notices_are_found(spark, notice, label):
    text = f"This program is free software; you can redistribute it and/or modify {notice}"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == sorted({label, *row.base_labels}) and row.score == 1
    assert row.base_labels == ([] if label == "lgpl" else ["gpl"])


# How projects really state their licences.
NOTICES = {
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "gpl,gpl-3",
    "it under the terms of the GNU Affero General Public License as published\nby the FSF": "agpl",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
    "granted, provided that": "isc",
    "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby "
    "granted, provided that": "isc",
    "Distributed under the Boost Software License, Version 1.0.": "boost",
    "made available under the terms of the Eclipse Public License 2.0": "epl",
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held "
    "liable for any damages": "zlib",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "ofl",
    "the author has waived all copyright and related or neighboring rights to this work": "cc0",
    "under a Creative Commons Attribution 4.0 International License": "cc-by",
    "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
    "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and": "mit-notice",
    "We license our staff to speak by the general public for any purpose": "",
}


def test_notices_of_many_licences(spark):
    docs = spark.createDataFrame([*enumerate(f"Some words. {text} More." for text in NOTICES)], "doc_id long, text string")
    found = {r.doc_id: ",".join(r.labels) for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(NOTICES))] == [*NOTICES.values()]


def test_license_names_match_brute_force(spark):
    rng = random.Random(8)
    pool = [w for name in license_scan.NAMES for w in name.split()] + ["and", "MIT License", "Gnu General Public LICENSE"]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(200)]
    rows = license_scan.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    for row in rows:
        words = letters(texts[row.doc_id])
        places = [(i, label) for name, label in license_scan.NAMES.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            sorted({label for _, label in places}))


def test_scores_leave_other_columns_alone(docs):
    chain = toxicity.ToxicityChain(["toxic"], {"gromble ": 0}, [np.array([2.0, -2.0])])
    for found in (toxicity.score_toxicity(docs, chain), license_scan.scan_licenses(docs),
                  line_dedup.drop_repeated_lines(docs)):
        assert {r["_found"] for r in found.collect()} == {r["_scores"] for r in found.collect()} == {"clash"}


def test_toxicity_chain_finds_held_out_abuse(spark):
    # made-up insults that stand for abusive words
    texts = [prose(i, 60) + (" gromble" if i % 4 == 0 else "") + (" snarfy" if i % 8 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0), int(i % 4 == 0)) for i in range(200)],
                                   "doc_id long, severe int, toxic int")
    chain = toxicity.train_chain(docs, labels, ["severe", "toxic"])
    scores = {r.doc_id: (r.severe, r.toxic) for r in toxicity.score_toxicity(docs, chain).collect()}
    assert all((scores[i][1] >= 0.5) == (i % 4 == 0) and (scores[i][0] >= 0.5) == (i % 8 == 0) for i in range(200, 400))
    assert scores[None][1] < 0.5
    untrained = toxicity.train_chain(docs, labels.limit(0), ["severe", "toxic"])
    assert toxicity.score_toxicity(docs, untrained).where("toxic > 0.01").count() == 0


def test_abuse_throughout_a_text_weighs_more_than_one_hit(spark):
    chain = toxicity.ToxicityChain(["toxic"], {"gromble ": 0}, [np.array([2.0, -2.0])])
    once, often = chain.score(pd.Series(["a gromble here", "Gromble " * 20]))[:, 0]
    assert once < 0.5 < often


def test_later_passages_go_and_first_ones_stay(docs):
    rows = [(r.doc_id, r.text, r.n_removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()]
    found = {i: (text, n) for i, text, n in rows if i is not None}
    assert len(rows) == len(TEXTS) + 3
    # the row without an id comes first, so it keeps the passage
    assert (None, PASSAGE, 0) in rows and found[7] == ("", 1)
    assert found[8] == (TEXTS[8].replace("\n" + PASSAGE, ""), 1) and found[9] == ("Short line\n\nlast", 1)
    assert found[5] == ("", 1) and found[4] == (TEXTS[4], 0) and found[0] == (None, 0) and found[2] == (TEXTS[2], 0)


def test_repeated_runs_go_from_their_first_to_their_last_line(spark):
    rng = random.Random(5)
    pool = [prose(100 + i, rng.choice([1, 2, 3, 9, 14])) for i in range(30)]
    texts = []
    for _ in range(40):
        at = rng.randrange(20)
        texts.append(pool[at:at + rng.randint(1, 9)] + [""] + rng.sample(pool[:at], min(at, 3)))
    runs = {}
    for d, lines in enumerate(texts):
        places = [i for i, line in enumerate(lines) if line]
        for a in range(len(places)):
            for b in range(a, len(places)):
                run = tuple(lines[i] for i in places[a:b + 1])
                if sum(len(line.split()) for line in run) >= 12:
                    runs.setdefault(run, []).append((d, places[a:b + 1]))
    gone = {(d, i) for found in runs.values() for d, lines in found[1:] for i in lines}
    docs = spark.createDataFrame([(d, "\n".join(lines)) for d, lines in enumerate(texts)], "doc_id long, text string")
    cleaned = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(docs, 12).collect()}
    assert gone and {d: [line for line in lines if line] for d, lines in cleaned.items()} == {
        d: [line for i, line in enumerate(lines) if line and (d, i) not in gone] for d, lines in enumerate(texts)}


def test_a_repeated_line_keeps_one_whole_passage(spark):
    docs = spark.createDataFrame([(1, "\n".join(["same two"] * 100))], "doc_id long, text string")
    row = line_dedup.drop_repeated_lines(docs).first()
    assert row.text == "\n".join(["same two"] * 25) and row.n_removed_lines == 75


def test_quality_trees_learn_junk(spark):
    texts = [prose(i, 80) if i % 2 else "# $ " * 60 for i in range(300)] + [None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scores)


def test_one_repeated_id_does_not_grow_the_training_sample(spark, monkeypatch):
    docs = spark.range(3000).select((F.col("id") % 3).alias("doc_id"), F.lit("a b").alias("text"))
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (3, 0)], "doc_id long, quality int")
    sizes = []
    monkeypatch.setattr(quality_classifier, "grow_trees", lambda x, y: sizes.append(len(y)))
    quality_classifier.train_quality(docs, labels)
    assert sizes and sizes[0] <= 3


def test_near_duplicates_match_brute_force(docs):
    def slow(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    few = docs.where("doc_id != 12 or doc_id is null")
    groups = near_duplicates.group_near_duplicates(few).collect()
    prints = {r.doc_id: r.fingerprint % 2 ** 64 for r in groups if r.doc_id is not None}
    assert prints == {i: slow(t) for i, t in enumerate(TEXTS) if i != 12}
    component = {r.doc_id: r.component_id for r in groups}
    assert component[5] == 4 and component[1] == component[2] == 0 and len(groups) == few.count()
    kept = near_duplicates.drop_near_duplicates(few)
    assert kept.columns == few.columns and kept.count() == len(set(component.values()))


def test_unrelated_documents_stay_whatever_their_ids(spark):
    rows = [(None, prose(20, 50)), (None, prose(21, 50)), (7, prose(22, 50)), (7, prose(23, 50)),
            (None, prose(24, 50)), (8, prose(24, 50))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(all_rows(kept), key=str) == sorted(rows[:4] + rows[5:], key=str)


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    values = np.unique(np.r_[values, values[:500] ^ np.uint64(5), values[:300] ^ np.uint64(1 << 40)])
    near = [(a, b) for a in values for b in values[np.bitwise_count(values ^ a) <= 2] if a < b]
    links = near_duplicates.shard_links(values, 2)
    parent = {v: v for v in values.tolist()}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links.tolist():
        parent[root(a)] = root(b)
    assert near and all(root(int(a)) == root(int(b)) for a, b in near)
    assert all(np.bitwise_count(np.uint64(a ^ b)) <= 6 for a, b in links.tolist())


def test_shards_keep_pairs_on_their_borders(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARD_SIZE", 64)
    values = np.unique(np.random.default_rng(8).integers(-2 ** 62, 2 ** 62, 1500))
    near = values[:700] ^ 3
    rows = spark.createDataFrame([(int(v),) for v in np.unique(np.r_[values, near])], "fingerprint long")
    roots = dict(all_rows(components.connected_components(near_duplicates.near_links(rows))))
    assert all(roots.get(int(a), a) == roots.get(int(b), b) for a, b in zip(values, near))


def test_shards_grow_in_number_without_end():
    splits = [near_duplicates.count_splits(n) for n in (0, 1, 4096, 4097, 2 ** 20, 2 ** 24, 2 ** 30, 2 ** 34)]
    assert splits == [0, 0, 0, 1, 8, 12, 15, 17]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    found = dict(all_rows(components.connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert all(found[i] == 0 for i in range(1, 61)) and all(found[i] == 100 for i in range(101, 140))


def test_quality_rules_count_exactly(docs):
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols, letters_in_words = re.findall(r"[#*$%&|<>]", text or ""), re.sub(r"[\x20\x09-\x0D]", "", text or "")
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert (found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines) == (
            len(letters_in_words), len(symbols), len(lines) - len(set(lines)))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[4].kept and not found[10].kept and not found[0].kept


def test_archive_round_trip(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "你\r\n\r\n" * 50]
    pages = spark.createDataFrame([(i, f"http://{'ab'[i % 2]}.example.org/{i // 3}?q=1" if i else None, html[i % 5])
                                   for i in range(1300)], "page_id long, url string, html string")
    folder = f"{spark.sparkContext.getCheckpointDir() or '/tmp'}/archive-{random.random()}"
    files = web_archive.write_index(web_archive.write_archive(pages, folder), folder)
    wanted = pages.where("page_id in (0, 4, 5)")
    some = web_archive.read_records(web_archive.find_captures(wanted, folder, files), folder).collect()
    urls = {r.url or "" for r in wanted.collect()}
    assert {r.page_id for r in some} == {r.page_id for r in pages.collect() if (r.url or "") in urls}
    every = {r.page_id: r for r in web_archive.read_records(
        web_archive.find_captures(pages, folder, files), folder).collect()}
    assert len(every) == 1300 and sum(r.record_type == "response" for r in every.values()) == 3
    assert every[0].refers_to == 1298 and every[1].payload_bytes == 0


@pytest.mark.parametrize("url", [
    "http://a.example.org/x?q=1%20b", "http://bücher.example/straße?q=你", "two words\r\nand: a line", '"', "", None])
def test_records_return_urls_as_given(url):
    for refers_to in (None, 7):
        record = web_archive.parse_record(web_archive.warc_record(3, url, b"<p>a</p>", refers_to))
        assert record[:3] == (3, url, 8) and record[5] == refers_to


def test_captures_of_one_url_are_found_by_many_tasks(spark):
    pages = spark.range(8000).selectExpr("id page_id", "'http://a.example.org/' url", "'' html")
    folder = f"{spark.sparkContext.getCheckpointDir() or '/tmp'}/archive-{random.random()}"
    files = web_archive.write_index(web_archive.write_archive(pages, folder), folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = web_archive.find_captures(pages, folder, files).select(F.spark_partition_id().alias("task"), "offset")
        tasks = Counter(r.task for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks.values()) == 8000 and len(tasks) > 1


@pytest.mark.parametrize("common", [repeated_bytes.COMMON, 1])
def test_repeated_bytes_match_brute_force(docs, common):
    few = docs.where("doc_id != 12 or doc_id is null")
    rows = few.collect()
    texts = [(r.text or "").encode() for r in rows]
    starts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    expected = []
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        expected.append((str(row.doc_id), len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_bytes.remove_repeated_bytes(few, common=common).select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert sorted(all_rows(found)) == sorted(expected)


def test_nearly_equal_bytes_are_not_repeated(spark):
    # random letters; each copy differs in two neighbouring bytes, whose sum stays
    draw = random.Random(5)
    texts = []
    for at in range(150, 250):
        text = bytearray(draw.choices(range(98, 122), k=400))
        texts.append(text.decode())
        text[at] += 1
        text[at + 1] -= 1
        texts.append(text.decode())
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.agg(F.count("*"), F.sum("n_removed")).first() == (200, 0)


def test_repeated_bytes_far_inside_a_long_text(spark):
    # 401 equal letters hold two equal strings of 400; no other string repeats
    text = "".join(random.Random(6).choices("bcdefghijklmnopqrstuvwxyz", k=1_050_000))
    start = 2 ** 20 - 100
    text = text[:start] + "a" * 401 + text[start + 401:]
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert found.select("n_removed", "n_spans").first() == (401, 1)


def test_contamination_matches_brute_force(docs, spark):
    items = [(1, " ".join(PASSAGE.split()[10:40])), (2, "ONE"), (3, None), (None, prose(9, 20)), (5, "mit License!"),
             (6, " ".join(PASSAGE.split()[10:40]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, names = letters(text), set(), set()
        for name, item in items:
            item = letters(item)
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[k:k + size]:
                        hit.update(range(at, at + size))
                        names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(names)), i
        assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


@pytest.mark.parametrize("run", [
    packing.pack_documents, license_scan.scan_licenses, line_dedup.drop_repeated_lines,
    near_duplicates.group_near_duplicates, near_duplicates.drop_near_duplicates, quality_rules.apply_quality_rules,
    repeated_bytes.remove_repeated_bytes])
def test_empty_tables_give_no_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
