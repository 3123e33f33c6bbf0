"""Find licence notices in whole texts with a positional rare-token index.

Each licence template is a run of words. The index lists its rarest words,
judged by their document frequency in the corpus, with their places in the
template. A file's licence words are looked up in the index; where the places
of both rare words point to the same start, the words there are compared with
the template, and its mandatory key phrase must stand inside.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.llm.common import let, letter_words, unused_name, with_results
from sensor_analytics.sources.tables import table_path

# Names of licences: every place where these words follow each other counts.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Licence identifiers on the standard line that names them in source files.
IDENTIFIERS = {
    "apache 2 0": "apache-2.0", "mit": "mit", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "bsl 1 0": "boost", "mpl 2 0": "mpl", "ofl 1 1": "ofl",
    "epl 1 0": "epl", "epl 2 0": "epl", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "agpl 3 0": "agpl",
    "lgpl 2 0": "lgpl", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl",
    "cc0 1 0": "cc0", "cc by 4 0": "cc-by", "cc by sa 4 0": "cc-by-sa", "cc by nc 4 0": "cc-by-nc",
}
# Kinds of Creative Commons licences, as their full names spell them.
COMMONS = {
    "": "cc-by", "sharealike ": "cc-by-sa", "share alike ": "cc-by-sa",
    "noncommercial ": "cc-by-nc", "non commercial ": "cc-by-nc", "noderivatives ": "cc-by-nd",
    "noncommercial sharealike ": "cc-by-nc-sa", "noncommercial noderivatives ": "cc-by-nc-nd",
}
# Notices: words of the notice, its key phrase, and the label it adds. A
# notice may differ in some words, but never in its key phrase.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache license version 2 0", "apache-2.0"),
    ("licensed under the gnu general public license version 2", "license version 2", "gpl-2"),
    ("licensed under the gnu general public license version 3", "license version 3", "gpl-3"),
    ("licensed under the gnu lesser general public license", "lesser general public license", "lgpl"),
    ("licensed under cc by nc 4 0", "cc by nc", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc by sa", "cc-by-sa"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge", "mit-notice"),
    ("redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms", "bsd"),
    ("subject to the terms of the mozilla public license", "mozilla public license", "mpl"),
    ("this is free and unencumbered software released into the public domain",
     "unencumbered software released into the public domain", "unlicense"),
    # the notices that the GNU licences themselves recommend, and their variants
    *((f"under the terms of {name}", name, f"gpl-{version}") for version in (2, 3) for name in (
        f"the gnu general public license version {version}",
        f"version {version} of the gnu general public license",
        f"the gnu general public license as published by the free software foundation version {version}",
        f"the gnu general public license as published by the free software foundation either version {version}")),
    *((f"under the terms of {name}", name, "lgpl") for name in (
        "the gnu lesser general public license", "the gnu library general public license",
        "version 2 1 of the gnu lesser general public license", "version 3 of the gnu lesser general public license")),
    ("under the terms of the gnu affero general public license", "gnu affero general public license", "agpl"),
    ("under the terms of the eclipse public license", "eclipse public license", "epl"),
    ("distributed under the boost software license version 1 0", "boost software license", "boost"),
    ("licensed under the sil open font license version 1 1", "sil open font license", "ofl"),
    ("has waived all copyright and related or neighboring rights to", "waived all copyright and related", "cc0"),
    ("this software is provided as is without any express or implied warranty in no event will the authors be held liable",
     "is provided as is without any express or implied warranty", "zlib"),
    *((f"permission to use copy modify and {spread} this software for any purpose with or without fee is hereby granted",
       f"permission to use copy modify and {spread} this software for any purpose with or without fee", "isc")
      for spread in ("distribute", "or distribute")),
    # how the full licence texts begin
    *((title, title, label) for title, label in (
        ("gnu general public license version 2 june 1991", "gpl-2"),
        ("gnu general public license version 3 29 june 2007", "gpl-3"),
        ("gnu affero general public license version 3 19 november 2007", "agpl"),
        ("gnu lesser general public license version 2 1 february 1999", "lgpl"),
        ("gnu lesser general public license version 3 29 june 2007", "lgpl"),
        ("apache license version 2 0 january 2004", "apache-2.0"),
        ("mozilla public license version 2 0", "mpl"), ("eclipse public license v 2 0", "epl"))),
    *((name, name, label) for kind, label in COMMONS.items() for name in (
        f"creative commons attribution {kind}4 0 international", f"creative commons attribution {kind}3 0 unported")),
    *((line, line, label) for line, label in (
        (f"spdx license identifier {name}", label) for name, label in IDENTIFIERS.items())),
)
NOTICE_SHARE = 0.8
RARE_WORDS = 2

# Words, key phrase, label and least share of equal words of every template;
# names come first.
TEMPLATES = [(phrase.split(), phrase.split(), label, 1.0) for phrase, label in NAMES.items()] + [
    (notice.split(), key.split(), label, NOTICE_SHARE) for notice, key, label in NOTICES]
INDEX_TYPE = ("array<struct<words:array<string>,key_start:int,key_size:int,label:string,share:double,is_name:boolean,"
              "rare:array<struct<word:string,at:int>>>>")


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the templates, counted over
    all documents. One row per template word reaches the driver."""
    vocabulary = sorted({w for words, *_ in TEMPLATES for w in words})
    found = docs.select(F.explode(F.array_intersect(letter_words("text"), F.lit(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: -math.log1p(counts.get(w, 0)) for w in vocabulary}


def rare_word_index(rarity: dict[str, float]) -> list[dict]:
    """The templates, each with the rarest words of its key phrase and their
    places, the rarest first."""
    index = []
    for i, (template, key, label, share) in enumerate(TEMPLATES):
        first = next(at for at in range(len(template)) if template[at:at + len(key)] == key)
        ranked = sorted(range(len(key)), key=lambda at: (-rarity[key[at]], at))[:RARE_WORDS]
        index.append({"words": template, "key_start": first, "key_size": len(key), "label": label, "share": share,
                      "is_name": i < len(NAMES), "rare": [{"word": key[at], "at": first + at} for at in ranked]})
    return index


def _starts(hits: Column, rare: Column) -> Column:
    """Template starts on which the places of all its rare words agree."""
    def starts(r: Column) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == r["word"]), lambda h: h["at"] - r["at"])

    return F.aggregate(rare, starts(F.get(rare, F.lit(0))), lambda agreed, r: F.array_intersect(agreed, starts(r)))


def _matches(words: Column, hits: Column, template: Column) -> Column:
    """Places of a template with the share of its words that stand there; the
    key phrase must be complete."""
    def match(start: Column) -> Column:
        equal = F.transform(template["words"], lambda w, i: F.get(words, start + i).eqNullSafe(w))
        return F.struct(
            template["label"].alias("label"), template["is_name"].alias("is_name"), start.alias("start"),
            let(equal, lambda e: F.when(
                ~F.array_contains(F.slice(e, template["key_start"] + 1, template["key_size"]), F.lit(False)),
                F.size(F.filter(e, lambda x: x)) / F.size(e)).otherwise(0.0)).alias("share"))

    return F.filter(F.transform(_starts(hits, template["rare"]), match), lambda m: m["share"] >= template["share"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The documents with ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (smallest and largest start of a name,
    null without one), ``base_labels`` and ``labels`` (sorted label arrays,
    the latter with the labels of notices) and ``score``: the best share of a
    template found, 0 to 1.

    Null, empty and wordless texts have no labels; repeated rows get equal
    results; result columns replace input columns of the same name.
    """
    index = rare_word_index(word_rarity(docs))
    rare_words = F.lit(sorted({rare["word"] for template in index for rare in template["rare"]}))
    templates = F.from_json(F.lit(json.dumps(index)), INDEX_TYPE)

    def find(words: Column) -> Column:
        hits = F.transform(
            F.array_compact(F.transform(words, lambda w, i: F.when(F.array_contains(rare_words, w), i))),
            lambda i: F.struct(F.get(words, i).alias("word"), i.alias("at")))
        # most texts lack the rarest word of most templates
        return let(hits, lambda h: let(F.array_distinct(h["word"]), lambda present: F.flatten(F.transform(
            F.filter(templates, lambda t: F.array_contains(present, F.get(t["rare"], F.lit(0))["word"])),
            lambda t: _matches(words, h, t)))))

    name = unused_name(docs, "_found")
    found = docs.withColumn(name, let(letter_words("text"), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, rare_words), find(words)).alias("matches"))))
    matches = F.coalesce(F.col(name)["matches"], F.array())
    names = F.filter(matches, lambda m: m["is_name"])

    def labels(places: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"])))

    return with_results(found, {
        "n_words": F.col(name)["n_words"], "n_base": F.size(names).cast("long"),
        "first_word": F.array_min(F.transform(names, lambda m: m["start"])).cast("long"),
        "last_word": F.array_max(F.transform(names, lambda m: m["start"])).cast("long"),
        "base_labels": labels(names), "labels": labels(matches),
        "score": F.coalesce(F.array_max(F.transform(matches, lambda m: m["share"])), F.lit(0.0)),
    }).drop(name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences named in every stored document."""
    found = scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
