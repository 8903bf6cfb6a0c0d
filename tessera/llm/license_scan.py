"""Find licence notices in texts by the positions of their rarest words.

Comparing every file with every template is wasteful, and single words such as "license" say
little. The scan counts in how many documents each template word occurs, keeps the rarest words of
every template as its index, and looks only at the places where one of them stands: each such word
says where the whole template would have to begin. A template counts when a second rare word agrees on
the place, a key phrase stands there word for word and enough of its other words do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once
from tessera.llm.tables import table, texts

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short licence statements: (label, words). Each place where the words stand counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Longer statements that name a licence and its version: (label, words). They count only word for word, too.
STATEMENTS = [
    ("agpl-3", "gnu affero general public license version 3"),
    ("agpl-3", "spdx license identifier agpl 3 0"),
    ("apache-2", "licensed under the apache license 2 0"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "spdx license identifier bsd 2 clause"),
    ("bsd", "spdx license identifier bsd 3 clause"),
    ("cc-by", "spdx license identifier cc by 4 0"),
    ("cc-by-sa", "spdx license identifier cc by sa 4 0"),
    ("cc0", "spdx license identifier cc0 1 0"),
    ("gpl-2", "gnu general public license v2"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-2", "spdx license identifier gpl 2 0"),
    ("gpl-3", "gnu general public license v3"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "spdx license identifier gpl 3 0"),
    ("isc", "spdx license identifier isc"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1"),
    ("lgpl-3", "gnu lesser general public license version 3"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("unlicense", "spdx license identifier unlicense"),
]

# Passages of common licences: (label, words, key phrases). One key phrase must stand word for word.
NOTICES = [
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ["except in compliance with the license"]),
    ("apache-2", "distributed on an as is basis without warranties or conditions of any kind either express or implied see the license for the specific language governing permissions and limitations", ["warranties or conditions of any kind", "specific language governing permissions"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["source and binary forms", "following conditions are met"]),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation", ["must reproduce the above copyright", "the following disclaimer in the documentation"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4 0"]),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ["creative commons attribution sharealike"]),
    ("cc0", "to the extent possible under law the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide", ["related and neighboring rights", "to the public domain worldwide"]),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ["gnu general public license"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ["for any purpose with or without fee"]),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["granted free of charge", "a copy of this software"]),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", ["copyright notice and this permission notice", "copies or substantial portions"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]
SHIFT = 3  # words by which parts of a notice may be out of place


def _words(docs: DataFrame) -> DataFrame:
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return texts(docs).select("doc_id", F.array_remove(F.split(lowered, _NO_WORD), "").alias("words"))


def _templates(phrases, statements, notices) -> list[dict]:
    """All texts to look for. ``keys`` are ``(distance from the start, words)``."""
    exact = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in statements]
    whole = [{"label": label, "words": text.split(), "keys": [(0, text.split())], "shift": 0, "base": base} for label, text, base in exact]
    for label, text, keys in notices:
        words = text.split()
        find = lambda phrase: next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        whole.append({"label": label, "words": words, "keys": [(find(k.split()), k.split()) for k in keys], "shift": SHIFT, "base": False})
    return whole


def word_rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """ln((N + 1) / (df + 1)) + 1 of each word over all documents. The result has one entry per
    template word, whatever the size of the corpus."""
    listed = F.array(*map(F.lit, vocabulary))
    rows = (_words(docs).select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect("words", listed))).alias("word"))
            .groupBy("word").count().collect())
    found = {r["word"]: r["count"] for r in rows}
    total = found.get("", 0)  # the empty word stands once for each document
    return {w: math.log((total + 1) / (found.get(w, 0) + 1)) + 1 for w in vocabulary}


def _string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _array(values, kind: str) -> str:
    return f"cast(array({', '.join(values)}) as array<{kind}>)"


def license_scan(docs: DataFrame, phrases=PHRASES, statements=STATEMENTS, notices=NOTICES, anchors: int = 4,
                 min_score: float = 0.7) -> DataFrame:
    """Licence statements in every row of ``docs`` (``doc_id, text``).

    ``n_base`` counts the places of the short ``phrases``, ``first_word`` and ``last_word`` are the smallest and
    largest start (null without one). ``labels`` adds those of ``statements``, which also stand word for word, and of
    ``notices``. A notice is found where two of its ``anchors`` rarest words stand at their distance from each
    other, one of its key phrases does too, and its words have ``min_score`` of its rarity; parts may be out of place
    by three words, so notices with added, lost or altered words are found. ``score`` is the best agreement of a
    statement, 0 without one. A null or empty text has no words and no labels; repeated rows give repeated results.
    """
    templates = _templates(phrases, statements, notices)
    vocabulary = sorted({w for t in templates for w in t["words"]})
    rarity = word_rarity(docs, vocabulary)
    index, records = [], []
    for number, t in enumerate(templates):
        ranked = sorted(range(len(t["words"])), key=lambda i: (-rarity[t["words"][i]], i))[:anchors if t["shift"] else 1]
        index += [(t["words"][i], number, i) for i in ranked]
        distinct = sorted(set(t["words"]))
        total = sum(rarity[w] for w in distinct)
        struct = lambda pairs, kind: f"array({', '.join(pairs)})" if pairs else f"cast(array() as array<{kind}>)"
        records.append("named_struct('label', {}, 'size', {}, 'shift', {}, 'base', {}, 'anchors', {}, 'keys', {}, 'words', {}, 'weights', {})".format(
            _string(t["label"]), len(t["words"]), t["shift"], str(t["base"]).lower(),
            struct([f"named_struct('i', {i}, 'word', {_string(t['words'][i])})" for i in ranked], "struct<i:int,word:string>"),
            struct([f"named_struct('i', {i}, 'phrase', {_array(map(_string, k), 'string')})" for i, k in t["keys"]], "struct<i:int,phrase:array<string>>"),
            _array(map(_string, distinct), "string"), _array((f"{rarity[w] / total!r}D" for w in distinct), "double")))
    rare = sorted({w for w, _, _ in index})
    postings = "map({})".format(", ".join(
        f"{_string(word)}, array({', '.join(f'named_struct({chr(39)}t{chr(39)}, {n}, {chr(39)}i{chr(39)}, {i})' for w, n, i in index if w == word)})" for word in rare))

    rows = with_once(_words(docs).withColumnRenamed("words", "w0"), F.col("w0"), "words").drop("w0")
    hits = with_once(rows, F.expr(
        f"array_compact(transform(words, (w, i) -> if(w in ({', '.join(map(_string, rare))}), i, null)))"), "hits")
    # Each rare word says where its templates would have to begin.
    places = with_once(hits, F.expr(f"""
        flatten(transform(hits, p -> transform(filter({postings}[words[p]], e -> e.i <= p),
            e -> named_struct('i', e.i, 'start', p - e.i, 'of', array({', '.join(records)})[e.t]))))"""), "places")
    near = "slice(words, greatest(c.start + {i} - c.of.shift, 0) + 1, 2 * c.of.shift + {n})"
    confirmed = with_once(places, F.expr(f"""
        filter(places, c ->
            (c.of.shift = 0 or exists(c.of.anchors, a -> a.i != c.i and array_contains({near.format(i='a.i', n=1)}, a.word)))
            and exists(c.of.keys, k -> exists(sequence(greatest(c.start + k.i - c.of.shift, 0), c.start + k.i + c.of.shift),
                                              at -> slice(words, at + 1, size(k.phrase)) = k.phrase)))"""), "confirmed")
    scored = with_once(confirmed, F.expr(f"""
        filter(transform(confirmed, c -> named_struct('start', c.start, 'label', c.of.label, 'base', c.of.base, 'exact', c.of.shift = 0,
            'score', least(1D, aggregate(zip_with(c.of.words, c.of.weights, (w, v) -> if(array_contains({near.format(i=0, n='c.of.size')}, w), v, 0D)),
                                         0D, (s, v) -> s + v)))), c -> c.exact or c.score >= {min_score!r}D)"""), "found")
    base = F.expr("array_distinct(filter(found, c -> c.base))")
    label_list = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda c: c["label"]))), ",")
    return (scored.select("doc_id", F.size("words").cast("bigint").alias("n_words"), base.alias("base"), "found")
            .select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
                    F.array_min("base.start").cast("bigint").alias("first_word"),
                    F.array_max("base.start").cast("bigint").alias("last_word"),
                    label_list(F.col("base")).alias("base_labels"), label_list(F.col("found")).alias("labels"),
                    F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return license_scan(table(spark, data_dir, "documents"))
