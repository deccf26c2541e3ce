"""Licence scans: a trained classifier of paragraphs names the licence family, a comparison with templates confirms it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.storage import stored

#: Notices by which public licences are commonly declared, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "bsd": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
#: Notices of no public family, from which the classifier learns what an unknown licence reads like.
UNKNOWN = ["All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
           "This material is licensed under the terms of a separate agreement.", "Use is subject to licence terms.",
           "Licensed under the terms of the accompanying licence file.", "Licensed for internal use only.", "Released under a proprietary license.",
           "Distributed under the license found in the root directory of this project.",
           "All rights reserved.", "Licensed under the License.", "Released under the License.", "Distributed under the License.", "Licensed under the Eclipse Public License, version 2.0.",
           "This work is licensed under the License.", "This library is licensed under the License.", "This software is released under the License.", "This program is licensed under the License."]
#: Licence identifiers of one-line SPDX notices, by family.
SPDX = {"apache": ["Apache-2.0"], "mit": ["MIT"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "gpl": ["GPL-2.0-only", "GPL-3.0-or-later"], "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later"],
        "mpl": ["MPL-2.0"], "cc-by": ["CC-BY-3.0", "CC-BY-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"], "cc0": ["CC0-1.0"],
        "unknown": ["ISC", "Zlib", "BSL-1.0", "EPL-2.0", "Artistic-2.0", "Unlicense"]}
NONE = "none"


def word_pairs(text: Column) -> Column:
    """Distinct pairs of successive words in lower case; "license" stands alone, so that a licence of any name has it."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pair = lambda a, b: F.when(b.isin("license", "licence"), "license").otherwise(F.concat_ws(" ", a, b))
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), pair))


def paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def notices(docs: DataFrame) -> DataFrame:
    """Templates with their family and distinct word pairs."""
    texts = {f: [*own, *(f"SPDX-License-Identifier: {i}" for i in SPDX[f])] for f, own in {**TEMPLATES, "unknown": UNKNOWN}.items()}
    rows = [F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, own in texts.items() for t in own]
    return docs.sparkSession.range(1).select(F.inline(F.array(*rows))).withColumn("pairs", word_pairs(F.col("text")))


def template_match(templates: str, pairs: str, length: Column) -> Column:
    """The largest share of the shorter text's pairs that a paragraph of `length` pairs has in common with a template.

    A text of fewer than three pairs counts as three: one pair in common is no likeness.
    """
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect(t, pairs)) / F.greatest(F.least(F.size(t), length), F.lit(3))))


def train(docs: DataFrame, most_negatives: int = 4000, least_likeness: float = 0.4) -> tuple[list[str], list[str], list[list[float]], list[float], float]:
    """Fit the classifier: vocabulary, families, coefficients, intercepts and the least chance that names a family.

    Examples are the templates and their parts; counterexamples are at most about `most_negatives` paragraphs of the
    corpus that share few pairs with any template, and less than `least_likeness` of the shorter text: a short notice
    has few pairs too. The whole notices weigh as much as all counterexamples, few as they are. A fifth of the parts is held out: the least chance is what 99 of
    100 of them reach, so that a paragraph below it is of an unknown family.
    """
    templates = notices(docs)
    size = F.size("pairs")
    # Runs of at least four pairs, or the whole notice.
    runs = templates.select("family", F.col("pairs").alias("notice"), F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(size - 3, F.lit(1))), lambda i: F.array(
        F.slice("pairs", i, 4), F.slice("pairs", i, 8), F.slice("pairs", i, size))))).alias("pairs")).select("family", "pairs", (F.col("pairs") == F.col("notice")).alias("whole")).distinct()
    known = [r[0] for r in templates.select(F.explode("pairs")).distinct().collect()]
    sample = docs.filter(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 30)) < int(min(1.0, most_negatives / 4 / max(1, docs.count())) * (1 << 30)))
    negatives = paragraphs(sample).select(F.lit(NONE).alias("family"), word_pairs(F.col("text")).alias("pairs"))
    negatives = negatives.join(F.broadcast(templates.agg(F.collect_list("pairs").alias("templates")))).filter(template_match("templates", "pairs", size) < least_likeness).drop("templates")
    negatives = negatives.withColumn("pairs", F.filter("pairs", lambda p: p.isin(known))).filter(F.size("pairs") < 3).limit(most_negatives)
    # Ordinary text also holds single pairs of each notice.
    single = templates.select(F.lit(NONE), F.explode("pairs").alias("p")).select(F.lit(NONE).alias("family"), F.array("p").alias("pairs"))
    empty = templates.select(F.lit(NONE).alias("family"), F.array().cast("array<string>").alias("pairs"))
    others = negatives.union(single).union(empty).withColumn("whole", F.lit(False))
    rows = stored(runs.union(others), "licence-examples").withColumn("held", (F.col("family") != NONE) & ~F.col("whole") & (F.pmod(F.xxhash64("pairs"), F.lit(5)) == 0) & (F.size("pairs") > 4))
    whole, against = rows.agg(F.count_if("whole"), F.count_if(F.col("family") == NONE)).first()
    rows = rows.withColumn("weight", F.when(F.col("whole"), against / whole).otherwise(1.0))
    labels = StringIndexer(inputCol="family", outputCol="label").fit(rows)
    vectors = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(rows)
    data = vectors.transform(labels.transform(rows))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, weightCol="weight").fit(data.filter("not held"))
    names = labels.labels
    from pyspark.ml.functions import vector_to_array
    right = model.transform(data.filter("held")).select(F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("p"))
    least = right.agg(F.percentile("p", F.lit(0.01))).first()[0]
    return vectors.vocabulary, names, model.coefficientMatrix.toArray().tolist(), model.interceptVector.toArray().tolist(), min(0.6, max(0.3, least or 0.5))


def scan_licences(docs: DataFrame, *, least_match: float = 0.6, least_likeness: float = 0.4) -> DataFrame:
    """Find the paragraphs of all documents (doc_id, text) that declare a licence.

    Each distinct word pair of a paragraph that the classifier knows adds its weights; a family is named where its
    chance is high enough and the paragraph and a template of that family share `least_match` of the shorter one's
    pairs or more. Other text that the classifier takes for a licence is `unknown` if it shares at least
    `least_likeness` with a notice; with less, it is ordinary text.

    Lines are paragraphs; those of a wrapped notice are put together. Returns doc_id, paragraph and last_paragraph (from
    0), family, chance and template_match, a row for each notice. Null and
    empty texts have none; rows that repeat give repeated findings; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    vocabulary, names, coefficients, intercepts, least = train(docs)
    spark = docs.sparkSession
    # A few hundred pairs with a weight for each family.
    weights = F.broadcast(spark.createDataFrame([(pair, *(row[i] for row in coefficients)) for i, pair in enumerate(vocabulary)], "pair string, " + ", ".join(f"w{k} double" for k in range(len(names)))))
    found = paragraphs(docs.withColumn("doc_id", F.struct("doc_id", F.monotonically_increasing_id().alias("row")))).select("doc_id", "paragraph", word_pairs(F.col("text")).alias("pairs"))
    found = found.select("doc_id", "paragraph", F.size("pairs").alias("length"), F.explode("pairs").alias("pair")).join(weights, "pair")
    sums = found.groupBy("doc_id", "paragraph").agg(F.first("length").alias("length"), F.collect_set("pair").alias("pairs"), *(F.sum(f"w{k}").alias(f"w{k}") for k in range(len(names))))
    powers = F.array(*(F.exp(F.col(f"w{k}") + b) for k, b in enumerate(intercepts)))
    scored = sums.withColumn("powers", powers).withColumn("total", F.aggregate("powers", F.lit(0.0), lambda a, x: a + x))
    chance = lambda name: F.element_at("powers", names.index(name) + 1) / F.col("total")
    best = F.array_max(F.array(*(F.struct(chance(f).alias("chance"), F.lit(f).alias("family")) for f in names if f != NONE)))
    templates = F.broadcast(notices(docs).groupBy("family").agg(F.collect_list("pairs").alias("templates")))
    scored = scored.filter(chance(NONE) < 0.5).select("doc_id", "paragraph", "length", "pairs", best.alias("best")).select("doc_id", "paragraph", "length", "pairs", "best.*")
    matched = scored.join(templates, "family").withColumn("template_match", template_match("templates", "pairs", F.col("length")))
    named = (F.col("chance") >= least) & (F.col("template_match") >= least_match)
    lines = matched.filter(F.col("template_match") >= least_likeness).select("doc_id", "paragraph", F.when(named, F.col("family")).alias("family"), "chance", "template_match")
    return whole_notices(lines).select("doc_id.doc_id", "paragraph", "last_paragraph", "family", "chance", "template_match")


def whole_notices(lines: DataFrame, most_between: int = 2) -> DataFrame:
    """Put the lines of each wrapped notice together: lines at most `most_between` lines apart that name one family, or none.

    The line with the best match speaks for the notice; one without any named line is `unknown`.
    """
    order = Window.partitionBy("doc_id").orderBy("paragraph")
    named = F.last("family", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("paragraph") - F.lag("paragraph").over(order) > most_between + 1) | (F.col("family") != named), F.lit(False))
    parts = lines.withColumn("starts", starts.cast("int")).withColumn("notice", F.sum("starts").over(order))
    best = F.max(F.struct(F.col("family").isNotNull().alias("named"), "template_match", "chance", "family")).alias("best")
    found = parts.groupBy("doc_id", "notice").agg(F.min("paragraph").alias("paragraph"), F.max("paragraph").alias("last_paragraph"), best)
    return found.select("doc_id", "paragraph", "last_paragraph", F.coalesce("best.family", F.lit("unknown")).alias("family"), "best.chance", "best.template_match")
