"""Licence notices in text, found by the Dice coefficient over word bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Licences by SPDX name, with the notices that authors put on a work.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("BSD", "Released under the BSD License."),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
# Licences of one family differ in a word or a number, so each needs notices of its own.
for _name, _title, _version in [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
        (
            _name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} "
            f"Public License as published by the Free Software Foundation, either version {_version} of the License, or (at "
            "your option) any later version.",
        ),
    ]
for _parts in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
    _title = "Attribution" + _parts.replace("SA", "ShareAlike").replace("NC", "NonCommercial").replace("ND", "NoDerivatives")
    for _version, _port in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES += [
            (f"CC-BY{_parts}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_port} License."),
            (f"CC-BY{_parts}-{_version}", f"Licensed under CC BY{_parts} {_version}."),
        ]


def _normal(text: Column) -> Column:
    """Lower-case words with single spaces between them; line breaks stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _bigrams(passages: DataFrame) -> DataFrame:
    """Add ``bigrams``, the hashes of the word pairs in order, of passages that have any."""
    return (
        passages.withColumn("words", F.split(F.trim("passage"), "[ \n]+"))
        .where(F.size("words") > 1)
        .withColumn("bigrams", F.expr("transform(sequence(0, size(words) - 2), i -> xxhash64(words[i], words[i + 1]))"))
    )


def find(
    docs: DataFrame,
    least_dice: float = 0.8,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences named in each document.

    Compares every line, every paragraph and the parts of lines that are as
    long as a notice, without case and punctuation, with notices in common
    use. Where matches overlap, the best one counts. Returns the id,
    ``license``, ``dice`` (its best match, from ``least_dice`` to 1) and
    ``passages`` (how many match), one row per document and licence;
    documents without one, NULL and empty texts have none. Other columns are
    ignored.

    A match shares so many bigrams with its notice that it has at least one
    of any few of them. The few with the longest words, which are rare in
    other text, therefore lead to all matches through an equality join, and
    their places in the notice tell where the match begins.
    """
    spark = docs.sparkSession
    reach = least_dice / (2 - least_dice)
    known = _bigrams(
        spark.createDataFrame(templates, "license string, notice string").select("license", _normal(F.col("notice")).alias("passage"))
    )
    places = """array_sort(transform(filter(sequence(0, size(bigrams) - 1), i -> array_position(bigrams, bigrams[i]) = i + 1),
        i -> struct(-length(words[i]) - length(words[i + 1]) as rank, i as place, bigrams[i] as bigram)))"""
    known = (
        known.withColumn("template", F.array_distinct("bigrams"))
        .withColumn("few", F.expr(f"slice({places}, 1, size(template) - cast(ceil(size(template) * {reach} - 1e-9) as int) + 1)"))
        .select("license", "template", F.size("bigrams").alias("length"), F.expr("inline_outer(few)"))
        .drop("rank")
    )
    leads = {r["bigram"]: r["length"] for r in known.select("bigram", "length").orderBy("length").collect()}
    longest = max(leads.values(), default=0)
    most = int(longest / reach) + 1

    text = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"), _normal(F.col(text_col)).alias("text"))
    paragraphs = F.filter(F.split("text", r"\n *\n"), lambda p: F.contains(p, F.lit("\n")))
    passages = text.select(id_col, "_row", F.posexplode_outer(F.concat(F.split("text", "\n"), paragraphs)).alias("_passage", "passage"))
    passages = passages.withColumn("line", ~F.contains("passage", F.lit("\n")))
    listed = ", ".join(f"{b}L" for b in leads) or "NULL"
    # The outer forms keep Spark from filtering by these arrays first, which would compute the bigrams anew for each place.
    # Each hit keeps only the bigrams around it, so that a very long line is not copied for each.
    hits = f"""transform(filter(sequence(0, size(bigrams) - 1), i -> bigrams[i] in ({listed})), i -> struct(
        i as at, bigrams[i] as bigram, greatest(i - {longest}, 0) as base,
        slice(bigrams, greatest(i - {longest}, 0) + 1, {2 * longest}) as near))"""
    cut = _bigrams(passages).select(
        id_col, "_row", "_passage", "line", F.size("bigrams").alias("n"),
        F.expr(f"if(size(bigrams) <= {most}, bigrams, null)").alias("whole"), F.expr(f"inline_outer({hits})"),
    ).where("bigram is not null")
    spans = """filter(array(
        if(whole is not null, struct(0 as start, n as length, array_distinct(whole) as part), null),
        if(line, struct(greatest(at - place, 0) as start, length as length,
            array_distinct(slice(near, greatest(at - place, 0) - base + 1, length)) as part), null)), s -> s is not null)"""
    matches = (
        cut.join(F.broadcast(known), "bigram")
        .select(id_col, "_row", "_passage", "license", "template", F.expr(f"inline_outer({spans})"))
        .withColumn("dice", F.expr("2 * size(array_intersect(part, template)) / (size(part) + size(template))"))
        .where(F.col("dice") >= least_dice)
        .select(id_col, "_row", "_passage", "license", "start", "length", "dice")
        .distinct()
    )
    rank = "struct(dice, length, license, -start)"
    covered = matches.withColumn("word", F.expr("explode(sequence(start, start + length - 1))"))
    best = F.max(F.expr(rank)).over(Window.partitionBy("_row", "_passage", "word"))
    return (
        covered.withColumn("best", best == F.expr(rank))
        .groupBy(id_col, "_row", "_passage", "license", "start", "length", "dice")
        .agg(F.min("best").alias("best"))
        .where("best")
        .groupBy(id_col, "license")
        .agg(F.max("dice").alias("dice"), F.count("*").alias("passages"))
    )
