"""Find the licence that covers each file of a tree, from headers and licence files.

Statements that mention a licence are compared with template texts: both become
TF-IDF vectors over their words, with frequencies counted over all statements,
and the nearest template by cosine names the licence. Statements are the lines,
sentences and paragraphs of a text, so a notice is found whole even if it is
wrapped or partly a link, and also if other text surrounds it. Licence files are
also compared as a whole. A template only fits if it has the same telling words, such as
"NonCommercial" or "Affero", and no other version: a restricted licence that has no
template is none, not its free sister. A file without a
statement of its own takes the licence of the nearest directory above it that
has a licence file or an index page with one.

Null and empty texts state nothing but can inherit. Among equally near
templates, and among several licence files of a directory, the first name in
alphabetical order wins. Files with a null path inherit nothing. Repeated rows
get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.url_rules import with_host_and_path
from panelkit.session import ensure_checkpoint_dir

GNU_TERMS = ("This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1} Public License as "
             "published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version.")
MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TERMS = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
             "provided that the above copyright notice and this permission notice appear in all copies.")
#: Licence names (SPDX) and the usual words of their notices and texts; a licence may have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "ISC License"),
    ("ISC", ISC_TERMS),
    ("MIT", "Released under the MIT License"),
    ("MIT", MIT_TERMS),
    ("MIT", MIT_TERMS.partition(" and associated")[0]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
#: Names, versions and dates of the GNU licences.
GNU_LICENCES = (("GPL", "General", "2", "June 1991"), ("GPL", "General", "3", "29 June 2007"), ("LGPL", "Lesser General", "2.1", "February 1999"),
                ("LGPL", "Lesser General", "3", "29 June 2007"), ("AGPL", "Affero General", "3", "19 November 2007"))
#: Conditions of the Creative Commons licences, and their versions.
CC_CONDITIONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                 ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
#: Words that restrict, change or name a licence. A statement and its template must have the same of them.
TELLING_WORDS = (
    r"\bnc\b|non-?commercial", r"\bnd\b|no-?deriv", r"\bsa\b|share-?alike", r"affero|\bagpl", r"lesser|library general|\blgpl",
    r"any later version|or-later", r"\bapache\b", r"\bbsd\b", r"\bisc\b", r"\bmit\b", r"mozilla|\bmpl\b", r"\bgnu\b|gpl\b",
    r"creative commons|\bcc\b")
IDENTIFIER = r"spdx-license-identifier:\s*([a-z0-9.+-]+)"
#: The first number of one digit names the version, as in "Version 2.0" or "BY 4.0", but not in "3-Clause".
VERSION = r"(?<![\w.-])v?([1-9](?:\.[1-9])?)(?:\.0)?(?![\w-]|\.[0-9])"
MENTIONS = r"(?i)licen[cs]e|redistribution|permission is hereby granted|spdx"
LINE_BREAK = r"(?i)<br\s*/?>|\r\n?"
#: Tags that end a paragraph, and lines without words.
PARAGRAPH_BREAK = (r"(?i)</?(?:address|article|aside|blockquote|body|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr"
                   r"|html|li|main|nav|ol|option|p|pre|script|section|style|table|tbody|td|tfoot|th|thead|title|tr|ul)(?:[\s/][^>]*)?>"
                   r"|\n[^\p{L}\p{N}<\n]*(?=\n)")
INLINE_TAG = r"<[^>]*>"
SENTENCE_BREAK = r"(?<=[.;!?])\s+(?=[A-Z])"
LICENCE_NAME = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
LICENCE_FILE = r"(?i)^((licen[cs]e|copying|notice|readme|index)([.-].*)?)?$"


def templates_of(spark: SparkSession) -> DataFrame:
    """``licence`` and ``template`` for all known notices and texts."""
    rows = list(NOTICES)
    for short, name, version, date in GNU_LICENCES:
        licence = f"{short}-{version if '.' in version else version + '.0'}"
        rows += [(f"{licence}-only", f"This work is licensed under the GNU {name} Public License, version {version}"),
                 (f"{licence}-only", f"GNU {name} Public License Version {version}, {date}"),
                 *((f"{licence}-or-later", GNU_TERMS.format(*marks, version)) for marks in ((":", name, ","), (";", name, ";")))]
    for version in CC_VERSIONS:
        for short, name in CC_CONDITIONS:
            rows += [(f"CC-{short}-{version}", f"Licensed under CC {short} {version}"),
                     (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} International License")]
    rows += [(licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({licence for licence, _ in rows})]
    return spark.createDataFrame(rows, "licence string, template string")


def tells(text: str) -> Column:
    """What must be the same in a statement and its template: telling words, and an identifier if one is given."""
    plain = F.lower(F.col(text))
    return F.array(F.regexp_extract(plain, IDENTIFIER, 1), *(plain.rlike(words).cast("string") for words in TELLING_WORDS))


def terms(text: str) -> Column:
    """The words of ``text``; a dot or hyphen inside a word belongs to it."""
    return F.array_remove(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0)), "")


def statements(text: str) -> Column:
    """The distinct paragraphs, sentences and lines of ``text`` that mention a licence, without tags."""
    paragraphs = F.split(F.regexp_replace(text, LINE_BREAK, "\n"), PARAGRAPH_BREAK)
    plain = F.transform(F.filter(paragraphs, lambda p: p.rlike(MENTIONS)), lambda p: F.regexp_replace(p, INLINE_TAG, ""))
    parts = F.flatten(F.transform(plain, lambda p: F.concat(F.array(p), F.split(p, SENTENCE_BREAK), F.split(p, "\n"))))
    tidy = F.transform(F.filter(parts, lambda s: s.rlike(MENTIONS)), lambda s: F.trim(F.regexp_replace(s, r"\s+", " ")))
    return F.array_distinct(tidy)


def nearest_templates(statements: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """``statement``, ``licence`` and ``similarity`` of each distinct statement near a template."""
    words = statements.select("statement", F.explode(terms("statement")).alias("term")).groupBy("statement", "term").count()
    spread = words.groupBy("term").agg(F.count("*").alias("spread"))
    known = templates.select("template", F.explode(terms("template")).alias("term")).groupBy("template", "term").count()
    weight = F.col("count") / F.log(1 + F.coalesce("spread", F.lit(0)) + 1)
    weigh = lambda side: side.join(spread, "term", "left").withColumn("weight", weight)
    unit = lambda side, key: (
        weigh(side).withColumn("norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(key))))
        .select(key, "term", (F.col("weight") / F.col("norm")).alias("part")))
    a, b = unit(words, "statement"), unit(known, "template").withColumnRenamed("part", "other")
    near = a.join(b, "term").groupBy("statement", "template").agg(F.round(F.sum(F.col("part") * F.col("other")), 6).alias("similarity"))
    version = lambda text: F.regexp_extract(F.lower(text), VERSION, 1)
    same_version = (version("statement") == version("template")) | (version("template") == "") | (version("statement") == "")
    return (near.where((F.col("similarity") >= least) & (tells("statement") == tells("template")) & same_version).join(templates, "template")
            .groupBy("statement").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("best"))
            .select("statement", "best.licence", (-F.col("best.far")).alias("similarity")))


def scan_licences(files: DataFrame, templates: DataFrame | None = None, least: float = 0.4) -> DataFrame:
    """Per row of ``files`` (``file_id``, ``path``, ``text``) its licence and where it comes from.

    ``source`` is the file's own path or the directory it inherits from.
    """
    if templates is None:
        templates = templates_of(files.sparkSession)
    ensure_checkpoint_dir(files.sparkSession)
    whole = F.when(F.substring_index("path", "/", -1).rlike(LICENCE_NAME), F.array(F.trim(F.regexp_replace("text", r"\s+", " "))))
    stated = (files.where(F.col("text").rlike(MENTIONS)).select("file_id", "path", F.explode(F.array_union(
        statements("text"), F.coalesce(whole, F.array().cast("array<string>")))).alias("statement")).checkpoint())
    named = nearest_templates(stated.select("statement").distinct(), templates, least)
    own = (stated.join(named, "statement").groupBy("file_id", "path")
           .agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("best"))
           .select("file_id", "path", "best.licence", (-F.col("best.far")).alias("similarity")))

    place = F.regexp_extract("path", r"^(.*)/", 1)
    directories = (own.where(F.substring_index("path", "/", -1).rlike(LICENCE_FILE))
                   .groupBy(place.alias("directory")).agg(F.min("licence").alias("licence")))
    above = F.expr("transform(sequence(1, size(split(path, '/')) - 1), i -> array_join(slice(split(path, '/'), 1, i), '/'))")
    inherited = (files.where("path like '%/%'").select("path").distinct()
                 .select("path", F.explode(above).alias("directory")).join(directories, "directory")
                 .groupBy("path").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "licence")).alias("near")))

    mine = own.toDF("own_id", "own_path", "own_licence", "similarity")
    same = F.col("file_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path"))
    rows = files.select("file_id", "path").join(mine, same, "left")
    return (rows.join(inherited, "path", "left")
            .select("file_id", "path", F.coalesce("own_licence", "near.licence").alias("licence"), "similarity",
                    F.when(F.col("own_licence").isNotNull(), F.col("path")).otherwise(F.col("near.directory")).alias("source")))


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every page, with the addresses as the tree."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = F.concat("host", "path")
    files = (with_host_and_path(pages, "html")
             .select(F.col("page_id").alias("file_id"), F.when(path != "", path).alias("path"), F.col("html").alias("text")))
    return scan_licences(files).withColumnRenamed("file_id", "page_id")
