"""Licences recognised by the digest of their canonical text.

A text is put into a canonical form, in which two printings of one licence are equal:
copyright lines go, letters are lower-cased, equivalent spellings become one, and all
punctuation and blanks shrink to single spaces. Its digest is then looked up among the
digests of known licences by a hash join. Whole documents are looked up, and so is each
of their lines, since a document is mostly licensed by a one-line notice.

Defined cases: a NULL or empty text has no licence, nor has a text that is blank in
canonical form; repeated rows are answered each on its own. Other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment", "favour": "favor", "organisation": "organization", "whilst": "while", "noncommercial": "non commercial", "https": "http"}

#: Known texts: SPDX identifier, text. Full short licences, then the notices that stand for longer ones.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical(text: Column) -> Column:
    """The form in which equivalent texts are equal."""
    without_owner = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*$", "")
    found = F.concat(F.lit(" "), F.regexp_replace(F.lower(without_owner), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        found = F.replace(found, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(found)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Digest and canonical length of each known text."""
    form = canonical(F.col("text"))
    return spark.createDataFrame(known, "license string, text string").select(F.sha2(form, 256).alias("digest"), F.length(form).alias("size"), "license").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row: doc_id, digest of the whole text, the licence that it is, if any, and the licences of its lines.

    ``known`` is a list of licences as ``known_digests`` gives it: one row per text, however many documents there are.
    """
    longest = known.agg(F.max("size")).first()[0] or 0
    table = F.broadcast(known.select("digest", "license"))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    lines = rows.select("row", F.explode(F.split("text", "\n")).alias("line")).where("line RLIKE '[^ ]'").withColumn("line", canonical(F.col("line")))
    notices = lines.where(F.length("line").between(1, longest)).select("row", F.sha2("line", 256).alias("digest")).join(table, "digest").groupBy("row").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = rows.withColumn("form", canonical(F.col("text"))).select("doc_id", "row", F.when(F.length("form") > 0, F.sha2("form", 256)).alias("digest"))
    return whole.join(table, "digest", "left").join(notices, "row", "left").select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licence it is, or the licences its lines name."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"), known_digests(spark))
