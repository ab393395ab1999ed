"""Licences of files, from notices in them and from licence files above them.

A notice is a line that speaks of a licence, a block of comment lines with such a line, or the
passage that begins with a licence's opening words; a licence file's whole text is one as well.
Notices are compared with templates by the cosine of TF-IDF vectors.  An SPDX line names its
licence exactly, so it is taken as stated and goes before other notices.  Files without a notice of
their own take the licence of the nearest directory above them that has a licence file.
Everything is joins and aggregates; equal notices are compared once, however many files
hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.llm.tables import stored

MIN_COSINE = 0.5
NOTICE = r"(?i)licen[sc]e|copyright|permission is hereby|redistribution and use in source"
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+](?: (?:OR|AND|WITH) [A-Za-z0-9.+-]*[A-Za-z0-9+])*)"
# Licences that are usually given in full, from their opening words to about their end.
PASSAGE = r"(?is)(?:permission is hereby granted|redistribution and use in source).{0,1400}"
# A licence's own title with its version, which begins its full text, over one line or two.
TITLE = (r"(?i)(?:gnu (?:(?:lesser |library |affero )?general public|free documentation) license|apache license|mozilla public license|"
         r"creative commons legal code)\s+(?:version [0-9.]*[0-9]|cc0 [0-9.]*[0-9] universal)")
COMMENT = r"[ \t]*(?:#|//|/?\*|--|;|%)"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)([.-][^/]*)?\z"

BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
             "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
             "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
             "distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission. ")
BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
           "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
           "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
           "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
           "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
           "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
           "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

GNU_HEADER = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
              "by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")

# The titles of licences that are usually given in full in a file of their own.
TITLES = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3"),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]

# How files usually state each licence, by SPDX identifier.
TEMPLATES = TITLES + [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_NAMES + BSD_END),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0 Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", GNU_HEADER.format(what="program", name="General Public License", version="2")),
    ("LGPL-2.1", GNU_HEADER.format(what="library", name="Lesser General Public License", version="2.1")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
            "and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
            "PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
            "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def template_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, text string")


def terms(text: Column) -> Column:
    """Words, numbers and versions in lower case, without punctuation at their ends."""
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.-]+|[.-]+(?=[^a-z0-9]|\z)"), lambda t: t != "")


def notices_of(text: Column) -> Column:
    """The lines, comment blocks of several lines, passages and first title of ``text`` that may state a licence."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE))
    # Lines that aren't comments divide the blocks.
    blocks = F.split(F.regexp_replace(text, rf"(?m)^(?!{COMMENT}).*$", "\0"), "\0")
    blocks = F.filter(F.transform(blocks, lambda b: F.trim(F.regexp_replace(b, rf"(?m)^{COMMENT}+", ""))),
                      lambda b: b.contains("\n"))
    # Wrapped lines may divide the words that a notice is known by.
    blocks = F.filter(F.transform(blocks, lambda b: F.regexp_replace(b, r"\s+", " ")), lambda b: b.rlike(NOTICE))
    title = F.filter(F.array(F.regexp_replace(F.regexp_extract(text, TITLE, 0), r"\s+", " ")), lambda t: t != "")
    return F.concat(lines, blocks, title, F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0)))


def compare_notices(notices: DataFrame, total: int, templates: DataFrame, min_cosine: float) -> DataFrame:
    """(notice, license, cosine): the closest template of each distinct notice, if close enough.

    ``notices`` has the distinct notices' digests (``notice``) and texts, and in how many files
    each is (``files``), ``total`` in all; term rarity counts all of them.
    """
    # A notice may be a very long text, so its terms carry only its digest.
    words = (notices.select("notice", "files", F.explode(terms(F.col("text"))).alias("term"))
             .groupBy("notice", "term").agg(F.first("files").alias("files"), F.count(F.lit(1)).alias("tf")))
    words = stored(words, "notice_terms")
    rarity = words.groupBy("term").agg((F.log((1 + F.lit(total)) / (1 + F.sum("files"))) + 1).alias("idf"))
    weights = words.join(rarity, "term").select("notice", "term", (F.col("tf") * F.col("idf")).alias("w"))

    known = (templates.select("license", F.xxhash64("text").alias("template"), F.explode(terms(F.col("text"))).alias("term"))
             .groupBy("license", "template", "term").agg(F.count(F.lit(1)).alias("tf")))
    unseen = F.log(1 + F.lit(total)) + 1
    known = stored(known.join(rarity, "term", "left")
                   .withColumn("v", F.col("tf") * F.coalesce("idf", unseen)).select("license", "template", "term", "v"), "template_terms")
    template_norm = known.groupBy("template").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("template_norm"))
    norm = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    # Templates are few, so their terms go to every executor.
    dot = (weights.join(F.broadcast(known), "term").groupBy("notice", "license", "template")
           .agg(F.sum(F.col("w") * F.col("v")).alias("dot")).join(F.broadcast(template_norm), "template").join(norm, "notice"))
    cosine = (F.col("dot") / (F.col("norm") * F.col("template_norm"))).alias("cosine")
    best = dot.select("notice", "license", cosine).groupBy("notice").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("notice", "best.license", "best.cosine").where(F.col("cosine") >= min_cosine)


def license_scan(files: DataFrame, templates: DataFrame, id_col: str = "doc_id", path_col: str = "path",
                 text_col: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per file: ``id_col``, ``path_col``, ``license``, ``cosine``, ``origin`` and ``origin_dir``.

    ``origin`` is ``own`` where a notice in the file matches (an SPDX line with cosine 1), ``inherited`` where the licence
    file of ``origin_dir`` applies, and null where no licence was found.  A null or empty
    text has no notice, a null path inherits nothing, and repeated rows of one id and path
    give one row.  An empty table gives an empty result.
    """
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    is_license = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE), F.lit(False))
    own = notices_of(F.col("text"))
    found = F.array_distinct(F.when(is_license, F.concat(own, F.array("text"))).when(F.col("text").rlike(NOTICE), own))
    stated = F.when(F.col("text").contains("SPDX-License-Identifier:"), F.nullif(F.regexp_extract("text", SPDX, 1), F.lit("")))
    notices = (rows.select("id", "path", is_license.alias("is_license"), stated.alias("stated"), F.explode_outer(found).alias("text"))
               .withColumn("notice", F.md5(F.col("text").cast("binary"))))
    distinct = (notices.where("notice IS NOT NULL").groupBy("notice")
                .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("files")))
    notices = stored(notices.drop("text"), "notices")
    total = notices.where("notice IS NOT NULL").count()
    matches = stored(compare_notices(distinct, total, templates, min_cosine), "matches")
    own = (notices.join(matches, "notice", "left").groupBy("id", "path", "is_license")
           .agg(F.max("stated").alias("stated"),
                F.max(F.when(F.col("cosine").isNotNull(), F.struct("cosine", "license"))).alias("own")))
    exact = F.when(F.col("stated").isNotNull(), F.struct(F.lit(1.0).alias("cosine"), F.col("stated").alias("license")))
    own = own.withColumn("own", F.coalesce(exact, "own"))
    directory = F.when(F.col("path").contains("/"), F.regexp_replace("path", r"/[^/]*\z", "")).otherwise(F.when(F.col("path").isNotNull(), ""))
    own = stored(own.select("id", "path", "is_license", directory.alias("dir"), "own"), "own_licenses")

    licensed = (own.where("is_license AND own IS NOT NULL").groupBy(F.col("dir").alias("origin_dir"))
                .agg(F.max("own").alias("above")))
    # Every directory with files is joined with all directories above it; the deepest wins.
    steps = F.split("dir", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (own.where("dir IS NOT NULL").select("dir").distinct()
               .select("dir", F.explode(F.array_distinct(above)).alias("origin_dir")).join(licensed, "origin_dir")
               .groupBy("dir").agg(F.max(F.struct(F.length("origin_dir").alias("depth"), "origin_dir", "above")).alias("nearest")))
    chosen = F.coalesce("own", "nearest.above")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("nearest").isNotNull(), "inherited")
    return (own.join(nearest, "dir", "left")
            .select(F.col("id").alias(id_col), F.col("path").alias(path_col), chosen["license"].alias("license"),
                    chosen["cosine"].alias("cosine"), origin.alias("origin"),
                    F.when(origin == "inherited", F.col("nearest.origin_dir")).alias("origin_dir")))
