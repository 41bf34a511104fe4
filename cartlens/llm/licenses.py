"""Which licence a file is under: by its own notice, or else by the nearest licence file above it.

Notices are compared with templates by the cosine of their TF-IDF vectors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.license_templates import common_licenses
from cartlens.llm.texts import whole_text

#: A line that speaks of a licence, and the names of files that license a whole directory.  Lines that only name the holder say nothing of it.
NOTICE_LINE = r"(?i)licen[cs]|spdx|creative commons|permission (is hereby granted|to use)|redistribution|copyright (notice|holder)"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: The licence expression after an SPDX tag, and what tells later versions of a licence from only that one.
SPDX_TAG = r"SPDX-License-Identifier:\s*(\(*\w[\w.+-]*\)*( +(AND|OR|WITH) +\(*\w[\w.+-]*\)*)*)"
SPDX_RANGE = r"(-only|-or-later|\+)(?=[ )]|$)"
_TERM = r"[^\p{L}\p{N}]+"


def _template_vectors(templates: Mapping[str, Sequence[str]]) -> tuple[list[str], dict[str, tuple[float, list[float]]], float]:
    """The licence of each vector; for each term its IDF and its weight in each unit vector; and the IDF of a term in none.

    Each text is a vector as a whole, and another by its lines that speak of a licence.
    """
    texts = [(name, part) for name, found in templates.items() for text in found for part in dict.fromkeys(
        [text, "\n".join(line for line in text.split("\n") if re.search(NOTICE_LINE, line))]) if part]
    words = [Counter("".join(c if c.isalnum() else " " for c in text.lower()).split()) for _, text in texts]
    spread = Counter(term for found in words for term in found)
    idf = {term: math.log((1 + len(words)) / (1 + n)) + 1 for term, n in spread.items()}
    weights = [{t: (1 + math.log(n)) * idf[t] for t, n in found.items()} for found in words]
    norms = [math.sqrt(sum(w * w for w in found.values())) for found in weights]
    return [name for name, _ in texts], {t: (idf[t], [found.get(t, 0.0) / norm for found, norm in zip(weights, norms)]) for t in idf}, \
        math.log(1 + len(words)) + 1


def notices(files: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, least: float = 0.5) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of each file with a notice that is like a template.

    The lines that speak of a licence are compared, wherever they stand in the
    text; a licence file is also compared as a whole.  ``templates`` has the texts
    of each licence, by default those of the common ones.  An SPDX tag names the
    licence itself, whether it has a template or not.
    """
    text = whole_text()
    lines = F.array_join(F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE_LINE)), "\n")
    passages = F.array_compact(F.array(F.struct(F.lit(0).alias("part"), lines.alias("passage")), F.when(
        F.col("path").rlike(LICENSE_FILE), F.struct(F.lit(1).alias("part"), text.alias("passage")))))
    terms = files.where(F.col("path").isNotNull() & text.rlike(NOTICE_LINE)).select("path", F.inline(passages)) \
        .select("path", "part", F.explode(F.split(F.lower("passage"), _TERM)).alias("term")).where("term <> ''") \
        .groupBy("path", "part", "term").agg(F.count(F.lit(1)).alias("n"))
    names, vectors, unknown = _template_vectors(common_licenses() if templates is None else templates)
    table = files.sparkSession.createDataFrame([(t, i, w) for t, (i, w) in vectors.items()], "term string, idf double, weights array<double>")
    weight = (1 + F.log("n")) * F.coalesce("idf", F.lit(unknown))
    scored = terms.join(F.broadcast(table), "term", "left").groupBy("path", "part").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        *[F.coalesce(F.sum(weight * F.col("weights")[k]), F.lit(0.0)).alias(f"t{k}") for k in range(len(names))])
    best = F.array_max(F.array(*[F.struct((F.col(f"t{k}") / F.col("norm")).alias("similarity"), F.lit(name).alias("license"))
                                 for k, name in enumerate(names)]))
    tagged = files.where(F.col("path").isNotNull() & text.contains("SPDX-License-Identifier:")).select("path", F.struct(
        F.lit(1.0).alias("similarity"), F.regexp_replace(F.regexp_extract(text, SPDX_TAG, 1), SPDX_RANGE, "").alias("license")).alias("best"))
    found = scored.select("path", best.alias("best")).union(tagged.where("best.license <> ''"))
    return found.groupBy("path").agg(F.max("best").alias("best")).where(F.col("best.similarity") >= least) \
        .select("path", "best.license", "best.similarity")


def scan_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, least: float = 0.5) -> DataFrame:
    """Per row of ``files`` (path, text): ``path``, ``license``, ``similarity`` and ``inherited_from``.

    A file without a notice of its own takes the licence of the licence file in the
    nearest directory above it; ``inherited_from`` is that directory, '' the top.
    Of several licence files in a directory the most similar counts.  Where none is
    found all three are null.  Rows with equal paths are parts of one file, each
    with the file's result; a null path has no licence.
    """
    directory = F.regexp_extract("path", "^(.*)/", 1)
    own = notices(files, templates, least)
    licensed = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory.alias("above")) \
        .agg(F.max(F.struct("similarity", "license")).alias("found"))
    # Directories are few beside files, so the walk up the tree is made once for each.
    parts = F.split("directory", "/")
    ancestors = files.where("path is not null").select(directory.alias("directory")).distinct().select("directory", F.explode(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(
            depth.alias("depth"), F.array_join(F.slice(parts, F.lit(1), depth), "/").alias("above")))).alias("up")) \
        .select("directory", "up.depth", "up.above")
    nearest = ancestors.join(licensed, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "found")).alias("nearest"))
    rows = files.select("path", directory.alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    return rows.select(
        "path", F.coalesce("license", "nearest.found.license").alias("license"),
        F.coalesce("similarity", "nearest.found.similarity").alias("similarity"),
        F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"))
