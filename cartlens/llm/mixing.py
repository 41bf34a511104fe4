"""Mix documents to target shares of domains, where each text belongs to the domains only to a degree.

A classifier fitted on labelled texts gives every document its chance for each
domain.  Projected-gradient least squares then finds how often to use each
document, so that the expected tokens of the domains meet their targets.  Each
step needs one sum per domain over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import with_text
from cartlens.session import ensure_checkpoint_dir

#: A token between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: What stands between the words that tell a domain, and how many words of the usual kind are added to each domain's.
NO_TERM, PRIOR_TERMS = r"[^\p{L}\p{N}]+", 100


def _dot(columns: list[Column], factors) -> Column:
    return reduce(add, [c * float(x) for c, x in zip(columns, factors)], F.lit(0.0))


def _terms() -> Column:
    """The case-folded runs of letters and digits of a text; some may be empty."""
    return F.explode(F.split(F.lower("text"), NO_TERM)).alias("term")


def domain_chances(docs: DataFrame, labelled: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """Per row: its id, ``n_tokens`` and ``p0``, ``p1``, ... (chance of each domain); and the domains' names in that order.

    ``labelled`` (id, domain) names the domain of some documents; a naive Bayes
    classifier over all their words is fitted on ``sample_rows`` of them, in order
    of their hashes.  Words that none of these has say nothing, and a text without
    any other has the domains' shares.  Without labelled texts there is no domain.
    """
    rows = with_text(docs, id_col, text_col=text_col)
    n_tokens = F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_tokens")
    chosen = labelled.where(F.col("domain").isNotNull() & F.col(id_col).isNotNull()) \
        .select(id_col, F.col("domain").cast("string").alias("domain")).orderBy(F.xxhash64(id_col), id_col, "domain").limit(sample_rows)
    sample = rows.join(F.broadcast(chosen), id_col).select("domain", "text").checkpoint()
    sizes = sample.groupBy("domain").count().orderBy("domain").collect()
    if not sizes:
        return rows.select(id_col, n_tokens), []
    domains, n = [r["domain"] for r in sizes], sum(r["count"] for r in sizes)
    columns = [f"c{d}" for d in range(len(domains))]
    counts = sample.select("domain", _terms()).where("term <> ''").groupBy("term").agg(
        *[F.count_if(F.col("domain") == name).alias(c) for c, name in zip(columns, domains)]).checkpoint()
    totals = [x or 0 for x in counts.agg(*[F.sum(c) for c in columns]).first()]
    # How much likelier a term is in a domain than in all, as if each domain had PRIOR_TERMS more terms of the usual kind.
    overall = reduce(add, map(F.col, columns)) / float(max(sum(totals), 1))
    gains = counts.select("term", *[F.log((F.col(c) / overall + PRIOR_TERMS) / float(total + PRIOR_TERMS)).alias(f"g{d}")
                                    for d, (c, total) in enumerate(zip(columns, totals))])
    terms = rows.select(F.monotonically_increasing_id().alias("_row"), id_col, n_tokens, "text").select("_row", id_col, "n_tokens", _terms())
    scored = terms.join(F.broadcast(gains), "term", "left").groupBy("_row", id_col, "n_tokens").agg(
        *[(F.coalesce(F.sum(f"g{d}"), F.lit(0.0)) + math.log(r["count"] / n)).alias(f"s{d}") for d, r in enumerate(sizes)])
    scored = scored.withColumn("top", F.greatest(*[f"s{d}" for d in range(len(domains))], F.lit(float("-inf"))))
    likely = [F.exp(F.col(f"s{d}") - F.col("top")) for d in range(len(domains))]
    return scored.select(id_col, "n_tokens", *[(x / reduce(add, likely)).alias(f"p{d}") for d, x in enumerate(likely)]), domains


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least_rate: float = 0.0,
                 tolerance: float = 1e-3, max_steps: int = 60, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often to use each document so that the domains' tokens have the shares ``targets``.

    Returns per row: its id, ``n_tokens``, ``domain`` (the likeliest), ``chance`` (of it),
    ``rate`` and ``copies`` (the rate rounded up or down by the id's hash, so that
    copies average to it).  The total is the least for which no domain shrinks.
    No rate is below ``least_rate``.  Domains without a target aim at nothing;
    targets without any text are left out.  Repeated rows get equal rates, and an
    empty table gives no rows.  Where no document has a label all rates are 1 and
    ``domain`` and ``chance`` are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, domains = domain_chances(docs, labelled, id_col=id_col, text_col=text_col)
    if not domains:
        return rows.select(id_col, "n_tokens", F.lit(None).cast("string").alias("domain"), F.lit(None).cast("double").alias("chance"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    rows = rows.checkpoint()
    chances = [F.col(f"p{d}") for d in range(len(domains))]
    sums = lambda table, rate: np.array(table.agg(*[F.coalesce(F.sum(F.col("n_tokens") * rate * p), F.lit(0.0)) for p in chances]).first(), dtype=float)
    mass = sums(rows, F.lit(1.0))
    shares = np.array([float(targets.get(d, 0)) for d in domains]) * (mass > 0)
    rates = rows.withColumn("rate", F.lit(1.0))
    if shares.sum() > 0:
        shares /= shares.sum()
        wanted = shares * np.max(mass[shares > 0] / shares[shares > 0])
        scale, now = np.maximum(mass, 1e-9), mass
        for step in range(1, max_steps + 1):
            gradient = (now - wanted) / scale  # relative errors: with them a step of 1 never overshoots
            if np.abs(gradient).max() < tolerance:
                break
            rates = rates.withColumn("rate", F.greatest(F.lit(float(least_rate)), F.col("rate") - _dot(chances, gradient)))
            if step % 10 == 0:
                rates = rates.checkpoint()
            now = sums(rates, F.col("rate"))
    best = F.greatest(*chances, F.lit(0.0))
    name = F.coalesce(*[F.when(p == best, F.lit(d)) for p, d in zip(chances, domains)])
    chosen = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return rates.select(id_col, "n_tokens", name.alias("domain"), best.alias("chance"), "rate",
                        (F.floor("rate") + (chosen < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``copies`` in ``rates`` says; rows without an id stay once."""
    copies = rates.where((F.col("copies") != 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("copies").alias("_copies"))
    times = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))
    return docs.join(copies, id_col, "left").withColumn("_copy", F.explode(times)).select(*docs.columns)
