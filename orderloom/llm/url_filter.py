"""Filter page addresses by host rules and a weighted vocabulary.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Addresses without a rule are
searched for the vocabulary with one Aho-Corasick pass. A term counts where no
letter or digit adjoins it. The weights of the different terms found are added:
a strict term is heavy enough to block an address by itself, soft terms only in
company. The vocabulary can come from a table of terms and weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that block an address by themselves.
STRICT_TERMS = ("adult", "bets", "casino", "camgirls", "escort", "hentai", "malware", "phishing", "pills", "porn", "pornhub", "spam", "viagra", "warez", "xxx")
# Terms that are common in harmless addresses and only tell in company.
SOFT_TERMS = ("ads", "bet", "bonus", "cheap", "crack", "dating", "download", "farm", "free", "hot", "jackpot", "keygen", "loan", "poker", "promo", "sex", "slots", "torrent", "track", "tracker", "win")
BLOCKED_AT = 2.0  # weight of an address that is blocked; a term of this weight is strict
VOCABULARY = dict.fromkeys(SOFT_TERMS, 1.0) | dict.fromkeys(STRICT_TERMS, BLOCKED_AT)
# Text of the largest vocabulary that is sent to the workers.
VOCABULARY_BYTES = 16 << 20

# (host and path, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def read_vocabulary(terms: DataFrame, most_bytes: int = VOCABULARY_BYTES) -> dict[str, float]:
    """Weights by lower-cased term from a table with the columns term and weight.

    Of a repeated term the highest weight counts. Rows with a null, an empty term
    or a weight that isn't above zero are left out. A table with more than
    `most_bytes` of text is refused before it is collected.
    """
    weighed = terms.select(F.lower("term").alias("term"), F.col("weight").cast("double").alias("weight")).filter("term != '' and weight > 0 and not isnan(weight)")
    weighed = weighed.groupBy("term").agg(F.max("weight").alias("weight"))
    size = weighed.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the vocabulary has {size} bytes of text, more than {most_bytes}")
    return {row.term: row.weight for row in weighed.collect()}


def term_automaton(vocabulary: Mapping[str, float]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    return terms


def terms_of(url: str | None, terms: ahocorasick.Automaton) -> dict[str, float]:
    """Weights of the different terms of an address, whole words only."""
    text, found = (url or "").lower(), {}
    if len(terms):
        for end, (term, weight) in terms.iter(text):
            start = end - len(term)
            if not (start >= 0 and text[start].isalnum()) and not text[end + 1 : end + 2].isalnum():
                found[term] = weight
    return found


def with_url_verdict(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    vocabulary: Mapping[str, float] = VOCABULARY,
    blocked_at: float = BLOCKED_AT,
    column: str = "judged",
) -> DataFrame:
    """Add a struct of host, path, rule, strict_terms, soft_terms, weight and verdict for every `url`.

    Null addresses and those without `://` have an empty host and path and fit
    no rule; the vocabulary still judges their text. An input column named
    `column` is replaced.
    """

    @F.pandas_udf("strict_terms int, soft_terms int, weight double")
    def terms_in(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = term_automaton(vocabulary)  # once for each task
        for urls in batches:
            found = [list(terms_of(url, terms).values()) for url in urls]
            strict = [sum(weight >= blocked_at for weight in weights) for weights in found]
            soft = [len(weights) - n for weights, n in zip(found, strict)]
            yield pd.DataFrame({"strict_terms": strict, "soft_terms": soft, "weight": [math.fsum(weights) for weights in found]})

    found = terms_in("url")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule = fitting_rule(host, path, rules)
    by_terms = F.when(found["weight"] >= blocked_at, "block").otherwise("allow")
    judged = {"host": host, "path": path, "rule": rule["rule"], "strict_terms": found["strict_terms"], "soft_terms": found["soft_terms"], "weight": found["weight"], "verdict": F.coalesce(rule["verdict"], by_terms)}
    return pages.withColumn(column, F.struct(*[value.alias(name) for name, value in judged.items()]))
