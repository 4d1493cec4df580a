"""Judging page addresses by host rules and a weighted vocabulary.

Rules come first: the longest rule that fits a host (with its subdomains) and the
start of its path decides. Addresses without a rule are searched for all terms of
a vocabulary in one pass with an Aho-Corasick automaton. A hit counts only as a
whole word, between characters that are no letters or digits. One strict term, or
several different soft terms, block the address. The vocabulary is a text file with
``strict`` or ``soft`` and a term on each line; :func:`read_terms` reads another one.

An address that is null or has no ``://`` has no host and no path, fits no rule,
and is searched for terms as it stands. Rows are judged one by one, so repeated
rows get equal verdicts and an empty table an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_table

# Host and start of the path, with the verdict.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SOFT_HITS = 2
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")


def read_terms(path: Traversable | Path = files("sluice.llm") / "url_terms.txt") -> dict[str, tuple[str, ...]]:
    """The ``strict`` and ``soft`` terms of a vocabulary file, in lower case."""
    terms = {"strict": [], "soft": []}
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.strip() and not line.startswith("#"):
            kind, term = line.split(maxsplit=1)
            terms[kind].append(term.strip().lower())
    return {kind: tuple(found) for kind, found in terms.items()}


TERMS = read_terms()


@dataclass(frozen=True)
class UrlFilter:
    """Rules and vocabulary; the automaton is built where the filter is used."""

    rules: dict[str, str] = field(default_factory=lambda: dict(RULES))
    strict: tuple[str, ...] = TERMS["strict"]
    soft: tuple[str, ...] = TERMS["soft"]
    soft_hits: int = SOFT_HITS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for weight, terms in ((1, self.soft), (self.soft_hits, self.strict)):
            for term in terms:
                found.add_word(term, (term, weight))
        found.make_automaton()
        return found

    def rule_for(self, host: str, path: str) -> str | None:
        """The longest rule that fits, or None."""
        labels = host.split(".")
        hosts = {".".join(labels[i:]) for i in range(len(labels))}
        fits = [r for r in self.rules if r[:r.index("/")] in hosts and path.startswith(r[r.index("/"):])]
        return max(fits, key=len, default=None)

    def blocked_by_terms(self, url: str, automaton: ahocorasick.Automaton) -> bool:
        """Whether the distinct terms that stand in the address as words weigh enough."""
        text, hits = url.lower(), {}
        for end, (term, weight) in automaton.iter(text):
            start = end + 1 - len(term)
            if not text[start - 1:start].isalnum() and not text[end + 1:end + 2].isalnum():
                hits[term] = weight
        return sum(hits.values()) >= self.soft_hits


def split_address(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    match = ADDRESS.search(url or "")
    if not match:
        return "", ""
    return match[1].encode().lower().decode(), match[2]


def judged(pages: DataFrame, filter: UrlFilter = UrlFilter()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page."""

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = filter.automaton()

        def one(url: str | None) -> tuple[str, str, str | None, str]:
            host, path = split_address(url)
            rule = filter.rule_for(host, path)
            verdict = filter.rules[rule] if rule else (
                "block" if filter.blocked_by_terms(url or "", automaton) else "allow")
            return host, path, rule, verdict

        for urls in parts:
            yield pd.DataFrame(map(one, urls), columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select("page_id", judge("url").alias("judged")).select("page_id", "judged.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judged(read_table(spark, folder, "pages"))
