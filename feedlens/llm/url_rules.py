"""Allow and block rules for URLs, looked up in a trie over hosts and paths.

A rule is text like ``example.net/en/``: it fits the host and all its
subdomains where the URL's path starts with the rule's path. The trie's first
levels are the host's labels from the last to the first, the next ones the
path's segments, so one walk down finds every rule that fits a URL.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlens.llm.columns import append_columns

MAX_RULES = 1_000_000

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class RuleTrie:
    """Rules by reversed host label, then by path segment."""

    def __init__(self, rules: dict[str, str]) -> None:
        self.root: dict = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_UPPER).split(".")):
                node = node.setdefault(("host", label), {})
            # Segments before the last slash must be equal, the rest is a prefix.
            *closed, rest = (slash + path).split("/")
            for segment in closed:
                node = node.setdefault(("path", segment), {})
            node.setdefault("rules", []).append((rest, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict."""
        best = None
        node = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            inner = node
            for segment in segments:
                for rest, rule, verdict in inner.get("rules", ()):
                    if segment.startswith(rest) and (best is None or len(rule) > len(best[0])):
                        best = rule, verdict
                inner = inner.get(("path", segment))
                if inner is None:
                    break
        return best


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", otherwise: str = "allow",
               keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` maps rule text to a verdict, at most ``MAX_RULES`` of them since
    every task holds the trie. Of the rules that fit, the longest text wins;
    ``otherwise`` is the verdict where none fits. A null URL, or one without
    ``://``, has an empty host and path. Repeated rows are judged alike.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; every task holds them, so at most {MAX_RULES} are allowed")
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    added = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])

    def compute(urls: pa.Array) -> list[pa.Array]:
        trie = shared.value
        parts = [split_url(u) for u in urls.to_pylist()]
        found = [trie.match(*p) or (None, otherwise) for p in parts]
        columns = [p[0] for p in parts], [p[1] for p in parts], [f[0] for f in found], [f[1] for f in found]
        return [pa.array(c, pa.string()) for c in columns]

    return append_columns(pages, [url], added, compute, keep)
