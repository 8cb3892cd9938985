"""Allow and block lists for URLs, matched by a trie.

Rules name a host and the start of a path.  Their trie runs over the host's
labels from the right (``com``, ``example``, ``www``), then over the path's
segments.  A rule fits its host and all subdomains; of the rules that fit,
the one with the longest host, then the longest path wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A trie of this many characters of rules takes some hundred MB in a worker.
MAX_RULE_CHARS = 50_000_000


def parts(url: str | None) -> tuple[str, str]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host = rest[: min(ends, default=len(rest))]
    path = rest[len(host) :].split("?", 1)[0].split("#", 1)[0]
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), path


class RuleTrie:
    """Rules ``(verdict, host, path)``; a later rule replaces an equal earlier one."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, last = path.split("/")
            node = node.setdefault("/", {})
            for segment in segments:
                node = node.setdefault(segment + "/", {})
            node.setdefault("", {})[last] = (host.lower() + path, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                hosts.append(node["/"])
        return next((m for h in reversed(hosts) if (m := self._path(h, path.split("/")))), None)

    @staticmethod
    def _path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for i, segment in enumerate(segments):
            ends = node.get("", {})  # the last segment of a rule may be cut short
            best = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), best)
            node = node.get(segment + "/") if i + 1 < len(segments) else None
            if node is None:
                break
        return best


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` are (``allow`` or ``block``, host, path start).  Without a
    fitting rule, ``rule`` is null and the verdict is ``default``.  A null URL
    has an empty host and path.  The trie goes to every task, so its size is
    checked first; apply longer lists in several calls.
    """
    if (size := sum(len(h) + len(p) for _, h, p in rules)) > MAX_RULE_CHARS:
        raise ValueError(f"the rules have {size} characters; at most {MAX_RULE_CHARS} can be broadcast")
    trie = RuleTrie(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = trie.match
        for batch in batches:
            urls = [parts(u) for u in batch.column(1).to_pylist()]
            found = [find(h, p) or (None, default) for h, p in urls]
            columns = [[u[0] for u in urls], [u[1] for u in urls], [f[0] for f in found], [f[1] for f in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)], ["id", "host", "path", "rule", "verdict"]
            )

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string")
    return out.withColumnRenamed("id", id_col)
