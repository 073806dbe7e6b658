"""Allow and block rules for crawled URLs, looked up in a trie.

A rule names a host and the start of a path. It fits that host and its
subdomains where the URL's path begins with the rule's path. Of all rules
that fit, the longest decides, so a narrow rule overrides a broad one
whichever of the two allows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import table

ALLOW, BLOCK = "allow", "block"

#: The rules hold at most this many entries: every executor keeps the whole trie.
MAX_RULES = 500_000

#: Rules for the crawled pages: (verdict, host and path).
PAGE_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass
class PathNode:
    """What may follow the path segments read so far."""

    segments: dict[str, PathNode] = field(default_factory=dict)
    #: Rules that end here, by the start they ask of the next segment.
    ends: dict[str, tuple] = field(default_factory=dict)


@dataclass
class HostNode:
    """What may stand to the left of the host labels read so far."""

    labels: dict[str, HostNode] = field(default_factory=dict)
    paths: PathNode | None = None


def build_trie(rules: list[tuple[str, str]]) -> HostNode:
    """The trie of ``rules``: host labels from the right, then path segments.

    A host and path given twice with different verdicts blocks.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} URL rules; the trie is kept by every executor and holds {MAX_RULES} at most")
    root = HostNode()
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a URL rule allows or blocks, not {verdict!r}")
        host, slash, path = rule.partition("/")
        host = host.translate(_LOWER)
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, HostNode())
        node.paths = at = node.paths or PathNode()
        *whole, start = (slash + path).split("/")
        for segment in whole:
            at = at.segments.setdefault(segment, PathNode())
        rank = (len(host) + len(path), len(host), verdict == BLOCK)
        at.ends[start] = max(at.ends.get(start, ((-1,),)), (rank, rule, verdict))
    return root


def longest_match(root: HostNode, host: str, path: str) -> tuple[str | None, str | None]:
    """Rule and verdict of the longest rule that fits, or two Nones."""
    best: tuple = ((-1,), None, None)
    segments = path.split("/")
    node: HostNode | None = root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            for start, found in at.ends.items():
                if segment.startswith(start):
                    best = max(best, found)
            at = at.segments.get(segment)
    return best[1], best[2]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of ``url``; both empty for null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Every row is judged; ``rule`` is null and ``verdict`` is ``default`` where
    no rule fits (a null or odd URL among them). Columns of these names in the
    input are replaced. The trie is built once and broadcast; its size is
    bounded by ``MAX_RULES``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [longest_match(trie.value, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([r for r, _ in found], pa.string()), pa.array([v or default for _, v in found], pa.string())],
            ["rule", "verdict"])

    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    judged = parts.withColumn("verdict", judge("host", "path"))
    return judged.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled page with its host, path, the deciding rule and the verdict."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
