"""URL rules looked up in a sorted array of 64-bit digests.

The rules' strings are hashed with xxhash and their digests sorted into one file,
which every Python worker maps into memory. For each URL the strings of all rules
that could fit it (each parent domain with each stored path length) are hashed and
probed by one vectorised binary search per batch. A hit counts only if the stored
string is the same, so a digest shared by two strings does no harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands after the first ``://`` up to a slash, question mark, hash or the end, and
    the path that follows up to a question mark, hash or the end."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


class DigestIndex:
    """Rule strings behind their sorted digests, in three arrays that are mapped from files."""

    FILES = ("digests", "ends", "text")

    def __init__(self, paths: dict[str, str]):
        self.digests, self.ends, self.text = (np.load(paths[name], mmap_mode="r") for name in self.FILES)

    @staticmethod
    def write(rules: Iterable[UrlRule], folder: str) -> dict[str, str]:
        """Store the rules; of two rules for one string, the later one holds."""
        last = {(rule.host + rule.path).encode(): rule for rule in rules}
        strings = sorted(last, key=lambda s: (xxhash.xxh64_intdigest(s), s))
        # A stored string is its verdict's first letter, the host's length and the rule itself.
        stored = [last[s].verdict[0].encode() + len(last[s].host.encode()).to_bytes(2, "big") + s for s in strings]
        arrays = {"digests": np.array([xxhash.xxh64_intdigest(s) for s in strings], dtype=np.uint64),
                  "ends": np.cumsum([0, *map(len, stored)], dtype=np.int64),
                  "text": np.frombuffer(b"".join(stored) or b"\0", dtype=np.uint8)}
        paths = {}
        for name, values in arrays.items():
            paths[name] = os.path.join(folder, f"{name}-{uuid.uuid4().hex}.npy")
            np.save(paths[name], values)
        return paths

    def find(self, strings: list[bytes]) -> list[tuple[str, int] | None]:
        """Verdict and host length of each string that is a rule, else None."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, strings), dtype=np.uint64, count=len(strings))
        places = np.searchsorted(self.digests, digests)
        found: list[tuple[str, int] | None] = [None] * len(strings)
        hits = np.flatnonzero(self.digests[np.minimum(places, len(self.digests) - 1)] == digests) if len(self.digests) else []
        for k in hits:
            place = places[k]
            while place < len(self.digests) and self.digests[place] == digests[k]:
                stored = self.text[self.ends[place]:self.ends[place + 1]].tobytes()
                if stored[3:] == strings[k]:
                    found[k] = ALLOW if stored[:1] == b"a" else BLOCK, int.from_bytes(stored[1:3], "big")
                    break
                place += 1
        return found


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url_column: str = "url",
               otherwise: str = ALLOW) -> DataFrame:
    """Give every row the verdict of the longest rule that fits its URL.

    Returns the id column, ``host``, ``path``, ``rule`` (host and path of the rule, or null) and
    ``verdict`` (``otherwise`` where no rule fits, as the URL is then on no list). A null URL, or
    one without ``://``, has an empty host and path. Other columns are left out; repeated rows
    give repeated results. The rules are a list that the caller holds; its files go to the
    executors through Spark's file distribution, also to ones that start later.
    """
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {rule.verdict!r}")
    context = pages.sparkSession.sparkContext
    names = {}
    for name, path in DigestIndex.write(rules, tempfile.mkdtemp(prefix="url-rules-")).items():
        context.addFile(path)
        names[name] = os.path.basename(path)
    path_lengths = sorted({len(rule.path) for rule in rules}, reverse=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex({name: SparkFiles.get(file) for name, file in names.items()})
        for batch in batches:
            parsed = [host_and_path(url) for url in batch.column(1).to_pylist()]
            owners, candidates = [], []
            for row, (host, path) in enumerate(parsed):
                for parent in _parents(host):
                    for size in path_lengths:
                        if size <= len(path):
                            owners.append((row, len(parent.encode())))
                            candidates.append((parent + path[:size]).encode())
            best: list[tuple[int, int, str, str] | None] = [None] * len(parsed)
            for (row, host_size), candidate, hit in zip(owners, candidates, index.find(candidates)):
                if hit and hit[1] == host_size:
                    rule = candidate.decode()
                    best[row] = max(best[row] or (0, 0, "", ""), (len(rule), host_size, rule, hit[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([host for host, _ in parsed], pa.string()),
                 pa.array([path for _, path in parsed], pa.string()),
                 pa.array([b and b[2] for b in best], pa.string()),
                 pa.array([b[3] if b else otherwise for b in best], pa.string())],
                names=["id", "host", "path", "rule", "verdict"])

    kind = pages.schema[id_column].dataType.simpleString()
    return pages.select(id_column, url_column).mapInArrow(
        run, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")


def _parents(host: str) -> Iterator[str]:
    """The host itself and every domain above it."""
    while host:
        yield host
        host = host.partition(".")[2]
