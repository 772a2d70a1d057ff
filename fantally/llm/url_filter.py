"""Filter URLs against allow and block rules stored in a sorted, memory-mapped hash index.

A rule's key is its host followed by its path. Keys are hash-partitioned into shards by XXH64
digest, and each shard is an Arrow file sorted by digest. Tasks memory-map the files, so a rule list
of any size uses only the page cache. Lookups run a vectorised binary search on the digest and then
compare the stored key to rule out collisions. Each host entry lists the path lengths of its rules,
so only those prefixes of a URL's path are looked up. URLs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from fantally.sources import storage
from fantally.sources.task_files import resolve_uri, new_file, make_unique_uri

KEYS_PER_SHARD = 1_000_000

_SPARK_HASH_SEED = 42
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_JUDGEMENT = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


def _lower_ascii(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path up to ``?`` or ``#``, or '' if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class RuleIndex:
    """A sharded rule index. ``shards`` holds each file's URI, or None for an empty shard."""

    shards: list[str | None]
    longest_host: int
    copied_to_executors: bool = False

    def mapped(self, shard: int) -> pa.RecordBatch:
        """Return a shard's entries as a memory-mapped record batch."""
        uri = self.shards[shard]
        name = uri.rpartition("/")[2]
        path = SparkFiles.get(name) if self.copied_to_executors else resolve_uri(uri)[1]
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def build_index(
    rules: DataFrame, folder: str, copy_to_executors: bool | None = None
) -> RuleIndex:
    """Build an index of ``(host, path, verdict)`` rules and write its shards to a shared folder.

    Files in a mounted folder are memory-mapped in place. By default, files in any other store are
    copied once to each executor's local disk.

    Rules with no host, or with a verdict other than ``allow`` or ``block``, are ignored. A null
    path is treated as empty, and a missing leading slash is added. If rules share a key, ``block``
    takes precedence.
    """
    spark = rules.sparkSession
    folder = storage.qualify_path(spark, folder)
    storage.make_folder(spark, folder)
    num_rules, max_host_length = rules.agg(
        count("*"), zeroifnull(F.max(F.length("host")))
    ).first()
    num_shards = 2 * num_rules // KEYS_PER_SHARD + 1
    shard_files = (
        _build_index_entries(rules)
        .withColumn("shard", pmod("digest", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda entries: _write_shard(entries, folder), "shard bigint, uri string"
        )
    )
    uris = dict(shard_files.collect())
    if copy_to_executors is None:
        copy_to_executors = not folder.startswith("file:")
    for uri in uris.values() if copy_to_executors else ():
        spark.sparkContext.addFile(quote(uri, safe=":/@"))
    return RuleIndex(
        [uris.get(shard) for shard in range(num_shards)],
        max_host_length,
        copy_to_executors,
    )


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return ``(key, verdict, path_lengths, digest)`` for each rule and each host with rules."""
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    valid_rules = rules.filter(
        host.rlike(r"\A[^/]+\z") & verdict.isin("allow", "block")
    ).select(
        _lower_ascii(host).alias("host"),
        regexp_replace(coalesce(path, lit("")), "^(?=[^/])", "/").alias("path"),
        verdict,
    )
    rule_entries = valid_rules.select(concat(host, path).alias("key"), verdict)
    host_entries = valid_rules.select(host.alias("key"), F.length(path).alias("length"))
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max(verdict).alias("verdict"), collect_set("length").alias("path_lengths")
        )
        .withColumn("digest", xxhash64("key"))
    )


def _write_shard(entries: pa.Table, folder: str) -> pa.Table:
    uri = make_unique_uri(folder, ".arrow")
    sorted_entries = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    with new_file(uri) as stream, pa.ipc.new_file(
        stream, sorted_entries.schema
    ) as writer:
        writer.write_table(sorted_entries)
    return pa.table({"shard": entries["shard"][:1], "uri": [uri]})


def match_url_rules(
    index: RuleIndex, url: Column | str, default_verdict: str = "allow"
) -> Column:
    """Return a ``(rule, verdict)`` struct with the key and verdict of the longest matching rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties
    go to the rule with the longer host. If nothing matches, as with a null or malformed URL or an
    empty index, ``rule`` is null and the verdict is ``default_verdict``. The result depends only on
    the URL, which may be of any length, so duplicate URLs always get the same verdict.
    """

    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            matches = _find_longest_rules(index, hosts.to_pylist(), paths.to_pylist())
            results = [
                matches.get(row, (None, default_verdict))[-2:]
                for row in range(len(hosts))
            ]
            yield pa.array(results, _JUDGEMENT)

    return arrow_udf(match_batches, "rule string, verdict string")(
        extract_host(url), extract_path(url)
    )


def _domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any that are too long to have a rule."""
    host = host[-max_length - 1 :]
    while host:
        if len(host) <= max_length:
            yield host
        host = host.partition(".")[2]


def _find_longest_rules(
    index: RuleIndex, hosts: list[str], paths: list[str]
) -> dict[int, tuple]:
    """Map each matched row to ``(key length, host length, key, verdict)`` of its longest rule."""
    domains = {
        host: list(_domain_suffixes(host, index.longest_host)) for host in set(hosts)
    }
    path_lengths = _look_up(index, set().union(*domains.values()), "path_lengths")
    candidates = [
        (row, len(domain), domain + path[:length])
        for row, (host, path) in enumerate(zip(hosts, paths))
        for domain in domains[host]
        for length in path_lengths.get(domain, ())
        if length <= len(path)
    ]
    verdicts = _look_up(index, {key for _, _, key in candidates}, "verdict")
    matches = {}
    for row, host_length, key in candidates:
        if verdict := verdicts.get(key):
            matches[row] = max(
                matches.get(row, ()), (len(key), host_length, key, verdict)
            )
    return matches


def _look_up(index: RuleIndex, lookup_keys: set[str], column: str) -> dict:
    """Map each lookup key found in the index to its value in ``column``."""
    digests = np.fromiter(
        map(xxh64_intdigest, lookup_keys, repeat(_SPARK_HASH_SEED)), np.uint64
    )
    digests = digests.view(np.int64)
    keys = pa.array(list(lookup_keys), pa.string())
    shard_ids = digests % len(index.shards)
    values_by_key = {}
    for shard in np.unique(shard_ids):
        if index.shards[shard]:
            entries = index.mapped(shard)
            in_shard = shard_ids == shard
            hits = entries.take(
                find_keys(entries, digests[in_shard], keys.filter(in_shard))
            )
            values_by_key.update(zip(hits["key"].to_pylist(), hits[column].to_pylist()))
    return values_by_key


def find_keys(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Return the row indices that match ``keys``. ``entries`` must be sorted by ``digest``."""
    stored_digests = entries["digest"].to_numpy()
    starts = np.searchsorted(stored_digests, digests, "left")
    counts = np.searchsorted(stored_digests, digests, "right") - starts
    probes = np.repeat(np.arange(len(digests)), counts)
    rows = np.arange(len(probes)) + (starts - np.cumsum(counts) + counts)[probes]
    return rows[np.asarray(pc.equal(entries["key"].take(rows), keys.take(probes)))]
