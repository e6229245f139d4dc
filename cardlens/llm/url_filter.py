"""Allow or block URLs using host and path rules stored in a memory-mapped digest array.

Pages are scanned once with no shuffle, and the rule list can scale to hundreds of millions of entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract,
    translate,
    when,
)

from cardlens.llm.batches import text_or_empty
from cardlens.llm.digest_index import SEGMENT_BYTES, DigestIndex

ALLOW, BLOCK = "allow", "block"

_VERDICT_CODES = {ALLOW: 1, BLOCK: 2}
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Every host with rules gets a marker key with this suffix, so hosts without rules cost a single lookup.
_HAS_RULES = "#"
_MATCH_TYPE = pa.struct({"rule": pa.string(), "blocks": pa.bool_()})


@dataclass(frozen=True)
class UrlRules:
    """An indexed list of URL rules.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
    by combined host and path length takes precedence, with ties broken by the longer host.
    """

    index: DigestIndex
    longest_host: int
    path_lengths: tuple[int, ...]

    @classmethod
    def of(cls, rules_df: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> UrlRules:
        """Build the index from rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

        A null or empty path matches all paths. If a rule has both verdicts, ``block`` takes precedence. Rules
        with an unknown verdict, a missing or invalid host, or an invalid path can never apply and are dropped.
        """
        valid_df = rules_df.select(
            _ascii_lower(col("host")).alias("host"),
            text_or_empty("path").alias("path"),
            "verdict",
        )
        valid_df = valid_df.where(
            col("verdict").isin(*_VERDICT_CODES)
            & col("host").rlike(r"\A[^/?#]+\z")
            & col("path").rlike(r"\A(/[^?#]*)?\z")
        )
        keys = array(concat("host", "path"), concat("host", lit(_HAS_RULES)))
        code = when(col("verdict") == BLOCK, _VERDICT_CODES[BLOCK]).otherwise(
            _VERDICT_CODES[ALLOW]
        )
        entries_df = (
            valid_df.select(explode(keys).alias("key"), "verdict")
            .groupBy("key")
            .agg(F.max(code).alias("value"))
        )
        longest_host, path_lengths = valid_df.agg(
            F.max(F.length("host")), collect_set(F.length("path"))
        ).first()
        return cls(
            DigestIndex.build(entries_df, segment_bytes),
            longest_host or 0,
            tuple(sorted(path_lengths)),
        )

    def judge(self, pages_df: DataFrame, default: str = ALLOW) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, the matched ``rule`` (or null) and ``verdict`` for each input row.

        The host spans from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lowercased, and the path from
        there to ``?`` or ``#``. Both are empty if ``url`` is null or lacks ``://``. Unmatched URLs get the
        ``default`` verdict: ``allow`` makes the rules a blocklist, and ``block`` makes them an allowlist.
        """

        @arrow_udf("rule string, blocks boolean")
        def match_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.array(
                self._longest_rules(hosts.to_pylist(), paths.to_pylist()), _MATCH_TYPE
            )

        url = text_or_empty("url")
        verdict = (
            when(col("match.blocks"), BLOCK)
            .when(~col("match.blocks"), ALLOW)
            .otherwise(default)
        )
        return (
            pages_df.select(
                "page_id",
                _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
                regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            )
            .withColumn("match", match_longest_rule("host", "path"))
            .select("page_id", "host", "path", "match.rule", verdict.alias("verdict"))
        )

    def _longest_rules(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> list[tuple[str | None, bool | None]]:
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        has_rules = self.index.lookup(
            [(domain + _HAS_RULES).encode() for _, domain in domains]
        )
        domains = [domains[i] for i in np.flatnonzero(has_rules)]

        matches = [(0, 0, None, None)] * len(hosts)
        for length in self.path_lengths:
            domains = [
                (row, domain) for row, domain in domains if len(paths[row]) >= length
            ]
            rules = [domain + paths[row][:length] for row, domain in domains]
            codes = self.index.lookup([rule.encode() for rule in rules])
            for i in np.flatnonzero(codes):
                (row, domain), rule = domains[i], rules[i]
                matches[row] = max(
                    matches[row],
                    (
                        len(rule),
                        len(domain),
                        rule,
                        bool(codes[i] == _VERDICT_CODES[BLOCK]),
                    ),
                )
        return [match[2:] for match in matches]

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and its parent domains, shortest first, up to the length of the longest indexed host."""
        end = len(host)
        while end >= 0:
            end = host.rfind(".", 0, end)
            if len(host) - end - 1 > self.longest_host:
                return
            yield host[end + 1 :]


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
