"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
)

# The trie is broadcast, so its size is capped at roughly a million rules.
MAX_RULE_CHARACTERS = 32 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The trie is nested dicts. These sentinel keys cannot collide with a host label or path segment.
_PATHS_KEY = "/"
_SEGMENT_PREFIXES_KEY = "//"

# (rule length, host length, is block rule, rule text). The largest tuple takes precedence.
RuleEntry = tuple[int, int, bool, str]


def classify_urls(
    pages: DataFrame,
    allow: Sequence[str],
    block: Sequence[str],
    *,
    block_unlisted: bool = False,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    A rule such as ``example.org/en/1`` matches that host and its subdomains when the path starts
    with ``/en/1``. The longest matching rule wins; ties go to the longer host, then to ``block``.
    If none matches, ``rule`` is null and the verdict is ``allow`` unless ``block_unlisted`` is set.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased. A
    null URL, or one without ``://``, has an empty host and path. Rows are processed independently,
    without a shuffle, so ids and duplicate rows do not affect the result.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(build_trie(allow, block))

    @arrow_udf("rule string, blocks boolean")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = broadcast_trie.value
        default_entry = (0, 0, block_unlisted, None)
        best_matches = [
            max(iter_matching_rules(root, host, path), default=default_entry)
            for host, path in zip(hosts.tolist(), paths.tolist())
        ]
        rules = pa.array([rule for *_, rule in best_matches], pa.string())
        is_blocked = pa.array(
            [is_block_rule for *_, is_block_rule, _ in best_matches], pa.bool_()
        )
        return pa.StructArray.from_arrays([rules, is_blocked], ["rule", "blocks"])

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    decision = match_rules("host", "path")
    verdict = when(decision.blocks, "block").otherwise("allow")
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": decision.rule, "verdict": verdict}
    )


def build_trie(allow: Sequence[str], block: Sequence[str]) -> dict:
    """Build a trie keyed by reversed host labels, full path segments and a final segment prefix."""
    if sum(map(len, (*allow, *block))) > MAX_RULE_CHARACTERS:
        raise ValueError(f"the rules have more than {MAX_RULE_CHARACTERS} characters")
    root: dict = {}
    for is_block_rule, rules in ((False, allow), (True, block)):
        for rule in rules:
            host, slash, rest = rule.partition("/")
            if not host:
                raise ValueError(f"the rule {rule!r} names no host")
            *segments, segment_prefix = (slash + rest).split("/")
            labels = reversed(host.translate(_ASCII_LOWER).split("."))
            node = root
            for key in (
                *labels,
                _PATHS_KEY,
                *segments,
                _SEGMENT_PREFIXES_KEY,
                len(segment_prefix),
            ):
                node = node.setdefault(key, {})
            node[segment_prefix] = (len(rule), len(host), is_block_rule, rule)
    return root


def iter_matching_rules(root: dict, host: str, path: str) -> Iterator[RuleEntry]:
    """Yield the rules matching a host and path. Lookup cost is independent of the rule count."""
    host_node, segments = root, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS_KEY)
        for segment in segments:
            if path_node is None:
                break
            for length, rules_by_prefix in path_node.get(
                _SEGMENT_PREFIXES_KEY, {}
            ).items():
                if entry := rules_by_prefix.get(segment[:length]):
                    yield entry
            path_node = path_node.get(segment)
