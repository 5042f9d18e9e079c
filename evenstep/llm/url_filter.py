"""Allows or blocks pages by URL, using lists that may be far too large to broadcast.

Each URL yields a few lookup keys: its canonical form, and the host suffixes and path prefixes that a rule could match.
A blocked Bloom filter of all listed keys discards nearly all of them map-side. The remaining candidates go through an
exact hash join with the list, which removes the false positives. A list is compiled once, and can be saved with its
filter for reuse in later crawls.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.llm.bloom import BloomFilter
from evenstep.llm.frames import Keyed, salt_expr, store
from evenstep.llm.urls import ascii_lower, canonicalize_url, extract_host, extract_path

# Prefix for full-URL keys. No host can contain it, so these keys never collide with rule keys.
_EXACT_MATCH_PREFIX = "#"
# Maximum length of a rule's host or path. Bounds the distinct lengths collected to the driver, and the keys per URL.
_MAX_RULE_LENGTH = 8192


def _entries(rules: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Build one row per ``lookup`` key with its ``verdict`` and, for rules, ``rule, n_labels, path_length``."""
    verdict = "if(verdict IN ('allow', 'block'), verdict, raise_error('a rule must allow or block')) AS verdict"
    rule_entries = (
        rules.filter("host != ''")
        .select(
            ascii_lower(F.col("host")).alias("host"),
            F.expr("coalesce(path, '') AS path"),
            F.expr(verdict),
        )
        .selectExpr(
            "concat(host, path) AS lookup",
            "concat(host, path) AS rule",
            "size(split(host, '[.]')) AS n_labels",
            "length(path) AS path_length",
            "verdict",
        )
    )
    url_entries = blocked_urls.select(
        _exact_match_key(F.col("url")).alias("lookup"), F.lit("block").alias("verdict")
    ).dropna()
    entries = rule_entries.unionByName(url_entries, allowMissingColumns=True)
    return entries.groupBy("lookup").agg(
        *(F.max(name).alias(name) for name in rule_entries.columns[1:])
    )


def _exact_match_key(url: Column) -> Column:
    return F.concat(F.lit(_EXACT_MATCH_PREFIX), canonicalize_url(url))


@dataclass(frozen=True)
class UrlList:
    """Compiled rules and blocked URLs: ``entries``, a Bloom ``filter``, and rule label counts and path lengths."""

    entries: DataFrame
    filter: BloomFilter
    label_counts: list[int]
    path_lengths: list[int]

    @staticmethod
    def of(
        rules: DataFrame, blocked_urls: DataFrame, bits_per_entry: int = 16
    ) -> "UrlList":
        """Compile rules and blocked URLs into a list.

        Args:
            rules: rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
                subdomains if the URL's path starts with the rule's. The longest match wins, and ``block`` wins ties.
                A rule without a host is ignored, and one without a path matches every path.
            blocked_urls: a ``url`` column of pages to block, not necessarily canonical. Applies if no rule matches.
        """
        entries = store(_entries(rules, blocked_urls), "url-list")
        if not entries.filter(
            f"greatest(n_labels, path_length) > {_MAX_RULE_LENGTH}"
        ).isEmpty():
            raise ValueError(
                f"the host and the path of a rule may each have {_MAX_RULE_LENGTH} characters"
            )
        rule_lengths = entries.agg(
            F.collect_set("n_labels"), F.collect_set("path_length")
        ).first()
        return UrlList(
            entries,
            BloomFilter.of(entries, "lookup", bits_per_entry),
            *map(sorted, rule_lengths),
        )

    def save(self, path: str) -> None:
        """Save the list to the new directory ``path``. ``outline`` is written last, so a partial save cannot load."""
        self.entries.write.parquet(f"{path}/entries")
        self.filter.blocks.write.parquet(f"{path}/filter")
        metadata = (
            f"{self.filter.n_blocks}",
            _int_array_sql(self.label_counts),
            _int_array_sql(self.path_lengths),
        )
        row = self.entries.sparkSession.range(1, numPartitions=1).selectExpr(*metadata)
        row.toDF("n_blocks", "label_counts", "path_lengths").write.parquet(
            f"{path}/outline"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "UrlList":
        """Load the list saved at ``path``, rebuilding its filter if that is too large for this session to broadcast."""
        n_blocks, *rule_lengths = spark.read.parquet(f"{path}/outline").first()
        entries = spark.read.parquet(f"{path}/entries")
        blocks = spark.read.parquet(f"{path}/filter")
        can_broadcast = n_blocks <= BloomFilter.max_blocks(entries)
        return UrlList(
            entries,
            (
                BloomFilter(blocks, n_blocks)
                if can_broadcast
                else BloomFilter.of(entries, "lookup")
            ),
            *rule_lengths,
        )


def read_listed_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``url`` per line from text files at ``path``. The scheme is optional; ``#`` starts a comment line."""
    lines = (
        spark.read.text(path)
        .selectExpr(r"btrim(value, ' \t\uFEFF') AS url")
        .filter("url RLIKE '^[^#]'")
    )
    return lines.selectExpr(
        r"if(url RLIKE r'\A[\w+.-]+://', url, 'http://' || url) AS url"
    )


def _int_array_sql(values: list[int]) -> str:
    return f"cast(array({', '.join(map(str, values))}) AS array<int>)"


def _lookup_keys(urls: DataFrame, url_list: UrlList) -> DataFrame:
    """Explode each ``key`` into its candidate ``lookup`` keys, trying only host and path lengths that rules use."""
    label_counts = _int_array_sql(url_list.label_counts)
    path_lengths = _int_array_sql(url_list.path_lengths)
    parts = urls.selectExpr("*", "split(host, '[.]') AS labels").selectExpr(
        "key",
        "url",
        f"transform(filter({label_counts}, n -> n <= size(labels)), n -> substring_index(host, '.', -n)) AS hosts",
        f"transform(filter({path_lengths}, n -> n <= length(path)), n -> left(path, n)) AS paths",
    )
    rule_keys = F.expr(
        "flatten(transform(hosts, host -> transform(paths, path -> concat(host, path))))"
    )
    return parts.select(
        "key",
        F.explode(F.array_append(rule_keys, _exact_match_key(F.col("url")))).alias(
            "lookup"
        ),
    ).dropna()


def evaluate_urls(pages: DataFrame, url_list: UrlList) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, is_listed`` for each row of ``pages`` (``page_id``, ``url``).

    Unmatched URLs are allowed, including null URLs and those without ``://``, whose host and path are empty. There is
    no limit on URL length. Duplicate rows and rows without an id are each evaluated.
    """
    keyed = Keyed.of(pages.select("page_id", "url"), "page_id", "url")
    url = F.col("row.url")
    urls = keyed.rows.select(
        "key",
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    hits = url_list.filter.possible_members(_lookup_keys(urls, url_list), "lookup")
    # One rule may match most pages, so salt its hits and replicate the rule for each salt value to avoid skew.
    hits = store(hits.selectExpr("*", f"{salt_expr(pages, 'key')} AS part"), "url-hits")
    confirmed = (
        hits.select("lookup", "part")
        .distinct()
        .join(url_list.entries.hint("shuffle_hash"), "lookup")
    )
    matches = hits.join(confirmed.hint("shuffle_hash"), ["lookup", "part"])
    best_matches = matches.groupBy("key").agg(
        *named_exprs(
            best="max(struct(coalesce(length(rule), -1), verdict, rule))",
            is_listed="bool_or(rule IS NULL)",
        )
    )
    verdicts = urls.join(best_matches, "key", "left").selectExpr(
        "key",
        "host",
        "path",
        "best.rule",
        "coalesce(best.verdict, 'allow') AS verdict",
        "coalesce(is_listed, false) AS is_listed",
    )
    return keyed.with_ids(verdicts)
